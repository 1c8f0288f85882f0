"""Ranked search: compared with scoring every document in plain Python."""

import math
import re

from ledgerlens.llm import jobs, lexical_search
from ledgerlens.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k):
    """Sorted (item, rank, document, score), each pair of item and document scored."""
    counted = []
    for doc, text in docs:
        tf = {}
        for t in plain_terms(text):
            tf[t] = tf.get(t, 0) + 1
        counted.append((doc, sum(tf.values()), tf))
    n_docs, n_terms, holders = sum(n > 0 for _, n, _ in counted), sum(n for _, n, _ in counted), {}
    for _, _, tf in counted:
        for t in tf:
            holders[t] = holders.get(t, 0) + 1
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(plain_terms(text))
    out = []
    for item, terms in wanted.items():
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1))) for t in terms}
        scores = []
        for doc, n, tf in counted:
            m = 10 + (90 * n * n_docs) // n_terms if n_terms else 10
            score = sum(w * ((1_000_000_000 * tf[t]) // (1000 * tf[t] + 8 * m)) for t, w in weights.items() if t in tf)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


ODD_DOCS = [(1, "red green"), (2, "Red, red! blue"), (3, None), (4, ""), (5, "... \n"), (6, "blue " * 3000 + "É7"), (7, "red green"), (8, "é É7 x"), (9, "green"), (9, "green")]
ODD_ITEMS = [(1, "RED blue red"), (2, None), (3, "absent"), (4, "É7 green"), (4, "x"), (5, "red green"), (5, "red green")]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(*r, "clash") for r in [*ODD_DOCS, (None, "red")]], "doc_id long, text string, score string")
    items = spark.createDataFrame([(*r, 0) for r in [*ODD_ITEMS, (None, "red")]], "item_id long, text string, rank int")
    for k in (2, 10):
        assert sorted(map(tuple, ranked_documents(docs, items, k).collect())) == plain_ranking(ODD_DOCS, ODD_ITEMS, k)
    assert ranked_documents(docs.limit(0), items).collect() == ranked_documents(docs, items.limit(0)).collect() == []


def test_blocks_of_items_and_small_buckets(spark, monkeypatch):
    """Several blocks of items, a first bucket smaller than the table, and many buckets give the same result."""
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 40)
    monkeypatch.setattr(lexical_search, "FIRST_BUCKET", 7)
    docs = [(i, " ".join(f"w{i * j * j % 23}" for j in range(i % 17))) for i in range(300)]
    items = [(f"item {i}", f"w{i} w{i * 5 % 23} w{i * 7 % 19} w1") for i in range(25)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    try:
        got = ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), 5)
        assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items, 5)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_documents_table(spark, tables_dir):
    docs = [(r.doc_id, r.text) for r in jobs.table(spark, tables_dir, "documents").collect()]
    items = [tuple(r) for r in jobs.table(spark, tables_dir, "benchmark").collect()]
    assert sorted(map(tuple, jobs.ranked_for_benchmark(spark, tables_dir).collect())) == plain_ranking(docs, items, 10)
