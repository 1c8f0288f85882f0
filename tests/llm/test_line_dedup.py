"""Lines shared by many documents: compared with a plain count in Python."""

import hashlib
import re

from pyspark.sql import functions as F

from ledgerlens.llm import jobs
from ledgerlens.llm.line_dedup import apply_keep_bitmaps, line_keep_bitmaps
from ledgerlens.llm.repeats import shared_keys

ASCII_SPACE = " \t\n\x0b\x0c\r"


def plain_key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(ASCII_SPACE))


def plain_kept(texts, min_docs):
    """{id: (lines, dropped, kept text)} counted with dictionaries."""
    found = {}
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            found.setdefault(plain_key(line), set()).add(doc)
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not plain_key(x) or len(found[plain_key(x)]) < min_docs]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_odd_rows(spark):
    texts = {i: f"Common Line \nown {i}\n\n common line\r\nÀ é" for i in range(30)}
    texts |= {100: None, 101: "", 102: "\n\n", 103: "common line", 104: "a ", 105: "rare\nrare\nrare", 106: "x\n" * 30000 + "COMMON LINE"}
    docs = spark.createDataFrame([(k, v, "clash") for k, v in texts.items()] + [(None, "common line", "c")], "doc_id long, text string, n_dropped string")
    kept = apply_keep_bitmaps(docs, line_keep_bitmaps(docs, 10)).collect()
    expected = plain_kept(texts, 10)
    assert {r.doc_id: (r.n_dropped, r.text or "") for r in kept if r.doc_id is not None} == {k: v[1:] for k, v in expected.items()}
    assert [r.text for r in kept if r.doc_id is None] == ["common line"]
    assert line_keep_bitmaps(docs.limit(0), 10).count() == 0


def test_keep_first_leaves_one_occurrence(spark):
    docs = spark.createDataFrame([(i, "same\nsame\nown " + str(i)) for i in range(12)], "doc_id long, text string")
    kept = apply_keep_bitmaps(docs, line_keep_bitmaps(docs, 10, keep_first=True))
    assert sorted(r.text.count("same") for r in kept.collect()) == [0] * 11 + [1]
    assert kept.where("doc_id = 0").first().text == "same\nown 0"


def test_keys_that_span_partitions(spark):
    """One key holds most rows, others few; small batches and many partitions."""
    rows = [(7, 7, i, 0) for i in range(3000)] + [(k, 0, d, p) for k in range(200) for d in range(k % 5) for p in range(2)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for key, value in zip(before, ("29", "37", "false"), strict=True):
            spark.conf.set(key, value)
        df = spark.createDataFrame(rows, "key long, key2 long, doc long, item long").repartition(5)
        for least in (2, 3):
            got = sorted(map(tuple, shared_keys(df, least, "test").collect()))
            assert got == sorted((*r, 0) for r in rows if r[:2] == (7, 7) or r[0] % 5 >= least)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_documents_table(spark, tables_dir):
    rows = jobs.table(spark, tables_dir, "documents").select("doc_id", "text").collect()
    expected = plain_kept({r.doc_id: r.text for r in rows}, 10)
    got = jobs.shared_lines_dropped(spark, tables_dir).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in got} == {k: (a, b, hashlib.sha256(c.encode()).hexdigest()) for k, (a, b, c) in expected.items()}
    assert sum(r.n_dropped for r in got) > 0
