"""Test passages in documents: compared with plain search in Python."""

import hashlib
import re

from pyspark.sql import functions as F

from ledgerlens.llm import jobs
from ledgerlens.llm.phrase_index import contaminated_documents, near_matches, phrase_matches, positional_index, rarest_first

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_marks(text, items, n):
    """(words, words hit, sorted item ids) of one text, by comparing every window."""
    windows = {}
    for item, passage in items:
        words = plain_words(passage)
        for i in range(max(1, len(words) - n + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    words = plain_words(text)
    hit, found = set(), set()
    for size in {len(w) for w in windows}:
        for i in range(len(words) - size + 1):
            owners = windows.get(tuple(words[i : i + size]))
            if owners:
                hit.update(range(i, i + size))
                found |= owners
    return len(words), len(hit), sorted(str(x) for x in found if x is not None)


def test_odd_rows(spark):
    items = [(1, "one two three four five"), (1, "Six, seven; eight nine"), (2, "ONE two three"), (3, "x"), (4, None), (5, "..."), (None, "p q r s"), (10, "a a a a"), (2, "ONE two three")]
    texts = [
        (1, "zero one two three four six"),
        (2, None),
        (3, ""),
        (4, "seven eight nine X one"),
        (5, "a " * 5000),
        (6, "p q r s t"),
        (7, "É one two three"),
        (8, "one two"),
        (9, "two three four"),
        (9, "one two three"),
        (9, "one two three"),
        (None, "one two three"),
        (None, "nothing"),
    ]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in texts], "doc_id long, text string, n_hit string, position int")
    tests = spark.createDataFrame([(*r, "clash") for r in items], "item_id long, text string, word string")
    got = contaminated_documents(docs, tests, n=3).collect()
    expected = [(i, *plain_marks(t, items, 3)) for i, t in texts]
    assert sorted(map(repr, ((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got))) == sorted(map(repr, expected))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert [tuple(r) for r in contaminated_documents(docs, items.limit(0)).collect()] == [(1, 3, 0, [])]
    assert contaminated_documents(docs.limit(0), items).collect() == []


def test_exact_and_near_places(spark):
    docs = spark.createDataFrame([(1, "red and green or blue"), (2, "green red blue"), (3, "red green blue red green blue"), (4, "red " + "x " * 9 + "green blue")], "doc_id long, text string")
    phrases = spark.createDataFrame([(7, ["red", "green", "blue"]), (8, ["red", "pink"])], "phrase long, words array<string>")
    index = positional_index(docs, phrases.select(F.explode("words").alias("word")).distinct())
    ranked = rarest_first(index, phrases)
    assert sorted((r.phrase, r.doc, r.start) for r in phrase_matches(index, ranked).collect()) == [(7, 3, 0), (7, 3, 3)]
    assert sorted(r.doc for r in near_matches(index, ranked, within=3).collect()) == [2, 3]
    assert sorted(r.doc for r in near_matches(index, ranked, within=5).collect()) == [1, 2, 3]


def test_documents_table(spark, tables_dir):
    items = [tuple(r) for r in jobs.table(spark, tables_dir, "benchmark").collect()]
    expected = {}
    for r in jobs.table(spark, tables_dir, "documents").collect():
        n_words, n_hit, found = plain_marks(r.text, items, 10)
        expected[r.doc_id] = (n_words, n_hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), n_hit > 0)
    got = jobs.benchmark_leaks(spark, tables_dir).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert any(r.contaminated for r in got)
