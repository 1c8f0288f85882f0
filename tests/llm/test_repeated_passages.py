"""Repeated passages against a dictionary of all 50-byte strings."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute

from ledgerlens.llm import jobs, repeated_passages
from ledgerlens.llm.repeated_passages import remove_repeats, stretches
from ledgerlens.llm.run_length_index import found_earlier


def plain(texts, length=50):
    """{id: (bytes removed, runs, what is left)}."""
    first = {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        for i in range(len(data) - length + 1):
            first.setdefault(data[i : i + length], doc)
    out = {}
    for doc, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < doc:
                gone[i : i + length] = b"\1" * length
        out[doc] = (sum(gone), sum(1 for x in bytes(gone).split(b"\0") if x), bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_index():
    chance = random.Random(4)
    for letters in ("ab", "abcdefgh"):
        base = "".join(chance.choice(letters) for _ in range(300)).encode()
        texts = [base[a : a + chance.randint(8, 40)] for a in (chance.randrange(250) for _ in range(60))]
        owners = np.array([chance.randrange(20) for _ in texts])
        for text, owner, found in zip(texts, owners, found_earlier(texts, owners, 8), strict=True):
            assert found.tolist() == [any(text[i : i + 8] in t for t, o in zip(texts, owners) if o < owner) for i in range(len(text) - 7)]


def test_different_stretches_have_different_hashes():
    """Periodic texts, whose sides are unknown, are told apart by the hash of the whole stretch alone."""
    chance, seen = np.random.default_rng(7), []
    for _ in range(20):
        texts = np.tile(chance.integers(97, 123, (15_000, 12), np.uint8), 5)
        row, _, content, *_ = stretches(texts.ravel(), np.arange(len(texts) + 1) * texts.shape[1])
        assert len(row) == len(texts)
        seen.append(content)
    assert len(np.unique(np.concatenate(seen))) == 300_000


def test_planted_passages(spark):
    """Copies with edits, periodic texts, many holders of one passage, odd rows."""
    chance = random.Random(9)
    text = lambda n: "".join(chance.choice("abcdé fg\n") for _ in range(n))
    passage, base = text(90), text(600)
    texts = {0: None, 1: "", 2: "x" * 500, 3: "x" * 70, 4: "ab" * 300, 5: "ba" * 60, 6: "é" * 100, 7: "x" * 49, 8: text(49) + "y" * 49}
    for i in range(10, 60):
        cut = chance.randrange(500)
        texts[i] = text(chance.randint(0, 80)) + (passage if i % 3 else passage[: chance.randint(40, 60)]) + base[cut : cut + chance.randint(45, 200)] + text(30)
    docs = spark.createDataFrame([(k, v, "s") for k, v in texts.items()], "doc_id long, text string, kept string").repartition(5)
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert got == plain(texts)
    whole = {r.doc_id: bytes(r.kept).decode() for r in remove_repeats(docs, whole_characters=True).collect()}
    assert all(len(got[k][2]) <= len(v.encode()) <= len(got[k][2]) + 4 * (got[k][1] + 1) for k, v in whole.items())
    assert remove_repeats(docs.limit(0)).count() == 0


def crowded(n):
    """Texts that have one passage in common, each with other bytes around it."""
    chance = random.Random(n)
    text = lambda k: "".join(chance.choice("abcdefghijklmnop ") for _ in range(k))
    passage = text(70)
    return {i: text(60) + passage + text(60) for i in range(n)}


def test_no_index_takes_a_whole_crowd():
    """However many contents surround a representative, an index gets a bounded number of them."""
    texts = crowded(3000)
    rows = pa.Table.from_batches(repeated_passages._stretch_rows([pa.record_batch([pa.array(texts.keys()), pa.array(texts.values())], names=["doc", "text"])]))
    ordered = rows.sort_by([(c, "ascending") for c in ("key", "key2", "doc", "item")]).combine_chunks().to_batches()
    found = pa.Table.from_batches(repeated_passages._sorted_out(ordered))
    edges = found.filter(pa.compute.equal(found["kind"], repeated_passages._EDGE))
    assert max(edges.group_by("key").aggregate([("key2", "count_distinct")])["key2_count_distinct"].to_pylist(), default=0) <= 1000


def test_a_crowd_costs_each_document_the_same(spark):
    """However many contents surround a passage, its strings are taken in pieces, each string once and equal ones alike."""
    rows = {}
    for n in (600, 3000):
        texts = crowded(n)
        batch = pa.record_batch([pa.array(texts.keys()), pa.array(texts.values())], names=["doc", "text"])
        found = pa.Table.from_batches(repeated_passages._stretch_rows([batch])).group_by("doc").aggregate([("item", "list")]).sort_by("doc")
        pieces = pa.Table.from_batches(repeated_passages._pieces([batch.append_column("items", found["item_list"].combine_chunks())]))
        frame = spark.createDataFrame(pieces.to_pandas())
        strings = repeated_passages._strings(frame)
        assert strings.count() == sum(len(t) - 49 for t in texts.values())
        assert strings.select("key", "key2").distinct().count() == len({t[i : i + 50] for t in texts.values() for i in range(len(t) - 49)})
        rows[n] = len(pieces)
    assert 4 * rows[600] < rows[3000] < 6 * rows[600]


def test_a_passage_in_every_document(spark):
    texts = crowded(3000)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()} == plain(texts)


def test_documents_table(spark, tables_dir):
    texts = {r.doc_id: r.text for r in jobs.table(spark, tables_dir, "documents").select("doc_id", "text").collect()}
    expected = {k: (len((texts[k] or "").encode()), a, b, hashlib.sha256(c).hexdigest()) for k, (a, b, c) in plain(texts).items()}
    assert {r.doc_id: tuple(r)[1:] for r in jobs.repeats_removed(spark, tables_dir).collect()} == expected
