"""Encoding against the tiktoken library, and exact round trips."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from ledgerlens.llm import bpe, jobs, text
from ledgerlens.llm.bpe import decode_tokens, encode_texts, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made up for the tests: white space of all kinds, cut characters, a special token's name.
ODD = ["", None, "a  b", "x   ", "\n\n a", "don't I'll 're", "é è  z", " 　字 漢字", "\x1c c", "<|endoftext|>", "🙂 ok🙂 🙂", " " * 50, "word " * 20000, "À × ÷ ß"]


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})


def test_odd_texts(spark, ranks, reference):
    chance = random.Random(1)
    texts = ODD + ["".join(chance.choice("aé 1.\n\t'sd  字🙂À× ") for _ in range(chance.randint(0, 40))) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumnRenamed("id", "decoded")
    encoded = encode_texts(docs, ranks, offsets=True)
    for row in encoded.collect():
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        if row.token_ids:
            _, starts = reference.decode_with_offsets(row.token_ids)
            assert row.token_starts == starts
            assert row.token_ends[-1] == len(row.text)
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in decode_tokens(encoded, ranks).collect())
    assert encode_texts(docs.limit(0), ranks).count() == decode_tokens(encoded.limit(0), ranks).count() == 0


def test_full_memory_changes_nothing(ranks, reference, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 1)
    codec = bpe.BatchCodec(bpe.tokenizer_of(read_ranks(ranks)))
    for _ in range(3):
        ids = np.concatenate([x for x, _ in codec.encode(pa.array(ODD))])
        assert ids.tolist() == [i for t in ODD for i in reference.encode_ordinary(t or "")]


def test_repeated_rows_and_one_pass(spark, ranks, reference):
    """Repeated rows, ids in binary form, and decoding along with encoding."""
    docs = spark.createDataFrame([(1, t, "clash") for t in ODD * 3], "id int, text string, token_ids string")
    rows = encode_texts(docs, ranks, packed=True, decoded=True).collect()
    assert sorted(map(repr, (r.text for r in rows))) == sorted(map(repr, ODD * 3))
    for r in rows:
        assert bytes(r.token_ids) == np.array(reference.encode_ordinary(r.text or ""), "<u4").tobytes()
        assert bytes(r.decoded) == (r.text or "").encode()


def test_documents_table(spark, tables_dir, reference):
    texts = {r.doc_id: r.text for r in jobs.table(spark, tables_dir, "documents").select("doc_id", "text").collect()}
    got = {r.doc_id: r for r in jobs.token_round_trip(spark, tables_dir).collect()}
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        ids = np.array(reference.encode_ordinary(text or ""), "<u4")
        assert (got[doc].n_tokens, got[doc].ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert got[doc].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_unused_memory_goes_back_before_each_column(monkeypatch):
    given_back = []

    class Pool:
        def release_unused(self):
            given_back.append(True)

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    for texts in (["a b", "c"], []):
        list(text.slices(pa.array(texts, pa.string())))
    assert len(given_back) == 2
