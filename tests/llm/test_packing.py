"""Packing: every token once, no overlap, and few sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import jobs
from ledgerlens.llm.packing import pack_documents, plan_sequences


@pytest.mark.parametrize("lengths", [[], [1024] * 5, [400] * 999, [1] * 3000, [513] * 10, None])
def test_plan_holds_each_piece_once(lengths):
    chance = random.Random(3)
    lengths = [chance.randint(1, 1024) for _ in range(20000)] if lengths is None else lengths
    plan = plan_sequences(Counter(lengths), 1024)
    held = Counter()
    for times, content in plan:
        assert sum(content) <= 1024
        for length in content:
            held[length] += times
    assert held == Counter(lengths)
    if len(lengths) == 20000:
        least = max(sum(lengths) / 1024, sum(x > 512 for x in lengths))  # two such never share a sequence
        assert sum(times for times, _ in plan) <= 1.005 * least + 1


def check(rows, expected, capacity):
    """``expected``: ids of each document with the end id."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == expected.keys()
    for doc, ids in expected.items():
        parts = sorted(pieces[doc], key=lambda r: r.piece)
        assert [p.piece for p in parts] == list(range(len(parts)))
        assert all(p.length == capacity for p in parts[1:])
        assert parts[-1].start + parts[-1].length == len(ids)
        for p in parts:
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes())
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= capacity
    return len(sequences)


def test_documents_table(spark, tables_dir, tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    docs = jobs.table(spark, tables_dir, "documents").collect()
    expected = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs}
    used = check(jobs.packed_sequences(spark, tables_dir).collect(), expected, 1024)
    least = max(sum(map(len, expected.values())) / 1024, sum(-(-len(x) // 1024) - (len(x) % 1024 in range(1, 513)) for x in expected.values()))
    assert used <= 1.01 * least + 1


def test_odd_rows(spark, tokenizer_dir):
    vocabulary = open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), "rb").read()
    rows = [(1, None, "c"), (2, "", "c"), (3, "word " * 30, "c"), (None, "a", "c"), (4, "b", "c"), (4, "b", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    packed = pack_documents(docs, vocabulary, 2, capacity=16).collect()
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed) == 7
    assert pack_documents(docs.limit(0), vocabulary, 2).count() == 0
