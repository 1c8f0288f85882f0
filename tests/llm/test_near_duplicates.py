"""Groups of near copies against a comparison of all pairs."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import jobs
from ledgerlens.llm.near_duplicates import BLOCK, Likeness, dealt, meeting_keys, near_duplicate_groups, shingle_sets, tiled
from ledgerlens.session import checkpoint_root


def all_pairs(texts, percent, n):
    """{id: (set size, smallest id linked)}."""
    sets = {}
    for doc, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()
    group = {doc: doc for doc in texts}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    ordered = sorted((doc for doc in sets if sets[doc]), key=lambda d: len(sets[d]))
    for i, a in enumerate(ordered):
        for b in ordered[i + 1 :]:
            if 100 * len(sets[a]) < percent * len(sets[b]):
                break
            if top(a) != top(b):
                shared = len(sets[a] & sets[b])
                if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    low, high = sorted((top(a), top(b)))
                    group[high] = low
    return {doc: (len(sets[doc]), top(doc)) for doc in texts}


@pytest.mark.parametrize(("percent", "n"), [(90, 3), (80, 5)])
def test_planted_copies(spark, percent, n):
    """Chains of edits around the limit, short texts and odd rows."""
    chance = random.Random(percent)
    word = lambda: "".join(chance.choice("abcde") for _ in range(4))
    texts = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "one two", 6: "one  TWO", 7: "x " * 9000}
    for size in [4, 7, 12, 20, 35, 60, 150, 400] * 3:
        text = [word() for _ in range(size)]
        for _ in range(10):
            texts[len(texts)] = " ".join(text)
            for _ in range(chance.randint(0, max(1, size // 60))):
                text[chance.randrange(size)] = word()
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, size int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, percent, n).collect()}
    assert got == all_pairs(texts, percent, n)


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_near_sets_meet_and_strangers_do_not(percent):
    """Sets that differ as much as near ones may have a key in common; sets without a common element have none."""
    chance, near = np.random.default_rng(percent), Likeness(percent)
    fresh = lambda k: chance.integers(0, 1 << 63, k).astype(np.uint64)
    for size in [*range(1, 60), *chance.integers(60, 3000, 200).tolist()]:
        one = fresh(size)
        keys = meeting_keys(np.sort(one), near)
        added = near.differences(size)
        swapped = size * (100 - percent) // (100 + percent)
        for other in (np.concatenate([one, fresh(added)]), np.concatenate([one[swapped:], fresh(swapped)])):
            assert np.isin(meeting_keys(np.sort(other), near), keys).any()
        if percent > 60 and size > 60:
            assert not np.isin(meeting_keys(np.sort(fresh(size)), near), keys).any()


@pytest.mark.parametrize("words", range(8))
def test_a_short_text_alone(words):
    """A text has the same shingles alone as beside a longer one."""
    text, longer = " ".join("abcdefgh"[:words]), " ".join("ijklmnopqr")
    (alone,), (beside, _) = shingle_sets(pa.array([text]), 5), shingle_sets(pa.array([text, longer]), 5)
    assert alone.tolist() == beside.tolist()
    assert len(alone) == (max(1, words - 4) if words else 0)


def test_large_keys_are_split_without_losing_a_pair(spark):
    """No tree gets a whole large key, and members with different labels still meet."""
    label = lambda i: 0 if i < 1500 else i % 40
    rows = [(1, i, label(i), 2600) for i in range(2600)] + [(2, i, i % 2, 30) for i in range(30)] + [(3, i, 5, 700) for i in range(700)]
    blocks = spark.createDataFrame(rows, "key long, same long, label long, n long").selectExpr("*", "1L as size", "cast('' as binary) as point")
    parts = dealt(blocks).groupBy("key").count().collect()
    assert sum(r["count"] for r in parts) == len(rows)
    assert max(r["count"] for r in parts) < 1.5 * BLOCK
    tiles = {}
    for r in tiled(blocks).collect():
        tiles.setdefault(r.key, []).append((r.same, r.label))
    assert max(map(len, tiles.values())) < 3 * BLOCK
    met = np.zeros((2600, 2600), bool)
    for members in tiles.values():
        same, own = np.array(members).T
        met[np.ix_(same, same)] |= own[:, None] != own
    labels = np.array([label(i) for i in range(2600)])
    assert (met | (labels[:, None] == labels)).all()
    assert not (met & (labels[:, None] == labels))[30:, 30:].any()


def test_thousands_of_edited_copies(spark):
    """Copies of one text, each with other words changed, and some that are too far off."""
    chance = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(2000):
        text = list(base)
        for _ in range(12 if i % 100 == 0 else 2):
            text[chance.randrange(len(text))] = f"x{chance.randrange(10**6)}"
        texts[i] = " ".join(text)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, 90, 3).collect()}
    assert got == all_pairs(texts, 90, 3)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_table(spark, tables_dir):
    texts = {r.doc_id: r.text for r in jobs.table(spark, tables_dir, "documents").select("doc_id", "text").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.near_copies(spark, tables_dir).collect()}
    assert got == all_pairs(texts, 90, 3)


def test_only_the_result_stays_on_disk(spark):
    """Keys, points and texts that the search wrote on its way are gone once the groups are known."""
    written = lambda: {(p.parts[-3], p.parts[-2]) for p in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet")}
    before = written()
    docs = spark.createDataFrame([(i, " ".join(f"w{i // 2}x{j}" for j in range(40)) + (" end" if i % 2 else "")) for i in range(20)], "doc_id long, text string")
    found = near_duplicate_groups(docs, 80, 5)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i // 2 * 2 for i in range(20)}
    assert [job for job, _ in written() - before] == ["near-groups"]
