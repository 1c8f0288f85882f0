"""Fingerprints: equal for equal texts, near for edited ones, sensitive to order."""

import random

from pyspark.sql import functions as F

from ledgerlens.llm.fingerprints import BINS, fingerprint, likeness


def near(spark, pairs):
    df = spark.createDataFrame(pairs, "i int, a string, b string").select("i", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y"))
    return {r.i: r for r in df.select("i", "x", "y", likeness(F.col("x"), F.col("y")).alias("near")).collect()}


def test_likeness(spark):
    chance = random.Random(2)
    words = ["".join(chance.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    text, other = " ".join(words), " ".join(reversed(words))
    blocks = " ".join(words[200:] + words[:200])
    pairs = [(0, text, text), (1, text, " ".join(words[:380] + ["new"] * 20)), (2, text, other), (3, text, blocks), (4, "", None), (5, "", "a"), (6, "a", "a"), (7, "日本語" * 60, "日本語" * 59), (8, "the " * 50000, "the " * 50000)]
    got = near(spark, pairs)
    assert [got[i].near for i in (0, 4, 5, 6, 8)] == [1, 1, 0, 1, 1]
    assert got[1].near > 0.75 and got[2].near < 0.1 and 0.2 < got[3].near < 0.8
    assert all(len(r.x) == len(r.y) == 8 * BINS for r in got.values())


def test_repeats_are_numbered(spark):
    """A word said three or thirty times makes different texts."""
    got = near(spark, [(0, "go " * 30, "go " * 31), (1, "go " * 3, "go " * 30)])
    assert got[0].near > 0.7 > 0.3 > got[1].near
