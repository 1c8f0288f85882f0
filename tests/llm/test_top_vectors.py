"""Nearest vectors against a full scan."""

import math

import numpy as np

from ledgerlens.llm import jobs
from ledgerlens.llm.top_vectors import best_of_block, best_of_queries, nearest_vectors, reading_order, whole_components


def full_scan(vectors, queries, k):
    out = {}
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(v, vectors[q])), i) for i, v in vectors.items() if i != q)
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def test_block_with_ties_and_zeros():
    rng = np.random.default_rng(5)
    for values in (rng.integers(-3, 4, (700, 6)), np.zeros((50, 4), int), rng.normal(0, 300, (900, 16)).astype(int)):
        ids = rng.permutation(len(values)) * 3
        order = np.argsort(values, axis=0).T
        for own in range(5):
            got = best_of_block(ids, values, order, values[own], int(ids[own]), 10)
            expected = full_scan(dict(zip(ids.tolist(), values.tolist())), [int(ids[own])], 10)[int(ids[own])]
            assert list(zip(*(x.tolist() for x in got))) == expected


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [math.nan, 1.0]), (4, [math.inf, 0.0]), (5, [-0.5, 1.0]), (None, [1.0, 1.0]), (6, [3.0, 0.0]), (7, [3.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", whole_components("embedding").alias("vector"))
    got = nearest_vectors(df.where("vec_id = 0"), df, 10).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(6, 3 << 20), (7, 3 << 20), (5, 3 << 19)]
    assert nearest_vectors(df.limit(0), df, 10).count() == 0


def test_embeddings_table(spark, tables_dir):
    rows = jobs.table(spark, tables_dir, "embeddings").collect()
    vectors = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in rows}
    expected = full_scan(vectors, [i for i in vectors if i % 100 == 0], 10)
    got = {}
    for r in jobs.nearest_embeddings(spark, tables_dir).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == expected


def test_lists_are_left_early():
    """What the lists show last can't win here, so it is never scored."""
    values = np.array([[i * i, -i] for i in range(2000)])
    order = np.argsort(values, axis=0, kind="stable").T
    met, depths = reading_order(order)
    inner = met[depths > 500]
    ids = np.arange(2000)
    expected = best_of_block(ids, values, order, np.array([1, 0]), 1999, 5)
    spoilt = values.copy()
    spoilt[inner] = 10**8  # made up: scoring any of them would show
    got = best_of_queries(ids, spoilt, order, (met, depths), np.array([[1, 0]]), np.array([1999]), 5)[0]
    assert [x.tolist() for x in got] == [x.tolist() for x in expected] == [[1998, 1997, 1996, 1995, 1994], [i * i for i in range(1998, 1993, -1)]]


def test_blocks_are_never_broadcast(spark, tables_dir):
    """Query blocks repeat for every part of the candidates; sent to the driver they would grow with the table."""
    plan = jobs.nearest_embeddings(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
