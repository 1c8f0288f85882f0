"""Exact nearest vectors by inner product, reading sorted lists and no more of them than needed.

Each component of a block of candidates is one sorted list. The lists are read
from both ends in step, for all queries of a block at once, and every candidate
met is scored in full. What none of the lists has shown yet can't score more
than the values at which they were left; a query whose k-th best score is above
that is done. Blocks of queries meet blocks of candidates, so no side is ever
held whole by a task or the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
_TOGETHER = 512  # queries scored at once
_EXACT = 1 << 53  # doubles hold whole numbers up to here
_NONE = -(1 << 63)  # no score to reach yet


def reading_order(order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The candidates as the lists show them when read from both ends in step, and at which depth each comes up."""
    width, n = order.shape
    depth = np.zeros(n, np.int64)
    if width:
        places = np.empty((width, n), np.int64)
        np.put_along_axis(places, order, np.minimum(np.arange(n), np.arange(n)[::-1])[None, :], 1)
        depth = places.min(axis=0)
    met = np.argsort(depth, kind="stable")
    return met, depth[met]


def best_of_block(ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the k best candidates other than ``own``; equal scores by smaller id.

    ``order``: for each component the candidates from smallest to largest value.
    """
    return best_of_queries(ids, vectors, order, reading_order(order), query[None, :], np.array([own]), k)[0]


def best_of_queries(
    ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, reading: tuple[np.ndarray, np.ndarray], queries: np.ndarray, own: np.ndarray, k: int, least: np.ndarray | None = None
) -> list[tuple[np.ndarray, np.ndarray]]:
    """``best_of_block`` for each of many queries; candidates that score below a query's ``least`` may be left out."""
    n, width = vectors.shape
    met, depths = reading
    largest = [max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (vectors, queries)]
    kind = np.float64 if largest[0] * largest[1] * max(width, 1) < _EXACT else np.int64
    lists, asked = vectors[met].astype(kind), queries.astype(kind)
    lowest = kind(_NONE)
    floor = np.full(len(queries), lowest, kind) if least is None else least.astype(kind)
    out: list[tuple[np.ndarray, np.ndarray]] = [(ids[:0], np.zeros(0, np.int64))] * len(queries)
    live, scores = np.arange(len(queries)), np.zeros((len(queries), 0), kind)
    depth, seen = 0, 0
    while len(live):
        depth = max(n // 64, 2 * depth, k + 1)
        stop = int(np.searchsorted(depths, depth))
        fresh = asked[live] @ lists[seen:stop].T
        fresh[own[live][:, None] == ids[met[seen:stop]][None, :]] = lowest
        scores, seen = np.concatenate([scores, fresh], axis=1), stop
        reached = floor[live]
        if seen > k:
            reached = np.maximum(reached, np.partition(scores, -k, axis=1)[:, -k])
        done = np.ones(len(live), bool)
        if seen < n:
            low, high = (vectors[order[:, at], np.arange(width)].astype(kind) for at in (depth, n - 1 - depth))
            done = np.maximum(asked[live], 0) @ high + np.minimum(asked[live], 0) @ low < reached
        for i in np.flatnonzero(done).tolist():
            good = np.flatnonzero((scores[i] >= reached[i]) & (ids[met[:seen]] != own[live[i]]))
            names, found = ids[met[good]], scores[i, good].astype(np.int64)
            best = np.lexsort((names, -found))[:k]
            out[live[i]] = names[best], found[best]
        live, scores = live[~done], scores[~done]
    return out


def _packed(vectors: DataFrame) -> DataFrame:
    """Rows of up to ``BLOCK`` vectors each: ids and components as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                size = part.column(1).value_lengths().to_numpy(zero_copy_only=False)
                values = np.zeros((len(part), int(size.max())), np.int64)
                values[np.arange(values.shape[1])[None, :] < size[:, None]] = part.column(1).flatten().to_numpy()
                ids = part.column(0).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (ids, values)], names=["ids", "vectors"])

    return vectors.mapInArrow(pack, "ids binary, vectors binary")


def whole_components(vector: Column, scale: int = 1024) -> Column:
    """Components as whole numbers, floor(scale * x); null for vectors that are null or hold null, infinite or NaN."""
    # As doubles, so that scaling does not round; the difference is 0 for finite numbers alone.
    wide = F.transform(vector, lambda x: x.cast("double"))
    return F.when(F.forall(wide, lambda x: F.coalesce((x - x) == 0, F.lit(False))), F.transform(wide, lambda x: F.floor(x * scale)))


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` candidates with the highest inner product for each query.

    Both sides have vec_id (long) and vector (array of long); other columns are
    not read. A candidate with the query's own id is left out. Ties go to the
    smaller id. Rows with a null id or vector take no part; vectors of unequal
    length are compared as if the shorter ended in zeros. Rows that repeat an
    id are ranked one by one. Empty tables give no rows.
    """
    spark = queries.sparkSession
    usable = [x.where("vec_id is not null and vector is not null").select("vec_id", "vector") for x in (queries, candidates)]
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = usable[0].repartition(max(1, -(-usable[0].count() // BLOCK)))
    left = _packed(asked).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    right = _packed(usable[1]).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block = None, None
        reached: dict[bytes, np.ndarray] = {}  # by block of queries, the k-th best scores so far
        for batch in batches:
            for query_ids, asked_for, ids, vectors in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                asking = np.frombuffer(query_ids, np.int64)
                wanted = np.frombuffer(asked_for, np.int64).reshape(len(asking), -1)
                if last != ids:
                    names = np.frombuffer(ids, np.int64)
                    values = np.frombuffer(vectors, np.int64).reshape(len(names), -1)
                    order = np.argsort(values, axis=0, kind="stable").T
                    last, block = ids, (names, values, order, reading_order(order))
                names, values, order, reading = block
                width = min(values.shape[1], wanted.shape[1])
                found = []
                for at in range(0, len(asking), _TOGETHER):
                    part = slice(at, at + _TOGETHER)
                    least = reached[query_ids][part] if query_ids in reached else None
                    found += best_of_queries(names, values[:, :width], order[:width], reading, wanted[part, :width], asking[part], k, least)
                full = np.array([int(f[1][-1]) if len(f[1]) == k else _NONE for f in found])
                reached[query_ids] = np.maximum(full, reached.get(query_ids, _NONE))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asking, [len(f[1]) for f in found])), *(pa.array(np.concatenate([f[i] for f in found])) for i in (0, 1))], names=["query_id", "vec_id", "score"]
                )

    # Merged, not broadcast: either side grows with the table, and its rows are whole blocks.
    found = left.hint("merge").join(right, "part").select("query_ids", "queries", "ids", "vectors").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
