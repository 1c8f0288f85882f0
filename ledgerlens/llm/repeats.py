"""Find keys that several documents share, by streaming sorted hashes.

Rows (key, document, item) are range-partitioned and sorted by key, document
and item. One pass over each partition then sees every key's documents in
order: it keeps no more than the rows of a key that has not yet reached the
wanted number of documents. A key that holds a large part of all rows spreads
over many partitions, because documents take part in the ranges. What a
partition can't decide alone, its first and its last key, is settled with one
total for each end of a partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize, stands_for

_FOUND, _OPEN, _TOTAL = 0, 1, 2
_SCHEMA = "key long, key2 long, doc long, item long, first_doc long, n_docs long, kind int"
_NAMES = ["key", "key2", "doc", "item", "first_doc", "n_docs", "kind"]


def shared_keys(rows: DataFrame, min_docs: int, job: str, both: bool = True) -> DataFrame:
    """The rows (key, key2, doc, item: all long, not null) whose key is in at least ``min_docs`` documents.

    With ``both`` the key is the pair of key and key2, else key alone.
    ``first_doc`` is the smallest document with the key. Rows that repeat are
    all returned; a document counts once for a key. No rows give no rows. The
    result is read from a table that ``discard`` of it removes.
    """
    keys = ["key", "key2"] if both else ["key"]
    ordered = rows.select("key", "key2", "doc", "item").repartitionByRange(*keys, "doc").sortWithinPartitions(*keys, "doc", "item")
    found = materialize(ordered.mapInArrow(lambda batches: _stream(batches, min_docs, both), _SCHEMA), job)
    # At most two totals for each partition, however many rows there are.
    ends = (
        found.where(F.col("kind") == _TOTAL)
        .groupBy(*keys)
        .agg(F.min("first_doc").alias("first_doc"), F.sum("n_docs").alias("n_docs"))
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs")
    )
    columns = ["key", "key2", "doc", "item", "first_doc"]
    opened = found.where(F.col("kind") == _OPEN).drop("first_doc").join(F.broadcast(ends), keys)
    return stands_for(found.where(F.col("kind") == _FOUND).select(columns).unionByName(opened.select(columns)), found)


class _Run:
    """A key whose rows are passed on as they come."""

    def __init__(self, key: tuple[int, int], first: int, opened: bool):
        self.key, self.first, self.last, self.docs, self.opened = key, first, None, 0, opened

    def take(self, doc: np.ndarray) -> None:
        if len(doc):
            self.docs += int(np.count_nonzero(doc[1:] != doc[:-1])) + (self.last is None or doc[0] != self.last)
            self.last = doc[-1]


def _batch(columns: list[np.ndarray], first: np.ndarray | int, docs: int, kind: int) -> pa.RecordBatch:
    n = len(columns[0])
    full = [*columns, np.broadcast_to(np.int64(first), n) if np.ndim(first) == 0 else first, np.full(n, docs, np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in full] + [pa.array(np.full(n, kind, np.int32))], names=_NAMES)


def _total(run: _Run) -> pa.RecordBatch:
    return _batch([np.array([x], np.int64) for x in (*run.key, run.first, 0)], run.first, run.docs, _TOTAL)


def _stream(batches: Iterator[pa.RecordBatch], min_docs: int, both: bool = True) -> Iterator[pa.RecordBatch]:
    run: _Run | None = None
    held = [np.zeros(0, np.int64)] * 4
    begun = False
    for batch in batches:
        rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
        if not len(rows[0]):
            continue
        if not begun:  # the first key may have rows in the partition before
            run, begun = _Run((int(rows[0][0]), int(rows[1][0])), int(rows[2][0]), True), True
        if run is not None:
            other = np.flatnonzero((rows[0] != run.key[0]) | (both & (rows[1] != run.key[1])))
            n = int(other[0]) if len(other) else len(rows[0])
            if n:
                run.take(rows[2][:n])
                yield _batch([x[:n] for x in rows], run.first, 0, _OPEN if run.opened else _FOUND)
            if n == len(rows[0]):
                continue
            if run.opened:
                yield _total(run)
            run, rows = None, [x[n:] for x in rows]
        rows = [np.concatenate(x) for x in zip(held, rows, strict=True)]
        key, key2, doc, _ = rows
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (both & (key2[1:] != key2[:-1]))
        fresh = new.copy()
        fresh[1:] |= doc[1:] != doc[:-1]
        starts = np.flatnonzero(new)
        docs = np.add.reduceat(fresh.astype(np.int64), starts)
        sizes = np.diff(np.append(starts, len(key)))
        enough = docs >= min_docs
        keep = np.repeat(enough, sizes)
        if keep.any():
            yield _batch([x[keep] for x in rows], np.repeat(doc[starts], sizes)[keep], 0, _FOUND)
        last = starts[-1]
        if enough[-1]:
            run = _Run((int(key[last]), int(key2[last])), int(doc[last]), False)
            run.take(doc[last:])
            held = [x[:0] for x in rows]
        else:
            held = [x[last:] for x in rows]
    if run is not None:
        yield _total(run)
    elif len(held[0]):
        run = _Run((int(held[0][0]), int(held[1][0])), int(held[2][0]), True)
        run.take(held[2])
        yield _batch(held, run.first, 0, _OPEN)
        yield _total(run)
