"""Pack token sequences of documents into as few fixed-size training sequences as possible.

Lengths are whole numbers up to the capacity, so the whole corpus is described
by one count for each length, whatever its size. The plan is made from those
counts alone, on the driver, by linear grouping: large lengths are rounded up
to the longest of their group, groups having equal numbers of pieces; the few
sizes left are packed by a linear program over configurations; the true lengths
take the places of the rounded ones, and small pieces fill the gaps, best fit
first. Rounding leaves gaps that no piece fits, so loosely filled sequences are
opened and fitted again, and the shortest plan is taken. Executors then look up the place of each piece by its length and its
number among the pieces of that length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import codec
from ledgerlens.session import materialize

#: Sizes that large lengths are rounded up to. More of them waste less and take the driver longer.
GROUPS = 64
#: Pieces up to this part of the capacity are small: they fill gaps.
SMALL = 0.45


class _Plan:
    """Sequences in runs of equal content: ``[number of them, lengths in order]`` by free room."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[int] = []
        self.runs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)

    def add(self, times: int, lengths: tuple[int, ...]) -> None:
        room = self.capacity - sum(lengths)
        if not self.runs[room]:
            bisect.insort(self.rooms, room)
        self.runs[room].append((times, lengths))

    def all(self) -> list[tuple[int, tuple[int, ...]]]:
        return [run for runs in self.runs.values() for run in runs]

    def fit(self, length: int, count: int) -> None:
        """Put pieces where the least room remains; open sequences when they fit nowhere."""
        while count:
            at = bisect.bisect_left(self.rooms, length)
            if at == len(self.rooms):
                each = min(self.capacity // length, count)
                self.add(count // each, (length,) * each)
                count %= each
                continue
            room = self.rooms[at]
            times, lengths = self.runs[room].pop()
            if not self.runs[room]:
                self.rooms.pop(at)
            used = min(times, count)
            if times > used:
                self.add(times - used, lengths)
            self.add(used, (*lengths, length))
            count -= used


def _configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """(times, pieces of each size) of a near-optimal fractional packing, rounded down.

    A linear program solved by column generation: each step prices all
    configurations with a knapsack over the dual values and takes the best.
    """
    n = len(sizes)
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / columns.diagonal())
    times = inverse @ wanted
    room = np.arange(capacity + 1)[:, None] - sizes[None, :]
    fits, room = room >= 0, np.maximum(room, 0)
    for _ in range(4 * n):
        dual = inverse.sum(axis=0)
        best, chosen = np.zeros(capacity + 1), []
        for _ in range(int(capacity // sizes.min())):
            value = np.where(fits, best[room] + dual, 0)
            pick = value.argmax(axis=1)
            best = value[np.arange(capacity + 1), pick]
            chosen.append(pick)
        if best[capacity] <= 1 + 1e-6:
            break
        new, left = np.zeros(n), capacity
        for pick in reversed(chosen):
            if not fits[left].any():
                break
            new[pick[left]] += 1
            left = int(room[left, pick[left]])
        step = inverse @ new
        ratio = np.where(step > 1e-9, times / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        times = np.maximum(times - ratio[out] * step, 0)
        times[out] = ratio[out]
        columns[:, out] = new
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    return [(int(t + 1e-6), columns[:, i].astype(int)) for i, t in enumerate(times) if t + 1e-6 >= 1]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Runs (number of sequences, lengths in each) that hold every piece once. ``counts``: pieces of each length."""
    plan = _Plan(capacity)
    left = {length: n for length, n in counts.items() if n}
    if left.get(capacity):
        plan.add(left.pop(capacity), (capacity,))
    large = sorted((x for x in left if x > capacity * SMALL), reverse=True)
    if large:
        total = sum(left[x] for x in large)
        groups: list[list[list[int]]] = [[]]  # each with [length, count], longest first
        share, filled = -(-total // GROUPS), 0
        for length in large:
            n = left.pop(length)
            while n:
                if filled == share:
                    groups.append([])
                    filled = 0
                used = min(n, share - filled)
                groups[-1].append([length, used])
                filled, n = filled + used, n - used
        sizes = np.array([g[0][0] for g in groups])
        wanted = np.array([sum(n for _, n in g) for g in groups], float)
        distinct, which = np.unique(sizes, return_inverse=True)  # a frequent length may fill several groups
        merged: list[list[list[int]]] = [[] for _ in distinct]
        for g, i in zip(groups, which, strict=True):
            merged[i] += g
        for times, pieces in _configurations(distinct, np.bincount(which, wanted), capacity):
            _substitute(plan, times, [(merged[i], int(k)) for i, k in enumerate(pieces) if k])
        for length, n in sorted(((x, n) for g in merged for x, n in g if n), reverse=True):
            plan.fit(length, n)
    for length in sorted(left, reverse=True):
        plan.fit(length, left[length])
    plans = [plan, *(_refitted(plan, room) for room in (capacity // 512, 0, -1))]
    return min(plans, key=lambda p: sum(times for times, _ in p.all())).all()


def _refitted(plan: _Plan, most: int) -> _Plan:
    """The plan with all sequences that have more than ``most`` tokens of room opened and fitted anew, longest first."""
    out, again = _Plan(plan.capacity), defaultdict(int)
    for room, runs in plan.runs.items():
        for times, lengths in runs:
            if room <= most:
                out.add(times, lengths)
            else:
                for length in lengths:
                    again[length] += times
    for length in sorted(again, reverse=True):
        out.fit(length, again[length])
    return out


def _substitute(plan: _Plan, times: int, slots: list[tuple[list[list[int]], int]]) -> None:
    """Fill a configuration's places with true lengths, in runs as long as the lengths last."""
    while times:
        for group, _ in slots:
            while group and not group[0][1]:
                group.pop(0)
        if not all(group for group, _ in slots):
            return
        used = min(times, *(group[0][1] // k for group, k in slots))
        lengths: list[int] = []
        if used:
            for group, k in slots:
                group[0][1] -= used * k
                lengths += [group[0][0]] * k
        else:  # a length runs out within one sequence
            used = 1
            for group, k in slots:
                for _ in range(k):
                    while group and not group[0][1]:
                        group.pop(0)
                    if group:
                        group[0][1] -= 1
                        lengths.append(group[0][0])
        plan.add(used, tuple(lengths))
        times -= used


def cut_documents(docs: DataFrame, vocabulary: bytes, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Pieces of each document's ids, the end id last. Only the first piece of a longer document may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task = codec(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            row = 0
            for ids, at in own.encode(batch.column(1)):
                out: list[tuple] = []
                for i in range(len(at) - 1):
                    tokens = np.append(ids[at[i] : at[i + 1]], end_id).astype("<u4")
                    start, piece = 0, 0
                    while start < len(tokens):
                        stop = start + ((len(tokens) - start) % capacity or capacity)
                        seen[stop - start] += 1
                        out.append((row + i, piece, start, stop - start, zlib.crc32(tokens[start:stop].tobytes()), int(seen[stop - start])))
                        start, piece = stop, piece + 1
                row += len(at) - 1
                source, piece, start, length, crc, number = (np.array(x, np.int64) for x in zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(source)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc)), pa.array(np.full(len(out), task)), pa.array(number)],
                    names=[id_col, "piece", "start", "length", "ids_crc32", "task", "number"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, task long, number long")


def pack_documents(docs: DataFrame, vocabulary: bytes, end_id: int, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document goes: ``sequence_id`` and ``offset``, beside its ``start`` and ``length`` in tokens.

    Every row is one document, repeated rows and null ids included; null and
    empty texts are the end id alone. No documents give no rows. Other columns
    are not read. Sequences are filled from offset 0 without gaps.
    """
    pieces = materialize(cut_documents(docs, vocabulary, capacity, end_id, id_col, text_col), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.max("number").alias("pieces"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.withColumn("before", F.coalesce(F.sum("pieces").over(before), F.lit(0))).drop("pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # one row a length at most
    numbers: dict[int, int] = defaultdict(int)
    places, sequence = [], 0
    for times, lengths in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, numbers[length], numbers[length] + times, sequence, offset))
            numbers[length] += times
            offset += length
        sequence += times
    table = docs.sparkSession.createDataFrame(places, "length long, first long, stop long, sequence long, offset long")
    numbered = pieces.join(by_task, ["length", "task"]).withColumn("number", F.col("before") + F.col("number") - 1)
    # The plan's size depends on the capacity, not on the number of documents.
    placed = numbered.join(F.broadcast(table), (numbered["length"] == table["length"]) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("stop")))
    return placed.select(id_col, "piece", "start", numbered["length"], "ids_crc32", (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")
