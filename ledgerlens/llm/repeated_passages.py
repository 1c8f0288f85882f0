"""Remove passages that already occurred, byte for byte, in an earlier document.

Every string of ``LENGTH`` bytes is represented by the smallest hash among the
short strings inside it, so equal ones meet wherever they stand. Neighbouring
strings with the same representative form a stretch, the unit that is shuffled:
as two hashes and a position, not as text. A stretch with the same content in an
earlier document is repeated whole. Only where contents differ around a shared
representative, at the edges of copies, are single strings compared. Neighbouring
ones are first taken together in pieces of up to eight, cut at fixed distances
from the representative: only pieces whose common core another document has too
can hold a shared string. The suffixes that begin there are sorted by their first
``LENGTH`` bytes, and neighbours that agree in these are copies. That is the same
for few and for many contents, and a passage that a large part of all documents
has spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.repeats import shared_keys
from ledgerlens.llm.text import prefix_hash, slices, span_hash, utf8
from ledgerlens.session import discard, materialize

#: Bytes of a string that counts as a passage.
LENGTH = 50
_SHORT = 12
_SIDE = (LENGTH - _SHORT) // 2  # a string holds this many bytes before its representative or behind it
_ANY = 0xFFFF  # in the place of a side that is not known
_MOST = 64  # strings in a stretch; more only occur in periodic text
_PIECE = 8  # strings that are looked at together; they differ in this many bytes less one, which fit a number
_CORE = LENGTH - _PIECE + 1  # bytes that all strings of a piece have in common


def stretches(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, representative, content, sides, first string, number of strings) of all stretches.

    ``content`` is the whole stretch's hash. ``sides`` has 16 bits each of the
    representative with the bytes before it and behind it. Strings of two
    stretches can only be equal if one of these sides is.
    """
    count = len(data) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 6
    prefix = prefix_hash(data)
    begin = np.arange(len(data) - _SHORT + 1)
    short = least = span_hash(prefix, begin, begin + _SHORT)
    width, wanted = 1, LENGTH - _SHORT + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: count], least[wanted - width :][:count])
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[:count]
    valid = np.arange(count) + LENGTH <= at[row + 1]
    new = valid.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
    start = np.flatnonzero(new)
    if not len(start):
        return (np.zeros(0, np.int64),) * 6
    size = np.add.reduceat(valid.astype(np.int64), start)
    parts = -(-size // _MOST)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(start, parts) + number * _MOST
    size = np.minimum(np.repeat(size, parts) - number * _MOST, _MOST)
    place, sure = _place(short, least[start], start, size, wanted)
    row = row[start]
    before = span_hash(prefix, np.maximum(place - _SIDE, at[row]), place + _SHORT) >> np.uint64(49)
    behind = span_hash(prefix, place, np.minimum(place + _SHORT + _SIDE, at[row + 1])) >> np.uint64(49)
    sides = np.where(sure, before << np.uint64(16) | behind, np.uint64(_ANY << 16 | _ANY))
    content = span_hash(prefix, start, start + size + LENGTH - 1)
    return row, least[start].view(np.int64), content.view(np.int64), sides.view(np.int64), start - at[row], size


def _place(short: np.ndarray, wanted: np.ndarray, start: np.ndarray, size: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch's representative stands, and whether it stands there alone."""
    place, times = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    live = np.arange(len(start))
    for i in range(width + _MOST - 1):
        if i >= width:  # only the later strings of a stretch reach this far
            live = live[size[live] > i - width + 1]
            if not len(live):
                break
        at = start[live] + i
        same = live[short[at] == wanted[live]]
        place[same] = start[same] + i
        times[same] += 1
    return place, times == 1


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first, data, at in slices(batch.column(1)):
            row, key, content, sides, start, size = stretches(data, at)
            columns = (key, content, ids[first + row], start * 128 + size, sides.astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["key", "key2", "doc", "item", "sides"])


_COPY, _EDGE, _OPEN = 0, 1, 2


def _sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From stretches sorted by representative, content and document: copies, edges of copies, and what can't be told here.

    Only the last kind keeps its hashes. The first and the last representative of a
    partition may have rows in the next one; their rows are passed on as they are.
    """
    held: list[list[np.ndarray]] = []
    begun = False
    for batch in _with_end(batches):
        rows = None if batch is None else [batch.column(i).to_numpy() for i in range(5)]
        if rows is not None and (not len(rows[0]) or held and rows[0][-1] == held[-1][0][0]):
            held += [rows] if len(rows[0]) else []
            continue
        if rows is not None:
            held.append(rows)
        if not held:
            continue
        key, content, doc, item, sides = (np.concatenate(x) for x in zip(*held, strict=True))
        cut = int(np.searchsorted(key, key[-1]))
        held = [[x[cut:] for x in (key, content, doc, item, sides)]] if batch is not None else []
        opened = key == key[-1] if batch is None else np.zeros(len(key), bool)
        if not begun:
            opened |= key == key[0]
            begun = cut > 0 or batch is None
        stop = len(key) if batch is None else cut
        key, content, doc, item, sides, opened = (x[:stop] for x in (key, content, doc, item, sides, opened))
        if not stop:
            continue
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        new = new_key | np.concatenate([[True], content[1:] != content[:-1]])
        start = np.flatnonzero(new)
        first = doc[start][np.cumsum(new) - 1]
        runs = np.flatnonzero(new_key)
        run = (np.cumsum(new_key) - 1)[start]
        mixed = _may_share(sides[start], run, len(runs))
        edge = (doc == first) & mixed[np.cumsum(new) - 1] & ~opened
        for kind, chosen in ((_COPY, (doc > first) & ~opened), (_EDGE, edge), (_OPEN, opened)):
            if chosen.any():
                hashes = [x[chosen] if kind == _OPEN else np.zeros(int(chosen.sum()), np.int64) for x in (key, content)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*hashes, doc[chosen], item[chosen], np.full(int(chosen.sum()), kind, np.int32))], names=["key", "key2", "doc", "item", "kind"])


def _may_share(sides: np.ndarray, run: np.ndarray, runs: int) -> np.ndarray:
    """Which distinct contents have a side in common with another one of the same representative.

    Holders of one content may differ in a side that reaches out of it, but no string of it has such a side whole.
    """
    out = np.zeros(len(sides), bool)
    for side in (sides >> 16 & _ANY, sides & _ANY):
        _, which, times = np.unique(run << 16 | side, return_inverse=True, return_counts=True)
        out |= times[which] > 1
    unsure = np.bincount(run, (sides & _ANY) == _ANY, runs) > 0
    return out | unsure[run] & (np.bincount(run, minlength=runs) > 1)[run]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(core, doc, place, left, right) of the pieces of documents that come with a list of stretches.

    ``core`` is the hash of the bytes that all strings of a piece have in common,
    ``left`` and ``right`` are the bytes next to these, each as one number, and
    ``place`` is where the core begins, times 64, with how far before it the last
    and the first string of the piece begin.
    """
    for batch in batches:
        for row, data, at in slices(batch.column("text")):
            rows = batch.slice(row, len(at) - 1)
            lists = rows.column("items")
            own = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
            item = lists.flatten().to_numpy()
            prefix = prefix_hash(data)
            which, string, anchor = _anchored(prefix, at[own] + item // 128, item % 128)
            far = anchor - string
            core = anchor - far // _PIECE * _PIECE
            new = np.ones(len(string), bool)
            new[1:] = (core[1:] != core[:-1]) | (which[1:] != which[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(string)) - 1
            core, begin = core[first], at[own[which[first]]]
            place = (core - begin) * 64 + (core - string[last]) * 8 + core - string[first]
            sides = (_as_number(data, core - _PIECE + 1), _as_number(data, core + _CORE))
            doc = rows.column("doc").take(pa.array(own[which[first]]))
            yield pa.RecordBatch.from_arrays([pa.array(span_hash(prefix, core, core + _CORE).view(np.int64)), doc, *map(pa.array, (place, *sides))], names=["core", "doc", "place", "left", "right"])


def _anchored(prefix: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stretch, where it begins, where its first representative stands) for every string of the stretches."""
    within = LENGTH - _SHORT + 1
    reach = size + within - 1
    offset = np.cumsum(reach) - reach
    stretch = np.repeat(np.arange(len(start)), reach)
    begin = np.arange(len(stretch)) + (start - offset)[stretch]
    short = span_hash(prefix, begin, begin + _SHORT)
    # All strings of a stretch have one representative, so it is the smallest hash of the first of them.
    least = short[offset] if len(offset) else short
    for i in range(1, within):
        least = np.minimum(least, short[offset + i])
    found = np.flatnonzero(short == least[stretch])
    which = np.repeat(np.arange(len(start)), size)
    string = np.arange(len(which)) + (offset - np.cumsum(size) + size)[which]
    return which, begin[string], begin[found[np.searchsorted(found, string)]]


def _as_number(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The bytes from ``start`` on in which strings of a piece may differ, the first one lowest; what lies outside of the data counts for nothing."""
    out = np.zeros(len(start), np.int64)
    for i in range(_PIECE - 1):
        out |= data[np.clip(start + i, 0, len(data) - 1)].astype(np.int64) << (8 * i)
    return out


def _strings(pieces: DataFrame) -> DataFrame:
    """(key, key2, doc, item): every string of the pieces, where it begins, and two numbers that are equal for equal strings."""
    back = F.explode(F.expr("sequence(cast(place div 8 % 8 as int), cast(place % 8 as int))"))
    each = pieces.withColumn("back", back)
    # So many bytes of a string stand before the core, the others behind it.
    behind = "shiftleft(right & (shiftleft(1L, 8 * (7 - back)) - 1), 8 * back)"
    own = F.expr(f"shiftrightunsigned(left, 8 * (7 - back)) | {behind} | shiftleft(cast(back as long), 56)")
    return each.select(F.col("core").alias("key"), own.alias("key2"), "doc", F.expr("place div 64 - back").alias("item"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _whole_characters(text: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """The removed bytes without those of characters that are removed in part."""
    if not len(text):
        return gone
    start = np.flatnonzero((text & 0xC0) != 0x80)
    return np.repeat(np.logical_and.reduceat(gone, start), np.diff(np.append(start, len(text))))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` (removed runs of bytes).

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a
    document with a smaller id; all is judged on the texts as they came. Null
    and empty texts keep no bytes. Rows that share an id are one document and
    repeat nothing of each other. Rows with a null id keep everything. Columns
    of the added names are replaced; all others stay. What remains of a text
    may end inside a character, so it is binary; with ``whole_characters`` such
    characters stay, and ``kept`` is valid text.
    """
    added = ["kept", "n_removed", "n_spans"]
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    hashed = texts.where("doc is not null").mapInArrow(_stretch_rows, "key long, key2 long, doc long, item long, sides int")
    ordered = hashed.repartitionByRange("key", "key2", "doc").sortWithinPartitions("key", "key2", "doc", "item")
    found = materialize(ordered.mapInArrow(_sorted_out, "key long, key2 long, doc long, item long, kind int"), "stretches")
    opened = found.where(F.col("kind") == _OPEN)
    firsts = opened.groupBy("key", "key2").agg(F.min("doc").alias("first_doc"))
    mixed = firsts.groupBy("key").agg(F.count("*").alias("contents")).where("contents > 1").select("key")
    opened = opened.join(firsts, ["key", "key2"])
    whole = found.where(F.col("kind") == _COPY).select("doc", "item").union(opened.where("doc > first_doc").select("doc", "item"))
    whole = whole.select("doc", F.expr("item div 128").alias("start"), F.expr("item % 128").alias("size"))

    # Where contents differ around a representative, the first holders of each are compared. Each text comes
    # once, with its stretches in a list: there are no more of them than bytes.
    open_edges = opened.where("doc = first_doc").join(mixed, "key").select("doc", "item")
    edges = found.where(F.col("kind") == _EDGE).select("doc", "item").union(open_edges)
    lists = edges.groupBy("doc").agg(F.collect_list("item").alias("items"))
    cut_up = texts.join(lists.hint("merge"), "doc").select("doc", "text", "items")
    pieces = materialize(cut_up.mapInArrow(_pieces, "core long, doc long, place long, left long, right long"), "pieces")
    cores = pieces.groupBy("core").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")).where("first_doc < last_doc")
    # Dealt anew, so that Spark can split the rows of a core that very many documents have.
    common = pieces.join(cores.select("core").repartition("core"), "core")
    again = shared_keys(_strings(common), 2, "shared-strings").where("doc > first_doc")
    discard(pieces)
    partly = again.select("doc", F.col("item").alias("start"), F.lit(1).cast("long").alias("size"))

    spans = whole.union(partly).groupBy("doc").agg(F.collect_list(F.struct("start", "size")).alias("__spans"))
    kept = [f for f in docs.schema if f.name not in added]
    schema = T.StructType([*kept, T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])
    names = [f.name for f in kept]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = utf8(batch.column(text_col))
            out, removed, runs = [], [], []
            for i, found in enumerate(batch.column("__spans")):
                text = data[at[i] : at[i + 1]]
                if found.is_valid:
                    start, size = (np.asarray(x) for x in found.values.flatten())
                    change = np.zeros(len(text) + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + size + LENGTH - 1, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    gone = _whole_characters(text, gone) if whole_characters else gone
                    removed.append(int(gone.sum()))
                    runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum()))
                    text = text[~gone]
                else:
                    removed.append(0)
                    runs.append(0)
                out.append(text.tobytes())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(out, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], names=schema.names)

    rest = [n for n in names if n not in (id_col, text_col)]
    source = texts if not rest and dict(docs.dtypes)[id_col] == "bigint" else None
    if source is not None:  # the same two columns as above, so Spark shuffles the texts once
        joined = source.join(spans.hint("merge"), "doc", "left").withColumnsRenamed({"doc": id_col, "text": text_col})
    else:
        joined = docs.drop(*added).join(spans.withColumnRenamed("doc", "__doc").hint("merge"), F.col(id_col) == F.col("__doc"), "left")
    return joined.mapInArrow(cut, schema)
