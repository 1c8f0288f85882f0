"""Group documents whose sets of word n-grams are nearly equal, without comparing all pairs.

Each document's set of shingles is dealt to groups by hash. Two nearly equal
sets differ in few elements, so with more groups than possible differences they
agree on a whole group: documents meet where a group's content is equal. There
they are points of an R-tree whose coordinates are counts of shingles by hash
group. The sum of the smaller coordinates bounds the overlap of two sets, and of
a set with all sets below a tree node, so the tree leaves out what can't be near
enough. The pairs left are compared shingle by shingle.

Documents with equal sets are one point throughout. A first search links each
point to its most promising neighbour among a bounded number of others; a second
one looks only at pairs that are not connected yet. There, what has grown
together in a large group is set against the rest block by block, in many tasks.
So thousands of copies that end up connected cost thousands of comparisons, not
millions, and no link that would join two groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.repeats import shared_keys
from ledgerlens.llm.text import LOWER, mix, prefix_hash, slices, span_hash, words
from ledgerlens.session import discard, materialize

#: Coordinates of a point, a power of two; more of them bound overlaps more tightly.
AXES = 128
#: Stands for this count or any higher one.
_MANY = 0xFFFF
#: Children of a tree node.
FAN = 16
#: Points of one tree, about; larger groups are dealt to several.
BLOCK = 512
#: Pairs of points and nodes that are looked at together.
_PAIRS = 1 << 16
#: Sizes whose documents are dealt to equally many groups grow by this factor.
_CLASS = 1.5


@dataclass(frozen=True)
class Likeness:
    """Sets are near if ``100 * intersection >= percent * union``."""

    percent: int

    def overlaps(self, shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """``sizes``: of both sets together."""
        return (100 + self.percent) * shared >= self.percent * sizes

    def differences(self, size: int) -> int:
        """Most elements that are in only one of two near sets, the smaller having ``size``."""
        return size * (100 - self.percent) // self.percent


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct hashes of ``n`` words in a row, sorted; fewer words are one shingle, none give none."""
    for _, data, at in slices(texts):
        data = LOWER[data]
        start, end, first = words(data, at)
        one = span_hash(prefix_hash(data), start, end)
        many = np.zeros(len(one), np.uint64)
        for i in range(min(n, len(one))):
            many[: len(one) - i] = many[: len(one) - i] * np.uint64(0x9E3779B97F4A7C15) + one[i:]
        many = mix(many)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= n:
                yield np.unique(many[a : b - n + 1])
            elif b > a:
                yield mix(np.array([hash(tuple(one[a:b].tolist())) & 0x7FFFFFFFFFFFFFFF], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _class_bounds(c: int) -> tuple[int, int]:
    """Smallest and largest size of sets in a class."""
    return math.ceil(_CLASS**c), math.ceil(_CLASS ** (c + 1)) - 1


@lru_cache(maxsize=None)
def _groups(c: int, near: Likeness) -> int:
    """Into how many groups sets of a class are dealt: as few as leave each set more groups with elements than near ones can differ in."""
    least, most = _class_bounds(c)
    groups = near.differences(most) + 2
    while groups < 2 * least:
        empty = [groups * math.exp(-size / groups) for size in (least, most)]
        if all(groups - e - 3 * math.sqrt(e) > near.differences(size) for e, size in zip(empty, (least, most), strict=True)):
            break
        groups += 1 + groups // 50
    return groups


def meeting_keys(shingles: np.ndarray, near: Likeness) -> np.ndarray:
    """Hashes of the contents of the set's groups; near sets have one in common."""
    size = len(shingles)
    own = int(np.log(size) / np.log(_CLASS) + 1e-9)
    while size < _class_bounds(own)[0]:
        own -= 1
    while size > _class_bounds(own)[1]:
        own += 1
    out = []
    # The smaller set of a pair says how many groups there are; a larger one may have partners in classes below.
    for c in range(own, -1, -1):
        if c < own and -(-size * near.percent // 100) > _class_bounds(c)[1]:
            break
        groups = _groups(c, near)
        group = (shingles % np.uint64(groups)).astype(np.int64)
        content = np.zeros(groups, np.uint64)
        np.add.at(content, group, mix(shingles + np.uint64(1)))
        filled = np.bincount(group, minlength=groups) > 0
        # Near sets disagree on one group for each difference at most, so of one more group in use they share one.
        wanted = near.differences(min(size, _class_bounds(c)[1])) + 1
        used = np.flatnonzero(filled)
        used = used[:wanted] if len(used) >= wanted else np.arange(groups)
        out.append(mix(content[used] + used.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(c)))
    return np.concatenate(out)


def tree_pairs(points: np.ndarray, sizes: np.ndarray, labels: np.ndarray, near: Likeness) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(i, j, bound of the overlap) of points that may be near and differ in label, i after j by size.

    The points must come sorted by size.
    """
    levels = [(points, sizes, sizes)]
    while len(levels[-1][0]) > FAN:
        top, least, most = levels[-1]
        starts = np.arange(0, len(top), FAN)
        levels.append((np.maximum.reduceat(top, starts), np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts)))
    step = max(1, min(256, _PAIRS // max(1, len(points))))
    for begin in range(0, len(points), step):
        asking = np.arange(begin, min(begin + step, len(points)))
        i = np.repeat(asking, len(levels[-1][0]))
        node = np.tile(np.arange(len(levels[-1][0])), len(asking))
        for depth in range(len(levels) - 1, -1, -1):
            top, least, most = levels[depth]
            possible = (node * FAN**depth < i) & (100 * most[node] >= near.percent * sizes[i])
            i, node = i[possible], node[possible]
            bound = np.minimum(points[i], top[node]).sum(axis=1)
            possible = near.overlaps(bound, sizes[i] + least[node])
            i, node, bound = i[possible], node[possible], bound[possible]
            if depth:
                i = np.repeat(i, FAN)
                node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                inside = node < len(levels[depth - 1][0])
                i, node = i[inside], node[inside]
        other = labels[i] != labels[node]
        yield i[other], node[other], bound[other]


def _counts(shingles: np.ndarray) -> bytes:
    """How many shingles fall on each axis."""
    axis = (shingles >> np.uint64(65 - AXES.bit_length())).astype(np.int64)
    return np.minimum(np.bincount(axis, minlength=AXES), _MANY).astype("<u2").tobytes()


def _points(docs: DataFrame, near: Likeness, n: int, id_col: str, text_col: str) -> DataFrame:
    """(doc, size, same, keys, point): ``same`` is equal for equal sets; keys and point only once for these in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            same, size, keys, points = [], [], [], []
            for shingles in shingle_sets(batch.column(1), n):
                own = int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64))[0].astype(np.int64))
                size.append(len(shingles))
                same.append(own if len(shingles) else None)
                first = len(shingles) > 0 and own not in seen
                seen.add(own)
                keys.append(meeting_keys(shingles, near).astype(np.int64) if first else None)
                points.append(_counts(shingles) if first else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(same, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(points, pa.binary())], names=["doc", "size", "same", "keys", "point"]
            )

    return docs.select(F.col(id_col).cast("long").alias("doc"), text_col).mapInArrow(run, "doc long, size long, same long, keys array<long>, point binary")


def _parts(n: str) -> Column:
    """How many parts ``n`` members are dealt to."""
    return F.ceil(F.col(n) / BLOCK).cast("long")


def _own_part(parts: Column) -> Column:
    """A member's part, another one for each key."""
    return F.pmod(F.xxhash64("same", "key"), parts)


def dealt(blocks: DataFrame) -> DataFrame:
    """``blocks`` with the ``n`` members of each key dealt to parts of about ``BLOCK``, each with a key of its own."""
    return blocks.withColumn("key", F.when(F.col("n") > BLOCK, F.xxhash64("key", _own_part(_parts("n")))).otherwise(F.col("key")))


def tiled(blocks: DataFrame) -> DataFrame:
    """``blocks`` so that any two members of a key with different labels share a new key, each of which has about two ``BLOCK`` of members at most.

    Keys with one label are left out. In a large key, parts of the most frequent
    label meet parts of the rest, and the rest's parts meet each other.
    """
    labels = blocks.groupBy("key", "label").agg(F.count("*").alias("n"))
    keys = labels.groupBy("key").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n_all")).where("n_main < n_all")
    keys = keys.select("key", "main", "n_all", _parts("n_main").alias("mains"), F.ceil((F.col("n_all") - F.col("n_main")) / BLOCK).cast("long").alias("rests"))
    tile = lambda kind, i, j, label: F.struct(F.xxhash64("key", F.lit(kind), i, j).alias("key"), label.alias("label"))
    all_of = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    main, rest = _own_part(F.col("mains")), _own_part(F.col("rests"))
    # Between the two sides it only counts on which one a member is.
    across_main = F.transform(all_of("rests"), lambda j: tile(0, main, j, F.lit(0).cast("long")))
    across_rest = F.transform(all_of("mains"), lambda i: tile(0, i, rest, F.lit(1).cast("long")))
    among_rest = F.transform(all_of("rests"), lambda j: tile(1, F.least(rest, j), F.greatest(rest, j), F.col("label")))
    whole = F.array(F.struct("key", "label"))
    tiles = F.when(F.col("n_all") <= BLOCK, whole).when(F.col("label") == F.col("main"), across_main).otherwise(F.concat(across_rest, among_rest))
    return blocks.join(keys, "key").select("same", "size", "point", F.explode(tiles).alias("tile")).select("tile.key", "same", "size", "tile.label", "point")


def _search(blocks: DataFrame, near: Likeness, all_pairs: bool) -> DataFrame:
    """Pairs (a, b) of sets that may be near, by an R-tree for each key: all of them, or the best one for each set."""

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _and_end(batches):
            rows = held if batch is None else batch if held is None else pa.concat_batches([held, batch])
            if rows is None or not len(rows):
                continue
            key = rows.column(0).to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            ends = np.append(starts[1:], len(key))
            if batch is not None:  # the last key may go on
                held = rows.slice(int(starts[-1]))
                starts, ends = starts[:-1], ends[:-1]
            same, size, label = (rows.column(i).to_numpy() for i in (1, 2, 3))
            points = np.frombuffer(b"".join(rows.column(4).to_pylist()), "<u2").reshape(-1, AXES)
            found = [(np.zeros(0, np.int64),) * 3]
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                block = points[a:b].astype(np.int64)
                block[block == _MANY] = 1 << 40
                for i, j, bound in tree_pairs(block, size[a:b], label[a:b], near):
                    if not all_pairs and len(i):  # j with the largest bound for each i
                        best = np.lexsort((same[a + j], -bound / size[a + j], i))
                        best = best[np.concatenate([[True], i[best][1:] != i[best][:-1]])]
                        i, j, bound = i[best], j[best], bound[best]
                    found.append((same[a + i], same[a + j], bound))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[k] for f in found]).astype(np.int64)) for k in range(3)], names=["a", "b", "bound"])

    ordered = blocks.select("key", "same", "size", "label", "point").repartition("key").sortWithinPartitions("key", "size", "same")
    found = ordered.mapInArrow(trees, "a long, b long, bound long")
    if all_pairs:
        return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return found.groupBy("a").agg(F.max_by("b", F.struct("bound", "b")).alias("b"))


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _verified(pairs: DataFrame, texts: DataFrame, near: Likeness, n: int) -> DataFrame:
    """The pairs whose sets are near, as (a, b) of the documents that stand for them.

    Texts travel instead of sets of hashes, which take more room and can't be compressed.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column(2), n), shingle_sets(batch.column(3), n), strict=True):
                keep.append(bool(near.overlaps(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y))))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("same").alias("a"), F.col("doc").alias("doc_a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("same").alias("b"), F.col("doc").alias("doc_b"), F.col("text").alias("text_b"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b").select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"), "text_a", "text_b")
    return both.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = 80, n: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document: the smallest id it is linked with, directly or not.

    Documents are linked if their sets of ``n``-word shingles have at least
    ``percent`` of their union in common. Words are what ASCII white space
    separates, A-Z lower-cased; a text with fewer words is one shingle. Null
    and empty texts have no shingles and are their own group. Rows that share
    an id are one document with several rows; a null id stays alone. Other
    columns are not read. No documents give no rows.
    """
    near = Likeness(percent)
    points = materialize(_points(docs, near, n, id_col, text_col), "points")
    groups = materialize(points.where("same is not null and doc is not null").groupBy("same").agg(F.min("doc").alias("doc"), F.max("size").alias("size"), F.max("point").alias("point")), "equal-sets")
    keys = points.where("doc is not null").select(F.explode("keys").alias("key"), F.lit(0).cast("long").alias("key2"), F.col("same").alias("doc"), F.lit(0).cast("long").alias("item"))
    shared = shared_keys(keys, 2, "meeting-keys")
    met = materialize(shared.select("key", F.col("doc").alias("same")).distinct(), "met")
    # Keys and points take more room than all that is needed of the documents from here on.
    sizes = materialize(points.select("doc", "size", "same"), "sizes")
    discard(shared, points)
    # Near copies meet at many keys; of those with equal members, one is enough.
    members = met.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("same").cast("decimal(20,0)")).alias("members"))
    blocks = met.join(members.groupBy("n", "members").agg(F.min("key").alias("key")), "key").join(groups.drop("doc"), "same")
    blocks = materialize(blocks.select("key", "same", "size", "point", "n"), "blocks")
    discard(met)

    wanted = blocks.select("same").distinct().join(groups.select("same", "doc"), "same")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).join(wanted.hint("merge"), "doc")
    texts = materialize(texts.select("same", "doc", "text"), "texts")
    links = materialize(_verified(_search(dealt(blocks).withColumn("label", F.col("same")), near, all_pairs=False), texts, near, n), "links")
    linked = components(links)
    label = groups.select("same", "doc").join(linked.select(F.col("node").alias("doc"), "component"), "doc", "left").select("same", F.coalesce("component", "doc").alias("label"))
    apart = materialize(blocks.join(label, "same"), "labelled-blocks")
    more = materialize(_verified(_search(tiled(apart), near, all_pairs=True), texts, near, n), "links")
    joined = linked if more.isEmpty() else components(links.union(more))

    own = groups.select("same", F.col("doc").alias("node")).join(joined, "node", "left").select("same", F.coalesce("component", "node").alias("component"))
    out = materialize(sizes.join(own, "same", "left").select("doc", "size", "component"), "near-groups")
    discard(sizes, groups, blocks, texts, apart, links, more, linked, joined)
    return out.select(F.col("doc").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))
