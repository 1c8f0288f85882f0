"""Exact ranked search: documents as impact vectors, searched in buckets of similar length.

A document's score for an item is an inner product: the item's term weights
times the document's impacts, which fall with the document's size. Vectors are
sorted by their length and searched bucket by bucket. By the Cauchy-Schwarz
inequality no score exceeds the product of both lengths, so whole buckets and
then single vectors drop out against the k-th best score so far. Of those left,
the heaviest coordinates are added up and only the rest is bounded. What
remains is scored exactly, in integers.

Items are looked up in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.text import LOWER, prefix_hash, slices, span_hash, words
from ledgerlens.session import discard, materialize

#: Distinct terms of all items in a block; what tasks get of the items is bounded by it.
BLOCK_TERMS = 1_000_000
#: About so many of the longest vectors are searched first, for a score to beat.
FIRST_BUCKET = 10_000
_HEAVIEST = 4

_APART = np.ones(256, bool)
_APART[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _term_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hash of each term in order, where each row's terms begin and the last row's end), slice by slice."""
    for row, data, at in slices(column):
        data = LOWER[data]
        starts, ends, first = words(data, at, _APART)
        yield row, span_hash(prefix_hash(data), starts, ends), first


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, terms, first in _term_hashes(batch.column(1)):
            items = batch.column(0).take(pa.array(np.repeat(np.arange(row, row + len(first) - 1), np.diff(first))))
            yield pa.RecordBatch.from_arrays([items, pa.array(terms.view(np.int64))], names=["item_id", "term"])


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n_terms, terms, counts): each document's number of terms, and how often it has those of the sorted vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, first in _term_hashes(batch.column(1)):
                place = np.searchsorted(vocabulary, hashes)
                place[place == len(vocabulary)] = 0
                known = np.flatnonzero(vocabulary[place] == hashes)
                doc = np.repeat(np.arange(len(first) - 1), np.diff(first))[known]
                pair, tf = np.unique(doc * len(vocabulary) + place[known], return_counts=True)
                offsets = np.searchsorted(pair, np.arange(len(first)) * len(vocabulary))
                columns = [batch.column(0).slice(row, len(first) - 1), pa.array(np.diff(first).astype(np.int64))]
                columns += [_lists(offsets, (pair % len(vocabulary)).astype(np.int32)), _lists(offsets, tf.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<long>")


def impact_vectors(counted: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """(doc_id, length, terms, impacts) of each document that has a term of the vocabulary.

    The length is taken with every coordinate scaled by the root of its term's
    weight. That leaves inner products as they are and makes their bound tighter.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, terms, tf = _flat(batch, 2)
            size = 100 - 90 + (90 * batch.column(1).to_numpy() * n_docs) // n_terms
            impacts = (1_000_000_000 * tf) // (1000 * tf + 8 * np.repeat(size, np.diff(offsets)))
            squares = np.add.reduceat(weights[terms] * impacts.astype(float) ** 2, offsets[:-1]) if len(terms) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.sqrt(squares)), _lists(offsets, terms), _lists(offsets, impacts)], names=["doc_id", "length", "terms", "impacts"]
            )

    return counted.where("size(terms) > 0").mapInArrow(weigh, "doc_id long, length double, terms array<int>, impacts array<long>")


def _flat(batch: pa.RecordBatch, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets and values of two list columns with equal offsets."""
    one, two = batch.column(first), batch.column(first + 1)
    offsets = one.offsets.to_numpy()
    return offsets - offsets[0], one.flatten().to_numpy(), two.flatten().to_numpy()


@dataclass
class Query:
    """An item's terms, heaviest first, with their weights; the best score it has to reach."""

    item: int
    terms: np.ndarray
    weights: np.ndarray
    least: int = 1


def _search(queries: list[Query], k: int, vocabulary_size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The k best documents of these batches for each query, or fewer: scores below its least one may be missing."""
    least = [q.least for q in queries]
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    lengths = [math.sqrt(float(q.weights.sum())) for q in queries]
    rests = [math.sqrt(float(q.weights[_HEAVIEST:].sum())) for q in queries]
    dense = np.zeros(vocabulary_size, np.int64)
    for batch in batches:
        ids, length = batch.column(0).to_numpy(), batch.column(1).to_numpy() * (1 + 1e-9)
        offsets, terms, impacts = _flat(batch, 2)
        by_term = np.argsort(terms, kind="stable")
        sorted_terms, owner, size = terms[by_term], np.repeat(np.arange(len(ids)), np.diff(offsets))[by_term], np.diff(offsets)
        longest = length.max(initial=0.0)
        for i, q in enumerate(queries):
            if longest * lengths[i] < least[i]:
                continue
            added, left = np.zeros(len(ids)), length**2
            for term, weight in zip(q.terms[:_HEAVIEST], q.weights[:_HEAVIEST], strict=True):
                here = slice(*np.searchsorted(sorted_terms, [term, term + 1]))
                impact = impacts[by_term[here]].astype(float)
                added[owner[here]] += weight * impact
                left[owner[here]] -= weight * impact**2
            # Rounding can't push a bound below its score: lengths are taken a little too long.
            bound = added + np.sqrt(np.maximum(left, 0) + 1e-9 * length**2) * rests[i]
            rows = np.flatnonzero((length * lengths[i] >= least[i]) & (bound * (1 + 1e-9) >= least[i]))
            if not len(rows):
                continue
            dense[q.terms] = q.weights
            n = size[rows]
            ends = np.cumsum(n)
            at = np.arange(ends[-1]) + np.repeat(offsets[rows] - (ends - n), n)
            score = np.add.reduceat(dense[terms[at]] * impacts[at], ends - n)
            dense[q.terms] = 0
            good = score >= least[i]
            scores, docs = np.append(best[i][0], score[good]), np.append(best[i][1], ids[rows[good]])
            order = np.lexsort((docs, -scores))[:k]
            best[i] = scores[order], docs[order]
            if len(order) == k:
                least[i] = max(least[i], int(scores[order[-1]]))
    found = [np.full(len(b[0]), q.item, np.int32) for q, b in zip(queries, best, strict=True)]
    if found:
        columns = [np.concatenate(x) for x in (found, [b[1] for b in best], [b[0] for b in best])]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["item", "doc_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _ranked_block(docs: DataFrame, block: pa.Table, k: int) -> DataFrame:
    """(item, rank, doc_id, score) for one block of items, rows (item, term) in order of item."""
    item, term = block.column(0).to_numpy(), block.column(1).to_numpy().view(np.uint64)
    vocabulary, place = np.unique(term, return_inverse=True)
    counted = materialize(term_counts(docs, vocabulary), "term-counts")
    n_docs, n_terms = counted.select(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    counts = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # at most one row for each term of the block
    holders[counts.column(0).to_numpy()] = counts.column(1).to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in holders.tolist()], np.int64)

    vectors = impact_vectors(counted, weights, n_docs, max(n_terms, 1))
    vectors = materialize(vectors.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length")), "impact-vectors")
    queries = []
    for rows in np.split(place, np.flatnonzero(np.diff(item)) + 1):
        rows = rows[np.argsort(-weights[rows], kind="stable")]
        queries.append(Query(len(queries), rows, weights[rows]))

    def search(part: DataFrame) -> DataFrame:
        return part.mapInArrow(lambda batches: _search(queries, k, len(vocabulary), batches), "item int, doc_id long, score long")

    share = max(0.0, 1 - FIRST_BUCKET / max(vectors.count(), 1))
    longest = vectors.agg(F.percentile_approx("length", share)).first()[0] or 0.0
    for r in _best(search(vectors.where(F.col("length") >= longest)), k).where(F.col("rank") == k).collect():  # a row an item at most
        queries[r.item].least = r.score
    result = materialize(_best(search(vectors), k), "ranked")
    discard(counted, vectors)
    return result


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest scores above 0 for each item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by
    document id. Items without a matching document have no row. Null texts have
    no terms. Rows of ``items`` with one id are one item with the terms of all;
    each row of ``docs`` is a document, so a repeated row ranks again. Rows
    without an id are left out on both sides. Other columns are not read.
    """
    kind = items.schema["item_id"].dataType
    terms = items.where("item_id is not null").select("item_id", "text")
    terms = terms.mapInArrow(_item_terms, T.StructType([T.StructField("item_id", kind), T.StructField("term", T.LongType())])).distinct()
    terms = materialize(terms, "item-terms")
    docs = docs.where("doc_id is not null")
    n_blocks = math.ceil(terms.count() / BLOCK_TERMS)
    result = None
    for i in range(n_blocks):
        block = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == i)
        names = materialize(block.select("item_id").distinct().coalesce(1).orderBy("item_id").withColumn("item", F.monotonically_increasing_id().cast("int")), "item-names")
        rows = block.join(names, "item_id").select("item", "term").orderBy("item", "term").toArrow()  # about BLOCK_TERMS rows
        if len(rows):
            found = _ranked_block(docs, rows, k).join(names, "item").select("item_id", "rank", "doc_id", "score")
            result = found if result is None else result.unionByName(found)
    empty = T.StructType([T.StructField("item_id", kind), T.StructField("rank", T.IntegerType()), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    return docs.sparkSession.createDataFrame([], empty) if result is None else result
