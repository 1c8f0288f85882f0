"""Score text quality with a logistic regression over hashed word n-grams.

Two views of every word are used: the word itself, and its outline, in which
runs of letters, capitals, digits and signs count as one character each. Single
words and neighbouring pairs of both views are hashed to weights. Training
follows the regularised leader (FTRL-proximal), one document at a time; a score
is the mean weight of the text's n-grams, so whole texts of any length are
scored in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.text import LOWER, prefix_hash, rows_of, slices, span_hash, words

#: Weights; n-grams are hashed to them.
WEIGHTS = 1 << 18
#: Labelled documents of each class that training uses at most, the ones with the smallest hashed ids.
SAMPLE = 3000
EPOCHS = 3
#: Learning rate, its damping, and the two penalties of FTRL-proximal.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-3, 1e-3
#: Mean n-gram values are small; this brings them to the size of the bias.
SCALE = 20.0

#: Outline classes: small letters and all bytes beyond ASCII, capitals, digits; other signs stand for themselves.
_OUTLINE = np.arange(256, dtype=np.uint8)
_OUTLINE[ord("a") : ord("z") + 1] = ord("a")
_OUTLINE[ord("A") : ord("Z") + 1] = ord("A")
_OUTLINE[ord("0") : ord("9") + 1] = ord("0")
_OUTLINE[128:] = ord("a")
_REPEATED = np.uint64(0x5DEECE66D)


def ngram_places(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the weights of all n-grams, four for each word, and each row's first one."""
    start, end, first = words(data, at)
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    plain = span_hash(prefix_hash(LOWER[data]), start, end)
    outline = _OUTLINE[data]
    new = np.ones(len(data), bool)
    new[1:] = outline[1:] != outline[:-1]
    new[start] = True
    place = np.concatenate([[0], np.cumsum(new)])
    shape = span_hash(prefix_hash(outline[new]), place[start], place[end])
    starts_row = np.zeros(len(start) + 1, bool)
    starts_row[first] = True
    out = np.empty((len(start), 4), np.uint64)
    for i, view in enumerate((plain, shape)):
        before = np.concatenate([[np.uint64(0)], view[:-1]])
        before[starts_row[:-1]] = 0
        pair = before * np.uint64(0x9E3779B97F4A7C15) + view
        if i == 0:
            pair[before == view] = _REPEATED  # the same word twice, whichever it is
        out[:, 2 * i], out[:, 2 * i + 1] = view, pair
    out = (out ^ (out >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + np.arange(4, dtype=np.uint64)
    return (out >> np.uint64(40)).astype(np.int64).ravel() % WEIGHTS, first * 4


def _examples(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, data, at in slices(texts):
        places, first = ngram_places(data, at)
        for a, b in zip(first[:-1], first[1:], strict=True):
            place, count = np.unique(places[a:b], return_counts=True)
            yield place, SCALE * count / max(1, b - a)


def fit(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights and, last, the bias."""
    z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)
    examples = [(np.append(place, WEIGHTS), np.append(value, 1.0)) for place, value in _examples(texts)]

    def weight(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= L1, 0, (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            place, value = examples[i]
            own = weight(place)
            slope = (1 / (1 + np.exp(-np.clip(own @ value, -35, 35))) - labels[i]) * value
            root = np.sqrt(n[place] + slope**2)
            z[place] += slope - (root - np.sqrt(n[place])) / ALPHA * own
            n[place] += slope**2
    return weight(slice(None))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> np.ndarray:
    """Weights learnt from up to ``SAMPLE`` documents of each label, 0 and 1, in one task.

    Labels that are null or have no document are left out; without any label
    all scores are one half.
    """
    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label")).where("__id is not null")
    chosen = [known.where(F.col("__label") == x).orderBy(F.xxhash64("__id"), "__id").limit(SAMPLE) for x in (0, 1)]
    # At most 2 * SAMPLE ids.
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen[0].union(chosen[1])), F.col(id_col) == F.col("__id"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=pa.schema([("id", pa.int64()), ("text", pa.large_string()), ("label", pa.int32())]))
        weights = fit(table.column("text"), table.column("label").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], names=["weights"])

    def same_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1).cast(pa.large_string()), batch.column(2)], names=["id", "text", "label"])

    ordered = sample.select(F.col("__id").cast("long").alias("id"), F.col(text_col).alias("text"), "__label").repartition(1).sortWithinPartitions("id", "__label", "text")
    found = ordered.mapInArrow(lambda batches: learn(same_types(batches)), "weights binary").collect()
    return np.frombuffer(found[0].weights) if found else np.zeros(WEIGHTS + 1)


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, 0 to 1: how likely the text is of label 1. Texts without words get the bias's score.

    A column named ``score`` is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # two megabytes, whatever the corpus
    schema = T.StructType([f for f in docs.schema if f.name != "score"] + [T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            out = []
            for _, data, at in slices(batch.column(text_col)):
                places, first = ngram_places(data, at)
                total = np.concatenate([[0], np.cumsum(own[places])])
                out.append(SCALE * (total[first[1:]] - total[first[:-1]]) / np.maximum(1, np.diff(first)) + own[WEIGHTS])
            logit = np.concatenate(out) if out else np.zeros(0)
            yield rows_of(batch, score=pa.array(1 / (1 + np.exp(-np.clip(logit, -35, 35)))))

    return docs.drop("score").mapInArrow(run, schema)
