"""Tell a text's language by how short each language's model would write it.

Prediction by partial matching: for every language, a tree of byte contexts
holds how often each byte followed. A byte costs what its longest known context
says; a byte that is new there costs an escape and then its price in the next
shorter context. Statistics are frozen after training, so the price of every
byte in every context is worked out once, and a text's exact code length is a
sum over table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.text import LOWER, slices

#: Bytes of context at most.
ORDER = 2
#: Documents of each language that training uses at most, the ones with the smallest hashed ids.
SAMPLE = 400
#: Bytes of text that are priced at once; each byte has a price in every language.
PRICED = 1 << 18
UNKNOWN = "und"


def folded(data: np.ndarray) -> np.ndarray:
    """Small letters for A-Z and the accented capitals of Latin-1."""
    out = LOWER[data]
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    out[accented] += 0x20
    return out


@dataclass(frozen=True)
class ContextTrees:
    """One tree of contexts for all languages, with each language's prices.

    ``symbol``: byte to column, the last column standing for a text's edge;
    ``follow[context, column]``: the longest known context after that byte;
    ``price[context, column, language]``: bits.
    """

    languages: list[str]
    symbol: np.ndarray
    follow: np.ndarray
    price: np.ndarray

    def code_lengths(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each row."""
        rows = len(at) - 1
        edge = self.follow.shape[1] - 1
        marks = np.full(len(data) + rows * ORDER, edge, np.int32)
        shift = ORDER * (np.repeat(np.arange(rows), np.diff(at)) + 1)
        marks[np.arange(len(data)) + shift] = self.symbol[folded(data)]
        context = np.zeros(len(marks) - ORDER if len(marks) else 0, np.int32)
        for back in range(ORDER):
            context = self.follow[context, marks[back : len(marks) - ORDER + back]]
        bits = self.price[context, marks[ORDER:]]
        total = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(bits, axis=0, dtype=float)])
        bounds = at + ORDER * np.arange(rows + 1)
        return total[np.minimum(bounds[1:], len(total) - 1)] - total[bounds[:-1]]  # edges cost nothing


def grow(counts: dict[str, dict[bytes, int]]) -> ContextTrees:
    """The trees of all languages from how often each run of ``ORDER + 1`` bytes occurs; 0 bytes before a text's start."""
    languages = sorted(counts)
    seen = sorted({b for grams in counts.values() for gram in grams for b in gram} - {0})
    column = {b: i for i, b in enumerate(seen)}
    other, edge = len(seen), len(seen) + 1  # bytes never met in training; the edge of a text
    symbol = np.full(256, other, np.int32)
    symbol[seen] = np.arange(len(seen))
    follows: dict[bytes, np.ndarray] = {b"": np.zeros((edge + 1, len(languages)))}
    for i, language in enumerate(languages):
        for gram, n in counts[language].items():
            if gram[-1]:
                for size in range(ORDER + 1):
                    context = gram[ORDER - size : ORDER]
                    if 0 not in context:
                        follows.setdefault(context, np.zeros((edge + 1, len(languages))))[column[gram[-1]], i] += n
    contexts = sorted(follows, key=lambda c: (len(c), c))
    number = {c: i for i, c in enumerate(contexts)}
    price = np.zeros((len(contexts), edge + 1, len(languages)), np.float32)
    follow = np.zeros((len(contexts), edge + 1), np.int32)
    for c, i in number.items():
        n = follows[c]
        total, distinct = n.sum(axis=0), (n > 0).sum(axis=0)
        shorter = price[number[c[1:]]] if c else np.full_like(price[0], 8.0)
        whole = np.maximum(total + distinct, 1)
        escape = np.where(total > 0, -np.log2(np.maximum(distinct, 1) / whole), 0)
        price[i] = np.where(n > 0, -np.log2(np.maximum(n, 1) / whole), escape + shorter)
        for b, at in column.items():
            after = (c + bytes([b]))[-ORDER:]
            while after not in number:
                after = after[1:]
            follow[i, at] = number[after]
    price[:, edge] = 0
    return ContextTrees(languages, symbol, follow, price)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``ORDER + 1`` bytes as numbers, and their counts."""
    found, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for _, data, at in slices(texts):
        own = folded(data).astype(np.uint32)
        gram = own.copy()
        place = np.arange(len(own)) - np.repeat(at[:-1], np.diff(at))
        for back in range(1, ORDER + 1):
            before = np.zeros(len(own), np.uint32)
            before[back:] = own[:-back] if back < len(own) else 0
            gram |= np.where(place >= back, before, 0).astype(np.uint32) << np.uint32(8 * back)
        distinct, n = np.unique(gram, return_counts=True)
        found.append(distinct)
        counts.append(n)
    return np.concatenate(found), np.concatenate(counts)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ContextTrees | None:
    """Context trees from up to ``SAMPLE`` whole documents of each language; None without any.

    Documents with a null language, id or text are left out.
    """
    known = docs.where(F.col(id_col).isNotNull() & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    first = Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col)
    # The sample's ids: its size depends on the number of languages alone.
    ids = known.select(id_col, lang_col).withColumn("__place", F.row_number().over(first)).where(F.col("__place") <= SAMPLE).select(F.col(id_col).alias("__id")).distinct()
    sample = known.select(id_col, text_col, F.col(lang_col).alias("__lang")).join(F.broadcast(ids), F.col(id_col) == F.col("__id")).select("__lang", text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch.column(0).unique():
                gram, n = _grams(batch.column(1).filter(pa.compute.equal(batch.column(0), language)))
                names = pa.array([language.as_py()] * len(gram), pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(gram.astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    counts: dict[str, dict[bytes, int]] = {}
    for row in sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect():
        counts.setdefault(row.lang, {})[row.gram.to_bytes(ORDER + 1, "big")] = row.n
    return grow(counts) if counts else None


def identify(docs: DataFrame, trees: ContextTrees | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language given the text, 0 to 1.

    Null texts and texts without a letter get ``und`` and 0, as do all texts
    without trees. Columns of these two names are replaced; all others stay.
    """
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    rest = docs.drop("lang_pred", "score")
    if trees is None:
        return rest.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(trees)  # its size depends on the languages, not on the corpus
    kept = rest.schema
    marked = rest.withColumn("__letters", F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array(own.languages, object)
        for batch in batches:
            bits = np.concatenate([np.zeros((0, len(names))), *(own.code_lengths(data, at) for _, data, at in slices(batch.column(text_col), PRICED))])
            best = bits.argmin(axis=1)
            sure = 1 / np.exp2(np.clip(bits.min(axis=1)[:, None] - bits, -1000, 0)).sum(axis=1)
            letters = batch.column("__letters").to_numpy(zero_copy_only=False)
            columns = [batch.column(n) for n in kept.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.where(letters, names[best], UNKNOWN), pa.string()), pa.array(np.where(letters, sure, 0.0))], names=[*kept.names, "lang_pred", "score"])

    return marked.mapInArrow(run, T.StructType([*kept, *added]))
