"""Drop lines that many documents share, such as boilerplate, by per-document keep bitmaps.

The corpus is shuffled as hashes only. The result of the search is one small
compressed bitmap for each document that loses lines, not text; applying it is
a join on the document id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.repeats import shared_keys

_STRIPPED = " \t\n\x0b\x0c\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer ASCII white space, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(_STRIPPED)), _CAPITALS, _CAPITALS.lower())


def line_keep_bitmaps(docs: DataFrame, min_docs: int = 10, keep_first: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_dropped, bitmap) for each document that loses lines found in ``min_docs`` documents or more.

    ``bitmap`` is zlib-compressed, one bit a line in order, 1 for a line to
    keep; lines beyond its end and documents without a row keep everything.
    With ``keep_first`` the first occurrence, by id and position, stays.

    Blank lines are never dropped. Rows with a null id take no part; null and
    empty texts are one blank line. Rows that share an id are one document: a
    mark at a line number holds for each of them. Other columns are not read.
    """
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.posexplode(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)).alias("item", "line")
    )
    keys = lines.withColumn("line", line_key(F.col("line"))).where(F.length("line") > 0)
    hashed = keys.select(F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key2"), "doc", F.col("item").cast("long").alias("item"))
    shared = shared_keys(hashed, min_docs, "shared-lines")
    if keep_first:
        first = shared.where("doc = first_doc").groupBy("key", "key2").agg(F.min("item").alias("first_item"))
        shared = (
            shared.where("doc = first_doc")
            .join(first, ["key", "key2"])
            .where("item > first_item")
            .select("doc", "item")
            .unionByName(shared.where("doc > first_doc").select("doc", "item"))
        )
    dropped = shared.groupBy(F.col("doc").alias(id_col)).agg(F.collect_set("item").alias("lines"))
    return dropped.mapInArrow(_bitmaps, T.StructType([T.StructField(id_col, T.LongType()), T.StructField("n_dropped", T.LongType()), T.StructField("bitmap", T.BinaryType())]))


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps, counts = [], []
        for lines in batch.column(1):
            dropped = np.asarray(lines.values)
            keep = np.ones(int(dropped.max()) // 8 * 8 + 8, np.uint8)  # whole bytes, so that no padding reads as dropped
            keep[dropped] = 0
            counts.append(len(dropped))
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(maps, pa.binary())], names=[*batch.schema.names[:1], "n_dropped", "bitmap"])


def kept_lines(text: str | None, bitmap: bytes | None) -> str | None:
    """The text without the lines whose bit is 0; lines beyond the bitmap stay."""
    if bitmap is None:
        return text
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    return "\n".join(x for i, x in enumerate((text or "").split("\n")) if i >= len(keep) or keep[i])


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the kept lines in the text column; all other columns and rows stay.

    The columns ``n_dropped`` (0 if none) and nothing else are added; a column
    of that name in ``docs`` is replaced.
    """
    marks = bitmaps.select(F.col(id_col).alias("__marked"), F.col("n_dropped").alias("__dropped"), F.col("bitmap").alias("__bitmap"))
    joined = docs.drop("n_dropped").join(marks.hint("merge"), F.col(id_col) == F.col("__marked"), "left").drop("__marked")
    schema = T.StructType([f for f in docs.drop("n_dropped").schema if f.name != text_col] + [T.StructField(text_col, T.StringType()), T.StructField("n_dropped", T.LongType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {n: batch.column(n) for n in batch.schema.names}
            text, bitmap, dropped = columns.pop(text_col), columns.pop("__bitmap"), columns.pop("__dropped")
            hit = np.flatnonzero(bitmap.is_valid().to_numpy(zero_copy_only=False))
            if len(hit):
                mask = np.zeros(len(text), bool)
                mask[hit] = True
                new = pa.array([kept_lines(text[i].as_py(), bitmap[i].as_py()) for i in hit.tolist()], text.type)
                text = pa.compute.replace_with_mask(text, pa.array(mask), new)
            yield pa.RecordBatch.from_arrays([*columns.values(), text, dropped.fill_null(0)], names=[*columns, text_col, "n_dropped"])

    return joined.mapInArrow(apply, schema)
