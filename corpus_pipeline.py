"""From raw documents to packed training sequences, in five stages.

Each stage reads the documents that the one before kept and returns documents
again, the last one the places of their pieces in training sequences. Stages
are written to the shared checkpoint folder, so a lost executor costs at most
the stage it was working on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import jobs, language
from ledgerlens.llm.line_dedup import apply_keep_bitmaps, line_keep_bitmaps
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.repeated_passages import remove_repeats
from ledgerlens.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without any letter; documents without a language get the one they are in.

    If no document has both a language and a text, there is nothing to learn
    languages from: those without one keep null.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    trees = language.train(docs)
    if trees is None:
        return lettered
    return language.identify(lettered, trees).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The documents with a shortened text, without those of which nothing is left."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).where(F.length(F.btrim("text", F.lit(" \t\r\n"))) > 0).select(columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of lines that ten documents or more have."""
    kept = apply_keep_bitmaps(docs, line_keep_bitmaps(docs, min_docs=10, keep_first=True))
    return _with_text(kept, F.col("text"), docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of all five-word shingles, and all without an id."""
    groups = near_duplicate_groups(docs, percent=80, n=5)
    first = groups.where("component_id = doc_id").select("doc_id").distinct()
    return docs.join(first.hint("merge"), "doc_id").select(docs.columns).union(docs.where("doc_id is null"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that an earlier document has."""
    return _with_text(remove_repeats(docs, whole_characters=True), F.col("kept").cast("string"), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return pack_documents(docs, jobs.vocabulary(spark, "byte_bpe_50k.json"), jobs.END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("lines", without_boilerplate),
    ("near copies", without_near_copies),
    ("passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
