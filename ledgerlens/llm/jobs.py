"""The corpus operators applied to a folder of tables, each ``<folder>/<name>.parquet``.

Every function takes (spark, tables folder) and returns the full result for the
whole table, with digests in the place of texts so that results stay small.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import language, quality
from ledgerlens.llm.bpe import encode_texts, ranks_file
from ledgerlens.llm.chat import format_conversations, read_conversations
from ledgerlens.llm.line_dedup import apply_keep_bitmaps, line_keep_bitmaps
from ledgerlens.llm.lexical_search import ranked_documents
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.phrase_index import contaminated_documents
from ledgerlens.llm.repeated_passages import remove_repeats
from ledgerlens.llm.top_vectors import nearest_vectors, whole_components

#: Ends each document in a packed sequence.
END_ID = 2


def vocabulary(spark: SparkSession, name: str) -> bytes:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return ranks_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shared_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, those dropped because ten documents or more have them, and the rest's digest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.withColumn("n_lines", F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + F.lit(1).cast("long"))
    kept = apply_keep_bitmaps(counted, line_keep_bitmaps(docs, min_docs=10))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut and packed into training sequences of 1024 tokens, with each piece's place and checksum."""
    return pack_documents(table(spark, tables_dir, "documents"), vocabulary(spark, "byte_bpe_50k.json"), END_ID)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids and the bytes they decode to, as digests."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, vocabulary(spark, "byte_bpe_50k.tiktoken"), packed=True, decoded=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", whole_components(F.col("embedding")).alias("vector"))
    return nearest_vectors(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back: digests of the turns and of all text under the loss mask."""
    formatted = format_conversations(turns)
    whole = F.concat_ws("", F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))))
    return read_conversations(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _id_remainder(parts: int) -> Column:
    """Deals documents to folds by their id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learnt from four fifths of the labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(_id_remainder(5) != 0)
    scored = quality.score(docs, quality.train(docs, labels))
    return scored.select("doc_id", (_id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from two thirds of the documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs.drop("lang"), language.train(docs.where(_id_remainder(3) != 1)))
    return found.select("doc_id", (_id_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies: at least 90 % of all three-word shingles in common."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"), percent=90, n=3)


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 bytes or more that an earlier one has, as a digest."""
    return remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that stand in a passage of ten words from the benchmark, and the items they come from."""
    found = contaminated_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), n=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def ranked_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their terms."""
    return ranked_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=10)
