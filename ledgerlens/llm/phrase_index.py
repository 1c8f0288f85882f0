"""Find the passages of a test set in a corpus through a positional inverted index.

The index is a table of postings (word, document, position), kept for the words
of the test set. Each wanted phrase is looked up from its rarest word on: the
lists of its two rarest words, moved by their offsets, must meet at the same
start. Few places are left then, and all other words of the phrase are looked
up for these alone, in the postings of the documents that hold them.

Everything is DataFrame code; joins that reach a small side are broadcast only
when Spark measures it as small.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import discard, materialize

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOC = ["doc", "version"]


def words_of(text: Column) -> Column:
    """The text's words in order: runs of digits, letters and characters beyond ASCII, with A-Z lower-cased. Null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _document(id_col: str, text_col: str) -> list[Column]:
    """What tells documents apart: id and text, so that rows with the same id, or none, have answers of their own."""
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("doc"), F.xxhash64(text_col).alias("version")]


def positional_index(docs: DataFrame, words: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(word, doc, version, position) for every occurrence of the given words in whole texts.

    ``version`` is a hash of the text. A repeated row has its postings again.
    """
    placed = docs.select(*_document(id_col, text_col), F.posexplode(words_of(F.col(text_col))).alias("position", "word"))
    return placed.join(words.select("word"), "word", "left_semi").select("word", *_DOC, "position")


def phrases_of(items: DataFrame, n: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item_id, words) for every ``n`` consecutive words of each item; an item with fewer words, but not none, is one phrase."""
    split = items.select(F.col(id_col).alias("item_id"), words_of(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (n - 1), F.lit(1)))
    return split.select("item_id", "words", F.explode(starts).alias("start")).select("item_id", F.slice("words", F.col("start"), n).alias("words"))


def rarest_first(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase, terms): the words of each phrase with their offsets, those with the shortest lists first.

    ``phrases`` has (phrase, words). Phrases with a word that the index lacks can't occur and are left out.
    """
    lists = index.groupBy("word").agg(F.count("*").alias("n_found"))
    terms = phrases.select("phrase", F.size("words").alias("n_words"), F.posexplode("words").alias("offset", "word"))
    term = F.struct("n_found", "offset", "word")
    return terms.join(lists, "word").groupBy("phrase", "n_words").agg(F.sort_array(F.collect_list(term)).alias("terms")).where("size(terms) = n_words").drop("n_words")


def phrase_matches(index: DataFrame, ranked: DataFrame) -> DataFrame:
    """(phrase, doc, version, start, n_words) for every place where the words of a phrase follow one another.

    ``ranked`` comes from ``rarest_first``. ``index`` should be a written table, since it is read several times.
    """
    second = F.when(F.size("terms") > 1, F.col("terms")[1]).otherwise(F.col("terms")[0])
    rare = ranked.select("phrase", F.col("terms")[0].alias("first"), second.alias("second"))
    # Written on their own, these lists have a size that Spark can go by when it chooses a join.
    words = materialize(rare.select(F.explode(F.array("first.word", "second.word")).alias("word")).distinct(), "rare-words")
    short = materialize(index.join(words, "word", "left_semi"), "short-lists")
    starts = short.join(rare.select("phrase", "second", F.col("first.word").alias("word"), F.col("first.offset").alias("offset")), "word")
    starts = starts.select("phrase", *_DOC, (F.col("position") - F.col("offset")).alias("start"), "second").where("start >= 0")
    starts = starts.select("phrase", *_DOC, "start", (F.col("start") + F.col("second.offset")).alias("position"), F.col("second.word").alias("word"))
    met = materialize(starts.join(short, ["word", *_DOC, "position"], "left_semi").select("phrase", *_DOC, "start").distinct(), "phrase-starts")
    holders = materialize(met.select(*_DOC).distinct(), "phrase-holders")

    needed = met.join(ranked, "phrase").select("phrase", *_DOC, "start", F.size("terms").alias("n_words"), F.explode("terms").alias("term"))
    needed = needed.select("phrase", *_DOC, "start", "n_words", F.col("term.word").alias("word"), (F.col("start") + F.col("term.offset")).alias("position"))
    around = index.join(holders, _DOC, "left_semi")
    found = needed.join(around, ["word", *_DOC, "position"], "left_semi").groupBy("phrase", *_DOC, "start", "n_words").count()
    matches = materialize(found.where("count = n_words").drop("count"), "phrase-matches")
    discard(words, short, met, holders)
    return matches


def near_matches(index: DataFrame, ranked: DataFrame, within: int) -> DataFrame:
    """(phrase, doc, version) for each document that has all words of a phrase, in any order, among ``within`` consecutive words.

    A word that the phrase has twice is needed once. The search starts at the rarest word of each phrase.
    """
    words = ranked.select("phrase", F.array_distinct("terms.word").alias("words"))
    rarest = words.select("phrase", "words", F.col("words")[0].alias("word"))
    anchors = index.join(rarest, "word").select("phrase", *_DOC, F.col("position").alias("anchor"), F.size("words").alias("n_words"), F.explode("words").alias("word"))
    near = anchors.join(index, ["word", *_DOC]).where(F.abs(F.col("position") - F.col("anchor")) < within)
    places = near.groupBy("phrase", *_DOC, "anchor", "n_words").agg(F.collect_set(F.struct("position", "word")).alias("places"))
    # A span of places that begins at one of them and holds every word.
    spans = F.transform("places", lambda a: F.filter("places", lambda b: (b.position >= a.position) & (b.position < a.position + within)))
    whole = F.exists(spans, lambda span: F.size(F.array_distinct(span.word)) == F.col("n_words"))
    return places.where(F.size(F.array_distinct("places.word")) == F.col("n_words")).where(whole).select("phrase", *_DOC).distinct()


def contaminated_documents(docs: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """Per document (doc_id, text), how much of it stands in a test set of items (item_id, text).

    Returns doc_id, n_words, n_hit (words inside a passage of ``n`` words that
    an item has too) and items (ids as strings, sorted; empty if none), one row
    for each row of ``docs``. Ids may repeat or be null on both sides: rows of
    ``docs`` are looked at one by one; rows of ``items`` with one id are one
    item, and those without an id mark words but are not listed. Null and empty
    texts have no words. Other columns are not read.
    """
    windows = materialize(phrases_of(items, n), "test-windows")
    phrases = materialize(windows.select("words").distinct().withColumn("phrase", F.monotonically_increasing_id()), "test-phrases")
    words = materialize(phrases.select(F.explode("words").alias("word")).distinct(), "test-words")
    index = materialize(positional_index(docs, words), "positional-index")
    ranked = materialize(rarest_first(index, phrases), "ranked-phrases")
    matches = phrase_matches(index, ranked)

    end = F.col("start") + F.col("n_words")
    so_far = F.max(end).over(Window.partitionBy(*_DOC).orderBy("start", "n_words").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(end - F.greatest(F.col("start"), F.coalesce(so_far, F.lit(0))), F.lit(0))
    hit = matches.select(*_DOC, "start", "n_words").distinct().select(*_DOC, fresh.alias("fresh")).groupBy(*_DOC).agg(F.sum("fresh").alias("n_hit"))
    owners = windows.where("item_id is not null").join(phrases, "words").select("phrase", F.col("item_id").cast("string").alias("item")).distinct()
    named = matches.select(*_DOC, "phrase").distinct().join(owners, "phrase").groupBy(*_DOC).agg(F.array_sort(F.collect_set("item")).alias("items"))
    marks = materialize(hit.join(named, _DOC, "left"), "contaminated")
    discard(windows, phrases, words, index, ranked, matches)

    counted = docs.select("doc_id", *_document("doc_id", "text"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(marks, _DOC, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
