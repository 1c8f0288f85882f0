"""Group the spellings of a corpus's words: words that differ by one letter, and the common one they stand for.

Every deletion and replacement of a letter is tried for every word, but almost
none leads to another word. Tasks therefore probe the edits, as hashes, in a
Bloom filter of the vocabulary: blocks of 512 bits, in one run of blocks for
each word length, so a probe touches a single cache line. Only the hits travel,
to a join with the vocabulary itself that removes the filter's mistakes.

An inserted letter is a deletion seen from the longer word, and a replacement
is tried in one direction only, so each pair of words comes up once.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import mix, powers
from ledgerlens.session import discard, materialize

#: Letters of words, once A-Z are lower-cased, in code-point order: a-z and U+00C0 to U+00FF.
LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint64)
_BETWEEN_WORDS = r"[^a-z\xC0-\xFF]+"

_LANES = 8
_WORDS_A_BLOCK = 32
#: The filter never gets more blocks than these (64 MB); a larger vocabulary only makes more probes hit by mistake.
MOST_BLOCKS = 1 << 20
_PLACES_AT_ONCE = 20_000
_WORDS_A_TASK = 20_000


def letter_runs(text: Column) -> Column:
    """The maximal runs of letters in a text, with A-Z lower-cased; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def common_words(docs: DataFrame, min_letters: int, min_count: int, text_col: str = "text") -> DataFrame:
    """(word, n): the words of whole texts with at least so many letters and occurrences."""
    found = docs.select(F.explode(letter_runs(F.col(text_col))).alias("word")).where(F.length("word") >= min_letters)
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class _Letters:
    """The code points of a batch of words end to end, with the hash of each word."""

    def __init__(self, column: pa.Array):
        self.words = column.to_pylist()
        self.length = np.array([len(w) for w in self.words], np.int64)
        self.points = np.frombuffer("".join(self.words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.starts = np.cumsum(self.length) - self.length
        self.owner = np.repeat(np.arange(len(self.words)), self.length)
        self.place = np.arange(len(self.points)) - self.starts[self.owner]
        most = int(self.length.max(initial=0))
        self.power, inverse = powers(max(most, 2))
        self.step_back = inverse[1]
        part = self.points * self.power[self.place]
        self.before = np.cumsum(part) - part
        self.total = np.add.reduceat(part, self.starts) if len(part) else np.zeros(0, np.uint64)
        self.before -= self.before[self.starts][self.owner] if len(part) else 0


def _bits(hashes: np.ndarray, first: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, within its length's run of blocks, and a value whose 6-bit parts name a bit in each lane."""
    spread = mix(hashes)
    return first + ((spread >> np.uint64(32)) * blocks >> np.uint64(32)), mix(spread)


def _lane(bits: np.ndarray, lane: int) -> np.ndarray:
    return (bits >> np.uint64(6 * lane)) & np.uint64(63)


class Shards:
    """Which blocks of the filter belong to each word length."""

    def __init__(self, words_by_length: dict[int, int]):
        share = min(1.0, MOST_BLOCKS * _WORDS_A_BLOCK / max(1, sum(words_by_length.values())))
        longest = max(words_by_length, default=0)
        self.blocks = np.zeros(longest + 2, np.uint64)
        for length, n in words_by_length.items():
            self.blocks[length] = math.ceil(n * share / _WORDS_A_BLOCK)
        self.first = np.cumsum(self.blocks) - self.blocks

    @property
    def size(self) -> int:
        return int(self.blocks.sum())


def bloom_filter(vocabulary: DataFrame, shards: Shards) -> np.ndarray:
    """The vocabulary's filter, a row of lanes for each block. Blocks are put together by the cluster."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = _Letters(batch.column(0))
            block, bits = _bits(letters.total, shards.first[letters.length], shards.blocks[letters.length])
            lanes = [np.left_shift(np.uint64(1), _lane(bits, i)).view(np.int64) for i in range(_LANES)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (block.view(np.int64), *lanes)], names=["block", *(f"lane{i}" for i in range(_LANES))])

    marks = vocabulary.select("word").mapInArrow(mark, "block long, " + ", ".join(f"lane{i} long" for i in range(_LANES)))
    blocks = marks.groupBy("block").agg(*(F.bit_or(f"lane{i}") for i in range(_LANES))).toArrow()  # MOST_BLOCKS rows at most
    bloom = np.zeros((shards.size, _LANES), np.uint64)
    if len(blocks):
        bloom[blocks.column(0).to_numpy()] = np.stack([blocks.column(1 + i).to_numpy().view(np.uint64) for i in range(_LANES)], axis=1)
    return bloom


def _probe(batches: Iterator[pa.RecordBatch], bloom: Broadcast, shards: Shards) -> Iterator[pa.RecordBatch]:
    """(word, other, other_n): edits of the words that may be words themselves, with the word they come from."""
    for batch in batches:
        letters = _Letters(batch.column(0))
        for begin in range(0, len(letters.points), _PLACES_AT_ONCE):
            at = np.arange(begin, min(begin + _PLACES_AT_ONCE, len(letters.points)))
            owner, place, point = letters.owner[at], letters.place[at], letters.points[at]
            power, total, length = letters.power[place], letters.total[owner], letters.length[owner]
            own = point * power
            # Of equal neighbours only the last one is deleted: the others give the same word.
            ends = place == length - 1
            follower = letters.points[np.minimum(at + 1, len(letters.points) - 1)]
            shorter = np.flatnonzero((ends | (follower != point)) & (shards.blocks[length - 1] > 0))
            before = letters.before[at]
            deleted = (before + (total - before - own) * letters.step_back)[shorter]
            row, letter = np.nonzero(LETTERS[None, :] > point[:, None])
            replaced = (total - own)[row] + LETTERS[letter] * power[row]

            source = np.concatenate([shorter, row])
            new = np.concatenate([np.zeros(len(shorter), np.uint64), LETTERS[letter]])
            sizes = length[source] - (new == 0)
            block, bits = _bits(np.concatenate([deleted, replaced]), shards.first[sizes], shards.blocks[sizes])
            hit = np.arange(len(source))
            for lane in range(_LANES):
                hit = hit[(bloom.value[block[hit], lane] >> _lane(bits[hit], lane)) & np.uint64(1) == 1]
            edits = []
            for i, cut, put in zip(owner[source[hit]].tolist(), place[source[hit]].tolist(), new[hit].tolist(), strict=True):
                word = letters.words[i]
                edits.append(word[:cut] + (chr(put) if put else "") + word[cut + 1 :])
            sources = pa.array(owner[source[hit]])
            yield pa.RecordBatch.from_arrays([pa.array(edits, pa.string()), batch.column(0).take(sources), batch.column(1).take(sources)], names=["word", "other", "other_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, other, other_n): each pair of words one inserted, deleted or replaced letter apart, once.

    ``vocabulary`` is a written table (word, n) of distinct words of ``LETTERS``.
    """
    spark = vocabulary.sparkSession
    lengths = {r[0]: r[1] for r in vocabulary.groupBy(F.length("word")).count().collect()}  # one row for each length
    shards = Shards(lengths)
    bloom = spark.sparkContext.broadcast(bloom_filter(vocabulary, shards))
    tasks = math.ceil(sum(lengths.values()) / _WORDS_A_TASK)
    edits = vocabulary.repartition(max(tasks, 1), "word").mapInArrow(lambda batches: _probe(batches, bloom, shards), "word string, other string, other_n long")
    return edits.join(vocabulary, "word").select("word", "n", "other", "other_n")


def spelling_groups(docs: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5, text_col: str = "text") -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each common word of the texts.

    ``n_near`` counts the words one letter away. ``form`` is the most frequent
    of them (of equal ones, the first in code-point order), if it is at least
    ``times`` as frequent as the word, else null. ``root`` is where forms lead
    in the end; a word without a form is its own root.

    Null and empty texts have no words, every row's words count, and an empty
    table gives no rows. Only the text column is read.
    """
    vocabulary = materialize(common_words(docs, min_letters, min_count, text_col), "vocabulary")
    pair = near_words(vocabulary)
    sides = F.array(F.struct("word", F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")).alias("near")), F.struct(F.col("other").alias("word"), F.struct((-F.col("n")).alias("n"), F.col("word").alias("word")).alias("near")))
    near = pair.select(F.explode(sides).alias("side")).select("side.*").groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    formed = F.col("near").isNotNull() & (-F.col("near.n") >= times * F.col("n"))
    words = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("near.word")).alias("form"), F.when(formed, -F.col("near.n")).alias("form_n")
    )
    words = materialize(words, "spellings")

    # Counts grow by a factor from form to form, which bounds the way to the root; each step doubles the way covered.
    most = words.agg(F.max("form_n")).first()[0] or 0
    leads = words.where("form is not null").select("word", F.col("form").alias("root"))
    steps = math.ceil(math.log2(max(1.0, math.log(max(most, 1), times) + 1)))
    for _ in range(steps):
        further = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        done, leads = leads, materialize(leads.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        discard(done)
    return words.join(leads, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
