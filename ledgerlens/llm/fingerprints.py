"""Fingerprints of documents that follow edit distance: which parts a text has, and in what order.

Order MinHash: parts of a text (pairs of neighbouring words) are numbered by
occurrence and hashed; those with the smallest hashes are chosen, put back into
text order and hashed together. A text with the same parts in another order gets
another fingerprint, unlike with plain MinHash. The hashes are dealt to bins, so
one pass gives all positions of the fingerprint. Built-in SQL functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Positions of a fingerprint, each of eight hex digits; a power of two.
BINS = 32
#: Parts hashed together at each position.
TOGETHER = 2
_PLACE = (1 << 24) - 1
_EMPTY = "0" * 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _hash(x: Column) -> Column:
    return F.shiftrightunsigned(x, 24)


def _bin(x: Column) -> Column:
    return F.shiftrightunsigned(x, 64 - (BINS.bit_length() - 1))


def _with_place(value: Column, place: Column) -> Column:
    """40 bits of a hash above 24 bits of a place in the text, so that numbers sort as needed."""
    return F.shiftleft(value, 24).bitwiseOR(place)


def _occurrence(found: Column, x: Column, i: Column) -> Column:
    """How many equal parts stand before the i-th of the sorted ones, by halving steps."""
    same = lambda back: (i >= back) & (_hash(F.get(found, i - back)) == _hash(x))
    steps = F.array(*(F.lit(1 << n) for n in range(20, -1, -1)))
    return F.when(same(F.lit(1)), F.aggregate(steps, F.lit(0), lambda r, step: F.when(same(r + step), r + step).otherwise(r))).otherwise(F.lit(0))


def fingerprint(text: Column) -> Column:
    """The text's fingerprint, ``8 * BINS`` hex digits; equal texts have equal ones.

    Words longer than eight characters count as several, so texts without
    spaces work too. Null and white space alone give zeros only.
    """
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S{1,8}"), F.lit(0)), lambda w: F.xxhash64(w))
    parts = _let(words, lambda w: F.sort_array(F.transform(w, lambda x, i: _with_place(F.xxhash64(x, F.get(w, i + 1)), i.cast("long").bitwiseAND(F.lit(_PLACE))))))
    numbered = _let(parts, lambda p: F.sort_array(F.transform(p, lambda x, i: _with_place(F.xxhash64(_hash(x), _occurrence(p, x, i)), x.bitwiseAND(F.lit(_PLACE))))))
    least = _let(numbered, lambda n: F.filter(n, lambda x, i: (i < TOGETHER) | (_bin(F.get(n, i - TOGETHER)) != _bin(x))))

    def position(chosen: Column, b: Column) -> Column:
        by_place = F.sort_array(F.transform(F.filter(chosen, lambda x: _bin(x) == b), lambda x: F.shiftleft(x.bitwiseAND(F.lit(_PLACE)), 40).bitwiseOR(_hash(x))))
        together = F.xxhash64(F.transform(by_place, lambda x: x.bitwiseAND(F.lit((1 << 40) - 1))))
        return _let(by_place, lambda p: F.when(F.size(p) == 0, F.lit(_EMPTY)).otherwise(F.lpad(F.hex(together.bitwiseAND(F.lit((1 << 32) - 1))), 8, "0")))

    bins = F.sequence(F.lit(0), F.lit(BINS - 1))
    return _let(least, lambda chosen: F.array_join(F.transform(bins, lambda b: position(chosen, b)), ""))


def likeness(one: Column, other: Column) -> Column:
    """Share of positions that agree, 0 to 1, among those that either fingerprint fills; two empty ones are alike."""
    pairs = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.struct(F.substr(one, i * 8 + 1, F.lit(8)).alias("a"), F.substr(other, i * 8 + 1, F.lit(8)).alias("b")))
    filled = F.filter(pairs, lambda p: (p.a != _EMPTY) | (p.b != _EMPTY))
    return _let(filled, lambda f: F.when(F.size(f) == 0, F.lit(1.0)).otherwise(F.size(F.filter(f, lambda p: p.a == p.b)) / F.size(f)))
