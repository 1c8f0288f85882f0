"""Printed values against a plain-Python rendering of the same rules."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.scalars import card_text, compact_number, growth_text, percent_text, quantity_text

VALUES = [None, 0.0, -0.3, 0.5, 999.4, 999.5, 1000.0, 1234.5, -4560.0, 999_999.0, 1_000_000.0,
          1_234_567.0, -9_876_543.21, 12_345.678, 1e12, -1e-9]


def two(x: float) -> str:
    return str(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def grouped(n: int) -> str:
    return f"{n:,}"


def compact_by_hand(v):
    if v is None:
        return "$0"
    a = abs(v)
    if a >= 1_000_000:
        body = two(a / 1_000_000) + "M"
    elif a >= 1_000:
        body = two(a / 1_000) + "K"
    else:
        body = grouped(math.floor(a + 0.5))
    return ("-" if v < 0 else "") + "$" + body


def quantity_by_hand(v):
    return "0" if v is None else grouped(math.floor(v + 0.5))


def percent_by_hand(v):
    if v is None:
        return None
    text = two(v)
    return ("0.00" if text == "-0.00" else text) + "%"


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame([(v,) for v in VALUES], "v double")


def test_compact_labels(frame):
    got = [r[0] for r in frame.select(compact_number("v")).collect()]
    assert got == [compact_by_hand(v) for v in VALUES]
    assert compact_by_hand(999_999.0) == "$1000.00K" and compact_by_hand(-0.3) == "-$0"


def test_quantities_round_half_up(frame):
    extra = [2.5, -2.5, -0.5, 18321.4]
    df = frame.sparkSession.createDataFrame([(v,) for v in VALUES + extra], "v double")
    got = [r[0] for r in df.select(quantity_text("v")).collect()]
    assert got == [quantity_by_hand(v) for v in VALUES + extra]
    assert quantity_by_hand(-2.5) == "-2"


def test_percent_text(frame):
    got = [r[0] for r in frame.select(percent_text(F.col("v"))).collect()]
    assert got == [percent_by_hand(v) for v in VALUES]


def test_printed_cards(spark):
    """Card figures and growth, worked out by hand."""
    rows = [("revenue", 1234567.0, 12.344), ("profit", -4560.0, 0.0), ("qty", 4560.0, -0.001), ("qty", -12.0, -7.5), ("margin", -6.4911, None), ("margin", 0.0, 1.0), ("revenue", None, 1234.5)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, metric string, value double, growth double").orderBy("i")
    got = [tuple(r) for r in df.select(card_text("metric", "value"), growth_text("growth")).collect()]
    assert got == [("$1.23M", "+12.34%"), ("-$4.56K", "+0.00%"), ("4.56K", "-0.00%"), ("-12", "-7.50%"), ("-6.49%", None), ("--", "+1.00%"), ("--", "+1234.50%")]
