"""Search semantics on made-up member names: case, wildcards and a literal backslash."""

from ledgerlens.operators.filters import search_predicate, search_predicate_column
from pyspark.sql import functions as F

# Made-up member names for the test.
NAMES = ["Crème Brûlée", "CRÈME", "a\\b", "ab", "50% off", "5_0", "x_y", None, "Kitchenware ", "kitchenware"]


def matches(spark, search):
    df = spark.createDataFrame([(n,) for n in NAMES], "v string")
    lit = sorted(r[0] for r in df.where(search_predicate("v", search)).collect())
    col = sorted(r[0] for r in df.where(search_predicate_column(F.col("v"), F.lit(search))).collect())
    assert lit == col
    return lit


def test_case_is_ignored_unicode_included(spark):
    assert matches(spark, "crème") == ["CRÈME", "Crème Brûlée"]


def test_backslash_is_literal(spark):
    assert matches(spark, "a\\b") == ["a\\b"]


def test_percent_and_underscore_are_wildcards(spark):
    assert matches(spark, "5%f") == ["50% off"]
    assert matches(spark, "x_y") == ["x_y"]
    assert matches(spark, "5_") == ["50% off", "5_0"]


def test_white_space_counts_and_nulls_never_match(spark):
    assert matches(spark, "ware ") == ["Kitchenware "]
    assert None not in matches(spark, "")
