"""Cleaning the sales folder before anyone reports on it: spellings, re-delivered rows, undated rows, mistyped amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.model import DIMENSIONS
from ledgerlens.operators.quantiles import group_medians
from ledgerlens.plans.loads import drop_relanded_copies
from ledgerlens.session import materialize
from ledgerlens.sources.sales import sale_day, scan_sales
from ledgerlens.streaming.state import VersionedTable

_PART, _MONTH = "part", "sale_month"
SALES, SET_ASIDE = "sales", "set_aside"


def member_key(value: Column) -> Column:
    """What makes two spellings one member: the text without outer spaces, in lower case."""
    return F.lower(F.trim(value))


def respellings(raw: DataFrame) -> DataFrame:
    """``column, value, spelling`` for each stored value that is not its member's most frequent spelling.

    Spellings are counted over all rows; ties go to the first in code-point
    order. Only members spelt in several ways have rows here.
    """
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("column"), F.col(d).alias("value")) for d in DIMENSIONS]))
    counts = raw.select(values.alias("v")).select("v.*").where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count("*").alias("n"))
    counts = materialize(counts.withColumn("member", member_key(F.col("value"))), "spelling-counts")
    common = counts.groupBy("column", "member").agg(F.min(F.struct((-F.col("n")).alias("n"), "value")).alias("best"), F.count("*").alias("spellings"))
    found = counts.join(common.where("spellings > 1"), ["column", "member"])
    return found.select("column", "value", F.col("best.value").alias("spelling")).where("value <> spelling")


def one_spelling(raw: DataFrame) -> DataFrame:
    """The sales rows with every member in its most frequent spelling."""
    changes = materialize(respellings(raw), "respellings")
    out = raw
    for d in DIMENSIONS:
        own = changes.where(F.col("column") == d).select(F.col("value").alias(d), F.col("spelling").alias("_spelling"))
        out = out.join(own, d, "left").withColumn(d, F.coalesce("_spelling", d)).drop("_spelling")
    return out.select(*raw.columns)


def undated(date: str = "date") -> Column:
    """Rows without a usable date: none at all, or the first day of the epoch, which stands for a missing one."""
    return F.col(date).isNull() | (sale_day(date) == F.lit("1970-01-01").cast("date"))


def parted_clean_sales(raw: DataFrame) -> DataFrame:
    """The clean sales with their part and month, rows of neighbouring days together.

    Copies of a sale have the same date. Rows are therefore moved once, by
    ranges of dates, both to find copies and to write few files for each month.
    """
    clean = drop_relanded_copies(one_spelling(raw).repartitionByRange("date"))
    return clean.withColumn(_PART, F.when(undated(), SET_ASIDE).otherwise(SALES)).withColumn(_MONTH, F.date_format("date", "yyyy-MM"))


def write_clean_sales(raw: DataFrame, folder: str) -> None:
    """Write a clean copy of the sales under ``folder``: one spelling a member, no re-delivered copies, undated rows set aside.

    A run writes a new version, with a folder for each month of sales and one
    part for the rows set aside. It takes the place of the version before as a
    whole once it is complete; a run that fails leaves that one in use.
    """
    table = VersionedTable(raw.sparkSession, folder)
    newest = table.latest()
    table.write(parted_clean_sales(raw), 0 if newest is None else newest + 1, partition_by=(_PART, _MONTH))


def read_clean_sales(spark: SparkSession, folder: str, part: str = SALES) -> DataFrame:
    """The newest clean copy under ``folder``, or with ``SET_ASIDE`` the rows it leaves out."""
    table = VersionedTable(spark, folder)
    newest = table.latest()
    if newest is None:
        raise ValueError(f"no clean sales under {folder}")
    whole = table.read(newest)
    if whole.where(F.col(_PART) == part).isEmpty():
        return whole.drop(_PART, _MONTH).limit(0)
    return scan_sales(spark, f"{table.path(newest)}/{_PART}={part}")


def suspect_amounts(raw: DataFrame, factor: float = 100) -> DataFrame:
    """Sale lines whose unit price is at least ``factor`` times the usual one of their item, over the whole history.

    The usual price is the exact median over the item's lines with an amount
    and a quantity; ``excess`` is what the line's amount has beyond it.
    """
    priced = raw.where("item_name is not null and amount_usd <> 0 and qty <> 0").withColumn("unit_price", F.abs(F.col("amount_usd") / F.col("qty")))
    usual = group_medians(priced, "item_name", "unit_price").withColumnRenamed("median", "usual_price")
    found = priced.join(usual, "item_name").where(F.col("unit_price") >= factor * F.col("usual_price"))
    excess = F.col("amount_usd") - F.col("qty") * F.col("usual_price")
    return found.select("date", "counterparty", "item_name", "amount_usd", "qty", "source_file", "unit_price", "usual_price", excess.alias("excess"))
