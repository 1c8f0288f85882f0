"""Window functions over already aggregated report rows.

These run on report outputs (one row per bucket and series, or per
distribution label), never on raw sales rows, so even an unpartitioned
window sees at most a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalars import positive_growth
from ledgerlens.model import OTHER


def bucket_totals(trend: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``total``: the sum of all series of a bucket, ``Other`` included."""
    w = Window.partitionBy(*keys, "sort_key")
    return trend.withColumn("total", F.sum("value").over(w))


def total_growth(trend: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``growth`` of the bucket total against the preceding bucket.

    0 for the first bucket or when the preceding total is not positive.
    Buckets are ordered by ``sort_key``, never by their label.
    """
    totals = trend.select(*keys, "sort_key", "total").distinct()
    w = Window.partitionBy(*keys).orderBy("sort_key")
    prev = F.lag("total").over(w)
    growth = totals.withColumn("growth", positive_growth(F.col("total"), prev)).drop("total")
    return trend.join(growth, [*keys, "sort_key"], "left")


def series_growth(trend: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``series_growth`` of each series against its preceding bucket; null in the first."""
    w = Window.partitionBy(*keys, "dimension_value").orderBy("sort_key")
    prev = F.lag("value").over(w)
    return trend.withColumn(
        "series_growth",
        F.when(prev.isNull(), F.lit(None).cast("double")).otherwise(positive_growth(F.col("value"), prev)),
    )


def share_of_total(dist: DataFrame) -> DataFrame:
    """Adds ``share = 100 * value / total``; a null value counts 0, a zero total is taken as 1."""
    v = F.coalesce(F.col("value"), F.lit(0.0))
    total = F.sum(v).over(Window.partitionBy())
    safe = F.when(total == 0, F.lit(1.0)).otherwise(total)
    return dist.withColumn("share", F.lit(100.0) * v / safe)


def percent_of_max(dist: DataFrame) -> DataFrame:
    """Adds ``pct_of_max = 100 * value / max``, null when the largest value is 0."""
    v = F.coalesce(F.col("value"), F.lit(0.0))
    top = F.max(v).over(Window.partitionBy())
    return dist.withColumn("pct_of_max", F.when(top == 0, F.lit(None).cast("double")).otherwise(F.lit(100.0) * v / top))


def legend_rank(dist: DataFrame, top_n: int) -> DataFrame:
    """Named members by value then name, the first ``top_n`` of them, then ``Other`` last.

    ``Other`` is always present and appears once; an empty input gives just ``Other``.
    """
    named = dist.where(F.col("dimension_value") != F.lit(OTHER)).orderBy(
        F.col("value").desc_nulls_last(), F.col("dimension_value").asc_nulls_last()
    ).limit(max(int(top_n), 0))
    ranked = named.select(
        F.row_number().over(Window.orderBy(F.col("value").desc_nulls_last(), F.col("dimension_value").asc_nulls_last())).alias("legend_rank"),
        "dimension_value",
    )
    other = ranked.agg(F.count(F.lit(1)).alias("n")).select(
        (F.col("n") + 1).cast("int").alias("legend_rank"), F.lit(OTHER).alias("dimension_value")
    )
    return ranked.select(F.col("legend_rank").cast("int"), "dimension_value").unionByName(other)
