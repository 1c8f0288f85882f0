"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

#: Bins for each factor of e, from coarse to fine; values inside a finest bin are ranked one by one.
_BINS = (1_000, 1_000_000)


def group_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key, median`` with the exact median of the positive numbers in ``value``; of an even number, the mean of the middle two.

    Equal values are counted first. The middle is then narrowed down through
    finer and finer bins, each a sum over the cluster, so that no task ever
    sorts all values of a group, however many one group has. Null keys and
    values take no part.
    """
    counted = rows.where((F.col(value) > 0) & F.col(key).isNotNull()).groupBy(F.col(key).alias("key"), F.col(value).alias("value")).agg(F.count("*").alias("n"))
    bins = [F.floor(F.log("value") * b).alias(f"bin{i}") for i, b in enumerate(_BINS)]
    counted = materialize(counted.select("key", "value", "n", *bins), "counted-values")
    total = counted.groupBy("key").agg(F.sum("n").alias("n"))
    middle = total.select("key", F.explode(F.array_distinct(F.array(F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")))).alias("rank"))
    found = ["key"]
    for level in [*(f"bin{i}" for i in range(len(_BINS))), "value"]:
        here = counted if found == ["key"] else counted.join(middle.select(*found).distinct(), found, "left_semi")
        sums = here.groupBy(*found, level).agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy(*found).orderBy(level))
        placed = sums.select(*found, level, (upto - F.col("n")).alias("before"), upto.alias("upto"))
        middle = middle.join(placed, found).where("rank > before and rank <= upto").select(*found, level, (F.col("rank") - F.col("before")).alias("rank"))
        found = [*found, level]
    return middle.groupBy(F.col("key").alias(key)).agg(F.avg("value").alias("median"))
