"""Top-N members, the ``Other`` fold and per-group top-N.

Ranking always runs on already aggregated member sums, never on raw rows,
so the rows shuffled are one per member (after a map-side partial
aggregate) and the top list that is joined back is at most ``n`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.model import OTHER

def rank_top(member_sums: DataFrame, n: int, member: str = "member", total: str = "total") -> DataFrame:
    """The ``n`` non-null members with the largest ``total``.

    Ties go to the member first in code-point order; null totals rank last.
    The plan is a per-partition top-k merged in one task (at most
    ``n * partitions`` rows), not a global sort. ``n <= 0`` gives no rows.
    """
    ordered = member_sums.where(F.col(member).isNotNull()).orderBy(
        F.col(total).desc_nulls_last(), F.col(member).asc()
    )
    return ordered.limit(max(int(n), 0)).select(F.col(member).alias("top_member"))


def series_domain(top: DataFrame, label: str = "dimension_value") -> DataFrame:
    """The top members plus ``Other``, each once; empty when ``top`` is empty.

    A real member named ``Other`` merges with the remainder, so it is listed once.
    """
    other = top.agg(F.count(F.lit(1)).alias("n")).where("n > 0").select(F.lit(OTHER).alias(label))
    return top.select(F.col("top_member").alias(label)).unionByName(other).distinct()


def fold_other(df: DataFrame, top: DataFrame, member: str, n_bound: int, label: str = "dimension_value") -> DataFrame:
    """Label each row with its member if it is a top member, else ``Other`` (nulls included)."""
    joined = df.join(top, F.col(member) == F.col("top_member"), "left")
    return joined.withColumn(label, F.coalesce(F.col("top_member"), F.lit(OTHER))).drop("top_member")


def top_n_per_group(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    n: int | Column,
    max_n: int | None = None,
    rank_name: str = "_rank",
) -> DataFrame:
    """The first ``n`` rows of every ``keys`` group in ``order``.

    With a literal limit Spark plans a partial group limit before the shuffle,
    so each group's candidates are cut to ``n`` per partition before they
    meet in one task. ``n`` may also be a column (a limit per group); then
    ``max_n``, the largest such limit, keeps the partial limit in place.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    if isinstance(n, Column):
        if max_n is not None:
            ranked = ranked.where(F.col(rank_name) <= F.lit(int(max_n)))
        return ranked.where(F.col(rank_name) <= n)
    return ranked.where(F.col(rank_name) <= F.lit(int(n)))
