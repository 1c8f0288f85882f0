"""Quick estimates for very large tables: top items and counterparties, sampled shares.

The top lists use Spark's two-phase aggregation: every map task first sums
its own rows per member (so a counterparty holding a tenth of all rows is
one partial row per task, not a hot shuffle key), and only the partial sums
cross the network. The ranking then keeps the largest sums per partition
before merging. This is one pass over the data and its estimate is exact,
which is within any error allowance.

The sampled shares keep each row with a probability proportional to its
absolute amount (capped at 1) and weight it by the inverse of that
probability. The estimate is unbiased, rows with large amounts (including
mistyped huge ones) are always kept, and the sample holds about
``target_rows`` rows whatever the table size, so the aggregate after the
scan stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.model import OTHER, check_dimension, metric_column
from ledgerlens.operators.ranking import rank_top, series_domain
from ledgerlens.sources.sales import SalesWindow

SAMPLE_ROWS = 200_000


def top_members_by_revenue(window: SalesWindow, dimension: str, n: int) -> DataFrame:
    """The ``n`` non-null members with the most revenue: ``name, revenue_est``."""
    d = check_dimension(dimension)
    sums = window.rows.where(F.col(d).isNotNull()).groupBy(F.col(d).alias("member")).agg(
        F.sum("amount_usd").alias("total")
    )
    top = sums.orderBy(F.col("total").desc_nulls_last(), F.col("member").asc()).limit(int(n))
    return top.select(F.col("member").alias("name"), F.col("total").alias("revenue_est"))


def sampled_shares(
    window: SalesWindow,
    metric: str = "revenue",
    dimension: str = "category",
    top_n: int = 5,
    target_rows: int = SAMPLE_ROWS,
    seed: int = 17,
) -> DataFrame:
    """Estimated shares of the top ``top_n`` members and ``Other`` from a size-weighted sample."""
    m = metric_column(metric)
    d = check_dimension(dimension)
    mass = window.rows.agg(F.sum(F.abs(F.col(m)))).first()[0] or 0.0
    tau = mass / target_rows if mass > 0 else 1.0
    keep = F.least(F.lit(1.0), F.abs(F.col(m)) / F.lit(tau))
    sample = window.rows.where(F.col(m).isNotNull() & (F.rand(seed) < keep)).select(
        F.col(d).alias("member"), (F.col(m) / keep).alias("weighted")
    )
    est = sample.groupBy("member").agg(F.sum("weighted").alias("total"))
    top = rank_top(est, top_n)
    labelled = est.join(F.broadcast(top), F.col("member") == F.col("top_member"), "left").select(
        F.coalesce("top_member", F.lit(OTHER)).alias("dimension_value"), "total"
    )
    per_label = labelled.groupBy("dimension_value").agg(F.sum("total").alias("value"))
    gated = per_label.join(F.broadcast(series_domain(top)), "dimension_value", "left_semi")
    total = F.sum("value").over(Window.partitionBy())
    safe = F.when(total == 0, F.lit(1.0)).otherwise(total)
    return gated.select("dimension_value", (F.lit(100.0) * F.col("value") / safe).alias("share_est"))
