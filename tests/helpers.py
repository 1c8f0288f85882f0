"""Small hand-built sales tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

SALES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("counterparty", T.StringType()),
        T.StructField("groupclient", T.StringType()),
        T.StructField("product_country", T.StringType()),
        T.StructField("country_group", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("amount_usd", T.DoubleType()),
        T.StructField("profit_usd", T.DoubleType()),
        T.StructField("margin_pct", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)


def sale(
    day,
    category,
    item,
    amount,
    profit,
    margin,
    qty,
    *,
    source="year=2024/month=09/drop-a.parquet",
    landed=dt.datetime(2024, 9, 1, 8, 0),
    type_="Sale",
    counterparty="Acme",
    country="Germany",
):
    d = None if day is None else (day if isinstance(day, dt.datetime) else dt.datetime.combine(day, dt.time()))
    return (
        d, type_, category, "EUR", counterparty, "Retail", country, "EU", item, "P", amount, profit, margin, qty,
        source, landed,
    )


def sales_frame(spark: SparkSession, rows):
    return spark.createDataFrame(rows, SALES_SCHEMA)


# Made-up sales lines: one day outside the six-month window, the clamped first
# day, the split day, an apostrophe, a null member and a real member named Other.
EDGE_ROWS = [
    sale(dt.date(2024, 2, 28), "A", "a1", 1000.0, 100.0, 10.0, 9.0),
    sale(dt.date(2024, 2, 29), "A", "a1", 100.0, -50.0, -50.0, 1.0),
    sale(dt.date(2024, 5, 31), "B", "b1", 100.0, 10.0, 10.0, 2.0),
    sale(dt.date(2024, 6, 1), "A", "a2", 300.0, 30.0, 10.0, 3.0),
    sale(dt.date(2024, 6, 2), "O'Neil", "o1", 100.0, 50.0, 50.0, 1.0),
    sale(dt.date(2024, 6, 3), None, "n1", 50.0, 0.0, 0.0, 1.0),
    sale(dt.date(2024, 8, 31), "Other", "x1", 150.0, 30.0, 20.0, 2.0),
]
