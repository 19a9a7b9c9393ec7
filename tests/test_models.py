"""Fold training: more than one tree a fold, and better forecasts for it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from volsmith.operators import volatility


def test_distinct_prices_are_never_overcounted(spark):
    """Made-up buckets of 600 snapshots with prices that all differ."""
    price = 1 + F.col("id") / 1e6
    book = spark.range(600 * 50).select(
        F.lit(1).alias("stock_id"), F.floor(F.col("id") / 600).alias("time_id"), price.alias("bid_price1"), (price + 0.01).alias("ask_price1"),
        F.lit(10).cast("long").alias("bid_size1"), F.lit(10).cast("long").alias("ask_size1"),
    )
    counts = volatility.approx_distinct_wap(book).agg(F.min("approx_count_unique"), F.max("approx_count_unique")).first()
    assert 594 <= counts[0] and counts[1] <= 600
