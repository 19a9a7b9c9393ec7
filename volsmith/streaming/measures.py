"""Measures of stock-buckets as streaming aggregates, right for ticks in any order and batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volsmith.functions.columns import safe_log, subwindow, wap
from volsmith.keys import BUCKET, SEC, TICK

WINDOW_KEY = [*BUCKET, "window"]


def bucket_volatility(book: DataFrame) -> DataFrame:
    """``rv`` of each stock-bucket, from the log prices of all its seconds so far.

    The state of a bucket is its set of (second, log price) pairs: repeats leave it as it is, late
    snapshots take their place in the order, and it is bounded by the seconds of a bucket.
    """
    tick = F.struct(F.col(SEC), safe_log(wap()).alias("price"))
    prices = F.transform(F.sort_array("ticks"), lambda t: t["price"])
    returns = F.zip_with(F.slice("prices", F.lit(2), F.size("prices")), "prices", lambda after, before: after - before)
    squares = F.aggregate(returns, F.lit(0.0), lambda total, r: total + F.coalesce(r * r, F.lit(0.0)))
    buckets = book.groupBy(*BUCKET).agg(F.collect_set(tick).alias("ticks"))
    return buckets.select(*BUCKET, prices.alias("prices")).select(*BUCKET, F.sqrt(squares).alias("rv"))


def trade_window_totals(trades: DataFrame) -> DataFrame:
    """Prints, size and order count of each stock, bucket and 100-second window so far."""
    prints = trades.dropDuplicates(TICK).select("*", subwindow(SEC).alias("window")).where(F.col("window").isNotNull())
    return prints.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("prints"),
        F.sum("size").alias("size_sum"),
        F.sum("order_count").alias("order_count_sum"),
    )
