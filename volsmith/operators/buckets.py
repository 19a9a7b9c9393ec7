"""Per stock-bucket aggregates of book and trade snapshots, in one pass each.

``book_bucket_stats`` and ``trade_bucket_stats`` compute every bucket-level value the
feature jobs use in a single ``groupBy(stock_id, time_id).agg``. A query selects the
columns it needs and Catalyst drops the rest, so each job pays only for its own
aggregates while sharing one shuffle of the tick table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volsmith.functions.aggregates import (
    energy,
    median_abs_deviation,
    quadpower_quarticity,
    realized_volatility,
    tendency,
    trend_columns,
    window_sum,
)
from volsmith.keys import BUCKET, SEC, WINDOWS
from volsmith.operators.ticks import book_snapshots, trade_snapshots
from volsmith.sources.tables import distinct_ticks

RV1 = "log_return1_realized_volatility"
RV2 = "log_return2_realized_volatility"
TRADE_RV = "trade_log_return_realized_volatility"

# Prints within this relative distance of the bucket mean count as equal to it: the
# mean's last bits depend on summation order, so a strict test would flip with the
# partitioning.
MEAN_TIE = 1e-12

MEAN_MAX_MEASURES = [
    "wap_balance",
    "price_spread",
    "price_spread2",
    "bid_spread",
    "ask_spread",
    "bid_ask_spread",
]


def _window_rv(r: str, window: Column) -> list[Column]:
    return [F.sqrt(F.coalesce(window_sum(F.col(r) * F.col(r), window, w), F.lit(0.0))) for w in range(WINDOWS)]


def _window_total(x: str, window: Column) -> list[Column]:
    return [F.coalesce(window_sum(F.col(x), window, w), F.lit(0)).cast("double") for w in range(WINDOWS)]


def book_bucket_stats(book: DataFrame, intercept_at: float = 3.0, deduplicated: bool = False) -> DataFrame:
    """All per-bucket book values, one row per stock-bucket with book rows.

    ``intercept_at`` is where the six-window volatility trend is evaluated: 3 in the
    simple feature set, 6 (the window end) in the main one.
    """
    d = book if deduplicated else distinct_ticks(book)
    s = book_snapshots(d)
    n = F.count(F.lit(1))
    win = F.col("window")
    aggs = [
        n.alias("ticks"),
        F.min(SEC).alias("offset"),
        realized_volatility("log_return1").alias("rv1"),
        realized_volatility("log_return2").alias("rv2"),
        F.avg("wap1").alias("wap1_mean"),
        F.avg("wap2").alias("wap2_mean"),
        quadpower_quarticity(
            F.col("wap1"), F.col("wap1_lag1"), F.col("wap1_lag2"), F.col("wap1_lag3"), n
        ).alias("wap1_realized_quadpower_quarticity"),
        quadpower_quarticity(
            F.col("wap2"), F.col("wap2_lag1"), F.col("wap2_lag2"), F.col("wap2_lag3"), n
        ).alias("wap2_realized_quadpower_quarticity"),
        F.size(F.collect_set("wap1")).cast("bigint").alias("wap1_count_unique"),
        F.size(F.collect_set("wap2")).cast("bigint").alias("wap2_count_unique"),
        F.coalesce(F.sum("log_return1"), F.lit(0.0)).alias("log_return1_sum"),
        F.min("log_return1").alias("log_return1_amin"),
        F.max("log_return1").alias("log_return1_amax"),
        F.coalesce(F.sum("log_return2"), F.lit(0.0)).alias("log_return2_sum"),
        F.coalesce(F.sum("total_volume"), F.lit(0)).alias("total_volume_sum"),
        F.avg("volume_imbalance").alias("volume_imbalance_mean"),
        F.count_if(F.col("wap1_diff") > 0).alias("up_ticks"),
        F.count_if(F.col("wap1_diff") < 0).alias("down_ticks"),
    ]
    for m in MEAN_MAX_MEASURES:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.max(m).alias(f"{m}_amax")]
    rv1_w = _window_rv("log_return1", win)
    rv2_w = _window_rv("log_return2", win)
    aggs += [c.alias(f"rv1_w{i}") for i, c in enumerate(rv1_w)]
    aggs += [c.alias(f"rv2_w{i}") for i, c in enumerate(rv2_w)]
    g = s.groupBy(*BUCKET).agg(*aggs)
    trends = trend_columns(RV1, [F.col(f"rv1_w{i}") for i in range(WINDOWS)], intercept_at)
    trends += trend_columns(RV2, [F.col(f"rv2_w{i}") for i in range(WINDOWS)], intercept_at)
    return g.select("*", *trends)


def trade_bucket_stats(
    trade: DataFrame,
    book_offsets: DataFrame,
    intercept_at: float = 3.0,
    deduplicated: bool = False,
) -> DataFrame:
    """All per-bucket trade values, one row per stock-bucket with prints.

    Prints are rebased by the book's first second of the same stock-bucket
    (``book_offsets``: stock_id, time_id, offset). Both inputs are partitioned by
    stock-bucket, so the join adds no shuffle of the trade table.
    """
    d = trade if deduplicated else distinct_ticks(trade)
    s = trade_snapshots(d, book_offsets)
    win = F.col("window")
    price = F.col("price")
    mean = F.col("price_bucket_mean")
    q = F.percentile(price, F.array(F.lit(0.25), F.lit(0.75)))
    aggs = [
        F.count(F.lit(1)).alias("prints"),
        realized_volatility("log_return").alias(TRADE_RV),
        F.min("amount").alias("trade_amount_amin"),
        energy(price).alias("trade_price_energy"),
        median_abs_deviation(price, mean).alias("trade_price_abs_diff"),
        (q[1] - q[0]).alias("trade_price_iqr"),
        F.count_if(price - mean > MEAN_TIE * F.abs(mean)).alias("above_mean"),
        F.count_if(mean - price > MEAN_TIE * F.abs(mean)).alias("below_mean"),
        tendency(price, F.col("price_lag1"), F.col("size")).alias("tendency"),
        F.sum("size").alias("size_sum"),
    ]
    aggs += [c.alias(f"rv_w{i}") for i, c in enumerate(_window_rv("log_return", win))]
    aggs += [c.alias(f"size_w{i}") for i, c in enumerate(_window_total("size", win))]
    aggs += [c.alias(f"oc_w{i}") for i, c in enumerate(_window_total("order_count", win))]
    g = s.groupBy(*BUCKET).agg(*aggs)
    trends = trend_columns(TRADE_RV, [F.col(f"rv_w{i}") for i in range(WINDOWS)], intercept_at)
    trends += trend_columns("trade_size_sum", [F.col(f"size_w{i}") for i in range(WINDOWS)], intercept_at)
    trends += trend_columns(
        "trade_order_count_sum", [F.col(f"oc_w{i}") for i in range(WINDOWS)], intercept_at
    )
    return g.select("*", *trends)
