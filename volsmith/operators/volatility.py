"""Bucket-level volatility queries built on the shared book and trade aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volsmith.functions.columns import wap
from volsmith.keys import BUCKET, WINDOWS
from volsmith.operators.align import book_offsets
from volsmith.operators.buckets import RV1, RV2, book_bucket_stats, trade_bucket_stats
from volsmith.sources.tables import distinct_ticks


def realized_volatility(book: DataFrame) -> DataFrame:
    """``rv`` of ``wap1`` log returns and the snapshot count of each stock-bucket."""
    g = book_bucket_stats(book)
    return g.select(*BUCKET, F.col("rv1").alias("rv"), F.col("ticks"))


def quarticity(book: DataFrame) -> DataFrame:
    g = book_bucket_stats(book)
    return g.select(*BUCKET, F.col("ticks").alias("n"), F.col("wap1_realized_quadpower_quarticity").alias("rqq"))


def distinct_wap_counts(book: DataFrame) -> DataFrame:
    g = book_bucket_stats(book)
    return g.select(*BUCKET, "wap1_count_unique", "wap2_count_unique")


def direction_counts(book: DataFrame) -> DataFrame:
    g = book_bucket_stats(book)
    return g.select(*BUCKET, "up_ticks", "down_ticks")


def subwindow_volatility(book: DataFrame) -> DataFrame:
    """Six rows per stock-bucket: ``rv1``/``rv2`` of each 100-second window."""
    g = book_bucket_stats(book)
    rows = F.array(
        *[
            F.struct(F.lit(w).alias("window"), F.col(f"rv1_w{w}").alias("rv1"), F.col(f"rv2_w{w}").alias("rv2"))
            for w in range(WINDOWS)
        ]
    )
    return g.select(*BUCKET, F.inline(rows))


def volatility_trends(book: DataFrame, intercept_at: float = 3.0) -> DataFrame:
    g = book_bucket_stats(book, intercept_at)
    cols = [f"{p}_{k}" for p in (RV1, RV2) for k in ("intercept", "slope", "error")]
    return g.select(*BUCKET, *cols)


def trade_flow_trends(trade: DataFrame, book: DataFrame, intercept_at: float = 3.0) -> DataFrame:
    """Trends of window size and order-count totals; zeros without book rows."""
    offsets = book_offsets(book)
    t = trade_bucket_stats(trade, offsets, intercept_at)
    cols = [f"{p}_{k}" for p in ("trade_size_sum", "trade_order_count_sum") for k in ("intercept", "slope", "error")]
    return t.select(*BUCKET, *cols)


def price_distribution(trade: DataFrame) -> DataFrame:
    t = trade_bucket_stats(trade, _no_offsets(trade))
    return t.select(
        *BUCKET,
        F.col("trade_price_energy").alias("price_energy"),
        F.col("trade_price_abs_diff").alias("price_abs_diff"),
        F.col("trade_price_iqr").alias("price_iqr"),
        "above_mean",
        "below_mean",
    )


def price_tendency(trade: DataFrame) -> DataFrame:
    t = trade_bucket_stats(trade, _no_offsets(trade))
    return t.select(*BUCKET, "tendency")


def _no_offsets(trade: DataFrame) -> DataFrame:
    """An empty offsets frame, for trade values that need no rebasing."""
    return trade.select(*BUCKET, F.lit(None).cast("int").alias("offset")).where(F.lit(False))


def grouped_median(df: DataFrame, key: str, x: str, accuracy: int = 100_000) -> DataFrame:
    """Exact median of ``x`` per ``key`` without holding a whole group in one task.

    ``percentile_approx`` (rank error at most n/accuracy) gives values just below and
    just above the middle rank, so the bracket between them contains both middle
    values. A second pass counts the values below the bracket and collects only those
    inside it (about 6·n/accuracy per group), and the middle values are picked by rank.
    An even count averages the two middle values.
    """
    margin = 2.0 / accuracy
    lo_p, hi_p = max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)
    v = df.select(key, F.col(x).alias("_x")).where(F.col("_x").isNotNull())
    bounds = v.groupBy(key).agg(F.percentile_approx("_x", [lo_p, hi_p], accuracy).alias("_b"))
    j = v.join(bounds, key)
    lo, hi = F.col("_b")[0], F.col("_b")[1]
    g = j.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("_x") < lo).alias("_below"),
        F.array_sort(F.collect_list(F.when((F.col("_x") >= lo) & (F.col("_x") <= hi), F.col("_x")))).alias("_in"),
    )
    r1 = F.floor((F.col("_n") - 1) / 2) - F.col("_below")
    r2 = F.ceil((F.col("_n") - 1) / 2) - F.col("_below")
    mid = (F.element_at("_in", (r1 + 1).cast("int")) + F.element_at("_in", (r2 + 1).cast("int"))) / 2.0
    return g.select(key, mid.alias(f"{x}_median"))


def stock_profile(book: DataFrame) -> DataFrame:
    """Per stock: count, mean, sample std, extremes and median of bucket ``rv``.

    A stock's group grows with the number of buckets, so the median comes from
    ``grouped_median`` rather than an aggregate that buffers the whole group.
    """
    rv = realized_volatility(book).persist()
    stats = rv.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.avg("rv").alias("rv_mean"),
        F.stddev_samp("rv").alias("rv_std"),
        F.min("rv").alias("rv_min"),
        F.max("rv").alias("rv_max"),
    )
    return stats.join(grouped_median(rv, "stock_id", "rv"), "stock_id").select(
        "stock_id", "buckets", "rv_mean", "rv_std", "rv_min", "rv_max", "rv_median"
    )


def market_volatility(book: DataFrame) -> DataFrame:
    """Per bucket: statistics of ``rv`` across the stocks traded in it."""
    rv = realized_volatility(book)
    return rv.groupBy("time_id").agg(
        F.count(F.lit(1)).alias("stocks"),
        F.avg("rv").alias("rv_mean"),
        F.stddev_samp("rv").alias("rv_std"),
        F.min("rv").alias("rv_min"),
        F.max("rv").alias("rv_max"),
    )


def approx_price_quartiles(trade: DataFrame, accuracy: int = 10000) -> DataFrame:
    """First and third price quartile per stock-bucket from a bounded-memory sketch.

    ``percentile_approx`` keeps a quantile summary of relative rank error
    ``1/accuracy`` per group, so memory stays fixed however many prints a bucket has,
    and every result is a value of the bucket.
    """
    d = distinct_ticks(trade)
    q = F.percentile_approx("price", [0.25, 0.75], accuracy)
    g = d.groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("prints"), q.alias("q"))
    return g.select(
        *BUCKET, "prints", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q75"), (F.col("q")[1] - F.col("q")[0]).alias("price_iqr")
    )


def approx_distinct_wap(book: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct ``wap1`` values per stock-bucket from an HLL sketch.

    The sketch (``hll_sketch_agg`` over the 64-bit hash of each value) holds its
    coupons exactly for up to about 2^lg_k / 11 values, more than a bucket has seconds,
    and switches to a fixed 2^lg_k-register array beyond that, so memory per group is bounded and sketches can be merged.
    Nulls are skipped and repeated rows add nothing.
    """
    h = F.when(wap(1).isNotNull(), F.xxhash64(wap(1)))
    g = book.groupBy(*BUCKET).agg(F.hll_sketch_agg(h, lg_k).alias("sketch"))
    return g.select(*BUCKET, F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_count_unique"))


__all__ = [
    "realized_volatility",
    "quarticity",
    "distinct_wap_counts",
    "direction_counts",
    "subwindow_volatility",
    "volatility_trends",
    "trade_flow_trends",
    "price_distribution",
    "price_tendency",
    "stock_profile",
    "market_volatility",
    "approx_price_quartiles",
    "approx_distinct_wap",
]


def liquidity_profile(book: DataFrame, trade: DataFrame) -> DataFrame:
    """Per stock: how busy and how tight its book is, and how often it trades.

    Built from the per-bucket aggregates, so each tick table is shuffled once and the
    per-stock step only moves bucket rows.
    """
    b = book_bucket_stats(book).select(*BUCKET, "ticks", "price_spread_mean", "total_volume_sum")
    t = trade_bucket_stats(trade, _no_offsets(trade)).select(*BUCKET, "prints")
    j = b.join(t, BUCKET, "left")
    return j.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.avg("ticks").alias("ticks_per_bucket"),
        F.avg("price_spread_mean").alias("spread_mean"),
        F.avg("total_volume_sum").alias("volume_per_bucket"),
        (F.count("prints") / F.count(F.lit(1))).alias("traded_share"),
        F.avg("prints").alias("prints_per_traded_bucket"),
    )
