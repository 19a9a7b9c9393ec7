"""Per stock-bucket feature blocks and the cross-stock statistics of a bucket.

Two presets mirror the two model variants: ``simple`` (trends evaluated at i = 3) and
``main`` (more book and trade values, trends evaluated at the window end, i = 6).
Feature blocks are attached to a key table (labels or forecast requests) with left
joins, so a keyed row without ticks keeps its row with the no-data values: null
aggregates, zero trends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volsmith.keys import BUCKET
from volsmith.operators.align import book_offsets
from volsmith.operators.buckets import RV1, RV2, TRADE_RV, book_bucket_stats, trade_bucket_stats
from volsmith.sources.tables import distinct_ticks

TREND_PARTS = ("intercept", "slope", "error")


def _trend(prefix: str) -> list[str]:
    return [f"{prefix}_{p}" for p in TREND_PARTS]


@dataclass(frozen=True)
class Preset:
    """Column sets and trend evaluation point of one feature variant."""

    name: str
    intercept_at: float
    book_values: tuple[str, ...]
    book_trends: tuple[str, ...]
    trade_values: tuple[str, ...]
    trade_zero_fill: tuple[str, ...]
    trade_trends: tuple[str, ...]

    @property
    def book_columns(self) -> list[str]:
        return [*self.book_values, *self.book_trends]

    @property
    def trade_columns(self) -> list[str]:
        return [*self.trade_values, *self.trade_trends]


SIMPLE = Preset(
    name="simple",
    intercept_at=3.0,
    book_values=(
        "wap1_realized_quadpower_quarticity",
        "wap1_count_unique",
        "wap2_count_unique",
        "log_return1_sum",
        "log_return1_amin",
        "log_return1_amax",
        "log_return2_sum",
        "price_spread_mean",
        "price_spread_amax",
        "price_spread2_mean",
        "price_spread2_amax",
        "total_volume_sum",
    ),
    book_trends=(*_trend(RV1), *_trend(RV2)),
    trade_values=("trade_price_energy", "trade_price_abs_diff", TRADE_RV),
    trade_zero_fill=(),
    trade_trends=(*_trend("trade_size_sum"), *_trend("trade_order_count_sum")),
)

MAIN = Preset(
    name="main",
    intercept_at=6.0,
    book_values=(
        "wap1_mean",
        "wap1_realized_quadpower_quarticity",
        "wap1_count_unique",
        "wap2_mean",
        "wap2_realized_quadpower_quarticity",
        "wap2_count_unique",
        "log_return1_sum",
        "log_return1_amin",
        "log_return1_amax",
        "log_return2_sum",
        "wap_balance_mean",
        "wap_balance_amax",
        "price_spread_mean",
        "price_spread_amax",
        "price_spread2_mean",
        "price_spread2_amax",
        "bid_spread_mean",
        "bid_spread_amax",
        "ask_spread_mean",
        "ask_spread_amax",
        "bid_ask_spread_mean",
        "bid_ask_spread_amax",
        "total_volume_sum",
        "volume_imbalance_mean",
    ),
    book_trends=(*_trend(RV1), *_trend(RV2)),
    trade_values=("trade_amount_amin", "trade_price_abs_diff", "trade_price_energy", "trade_price_iqr"),
    trade_zero_fill=("trade_amount_amin", "trade_price_iqr"),
    trade_trends=(*_trend(TRADE_RV), *_trend("trade_order_count_sum"), *_trend("trade_size_sum")),
)

# The five per-row values summarised across the stocks of each bucket.
CROSS_SECTION_COLUMNS = [*_trend(RV1), "trade_order_count_sum_intercept", "trade_order_count_sum_slope"]
CROSS_SECTION_STATS = ("mean", "std", "max", "min")

# Trend columns the simple table leaves out.
SIMPLE_DROPPED = ("trade_size_sum_slope", "trade_size_sum_error")


@dataclass
class BucketBlocks:
    """Per stock-bucket book and trade values of one split, built from one scan each."""

    book: DataFrame
    trade: DataFrame


def bucket_blocks(book: DataFrame, trade: DataFrame, preset: Preset) -> BucketBlocks:
    """Book and trade aggregates of every stock-bucket with ticks."""
    b = book_bucket_stats(distinct_ticks(book), preset.intercept_at, deduplicated=True)
    offsets = book_offsets(book)
    t = trade_bucket_stats(distinct_ticks(trade), offsets, preset.intercept_at, deduplicated=True)
    return BucketBlocks(b.select(*BUCKET, *preset.book_columns), t.select(*BUCKET, *preset.trade_columns))


def attach_book(keys: DataFrame, blocks: BucketBlocks, preset: Preset) -> DataFrame:
    """Book features for every key row; zero trends where the pair has no book rows."""
    j = keys.join(blocks.book, BUCKET, "left")
    trends = set(preset.book_trends)
    cols = [F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in trends else F.col(c) for c in preset.book_columns]
    return j.select(*[c for c in keys.columns], *cols)


def attach_trade(keys: DataFrame, blocks: BucketBlocks, preset: Preset) -> DataFrame:
    """Trade features for every key row; zero trends (and zero fills) without prints."""
    j = keys.join(blocks.trade, BUCKET, "left")
    zero = set(preset.trade_trends) | set(preset.trade_zero_fill)
    cols = [F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in zero else F.col(c) for c in preset.trade_columns]
    return j.select(*[c for c in keys.columns], *cols)


def attach_blocks(keys: DataFrame, blocks: BucketBlocks, preset: Preset) -> DataFrame:
    """Book then trade features on every key row, in one pass of left joins."""
    j = keys.join(blocks.book, BUCKET, "left").join(blocks.trade, BUCKET, "left")
    zero = set(preset.book_trends) | set(preset.trade_trends) | set(preset.trade_zero_fill)
    cols = [
        F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in zero else F.col(c)
        for c in [*preset.book_columns, *preset.trade_columns]
    ]
    return j.select(*keys.columns, *cols)


def cross_section_columns(values: list[str]) -> list[str]:
    return [f"{c}_{s}_time" for c in values for s in CROSS_SECTION_STATS]


def with_cross_section(df: DataFrame, values: list[str] | None = None) -> DataFrame:
    """Add mean, sample std, max and min across the rows of each ``time_id``.

    A window over ``time_id`` needs one shuffle of the keyed rows and no join back; a
    bucket holds one row per listed stock, so no window partition is large.
    """
    values = values or CROSS_SECTION_COLUMNS
    w = Window.partitionBy("time_id")
    stats = []
    for c in values:
        stats += [
            F.avg(c).over(w).alias(f"{c}_mean_time"),
            F.stddev_samp(c).over(w).alias(f"{c}_std_time"),
            F.max(c).over(w).alias(f"{c}_max_time"),
            F.min(c).over(w).alias(f"{c}_min_time"),
        ]
    return df.select("*", *stats)


def cross_section_table(df: DataFrame, values: list[str] | None = None) -> DataFrame:
    """One row per ``time_id`` with the cross-stock statistics of ``values``."""
    values = values or CROSS_SECTION_COLUMNS
    aggs = []
    for c in values:
        aggs += [
            F.avg(c).alias(f"{c}_mean_time"),
            F.stddev_samp(c).alias(f"{c}_std_time"),
            F.max(c).alias(f"{c}_max_time"),
            F.min(c).alias(f"{c}_min_time"),
        ]
    return df.groupBy("time_id").agg(*aggs)


def simple_feature_columns() -> list[str]:
    trade = [c for c in SIMPLE.trade_columns if c not in SIMPLE_DROPPED]
    return [*SIMPLE.book_columns, *trade, *cross_section_columns(CROSS_SECTION_COLUMNS)]


def simple_feature_table(keys: DataFrame, book: DataFrame, trade: DataFrame) -> DataFrame:
    """The 45 simple features on every key row (labels or forecast requests).

    ``keys`` holds ``stock_id``, ``time_id`` and any pass-through columns (``target``,
    ``row_id``). The cross-section statistics cover the key rows of each bucket.
    """
    blocks = bucket_blocks(book, trade, SIMPLE)
    f = attach_blocks(keys, blocks, SIMPLE)
    f = with_cross_section(f)
    return f.select(*keys.columns, *simple_feature_columns())
