"""Jobs over per-snapshot and per-bucket tick values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from volsmith.keys import TICK
from volsmith.operators import align, costs, volatility
from volsmith.operators.comovement import return_correlations
from volsmith.operators.ticks import book_snapshots, book_measures, trade_snapshots
from volsmith.sources.tables import distinct_ticks, read_book, read_trade


def tick_measures(spark: SparkSession, root: str) -> DataFrame:
    """Weighted prices, spreads and volumes of every distinct book snapshot."""
    m = book_measures(distinct_ticks(read_book(spark, root)))
    return m.select(
        *TICK,
        "wap1",
        "wap2",
        "wap_balance",
        "price_spread",
        "price_spread2",
        "bid_spread",
        "ask_spread",
        "bid_ask_spread",
        "total_volume",
        "volume_imbalance",
    )


def tick_log_returns(spark: SparkSession, root: str) -> DataFrame:
    s = book_snapshots(distinct_ticks(read_book(spark, root)))
    return s.select(*TICK, "log_return1", "log_return2")


def trade_tick_returns(spark: SparkSession, root: str) -> DataFrame:
    s = trade_snapshots(distinct_ticks(read_trade(spark, root)))
    return s.select(*TICK, "amount", "log_return")


def bucket_realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Realized volatility of each stock-bucket of the training book."""
    return volatility.realized_volatility(read_book(spark, root))


def wap_quarticity(spark: SparkSession, root: str) -> DataFrame:
    return volatility.quarticity(read_book(spark, root))


def wap_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return volatility.distinct_wap_counts(read_book(spark, root))


def tick_direction_counts(spark: SparkSession, root: str) -> DataFrame:
    return volatility.direction_counts(read_book(spark, root))


def price_distribution_stats(spark: SparkSession, root: str) -> DataFrame:
    return volatility.price_distribution(read_trade(spark, root))


def price_tendency(spark: SparkSession, root: str) -> DataFrame:
    return volatility.price_tendency(read_trade(spark, root))


def subwindow_rv(spark: SparkSession, root: str) -> DataFrame:
    return volatility.subwindow_volatility(read_book(spark, root))


def subwindow_trends(spark: SparkSession, root: str) -> DataFrame:
    return volatility.volatility_trends(read_book(spark, root), intercept_at=3.0)


def trade_subwindow_trends(spark: SparkSession, root: str) -> DataFrame:
    return volatility.trade_flow_trends(read_trade(spark, root), read_book(spark, root), intercept_at=3.0)


def stock_volatility_profile(spark: SparkSession, root: str) -> DataFrame:
    return volatility.stock_profile(read_book(spark, root))


def stock_volatility_profile_by_split(spark: SparkSession, root: str) -> DataFrame:
    """The volatility profile of each stock over training and over test buckets, side by side."""
    splits = [volatility.stock_profile(read_book(spark, root, s)).select(F.lit(s).alias("split"), "*") for s in ("train", "test")]
    return splits[0].unionByName(splits[1])


def bucket_cross_section_rv(spark: SparkSession, root: str) -> DataFrame:
    return volatility.market_volatility(read_book(spark, root))


def approx_trade_price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return volatility.approx_price_quartiles(read_trade(spark, root))


def approx_wap_distinct(spark: SparkSession, root: str) -> DataFrame:
    return volatility.approx_distinct_wap(read_book(spark, root))


def bucket_offset_rebase(spark: SparkSession, root: str) -> DataFrame:
    return align.rebase_offsets(read_book(spark, root), read_trade(spark, root))


def second_grid_fill(spark: SparkSession, root: str) -> DataFrame:
    return align.fill_second_grid(read_book(spark, root))


def trade_execution_cost(spark: SparkSession, root: str) -> DataFrame:
    """What trading cost in each stock-bucket, relative to the mid price at each print."""
    return costs.execution_cost(read_trade(spark, root), read_book(spark, root))


def stock_liquidity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per stock: snapshots per bucket, mean relative spread, volume and trading share."""
    return volatility.liquidity_profile(read_book(spark, root), read_trade(spark, root))


def stock_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each pair of stocks moves together inside the training buckets."""
    return return_correlations(read_book(spark, root))
