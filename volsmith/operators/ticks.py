"""Per-snapshot derived columns of the book and trade tables.

The frames built here are lazy: each adds every column a consumer may want, and
Catalyst prunes the window and projection expressions a query does not reference.
Inputs must already be repeat-free and partitioned by stock-bucket
(``sources.distinct_ticks``), so the windows below add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volsmith.functions.columns import (
    bucket_order,
    bucket_whole,
    log_return,
    relative_spread,
    subwindow,
    wap,
)
from volsmith.keys import SEC


def book_measures(book: DataFrame) -> DataFrame:
    """Add weighted prices, spreads and volumes to each book snapshot."""
    bid_spread = F.col("bid_price1") - F.col("bid_price2")
    ask_spread = F.col("ask_price1") - F.col("ask_price2")
    return book.select(
        "*",
        wap(1).alias("wap1"),
        wap(2).alias("wap2"),
        F.abs(wap(1) - wap(2)).alias("wap_balance"),
        relative_spread(1).alias("price_spread"),
        relative_spread(2).alias("price_spread2"),
        bid_spread.alias("bid_spread"),
        ask_spread.alias("ask_spread"),
        F.abs(bid_spread - ask_spread).alias("bid_ask_spread"),
        (F.col("bid_size1") + F.col("ask_size1") + F.col("bid_size2") + F.col("ask_size2")).alias(
            "total_volume"
        ),
        F.abs(
            F.col("ask_size1") + F.col("ask_size2") - F.col("bid_size1") - F.col("bid_size2")
        ).alias("volume_imbalance"),
    )


def book_snapshots(book: DataFrame) -> DataFrame:
    """Measures plus the ordered-window columns of each snapshot.

    Adds ``log_return1/2`` (against the previous snapshot in second order), the three
    lags of ``wap1``/``wap2`` used by quarticity, the first difference of ``wap1``, the
    bucket's first book second ``offset`` and the sub-window of the rebased second.
    """
    w = bucket_order()
    m = book_measures(book)
    offset = F.min(SEC).over(bucket_whole())
    cols = [
        "*",
        log_return("wap1", w).alias("log_return1"),
        log_return("wap2", w).alias("log_return2"),
        (F.col("wap1") - F.lag("wap1").over(w)).alias("wap1_diff"),
        offset.alias("offset"),
        subwindow(F.col(SEC) - offset).alias("window"),
    ]
    for c in ("wap1", "wap2"):
        cols += [F.lag(c, i).over(w).alias(f"{c}_lag{i}") for i in (1, 2, 3)]
    return m.select(*cols)


def trade_snapshots(trade: DataFrame, book_offsets: DataFrame | None = None) -> DataFrame:
    """Per-print derived columns of the trade table.

    ``amount`` is price·size and ``log_return`` the log price change since the previous
    print. With ``book_offsets`` (one row per stock-bucket with its first book second as
    ``offset``), prints are rebased by the book's offset, never their own, and assigned
    to sub-windows; a print without book rows has a null offset and no window.
    """
    w = bucket_order()
    t = trade
    if book_offsets is not None:
        t = t.join(book_offsets.select("stock_id", "time_id", "offset"), ["stock_id", "time_id"], "left")
    cols = [
        "*",
        (F.col("price") * F.col("size")).alias("amount"),
        log_return("price", w).alias("log_return"),
        F.lag("price").over(w).alias("price_lag1"),
        F.avg("price").over(bucket_whole()).alias("price_bucket_mean"),
    ]
    if book_offsets is not None:
        cols += [
            (F.col(SEC) - F.col("offset")).alias("rebased_second"),
            subwindow(F.col(SEC) - F.col("offset")).alias("window"),
        ]
    return t.select(*cols)
