"""Recovery of real prices from normalised book prices, and the scaled price panel.

Prices in a stock-bucket are divided by the bucket's start price, so one normalised
tick equals ``real_tick / start_price``. Inferring the normalised tick therefore
recovers the real price level: ``price = mid · real_tick / tick``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volsmith.functions.columns import bucket_order, bucket_whole
from volsmith.keys import BUCKET, BUCKET_SECONDS, SEC
from volsmith.operators.align import stock_grid
from volsmith.sources.tables import distinct_ticks

REAL_TICK = 0.01
TICK_SERIES = ["ask_price1", "ask_price2", "bid_price1", "bid_price2"]
EDGE_SECONDS = 60


def _nonzero_abs(x: Column) -> Column:
    a = F.abs(x)
    return F.when(a != 0, a)


def _tick_aggregates(order_col: str) -> list[Column]:
    """Smallest non-zero step of the four series laid end to end, as one aggregate.

    Steps inside each series come from ``*_step`` columns (first differences in time
    order); the three seams join the last element of one series to the first of the
    next, found with ``max_by`` / ``min_by`` on the time column.
    """
    inner = [F.min(f"{c}_step") for c in TICK_SERIES]
    seams = []
    for left, right in zip(TICK_SERIES, TICK_SERIES[1:]):
        seams.append(_nonzero_abs(F.min_by(right, order_col) - F.max_by(left, order_col)))
    return [F.least(*inner, *seams).alias("tick")]


def _with_steps(df: DataFrame, order) -> DataFrame:
    return df.select("*", *[_nonzero_abs(F.col(c) - F.lag(c).over(order)).alias(f"{c}_step") for c in TICK_SERIES])


def tick_size(book: DataFrame) -> DataFrame:
    """Normalised tick of every stock-bucket with book rows (null when nothing moves)."""
    d = _with_steps(distinct_ticks(book), bucket_order())
    return d.groupBy(*BUCKET).agg(*_tick_aggregates(SEC))


def price_edges(book: DataFrame, real_tick: float = REAL_TICK) -> DataFrame:
    """Real price at the first and last snapshot, for every book stock × book bucket."""
    d = _with_steps(distinct_ticks(book), bucket_order())
    mid = (F.col("ask_price1") + F.col("bid_price1")) / 2.0
    g = d.groupBy(*BUCKET).agg(
        *_tick_aggregates(SEC), F.min_by(mid, F.col(SEC)).alias("first_mid"), F.max_by(mid, F.col(SEC)).alias("last_mid")
    )
    scale = F.try_divide(F.lit(real_tick), F.col("tick"))
    g = g.select(*BUCKET, (F.col("first_mid") * scale).alias("start_price"), (F.col("last_mid") * scale).alias("end_price"))
    grid = stock_grid(book, book)
    return grid.join(g, BUCKET, "left").select(*BUCKET, "start_price", "end_price")


def price_grid(book: DataFrame, real_tick: float = REAL_TICK) -> DataFrame:
    """Real start (first 60 s), average (600 s) and end (last 60 s) price of each bucket.

    Equivalent to filling the book onto a 600-second grid and averaging the mid price,
    but each snapshot is weighted by the seconds it covers instead of being expanded.
    """
    d = distinct_ticks(book)
    r = d.select("*", (F.col(SEC) - F.min(SEC).over(bucket_whole())).alias("rebased"))
    r = r.where(F.col("rebased") < BUCKET_SECONDS)
    r = _with_steps(r, bucket_order())
    r = r.select("*", F.lead("rebased", 1, BUCKET_SECONDS).over(bucket_order()).alias("until"))
    mid = (F.col("ask_price1") + F.col("bid_price1")) / 2.0

    def covered(lo: int, hi: int) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("until"), F.lit(hi)) - F.greatest(F.col("rebased"), F.lit(lo)))

    last = BUCKET_SECONDS - EDGE_SECONDS
    g = r.groupBy(*BUCKET).agg(
        *_tick_aggregates("rebased"),
        (F.sum(mid * covered(0, EDGE_SECONDS)) / EDGE_SECONDS).alias("start_mid"),
        (F.sum(mid * covered(0, BUCKET_SECONDS)) / BUCKET_SECONDS).alias("avg_mid"),
        (F.sum(mid * covered(last, BUCKET_SECONDS)) / EDGE_SECONDS).alias("end_mid"),
    )
    scale = F.try_divide(F.lit(real_tick), F.col("tick"))
    return g.select(
        *BUCKET,
        (F.col("start_mid") * scale).alias("start_price"),
        (F.col("avg_mid") * scale).alias("avg_price"),
        (F.col("end_mid") * scale).alias("end_price"),
    )


def scaled_panel(book: DataFrame, real_tick: float = REAL_TICK) -> DataFrame:
    """Stocks priced in every bucket, each scaled to [0, 1] over its three price series."""
    prices = price_grid(book, real_tick)
    universe = book.select("time_id").distinct().count()
    priced = prices.where(F.col("start_price").isNotNull() & F.col("avg_price").isNotNull() & F.col("end_price").isNotNull())
    per_stock = priced.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.least("start_price", "avg_price", "end_price")).alias("lo"),
        F.max(F.greatest("start_price", "avg_price", "end_price")).alias("hi"),
    )
    kept = per_stock.where(F.col("n") == F.lit(universe)).select("stock_id", "lo", "hi")
    j = priced.join(kept, "stock_id")

    def unit(c: str) -> Column:
        return F.try_divide(F.col(c) - F.col("lo"), F.col("hi") - F.col("lo")).alias(c.replace("_price", ""))

    return j.select(*BUCKET, unit("start_price"), unit("avg_price"), unit("end_price"))


def panel_vectors(panel: DataFrame) -> DataFrame:
    """One row per bucket with the kept stocks' start, avg and end values in stock order."""
    g = panel.groupBy("time_id").agg(F.array_sort(F.collect_list(F.struct("stock_id", "start", "avg", "end"))).alias("cells"))
    return g.select(
        "time_id",
        F.transform("cells", lambda c: c["start"]).alias("start_vec"),
        F.transform("cells", lambda c: c["avg"]).alias("avg_vec"),
        F.transform("cells", lambda c: c["end"]).alias("end_vec"),
    )
