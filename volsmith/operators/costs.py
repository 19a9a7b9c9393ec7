"""Trading costs: each print against the quote that stood when it printed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volsmith.keys import BUCKET, SEC
from volsmith.sources.tables import distinct_ticks


def standing_quotes(trade: DataFrame, book: DataFrame) -> DataFrame:
    """Every distinct print with the mid price and spread of its standing quote.

    That quote is the stock-bucket's latest book snapshot at or before the print's second;
    ``mid`` and ``spread`` are null without one. Snapshots and prints are laid in one time
    line per stock-bucket, quotes first within a second, and the last quote is carried
    forward, so matching needs one sort instead of a join on a range of seconds.
    """
    quote = F.struct(((F.col("bid_price1") + F.col("ask_price1")) / 2).alias("mid"), (F.col("ask_price1") - F.col("bid_price1")).alias("spread"))
    quotes = distinct_ticks(book).select(*BUCKET, SEC, F.lit(0).alias("kind"), quote.alias("quote"))
    prints = distinct_ticks(trade).select(*BUCKET, SEC, F.lit(1).alias("kind"), "price", "size")
    line = Window.partitionBy(*BUCKET).orderBy(SEC, "kind")
    both = quotes.unionByName(prints, allowMissingColumns=True)
    carried = both.withColumn("quote", F.last("quote", ignorenulls=True).over(line)).where(F.col("kind") == 1)
    return carried.select(*BUCKET, SEC, "price", "size", "quote.mid", "quote.spread")


def execution_cost(trade: DataFrame, book: DataFrame) -> DataFrame:
    """Size-weighted effective and quoted spread of each stock-bucket's prints.

    Both are relative to the mid price and cover prints whose standing quote has a mid
    above 0; they are null without such prints, or when the sizes sum to 0.
    """
    quoted = F.col("mid") > 0

    def weighted(x: Column) -> Column:
        counts = quoted & x.isNotNull()
        return F.try_divide(F.sum(F.when(counts, x * F.col("size"))), F.sum(F.when(counts, F.col("size"))))

    return standing_quotes(trade, book).groupBy(*BUCKET).agg(
        F.count(F.lit(1)).alias("prints"),
        F.count_if(quoted).alias("quoted_prints"),
        weighted(2 * F.abs(F.col("price") - F.col("mid")) / F.when(quoted, F.col("mid"))).alias("effective_spread"),
        weighted(F.col("spread") / F.when(quoted, F.col("mid"))).alias("quoted_spread"),
    )
