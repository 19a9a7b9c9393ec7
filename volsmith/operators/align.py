"""Alignment of ticks in time: offsets, the filled second grid and the bucket universe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volsmith.functions.columns import bucket_order, bucket_whole
from volsmith.keys import BOOK_VALUES, BUCKET, BUCKET_SECONDS, SEC, TICK
from volsmith.sources.tables import distinct_ticks


def book_offsets(book: DataFrame) -> DataFrame:
    """First book second of each stock-bucket: ``(stock_id, time_id, offset)``.

    A minimum ignores repeated rows, so this needs no dedupe: the aggregate combines
    map-side and shuffles one row per stock-bucket and input partition.
    """
    return book.groupBy(*BUCKET).agg(F.min(SEC).alias("offset"))


def rebase_offsets(book: DataFrame, trade: DataFrame) -> DataFrame:
    """Book and trade rows with the book's offset and the rebased second.

    Trades take the offset of the book of the same stock-bucket, never their own; a
    trade without book rows keeps a null offset.
    """
    b = distinct_ticks(book).select(*TICK)
    b = b.select(F.lit("book").alias("kind"), *TICK, F.min(SEC).over(bucket_whole()).alias("offset"))
    offsets = b.groupBy(*BUCKET).agg(F.min("offset").alias("offset"))
    t = distinct_ticks(trade).select(*TICK).join(offsets, BUCKET, "left")
    t = t.select(F.lit("trade").alias("kind"), *TICK, "offset")
    out = b.unionByName(t)
    return out.select("kind", *TICK, "offset", (F.col(SEC) - F.col("offset")).alias("rebased_second"))


def fill_second_grid(book: DataFrame) -> DataFrame:
    """One row per stock-bucket and rebased second 0..599, carrying the last snapshot.

    Each used snapshot lasts until the next one; ``sequence`` expands it over those
    seconds, so the grid needs no join. Snapshots past the bucket end are dropped, and
    nulls are copied as they are.
    """
    d = distinct_ticks(book)
    r = d.select(*TICK, (F.col(SEC) - F.min(SEC).over(bucket_whole())).alias("rebased"), *BOOK_VALUES)
    r = r.where(F.col("rebased") < BUCKET_SECONDS)
    nxt = F.lead("rebased", 1, BUCKET_SECONDS).over(bucket_order())
    g = r.select("*", nxt.alias("next_rebased"))
    g = g.select(
        *BUCKET, F.explode(F.sequence(F.col("rebased"), F.col("next_rebased") - 1)).alias("second"), *BOOK_VALUES
    )
    return g


def stock_grid(times: DataFrame, stocks: DataFrame) -> DataFrame:
    """Every pair of a stock of ``stocks`` and a bucket of ``times``, once each.

    The pairs themselves are the result, so the product does no more work than writing
    them takes. Spark broadcasts the shorter list only if its measured size allows it.
    """
    known = stocks.select("stock_id").where(F.col("stock_id").isNotNull()).distinct()
    return known.crossJoin(times.select("time_id").distinct())


def densify(labels: DataFrame, book: DataFrame, trade: DataFrame) -> DataFrame:
    """Labelled stocks × book buckets, flagging which data exist for each pair."""
    grid = stock_grid(book, labels)
    has_book = book.select(*BUCKET).distinct().withColumn("has_book", F.lit(True))
    has_trade = trade.select(*BUCKET).distinct().withColumn("has_trade", F.lit(True))
    has_target = labels.select(*BUCKET).distinct().withColumn("has_target", F.lit(True))
    out = grid.join(has_book, BUCKET, "left").join(has_trade, BUCKET, "left").join(has_target, BUCKET, "left")
    return out.select(
        *BUCKET,
        F.coalesce("has_book", F.lit(False)).alias("has_book"),
        F.coalesce("has_trade", F.lit(False)).alias("has_trade"),
        F.coalesce("has_target", F.lit(False)).alias("has_target"),
    )


def coverage(book: DataFrame) -> DataFrame:
    """Per stock: buckets present, the universe size, completeness and distinct rows."""
    per_bucket = distinct_ticks(book).groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("rows"))
    universe = per_bucket.select("time_id").distinct().count()
    g = per_bucket.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("buckets"), F.sum("rows").alias("book_rows")
    )
    return g.select(
        "stock_id",
        "buckets",
        F.lit(universe).cast("bigint").alias("universe_buckets"),
        (F.col("buckets") == F.lit(universe)).alias("complete"),
        "book_rows",
    )


