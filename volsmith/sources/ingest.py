"""Validated ingest of the tick tables: quarantine failures, drop repeats, write by stock.

A row is checked against ordered rules and quarantined with the first rule it breaks.
Output and quarantine hold each distinct input row exactly once between them. Every
run writes into its own folder, committed by Spark's output committer with a
``_SUCCESS`` marker, so a stopped run leaves nothing a rerun would double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volsmith.sources.store import save_table


def _above_zero(c: str) -> Column:
    return F.coalesce(F.col(c) > 0, F.lit(False))


def book_rules() -> list[tuple[str, Column]]:
    """Ordered book rules; each column is true when the row breaks the rule."""
    return [
        ("second_out_of_range", ~F.coalesce(F.col("seconds_in_bucket").between(0, 599), F.lit(False))),
        ("nonpositive_level1_price", ~(_above_zero("bid_price1") & _above_zero("ask_price1"))),
        (
            "nonpositive_level2_price",
            F.coalesce(F.col("bid_price2") <= 0, F.lit(False)) | F.coalesce(F.col("ask_price2") <= 0, F.lit(False)),
        ),
        ("crossed_book", F.coalesce(F.col("ask_price1") < F.col("bid_price1"), F.lit(False))),
    ]


def trade_rules() -> list[tuple[str, Column]]:
    """Ordered trade rules; each column is true when the row breaks the rule."""
    return [
        ("second_out_of_range", ~F.coalesce(F.col("seconds_in_bucket").between(0, 599), F.lit(False))),
        ("nonpositive_price", ~_above_zero("price")),
        ("nonpositive_size", ~_above_zero("size")),
    ]


def first_broken_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule a row breaks, or null when it passes them all."""
    expr = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        expr = F.when(broken, F.lit(name)).otherwise(expr)
    return expr


#: Tasks that share a stock's rows, and so files in its folder.
STOCK_PARTS = 16


def validate(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split distinct rows into passing rows and quarantined rows with their ``rule``."""
    checked = df.distinct().select("*", first_broken_rule(rules).alias("rule"))
    good = checked.where(F.col("rule").isNull()).drop("rule")
    bad = checked.where(F.col("rule").isNotNull())
    return good, bad


def ingest(spark: SparkSession, frames: list[DataFrame], rules: list[tuple[str, Column]], out: str) -> DataFrame:
    """Validate, drop repeats and write ``out/clean`` by stock and ``out/quarantine``.

    Each stock's buckets are spread over ``STOCK_PARTS`` tasks, so a stock with a large
    share of all ticks is not written by one.

    Returns the written clean table.
    """
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    good, bad = validate(rows, rules)
    save_table(spark, bad, f"{out}/quarantine")
    clean = save_table(spark, good.repartition("stock_id", F.pmod(F.xxhash64("time_id"), F.lit(STOCK_PARTS))), f"{out}/clean", partition_by=["stock_id"])
    return clean.select(*rows.columns)
