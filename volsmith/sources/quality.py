"""Counts of tick rows that break the assumptions the feature jobs rely on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _positive_or_null(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) > 0)


def book_rules() -> dict[str, Column]:
    """Book rules by name, each true for a breaking row."""
    return {
        "second_out_of_range": ~F.col("seconds_in_bucket").between(0, 599),
        "nonpositive_price": ~(
            _positive_or_null("bid_price1")
            & _positive_or_null("ask_price1")
            & _positive_or_null("bid_price2")
            & _positive_or_null("ask_price2")
        ),
        "crossed_book": F.col("ask_price1") < F.col("bid_price1"),
        "locked_book": F.col("ask_price1") == F.col("bid_price1"),
        "empty_level1": (F.col("bid_size1") == 0) & (F.col("ask_size1") == 0),
        "missing_level2": F.col("bid_price2").isNull()
        | F.col("ask_price2").isNull()
        | F.col("bid_size2").isNull()
        | F.col("ask_size2").isNull(),
    }


def trade_rules() -> dict[str, Column]:
    """Trade rules by name, each true for a breaking row."""
    return {
        "second_out_of_range": ~F.col("seconds_in_bucket").between(0, 599),
        "nonpositive_price": ~_positive_or_null("price"),
        "nonpositive_size": ~_positive_or_null("size"),
        "missing_order_count": F.col("order_count").isNull(),
    }


def rule_counts(table: str, df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``(table, rule, rows)``: distinct rows per rule, plus surplus copies as ``repeat``.

    One grouping on the full row gives each distinct row with its copy count; a single
    global aggregate then counts every rule, so zero counts appear too.
    """
    g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [(F.sum("_copies") - F.count(F.lit(1))).alias("repeat")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()]
    totals = g.agg(*aggs)
    names = ["repeat", *rules]
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("rows")) for n in names])
    return totals.select(F.lit(table).alias("table"), F.inline(rows))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rule counts for book tables (names starting ``book``) and trade tables."""
    parts = []
    for name, df in tables.items():
        rules = book_rules() if name.startswith("book") else trade_rules()
        parts.append(rule_counts(name, df, rules))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
