"""Jobs that describe which stock-buckets exist and how clean the ticks are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from volsmith.operators import align
from volsmith.session import work_dir
from volsmith.sources.ingest import book_rules, ingest, trade_rules
from volsmith.sources.quality import quality_report
from volsmith.sources.tables import read_book, read_labels, read_trade


def bucket_universe_densify(spark: SparkSession, root: str) -> DataFrame:
    return align.densify(read_labels(spark, root), read_book(spark, root), read_trade(spark, root))


def stock_bucket_coverage(spark: SparkSession, root: str) -> DataFrame:
    return align.coverage(read_book(spark, root))


def tick_quality_report(spark: SparkSession, root: str) -> DataFrame:
    tables = {
        "book_train": read_book(spark, root, "train"),
        "book_test": read_book(spark, root, "test"),
        "trade_train": read_trade(spark, root, "train"),
        "trade_test": read_trade(spark, root, "test"),
    }
    return quality_report(tables)


def book_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validated, repeat-free book of both splits, written partitioned by stock."""
    frames = [read_book(spark, root, "train"), read_book(spark, root, "test")]
    return ingest(spark, frames, book_rules(), work_dir(spark, "book_ingest"))


def trade_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validated, repeat-free trades of both splits, written partitioned by stock."""
    frames = [read_trade(spark, root, "train"), read_trade(spark, root, "test")]
    return ingest(spark, frames, trade_rules(), work_dir(spark, "trade_ingest"))
