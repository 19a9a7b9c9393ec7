"""Scans of the tick tables with declared schemas.

Tables live as ``{root}/{name}.parquet`` (a file or a folder of part files). Every scan
declares its schema so that a drifting file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volsmith.keys import BUCKET, SEC, TICK

BOOK_SCHEMA = T.StructType(
    [
        T.StructField("stock_id", T.IntegerType()),
        T.StructField("time_id", T.LongType()),
        T.StructField("seconds_in_bucket", T.IntegerType()),
        T.StructField("bid_price1", T.DoubleType()),
        T.StructField("ask_price1", T.DoubleType()),
        T.StructField("bid_price2", T.DoubleType()),
        T.StructField("ask_price2", T.DoubleType()),
        T.StructField("bid_size1", T.LongType()),
        T.StructField("ask_size1", T.LongType()),
        T.StructField("bid_size2", T.LongType()),
        T.StructField("ask_size2", T.LongType()),
    ]
)

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("stock_id", T.IntegerType()),
        T.StructField("time_id", T.LongType()),
        T.StructField("seconds_in_bucket", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("order_count", T.LongType()),
    ]
)

LABEL_SCHEMA = T.StructType(
    [
        T.StructField("stock_id", T.IntegerType()),
        T.StructField("time_id", T.LongType()),
        T.StructField("target", T.DoubleType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("stock_id", T.IntegerType()),
        T.StructField("time_id", T.LongType()),
        T.StructField("row_id", T.StringType()),
    ]
)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with a declared schema."""
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_book(spark: SparkSession, root: str, split: str = "train") -> DataFrame:
    return read_table(spark, root, f"book_{split}", BOOK_SCHEMA)


def read_trade(spark: SparkSession, root: str, split: str = "train") -> DataFrame:
    return read_table(spark, root, f"trade_{split}", TRADE_SCHEMA)


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vol_targets", LABEL_SCHEMA)


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "test_requests", REQUEST_SCHEMA)


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Drop repeated snapshots and co-locate each stock-bucket in one partition.

    Rows equal in ``(stock_id, time_id, seconds_in_bucket)`` are copies, so keeping the
    first row of each key drops exact repeats while letting the scan prune unused
    columns. The hash partitioning on ``(stock_id, time_id)`` is the only shuffle of
    the tick table: it satisfies the dedupe, the per-bucket windows and the
    per-bucket aggregates that follow. A bucket holds at most about 600 snapshots,
    so no partition key is hot even when one stock carries a large share of rows.

    Copies are found by sorting, which the windows over a bucket need anyway. A task
    holds its rows once, and can spill them, instead of in hash tables as well.
    """
    copy = F.row_number().over(Window.partitionBy(*TICK).orderBy(SEC))
    return ticks.repartition(*BUCKET).select("*", copy.alias("_copy")).where("_copy = 1").drop("_copy")


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Training labels from a CSV file with a header, under the declared schema."""
    return spark.read.csv(path, schema=LABEL_SCHEMA, header=True, enforceSchema=False)


def read_requests_csv(spark: SparkSession, path: str) -> DataFrame:
    """Forecast requests from a CSV file with a header; ``row_id`` is rebuilt from the keys."""
    schema = T.StructType([f for f in REQUEST_SCHEMA.fields if f.name != "row_id"])
    df = spark.read.csv(path, schema=schema, header=True, enforceSchema=False)
    return df.select("stock_id", "time_id", F.concat_ws("-", F.col("stock_id").cast("string"), F.col("time_id").cast("string")).alias("row_id"))
