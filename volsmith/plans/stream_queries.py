"""Jobs that keep tables current while ticks and labels arrive.

Each takes the ``place`` of its progress and results: name the same one to go on with the files
that have come since. Without one, a job starts anew in a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from volsmith.functions.columns import row_id
from volsmith.keys import BUCKET, TIME
from volsmith.operators.features import simple_feature_table
from volsmith.session import work_dir
from volsmith.sources.ingest import book_rules, trade_rules
from volsmith.sources.tables import BOOK_SCHEMA, LABEL_SCHEMA, TRADE_SCHEMA, read_book, read_labels, read_trade
from volsmith.streaming.ingest import stream_ingest
from volsmith.streaming.measures import WINDOW_KEY, bucket_volatility, trade_window_totals
from volsmith.streaming.runs import keep_current, stream_session, stream_table


def stream_book_ingest(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """The valid snapshots of the training book, each once, however its files arrive."""
    book = stream_table(stream_session(spark), root, "book_train", BOOK_SCHEMA)
    return stream_ingest(spark, book, book_rules(), place or work_dir(spark, "stream_book"))


def stream_trade_ingest(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """The valid prints of the training trades, each once, however their files arrive."""
    trades = stream_table(stream_session(spark), root, "trade_train", TRADE_SCHEMA)
    return stream_ingest(spark, trades, trade_rules(), place or work_dir(spark, "stream_trade"))


def stream_bucket_rv(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Realized volatility of the training buckets, corrected when late snapshots arrive."""
    book = stream_table(stream_session(spark), root, "book_train", BOOK_SCHEMA)
    return keep_current(spark, bucket_volatility(book), BUCKET, place or work_dir(spark, "stream_rv"))


def stream_trade_window_totals(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Traded totals of each 100-second window, to follow the order flow inside a bucket."""
    trades = stream_table(stream_session(spark), root, "trade_train", TRADE_SCHEMA)
    return keep_current(spark, trade_window_totals(trades), WINDOW_KEY, place or work_dir(spark, "stream_windows"))


def bucket_rv_upsert(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """One table of realized volatility for both splits, fed by the files of either book."""
    session = stream_session(spark)
    train, test = (stream_table(session, root, f"book_{split}", BOOK_SCHEMA) for split in ("train", "test"))
    return keep_current(spark, bucket_volatility(train.unionByName(test)), BUCKET, place or work_dir(spark, "bucket_rv"))


def simple_feature_upsert(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """The simple training features, computed only for buckets whose labels have arrived since.

    A bucket's ticks must be there before its labels. All its labelled rows are computed anew when
    any of them arrives, since they share its cross-stock statistics.
    """

    def features(batch: DataFrame) -> DataFrame:
        session, buckets = batch.sparkSession, batch.select(TIME).distinct()
        labels, book, trades = (read(session, root).join(buckets, TIME, "left_semi") for read in (read_labels, read_book, read_trade))
        return simple_feature_table(labels.select(*BUCKET, "target", row_id().alias("row_id")), book, trades)

    labels = stream_table(stream_session(spark), root, "vol_targets", LABEL_SCHEMA)
    return keep_current(spark, labels, BUCKET, place or work_dir(spark, "simple_features"), features)
