"""Reading growing tables as streams, running them, and keeping keyed results current."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from volsmith.sources.store import save_table

STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH = "batch"


def stream_session(spark: SparkSession) -> SparkSession:
    """A session whose streams keep their state on disk, since it grows with the table."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_ON_DISK)
    return session


def stream_table(session: SparkSession, root: str, name: str, schema: T.StructType, files: int = 1000) -> DataFrame:
    """The table ``{root}/{name}.parquet``, a file or a folder of them, at most ``files`` to a batch.

    The brackets make the path a pattern, without which a stream takes folders only.
    """
    return session.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(f"{root.rstrip('/')}/{name}[.]parquet")


def run(writer: DataStreamWriter, place: str) -> None:
    """Process what has arrived since the last run with this ``place``, then stop."""
    writer.option("checkpointLocation", f"{place}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def keep_current(
    spark: SparkSession,
    changes: DataFrame,
    key: list[str],
    place: str,
    rows_of: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataFrame:
    """Run a stream of new and changed rows into a table that holds each ``key`` once.

    A batch writes only the rows it changes, made from it by ``rows_of``, in a folder named by its
    number; a batch repeated after a failure replaces its own folder. At the end of the run the
    newest row of every key goes into a new table, so readers of the one before are not disturbed.
    """

    def write(batch: DataFrame, number: int) -> None:
        rows_of(batch).write.mode("overwrite").parquet(f"{place}/changes/{BATCH}={number}")

    run(changes.writeStream.outputMode("update").foreachBatch(write), place)
    rows = spark.read.parquet(f"{place}/changes")
    names = [c for c in rows.columns if c != BATCH]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*[c for c in names if c not in key]), BATCH).alias("newest"))
    return save_table(spark, newest.select(*key, "newest.*").select(*names), f"{place}/table-{uuid4().hex[:12]}")
