"""Writing and re-reading tables under the shared work folder, and results that last.

A lasting result, such as the feature table or the fold models of a data folder, has a place of
its own with one folder for each run. The newest complete one counts, so a rerun replaces the
result as a whole, readers of the one before are not disturbed, and a stopped run changes
nothing. Older folders are never deleted here; they can go once no job reads them.
"""

from __future__ import annotations

import time
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from volsmith.keys import BUCKET
from volsmith.session import checkpoint_root


def save_table(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and read it back.

    Jobs write each run into a fresh folder, committed through Spark's output
    committer (``_SUCCESS`` marks a complete table), so a stopped run leaves nothing a
    rerun would append to. An existing path is never overwritten. The re-read cuts the
    lineage for consumers.
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)


def _place(spark: SparkSession, root: str, name: str) -> str:
    return f"{checkpoint_root(spark)}/volsmith/lasting/{name}-{sha256(root.encode()).hexdigest()[:12]}"


def next_version(spark: SparkSession, root: str, name: str) -> str:
    """A new folder for a result made from the tables in ``root``."""
    return f"{_place(spark, root, name)}/run-{time.time_ns():020d}"


def latest_version(spark: SparkSession, root: str, name: str, mark: str = "_SUCCESS") -> str | None:
    """The newest folder of a result that holds the file ``mark``, which its writer leaves last."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    place = path(_place(spark, root, name))
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []
    return next((f"{_place(spark, root, name)}/{f}" for f in sorted(found, reverse=True) if files.exists(path(f"{_place(spark, root, name)}/{f}/{mark}"))), None)


def replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write a lasting table of stock-buckets and read it back.

    Its files are bucketed and sorted by the key, so joins and groupings by the key need no
    shuffle.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{next_version(spark, root, name)}-{parts}"
    df.repartition(parts, *BUCKET).write.bucketBy(parts, *BUCKET).sortBy(*BUCKET).option("path", path).saveAsTable(_table_name(path))
    return spark.table(_table_name(path))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest complete version of a lasting table; fails if there is none."""
    path = latest_version(spark, root, name)
    if path is None:
        raise RuntimeError(f"no table {name} has been written for {root}")
    if not spark.catalog.tableExists(_table_name(path)):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        keys = ", ".join(BUCKET)
        spark.sql(f"CREATE TABLE {_table_name(path)} ({columns}) USING parquet LOCATION '{path}' CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {path.rsplit('-', 1)[1]} BUCKETS")
    return spark.table(_table_name(path))


def _table_name(path: str) -> str:
    return "volsmith_" + "_".join(path.split("/")[-2:]).replace("-", "_")
