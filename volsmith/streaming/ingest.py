"""Streaming ingest of book or trade ticks into a validated, repeat-free table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volsmith.keys import TICK
from volsmith.sources.ingest import first_broken_rule
from volsmith.streaming.runs import run

PASSED = "passed"


def stream_ingest(spark: SparkSession, ticks: DataFrame, rules: list[tuple[str, Column]], place: str) -> DataFrame:
    """Store each distinct tick once, in folders by the first rule it breaks; returns the passing ones.

    Spark's streaming deduplication remembers the keys of earlier batches, and its file sink lists
    the files of finished batches, so neither repeats in later files nor a restart double a row.
    Failing ticks stay in the other folders of ``{place}/ticks``.
    """
    rule = F.coalesce(first_broken_rule(rules), F.lit(PASSED)).alias("rule")
    checked = ticks.dropDuplicates(TICK).select("*", rule)
    run(checked.writeStream.format("parquet").partitionBy("rule").option("path", f"{place}/ticks"), place)
    stored = spark.read.schema(checked.schema).parquet(f"{place}/ticks")
    return stored.where(F.col("rule") == PASSED).select(*ticks.columns)
