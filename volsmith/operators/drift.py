"""How far the distribution of each feature has moved between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volsmith.session import work_dir
from volsmith.sources.store import save_table


def feature_drift(train: DataFrame, test: DataFrame, features: list[str]) -> DataFrame:
    """``(feature, train_rows, test_rows, train_mean, test_mean, shift)`` for each feature.

    ``shift`` is the area between the two cumulative distributions, in standard deviations of
    the training values. It is null if either table has no value, or if the training values do
    not differ. Values are counted, sorted by range over all partitions, and each partition
    adds its own running counts to those of the partitions before it.
    """
    spark = train.sparkSession
    long = lambda df, side: df.select(*[F.col(c).cast("double").alias(c) for c in features]).unpivot([], features, "feature", "x").where("x IS NOT NULL").withColumn("side", F.lit(side))
    values = long(train, 0).union(long(test, 1))
    is_train, is_test = (F.when(F.col("side") == side, F.col("x")) for side in (0, 1))
    stats = values.groupBy("feature").agg(
        F.count(is_train).alias("train_rows"), F.count(is_test).alias("test_rows"), F.avg(is_train).alias("train_mean"), F.avg(is_test).alias("test_mean"),
        F.stddev_samp(is_train).alias("std"), F.min(is_train).eqNullSafe(F.max(is_train)).alias("constant"),
    )
    counted = values.groupBy("feature", "x").agg(F.count_if(F.col("side") == 0).alias("a"), F.count_if(F.col("side") == 1).alias("b"))
    ranged = counted.repartitionByRange("feature", "x").withColumn("part", F.spark_partition_id())
    ranged = save_table(spark, ranged, work_dir(spark, "drift"))

    order = Window.partitionBy("feature").orderBy("part")
    parts = ranged.groupBy("feature", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.min("x").alias("first"))
    before = [(F.sum(c).over(order) - F.col(c)).alias(f"{c}_before") for c in "ab"]
    parts = parts.select("feature", "part", *before, F.lead("first").over(order).alias("after"))

    inside = Window.partitionBy("feature", "part").orderBy("x")
    runs = ranged.select("feature", "part", "x", F.lead("x").over(inside).alias("next"), *[F.sum(c).over(inside).alias(c) for c in "ab"])
    runs = runs.join(parts, ["feature", "part"]).join(stats.select("feature", "train_rows", "test_rows"), "feature")
    gap = F.abs(F.try_divide(F.col("a") + F.col("a_before"), F.col("train_rows")) - F.try_divide(F.col("b") + F.col("b_before"), F.col("test_rows")))
    area = runs.groupBy("feature").agg(F.sum(gap * (F.coalesce("next", "after") - F.col("x"))).alias("area"))
    shift = F.when((F.col("train_rows") > 0) & (F.col("test_rows") > 0) & ~F.col("constant"), F.coalesce("area", F.lit(0.0)) / F.col("std"))
    names = spark.createDataFrame([(c,) for c in features], "feature string")
    rows = [F.coalesce(c, F.lit(0)).alias(c) for c in ("train_rows", "test_rows")]
    return names.join(stats, "feature", "left").join(area, "feature", "left").select("feature", *rows, "train_mean", "test_mean", shift.alias("shift"))
