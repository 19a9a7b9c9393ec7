"""Jobs for labels, folds, transforms and baseline scores."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volsmith.functions.columns import finite_or_null, row_id
from volsmith.keys import BUCKET
from volsmith.operators import prepare
from volsmith.operators.buckets import TRADE_RV, book_bucket_stats, trade_bucket_stats
from volsmith.operators.volatility import _no_offsets
from volsmith.session import work_dir
from volsmith.sources.store import save_table
from volsmith.sources.tables import read_book, read_labels, read_requests, read_trade


def _bucket_volatility(spark: SparkSession, root: str, split: str) -> DataFrame:
    """``rv1`` of the book and ``trade_rv`` of the prints for every stock-bucket of a split."""
    b = book_bucket_stats(read_book(spark, root, split)).select(*BUCKET, "rv1")
    trade = read_trade(spark, root, split)
    t = trade_bucket_stats(trade, _no_offsets(trade)).select(*BUCKET, F.col(TRADE_RV).alias("trade_rv"))
    return b.join(t, BUCKET, "full")


def _split_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Labelled training rows and test requests with their bucket volatilities."""
    train = read_labels(spark, root).select(*BUCKET).dropDuplicates(BUCKET)
    test = read_requests(spark, root).select(*BUCKET).dropDuplicates(BUCKET)
    tr = train.join(_bucket_volatility(spark, root, "train"), BUCKET, "left")
    te = test.join(_bucket_volatility(spark, root, "test"), BUCKET, "left")
    cols = [*BUCKET, "split", "rv1", "trade_rv"]
    return tr.withColumn("split", F.lit("train")).select(*cols), te.withColumn("split", F.lit("test")).select(*cols)


def mean_impute(spark: SparkSession, root: str) -> DataFrame:
    tr, te = _split_rows(spark, root)
    a, b = prepare.mean_impute(tr, [tr, te], ["rv1", "trade_rv"])
    return a.unionByName(b)


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    tr, te = _split_rows(spark, root)
    a, b = prepare.minmax_scale(tr, [tr, te], ["rv1", "trade_rv"])
    return a.unionByName(b)


def quantile_normal_transform(spark: SparkSession, root: str) -> DataFrame:
    tr, te = _split_rows(spark, root)
    a, b = prepare.quantile_normal(tr, [tr, te], ["rv1", "trade_rv"])
    return a.unionByName(b)


def row_folds(spark: SparkSession, root: str) -> DataFrame:
    return prepare.row_folds(read_labels(spark, root).dropDuplicates(BUCKET))


def group_folds(spark: SparkSession, root: str) -> DataFrame:
    return prepare.group_folds(read_labels(spark, root))


def target_matrix(spark: SparkSession, root: str) -> DataFrame:
    return prepare.target_matrix(read_labels(spark, root))


def naive_baseline_rmspe(spark: SparkSession, root: str) -> DataFrame:
    """RMSPE of forecasting each labelled bucket's target by its own book ``rv1``."""
    labels = read_labels(spark, root).dropDuplicates(BUCKET)
    rv = book_bucket_stats(read_book(spark, root)).select(*BUCKET, "rv1")
    j = labels.join(rv, BUCKET, "left")
    usable = (F.col("target") > 0) & F.col("rv1").isNotNull()
    e = F.when(usable, (F.col("target") - F.col("rv1")) / F.col("target"))
    aggs = [F.count_if(usable).alias("rows"), F.sqrt(F.avg(e * e)).alias("rmspe")]
    per_stock = j.groupBy("stock_id").agg(*aggs).select(F.lit("stock").alias("scope"), "stock_id", "rows", "rmspe")
    overall = j.agg(*aggs).select(F.lit("all").alias("scope"), F.lit(None).cast("int").alias("stock_id"), "rows", "rmspe")
    return overall.unionByName(per_stock)


CORRELATED = ["rv1", "rv2", "target", "total_volume_sum", "trade_rv", "trade_size_sum"]


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of six bucket values over the labelled rows."""
    labels = read_labels(spark, root).dropDuplicates(BUCKET)
    b = book_bucket_stats(read_book(spark, root))
    trade = read_trade(spark, root)
    t = trade_bucket_stats(trade, _no_offsets(trade))
    j = (
        labels.join(b.select(*BUCKET, "rv1", "rv2", "total_volume_sum"), BUCKET, "left")
        .join(t.select(*BUCKET, F.col(TRADE_RV).alias("trade_rv"), F.col("size_sum").alias("trade_size_sum")), BUCKET, "left")
        .select(*[F.col(c).cast("double").alias(c) for c in CORRELATED])
    )
    aggs = []
    pairs = list(combinations(sorted(CORRELATED), 2))
    for i, (a, b_) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b_).isNotNull()
        aggs.append(F.corr(F.when(both, F.col(a)), F.when(both, F.col(b_))).alias(f"c{i}"))
        aggs.append(F.count_if(both).alias(f"n{i}"))
    g = j.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("feature_a"),
                F.lit(b_).alias("feature_b"),
                F.when(F.col(f"n{i}") >= 2, finite_or_null(F.col(f"c{i}"))).alias("corr"),
                F.col(f"n{i}").alias("rows"),
            )
            for i, (a, b_) in enumerate(pairs)
        ]
    )
    return g.select(F.inline(rows))


def _label_table(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Validated keyed request table and its quarantine, unwritten."""
    train = read_labels(spark, root).distinct().select(
        F.lit("train").alias("split"), *BUCKET, F.col("target")
    )
    test = read_requests(spark, root).select(*BUCKET).distinct().select(
        F.lit("test").alias("split"), *BUCKET, F.lit(None).cast("double").alias("target")
    )
    rows = train.unionByName(test).dropDuplicates(["split", *BUCKET])
    splits = F.size(F.collect_set("split").over(Window.partitionBy(*BUCKET)))
    bad_target = (F.col("split") == "train") & (
        F.col("target").isNull() | (F.col("target") <= 0) | F.isnan("target") | (F.col("target") == float("inf"))
    )
    rule = F.when(bad_target, F.lit("invalid_target")).when(splits > 1, F.lit("split_conflict"))
    checked = rows.select("split", *BUCKET, row_id().alias("row_id"), "target", rule.alias("rule"))
    good = checked.where(F.col("rule").isNull()).drop("rule")
    bad = checked.where(F.col("rule").isNotNull())
    return good, bad


def label_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate labels and requests into one keyed table; failures go to quarantine."""
    good, bad = _label_table(spark, root)
    base = work_dir(spark, "labels")
    save_table(spark, bad, f"{base}/quarantine")
    keyed = good.repartition(*BUCKET).sortWithinPartitions(*BUCKET)
    return save_table(spark, keyed, f"{base}/requests")
