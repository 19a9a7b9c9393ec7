"""Jobs of the main variant: recovered prices, neighbour buckets and ordered paths."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volsmith.keys import BUCKET
from volsmith.operators import features as fx
from volsmith.operators import neighbours as nb
from volsmith.operators import paths as ph
from volsmith.operators import prices as pr
from volsmith.operators.buckets import RV1, TRADE_RV
from volsmith.operators.chronology import order_buckets
from volsmith.session import work_dir
from volsmith.sources.store import save_table
from volsmith.sources.tables import read_book, read_labels, read_trade

MAX_K = 100
#: Buckets that one task of a clustering round looks at, about.
TASK_BUCKETS = 10_000
DEFAULT_SIZES = (20, 50, 100)
DEFAULT_PATH = 6


def neighbourhood_plan(n: int) -> tuple[int, list[int]]:
    """Path length and neighbourhood sizes for ``n`` buckets to forecast."""
    p = n if 2 <= n <= 5 else 6
    if n == 1 or n >= 100:
        sizes = [20, 50, 100]
    elif n <= 6:
        sizes = []
    elif n <= 23:
        sizes = [n]
    elif n <= 47:
        sizes = [round(n / 2), n]
    else:
        sizes = [round(n / 4), round(n / 2), n]
    return p, sizes


def neighbourhood_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Path length and neighbourhood sizes chosen from the test split's bucket count."""
    n = read_book(spark, root, "test").select("time_id").distinct().count()
    p, sizes = neighbourhood_plan(n)
    schema = T.StructType(
        [
            T.StructField("buckets", T.LongType()),
            T.StructField("path_length", T.IntegerType()),
            T.StructField("sizes", T.ArrayType(T.IntegerType())),
        ]
    )
    return spark.createDataFrame([(n, p, sizes)], schema)


@dataclass
class Neighbourhood:
    """Inputs shared by the neighbour and path features of one split."""

    vectors: DataFrame
    edges: DataFrame
    buckets: int

    def path(self, p: int = DEFAULT_PATH) -> DataFrame:
        return ph.order_paths(self.edges, self.vectors, min(p, self.buckets))


def neighbourhood(spark: SparkSession, root: str, split: str = "train", k: int = MAX_K, clustered: bool = False) -> Neighbourhood:
    """Prices and neighbours of one split's buckets, all of them or within clusters and thinned.

    The bucket vectors are written first, so the many queries of a search or clustering plan from
    a small table and not from the ticks.
    """
    panel = pr.scaled_panel(read_book(spark, root, split))
    vectors = save_table(spark, pr.panel_vectors(panel), work_dir(spark, f"bucket_vectors_{split}"))
    n = vectors.count()
    # Every clustering round is a few jobs over all partitions, so few buckets take few of them.
    edges = (clustered_neighbours(vectors.coalesce(ceil(n / TASK_BUCKETS) or 1), min(k, n)) if clustered else nb.exact_knn(vectors, min(k, n), vec="avg_vec")).persist()
    return Neighbourhood(vectors, edges, n)


def tick_size_inference(spark: SparkSession, root: str) -> DataFrame:
    return pr.tick_size(read_book(spark, root))


def real_price_edges(spark: SparkSession, root: str) -> DataFrame:
    return pr.price_edges(read_book(spark, root))


def real_price_grid(spark: SparkSession, root: str) -> DataFrame:
    return pr.price_grid(read_book(spark, root))


def scaled_price_panel(spark: SparkSession, root: str) -> DataFrame:
    return pr.scaled_panel(read_book(spark, root))


def bucket_knn_exact(spark: SparkSession, root: str) -> DataFrame:
    return neighbourhood(spark, root).edges


def bucket_clusters(spark: SparkSession, root: str) -> DataFrame:
    vectors = pr.panel_vectors(pr.scaled_panel(read_book(spark, root)))
    return nb.kmeans_clusters(vectors, k=12, seed=0, vec="avg_vec")


def bucket_chronology(spark: SparkSession, root: str) -> DataFrame:
    """All training buckets in one likely time order, by the smallest jumps between their prices."""
    return order_buckets(pr.panel_vectors(pr.scaled_panel(read_book(spark, root))))


def bucket_knn_clustered(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours inside the anchor's cluster, with thirty random ones removed."""
    return clustered_neighbours(pr.panel_vectors(pr.scaled_panel(read_book(spark, root))).persist())


def clustered_neighbours(vectors: DataFrame, k: int = MAX_K, extra: int = 30, seed: int = 0) -> DataFrame:
    """Neighbours inside the anchor's cluster, with ``extra`` random ones removed."""
    clusters = nb.kmeans_clusters(vectors, k=12, seed=0, vec="avg_vec")
    v = vectors.join(clusters, "time_id")
    cand = nb.exact_knn(v, k + extra, vec="avg_vec", group="cluster")
    return nb.thin_neighbours(cand, k, extra, seed)


def bucket_knn_approx(spark: SparkSession, root: str) -> DataFrame:
    vectors = pr.panel_vectors(pr.scaled_panel(read_book(spark, root))).persist()
    n = vectors.count()
    return nb.approx_knn(vectors, min(MAX_K, n), vec="avg_vec")


def _bucket_values(spark: SparkSession, root: str, split: str = "train") -> DataFrame:
    """Main-preset book and trade values of every stock-bucket with ticks."""
    blocks = fx.bucket_blocks(read_book(spark, root, split), read_trade(spark, root, split), fx.MAIN)
    return blocks.book.join(blocks.trade, BUCKET, "full")


def _stats(x: Column, within: Column, any_null: Column, prefix: str, pop: bool = True) -> list[Column]:
    std = F.stddev_pop if pop else F.stddev_samp
    v = F.when(within, x)
    return [
        F.when(~any_null, F.avg(v)).alias(f"{prefix}_mean"),
        F.when(~any_null, std(v)).alias(f"{prefix}_std"),
        F.when(~any_null, F.min(v)).alias(f"{prefix}_amin"),
        F.when(~any_null, F.max(v)).alias(f"{prefix}_amax"),
    ]


KNN_FEATURES = [f"{RV1}_intercept", "total_volume_sum", f"{TRADE_RV}_intercept"]


def knn_feature_block(keys: DataFrame, edges: DataFrame, values: DataFrame, sizes=DEFAULT_SIZES) -> DataFrame:
    """Stats of three of a stock's features over its anchor's nearest buckets, per size."""
    kmax = max(sizes)
    e = edges.where(F.col("rank") <= kmax).select("time_id", "rank", "nbr_time_id")
    vals = values.select(
        "stock_id",
        F.col("time_id").alias("nbr_time_id"),
        F.coalesce(F.col(f"{RV1}_intercept"), F.lit(0.0)).alias(KNN_FEATURES[0]),
        F.col("total_volume_sum").cast("double").alias("total_volume_sum"),
        F.coalesce(F.col(f"{TRADE_RV}_intercept"), F.lit(0.0)).alias(KNN_FEATURES[2]),
    )
    j = keys.select(*BUCKET).join(e, "time_id").join(vals, ["stock_id", "nbr_time_id"], "left")
    # A neighbour bucket where the stock has no ticks at all has zero trends too.
    j = j.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in (KNN_FEATURES[0], KNN_FEATURES[2])})
    aggs = []
    for k in sizes:
        within = F.col("rank") <= k
        for c in KNN_FEATURES:
            any_null = F.count_if(within & F.col(c).isNull()) > 0
            aggs += _stats(F.col(c), within, any_null, f"prox_{k}_{c}")
    g = j.groupBy(*BUCKET).agg(*aggs)
    return keys.select(*BUCKET).join(g, BUCKET, "left")


def knn_feature_stats(spark: SparkSession, root: str) -> DataFrame:
    nh = neighbourhood(spark, root)
    labels = read_labels(spark, root).select(*BUCKET).dropDuplicates(BUCKET)
    return knn_feature_block(labels, nh.edges, _bucket_values(spark, root))


def distance_block(edges: DataFrame, sizes=DEFAULT_SIZES) -> DataFrame:
    aggs = []
    for k in sizes:
        d = F.when((F.col("rank") >= 2) & (F.col("rank") <= k), F.col("dist"))
        aggs += [F.avg(d).alias(f"dist_{k}_mean"), F.stddev_pop(d).alias(f"dist_{k}_std"), F.max(d).alias(f"dist_{k}_amax")]
    k0 = min(sizes)
    aggs.append(F.min(F.when((F.col("rank") >= 2) & (F.col("rank") <= k0), F.col("dist"))).alias(f"dist_{k0}_amin"))
    return edges.groupBy("time_id").agg(*aggs)


def knn_distance_stats(spark: SparkSession, root: str) -> DataFrame:
    return distance_block(neighbourhood(spark, root).edges)


def price_ratio_block(keys: DataFrame, edges: DataFrame, edge_prices: DataFrame, k: int = 20) -> DataFrame:
    e = edges.where(F.col("rank") <= k).select("time_id", "nbr_time_id")
    p = edge_prices.select("stock_id", F.col("time_id").alias("nbr_time_id"), "start_price")
    j = keys.select(*BUCKET).join(e, "time_id").join(p, ["stock_id", "nbr_time_id"], "left")
    any_null = F.count_if(F.col("start_price").isNull()) > 0
    g = j.groupBy(*BUCKET).agg(
        F.when(~any_null, F.min("start_price") / F.max("start_price")).alias(f"prox_{k}_price_min_max"),
        F.when(~any_null, F.avg("start_price") / F.max("start_price")).alias(f"prox_{k}_price_mean_max"),
    )
    return keys.select(*BUCKET).join(g, BUCKET, "left")


def knn_price_ratios(spark: SparkSession, root: str) -> DataFrame:
    nh = neighbourhood(spark, root)
    labels = read_labels(spark, root).select(*BUCKET).dropDuplicates(BUCKET)
    return price_ratio_block(labels, nh.edges, pr.price_edges(read_book(spark, root)))


def bucket_path_order(spark: SparkSession, root: str) -> DataFrame:
    return neighbourhood(spark, root).path()


def path_gap_stats(spark: SparkSession, root: str) -> DataFrame:
    return ph.gap_stats(neighbourhood(spark, root).path())


def path_price_returns(spark: SparkSession, root: str) -> DataFrame:
    nh = neighbourhood(spark, root)
    labels = read_labels(spark, root).select(*BUCKET).dropDuplicates(BUCKET)
    return ph.path_price_returns(labels, nh.path(), pr.price_edges(read_book(spark, root)))


def successor_gap_block(keys: DataFrame, path: DataFrame, edge_prices: DataFrame, missing: float = -1.0) -> DataFrame:
    s = ph.successors(path)
    own = edge_prices.select(*BUCKET, "end_price")
    nxt = edge_prices.select("stock_id", F.col("time_id").alias("next_time_id"), F.col("start_price").alias("next_start"))
    j = keys.select(*BUCKET).join(s, "time_id", "left").join(own, BUCKET, "left").join(nxt, ["stock_id", "next_time_id"], "left")
    diff = F.abs(F.log(F.col("end_price") / F.col("next_start")))
    ok = F.col("next_time_id").isNotNull() & F.col("end_price").isNotNull() & F.col("next_start").isNotNull()
    return j.select(*BUCKET, F.when(ok, diff).otherwise(F.lit(missing)).alias("next_price_diff"))


def successor_price_gap(spark: SparkSession, root: str) -> DataFrame:
    nh = neighbourhood(spark, root)
    labels = read_labels(spark, root).select(*BUCKET).dropDuplicates(BUCKET)
    return successor_gap_block(labels, nh.path(), pr.price_edges(read_book(spark, root)))


SUCCESSOR_FEATURES = [
    f"{RV1}_intercept",
    "total_volume_sum",
    "trade_order_count_sum_intercept",
    "trade_order_count_sum_slope",
    "trade_size_sum_intercept",
    "trade_size_sum_slope",
    "trade_size_sum_error",
    f"{RV1}_slope",
    f"{RV1}_error",
]


def successor_feature_block(keys: DataFrame, path: DataFrame, values: DataFrame, missing: float = -1.0) -> DataFrame:
    s = ph.successors(path)
    trends = [c for c in SUCCESSOR_FEATURES if c != "total_volume_sum"]
    v = values.select(
        "stock_id",
        F.col("time_id").alias("next_time_id"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in trends],
        F.col("total_volume_sum").cast("double").alias("total_volume_sum"),
    )
    j = keys.select(*BUCKET).join(s, "time_id", "left").join(v, ["stock_id", "next_time_id"], "left")
    last = F.col("next_time_id").isNull()
    cols = []
    for c in SUCCESSOR_FEATURES:
        val = F.col(c) if c == "total_volume_sum" else F.coalesce(F.col(c), F.lit(0.0))
        cols.append(F.when(last, F.lit(missing)).otherwise(val).alias(f"next_{c}"))
    return j.select(*BUCKET, *cols)


def path_successor_features(spark: SparkSession, root: str) -> DataFrame:
    nh = neighbourhood(spark, root)
    labels = read_labels(spark, root).select(*BUCKET).dropDuplicates(BUCKET)
    return successor_feature_block(labels, nh.path(), _bucket_values(spark, root))


PATH_FEATURES = [f"{RV1}_intercept", f"{RV1}_slope", f"{RV1}_error", "trade_order_count_sum_intercept"]


def path_feature_block(keys: DataFrame, path: DataFrame, values: DataFrame) -> DataFrame:
    v = values.select("stock_id", F.col("time_id").alias("nbr_time_id"), *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in PATH_FEATURES])
    j = keys.select(*BUCKET).join(path.select("time_id", "nbr_time_id"), "time_id").join(v, ["stock_id", "nbr_time_id"], "left")
    aggs = []
    for c in PATH_FEATURES:
        x = F.coalesce(F.col(c), F.lit(0.0))
        aggs += [
            F.avg(x).alias(f"prox_{c}_mean"),
            F.stddev_pop(x).alias(f"prox_{c}_std"),
            F.min(x).alias(f"prox_{c}_amin"),
            F.max(x).alias(f"prox_{c}_amax"),
        ]
    g = j.groupBy(*BUCKET).agg(*aggs)
    return keys.select(*BUCKET).join(g, BUCKET, "left")


def path_feature_stats(spark: SparkSession, root: str) -> DataFrame:
    nh = neighbourhood(spark, root)
    labels = read_labels(spark, root).select(*BUCKET).dropDuplicates(BUCKET)
    return path_feature_block(labels, nh.path(), _bucket_values(spark, root))
