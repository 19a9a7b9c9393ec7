"""Preparation steps for model training: folds, weights, target layout and transforms.

Fitted transforms learn a handful of numbers per column on the training rows (a mean,
a minimum and maximum, 2,000 quantile knots). Those are computed by Spark aggregates
with bounded state and applied as column expressions, so rows never leave the
executors.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volsmith.functions.columns import double_array
from volsmith.functions.normal import norm_ppf
from volsmith.keys import BUCKET
from volsmith.operators.align import stock_grid

DEFAULT_SEED = 2021
FOLDS = 5


def row_folds(labels: DataFrame, folds: int = FOLDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded random fold per labelled row and the percentage-error weight ``1/target²``.

    The fold is a hash of the key and the seed, so it does not depend on partitioning or
    on reruns.
    """
    fold = F.pmod(F.xxhash64(F.col("stock_id"), F.col("time_id"), F.lit(seed)), F.lit(folds)).cast("int")
    weight = F.try_divide(F.lit(1.0), F.col("target") * F.col("target"))
    return labels.select(*BUCKET, fold.alias("fold"), weight.alias("weight"))


def target_matrix(labels: DataFrame) -> DataFrame:
    """One row per bucket: the targets of all stocks in stock order, gaps mean-filled."""
    t = labels.select(*BUCKET, "target").dropDuplicates(BUCKET)
    means = t.groupBy("stock_id").agg(F.avg("target").alias("stock_mean"))
    filled = stock_grid(t, t).join(t, BUCKET, "left").join(means, "stock_id", "left")
    filled = filled.select(*BUCKET, F.coalesce("target", "stock_mean").alias("value"))
    g = filled.groupBy("time_id").agg(F.array_sort(F.collect_list(F.struct("stock_id", "value"))).alias("cells"))
    return g.select(
        "time_id",
        F.transform("cells", lambda c: c["stock_id"]).alias("stock_ids"),
        F.transform("cells", lambda c: c["value"]).alias("targets"),
    )


def _bucket_vectors_long(labels: DataFrame) -> DataFrame:
    """Mean-filled targets per (bucket, stock), each stock scaled to [−1, 1]."""
    t = labels.select(*BUCKET, "target").dropDuplicates(BUCKET)
    stats = t.groupBy("stock_id").agg(
        F.avg("target").alias("m"), F.min("target").alias("lo"), F.max("target").alias("hi")
    )
    f = stock_grid(t, t).join(t, BUCKET, "left").join(stats, "stock_id", "left")
    v = F.coalesce("target", "m")
    scaled = F.coalesce(F.lit(-1.0) + F.lit(2.0) * F.try_divide(v - F.col("lo"), F.col("hi") - F.col("lo")), F.lit(0.0))
    return f.select(*BUCKET, scaled.alias("x"))


def group_folds(labels: DataFrame, folds: int = FOLDS, stratum_size: int = 10000) -> DataFrame:
    """Assign whole buckets to folds, spread evenly over the space of target vectors.

    Buckets are ordered by the distance of their scaled target vector to the centroid
    and dealt to folds in a snake order (0..4, 4..0, ...), so every fold samples near
    and far buckets alike and fold sizes differ by at most one. The ordering is done
    per distance stratum (quantile ranges of about ``stratum_size`` buckets) with a
    global offset per stratum, so no single task orders all buckets.
    """
    x = _bucket_vectors_long(labels)
    centroid = x.groupBy("stock_id").agg(F.avg("x").alias("c"))
    d = x.join(centroid, "stock_id").groupBy("time_id").agg(
        F.sqrt(F.sum((F.col("x") - F.col("c")) ** 2)).alias("dist")
    )
    d = d.persist()
    n = d.count()
    strata = max(1, math.ceil(n / stratum_size))
    if strata > 1:
        probs = [i / strata for i in range(1, strata)]
        cuts = sorted(set(d.approxQuantile("dist", probs, 1.0 / (10 * strata))))
        splits = [-float("inf"), *cuts, float("inf")]
        d = Bucketizer(splits=splits, inputCol="dist", outputCol="stratum").transform(d)
    else:
        d = d.withColumn("stratum", F.lit(0.0))
    sizes = d.groupBy("stratum").agg(F.count(F.lit(1)).alias("k"))
    offsets = sizes.select(
        "stratum", (F.sum("k").over(Window.orderBy("stratum")) - F.col("k")).alias("start")
    )
    ranked = d.join(F.broadcast(offsets), "stratum").select(
        "time_id",
        (F.col("start") + F.row_number().over(Window.partitionBy("stratum").orderBy("dist", "time_id")) - 1).alias("pos"),
    )
    r = F.col("pos") % folds
    snake = F.when(F.floor(F.col("pos") / folds) % 2 == 0, r).otherwise(F.lit(folds - 1) - r)
    bucket_fold = ranked.select("time_id", snake.cast("int").alias("fold"))
    return labels.select(*BUCKET).dropDuplicates(BUCKET).join(bucket_fold, "time_id").select(*BUCKET, "fold")


def mean_impute(train: DataFrame, frames: list[DataFrame], cols: list[str]) -> list[DataFrame]:
    """Fill nulls with the training means of each column, in every frame."""
    means = train.agg(*[F.avg(c).alias(c) for c in cols]).first()
    out = []
    for df in frames:
        fills = {c: F.coalesce(F.col(c), F.lit(means[c])).alias(c) if means[c] is not None else F.col(c) for c in cols}
        out.append(df.select(*[fills.get(c, F.col(c)) for c in df.columns]))
    return out


def minmax_scale(train: DataFrame, frames: list[DataFrame], cols: list[str], lo_to: float = -1.0, hi_to: float = 1.0) -> list[DataFrame]:
    """Scale each column to [lo_to, hi_to] by its training minimum and maximum."""
    row = train.agg(*[F.min(c).alias(f"{c}_lo") for c in cols], *[F.max(c).alias(f"{c}_hi") for c in cols]).first()
    out = []
    for df in frames:
        scaled = {}
        for c in cols:
            lo, hi = row[f"{c}_lo"], row[f"{c}_hi"]
            if lo is None or hi is None or hi == lo:
                scaled[c] = F.lit(None).cast("double").alias(c)
            else:
                scaled[c] = (F.lit(lo_to) + F.lit(hi_to - lo_to) * (F.col(c) - F.lit(lo)) / F.lit(hi - lo)).alias(c)
        out.append(df.select(*[scaled.get(c, F.col(c)) for c in df.columns]))
    return out


def _knot_table(knots: list[float]) -> tuple[list[float], list[float], list[float]]:
    """Distinct knot values with the lowest and highest probability they carry."""
    n = len(knots)
    values: list[float] = []
    lo: list[float] = []
    hi: list[float] = []
    for i, v in enumerate(knots):
        p = i / (n - 1) if n > 1 else 0.5
        if values and v == values[-1]:
            hi[-1] = p
        else:
            values.append(v)
            lo.append(p)
            hi.append(p)
    return values, lo, hi


def count_at_or_below(x: Column, sorted_values: Column, n: int) -> Column:
    """Number of elements of an ascending array that are at or below ``x``.

    A binary search of ``ceil(log2(n + 1))`` steps, written as an ``aggregate`` over a
    fixed-length array so it runs on the JVM and the plan stays small.
    """
    steps = max(1, math.ceil(math.log2(n + 1)) + 1)
    start = F.struct(F.lit(0).alias("lo"), F.lit(n).alias("hi"))

    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        go_right = F.element_at(sorted_values, mid + 1) <= x
        moved = F.when(go_right, F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi"))).otherwise(
            F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
        )
        return F.when(acc["lo"] < acc["hi"], moved).otherwise(acc)

    return F.aggregate(F.array_repeat(F.lit(0), steps), start, step)["lo"]


def quantile_cdf(x: Column, j: Column, knots: list[float]) -> Column:
    """Piecewise-linear CDF through ``knots`` at probabilities i/(n−1).

    ``j`` is the number of distinct knots at or below ``x`` (from ``Bucketizer``'s
    binary search). A value equal to a knot shared by several quantiles takes the
    middle of their probabilities; values beyond the knots get 0 or 1.
    """
    values, lo, hi = _knot_table(knots)
    m = len(values)
    vals = double_array(values)
    los = double_array(lo)
    his = double_array(hi)
    here = F.greatest(j, F.lit(1))
    after = F.least(j + 1, F.lit(m))
    at = F.element_at(vals, here)
    nxt = F.element_at(vals, after)
    p_here_hi = F.element_at(his, here)
    p_here_mid = (F.element_at(los, here) + p_here_hi) / 2.0
    p_next_lo = F.element_at(los, after)
    inner = p_here_hi + (x - at) / (nxt - at) * (p_next_lo - p_here_hi)
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(j == 0, F.lit(0.0))
        .when(x == at, p_here_mid)
        .when(j >= m, F.lit(1.0))
        .otherwise(inner)
    )


def quantile_normal(
    train: DataFrame, frames: list[DataFrame], cols: list[str], n_quantiles: int = 2000, accuracy: int = 20000
) -> list[DataFrame]:
    """Map columns to standard normal scores through their training quantiles.

    Knots lie between the two order statistics around each quantile, which come from
    ``percentile_approx`` (rank error 1/accuracy, bounded memory); the CDF is interpolated and clipped to [1e-7, 1 − 1e-7] before Φ⁻¹.
    """
    sizes = train.agg(*[F.count(c).alias(c) for c in cols]).first()
    at = {c: [i * (sizes[c] - 1) / (n_quantiles - 1) for i in range(n_quantiles)] for c in cols if sizes[c]}

    def order_statistics(c: str, extra: int) -> Column:
        ranks = [min(math.floor(h) + extra, sizes[c] - 1) for h in at[c]]
        return F.percentile_approx(c, double_array([(r + 0.5) / sizes[c] for r in ranks]), accuracy)

    found = train.agg(F.lit(0), *[order_statistics(c, x).alias(f"{c}_{x}") for c in at for x in (0, 1)]).first()
    row: dict[str, list[float] | None] = dict.fromkeys(cols)
    for c, places in at.items():
        row[c] = [a + (h % 1) * (b - a) for h, a, b in zip(places, found[f"{c}_0"], found[f"{c}_1"], strict=True)]
    out = []
    for df in frames:
        order = list(df.columns)
        for c in cols:
            knots = row[c]
            if not knots:
                df = df.withColumn(c, F.lit(None).cast("double"))
                continue
            values, _, _ = _knot_table(list(knots))
            df = df.withColumn("_qn_j", count_at_or_below(F.col(c), double_array(values), len(values)))
            p = F.least(F.greatest(quantile_cdf(F.col(c), F.col("_qn_j"), list(knots)), F.lit(1e-7)), F.lit(1 - 1e-7))
            # Stage the probability as a column so Φ⁻¹'s polynomials reference it
            # instead of copying the interpolation into every term.
            df = df.withColumn("_qn_p", p)
            df = df.withColumn(c, F.when(F.col(c).isNotNull(), norm_ppf(F.col("_qn_p")))).drop("_qn_j", "_qn_p")
        out.append(df.select(*order))
    return out


def rmspe(target: Column, prediction: Column) -> Column:
    """Root mean squared percentage error over rows with a positive target."""
    e = F.when(target > 0, (target - prediction) / target)
    return F.sqrt(F.avg(e * e))
