"""Pearson correlations of every pair of columns, each over the rows where both have a value."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs whose rows are held at once in the second look at nearly constant columns.
CHUNK = 256
_CLOSER = ["pair", "la", "lb", "ha", "hb", "xa", "xb", "xxa", "xxb", "xab"]
SCHEMA = "feature_a string, feature_b string, corr double, rows bigint"


def _values(frame: pd.DataFrame) -> np.ndarray:
    """The frame's values, with NaN for nulls and infinite ones."""
    values = frame.to_numpy(dtype=float, na_value=np.nan)
    return np.where(np.isfinite(values), values, np.nan)


def _ranges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number, sum and range of each column's values in a batch."""
    for frame in frames:
        x = _values(frame)
        there = ~np.isnan(x)
        low, high = np.where(there, x, np.inf).min(axis=0, initial=np.inf), np.where(there, x, -np.inf).max(axis=0, initial=-np.inf)
        yield pd.DataFrame({"i": np.arange(x.shape[1]), "n": there.sum(axis=0), "x": np.nansum(x, axis=0), "low": low, "high": high})


def _sums(frames: Iterator[pd.DataFrame], means: np.ndarray, scales: np.ndarray) -> Iterator[pd.DataFrame]:
    """Moments of all pairs over one partition, as products of whole blocks of rows."""
    size = len(means)
    both, first, square, product = (np.zeros((size, size)) for _ in range(4))
    for frame in frames:
        x = (_values(frame) - means) / scales
        there = ~np.isnan(x)
        x, there = np.where(there, x, 0.0), there.astype(float)
        both += there.T @ there
        first += x.T @ there
        square += (x * x).T @ there
        product += x.T @ x
    a, b = np.triu_indices(size, 1)
    columns = [a, b, both[a, b], first[a, b], first[b, a], square[a, b], square[b, a], product[a, b]]
    yield pd.DataFrame(dict(zip(["a", "b", "n", "xa", "xb", "xxa", "xxb", "xab"], columns, strict=True)))


def _closer(frames: Iterator[pd.DataFrame], pairs: np.ndarray, means: np.ndarray, scales: np.ndarray) -> Iterator[pd.DataFrame]:
    """Moments of some pairs around their own means, and the range of both columns."""
    for frame in frames:
        values = _values(frame)
        for at in range(0, len(pairs), CHUNK):
            part = pairs[at : at + CHUNK]
            x = values[:, part]  # rows, pairs, both columns
            there = ~np.isnan(x).any(axis=2, keepdims=True)
            low, high = np.where(there, x, np.inf).min(axis=0), np.where(there, x, -np.inf).max(axis=0)
            x = np.where(there, (x - means[at : at + CHUNK]) / scales[part], 0.0)
            sums = [*x.sum(axis=0).T, *(x * x).sum(axis=0).T, x.prod(axis=2).sum(axis=0)]
            yield pd.DataFrame(dict(zip(_CLOSER, [np.arange(at, at + len(part)), *low.T, *high.T, *sums], strict=True)))


def pair_correlations(table: DataFrame, columns: list[str]) -> DataFrame:
    """``(feature_a, feature_b, corr, rows)`` for every pair, ``feature_a`` first in the alphabet.

    ``rows`` counts the rows where both values are finite. ``corr`` is null with fewer than
    two of them, or where either column is constant over them. The table is read two or three
    times, and only a few sums for each pair of columns reach the driver.
    """
    names = sorted(columns)
    data = table.select(*names)
    found = data.mapInPandas(_ranges, "i int, n long, x double, low double, high double").groupBy("i")
    found = found.agg(F.sum("n").alias("n"), F.sum("x").alias("x"), F.min("low").alias("low"), F.max("high").alias("high")).toPandas()
    found = found.set_index("i").reindex(range(len(names)), fill_value=0.0)
    varied = (found["low"] < found["high"]).to_numpy()
    means, scales = (found["x"] / found["n"].clip(lower=1)).to_numpy(), np.where(varied, found["high"] - found["low"], 1.0)

    sums = data.mapInPandas(lambda frames: _sums(frames, means, scales), "a int, b int, n double, xa double, xb double, xxa double, xxb double, xab double")
    sums = sums.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "xa", "xb", "xxa", "xxb", "xab")]).toPandas()
    result = pd.DataFrame(list(combinations(range(len(names)), 2)), columns=["a", "b"]).merge(sums, "left", on=["a", "b"]).fillna(0.0)
    n = result["n"].clip(lower=1)
    spread = [result[f"xx{k}"] / n - (result[f"x{k}"] / n) ** 2 for k in "ab"]
    # Sums of rounded squares cannot tell a constant from a nearly constant column.
    unsure = np.logical_or.reduce([s <= 1e-6 * result[f"xx{k}"] / n for s, k in zip(spread, "ab", strict=True)])
    moving = varied[result["a"]] & varied[result["b"]] & (result["n"] >= 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = (result["xab"] / n - result["xa"] * result["xb"] / n**2) / np.sqrt(spread[0] * spread[1])
    result["corr"] = corr.clip(-1, 1).where(moving & ~unsure)

    again = result[moving & unsure]
    if len(again):
        pairs = again[["a", "b"]].to_numpy()
        centres = (again[["xa", "xb"]].to_numpy() / again[["n"]].to_numpy()) * scales[pairs] + means[pairs]
        found = data.mapInPandas(lambda frames: _closer(frames, pairs, centres, scales), ", ".join(f"{c} {'int' if c == 'pair' else 'double'}" for c in _CLOSER))
        ends = [f(c).alias(c) for f, some in ((F.min, ("la", "lb")), (F.max, ("ha", "hb")), (F.sum, _CLOSER[5:])) for c in some]
        exact = found.groupBy("pair").agg(*ends).orderBy("pair").toPandas()
        n = again["n"].to_numpy()
        product = exact["xab"] - exact["xa"] * exact["xb"] / n
        squares = (exact["xxa"] - exact["xa"] ** 2 / n) * (exact["xxb"] - exact["xb"] ** 2 / n)
        differ = (exact["la"] < exact["ha"]) & (exact["lb"] < exact["hb"]) & (squares > 0)
        result.loc[again.index, "corr"] = (product / np.sqrt(squares.where(differ))).clip(-1, 1).to_numpy()
    rows = [(names[a], names[b], None if np.isnan(c) else float(c), int(k)) for a, b, c, k in result[["a", "b", "corr", "n"]].itertuples(index=False)]
    return table.sparkSession.createDataFrame(rows, SCHEMA)
