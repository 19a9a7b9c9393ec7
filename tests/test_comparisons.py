"""Correlations, drift, fold scores and the order of buckets against brute force on made-up rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from volsmith.operators.correlation import pair_correlations
from volsmith.operators.drift import feature_drift


def test_correlations_match_brute_force_on_rows_with_gaps(spark):
    pick = np.random.default_rng(3)
    x = pick.normal(0, 1, (500, 6)) @ pick.normal(0, 1, (6, 6)) * [1, 1e6, 1e-6, 1, 1, 1] + [0, 1e9, 0, 5, 0, 0]
    x[pick.random(x.shape) < 0.3] = np.nan
    table = pd.DataFrame(x, columns=list("fbcade"))
    table["same"], table["none"] = 0.1, np.nan
    table["near"] = np.where(np.isnan(table["a"]), np.arange(500.0), 7.3)  # constant where a has values
    table["far"] = np.where(np.arange(500) == 77, 1e4 + 1e-5, 1e4)
    rows = table.astype(object).where(table.notna(), None)
    rows.loc[3, "e"] = float("inf")
    df = spark.createDataFrame([tuple(r) for r in rows.itertuples(index=False)], ", ".join(f"{c} double" for c in table)).repartition(5)
    got = pair_correlations(df, list(table)).collect()
    table.loc[3, "e"] = np.nan
    assert len(got) == 45 and all(r["feature_a"] < r["feature_b"] for r in got)
    for r in got:
        both = table[[r["feature_a"], r["feature_b"]]].dropna()
        assert r["rows"] == len(both)
        if len(both) < 2 or (both.nunique() == 1).any():
            assert r["corr"] is None, r
        else:
            centred = both - both.mean()
            assert r["corr"] == pytest.approx(np.corrcoef(centred.T)[0, 1], abs=1e-8), r


def test_drift_is_the_area_between_distributions(spark):
    pick = np.random.default_rng(5)
    sides = {"train": pick.integers(0, 30, 300) / 7, "test": pick.integers(5, 50, 170) / 7}
    frame = lambda x, y: spark.createDataFrame([(float(v), u, 1, None) for v, u in zip(x, [*y, *[None] * (len(x) - len(y))], strict=True)], "a double, b double, same int, none double")
    got = {r["feature"]: r for r in feature_drift(frame(sides["train"], [0.0, 2.0]), frame(sides["test"], [1.0, 1.0]), ["a", "b", "same", "none"]).collect()}
    grid = np.unique(np.concatenate(list(sides.values())))
    below = [np.searchsorted(np.sort(x), grid, "right") / len(x) for x in sides.values()]
    area = np.sum(np.abs(below[0] - below[1])[:-1] * np.diff(grid))
    assert got["a"]["shift"] == pytest.approx(area / sides["train"].std(ddof=1))
    assert got["a"]["shift"] >= abs(got["a"]["train_mean"] - got["a"]["test_mean"]) / sides["train"].std(ddof=1) - 1e-12
    assert got["b"]["shift"] == pytest.approx(0.7071, abs=1e-4)
    assert tuple(got["same"]) == ("same", 300, 170, 1.0, 1.0, None) and tuple(got["none"]) == ("none", 0, 0, None, None, None)
