"""Row-by-row comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (int, float, str)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def assert_frames_match(spark_df, duck_df: pd.DataFrame, key: list[str], rel=1e-9, abs_=1e-12):
    got = spark_df.toPandas()
    exp = duck_df
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    got = got.sort_values(key, kind="mergesort").reset_index(drop=True)
    exp = exp.sort_values(key, kind="mergesort").reset_index(drop=True)
    bad = []
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                if not (a is None and b is None):
                    bad.append((c, i, a, b))
                continue
            if isinstance(a, tuple) or isinstance(b, tuple):
                same = len(a) == len(b) and all(
                    (x is None and y is None)
                    or (x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_))
                    for x, y in zip(a, b)
                )
                if not same:
                    bad.append((c, i, a, b))
                continue
            if isinstance(a, float) or isinstance(b, float):
                if not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_):
                    bad.append((c, i, a, b))
            elif a != b:
                bad.append((c, i, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
