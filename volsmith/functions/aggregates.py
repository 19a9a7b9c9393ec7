"""Aggregate expressions over the snapshots of one group.

These are building blocks for one ``groupBy(...).agg(...)`` pass: each takes columns
that a preceding window has prepared (lags, group means) and returns an aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from volsmith.keys import WINDOWS


def realized_volatility(r: Column | str) -> Column:
    """``sqrt(Σ r²)`` over non-null returns; 0 when there are none."""
    r = F.col(r) if isinstance(r, str) else r
    return F.sqrt(F.coalesce(F.sum(r * r), F.lit(0.0)))


def quadpower_quarticity(
    x: Column, x1: Column, x2: Column, x3: Column, n: Column | None = None
) -> Column:
    """``n·π²/4·Σ xᵢ·xᵢ₋₁·xᵢ₋₂·xᵢ₋₃`` over full four-row frames, on levels.

    ``x1..x3`` are the three lags of ``x``. Null when the group has fewer than four rows
    or any value is null.
    """
    n = F.count(F.lit(1)) if n is None else n
    total = F.sum(x * x1 * x2 * x3)
    ok = (n >= 4) & (F.count(x) == n)
    return F.when(ok, n * F.lit(math.pi**2 / 4.0) * total)


def energy(x: Column) -> Column:
    """Mean of squares."""
    return F.avg(x * x)


def median_abs_deviation(x: Column, group_mean: Column) -> Column:
    """Median of ``|x − mean(x)|``; ``group_mean`` is the group's mean on every row."""
    return F.median(F.abs(x - group_mean))


def tendency(price: Column, prev_price: Column, size: Column) -> Column:
    """``Σ 100·(pᵢ − pᵢ₋₁)/pᵢ·sᵢ``, dividing by the current price; 0 for one print."""
    step = F.try_divide(price - prev_price, price) * F.lit(100.0) * size
    return F.coalesce(F.sum(step), F.lit(0.0))


def window_sum(value: Column, window: Column, w: int) -> Column:
    """Sum of ``value`` over rows of sub-window ``w``; null when the window is empty."""
    return F.sum(F.when(window == F.lit(w), value))


def line_fit(values: list[Column], at: float) -> dict[str, Column]:
    """Least-squares line ``y = a + b·i`` through ``values`` at ``i = 0..len-1``.

    Returns the level ``a + at·b`` as ``intercept``, the slope ``b`` and the residual
    sum of squares as ``error``. Closed form, so it runs as plain column arithmetic.
    """
    k = len(values)
    xbar = (k - 1) / 2.0
    sxx = sum((i - xbar) ** 2 for i in range(k))
    mean = sum(values[1:], values[0]) / F.lit(float(k))
    slope = sum(((i - xbar) * v for i, v in enumerate(values[1:], start=1)), values[0] * (-xbar)) / F.lit(sxx)
    a = mean - F.lit(xbar) * slope
    resid = [(v - (a + F.lit(float(i)) * slope)) for i, v in enumerate(values)]
    error = sum((r * r for r in resid[1:]), resid[0] * resid[0])
    return {"intercept": a + F.lit(float(at)) * slope, "slope": slope, "error": error}


def trend_columns(prefix: str, values: list[Column], at: float) -> list[Column]:
    """``{prefix}_intercept``, ``_slope`` and ``_error`` of a six-window series."""
    assert len(values) == WINDOWS
    fit = line_fit(values, at)
    return [fit[k].alias(f"{prefix}_{k}") for k in ("intercept", "slope", "error")]
