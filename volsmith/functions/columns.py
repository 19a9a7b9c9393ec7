"""Per-row formulas over book and trade snapshots."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from volsmith.keys import BUCKET, SEC, WINDOW_SECONDS, WINDOWS


def bucket_order() -> WindowSpec:
    """Snapshots of one stock-bucket in second order."""
    return Window.partitionBy(*BUCKET).orderBy(SEC)


def bucket_whole() -> WindowSpec:
    """All snapshots of one stock-bucket, as one frame."""
    return bucket_order().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def wap(level: int = 1) -> Column:
    """Size-weighted price of one book level.

    ``(bid_price·ask_size + ask_price·bid_size) / (bid_size + ask_size)``; null when the
    sizes sum to 0 or an input is null.
    """
    bp, ap = F.col(f"bid_price{level}"), F.col(f"ask_price{level}")
    bs, a_s = F.col(f"bid_size{level}"), F.col(f"ask_size{level}")
    return F.try_divide(bp * a_s + ap * bs, bs + a_s)


def safe_log(x: Column) -> Column:
    """Natural log, null for non-positive or null input."""
    return F.when(x > 0, F.log(x))


def log_return(x: Column | str, order: WindowSpec | None = None) -> Column:
    """``ln x − ln x_prev`` between consecutive snapshots; null for the first one."""
    x = F.col(x) if isinstance(x, str) else x
    lx = safe_log(x)
    return lx - F.lag(lx).over(order or bucket_order())


def first_difference(x: Column | str, order: WindowSpec | None = None) -> Column:
    x = F.col(x) if isinstance(x, str) else x
    return x - F.lag(x).over(order or bucket_order())


def relative_spread(level: int = 1) -> Column:
    """``(ask − bid) / ((ask + bid) / 2)`` of one level."""
    bp, ap = F.col(f"bid_price{level}"), F.col(f"ask_price{level}")
    return F.try_divide(ap - bp, (ap + bp) / F.lit(2.0))


def row_id(stock: str = "stock_id", time: str = "time_id") -> Column:
    """Forecast key ``"{stock_id}-{time_id}"``."""
    return F.concat_ws("-", F.col(stock).cast("string"), F.col(time).cast("string"))


def subwindow(rebased_second: Column | str) -> Column:
    """Index 0..5 of the 100-second window holding a rebased second, else null.

    Negative, null and past-the-bucket seconds fall into no window; integer division is
    never applied to a negative second.
    """
    s = F.col(rebased_second) if isinstance(rebased_second, str) else rebased_second
    last = WINDOWS * WINDOW_SECONDS - 1
    return F.when((s >= 0) & (s <= last), F.floor(s / WINDOW_SECONDS).cast("int"))


def finite_or_null(x: Column) -> Column:
    """±inf and NaN become null."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def double_array(values: list[float]) -> Column:
    """A literal ``array<double>`` built from one SQL expression.

    Much cheaper to plan than one ``lit`` per element for long arrays; ``repr`` of a
    float round-trips exactly.
    """
    if not values:
        return F.array().cast("array<double>")
    return F.expr("array(" + ", ".join(f"{float(v)!r}D" for v in values) + ")")


def int_array(values: list[int]) -> Column:
    """A literal ``array<int>`` built from one SQL expression."""
    if not values:
        return F.array().cast("array<int>")
    return F.expr("array(" + ", ".join(str(int(v)) for v in values) + ")")
