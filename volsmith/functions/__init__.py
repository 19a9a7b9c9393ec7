"""Column builders: per-snapshot formulas and per-bucket aggregate expressions.

Everything here returns a ``Column`` that runs inside Spark's generated code; nothing
calls back into Python.
"""

from volsmith.functions.aggregates import (
    energy,
    line_fit,
    median_abs_deviation,
    quadpower_quarticity,
    realized_volatility,
    tendency,
    window_sum,
)
from volsmith.functions.columns import (
    log_return,
    relative_spread,
    row_id,
    subwindow,
    wap,
)

__all__ = [
    "wap",
    "log_return",
    "relative_spread",
    "row_id",
    "subwindow",
    "realized_volatility",
    "quadpower_quarticity",
    "energy",
    "median_abs_deviation",
    "tendency",
    "window_sum",
    "line_fit",
]
