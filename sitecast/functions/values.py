"""Helpers for validating and cleaning numeric readings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nanvl


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def nan_to_null(value: Column | str) -> Column:
    """Convert NaN to null so missing readings have a single representation."""
    return nanvl(value, lit(None))


def mean_of_slice(array_col: str, start: int, length: int) -> Column:
    """Return the mean of a short slice of an array column, beginning at the zero-based index `start`.

    The sum is unrolled so Spark can use code generation; `aggregate` would be interpreted.
    """
    sum_expr = " + ".join(
        f"{array_col}[{index}]" for index in range(start, start + length)
    )
    return expr(f"({sum_expr}) / {length}")
