"""Huber regression with a fixed threshold. MLlib's implementation would rescale the threshold during fitting."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitecast.functions.values import is_finite
from sitecast.sources.scratch import stash

_SCHEMA = pa.schema(
    [("term", pa.string()), ("coefficient", pa.float64()), ("n_hours", pa.int64())]
)


class _HuberStats(NamedTuple):
    """The loss, negative gradient and curvature matrices at the given coefficients, from one pass over the data."""

    coefficients: np.ndarray
    n_rows: int
    loss: float
    descent: np.ndarray
    curvature: np.ndarray
    outlier_curvature: np.ndarray


def fit_huber(
    hourly_df: DataFrame,
    target: str,
    features: Sequence[str],
    threshold: float = 5.0,
    max_passes: int = 200,
) -> DataFrame:
    """Fit a Huber regression on rows whose target and features are all finite, and return one coefficient per term.

    Each pass runs one aggregation. The solver starts with iteratively reweighted least squares (IRLS), which always
    lowers the loss, and shifts towards Newton steps, which converge in a few passes, as long as the loss keeps
    decreasing. Raises RuntimeError if the fit has not converged after `max_passes`.
    """
    for name in (target, *features):
        hourly_df = hourly_df.filter(is_finite(name))
    train_df = stash(hourly_df.select(target, *features))

    def evaluate(coefficients: np.ndarray) -> _HuberStats:
        return _compute_huber_stats(
            train_df, target, ["1D", *features], threshold, coefficients
        )

    best = evaluate(np.zeros(len(features) + 1))
    damping = 1.0
    if best.n_rows == 0:
        return train_df.sparkSession.createDataFrame(_SCHEMA.empty_table())
    for _ in range(max_passes):
        step = _solve_symmetric(
            best.curvature + damping * best.outlier_curvature, best.descent
        )
        if (
            step @ best.descent <= 1e-13 * best.loss
            or np.abs(step).max() <= 1e-12 * np.abs(best.coefficients).max()
        ):
            break
        trial = evaluate(best.coefficients + step)
        if trial.loss < best.loss or damping == 1:
            best, damping = trial, max(damping / 10, 1e-9)
        else:
            damping = min(damping * 10, 1.0)
    else:
        raise RuntimeError(f"The Huber fit did not converge in {max_passes} passes")
    terms = ["intercept", *features]
    coefficient_table = pa.table(
        [terms, best.coefficients + step, [best.n_rows] * len(terms)], schema=_SCHEMA
    )
    return train_df.sparkSession.createDataFrame(coefficient_table)


def _compute_huber_stats(
    df: DataFrame,
    target: str,
    terms: Sequence[str],
    threshold: float,
    coefficients: np.ndarray,
) -> _HuberStats:
    prediction_sql = " + ".join(
        f"double('{float(value)!r}') * {term}"
        for value, term in zip(coefficients, terms)
    )
    delta = f"{float(threshold)!r}D"

    def build_gram_sql(weight_col: str) -> str:
        return f"array({', '.join(f'sum({weight_col} * {min(a, b)} * {max(a, b)})' for a in terms for b in terms)})"

    n_rows, loss, negative_gradient, *curvatures = (
        df.selectExpr("*", f"{target} - ({prediction_sql}) AS residual")
        .selectExpr(
            "*",
            f"greatest(-{delta}, least({delta}, residual)) AS pull",
            f"abs(residual) <= {delta} AS inside",
        )
        .selectExpr(
            "*",
            "double(inside) AS inner_weight",
            "if(inside, 0D, pull / residual) AS outer_weight",
        )
        .selectExpr(
            "count(*)",
            "sum(pull * (residual - pull / 2))",
            f"array({', '.join(f'sum(pull * {term})' for term in terms)})",
            build_gram_sql("inner_weight"),
            build_gram_sql("outer_weight"),
        )
        .collect()[0]
    )
    matrices = (np.array(sums, float).reshape(len(terms), -1) for sums in curvatures)
    return _HuberStats(
        coefficients, n_rows, loss, np.array(negative_gradient, float), *matrices
    )


def _solve_symmetric(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Solve a symmetric linear system that may be poorly scaled or rank-deficient."""
    scale = np.sqrt(np.where(matrix.diagonal() > 0, matrix.diagonal(), 1))
    return (
        np.linalg.lstsq(matrix / np.outer(scale, scale), vector / scale, rcond=1e-13)[0]
        / scale
    )
