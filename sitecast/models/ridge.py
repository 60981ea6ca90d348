"""Multi-target ridge regression in a single pass over the samples.

The pass accumulates the Gram matrix: the summed products of all pairs of columns. A model for any choice of input
and target columns can be solved from this small matrix, and groups of samples can be combined by adding their matrices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sitecast.models.arrays import Windows, sum_over_tasks
from sitecast.sources.tables import write_table

MODEL_SCHEMA = "lead_hours int, term int, coefficient double, n_samples bigint"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with coefficients of shape (terms, targets). Term 0 is the intercept."""

    coefficients: np.ndarray
    n_samples: int

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return predictions of shape (samples, targets) for an array of shape (samples, inputs)."""
        return self.coefficients[0] + inputs @ self.coefficients[1:]

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write one row per target and term, and return the saved table. `lead_hours` is the 1-based target index."""
        term_idx, target_idx = np.indices(
            self.coefficients.shape, dtype=np.int32
        ).reshape(2, -1)
        columns = {
            "lead_hours": target_idx + 1,
            "term": term_idx,
            "coefficient": self.coefficients.ravel(),
            "n_samples": np.full(len(term_idx), self.n_samples),
        }
        return write_table(
            spark.createDataFrame(pa.table(columns), MODEL_SCHEMA).coalesce(1), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by `save`."""
        rows = sorted(spark.read.schema(MODEL_SCHEMA).parquet(path).collect())
        if not rows:
            return cls(np.empty((0, 0)), 0)
        coefficients = np.array([row.coefficient for row in rows]).reshape(
            rows[-1].lead_hours, -1
        )
        return cls(coefficients.T, rows[0].n_samples)


def cross_products(
    packed: DataFrame,
    span: int,
    columns_fn: Callable[[Windows], np.ndarray],
    group_key_fn: Callable[[Windows], np.ndarray] | None = None,
) -> dict[int, np.ndarray]:
    """Compute the Gram matrix of an intercept column and the output of `columns_fn` for each group of samples.

    Without `group_key_fn`, all samples are aggregated under the key 0.
    """

    def accumulate(chunks: Iterator[Windows]) -> dict[int, np.ndarray]:
        totals: dict[int, np.ndarray] = {}
        for windows in chunks:
            design_matrix = np.insert(columns_fn(windows), 0, 1.0, axis=1)
            group_keys = (
                group_key_fn(windows)
                if group_key_fn
                else np.zeros(len(design_matrix), int)
            )
            for key in np.unique(group_keys):
                rows = design_matrix[group_keys == key]
                totals[key] = totals.get(key, 0) + rows.T @ rows
        return totals

    totals = sum_over_tasks(packed, span, accumulate)
    return {
        key: total.reshape(math.isqrt(total.size), -1) for key, total in totals.items()
    }


def solve_ridge(
    gram_matrix: np.ndarray, inputs: slice, targets: slice, penalty: float = 1.0
) -> LinearModel:
    """Minimise the squared errors plus `penalty` times the squared weights. The intercept is not penalised."""
    n_samples = gram_matrix[0, 0]
    means = gram_matrix[0, 1:] / n_samples
    scatter = gram_matrix[1:, 1:] - n_samples * np.outer(means, means)
    xtx = scatter[inputs, inputs]
    weights = np.linalg.lstsq(
        xtx + penalty * np.eye(len(xtx)), scatter[inputs, targets], rcond=None
    )[0]
    return LinearModel(
        np.vstack([means[targets] - means[inputs] @ weights, weights]), int(n_samples)
    )
