"""Exact inner products of integer vectors of any magnitude, and norm bucketing for inner product search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, raise_error, transform, when

from sitecast.functions.columns import quoted
from sitecast.llm.shards import SAFETY
from sitecast.llm.vectors import StoredVectors, as_matrix, store_vectors

# Products that overflow 64 bits saturate to these sentinels, so they still sort before or after all other values.
POSITIVE_OVERFLOW = 2**63 - 1
NEGATIVE_OVERFLOW = -POSITIVE_OVERFLOW

_BUCKET_SIZES = (64, 1024)
_BUCKET_LENGTH_RATIO = 0.9
# If the product of two norms is below these limits, every partial sum is exact in float64 or int64, respectively.
_EXACT_DOUBLE_LIMIT = 2.0**52
_EXACT_LONG_LIMIT = 2.0**62
_ELEMENTS_PER_BATCH = 1 << 20


def quantize(vector_col: str, scale: float) -> Column:
    """Quantize each component to floor(scale * x), as a double to avoid overflow. Non-finite values are unchanged."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        rounded = when(
            F.abs(scaled) < _EXACT_DOUBLE_LIMIT, floor(scaled).cast("double")
        )
        return rounded.when(F.abs(scaled) < np.inf, scaled).otherwise(x)

    return transform(quoted(vector_col), quantize_component)


def store_integer_vectors(vectors: DataFrame) -> StoredVectors:
    """Store vectors with `store_vectors`, raising TypeError if any component is not integer-valued."""
    stored = store_vectors(vectors)
    if not stored.rows.filter("exists(vector, x -> x != rint(x))").isEmpty():
        raise TypeError("Vectors must hold integers; see quantize")
    return stored


def checked_score(score_col: str) -> Column:
    """A column of products, which fails the query at one that does not fit 64 bits."""
    overflow = raise_error(
        "An inner product in the result does not fit 64 bits; quantize at a smaller scale"
    )
    return when(
        col(score_col).isin(NEGATIVE_OVERFLOW, POSITIVE_OVERFLOW), overflow
    ).otherwise(col(score_col))


class IntegerVectors:
    """A batch of integer vectors with their source row indices (`rows`), ids and L2 norms (`lengths`)."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, values: np.ndarray):
        self.rows = rows
        self.ids = ids
        self.values = values
        self.floats = values.astype(float, copy=False)
        self.lengths = np.linalg.norm(self.floats, axis=1)

    @classmethod
    def of(cls, table: pa.Table, width: int) -> IntegerVectors:
        dtype = (
            np.int64 if pa.types.is_integer(table["vector"].type.value_type) else float
        )
        return cls(
            np.arange(len(table)),
            table["id"].to_numpy(),
            as_matrix(table["vector"], dtype, width),
        )

    def take(self, indices: np.ndarray) -> IntegerVectors:
        return IntegerVectors(
            self.rows[indices], self.ids[indices], self.values[indices]
        )

    def directions(self) -> np.ndarray:
        return self.floats / np.maximum(self.lengths, 1)[:, None]

    def buckets(self) -> Iterator[IntegerVectors]:
        """Yield buckets of vectors with similar norms, largest norms first, each sorted by id."""
        order = np.lexsort((self.ids, -self.lengths))
        neg_norms, start = -self.lengths[order], 0
        while start < len(order):
            n_similar = (
                np.searchsorted(
                    neg_norms, neg_norms[start] * _BUCKET_LENGTH_RATIO, "right"
                )
                - start
            )
            indices = order[start : start + np.clip(n_similar, *_BUCKET_SIZES)]
            start += len(indices)
            yield self.take(indices[np.argsort(self.ids[indices])])

    def local_thresholds(
        self, thresholds: np.ndarray, bucket: IntegerVectors
    ) -> np.ndarray:
        """Convert inner product thresholds to minimum cosines for `bucket`. Above 1, the bucket can be pruned."""
        return np.where(
            thresholds > 0,
            thresholds / np.maximum(self.lengths * bucket.lengths.max(), 0.5) - SAFETY,
            -1,
        )


def inner_product_matrix(left: IntegerVectors, right: IntegerVectors) -> np.ndarray:
    """Return the exact inner product matrix, computing a pair separately only if float64 could lose precision."""
    products = left.floats @ right.floats.T
    if left.lengths.max() * right.lengths.max() < _EXACT_DOUBLE_LIMIT:
        return products.astype(np.int64)
    needs_fallback = np.outer(left.lengths, right.lengths) >= _EXACT_DOUBLE_LIMIT
    products = np.where(needs_fallback, 0, products).astype(np.int64)
    products[needs_fallback] = paired_inner_products(
        left, right, *np.nonzero(needs_fallback)
    )
    return products


def paired_inner_products(
    left: IntegerVectors,
    right: IntegerVectors,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Return exact inner products for the given index pairs, using int64 where safe and Python ints otherwise."""
    products = np.zeros(len(left_idx), np.int64)
    bounds = left.lengths[left_idx] * right.lengths[right_idx]
    may_overflow = bounds >= _EXACT_LONG_LIMIT
    batch_size = _ELEMENTS_PER_BATCH // left.values.shape[1] + 1
    for mask, convert in (
        (~may_overflow & (bounds > 0), np.int64),
        (may_overflow, np.frompyfunc(int, 1, 1)),
    ):
        pairs = np.flatnonzero(mask)
        for batch in np.split(pairs, range(batch_size, len(pairs), batch_size)):
            sums = (
                convert(left.values[left_idx[batch]])
                * convert(right.values[right_idx[batch]])
            ).sum(axis=1)
            products[batch] = sums.clip(NEGATIVE_OVERFLOW, POSITIVE_OVERFLOW)
    return products
