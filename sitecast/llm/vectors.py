"""Helpers for reading, validating and converting embedding columns."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from sitecast.functions.columns import quoted
from sitecast.llm.frames import store
from sitecast.operators.joins import fixed_row_bytes, join_lookup
from sitecast.sources.scratch import materialize

IS_NONZERO = "exists(vector, x -> x != 0)"
DIGEST_EXPR = "unhex(sha2(string(vector), 256)) AS digest"


@dataclass(frozen=True)
class StoredVectors:
    """Stored rows from `select_valid_vectors` with their L2 norm (`length`), plus the row count and maximum dimension."""

    rows: DataFrame
    count: int
    width: int

    def draw(self, n_vectors: int, seed: int) -> pa.Table:
        """Collect a deterministic sample: the `id` and `vector` of up to `n_vectors` rows with the lowest id hashes."""
        id_hash = xxhash64(lit(seed), "id")
        candidates = self.rows.filter(
            id_hash / 2.0**64 + 0.5 <= (2 * n_vectors + 100) / max(self.count, 1)
        )
        return (
            candidates.orderBy(id_hash, "id")
            .limit(n_vectors)
            .select("id", "vector")
            .toArrow()
        )


def select_valid_vectors(
    df: DataFrame,
    id_col: str,
    vector_col: str,
    condition: str = "true",
    label_col: str | None = None,
) -> DataFrame:
    """Return one finite `vector` satisfying `condition` per non-null `id`, keeping the smallest if there are several.

    If `label_col` is given, it is included as `label` and rows with a null label are dropped. The ids are scanned
    first, so that only vectors with duplicate ids are shuffled.
    """
    columns = {"vector": vector_col} | ({"label": label_col} if label_col else {})
    rows = df.select(
        col(quoted(id_col)).cast("bigint"), *map(quoted, columns.values())
    ).toDF("id", *columns)
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in rows.columns)
    valid_df = rows.filter(
        f"{not_null} AND forall(vector, x -> abs(double(x)) < double('inf')) AND {condition}"
    )
    duplicate_ids = materialize(
        rows.select("id")
        .dropna()
        .groupBy("id")
        .count()
        .filter("count > 1")
        .select("id")
    )
    if not (n_bytes := duplicate_ids.count() * fixed_row_bytes(duplicate_ids)):
        return valid_df
    unique, duplicates = (
        join_lookup(valid_df, duplicate_ids, ["id"], how, n_bytes)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(
        duplicates.groupBy("id")
        .agg(F.min(struct(*columns)).alias("row"))
        .select("id", "row.*")
    )


def store_vectors(vectors: DataFrame, folder: str | None = None) -> StoredVectors:
    """Store `select_valid_vectors` output with its norms. Raise if a norm exceeds 1e150, as products could overflow."""
    norm = expr(
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS length"
    )
    rows = store(vectors.select("*", norm), folder)
    count, width, max_norm = rows.selectExpr(
        "count(*)", "max(size(vector))", "max(length)"
    ).first()
    if count and max_norm > 1e150:
        raise ValueError("Some vectors are too long to be compared in double precision")
    return StoredVectors(rows, count, width or 1)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike, width: int = 1
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to the longest vector and to at least `width` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def as_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int = 1) -> np.ndarray:
    """L2-normalise non-zero vectors, rescaling them first so that their squares do not overflow or underflow."""
    matrix = as_matrix(vectors, float, width)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
