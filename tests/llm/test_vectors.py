from __future__ import annotations

import pytest

from sitecast.llm.vectors import IS_NONZERO, select_valid_vectors
from sitecast.operators import joins
from tests.compare import collect_sorted_rows
from tests.measuring import describe_shuffle_schemas


def test_vectors_with_distinct_ids_are_not_shuffled(spark):
    valid_df = select_valid_vectors(
        spark.range(100).selectExpr("id", "array(id, 0) AS v"), "id", "v", IS_NONZERO
    )
    assert describe_shuffle_schemas(valid_df) == "" and valid_df.count() == 99


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_keeps_smallest_valid_vector_per_id_even_for_hot_keys(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    rows = [(1, [float(n % 90)], "ba"[n // 150]) for n in range(300)]
    rows += [
        (2, [0.5], None),
        (2, [None], "a"),
        (2, [7.0], "c"),
        (3, [4.0], "d"),
        (4, None, "a"),
        (4, [0.0], "a"),
    ]
    df = spark.createDataFrame(
        [*rows, *[(None, [1.0], "a")] * 2], "count bigint, v array<double>, kind string"
    )
    valid_df = select_valid_vectors(df, "count", "v", IS_NONZERO, "kind").selectExpr(
        "id", "vector[0] AS first", "label"
    )
    assert collect_sorted_rows(valid_df) == [(1, 1, "a"), (2, 7, "c"), (3, 4, "d")]
