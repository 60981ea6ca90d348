from __future__ import annotations

import itertools

import pytest

from sitecast.operators import hourly
from sitecast.sources.tables import load_table


def test_versions_are_ordered_by_load_time_then_row_id(spark):
    # The session time zone has a DST gap at 2:00 on 14 March 2021, which must not affect timestamp_ntz ordering.
    timestamps = [
        None,
        "0001-01-01",
        "1969-12-31 23:59:59.999999",
        "1970-01-01",
        "2021-03-14 02:30",
        "2021-03-14 03:10",
    ]
    timestamps += ["9999-12-31 23:59:59.999998", "9999-12-31 23:59:59.999999"]
    versions = itertools.product(
        timestamps, [None, 1 - 2**63, -1, 0, 1, 2**63 - 2, 2**63 - 1]
    )
    df = spark.createDataFrame(
        [(n, *version) for n, version in enumerate(versions)],
        "n int, at string, row_id long",
    )
    df = df.selectExpr("n", "CAST(at AS timestamp_ntz) AS loaded_at", "row_id")
    sort_keys = [
        key for _, key in sorted(df.select("n", hourly.load_order()).collect())
    ]
    assert all(earlier < later for earlier, later in itertools.pairwise(sort_keys))


@pytest.mark.parametrize(
    "reduce", [hourly.hourly_values, hourly.hourly_series, hourly.measures_side_by_side]
)
def test_deduplication_uses_hash_aggregate_without_sort(
    spark, small_dir, reduce, capsys
):
    reduce(load_table(spark, small_dir, "observations")).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan
