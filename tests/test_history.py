from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from sitecast.operators import joins
from sitecast.operators.history import build_reading_history, readings_as_of
from sitecast.operators.hourly import READING_KEY, hourly_values
from sitecast.plans.archive_sql import READING_HISTORY
from sitecast.session import session_setting
from sitecast.sources.tables import load_table, write_table
from tests import odd_tables
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.measuring import describe_shuffle_schemas

# Start of a one-hour DST gap in the session time zone.
START = datetime(2022, 3, 13, 2)
LATER = START + timedelta(days=1)


@pytest.fixture(scope="module")
def revised_dir(tmp_path_factory) -> str:
    """Write skewed readings (half in one hour) with tied load timestamps, duplicate values and reverted values."""
    rng = random.Random(5)
    rows = []
    for row_id in range(1200):
        hour = rng.choice([7, rng.randrange(24)])
        value = rng.choice([0.0, 0.0, 0.0, -0.0, 1.0, 2.5, None, float("nan")])
        loaded_at = START + timedelta(seconds=20 * rng.randrange(500))
        rows.append(
            (row_id, "TEMP", 1, date(2022, 1, 1), hour, value, None, None, loaded_at)
        )
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("revised"), {"observations": rows}
    )


@pytest.mark.parametrize("rows_per_block", [10, 100, 700, 50_000])
def test_salting_skewed_hours_preserves_versions(
    spark, revised_dir, monkeypatch, rows_per_block
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_block)
    assert_matches_sql(
        build_reading_history(load_table(spark, revised_dir, "observations")),
        READING_HISTORY,
        revised_dir,
    )


@pytest.mark.parametrize("rows_per_block", [700, 50_000])
def test_unskewed_hours_are_shuffled_once(
    spark, revised_dir, monkeypatch, rows_per_block
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_block)
    assert (
        describe_shuffle_schemas(
            build_reading_history(load_table(spark, revised_dir, "observations"))
        ).count("struct<")
        == 1
    )


def test_skewed_day_is_spread_across_partitions(spark, revised_dir, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 700)
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        history = build_reading_history(load_table(spark, revised_dir, "observations"))
        assert history.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize(
    "rows_per_block, after_load_without_id",
    [
        (2, [(1, 5.0, 3, LATER, None)]),
        (50_000, [(1, None, None, START, LATER), (2, 5.0, 3, LATER, None)]),
    ],
)
def test_handles_null_keys_duplicate_ids_and_empty_input(
    spark, monkeypatch, rows_per_block, after_load_without_id
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_block)
    rows = [
        (1, None, 0, 1.0, START),
        (1, None, 0, 1.0, START),
        (2, None, 0, 2.0, LATER),
    ]
    rows += [
        (None, "TEMP", 1, 3.0, START),
        (None, "TEMP", 1, 4.0, LATER),
        (3, "TEMP", 1, 5.0, LATER),
    ]
    rows += [
        (4, "TEMP", 2, 6.0, None),
        (5, "TEMP", 2, 7.0, START),
        (6, "TEMP", None, 8.0, START),
    ]
    schema = "row_id bigint, measure string, start_hour int, value double, loaded_at timestamp_ntz"
    readings = spark.createDataFrame(rows, schema).selectExpr(
        "*", "1L AS site", "DATE '2022-01-01' AS date"
    )
    assert collect_sorted_rows(
        build_reading_history(readings).drop("site", "date")
    ) == [
        (None, 0, 1, 1.0, 1, START, LATER),
        (None, 0, 2, 2.0, 2, LATER, None),
        *(("TEMP", 1, *version) for version in after_load_without_id),
        ("TEMP", 2, 1, 6.0, 4, None, START),
        ("TEMP", 2, 2, 7.0, 5, START, None),
    ]
    assert build_reading_history(readings.filter("row_id < 0")).isEmpty()


def test_keeps_last_row_for_duplicate_id_within_load(spark, tmp_path):
    rows = [
        (1, "TEMP", 1, date(2022, 1, 1), 0, value, None, None, START)
        for value in (3.0, 2.0)
    ]
    observations = load_table(
        spark, odd_tables.write_tables(tmp_path, {"observations": rows}), "observations"
    )
    assert collect_sorted_rows(
        build_reading_history(observations), "version", "value"
    ) == [(1, 2.0)]


def test_stored_history_returns_point_in_time_readings(spark, revised_dir, tmp_path):
    observations = load_table(spark, revised_dir, "observations")
    history = write_table(
        build_reading_history(observations), str(tmp_path / "history")
    )
    for as_of in (
        START + timedelta(seconds=seconds) for seconds in (-1, 200, 2010, 99_999)
    ):
        loaded = observations.filter(expr(f"loaded_at <= TIMESTAMP_NTZ '{as_of}'"))
        assert collect_sorted_rows(
            readings_as_of(history, as_of), *READING_KEY, "value"
        ) == collect_sorted_rows(hourly_values(loaded))
