from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, sort_array

from sitecast.jobs.samples import bad_dates_path, write_samples, write_train_test
from sitecast.operators.ordering import with_site_index
from sitecast.operators.samples import (
    SampleShape,
    build_samples,
    build_contiguous_samples,
    count_samples_per_site,
)
from sitecast.operators.splits import HoldOut, draw_test_sites, split_by_site
from sitecast.plans import samples as plans
from sitecast.plans.samples_sql import FORECAST_SAMPLES
from sitecast.sources.tables import load_table
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.measuring import with_read_counter, measure_rows_per_scan_task

DAY_1, DAY_2 = date(2022, 1, 1), date(2022, 1, 2)
SHAPE = SampleShape(window=3, horizon=2)


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        (1, DAY_1 if hour > 20 else DAY_2, hour, 10.0 + step)
        for step, hour in enumerate([21, 22, 23, 0, 1, 2])
    ]
    rows += [
        (2, DAY_1, hour, value)
        for hour, value in zip([0, 1, 5, 6, 7], [1.0, None, 3.0, float("nan"), 5.0])
    ]
    rows += [
        (site, DAY_1, hour, 1.0)
        for site, n_rows in ((3, 4), (None, 5))
        for hour in range(n_rows)
    ]
    return spark.createDataFrame(
        rows[::-1], "site bigint, date date, start_hour int, value double"
    )


def test_samples_use_row_based_windows_and_preserve_missing_values(readings):
    samples = build_samples(readings, ["value"], SHAPE, tie_breakers=())
    assert collect_sorted_rows(samples) == [
        (
            1,
            0,
            DAY_1,
            21,
            DAY_1,
            23,
            DAY_2,
            0,
            DAY_2,
            1,
            [[10], [11], [12]],
            [[13], [14]],
        ),
        (
            1,
            1,
            DAY_1,
            22,
            DAY_2,
            0,
            DAY_2,
            1,
            DAY_2,
            2,
            [[11], [12], [13]],
            [[14], [15]],
        ),
        (
            2,
            0,
            DAY_1,
            0,
            DAY_1,
            5,
            DAY_1,
            6,
            DAY_1,
            7,
            [[1], [None], [3]],
            [[None], [5]],
        ),
    ]


def test_feature_list_keeps_requested_order_and_may_be_empty(readings):
    wide_df = readings.withColumn("a.b c", -col("value"))
    assert collect_sorted_rows(
        build_samples(wide_df, ["a.b c", "start_hour"], SHAPE, tie_breakers=())
    )[0][-1] == [[-13, 0], [-14, 1]]
    assert collect_sorted_rows(build_samples(wide_df, [], SHAPE, tie_breakers=()))[0][
        -1
    ] == [[], []]


def test_sample_counts_match_strided_samples(readings):
    shape = SampleShape(1, 1, stride=2)
    sample_counts = (
        build_samples(readings, ["value"], shape, tie_breakers=())
        .groupBy("site")
        .count()
    )
    assert (
        collect_sorted_rows(
            count_samples_per_site(readings, shape), "site", "n_windows"
        )
        == collect_sorted_rows(sample_counts)
        == [(1, 3), (2, 2), (3, 2)]
    )


def test_site_row_index(readings):
    indexed = with_site_index(readings, tie_breakers=()).filter("site = 1")
    assert collect_sorted_rows(indexed, "site_index", "start_hour") == list(
        enumerate([21, 22, 23, 0, 1, 2])
    )


def test_contiguous_samples_with_daily_stride_start_at_midnight(spark):
    series = spark.range(-30, 60).selectExpr(
        "1L AS site", "id AS hour", "double(id) AS value"
    )
    samples = build_contiguous_samples(series, ["value"], SampleShape(2, 1, stride=24))
    assert collect_sorted_rows(samples, "x_start_hour", "y") == [
        (0, [[hour + 2]]) for hour in (-24, 0, 24, 48)
    ]


def test_invalid_arguments_fail_fast(readings):
    with pytest.raises(ValueError, match="wind, rain"):
        build_samples(readings, ["wind", "value", "rain"])
    with pytest.raises(ValueError, match="horizon and stride"):
        SampleShape(24, 0, -1)
    with pytest.raises(ValueError, match="between 0 and 1"):
        HoldOut(share=1.5)


def test_empty_sample_table_preserves_schema(spark, readings, tmp_path):
    written = write_samples(spark, readings, ["value"], str(tmp_path / "none"))
    stored = spark.read.parquet(str(tmp_path / "none"))
    assert (
        stored.count() == 0
        and stored.dtypes == written.dtypes
        and len(stored.columns) == 12
    )


def test_builds_samples_from_combined_csv(spark, tmp_path):
    values = {10: "4", 9: "3", 1: "n/a", 2: "2", 11: "5"}
    lines = [f"x,{value},7.0,{hour},2022-01-01" for hour, value in values.items()]
    (tmp_path / "combined.csv").write_text(
        "\n".join(["name_x,value,site,start_hour,date", *lines])
    )
    samples = write_samples(
        spark, str(tmp_path / "combined.csv"), ["value"], str(tmp_path / "out"), SHAPE
    )
    assert collect_sorted_rows(samples, "site", "x", "y") == [
        (7, [[None], [2], [3]], [[4], [5]])
    ]


def test_write_train_test_partitions_by_split_and_does_not_overwrite(
    spark, readings, tmp_path
):
    output, (instrumented_df, read_counter) = str(tmp_path / "out"), with_read_counter(
        readings
    )
    write_train_test(spark, instrumented_df, ["value"], output, SHAPE)
    train, test = (
        set(collect_sorted_rows(spark.read.parquet(f"{output}/split={split}"), "site"))
        for split in ("train", "test")
    )
    assert len(train) == len(test) == 1 and train | test == {(1,), (2,)}
    assert read_counter.value == 2 * readings.count()
    with pytest.raises(Exception, match="already exists"):
        write_train_test(spark, readings, ["value"], output, SHAPE)


def test_csv_dates_are_parsed_by_pattern_or_reported(spark, tmp_path, caplog):
    lines = [
        "2022/01/02,0,20",
        "2022/01/01,1,11",
        "2022/02/30,0,98",
        "2022/01/01,0,10",
        ",5,99",
        "2022/01/02,1,21",
    ]
    (tmp_path / "in.csv").write_text(
        "site,date,start_hour,value\n" + "".join(f"1,{line}\n" for line in lines)
    )
    output = str(tmp_path / "out")
    samples = write_samples(
        spark,
        str(tmp_path / "in.csv"),
        ["value"],
        output,
        SampleShape(3, 1),
        "yyyy/MM/dd",
    )
    assert collect_sorted_rows(samples, "x", "y", "n_bad_dates") == [
        ([[10], [11], [20]], [[21]], 0),
        ([[11], [20], [21]], [[98]], 1),
        ([[20], [21], [98]], [[99]], 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(bad_dates_path(output)), "bad_date", "value"
    ) == [("2022/02/30", 98)]
    write_samples(
        spark, str(tmp_path / "in.csv"), ["value"], str(tmp_path / "unpatterned")
    )
    assert "5 dates such as '2022/01/01'" in caplog.text


def test_bad_date_report_scans_only_invalid_rows(spark, tmp_path, caplog):
    # Synthetic data: every hundredth date is malformed.
    lines = [
        f"{n},1,{'2022-01-01' if n % 100 else 'torn'},0,{n}\n" for n in range(1000)
    ]
    (tmp_path / "in.csv").write_text(
        "row_id,site,date,start_hour,value\n" + "".join(lines)
    )

    def run_job():
        write_samples(spark, f"{tmp_path}/in.csv", ["value"], f"{tmp_path}/out", SHAPE)

    # Expect three full scans: parsing rows, counting days and building samples.
    assert len(measure_rows_per_scan_task(spark, run_job, 11)) == 3
    assert "10 dates such as 'torn'" in caplog.text


# Synthetic data: duplicate IDs, missing fields and malformed dates.
@pytest.mark.parametrize(
    "lines, tallies, reported",
    [
        ([], [], []),
        (["1,1,2022-01-01,0,5", "2,1,,0,6", ",,,,"], [0], []),
        (
            ["1,1,x,0,5", "1,1,x,0,5", ",,y,,"],
            [2],
            [(None, None, "y"), (1, 1, "x"), (1, 1, "x")],
        ),
        (["1,1,x,0,5", "1,1,,0,5", ",1,2022-01-01,,"], [0, 1], [(1, 1, "x")]),
    ],
)
def test_bad_dates_are_reported_and_counted_at_any_error_rate(
    spark, tmp_path, caplog, lines, tallies, reported
):
    (tmp_path / "in.csv").write_text(
        "\n".join(["row_id,site,date,start_hour,value", *lines, ""])
    )
    samples = write_samples(
        spark, f"{tmp_path}/in.csv", ["value"], f"{tmp_path}/out", SampleShape(1, 1)
    )
    assert collect_sorted_rows(samples, "window_start_idx", "n_bad_dates") == list(
        enumerate(tallies)
    )
    report = spark.read.parquet(bad_dates_path(f"{tmp_path}/out"))
    assert report.columns == [
        "site",
        "date",
        "start_hour",
        "row_id",
        "path",
        "line_no",
        "value",
        "bad_date",
    ]
    assert collect_sorted_rows(report, "row_id", "site", "bad_date") == reported
    assert ("do not fit the pattern" in caplog.text) == bool(reported)


@pytest.mark.parametrize(
    "n_sites, share, n_test",
    [
        (0, 0.2, 0),
        (1, 0.2, 1),
        (10, 0.0, 1),
        (10, 1.0, 10),
        (100, 0.29, 28),
        (90_001, 0.2, 18_000),
    ],
)
def test_holds_out_exact_number_of_sites(spark, n_sites, share, n_test):
    train, test = split_by_site(
        spark.range(n_sites).selectExpr("id AS site"), HoldOut(share)
    )
    assert (train.count(), test.count()) == (n_sites - n_test, n_test)


def test_site_sampling_depends_only_on_seed_and_distinct_sites(spark):
    sites = spark.range(200).selectExpr("id AS site")
    repartitioned = sites.union(sites.filter("site < 9")).repartition(7)
    assert (
        draw_test_sites(sites)
        == draw_test_sites(repartitioned)
        != draw_test_sites(sites, HoldOut(seed=1))
    )


def test_site_sampling_is_uniform_across_id_ranges(spark):
    _, test = split_by_site(spark.range(50_000).selectExpr("id AS site"))
    assert all(
        900 < count < 1_100
        for count in Counter(row.site // 5_000 for row in test.collect()).values()
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_split_contains_all_samples_and_matches_summary(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    split_df = plans.split_train_test(spark, data_dir)
    assert_matches_sql(
        split_df.drop("split"),
        f"SELECT site, window_start_idx, x, y FROM ({FORECAST_SAMPLES})",
        data_dir,
    )
    split_stats = split_df.groupBy("split").agg(
        count_distinct("site"), F.count("*"), sort_array(collect_set("site"))
    )
    test, train = collect_sorted_rows(plans.split_summary(spark, data_dir))
    assert collect_sorted_rows(split_stats) == [test, train]
    assert not set(test[3]) & set(train[3]) and test[1] == max(
        1, (test[1] + train[1]) // 5
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_fire_overlap_between_test_and_train_sites(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    (test_sites,), (train_sites,) = (
        plans.split_summary(spark, data_dir).orderBy("split").select("sites").collect()
    )
    incidents_by_site = defaultdict(set)
    for incident_id, site in (
        load_table(spark, data_dir, "incidents")
        .select("incident_id", "site")
        .dropna()
        .collect()
    ):
        incidents_by_site[site].add(incident_id)
    train_incidents = set().union(*(incidents_by_site[site] for site in train_sites))
    expected = [
        (
            site,
            len(incidents_by_site[site]),
            len(incidents_by_site[site] & train_incidents),
        )
        for site in test_sites
    ]
    assert collect_sorted_rows(plans.split_fire_overlap(spark, data_dir)) == expected


def test_sample_test_sites(spark, odd_dir):
    assignments = collect_sorted_rows(
        plans.sample_test_sites(spark, odd_dir), "is_test", "n_sites", "n_test"
    )
    assert assignments == [(False, 4, 1)] * 3 + [(True, 4, 1)]
