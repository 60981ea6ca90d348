"""Tests for stored tables and the jobs that update or resume from them."""

from __future__ import annotations
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sitecast.jobs import dataset
from sitecast.operators.samples import SampleShape
from sitecast.plans.consolidate_sql import UPSERT_READINGS
from sitecast.plans.samples_sql import DATASET_SAMPLES_BEFORE_SPLIT, REFRESH_SAMPLES
from sitecast.sources import scratch, stored
from sitecast.sources.stored import AggregateTable, KeyedTable, StoredTable
from sitecast.sources.tables import load_table
from sitecast.sources.transports import ReplayTransport
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.measuring import sum_scan_metric
from tests.stopping import stop_before_commit

SCHEMA = "key int, n bigint"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.sql(
        f"SELECT col1 AS key, bigint(col2) AS n FROM VALUES {', '.join(map(str, pairs))}"
    )


def test_labelled_append_is_idempotent(spark, rows, tmp_path):
    assert StoredTable(spark, str(tmp_path), SCHEMA).read().count() == 0
    for _ in range(2):
        StoredTable(spark, str(tmp_path)).append(rows((1, 1)), "first")
    assert collect_sorted_rows(StoredTable(spark, str(tmp_path)).read()) == [(1, 1)]


def test_uncommitted_write_is_invisible_and_no_files_are_deleted(spark, rows, tmp_path):
    StoredTable(spark, str(tmp_path)).append(rows((1, 1)))
    with stop_before_commit(str(tmp_path)):
        StoredTable(spark, str(tmp_path)).replace(rows((2, 2)))
    table = StoredTable(spark, str(tmp_path))
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    table.replace(rows((3, 3)))
    assert (
        collect_sorted_rows(table.read()) == [(3, 3)]
        and len(table.unused_folders()) == 2
    )


def test_compaction_preserves_data(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "COMPACTION_FAN_IN", 2)

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def open_tables():
        return (
            StoredTable(spark, f"{tmp_path}/log", SCHEMA),
            KeyedTable(spark, f"{tmp_path}/keyed", ["key"]),
            AggregateTable(spark, f"{tmp_path}/sums", sum_by_key, SCHEMA),
        )

    batches = [[(step % 3, step), (9, step)] for step in range(7)]
    for step, batch in enumerate(batches):
        for table in open_tables():
            table.append(rows(*batch), f"step-{step}")
    log_table, keyed_table, aggregate_table = open_tables()
    assert (
        len(log_table.batches) <= 3
        and log_table.n_changes == 7
        and log_table.has("step-0")
    )
    assert collect_sorted_rows(log_table.read()) == sorted(
        pair for batch in batches for pair in batch
    )
    assert collect_sorted_rows(keyed_table.read()) == [(0, 6), (1, 4), (2, 5), (9, 6)]
    assert collect_sorted_rows(
        aggregate_table.read(lambda df: df.filter("key > 0"))
    ) == [(1, 5), (2, 7), (9, 21)]


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(scratch.create_scratch_dir(spark, "test")).parent == Path(
        checkpoint_dir
    )
    assert all(
        checkpoint_dir in file for file in scratch.stash(spark.range(3)).inputFiles()
    )


def test_default_checkpoint_dir_requires_local_mode(spark, monkeypatch):
    assert scratch._create_default_checkpoint_dir(spark).startswith(
        "file:/tmp/sitecast-"
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._create_default_checkpoint_dir(spark)


def test_small_upserts_avoid_full_scan_and_base_batch_rewrite(spark, tmp_path):
    daily_df = spark.range(200_000).selectExpr(
        "id % 100 AS site", "DATE '2015-01-01' + int(id / 100) AS date", "id AS n"
    )
    table = KeyedTable(
        spark, str(tmp_path), ["site", "date"], daily_df.schema, by_date=True
    )
    table.replace(daily_df)
    (base_batch,) = table.batches
    for n in range(stored.COMPACTION_FAN_IN):
        table.append(
            daily_df.filter(f"n = {n * 1000}").withColumn("n", lit(-1).cast("bigint"))
        )
    assert table.batches[0] == base_batch and len(table.batches) == 2

    result = table.read_days(daily_df.filter("n IN (0, 30001, 199999)"))
    assert collect_sorted_rows(result, "n") == [(-1,), (30_001,), (199_999,)]
    assert 0 < sum_scan_metric(result, "numOutputRows") < 200_000 / 5


def test_pipeline_resumes_after_failure_in_any_stage(spark, odd_dir, tmp_path, caplog):
    def run_pipeline(incident_filter="true", **settings):
        incidents, sites, responses, files = (
            load_table(spark, odd_dir, name)
            for name in ("incidents", "sites", "portal_responses", "raw_files")
        )
        incidents = incidents.filter(incident_filter)
        transport = ReplayTransport(responses)
        return dataset.build_dataset(
            spark, incidents, sites, str(tmp_path), transport, files, **settings
        )

    for stage in ("payloads", "outcomes", "combined", "samples", "report"):
        with stop_before_commit(f"/{stage}/_commits"):
            run_pipeline()
    result = run_pipeline()
    samples = result.samples.select(
        "site", "window_start_idx", "x_start_date", "x_start_hour", "x", "y"
    )
    assert_matches_sql(samples, DATASET_SAMPLES_BEFORE_SPLIT, odd_dir)
    assert (
        result.samples.select("site", "split")
        .distinct()
        .groupBy("split")
        .count()
        .orderBy("split")
        .first()[1]
        == 1
    )
    assert [
        len(list((tmp_path / stage).glob("batch-*")))
        for stage in ("manifest", "cleaned", "samples")
    ] == [1, 1, 2]
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("samples/batch-*/*/")
    } == {"split=train", "split=test"}
    report = {item: count for _, item, count in result.report.collect()}
    assert report["requests fetched"] == 3
    assert report["samples train"] + report["samples test"] == result.samples.count()
    combined = StoredTable(spark, f"{tmp_path}/combined").read()
    assert {"units", "a.b", "Value_2"} <= set(combined.columns) and combined.filter(
        "units = '001'"
    ).count() > 0
    assert (
        report["files marked bad_dates"] == 2
        and "files are marked empty" in caplog.text
    )
    with pytest.raises(ValueError, match="other inputs"):
        run_pipeline("site != 2")
    with pytest.raises(ValueError, match="other settings"):
        run_pipeline(shape=SampleShape(12, 2))
