"""Tests that task sizes stay bounded as tables grow. `TASK_BYTES` is lowered so that small tables count as large."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sitecast import session
from sitecast.jobs import consolidate, samples
from sitecast.operators.samples import TWO_HOURS_AHEAD
from sitecast.sources.tables import load_files, load_table
from tests.measuring import measure_rows_per_scan_task

N_PARTS = 12


@pytest.fixture
def parted_dir(small_dir, tmp_path, monkeypatch) -> str:
    """Return a directory of the small tables, splitting observations and raw_files into `N_PARTS` task-sized files."""
    (root := tmp_path / "tables").mkdir()
    for path in Path(small_dir).glob("*.parquet"):
        if path.stem in ("observations", "raw_files"):
            table = pq.read_table(path)
            (root / path.name).mkdir()
            for n in range(N_PARTS):
                pq.write_table(
                    table.take(list(range(n, len(table), N_PARTS))),
                    root / path.name / f"{n}.parquet",
                )
        else:
            (root / path.name).symlink_to(path)
    monkeypatch.setattr(
        session,
        "TASK_BYTES",
        max(part.stat().st_size for part in root.glob("observations*/*")),
    )
    return str(root)


def test_loading_large_table_inherits_caller_config_without_modifying_it(
    spark, parted_dir
):
    original_conf = spark.conf.getAll
    with session.session_setting(spark, "spark.sql.files.maxPartitionBytes", "2k"):
        scan_conf = load_table(spark, parted_dir, "observations").sparkSession.conf
        assert scan_conf.get("spark.sql.files.maxPartitionBytes") == "2048"
    assert (
        scan_conf.get("spark.sql.session.timeZone")
        == original_conf["spark.sql.session.timeZone"]
    )
    assert (
        spark.conf.getAll == original_conf
        and load_table(spark, parted_dir, "measures").sparkSession is spark
    )


def test_write_combined_exports_bounds_partition_size(
    spark, parted_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        session,
        "TASK_BYTES",
        max(part.stat().st_size for part in Path(parted_dir).glob("raw*/*")),
    )
    files_df = load_files(spark, parted_dir)
    sites_df = load_table(spark, parted_dir, "sites")
    consolidate.write_combined_exports(spark, files_df, sites_df, str(tmp_path / "out"))
    assert (
        len(list(tmp_path.glob("out/combined_PM25HR/*.csv")))
        > spark.sparkContext.defaultParallelism
    )


def test_large_csv_scan_bounds_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", 8 << 10)
    lines = [
        f"{n % 3},{date(2022, 1, 1) + timedelta(n // 72)},{n // 3 % 24},{n}\n"
        for n in range(6000)
    ]
    (tmp_path / "in").mkdir()
    for n in range(20):
        (tmp_path / f"in/{n}.csv").write_text(
            "site,date,start_hour,value\n" + "".join(lines[n::20])
        )

    def run_job():
        samples_df = samples.write_samples(
            spark, f"{tmp_path}/in", ["value"], f"{tmp_path}/out", TWO_HOURS_AHEAD
        )
        assert samples_df.count() == 3 * (2000 - 25)

    assert measure_rows_per_scan_task(spark, run_job, 6000)[0] <= 600


def test_import_folders_bounds_partition_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", 4 << 10)
    (folder := tmp_path / "TEMP").mkdir()
    for site in range(1000):
        (folder / f"{site}.csv").write_text(
            f"site,date,start_hour,value\n{site},2022-01-01,0,{site / 7}\n"
        )
    sites_df = spark.createDataFrame(pa.table({"site": [1], "name": ["one"]}))
    report_df = consolidate.import_folders(
        spark, [str(folder)], sites_df, str(tmp_path / "out")
    )
    assert report_df.filter("status = 'combined' AND n_rows = 1").count() == 1000
    assert (
        len(list(tmp_path.glob("out/tables/combined_TEMP/*.csv")))
        > spark.sparkContext.defaultParallelism
    )
