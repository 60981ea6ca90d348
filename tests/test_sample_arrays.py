from __future__ import annotations

from zipfile import ZipFile

import numpy as np
import pytest

from sitecast.catalogue import FEATURES
from sitecast.jobs.sample_arrays import read_sample_arrays, write_sample_arrays
from sitecast.jobs.samples import split_samples
from sitecast.operators import ordering
from sitecast.operators.samples import SampleShape
from sitecast.plans.samples import export_sample_arrays
from sitecast.plans.samples_sql import MULTIVARIATE_SAMPLES
from sitecast.sources.tables import load_table
from tests.compare import assert_matches_sql, assert_same_table, collect_sorted_rows


def test_exported_arrays_contain_all_samples(spark, small_dir):
    columns = "site, window_start_idx, x, y"
    exported = export_sample_arrays(spark, small_dir).select(columns.split(", "))
    assert_matches_sql(
        exported, f"SELECT {columns} FROM ({MULTIVARIATE_SAMPLES})", small_dir
    )


def test_part_files_are_full_ordered_aligned_and_validated(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordering, "SHORT_SERIES_ROWS", 8)
    readings = load_table(spark, odd_dir, "logger_hours")
    features = ["solar", "pm25"]
    shape = SampleShape(5, 2, 3)
    n_samples = write_sample_arrays(
        readings, features, str(tmp_path / "out"), shape, samples_per_part=17
    )
    samples = read_sample_arrays(spark, str(tmp_path / "out"))
    expected = split_samples(readings, features, shape)
    assert_same_table(samples.select(expected.columns).toArrow(), expected.toArrow())
    assert n_samples == expected.count()
    index_rows = collect_sorted_rows(
        samples.filter("split = 'train'"),
        "site",
        "window_start_idx",
        "part",
        "position",
    )
    assert [row[2:] for row in index_rows] == [
        divmod(n, 17) for n in range(len(index_rows))
    ]

    targets = np.load(tmp_path / "out/train/part-000001.y.npy")
    assert targets.shape == (17, 2, 2) and targets.dtype == np.float64
    np.save(tmp_path / "out/train/part-000001.y.npy", targets[1:])
    with pytest.raises(Exception, match="17 inputs, 16 targets"):
        read_sample_arrays(spark, str(tmp_path / "out")).collect()


def test_compressed_parts_match_uncompressed_and_are_much_smaller(
    spark, small_dir, tmp_path
):
    readings = load_table(spark, small_dir, "logger_hours")
    write_sample_arrays(readings, FEATURES, str(tmp_path / "plain"))
    write_sample_arrays(readings, FEATURES, str(tmp_path / "zipped"), compressed=True)
    npz_path = tmp_path / "zipped/train/part-000000.npz"
    npy_bytes = {
        name: (tmp_path / f"plain/train/part-000000.{name}.npy").read_bytes()
        for name in "xy"
    }
    with ZipFile(npz_path) as archive:
        assert {name: archive.read(f"{name}.npy") for name in "xy"} == npy_bytes
    assert npz_path.stat().st_size < sum(map(len, npy_bytes.values())) / 10

    with np.load(npz_path) as part:
        x, y = part["x"], part["y"]
    np.savez(npz_path, x=x, y=y[1:])
    with pytest.raises(Exception, match=f"{len(x)} inputs, {len(x) - 1} targets"):
        read_sample_arrays(spark, str(tmp_path / "zipped")).collect()
