"""Tests for concatenating CSV part files and reading multiple tables back with one scan per distinct header."""

from __future__ import annotations

import csv
import gzip
from pathlib import Path

import pytest
from pyarrow import fs
from sitecast.jobs.consolidate import (
    read_archive_csv,
    read_combined_exports,
    write_archive_csv,
    write_combined_exports,
)
from sitecast.sources import csv_parts
from sitecast.sources.csv_files import SplitStrategy, choose_split_strategy, read_csv
from sitecast.sources.csv_parts import group_by_header, concat_csv_parts
from tests.compare import collect_sorted_rows


def write_parts(folder: Path, *contents: bytes, ending: str = "csv") -> str:
    folder.mkdir()
    (folder / "_SUCCESS").write_text("no part")
    for index, content in enumerate(contents):
        (folder / f"part-{index}.{ending}").write_bytes(content)
    return str(folder)


@pytest.mark.parametrize(
    "header",
    [
        b"id,text\n",
        b'"two\nlines ""quoted""",text\r\n',
        b"id," + b"long" * 5000 + b"\n",
    ],
)
def test_concat_writes_one_header_and_preserves_record_order(
    spark, tmp_path, monkeypatch, header
):
    monkeypatch.setattr(csv_parts, "RANGE_BYTES", 7)
    bodies = ['1,"é\n🔥"\n'.encode() * 20, b"", b"id,text\n", b"3,\n"]
    tables = {
        "50% + more.csv": write_parts(
            tmp_path / "a%2Fb [c]?", b"", *(header + body for body in bodies)
        ),
        "no records.csv": write_parts(tmp_path / "headers", header, header),
        "no parts.csv": write_parts(tmp_path / "nothing"),
    }
    files = concat_csv_parts(spark, tables, str(tmp_path / "out #1"))
    assert [Path(file).read_bytes() for file in files] == [
        header + b"".join(bodies),
        header,
        b"",
    ]
    assert sorted(path.name for path in (tmp_path / "out #1").iterdir()) == sorted(
        tables
    )


def test_concat_task_retry_is_idempotent(spark, tmp_path, monkeypatch):
    original_copy = csv_parts._copy
    failure_marker = tmp_path / "failed once"

    def copy_and_fail_once(byte_range, header, target):
        original_copy(byte_range, header, target)
        if byte_range.part.endswith("part-1.csv") and not failure_marker.exists():
            failure_marker.touch()
            raise OSError("The machine went away")

    monkeypatch.setattr(csv_parts, "_copy", copy_and_fail_once)
    parts_dir = write_parts(tmp_path / "parts", b"n\n1\n", b"n\n2\n", b"n\n3\n")
    (file,) = concat_csv_parts(spark, {"all.csv": parts_dir}, str(tmp_path / "out"))
    assert failure_marker.exists() and Path(file).read_bytes() == b"n\n1\n2\n3\n"


@pytest.mark.parametrize(
    "ending, contents, message",
    [
        ("csv", [b"a,b\n1,2\n", b"b,a\n2,1\n"], "another header"),
        ("csv", [b"a,b\n1,2\n", b"a\n"], "another header"),
        ("csv", [b"a,b\n1,2", b"a,b\n3,4\n"], "ends in mid-line"),
        ("csv.gz", [gzip.compress(b"a,b\n1,2\n", mtime=0)], "is compressed"),
    ],
)
def test_concat_rejects_invalid_parts_and_leaves_no_output(
    spark, tmp_path, ending, contents, message
):
    valid_dir = write_parts(tmp_path / "good", b"a\n1\n")
    invalid_dir = write_parts(tmp_path / "bad", *contents, ending=ending)
    with pytest.raises(Exception, match=message):
        concat_csv_parts(
            spark,
            {"good.csv": valid_dir, "bad.csv": invalid_dir},
            str(tmp_path / "out"),
        )
    assert list((tmp_path / "out").iterdir()) == []


def test_concat_rejects_existing_file_and_unmounted_target(
    spark, tmp_path, monkeypatch
):
    tables = {"all.csv": write_parts(tmp_path / "parts", b"a\n1\n")}
    (tmp_path / "all.csv").write_text("earlier")
    with pytest.raises(FileExistsError):
        concat_csv_parts(spark, tables, str(tmp_path))
    monkeypatch.setattr(
        csv_parts,
        "resolve",
        lambda uri: (fs.SubTreeFileSystem("/", fs.LocalFileSystem()), uri),
    )
    with pytest.raises(ValueError, match="mounted file system"):
        concat_csv_parts(spark, tables, str(tmp_path / "out"))
    assert (tmp_path / "all.csv").read_text() == "earlier" and not (
        tmp_path / "out"
    ).exists()


def test_groups_files_and_directories_by_header(spark, tmp_path):
    (file := tmp_path / "one.csv").write_bytes(b"a,b\n5,6\n")
    matching_dir = write_parts(tmp_path / "alike", b"", b"a,b\n1,2\n")
    other_dir = write_parts(tmp_path / "other", b"b,a\r2,1\r")
    tables = [matching_dir, other_dir, write_parts(tmp_path / "nothing"), str(file)]
    assert group_by_header(spark, tables) == [[matching_dir, str(file)], [other_dir]]


@pytest.mark.parametrize("split", SplitStrategy)
def test_file_col_adds_source_file_path(spark, tmp_path, split):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(f"file,fields,_metadata\n{name},x,y\n")
    df = read_csv(spark, str(tmp_path), split=split, file_col="origin")
    assert df.columns == ["file", "fields", "_metadata", "origin"]
    assert [(*row[:3], Path(row[3]).name) for row in collect_sorted_rows(df)] == [
        (n, "x", "y", f"{n}.csv") for n in "ab"
    ]


@pytest.mark.parametrize("single_files", [False, True])
def test_combined_exports_are_read_with_one_scan_per_header(
    spark, tmp_path, single_files
):
    folders = [
        "a b+c%41",
        "é/🔥",
        "x.csv",
        "combined_y",
        "[*]",
        *(f"m{n}" for n in range(35)),
    ]
    exports = [
        (f"{folder}/e.csv", folder, "e.csv", f"site,further_{n % 2}\n{n},x\n".encode())
        for n, folder in enumerate(folders)
    ]
    files_df = spark.createDataFrame(
        exports, "path string, folder string, file_name string, content binary"
    )
    output_dir = str(tmp_path / "combined_all")
    sites_df = spark.sql("SELECT 1L AS site, 'Alpha' AS name")
    write_combined_exports(
        spark, files_df, sites_df, output_dir, single_files=single_files
    )
    combined_df = read_combined_exports(spark, output_dir)
    assert collect_sorted_rows(combined_df, "site", "folder") == list(
        enumerate(folders)
    )
    assert (
        combined_df._jdf.queryExecution().sparkPlan().toString().count("FileScan csv")
        == 2
    )


def test_archive_csv_preserves_rows_with_null_measure(spark, tmp_path):
    other_exprs = (
        "1L AS site",
        "DATE '2021-08-14' AS date",
        "0 AS start_hour",
        "1D AS value",
        "'Alpha' AS name",
    )
    archive_df = spark.range(2).selectExpr(
        "id AS row_id", "if(id = 0, NULL, 'TEMP') AS measure", *other_exprs
    )
    write_archive_csv(archive_df, str(tmp_path / "out"))
    assert collect_sorted_rows(
        read_archive_csv(spark, str(tmp_path / "out")), "row_id", "measure"
    ) == [(0, None), (1, "TEMP")]


def test_compression_preserves_content_and_reduces_size(spark, tmp_path):
    lines = "".join(
        f"9,2022-01-{1 + n // 24:02},{n % 24},{n / 8}\n" for n in range(720)
    )
    contents = {
        "TEMP": f"site,date,start_hour,value\n{lines}",
        "none": "site,only_here",
    }
    rows = [
        (f"{folder}/one.csv", folder, "one.csv", content.encode())
        for folder, content in contents.items()
    ]
    files_df = spark.createDataFrame(
        rows, "path string, folder string, file_name string, content binary"
    )
    sites_df = spark.createDataFrame(
        [(9, "Iota", 'two\nlines, "quoted"')], "site bigint, name string, note string"
    )
    write_combined_exports(spark, files_df, sites_df, str(tmp_path / "plain"))
    write_combined_exports(
        spark, files_df, sites_df, str(tmp_path / "small"), compressed=True
    )

    plain_parts, gzip_parts = (
        sorted(tmp_path.glob(f"{name}/combined_*/part-*"))
        for name in ("plain", "small")
    )
    assert [part.suffixes[-2:] for part in gzip_parts] == [[".csv", ".gz"]] * 2
    assert [gzip.decompress(part.read_bytes()) for part in gzip_parts] == [
        part.read_bytes() for part in plain_parts
    ]
    assert 5 * sum(part.stat().st_size for part in gzip_parts) < sum(
        part.stat().st_size for part in plain_parts
    )
    plain_df, gzip_df = (
        read_combined_exports(spark, str(tmp_path / name))
        for name in ("plain", "small")
    )
    assert gzip_df.filter("note LIKE 'two_lines%'").count() == 720
    assert sorted(gzip_df.collect()) == sorted(plain_df.collect())
    with pytest.raises(ValueError, match="single files"):
        write_combined_exports(
            spark,
            files_df,
            sites_df,
            str(tmp_path / "both"),
            single_files=True,
            compressed=True,
        )


def test_large_gzip_part_uses_whole_file_strategy(spark, tmp_path):
    large_content = b"id,text\n" + b'1,"two\nlines"\n' * 100_000
    small_part = gzip.compress(b"id,text\n2,short\n")
    table_dir = write_parts(
        tmp_path / "table",
        gzip.compress(large_content, compresslevel=0),
        *[small_part] * 30,
        ending="csv.gz",
    )
    assert choose_split_strategy(spark, [table_dir]) == SplitStrategy.FILES
    assert collect_sorted_rows(read_csv(spark, table_dir).groupBy("text").count()) == [
        ("short", 30),
        ("two\nlines", 100_000),
    ]
