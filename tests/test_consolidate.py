from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from sitecast.export_format import FOOTER_MARKER, ExportFormat
from sitecast.jobs import consolidate
from sitecast.operators import combining, joins
from sitecast.operators.cleaning import clean_files, strip_footer
from sitecast.operators.incidents import MalformedDateError
from sitecast.operators.parsing import export_records, read_records
from sitecast.sources import folders
from sitecast.sources.csv_files import read_csv, read_sites_csv
from sitecast.sources.folders import read_folder, write_folders
from sitecast.sources.paths import SharedPath
from sitecast.sources.tables import load_table
from tests.compare import collect_sorted_rows
from tests.measuring import with_read_counter

# (content with <M> as the footer marker, original line count, cleaned line count, cleaned content or None if unchanged)
CLEANING_CASES = [
    ("h\n1\n\n<M>\n0,ok\n", 5, 2, "h\n1\n"),
    ("h\n1\n", 2, 2, None),
    ("h\n1", 2, 2, None),
    ("h\n1 \n \n\t\xa0", 4, 2, "h\n1 \n"),
    ("h\n\n,,\n", 3, 3, None),
    ("<M>\nx\n", 2, 0, ""),
    ("é🔥\n1,see <M>s\n2\n", 3, 1, "é🔥\n"),
    ("h\nquality flag definition\n", 2, 2, None),
    ("h\r\n1\r\r\n<M>\r\n", 4, 2, "h\n1\n"),
    ("h\r\n1\r\n", 2, 2, None),
    ("", 0, 0, None),
    ("\n\n", 2, 0, ""),
    ("\ufeff\n\n", 2, 1, "\ufeff\n"),
    ("h\n<M>\n1\n<M>", 4, 1, "h\n"),
]

# Synthetic test data; one file is deliberately not UTF-8.
EXPORTS = {
    "pm_20220101_to_20220114.csv": b"site,value,name\n1,10,A\n\nQuality Flag Definition\n",
    "TEMP_2_20220101_to_20220114.csv": b"value,site\n20,2\n",
    "_50%+extra.csv": b'site,value,flag,Value\n9,30,"q,""r""", 001\n',
    "header.csv": b"site,value\n",
    "empty.csv": b"",
    "latin.csv": b"site,name\n1,Gr\xfcn\n",
    "notes.txt": b"site\n5\n",
}


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "TEMP/nested").mkdir(parents=True)
    (tmp_path / "TEMP/nested/deep.csv").write_text("site\n4\n")
    for name, content in EXPORTS.items():
        (tmp_path / "TEMP" / name).write_bytes(content)
    (tmp_path / "sites.csv").write_text("site,name\n1,Alpha\n2,Beta\n2,Beta East\n")
    return tmp_path / "TEMP"


def read_parts(path: Path) -> list[dict]:
    return [
        row
        for part in sorted(path.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines(True))
    ]


def test_cleaning_handles_edge_cases_and_is_idempotent(spark):
    contents = [case[0].replace("<M>", FOOTER_MARKER) for case in CLEANING_CASES]
    files = [
        (f"{index:02}.csv", content.encode()) for index, content in enumerate(contents)
    ]
    cleaned_df = clean_files(
        spark.createDataFrame(files, "file_name string, content binary")
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            cleaned_df, "file_name", "n_original", "n_cleaned", "modified", "content"
        )
    ] == [
        (
            n_original,
            n_cleaned,
            cleaned_text is not None,
            (content if cleaned_text is None else cleaned_text).encode(),
        )
        for content, (_, n_original, n_cleaned, cleaned_text) in zip(
            contents, CLEANING_CASES
        )
    ]
    assert clean_files(cleaned_df).filter("modified").count() == 0


def test_strip_footer_does_not_compute_character_length(spark):
    cases = {
        None: None,
        "": "\n",
        "é🔥": "é🔥\n",
        "é<M>": "",
        "🔥\n\né <M> ü\nx": "🔥\n\n",
        "a\0\n<M>\n<M>": "a\0\n",
    }
    text_df = spark.createDataFrame([(text,) for text in cases], "text string")
    stripped_df = text_df.withColumn("body", strip_footer(col("text"), "<M>"))
    assert dict(stripped_df.collect()) == cases
    plan = stripped_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("length(") == plan.count("octet_length(")


def test_cleaning_does_not_modify_source_folder(spark, folder, tmp_path):
    cleaned_df = consolidate.write_cleaned_exports(
        spark, str(folder), str(tmp_path / "out"), as_files=True
    )
    expected = {
        name: content.split(b"\nQuality")[0]
        for name, content in EXPORTS.items()
        if name != "notes.txt"
    }
    assert {
        file.name: file.read_bytes() for file in (tmp_path / "out/files/TEMP").iterdir()
    } == expected
    assert {file.name: file.read_bytes() for file in folder.glob("*.*")} == EXPORTS
    assert collect_sorted_rows(cleaned_df.filter("error IS NOT NULL"), "path") == [
        ("TEMP/latin.csv",)
    ]


def test_missing_and_empty_folders(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_folder(spark, str(tmp_path / "absent"))
    records = read_records(read_folder(spark, tmp_path.as_uri()))
    assert records.count() == 0 and ("value", "double") in records.dtypes


def test_write_folders_rejects_path_traversal_and_existing_output(spark, tmp_path):
    files = spark.createDataFrame(
        [("..", "escape.csv", b"")], "folder string, file_name string, content binary"
    )
    with pytest.raises(Exception, match="cannot be the name"):
        write_folders(files, str(tmp_path / "out"))
    with pytest.raises(FileExistsError):
        write_folders(files, str(tmp_path))


def test_combining_aligns_by_name_and_preserves_extra_columns(
    spark, folder, tmp_path, caplog
):
    consolidate.write_combined_exports(
        spark, str(folder), str(tmp_path / "sites.csv"), str(tmp_path / "out")
    )
    columns = ("site", "value", "name_x", "name_y", "start_date", "flag", "Value_2")
    assert sorted(
        tuple(row[column] for column in columns)
        for row in read_parts(tmp_path / "out/combined_TEMP")
    ) == [
        ("1", "10.0", "A", "Alpha", "2022-01-01", "", ""),
        ("2", "20.0", "", "Beta", "", "", ""),
        ("2", "20.0", "", "Beta East", "", "", ""),
        ("9", "30.0", "", "", "", 'q,"r"', " 001"),
    ]
    problems = collect_sorted_rows(spark.read.parquet(str(tmp_path / "out/problems")))
    assert problems == [("TEMP/empty.csv", "empty"), ("TEMP/latin.csv", "unreadable")]
    assert "empty.csv" in caplog.text and "latin.csv" in caplog.text


def test_folder_without_records_writes_header_only(spark, folder, tmp_path):
    args = (
        str(folder / "header.csv"),
        str(tmp_path / "sites.csv"),
        str(tmp_path / "out"),
    )
    consolidate.write_combined_exports(spark, *args)
    (part,) = (tmp_path / "out/combined_TEMP").glob("*.csv")
    assert (
        part.read_text()
        == "path,line_no,site,date,start_hour,value,name_x,start_date,end_date,name_y\n"
    )


def test_each_folder_keeps_its_own_schema(spark, folder, tmp_path):
    extra_fields = {f"extra{i}": f"0{i}" for i in range(200)} | {"units": "001"}
    (tmp_path / "WIDE").mkdir()
    (tmp_path / "WIDE/one.csv").write_text(
        f"{','.join(extra_fields)}\n{','.join(extra_fields.values())}\n"
    )
    sources = [str(folder), str(tmp_path / "WIDE")]
    consolidate.write_combined_exports(
        spark, sources, str(tmp_path / "sites.csv"), str(tmp_path / "out")
    )
    (wide_row,), (temperature_row, *_) = read_parts(
        tmp_path / "out/combined_WIDE"
    ), read_parts(tmp_path / "out/combined_TEMP")
    assert {
        column: value
        for column, value in wide_row.items()
        if column not in combining.COMBINED_COLUMNS
    } == extra_fields
    assert list(temperature_row) == [*combining.COMBINED_COLUMNS, "Value_2", "flag"]


@pytest.mark.parametrize("n_folders", [8, 80])
def test_files_are_scanned_three_times_regardless_of_folder_count(
    spark, tmp_path, n_folders
):
    files = spark.range(0, 3 * n_folders, 1, 2).selectExpr(
        f"concat('m', id % {n_folders}) AS folder",
        "concat(id, '.csv') AS file_name",
        "concat(folder, '/', file_name) AS path",
        "binary(concat('of_', folder, ',site\\n', id, ',1')) AS content",
    )
    files, rows_read = with_read_counter(files)
    sites = spark.sql("SELECT 1L AS site, 'Alpha' AS name")
    assert (
        consolidate.write_combined_exports(
            spark, files, sites, str(tmp_path / "out")
        ).count()
        == 3 * n_folders
    )
    assert rows_read.value == 3 * 3 * n_folders
    for i in range(n_folders):
        rows = read_parts(tmp_path / f"out/combined_m{i}")
        assert sorted(int(row[f"of_m{i}"]) for row in rows) == [
            i,
            i + n_folders,
            i + 2 * n_folders,
        ]
        assert all(
            list(row) == [*combining.COMBINED_COLUMNS, f"of_m{i}"] for row in rows
        )


def test_headerless_exports_cannot_exceed_column_name_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(combining, "MAX_HEADER_NAMES", 50)
    path_exprs = (
        "'TEMP' AS folder",
        "concat(id, '.csv') AS file_name",
        "concat('TEMP/', file_name) AS path",
    )
    files = spark.range(50).selectExpr(
        *path_exprs, "binary(concat(id, ',2021-08-14')) AS content"
    )
    sites = spark.sql("SELECT 1L AS site, 'Alpha' AS name")
    with pytest.raises(ValueError, match="more than 50 column names"):
        consolidate.write_combined_exports(spark, files, sites, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    assert consolidate.write_combined_exports(
        spark, files.limit(49), sites, str(tmp_path / "out")
    ).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_extra_lookup_columns_are_preserved(
    spark, folder, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    (tmp_path / "wide.csv").write_text(
        'air.basin,site,flag,name\n"North, upper",9,007,Iota\n'
    )
    consolidate.write_combined_exports(
        spark, str(folder), str(tmp_path / "wide.csv"), str(tmp_path / "out")
    )
    rows = read_parts(tmp_path / "out/combined_TEMP")
    assert sorted(
        (row["site"], row["flag"], row["air.basin"], row["flag_2"]) for row in rows
    ) == [
        ("1", "", "", ""),
        ("2", "", "", ""),
        ("9", 'q,"r"', "North, upper", "007"),
    ]


def test_read_combined_exports_unions_by_name_and_adds_folder_column(spark, tmp_path):
    contents = {
        "a/b*%": "site,units\n1,001",
        "TEMP": 'x.y,value\n"p,q",2.5',
        "none": "site,only_here",
    }
    rows = [
        (f"{folder}/one.csv", folder, "one.csv", content.encode())
        for folder, content in contents.items()
    ]
    files = spark.createDataFrame(
        rows, "path string, folder string, file_name string, content binary"
    )
    consolidate.write_combined_exports(
        spark, files, spark.sql("SELECT 1L site, 'A' name"), str(tmp_path / "out")
    )
    combined_df = consolidate.read_combined_exports(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(
        combined_df, "folder", "site", "value", "name_y", "units", "`x.y`", "only_here"
    ) == [
        ("TEMP", None, 2.5, None, None, "p,q", None),
        ("a/b*%", 1, None, "A", "001", None, None),
    ]


def test_selecting_file_names_does_not_read_content(spark, folder):
    file_names = read_folder(spark, str(folder)).select("file_name")
    assert (
        "Python" not in file_names._jdf.queryExecution().executedPlan().toString()
        and file_names.count() == len(EXPORTS)
    )


def test_large_listing_is_paginated_and_staged_in_a_table(spark, folder, monkeypatch):
    monkeypatch.setattr(folders, "NAMES_PER_PAGE", 3)
    listing, n_bytes = folders.list_folder(spark, str(folder))
    expected_sizes = sorted((name, len(content)) for name, content in EXPORTS.items())
    assert (
        listing.inputFiles()
        and collect_sorted_rows(listing, "file_name", "size") == expected_sizes
    )
    assert n_bytes == sum(map(len, EXPORTS.values()))
    assert (
        sorted(entry[:2] for entry in SharedPath(spark, str(folder)).files())
        == expected_sizes
    )


def test_preview_parses_only_first_files_with_records(spark, monkeypatch):
    parsed_paths = []

    def spy(exports, *args):
        parsed_paths.extend(collect_sorted_rows(exports, "path"))
        return export_records(exports, *args)

    monkeypatch.setattr(combining, "export_records", spy)
    path_exprs = (
        "'TEMP' AS folder",
        "concat(id, '.csv') AS file_name",
        "string(id) AS path",
    )
    files = spark.range(100, 400).selectExpr(
        *path_exprs, "binary(if(id % 30 = 0, 'site\\n1', 'site')) AS content"
    )
    preview_df = combining.preview_combined_rows(
        files, spark.sql("SELECT 1L AS site, 'Alpha' AS name"), 2
    )
    assert (
        collect_sorted_rows(preview_df, "path") == parsed_paths == [("120",), ("150",)]
    )


def test_dates_from_any_name_parses_download_file_names(spark, folder, tmp_path):
    any_name_format = ExportFormat(dates_from_any_name=True)
    args = str(folder), str(tmp_path / "sites.csv"), str(tmp_path / "out")
    combined_df = consolidate.write_combined_exports(
        spark, *args, export_format=any_name_format
    )
    assert set(collect_sorted_rows(combined_df, "site", "end_date")) == {
        (1, date(2022, 1, 14)),
        (2, date(2022, 1, 14)),
        (9, None),
    }


def test_combining_supports_custom_export_format(spark, folder, tmp_path):
    export_path = tmp_path / "pm_2022-01-01_to_2022-01-14.csv"
    export_path.write_text("site,date\n1, 1/5/2022\n1,2/30/2022\n-- Legend --\n9,9\n")
    custom_format = ExportFormat(
        "Legend", date_pattern="M/d/yyyy", name_date_pattern="yyyy-MM-dd"
    )
    args = str(export_path), str(tmp_path / "sites.csv"), str(tmp_path / "out")
    combined_df = consolidate.write_combined_exports(
        spark, *args, strict=True, export_format=custom_format
    )
    assert collect_sorted_rows(combined_df, "date", "end_date") == [
        (None, date(2022, 1, 14)),
        (date(2022, 1, 5), date(2022, 1, 14)),
    ]


def test_strict_combining_rejects_malformed_file_name_dates(spark, folder, tmp_path):
    (folder / "north_site_raw_export.csv").write_text("site\n1\n")
    with pytest.raises(MalformedDateError, match="north_site_raw_export"):
        consolidate.write_combined_exports(
            spark, str(folder), str(tmp_path / "sites.csv"), str(tmp_path / "out"), True
        )
    assert not (tmp_path / "out").exists()


def test_site_lookup_from_single_export(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        'name,site\nAlpha\t, 1\nAlpha,1.0\n"AL,PHA",1\n,2\n'
    )
    lookup = consolidate.write_site_lookup(
        spark, str(tmp_path / "one.csv"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(lookup) == collect_sorted_rows(
        read_sites_csv(spark, str(tmp_path / "out"))
    )
    assert collect_sorted_rows(lookup) == [(1, "AL,PHA"), (1, "Alpha"), (2, None)]
    assert list(read_parts(tmp_path / "out")[0]) == ["site", "name"]


def test_every_record_is_accepted_or_quarantined(spark, odd_dir, tmp_path):
    files = load_table(spark, odd_dir, "raw_files")
    accepted_df, rejected_df = consolidate.load_exports(spark, files, str(tmp_path))
    key = ("path", "line_no")
    assert sorted(
        collect_sorted_rows(accepted_df, *key) + collect_sorted_rows(rejected_df, *key)
    ) == collect_sorted_rows(read_records(files), *key)


def test_archive_csv_is_partitioned_by_measure_and_validates_headers(
    spark, odd_dir, tmp_path
):
    root = tmp_path / "csv"
    consolidate.write_archive_csv(
        load_table(spark, odd_dir, "observations").filter("measure < 'P'"), str(root)
    )
    assert sorted(path.name for path in root.iterdir() if path.is_dir()) == [
        "combined_HUMIDITY",
        "combined_OZONE",
    ]
    assert "NaN" not in {row["value"] for row in read_parts(root / "combined_OZONE")}
    (root / "combined_OZONE/swapped.csv").write_text(
        "site,measure,row_id,date,start_hour,value,name\n1,OZONE,2,,,,\n"
    )
    with pytest.raises(Exception, match="swapped.csv"):
        consolidate.read_archive_csv(spark, str(root)).collect()


def test_csv_types_are_inferred_without_a_schema(spark, folder):
    df = read_csv(spark, str(folder / "TEMP_2_20220101_to_20220114.csv"))
    assert df.dtypes == [("value", "int"), ("site", "int")]
