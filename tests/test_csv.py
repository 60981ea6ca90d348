"""Tests for parallel reads of large CSV files and single-pass multi-table writes, validated against Python's `csv`."""

from __future__ import annotations

import bz2
import csv
import io
import random
from datetime import date
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from sitecast.session import session_setting
from sitecast.sources.csv_files import SplitStrategy, choose_split_strategy, read_csv
from sitecast.sources.csv_tables import CsvTable, to_csv_line, write_csv_tables
from sitecast.sources.paths import SharedPath
from tests.compare import collect_sorted_rows
from tests.measuring import with_read_counter

# Fragments for building quoted fields, including lines that look like complete records or the header.
FIELD_FRAGMENTS = [
    "a",
    "é🔥",
    " ",
    ",",
    '""',
    "\n",
    "\n\n",
    '"",""',
    "\n7,x,y\n",
    "\nid,first,second\n",
    "\\",
]


@pytest.fixture
def small_splits(spark):
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        with session_setting(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"
        ):
            yield


def generate_edge_case_csv(seed: int, n_records: int) -> str:
    rng = random.Random(seed)

    def generate_field() -> str:
        content = "".join(rng.choices(FIELD_FRAGMENTS, k=rng.randint(1, 6)))
        return rng.choice(
            [f'"{content}"', f'"{content}"', "plain", "", ' 5" hail', " padded "]
        )

    records = [
        f"{n},{generate_field()},{generate_field()}" + rng.choice(["\n"] * 9 + ["\n\n"])
        for n in range(n_records)
    ]
    records.insert(n_records // 2, '-1,"' + "many splits long\n" * 600 + '",end\n')
    return '\nid,"first",second\n' + "".join(records)


def parse(path: Path) -> list[list[str]]:
    with path.open(newline="") as file:
        return [row for row in csv.reader(file) if row]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_multiline_records_across_splits_match_whole_file_read(
    spark, tmp_path, small_splits, line_end
):
    expected = []
    for seed in range(2):
        (path := tmp_path / f"part {seed}.csv").write_text(
            generate_edge_case_csv(seed, 500)
        )
        expected += [
            (int(n), first or None, second or None)
            for n, first, second in parse(path)[1:]
        ]
        path.write_text(
            "\ufeff" + generate_edge_case_csv(seed, 500).lstrip(), newline=line_end
        )
    df = read_csv(spark, str(tmp_path), split=SplitStrategy.RECORDS)
    assert df.dtypes == [("id", "int"), ("first", "string"), ("second", "string")]
    assert collect_sorted_rows(df) == collect_sorted_rows(
        spark.createDataFrame(expected, df.schema)
    )
    assert collect_sorted_rows(df) == collect_sorted_rows(
        read_csv(spark, str(tmp_path), split=SplitStrategy.FILES)
    )


def test_line_endings_are_detected_per_file(spark, tmp_path, small_splits):
    (tmp_path / "0 empty.csv").touch()
    expected = []
    for seed, (name, line_end) in enumerate(
        [("a[1] {b,c}", "\r"), ("50% + more*", "\n"), ("c", "\r\n"), ("d", "\r")]
    ):
        (tmp_path / f"{name}.csv").write_text(
            text := generate_edge_case_csv(seed, 100).lstrip(), newline=line_end
        )
        expected += [tuple(row) for row in csv.reader(text.splitlines(True)) if row][1:]
    df = read_csv(spark, str(tmp_path), infer_types=False, split=SplitStrategy.RECORDS)
    assert collect_sorted_rows(df.fillna("")) == sorted(expected)


@pytest.mark.parametrize("split", SplitStrategy)
def test_empty_directory_returns_empty_dataframe(spark, tmp_path, split):
    assert (
        read_csv(spark, str(tmp_path), "a int, b string", split=split).collect() == []
    )


@pytest.mark.parametrize(
    "remark, split",
    [('"a, ""b"""', "lines"), ('5" hail', "lines"), ('"a\nb"', "records")],
)
def test_large_file_is_read_into_multiple_partitions(spark, tmp_path, remark, split):
    lines = (
        f"{n},2021-08-14,{n / 8},{remark if n % 9_000 == 8_999 else ''}\n"
        for n in range(60_000)
    )
    (path := tmp_path / "large.csv").write_text(
        "row_id,date,value,remark\n" + "".join(lines)
    )
    assert choose_split_strategy(spark, [str(path)]) == split
    df = read_csv(spark, str(path))
    assert [dtype for _, dtype in df.dtypes] == ["int", "date", "double", "string"]
    partition_sizes = [
        n_rows for _, n_rows in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 25_000
    assert df.filter("row_id = 8999").first() == (
        8999,
        date(2021, 8, 14),
        8999 / 8,
        next(csv.reader([remark]))[0],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r"])
def test_record_splitting_supports_bzip2_files(spark, tmp_path, small_splits, line_end):
    text = generate_edge_case_csv(0, 8_000)
    (tmp_path / "packed.csv.bz2").write_bytes(
        bz2.compress(text.lstrip().replace("\n", line_end).encode(), 1)
    )
    df = read_csv(
        spark,
        str(tmp_path),
        "id string, first string, second string",
        split=SplitStrategy.RECORDS,
    )
    expected = [tuple(row) for row in csv.reader(text.splitlines(True)) if row][1:]
    assert collect_sorted_rows(df.fillna("")) == sorted(expected)


def test_small_files_are_not_split(spark, tmp_path):
    (tmp_path / "small.csv").write_text(generate_edge_case_csv(0, 10))
    assert choose_split_strategy(spark, [str(tmp_path)]) == SplitStrategy.FILES


def test_record_splitting_rejects_header_mismatch_and_unclosed_quote(spark, tmp_path):
    (tmp_path / "good.csv").write_text('\n\na,b\n1,"x\ny"')
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), "a int, b string", split=SplitStrategy.RECORDS)
    ) == [(1, "x\ny")]
    (tmp_path / "swapped.csv").write_text("b,a\nx,1\n")
    with pytest.raises(ValueError, match="header of .*swapped.csv"):
        read_csv(spark, str(tmp_path), "a int, b string", split=SplitStrategy.RECORDS)
    (tmp_path / "cut.csv").write_text('a,b\n1,"x\n2,y\n')
    with pytest.raises(ValueError, match="cut.csv ends inside"):
        read_csv(spark, str(tmp_path), split=SplitStrategy.RECORDS)


@pytest.mark.parametrize("split", SplitStrategy)
@pytest.mark.parametrize(
    "record, lenient",
    [("2,b,7,8", (2, "b", 7)), ("2,b", (2, "b", None)), ("x,b,7", (None, "b", 7))],
)
def test_strict_read_fails_on_malformed_record(spark, tmp_path, split, record, lenient):
    (tmp_path / "good.csv").write_text('id,name,site\n1,"a, upper",\n\n')
    read_options = {
        "paths": str(tmp_path),
        "schema": "id int, name string, site int",
        "split": split,
    }
    assert collect_sorted_rows(read_csv(spark, **read_options, strict=True)) == [
        (1, "a, upper", None)
    ]
    (tmp_path / "damaged.csv").write_text(f"id,name,site\n{record}\n")
    assert set(collect_sorted_rows(read_csv(spark, **read_options))) == {
        (1, "a, upper", None),
        lenient,
    }
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_csv(spark, **read_options, strict=True).select("id").collect()


def test_writes_tables_with_different_headers_in_one_pass(
    spark, tmp_path, small_splits
):
    texts = [None, "", " padded ", 'say "hi"', "a,b", "two\nlines", "\r", "\\", "é"]
    rows = [("narrow", n, float("nan"), []) for n in range(100)]
    rows += [("wide/=%", n, n / 4, [texts[n % 9], texts[n % 7]]) for n in range(100)]
    rows.sort(key=lambda row: row[1])
    schema = "key string, line int, value double, rest array<string>"
    df, read_counter = with_read_counter(spark.createDataFrame(rows, schema))
    tables = {
        "narrow": CsvTable("n", ["line", "value"]),
        "wide/=%": CsvTable("w", ["line", "value", 'a "b"', "c,d"]),
        "none": CsvTable("e", ["only"]),
    }
    assert write_csv_tables(df, "key", tables, str(tmp_path)) == [
        f"{tmp_path}/{name}" for name in "nwe"
    ]
    assert read_counter.value == len(rows) and sorted(
        path.name for path in tmp_path.iterdir()
    ) == ["e", "n", "w"]
    for key, (name, header) in tables.items():
        parts = [parse(part) for part in sorted((tmp_path / name).glob("part-*"))]
        assert parts and all(part[0] == header for part in parts)
        assert [row for part in parts for row in part[1:]] == [
            [
                str(n),
                str(value) if extra_fields else "",
                *(text or "" for text in extra_fields),
            ]
            for row_key, n, value, extra_fields in rows
            if row_key == key
        ]


def test_string_array_serialization_matches_csv_writer(spark):
    texts = [None, "", " é ", '"', "a,b", "\n", "\r"]
    arrays = [
        None,
        *(list(array) for size in range(4) for array in product(texts, repeat=size)),
    ]
    df = spark.createDataFrame(
        [(1, array, 2) for array in arrays],
        "before int, texts array<string>, after int",
    )
    csv.writer(expected := io.StringIO()).writerows(
        [1, *(array or []), 2] for array in arrays
    )
    assert (
        "".join(f"{line}\r\n" for (line,) in df.select(to_csv_line(df)).collect())
        == expected.getvalue()
    )


def test_array_elements_are_transformed_only_when_quoting_is_needed(spark):
    df = spark.createDataFrame([(["a"],)], "texts array<string>")
    plan = (
        df.select(to_csv_line(df).alias("line"))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("transform(") == plan.count("THEN array_join(transform(") == 1


def test_unknown_table_key_fails_write_and_leaves_no_output(spark, tmp_path):
    df = spark.createDataFrame([("known", 1), ("stray", 2)], "key string, n int")
    with pytest.raises(Exception, match="No table is given for the rows of stray"):
        write_csv_tables(df, "key", {"known": CsvTable("k", ["n"])}, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_failed_part_file_move_leaves_no_partial_table(spark, tmp_path, monkeypatch):
    original_move_to = SharedPath.move_to

    def failing_move(path: SharedPath, target: str) -> None:
        if "part-00002" in target:
            raise OSError("The file system went away")
        original_move_to(path, target)

    df = spark.range(0, 40, 1, 4).selectExpr("'only' AS key", "id")
    tables = {"only": CsvTable("t", ["id"])}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(SharedPath, "move_to", failing_move)
        write_csv_tables(df, "key", tables, str(tmp_path))
    assert list(tmp_path.iterdir()) == []
    assert (
        read_csv(spark, write_csv_tables(df, "key", tables, str(tmp_path))).count()
        == 40
    )
