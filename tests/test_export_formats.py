"""Tests for non-standard portal exports: mixed date formats and line breaks inside quoted fields."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, timedelta
from functools import partial

import pytest
from sitecast.export_format import DEFAULT_FORMAT, FOOTER_MARKER, ExportFormat
from sitecast.functions.dates import COMMON_DATE_PATTERNS, parse_date
from sitecast.functions.file_names import four_token_date_range
from sitecast.jobs.consolidate import load_exports, read_combined_exports
from sitecast.operators.parsing import read_records
from tests.compare import collect_sorted_rows
from tests.test_functions import assert_maps

MULTILINE = ExportFormat(multiline_fields=True)
DATE_FORMATS = [
    "%Y%m%d",
    "%Y-%m-%d",
    "%Y.%m.%d",
    "%m-%d-%Y",
    "%d%b%Y",
    "%d-%b-%Y",
    "%d %B %Y",
    "%b %d %Y",
    "%B %d, %Y",
]

parse_mixed_date_range = partial(four_token_date_range, patterns=COMMON_DATE_PATTERNS)


def make_file_table(spark, contents: list[str]):
    rows = [
        (f"TEMP/{n:03}.csv", "TEMP", f"{n:03}.csv", content.encode())
        for n, content in enumerate(contents)
    ]
    return spark.createDataFrame(
        rows, "path string, folder string, file_name string, content binary"
    )


def test_parses_mixed_date_formats_in_one_file_name(spark):
    rng, cases = random.Random(3), {}
    for _ in range(400):
        date_range = tuple(
            date(1995, 1, 1) + timedelta(days=rng.randrange(12_000)) for _ in range(2)
        )
        start, end = (
            rng.choice([str, str.upper])(day.strftime(rng.choice(DATE_FORMATS)))
            for day in date_range
        )
        cases[f"basin_{start}_to_{end}.csv"] = date_range
    assert_maps(spark, parse_mixed_date_range, cases)


def test_ambiguous_and_invalid_dates_in_file_names(spark):
    cases = {
        "pm_3-2-2020_to_4-2-2020.csv": (date(2020, 3, 2), date(2020, 4, 2)),
        "pm_3-2-2020_to_20-2-2020.csv": (date(2020, 2, 3), date(2020, 2, 20)),
        "pm_2019_to_2020-02.csv": (date(2019, 1, 1), date(2020, 2, 1)),
    }
    invalid_names = [
        "pm_20200230_to_20200301.csv",
        "pm_13-13-2020_to_2020.csv",
        "north_site_raw_export.csv",
        "pm__to_.csv",
    ]
    assert_maps(
        spark,
        parse_mixed_date_range,
        cases
        | dict.fromkeys([*invalid_names, "TEMP_2_20220101_to_20220114.csv", None]),
    )


def test_parse_date_uses_first_matching_pattern(spark):
    cases = {
        "3/2/2020": date(2020, 2, 3),
        " 2/20/2020 ": date(2020, 2, 20),
        "2020-02-20": None,
        "": None,
        None: None,
    }
    assert_maps(spark, partial(parse_date, patterns=["d/M/yyyy", "M/d/yyyy"]), cases)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_multiline_records_match_the_standard_library(spark, line_end):
    rng, contents, expected = random.Random(4), [], []
    fragments = ["a", "é", " ", ",", '"', "\n", "\n\n", "\n7,x,y\n"]
    for file_index in range(40):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator="\n",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(["two\nlines", "site", "name"])
        for site in range(rng.randint(0, 25)):
            buffer.write(rng.choice(["", "", "\n"]))
            remark, name = (
                "".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(2)
            )
            line_no = buffer.getvalue().count("\n") + 1
            writer.writerow([remark, site, name])
            expected.append(
                (
                    f"TEMP/{file_index:03}.csv",
                    line_no,
                    remark or None,
                    site,
                    name or None,
                )
            )
        contents.append(
            f'{buffer.getvalue()}\n{FOOTER_MARKER}\n0,"valid"\n'.replace("\n", line_end)
        )
    column_mapping = {"two\nlines": "remark", "site": "site", "name": "name"}
    records_df = read_records(
        make_file_table(spark, contents), column_mapping, MULTILINE
    )
    assert (
        collect_sorted_rows(records_df, "path", "line_no", *column_mapping.values())
        == expected
    )


def test_unclosed_quote_affects_only_its_own_field(spark):
    long_name = 'say ""hi""\n' * 30_000
    files_df = make_file_table(
        spark,
        [
            'site,name\n1,"cut\n2,5" hail\n3,x',
            f'site,name\n4,"{long_name}"',
            "",
            "\n \n",
        ],
    )
    assert collect_sorted_rows(
        read_records(files_df, ["site", "name"], MULTILINE), "site", "name"
    ) == [
        (1, '"cut'),
        (2, '5" hail'),
        (3, "x"),
        (4, long_name.replace('""', '"')),
    ]


def test_default_format_parses_one_record_per_line(spark):
    files_df = make_file_table(spark, ['site,name\n1,"stray\n2,kept\n3,stray"\n'])
    assert collect_sorted_rows(
        read_records(files_df, ["site"], DEFAULT_FORMAT), "site"
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(read_records(files_df, ["site"], MULTILINE), "site") == [
        (1,)
    ]


def test_rejected_multiline_record_retains_all_lines(spark, tmp_path):
    content = 'site,name,date,start_hour,value\n1,"A\nB",2020-02-20,0,n/a\n1,"A\nB",2020-02-20,1,5\n'
    accepted_df, rejected_df = load_exports(
        spark, make_file_table(spark, [content]), str(tmp_path), MULTILINE
    )
    assert collect_sorted_rows(accepted_df, "line_no", "value") == [(4, 5)]
    assert collect_sorted_rows(rejected_df, "line_no", "reason", "line") == [
        (2, "bad_value", '1,"A\nB",2020-02-20,0,n/a')
    ]
