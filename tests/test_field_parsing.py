"""Tests for parsing a file's fields into typed values within a single row, as done when counting a download's hours."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import transform

from sitecast.functions.dates import parse_iso_date
from sitecast.functions.text import parse_decimal, parse_whole_number

CASES = {
    parse_whole_number: {
        "\t+7 \t": 7,
        " -7.0\t": -7,
        "7.": None,
        "7.5": None,
        "9" * 19: None,
        "7\n": None,
        "": None,
    },
    parse_decimal: {
        "\t1.5e1 ": 15.0,
        "-0": -0.0,
        "5e-324": 5e-324,
        "1e308": 1e308,
        "1e309": None,
        "-1e309": None,
    },
    parse_iso_date: {
        "\t2024-02-29\t ": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-02-29 x": None,
        "2024-2-9": None,
    },
}


@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
def test_parser_evaluates_one_regex_per_array_element(spark, parse):
    cases = CASES[parse] | {None: None}
    fields_df = spark.createDataFrame(
        [(list(cases),)], "fields array<string>"
    ).repartition(1)
    parsed_df = fields_df.select(
        transform("fields", lambda field: parse(field)).alias("values")
    )
    assert repr(parsed_df.first()[0]) == repr(list(cases.values()))
    plan = parsed_df._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"(?:RLIKE|regexp_\w+)\(", plan)) == 1
