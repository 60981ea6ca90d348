from __future__ import annotations

import csv
import io
import random
import sys
from datetime import date, datetime, timedelta
from urllib.parse import parse_qsl, quote_plus

import pytest
from pyspark.sql.functions import col, lit, struct

from sitecast.catalogue import resolve_measure
from sitecast.functions import dates, file_names, portal, text


def evaluate(spark, column_fn, inputs):
    df = spark.createDataFrame(list(enumerate(inputs)), "position int, input string")
    return [
        row[1]
        for row in sorted(df.select("position", column_fn(col("input"))).collect())
    ]


def assert_maps(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )


def test_strip_space(spark):
    cases = {
        "\xa0 a b\t\n": "a b",
        "\u3000": "",
        "": "",
        None: None,
        "\ufeffa": "\ufeffa",
        "\u200ba": "\u200ba",
    }
    assert_maps(spark, text.strip_space, cases)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_round_trips_csv_writer_output(spark, quoting):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a,"\\ é$', k=rng.randint(0, 4))) for _ in range(3)]
        for _ in range(500)
    ]
    records.append(['"' * 50_000, "," * 50_000])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert evaluate(spark, text.split_fields, buffer.getvalue().splitlines()) == records


def test_numbers_are_parsed_strictly(spark):
    integer_cases = {
        "7": 7,
        " -7.0\t": -7,
        "007": 7,
        "7.00": None,
        "7.5": None,
        "": None,
        str(2**63): None,
        "7\n": None,
    }
    assert_maps(spark, text.parse_whole_number, integer_cases)
    decimal_cases = {
        "12.": 12.0,
        "1.5e1": 15.0,
        "-.5": -0.5,
        "NaN": None,
        "1e999": None,
        "1d": None,
        "<2": None,
        ".": None,
    }
    assert_maps(spark, text.parse_decimal, decimal_cases)


def test_two_digit_incident_years_map_to_1969_through_2068(spark):
    sample_dates = [
        date(1969, 1, 1) + timedelta(days=offset) for offset in range(0, 36_525, 13)
    ] + [date(2068, 12, 31)]
    assert_maps(
        spark,
        dates.parse_incident_date,
        {f"{day.month}/{day.day}/{day:%y}": day for day in sample_dates},
    )


def test_invalid_incident_dates_are_null(spark):
    invalid_dates = [
        "2/30/22",
        "2/29/69",
        "1/5/2022",
        "1/5/22 ",
        "1/5/22\n",
        "001/5/22",
        "2022-01-05",
        "",
        None,
    ]
    assert_maps(
        spark,
        dates.parse_incident_date,
        dict.fromkeys(invalid_dates) | {"02/29/00": date(2000, 2, 29)},
    )


def test_hour_index_ignores_dst_and_is_negative_before_epoch(spark):
    times = [
        datetime(1969, 12, 31, 23),
        datetime(1970, 1, 1),
        datetime(2022, 3, 13, 2),
        datetime(2022, 11, 6, 1),
    ]
    df = spark.createDataFrame(
        [(time.date(), time.hour) for time in times], "date date, start_hour int"
    )
    result = df.select(
        dates.to_hour_index(), *dates.from_hour_index(dates.to_hour_index())
    ).collect()
    hour = timedelta(hours=1)
    assert result == [
        ((time - datetime(1970, 1, 1)) // hour, time.date(), time.hour)
        for time in times
    ]


def test_form_encoding_matches_the_standard_library(spark):
    assert_maps(
        spark,
        portal.form_encode,
        {value: quote_plus(value) for value in ["a b+c", "*~%7E", "é&=/", "_.-"]},
    )


def test_request_url_and_file_name(spark):
    measure = struct(
        *(
            lit(code).alias(name)
            for name, code in resolve_measure("HUMIDITY")._asdict().items()
        )
    )
    request_cols = lit(2016), lit(date(2021, 8, 14)), lit(date(2021, 10, 25))
    url_col = portal.request_url(measure, *request_cols, "https://host/a%20b")
    url, name = (
        spark.range(1)
        .select(
            url_col, file_names.format_download_name(measure.measure, *request_cols)
        )
        .first()
    )
    assert name == "HUMIDITY_2016_20210814_to_20211025.csv"
    assert url.startswith("https://host/a%20b?filefmt=csv&")
    assert len(parse_qsl(url.split("?")[1], keep_blank_values=True)) == 27
    assert url.endswith(
        "&order=name&param=RELHUM&units=019&ptype=met&sitelist=2016&fname=RELHUM_PICKDATA_2021-8-25"
        "&first_date=2021-8-14&year=2021&start_mon=8&start_day=14&mon=10&day=25"
    )


def test_dates_in_file_names(spark):
    date_range = (date(2022, 1, 1), date(2022, 1, 14))
    names = [
        "pm_20220101_to_20220114.csv",
        "TEMP_2_20220101_to_20220114.csv",
        "pm_20220101_thru_20220114.csv",
    ]
    names += ["pm_20220101_to_20220231.csv", "pm_20220101_to_20220114.CSV"]
    assert evaluate(spark, file_names.four_token_date_range, names) == [
        date_range,
        None,
        date_range,
        None,
        None,
    ]
    assert evaluate(spark, file_names.ending_date_range, names) == [
        date_range,
        date_range,
        None,
        None,
        None,
    ]
