"""Build request URLs for the export portal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    day,
    format_string,
    lit,
    month,
    replace,
    url_encode,
    year,
)

DEFAULT_BASE_URL = "https://portal.example/display.php"

# Query parameters required in every export request, already form-encoded.
FIXED_QUERY = (
    "filefmt=csv&download=y&o3area=&o3pa8=&county_name=--COUNTY--&latitude=A-Whole+State&basin=--AIR+BASIN--"
    "&o3switch=new&hours=all&report=PICKDATA&btnsubmit=Update+Display&qselect=Screened"
    "&submit=Only%2Bif%2BChecked&datafmt=dvd&statistic=&order=name"
)

# Query parameters that select the measure, site and date range.
REQUEST_QUERY = (
    "&param=%1$s&units=%2$s&ptype=%3$s&sitelist=%4$d&fname=%1$s_PICKDATA_%5$d-%6$d-%9$d"
    "&first_date=%5$d-%6$d-%7$d&year=%5$d&start_mon=%6$d&start_day=%7$d&mon=%8$d&day=%9$d"
)


def form_encode(text: Column) -> Column:
    """Form-encode all but RFC 3986 unreserved characters. Spark's `url_encode` differs for `*` and `~`."""
    return replace(
        replace(url_encode(text), lit("*"), lit("%2A")), lit("%7E"), lit("~")
    )


def request_url(
    measure: Column,
    site: Column,
    start: Column,
    end: Column,
    base_url: str = DEFAULT_BASE_URL,
) -> Column:
    """Build the export URL for one site. `measure` is a struct with the fields param, units and ptype.

    The form has a single year field, so both dates must be in the same calendar year.
    """
    codes = [form_encode(measure[name]) for name in ("param", "units", "ptype")]
    date_parts = [year(start), month(start), day(start), month(end), day(end)]
    return concat(
        lit(f"{base_url}?{FIXED_QUERY}"),
        format_string(REQUEST_QUERY, *codes, site, *date_parts),
    )
