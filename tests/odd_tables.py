"""Small edge-case tables for tests. All data is synthetic, and the corrupt files are intentional."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sitecast.catalogue import CATALOGUE
from sitecast.operators.windows import BLOCK_HOURS
from sitecast.sources.tables import SCHEMAS

LEGEND = "\nQuality Flag Definition\n0,ok\n"
LARGE_SITE_ID = 2**62

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EPOCH = datetime(1970, 1, 1)
_BLOCK_BOUNDARY = _EPOCH + timedelta(hours=221 * BLOCK_HOURS)

# (start time, length in hours) per site. Covers a block boundary, a year boundary, the Unix epoch and a DST change.
_SERIES = {
    1: (_BLOCK_BOUNDARY - timedelta(hours=90), 200),
    2: (datetime(2021, 12, 29), 150),
    -3: (datetime(1969, 12, 29, 5), 140),
    LARGE_SITE_ID: (datetime(2022, 3, 11), 90),
    5: (datetime(2020, 2, 28), 26),
    6: (datetime(2020, 2, 28), 1),
}
_NAMES = [
    *(
        None,
        "",
        " ",
        "Alpha",
        "ALPHA",
        " Alpha\t",
        "\xa0Beta\u3000",
        "Beta, East",
        'The "Old" Mill',
        '"',
        '""',
    ),
    *(
        "Lot 4\\B",
        "ends in \\",
        "two\nlines",
        "two\r\nlines",
        "bare\rreturn",
        "#3",
        "Grünhof 🔥",
        "null",
        "NaN",
    ),
]
_SPECIAL_VALUES = [None, math.nan, math.inf, -math.inf]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all standard tables to a folder. Omitted tables are empty, except `measures`, which defaults to CATALOGUE."""
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet",
            table_name,
            {"measures": CATALOGUE, **tables}.get(table_name, []),
        )
    return str(folder)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    columns = [column_ddl.split() for column_ddl in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "sites": _build_sites(),
        "incidents": _build_incidents(),
        "raw_files": _build_raw_files(),
        "portal_responses": _build_portal_responses(),
        "refetch_responses": _build_refetch_responses(),
        "observations": _build_observations(rng),
        "logger_hours": _build_logger_hours(rng),
    }


def export(site: int, start: datetime, n_hours: int, value_offset: float = 0.0) -> str:
    """Return a well-formed CSV export with a header, hourly rows and the legend footer."""
    times = (start + timedelta(hours=hour) for hour in range(n_hours))
    lines = [
        f"{site},{time:%Y-%m-%d},{time.hour},{time.hour / 2 + value_offset},Site {site}\n"
        for time in times
    ]
    return "site,date,start_hour,value,name\n" + "".join(lines) + LEGEND


def _build_sites() -> list[tuple]:
    sites = [
        (1, "Alpha"),
        (2, "Beta"),
        (2, " Beta, East "),
        (2, None),
        (None, "Trailer"),
        (7, "Twin"),
        (8, "TWIN"),
    ]
    return [
        *sites,
        (9, "ÉCLAIR"),
        (10, " "),
        (11, None),
        (-3, "two\nlines"),
        (None, "Alpha"),
    ]


def _build_incidents() -> list[tuple]:
    boundary_date = f"{_BLOCK_BOUNDARY:%m/%d/%y}"
    ranges = [
        (1, "8/14/21", "10/25/21", 1),
        (1, "8/14/21", "10/25/21", 1),
        (1, "08/15/21", "8/20/21", 1),
        (2, boundary_date, boundary_date, 1),
        (None, "10/26/21", "10/27/21", 1),
        (None, "12/30/21", "01/02/22", 2),
        (3, "12/30/21", "1/2/22", 2),
        (3, "12/31/69", "1/2/70", -3),
        (4, "12/31/69", "3/12/22", LARGE_SITE_ID),
        (4, "2/29/20", "2/29/20", 5),
        (5, "1/1/68", "12/31/68", 5),
        (5, "3/1/23", "3/1/21", 6),
        (6, "12/31/99", "1/1/00", 12),
        (7, "2/28/00", "2/29/00", 13),
    ]
    invalid_dates = [
        "2/30/22",
        "1/5/2022",
        " 1/5/22",
        "1/5/22\n",
        "13/1/22",
        "0/1/22",
        "٣/٥/٢٢",
        "2/29/69",
        "1/5/2",
        " ",
    ]
    ranges += [
        (20 + index, text, "3/1/22", 1)
        for index, text in enumerate([*invalid_dates, "", None])
    ]
    ranges += [(40, "3/1/22", "soon", None), (41, "3/1/22", None, 14)]
    site_names = [
        "alpha",
        "\xa0ALPHA\t",
        "twin",
        "éclair",
        "Eclair",
        "",
        " ",
        None,
        "Trailer",
        "beta,  east",
        "alpha",
    ]
    return [
        (incident_id, "Fire", start, end, site, None, 1.0, 'a "note"\nmore')
        for incident_id, start, end, site in ranges
    ] + [(50, None, "1/1/22", "1/2/22", None, name, None, None) for name in site_names]


def _build_raw_files() -> list[tuple]:
    values = [
        "12.",
        ".5",
        "1.5e1",
        "+3",
        " 4\t",
        "1e999",
        "NaN",
        "n/a",
        "<2",
        "1d",
        "0x1p3",
        "Infinity",
        "1_0",
    ]
    values += ["\xa04", "-0", "1e", ".", '"7"']
    sites = ["2.0", " 2 ", "2.00", "+2", "-3", "002", "9" * 19, "2e0", "\uff12", '""']
    days = [
        "2021-2-3",
        "2021-02-30",
        "12/30/2021",
        " 2021-12-30 ",
        "0000-01-01",
        "1000-01-01",
    ]
    hours = ["24", "-1", "7:00", "7.0", "2147483648", "5,surplus,a,b,c,d,e,f"]
    names = [
        '"a,b"',
        '"say ""hi"""',
        '""',
        " pad\xa0",
        "back\\",
        '","',
        " ",
        "x\u2028y",
    ]
    dirty_lines = [
        'value,"site",name,date,start_hour,units,value,,Value,a.b',
        *(f"{value},2,n,2021-12-30,1,001" for value in values),
        *(f"1,{site},n,2021-12-30,3" for site in sites),
        *(f"1,2,n,{day},4" for day in days),
        *(f"1,2,n,2021-12-30,{hour}" for hour in hours),
        *(f"1,2,{name},2021-12-30,6" for name in names),
        *("", " \t\xa0", ",,,,", "only"),
    ]
    text_by_path = {
        "PM25HR/PM25HR_1_20210814_to_20211025.csv": export(
            1, _BLOCK_BOUNDARY - timedelta(hours=20), 60
        ),
        "PM25HR/PM25HR_2_20211230_to_20211231.csv": export(
            2, datetime(2021, 12, 30), 48
        ).replace("\n", "\r\n"),
        "PM25HR/PM25HR_2_20211230_to_20211231 (1).csv": export(
            2, datetime(2021, 12, 30), 40, 1
        ).replace("\n", "\r"),
        "PM25HR/basin_20211230_to_20211231.csv": "\n".join(dirty_lines),
        "PM25HR/basin_20211230_thru_20210231.csv": "\ufeff"
        + export(5, datetime(2020, 2, 28), 3),
        "PM25HR/_a_b_c.csv": "\ufeff\n\n site ,site\n1,2\n\ufeff\n",
        "PM25HR/PM25HR_5_20200229_to_20200229.CSV": export(5, datetime(2020, 2, 29), 3),
        "TEMP/PM25HR_2_20220101_to_20220102.csv": "site,value\n",
        "TEMP/TEMP_007_20220102_to_20220101.csv": "site\n7,see Quality Flag Definitions\n8\n",
        "TEMP/TEMP_7_20220101_to_20220101.csv": "",
        f"TEMP/TEMP_{'1' * 19}_20220101_to_20220101.csv": "\n\n",
        "TEMP/x_TEMP_7_20220101_to_20220101.csv": "Quality Flag Definition\nx\n",
        "TEMP/_20220101_to_20220101.csv": "h\nquality flag definition\n \n\t",
        "TEMP/50%+é.csv": "<html>\n<body>Busy</body>\n</html>",
        "TEMP/.csv": "h\r\n1\r\n",
        "WINDSPD/WINDSPD_1_20210814_to_20211025.csv": "",
        "SORAD/notes.txt": "no export",
    }
    contents = {path: text.encode() for path, text in text_by_path.items()}
    contents["DEWPNT/DEWPNT_1_20220101_to_20220101.csv"] = b"site,name\n1,Gr\xfcn\n"
    contents["TEMP/surrogate.csv"] = b"site\n1\n" + LEGEND.encode() + b"\xed\xa0\x80"
    saved_at = cycle(datetime(year, 1, 1) for year in (2022, 2030, 2030, 2000))
    return [
        (path, *path.split("/"), content, next(saved_at))
        for path, content in contents.items()
    ]


def _build_portal_responses() -> list[tuple]:
    unavailable = (503, 10, b"busy")
    connection_error = (None, 10, None)
    timed_out = (200, 300_001, b"late")
    at_timeout_limit = (200, 300_000, export(2, datetime(2022, 1, 1), 48).encode())
    responses_by_request = {
        (2, date(2022, 1, 1), date(2022, 1, 2)): [
            unavailable,
            connection_error,
            at_timeout_limit,
        ],
        (2, date(2021, 12, 30), date(2021, 12, 31)): [(200, 5, b"again")],
        (-3, date(1970, 1, 1), date(1970, 1, 2)): [
            (200, 5, export(-3, datetime(1970, 1, 1), 30).encode()),
            unavailable,
        ],
        (-3, date(1969, 12, 31), date(1969, 12, 31)): [(302, 5, None)],
        (5, date(2020, 2, 29), date(2020, 2, 29)): [
            timed_out,
            unavailable,
            (400, 1, b""),
            unavailable,
            (200, 5, b"\xff\x00"),
        ],
        (12, date(1999, 12, 31), date(1999, 12, 31)): [unavailable] * 6
        + [(200, 5, b"too late")],
        (13, date(2000, 2, 28), date(2000, 2, 29)): [unavailable],
    }
    rows = [
        (param, *request, *response)
        for param in ("PM25HR", "WINSPD", "WINDSPD", "RELHUM")
        for request, responses in responses_by_request.items()
        for response in responses
    ]
    return [(3 * index - 9, *row) for index, row in enumerate(rows)][::-1]


def _build_refetch_responses() -> list[tuple]:
    new_year_range = (date(2022, 1, 1), date(2022, 1, 1))
    autumn_range = (date(2021, 8, 14), date(2021, 10, 25))
    rows = [
        ("TEMP", 7, *new_year_range, 503, 10, b"busy"),
        (
            "TEMP",
            7,
            *new_year_range,
            200,
            10,
            export(7, datetime(2022, 1, 1), 24).encode(),
        ),
        (
            "WINSPD",
            1,
            *autumn_range,
            200,
            10,
            export(1, datetime(2021, 8, 13), 30).encode(),
        ),
        ("PM25HR", 1, *autumn_range, 200, 10, None),
        (
            "PM25HR",
            1,
            *autumn_range,
            200,
            10,
            export(1, datetime(2021, 8, 14), 999).encode(),
        ),
        (
            "PM25HR",
            2,
            date(2021, 12, 30),
            date(2021, 12, 31),
            200,
            10,
            b"never asked for",
        ),
    ]
    return [(index, *row) for index, row in enumerate(rows)]


def _generate_series_times(rng: random.Random) -> list[tuple]:
    """Generate (site, date, start_hour) keys with a few gaps, many duplicates and some null or out-of-range values."""
    times = []
    for site, (start, n_hours) in _SERIES.items():
        for hour in range(n_hours):
            time = start + timedelta(hours=hour)
            n_copies = (
                0
                if hour in (30, 33, 34)
                else rng.choice([1] * 8 + [2, 4]) if n_hours > 26 else 1
            )
            times += [(site, time.date(), time.hour)] * n_copies
    day = date(2021, 12, 30)
    times += [(2, day, hour) for hour in (-1, 24, 99, None)]
    return times + [(1, None, 3), (1, None, None)] + [(None, day, 1)] * 60


def _generate_row_ids(rng: random.Random, count: int) -> list[int]:
    return rng.sample(range(-(10**12), 10**12, 10**7), count)


def _build_observations(rng: random.Random) -> list[tuple]:
    load_times = [
        datetime(2021, 6, 1),
        datetime(2021, 12, 31, 23, 59, 59),
        datetime(2022, 1, 1),
        datetime(2022, 1, 29, 1),
    ]
    rows = []
    for measure in ("PM25HR", "TEMP", "HUMIDITY", "WINDSPD", "PRECIP", "OZONE"):
        seen_keys = set()
        for site, day, hour in _generate_series_times(rng):
            value = (
                rng.choice([0.0, -0.0])
                if measure == "PRECIP"
                else float(rng.randint(-2, 45))
            )
            if measure == "TEMP" and day and day.day % 3:
                value = 21.5
            if (
                (site, day, hour) in seen_keys
                and rng.random() < 0.4
                or rng.random() < 0.004
            ):
                value = rng.choice(_SPECIAL_VALUES)
            seen_keys.add((site, day, hour))
            initial_load_only = site == -3 or (
                site == 1 and day and day <= _BLOCK_BOUNDARY.date()
            )
            loaded_at = load_times[0] if initial_load_only else rng.choice(load_times)
            name = rng.choice(_NAMES)
            quality = rng.choice([0, 0, 0, 1, 2, None])
            rows.append((measure, site, day, hour, value, name, quality, loaded_at))
    rng.shuffle(rows)
    return [
        (row_id, *row) for row_id, row in zip(_generate_row_ids(rng, len(rows)), rows)
    ]


def _build_logger_hours(rng: random.Random) -> list[tuple]:
    rows = []
    for site, day, hour in _generate_series_times(rng):
        features = [
            (
                rng.choice(_SPECIAL_VALUES)
                if rng.random() < 0.05
                else rng.randint(0, 400) / 10
            )
            for _ in range(5)
        ]
        rows.append(
            (
                site,
                day,
                hour,
                *features,
                0.1,
                None if site == 1 else rng.random(),
                rng.choice([0.0, -0.0]),
            )
        )
    rng.shuffle(rows)
    return [
        (row_id, *row) for row_id, row in zip(_generate_row_ids(rng, len(rows)), rows)
    ]
