"""Catalogue of the export portal's measures, with their portal codes and feature column names."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame


class Measure(NamedTuple):
    """A measure's key, used in folder and file names, and the three codes required to request it from the portal."""

    measure: str
    param: str
    units: str
    ptype: str


# The portal's parameter, unit and type code for each measure.
CATALOGUE = (
    Measure("PM25HR", "PM25HR", "001", "aqd"),
    Measure("TEMP", "TEMP", "017", "met"),
    Measure("HUMIDITY", "RELHUM", "019", "met"),
    Measure("WINDSPD", "WINSPD", "011", "met"),
    Measure("PKSPD", "PKSPD", "011", "met"),
    Measure("PRECIP", "PRECIP", "029", "met"),
    Measure("SORAD", "SORAD", "079", "met"),
    Measure("DEWPNT", "DEWPNT", "017", "met"),
)

PM25_MEASURE = "PM25HR"
WIND_SPEED_MEASURE = "WINDSPD"

# Column name for each measure in wide tables (one row per site and hour).
MEASURE_TO_FEATURE = {
    "PM25HR": "pm25",
    "TEMP": "temperature",
    "HUMIDITY": "humidity",
    "WINDSPD": "wind_speed",
    "PKSPD": "peak_speed",
    "PRECIP": "precip",
    "SORAD": "solar",
    "DEWPNT": "dew_point",
}
FEATURES = tuple(MEASURE_TO_FEATURE.values())
WEATHER_FEATURES = FEATURES[1:]

# PM2.5 concentration above which air is classified as smoky, in micrograms per cubic metre.
SMOKE_THRESHOLD = 35.0

MAX_MEASURES = 1_000


def read_catalogue(measures_df: DataFrame) -> list[Measure]:
    """Collect a catalogue table to the driver. It is configuration data, so oversized tables are rejected."""
    rows = measures_df.select(*Measure._fields).take(MAX_MEASURES + 1)
    if len(rows) > MAX_MEASURES:
        raise ValueError(f"A catalogue holds at most {MAX_MEASURES} measures")
    return sorted(Measure(*row) for row in rows)


def resolve_measure(name: str, catalogue: Sequence[Measure] = CATALOGUE) -> Measure:
    """Look up a measure by key. Raise a ValueError listing the valid keys if it is unknown."""
    measures_by_key = {entry.measure: entry for entry in catalogue}
    if name not in measures_by_key:
        raise ValueError(
            f"Unknown measure {name!r}; choose one of {', '.join(sorted(measures_by_key))}"
        )
    return measures_by_key[name]
