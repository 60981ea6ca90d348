"""DuckDB SQL queries that reproduce the final output tables of the plans in `streams`."""

from sitecast.plans.acquire_sql import DOWNLOAD_EXPORTS, DOWNLOADS
from sitecast.plans.shared_sql import (
    EXPORT_RECORDS,
    HOURLY_VALUES,
    INCIDENT_RANGES,
    HAS_VALID_SITE_AND_TIME,
    DEDUPLICATED_LOGGER_HOURS,
    step,
    build_consecutive_hours_sql,
)

STREAM_REQUEST_QUEUE = f"""
WITH {DOWNLOADS}
SELECT file_name, site, start_date, end_date FROM downloads WHERE measure = 'PM25HR' AND status <> 'skipped'"""

STREAM_INGEST_EXPORTS = f"""
WITH {EXPORT_RECORDS}
SELECT path, line_no, folder AS measure, site, date, start_hour, value
FROM records WHERE {HAS_VALID_SITE_AND_TIME} AND value IS NOT NULL"""

STREAM_DOWNLOAD_QUEUE = f"""
WITH landed AS MATERIALIZED (
    WITH {DOWNLOADS}
    SELECT file_name AS path, measure AS folder, file_name, body AS content, NULL AS modified_at
    FROM downloads WHERE measure = 'PM25HR' AND status = 'fetched'),
counts AS (
    SELECT path AS file_name, count(*) AS n FROM ({STREAM_INGEST_EXPORTS.replace("raw_files", "landed")}) GROUP BY ALL)
SELECT * EXCLUDE (n), CASE status WHEN 'fetched' THEN coalesce(n, 0) END AS n_records
FROM ({STREAM_REQUEST_QUEUE}) JOIN ({DOWNLOAD_EXPORTS}) USING (file_name) LEFT JOIN counts USING (file_name)"""

STREAM_LATEST_READINGS = f"WITH {HOURLY_VALUES} SELECT measure, site, date, start_hour, value, row_id FROM hourly"

STREAM_DAILY_PEAKS = f"""
SELECT measure, site, date, count(*) AS n_rows, count(DISTINCT start_hour) AS n_hours, max(value) AS peak_value,
    first(start_hour ORDER BY value DESC, start_hour) AS peak_hour
FROM observations WHERE {HAS_VALID_SITE_AND_TIME} AND isfinite(value) GROUP BY ALL"""

STREAM_INCIDENT_ALERTS = f"""
WITH {INCIDENT_RANGES}
SELECT incident_id, site, date, min(start_hour) AS first_hour, max(value) AS peak_value
FROM observations JOIN ranges USING (site)
WHERE incident_id IS NOT NULL AND date BETWEEN start_date AND end_date
    AND measure = 'PM25HR' AND start_hour BETWEEN 0 AND 23 AND isfinite(value) AND value > 35
GROUP BY ALL"""

STREAM_FEED_FRESHNESS = f"""
SELECT measure, site, count(*) AS n_rows, max(started)::DATE AS last_date, hour(max(started))::INT AS last_hour,
    max(loaded_at) AS last_loaded_at, count(*) FILTER (loaded_at > started + INTERVAL 720 HOUR) AS n_late
FROM (SELECT *, date + to_hours(start_hour) AS started FROM observations WHERE {HAS_VALID_SITE_AND_TIME}) GROUP BY ALL"""

STREAM_SMOKE_WIND_PAIRS = f"""
WITH {HOURLY_VALUES}
SELECT site, date, start_hour, particles.value AS pm25, wind.value AS wind_speed
FROM particles JOIN hourly wind USING (site, date, start_hour) WHERE wind.measure = 'WINDSPD'"""

STREAM_FORECAST_SAMPLES = f"""
WITH {DEDUPLICATED_LOGGER_HOURS}
SELECT site, date AS x_start_date, start_hour AS x_start_hour, steps[1:24] AS x, steps[25:26] AS y
FROM {build_consecutive_hours_sql("logged", step("pm25", "temperature", "wind_speed"), 26)}"""
