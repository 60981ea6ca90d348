"""DuckDB SQL equivalents of the plans in `samples`. Random test site selection has no SQL equivalent."""

from sitecast.plans.acquire_sql import DOWNLOADS
from sitecast.plans.shared_sql import (
    EPOCH_HOUR,
    EXPORT_RECORDS,
    HOURLY_VALUES,
    INCIDENT_RANGES,
    HAS_VALID_SITE_AND_TIME,
    LOGGER_FEATURES,
    PM25_ROWS,
    ROW_ORDER,
    build_row_samples_sql,
    step,
    build_consecutive_hours_sql,
)

_PM25_SAMPLES = build_row_samples_sql(PM25_ROWS, ("value",), 2)
_INITIAL_BUILD_ROWS = (
    f"(SELECT * FROM {PM25_ROWS} WHERE loaded_at < TIMESTAMP '2022-01-01')"
)
_MEASURES = (
    "PM25HR",
    "TEMP",
    "HUMIDITY",
    "WINDSPD",
    "PKSPD",
    "PRECIP",
    "SORAD",
    "DEWPNT",
)

FORECAST_SAMPLES = f"SELECT * FROM {_PM25_SAMPLES}"

MULTIVARIATE_SAMPLES = (
    f"SELECT * FROM {build_row_samples_sql('logger_hours', LOGGER_FEATURES, 24)}"
)

STRIDED_SAMPLES = f"""
SELECT measure, site, window_start_idx, x_start_date, x_start_hour, y_end_date, y_end_hour, x, y
FROM {build_row_samples_sql("observations", ("value",), 24, series="measure, site")} WHERE window_start_idx % 24 = 0"""

GAP_FREE_SAMPLES = f"""
WITH {HOURLY_VALUES}
SELECT site, date AS x_start_date, start_hour AS x_start_hour, last_date AS y_end_date, last_hour AS y_end_hour,
    steps[1:24] AS x, steps[25:26] AS y
FROM {build_consecutive_hours_sql("particles", "[value]", 26)}"""

HOURLY_MEASURE_TABLE = f"""
WITH {HOURLY_VALUES}
SELECT site, date, start_hour,
    {", ".join(f"max(value) FILTER (measure = '{measure}') AS {feature}" for measure, feature in zip(_MEASURES, LOGGER_FEATURES))}
FROM hourly WHERE measure IN {_MEASURES} GROUP BY ALL"""

CROSS_MEASURE_SAMPLES = f"""
WITH complete AS (
    SELECT * FROM ({HOURLY_MEASURE_TABLE}) WHERE {" AND ".join(f"{feature} IS NOT NULL" for feature in LOGGER_FEATURES[:4])})
SELECT site, window_start_idx, x_start_date, x_start_hour, y_end_date, y_end_hour, x, y
FROM {build_row_samples_sql("complete", LOGGER_FEATURES[:4], 24, order="date, start_hour")}"""

LATEST_INPUT_WINDOWS = f"""
SELECT site, rows[-24].date AS x_start_date, rows[-24].hour AS x_start_hour,
    rows[-1].date AS x_end_date, rows[-1].hour AS x_end_hour, list_transform(rows[-24:], lambda r: r.step) AS x
FROM (SELECT site, list({{date: date, hour: start_hour, step: {step(*LOGGER_FEATURES)}}} ORDER BY {ROW_ORDER}) AS rows
      FROM logger_hours WHERE {HAS_VALID_SITE_AND_TIME} GROUP BY site HAVING count(*) >= 24)"""

PREVIEW_SAMPLES = f"""
SELECT site, window_start_idx, x_start_date, x_start_hour, x[1:5] AS x_head, y
FROM {_PM25_SAMPLES} ORDER BY site, window_start_idx LIMIT 10"""

ORDER_OBSERVATIONS = f"""
SELECT row_id, site, date, start_hour, row_number() OVER (ORDER BY site NULLS LAST, {ROW_ORDER}) - 1 AS position,
    CASE WHEN site IS NOT NULL THEN row_number() OVER (PARTITION BY site ORDER BY {ROW_ORDER}) - 1 END AS site_index
FROM observations"""

WINDOWS_PER_SITE = f"""
SELECT site, count(*) AS n_rows, count(*) - 25 AS n_windows
FROM {PM25_ROWS} WHERE site IS NOT NULL GROUP BY site HAVING count(*) >= 26"""

DATASET_SHAPE = f"""
SELECT 'univariate' AS dataset, count(*) AS n_samples, 24 AS x_steps, 2 AS y_steps, 1 AS n_features
FROM {_PM25_SAMPLES}
UNION ALL SELECT 'multivariate', count(*), 24, 24, 8 FROM ({MULTIVARIATE_SAMPLES})"""

SAMPLE_SPAN_AUDIT = f"""
WITH spans AS (
    SELECT site, list(value IS NULL OR isnan(value)) OVER w AS missing,
        list(CASE WHEN start_hour BETWEEN 0 AND 23 THEN {EPOCH_HOUR} END) OVER w AS hours
    FROM {PM25_ROWS} WHERE site IS NOT NULL
    WINDOW w AS (PARTITION BY site ORDER BY {ROW_ORDER} ROWS BETWEEN CURRENT ROW AND 25 FOLLOWING)
    QUALIFY len(hours) = 26),
judged AS (
    SELECT *, list_count(hours) = 26 AS timed, list_transform(range(1, 26), lambda i: hours[i + 1] - hours[i]) AS steps
    FROM spans)
SELECT site, count(*) AS n_samples, count(*) FILTER (list_bool_or(missing)) AS n_with_missing,
    count(*) FILTER (NOT timed) AS n_untimed, count(*) FILTER (timed AND list_max(steps) > 1) AS n_with_gap,
    count(*) FILTER (timed AND list_min(steps) = 0) AS n_with_repeat,
    max(hours[26] - hours[1]) FILTER (timed) AS max_span_hours
FROM judged GROUP BY site"""

INCIDENT_SAMPLES = f"""
WITH {INCIDENT_RANGES}
SELECT s.site, window_start_idx, y_start_date, count(DISTINCT incident_id) AS n_incidents,
    min(incident_id) AS first_incident_id
FROM {_PM25_SAMPLES} s LEFT JOIN ranges r ON r.site = s.site AND y_start_date BETWEEN start_date AND end_date
GROUP BY ALL"""

REFRESH_SAMPLES = f"""
WITH now AS MATERIALIZED {_PM25_SAMPLES}, early AS MATERIALIZED {build_row_samples_sql(_INITIAL_BUILD_ROWS, ("value",), 2)}
SELECT site, window_start_idx, now.x_start_date, now.x_start_hour, now.x, now.y,
    CASE WHEN early.x IS NULL THEN 'inserted'
         WHEN {" OR ".join(f"now.{c} IS DISTINCT FROM early.{c}" for c in ("x_start_date", "x_start_hour", "x", "y"))}
             THEN 'updated'
         ELSE 'kept' END AS action
FROM now LEFT JOIN early USING (site, window_start_idx)"""

DATASET_SAMPLES_BEFORE_SPLIT = f"""
WITH {DOWNLOADS},
folder_files AS (
    SELECT * FROM raw_files WHERE folder = 'PM25HR'
    UNION ALL
    SELECT measure || '/' || file_name, measure, file_name, body, NULL
    FROM downloads WHERE measure = 'PM25HR' AND status = 'fetched'),
{EXPORT_RECORDS.replace("FROM raw_files", "FROM folder_files")},
combined AS (SELECT r.* FROM records r LEFT JOIN sites s ON r.site IS NOT DISTINCT FROM s.site)
SELECT site, window_start_idx, x_start_date, x_start_hour, x, y
FROM {build_row_samples_sql("combined", ("value",), 2, order="date NULLS LAST, start_hour NULLS LAST, file_name, line_no")}"""
