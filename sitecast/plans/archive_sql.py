"""DuckDB reference queries for the plans in `archive`, excluding the approximate ones."""

from sitecast.plans.shared_sql import (
    HOURLY_VALUES,
    INCIDENT_RANGES,
    HAS_VALID_SITE_AND_TIME,
    DEDUPLICATED_LOGGER_HOURS,
    LOGGER_FEATURES,
)

REPEATED_HOURS = f"""
SELECT measure, site, date, start_hour, count(*) AS n_rows, count(DISTINCT value) FILTER (isfinite(value)) AS n_values,
    first(value ORDER BY loaded_at, row_id) FILTER (isfinite(value)) AS first_value,
    last(value ORDER BY loaded_at, row_id) FILTER (isfinite(value)) AS last_value
FROM observations WHERE {HAS_VALID_SITE_AND_TIME} GROUP BY ALL HAVING count(*) > 1"""

READING_GAPS = f"""
WITH {HOURLY_VALUES}
SELECT measure, site, lag(date) OVER w AS before_date, lag(start_hour) OVER w AS before_hour,
    date AS after_date, start_hour AS after_hour, hour - lag(hour) OVER w - 1 AS missing_hours
FROM hourly WINDOW w AS (PARTITION BY measure, site ORDER BY hour) QUALIFY missing_hours > 0"""

STUCK_SENSOR_RUNS = f"""
WITH {HOURLY_VALUES}
SELECT measure, site, min(date) AS date, arg_min(start_hour, hour) AS start_hour, count(*) AS n_hours, value
FROM (SELECT *, hour - row_number() OVER (PARTITION BY measure, site, value ORDER BY hour) AS run FROM hourly)
WHERE value <> 0 GROUP BY measure, site, value, run HAVING count(*) >= 6"""

COVERAGE_ROLLUP = f"""
SELECT CASE WHEN measure IS NULL THEN 'all' WHEN site IS NULL THEN 'measure'
            WHEN year IS NULL THEN 'site' ELSE 'year' END AS level,
    measure, site, year, count(*) AS n_rows, count(DISTINCT hour) AS n_hours,
    count(DISTINCT hour) FILTER (isfinite(value)) AS n_valued_hours, min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, year(date)::INT AS year, (measure, site, date, start_hour) AS hour FROM observations WHERE {HAS_VALID_SITE_AND_TIME})
GROUP BY ROLLUP (measure, site, year) HAVING count(*) > 0"""

DAILY_SITE_SUMMARY = f"""
WITH {HOURLY_VALUES}
SELECT measure, site, date, count(*) AS n_hours,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
    first(start_hour ORDER BY value DESC, start_hour) AS peak_hour
FROM hourly GROUP BY ALL"""

ROLLING_DAY_MEAN = f"""
WITH {HOURLY_VALUES}
SELECT site, date, start_hour, count(*) OVER w AS n_hours,
    avg(value) OVER w AS mean_value, max(value) OVER w AS max_value
FROM particles WINDOW w AS (PARTITION BY site ORDER BY hour RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)"""

SMOKE_EPISODES = f"""
WITH {HOURLY_VALUES},
smoky AS (SELECT *, hour - lag(hour) OVER (PARTITION BY site ORDER BY hour) AS pause FROM particles WHERE value > 35)
SELECT site, min(date) AS start_date, arg_min(start_hour, hour) AS start_hour,
    max(date) AS end_date, arg_max(start_hour, hour) AS end_hour,
    count(*) AS n_hours, avg(value) AS mean_value, max(value) AS peak_value
FROM (SELECT *, count(*) FILTER (pause > 3) OVER (PARTITION BY site ORDER BY hour) AS episode FROM smoky)
GROUP BY site, episode"""

WEATHER_LAG_CORRELATION = f"""
WITH {DEDUPLICATED_LOGGER_HOURS},
weather AS (
    SELECT site, hour, feature, x, unnest([0, 1, 2, 3, 6, 12, 24]) AS lag_hours
    FROM (UNPIVOT logged ON {", ".join(LOGGER_FEATURES[1:])} INTO NAME feature VALUE x))
SELECT w.site, feature, lag_hours, count(*) AS n_pairs,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT pm25) > 1 THEN corr(x, pm25) END AS correlation
FROM weather w JOIN logged l ON l.site = w.site AND l.hour = w.hour + lag_hours
WHERE isfinite(x) AND isfinite(pm25) GROUP BY ALL"""

INCIDENT_EXPOSURE = f"""
WITH {INCIDENT_RANGES}, {HOURLY_VALUES}
SELECT incident_id, r.site, start_date, end_date, count(value) AS n_hours, count(*) FILTER (value > 35) AS smoky_hours,
    avg(value) AS mean_value, max(value) AS peak_value,
    first(date ORDER BY value DESC, hour) AS peak_date, first(start_hour ORDER BY value DESC, hour) AS peak_hour
FROM (SELECT DISTINCT * FROM ranges) r LEFT JOIN particles p ON p.site = r.site AND date BETWEEN start_date AND end_date
GROUP BY ALL"""

FIRE_DAY_CONTRAST = f"""
WITH {INCIDENT_RANGES}, {HOURLY_VALUES}
SELECT measure, site, fire_day, count(*) AS n_hours, avg(value) AS mean_value, median(value) AS median_value
FROM (SELECT *,
          EXISTS (SELECT * FROM ranges r WHERE r.site = h.site AND date BETWEEN start_date AND end_date) AS fire_day
      FROM hourly h)
GROUP BY ALL"""

FIRE_LINKED_SITE_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.site, b.site AS other
    FROM incidents a JOIN incidents b USING (incident_id) WHERE a.site <> b.site),
reached(site, origin) AS (
    SELECT site, site FROM incidents WHERE site IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links USING (site) WHERE origin < other)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT site, min(origin) AS group_id FROM reached GROUP BY site)"""

FILL_HOURLY_GAPS = f"""
WITH {HOURLY_VALUES},
ends AS (
    SELECT *, lead(hour) OVER w - hour AS distance, lead(value) OVER w AS next_value
    FROM hourly WINDOW w AS (PARTITION BY measure, site ORDER BY hour)),
filled AS (
    SELECT *, date + to_hours(start_hour + step) AS time
    FROM ends JOIN range(1, 9) steps(step) ON step < distance AND distance <= 9)
SELECT measure, site, date, start_hour, value, 0 AS gap_hours FROM hourly
UNION ALL
SELECT measure, site, time::DATE, hour(time)::INT, value + (next_value - value) * step / distance, (distance - 1)::INT
FROM filled"""

READING_HISTORY = f"""
WITH loads AS (
    SELECT * FROM observations WHERE {HAS_VALID_SITE_AND_TIME} AND isfinite(value)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY measure, site, date, start_hour, loaded_at)),
changes AS (
    SELECT * FROM loads
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY measure, site, date, start_hour ORDER BY loaded_at))
SELECT measure, site, date, start_hour, (row_number() OVER w)::INT AS version, value, row_id, loaded_at AS valid_from,
    lead(loaded_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY measure, site, date, start_hour ORDER BY loaded_at)"""

CORRELATED_SITES = f"""
WITH {HOURLY_VALUES},
pairs AS (
    SELECT own.site, peer.site AS peer_site, count(*) AS n_hours, corr(own.value, peer.value) AS correlation
    FROM particles own JOIN particles peer ON own.hour = peer.hour AND own.site <> peer.site GROUP BY ALL
    HAVING n_hours >= 48 AND min(own.value) < max(own.value) AND min(peer.value) < max(peer.value))
SELECT site, (row_number() OVER (PARTITION BY site ORDER BY correlation DESC, peer_site))::INT AS rank, peer_site,
    n_hours, correlation
FROM pairs QUALIFY rank <= 5"""
