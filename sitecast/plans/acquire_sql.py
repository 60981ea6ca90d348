"""DuckDB reference queries for the plans in `acquire`."""

from sitecast.plans.consolidate_sql import DOWNLOAD_COMPLETENESS
from sitecast.plans.shared_sql import (
    HOURLY_VALUES,
    INCIDENT_RANGES,
    build_download_file_name,
    strip_whitespace,
)

DOWNLOADS = f"""{INCIDENT_RANGES},
manifest AS (SELECT *, {build_download_file_name("measure")} AS file_name FROM pieces, measures),
answers AS (
    SELECT *, row_number() OVER (PARTITION BY param, site, start_date, end_date ORDER BY response_id)::INT AS turn
    FROM portal_responses),
successes AS (
    SELECT param, site, start_date, end_date, turn, coalesce(body, ''::BLOB) AS body
    FROM answers WHERE http_status < 400 AND elapsed_ms <= 300000
    QUALIFY row_number() OVER (PARTITION BY param, site, start_date, end_date ORDER BY turn) = 1),
present AS (SELECT folder AS measure, file_name, max(octet_length(content)) AS n_present FROM raw_files GROUP BY ALL),
downloads AS (
    SELECT *, CASE WHEN n_present IS NOT NULL THEN 'skipped' WHEN turn <= 3 THEN 'fetched' ELSE 'failed' END AS status
    FROM (SELECT DISTINCT * FROM manifest)
    LEFT JOIN successes USING (param, site, start_date, end_date) LEFT JOIN present USING (measure, file_name))"""

_WANTED_DAYS = """
wanted AS (
    SELECT DISTINCT site, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date FROM ranges)"""


def _consecutive_days_sql(days: str) -> str:
    return f"""(
    SELECT site, min(date) AS start_date, max(date) AS end_date
    FROM (SELECT *, date - (row_number() OVER (PARTITION BY site ORDER BY date))::INT AS run FROM {days})
    GROUP BY site, year(date), run)"""


VALIDATE_INCIDENTS = f"""
WITH {INCIDENT_RANGES}
SELECT incident_id, site, start_date, end_date,
    CASE WHEN (start_date IS NULL AND length(incident_dateonly_created) > 0)
           OR (end_date IS NULL AND length(incident_dateonly_extinguished) > 0) THEN 'malformed'
         WHEN start_date IS NULL OR end_date IS NULL OR site IS NULL THEN 'incomplete'
         WHEN start_date > end_date THEN 'reversed' ELSE 'ok' END AS verdict
FROM dated"""

MATCH_INCIDENT_SITES = f"""
SELECT incident_id, site_name, len(ids) AS n_candidates, CASE WHEN len(ids) = 1 THEN ids[1] END AS site
FROM (SELECT *, coalesce((SELECT list(DISTINCT s.site) FROM sites s
                          WHERE s.site IS NOT NULL
                            AND nullif(lower({strip_whitespace("s.name")}), '') = lower({strip_whitespace("i.site_name")})), []) AS ids
      FROM incidents i WHERE site IS NULL)"""

REQUEST_MANIFEST = f"""
WITH {DOWNLOADS}
SELECT measure, site, start_date, end_date,
    'https://portal.example/display.php?filefmt=csv&download=y&o3area=&o3pa8=&county_name=--COUNTY--'
    || '&latitude=A-Whole+State&basin=--AIR+BASIN--&o3switch=new&hours=all&report=PICKDATA&btnsubmit=Update+Display'
    || '&qselect=Screened&submit=Only%2Bif%2BChecked&datafmt=dvd&statistic=&order=name'
    || '&param=' || param || '&units=' || units || '&ptype=' || ptype || '&sitelist=' || site
    || '&fname=' || param || strftime(start_date, '_PICKDATA_%Y-%-m-') || day(end_date)
    || strftime(start_date, '&first_date=%Y-%-m-%-d&year=%Y&start_mon=%-m&start_day=%-d')
    || strftime(end_date, '&mon=%-m&day=%-d') AS url,
    file_name
FROM manifest WHERE measure = 'WINDSPD'"""

MANIFEST_SUMMARY = f"""
WITH {INCIDENT_RANGES}
SELECT (SELECT count(*) FROM incidents) AS n_rows,
    (SELECT count(*) FROM dated WHERE site IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL) AS n_ranges,
    (SELECT count(*) FROM pieces) AS n_chunks,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM pieces)) AS n_distinct_chunks"""

PENDING_REQUESTS = f"""
WITH {DOWNLOADS}
SELECT measure, site, start_date, end_date, file_name, param, units, ptype FROM downloads WHERE status <> 'skipped'"""

COALESCE_REQUESTS = f"""
WITH {INCIDENT_RANGES}, {_WANTED_DAYS}
SELECT *, (SELECT count(*) FROM ranges r
           WHERE r.site = run.site AND r.start_date <= run.end_date AND r.end_date >= run.start_date) AS n_ranges
FROM {_consecutive_days_sql("wanted")} run"""

BACKFILL_REQUESTS = f"""
WITH {INCIDENT_RANGES}, {_WANTED_DAYS}, {HOURLY_VALUES}
SELECT *, (end_date - start_date + 1)::INT AS n_days, {build_download_file_name("'PM25HR'")} AS file_name
FROM {_consecutive_days_sql("(SELECT * FROM wanted EXCEPT SELECT site, date FROM particles)")}"""

DOWNLOAD_EXPORTS = f"""
WITH {DOWNLOADS}
SELECT file_name, status, CASE status WHEN 'skipped' THEN 0 WHEN 'fetched' THEN turn ELSE 3 END AS attempts,
    CASE WHEN status = 'fetched' THEN octet_length(body) END AS n_bytes,
    CASE WHEN status = 'fetched' THEN sha256(body) END AS sha256
FROM downloads WHERE measure = 'PM25HR'"""

RESUME_DOWNLOADS = f"""
WITH {DOWNLOADS}
SELECT file_name, status AS first_status,
    CASE WHEN status <> 'failed' THEN 'skipped' WHEN turn <= 6 THEN 'fetched' ELSE 'failed' END AS second_status,
    CASE WHEN status = 'skipped' THEN 0 WHEN turn <= 6 THEN turn ELSE 6 END AS attempts,
    CASE WHEN status = 'skipped' THEN n_present WHEN turn <= 6 THEN octet_length(body) END AS n_bytes
FROM downloads WHERE measure = 'WINDSPD'"""

MIRROR_DOWNLOADS = f"""
WITH {DOWNLOADS}
SELECT file_name, octet_length(body) AS n_bytes, sha256(body) AS sha256
FROM downloads WHERE measure = 'PM25HR' AND status <> 'skipped' AND turn <= 6"""

FETCH_SUMMARY = f"""
WITH {DOWNLOADS}
SELECT measure, count(status) AS total, count(*) FILTER (status <> 'failed') AS succeeded,
    count(*) FILTER (status = 'skipped') AS skipped, count(*) FILTER (status = 'failed') AS failed
FROM measures LEFT JOIN (SELECT measure, status FROM manifest JOIN downloads USING (measure, file_name)) USING (measure)
GROUP BY measure"""

DOWNLOAD_ATTEMPT_LOG = f"""
WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY param, site, start_date, end_date ORDER BY response_id) AS attempt
    FROM portal_responses),
possible AS (
    SELECT *, CASE WHEN elapsed_ms > 300000 THEN 'timeout' WHEN http_status IS NULL THEN 'no_answer'
                   WHEN http_status >= 400 THEN 'http_error' ELSE 'ok' END AS outcome
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM ({PENDING_REQUESTS}))
    LEFT JOIN answers USING (param, site, start_date, end_date, attempt))
SELECT measure, file_name, attempt, outcome, if(outcome IN ('ok', 'http_error'), http_status, NULL) AS http_status,
    if(outcome = 'ok', coalesce(octet_length(body), 0), NULL) AS n_bytes
FROM possible QUALIFY attempt <= min(if(outcome = 'ok', attempt, 3)) OVER (PARTITION BY measure, file_name)"""

REFETCH_INCOMPLETE_DOWNLOADS = f"""
WITH asked AS MATERIALIZED (
    SELECT * FROM ({DOWNLOAD_COMPLETENESS}) JOIN raw_files USING (path) WHERE state <> 'complete'),
answers AS (
    SELECT *, row_number() OVER (PARTITION BY param, site, start_date, end_date ORDER BY response_id)::INT AS turn
    FROM refetch_responses),
fetched AS MATERIALIZED (
    SELECT path, folder, file_name, modified_at, coalesce(body, ''::BLOB) AS content, turn
    FROM asked JOIN measures ON measure = folder JOIN answers USING (param, site)
    WHERE ends_with(file_name, strftime(start_date, '_%Y%m%d_to') || strftime(end_date, '_%Y%m%d.csv'))
        AND turn <= 3 AND http_status < 400 AND elapsed_ms <= 300000
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY turn) = 1),
judged AS (SELECT * FROM ({DOWNLOAD_COMPLETENESS.replace("raw_files", "fetched")}) JOIN fetched USING (path))
SELECT path, old.expected_hours, old.found_hours AS old_hours, coalesce(turn, 3) AS attempts,
    new.found_hours AS new_hours,
    CASE WHEN turn IS NULL THEN 'failed' WHEN new_hours > old_hours THEN 'replaced' ELSE 'kept' END AS action,
    CASE action WHEN 'replaced' THEN new.state ELSE old.state END AS state,
    sha256(CASE action WHEN 'replaced' THEN new.content ELSE old.content END) AS sha256
FROM asked old LEFT JOIN judged new USING (path)"""
