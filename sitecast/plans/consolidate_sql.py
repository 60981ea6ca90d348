"""DuckDB reference queries for the plans in `consolidate`."""

from sitecast.plans.shared_sql import (
    CLEANED_EXPORTS,
    DECIMAL_PATTERN,
    EXPORT_RECORDS,
    HOURLY_VALUES,
    HAS_VALID_SITE_AND_TIME,
    parse_compact_date,
    strip_whitespace,
)

_PARSED_FILE_NAMES = f"""
named AS (
    SELECT path, folder, start_date, end_date,
        CASE WHEN starts_with(head, folder || '_') AND regexp_full_match(head[length(folder) + 2:], '[0-9]{{1,18}}')
             THEN head[length(folder) + 2:]::BIGINT END AS site
    FROM (SELECT path, folder, left(file_name, -25) AS head,
              {parse_compact_date("file_name[-24:-17]")} AS start_date, {parse_compact_date("file_name[-12:-5]")} AS end_date
          FROM raw_files WHERE regexp_matches(file_name, '_[0-9]{{8}}_to_[0-9]{{8}}[.]csv$'))
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL)"""

CLEAN_EXPORTS = f"""
WITH {CLEANED_EXPORTS}
SELECT path, n_original, n_cleaned, coalesce(n_original <> n_cleaned, false) AS modified, text IS NULL AS unreadable,
    CASE WHEN n_original <> n_cleaned
         THEN (SELECT coalesce(string_agg(line || chr(10), '' ORDER BY line_no), '') FROM all_lines l
               WHERE l.path = c.path AND line_no <= n_cleaned)
         ELSE text END AS cleaned_text
FROM line_counts c"""

CLEAN_SUMMARY = f"""
WITH {CLEANED_EXPORTS}
SELECT folder, count(*) AS total, count(*) FILTER (n_original <> n_cleaned) AS modified,
    count(*) FILTER (n_original IS NOT DISTINCT FROM n_cleaned) AS unchanged,
    count(*) FILTER (text IS NULL) AS unreadable,
    coalesce(sum(n_original - n_cleaned), 0)::BIGINT AS lines_removed
FROM line_counts GROUP BY folder"""

READ_EXPORTS = f"WITH {EXPORT_RECORDS} SELECT path, line_no, site, date, start_hour, value, name, units FROM records"

QUARANTINE_EXPORT_RECORDS = f"""
WITH {EXPORT_RECORDS}
SELECT path, line_no,
    CASE WHEN site IS NULL THEN 'bad_site' WHEN date IS NULL THEN 'bad_date'
         WHEN (start_hour BETWEEN 0 AND 23) IS NOT TRUE THEN 'bad_hour'
         WHEN value IS NULL THEN 'bad_value' END AS reason,
    line
FROM records WHERE reason IS NOT NULL"""

BUILD_SITE_LOOKUP = f"WITH {EXPORT_RECORDS} SELECT DISTINCT site, {strip_whitespace('name')} AS name FROM records"

COMBINE_EXPORTS = f"""
WITH {EXPORT_RECORDS},
file_days AS (
    SELECT path, {parse_compact_date("tokens[2]")} AS start_date, {parse_compact_date("tokens[4]")} AS end_date
    FROM (SELECT path, string_split(left(file_name, -4), '_') AS tokens FROM exports)
    WHERE len(tokens) = 4 AND start_date IS NOT NULL AND end_date IS NOT NULL)
SELECT path, line_no, r.site, date, start_hour, value, r.name AS name_x, start_date, end_date, s.name AS name_y
FROM records r LEFT JOIN file_days USING (path) LEFT JOIN sites s ON r.site IS NOT DISTINCT FROM s.site"""

# If column names differ only in case, the first in code-point order keeps its name in the folder's combined table.
COMBINED_CSV_ROUND_TRIP = f"""
WITH {EXPORT_RECORDS},
spellings AS (
    SELECT folder, map(list(wanted), list(spelling)) AS spelling_of
    FROM (SELECT folder, lower(name) AS wanted, min(name) AS spelling
          FROM (SELECT folder, unnest(names) AS name FROM headers JOIN exports USING (path))
          WHERE name IS NOT NULL GROUP BY ALL)
    GROUP BY folder),
further AS (
    SELECT path, line_no, folder, list_transform(['units', 'quality', 'monitor', 'remark'],
        lambda wanted: fields[list_position(names, coalesce(spelling_of[wanted], wanted))]) AS texts
    FROM untyped JOIN headers USING (path) JOIN exports USING (path) LEFT JOIN spellings USING (folder))
SELECT folder, combined.* REPLACE (nullif(name_y, '') AS name_y),
    texts[1] AS units, texts[2] AS quality, texts[3] AS monitor, texts[4] AS remark
FROM ({COMBINE_EXPORTS}) combined JOIN further USING (path, line_no)"""

COMBINED_SINGLE_FILES = COMBINED_CSV_ROUND_TRIP

PREVIEW_COMBINED = f"SELECT * FROM ({COMBINE_EXPORTS}) ORDER BY path, line_no, name_y NULLS FIRST LIMIT 5"

COMBINE_SUMMARY = f"""
WITH {EXPORT_RECORDS}
SELECT folder, count(header) AS n_files, count(*) - count(header) AS n_skipped,
    (SELECT count(*) FROM records r WHERE r.folder = e.folder) AS n_records,
    (SELECT count(*) FROM records r LEFT JOIN sites s ON r.site IS NOT DISTINCT FROM s.site WHERE r.folder = e.folder)
        AS n_rows
FROM exports e LEFT JOIN headers USING (path) GROUP BY folder"""

FILENAME_DATE_RANGES = f"""
WITH {_PARSED_FILE_NAMES}
SELECT path, CASE WHEN site IS NOT NULL THEN folder END AS measure, site, start_date, end_date
FROM (SELECT path FROM raw_files) LEFT JOIN named USING (path)"""

EXPORT_HEADER_CENSUS = f"""
WITH {EXPORT_RECORDS}
SELECT folder, header, count(DISTINCT path) AS n_files, count(line_no) AS n_records,
    coalesce(array_to_string(
        list_filter(['site', 'date', 'start_hour', 'value'], lambda c: NOT list_contains(names, c)), ','), '')
        AS missing_columns
FROM headers JOIN (SELECT path, folder FROM exports) USING (path) LEFT JOIN untyped USING (path)
GROUP BY folder, header, names"""

INFER_EXPORT_TYPES = f"""
WITH {EXPORT_RECORDS},
cells AS (
    SELECT * FROM (SELECT path, generate_subscripts(fields, 1) AS position, trim(unnest(fields), ' ' || chr(9)) AS cell
                   FROM untyped)
    WHERE cell NOT IN ('', 'NaN', 'n/a'))
SELECT path, position::INT AS position, column_name, count(cell) AS n_values,
    CASE WHEN count(cell) = 0 THEN 'empty'
         WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_full_match(cell, '{DECIMAL_PATTERN}') AND isfinite(try_cast(cell AS DOUBLE)) IS TRUE)
             THEN 'double'
         ELSE 'string' END AS inferred_type
FROM (SELECT path, generate_subscripts(names, 1) AS position, unnest(names) AS column_name FROM headers)
LEFT JOIN cells USING (path, position)
GROUP BY path, position, column_name"""

DOWNLOAD_COMPLETENESS = f"""
WITH {EXPORT_RECORDS}, {_PARSED_FILE_NAMES}
SELECT *,
    CASE WHEN found_hours = 0 THEN 'empty' WHEN found_hours = expected_hours THEN 'complete' ELSE 'partial' END AS state
FROM (SELECT path, site, (end_date - start_date + 1) * 24 AS expected_hours,
          (SELECT count(DISTINCT (date, start_hour)) FROM records r
           WHERE r.path = n.path AND r.site = n.site AND date BETWEEN start_date AND end_date
             AND start_hour BETWEEN 0 AND 23 AND value IS NOT NULL) AS found_hours
      FROM named n WHERE site IS NOT NULL AND start_date <= end_date)"""

ENRICH_SITE_NAMES = """
SELECT row_id, measure, o.site, date, start_hour, CASE WHEN NOT isnan(value) THEN value END AS value,
    o.name AS name_x, s.name AS name_y
FROM observations o LEFT JOIN sites s ON o.site IS NOT DISTINCT FROM s.site"""

SITE_LOOKUP_AUDIT = f"""
WITH checked AS (
    SELECT site, (SELECT count(*) FROM sites s WHERE s.site IS NOT DISTINCT FROM o.site) AS n_entries,
        name IS NOT NULL AND NOT EXISTS (
            SELECT * FROM sites s
            WHERE s.site IS NOT DISTINCT FROM o.site AND {strip_whitespace("s.name")} = {strip_whitespace("o.name")}) AS conflicts
    FROM observations o)
SELECT site, count(*) AS n_rows, n_entries,
    CASE WHEN n_entries = 0 THEN 'unlisted' WHEN n_entries = 1 THEN 'ok' ELSE 'multiplied' END AS status,
    count(*) FILTER (conflicts) AS n_name_conflicts
FROM checked GROUP BY site, n_entries"""

CSV_ROUND_TRIP = """
SELECT row_id, measure, site, date, start_hour, CASE WHEN NOT isnan(value) THEN value END AS value,
    nullif(name, '') AS name
FROM observations"""

UPSERT_READINGS = f"""
WITH {EXPORT_RECORDS}, {HOURLY_VALUES},
incoming AS (
    SELECT folder AS measure, site, date, start_hour, value AS new_value, modified_at
    FROM records WHERE {HAS_VALID_SITE_AND_TIME} AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY folder, site, date, start_hour ORDER BY modified_at DESC, path DESC, line_no DESC) = 1),
merged AS (
    SELECT *, CASE WHEN value IS NULL THEN 'inserted'
                   WHEN new_value <> value AND modified_at >= loaded_at THEN 'updated' ELSE 'kept' END AS action
    FROM hourly FULL JOIN incoming USING (measure, site, date, start_hour))
SELECT measure, site, date, start_hour, CASE WHEN action = 'kept' THEN value ELSE new_value END AS value, action
FROM merged"""

UPSERT_SITE_LOOKUP = f"""
WITH listed AS (
    SELECT site, min(nullif({strip_whitespace("name")}, '')) AS old_name, true AS is_listed FROM sites GROUP BY site),
latest AS (
    SELECT site, {strip_whitespace("name")} AS new_name FROM observations WHERE new_name <> ''
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY date DESC NULLS LAST, row_id DESC) = 1)
SELECT site, old_name, coalesce(new_name, old_name) AS name,
    CASE WHEN is_listed IS NULL THEN 'inserted' WHEN name IS DISTINCT FROM old_name THEN 'updated'
        ELSE 'kept' END AS action
FROM (SELECT site FROM sites UNION SELECT site FROM observations)
LEFT JOIN listed USING (site) LEFT JOIN latest USING (site)
WHERE site IS NOT NULL"""
