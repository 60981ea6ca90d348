"""DuckDB SQL common table expressions shared by the other `_sql` modules.

The queries favour a direct implementation of each rule over performance, and share no code with the Spark operators.
"""

WHITE_SPACE_CLASS = r"[\t-\r\x85\p{Z}]"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
LOGGER_FEATURES = (
    "pm25",
    "temperature",
    "humidity",
    "wind_speed",
    "peak_speed",
    "precip",
    "solar",
    "dew_point",
)

HAS_VALID_SITE_AND_TIME = (
    "site IS NOT NULL AND date IS NOT NULL AND start_hour BETWEEN 0 AND 23"
)
EPOCH_HOUR = "(date - DATE '1970-01-01') * 24 + start_hour"
ROW_ORDER = "date NULLS LAST, start_hour NULLS LAST, row_id"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"


def step(*features: str) -> str:
    return (
        "["
        + ", ".join(
            f"CASE WHEN NOT isnan({feature}) THEN {feature} END" for feature in features
        )
        + "]"
    )


def parse_compact_date(expr: str) -> str:
    iso_date = f"{expr}[1:4] || '-' || {expr}[5:6] || '-' || {expr}[7:8]"
    has_valid_format = (
        f"regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {has_valid_format} THEN try_cast({iso_date} AS DATE) END"


def build_download_file_name(measure: str) -> str:
    return f"{measure} || '_' || site || strftime(start_date, '_%Y%m%d_to') || strftime(end_date, '_%Y%m%d.csv')"


def _parse_incident_date(expr: str) -> str:
    month, day, year = (f"split_part({expr}, '/', {part})::INT" for part in (1, 2, 3))
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9][0-9]?/[0-9][0-9]?/[0-9][0-9]')
        THEN try(make_date({year} + CASE WHEN {year} >= 69 THEN 1900 ELSE 2000 END, {month}, {day})) END"""


def _fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))"""


def _parse_integer(expr: str, data_type: str) -> str:
    return rf"try_cast(nullif(regexp_extract({expr}, '^([+-]?[0-9]+)(\.0)?$', 1), '') AS {data_type})"


def _get_field(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _trim_field(name: str) -> str:
    return f"trim({_get_field(name)}, ' ' || chr(9)) AS {name}"


INCIDENT_RANGES = f"""
dated AS (
    SELECT *, {_parse_incident_date("incident_dateonly_created")} AS start_date,
              {_parse_incident_date("incident_dateonly_extinguished")} AS end_date
    FROM incidents),
ranges AS (SELECT incident_id, site, start_date, end_date FROM dated WHERE site IS NOT NULL AND start_date <= end_date),
pieces AS (
    SELECT site, greatest(start_date, make_date(y, 1, 1)) AS start_date,
        least(end_date, make_date(y, 12, 31)) AS end_date
    FROM (SELECT *, unnest(generate_series(year(start_date), year(end_date))) AS y FROM ranges))"""

CLEANED_EXPORTS = f"""
exports AS (SELECT *, try(decode(content)) AS text FROM raw_files WHERE ends_with(file_name, '.csv')),
all_lines AS (
    SELECT path, rtrim(unnest(lines), chr(13) || chr(10)) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT path, regexp_extract_all(text, '[^\\r\\n]*(?:\\r\\n|\\r|\\n)|[^\\r\\n]+') AS lines FROM exports)),
filled_lines AS (
    SELECT * FROM all_lines
    QUALIFY NOT bool_or(contains(line, 'Quality Flag Definition')) OVER (PARTITION BY path ORDER BY line_no)
        AND NOT regexp_full_match(line, '{WHITE_SPACE_CLASS}*')),
line_counts AS (
    SELECT path, folder, text,
        CASE WHEN text IS NOT NULL THEN (SELECT count(*) FROM all_lines l WHERE l.path = e.path) END AS n_original,
        CASE WHEN text IS NOT NULL THEN (SELECT coalesce(max(line_no), 0) FROM filled_lines l WHERE l.path = e.path) END
            AS n_cleaned
    FROM exports e)"""

EXPORT_RECORDS = f"""{CLEANED_EXPORTS},
table_lines AS (
    SELECT *, {_fields("line")} AS fields, row_number() OVER (PARTITION BY path ORDER BY line_no) AS n
    FROM (SELECT path, line_no,
              CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN line[2:] ELSE line END AS line
          FROM filled_lines)
    WHERE NOT regexp_full_match(line, '{WHITE_SPACE_CLASS}*')),
headers AS (SELECT path, line AS header, fields AS names FROM table_lines WHERE n = 1),
untyped AS (
    SELECT path, line_no, line, fields, {_get_field("name")} AS name, {_get_field("units")} AS units,
        {_trim_field("site")}, {_trim_field("date")}, {_trim_field("start_hour")}, {_trim_field("value")}
    FROM table_lines JOIN headers USING (path) WHERE n > 1),
records AS (
    SELECT path, folder, file_name, modified_at, line_no, line, name, units,
        {_parse_integer("site", "BIGINT")} AS site, {_parse_integer("start_hour", "INT")} AS start_hour,
        CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date NOT LIKE '0000%'
             THEN try_cast(date AS DATE) END AS date,
        CASE WHEN regexp_full_match(value, '{DECIMAL_PATTERN}') AND isfinite(try_cast(value AS DOUBLE))
             THEN try_cast(value AS DOUBLE) END AS value
    FROM untyped JOIN (SELECT path, folder, file_name, modified_at FROM exports) USING (path))"""

HOURLY_VALUES = f"""
hourly AS (
    SELECT measure, site, date, start_hour, {EPOCH_HOUR} AS hour, value, row_id, loaded_at
    FROM observations WHERE {HAS_VALID_SITE_AND_TIME} AND isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY measure, site, date, start_hour ORDER BY loaded_at DESC, row_id DESC) = 1),
particles AS (SELECT * FROM hourly WHERE measure = 'PM25HR')"""

DEDUPLICATED_LOGGER_HOURS = f"""
logged AS (
    SELECT *, {EPOCH_HOUR} AS hour FROM logger_hours WHERE {HAS_VALID_SITE_AND_TIME}
    QUALIFY row_number() OVER (PARTITION BY site, date, start_hour ORDER BY row_id DESC) = 1)"""

PM25_ROWS = "(SELECT * FROM observations WHERE measure = 'PM25HR')"


def build_row_samples_sql(
    relation: str,
    features: tuple[str, ...],
    horizon: int,
    series: str = "site",
    order: str = ROW_ORDER,
) -> str:
    """Build a subquery that returns all sliding-window samples of 24 input rows and `horizon` target rows."""
    boundary_offsets = {"x_start": 0, "x_end": 23, "y_start": 24, "y_end": 23 + horizon}
    boundary_cols = ", ".join(
        f"lead(date, {offset}) OVER w AS {boundary}_date, lead(start_hour, {offset}) OVER w AS {boundary}_hour"
        for boundary, offset in boundary_offsets.items()
    )
    return f"""(
    SELECT {series}, window_start_idx, {boundary_cols},
        list(step) OVER (w ROWS BETWEEN CURRENT ROW AND 23 FOLLOWING) AS x,
        list(step) OVER (w ROWS BETWEEN 24 FOLLOWING AND {23 + horizon} FOLLOWING) AS y
    FROM (SELECT *, {step(*features)} AS step,
              row_number() OVER (PARTITION BY {series} ORDER BY {order}) - 1 AS window_start_idx
          FROM {relation} WHERE site IS NOT NULL)
    WINDOW w AS (PARTITION BY {series} ORDER BY window_start_idx)
    QUALIFY len(y) = {horizon})"""


def build_consecutive_hours_sql(relation: str, value_expr: str, span: int) -> str:
    """Build a subquery that returns each window of `span` consecutive hours with its `steps`, start and end."""
    return f"""(
    SELECT site, date, start_hour, list({value_expr}) OVER w AS steps, max(date) OVER w AS last_date,
        last(start_hour) OVER w AS last_hour
    FROM {relation}
    WINDOW w AS (PARTITION BY site ORDER BY hour RANGE BETWEEN CURRENT ROW AND {span - 1} FOLLOWING)
    QUALIFY len(steps) = {span})"""
