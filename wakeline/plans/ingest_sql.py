"""DuckDB reference SQL for the queries in `ingest`. Archive queries are omitted because SQL cannot read ZIP files."""

from wakeline.plans.inputs_sql import (
    FEED,
    FIRST_FAILED_RULE,
    VALIDATION_RULES,
    PING_COLUMNS,
    VALID,
    is_valid,
    utc_date,
)
from wakeline.sources.records import RECORD_HEADERS

RECORD_COLUMNS = ", ".join(RECORD_HEADERS)
PING_SUMMARY = "count(*) AS ping_count, count(DISTINCT mmsi) AS vessel_count, min(unix_ts) AS first_ts, max(unix_ts) AS last_ts"


def with_typed_fields(records_sql: str) -> str:
    """Build a query that adds the parsed timestamp and numeric columns to raw text records."""
    numeric_cols = ", ".join(
        rf"""CASE WHEN regexp_full_match({name}_text, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *')
                  THEN try_cast(trim({name}_text) AS DOUBLE) END AS {name}"""
        for name in ("lat", "lon", "sog")
    )
    return rf"""
        SELECT *, {numeric_cols},
               CASE WHEN regexp_full_match(ts_text, '\d\d/\d\d/\d{{4}} \d\d:\d\d:\d\d')
                    THEN epoch(try_strptime(ts_text, '%d/%m/%Y %H:%M:%S'))::BIGINT END AS unix_ts
        FROM ({records_sql})"""


def _fields(line: str) -> str:
    return f"""[nullif(trim(field, '"'), '') FOR field IN regexp_extract_all({line} || ',', '("[^"]*"|[^,]*),', 1)]"""


_FIELDS_BY_HEADER = ", ".join(
    f"fields[list_position(names, '{header}')] AS {name}"
    for name, header in RECORD_HEADERS.items()
)
_DAY_FILE_RECORDS = f"""
    WITH files AS (
        SELECT * EXCLUDE (csv_text),
               [rtrim(line, chr(13)) FOR line IN split(ltrim(csv_text, chr(65279)), chr(10))] AS lines
        FROM ais_day_files),
    lines AS (SELECT * EXCLUDE (lines), lines[1] AS header, unnest(lines[2:]) AS line FROM files)
    SELECT file_id, file_name, delivered_at, {_FIELDS_BY_HEADER}
    FROM (SELECT *, {_fields("header")} AS names, {_fields("line")} AS fields FROM lines WHERE line <> '')
    WHERE list_has_all(names, {list(RECORD_HEADERS.values())})"""
DAY_FILE_PINGS = (
    f"SELECT * FROM ({with_typed_fields(_DAY_FILE_RECORDS)}) WHERE {is_valid()}"
)
_TYPED_REPORTS = with_typed_fields("FROM ais_reports")

CSV_SCAN = f"SELECT file_id, {RECORD_COLUMNS} FROM ({_DAY_FILE_RECORDS})"
PARSE_TIMESTAMPS = f"SELECT mmsi, ts_text, unix_ts FROM ({_TYPED_REPORTS})"
EPOCH_SECONDS = f"SELECT mmsi, unix_ts, received_ts FROM ({FEED})"
PING_PROJECTION = f"SELECT {PING_COLUMNS} FROM ({_TYPED_REPORTS})"

_PINGS_WHERE = f"SELECT {PING_COLUMNS} FROM ({FEED}) WHERE "
VALID_TIME_FILTER = _PINGS_WHERE + VALIDATION_RULES["time"]
VALID_POSITION_FILTER = _PINGS_WHERE + VALIDATION_RULES["position"]
RADIUS_FILTER = _PINGS_WHERE + VALIDATION_RULES["radius"]
INVALID_ID_FILTER = _PINGS_WHERE + VALIDATION_RULES["mmsi"]
NAV_STATUS_FILTER = _PINGS_WHERE + VALIDATION_RULES["nav_status"]
MOBILE_TYPE_FILTER = _PINGS_WHERE + VALIDATION_RULES["mobile_type"]
SHIP_TYPE_FILTER = _PINGS_WHERE + VALIDATION_RULES["ship_type"]
POSITIVE_SPEED_FILTER = _PINGS_WHERE + VALIDATION_RULES["speed"]

INGEST_PINGS = f"{PING_PROJECTION} WHERE {is_valid()}"

INGEST_QUARANTINE = f"""
    SELECT {RECORD_COLUMNS}, {FIRST_FAILED_RULE} AS reason FROM ({_TYPED_REPORTS}) WHERE reason NOTNULL"""

PARQUET_STAGE_WRITE = f"SELECT {PING_COLUMNS} FROM ({VALID})"
PARQUET_STAGE_SCAN = (
    f"SELECT {utc_date()} AS ping_date, {PING_SUMMARY} FROM ({VALID}) GROUP BY 1"
)
DAILY_CSV_INGEST_TO_STAGE = f"SELECT {PING_COLUMNS} FROM ({DAY_FILE_PINGS})"

_HEADER = "rtrim(split_part(ltrim(csv_text, chr(65279)), chr(10), 1), chr(13))"
VALID_DAY_FILES = f"FROM ais_day_files WHERE list_has_all({_fields(_HEADER)}, {list(RECORD_HEADERS.values())})"
