"""DuckDB reference SQL for the `maintenance` queries, computed in a single batch rather than incrementally."""

from wakeline.plans.ingest_sql import DAY_FILE_PINGS, VALID_DAY_FILES
from wakeline.plans.inputs_sql import (
    ENCOUNTER_COLUMNS,
    FEED_MINUTES,
    LOCATED,
    PING_COLUMNS,
    SEARCH,
    VALID,
    first_per,
    matches,
    search,
)

_LATEST_FIRST = "delivered_at DESC, file_id DESC"

STAGE_REPLACE_REDELIVERED_FILES = f"""
    SELECT file_name, file_id, {PING_COLUMNS} FROM ({DAY_FILE_PINGS})
    SEMI JOIN ({first_per(VALID_DAY_FILES, "file_name", _LATEST_FIRST)}) USING (file_id)"""

STAGE_UPSERT_PINGS = f"""
    SELECT {PING_COLUMNS}, file_id
    FROM ({first_per(DAY_FILE_PINGS, "mmsi, unix_ts", f"{_LATEST_FIRST}, {PING_COLUMNS}")})"""

STAGE_COMPACT_BY_DAY = f"""
    WITH reports AS (
        SELECT * EXCLUDE (received_at, received_ts), count(*) AS receptions, min(received_at) AS first_received
        FROM ({LOCATED}) GROUP BY ALL)
    SELECT ts::DATE AS ping_date, sum(receptions)::BIGINT AS rows_before, count(*) AS rows_after,
           count(DISTINCT mmsi) AS vessel_count, count(*) FILTER (first_received::DATE > ts::DATE) AS late_reports
    FROM reports GROUP BY 1"""

ENCOUNTER_TABLE_UPSERT = f"""
    SELECT mmsi_a, mmsi_b, dist_m, ts_a, ts_b, count(*) OVER pair AS match_count,
           min(least(ts_a, ts_b)) OVER pair AS first_ts, max(event_ts) OVER pair AS last_ts
    FROM ({matches(FEED_MINUTES)}) WINDOW pair AS (PARTITION BY mmsi_a, mmsi_b)
    QUALIFY row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY dist_m, ts_a, ts_b) = 1"""

_FEED_MIDPOINT_TS = (
    "SELECT (epoch(min(received_at)) + epoch(max(received_at))) / 2 FROM ais_pings"
)
_COLLISION_SNAPSHOT = f"SELECT mmsi_a, mmsi_b, event_ts, dist_m, row({ENCOUNTER_COLUMNS}) AS content FROM ranked"
COLLISION_TABLE_REFRESH = f"""
    SELECT mmsi_a, mmsi_b,
           CASE WHEN was.dist_m IS NULL THEN 'added' WHEN now.dist_m IS NULL THEN 'retracted'
                WHEN was.content IS DISTINCT FROM now.content THEN 'updated' ELSE 'unchanged' END AS change_kind,
           was.event_ts AS old_event_ts, now.event_ts AS new_event_ts,
           was.dist_m AS old_dist_m, now.dist_m AS new_dist_m
    FROM ({search(f"{VALID} AND received_ts <= ({_FEED_MIDPOINT_TS})")} {_COLLISION_SNAPSHOT}) was
    FULL JOIN ({SEARCH} {_COLLISION_SNAPSHOT}) now USING (mmsi_a, mmsi_b)"""
