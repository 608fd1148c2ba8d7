"""DuckDB reference SQL for the final output tables of the `streams` queries."""

from wakeline.plans.ingest_sql import DAY_FILE_PINGS, PING_SUMMARY
from wakeline.plans.inputs_sql import (
    FEED,
    HAS_SPEED,
    IN_AREA,
    LOCATED,
    VALID,
    first_per,
    matches,
    steps,
)

_ON_TIME = "received_ts - unix_ts BETWEEN 0 AND 600"

STREAM_INGEST_TO_STAGE = (
    f"SELECT file_id, {PING_SUMMARY} FROM ({DAY_FILE_PINGS}) GROUP BY file_id"
)

STREAM_DISTINCT_PINGS = (
    f"SELECT DISTINCT mmsi, unix_ts, lat, lon FROM ({LOCATED} AND {_ON_TIME})"
)

STREAM_LATEST_POSITIONS = f"""
    SELECT mmsi, max(p.unix_ts) AS unix_ts, first(p.lat ORDER BY p.unix_ts DESC, p.lat, p.lon) AS lat,
           first(p.lon ORDER BY p.unix_ts DESC, p.lat, p.lon) AS lon,
           coalesce(first(ship_name ORDER BY p.unix_ts DESC, ship_name) FILTER (ship_name <> ''), mmsi) AS display_name,
           count(*) AS ping_count
    FROM ({LOCATED}) p GROUP BY mmsi"""

STREAM_AREA_TRAFFIC = f"""
    SELECT area_id, window_start, count(*) AS ping_count, count(DISTINCT mmsi) AS vessel_count,
           avg(sog) FILTER ({HAS_SPEED}) AS mean_sog
    FROM (SELECT *, (floor(unix_ts / 900)::BIGINT - unnest(range(4))) * 900 AS window_start
          FROM ({LOCATED} AND {_ON_TIME}) JOIN study_areas ON {IN_AREA})
    GROUP BY ALL"""

STREAM_GPS_JUMP_ALERTS = f"""
    SELECT mmsi, unix_ts, prev_ts, lat, lon, implied_knots
    FROM ({steps(first_per(f"{LOCATED} AND {_ON_TIME}", "mmsi, unix_ts", "lat, lon"))}) WHERE implied_knots > 60"""

_MATCHES = matches(
    first_per(f"{VALID} AND {_ON_TIME}", "mmsi, bucket", "unix_ts, lat, lon")
)

STREAM_PROXIMITY_ALERTS = f"SELECT mmsi_a, mmsi_b, ts_a, ts_b, dist_m FROM ({_MATCHES})"

STREAM_COLLISION_WATCH = f"""
    WITH vessels AS (SELECT mmsi, max(unix_ts) AS last_ts FROM ({VALID} AND {_ON_TIME}) GROUP BY mmsi)
    SELECT mmsi_a, mmsi_b, event_ts, dist_m, a.last_ts > event_ts AS moved_a, b.last_ts > event_ts AS moved_b,
           CASE WHEN moved_a AND moved_b THEN 'cleared' ELSE 'suspected' END AS status
    FROM ({first_per(_MATCHES, "mmsi_a, mmsi_b", "dist_m, ts_a, ts_b")})
    JOIN vessels a ON a.mmsi = mmsi_a JOIN vessels b ON b.mmsi = mmsi_b"""

STREAM_SILENCE_ALERTS = f"""
    WITH seconds AS (
        SELECT mmsi, unix_ts, bool_or(sog > 0 AND sog < 102.3e0) AS moving
        FROM ({FEED}) WHERE mmsi NOTNULL AND {_ON_TIME} GROUP BY ALL)
    SELECT mmsi, unix_ts AS last_ts, lead(unix_ts) OVER (PARTITION BY mmsi ORDER BY unix_ts) AS resumed_ts
    FROM seconds QUALIFY moving AND coalesce(resumed_ts, max(unix_ts) OVER ()) - unix_ts > 1800"""
