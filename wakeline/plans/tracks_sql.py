"""DuckDB SQL equivalents of the queries in `tracks`."""

from wakeline.plans.inputs_sql import (
    FEED,
    FIXES,
    HAS_SPEED,
    IN_AREA,
    LOCATED,
    EARTH_RADIUS_M,
    EARTH_RADIUS_NM,
    PING_COLUMNS,
    SEARCH,
    STUDY_CENTRE,
    VALID,
    grid_cell_columns,
    distance,
    first_per,
    steps,
    utc_date,
)

GREAT_CIRCLE_DISTANCE = f"""
    SELECT mmsi, unix_ts, lat, lon,
           {distance("{}", STUDY_CENTRE, EARTH_RADIUS_NM)} AS dist_nm, {distance("{}", STUDY_CENTRE, EARTH_RADIUS_M)} AS dist_m
    FROM ({LOCATED})"""

GRID_CELLS = f"SELECT mmsi, unix_ts, lat, lon, {grid_cell_columns()} FROM ({LOCATED})"

TIME_BUCKETS = f"SELECT mmsi, unix_ts, lat, lon, bucket FROM ({LOCATED})"

_PINGS_WITH_BUCKET_COUNT = f"SELECT *, count(*) OVER (PARTITION BY mmsi, bucket) AS ping_count FROM ({LOCATED})"
FIRST_PING_PER_MINUTE = f"""
    SELECT mmsi, bucket AS minute_no, unix_ts, lat, lon, {grid_cell_columns()}, ping_count
    FROM ({first_per(_PINGS_WITH_BUCKET_COUNT, "mmsi, bucket", "unix_ts, lat, lon")})"""

PREVIOUS_FIX = f"SELECT mmsi, unix_ts, lat, lon, prev_ts, prev_lat, prev_lon, gap_s FROM ({steps(FIXES)})"

IMPLIED_SPEED = f"""
    SELECT mmsi, seq, unix_ts, lat, lon, prev_ts, prev_lat, prev_lon, gap_s, seg_nm, implied_knots,
           implied_knots > 60 AS is_jump
    FROM ({steps(LOCATED, order="unix_ts, lat, lon")})"""

GPS_JUMP_FILTER = f"{SEARCH} SELECT {PING_COLUMNS} FROM steady"

VESSEL_SPREAD = f"""{SEARCH}
    SELECT mmsi, count(*) AS ping_count, max(lat) - min(lat) AS lat_spread, max(lon) - min(lon) AS lon_spread,
           lat_spread >= 0.005e0 OR lon_spread >= 0.005e0 AS is_moving
    FROM steady GROUP BY mmsi"""

MOVING_VESSELS = f"""
    WITH pings AS ({VALID})
    SELECT {PING_COLUMNS} FROM pings WHERE mmsi IN (
        SELECT mmsi FROM pings GROUP BY mmsi HAVING max(lat) - min(lat) >= 0.005e0 OR max(lon) - min(lon) >= 0.005e0)"""

CLEAN_TRACKS = f"{SEARCH} SELECT {PING_COLUMNS} FROM tracks"

_REQUESTS = """
    SELECT request_id, mmsi, epoch(center_ts)::BIGINT AS centre, coalesce(window_s, 600) AS reach
    FROM track_requests"""

TRACK_SLICES = f"""
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY unix_ts, lat, lon) AS seq,
           mmsi, unix_ts, lat, lon
    FROM ({_REQUESTS}) JOIN ({LOCATED}) USING (mmsi) WHERE abs(unix_ts - centre) <= reach"""

POSITION_AT_REQUEST = f"""
    WITH around AS (
        SELECT request_id, centre,
               max({{'ts': unix_ts, 'lat': lat, 'lon': lon}}) FILTER (unix_ts <= centre) AS p,
               min({{'ts': unix_ts, 'lat': lat, 'lon': lon}}) FILTER (unix_ts >= centre) AS n
        FROM ({_REQUESTS}) r LEFT JOIN ({FIXES}) f ON r.mmsi = f.mmsi AND abs(unix_ts - centre) <= reach
        GROUP BY ALL),
    shares AS (SELECT *, (centre - p.ts) / nullif(n.ts - p.ts, 0) AS part FROM around)
    SELECT request_id,
           CASE WHEN p.ts = n.ts THEN 'exact' WHEN p.ts < n.ts THEN 'interpolated' WHEN p.ts NOTNULL THEN 'previous'
                WHEN n.ts NOTNULL THEN 'next' ELSE 'none' END AS basis,
           p.ts AS prev_ts, n.ts AS next_ts,
           coalesce(p.lat + (n.lat - p.lat) * part, p.lat, n.lat) AS lat,
           coalesce((p.lon + ((n.lon - p.lon + 540) % 360 - 180) * part + 540) % 360 - 180, p.lon, n.lon) AS lon
    FROM shares"""

RESAMPLED_TRACKS = f"""{SEARCH}
    SELECT mmsi, unix_ts, lat, lon, 0::BIGINT AS gap_s FROM fixes WHERE unix_ts % 60 = 0
    UNION ALL
    SELECT mmsi, tick, prev_lat + (lat - prev_lat) * (tick - prev_ts) / gap_s,
           prev_lon + (lon - prev_lon) * (tick - prev_ts) / gap_s, gap_s
    FROM (SELECT *, unnest(range(prev_ts + 1, unix_ts)) AS tick
          FROM ({steps("FROM fixes")}) WHERE gap_s <= 600 AND implied_knots <= 60)
    WHERE tick % 60 = 0"""

VOYAGE_SEGMENTS = f"""
    WITH numbered AS (
        SELECT *, gap_s <= 1800 AND implied_knots <= 60 AS sailed,
               count(*) FILTER (gap_s IS NULL OR gap_s > 1800) OVER (PARTITION BY mmsi ORDER BY unix_ts) AS voyage_no
        FROM ({steps(FIXES)}))
    SELECT mmsi, voyage_no, min(unix_ts) AS start_ts, max(unix_ts) AS end_ts, count(*) AS fix_count,
           count(*) FILTER (gap_s <= 1800 AND NOT sailed) AS jump_count,
           coalesce(sum(seg_nm) FILTER (sailed), 0) AS distance_nm,
           distance_nm / (sum(gap_s) FILTER (sailed) / 3600) AS mean_knots
    FROM numbered GROUP BY mmsi, voyage_no"""

STOP_EPISODES = f"""
    WITH marked AS (
        SELECT *, lag(sog) OVER track = 0 AND unix_ts - lag(unix_ts) OVER track <= 1800 AS continues,
               max(unix_ts) FILTER (sog > 0) OVER (PARTITION BY mmsi) AS last_move
        FROM ({first_per(f"{LOCATED} AND {HAS_SPEED}", "mmsi, unix_ts", "lat, lon, sog, nav_status")})
        WINDOW track AS (PARTITION BY mmsi ORDER BY unix_ts)),
    numbered AS (
        SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY mmsi ORDER BY unix_ts) AS stop_no
        FROM marked WHERE sog = 0)
    SELECT mmsi, min(unix_ts) AS start_ts, max(unix_ts) AS end_ts, arg_min(lat, unix_ts) AS lat,
           arg_min(lon, unix_ts) AS lon, count(*) AS fix_count,
           count(*) FILTER (nav_status = 'Under way using engine') AS engine_fixes,
           coalesce(max(last_move) > end_ts, false) AS moved_again
    FROM numbered GROUP BY mmsi, stop_no HAVING end_ts - start_ts >= 600"""

STUDY_AREA_VISITS = f"""
    WITH linked AS (
        SELECT mmsi, unix_ts, lat, lon, row_number() OVER track AS seq, lead(unix_ts) OVER track AS next_ts
        FROM ({FIXES}) WINDOW track AS (PARTITION BY mmsi ORDER BY unix_ts)),
    inside AS (
        SELECT *, lag(seq) OVER stay = seq - 1 AND unix_ts - lag(unix_ts) OVER stay <= 1800 AS continues
        FROM linked JOIN study_areas ON {IN_AREA} WINDOW stay AS (PARTITION BY area_id, mmsi ORDER BY unix_ts)),
    numbered AS (
        SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY area_id, mmsi ORDER BY unix_ts) AS visit_no
        FROM inside)
    SELECT area_id, mmsi, min(unix_ts) AS enter_ts, max(unix_ts) AS leave_ts, count(*) AS fix_count,
           CASE WHEN max(next_ts) - leave_ts BETWEEN 1 AND 1800 THEN 'exit' ELSE 'silence' END AS ended_by
    FROM numbered GROUP BY area_id, mmsi, visit_no"""

_NAMED_PINGS = f"FROM ({FEED}) WHERE mmsi NOTNULL AND ts NOTNULL AND ship_type NOTNULL AND ship_name <> ''"
VESSEL_IDENTITY_HISTORY = f"""
    WITH marked AS (
        SELECT *, lag(ship_name) OVER track = ship_name AND lag(ship_type) OVER track = ship_type AS continues
        FROM ({first_per(_NAMED_PINGS, "mmsi, unix_ts", "ship_name, ship_type")})
        WINDOW track AS (PARTITION BY mmsi ORDER BY unix_ts)),
    numbered AS (
        SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY mmsi ORDER BY unix_ts) AS version_no
        FROM marked)
    SELECT mmsi, version_no, ship_name, ship_type, min(unix_ts) AS valid_from,
           lead(min(unix_ts)) OVER (PARTITION BY mmsi ORDER BY version_no) AS valid_to, count(*) AS report_count
    FROM numbered GROUP BY mmsi, version_no, ship_name, ship_type"""

SHARED_MMSI_SUSPECTS = f"""
    SELECT mmsi, count(*) AS step_count, count(*) FILTER (implied_knots > 60) AS jump_count,
           count(DISTINCT {utc_date()}) FILTER (implied_knots > 60) AS jump_days, max(implied_knots) AS max_knots
    FROM ({steps(FIXES)}) WHERE seq > 1 GROUP BY mmsi HAVING jump_count >= 10 AND 20 * jump_count >= step_count"""

MIRRORED_MMSI_SUSPECTS = f"""
    WITH fixes AS (
        SELECT *, min(mmsi) OVER (PARTITION BY unix_ts, lat, lon) AS original_mmsi,
               count(*) OVER (PARTITION BY mmsi) AS fix_count
        FROM (SELECT DISTINCT mmsi, unix_ts, lat, lon FROM ({LOCATED})))
    SELECT mmsi, original_mmsi, min(unix_ts) AS first_ts, max(unix_ts) AS last_ts, count(*) AS shared_fixes, fix_count
    FROM fixes WHERE mmsi <> original_mmsi GROUP BY ALL HAVING count(*) >= 10"""
