"""DuckDB reference SQL for the exact results and ground truth used to evaluate the `models` queries."""

from wakeline.plans.inputs_sql import (
    HAS_COURSE,
    IN_AREA,
    LOCATED,
    MOTION_MINUTES,
    SEARCH,
    VALID,
    grid_cell_columns,
    first_per,
    steps,
    utc_date,
)

TRACK_ANOMALY_SCORES = f"""
    WITH described AS (
        SELECT *, {grid_cell_columns()}, [floor(cog / 45), least(3, floor(sog / 6))] AS motion FROM ({MOTION_MINUTES})),
    counted AS (
        SELECT *, count(*) OVER (PARTITION BY lat_cell, lon_cell)
                  - count(*) OVER (PARTITION BY lat_cell, lon_cell, mmsi) AS here,
               count(*) OVER (PARTITION BY lat_cell, lon_cell, motion)
                  - count(*) OVER (PARTITION BY lat_cell, lon_cell, motion, mmsi) AS alike
        FROM described)
    SELECT mmsi, ts::DATE AS ping_date, count(*) AS minute_pings,
           avg(-ln((alike + 1) / (here + 32))) AS mean_surprise, max(-ln((alike + 1) / (here + 32))) AS max_surprise
    FROM counted GROUP BY ALL"""

EXACT_VESSELS_PER_CELL = f"""
    SELECT {grid_cell_columns()}, count(*) AS ping_count, count(DISTINCT mmsi) AS vessels FROM ({LOCATED}) GROUP BY ALL"""

EXACT_ROLLING_AREA_VESSELS = f"""
    WITH seen AS (SELECT DISTINCT area_id, ts::DATE AS seen_on, mmsi FROM ({LOCATED}) JOIN study_areas ON {IN_AREA})
    SELECT area_id, ping_date,
           count(DISTINCT mmsi) FILTER (seen_on = ping_date) AS on_day, count(DISTINCT mmsi) AS in_week
    FROM (SELECT DISTINCT area_id, seen_on AS ping_date FROM seen) JOIN seen USING (area_id)
    WHERE ping_date - seen_on BETWEEN 0 AND 6 GROUP BY ALL"""

SORTED_SPEEDS_PER_TYPE = f"""
    SELECT coalesce(ship_type, 'Undefined') AS ship_type, list(implied_knots ORDER BY implied_knots) AS speeds
    FROM ({steps(first_per(LOCATED, "mmsi, unix_ts", "lat, lon, ship_type"))}) WHERE gap_s <= 600 GROUP BY 1"""

ROWS_PER_SENDER = (
    "SELECT mmsi, count(*) AS pings FROM ais_pings WHERE mmsi NOTNULL GROUP BY mmsi"
)

EXACT_TRAVEL_COMPANIONS = f"""{SEARCH},
    footprints AS (
        SELECT *, count(*) OVER (PARTITION BY ping_date, mmsi) AS size
        FROM (SELECT DISTINCT {utc_date()} AS ping_date, mmsi, {grid_cell_columns()}, floor(unix_ts / 600) AS slot FROM tracks)
        QUALIFY size >= 3)
    SELECT ping_date, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM footprints a JOIN footprints b USING (ping_date, lat_cell, lon_cell, slot)
    WHERE a.mmsi < b.mmsi GROUP BY ping_date, a.mmsi, b.mmsi, a.size, b.size HAVING jaccard >= 0.5"""

KNOWN_SHIP_TYPES = f"""
    WITH votes AS (
        SELECT mmsi, nullif(nullif(lower(trim(ship_type, ' ')), ''), 'undefined') AS spelling, count(*) AS pings
        FROM ({LOCATED} AND sog > 0 AND sog < 102.3e0) GROUP BY ALL)
    SELECT mmsi, first(spelling ORDER BY spelling IS NULL, pings DESC, spelling) AS known_type
    FROM votes GROUP BY mmsi"""

FORECAST_CASES = f"""{SEARCH}
    SELECT a.mmsi, a.unix_ts, b.unix_ts AS target_ts, a.lat, a.lon, b.lat AS true_lat, b.lon AS true_lon
    FROM thinned a JOIN thinned b ON a.mmsi = b.mmsi AND b.bucket = a.bucket + 10
    WHERE right(a.mmsi, 1) IN ('0', '5')"""

FLOW_POINTS = f"""
    SELECT mmsi, unix_ts, (lat - 55.225) * 1.2 AS y, (lon - 14.245) * 0.685 AS x,
           sin(radians(cog)) AS east, cos(radians(cog)) AS north
    FROM ({first_per(f"{VALID} AND {HAS_COURSE}", "mmsi, bucket", "unix_ts, lat, lon, cog")})"""
