"""DuckDB reference SQL for the expected results of the `insights` queries."""

from wakeline.plans.inputs_sql import (
    FEED,
    FIRST_FAILED_RULE,
    HAS_COURSE,
    HAS_SPEED,
    VALIDATION_RULES,
    LOCATED,
    EARTH_RADIUS_M,
    SEARCH,
    grid_cell_columns,
    distance,
    is_valid,
    search,
)

ENCOUNTER_OUTCOMES = f"""{SEARCH},
    outcomes AS (
        SELECT mmsi_a, mmsi_b, side, event_ts, is_collision,
               CASE WHEN count(unix_ts) = 0 THEN 'silent' WHEN bool_or(sog > 0 AND sog < 102.3e0) THEN 'moving'
                    ELSE 'stopped' END AS outcome
        FROM sides s LEFT JOIN ({FEED}) p ON s.mmsi = p.mmsi AND unix_ts > event_ts + 60 AND unix_ts <= event_ts + 600
        GROUP BY ALL)
    SELECT mmsi_a, mmsi_b, event_ts, arg_min(outcome, side) AS outcome_a, arg_max(outcome, side) AS outcome_b,
           is_collision, is_collision = bool_and(outcome = 'moving') AS disputed
    FROM outcomes GROUP BY mmsi_a, mmsi_b, event_ts, is_collision"""

ENCOUNTER_KINEMATICS = f"""{SEARCH},
    motions AS (
        SELECT mmsi_a, mmsi_b, side, min(cog) FILTER (unix_ts = own_ts AND {HAS_COURSE}) AS course,
               avg(sog) FILTER ({HAS_SPEED} AND unix_ts - event_ts BETWEEN -600 AND 0) AS sog_before,
               avg(sog) FILTER ({HAS_SPEED} AND unix_ts - event_ts BETWEEN 1 AND 600) AS sog_after
        FROM sides JOIN ({FEED}) USING (mmsi) GROUP BY ALL)
    SELECT mmsi_a, mmsi_b, round(180 - abs(180 - abs(a.course - b.course)), 1) AS course_angle,
           CASE WHEN course_angle >= 170 THEN 'head_on' WHEN course_angle > 67.5 THEN 'crossing'
                WHEN course_angle >= 0 THEN 'overtaking' ELSE 'unknown' END AS situation,
           a.sog_before AS sog_before_a, a.sog_after AS sog_after_a,
           b.sog_before AS sog_before_b, b.sog_after AS sog_after_b
    FROM motions a JOIN motions b USING (mmsi_a, mmsi_b) WHERE a.side = 'A' AND b.side = 'B'"""

COLLISION_DISAPPEARANCES = f"""{SEARCH},
    blamed AS (SELECT mmsi AS sender, unix_ts, coalesce({FIRST_FAILED_RULE}, 'jump') AS reason FROM ({FEED})),
    tallies AS (
        SELECT mmsi_a, mmsi_b, side, mmsi, event_ts, coalesce(reason, 'silent') AS cause, count(reason) AS cause_pings
        FROM sides LEFT JOIN blamed ON sender = mmsi AND unix_ts - event_ts BETWEEN 1 AND 1800
        WHERE NOT if(side = 'A', moved_a, moved_b) GROUP BY ALL)
    FROM tallies QUALIFY row_number() OVER (
        PARTITION BY mmsi_a, mmsi_b, side ORDER BY cause_pings DESC, list_position({list(VALIDATION_RULES)}, cause)) = 1"""

COLLISION_WITNESSES = f"""{SEARCH},
    sightings AS (
        SELECT mmsi_a, mmsi_b, mmsi, unix_ts, {distance("{}", "scene_{}", EARTH_RADIUS_M)} AS apart_m
        FROM ranked JOIN ({LOCATED}) ON unix_ts BETWEEN event_ts - 600 AND event_ts + 600
        WHERE mobile_type IN ('Class A', 'Class B') AND mmsi NOT IN (mmsi_a, mmsi_b) AND apart_m <= 1852)
    SELECT mmsi_a, mmsi_b, mmsi AS witness_mmsi, count(*) AS ping_count, min(apart_m) AS min_dist_m,
           first(unix_ts ORDER BY apart_m, unix_ts) AS closest_ts
    FROM sightings GROUP BY ALL"""

COLLISION_RESPONDERS = f"""{SEARCH},
    arrivals AS (
        SELECT mmsi_a, mmsi_b, mmsi, unix_ts
        FROM ranked JOIN ({LOCATED}) ON unix_ts BETWEEN event_ts + 1 AND event_ts + 10800
        WHERE ship_type IN ('SAR', 'Tug', 'Pilot', 'Law enforcement') AND mmsi NOT IN (mmsi_a, mmsi_b)
          AND {distance("{}", "scene_{}", EARTH_RADIUS_M)} <= 500)
    SELECT mmsi_a, mmsi_b, event_ts, count(DISTINCT mmsi) AS responder_count,
           first(mmsi ORDER BY unix_ts, mmsi) AS first_responder, min(unix_ts - event_ts) AS response_s
    FROM ranked LEFT JOIN arrivals USING (mmsi_a, mmsi_b) GROUP BY ALL"""

ENCOUNTER_EPISODES = f"""{SEARCH},
    distinct_times AS (
        SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY event_ts) AS gap_s
        FROM (SELECT DISTINCT mmsi_a, mmsi_b, event_ts FROM matches)),
    numbered AS (
        SELECT *, 1 + count(*) FILTER (gap_s > 600) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY event_ts) AS episode_no
        FROM distinct_times)
    SELECT mmsi_a, mmsi_b, episode_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS match_count,
           min(dist_m) AS min_dist_m, first(event_ts ORDER BY dist_m, event_ts) AS closest_ts
    FROM matches JOIN numbered USING (mmsi_a, mmsi_b, event_ts) GROUP BY ALL"""

ENCOUNTER_HOTSPOTS = f"""{SEARCH},
    spots AS (
        SELECT {grid_cell_columns("({0}_a + {0}_b) / 2")}, count(*) AS encounter_count,
               count(*) FILTER (is_collision) AS collision_count, min(dist_m) AS min_dist_m
        FROM verdicts GROUP BY ALL)
    SELECT lat_cell, lon_cell, row_number() OVER (ORDER BY encounter_count DESC, lat_cell, lon_cell) AS hotspot_rank,
           encounter_count, collision_count, min_dist_m, coalesce(traffic, 0) AS vessel_minutes,
           1000 * encounter_count / traffic AS per_1000_minutes
    FROM spots LEFT JOIN (SELECT {grid_cell_columns()}, count(*) AS traffic FROM thinned GROUP BY ALL) USING (lat_cell, lon_cell)"""

_PINGS_WITH_SERVICE_CRAFT = (
    f"FROM ({FEED}) WHERE {is_valid(ship_type='ship_type IS NOT NULL')}"
)
ENCOUNTERS_BY_SHIP_TYPE = f"""{search(_PINGS_WITH_SERVICE_CRAFT)}
    SELECT least(type_a, type_b) AS type_low, greatest(type_a, type_b) AS type_high, count(*) AS encounter_count,
           count(*) FILTER (is_collision) AS collision_count, count(*) FILTER (NOT is_collision) AS near_miss_count,
           median(dist_m) AS median_dist_m
    FROM verdicts GROUP BY ALL"""

_CONNECTED_COMPONENTS = """
    WITH RECURSIVE reach(node, root) USING KEY (node) AS (
        SELECT node, node FROM nodes
        UNION ALL
        SELECT target, min(changed.root)
        FROM reach changed JOIN links ON changed.node = source JOIN recurring.reach known ON known.node = target
        WHERE changed.root < known.root GROUP BY target)
    FROM reach JOIN nodes USING (node)"""

MULTI_VESSEL_INCIDENTS = f"""{SEARCH},
    nodes AS MATERIALIZED (
        SELECT mmsi_a, mmsi_b, event_ts, row_number() OVER (ORDER BY event_ts, mmsi_a, mmsi_b) AS node FROM encounters),
    ships AS (SELECT node, event_ts, unnest([mmsi_a, mmsi_b]) AS mmsi FROM nodes),
    links AS MATERIALIZED (
        SELECT a.node AS source, b.node AS target
        FROM ships a JOIN ships b USING (mmsi) WHERE abs(a.event_ts - b.event_ts) <= 600),
    grouped AS ({_CONNECTED_COMPONENTS}),
    incidents AS (
        SELECT root, arg_min(mmsi_a, node) AS lead_mmsi_a, arg_min(mmsi_b, node) AS lead_mmsi_b,
               count(DISTINCT node) AS encounter_count, count(DISTINCT mmsi) AS vessel_count
        FROM grouped JOIN ships USING (node) GROUP BY root)
    SELECT mmsi_a, mmsi_b, event_ts, incidents.* EXCLUDE (root) FROM grouped JOIN incidents USING (root)"""

CELL_CANDIDATE_PAIRS = f"""{SEARCH},
    placed AS (SELECT *, {grid_cell_columns()} FROM thinned),
    candidates AS (
        SELECT a.lat_cell, a.lon_cell, count(*) AS pairs,
               count(*) FILTER ({distance("a.{}", "b.{}", EARTH_RADIUS_M)} <= 100) AS close_pairs
        FROM placed a JOIN (SELECT *, bucket + unnest([-1, 0, 1]) AS met_bucket FROM placed) b ON a.bucket = met_bucket
        WHERE a.mmsi < b.mmsi AND abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) <= 1 GROUP BY ALL)
    SELECT lat_cell, lon_cell, count(*) AS minute_pings, coalesce(pairs, 0) AS candidate_count,
           coalesce(close_pairs, 0) AS match_count
    FROM placed LEFT JOIN candidates USING (lat_cell, lon_cell) GROUP BY ALL"""

TRAFFIC_DENSITY_ROLLUP = f"""{SEARCH}
    SELECT ['cell_type', 'cell', 'type', 'all'][grouping(lat_cell, ship_type) + 1] AS grain, lat_cell, lon_cell,
           ship_type, count(*) AS vessel_minutes, count(DISTINCT mmsi) AS vessel_count,
           avg(sog) FILTER (sog < 102.3e0) AS mean_sog
    FROM (SELECT *, {grid_cell_columns()} FROM thinned)
    GROUP BY GROUPING SETS ((lat_cell, lon_cell, ship_type), (lat_cell, lon_cell), (ship_type), ())
    HAVING count(*) > 0"""

ANCHORAGE_REGIONS = f"""
    WITH berths AS (
        SELECT DISTINCT {grid_cell_columns(degrees="0.005e0")}, mmsi FROM ({LOCATED})
        WHERE sog = 0 AND nav_status IN ('Moored', 'At anchor')),
    nodes AS MATERIALIZED (
        SELECT lat_cell, lon_cell, count(*) AS cell_vessels, row_number() OVER (ORDER BY lat_cell, lon_cell) AS node
        FROM berths GROUP BY lat_cell, lon_cell HAVING count(*) >= 2),
    links AS MATERIALIZED (
        SELECT a.node AS source, b.node AS target
        FROM nodes a JOIN nodes b ON abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) <= 1),
    grouped AS ({_CONNECTED_COMPONENTS}),
    regions AS (
        SELECT root, arg_min(lat_cell, node) AS region_lat_cell, arg_min(lon_cell, node) AS region_lon_cell,
               count(DISTINCT node) AS region_cells, count(DISTINCT mmsi) AS region_vessels
        FROM grouped JOIN berths USING (lat_cell, lon_cell) GROUP BY root)
    SELECT lat_cell, lon_cell, cell_vessels, regions.* EXCLUDE (root) FROM grouped JOIN regions USING (root)"""
