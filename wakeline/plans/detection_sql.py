"""DuckDB reference SQL for the queries in `detection`."""

from wakeline.plans.inputs_sql import (
    ENCOUNTER_COLUMNS,
    FEED,
    FEED_MINUTES,
    IN_AREA,
    VALIDATION_RULES,
    EARTH_RADIUS_M,
    MOTION_MINUTES,
    SEARCH,
    grid_cell_columns,
    distance,
    first_per,
    is_valid,
    matches,
    search,
    steps,
)

FIRST_PING_PER_BUCKET = f"{SEARCH} SELECT mmsi, bucket, unix_ts, lat, lon FROM thinned"

NEIGHBOR_CELLS = f"""{SEARCH}
    SELECT mmsi, unix_ts, (lat_cell + box // 9 - 1)::INT AS near_lat_cell,
           (lon_cell + box // 3 % 3 - 1)::INT AS near_lon_cell, bucket + box % 3 - 1 AS near_bucket
    FROM (SELECT *, {grid_cell_columns()}, unnest(range(27)) AS box FROM thinned)"""

CANDIDATE_PAIRS = f"""{search(limit_m=200)}
    SELECT mmsi_a, ts_a, lat_a, lon_a, mmsi_b, ts_b, lat_b, lon_b, dist_m FROM matches
    WHERE {EARTH_RADIUS_M} * radians(abs(lat_a - lat_b)) <= 100
      AND {EARTH_RADIUS_M} * radians(abs(lon_a - lon_b)) * sqrt(cos(radians(lat_a)) * cos(radians(lat_b))) <= 100"""

PROXIMITY_JOIN = f"SELECT mmsi_a, ts_a, lat_a, lon_a, mmsi_b, ts_b, lat_b, lon_b, dist_m FROM ({matches(FEED_MINUTES)})"

CLOSEST_PER_PAIR = first_per(PROXIMITY_JOIN, "mmsi_a, mmsi_b", "dist_m, ts_a, ts_b")

FULL_RATE_ENCOUNTERS = f"""{SEARCH}
    SELECT mmsi_a, mmsi_b, ts_a, ts_b, min(dist_m) AS dist_m FROM ({matches("FROM tracks")}) GROUP BY ALL"""

CLOSE_ENCOUNTERS = f"{SEARCH} SELECT {ENCOUNTER_COLUMNS} FROM encounters"

CLOSE_ENCOUNTERS_ONE_SIDED = (
    f"{search(offsets='0, 1')} SELECT {ENCOUNTER_COLUMNS} FROM encounters"
)

EVENT_TIME = f"{SEARCH} SELECT mmsi_a, mmsi_b, ts_a, ts_b, event_ts FROM encounters"

ENCOUNTER_PARTICIPANTS = (
    f"{SEARCH} SELECT mmsi_a, mmsi_b, side, mmsi, event_ts FROM sides"
)

POST_EVENT_PINGS = f"""{SEARCH}
    SELECT mmsi, event_ts, unix_ts, lat, lon, sog, count(*) AS copies
    FROM tracks JOIN (SELECT mmsi, min(event_ts) AS event_ts FROM sides GROUP BY mmsi) USING (mmsi)
    WHERE unix_ts > event_ts AND sog > 0 GROUP BY ALL"""

POST_EVENT_MOVEMENT = f"""{SEARCH}
    SELECT mmsi_a, mmsi_b, side, s.mmsi, event_ts, count(unix_ts) AS later_pings,
           min(unix_ts) AS first_later_ts, max(unix_ts) AS last_later_ts
    FROM sides s LEFT JOIN tracks t ON s.mmsi = t.mmsi AND unix_ts > event_ts AND sog > 0 GROUP BY ALL"""

POST_EVENT_MOVER_COUNT = f"""
    SELECT mmsi_a, mmsi_b, count(DISTINCT mmsi) AS moving_count FROM ({POST_EVENT_MOVEMENT})
    WHERE later_pings > 0 GROUP BY ALL"""

NEAR_MISSES = f"{SEARCH} SELECT {ENCOUNTER_COLUMNS}, event_ts FROM verdicts WHERE NOT is_collision"

VERIFIED_COLLISIONS = f"{SEARCH} SELECT {ENCOUNTER_COLUMNS} FROM ranked"

RANKED_COLLISIONS = f"{SEARCH} SELECT collision_rank, {ENCOUNTER_COLUMNS} FROM ranked"

CLOSEST_COLLISION = f"{VERIFIED_COLLISIONS} WHERE collision_rank = 1"

_AREA_PINGS = f"SELECT * FROM ({FEED}) JOIN study_areas ON {IN_AREA} WHERE {is_valid(radius='true')}"
COLLISIONS_BY_STUDY_AREA = f"""{search(_AREA_PINGS, scope="area_id")}
    SELECT area_id, collision_rank, {ENCOUNTER_COLUMNS} FROM ranked"""

DISTANCE_THRESHOLD_SWEEP = " UNION ALL ".join(
    f"""({search(limit_m=limit_m)}
        SELECT {limit_m} AS max_dist_m, (SELECT count(*) FROM matches) AS match_count,
               (SELECT count(*) FROM encounters) AS encounter_count, (SELECT count(*) FROM ranked) AS collision_count,
               (SELECT count(DISTINCT mmsi) FROM sides) AS vessel_count)"""
    for limit_m in (25, 50, 100, 200, 500)
)

_PING_STEPS = {
    "input": "ais_pings",
    **{
        name: f"({FEED}) WHERE {' AND '.join(list(VALIDATION_RULES.values())[:rule_count])}"
        for rule_count, name in enumerate(VALIDATION_RULES, 1)
    },
    "jump": "steady",
    "movement": "tracks",
    "minute_pings": "thinned",
}
_PAIR_STEPS = {"matches": "matches", "encounters": "encounters", "collisions": "ranked"}
DETECTION_FUNNEL = SEARCH + " UNION ALL ".join(
    f"""SELECT {step_no} AS step_no, '{name}' AS step_name, (SELECT count(*) FROM {relation}) AS row_count,
               count(DISTINCT vessel) AS vessel_count
        FROM (SELECT {"unnest([mmsi_a, mmsi_b])" if name in _PAIR_STEPS else "mmsi"} AS vessel FROM {relation})"""
    for step_no, (name, relation) in enumerate((_PING_STEPS | _PAIR_STEPS).items(), 1)
)


def _both_vessels_present_in(relation: str) -> str:
    return f"""(SELECT count(DISTINCT mmsi) FROM {relation}
                WHERE mmsi IN (own_mmsi, other_mmsi) AND abs(unix_ts - reviewed_ts) <= 600) = 2"""


def _pair_matched_in(relation: str) -> str:
    return f"EXISTS (FROM {relation} WHERE mmsi_a = low_id AND mmsi_b = high_id AND abs(event_ts - reviewed_ts) <= 600)"


DETECTION_BACKTEST = f"""{SEARCH},
    reviews AS (
        SELECT *, least(own_mmsi, other_mmsi) AS low_id, greatest(own_mmsi, other_mmsi) AS high_id,
               epoch(occurred_at)::BIGINT AS reviewed_ts
        FROM encounter_reviews),
    findings AS (
        SELECT review_id, collided,
               CASE WHEN other_mmsi IS NULL OR other_mmsi = own_mmsi THEN 'no_pair'
                    WHEN NOT {_both_vessels_present_in(f"({FEED})")} THEN 'unheard'
                    WHEN NOT {_both_vessels_present_in(f"(FROM ({FEED}) WHERE {is_valid()})")} THEN 'filtered'
                    WHEN NOT {_both_vessels_present_in("tracks")} THEN 'cleaned'
                    WHEN NOT {_pair_matched_in("matches")} THEN 'not_close'
                    WHEN NOT {_pair_matched_in("encounters")} THEN 'closer_elsewhere'
                    WHEN NOT {_pair_matched_in("ranked")} THEN 'moved_on'
                    ELSE 'flagged' END AS finding
        FROM reviews)
    SELECT review_id, finding,
           CASE collided WHEN 1 THEN if(finding = 'flagged', 'true_positive', 'false_negative')
                         WHEN 0 THEN if(finding = 'flagged', 'false_positive', 'true_negative') END AS outcome
    FROM findings"""

SIMULTANEOUS_CLOSEST_APPROACH = f"""{SEARCH},
    positions AS MATERIALIZED (
        SELECT mmsi, instant, prev_lat + (lat - prev_lat) * (instant - prev_ts) / gap_s AS lat,
               prev_lon + (lon - prev_lon) * (instant - prev_ts) / gap_s AS lon
        FROM (SELECT *, unnest(range(prev_ts, unix_ts + 1)) AS instant
              FROM ({steps("FROM fixes")}) WHERE gap_s <= 180 AND implied_knots <= 60)),
    compared AS (
        SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.instant, {distance("a.{}", "b.{}", EARTH_RADIUS_M)} AS apart_m
        FROM positions a JOIN positions b ON a.instant = b.instant AND a.mmsi < b.mmsi WHERE apart_m <= 101)
    SELECT mmsi_a, mmsi_b, min(instant) AS closest_ts, dist_m
    FROM (SELECT *, min(apart_m) OVER (PARTITION BY mmsi_a, mmsi_b) AS dist_m FROM compared)
    WHERE dist_m <= 100 AND apart_m <= dist_m + 1e-6 GROUP BY ALL"""

PROJECTED_COLLISION_RISK = f"""
    WITH moving AS (
        SELECT *, sog * 1852 / 3600 * sin(radians(cog)) AS vx, sog * 1852 / 3600 * cos(radians(cog)) AS vy
        FROM ({MOTION_MINUTES})),
    compared AS (
        SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, greatest(a.unix_ts, b.unix_ts) AS event_ts,
               {EARTH_RADIUS_M} * cos(radians((a.lat + b.lat) / 2)) * radians(b.lon - a.lon)
                   + b.vx * (event_ts - b.unix_ts) - a.vx * (event_ts - a.unix_ts) AS x,
               {EARTH_RADIUS_M} * radians(b.lat - a.lat) + b.vy * (event_ts - b.unix_ts) - a.vy * (event_ts - a.unix_ts) AS y,
               b.vx - a.vx AS dx, b.vy - a.vy AS dy
        FROM moving a JOIN moving b ON a.bucket = b.bucket AND a.mmsi < b.mmsi
        WHERE {distance("a.{}", "b.{}", EARTH_RADIUS_M)} <= 1852 AND (a.sog <> b.sog OR a.cog <> b.cog))
    SELECT mmsi_a, mmsi_b, event_ts, -(x * dx + y * dy) / (dx * dx + dy * dy) AS tcpa_s,
           sqrt(pow(x + dx * tcpa_s, 2) + pow(y + dy * tcpa_s, 2)) AS cpa_m
    FROM compared WHERE tcpa_s > 0 AND tcpa_s <= 600 AND cpa_m <= 100"""

NEAREST_VESSEL = f"""
    WITH points AS MATERIALIZED ({FEED_MINUTES}),
    near AS (
        SELECT a.mmsi, a.bucket, b.mmsi AS other, {distance("a.{}", "b.{}", EARTH_RADIUS_M)} AS apart_m
        FROM points a JOIN points b ON a.bucket = b.bucket AND a.mmsi <> b.mmsi WHERE apart_m <= 1852)
    SELECT mmsi, bucket AS minute_no, count(other) AS neighbour_count,
           first(other ORDER BY apart_m, other) AS nearest_mmsi, min(apart_m) AS dist_m
    FROM points LEFT JOIN near USING (mmsi, bucket) GROUP BY ALL"""
