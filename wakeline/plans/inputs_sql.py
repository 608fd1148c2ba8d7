"""Shared fragments of the DuckDB reference SQL.

They implement the definitions directly, with unsliced windows and plain joins.
"""

EARTH_RADIUS_NM = "3440.065e0"
EARTH_RADIUS_M = "6371000e0"


def distance(start: str, end: str, radius: str) -> str:
    """Build the haversine distance expression for two positions, each given as a column name template."""
    lat1, lon1, lat2, lon2 = (
        template.format(axis) for template in (start, end) for axis in ("lat", "lon")
    )
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"(2 * {radius} * asin(CASE WHEN {haversine} > 1 THEN 1 ELSE sqrt(abs({haversine})) END))"


def first_per(source_sql: str, keys: str, order: str) -> str:
    """Build a query that selects the first row per key, sorted by `order` with nulls first."""
    order_by = ", ".join(f"{term} NULLS FIRST" for term in order.split(","))
    return f"SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def steps(source_sql: str, keys: str = "mmsi", order: str = "unix_ts") -> str:
    """Build a query that adds each row's track sequence number, previous fix and step metrics."""
    return f"""
        SELECT *, CASE WHEN gap_s > 0 THEN seg_nm / (gap_s / 3600) ELSE 0 END AS implied_knots
        FROM (
            SELECT *, unix_ts - prev_ts AS gap_s, {distance("prev_{}", "{}", EARTH_RADIUS_NM)} AS seg_nm
            FROM (
                SELECT *, row_number() OVER track AS seq, lag(unix_ts) OVER track AS prev_ts,
                       lag(lat) OVER track AS prev_lat, lag(lon) OVER track AS prev_lon
                FROM ({source_sql}) WINDOW track AS (PARTITION BY {keys} ORDER BY {order})))"""


def grid_cell_columns(template: str = "{}", degrees: str = "0.05e0") -> str:
    return ", ".join(
        f"floor(({template.format(axis)}) / {degrees})::INT AS {axis}_cell"
        for axis in ("lat", "lon")
    )


def utc_date(epoch_seconds: str = "unix_ts") -> str:
    return f"make_timestamp({epoch_seconds} * 1000000)::DATE"


PING_COLUMNS = (
    "mmsi, unix_ts, lat, lon, sog, ship_name, ship_type, mobile_type, nav_status"
)
PING_ORDER = "unix_ts, lat, lon, sog, ship_name NULLS FIRST, ship_type, mobile_type"
STUDY_CENTRE = "({{'lat': 55.225e0, 'lon': 14.245e0}}).{}"
IN_AREA = f"{distance('{}', 'center_{}', EARTH_RADIUS_NM)} <= radius_nm"
HAS_SPEED = "sog >= 0 AND sog < 102.3e0"
HAS_COURSE = "cog >= 0 AND cog < 360"

VALIDATION_RULES = {
    "time": "unix_ts IS NOT NULL",
    "position": "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180",
    "radius": f"{distance('{}', STUDY_CENTRE, EARTH_RADIUS_NM)} <= 50",
    "mmsi": "mmsi NOT IN ('000000000', '111111111', '123456789')",
    "nav_status": "nav_status = 'Under way using engine'",
    "mobile_type": "mobile_type IN ('Class A', 'Class B')",
    "ship_type": "ship_type NOT IN ('Tug', 'Dredging', 'Law enforcement', 'SAR', 'Pilot')",
    "speed": "sog > 0",
}
_FAILED_RULE_CASES = " ".join(
    f"WHEN ({condition}) IS NOT TRUE THEN '{name}'"
    for name, condition in VALIDATION_RULES.items()
)
FIRST_FAILED_RULE = f"CASE {_FAILED_RULE_CASES} END"


def is_valid(**overrides: str) -> str:
    return " AND ".join((VALIDATION_RULES | overrides).values())


FEED = """
    SELECT *, epoch(ts)::BIGINT AS unix_ts, epoch(received_at)::BIGINT AS received_ts,
           floor(epoch(ts) / 60)::BIGINT AS bucket
    FROM ais_pings"""
LOCATED = f"SELECT * FROM ({FEED}) WHERE mmsi IS NOT NULL AND ts IS NOT NULL AND {VALIDATION_RULES['position']}"
VALID = f"SELECT * FROM ({FEED}) WHERE {is_valid()}"
FIXES = first_per(LOCATED, "mmsi, unix_ts", "lat, lon")
FEED_MINUTES = first_per(LOCATED, "mmsi, bucket", "unix_ts, lat, lon")
MOTION_MINUTES = first_per(
    f"{VALID} AND {HAS_SPEED} AND {HAS_COURSE}",
    "mmsi, bucket",
    "unix_ts, lat, lon, sog, cog",
)

ENCOUNTER_COLUMNS = (
    "mmsi_a, name_a, lat_a, lon_a, ts_a, mmsi_b, name_b, lat_b, lon_b, ts_b, dist_m"
)


def matches(
    pings_sql: str, limit_m: int = 100, offsets: str = "-1, 0, 1", scope: str = ""
) -> str:
    """Build a self-join that pairs pings of different vessels within `limit_m` and the given minute bucket `offsets`."""
    return f"""
        WITH points AS MATERIALIZED ({pings_sql})
        SELECT a.mmsi AS mmsi_a, a.ship_name AS name_a, a.lat AS lat_a, a.lon AS lon_a, a.unix_ts AS ts_a,
               b.mmsi AS mmsi_b, b.ship_name AS name_b, b.lat AS lat_b, b.lon AS lon_b, b.unix_ts AS ts_b,
               {distance("a.{}", "b.{}", EARTH_RADIUS_M)} AS dist_m, greatest(a.unix_ts, b.unix_ts) AS event_ts,
               a.ship_type AS type_a, b.ship_type AS type_b {scope and f", a.{scope}"}
        FROM points a
        JOIN (SELECT *, bucket + unnest([{offsets}]) AS met_bucket FROM points) b
          ON a.bucket = b.met_bucket AND a.mmsi < b.mmsi {scope and f"AND a.{scope} = b.{scope}"}
        WHERE dist_m <= {limit_m}"""


def search(
    pings_sql: str = VALID,
    limit_m: int = 100,
    offsets: str = "-1, 0, 1",
    scope: str = "",
) -> str:
    """Build a WITH clause with one CTE per stage of the collision search."""
    scope_prefix = scope and f"{scope},"

    def moved_after_event(side: str) -> str:
        scope_filter = scope and f"AND t.{scope} = e.{scope}"
        return f"(SELECT max(unix_ts) FROM tracks t WHERE t.mmsi = e.mmsi_{side} {scope_filter}) > event_ts"

    return f"""
        WITH steady AS (
            SELECT {scope_prefix} {PING_COLUMNS}, bucket, seq
            FROM ({steps(pings_sql, f"{scope_prefix} mmsi", PING_ORDER)}) WHERE implied_knots <= 60),
        tracks AS MATERIALIZED (
            SELECT * FROM steady WINDOW vessel AS (PARTITION BY {scope_prefix} mmsi)
            QUALIFY max(lat) OVER vessel - min(lat) OVER vessel >= 0.005e0
                 OR max(lon) OVER vessel - min(lon) OVER vessel >= 0.005e0),
        fixes AS ({first_per("SELECT mmsi, unix_ts, lat, lon FROM tracks", "mmsi, unix_ts", "lat, lon")}),
        thinned AS ({first_per("FROM tracks", f"{scope_prefix} mmsi, bucket", "seq")}),
        matches AS ({matches("FROM thinned", limit_m, offsets, scope)}),
        encounters AS ({first_per("FROM matches", f"{scope_prefix} mmsi_a, mmsi_b", "dist_m, ts_a, ts_b")}),
        verdicts AS (
            SELECT *, NOT (moved_a AND moved_b) AS is_collision
            FROM (SELECT *, {moved_after_event("a")} AS moved_a, {moved_after_event("b")} AS moved_b FROM encounters e)),
        sides AS (
            SELECT *, unnest(['A', 'B']) AS side, unnest([mmsi_a, mmsi_b]) AS mmsi, unnest([ts_a, ts_b]) AS own_ts,
                   unnest([name_a, name_b]) AS own_name
            FROM verdicts),
        ranked AS (
            SELECT row_number() OVER ({scope and f"PARTITION BY {scope}"} ORDER BY dist_m, mmsi_a, mmsi_b)
                   AS collision_rank, *, (lat_a + lat_b) / 2 AS scene_lat, (lon_a + lon_b) / 2 AS scene_lon
            FROM verdicts WHERE is_collision)"""


SEARCH = search()
