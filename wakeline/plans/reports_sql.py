"""DuckDB reference SQL for the expected results of the `reports` queries."""

from wakeline.plans.inputs_sql import SEARCH

_DISTANCE_LABEL = "printf('%.1f m  (%.4f nm)', dist_m, dist_m / 1852)"


def _display_name(side: str) -> str:
    return f"coalesce(nullif(name_{side}, ''), mmsi_{side})"


def _format_time(side: str, time_format: str = "%Y-%m-%d %H:%M:%S UTC") -> str:
    return f"strftime(make_timestamp(ts_{side} * 1000000), '{time_format}')"


def _format_position(side: str) -> str:
    return f"printf('%.6f°N  %.6f°E', lat_{side}, lon_{side})"


def _format_vessel_lines(side: str) -> str:
    return f"""
        '  Vessel {side}  MMSI : ' || mmsi_{side}, '  Vessel {side}  Name : ' || {_display_name(side)},
        '  Vessel {side}  Time : ' || {_format_time(side)}, '  Vessel {side}  Pos  : ' || {_format_position(side)}"""


COLLISION_REPORT = f"""{SEARCH},
    entries AS (
        SELECT collision_rank,
               ['', '  [' || collision_rank || '] Distance : ' || {_DISTANCE_LABEL},
                {_format_vessel_lines("A")}, {_format_vessel_lines("B")}] AS entry
        FROM ranked),
    report AS (
        SELECT [repeat('=', 62), '  COLLISIONS — ' || count(*) || ' CANDIDATE(S)', repeat('=', 62)]
               || coalesce(flatten(list(entry ORDER BY collision_rank)), []) || [repeat('=', 62)] AS lines
        FROM entries)
    SELECT generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM report"""

REPORT_TEXT_SINK = f"SELECT line FROM ({COLLISION_REPORT})"

DISPLAY_NAMES = f"{SEARCH} SELECT mmsi_a, mmsi_b, {_display_name('a')} AS name_a, {_display_name('b')} AS name_b FROM encounters"

UTC_LABELS = f"""{SEARCH}
    SELECT mmsi_a, mmsi_b, {_format_time("a")} AS time_a, {_format_time("b")} AS time_b,
           {_format_time("a", "%Y-%m-%d %H:%M UTC")} AS minute_a
    FROM encounters"""

MEASURE_LABELS = f"""{SEARCH}
    SELECT mmsi_a, mmsi_b, {_DISTANCE_LABEL} AS distance, {_format_position("a")} AS position_a, {_format_position("b")} AS position_b
    FROM encounters"""

ENCOUNTER_MIDPOINT = f"""{SEARCH}
    SELECT mmsi_a, mmsi_b, (lat_a + lat_b) / 2 AS lat, (lon_a + lon_b) / 2 AS lon FROM encounters"""

_PATHS = f"""{SEARCH},
    paths AS (
        SELECT sides.*, unix_ts, lat, lon, coalesce(nullif(own_name, ''), mmsi) AS shown_name,
               row_number() OVER (PARTITION BY mmsi_a, mmsi_b, side ORDER BY unix_ts, lat, lon) AS seq
        FROM sides JOIN tracks USING (mmsi) WHERE abs(unix_ts - ts_a) <= 600)"""

ENCOUNTER_TRAJECTORIES = (
    f"{_PATHS} SELECT mmsi_a, mmsi_b, side, seq, unix_ts, lat, lon FROM paths"
)

ORDERED_TRAJECTORY = f"{ENCOUNTER_TRAJECTORIES} WHERE is_collision"

TRAJECTORY_SERIES = f"""{_PATHS},
    closest AS (FROM ranked WHERE collision_rank = 1)
    SELECT mmsi_a, mmsi_b, side AS series, shown_name || ' (' || side || ')' AS label, seq, unix_ts, lat, lon
    FROM paths SEMI JOIN closest USING (mmsi_a, mmsi_b)
    UNION ALL
    SELECT mmsi_a, mmsi_b, 'closest', printf('Closest approach (%.0f m)', dist_m), 1, ts_a, scene_lat, scene_lon
    FROM closest"""

# Expected content of each exported feature. JSON serialisation can vary, so the test compares parsed values.
GEOJSON_CONTENT = f"""{_PATHS}
    SELECT mmsi_a, mmsi_b, side, mmsi, shown_name, collision_rank,
           list(unix_ts ORDER BY unix_ts, lat, lon) AS times, list([lon, lat] ORDER BY unix_ts, lat, lon) AS points
    FROM (SELECT DISTINCT mmsi_a, mmsi_b, side, mmsi, shown_name, unix_ts, lat, lon FROM paths)
    JOIN ranked USING (mmsi_a, mmsi_b) GROUP BY ALL"""
