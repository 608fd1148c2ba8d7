"""Collision output formats: a text report, plot series and GeoJSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    format_string,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from wakeline.config import DEFAULT_THRESHOLDS
from wakeline.functions.geo import position
from wakeline.functions.labels import (
    display_name,
    format_distance,
    format_position,
    format_second,
)
from wakeline.operators.encounters import (
    PAIR,
    SIDES,
    closest_collisions,
    scene,
    with_participants,
)
from wakeline.operators.grouping import collapse_copies, restore_copies
from wakeline.operators.lookups import (
    join_windows,
    filter_pings_to_window_slots,
    slice_tracks,
    with_window,
)
from wakeline.operators.search import CollisionSearch
from wakeline.operators.sequences import with_running, with_slice
from wakeline.operators.tracks import FIX_COLUMNS, VESSEL_KEY
from wakeline.runtime import materialize

# Report layout templates.
_SEPARATOR_LINE = "=" * 62
_TITLE = "  COLLISIONS — %d CANDIDATE(S)"
_DISTANCE_LINE = "  [%d] Distance : %s"
_VESSEL_LINE = "  Vessel {side}  {field:<4} : "


def _vessel_lines(side: str) -> list[Column]:
    mmsi = col(f"mmsi_{side}")
    fields = {
        "MMSI": mmsi,
        "Name": display_name(col(f"name_{side}"), mmsi),
        "Time": format_second(col(f"ts_{side}")),
        "Pos": format_position(position(f"{{}}_{side}")),
    }
    return [
        concat(lit(_VESSEL_LINE.format(side=side.upper(), field=name)), text)
        for name, text in fields.items()
    ]


def _number_lines(first_line_no: Column, lines: list[Column]) -> list[Column]:
    return [
        struct(
            (first_line_no + index).cast("long").alias("line_no"), line.alias("line")
        )
        for index, line in enumerate(lines)
    ]


def report_lines(ranked: DataFrame) -> DataFrame:
    """Format ranked collisions as `line_no` and `line` rows. Line numbers are derived from ranks to avoid a sort."""
    rank = col("collision_rank")
    total = col("total")
    header = [lit(_SEPARATOR_LINE), format_string(_TITLE, total), lit(_SEPARATOR_LINE)]
    entry_lines = [
        lit(""),
        format_string(_DISTANCE_LINE, rank, format_distance(col("dist_m"))),
        *(line for side in SIDES for line in _vessel_lines(side)),
    ]

    def get_next_line_no(num_entries: Column) -> Column:
        return num_entries * len(entry_lines) + len(header) + 1

    header_and_footer = _number_lines(lit(1), header) + _number_lines(
        get_next_line_no(total), [lit(_SEPARATOR_LINE)]
    )
    body = ranked.select(
        inline(array(*_number_lines(get_next_line_no(rank - 1), entry_lines)))
    )
    return (
        ranked.agg(count("*").alias("total"))
        .select(inline(array(*header_and_footer)))
        .union(body)
    )


def _trajectory_windows(
    encounters: DataFrame, window_s: int, *fields: str
) -> DataFrame:
    """Return one row per encounter and side, with a time window centred on side a's ping."""
    return with_window(with_participants(encounters, *fields), col("ts_a"), window_s)


def _named_windows(encounters: DataFrame, window_s: int) -> DataFrame:
    windows = _trajectory_windows(encounters, window_s, "name")
    return windows.withColumn("name", display_name(col("name"), col("mmsi")))


def trajectories(
    tracks: DataFrame,
    encounters: DataFrame,
    window_s: int = DEFAULT_THRESHOLDS.window_s,
) -> DataFrame:
    """Return both vessels' pings around each encounter, numbered per `side` in time order."""
    windows = _trajectory_windows(materialize(encounters), window_s)
    return slice_tracks(windows, tracks).select(*PAIR, "side", "seq", *FIX_COLUMNS)


def _numbered_fixes(tracks: DataFrame, is_skewed: bool) -> DataFrame:
    """Expand deduplicated pings to one row per copy, numbered per track in `seq`. Expects a short time range."""
    fixes = tracks.select("mmsi", *FIX_COLUMNS, "copies")
    if is_skewed:
        sliced = with_slice(collapse_copies(fixes), width=1)
        return restore_copies(
            materialize(
                with_running(
                    sliced, VESSEL_KEY, FIX_COLUMNS, seq=(F.sum, col("copies"))
                )
            ),
            "seq",
        )
    seq = (
        row_number().over(Window.partitionBy("mmsi").orderBy(*FIX_COLUMNS)).cast("long")
    )
    return fixes.withColumn("copies", explode(sequence(lit(1), "copies"))).withColumn(
        "seq", seq
    )


def plot_series(search: CollisionSearch, collisions: DataFrame) -> DataFrame:
    """Return plot data for the closest collision: the labelled paths 'A' and 'B' and the 'closest' marker between them.

    The collision row is collected to the driver so the MMSI and time filters can be pushed down to the tracks scan.
    """
    closest = closest_collisions(collisions).toArrow()
    window_s = search.thresholds.window_s
    collision = collisions.sparkSession.createDataFrame(closest)
    mmsis = [mmsi for mmsi_col in PAIR for mmsi in closest[mmsi_col].to_pylist()]
    centre_ts = max(closest["ts_a"].to_pylist(), default=0)
    window_pings = search.tracks.filter(
        col("mmsi").isin(mmsis)
        & col("unix_ts").between(centre_ts - window_s, centre_ts + window_s)
    )
    paths = (
        _named_windows(collision, window_s)
        .join(_numbered_fixes(window_pings, search.has_bursts), "mmsi")
        .select(
            *PAIR,
            col("side").alias("series"),
            format_string("%s (%s)", "name", "side").alias("label"),
            "seq",
            *FIX_COLUMNS,
        )
    )
    marker_label = format_string("Closest approach (%.0f m)", "dist_m")
    return paths.union(
        collision.select(*PAIR, lit("closest"), marker_label, lit(1), "ts_a", *scene())
    )


def geojson_features(
    tracks: DataFrame, ranked: DataFrame, window_s: int = DEFAULT_THRESHOLDS.window_s
) -> DataFrame:
    """Build a GeoJSON `feature` per collision and side: a LineString of distinct fixes, or a Point for a single fix."""
    windows = _named_windows(ranked, window_s)
    fixes = filter_pings_to_window_slots(
        tracks.select("mmsi", *FIX_COLUMNS), windows
    ).distinct()
    property_cols = ("mmsi", "side", "name", "collision_rank")
    paths = join_windows(windows, fixes).groupBy(*PAIR, *property_cols)
    paths = paths.agg(
        sort_array(collect_list(struct(*FIX_COLUMNS))).alias("points"),
        count("*").alias("point_count"),
    )

    def build_feature(geometry_type: str, coordinates: Column) -> Column:
        geometry = struct(
            lit(geometry_type).alias("type"), coordinates.alias("coordinates")
        )
        properties = struct(*property_cols, col("points.unix_ts").alias("times"))
        return to_json(
            struct(
                lit("Feature").alias("type"),
                geometry.alias("geometry"),
                properties.alias("properties"),
            )
        )

    path_coords = transform("points", lambda point: array(point.lon, point.lat))
    feature_json = when(
        col("point_count") == 1, build_feature("Point", path_coords[0])
    ).otherwise(build_feature("LineString", path_coords))
    return paths.select(*PAIR, "side", "point_count", feature_json.alias("feature"))
