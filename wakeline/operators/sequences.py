"""Skew-tolerant window operations that never sort all of a key's rows in one task.

Many vessels share a factory-default MMSI, so one key can account for much of a feed, and Spark cannot split a window
partition. These operators split each key into slices along its first ordering column and run the window per slice.
Values that cross slice boundaries come from a summary table with one row per slice, so the results are exact.

A slice with too many rows for one key is *skewed*. Rows are counted first, and skewed slices are split further.

Rows with a null key belong to no sequence and are dropped. When chaining several windows, call `with_slice` first
so that they share one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from wakeline.runtime import (
    BURST_ROWS,
    SLICE_SECONDS,
    materialize,
    materialize_if_any,
    materialize_if_large,
    repartition_by_keys,
)

SLICE = "_slice"
# Slices are hash-partitioned, so balancing the load takes many more slices than tasks.
_SPLITS_PER_SKEWED_SLICE = 32

# An aggregate function that can merge its own partial results (F.sum, F.min or F.max), and its input column.
Measure = tuple[Callable[[Column | str], Column], Column]

_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


def with_slice(
    df: DataFrame, axis: str = "unix_ts", width: float | None = None
) -> DataFrame:
    """Add a slice ID by bucketing the numeric column `axis`, unless `df` is already sliced."""
    if SLICE in df.columns:
        return df
    slice_id = floor(col(axis) / (width or SLICE_SECONDS.of(df.sparkSession)))
    # A nullable join key would add a filter to only one side of the join, preventing shuffle reuse.
    return df.withColumn(SLICE, coalesce(slice_id, lit(0)))


def find_skewed_slices(sliced: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys and slices too large for one window partition, with their split count `_parts`, if any exist."""
    num_parts = ceil(count("*") / BURST_ROWS.of(sliced.sparkSession))
    skewed_slices = (
        sliced.groupBy(*keys, SLICE)
        .agg(num_parts.alias("_parts"))
        .filter(col("_parts") > 1)
    )
    return materialize_if_any(
        skewed_slices.withColumn("_parts", col("_parts") * _SPLITS_PER_SKEWED_SLICE)
    )


def split_skewed_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    skewed_slices: DataFrame,
    axis: str = "unix_ts",
) -> DataFrame:
    """Split the slices returned by `find_skewed_slices` into sub-slices of at least one second."""
    width = SLICE_SECONDS.of(sliced.sparkSession)
    sub_slice_id = coalesce(floor(col(axis) / ceil(width / col("_parts"))), lit(0))
    resliced = sliced.join(skewed_slices, [*keys, SLICE], "left").withColumn(
        SLICE, struct(SLICE, sub_slice_id.alias("part"))
    )
    return resliced.select(*sliced.columns)


def has_split_slices(sliced: DataFrame) -> bool:
    return isinstance(sliced.schema[SLICE].dataType, StructType)


def with_balanced_slices(
    df: DataFrame, keys: Sequence[str], axis: str = "unix_ts"
) -> DataFrame:
    """Like `with_slice`, but also split skewed slices, for keys with unbounded row rates. Reads the input twice."""
    if SLICE in df.columns:
        return df
    sliced = with_slice(df, axis)
    skewed_slices = find_skewed_slices(sliced, keys)
    return (
        sliced
        if skewed_slices is None
        else split_skewed_slices(sliced, keys, skewed_slices, axis)
    )


def slice_window(keys: Sequence[str], *order: str | Column) -> WindowSpec:
    """Return a window partitioned by key and slice, for use on the output of `with_slice`."""
    return Window.partitionBy(*keys, SLICE).orderBy(*order)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return reduce(lambda acc, key: acc.filter(col(key).isNotNull()), keys, df)


def _with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    aliases: Mapping[str, str],
    sparse: bool,
    backward: bool,
) -> DataFrame:
    offset_fn, boundary_fn = (lag, F.max) if backward else (lead, F.min)
    order = [
        name
        for name in dict.fromkeys([*aliases, *df.columns])
        if name not in (*keys, SLICE)
    ]
    valid_df = drop_null_keys(df, keys)
    sliced = (
        with_slice(valid_df, order[0])
        if sparse
        else with_balanced_slices(valid_df, keys, order[0])
    )
    # Both branches use every column, so Spark shuffles the rows once and reuses the exchange.
    sliced = repartition_by_keys(sliced, *keys, SLICE)
    boundaries = sliced.groupBy(*keys, SLICE).agg(
        boundary_fn(struct(*order)).alias("_end")
    )
    boundary_values = struct(*(col("_end")[name].alias(name) for name in aliases))
    key_window = Window.partitionBy(*keys).orderBy(SLICE)
    cross_slice = boundaries.select(
        *keys, SLICE, offset_fn(boundary_values).over(key_window).alias("_outer")
    )
    within_slice = sliced.withColumn(
        "_inner", offset_fn(struct(*aliases)).over(slice_window(keys, *order))
    )
    adjacent_row = coalesce("_inner", "_outer")
    return within_slice.join(cross_slice, [*keys, SLICE], "left").select(
        *df.columns,
        *(adjacent_row[source].alias(target) for source, target in aliases.items()),
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], aliases: Mapping[str, str], sparse: bool = False
) -> DataFrame:
    """Add lagged columns, named by the source-to-target mapping `aliases`. They are null for each key's first row.

    Rows are ordered by the source columns, the first of which must be a time in seconds, then by the remaining columns.
    Set `sparse` to skip skew detection when there is at most one row per key and second.
    """
    return _with_adjacent_row(df, keys, aliases, sparse, backward=True)


def with_next(
    df: DataFrame, keys: Sequence[str], aliases: Mapping[str, str], sparse: bool = False
) -> DataFrame:
    """Like `with_previous`, but take values from the next row (lead)."""
    return _with_adjacent_row(df, keys, aliases, sparse, backward=False)


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    from_end: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Add running sums, minima or maxima per key, including the current row. `from_end` accumulates in reverse."""
    direction = desc if from_end else asc
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(direction(SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = _cumulative_window(slice_window(keys, *map(direction, order)))
    sliced = with_slice(drop_null_keys(df, keys), order[0])
    cross_slice = (
        sliced.groupBy(*keys, SLICE)
        .agg(
            *(
                agg_fn(value).alias(f"_outer_{name}")
                for name, (agg_fn, value) in measures.items()
            )
        )
        .withColumns(
            {
                f"_outer_{name}": agg_fn(f"_outer_{name}").over(preceding_slices)
                for name, (agg_fn, _) in measures.items()
            }
        )
    )
    within_slice = sliced.withColumns(
        {
            f"_inner_{name}": agg_fn(value).over(running_window)
            for name, (agg_fn, value) in measures.items()
        }
    )
    totals = [
        _MERGE_FUNCTIONS[agg_fn](col(f"_outer_{name}"), col(f"_inner_{name}")).alias(
            name
        )
        for name, (agg_fn, _) in measures.items()
    ]
    return within_slice.join(cross_slice, [*keys, SLICE], "left").select(
        *df.columns, *totals
    )


def summarise_runs(
    df: DataFrame,
    keys: Sequence[str],
    continues_run: Column,
    *,
    axis: str = "unix_ts",
    **measures: Measure,
) -> DataFrame:
    """Aggregate runs of consecutive rows (gaps and islands), numbered from 1 per key in `run_no`.

    `df` must have at most one row per key and `axis` value. A run starts wherever `continues_run` is false or null.
    Runs are pre-aggregated within each slice, so only the partial aggregates are shuffled for the final merge.
    """
    run_start_flag = (~continues_run.eqNullSafe(True)).cast("long")
    partial_runs = (
        with_slice(df, axis)
        .withColumn(
            "_piece",
            F.sum(run_start_flag).over(_cumulative_window(slice_window(keys, axis))),
        )
        .groupBy(*keys, SLICE, "_piece")
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()))
    )
    is_run_start = (col("_piece") > 0).cast("long")
    numbered = with_running(
        materialize(partial_runs), keys, ["_piece"], run_no=(F.sum, is_run_start)
    )
    totals = (agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items())
    return materialize_if_large(numbered.groupBy(*keys, "run_no").agg(*totals))


def _range_rank_offset(numbered: DataFrame, rank_col: str) -> Column:
    """Return the offset that converts row IDs within each sorted `_range` partition to global ranks.

    The first range is always written to its own file, so a single input file means there are no other ranges.
    """
    if len(numbered.inputFiles()) == 1:
        return lit(1)
    range_stats = sorted(
        numbered.groupBy("_range")
        .agg(F.min(rank_col).alias("first"), count("*").alias("size"))
        .collect()
    )
    start_ranks = accumulate((row.size for row in range_stats), initial=1)
    offsets = {
        row["_range"]: start_rank - row.first
        for row, start_rank in zip(range_stats, start_ranks)
    }
    return lit([offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)])[
        col("_range")
    ]


def with_rank(
    df: DataFrame,
    order: Sequence[str | Column],
    rank_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 in the given order, restarting for each `within` group.

    Rows are range-partitioned and sorted. Only each partition's row count and first ID are collected to compute offsets.
    """
    sorted_df = df.repartitionByRange(*within, *order).sortWithinPartitions(
        *within, *order
    )
    numbered = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), rank_col: monotonically_increasing_id()}
        )
    )
    ranked = numbered.withColumn(
        rank_col, col(rank_col) + _range_rank_offset(numbered, rank_col)
    )
    if within:
        min_ranks = ranked.groupBy(*within).agg(F.min(rank_col).alias("_first"))
        ranked = ranked.join(min_ranks, list(within), "left").withColumn(
            rank_col, col(rank_col) - col("_first") + 1
        )
    return ranked.select(
        *within, rank_col, *(column for column in df.columns if column not in within)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, slice_width: float
) -> DataFrame:
    """Compute the exact `median` per key from cumulative counts, without collecting a key's values in one task."""
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("_count"))
    cumulative_counts = with_running(
        with_slice(value_counts, value_col, slice_width),
        keys,
        [value_col],
        _last=(F.sum, col("_count")),
    )
    midpoints = value_counts.groupBy(*keys).agg((F.sum("_count") / 2).alias("_half"))
    spans_midpoint = col("_half").between(col("_last") - col("_count"), col("_last"))
    middle_values = cumulative_counts.join(midpoints, list(keys)).filter(spans_midpoint)
    return middle_values.groupBy(*keys).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median")
    )
