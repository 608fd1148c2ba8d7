"""Stateful scans in which each fix depends on the previous fix's result, which window functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, equal_null, lag, lit
from pyspark.sql.types import BooleanType, StructType

from wakeline.functions.times import time_bucket
from wakeline.operators.tracks import FIX_COLUMNS
from wakeline.runtime import TASK_ROWS, materialize

# Vectorised state transition that advances many tracks by one fix. Takes the current states (NaN at the start of a
# track) and the next times, latitudes and longitudes, as matrices with one row per variable and one column per track.
# Returns the new states and the results in the same layout.
Step = Callable[
    [np.ndarray, np.ndarray], tuple[Sequence[np.ndarray], Sequence[np.ndarray]]
]

_FIXES_PER_CHUNK = 128
_MAX_FIXES_PER_BATCH = 100_000


def map_whole_groups(
    fixes: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame],
    schema: StructType,
) -> DataFrame:
    """Apply `transform` to batches of complete, time-ordered groups, passing the start index of each group.

    Groups must be bounded in size. Tracks produce many small groups, so per-group overhead would dominate with
    `applyInPandas`.
    """

    def find_group_starts(pdf: pd.DataFrame) -> np.ndarray:
        key_changes = [
            values[1:] != values[:-1]
            for values in (pdf[key].to_numpy() for key in keys)
        ]
        return np.flatnonzero(np.r_[True, np.any(key_changes, axis=0)])

    def transform_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = None
        for batch in batches:
            buffer = pd.concat([buffer, batch], ignore_index=True)
            if (
                len(buffer) >= _MAX_FIXES_PER_BATCH
                and len(group_starts := find_group_starts(buffer)) > 1
            ):
                yield transform(buffer.iloc[: group_starts[-1]], group_starts[:-1])
                buffer = buffer.iloc[group_starts[-1] :].reset_index(drop=True)
        if buffer is not None and len(buffer):
            yield transform(buffer, find_group_starts(buffer))

    return (
        fixes.repartition(*keys)
        .sortWithinPartitions(*keys, "unix_ts")
        .mapInPandas(transform_batches, schema)
    )


def oversized_groups(fixes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose fix count exceeds the per-task row limit."""
    return (
        fixes.groupBy(*keys)
        .count()
        .where(col("count") > TASK_ROWS.of(fixes.sparkSession))
        .drop("count")
    )


def scan_vectorised(
    step: Step,
    fixes: np.ndarray,
    track_starts: np.ndarray,
    initial_states: np.ndarray,
    num_outputs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run `step` over concatenated tracks from their `initial_states`, returning the results and their final states.

    Tracks are split into short chunks that advance in lockstep, so the Python loop scales with chunk length, not input
    size. Like the blocks in `scan_tracks`, a chunk is rerun until its entry state matches the previous exit state.
    """
    num_fixes = fixes.shape[1]
    index_in_track = np.arange(num_fixes) - np.repeat(
        track_starts, np.diff(track_starts, append=num_fixes)
    )
    chunk_starts = np.flatnonzero(index_in_track % _FIXES_PER_CHUNK == 0)
    lengths = np.diff(chunk_starts, append=num_fixes)
    is_track_start = index_in_track[chunk_starts] == 0
    entry_states = np.full((len(initial_states), len(chunk_starts)), np.nan)
    entry_states[:, is_track_start] = initial_states
    exit_states = entry_states.copy()
    results = np.empty((num_outputs, num_fixes))
    pending = np.arange(len(chunk_starts))
    while pending.size:
        pending = pending[np.argsort(-lengths[pending])]
        states = entry_states[:, pending]
        pending_starts = chunk_starts[pending]
        for offset, num_active in enumerate(
            np.searchsorted(-lengths[pending], -np.arange(lengths[pending[0]]))
        ):
            fix_indices = pending_starts[:num_active] + offset
            states[:, :num_active], results[:, fix_indices] = step(
                states[:, :num_active].copy(), fixes[:, fix_indices]
            )
        exit_states[:, pending] = states
        propagated = np.where(
            is_track_start, entry_states, np.roll(exit_states, 1, axis=1)
        )
        pending = np.flatnonzero(
            (propagated.view(np.int64) != entry_states.view(np.int64)).any(axis=0)
        )
        entry_states = propagated
    return results, exit_states[:, np.roll(is_track_start, -1)]


def _scan_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    step: Step,
    state_size: int,
    result_schema: StructType,
) -> DataFrame:
    """Run `step` over each block from its `_entry` state, storing the `_exit` state on the block's last row.

    States are serialized as bytes because Spark is several times slower at converting mostly null array columns to Arrow.
    """
    dtypes = {
        field.name: bool if isinstance(field.dataType, BooleanType) else float
        for field in result_schema
    }
    empty_state = np.full(state_size, np.nan).tobytes()

    def scan_batch(pdf: pd.DataFrame, block_starts: np.ndarray) -> pd.DataFrame:
        entry_bytes = b"".join(pdf["_entry"].iloc[block_starts].fillna(empty_state))
        entry_states = np.frombuffer(entry_bytes).reshape(-1, state_size).T
        results, exit_states = scan_vectorised(
            step,
            pdf[list(FIX_COLUMNS)].to_numpy(float).T,
            block_starts,
            entry_states,
            len(dtypes),
        )
        exit_bytes = np.full(len(pdf), None)
        exit_bytes[np.roll(block_starts, -1) - 1] = (
            exit_states.T.copy().view(f"V{len(empty_state)}").ravel().astype(object)
        )
        return pdf.assign(
            **{
                name: values.astype(dtype)
                for (name, dtype), values in zip(dtypes.items(), results)
            },
            _exit=exit_bytes,
        )

    schema = StructType([*blocks.schema, *result_schema]).add(
        "_exit", blocks.schema["_entry"].dataType
    )
    return map_whole_groups(blocks, keys, scan_batch, schema)


def scan_tracks(
    fixes: DataFrame, keys: Sequence[str], step: Step, state_size: int, result_ddl: str
) -> DataFrame:
    """Add the columns in `result_ddl` by running `step` over each track. Expects at most one fix per track and second.

    Long tracks are split into blocks that are scanned in parallel, initially from an empty state. A block is rescanned
    whenever its entry state differs from the previous block's exit state. On convergence, the result equals that of
    a single sequential pass. Steps whose state stops depending on older fixes converge in two or three passes; the
    worst case is one pass per block.
    """
    result_schema = StructType.fromDDL(result_ddl)
    output_cols = [*fixes.columns, *result_schema.names]
    fixes = materialize(fixes)
    empty_state = lit(None).cast("binary")

    def scan_from_empty_state(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        return _scan_blocks(
            df.withColumn("_entry", empty_state),
            group_keys,
            step,
            state_size,
            result_schema,
        )

    long_tracks = oversized_groups(fixes, keys)
    if long_tracks.isEmpty():
        return scan_from_empty_state(fixes, keys).select(*output_cols)

    long_tracks = materialize(long_tracks)
    block_keys = [*keys, "_block"]
    block_no = time_bucket(col("unix_ts"), TASK_ROWS.of(fixes.sparkSession))
    blocks = materialize(
        fixes.join(long_tracks, list(keys), "left_semi").withColumn("_block", block_no)
    )

    def scan_from_states(entry_states: DataFrame) -> DataFrame:
        seeded_blocks = blocks.join(
            entry_states.select(*block_keys, "_entry"), block_keys
        )
        return _scan_blocks(seeded_blocks, block_keys, step, state_size, result_schema)

    def propagate_states(*scans: DataFrame) -> DataFrame:
        block_states = (
            scan.where(col("_exit").isNotNull()).select(*block_keys, "_entry", "_exit")
            for scan in scans
        )
        previous_exit = lag("_exit").over(Window.partitionBy(*keys).orderBy("_block"))
        all_states = reduce(DataFrame.union, block_states).withColumn(
            "_due", previous_exit
        )
        state_updates = {
            "_settled": equal_null("_due", "_entry"),
            "_entry": col("_due"),
        }
        return materialize(all_states.withColumns(state_updates).drop("_due"))

    states = propagate_states(scan_from_empty_state(blocks, block_keys))
    while not (unconverged := states.where(~col("_settled"))).isEmpty():
        states = propagate_states(
            states.where("_settled"), scan_from_states(unconverged)
        )

    short_track_results = scan_from_empty_state(
        fixes.join(long_tracks, list(keys), "left_anti"), keys
    )
    return short_track_results.select(*output_cols).union(
        scan_from_states(states).select(*output_cols)
    )
