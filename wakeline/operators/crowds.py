"""A many-to-many join that salts skewed keys to keep tasks balanced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wakeline.runtime import (
    BURST_ROWS,
    CROWD_ROWS,
    materialize_if_any,
    get_shuffle_partitions,
    estimate_partitions,
)

# Enough salts to spread one skewed key evenly across all tasks; more would only replicate the other side further.
_MAX_SALTS_PER_TASK = 16


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int, skew_threshold: int
) -> DataFrame | None:
    max_salts = _MAX_SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    skewed_keys = df.groupBy(*keys).count().filter(col("count") > skew_threshold)
    num_salts = least(ceil(col("count") / rows_per_salt), lit(max_salts))
    return materialize_if_any(skewed_keys.select(*keys, num_salts.alias("_shares")))


def _salt_join_sides(
    skewed_side: DataFrame,
    replicated_side: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each row of `skewed_side`, and repeat each `replicated_side` row for all salts of its key."""
    num_salts = coalesce("_shares", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(skewed_keys, list(keys), "left").select(
            *side.columns, salt.alias(salt_col)
        )

    row_salt = pmod(xxhash64(*skewed_side.columns), num_salts)
    return with_salt(skewed_side, row_salt), with_salt(
        replicated_side, explode(sequence(lit(0), num_salts - 1))
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], visitors_burst: bool = False
) -> DataFrame:
    """Inner join on `keys`, salting the skewed keys of `left` and replicating the matching rows of `right`.

    The work per key is quadratic in its row count, so a key can overload a task long before it reaches the size in
    bytes that triggers Spark's own skew handling. `left` is read twice and should be cheap to read. With
    `visitors_burst`, the same applies to `right`, and its heavily skewed keys are salted too.
    """
    spark, salt_cols = left.sparkSession, []
    rows_per_salt = CROWD_ROWS.of(spark)
    right_skewed_keys = (
        _find_skewed_keys(right, keys, rows_per_salt, BURST_ROWS.of(spark))
        if visitors_burst
        else None
    )
    if (
        left_skewed_keys := _find_skewed_keys(left, keys, rows_per_salt, rows_per_salt)
    ) is not None:
        salt_cols.append("_resident_share")
        left, right = _salt_join_sides(
            left, right, left_skewed_keys, keys, salt_cols[-1]
        )
    if right_skewed_keys is not None:
        salt_cols.append("_visitor_share")
        right, left = _salt_join_sides(
            right, left, right_skewed_keys, keys, salt_cols[-1]
        )
    num_partitions = estimate_partitions(left, right)
    if salt_cols or num_partitions > get_shuffle_partitions(spark):
        # An explicit partition count stops AQE from coalescing salted partitions that are small in bytes.
        left, right = (
            side.repartition(num_partitions, *keys, *salt_cols)
            for side in (left, right)
        )
    # The hint stops Spark from broadcasting an exploded side, whose size it underestimates.
    return left.join(right.hint("merge"), [*keys, *salt_cols]).drop(*salt_cols)
