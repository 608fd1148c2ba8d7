"""Aggregations with a map-side combine, so that even a very large group shuffles only a few rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence, struct

from wakeline.runtime import get_shuffle_partitions

_COPIES_PER_BLOCK = 4096


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the lexicographic minimum of the `order` columns (nulls first) per key, plus any aggregate `measures`."""
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    grouped = df.groupBy(*keys).agg(F.min(struct(*order)).alias("_least"), *aggregates)
    return grouped.select(*keys, "_least.*", *measures)


def collapse_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows and store their count in `copies`, summing that column if it already exists."""
    copies = F.sum("copies") if "copies" in df.columns else count("*")
    return df.groupBy(*(name for name in df.columns if name != "copies")).agg(
        copies.alias("copies")
    )


def restore_copies(df: DataFrame, seq_col: str | None = None) -> DataFrame:
    """Undo `collapse_copies`. Large groups of duplicates are split into blocks and exploded in parallel.

    If `seq_col` holds the sequence number of a row's last copy, each copy gets its own sequence number. `df` is read
    twice so that only the large groups are shuffled.
    """
    block_start = col("_first")
    copies = col("copies")
    is_large = copies > _COPIES_PER_BLOCK
    blocks = df.withColumn(
        "_first", explode(sequence(lit(0), copies - 1, lit(_COPIES_PER_BLOCK)))
    )
    rebalanced = blocks.filter(~is_large).union(
        blocks.filter(is_large).repartition(get_shuffle_partitions(df.sparkSession))
    )
    restored = rebalanced.withColumn(
        "_copy",
        explode(
            sequence(block_start, least(block_start + _COPIES_PER_BLOCK, copies) - 1)
        ),
    )
    if seq_col:
        restored = restored.withColumn(seq_col, col(seq_col) - col("_copy"))
    return restored.drop("_first", "_copy", "copies")
