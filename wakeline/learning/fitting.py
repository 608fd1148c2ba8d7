"""Shared training utilities: the train/test split by vessel, feature assembly and deterministic partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit, right, rint


def is_held_out_vessel() -> Column:
    """Hold out a fifth of the MMSIs by last digit, so that no vessel is in both the training and test sets."""
    return right("mmsi", lit(1)).isin("0", "5")


def feature_array(columns: Sequence[Column]) -> Column:
    """Assemble a feature array, filling nulls with 0 and rounding away floating-point noise from summation order."""
    return array(
        *(
            rint(coalesce(column.cast("double"), lit(0.0)) * 1e6) / 1e6
            for column in columns
        )
    )


def feature_vector(columns: Sequence[Column]) -> Column:
    """Return the `feature_array` as an MLlib vector column named `features`."""
    return array_to_vector(feature_array(columns)).alias("features")


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition and sort by unique keys, because MLlib's seeded sampling depends on partitioning and row order.

    `num_partitions` is therefore a model parameter, like the seed, and is not derived from the data or session config.
    """
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
