"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_computed_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so downstream filters do not recompute them.

    Spark pushes a filter below `withColumns` by inlining the column's expression into every comparison. It does not
    push one below a generator, so the columns are produced by a single-row generator.
    """
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )
