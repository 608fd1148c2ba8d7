"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from wakeline.runtime import TASK_ROWS, materialize


def component_roots(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the root of nodes 0 to num_nodes - 1 by union-find, linking to smaller roots and compressing paths."""
    root = np.arange(num_nodes)
    while (root[sources] != root[targets]).any():
        source_roots = root[sources]
        target_roots = root[targets]
        np.minimum.at(
            root,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_components_locally(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    if frames := list(batches):
        edges = pd.concat(frames)
        codes, nodes = pd.factorize(
            pd.concat([edges["source"], edges["target"]]), sort=True
        )
        yield pd.DataFrame(
            {
                "node": nodes,
                "label": nodes[component_roots(len(nodes), *np.split(codes, 2))],
            }
        )


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    joined = df.join(
        labels.select(col("node").alias(node_col), col("label").alias("_new")),
        node_col,
        "left",
    )
    return joined.withColumn(node_col, coalesce("_new", node_col)).select(*df.columns)


def _compute_component_labels(edges: DataFrame, depth: int = 0) -> DataFrame:
    edges = materialize(edges.where(col("source") != col("target")).distinct())
    if edges.count() <= TASK_ROWS.of(edges.sparkSession):
        return materialize(
            edges.coalesce(1).mapInPandas(
                _label_components_locally, edges.toDF("node", "label").schema
            )
        )

    def hash_priority(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(depth)).alias("draw"), col(node_col).alias("node")
        )

    endpoints = edges.select(
        explode(array("source", "target")).alias("node"),
        least(hash_priority("source"), hash_priority("target")).alias("best"),
    )
    labels = materialize(
        endpoints.groupBy("node").agg(F.min("best")["node"].alias("label"))
    )
    contracted = _relabel(_relabel(edges, "source", labels), "target", labels)
    return materialize(
        _relabel(labels, "label", _compute_component_labels(contracted, depth + 1))
    )


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add `component`, a label identifying the connected component of each row's node.

    Nodes are numbers or strings; `edges` has `source` and `target` columns. Each iteration merges every node into the
    neighbour with the smallest hash, which shrinks even a long chain by a constant factor using only aggregations and
    joins. Once the edge count is small enough, a single task labels the remaining graph.
    """
    return _relabel(
        df.withColumn("component", col(node_col)),
        "component",
        _compute_component_labels(edges.select("source", "target")),
    )
