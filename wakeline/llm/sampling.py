"""Deterministic, size-bounded sampling of labelled texts for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, shiftright, struct, xxhash64

from wakeline.llm.frames import checkpoint_to_scratch

_SLICE_BITS = 12


def text_metadata_columns() -> list[Column]:
    """Return the hash and byte length columns that let `sample_per_label` select texts without shuffling them."""
    return [
        xxhash64("text").alias("text_hash"),
        octet_length("text").alias("text_bytes"),
    ]


def sample_per_label(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to `max_rows` distinct, untruncated texts totalling at most `max_bytes` for each label.

    `labels` has the `text_metadata_columns` and a `label` for each labelled row of `texts`. Each text gets its most
    frequent label, with ties going to the greater label. Texts are selected in hash order, regardless of input order
    or partitioning. Returns `text_hash`, `label` and `text`.
    """
    eligible = labels.filter(
        col("label").isNotNull() & (col("text_bytes") <= max_bytes)
    )
    labelled = (
        eligible.groupBy("text_hash", "text_bytes", "label")
        .count()
        .groupBy("text_hash", "text_bytes")
        .agg(F.max(struct("count", "label"))["label"].alias("label"))
    )
    label_window = Window.partitionBy("label").orderBy("text_hash", "text_bytes")
    candidates = _first_per_label(labelled, max_rows)
    sampled = candidates.withColumn(
        "filled", F.sum("text_bytes").over(label_window)
    ).filter(col("filled") <= max_bytes)
    sampled_texts = texts.select("text", *text_metadata_columns()).join(
        checkpoint_to_scratch(sampled.select("text_hash", "label")), "text_hash"
    )
    return sampled_texts.select("text_hash", "label", "text").distinct()


def _first_per_label(labelled: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` lowest-hash rows per label, counting hash-range buckets to sort only the leading ones."""
    bucketed = checkpoint_to_scratch(
        labelled.withColumn("slice", shiftright("text_hash", 64 - _SLICE_BITS))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("label").orderBy("slice")
    ) - col("count")
    leading_buckets = (
        bucketed.groupBy("label", "slice")
        .count()
        .withColumn("before", preceding_count)
        .filter(col("before") < limit)
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy("text_hash", "text_bytes")
    )
    return (
        bucketed.join(leading_buckets, ["label", "slice"], "semi")
        .withColumn("turn", row_number)
        .filter(col("turn") <= limit)
    )
