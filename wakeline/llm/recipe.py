"""Production parameters shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from wakeline.llm.mixing import Mix, plan_mix, compute_document_sizes
from wakeline.operators.sequences import with_rank

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
REPEAT_BYTES = 400
REPEAT_WORDS = 35
SOURCE_WEIGHTS = (3, 1, 2)
MIX_RATIO = 1.5
MIX_PASSES = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def standard_mix(docs: DataFrame) -> Mix:
    """Plan the standard mix, assigning `SOURCE_WEIGHTS` round-robin to sources in code point order, nulls last."""
    doc_sizes = compute_document_sizes(docs)
    sources = with_rank(
        doc_sizes.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = lit(list(SOURCE_WEIGHTS))[(col("place") - 1) % len(SOURCE_WEIGHTS)]
    return plan_mix(
        doc_sizes,
        sources.withColumn("weight", weight),
        budget_ratio=MIX_RATIO,
        max_passes=MIX_PASSES,
    )
