"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

`DATA_DIR` contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage writes its output as Parquet,
and the next stage reads that output in full.

Every stage treats a null id, language or source as a regular value, processes texts without truncation, drops input
columns outside the `documents` schema regardless of their names, and returns no rows for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from wakeline.llm.decontamination import drop_contaminated
from wakeline.llm.frames import stores_result
from wakeline.llm.mixing import mixed_texts
from wakeline.llm.recipe import (
    MAX_BIT_DISTANCE,
    REPEAT_WORDS,
    SHINGLE_WORDS,
    read_table,
    standard_mix,
)
from wakeline.llm.simhash import drop_near_duplicates
from wakeline.llm.spans import total_length
from wakeline.llm.substring_dedup import remove_repeated_words
from wakeline.llm.toxicity import drop_toxic
from wakeline.llm.words import word_count
from wakeline.runtime import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches their language's threshold. Keep all if there are no toxic labels.

    Null and empty texts are scored as having no words. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "labels")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates.

    Null and empty texts form one group. Exactly one row per group is kept, even with tied ids or duplicate rows.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop documents that lose all their words. Other documents are unchanged.

    Null and empty texts are kept. Duplicate rows match each other, so all are dropped unless shorter than one window.
    """
    deduped_df = remove_repeated_words(docs.select(DOCUMENT_COLUMNS), REPEAT_WORDS)
    has_removed_spans = size("removed_spans") > 0
    n_chars = when(has_removed_spans, length("kept_text")).otherwise(col("n_chars"))
    retained_df = deduped_df.filter(
        ~has_removed_spans | (total_length("removed_spans") < word_count("text"))
    )
    return retained_df.withColumns(
        {"text": col("kept_text"), "n_chars": n_chars}
    ).select(DOCUMENT_COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicate rows get the same result."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mixed passages, to be read in `shard`, `slot`, `position` order. `taken` is a passage's word count.

    A document appears once per block that uses its words, so documents with null or empty text never appear.
    Duplicate rows are treated as separate documents.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return mixed_texts(docs, standard_mix(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table `documents`. Their results are kept under `spark.checkpoint.dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _run_stage(docs, stage, sf_dir)
    return docs


@stores_result
def _run_stage(docs: DataFrame, stage: Stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    mix = run(build_session("corpus-pipeline"), arguments.data_dir)
    mix.orderBy("shard", "slot", "position").write.parquet(arguments.output)
