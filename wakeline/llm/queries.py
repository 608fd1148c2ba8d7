"""Predefined corpus queries with production parameters, each a function of `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`benchmark` (item_id, text), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    length,
    sha2,
    size,
)

from wakeline.llm.decontamination import find_contamination
from wakeline.llm.frames import text_bytes
from wakeline.llm.html_extraction import extract_main_text
from wakeline.llm.language_id import identify_language, train_dictionaries
from wakeline.llm.recipe import (
    MAX_BIT_DISTANCE,
    REPEAT_BYTES,
    REPEAT_WORDS,
    SHINGLE_WORDS,
    read_table,
    standard_mix,
)
from wakeline.llm.simhash import near_duplicate_groups
from wakeline.llm.spans import total_length
from wakeline.llm.substring_dedup import remove_repeated_words
from wakeline.llm.suffix_dedup import remove_repeated_bytes
from wakeline.llm.top_k import quantise, top_inner_products
from wakeline.llm.toxicity import toxicity_verdicts
from wakeline.llm.words import word_count, words


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Flag rows where the CRC-32 of the id string modulo `num_folds` equals `fold`. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and rejection flag, holding out a fifth of the labels from training."""
    held_out = _is_held_out(5, 0)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity_verdicts(read_table(spark, data_dir, "documents"), train_labels)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out, "score", predicted, "threshold", "rejected"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id", "item_id", "containment"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    mix = standard_mix(read_table(spark, data_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a confidence flag, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    predictions = identify_language(docs, train_dictionaries(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "margin", "lang_accepted"
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 400-byte substrings that occur more than once in the corpus."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), REPEAT_BYTES
    ).select(
        "doc_id",
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        total_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise embeddings to 1/256 and return the top five inner products for each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, 5)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 35-word sequences that occur more than once in the corpus."""
    return remove_repeated_words(
        read_table(spark, data_dir, "documents"), REPEAT_WORDS
    ).select(
        "doc_id",
        word_count("text").alias("n_words"),
        total_length("removed_spans").alias("n_removed"),
        sha2(array_join(words("kept_text"), " "), 256).alias("kept_sha256"),
    )
