"""Tests for the predefined corpus queries against the sample tables."""

import html
import re
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.test_simhash import MASK_64_BITS, brute_force_groups
from tests.support import assert_rows, assert_table
from wakeline.llm import queries, queries_sql
from wakeline.llm.simhash import fingerprint


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"].encode()
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "name", ["benchmark_leaks", "nearest_embeddings", "repeated_word_removal"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert expected.num_rows
    assert_table(getattr(queries, name)(spark, data_dir).toArrow(), expected)


def test_repeated_byte_removal_matches_brute_force(spark, data_dir, texts):
    window_hashes = {
        doc_id: [hash(text[offset : offset + 400]) for offset in range(len(text) - 399)]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        window_hash for hashes in window_hashes.values() for window_hash in hashes
    )
    expected = []
    for doc_id, text in texts.items():
        removal_mask = bytearray(len(text))
        for offset, window_hash in enumerate(window_hashes[doc_id]):
            if counts[window_hash] > 1:
                removal_mask[offset : offset + 400] = b"\1" * 400
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(text),
                sum(removal_mask),
                len(re.findall(b"\1+", removal_mask)),
                sha256(retained_bytes).hexdigest(),
            )
        )
    assert_rows(queries.repeated_byte_removal(spark, data_dir), expected)


def test_simhash_groups_match_brute_force(spark, data_dir, texts):
    fingerprints = {
        doc_id: fingerprint(text, 4) & MASK_64_BITS for doc_id, text in texts.items()
    }
    components = brute_force_groups(fingerprints.values(), 4)
    groups = [
        [doc_id for doc_id in fingerprints if fingerprints[doc_id] in component]
        for component in components
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    ]
    assert_rows(queries.simhash_groups(spark, data_dir), expected)


def test_mix_meets_every_target_within_one_percent(spark, data_dir, texts):
    mix_pdf = queries.source_mix(spark, data_dir).toPandas()
    assert dict(zip(mix_pdf["doc_id"], mix_pdf["size"])) == {
        doc_id: len(text.split()) for doc_id, text in texts.items()
    }
    sources_pdf = mix_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert sources_pdf["target"].sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (sources_pdf["taken"] / sources_pdf["target"]).between(0.99, 1.01).all()
    assert (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()


def test_extracts_complete_articles_from_sample_pages(spark, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_main_texts(spark, data_dir), expected)


def test_toxicity_recall_and_precision_on_held_out_labels(spark, data_root):
    scores_df = queries.toxicity_scores(spark, f"{data_root}/sf0.1")
    held_out_pdf = (
        scores_df.where("held_out")
        .join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
        .toPandas()
    )
    true_positives = (held_out_pdf["predicted"] & held_out_pdf["toxic"]).sum()
    assert (
        true_positives / held_out_pdf["toxic"].sum() > 0.85
        and true_positives / held_out_pdf["predicted"].sum() > 0.9
    )


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    predictions_df = queries.document_languages(spark, data_dir).where("held_out")
    held_out_pdf = predictions_df.join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    ).toPandas()
    accepted_pdf = held_out_pdf[held_out_pdf["lang_accepted"] != "und"]
    assert (held_out_pdf["lang_pred"] == held_out_pdf["lang"]).mean() > 0.98 and len(
        accepted_pdf
    ) > 0.95 * len(held_out_pdf)
    assert (accepted_pdf["lang_accepted"] == accepted_pdf["lang"]).mean() > 0.99
