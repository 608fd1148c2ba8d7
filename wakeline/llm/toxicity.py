"""Toxicity filtering with a convolutional text classifier and per-language thresholds.

The model is cross-fitted: texts are assigned to folds by hash, and each is scored by the network trained with its fold
held out. All scores are therefore out-of-fold, so every labelled document can be used to calibrate thresholds without
leakage.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_min,
    arrow_udf,
    avg,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wakeline.llm.arrays import chunk_texts
from wakeline.llm.convnet import ConvNet, NetSettings
from wakeline.llm.frames import (
    DOC_KEY,
    join_results,
    broadcast_object,
    sanitize_utf8,
    doc_key,
    checkpoint_to_scratch,
    stores_result,
)
from wakeline.llm.sampling import sample_per_label, text_metadata_columns
from wakeline.llm.words import TermHasher

_SCORE_BINS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """One network per fold. Model size is bounded by the settings: about 5 MB per network with the defaults."""

    nets: tuple[ConvNet, ...]
    settings: NetSettings


def _fold_id(folds: int) -> Column:
    return pmod(xxhash64("text"), lit(folds)).cast("int")


def _majority_labels(labels: DataFrame) -> DataFrame:
    """Return the majority-vote `label` per `doc_id`: 1 if at least half of its non-null annotations are toxic."""
    votes = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("mark")
    ).dropna()
    return checkpoint_to_scratch(
        votes.groupBy("doc_id").agg((avg("mark") >= 0.5).cast("int").alias("label"))
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 4000,
    sample_bytes: int = 6 << 20,
    folds: int = 6,
    settings: NetSettings = NetSettings(),
) -> ToxicityModel:
    """Train one network per fold, each in its own task, on a sample of untruncated texts.

    The sample is capped at `sample_rows` texts and `sample_bytes` total bytes per class. `labels` has `doc_id` and
    `toxic`. Null ids, annotations and texts are ignored, and duplicate texts count once. Without toxic examples the
    model rejects nothing.
    """
    labelled = docs.select("doc_id", *text_metadata_columns()).join(
        _majority_labels(labels), "doc_id"
    )
    sample = checkpoint_to_scratch(
        sample_per_label(docs, labelled, sample_rows, sample_bytes)
    )

    def fit_fold(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("text_hash")
        hasher = TermHasher(settings.stem_lengths)
        texts = examples["text"]
        hashed = [
            hashes
            for chunk in chunk_texts(texts)
            for hashes in hasher.by_text(texts[chunk].to_pylist())
        ]
        net = ConvNet.fit(hashed, examples["label"].to_numpy(), settings)
        return pa.table({"fold": examples["fold"][:1], "net": [cloudpickle.dumps(net)]})

    other_folds = explode(array_except(lit(list(range(folds))), array(_fold_id(folds))))
    training_rows = sample.select(
        "text_hash", "label", sanitize_utf8(), other_folds.alias("fold")
    )
    by_fold = training_rows.repartitionById(folds, "fold").groupBy("fold")
    fitted = {
        fold: pickle.loads(net)
        for fold, net in by_fold.applyInArrow(
            fit_fold, "fold int, net binary"
        ).collect()
    }
    untrained_net = ConvNet.fit([], np.empty(0, int), settings)
    return ToxicityModel(
        tuple(fitted.get(fold, untrained_net) for fold in range(folds)), settings
    )


def with_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 that depends only on the full `text`. Null text is treated as empty."""
    fetch_model = broadcast_object(docs.sparkSession, model)

    @arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        local_model = fetch_model()
        hasher = TermHasher(local_model.settings.stem_lengths)
        for texts, fold_ids in batches:
            scores = np.empty(len(texts))
            for fold, net in enumerate(local_model.nets):
                row_idx = np.flatnonzero(fold_ids.to_numpy() == fold)
                fold_texts = texts.take(row_idx)
                for chunk in chunk_texts(fold_texts):
                    scores[row_idx[chunk]] = net.scores(
                        hasher.by_text(fold_texts[chunk].to_pylist())
                    )
            yield pa.array(scores)

    return docs.withColumn("score", score(sanitize_utf8(), _fold_id(len(model.nets))))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, *, miss_cost: float = 1.0
) -> DataFrame:
    """Return the minimum-cost `threshold` on `score` for each `lang` (including null) with labelled documents.

    A false positive costs 1 and a false negative costs `miss_cost`. A regularisation penalty of 1 per 0.25 of distance
    from 0.5 keeps languages with few labels near that default. Thresholds are multiples of 0.01.
    """
    score_bin = least(floor(col("score") * _SCORE_BINS), lit(_SCORE_BINS - 1)).alias(
        "bin"
    )
    cost_of_keeping = when(col("label") == 1, miss_cost).otherwise(-1.0)
    labelled = scored.select("doc_id", "lang", score_bin).join(
        _majority_labels(labels), "doc_id"
    )
    bins = labelled.groupBy("lang", "bin").agg(F.sum(cost_of_keeping).alias("cost"))
    histograms = bins.groupBy("lang").agg(
        sort_array(collect_list(struct("bin", "cost"))).alias("bins")
    )

    def evaluate_threshold(cutoff_bin: Column) -> Column:
        threshold = cutoff_bin / _SCORE_BINS
        accepted_bins = F.filter("bins", lambda entry: entry["bin"] < cutoff_bin)
        cost = aggregate(
            accepted_bins,
            4 * F.abs(threshold - 0.5),
            lambda acc, entry: acc + entry["cost"],
        )
        return struct(cost.alias("cost"), threshold.alias("threshold"))

    best = array_min(
        transform(sequence(lit(1), lit(_SCORE_BINS - 1)), evaluate_threshold)
    )
    return histograms.select("lang", best["threshold"].alias("threshold"))


@stores_result
def toxicity_verdicts(
    docs: DataFrame, labels: DataFrame, model: ToxicityModel | None = None
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `lang`, `score`, the language's `threshold` and `rejected` for each row of `docs`.

    A model is trained on `labels` unless one is given. Scores at or above the threshold are rejected. Languages
    without labels default to a threshold of 0.5. Null and empty texts are scored as having no words, long texts are
    not truncated, and duplicate rows get the same result. Empty input returns no rows.
    """
    model = model or train_toxicity_model(docs, labels)
    scored = checkpoint_to_scratch(
        with_toxicity_score(docs, model).select(*doc_key(), "lang", "score")
    )
    with_thresholds = join_results(
        scored, checkpoint_to_scratch(calibrate_thresholds(scored, labels)), ["lang"]
    ).fillna({"threshold": 0.5})
    return with_thresholds.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: ToxicityModel | None = None
) -> DataFrame:
    """Drop the rows of `docs` that `toxicity_verdicts` rejects, leaving the rest unchanged."""
    join_keys = [*DOC_KEY, "lang"]
    rejected = (
        toxicity_verdicts(docs, labels, model)
        .filter("rejected")
        .select(join_keys)
        .distinct()
    )
    return join_results(docs, checkpoint_to_scratch(rejected), join_keys, "anti")
