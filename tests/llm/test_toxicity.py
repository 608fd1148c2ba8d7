import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_passthrough_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df
from wakeline.llm import words
from wakeline.llm.convnet import ConvNet, NetSettings
from wakeline.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    toxicity_verdicts,
    train_toxicity_model,
    with_toxicity_score,
)
from wakeline.llm.words import TermHasher, terms

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Made-up words used as placeholders for real insults.
INSULTS = ["grumbix", "snarfle", "wuzzock"]
HASHER = TermHasher(NetSettings().stem_lengths)


def make_text_with_phrases(seed, phrases):
    rng = random.Random(seed)
    tokens = generate_text(seed, 60).split()
    for phrase in phrases:
        tokens.insert(rng.randrange(len(tokens)), phrase)
    return " ".join(tokens)


def example(number):
    return make_text_with_phrases(
        number, random.Random(number).sample(INSULTS, 2) if number % 4 == 0 else []
    )


@pytest.fixture(scope="module")
def training(spark):
    edge_case_labels = [(None, 1), (1, None), (0, 0), (0, 1), (9999, 1), (400, 1)]
    labels = make_df(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + edge_case_labels,
        LABEL_SCHEMA,
    )
    return documents(spark, [*map(example, range(400)), None]), labels


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


@given(
    st.lists(
        st.none() | st.text("aAß1é İ,\n", max_size=30) | st.text(max_size=9), max_size=5
    ),
    st.integers(1, 20),
)
@settings(deadline=None)
def test_term_hashes_are_equal_iff_terms_are_equal(texts, block_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(words, "_BLOCK_CHARS", block_size)
        hashes, offsets = HASHER(texts)
    assert np.diff(offsets).tolist() == [len(terms(text)) for text in texts]
    for column, length in enumerate([None, *NetSettings().stem_lengths]):
        stems = [term[:length] for text in texts for term in terms(text)]
        assert (
            len(set(stems))
            == len(set(hashes[:, column]))
            == len(set(zip(stems, hashes[:, column])))
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    net = ConvNet(np.empty(0, np.uint64), NetSettings(), rng)
    labels = np.array([0, 1, 1])
    for name in ("filters", "filter_bias", "output", "output_bias"):
        setattr(net, name, getattr(net, name).astype(float))
    windows = rng.normal(size=(len(labels), NetSettings().peaks, *net.filters.shape))

    def compute_loss():
        scores = net.head(windows)[1]
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    parameters = [net.filters, net.filter_bias, net.output, net.output_bias, windows]
    for values, gradient in zip(parameters, net.gradients(windows, labels)):
        perturbation = 1e-7 * rng.normal(size=values.shape) * (gradient != 0)
        baseline_loss = compute_loss()
        values += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        values -= perturbation


def test_ngram_filters_learn_word_order_but_unigram_filters_do_not():
    texts = [
        make_text_with_phrases(seed, ["zug wex" if seed % 2 else "wex zug"])
        for seed in range(700)
    ]
    labels = np.arange(700) % 2

    def evaluate_accuracy(widths):
        net = ConvNet.fit(
            HASHER.by_text(texts[:500]), labels[:500], NetSettings(filter_widths=widths)
        )
        return ((net.scores(HASHER.by_text(texts[500:])) >= 0.5) == labels[500:]).mean()

    assert evaluate_accuracy((1,)) < 0.65 and evaluate_accuracy((1, 2, 3)) > 0.95


@pytest.mark.parametrize("short_texts", [0, 200])
def test_training_cost_is_bounded_for_very_long_texts(monkeypatch, short_texts):
    word_counts, original_peaks = [], ConvNet._peaks
    monkeypatch.setattr(
        ConvNet,
        "_peaks",
        lambda net, rows, *args: word_counts.append(len(rows))
        or original_peaks(net, rows, *args),
    )
    texts = [*map(example, range(short_texts)), "ka lo " * 100_000]
    labels = np.array([i % 4 == 0 for i in range(short_texts)] + [0])
    ConvNet.fit(
        HASHER.by_text(texts), labels, NetSettings(steps=100, max_words_read=1_000_000)
    )
    assert sum(word_counts) <= 1_200_000 and len(word_counts) == (
        3200 if short_texts else 5
    )


def test_classifies_unseen_documents_correctly(spark, model):
    docs = documents(spark, [(doc_id, example(doc_id)) for doc_id in range(1000, 1200)])
    assert all(
        (row.score >= 0.5) == (row.doc_id % 4 == 0)
        for row in with_toxicity_score(docs, model).collect()
    )


def test_model_is_independent_of_input_partitioning(training, model):
    docs, labels = training
    retrained = train_toxicity_model(docs.repartition(7), labels.repartition(2))
    assert all(
        np.array_equal(net.embeddings, retrained_net.embeddings)
        for net, retrained_net in zip(model.nets, retrained.nets)
    )


def test_edge_case_rows_are_classified_on_their_full_text(spark, model):
    long_text = generate_text(1, 30_000)
    clean = [
        (1, None),
        (2, ""),
        (None, generate_text(2, 20)),
        (3, long_text),
        (4, generate_text(3, 20), "zz"),
        (4, generate_text(3, 20), "zz"),
    ]
    toxic = [
        (None, "GRUMBIX!! Snarfle###"),
        (4, example(0)),
        (5, f"{long_text} wuzzock, grumbix", "aa"),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean + toxic), "score", "threshold", "rejected", "toxic"
    )
    filtered = drop_toxic(docs, make_df(spark, [], LABEL_SCHEMA), model)
    assert_passthrough_preserved(filtered)
    assert_rows(filtered.select("doc_id", "text"), [row[:2] for row in clean])


def test_thresholds_are_calibrated_per_language(spark):
    scores_by_lang = {
        "shy": (0.1, 0.305),
        "loud": (0.705, 0.9),
        None: (0.605, 1.0),
        "plain": (0.0, 1.0),
    }
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
        for _ in range(10)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate([*rows, ("rare", 0.1, 1)])]
    scored = make_df(spark, rows, "doc_id bigint, lang string, score double, toxic int")
    expected = [
        ("shy", 0.3),
        ("loud", 0.71),
        (None, 0.61),
        ("plain", 0.5),
        ("rare", 0.5),
    ]
    assert_rows(calibrate_thresholds(scored, scored), expected)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_nothing_is_rejected_without_toxic_examples(spark, labels):
    verdicts = toxicity_verdicts(
        documents(spark, [example(0), "", None]), make_df(spark, labels, LABEL_SCHEMA)
    ).collect()
    assert len(verdicts) == 3 and not any(row.rejected for row in verdicts)


def test_empty_input_returns_no_rows(spark, training):
    assert drop_toxic(documents(spark, []), training[1]).collect() == []
