import pytest

from tests.llm.corpus import (
    SYLLABLES,
    assert_passthrough_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wakeline.llm.language_id import identify_language, train_dictionaries


def make_examples(doc_ids, num_words):
    return [
        (doc_id, generate_text(doc_id, num_words, lang), lang)
        for lang in SYLLABLES
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [
        (1, None, "dd"),
        (2, "12 + 34", "ee"),
        (3, generate_text(0, 500, "bb"), None),
    ]
    return documents(spark, make_examples(range(40), 150) + invalid_rows)


@pytest.fixture(scope="module")
def dictionaries(training):
    return train_dictionaries(with_conflicting_columns(training))


def run_language_id(spark, texts, dictionaries):
    return (
        identify_language(documents(spark, texts), dictionaries)
        .orderBy("doc_id")
        .collect()
    )


def test_unseen_texts_are_identified_and_accepted(spark, dictionaries):
    rows = run_language_id(spark, make_examples(range(100, 140), 15), dictionaries)
    assert set(dictionaries) == set(SYLLABLES)
    assert all(
        row.lang == row.lang_pred == row.lang_accepted and 0.9 < row.score <= 1
        for row in rows
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning(training):
    small_dictionaries = train_dictionaries(training, model_bytes=50_000)
    assert (
        set(small_dictionaries) == set(SYLLABLES)
        and 20_000 < sum(map(len, small_dictionaries.values())) <= 50_000
    )
    assert small_dictionaries == train_dictionaries(
        training.union(training).repartition(5), model_bytes=50_000
    )


def test_learns_language_from_single_long_text(spark):
    trained_dictionaries = train_dictionaries(
        documents(spark, make_examples([1], 30_000)), dictionary_bytes=20_000
    )
    assert [
        row.lang_pred
        for row in run_language_id(
            spark, [generate_text(2, 30, "cc")], trained_dictionaries
        )
    ] == ["cc"]


def test_handles_edge_case_texts(spark, dictionaries):
    noisy_uppercase = generate_text(1, 30, "cc").upper().replace(" ", "!! 7 ")
    long_text = f"{generate_text(2, 5000, 'aa')} {generate_text(3, 60_000, 'bb')}"
    rows = run_language_id(
        spark,
        [None, "", "12 - 3 ...", noisy_uppercase, long_text, noisy_uppercase],
        dictionaries,
    )
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "cc", "bb", "cc"]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[3].score == rows[
        5
    ].score


def test_low_margin_predictions_are_returned_but_not_accepted(spark, dictionaries):
    (unknown_lang_row,) = run_language_id(
        spark, ["αυτό το κείμενο δεν μοιάζει με κανένα λεξικό"], dictionaries
    )
    assert (
        unknown_lang_row.lang_pred in SYLLABLES
        and unknown_lang_row.lang_accepted == "und"
    )
    (tied_row,) = run_language_id(
        spark,
        [generate_text(1, 50)],
        {"two": dictionaries["aa"], "one": dictionaries["aa"]},
    )
    assert (
        tied_row.lang_pred,
        tied_row.score,
        tied_row.margin,
        tied_row.lang_accepted,
    ) == ("one", 0.5, 0, "und")


def test_handles_empty_inputs_and_conflicting_columns(spark, dictionaries):
    assert (
        train_dictionaries(documents(spark, [])) == {}
        and run_language_id(spark, [], dictionaries) == []
    )
    assert [
        (row.lang_pred, row.score) for row in run_language_id(spark, ["text"], {})
    ] == [("und", 0)]
    assert run_language_id(spark, ["text"], {"aa": b" a "})[0].lang_accepted == "aa"
    docs = with_conflicting_columns(
        documents(spark, [generate_text(1, 30)]),
        "score",
        "margin",
        "lang_pred",
        "lang_accepted",
    )
    assert_passthrough_preserved(result_df := identify_language(docs, dictionaries))
    assert result_df.first().lang_accepted == "aa"
