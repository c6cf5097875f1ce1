"""Tests for compression-based language identification."""

import numpy as np
import pytest

from tests.llm.support import SYLLABLES, prose, read_parquet_rows, table
from tillwatch.llm import queries
from tillwatch.llm.language import fit_dictionaries, identify_languages

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (prose(seed, language=language), language)
        for language in SYLLABLES
        for seed in range(60)
    ]
    return fit_dictionaries(
        table(
            spark,
            [*rows, (None, "aa"), ("123", "digits"), (prose(1), None)],
            LABELLED_SCHEMA,
        )
    )


def predict_languages(spark, dictionaries, *texts):
    docs = table(
        spark,
        [(text, "wrong", "old") for text in texts],
        f"{LABELLED_SCHEMA}, score string",
    )
    return identify_languages(docs, dictionaries).collect()


def test_identifies_unseen_text_regardless_of_length_and_case(spark, dictionaries):
    cases = [
        (prose(999, num_words, language), language)
        for language in SYLLABLES
        for num_words in (8, 100, 30_000)
    ]
    cases += [(text.upper(), language) for text, language in cases]
    predictions = predict_languages(spark, dictionaries, *[text for text, _ in cases])
    assert list(dictionaries) == list(SYLLABLES)
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (language, False) for _, language in cases
    ]
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_prediction_uses_full_text(spark, dictionaries):
    (prediction,) = predict_languages(
        spark, dictionaries, f"{prose(999, 3000, 'aa')} {prose(999, 20_000, 'bb')}"
    )
    assert prediction.lang_pred == "bb"


def test_tie_is_rejected_and_predicts_first_language(spark, dictionaries):
    (prediction,) = predict_languages(
        spark, dictionaries, "これは辞書のない言語で書かれた文です"
    )
    assert (
        prediction.lang_pred,
        prediction.score,
        prediction.margin,
        prediction.rejected,
    ) == ("aa", pytest.approx(1 / 3), 0, True)


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    predictions = predict_languages(
        spark, dictionaries, None, "", "12 + 3 😀"
    ) + predict_languages(spark, {}, prose(1))
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions] == [
        ("und", 0, True)
    ] * 4


def test_dictionary_is_bounded_and_ignores_duplicate_texts(spark):
    distinct_rows = [(prose(seed), "aa") for seed in range(200)]
    fitted = fit_dictionaries(table(spark, distinct_rows, LABELLED_SCHEMA), excerpts=20)
    assert fitted == fit_dictionaries(
        table(spark, distinct_rows[:1] * 500 + distinct_rows[::-1], LABELLED_SCHEMA),
        excerpts=20,
    )
    assert 4000 < len(fitted["aa"]) < 6000


def test_fit_and_predict_on_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    assert identify_languages(empty_df, fit_dictionaries(empty_df)).collect() == []


def test_predictions_are_accurate_on_held_out_documents(spark, sample_book):
    language_by_id = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(sample_book, "documents")
    }
    held_out = (
        queries.language_predictions(spark, sample_book).filter("held_out").collect()
    )
    assert (
        np.mean([row.lang_pred == language_by_id[row.doc_id] for row in held_out])
        >= 0.97
    )
    assert np.mean([row.rejected for row in held_out]) <= 0.03
