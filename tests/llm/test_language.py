"""Tests for language identification: held-out accuracy, calibration, sparsity and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.ftrl import Ftrl, fit_temperature, softmax
from quayside.llm.language import (
    LanguageSettings,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import make_documents_df, read_sample_rows


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    labelled_df = queries.read_table(
        spark, sample_dir, "documents", "doc_id", "text", "lang"
    )
    return train_language_model(
        labelled_df.filter("doc_id % 2 = 0"), LanguageSettings(max_examples=300)
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = collect_rows(queries.language_id(spark, sample_dir))
    assert sorted(row[0] for row in rows) == sorted(labels)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _, _ in rows
    )
    assert all(0 <= score <= 1 for *_, score in rows)
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        > 0.98
    )


def test_scores_are_calibrated_on_short_held_out_texts(model, sample_dir):
    held_out_rows = [
        row
        for row in read_sample_rows(sample_dir, "documents", "doc_id", "text", "lang")
        if row[0] % 2
    ]
    predictions, scores = zip(
        *(model.predict(text[:20]) for _, text, _ in held_out_rows)
    )
    accuracy = np.mean(
        [predicted == row[2] for predicted, row in zip(predictions, held_out_rows)]
    )
    assert accuracy > 0.9
    assert np.mean(scores) == pytest.approx(accuracy, abs=0.07)


def test_handles_edge_case_rows(spark, model, sample_dir):
    german = next(
        text
        for text, lang in read_sample_rows(sample_dir, "documents", "text", "lang")
        if lang == "de"
    )
    german_with_english_prefix = "the of and " * 50 + german * (200_000 // len(german))
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 …"),
        (4, german_with_english_prefix),
        (None, german),
        (None, german),
    ]
    input_df = make_documents_df(
        spark, [*rows, (5, "漢字だけの文章です")], "score", "lang_pred"
    )
    result_df = identify_languages(input_df, model).filter("doc_id IS DISTINCT FROM 5")
    expected = [(doc_id, "und", 0.0) for doc_id in (1, 2, 3)] + [
        (doc_id, "de", 1.0) for doc_id in (4, None, None)
    ]
    assert_same_rows(
        result_df.select("doc_id", "lang_pred", F.round("score", 1)), expected
    )
    filtered_df = filter_by_language_score(input_df, model).select("doc_id", "score")
    assert_same_rows(filtered_df, [(doc_id, "extra") for doc_id in (4, None, None)])


def test_trains_on_empty_or_minimal_data(spark):
    input_df = make_documents_df(spark, [(1, "abab"), (2, "xyz"), (3, "7")])
    invalid_examples = [("words", None), (None, "fr"), ("123", "fr")]
    for rows, expected in [
        ([], ["und", "und", "und"]),
        ([*invalid_examples, ("ab ab", "aa")], ["aa", "aa", "und"]),
        ([("ab ab", "aa"), ("ab ab", "aa"), ("xyz", "xx")], ["aa", "xx", "und"]),
    ]:
        trained_model = train_language_model(
            make_df(spark, rows, "text string, lang string")
        )
        result_df = identify_languages(input_df, trained_model).select(
            "doc_id", "lang_pred"
        )
        assert_same_rows(result_df, enumerate(expected, start=1))
        assert filter_by_language_score(input_df, trained_model).count() == 2
    assert identify_languages(input_df.limit(0), trained_model).isEmpty()


def test_l1_penalty_zeroes_uninformative_feature_weights():
    rng = np.random.default_rng(1)
    learner = Ftrl(rate=0.5, l1=3.0)
    state = np.zeros((2, 203, 3), np.float32)
    for label in rng.integers(3, size=600):
        learner.learn(
            state,
            np.array([label, rng.integers(3, 203)]),
            np.ones(2, np.float32),
            label,
        )
    weights = learner.weights(state)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert not weights[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = 2 * rng.standard_normal((4000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
