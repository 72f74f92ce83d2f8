"""Tests for language identification on synthetic languages and held-out sample documents."""

import random
from collections import Counter

import numpy as np
import pytest

from brewflow.llm import plans
from brewflow.llm.language_id import fit_languages, identify_languages
from tests.helpers import assert_rows_equal
from tests.llm.corpora import index_by_doc_id, documents, generate_random_text

# The language "two" is written in two scripts.
ALPHABETS = [("one", "abcdefg"), ("two", "stuvwxy"), ("two", "абвгдеж")]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (i, generate_random_text(rng, 20 + i, alphabet), lang)
        for i, (lang, alphabet) in enumerate(ALPHABETS * 40)
    ]
    invalid_rows = [
        (None, "abc", "three"),
        (500, None, "three"),
        (501, "123", "three"),
        (502, "abc", None),
    ]
    return fit_languages(
        documents(spark, rows + rows[:5] + invalid_rows), sample_per_language=60
    )


def test_fits_multiple_unit_norm_centroids_per_language(model):
    assert Counter(model.languages).keys() == {"one", "two"}
    assert 2 <= Counter(model.languages)["two"] <= 4
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_predicts_nearest_language_and_rejects_unknown_languages(spark, model):
    rng = random.Random(1)
    texts = {
        i: generate_random_text(rng, 100, alphabet)
        for i, (_, alphabet) in enumerate(ALPHABETS)
    }
    texts[3] = (
        generate_random_text(rng, 30, "stuvwxy")
        + generate_random_text(rng, 100_000, "abcdefg")
    ).upper()
    texts[4] = generate_random_text(rng, 100, "αβγδεζη")
    predictions = index_by_doc_id(
        identify_languages(documents(spark, texts), model),
        "lang_pred",
        "rejected",
        "score",
    )
    assert [predictions[i][:2] for i in range(4)] == [
        ("one", False),
        ("two", False),
        ("two", False),
        ("one", False),
    ]
    assert predictions[4][0] in model.languages and predictions[4][1]
    assert all(0 <= score <= 1 for *_, score in predictions.values())


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, None), (1, ""), (1, ""), (2, "12 + ½ 😀 ́")]
    predictions_df = identify_languages(documents(spark, rows), model).select(
        "lang_pred", "score", "rejected", "size"
    )
    assert_rows_equal(predictions_df, [("und", 0.0, True, "extra")] * 4)
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "language"), [([], "und"), ([(1, "same", "b"), (2, "same", "a")], "a")]
)
def test_handles_empty_training_data_and_tied_scores(spark, rows, language):
    fitted_model = fit_languages(documents(spark, rows))
    assert index_by_doc_id(
        identify_languages(documents(spark, {7: "same"}), fitted_model), "lang_pred"
    ) == {7: (language,)}


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predictions_df = plans.language_id(spark, data_dir).join(
        plans.read_documents(spark, data_dir), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
