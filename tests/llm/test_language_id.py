"""Test language mixture estimates on held-out documents and on synthetic languages with known proportions."""

import random

import numpy as np
import pytest

from recordmill.llm import queries
from recordmill.llm.language_id import (
    estimate_shares,
    fit_language_profiles,
    language_mixture,
)
from tests.llm.support import frame, random_text, sample
from tests.support import sample_data_dir

ALPHABETS = {"aa": "aeikmnt", "bb": "aoubdgn", "cc": "аеиклмн"}


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    rows = [
        (lang, random_text(rng, 3000, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for _ in range(2)
    ]
    rows += [rows[0], (None, "unknown"), ("dd", None), ("ee", "1")]
    return fit_language_profiles(frame(spark, rows, "lang text"))


def predict_languages(spark, profiles, texts):
    predictions_df = frame(spark, enumerate(texts)).select(
        "doc_id", language_mixture(profiles).alias("found")
    )
    return [row.found for row in sorted(predictions_df.collect())]


def test_held_out_accuracy_on_sample_data(spark):
    predictions = {
        row.doc_id: row
        for row in queries.document_languages(
            spark, sample_data_dir("sf0.01")
        ).collect()
    }
    held_out_docs = [
        doc for doc in sample("documents") if predictions[doc["doc_id"]].held_out
    ]
    is_correct = [
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out_docs
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.99
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_expectation_maximization_matches_grid_search():
    likelihoods = np.random.default_rng(1).random((200, 2)) ** [3, 6]
    grid = np.linspace(0.001, 0.999, 999)
    best_share = grid[np.log(likelihoods @ [grid, 1 - grid]).sum(axis=0).argmax()]
    shares, _ = estimate_shares(likelihoods, np.array([200]), np.array([[0.1, 0.9]]))
    assert shares[0, 0] == pytest.approx(best_share, abs=0.003)


def test_detects_languages_and_their_shares(spark, profiles):
    rng = random.Random(2)
    mixtures = [
        {"aa": 900},
        {"bb": 700, "aa": 300},
        {"cc": 500, "aa": 300, "bb": 200},
        {"bb": 100_000, "cc": 100},
    ]
    texts = [
        " ".join(
            random_text(rng, word_counts[lang], ALPHABETS[lang])
            for lang in reversed(word_counts)
        )
        for word_counts in mixtures
    ]
    *results, foreign_word_result = predict_languages(
        spark, profiles, [*texts, f"{texts[0]} bud {texts[0]}"]
    )
    for word_counts, result in zip(mixtures, results):
        assert [component.lang for component in result.mixture] == list(
            word_counts
        ) and result.lang == next(iter(word_counts))
        expected_shares = [
            count / sum(word_counts.values()) for count in word_counts.values()
        ]
        assert [component.share for component in result.mixture] == pytest.approx(
            expected_shares, abs=0.03
        )
        assert result.score == pytest.approx(expected_shares[0], abs=0.03)
    assert foreign_word_result.mixture == [("aa", 1.0)]


def test_handles_edge_case_texts_and_empty_profiles(spark, profiles):
    assert profiles.languages == list(ALPHABETS)
    texts_without_letters = [None, "", "1 + 2 🚲", "\N{COMBINING ACUTE ACCENT}"]
    *undetermined, uppercase, lowercase, unseen_script = predict_languages(
        spark, profiles, [*texts_without_letters, "КЛИН!", "клин", "字"]
    )
    assert undetermined == [("und", 0.0, [])] * 4
    assert (
        uppercase == lowercase
        and uppercase.lang == "cc"
        and unseen_script.lang in ALPHABETS
        and unseen_script.score < 0.9
    )
    empty_profiles = fit_language_profiles(frame(spark, [], "lang text"))
    assert predict_languages(spark, empty_profiles, ["words"]) == [("und", 0.0, [])]
    assert predict_languages(spark, profiles, []) == []
