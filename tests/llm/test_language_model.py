"""Test the class-based language model against reference counts, and exchange clustering on a synthetic grammar."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from recordmill.llm import expected_sql, queries
from recordmill.llm.language_model import fit_class_model, score_texts
from recordmill.llm.word_classes import run_exchange_clustering
from tests.llm.support import frame, random_text, split_words
from tests.support import (
    assert_same_rows,
    run_sql,
    sample_data_dir,
    settings,
    to_sorted_tuples,
)

PARTS_OF_SPEECH = [
    [f"{index}{suffix}" for index in range(12)] for suffix in ("-the", "-noun", "-verb")
]


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(1)
    sentences = [
        " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * 4) for _ in range(300)
    ]
    return [*sentences, sentences[0], None, "", random_text(rng, 40)]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return fit_class_model(
        frame(spark, enumerate(training_texts)),
        num_classes=5,
        core_words=24,
        max_words=33,
    )


def get_token_classes(model, tokens):
    return model.classes[model.lexicon.units(pa.array(tokens))].tolist()


def test_sample_matches_sql_and_class_model_outperforms_unigram_on_held_out_texts(
    spark,
):
    data_dir = sample_data_dir("sf0.01")
    scores = queries.language_model_scores(spark, data_dir).toArrow()
    assert_same_rows(
        scores.drop(["score", "perplexity"]),
        run_sql(expected_sql.UNIGRAM_SCORES, data_dir),
    )
    held_out_totals = scores.to_pandas().query("held_out").sum()
    assert (
        0
        > held_out_totals["score"] / held_out_totals["n_tokens"]
        > held_out_totals["base_score"] / held_out_totals["n_tokens"] + 0.2
    )


def test_exchange_clustering_converges_to_local_optimum():
    bigrams = np.random.default_rng(1).poisson(3, (12, 12)) ** 2
    bigrams += bigrams.T

    def log_likelihood(classes):
        counts = np.eye(4)[classes].T @ bigrams @ np.eye(4)[classes]
        return sum(n * math.log(n) for n in counts.flat if n) - 2 * sum(
            n * math.log(n) for n in counts.sum(1) if n
        )

    initial_classes = np.array([0] + [1, 2, 3] * 3 + [1, 1])
    classes, _ = run_exchange_clustering(bigrams, initial_classes, 4, range(1, 12))
    assert log_likelihood(classes) > log_likelihood(initial_classes)
    for word in range(1, 12):
        for candidate_class in (1, 2, 3):
            assert (
                log_likelihood(
                    np.where(np.arange(12) == word, candidate_class, classes)
                )
                <= log_likelihood(classes) + 1e-3
            )


def test_clustering_recovers_parts_of_speech_for_core_and_non_core_words(model):
    class_sets = [set(get_token_classes(model, words)) for words in PARTS_OF_SPEECH]
    assert [len(classes) for classes in class_sets] == [1, 1, 1] and len(
        set.union(*class_sets)
    ) == 3


def test_scores_match_reference_on_edge_case_rows(spark, model, training_texts):
    tokenized_texts = [[*split_words(text), ""] for text in training_texts]
    token_counts = Counter(token for tokens in tokenized_texts for token in tokens)
    bigrams = Counter(
        pair
        for tokens in tokenized_texts
        for pair in pairwise(get_token_classes(model, ["", *tokens]))
    )
    class_sizes = Counter(dict.fromkeys(range(5), 1))
    for word_class, count in zip(
        get_token_classes(model, list(token_counts)), token_counts.values()
    ):
        class_sizes[word_class] += count + 1

    def compute_expected(text):
        tokens, score = [*split_words(text), ""], 0
        for token, (previous_class, current_class) in zip(
            tokens, pairwise(get_token_classes(model, ["", *tokens]))
        ):
            transition_prob = (bigrams[previous_class, current_class] + 1) / sum(
                bigrams[previous_class, next_class] + 1 for next_class in range(5)
            )
            score += math.log10(
                transition_prob * (token_counts[token] + 1) / class_sizes[current_class]
            )
        return (
            len(tokens),
            sum(token in token_counts for token in tokens),
            pytest.approx(score),
        )

    sentence = training_texts[0]
    texts = [
        None,
        "",
        " \t",
        sentence.upper(),
        " ".join(sentence.split()[::-1]),
        training_texts[-1],
        "É 🚲 x " * 50_000,
    ]
    rows = [(None, sentence), *enumerate(texts), (6, texts[6])]
    scores = to_sorted_tuples(
        score_texts(frame(spark, rows), model),
        "doc_id",
        "n_tokens",
        "n_known",
        "score",
        "perplexity",
    )
    assert [row[:4] for row in scores] == [
        (doc_id, *compute_expected(text)) for doc_id, text in rows
    ]
    assert scores[4][-1] < 15 and scores[5][-1] > 1000


def test_words_frequent_only_in_scored_texts_do_not_cause_skew(
    spark, model, training_texts, events
):
    rare_word = training_texts[-1].split()[0]
    docs_df = frame(
        spark, [(doc_id, f"{rare_word} unheard-of " * 100) for doc_id in range(300)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert set(
            to_sorted_tuples(score_texts(docs_df, model), "n_tokens", "n_known")
        ) == {(201, 101)}
    assert 0 < events.largest_task_input() < 3000


def test_handles_empty_input(spark):
    untrained_model = fit_class_model(frame(spark, []), num_classes=4)
    assert score_texts(frame(spark, []), untrained_model).isEmpty()
    [result] = score_texts(frame(spark, [(1, "two words")]), untrained_model).collect()
    assert (result.n_tokens, result.n_known, result.base_score, result.perplexity) == (
        3,
        0,
        0,
        pytest.approx(4),
    )
