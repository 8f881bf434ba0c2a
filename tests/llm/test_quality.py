"""Test the convolutional quality classifier's gradients, full-text coverage and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from recordmill.llm import convnet, queries
from recordmill.llm.quality import drop_low_quality, fit_quality_model, quality_score
from tests.llm.support import frame, random_text, sample
from tests.support import sample_data_dir, to_sorted_tuples

LABEL_COLUMNS = "doc_id quality"


@pytest.fixture(scope="module")
def labelled():
    """Return synthetic labelled rows: clean text, and low-quality text with symbols between the words."""
    rng = random.Random(1)
    return [
        (
            doc_id,
            random_text(rng, 60).replace(" ", " " if doc_id % 2 else "### "),
            doc_id % 2,
        )
        for doc_id in range(60)
    ]


def fitted(spark, labelled_rows, **options):
    docs_df = frame(spark, [row[:2] for row in labelled_rows])
    return fit_quality_model(
        docs_df,
        frame(spark, [row[::2] for row in labelled_rows], LABEL_COLUMNS),
        steps=60,
        **options,
    )


def test_held_out_accuracy_on_sample_data(spark):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_scores(spark, sample_data_dir("sf0.01")).collect()
    }
    assert len(rows_by_id) == len(sample("documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows_by_id.values()
    )
    held_out_labels = [
        label for label in sample("labels") if rows_by_id[label["doc_id"]].held_out
    ]
    for quality, min_recall in ((0, 0.8), (1, 0.98)):
        predictions = [
            rows_by_id[label["doc_id"]].predicted
            for label in held_out_labels
            if label["quality"] == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions) > 0


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 480, 481, 5000])
def test_chunks_cover_every_filter_window(length):
    text = random_text(random.Random(length), 1000)[:length]
    chunks, offsets = convnet.chunk_texts(pa.array(["before", text, "after"]))
    text_chunks = [
        bytes(chunk).rstrip(b"\xff").decode()
        for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(
            text[start : start + convnet.FILTER_WIDTH] in chunk for chunk in text_chunks
        )
        for start in range(length)
    )


def test_gradients_match_finite_differences():
    texts, labels = pa.array(["plain words", "JUNK!! ###", ""]), np.array(
        [1.0, 0.0, 1.0]
    )
    network = convnet.Network(
        *(weights.astype(np.float64) for weights in convnet.train(texts, labels, 5, 0))
    )

    def compute_loss():
        scores = convnet.predict_probabilities(network, texts)
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for weights, gradient in zip(
        network,
        convnet.compute_gradients(network, convnet.chunk_texts(texts)[0], labels),
    ):
        loss_before = compute_loss()
        perturbation = 1e-8 * np.random.default_rng(0).standard_normal(weights.shape)
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-15
        )


def test_training_sample_is_bounded_and_ignores_order_duplicates_and_invalid_labels(
    spark, labelled
):
    invalid_rows = [
        (None, "no id", 0),
        (100, "no label", None),
        (101, "odd label", 7),
        (102, "too long " * 2000, 0),
    ]
    limits = {"max_documents": 30, "max_bytes": 10_000}
    models = [
        fitted(spark, rows, **limits)
        for rows in (labelled, labelled[::-1] + labelled[:9] + invalid_rows)
    ]
    assert all(map(np.array_equal, *models))
    assert not np.array_equal(
        models[0].filters, fitted(spark, labelled, max_documents=30).filters
    )


def test_scores_edge_case_rows_without_truncating_long_texts(spark, labelled):
    model, (low_quality_text, clean_text) = fitted(spark, [*labelled, (99, None, 1)]), (
        row[1] for row in labelled[:2]
    )
    docs_df = frame(
        spark,
        [
            (1, None),
            (2, ""),
            (3, clean_text * 20 + low_quality_text * 2000),
            (4, clean_text),
            (4, clean_text),
            (None, clean_text),
        ],
    )
    scores = dict(to_sorted_tuples(docs_df.select("doc_id", quality_score(model))))
    assert (
        0 < scores[1] == scores[2] <= 1 and scores[3] < 0.3 < scores[4] == scores[None]
    )
    filtered_df = drop_low_quality(docs_df.filter("length(text) > 0"), model)
    assert filtered_df.columns == docs_df.columns and to_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(None,), (4,), (4,)]


def test_model_trained_without_labels_rejects_no_documents(spark):
    model = fitted(spark, [])
    assert to_sorted_tuples(
        frame(spark, [(1, "any"), (2, None)]).select(quality_score(model))
    ) == [(0.5,), (0.5,)]
    assert drop_low_quality(frame(spark, []), model).isEmpty()
