"""Tests for the GRU gradients and for toxicity classification of unseen texts."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import gru, queries, toxicity
from ordermill.llm.corpus import read_table
from ordermill.llm.toxicity import score_toxicity, train_toxicity
from ordermill.llm.toxicity_model import ToxicityScorer, TrainingConfig, fit
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
    table,
    words,
)

SHORT_TRAINING_SETTINGS = TrainingConfig(steps=60)


def generate_toxic_text(rng: Random, length: int) -> str:
    """Generate a text containing synthetic toxic words that share a prefix."""
    tokens = words(rng, length) + [f"grumph{word}" for word in words(rng, 3)]
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model():
    rng = Random(1)
    texts = [generate_toxic_text(rng, 60) for _ in range(30)] + [
        generate_text(rng, 60) for _ in range(120)
    ]
    return fit(pa.array(texts), np.arange(150) < 30, SHORT_TRAINING_SETTINGS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {name: w.astype(float) for name, w in gru.init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 4, 3))
    logit_grads = rng.normal(size=4)
    mask = np.array(
        [[1, 1, 1, 1, 1], [1, 1, 0, 0, 0], [0, 0, 0, 1, 1], [0, 0, 1, 0, 0]], bool
    ).T
    weight_grads, input_grads = gru.ForwardPass(weights, inputs, mask).gradients(
        logit_grads
    )
    for values, analytic_grads in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    gru.ForwardPass(weights, inputs, mask).logits @ logit_grads
                )
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                analytic_grads[index], abs=1e-6
            )


def test_detects_unseen_toxic_words_from_character_features(model):
    rng = Random(2)
    texts = [generate_toxic_text(rng, 60) for _ in range(20)] + [
        generate_text(rng, 60) for _ in range(20)
    ]
    scores = ToxicityScorer(model).scores(pa.array(texts))
    assert (scores >= 0.5).tolist() == [True] * 20 + [False] * 20

    small_cache_scorer = ToxicityScorer(model)
    small_cache_scorer.lexicon.capacity = 500
    unbatched_scores = [
        small_cache_scorer.scores(pa.array([text]))[0] for text in texts
    ]
    assert unbatched_scores == pytest.approx(scores, abs=1e-4)


def test_scores_every_window_of_long_text(spark, model):
    rng = Random(3)
    long_text = generate_text(rng, 400_000)
    texts = [long_text, f"{long_text} {generate_toxic_text(rng, 10)}", *EDGE_CASE_TEXTS]
    rows = collect_by_doc_id(score_toxicity(table(spark, texts), model).drop("text"))
    assert [rows[n].predicted for n in range(len(texts))] == [0, 1] + [0] * len(
        EDGE_CASE_TEXTS
    )
    assert [rows[n].score for n in range(2, 6)] == [0] * 4


def test_training_sample_is_bounded_and_skips_invalid_labels(spark, monkeypatch):
    def fake_fit(texts, labels, *_):
        return dict(zip(texts.to_pylist(), labels))

    monkeypatch.setattr(toxicity, "fit", fake_fit)
    docs_df = table(
        spark,
        [*((n, f"text {n:03}") for n in range(100)), (None, "no id"), (100, None)],
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 1),
        (2, 0),
        (3, 0),
        (3, 0),
        (100, 0),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(edge_case_labels, "doc_id long, toxic int")
    assert train_toxicity(docs_df, labels_df) == {
        "text 002": True,
        "text 003": False,
        "": False,
    }

    labels_df = spark.range(100).selectExpr("id AS doc_id", "id % 2 AS toxic")
    for sample_limit in ({"max_sample_docs": 30}, {"max_sample_chars": 30 * 8}):
        assert (
            sorted(train_toxicity(docs_df, labels_df, **sample_limit).values())
            == [False] * 20 + [True] * 10
        )


@pytest.mark.parametrize("labels", [[], [False] * 3, [True] * 3])
def test_single_class_training_gives_constant_predictions(labels):
    texts = pa.array([f"text {n}" for n in range(len(labels))], pa.string())
    scores = ToxicityScorer(fit(texts, np.array(labels, bool))).scores(
        pa.array(["a", "b " * 5000])
    )
    assert (scores >= 0.5).tolist() == [any(labels)] * 2


def test_held_out_auc_and_accuracy_exceed_threshold(spark, medium_source):
    labels_df = read_table(spark, medium_source, "labels")
    rows = (
        queries.toxicity(spark, medium_source)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    toxic_scores, clean_scores = (
        [row.score for row in rows if row.toxic == label] for label in (1, 0)
    )
    assert np.mean(np.greater.outer(toxic_scores, clean_scores)) > 0.95
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.95
