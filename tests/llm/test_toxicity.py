import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from tillcast.llm.factorization import FactorizationMachine
from tillcast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_labeled_comments(count: int, seed: int) -> list[tuple[str, int]]:
    """Generate synthetic comments where each adjective is toxic for only one of two fictional groups."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        adjective = rng.randrange(2)
        group = rng.randrange(2)
        words = [
            random_text(rng, 8, 60),
            ("Slimy", "rusty")[adjective],
            random_text(rng, 8, 60),
        ]
        text = " ".join([*words, ("gnomes!", "(robots)")[group]])
        rows.append((text, int(adjective == group)))
    return rows


def fit_test_model(rows, **options):
    docs_df = create_documents_df(
        (doc_id, text) for doc_id, (text, _) in enumerate(rows)
    )
    labels_df = create_df(
        [(doc_id, label) for doc_id, (_, label) in enumerate(rows)], LABELS_SCHEMA
    )
    return fit_toxicity(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(labels_df),
        **options,
    )


@pytest.fixture(scope="module")
def model():
    return fit_test_model(generate_labeled_comments(1200, seed=1))


def accuracy(model, rows) -> float:
    texts, labels = zip(*rows)
    return np.mean((model.score_texts(pa.array(texts)) >= 0.5) == labels)


def test_learns_term_interactions_that_linear_model_misses(model):
    holdout_rows = generate_labeled_comments(400, seed=2)
    assert accuracy(model, holdout_rows) > 0.97
    assert (
        accuracy(
            fit_test_model(generate_labeled_comments(1200, seed=1), rank=0),
            holdout_rows,
        )
        < 0.8
    )


def test_detects_interaction_between_distant_terms_in_long_text(model):
    filler = random_text(random.Random(0), 300_000, 10**6).replace("w", "v")
    texts = [f"slimy {filler} gnomes", f"slimy {filler} robots"]
    toxic_score, clean_score = model.score_texts(pa.array(texts))
    assert toxic_score > 0.7 and clean_score < 0.3


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(features=6, rank=3)
    for values in fm.parameters.values():
        values[:] = rng.normal(0, 0.5, values.shape)
    bias, weights, factors = fm.parameters.values()
    feature_sets = [[0, 2, 5], [], [1], [0, 1, 3, 4]]
    labels = np.array([1, 0, 0, 1])
    examples = np.array([len(s) for s in feature_sets]), np.array(sum(feature_sets, []))
    interactions = [
        sum(factors[:, i] @ factors[:, j] for i in s for j in s if i < j)
        for s in feature_sets
    ]
    logits = bias + [weights[s].sum() for s in feature_sets] + interactions
    assert fm.probabilities(*examples) == pytest.approx(1 / (1 + np.exp(-logits)))

    def loss():
        return -np.log(np.abs(1 - labels - fm.probabilities(*examples))).mean()

    for name, gradient in fm.gradients(*examples, labels).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        loss_before = loss()
        fm.parameters[name] += perturbation
        assert loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_scores_edge_case_rows_and_gives_duplicate_texts_equal_scores(model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "rusty robots"),
        (9, "slimy robots"),
        (9, "slimy robots"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(create_documents_df(rows), "score", "predicted"), model
    )
    assert_conflicting_columns_preserved(scored_df)
    scores = {(row.text or "", row.score) for row in scored_df.collect()}
    assert len(scores) == len(rows) - 2 and all(0 <= score <= 1 for _, score in scores)
    non_toxic_df = scored_df.filter("predicted = 0").select("doc_id", "text")
    assert_rows_equal(drop_toxic(create_documents_df(rows), model), non_toxic_df)
    assert {row.text for row in non_toxic_df.collect()} & {
        "rusty robots",
        "slimy robots",
    } == {rows[-1][1]}
    assert score_toxicity(create_documents_df([]), model).collect() == []


def test_max_examples_limits_training_set_size(monkeypatch):
    fit_calls = []
    monkeypatch.setattr(
        FactorizationMachine, "fit", lambda _, lengths, *args: fit_calls.append(lengths)
    )
    fit_test_model(generate_labeled_comments(200, seed=3), max_examples=50)
    fit_toxicity(
        create_documents_df([(1, "same")] * 9),
        create_df([(1, 1)] * 2, LABELS_SCHEMA),
        max_examples=4,
    )
    assert list(map(len, fit_calls)) == [50, 4]


@pytest.mark.parametrize(
    ("rows", "base_score"),
    [([], 0.1), ([("a", None)], 0.1), ([(None, 0), ("", 0), ("a", 0)], 0.025)],
)
def test_returns_base_score_when_a_class_is_missing(rows, base_score):
    assert fit_test_model(rows).score_texts(pa.array(["", "a b"])) == pytest.approx(
        base_score, abs=0.001
    )
