"""Test the positive-unlabelled (PU) risk and toxicity classifier accuracy on held-out data."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from coverlake.llm import queries
from coverlake.llm.corpus import read_table
from coverlake.llm.pu_learning import (
    Examples,
    logistic_loss,
    non_negative_risk,
    sigmoid_loss,
)
from coverlake.llm.toxicity import Vocabulary, drop_toxic, train_toxicity
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df

# Invented words that stand in for real insults.
INSULTS = ["grumblor", "snarvel", "blütch"]


def generate_synthetic_text(rng, is_toxic):
    words = generate_text(rng, rng.randrange(5, 120)).split()
    words += rng.choices(INSULTS, k=2) if is_toxic else []
    return " ".join(rng.sample(words, len(words)))


def make_labels_df(spark, rows):
    return with_clashing_columns(create_df(spark, rows, "doc_id long, toxic int"))


def one_positive_and_three_unlabelled():
    positive_mask = np.array([True, False, False, False])
    return Examples(
        *np.empty((3, 0)), positive=positive_mask, unlabelled=~positive_mask
    )


@pytest.fixture(scope="module")
def model(spread_spark):
    """Train on a corpus where every fifth document is toxic and a third of those are labelled."""
    rng = random.Random(1)
    rows = [(i, generate_synthetic_text(rng, i % 5 == 0)) for i in range(600)]
    rows += [(600, None), (601, ""), (None, "no id"), *[rows[1]] * 300]
    labels = [
        *((i, 1) for i in range(0, 600, 15)),
        (0, 1),
        (7, None),
        (None, 1),
        (9999, 1),
    ]
    docs_df = make_documents_df(spread_spark, rows)
    return train_toxicity(
        docs_df, make_labels_df(spread_spark, labels), prior=0.2, max_unlabelled=500
    )


def test_risk_corrects_for_class_prior_and_clamps_negative_term_at_zero():
    examples = one_positive_and_three_unlabelled()
    margin = 50.0
    two_flagged_risk, _ = non_negative_risk(
        np.array([1, 1, 1, -1]) * margin, examples, 0.5, sigmoid_loss
    )
    overfit_risk, _ = non_negative_risk(
        np.array([1, -1, -1, -1]) * margin, examples, 0.5, sigmoid_loss
    )
    all_negative_risk, _ = non_negative_risk(
        np.full(4, -margin), examples, 0.5, sigmoid_loss
    )
    assert (two_flagged_risk, overfit_risk, all_negative_risk) == pytest.approx(
        (2 / 3 - 0.5, 0, 0.5)
    )


@pytest.mark.parametrize("loss", [logistic_loss, sigmoid_loss])
@pytest.mark.parametrize("margins", [[0.3, 1.0, -0.5, 0.2], [4.0, -3.0, -2.0, -4.0]])
def test_risk_gradient_matches_finite_differences(loss, margins):
    examples = one_positive_and_three_unlabelled()
    risk, gradient = non_negative_risk(np.array(margins), examples, 0.4, loss)
    perturbed_risks = [
        non_negative_risk(margins + step, examples, 0.4, loss)[0]
        for step in np.eye(4) / 1e6
    ]
    assert (np.array(perturbed_risks) - risk) * 1e6 == pytest.approx(gradient, abs=1e-5)


def test_term_weight_decreases_with_text_length_to_lower_bound():
    texts = (
        f"{INSULTS[0]} {'word ' * length}".encode()
        for length in (5, 100, 1_000, 100_000)
    )
    short, medium, long, longest = (
        Vocabulary(INSULTS).features(text)[1][-1] for text in texts
    )
    assert short > medium > long == longest == 1


def test_classifies_unseen_documents_without_negative_labels(spark, model):
    rng = random.Random(2)
    rows = [(i, generate_synthetic_text(rng, i % 2 == 0)) for i in range(200)]
    retained_rows = drop_toxic(make_documents_df(spark, rows), model).collect()
    assert sorted(row.doc_id for row in retained_rows) == list(range(1, 200, 2))


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = (
        generate_text(random.Random(3), 30_000, vocabulary=10**9)
        .replace("w", "y")
        .replace("x", "z")
    )
    long_text = long_text.replace("é", "è")
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "plain words"),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, (5, f"{long_text} {', '.join(INSULTS * 2).upper()}!")]
    )
    assert_same_rows(
        drop_toxic(docs_df, model), [(*row, *CLASHING_NAMES) for row in clean_rows]
    )


@pytest.mark.parametrize(("rows", "labels"), [([], [(1, 1)]), ([(1, "text")], [])])
def test_score_is_zero_without_positive_training_examples(spark, rows, labels):
    model = train_toxicity(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    )
    assert make_documents_df(spark, [(1, "text")]).select(model.score()).first()[0] == 0


def test_toxicity_scores_query_meets_f1_threshold_on_held_out_documents(
    spark, medium_folder
):
    scores = queries.toxicity_scores(spark, medium_folder).collect()
    labels = {
        row.doc_id: row.toxic
        for row in read_table(spark, medium_folder, "labels").collect()
    }
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.7
