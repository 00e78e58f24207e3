import numpy as np
import pytest

from linkrank.llm import queries
from linkrank.llm.quality import drop_low_quality, fit_quality, score_quality
from linkrank.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelingFunction,
    LabelModel,
    letter_share,
)
from tests.llm.support import (
    column,
    connect_corpus_database,
    document_table,
    generate_prose,
    with_conflicting_columns,
)


def generate_corrupted_text(seed):
    """Generate synthetic prose, deliberately corrupted with symbols, uppercasing or repetition."""
    words = generate_prose(seed).split()
    variants = (
        [f"{w} <<>>" for w in words],
        [w.upper() for w in words],
        [f"{w} " * 6 for w in words],
    )
    return " ".join(variants[seed % 3])


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(
        document_table(
            spark,
            [
                generate_corrupted_text(n) if n % 5 == 0 else generate_prose(n)
                for n in range(300)
            ],
        )
    )


def test_expectation_maximisation_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    bad_vote_probs = np.array([[0.02, 0.05, 0.1, 0.3, 0.5], [0.95, 0.9, 0.7, 0.8, 0.5]])
    is_low_quality = rng.random(50_000) < 0.3
    votes = np.where(
        rng.random((50_000, 5)) < bad_vote_probs[is_low_quality.astype(int)], BAD, GOOD
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    initial_model = LabelModel.assumed(
        [LabelingFunction("junk", letter_share, 1, 0)] * 5
    )
    fitted_model = initial_model.fit(*np.unique(votes, axis=0, return_counts=True))
    assert fitted_model.objections == pytest.approx(bad_vote_probs, abs=0.02)
    assert fitted_model.shares == pytest.approx([0.7, 0.3], abs=0.01)
    model_accuracy = np.mean((fitted_model.posterior(votes) < 0.5) == is_low_quality)
    assert model_accuracy > np.mean((votes.sum(axis=1) < 0) == is_low_quality) + 0.03


def test_scorer_separates_unseen_corrupted_text_from_prose(spark, model):
    texts = [generate_corrupted_text(n) for n in range(1000, 1012)] + [
        generate_prose(n, n - 999) for n in range(1000, 1040)
    ]
    scores = column(score_quality(document_table(spark, texts), model), "score")
    assert [score >= 0.5 for score in scores] == [False] * 12 + [True] * 40


def test_keeps_all_rows_of_clean_corpus(spark):
    clean_df = document_table(spark, [generate_prose(n, 1 + n) for n in range(200)])
    assert (
        drop_low_quality(clean_df, fit_quality(clean_df, max_training_rows=50)).count()
        == 200
    )


def test_scoring_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "...",
        generate_prose(1) + generate_corrupted_text(3) * 2000,
        generate_prose(0, 400_000),
        generate_prose(1),
        generate_prose(1),
    ]
    df = with_conflicting_columns(document_table(spark, texts), "score", "lot", "votes")
    scores = column(score_quality(df, model), "score")
    assert (
        scores[:3] == [0, 0, 0]
        and scores[3] < 0.5 < scores[4]
        and scores[5] == scores[6]
    )
    assert column(drop_low_quality(df, fit_quality(df)), "score") == ["mine"] * 3


def test_model_fitted_on_empty_input_keeps_text_with_words(spark):
    empty_df = document_table(spark, [])
    default_model = fit_quality(empty_df)
    assert score_quality(empty_df, default_model).count() == 0
    assert column(
        drop_low_quality(document_table(spark, ["word", None]), default_model), "text"
    ) == ["word"]


def test_predictions_match_unseen_ground_truth_labels(spark, medium_data):
    true_labels = (
        connect_corpus_database(medium_data)
        .sql("SELECT doc_id, quality FROM labels")
        .fetchall()
    )
    predictions = dict(
        queries.quality_scores(spark, medium_data).drop("score").collect()
    )
    assert (
        np.mean([predictions[doc_id] == quality for doc_id, quality in true_labels])
        > 0.99
    )
