"""A weakly supervised quality classifier that needs no ground-truth labels.

Heuristic labeling functions vote on every document, and Spark counts the distinct vote patterns.
Expectation-maximization estimates each function's accuracy from these counts. The resulting
probabilistic labels train a linear classifier over hashed features, which can also score texts on
which the labeling functions abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.arrays import to_list_array, hash_combine, flatten
from linkrank.llm.batches import map_texts, with_struct_fields
from linkrank.llm.logistic import SparseRows, fit_logistic, sigmoid
from linkrank.llm.tables import read_model, write_model
from linkrank.llm.weak_labels import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    apply_labeling_functions,
    find_repeated_words,
    get_gap_widths,
    is_uppercase,
)
from linkrank.llm.words import TokenizedTexts

FEATURE_BITS = 16

MAX_LABELING_FUNCTIONS = 12
"""Limits the number of vote patterns, which is ``3 ** n`` for n labeling functions."""

# Added to every text's word count so that a few words cannot move a score far from the bias.
_SCORE_SMOOTHING_WORDS = 12


def extract_hashed_features(words: TokenizedTexts) -> SparseRows:
    """Return the square roots of each text's hashed feature frequencies.

    Each word yields two features: its shape and its context. Only words of up to three bytes are
    distinguished by spelling, so the classifier learns writing style rather than topic.
    """
    lengths = words.ends - words.starts
    gaps = np.minimum(get_gap_widths(words), 4)
    ends_uppercase = is_uppercase(words.data[words.ends - 1])
    word_keys = np.where(
        lengths <= 3, words.hashes(), np.minimum(lengths, 16).astype(np.uint64)
    )
    shape_hashes = hash_combine(
        word_keys, is_uppercase(words.data[words.starts]), ends_uppercase
    )
    gap_prefix = words.data[words.ends], words.data[words.ends + (gaps > 1)]
    context_hashes = hash_combine(
        *gap_prefix,
        gaps,
        ends_uppercase,
        find_repeated_words(words, 1),
        find_repeated_words(words, 2),
    )
    buckets = (np.stack((shape_hashes, context_hashes)) >> (64 - FEATURE_BITS)).astype(
        np.int64
    )
    keys, counts = np.unique(
        (words.owners() << FEATURE_BITS) | buckets, return_counts=True
    )
    rows, columns = np.divmod(keys, 1 << FEATURE_BITS)
    frequencies = counts / (words.counts[rows] + _SCORE_SMOOTHING_WORDS)
    return SparseRows(len(words.counts), rows, columns, np.sqrt(frequencies))


@dataclass(frozen=True)
class QualityModel:
    """A label model, plus the weights and bias of the classifier trained on its labels."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later corpora can be scored consistently."""
        write_model(
            spark,
            path,
            shares=self.label_model.shares.tolist(),
            objections=self.label_model.objections.tolist(),
            weights=self.weights.tolist(),
            bias=self.bias,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model."""
        params = read_model(spark, path)
        label_model = LabelModel(np.array(params.shares), np.array(params.objections))
        return cls(label_model, np.array(params.weights), params.bias)

    def score(self, texts: pa.Array) -> dict:
        """Compute the output column of :func:`score_quality` for a batch of texts."""
        words = TokenizedTexts(texts)
        scores = sigmoid(extract_hashed_features(words).times(self.weights) + self.bias)
        return {"score": np.where(words.counts > 0, scores, 0.0)}


def _compute_votes(labellers: Sequence[LabelingFunction], texts: pa.Array) -> dict:
    return {"votes": list(apply_labeling_functions(labellers, TokenizedTexts(texts)))}


def _count_vote_patterns(
    texts: DataFrame, labellers: Sequence[LabelingFunction]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns across ``texts`` and the count of each."""
    votes_struct = map_texts(
        texts.sparkSession,
        partial(_compute_votes, labellers),
        "votes ARRAY<TINYINT>",
        "text",
    )
    patterns = (
        texts.select(votes_struct["votes"].alias("votes"))
        .groupBy("votes")
        .count()
        .toArrow()
    )
    votes = flatten(patterns["votes"])[0].reshape(-1, len(labellers))
    order = np.lexsort(votes.T)
    return votes[order], patterns["count"].to_numpy()[order]


def _build_training_examples(
    labellers: Sequence[LabelingFunction], label_model: LabelModel, texts: pa.Array
) -> dict:
    """Return each text's features and posterior label. The label is null if it has no words."""
    words = TokenizedTexts(texts)
    votes = apply_labeling_functions(labellers, words)
    features = extract_hashed_features(words)
    return {
        "label": pa.array(label_model.posterior(votes), mask=words.counts == 0),
        "buckets": to_list_array(features.columns, features.rows, len(texts)),
        "amounts": to_list_array(
            features.values.astype(np.float32), features.rows, len(texts)
        ),
    }


def fit_quality(
    documents: DataFrame,
    *,
    labellers: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_training_rows: int = 8000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit the label model on all documents, then train the classifier on its weak labels.

    A text on which all labeling functions abstain gets the prior probability of being good. Null
    texts and texts with no words do not contribute to training. Empty input yields a model that
    accepts every text with at least one word.

    Args:
        max_training_rows: The maximum number of weakly labeled rows used to train the classifier,
            sampled by a hash of their ID and text.
    """
    if not 0 < len(labellers) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"between 1 and {MAX_LABELING_FUNCTIONS} labellers are needed")
    texts = documents.select(
        F.xxhash64(id_column, text_column).alias("lot"),
        F.col(text_column).alias("text"),
    )
    votes, counts = _count_vote_patterns(texts, labellers)
    label_model = LabelModel.assumed(labellers).fit(votes, counts)

    sampled_df = texts.filter(
        F.pmod("lot", F.lit(max(int(counts.sum()), 1))) < max_training_rows
    )
    schema = "label DOUBLE, buckets ARRAY<INT>, amounts ARRAY<FLOAT>"
    build_examples = partial(_build_training_examples, labellers, label_model)
    examples_df = with_struct_fields(
        sampled_df, map_texts(texts.sparkSession, build_examples, schema, "text")
    )
    training_table = (
        examples_df.drop("text")
        .orderBy("lot")
        .limit(max_training_rows)
        .toArrow()
        .drop_null()
    )

    (buckets, rows), (values, _) = flatten(training_table["buckets"]), flatten(
        training_table["amounts"]
    )
    features = SparseRows(len(training_table), rows, buckets, values).with_column(
        1 << FEATURE_BITS, 1.0
    )
    # The bias has a positive prior, which favors accepting a text, and a stronger L2 penalty than
    # the weights, whose prior is 0.
    prior, l2_penalty = np.repeat(
        [[0.0, 2.0], [0.1, 3.0]], [1 << FEATURE_BITS, 1], axis=1
    )
    weights = fit_logistic(
        features, training_table["label"].to_numpy(), prior, l2_penalty
    )
    return QualityModel(label_model, weights[:-1], weights[-1])


def _score_texts(documents: DataFrame, model: QualityModel, text_column: str) -> Column:
    return map_texts(documents.sparkSession, model.score, "score DOUBLE", text_column)


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is ordinary prose rather than junk.

    Each row is scored independently on its full text, without a shuffle, so duplicate rows get the
    same score and empty input gives empty output. Null texts and texts with no words score 0. An
    existing ``score`` column is overwritten.
    """
    return with_struct_fields(documents, _score_texts(documents, model, text_column))


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that :func:`score_quality` scores at least ``threshold``, preserving the schema."""
    return documents.filter(
        _score_texts(documents, model, text_column)["score"] >= threshold
    )
