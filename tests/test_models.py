"""Tests for the models on held-out data and on graphs with insufficient training data."""

import logging

import pytest

from linkrank.models import classifier
from linkrank.sources.tables import read_table
from tests import brute_force
from tests.support import table


def held_out_auc(scores, labels):
    positive_scores, negative_scores = (
        [scores[key] for key, label in labels if label is target]
        for target in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 50
    return brute_force.area_under_roc(positive_scores, negative_scores)


def test_auc_gives_half_credit_for_tied_scores(spark):
    rows = [(0.1, False), (0.5, False), (0.5, True), (0.9, True)]
    labeled_df = table(spark, rows, "score DOUBLE, label BOOLEAN")
    assert classifier.area_under_roc(labeled_df, "score") == 3.5 / 4
    assert classifier.area_under_roc(labeled_df.filter("label"), "score") is None
