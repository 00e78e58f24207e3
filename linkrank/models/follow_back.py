"""Predicting which new follows will be reciprocated."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.models import classifier
from linkrank.operators.activity import FOLLOW_BACK_WINDOW, find_first_follow_backs
from linkrank.operators.changes import follow_events
from linkrank.operators.degrees import compute_degrees_from_undirected
from linkrank.operators.graph import rename_for_endpoint
from linkrank.operators.ties import BACKWARD, FORWARD, to_undirected_edges
from linkrank.plans.checkpoints import checkpoint, checkpoint_and_count
from linkrank.plans.skew import HotKeys, lookup

log = logging.getLogger(__name__)


def _with_features(
    events: DataFrame, accounts: DataFrame, follows: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the events with stored-graph features for both endpoints, and the feature names."""
    undirected_edges = checkpoint(to_undirected_edges(follows))
    profiles = checkpoint(
        accounts.join(compute_degrees_from_undirected(undirected_edges), "id", "full")
    )
    keyed, num_events = checkpoint_and_count(
        events.withColumns(
            {"low": F.least("src", "dst"), "high": F.greatest("src", "dst")}
        )
    )
    enriched = keyed
    for join_key, lookup_df in (
        (["low", "high"], undirected_edges.toDF("low", "high", "tie")),
        ("src", rename_for_endpoint(profiles, "src")),
        ("dst", rename_for_endpoint(profiles, "dst")),
    ):
        enriched = lookup(
            enriched,
            lookup_df,
            join_key,
            "left",
            hot=HotKeys.of(keyed, join_key, at_most=num_events),
        )

    event_direction = F.when(F.col("src") < F.col("dst"), FORWARD).otherwise(BACKWARD)
    features = {
        "target_follows_back": F.try_divide("dst_mutual", "dst_followers"),
        "target_mutual_share": F.try_divide("dst_mutual", "dst_followees"),
        "target_followers": F.col("dst_followers"),
        "target_followees": F.col("dst_followees"),
        "target_verified": F.col("dst_verified"),
        "source_followed_back": F.try_divide("src_mutual", "src_followees"),
        "source_followers": F.col("src_followers"),
        "same_topic": F.col("src_topic") == F.col("dst_topic"),
        "followed_by_target": F.coalesce(F.col("tie") != event_direction, F.lit(False)),
    }
    return enriched.select(
        *events.columns, *classifier.feature_columns(features)
    ), list(features)


def score_follow_backs(
    accounts: DataFrame,
    follows: DataFrame,
    events: DataFrame,
    cutoff: datetime,
    model_path: str,
) -> classifier.ScoringResult:
    """Score follow events at or after ``cutoff``, as ``event_id, src, dst, score`` rows.

    To prevent label leakage, the model is trained only on follows whose follow-back window ends
    before the cutoff. The outcomes of the scored follows are used only for evaluation.
    """
    outcomes = find_first_follow_backs(follow_events(events)).withColumn(
        "label", F.col("answered_at").isNotNull()
    )
    examples, feature_names = _with_features(outcomes, accounts, follows)
    examples = checkpoint(examples)
    training_df = examples.filter(F.col("followed_at") < cutoff - FOLLOW_BACK_WINDOW)
    classifier.train(training_df, "event_id", feature_names, model_path)

    scores = classifier.score(
        examples.filter(F.col("followed_at") >= cutoff), model_path, "score"
    )
    auc = classifier.area_under_roc(scores, "score")
    log.info("area under the ROC curve on the scored events: %s", auc)
    return classifier.ScoringResult(
        scores.select("event_id", "src", "dst", "score"), auc
    )
