"""Link spam scoring for accounts, based on follower graph features."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.times import utc_date
from linkrank.models import classifier
from linkrank.operators.cohesion import count_triangles_per_vertex
from linkrank.operators.degrees import compute_degrees_from_undirected
from linkrank.operators.ties import TrioSearch, to_undirected_edges
from linkrank.plans.checkpoints import checkpoint

log = logging.getLogger(__name__)


def build_account_features(accounts: DataFrame, follows: DataFrame) -> DataFrame:
    """Return ``id`` and the feature columns for every account. No feature depends on a label.

    Spammers follow many accounts and get few follow-backs, and link farms are unusually densely
    connected and built within a short time.
    """
    triangle_search = TrioSearch(to_undirected_edges(follows))
    follow_day = F.unix_date(utc_date("followed_at"))
    activity = follows.groupBy(F.col("src").alias("id")).agg(
        F.min(follow_day).alias("first_day"), F.max(follow_day).alias("last_day")
    )
    degree = F.col("followers") + F.col("followees") - F.col("mutual")
    features = {
        "followers": F.col("followers"),
        "followees": F.col("followees"),
        "followers_per_followee": F.try_divide("followers", "followees"),
        "followed_back": F.try_divide("mutual", "followees"),
        "follows_back": F.try_divide("mutual", "followers"),
        "triangles": F.col("triangles"),
        "clustering": F.try_divide("triangles", degree / 2 * (degree - 1)),
        "verified": F.col("verified"),
        "joined_day": F.unix_date("joined_on"),
        "first_follow_day": F.col("first_day"),
        "following_days": F.col("last_day") - F.col("first_day"),
    }
    return (
        accounts.join(
            compute_degrees_from_undirected(triangle_search.graph.edges), "id", "left"
        )
        .join(count_triangles_per_vertex(triangle_search), "id", "left")
        .join(activity, "id", "left")
        .select("id", *classifier.feature_columns(features))
    )


def score_spam_accounts(
    accounts: DataFrame,
    follows: DataFrame,
    reviews: DataFrame,
    cutoff: datetime,
    model_path: str,
) -> classifier.ScoringResult:
    """Train on moderator labels before ``cutoff`` and return ``id, spam_score`` for every account.

    The remaining labels are held out for evaluation.
    """
    features = checkpoint(build_account_features(accounts, follows))
    labels = reviews.filter(F.col("is_spam").isNotNull()).withColumnRenamed(
        "is_spam", "label"
    )
    is_train = F.col("reviewed_at") < cutoff
    classifier.train(
        features.join(labels.filter(is_train), "id"),
        "id",
        features.columns[1:],
        model_path,
    )

    scores = checkpoint(
        classifier.score(features, model_path, "spam_score").select("id", "spam_score")
    )
    auc = classifier.area_under_roc(
        scores.join(labels.filter(~is_train), "id"), "spam_score"
    )
    log.info("area under the ROC curve on the later labels: %s", auc)
    return classifier.ScoringResult(scores, auc)
