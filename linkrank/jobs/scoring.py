"""Jobs that train a classifier, save it and write its scores."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from linkrank import storage
from linkrank.models.follow_back import score_follow_backs
from linkrank.models.spam import score_spam_accounts


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def write_spam_scores(
    accounts: DataFrame, follows: DataFrame, labels: DataFrame, cutoff: str, output: str
) -> None:
    """Score all accounts for link spam, writing ``output/model`` and the table ``output/scores``.

    Args:
        cutoff: ISO date or timestamp, UTC by default. Earlier labels are used for training and
            later ones for evaluation.
    """
    storage.require_absent(accounts.sparkSession, output)
    result = score_spam_accounts(
        accounts, follows, labels, _parse_timestamp(cutoff), f"{output}/model"
    )
    result.scores.write.parquet(f"{output}/scores")


def write_follow_back_scores(
    accounts: DataFrame, follows: DataFrame, events: DataFrame, cutoff: str, output: str
) -> None:
    """Score follow-back likelihood, writing ``output/model`` and the table ``output/scores``.

    Args:
        cutoff: ISO date or timestamp, UTC by default. Earlier events are used for training and
            later ones are scored.
    """
    storage.require_absent(accounts.sparkSession, output)
    result = score_follow_backs(
        accounts, follows, events, _parse_timestamp(cutoff), f"{output}/model"
    )
    result.scores.write.parquet(f"{output}/scores")
