"""Reports on a rank vector: lookups, top-ranked accounts, concentration and rank attribution."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.graph import (
    rename_for_endpoint,
    drop_null_edges,
    count_edges_by_endpoint,
    join_edge_endpoints,
    to_simple_edges,
)
from linkrank.plans.checkpoints import checkpoint, checkpoint_and_count
from linkrank.plans.ordering import first_per_group, numbered
from linkrank.plans.skew import lookup

_QUANTILE_ACCURACY = 10_000


def lookup_rank(ranks: DataFrame, ids: Iterable[int] | DataFrame) -> DataFrame:
    """Filter ``ranks`` by a list of ids (pushed down to the scan) or by a DataFrame of ``id``."""
    if isinstance(ids, DataFrame):
        return ranks.join(ids.select("id").distinct(), "id", "semi")
    return ranks.filter(F.col("id").isin(list(ids)))


def ranks_up_to(ranks: DataFrame, max_id: int = 100) -> DataFrame:
    """Return the rows of ``ranks`` whose id is at most ``max_id``."""
    return ranks.filter(F.col("id") <= max_id)


def get_top_ranked_accounts(
    ranks: DataFrame, accounts: DataFrame, follows: DataFrame, count: int = 100
) -> DataFrame:
    """Return ``position, id, rank, topic, followers`` for the top ``count`` accounts by rank.

    Ranks are compared as multiples of the mean, rounded to six decimals, so that floating-point
    summation order cannot break a tie. ``followers`` counts distinct accounts, excluding
    self-follows.
    """
    sort_keys = F.round(F.col("rank") * accounts.count(), 6).desc(), F.col("id")
    top_ranked = ranks.orderBy(*sort_keys).limit(count)
    top_ranked = checkpoint(
        top_ranked.withColumn(
            "position", F.row_number().over(Window.orderBy(*sort_keys))
        )
    )
    incoming_follows = lookup(
        follows,
        rename_for_endpoint(top_ranked.select("id"), "dst"),
        "dst",
        "semi",
        table_rows=count,
    )
    valid_follows = to_simple_edges(incoming_follows).join(
        rename_for_endpoint(accounts.select("id"), "src"), "src", "semi"
    )
    return (
        lookup(accounts, top_ranked, "id", table_rows=count)
        .join(count_edges_by_endpoint(valid_follows, "dst", "followers"), "id", "left")
        .fillna(0, ["followers"])
        .select("position", "id", "rank", "topic", "followers")
    )


def _join_ranks_with_topics(accounts: DataFrame, ranks: DataFrame) -> DataFrame:
    return (
        accounts.select("id", "topic").join(ranks.select("id", "rank"), "id").dropna()
    )


def get_top_ranked_per_topic(
    accounts: DataFrame, ranks: DataFrame, count: int = 10
) -> DataFrame:
    """Return ``topic, position, id, rank, topic_share`` for the top accounts in each topic."""
    ranked_accounts = _join_ranks_with_topics(accounts, ranks)
    topic_totals = ranked_accounts.groupBy("topic").agg(F.sum("rank").alias("total"))
    top_ranked = first_per_group(
        ranked_accounts, ["topic"], [F.desc("rank"), "id"], count
    )
    topic_share = F.try_divide("rank", "total").alias("topic_share")
    return top_ranked.join(topic_totals, "topic").select(
        "topic", "position", "id", "rank", topic_share
    )


def compute_rank_quantiles(
    accounts: DataFrame,
    ranks: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Compute approximate rank quantiles per topic as ``topic, permille, vertices, rank``.

    Uses mergeable sketches, so a quantile's position is off by at most 0.01% of the topic's size.
    """
    fractions = [permille / 1000 for permille in permilles]
    by_topic = _join_ranks_with_topics(accounts, ranks).groupBy("topic")
    quantile_arrays = by_topic.agg(
        F.count("*").alias("vertices"),
        F.lit(list(permilles)).alias("permille"),
        F.percentile_approx("rank", fractions, _QUANTILE_ACCURACY).alias("rank"),
    )
    quantiles = quantile_arrays.select(
        "topic", "vertices", F.inline(F.arrays_zip("permille", "rank"))
    )
    return quantiles.select("topic", "permille", "vertices", "rank")


def compute_rank_concentration(ranks: DataFrame) -> DataFrame:
    """Compute the distribution of rank over exact vertex percentiles, highest ranks first.

    Returns ``percentile, vertices, min_rank, max_rank, total_rank, cumulative_share``.
    """
    non_null_ranks = ranks.filter(F.col("rank").isNotNull())
    percentile = F.expr(
        f"int((position - 1) * 100 div {max(non_null_ranks.count(), 1)} + 1)"
    )
    percentile_stats = (
        numbered(non_null_ranks, [], [F.desc("rank"), "id"])
        .groupBy(percentile.alias("percentile"))
        .agg(
            F.count("*").alias("vertices"),
            F.min("rank").alias("min_rank"),
            F.max("rank").alias("max_rank"),
            F.sum("rank").alias("total_rank"),
        )
    )
    # Unpartitioned windows are safe here because there are at most 100 rows.
    cumulative_window = Window.orderBy("percentile")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.try_divide(
        F.sum("total_rank").over(cumulative_window),
        F.sum("total_rank").over(total_window),
    )
    return percentile_stats.withColumn("cumulative_share", cumulative_share)


def compute_topic_rank_flow(
    accounts: DataFrame, follows: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Compute the undamped rank that flows between topics in one iteration.

    Returns ``src_topic, dst_topic, links, flow``. Null topics form their own group, and missing
    ranks are treated as 0.
    """
    valid_edges = drop_null_edges(follows)
    account_topics = accounts.select("id", "topic")
    rank_per_edge = F.coalesce("rank", F.lit(0.0)) / F.col("links")
    sources = checkpoint(
        account_topics.join(count_edges_by_endpoint(valid_edges, "src", "links"), "id")
        .join(ranks, "id", "left")
        .select("id", "topic", rank_per_edge.alias("share"))
    )
    return (
        join_edge_endpoints(sources, account_topics, valid_edges)
        .groupBy("src_topic", "dst_topic")
        .agg(F.count("*").alias("links"), F.sum("src_share").alias("flow"))
    )


def get_top_rank_contributors(
    edges: DataFrame, ranks: DataFrame, count: int = 3
) -> DataFrame:
    """Return ``dst, position, src, contribution, share`` for each vertex's top contributors."""
    valid_edges = drop_null_edges(edges)
    sources, source_count = checkpoint_and_count(
        ranks.filter(F.col("rank") > 0).join(
            count_edges_by_endpoint(valid_edges, "src", "links"), "id"
        )
    )
    edge_counts = valid_edges.groupBy("src", "dst").count()
    contribution = F.col("count") / F.col("src_links") * F.col("src_rank")
    contributions = lookup(
        edge_counts, rename_for_endpoint(sources, "src"), "src", table_rows=source_count
    ).select("dst", "src", contribution.alias("contribution"))
    incoming_totals = contributions.groupBy("dst").agg(
        F.sum("contribution").alias("total")
    )
    top_contributors = first_per_group(
        contributions, ["dst"], [F.desc("contribution"), "src"], count
    )
    share = F.try_divide("contribution", "total").alias("share")
    return top_contributors.join(incoming_totals, "dst").select(
        "dst", "position", "src", "contribution", share
    )
