"""PageRank variants with custom initial ranks, teleportation, edge weights or subgraphs.

All variants use the same power iteration loop.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.times import utc_date
from linkrank.operators.graph import (
    rename_for_endpoint,
    drop_null_edges,
    get_induced_edges,
)
from linkrank.operators.propagation import uniform_ranks
from linkrank.operators.surfer import (
    DEFAULT_ITERATIONS,
    PropagationRules,
    RankVectorSpec,
    run_power_iteration,
)
from linkrank.operators.vertex_sets import compute_per_set, unpivot_columns
from linkrank.plans.checkpoints import checkpoint, checkpoint_and_count
from linkrank.plans.skew import lookup


def warm_start_pagerank(
    edges: DataFrame,
    vertices: DataFrame,
    ranks: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Return ``id, start_rank, rank``, initializing from ``ranks``, or 1/N where missing."""
    default_ranks = uniform_ranks(vertices).withColumnRenamed("rank", "uniform")
    initial_ranks = default_ranks.join(ranks, "id", "left").select(
        "id", F.coalesce("rank", "uniform").alias("start_rank")
    )
    return run_power_iteration(
        edges,
        initial_ranks,
        [RankVectorSpec(start="start_rank")],
        iterations=iterations,
    ).ranks


def run_teleport_sweep(
    edges: DataFrame,
    vertices: DataFrame,
    teleport_percents: Sequence[int],
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Compute ``teleport_percent, id, rank`` for several teleport probabilities in one run."""
    specs = {
        percent: RankVectorSpec(f"rank_{percent}", percent / 100)
        for percent in teleport_percents
    }
    result = run_power_iteration(
        edges, vertices.select("id"), list(specs.values()), iterations=iterations
    )
    rank_columns = {percent: spec.column for percent, spec in specs.items()}
    return unpivot_columns(result.ranks, rank_columns, "teleport_percent", "rank")


def personalized_pagerank(
    edges: DataFrame,
    vertices: DataFrame,
    seed_sets: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Return ``set_name, id, rank`` for random walks that start and restart within each seed set.

    Seeds that are not in ``vertices`` are ignored, and vertices a walk never reaches are omitted.
    """
    vertex_ids = vertices.select("id")

    def rank_seed_sets(
        membership_flags: DataFrame, flag_columns: list[str]
    ) -> DataFrame:
        specs = [
            RankVectorSpec(f"rank_{column}", home=column) for column in flag_columns
        ]
        ranks = run_power_iteration(
            edges,
            vertex_ids.join(membership_flags, "id", "left"),
            specs,
            iterations=iterations,
        ).ranks
        return ranks.select(
            "id", *(F.col(spec.column).alias(spec.home) for spec in specs)
        )

    seeds = seed_sets.select("set_name", "id").distinct().join(vertex_ids, "id", "semi")
    return compute_per_set(seeds, rank_seed_sets, "rank", "DOUBLE").filter(
        F.col("rank") > 0
    )


def compute_spam_mass(
    edges: DataFrame, accounts: DataFrame, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Compute the fraction of each account's rank that originates at unverified accounts.

    Returns ``id, rank, unverified_rank, spam_mass``. A link farm gets its rank from teleports to
    its own accounts, so its spam mass is close to 1 (Gyöngyi et al., "Link Spam Detection Based on
    Mass Estimation", 2006).
    """
    vertices = accounts.select(
        "id", (~F.col("verified").eqNullSafe(True)).alias("unverified")
    )
    specs = [RankVectorSpec(), RankVectorSpec("unverified_rank", credited="unverified")]
    ranks = run_power_iteration(
        edges, vertices, specs, iterations=iterations
    ).ranks.drop("unverified")
    return ranks.withColumn("spam_mass", F.col("unverified_rank") / F.col("rank"))


def recency_weighted_pagerank(
    follows: DataFrame,
    vertices: DataFrame,
    half_life_days: float = 180.0,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Return ``id, rank`` with edge weights that decay exponentially with the age of the follow.

    Follows without a timestamp are ignored. Age is measured from the source's latest follow, so
    its weights cannot all underflow to zero.
    """
    dated_follows = drop_null_edges(follows).filter(F.col("followed_at").isNotNull())
    edges = dated_follows.select("src", "dst", utc_date("followed_at").alias("day"))
    latest_follow_dates, source_count = checkpoint_and_count(
        edges.groupBy(F.col("src").alias("id")).agg(F.max("day").alias("newest"))
    )
    weight = F.pow(0.5, F.datediff("src_newest", "day") / half_life_days)
    weighted_edges = lookup(
        edges,
        rename_for_endpoint(latest_follow_dates, "src"),
        "src",
        table_rows=source_count,
    ).withColumn("weight", weight)
    spec = RankVectorSpec(weight="weight")
    return run_power_iteration(
        weighted_edges, vertices.select("id"), [spec], iterations=iterations
    ).ranks


def pagerank_by_group(
    edges: DataFrame,
    vertices: DataFrame,
    group_column: str,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Return ``id, <group_column>, rank``, ranking each non-null group as a separate subgraph.

    All groups are ranked in one run and partitioned by vertex, so uneven group sizes cause no skew.
    """
    members = vertices.filter(F.col(group_column).isNotNull()).select(
        "id", group_column
    )
    intra_group_edges = get_induced_edges(members, edges).filter(
        F.col(f"src_{group_column}") == F.col(f"dst_{group_column}")
    )
    checkpointed_edges = checkpoint(intra_group_edges.select("src", "dst"))
    return run_power_iteration(
        checkpointed_edges,
        members,
        rules=PropagationRules(within=group_column),
        iterations=iterations,
    ).ranks


def _get_edges_by_quarter(follows: DataFrame) -> DataFrame:
    dated_follows = drop_null_edges(follows).filter(F.col("followed_at").isNotNull())
    return dated_follows.select(
        "src", "dst", F.trunc(utc_date("followed_at"), "quarter").alias("quarter")
    )


def list_follow_quarters(follows: DataFrame) -> list[date]:
    """Return the sorted start dates of the UTC quarters with follows (at most four per year)."""
    return sorted(
        row.quarter
        for row in _get_edges_by_quarter(follows).select("quarter").distinct().collect()
    )


def pagerank_by_quarter(
    follows: DataFrame, quarters: Sequence[date], iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Return ``quarter_start, id, rank`` for the graph snapshot at the end of each given quarter.

    Snapshots are cumulative, so the edges are stored once and each quarter's rank vector ignores
    those created later.
    """
    edges = _get_edges_by_quarter(follows).filter(F.col("quarter") <= max(quarters))
    vertices = (
        edges.select(F.explode(F.array("src", "dst")).alias("id"), "quarter")
        .groupBy("id")
        .agg(F.min("quarter").alias("quarter"))
    )
    specs = {
        quarter: RankVectorSpec(
            f"rank_{index}", home=f"present_{index}", weight=f"weight_{index}"
        )
        for index, quarter in enumerate(quarters)
    }
    snapshot_filters = {
        spec: F.col("quarter") <= quarter for quarter, spec in specs.items()
    }
    edges = edges.withColumns(
        {
            spec.weight: F.when(in_snapshot, 1)
            for spec, in_snapshot in snapshot_filters.items()
        }
    )
    vertices = vertices.withColumns(
        {spec.home: in_snapshot for spec, in_snapshot in snapshot_filters.items()}
    )
    ranks = run_power_iteration(
        edges, vertices, list(specs.values()), iterations=iterations
    ).ranks
    ranks = ranks.withColumns(
        {
            spec.column: F.when(F.col(spec.home), F.col(spec.column))
            for spec in snapshot_filters
        }
    )
    rank_columns = {quarter: spec.column for quarter, spec in specs.items()}
    return unpivot_columns(ranks, rank_columns, "quarter_start", "rank")
