"""Jobs that run PageRank on edge tables and publish and maintain the resulting ranks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.functions.numeric import DEFAULT_ALPHA
from linkrank.operators.changes import (
    apply_follow_events,
    get_latest_follows,
    diff_ranks,
)
from linkrank.operators.pagerank import pagerank
from linkrank.operators.pagerank_variants import (
    pagerank_by_quarter,
    list_follow_quarters,
    warm_start_pagerank,
)
from linkrank.operators.propagation import total_rank
from linkrank.operators.surfer import DEFAULT_ITERATIONS
from linkrank.plans.checkpoints import checkpoint
from linkrank.sources.chains import SINK_ID, chain_edges, chain_vertices
from linkrank.sources.rank_tuples import write_rank_tuples
from linkrank.sources.tables import write_table
from linkrank.sources.versioned import HistoryTable, SnapshotTable

log = logging.getLogger(__name__)


def _write_rank_tuples(
    ranks: DataFrame, output: str, single_file: bool = False
) -> float:
    write_rank_tuples(ranks, output, single_file)
    total = total_rank(ranks).first().total_rank
    log.info("sum of the ranks: %r", total)
    return total


def rank_chains(
    spark: SparkSession,
    k: int,
    output: str,
    *,
    alpha: float = DEFAULT_ALPHA,
    iterations: int = DEFAULT_ITERATIONS,
    single_file: bool = False,
) -> float:
    """Run PageRank on k chains of k vertices that end in a sink.

    Writes rank tuples and returns the sum of the ranks.
    """
    edges = chain_edges(spark, k, SINK_ID)
    vertices = chain_vertices(spark, k)
    storage.require_absent(spark, output)
    ranks = pagerank(edges, vertices, iterations, SINK_ID, alpha=alpha)
    return _write_rank_tuples(ranks, output, single_file)


def rank_sink_edges(
    edges: DataFrame,
    output: str,
    *,
    sink_id: int = SINK_ID,
    alpha: float = DEFAULT_ALPHA,
    iterations: int = DEFAULT_ITERATIONS,
) -> float:
    """Run PageRank on an edge list whose dangling vertices point to a sink.

    Every vertex in such a list has an outgoing edge, so the vertex set is the distinct ``src``
    values. Writes rank tuples and returns the sum of the ranks.
    """
    storage.require_absent(edges.sparkSession, output)
    vertices = edges.select(F.col("src").alias("id")).distinct()
    return _write_rank_tuples(
        pagerank(edges, vertices, iterations, sink_id, alpha=alpha), output
    )


def rank_network(
    vertices: DataFrame,
    edges: DataFrame,
    output: str,
    *,
    alpha: float = DEFAULT_ALPHA,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Run PageRank and write a table to ``output/table`` and rank tuples to ``output/tuples``."""
    storage.require_absent(vertices.sparkSession, output)
    ranks = write_table(
        pagerank(edges, vertices, iterations, alpha=alpha), f"{output}/table"
    )
    _write_rank_tuples(ranks, f"{output}/tuples")
    return ranks


def rank_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the ``id, rank`` table maintained by :func:`merge_fresh_ranks`."""
    return SnapshotTable(spark, path, "id BIGINT, rank DOUBLE")


def merge_fresh_ranks(vertices: DataFrame, edges: DataFrame, table: str) -> DataFrame:
    """Recompute ranks, merge them into a rank table, and write and return the change log.

    After the merge, the table contains exactly the ids in ``vertices``. The change log,
    ``id, old_rank, new_rank, change``, is stored in the ``changes`` subdirectory. The new rank
    snapshot is committed atomically as the final step.
    """
    spark = vertices.sparkSession
    target_table = rank_table(spark, table)
    changes_table = SnapshotTable(
        spark,
        f"{table}/changes",
        "id BIGINT, old_rank DOUBLE, new_rank DOUBLE, change STRING",
    )
    changes_table.publish(diff_ranks(target_table.read(), pagerank(edges, vertices)))
    changes = changes_table.read()
    target_table.publish(
        changes.filter(F.col("change") != "deleted").withColumnRenamed(
            "new_rank", "rank"
        )
    )
    return changes


def refresh_ranks(
    vertices: DataFrame,
    edges: DataFrame,
    events: DataFrame,
    ranks: DataFrame,
    output: str,
) -> DataFrame:
    """Apply ``events`` to the graph and rerun PageRank, warm-starting from the previous ``ranks``.

    The ``output`` table has ``id, start_rank, rank`` and can be used as ``ranks`` in the next run.
    """
    storage.require_absent(vertices.sparkSession, output)
    updated_edges = checkpoint(
        apply_follow_events(get_latest_follows(edges), events).select("src", "dst")
    )
    return write_table(warm_start_pagerank(updated_edges, vertices, ranks), output)


def quarterly_ranks(spark: SparkSession, path: str) -> HistoryTable:
    """Return the ``quarter_start, id, rank`` table populated by :func:`backfill_quarters`."""
    return HistoryTable(
        spark, path, "quarter_start DATE, id BIGINT, rank DOUBLE", "quarter_start"
    )


def backfill_quarters(
    edges: DataFrame, history: str, quarters_per_pass: int = 4
) -> DataFrame:
    """Backfill ranks as of each quarter missing from ``history`` and return the full history.

    Each pass commits its quarters, so a restarted backfill resumes at the first missing quarter.
    """
    history_table = quarterly_ranks(edges.sparkSession, history)
    completed = set(history_table.dates())
    missing = [
        quarter for quarter in list_follow_quarters(edges) if quarter not in completed
    ]
    for offset in range(0, len(missing), quarters_per_pass):
        quarters = missing[offset : offset + quarters_per_pass]
        history_table.replace(pagerank_by_quarter(edges, quarters), quarters)
        log.info("ranked the quarters from %s to %s", quarters[0], quarters[-1])
    return history_table.read()
