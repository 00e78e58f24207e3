"""Validation and comparison of delivered ranking runs.

The input is parsed rank lines: ``run_date, id, rank, valid``. Duplicate ids within a run are
deduplicated by keeping the highest rank. The sink is a sentinel, not a vertex, and is excluded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.plans.checkpoints import checkpoint, checkpoint_and_measure
from linkrank.plans.ordering import running_total
from linkrank.plans.skew import HotKeys, lookup
from linkrank.sources.chains import SINK_ID

CONSERVATION_TOLERANCE = 1e-9


def get_run_ranks(lines: DataFrame) -> DataFrame:
    """Return ``run_date, id, rank``, deduplicated to one rank per run and vertex."""
    valid_lines = lines.filter(F.col("valid") & (F.col("id") != SINK_ID))
    return valid_lines.groupBy("run_date", "id").agg(F.max("rank").alias("rank"))


def compute_run_totals(lines: DataFrame) -> DataFrame:
    """Summarize each run as ``run_date, invalid_lines, vertices, total_rank, conserved``.

    ``conserved`` is true if the total rank is within ``CONSERVATION_TOLERANCE`` of 1.
    """
    stats_per_id = lines.groupBy(
        "run_date", F.when(F.col("valid"), F.col("id")).alias("id")
    ).agg(
        F.max("rank").alias("rank"), F.count_if(~F.col("valid")).alias("invalid_lines")
    )
    is_vertex = F.col("id") != SINK_ID
    totals = stats_per_id.groupBy("run_date").agg(
        F.sum("invalid_lines").alias("invalid_lines"),
        F.count_if(is_vertex).alias("vertices"),
        F.sum(F.when(is_vertex, F.col("rank")).otherwise(0.0)).alias("total_rank"),
    )
    return totals.withColumn(
        "conserved", F.abs(F.col("total_rank") - 1) <= CONSERVATION_TOLERANCE
    )


def compute_run_positions(history: DataFrame) -> DataFrame:
    """Return ``run_date, id, position``, where position is 1 + the run's count of higher ranks.

    Only distinct rank values are sorted, to avoid skew: a third of all vertices may be tied at the
    lowest rank.
    """
    join_keys = ["run_date", "rank"]
    rank_counts, metrics = checkpoint_and_measure(
        history.groupBy(*join_keys).count(), levels=F.count("*"), largest=F.max("count")
    )
    positions = running_total(
        rank_counts, ["run_date"], [F.desc("rank")], F.col("count"), "reached"
    )
    positions = positions.select(
        *join_keys, (F.col("reached") - F.col("count") + 1).alias("position")
    )
    hot_keys = HotKeys.from_counts(rank_counts, join_keys, "count", metrics["largest"])
    return lookup(
        history, positions, join_keys, hot=hot_keys, table_rows=metrics["levels"]
    ).drop("rank")


def compute_position_changes(history: DataFrame) -> DataFrame:
    """Compare each vertex's position in a run with its position in the previous run.

    Returns ``run_date, id, old_position, new_position, climb``. A position is null if the vertex
    is absent from that run, and the earliest run produces no rows.
    """
    history = checkpoint(history)
    # There is at most one run per date, so an unpartitioned window and a broadcast join are safe.
    date_window = Window.orderBy("run_date")
    runs = history.select("run_date").distinct()
    runs = runs.select(
        "run_date",
        F.when(F.row_number().over(date_window) > 1, F.col("run_date")).alias("as_new"),
        F.lead("run_date").over(date_window).alias("as_old"),
    )
    stack_expr = "stack(2, as_old, position, null, as_new, null, position) AS (run_date, old, new)"
    return (
        compute_run_positions(history)
        .join(F.broadcast(runs), "run_date")
        .selectExpr("id", stack_expr)
        .filter(F.col("run_date").isNotNull())
        .groupBy("run_date", "id")
        .agg(F.max("old").alias("old_position"), F.max("new").alias("new_position"))
        .withColumn("climb", F.col("old_position") - F.col("new_position"))
    )
