"""Dead-end analysis: finding the ends of chains and iteratively removing dangling vertices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import (
    GraphWithStats,
    rename_for_endpoint,
    drop_null_edges,
)
from linkrank.plans.checkpoints import checkpoint, checkpoint_and_measure
from linkrank.plans.loop import Loop, SparseState
from linkrank.plans.skew import HotKeys, lookup
from linkrank.sources.chains import SINK_ID


def _traverse_chains(edges: DataFrame) -> DataFrame:
    """Follow ``src, dst`` rows, one per ``src``, to a row whose ``dst`` is null or has no row.

    Returns ``id, last, exit, hops, ended``, where ``last`` and ``exit`` are that row's ``src`` and
    ``dst``, and ``hops`` is the distance to ``last``. Pointer jumping doubles the distance covered
    in each iteration. Once an iteration completes no more paths, the rest lead into cycles.
    """
    initial_state = edges.select(
        F.col("src").alias("id"),
        F.col("src").alias("last"),
        F.col("dst").alias("exit"),
        F.lit(0).cast("bigint").alias("hops"),
        F.col("dst").isNull().alias("ended"),
    )
    active_count = F.count_if(~F.col("ended"))
    state, progress = checkpoint_and_measure(
        initial_state, rows=F.count("*"), open=active_count
    )
    at_chain_end = F.col("exit_last").isNull()
    with Loop(edges.sparkSession, progress["rows"]) as loop:
        previous_active_count = None
        while progress["open"] not in (0, previous_active_count):
            previous_active_count = progress["open"]
            active = state.filter(~F.col("ended"))
            hot_keys = HotKeys.of(active, "exit", at_most=previous_active_count)
            advanced = lookup(
                active, rename_for_endpoint(state, "exit"), "exit", "left", hot=hot_keys
            ).select(
                "id",
                F.coalesce("exit_last", "last"),
                F.when(at_chain_end, F.col("exit")).otherwise(F.col("exit_exit")),
                F.col("hops") + F.coalesce(F.col("exit_hops") + 1, F.lit(0)),
                at_chain_end | F.col("exit_ended"),
            )
            state = (
                state.filter("ended").union(advanced).repartition(loop.partitions, "id")
            )
            state, progress = loop.advance(state, open=active_count)
        return loop.result(state)


def find_chain_ends(edges: DataFrame, sink_id: int = SINK_ID) -> DataFrame:
    """Return ``id, end_id, hops, outcome`` for a graph in which every vertex has out-degree 1.

    The outcome is ``sink`` if the chain's last vertex points to the sink, ``broken`` if it points
    to an unknown id, and ``ring``, with null ``end_id`` and ``hops``, if the chain enters a cycle.
    """
    ended = F.col("ended")
    outcome = (
        F.when(~ended, "ring").when(F.col("exit").isNull(), "sink").otherwise("broken")
    )
    return _traverse_chains(
        edges.withColumn("dst", F.nullif("dst", F.lit(sink_id)))
    ).select(
        "id",
        F.when(ended, F.col("last")).alias("end_id"),
        F.when(ended, F.col("hops")).alias("hops"),
        outcome.alias("outcome"),
    )


def _peel_junctions(
    junctions: DataFrame, removal_edges: DataFrame, row_count: int
) -> DataFrame:
    """Return ``id, removed_in``, removing each vertex once its ``open_links`` count reaches zero.

    Args:
        removal_edges: ``src, dst, delay`` rows. ``dst`` loses one outgoing edge ``delay`` rounds
            after ``src`` is removed.
    """
    open_links = F.col("open_links") - F.coalesce("closed", F.lit(0))
    removal_aggs = F.count("*").alias("closed"), F.expr(
        "max(turn + delay) AS closed_in"
    )
    updates = {
        "open_links": open_links,
        "turn": F.greatest("turn", F.col("closed_in") + 1),
        "going": F.col("closed").isNotNull() & (open_links == 0),
    }
    initial_state = junctions.selectExpr(
        "id", "open_links", "1L AS turn", "open_links = 0 AS going"
    )
    with Loop(junctions.sparkSession, row_count) as loop:
        partitioned_edges = loop.pin(
            removal_edges, HotKeys.of(removal_edges, "src", at_most=row_count)
        )
        state = SparseState(loop, initial_state, F.col("going"))
        while state.active_count:
            state.step(
                partitioned_edges.send(state.active.select("id", "turn")),
                removal_aggs,
                updates,
            )
        return state.result().selectExpr(
            "id", "if(open_links = 0, turn, null) AS removed_in"
        )


def dangling_peel(edges: DataFrame) -> DataFrame:
    """Iteratively remove dangling vertices and return ``id, removed_in``, the round of removal.

    ``removed_in`` is null for the vertices that remain: those that can reach a cycle or self-loop.
    Chains of vertices with out-degree 1 are contracted first, so that a dead-end path takes a
    logarithmic number of iterations instead of one per vertex.
    """
    graph = GraphWithStats(drop_null_edges(edges).select("src", "dst").distinct())
    chain_vertices = graph.degrees.filter(F.col("followees") == 1).select("id")
    chain_edges = graph.attach(
        graph.edges_near(chain_vertices, "src"), chain_vertices, "src"
    )
    chains = _traverse_chains(chain_edges).select(
        "id", "exit", "ended", (F.col("hops") + 1).alias("length")
    )
    # An edge into a cycle is never removed, so it needs no messages. Only junctions
    # (out-degree other than 1) process messages.
    removal_edges = checkpoint(
        graph.attach(graph.edges, chains, "dst", "left")
        .filter(~F.col("dst_ended").eqNullSafe(False))
        .select(
            F.coalesce("dst_exit", "dst"), "src", F.coalesce("dst_length", F.lit(0))
        )
        .toDF("src", "dst", "delay")
    )
    junctions = graph.degrees.filter(F.col("followees") != 1).selectExpr(
        "id", "followees AS open_links"
    )
    junction_removals = _peel_junctions(junctions, removal_edges, graph.edge_count)
    chain_removals = lookup(
        chains,
        rename_for_endpoint(junction_removals, "exit"),
        "exit",
        "left",
        table_rows=graph.vertex_count,
    )
    all_removals = junction_removals.union(
        chain_removals.select("id", F.col("exit_removed_in") + F.col("length"))
    )
    return all_removals.withColumn("removed_in", F.col("removed_in").cast("int"))
