"""Connected components, strongly connected components and rank traps.

Both kinds of component use the same label propagation. Each vertex gets two labels: ``above``, the
highest-priority vertex that can reach it, and ``below``, the highest-priority vertex it can reach.
Priority is a pseudo-random order that starts with the pivot, the vertex with the highest degree.

Besides sending labels to its neighbors, a vertex looks up its labels' own labels (pointer jumping)
and sends each new label to its previous label in the opposite direction. These shortcuts cover a
long path or cycle in about a logarithmic number of iterations (based on Zhang, Azad and Hu,
"FastSV", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import (
    GraphWithStats,
    to_bidirectional_edges,
    get_induced_edges,
    to_simple_edges,
)
from linkrank.operators.ties import to_undirected_edges
from linkrank.plans.checkpoints import checkpoint_and_measure
from linkrank.plans.loop import Loop, PartitionedEdges, aggregate_messages
from linkrank.plans.skew import HotKeys, lookup
from linkrank.session import empty_frame

_MIN_LONG = -(2**63)

# Forward messages carry a candidate for the `above` label, and backward messages one for `below`.
_LABEL_MESSAGE_COLUMNS = ("backward", "if(backward, below, above) AS offer")
_LABELS_CHANGED = "NOT (above <=> was_above AND below <=> was_below)"


def _neighbor_offers(state: DataFrame, neighbors: PartitionedEdges) -> DataFrame:
    """Return ``id, backward, offer`` messages that send newly changed labels to neighbors."""
    messages = neighbors.send(state.filter(_LABELS_CHANGED))
    changed = messages.filter(
        "NOT if(backward, below <=> was_below, above <=> was_above)"
    )
    return changed.selectExpr("id", *_LABEL_MESSAGE_COLUMNS)


def _build_shortcut_messages(
    state: DataFrame, directions: list[bool], pivot_id: int, asking: int
) -> DataFrame:
    """Return ``id, backward, offer`` messages for pointer jumping and updating previous labels."""
    by_direction = state.withColumn("backward", F.explode(F.lit(directions)))
    requests = by_direction.selectExpr("id", *_LABEL_MESSAGE_COLUMNS).filter(
        _needs_label_lookup("offer", pivot_id)
    )
    hot_keys = HotKeys.of(requests, "offer", at_most=asking)
    responses = lookup(
        requests, state.withColumnRenamed("id", "offer"), "offer", hot=hot_keys
    )
    updates = by_direction.filter(_LABELS_CHANGED).selectExpr(
        "if(backward, was_above, was_below)", *_LABEL_MESSAGE_COLUMNS
    )
    return responses.selectExpr("id", *_LABEL_MESSAGE_COLUMNS).union(updates)


def _needs_label_lookup(label: str, pivot_id: int) -> Column:
    return F.expr(f"{label} NOT IN (id, {pivot_id})")


def _apply_label_messages(
    state: DataFrame, messages: DataFrame, pivot_id: int, directed: bool
) -> DataFrame:
    """Update each label to the highest-priority of its current value and incoming candidates."""

    def priority_sql(vertex_col: str) -> str:
        # The hash of a 64-bit value is one-to-one, so no two vertices have the same priority.
        return f"(xxhash64({vertex_col}) ^ (xxhash64({pivot_id}L) ^ {_MIN_LONG}L))"

    candidate_aggs, labels = [], []
    for label_col, direction_filter in (
        ("above", "NOT backward"),
        ("below", "backward"),
    ):
        best_col = f"best_{label_col}"
        priority = (
            f"if({direction_filter} OR NOT {directed}, {priority_sql('offer')}, null)"
        )
        candidate_aggs.append(F.expr(f"min_by(offer, {priority}) AS {best_col}"))
        is_better = f"{best_col} IS NOT NULL AND {priority_sql(best_col)} < {priority_sql(label_col)}"
        labels += [
            f"if({is_better}, {best_col}, {label_col}) AS {label_col}",
            f"{label_col} AS was_{label_col}",
        ]
    return aggregate_messages(state, messages, *candidate_aggs).selectExpr(
        "id", *labels
    )


def _propagate_pivot_label(
    loop: Loop,
    neighbors: PartitionedEdges,
    state: DataFrame,
    pivot_id: int,
    vertices: int,
) -> DataFrame:
    """Initialize ``state`` by propagating only the pivot's label while it spreads quickly.

    That label has the highest priority, so the vertices it reaches never need to send another one.
    """
    label_cols = ("above", "below")
    state = state.withColumns(
        {f"was_{name}": F.nullif("id", F.lit(pivot_id)) for name in label_cols}
    )
    frontier_aggs = {
        name: F.count_if(F.col(name) != F.col(f"was_{name}")) for name in label_cols
    }
    previous_sizes, frontier_sizes = dict.fromkeys(label_cols, 0), dict.fromkeys(
        label_cols, 1
    )
    while any(
        frontier_sizes[name] > min(1.5 * previous_sizes[name], vertices / 10)
        for name in label_cols
    ):
        state = _apply_label_messages(
            state, _neighbor_offers(state, neighbors), pivot_id, directed=True
        )
        previous_sizes, (state, frontier_sizes) = frontier_sizes, loop.advance(
            state, **frontier_aggs
        )
    return state.withColumns(
        {
            f"was_{name}": F.when(F.col(name) == pivot_id, F.col(f"was_{name}"))
            for name in label_cols
        }
    )


def _propagate_priority_labels(
    graph: GraphWithStats, vertices: DataFrame, directed: bool
) -> DataFrame:
    """Return ``id, above, below`` for ``vertices``, a subset of ``graph.degrees``.

    Labels do not propagate through other ids.
    """
    state = vertices.selectExpr("id", "id AS above", "id AS below")
    pivot_id = vertices.agg(F.max_by("id", "degree")).first()[0]
    if pivot_id is None:
        return state
    state = state.selectExpr(
        "*", "bigint(null) AS was_above", "bigint(null) AS was_below"
    )
    directions = [False, True] if directed else [False]
    changed_count = F.count_if(F.expr(_LABELS_CHANGED))
    lookup_count = sum(
        F.count_if(_needs_label_lookup(name, pivot_id)) for name in ("above", "below")
    )

    with Loop(graph.spark, 2 * graph.edge_count) as loop:
        neighbors = loop.pin(to_bidirectional_edges(graph.edges), graph.hubs)
        if directed:
            state = _propagate_pivot_label(
                loop, neighbors, state, pivot_id, graph.vertex_count
            )
        progress = {"news": graph.vertex_count, "asking": 0}
        while progress["news"]:
            messages = _neighbor_offers(state, neighbors)
            if progress["asking"]:
                messages = messages.union(
                    _build_shortcut_messages(
                        state, directions, pivot_id, progress["asking"]
                    )
                )
            state = _apply_label_messages(state, messages, pivot_id, directed)
            state, progress = loop.advance(
                state, news=changed_count, asking=lookup_count
            )
        return loop.result(state.select("id", "above", "below"))


def assign_component_ids(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``id, component, members``, identifying each ``id, label`` group by its smallest id.

    An unlabeled vertex is a singleton component.
    """
    components, stats = checkpoint_and_measure(
        labels.groupBy("label").agg(
            F.min("id").alias("component"), F.count("*").alias("members")
        ),
        groups=F.count("*"),
        largest=F.max("members"),
    )
    hot_keys = HotKeys.from_counts(components, "label", "members", stats["largest"])
    assignments = lookup(
        labels, components, "label", hot=hot_keys, table_rows=stats["groups"]
    )
    all_vertices = (
        vertices.select("id").join(assignments, "id", "left").fillna(1, ["members"])
    )
    return all_vertices.select(
        "id", F.coalesce("component", "id").alias("component"), "members"
    )


def compute_connected_labels(edges: DataFrame) -> DataFrame:
    """Return ``id, label`` for the ids in ``edges``, with one label per connected component."""
    graph = GraphWithStats(edges.select("src", "dst"))
    labels = _propagate_priority_labels(graph, graph.degrees, directed=False)
    return labels.select("id", F.col("above").alias("label"))


def find_weak_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``id, component, members`` for the weak components of the induced subgraph."""
    return assign_component_ids(
        vertices,
        compute_connected_labels(
            to_undirected_edges(get_induced_edges(vertices.select("id"), edges))
        ),
    )


def _compute_scc_labels(graph: GraphWithStats) -> DataFrame:
    """Return ``id, label`` for every vertex on a cycle, and for some of the others.

    A vertex whose ``above`` and ``below`` labels match belongs to that label's component. Vertices
    with different labels are in different components, so edges between them are dropped. The
    remaining graph splits into small subgraphs and is processed again.
    """
    resolved = empty_frame(graph.spark, "id BIGINT, label BIGINT")
    is_resolved = F.col("above") == F.col("below")
    while graph.edge_count:
        candidates = graph.degrees.filter(
            (F.col("followers") > 0) & (F.col("followees") > 0)
        )
        labels = _propagate_priority_labels(graph, candidates, directed=True)
        resolved = resolved.union(labels.filter(is_resolved).select("id", "above"))
        unresolved = labels.filter(~is_resolved)
        unresolved_edges = graph.with_both_ends(
            unresolved, edges=graph.edges_near(unresolved, "src")
        )
        same_label_edges = unresolved_edges.filter(
            "src_above = dst_above AND src_below = dst_below"
        )
        graph = GraphWithStats(same_label_edges.select("src", "dst"))
    return resolved


def find_strong_components(edges: DataFrame) -> DataFrame:
    """Return ``id, component, members`` for the strongly connected components."""
    graph = GraphWithStats(to_simple_edges(edges))
    return assign_component_ids(graph.degrees, _compute_scc_labels(graph))


def find_rank_traps(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return ``trap_id, members, entering_edges, held_rank`` for each rank trap.

    A trap is a strongly connected component of two or more vertices with no outgoing edges.
    """
    graph = GraphWithStats(to_simple_edges(edges))
    labels = _compute_scc_labels(graph)
    # Most edges tend to be internal to the largest component, so they cannot be boundary edges.
    largest_label = (
        labels.groupBy("label").count().agg(F.max_by("label", "count")).first()[0]
    )
    outside_largest = graph.degrees.join(
        labels.filter(F.col("label") == largest_label), "id", "anti"
    )
    labeled_edges = graph.with_both_ends(
        labels, "left", graph.edges_near(outside_largest, "src", "dst")
    )
    boundary_stats = (
        labeled_edges.filter(~F.col("src_label").eqNullSafe(F.col("dst_label")))
        .selectExpr("stack(2, src_label, true, dst_label, false) AS (label, leaves)")
        .groupBy("label")
        .agg(F.max("leaves").alias("leaks"), F.count("*").alias("entering_edges"))
    )
    ranked = labels.join(ranks, "id", "left")
    components = ranked.groupBy("label").agg(
        F.min("id").alias("trap_id"),
        F.count("*").alias("members"),
        F.sum("rank").alias("held_rank"),
    )
    return (
        components.filter(F.col("members") > 1)
        .join(boundary_stats, "label", "left")
        .filter(~F.col("leaks").eqNullSafe(True))
        .select("trap_id", "members", "entering_edges", "held_rank")
        .fillna(0, ["entering_edges", "held_rank"])
    )
