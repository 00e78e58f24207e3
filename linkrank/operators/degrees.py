"""Degree statistics and data quality checks for profiling the input of ranking or triangle jobs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.graph import (
    to_bidirectional_edges,
    drop_null_edges,
    filter_edges_by_source,
)
from linkrank.operators.ties import BACKWARD, FORWARD, MUTUAL, to_undirected_edges
from linkrank.plans.checkpoints import checkpoint
from linkrank.plans.loop import with_bounded_partitions
from linkrank.session import bind_to_session

# Memory per edge, in row equivalents, for a task's hash tables of edges and their endpoints.
_ROWS_PER_EDGE = 16


def compute_link_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``id, in_links, out_links`` for every vertex, counting the edges that carry rank.

    Duplicates, self-loops and edges to unknown ids count. Edges from unknown ids do not.
    """
    counts = (
        to_bidirectional_edges(filter_edges_by_source(vertices, edges))
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.count_if("backward").alias("in_links"),
            F.count_if(~F.col("backward")).alias("out_links"),
        )
    )
    return (
        vertices.select("id")
        .join(counts, "id", "left")
        .fillna(0, ["in_links", "out_links"])
    )


def compute_degree_distribution(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the degree histogram as ``direction, degree, vertices, at_least``.

    ``at_least`` is the cumulative count of vertices with that degree or higher.
    """
    histogram = (
        compute_link_degrees(vertices, edges)
        .selectExpr("stack(2, 'in', in_links, 'out', out_links) AS (direction, degree)")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("vertices"))
    )
    # E edges allow at most about sqrt(2E) distinct degrees, so this window stays small.
    cumulative_window = Window.partitionBy("direction").orderBy(F.desc("degree"))
    return histogram.withColumn("at_least", F.sum("vertices").over(cumulative_window))


def compute_degrees_from_undirected(undirected_edges: DataFrame) -> DataFrame:
    """Compute the result of :func:`compute_vertex_degrees` from an undirected edge table."""
    endpoints = undirected_edges.selectExpr(
        "tie", f"stack(2, src, {FORWARD}, dst, {BACKWARD}) AS (id, outward)"
    )
    degrees = endpoints.groupBy("id").agg(
        F.count_if(F.col("tie") != F.col("outward")).alias("followers"),
        F.count_if(F.col("tie").bitwiseAND(F.col("outward")) != 0).alias("followees"),
        F.count_if(F.col("tie") == MUTUAL).alias("mutual"),
    )
    path_count = F.col("followers") * F.col("followees") - F.col("mutual")
    return degrees.withColumn("through_paths", path_count)


def compute_vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return ``id, followers, followees, mutual, through_paths`` over the distinct edges.

    ``through_paths`` counts the two-hop paths between different ids that pass through a vertex.
    """
    degrees = compute_degrees_from_undirected(
        to_undirected_edges(with_bounded_partitions(edges, _ROWS_PER_EDGE))
    )
    return bind_to_session(edges.sparkSession, checkpoint(degrees))


def _sum_or_zero(column: Column | str, alias: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).alias(alias)


def build_integrity_report(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return a single row counting the data quality issues that distort ranks.

    ``edge_rows`` and ``null_rows`` cover all rows. ``repeated_rows``, ``self_rows``,
    ``unknown_src_rows``, ``unknown_dst_rows`` and ``isolated_vertices`` only consider edges with
    non-null endpoints.
    """
    is_complete = F.col("src").isNotNull() & F.col("dst").isNotNull()
    row_count = F.col("count")
    by_pair = (
        edges.groupBy("src", "dst")
        .count()
        .select(
            row_count.alias("edge_rows"),
            F.when(~is_complete, row_count).alias("null_rows"),
            F.when(is_complete, row_count - 1).alias("repeated_rows"),
            F.when(F.col("src") == F.col("dst"), row_count).alias("self_rows"),
        )
    )
    endpoint_counts = (
        to_bidirectional_edges(drop_null_edges(edges))
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.count_if(~F.col("backward")).alias("as_src"),
            F.count_if("backward").alias("as_dst"),
        )
    )
    is_unknown = F.col("vertices").isNull()
    by_id = endpoint_counts.join(
        vertices.select("id", F.lit(1).alias("vertices")), "id", "full"
    ).select(
        F.when(is_unknown, F.col("as_src")).alias("unknown_src_rows"),
        F.when(is_unknown, F.col("as_dst")).alias("unknown_dst_rows"),
        "vertices",
        F.when(F.col("as_src").isNull(), 1).alias("isolated_vertices"),
    )
    counts = by_pair.unionByName(by_id, allowMissingColumns=True)
    return counts.agg(*(_sum_or_zero(name, name) for name in counts.columns))
