"""Edge list transformations, and conversions between edge lists and adjacency lists."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.plans.checkpoints import (
    MeasuredFrame,
    checkpoint_and_count,
    checkpoint_and_measure,
)
from linkrank.plans.skew import (
    HotKeys,
    fits_broadcast,
    find_join_hot_keys,
    lookup,
    salted_lookup,
    bloom_prefilter,
)


def drop_null_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with a null endpoint. Duplicates and self-loops are kept, as each carries rank."""
    return edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())


def to_simple_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct ``src, dst`` pairs, without nulls or self-loops."""
    return edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Emit every edge in both directions, with ``backward`` set on the reversed copy."""
    both_directions = F.expr(
        "stack(2, false, src, dst, true, dst, src) AS (backward, src, dst)"
    )
    return edges.select(
        both_directions, *(name for name in edges.columns if name not in ("src", "dst"))
    )


def get_vertex_ids(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoint ids, ignoring edges with a null endpoint."""
    return (
        drop_null_edges(edges)
        .select(F.explode(F.array("src", "dst")).alias("id"))
        .distinct()
    )


def count_edges_by_endpoint(
    edges: DataFrame, endpoint: str, count_col: str
) -> DataFrame:
    """Return ``id`` and, in ``count_col``, the number of edges with that id at ``endpoint``."""
    return edges.groupBy(F.col(endpoint).alias("id")).agg(F.count("*").alias(count_col))


def rename_for_endpoint(vertices: DataFrame, endpoint: str) -> DataFrame:
    """Rename vertex columns for a join: ``id`` to ``<endpoint>`` and ``x`` to ``<endpoint>_x``."""
    return vertices.toDF(
        *(
            endpoint if name == "id" else f"{endpoint}_{name}"
            for name in vertices.columns
        )
    )


def filter_edges_by_source(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep the non-null edges whose source is in ``vertices``. Their targets may be unknown."""
    return lookup(
        drop_null_edges(edges),
        rename_for_endpoint(vertices.select("id"), "src"),
        "src",
        "semi",
    )


def join_edge_endpoints(
    sources: DataFrame, targets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Inner-join edges to two vertex tables, adding their columns as ``src_x`` and ``dst_x``.

    The edges are scanned twice: to find the hot keys of both endpoints, and for the join.
    """
    valid_edges = drop_null_edges(edges)
    endpoint_ids = valid_edges.select(F.explode(F.array("src", "dst")).alias("id"))
    hot_keys = find_join_hot_keys(endpoint_ids, "id", sources, targets)
    with_sources = salted_lookup(
        valid_edges, rename_for_endpoint(sources, "src"), "src", hot_keys
    )
    return salted_lookup(
        with_sources, rename_for_endpoint(targets, "dst"), "dst", hot_keys
    )


def get_induced_edges(
    vertices: DataFrame, edges: DataFrame, vertex_count: int | None = None
) -> DataFrame:
    """Return the edges with both endpoints in ``vertices``.

    The vertices are broadcast if ``vertex_count`` is small enough.
    """
    if not fits_broadcast(vertices, vertex_count):
        return join_edge_endpoints(vertices, vertices, edges)
    with_sources = edges.join(F.broadcast(rename_for_endpoint(vertices, "src")), "src")
    return with_sources.join(F.broadcast(rename_for_endpoint(vertices, "dst")), "dst")


def source_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the vertices with no incoming edges."""
    return vertices.join(
        edges.select(F.col("dst").alias("id")).distinct(), "id", "anti"
    )


def find_dangling_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the vertices with no outgoing edges, ignoring edges with a null endpoint."""
    return source_vertices(vertices, reverse_edges(drop_null_edges(edges)))


def route_dangling_to_sink(
    vertices: DataFrame, edges: DataFrame, sink_id: int
) -> DataFrame:
    """Return ``src, dst, added``: the vertices' edges, plus one to the sink per dangling vertex."""
    existing_edges = filter_edges_by_source(vertices, edges).select(
        "src", "dst", F.lit(False).alias("added")
    )
    dangling = find_dangling_vertices(vertices, edges)
    return existing_edges.union(
        dangling.select("id", F.lit(sink_id).cast("bigint"), F.lit(True))
    )


def has_no_neighbors() -> Column:
    """Return a predicate for adjacency records whose neighbor list is empty or null."""
    return F.col("neighbors").isNull() | (F.size("neighbors") == 0)


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """Explode adjacency lists into ``src, position, dst`` rows, with 1-based positions."""
    exploded = adjacency.select("id", F.posexplode("neighbors").alias("index", "dst"))
    return exploded.select(
        F.col("id").alias("src"), (F.col("index") + 1).alias("position"), "dst"
    )


def edges_to_adjacency(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``neighbors`` column with each vertex's edge targets in ascending order.

    A list is a single value, so it must ultimately fit in one task. The edges of a hot source are
    still sorted and collected across many tasks, so the final task only concatenates the chunks.
    """
    out_edges = drop_null_edges(edges).select(F.col("src").alias("id"), "dst")
    sorted_targets = F.sort_array(F.collect_list("dst")).alias("neighbors")
    hot_keys = HotKeys.of(out_edges, "id")
    neighbor_lists = (
        out_edges.filter(~hot_keys.match("id")).groupBy("id").agg(sorted_targets)
    )
    if hot_keys:
        hot_edges = out_edges.filter(hot_keys.match("id")).repartitionByRange(
            "id", "dst"
        )
        hot_edges = hot_edges.withColumn("piece", F.spark_partition_id())
        chunks = hot_edges.groupBy("id", "piece").agg(sorted_targets)
        merged_chunks = F.flatten(F.sort_array(F.collect_list("neighbors")))
        neighbor_lists = neighbor_lists.union(chunks.groupBy("id").agg(merged_chunks))
    adjacency = vertices.join(neighbor_lists, "id", "left")
    return adjacency.withColumn("neighbors", F.coalesce("neighbors", F.array()))


class GraphWithStats:
    """A checkpointed edge list with cached statistics for choosing a join strategy."""

    def __init__(self, edges: DataFrame) -> None:
        self.spark = edges.sparkSession
        self.edges, self.edge_count = checkpoint_and_count(edges)

    @cached_property
    def _measured_degrees(self) -> MeasuredFrame:
        degrees = (
            to_bidirectional_edges(self.edges)
            .groupBy(F.col("src").alias("id"))
            .agg(
                F.count_if("backward").alias("followers"), F.count("*").alias("degree")
            )
            .withColumn("followees", F.col("degree") - F.col("followers"))
        )
        return checkpoint_and_measure(
            degrees, vertices=F.count("*"), largest=F.max("degree")
        )

    @property
    def degrees(self) -> DataFrame:
        """``id, followers, followees`` and their sum, ``degree``, for every endpoint id."""
        return self._measured_degrees[0]

    @property
    def vertex_count(self) -> int:
        """The number of distinct endpoint ids."""
        return self._measured_degrees[1]["vertices"]

    @property
    def largest_degree(self) -> int:
        """The maximum vertex degree."""
        return self._measured_degrees[1]["largest"] or 0

    @cached_property
    def hubs(self) -> HotKeys:
        """The hot keys: vertices with too many edges for one task."""
        return HotKeys.from_counts(self.degrees, "id", "degree", self.largest_degree)

    def attach(
        self, edges: DataFrame, vertices: DataFrame, endpoint: str, how: str = "inner"
    ) -> DataFrame:
        """Join a narrow ``vertices`` table to ``edges`` on ``endpoint``.

        The vertex columns are renamed by :func:`rename_for_endpoint`.
        """
        return lookup(
            edges,
            rename_for_endpoint(vertices, endpoint),
            endpoint,
            how,
            hot=self.hubs,
            table_rows=self.vertex_count,
        )

    def edges_near(self, vertices: DataFrame, *endpoints: str) -> DataFrame:
        """Return a superset of the edges with any of ``endpoints`` in ``vertices``.

        The edges are not shuffled. If :meth:`attach` would have to shuffle them, a Bloom filter
        drops most non-matching edges.
        """
        if fits_broadcast(vertices.select("id"), self.vertex_count):
            return self.edges
        return bloom_prefilter(self.edges, vertices.select("id"), *endpoints)

    def with_both_ends(
        self, vertices: DataFrame, how: str = "inner", edges: DataFrame | None = None
    ) -> DataFrame:
        """Join a narrow ``vertices`` table to both endpoints of ``edges`` (default: all edges)."""
        edges = self.edges if edges is None else edges
        return self.attach(
            self.attach(edges, vertices, "src", how), vertices, "dst", how
        )
