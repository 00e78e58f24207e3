"""Follower triangles: directed cycles x -> y -> z -> x of three distinct ids.

Nulls, duplicate edges and self-loops are ignored. Rotations of a cycle count as the same triangle,
while the reverse direction counts separately. See :mod:`linkrank.operators.ties` for the algorithm.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.times import utc_date
from linkrank.operators.degrees import compute_degrees_from_undirected
from linkrank.operators.graph import GraphWithStats, to_bidirectional_edges
from linkrank.operators.ties import (
    BACKWARD,
    FORWARD,
    MUTUAL,
    TrioSearch,
    sort_triple,
    direction_bits,
    to_undirected_edges,
)
from linkrank.plans.checkpoints import checkpoint
from linkrank.plans.skew import HotKeys, balanced_join, lookup
from linkrank.session import literal_frame

MAX_BROADCAST_EDGES = 2_000_000
"""Maximum undirected edge count for broadcasting adjacency lists, at under 100 bytes per edge."""

TRIANGLE_TYPES = (
    "cycle",
    "transitive",
    "pair_followed",
    "pair_follows",
    "pair_cycle",
    "two_mutual",
    "all_mutual",
)

# Offset that maps the epoch day of any timestamp to a positive 31-bit integer.
_DAY_OFFSET = 2**30


def _map_cycle_edges(edge_fn: Callable[[str, int], Column]) -> list[list[Column]]:
    """Apply ``edge_fn(side, direction)`` to each edge of x -> y -> z -> x and of its reverse."""
    return [
        [edge_fn("xy", direction), edge_fn("yz", direction), edge_fn("xz", opposite)]
        for direction, opposite in ((FORWARD, BACKWARD), (BACKWARD, FORWARD))
    ]


def _cycle_flags() -> list[Column]:
    """Return flags for whether the cycle x -> y -> z -> x and its reverse are present."""
    edge_flags = _map_cycle_edges(
        lambda side, direction: F.col(side).bitwiseAND(direction) != 0
    )
    return [first & second & third for first, second, third in edge_flags]


def cycle_count() -> Column:
    """Return the number of directed cycles in an undirected triangle: 0, 1 or 2."""
    has_forward, has_reverse = _cycle_flags()
    return has_forward.cast("int") + has_reverse.cast("int")


def _edge_count(search: TrioSearch) -> Column:
    return search.graph.edges.agg(
        F.coalesce(F.sum(F.bit_count("tie")), F.lit(0))
    ).scalar()


def _count(search: TrioSearch) -> DataFrame:
    triangles = search.trios().agg(
        F.coalesce(F.sum(cycle_count()), F.lit(0)).alias("triangles")
    )
    return triangles.select(_edge_count(search).alias("edges"), "triangles")


def triangle_count(edges: DataFrame) -> DataFrame:
    """Return one row of ``edges, triangles``, using a shuffle join that scales to any graph."""
    return _count(TrioSearch(to_undirected_edges(edges)))


def triangle_count_broadcast(
    edges: DataFrame, max_ties: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Count triangles with a broadcast join, or a shuffle above ``max_ties`` undirected edges."""
    return _count(TrioSearch(to_undirected_edges(edges), max_ties))


def triangle_list(edges: DataFrame) -> DataFrame:
    """Return each triangle as ``x, y, z`` in cycle order, starting at its smallest id."""
    has_forward, has_reverse = _cycle_flags()
    orientations = F.array(
        F.struct(has_forward.alias("closed"), "y", "z"),
        F.struct(
            has_reverse.alias("closed"), F.col("z").alias("y"), F.col("y").alias("z")
        ),
    )
    undirected_triangles = TrioSearch(to_undirected_edges(edges)).trios()
    return (
        undirected_triangles.select("x", F.inline(orientations))
        .filter("closed")
        .drop("closed")
    )


def triangles_per_vertex(edges: DataFrame) -> DataFrame:
    """Return ``id, triangles, closure`` for each vertex.

    ``closure`` is the fraction of two-hop paths through the vertex that close into a triangle.
    """
    search = TrioSearch(to_undirected_edges(edges))
    counts = (
        search.trios()
        .select(
            cycle_count().alias("cycles"), F.explode(F.array("x", "y", "z")).alias("id")
        )
        .groupBy("id")
        .agg(F.sum("cycles").alias("triangles"))
    )
    vertices = (
        compute_degrees_from_undirected(search.graph.edges)
        .join(counts, "id", "left")
        .fillna(0, ["triangles"])
    )
    return vertices.select(
        "id", "triangles", F.try_divide("triangles", "through_paths").alias("closure")
    )


def _pack_first_months() -> Column:
    """Pack the month of the first follow in each direction into one edge label.

    Each direction takes 32 bits and is 0 if there is no follow. Labels are copied along with the
    adjacency lists, where two timestamps would take more space than the ids.
    """
    encoded_months = []
    for direction in (FORWARD, BACKWARD):
        earliest = F.min(F.when(direction_bits() == direction, F.col("followed_at")))
        month = (
            F.unix_date(F.trunc(utc_date(earliest), "month")).cast("long") + _DAY_OFFSET
        )
        encoded_months.append(F.coalesce(month, F.lit(0)))
    return F.shiftleft(encoded_months[0], 32) + encoded_months[1]


def _unpack_first_month(side: str, direction: int) -> Column:
    return F.shiftright(side, 32) if direction == FORWARD else F.col(side) % 2**32


def triangles_by_month(follows: DataFrame) -> DataFrame:
    """Return ``month_start, new_triangles, total_triangles`` per UTC month with new triangles.

    An edge is dated by its earliest ``followed_at``, and a triangle by its latest edge.
    """
    dated_follows = follows.filter(F.col("followed_at").isNotNull())
    undirected_triangles = TrioSearch(
        to_undirected_edges(dated_follows, _pack_first_months())
    ).trios()
    closing_months = [
        F.when(F.least(*edge_months) > 0, F.greatest(*edge_months) - _DAY_OFFSET).cast(
            "int"
        )
        for edge_months in _map_cycle_edges(_unpack_first_month)
    ]
    monthly_counts = (
        undirected_triangles.select(F.explode(F.array(*closing_months)).alias("month"))
        .dropna()
        .groupBy(F.date_from_unix_date("month").alias("month_start"))
        .agg(F.count("*").alias("new_triangles"))
    )
    # An unpartitioned window is safe because there are at most twelve rows per year.
    cumulative_window = Window.orderBy("month_start")
    return monthly_counts.withColumn(
        "total_triangles", F.sum("new_triangles").over(cumulative_window)
    )


def triangle_census(edges: DataFrame) -> DataFrame:
    """Return ``shape, trios``: undirected triangle counts, classified by edge directions.

    Without a mutual pair, a triangle is a ``cycle`` or ``transitive``. With one, the third vertex
    follows both members (``pair_followed``), both follow it (``pair_follows``), or one of each
    (``pair_cycle``). The rest are ``two_mutual`` and ``all_mutual``. Every shape gets a row.
    """
    xy, xz, yz = F.col("xy"), F.col("xz"), F.col("yz")
    mutual_pairs = sum((side == MUTUAL).cast("int") for side in (xy, xz, yz))
    is_cyclic = cycle_count() > 0
    third_follows_pair = (
        F.when(xy == MUTUAL, xz == BACKWARD)
        .when(xz == MUTUAL, yz == FORWARD)
        .otherwise(xy == FORWARD)
    )
    shape = (
        F.when(mutual_pairs == 0, F.when(is_cyclic, "cycle").otherwise("transitive"))
        .when(mutual_pairs == 2, "two_mutual")
        .when(mutual_pairs == 3, "all_mutual")
        .when(is_cyclic, "pair_cycle")
        .when(third_follows_pair, "pair_followed")
        .otherwise("pair_follows")
    )
    classified = TrioSearch(to_undirected_edges(edges)).trios().select(shape, F.lit(1))
    zero_counts = [(name, 0) for name in TRIANGLE_TYPES]
    counts = literal_frame(
        edges.sparkSession, zero_counts, "shape STRING, trios INT"
    ).union(classified)
    return counts.groupBy("shape").agg(F.sum("trios").alias("trios"))


def _find_seed_cycles(graph: GraphWithStats) -> DataFrame:
    """Find cycles ``a, b, c`` that start with a seed edge, traversed forward or ``backward``.

    Each seed edge is expanded in the direction with the smaller fan-out.
    """
    seeds = graph.edges.filter("is_seed")
    for endpoint in ("src", "dst"):
        seeds = graph.attach(seeds, graph.degrees, endpoint)
    oriented_seeds = to_bidirectional_edges(seeds).filter(
        "backward = (src_followers < dst_followees)"
    )
    first_hops = checkpoint(
        oriented_seeds.selectExpr("backward", "src AS a", "dst AS b", "time AS ab")
    )

    hops = to_bidirectional_edges(graph.edges.select("src", "dst", "time"))
    paths = balanced_join(
        first_hops, hops.toDF("backward", "b", "c", "bc"), ["backward", "b"]
    )
    closing_hops = hops.toDF("backward", "c", "a", "ca")
    join_keys = ["backward", "c", "a"]
    return lookup(
        paths,
        closing_hops,
        join_keys,
        hot=HotKeys.of(paths, join_keys, graph.largest_degree),
    )


def triangles_through_seeds(graph: GraphWithStats) -> DataFrame:
    """Return ``x, y, z, closed_at`` for the triangles that contain a seed edge.

    Args:
        graph: Distinct edges ``src, dst, time, is_seed`` without self-loops. A triangle's
            ``closed_at`` is the latest ``time`` of its edges.
    """
    cycles = _find_seed_cycles(graph)
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    low, middle, high = sort_triple(a, b, c)
    ascending_hops = sum(hop.cast("int") for hop in (a < b, b < c, c < a))
    is_ascending = (ascending_hops == 2) != F.col("backward")
    return cycles.select(
        low.alias("x"),
        F.when(is_ascending, middle).otherwise(high).alias("y"),
        F.when(is_ascending, high).otherwise(middle).alias("z"),
        F.greatest("ab", "bc", "ca").alias("closed_at"),
    ).distinct()
