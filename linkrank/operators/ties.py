"""Undirected edges (ties) of the follow graph, and enumeration of undirected triangles (trios).

Triangles are found without materializing two-hop paths, of which one popular account can have
trillions. Vertices are ordered by degree, and each adjacency list keeps only the neighbors that
come later in that order. For T undirected edges, a list has at most sqrt(2T) entries regardless of
skew, and the lists of hubs are nearly empty. Each triangle then appears exactly once, in the
intersection of the lists of its first two vertices (Schank and Wagner, "Finding, Counting and
Listing All Triangles in Large Graphs", 2005).
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import GraphWithStats
from linkrank.plans.checkpoints import checkpoint
from linkrank.plans.skew import lookup, partitions_for

log = logging.getLogger(__name__)

# Direction bits: the smaller id follows the larger, the larger follows the smaller, or both.
FORWARD = 1
BACKWARD = 2
MUTUAL = FORWARD | BACKWARD

# Size of an adjacency list entry in rows, for partition sizing. Each edge is sorted into its list
# along with both endpoint degrees.
_ROWS_PER_ENTRY = 8


def direction_bits() -> Column:
    """Return the direction bit that a directed edge sets on its undirected edge."""
    return (
        F.when(F.col("src") < F.col("dst"), FORWARD).otherwise(BACKWARD).cast("tinyint")
    )


def to_undirected_edges(edges: DataFrame, label_agg: Column | None = None) -> DataFrame:
    """Return ``src, dst, tie`` for each pair of distinct adjacent ids, with ``src < dst``.

    Args:
        label_agg: An aggregate over each pair's rows to store in ``tie`` instead of the
            direction bits.
    """
    src, dst = F.col("src"), F.col("dst")
    if label_agg is None:
        label_agg = F.bit_or(direction_bits())
    pairs = edges.filter(src != dst).groupBy(F.least(src, dst), F.greatest(src, dst))
    return pairs.agg(label_agg).toDF("src", "dst", "tie")


class TrioSearch:
    """Enumerates undirected triangles by intersecting degree-ordered adjacency lists."""

    def __init__(
        self, undirected_edges: DataFrame, max_broadcast_edges: int = 0
    ) -> None:
        """Build the adjacency lists, which are broadcast up to ``max_broadcast_edges`` edges."""
        self.graph = graph = GraphWithStats(undirected_edges)
        self._broadcast = graph.edge_count <= max_broadcast_edges
        if max_broadcast_edges and not self._broadcast:
            log.info(
                "%d ties are too many to broadcast, and are shuffled", graph.edge_count
            )
        src_first = F.col("src_degree") <= F.col("dst_degree")
        neighbor = F.struct(
            F.greatest("src_degree", "dst_degree"),
            F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("id"),
            "tie",
        )
        self._lists = checkpoint(
            graph.with_both_ends(graph.degrees.select("id", "degree"))
            .withColumn("id", F.when(src_first, F.col("src")).otherwise(F.col("dst")))
            .repartition(
                partitions_for(graph.spark, graph.edge_count * _ROWS_PER_ENTRY), "id"
            )
            .groupBy("id")
            .agg(F.sort_array(F.collect_list(neighbor)).alias("later"))
            .select(
                "id", F.col("later.id").alias("ids"), F.col("later.tie").alias("ties")
            )
        )

    def _openings(self) -> DataFrame:
        """Return the candidate first edges ``a, b``, with a's neighbors after b as ``a_ids``."""
        slice_args = F.col("index") + 2, F.size("ids")
        return (
            self._lists.select("*", F.posexplode("ids").alias("index", "b"))
            .filter(F.col("index") + 1 < F.size("ids"))
            .select(
                F.col("id").alias("a"),
                "b",
                F.get("ties", "index").alias("ab"),
                F.slice("ids", *slice_args).alias("a_ids"),
                F.slice("ties", *slice_args).alias("a_ties"),
            )
        )

    def trios(self) -> DataFrame:
        """Return each undirected triangle as ``x < y < z`` with its edge labels ``xy, xz, yz``."""
        candidates = self._openings()
        adjacency_lists = self._lists.toDF("b", "b_ids", "b_ties")
        if self._broadcast:
            joined = candidates.join(F.broadcast(adjacency_lists), "b")
        else:
            joined = lookup(candidates, adjacency_lists, "b", hot=self.graph.hubs)
        triangles = joined.withColumn(
            "c", F.explode(F.array_intersect("a_ids", "b_ids"))
        )

        a, b, c = F.col("a"), F.col("b"), F.col("c")
        ac = F.element_at("a_ties", F.array_position("a_ids", c).cast("int"))
        bc = F.element_at("b_ties", F.array_position("b_ids", c).cast("int"))

        def opposite_side(vertex: Column) -> Column:
            return F.when(vertex == a, bc).when(vertex == b, ac).otherwise(F.col("ab"))

        x, y, z = sort_triple(a, b, c)
        vertices = x.alias("x"), y.alias("y"), z.alias("z")
        sides = (
            opposite_side(z).alias("xy"),
            opposite_side(y).alias("xz"),
            opposite_side(x).alias("yz"),
        )
        return triangles.select(*vertices, *sides)


def sort_triple(a: Column, b: Column, c: Column) -> tuple[Column, Column, Column]:
    """Return the three values in ascending order."""
    middle = F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))
    return F.least(a, b, c), middle, F.greatest(a, b, c)
