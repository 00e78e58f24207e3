"""Incremental detection of triangles closed by incoming follow events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.operators.changes import follow_events
from linkrank.operators.graph import (
    GraphWithStats,
    to_bidirectional_edges,
    to_simple_edges,
)
from linkrank.operators.triangles import triangles_through_seeds
from linkrank.plans.checkpoints import checkpoint
from linkrank.plans.skew import balanced_join, bloom_prefilter
from linkrank.session import literal_frame
from linkrank.sources.bucketed import BucketedTable
from linkrank.sources.versioned import SnapshotTable, UpsertTable
from linkrank.streaming.job import StreamJob

FOLLOWS_PER_BUCKET = 1_000_000

MAX_BUCKETS = 4096
"""Upper limit on the default bucket count. Each bucket is a directory that every batch lists."""

_TRIANGLES_SCHEMA = "x BIGINT, y BIGINT, z BIGINT, closed_at TIMESTAMP"
_EDGES_SCHEMA = "backward BOOLEAN, src BIGINT, dst BIGINT, followed_at TIMESTAMP"
_DEGREES_SCHEMA = "id BIGINT, followers BIGINT, followees BIGINT"
_LAYOUT_SCHEMA = "buckets INT"
_CLOSING_EDGE_COLUMNS = ["closing_src", "closing_dst"]


def _get_or_init_bucket_count(
    folder: str, follows: DataFrame, requested_buckets: int | None
) -> int:
    """Return the bucket count, which is fixed permanently by the first run in ``folder``."""
    spark = follows.sparkSession
    layout = SnapshotTable(spark, f"{folder}/layout", _LAYOUT_SCHEMA)
    if layout.latest_version() is None:
        storage.require_absent(spark, f"{folder}/graph")
        buckets = requested_buckets or min(
            follows.count() // FOLLOWS_PER_BUCKET + 1, MAX_BUCKETS
        )
        layout.publish(literal_frame(spark, [(buckets,)], _LAYOUT_SCHEMA))
    return layout.read().first().buckets


def _degrees(bidirectional_edges: DataFrame) -> DataFrame:
    degree_counts = F.count_if("backward"), F.count_if(~F.col("backward"))
    return (
        bidirectional_edges.groupBy("src")
        .agg(*degree_counts)
        .toDF("id", "followers", "followees")
    )


def _read_neighborhood_edges(
    batch_graph: GraphWithStats,
    edge_table: BucketedTable,
    degree_table: BucketedTable,
    version: int,
) -> DataFrame:
    """Read the stored edges that are in ``batch_graph`` or could form a triangle with its edges.

    The third vertex of a triangle on a -> b is both a followee of b and a follower of a. Only the
    shorter of these two adjacency lists is read, so following a hub does not scan the hub's other
    followers. A Bloom filter then drops most of the list's edges that have no closing edge.
    """
    stored_degrees = degree_table.matching(
        batch_graph.degrees.select("id"), before=version, unique=True
    )
    all_degrees = stored_degrees.union(
        batch_graph.degrees.select(*stored_degrees.columns)
    )
    degree_sums = (F.sum(name).alias(name) for name in ("followers", "followees"))
    edges_with_degrees = batch_graph.with_both_ends(
        checkpoint(all_degrees.groupBy("id").agg(*degree_sums))
    )
    oriented_edges = to_bidirectional_edges(edges_with_degrees).filter(
        "backward = (src_followers < dst_followees)"
    )
    first_hop = checkpoint(
        oriented_edges.selectExpr("backward", "src AS start", "dst AS src")
    )
    adjacent_edges = checkpoint(
        edge_table.matching(first_hop.drop("start"), before=version)
    )
    second_hop = adjacent_edges.withColumn("is_stored", F.lit(True))
    second_hop = second_hop.unionByName(
        to_bidirectional_edges(batch_graph.edges), allowMissingColumns=True
    )
    wedges = checkpoint(
        balanced_join(first_hop, second_hop, ["backward", "src"]).selectExpr(
            "if(backward, start, dst) AS closing_src",
            "if(backward, dst, start) AS closing_dst",
            "if(backward, dst, src) AS src",
            "if(backward, src, dst) AS dst",
            "followed_at",
            "is_stored",
        )
    )
    lookup_keys = batch_graph.edges.union(
        wedges.select(_CLOSING_EDGE_COLUMNS)
    ).withColumn("backward", F.lit(False))
    matched_edges = edge_table.matching(
        lookup_keys, before=version, unique=True, only=~F.col("backward")
    )
    matched_edges = checkpoint(matched_edges.drop("backward"))
    existing_edges = batch_graph.edges.union(matched_edges.select("src", "dst"))
    return matched_edges.union(
        bloom_prefilter(
            wedges.filter("is_stored"), existing_edges, _CLOSING_EDGE_COLUMNS
        ).select(matched_edges.columns)
    )


def _merge_new_edges(stored_edges: DataFrame, incoming_edges: DataFrame) -> DataFrame:
    """Merge stored and incoming edges into one ``src, dst, time, is_seed`` row per pair.

    A seed is an edge that is new or whose timestamp moved earlier.
    """
    is_initial_edge = F.bool_or(
        F.col("followed_at").isNull() & F.col("arrival").isNull()
    )
    earliest_time = F.when(
        ~is_initial_edge, F.least(F.min("followed_at"), F.min("arrival"))
    )
    return (
        stored_edges.unionByName(incoming_edges, allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(
            earliest_time.alias("time"),
            (~earliest_time.eqNullSafe(F.min("followed_at"))).alias("is_seed"),
        )
    )


class NewTriangles(StreamJob):
    """Maintains ``x, y, z, closed_at`` for triangles with at least one edge from the stream.

    The stored graph is initialized with the distinct edges of ``follows``, which have no timestamp.
    Each batch appends its new edges and re-appends those given an earlier timestamp by a late
    event. It loads only the stored edges that can close a triangle with them. Unfollows are
    ignored.

    Each edge is stored in both its source's followee list and its destination's follower list.
    These adjacency lists are bucketed, and a batch reads only the buckets that it needs.

    Args:
        buckets: Number of buckets. Defaults to one per ``FOLLOWS_PER_BUCKET`` rows of ``follows``.
            Increase it if the graph will grow significantly. A resumed job keeps its original
            bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        follows: DataFrame,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, folder)
        buckets = _get_or_init_bucket_count(folder, follows, buckets)
        edges = to_simple_edges(follows)
        self._graph = BucketedTable(
            spark, f"{folder}/graph", _EDGES_SCHEMA, ["backward", "src"], buckets
        )
        # Degrees only guide the search direction, so double-counting a re-appended edge is harmless.
        self._degrees = BucketedTable(
            spark, f"{folder}/degrees", _DEGREES_SCHEMA, ["id"], buckets
        )
        self._triangles = UpsertTable(
            spark, f"{folder}/triangles", _TRIANGLES_SCHEMA, ["x", "y", "z"]
        )
        self._add(
            edges.withColumn("followed_at", F.lit(None).cast("timestamp")), version=0
        )

    def _add(self, edges: DataFrame, version: int) -> None:
        self._graph.append(to_bidirectional_edges(edges), version)
        self._degrees.append(_degrees(self._graph.read_version(version)), version)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        incoming_edges = follow_events(batch).select(
            "src", "dst", F.col("event_time").alias("arrival")
        )
        batch_graph = GraphWithStats(to_simple_edges(incoming_edges))
        stored_edges = _read_neighborhood_edges(
            batch_graph, self._graph, self._degrees, version
        )
        neighborhood = GraphWithStats(_merge_new_edges(stored_edges, incoming_edges))
        self._add(
            neighborhood.edges.filter("is_seed").withColumnRenamed(
                "time", "followed_at"
            ),
            version,
        )
        self._triangles.upsert(triangles_through_seeds(neighborhood), batch_id)

    def result(self) -> DataFrame:
        return self._triangles.read()
