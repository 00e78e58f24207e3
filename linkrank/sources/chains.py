"""Generate the benchmark graph: k disjoint chains of k vertices each, with ids 1 to k^2.

All chains must converge to the same ranks, which makes results easy to validate at any scale. The
graph is generated in parallel and without a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.skew import partitions_for

SINK_ID = 0
"""Id of the synthetic sink vertex that chain ends point to, used in edge lists and rank files."""


def chain_vertices(spark: SparkSession, k: int) -> DataFrame:
    """Generate the ``id`` of every vertex."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    return spark.range(1, k * k + 1, numPartitions=partitions_for(spark, k * k))


def is_chain_end(k: int) -> Column:
    """Return a predicate that is true where ``id`` is the last vertex of its chain."""
    return F.col("id") % k == 0


def chain_adjacency(
    spark: SparkSession, k: int, initial_rank: float | None = None
) -> DataFrame:
    """Generate the chains as ``id, neighbors, rank``. ``initial_rank`` defaults to 1/k^2."""
    vertices = chain_vertices(spark, k)
    neighbors = F.when(is_chain_end(k), F.array()).otherwise(F.array(F.col("id") + 1))
    rank = 1.0 / (k * k) if initial_rank is None else float(initial_rank)
    return vertices.select(
        "id", neighbors.alias("neighbors"), F.lit(rank).alias("rank")
    )


def chain_edges(spark: SparkSession, k: int, sink_id: int | None = None) -> DataFrame:
    """Generate the chains as ``src, dst`` edges. Chain ends point to ``sink_id``, if given."""
    dst = F.when(is_chain_end(k), F.lit(sink_id)).otherwise(F.col("id") + 1)
    edges = chain_vertices(spark, k).select(F.col("id").alias("src"), dst.alias("dst"))
    return edges.filter(F.col("dst").isNotNull())
