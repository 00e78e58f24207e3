"""Jobs that count triangles in the follower graph and write the result."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.operators.graph import get_induced_edges
from linkrank.operators.triangles import triangle_count, triangle_count_broadcast
from linkrank.plans.checkpoints import checkpoint_and_count, checkpoint_and_measure
from linkrank.sources.follower_lists import read_follower_lines
from linkrank.sources.tables import write_table

log = logging.getLogger(__name__)


def count_file_triangles(
    spark: SparkSession, source: str, output: str, broadcast: bool = False
) -> DataFrame:
    """Count the triangles in a directory of follower lists and write ``edges, triangles``.

    Args:
        broadcast: Use a broadcast (map-side) join if the graph is small enough.
    """
    storage.require_absent(spark, output)
    edges, metrics = checkpoint_and_measure(
        read_follower_lines(spark, source).select("src", "dst", "valid"),
        invalid=F.count_if(~F.col("valid")),
    )
    log.info("%d invalid lines in %s", metrics["invalid"], source)
    counts = triangle_count_broadcast(edges) if broadcast else triangle_count(edges)
    return write_table(counts, output)


def count_verified_triangles(
    vertices: DataFrame, edges: DataFrame, output: str
) -> DataFrame:
    """Count the triangles among the ``verified`` vertices and write ``edges, triangles``."""
    storage.require_absent(vertices.sparkSession, output)
    verified, num_verified = checkpoint_and_count(
        vertices.filter("verified").select("id")
    )
    return write_table(
        triangle_count_broadcast(get_induced_edges(verified, edges, num_verified)),
        output,
    )
