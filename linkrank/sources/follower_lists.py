"""Follower lists as text: one line ``follower,followee`` per follow."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.parsing import with_pushdown_barrier, to_integer
from linkrank.sources.text import read_lines


def read_follower_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse every line as ``file_name, line, src, dst, valid``.

    A valid line contains exactly two 64-bit integers, optionally surrounded by spaces. For an
    invalid line, at least one of ``src`` and ``dst`` is null.
    """
    src, dst = (to_integer(F.trim(F.get("fields", index))) for index in range(2))
    return (
        read_lines(spark, path)
        .withColumn("fields", F.split("line", ",", 2))
        .select("file_name", "line", with_pushdown_barrier(src=src, dst=dst))
        .withColumn("valid", F.col("src").isNotNull() & F.col("dst").isNotNull())
    )
