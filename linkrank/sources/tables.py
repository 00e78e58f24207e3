"""Schemas and I/O for the input tables, each stored in the data directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "accounts": "id BIGINT, topic STRING, verified BOOLEAN, joined_on DATE",
    "follows": "src BIGINT, dst BIGINT, followed_at TIMESTAMP",
    "follow_events": (
        "event_id BIGINT, src BIGINT, dst BIGINT, kind STRING, "
        "event_time TIMESTAMP, received_at TIMESTAMP"
    ),
    "stored_ranks": "id BIGINT, rank_value DOUBLE",
    "account_reviews": "id BIGINT, is_spam BOOLEAN, reviewed_at TIMESTAMP",
    "teleport_sets": "set_name STRING, id BIGINT",
    "adjacency_lines": "file_name STRING, line STRING",
    "follow_lines": "file_name STRING, line STRING",
    "rank_lines": "run_date DATE, line STRING",
    "chain_links": "src BIGINT, dst BIGINT",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_network(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the follower graph's vertex and edge tables, ``accounts`` and ``follows``."""
    return read_table(spark, data_dir, "accounts"), read_table(
        spark, data_dir, "follows"
    )


def read_stored_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored rank vector as ``id, rank``."""
    return read_table(spark, data_dir, "stored_ranks").select(
        "id", F.col("rank_value").alias("rank")
    )


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as Parquet to a new directory and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
