"""Read and write rank files, with one ``(id,rank)`` line per vertex.

Delivered runs are stored in partition directories named ``run_date=YYYY-MM-DD``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.functions.parsing import (
    with_pushdown_barrier,
    format_id_and_rank,
    to_finite_double,
    to_integer,
)
from linkrank.session import empty_frame


def parse_rank_tuples(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``id``, ``rank`` and ``valid``."""
    line = F.col("line")
    tuple_body = F.when(
        line.startswith("(") & line.endswith(")"),
        F.substring(line, 2, F.length(line) - 2),
    )
    parsed_columns = with_pushdown_barrier(
        id=to_integer(F.get("_fields", 0)), rank=to_finite_double(F.get("_fields", 1))
    )
    parsed = lines.withColumn("_fields", F.split(tuple_body, ",", 2)).select(
        *lines.columns, parsed_columns
    )
    return parsed.withColumn(
        "valid", F.col("id").isNotNull() & F.col("rank").isNotNull()
    )


def write_rank_tuples(ranks: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``id, rank`` as rank lines to a new directory. Row order is not guaranteed.

    A null id, or a null or non-finite rank, fails the job.

    Args:
        single_file: Write one file, for consumers that cannot read a directory. Lines are still
            formatted in parallel, but a single task writes them, so avoid this for large graphs.
    """
    lines = ranks.select(
        F.concat(F.lit("("), F.concat_ws(",", *format_id_and_rank()), F.lit(")"))
    )
    (lines.repartition(1) if single_file else lines).write.text(path)


def read_rank_tuples(spark: SparkSession, path: str) -> DataFrame:
    """Read one run's rank files as ``id, rank``. An invalid line fails the job that reads it."""
    parsed = parse_rank_tuples(spark.read.text(path).withColumnRenamed("value", "line"))
    parse_error = F.raise_error(F.concat(F.lit("invalid rank line: "), "line"))
    return parsed.select(
        *(
            F.when(parsed.valid, parsed[name]).otherwise(parse_error).alias(name)
            for name in ("id", "rank")
        )
    )


def write_run_files(lines: DataFrame, path: str) -> None:
    """Write ``run_date, line`` rows as text files partitioned by ``run_date``."""
    lines.select("run_date", "line").write.partitionBy("run_date").text(path)


def read_run_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all runs under ``path`` as ``run_date, line``."""
    if storage.exists(spark, path) and not list_runs(spark, path):
        return empty_frame(spark, "run_date DATE, line STRING")
    lines = spark.read.schema("value STRING, run_date DATE").text(path)
    return lines.select("run_date", F.col("value").alias("line"))


def list_runs(spark: SparkSession, path: str) -> list[date]:
    """Return the dates of all run partitions under ``path``, including empty ones."""
    partition_dirs = storage.find(spark, path, "run_date=*")
    return [
        date.fromisoformat(dir_name.partition("=")[2]) for dir_name in partition_dirs
    ]
