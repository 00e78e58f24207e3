"""Helpers that stage tables of text lines as input for file jobs and read the output back."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from linkrank.plans.checkpoints import new_work_dir
from linkrank.sources.adjacency import format_neighbors, read_written_adjacency
from linkrank.sources.tables import read_table
from linkrank.sources.text import write_lines


class JobPaths(NamedTuple):
    """The paths used by a file job. Only ``source`` exists before the job runs."""

    source: str
    output: str
    quarantine: str


def new_job_paths(spark: SparkSession, purpose: str) -> JobPaths:
    """Return the paths for one job, under a new work directory on shared storage."""
    work_dir = new_work_dir(spark, purpose)
    return JobPaths(*(f"{work_dir}/{name}" for name in JobPaths._fields))


def stage_source_files(spark: SparkSession, data_dir: str, table_name: str) -> JobPaths:
    """Write the lines of a ``file_name, line`` table, unchanged, as a new job's source files."""
    paths = new_job_paths(spark, table_name)
    write_lines(read_table(spark, data_dir, table_name), paths.source)
    return paths


def read_adjacency_output(spark: SparkSession, path: str) -> DataFrame:
    """Read adjacency output files as ``id, neighbors, rank``, with comma-separated neighbors."""
    return read_written_adjacency(spark, path).withColumn(
        "neighbors", format_neighbors()
    )
