"""Jobs that load text files into typed tables and export tables as text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.operators.graph import adjacency_to_edges, edges_to_adjacency
from linkrank.operators.propagation import uniform_ranks
from linkrank.operators.rank_runs import get_run_ranks
from linkrank.sources.adjacency import AdjacencyFiles, write_adjacency
from linkrank.sources.follower_lists import read_follower_lines
from linkrank.sources.rank_tuples import list_runs, parse_rank_tuples, read_run_lines
from linkrank.sources.tables import write_table
from linkrank.sources.versioned import HistoryTable


def _read_validated_records(
    spark: SparkSession, source: str, output: str, quarantine: str | None
) -> DataFrame:
    storage.require_absent(spark, output, quarantine)
    files = AdjacencyFiles(spark, source)
    files.screen(quarantine)
    return files.records()


def load_adjacency_files(
    spark: SparkSession, source: str, output: str, quarantine: str | None = None
) -> DataFrame:
    """Load adjacency files into a table of ``id, neighbors, rank, valid_lines``.

    Invalid lines and duplicate ids fail the job unless a ``quarantine`` table is provided.
    """
    return write_table(
        _read_validated_records(spark, source, output, quarantine), output
    )


def convert_adjacency_files(
    spark: SparkSession, source: str, output: str, quarantine: str | None = None
) -> DataFrame:
    """Convert adjacency files to an edge table of ``src, position, dst``.

    Invalid lines and duplicate ids fail the job unless a ``quarantine`` table is provided.
    """
    return write_table(
        adjacency_to_edges(_read_validated_records(spark, source, output, quarantine)),
        output,
    )


def validate_adjacency_files(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Write ``file_name, line, reason, copies`` for every line that fails strict validation."""
    storage.require_absent(spark, output)
    return write_table(AdjacencyFiles(spark, source).faults().drop("dropped"), output)


def export_adjacency_files(vertices: DataFrame, edges: DataFrame, output: str) -> None:
    """Export a graph as adjacency files with uniform initial ranks, for use as PageRank input."""
    storage.require_absent(vertices.sparkSession, output)
    write_adjacency(edges_to_adjacency(uniform_ranks(vertices), edges), output)


def load_follower_lists(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> DataFrame:
    """Load follower lists into a table of ``src, dst, copies``, quarantining invalid lines."""
    storage.require_absent(spark, output, quarantine)
    lines = read_follower_lines(spark, source)
    lines.filter(~F.col("valid")).select("file_name", "line").write.parquet(quarantine)
    edges = (
        lines.filter("valid").groupBy("src", "dst").agg(F.count("*").alias("copies"))
    )
    return write_table(edges, output)


def get_rank_history_table(spark: SparkSession, path: str) -> HistoryTable:
    """Return the ``run_date, id, rank`` table maintained by :func:`load_rank_runs`."""
    return HistoryTable(
        spark, path, "run_date DATE, id BIGINT, rank DOUBLE", "run_date"
    )


def get_rank_quarantine_table(spark: SparkSession, path: str) -> HistoryTable:
    """Return the ``run_date, line`` table of invalid lines written by :func:`load_rank_runs`."""
    return HistoryTable(spark, path, "run_date DATE, line STRING", "run_date")


def load_rank_runs(
    spark: SparkSession, source: str, history: str, quarantine: str
) -> DataFrame:
    """Load rank files, one directory per run, into a history table and return the full history.

    Runs found under ``source`` overwrite their previously loaded rows in both the history and
    quarantine tables. Other runs are left unchanged.
    """
    runs = list_runs(spark, source)
    lines = parse_rank_tuples(read_run_lines(spark, source))
    get_rank_quarantine_table(spark, quarantine).replace(
        lines.filter(~F.col("valid")), runs
    )
    history_table = get_rank_history_table(spark, history)
    history_table.replace(get_run_ranks(lines), runs)
    return history_table.read()
