"""Read and write adjacency text files, with one ``id:neighbor,neighbor:rank`` line per vertex.

Ids are 64-bit integers and the rank is a finite decimal. Whitespace is not trimmed, empty neighbors
are skipped and fields after the third are ignored. Input and output share the format, so the output
of one PageRank run can be used as input to the next.
"""

import logging
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.parsing import (
    with_pushdown_barrier,
    format_id_and_rank,
    is_complete_list,
    to_finite_double,
    to_integer,
    to_integer_list,
)
from linkrank.plans.checkpoints import MeasuredFrame, checkpoint_and_measure
from linkrank.plans.skew import HotKeys, lookup
from linkrank.sources.text import MalformedInputError, read_lines

log = logging.getLogger(__name__)


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``id``, ``neighbors``, ``rank`` and ``reason``.

    ``reason`` is null for a valid line. Otherwise it names the first failed check: ``fields``,
    ``id``, ``neighbor`` or ``rank``.
    """
    field_exprs = {
        "id": to_integer(F.get("_fields", 0)),
        "neighbors": to_integer_list(F.get("_fields", 1)),
        "rank": to_finite_double(F.get("_fields", 2)),
    }
    reason = (
        F.when(F.size("_fields") < 3, "fields")
        .when(F.col("id").isNull(), "id")
        .when(~is_complete_list(F.col("neighbors")), "neighbor")
        .when(F.col("rank").isNull(), "rank")
    )
    parsed = lines.withColumn("_fields", F.split("line", ":", 4)).withColumns(
        field_exprs
    )
    parsed_columns = {name: F.col(name) for name in field_exprs}
    return parsed.select(
        *lines.columns, with_pushdown_barrier(**parsed_columns, reason=reason)
    )


def format_neighbors() -> Column:
    """Format the ``neighbors`` array as a comma-separated string."""
    return F.array_join(F.col("neighbors").cast("array<string>"), ",")


def _valid_id() -> Column:
    return F.when(F.col("reason").isNull(), F.col("id"))


def _line_fingerprint() -> Column:
    """Return a hash that identifies the retained line of an id without carrying its full text."""
    return F.xxhash64("line", "file_name")


class AdjacencyFiles:
    """Splits an adjacency file or directory into one record per vertex and rejected lines.

    Valid lines with the same id are deduplicated by keeping the bytewise smallest, so the result
    does not depend on how lines are distributed across files and tasks.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._lines = parse_adjacency(read_lines(spark, path))

    @cached_property
    def _scan(self) -> MeasuredFrame:
        """Deduplicated records and validation metrics. Invalid lines are grouped under a null id."""
        deduplicated = self._lines.groupBy(_valid_id()).agg(
            F.min(F.struct("line", "file_name")).alias("kept"),
            F.count("*").alias("valid_lines"),
        )
        # Re-parse the retained line to avoid shuffling both the raw text and the parsed values.
        deduplicated = parse_adjacency(
            deduplicated.select("kept.*", "valid_lines")
        ).select(
            _valid_id().alias("id"),
            "neighbors",
            "rank",
            "valid_lines",
            "file_name",
            _line_fingerprint().alias("kept"),
        )
        is_invalid = F.col("id").isNull()
        is_duplicate = ~is_invalid & (F.col("valid_lines") > 1)
        return checkpoint_and_measure(
            deduplicated,
            invalid_lines=F.coalesce(
                F.sum(F.when(is_invalid, F.col("valid_lines"))), F.lit(0)
            ),
            invalid_example=F.min(F.when(is_invalid, F.col("file_name"))),
            repeated_ids=F.count_if(is_duplicate),
            repeated_example=F.min(F.when(is_duplicate, F.col("id"))),
            most_lines=F.coalesce(F.max("valid_lines"), F.lit(0)),
        )

    def valid_lines(self) -> DataFrame:
        """Return ``id, neighbors, rank`` for every valid line, including duplicate ids."""
        return self._lines.filter(F.col("reason").isNull()).select(
            "id", "neighbors", "rank"
        )

    def records(self) -> DataFrame:
        """Return one ``id, neighbors, rank, valid_lines`` record per vertex."""
        deduplicated, _ = self._scan
        return deduplicated.filter(F.col("id").isNotNull()).drop("file_name", "kept")

    def faults(self) -> DataFrame:
        """Return ``file_name, line, reason, copies, dropped`` for lines a strict read rejects.

        All valid lines with a duplicate id have the reason ``repeated_id``. ``dropped`` is the
        number of copies that a lenient read discards: all but the one retained for the id, if any.
        """
        deduplicated, metrics = self._scan
        duplicate_ids = deduplicated.filter(
            F.col("id").isNotNull() & (F.col("valid_lines") > 1)
        )
        lines = lookup(
            self._lines.withColumn("id", _valid_id()),
            duplicate_ids.select("id", "kept"),
            "id",
            "left",
            hot=HotKeys.from_counts(
                deduplicated, "id", "valid_lines", metrics["most_lines"]
            ),
            table_rows=metrics["repeated_ids"],
        )
        reason = F.coalesce("reason", F.when(F.col("kept").isNotNull(), "repeated_id"))
        is_retained = F.col("kept").eqNullSafe(_line_fingerprint())
        return (
            lines.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .groupBy("file_name", "line", "reason")
            .agg(
                F.count("*").alias("copies"),
                (F.count("*") - F.max(is_retained.cast("int"))).alias("dropped"),
            )
        )

    def require_valid(self, allow_repeats: bool = False) -> None:
        """Raise :class:`MalformedInputError` on invalid lines or disallowed duplicate ids."""
        _, metrics = self._scan
        if metrics["invalid_lines"]:
            raise MalformedInputError(
                f"{self._path} has {metrics['invalid_lines']} invalid line(s), "
                f"one of them in {metrics['invalid_example']}"
            )
        if metrics["repeated_ids"] and not allow_repeats:
            raise MalformedInputError(
                f"{self._path} has {metrics['repeated_ids']} repeated id(s), "
                f"such as {metrics['repeated_example']}"
            )

    def screen(self, quarantine_path: str | None, allow_repeats: bool = False) -> None:
        """Write dropped lines to ``quarantine_path``, or validate strictly if it is ``None``."""
        if quarantine_path is None:
            self.require_valid(allow_repeats)
            return
        dropped = self.faults().filter(F.col("dropped") > 0)
        if allow_repeats:
            dropped = dropped.filter(F.col("reason") != "repeated_id")
        dropped.drop("copies").withColumnRenamed("dropped", "copies").write.parquet(
            quarantine_path
        )
        _, metrics = self._scan
        log.info(
            "%(invalid_lines)d invalid lines, %(repeated_ids)d repeated ids", metrics
        )


def read_adjacency(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Read adjacency files as ``id, neighbors, rank``. ``neighbors`` is never null.

    Args:
        on_error: ``fail`` raises on an invalid line or a duplicate id. ``drop`` discards invalid
            lines and deduplicates by id.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    files = AdjacencyFiles(spark, path)
    if on_error == "fail":
        files.require_valid()
    return files.records().drop("valid_lines")


def read_written_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_adjacency`, skipping the duplicate id check.

    An invalid line fails the job that reads it.
    """
    parse_error = F.raise_error(
        F.concat(F.lit("invalid adjacency line: "), F.left("line", F.lit(200)))
    )
    is_valid = F.when(F.col("reason").isNull(), True).otherwise(parse_error)
    records = parse_adjacency(read_lines(spark, path)).filter(is_valid)
    return records.select("id", "neighbors", "rank")


def write_adjacency(adjacency: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``id, neighbors, rank`` as adjacency lines. Row order is not guaranteed.

    A null id, or a null or non-finite rank, fails the job. Null ``neighbors`` is written as empty.

    Args:
        mode: ``error`` fails if the directory exists, and ``append`` adds files to it.
    """
    if mode not in ("error", "append"):
        raise ValueError(f"mode must be 'error' or 'append', not {mode!r}")
    neighbors = F.coalesce(format_neighbors(), F.lit(""))
    id_text, rank_text = format_id_and_rank()
    line = F.concat_ws(":", id_text, neighbors, rank_text)
    adjacency.select(line).write.mode(mode).text(path)
