"""Streaming ingestion of adjacency list text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.adjacency import parse_adjacency
from linkrank.sources.text import read_lines, read_lines_stream
from linkrank.sources.versioned import AppendTable
from linkrank.streaming.job import StreamJob

_RECORDS_SCHEMA = "file_name STRING, id BIGINT, neighbors ARRAY<BIGINT>, rank DOUBLE"
_QUARANTINE_SCHEMA = "file_name STRING, line STRING, reason STRING"
_LEDGER_SCHEMA = (
    "file_name STRING, valid_lines BIGINT, invalid_lines BIGINT, links BIGINT, "
    "dangling_lines BIGINT, total_rank DOUBLE"
)


class AdjacencyLoad(StreamJob):
    """Parses a ``file_name, line`` stream into ``records``; invalid lines go to ``quarantine``.

    The result is a ledger of per-file load statistics. Lines and IDs are not deduplicated.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.records = AppendTable(spark, f"{folder}/records", _RECORDS_SCHEMA)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)
        self._ledger = AppendTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = F.col("reason").isNull()
        link_count = F.when(is_valid, F.size("neighbors"))
        parsed_df = parse_adjacency(batch).persist()
        try:
            self.records.append(parsed_df.filter(is_valid), batch_id)
            self.quarantine.append(parsed_df.filter(~is_valid), batch_id)
            file_stats = parsed_df.groupBy("file_name").agg(
                F.count_if(is_valid).alias("valid_lines"),
                F.count_if(~is_valid).alias("invalid_lines"),
                F.sum(link_count.otherwise(0)).alias("links"),
                F.count_if(link_count == 0).alias("dangling_lines"),
                F.sum(F.when(is_valid, F.col("rank")).otherwise(0.0)).alias(
                    "total_rank"
                ),
            )
            self._ledger.append(file_stats, batch_id)
        finally:
            parsed_df.unpersist()

    def result(self) -> DataFrame:
        file_stats = self._ledger.read()
        # An input stored as multiple part files may have arrived over several batches.
        return file_stats.groupBy("file_name").sum().toDF(*file_stats.columns)

    def backfill(self, path: str, num_batches: int = 3) -> DataFrame:
        """Load the files in ``path`` in roughly ``num_batches`` batches and return the ledger."""
        num_files = len(read_lines(self.spark, path).inputFiles())
        self.drain(
            read_lines_stream(self.spark, path, max(num_files // num_batches, 1))
        )
        return self.result()
