"""Exact deduplication before a similarity search, and labelling of the resulting clusters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.components import compute_connected_labels
from linkrank.plans.checkpoints import checkpoint_and_count, checkpoint_and_measure
from linkrank.plans.skew import HotKeys, lookup


def fingerprint(content: Column) -> Column:
    """Return the SHA-256 digest of a string column as binary."""
    return F.unhex(F.sha2(content, 256))


class GroupSummary:
    """Checkpointed aggregates per ``key`` that can be joined back to the input without skew.

    Attributes:
        table: The key, its row count as ``rows``, and the given aggregates.
    """

    def __init__(
        self, rows: DataFrame, key: str, *aggregates: Column, least_rows: int = 1
    ) -> None:
        summary_df = rows.groupBy(key).agg(F.count("*").alias("rows"), *aggregates)
        self.table, metrics = checkpoint_and_measure(
            summary_df.filter(F.col("rows") >= least_rows),
            count=F.count("*"),
            largest=F.max("rows"),
        )
        self.key, self.count = key, metrics["count"]
        self.hot = HotKeys.from_counts(self.table, key, "rows", metrics["largest"] or 0)

    def attach(self, rows: DataFrame, *columns: str | Column) -> DataFrame:
        """Join the summary ``columns`` onto ``rows``, dropping rows that have no summary."""
        summary_df = self.table.select(self.key, *columns)
        return lookup(rows, summary_df, self.key, hot=self.hot, table_rows=self.count)


class DistinctRecords:
    """Checkpointed records deduplicated by ``fingerprint``. The input must also have an ``id``.

    Attributes:
        table: ``fingerprint``, a unique ``node`` id, the smallest id as ``first_id``, the row count
            as ``copies``, and all other columns, which must be determined by the fingerprint.
    """

    def __init__(self, rows: DataFrame) -> None:
        content_aggs = [
            F.first(name).alias(name) for name in rows.drop("id", "fingerprint").columns
        ]
        distinct_df = rows.groupBy("fingerprint").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies"), *content_aggs
        )
        # Checkpoint so that the non-deterministic node ids are fixed before anything refers to them.
        self.table, metrics = checkpoint_and_measure(
            distinct_df.withColumn("node", F.monotonically_increasing_id()),
            count=F.count("*"),
            largest=F.max("copies"),
        )
        self.count = metrics["count"]
        max_copies = metrics["largest"] or 0
        self.hot = HotKeys.from_counts(self.table, "fingerprint", "copies", max_copies)


class DuplicateClusters:
    """Connected components with more than one row, given ``links`` between distinct record nodes.

    Attributes:
        table: For each distinct record in a cluster, its ``fingerprint``, ``node`` and ``copies``,
            the cluster's smallest id as ``class_id``, the cluster's row count as ``class_size``,
            and ``is_head``, which is true for exactly one record with that smallest id.
    """

    def __init__(self, distinct_records: DistinctRecords, links: DataFrame) -> None:
        labels_df = compute_connected_labels(links).withColumnRenamed("id", "node")
        members_df, self.count = checkpoint_and_count(
            distinct_records.table.select("fingerprint", "node", "first_id", "copies")
            .join(labels_df, "node", "left")
            .filter(F.col("label").isNotNull() | (F.col("copies") > 1))
            .withColumn("label", F.coalesce("label", "node"))
        )
        sort_key = F.struct(F.isnull("first_id"), "first_id", "fingerprint")
        cluster_summary = GroupSummary(
            members_df,
            "label",
            F.min(sort_key).alias("head"),
            F.sum("copies").alias("class_size"),
        )
        self.table = cluster_summary.attach(members_df, "head", "class_size").select(
            "fingerprint",
            "node",
            "copies",
            F.col("head.first_id").alias("class_id"),
            "class_size",
            (F.col("head.fingerprint") == F.col("fingerprint")).alias("is_head"),
        )
        self._hot = distinct_records.hot

    def attach(
        self, rows: DataFrame, lookup_df: DataFrame, key: str, how: str
    ) -> DataFrame:
        """Join ``rows`` to ``lookup_df``, derived from ``self.table``, on fingerprint column ``key``."""
        return lookup(rows, lookup_df, key, how, hot=self._hot, table_rows=self.count)
