"""Detect near-duplicate documents with ProbMinHash, LSH banding and exact verification.

Two texts are a candidate pair if their signatures match on an entire band, which puts them in the
same bucket. The resulting clusters are identical to those from verifying every candidate pair, but
the pairs within a bucket are never materialised:

1. Exact duplicates are reduced to one distinct record.
2. Each text is compared with its leader, the most connected text it shares a bucket with. This
   resolves a group of near-duplicates with one comparison per member, regardless of group size.
3. Each leader's texts are split into two groups: those linked to it and the rest. Groups are split
   into blocks of bounded size. For each pair of blocks (a tile) that share a bucket and are not
   already known to be linked, a task compares the relevant texts and returns only the edges that
   merge two clusters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.arrays import to_list_array, to_matrix, hash_combine
from linkrank.llm.batches import (
    map_texts,
    get_unused_column_name,
    text_of,
    with_struct_fields,
)
from linkrank.llm.copies import (
    DuplicateClusters,
    GroupSummary,
    DistinctRecords,
    fingerprint,
)
from linkrank.llm.probminhash import Shingles
from linkrank.plans.checkpoints import checkpoint, checkpoint_and_count
from linkrank.plans.skew import HotKeys, balanced_join, lookup

_TEXT_OVERHEAD_BYTES = 512


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s is a candidate with probability ``1 - (1 - s ** band_rows) ** bands``.
    The defaults miss 1 in 17,000 pairs at 0.8, and fewer than 1 in 3 million at 0.85.

    Attributes:
        block_bytes: Target size of a block of texts. Each task holds two blocks. Does not affect
            the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.bands, self.band_rows, self.block_bytes
        if min(sizes) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and up to 1"
            )

    def buckets(self, texts: pa.Array) -> dict:
        """Hash each signature band to an LSH bucket. Texts with no words get no buckets."""
        shingles = Shingles(texts, self.shingle_words)
        nonempty_indices = np.flatnonzero(np.diff(shingles.offsets))
        signatures = shingles.signatures(self.bands * self.band_rows)[nonempty_indices]
        band_hashes = hash_combine(
            np.arange(self.bands), *np.hsplit(signatures, self.band_rows)
        )
        text_indices = np.repeat(nonempty_indices, self.bands)
        return {
            "buckets": to_list_array(
                band_hashes.ravel().view(np.int64), text_indices, len(texts)
            )
        }

    def verify_pairs(self, texts: pa.Array, other_texts: pa.Array) -> dict:
        """Check whether each text is a near-duplicate of its counterpart in ``other_texts``."""
        encoded = pa.concat_arrays([texts, other_texts]).dictionary_encode()
        shingles = Shingles(encoded.dictionary, self.shingle_words)
        pairs = encoded.indices.to_numpy().reshape(2, -1).T
        return {
            "linked": [
                a == b or shingles.similarity(a, b) >= self.threshold for a, b in pairs
            ]
        }

    def verify_tile(self, tile: pa.Table) -> pa.Table:
        """Return enough edges to connect all near-duplicates among the candidates in two blocks.

        ``side`` is -1 or 1 to identify the block, or 0 when a block is compared with itself.
        """
        nodes, sides, cluster_ids = (
            tile[name].to_numpy() for name in ("node", "side", "known_class")
        )
        shingles = Shingles(tile["text"].combine_chunks(), self.shingle_words)
        buckets = to_matrix(tile["buckets"])
        smaller_side = -sides.max() if sides.sum() > 0 else sides.max()
        is_pending, edges = sides == -smaller_side, []
        for row in np.flatnonzero(sides == smaller_side):
            is_pending[row] = False
            candidates = np.flatnonzero(is_pending & (cluster_ids != cluster_ids[row]))
            candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
            for candidate in candidates[
                shingles.upper_bounds(row, candidates) >= self.threshold
            ]:
                in_different_cluster = cluster_ids[candidate] != cluster_ids[row]
                if (
                    in_different_cluster
                    and shingles.similarity(row, candidate) >= self.threshold
                ):
                    cluster_ids = np.where(
                        cluster_ids == cluster_ids[candidate],
                        cluster_ids[row],
                        cluster_ids,
                    )
                    edges.append((row, candidate))
        src, dst = nodes[np.array(edges, int).reshape(-1, 2)].T
        return pa.table({"src": src, "dst": dst})


def _with_bucket_leaders(
    rows: DataFrame,
    distinct_records: DistinctRecords,
    members: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Assign a leader to each distinct record in ``members`` and compare their texts.

    ``members`` lists the records in shared buckets. Returns ``node, text, leader, linked``.
    """
    most_connected = F.max(F.struct("neighbors", "node")).alias("pivot")
    leaders_df, row_count = checkpoint_and_count(
        GroupSummary(members, "bucket", most_connected)
        .attach(members, "pivot")
        .groupBy("node")
        .agg(F.max("pivot")["node"].alias("leader"))
        .join(distinct_records.table.select("node", "fingerprint", "first_id"), "node")
    )
    matched_df = lookup(
        rows, leaders_df, "fingerprint", hot=distinct_records.hot, table_rows=row_count
    )
    representatives_df = matched_df.filter(F.col("id").eqNullSafe(F.col("first_id")))
    texts_df = checkpoint(
        representatives_df.select("node", "text", "leader").dropDuplicates(["node"])
    )

    leader_texts_df = texts_df.select(
        F.col("node").alias("leader"), F.col("text").alias("leader_text")
    )
    pairs_df = lookup(
        texts_df,
        leader_texts_df,
        "leader",
        hot=HotKeys.of(leaders_df, "leader", at_most=row_count),
    )
    spark = rows.sparkSession
    verification = map_texts(
        spark, settings.verify_pairs, "linked BOOLEAN", "text", "leader_text"
    )
    return checkpoint(with_struct_fields(pairs_df, verification).drop("leader_text"))


def _tiles(members: DataFrame, led: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``node, tile, side`` for each block pair in which a text has unverified candidates."""
    sizes_df = led.select(
        "node",
        F.struct("leader", "linked").alias("party"),
        (F.octet_length("text") + _TEXT_OVERHEAD_BYTES).alias("bytes"),
    )
    block_counts = GroupSummary(
        sizes_df, "party", F.ceil(F.sum("bytes") / block_bytes).alias("blocks")
    )
    group = F.col("party").withField("blocks", F.col("blocks")).alias("party")
    node_groups_df = block_counts.attach(sizes_df, "blocks").select("node", group)
    bucket_nodes_df = checkpoint(
        members.select("bucket", "node").join(node_groups_df, "node")
    )
    bucket_groups_df = checkpoint(
        bucket_nodes_df.select("bucket", F.col("party").alias("other")).distinct()
    )
    comparisons_df = (
        balanced_join(bucket_nodes_df, bucket_groups_df, "bucket")
        .filter((F.col("party") != F.col("other")) | ~F.col("party.linked"))
        .select("node", "party", "other")
        .distinct()
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("other.blocks") - 1)))
    )
    node_block = F.struct(
        "party", F.pmod(F.xxhash64("node"), "party.blocks").alias("block")
    )
    other_block = F.struct(F.col("other").alias("party"), "block")
    tile = F.struct(
        F.least(node_block, other_block).alias("low"),
        F.greatest(node_block, other_block).alias("high"),
    )
    side = (
        F.when(node_block < other_block, -1)
        .when(node_block > other_block, 1)
        .otherwise(0)
    )
    return comparisons_df.select("node", tile.alias("tile"), side.alias("side"))


def _classes(
    documents: DataFrame, settings: MinHashSettings, id_column: str, text_column: str
) -> DuplicateClusters:
    texts_df = documents.select(
        F.col(id_column).alias("id"), text_of(text_column).alias("text")
    )
    texts_df = texts_df.withColumn("fingerprint", fingerprint(F.col("text")))
    lsh_buckets = map_texts(
        texts_df.sparkSession, settings.buckets, "buckets ARRAY<BIGINT>", "text"
    )
    distinct_records = DistinctRecords(
        with_struct_fields(texts_df, lsh_buckets).drop("text")
    )

    buckets_df = distinct_records.table.select(
        "node", F.explode("buckets").alias("bucket")
    )
    shared_buckets_df = GroupSummary(buckets_df, "bucket", least_rows=2).attach(
        buckets_df, "rows"
    )
    neighbor_count = F.sum("rows").over(Window.partitionBy("node")).alias("neighbors")
    members_df = checkpoint(shared_buckets_df.select("bucket", "node", neighbor_count))

    leaders_df = _with_bucket_leaders(texts_df, distinct_records, members_df, settings)
    known_cluster = F.when(F.col("linked"), F.col("leader")).otherwise(F.col("node"))
    tile_edges_df = (
        _tiles(members_df, leaders_df, settings.block_bytes)
        .join(distinct_records.table.select("node", "buckets"), "node")
        .join(
            leaders_df.select("node", "text", known_cluster.alias("known_class")),
            "node",
        )
        .groupBy("tile")
        .applyInArrow(lambda tile: settings.verify_tile(tile), "src BIGINT, dst BIGINT")
    )
    leader_edges_df = leaders_df.filter(
        F.col("linked") & (F.col("node") != F.col("leader"))
    )
    return DuplicateClusters(
        distinct_records, tile_edges_df.union(leader_edges_df.select("node", "leader"))
    )


def _with_duplicate_cluster(
    documents: DataFrame,
    cluster_column: str,
    settings: MinHashSettings,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Add ``cluster_column``, a struct of ``class_id``, ``class_size`` and ``kept``."""
    clusters = _classes(documents, settings, id_column, text_column)
    join_key = get_unused_column_name(documents, "fingerprint")
    cluster_struct = F.struct("class_id", "class_size", "is_head").alias(cluster_column)
    clusters_df = checkpoint(
        clusters.table.select(F.col("fingerprint").alias(join_key), cluster_struct)
    )
    keyed_df = documents.withColumn(join_key, fingerprint(text_of(text_column)))

    def coalesce_field(field_name: str, default: Column) -> Column:
        return F.coalesce(F.col(cluster_column)[field_name], default).alias(field_name)

    cluster_id = coalesce_field("class_id", F.col(id_column))
    is_representative = coalesce_field("is_head", F.lit(True)) & cluster_id.eqNullSafe(
        F.col(id_column)
    )
    result = F.struct(
        cluster_id,
        coalesce_field("class_size", F.lit(1)),
        is_representative.alias("kept"),
    )
    return (
        clusters.attach(keyed_df, clusters_df, join_key, "left")
        .drop(join_key)
        .withColumn(cluster_column, result)
    )


def mark_near_duplicates(
    documents: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add the duplicate cluster columns ``class_id``, ``class_size`` and ``kept`` to every row.

    Two texts are linked if they are identical or their weighted shingles have a probability Jaccard
    similarity of at least the threshold. Clusters are the connected components of these links.
    ``class_id`` is the cluster's smallest document ID, and the row with that ID is marked ``kept``.

    Null text is treated as empty, and texts with no words are linked only to exact duplicates.
    Null IDs sort last. If several texts in a cluster share its smallest ID, the one with the
    smallest fingerprint is kept. Rows with the same ID and text get the same result. Empty input
    gives empty output. Input columns with the same names as the output columns are overwritten.
    """
    cluster_column = get_unused_column_name(documents, "class")
    clustered_df = _with_duplicate_cluster(
        documents, cluster_column, settings, id_column, text_column
    )
    return with_struct_fields(clustered_df, F.col(cluster_column)).drop(cluster_column)


def drop_near_duplicates(
    documents: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one unmodified row per cluster, as kept by :func:`mark_near_duplicates`."""
    cluster_column = get_unused_column_name(documents, "class")
    representatives_df = _with_duplicate_cluster(
        documents, cluster_column, settings, id_column, text_column
    ).filter(F.col(cluster_column)["kept"])
    is_singleton = F.col(cluster_column)["class_size"] == 1
    non_singletons_df = representatives_df.filter(~is_singleton).withColumn(
        cluster_column, fingerprint(text_of(text_column))
    )
    return (
        representatives_df.filter(is_singleton)
        .drop(cluster_column)
        .union(non_singletons_df.dropDuplicates([cluster_column]).drop(cluster_column))
    )
