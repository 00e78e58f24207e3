"""Exact Jaccard similarity self-join on followee lists, using prefix filtering.

Each followee list is sorted from the least to the most followed account. Two lists that meet the
threshold must share an entry in their prefixes, so only prefix entries generate candidate pairs
and very popular accounts generate none. Candidates are then verified against the full lists (Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Equal-sized lists that
differ only in followees with a single follower, as in a link farm, are deduplicated first.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numeric import order_independent_digest
from linkrank.operators.graph import GraphWithStats, to_simple_edges
from linkrank.plans.checkpoints import checkpoint
from linkrank.plans.ordering import numbered
from linkrank.plans.skew import balanced_join, lookup

_PAIR_COLUMNS = ["a", "a_size", "b", "b_size"]
_PIECE_SIZE = 4096


def _get_shared_followee_entries(
    graph: GraphWithStats, min_followees: int
) -> DataFrame:
    """Return ``src, size, dst, followers`` for lists with at least ``min_followees`` entries.

    Followees with a single follower are dropped because they cannot appear in two lists.
    """
    eligible_sources = graph.degrees.filter(F.col("followees") >= min_followees).select(
        "id", "followees"
    )
    shared_followees = graph.degrees.filter(F.col("followers") > 1).select(
        "id", "followers"
    )
    entries = graph.attach(
        graph.attach(graph.edges, eligible_sources, "src"), shared_followees, "dst"
    )
    return checkpoint(
        entries.selectExpr(
            "src", "src_followees AS size", "dst", "dst_followers AS followers"
        )
    )


def _group_identical_lists(graph: GraphWithStats, entries: DataFrame) -> DataFrame:
    """Group lists with the same size and shared entries, returning ``id, size, shared, first``.

    ``shared`` counts the list's entries that also have other followers. ``first`` is the group's
    representative, its smallest id.
    """
    fingerprint = F.struct(
        "size", order_independent_digest("dst").alias("digest")
    ).alias("content")
    followee_lists = entries.groupBy(F.col("src").alias("id"), "size")
    followee_lists = checkpoint(
        followee_lists.agg(fingerprint, F.count("*").alias("shared"))
    )
    representatives = followee_lists.groupBy("content").agg(F.min("id").alias("first"))
    list_groups = lookup(
        followee_lists, representatives, "content", table_rows=graph.vertex_count
    )
    return checkpoint(list_groups.drop("content"))


def _meets_similarity_threshold(
    overlap: Column, size: str, other_size: str, threshold: Fraction
) -> Column:
    """Check whether the Jaccard similarity reaches ``threshold``, using integer arithmetic."""
    union_size = F.col(size) + F.col(other_size) - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _generate_candidate_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs ``a, b`` that share a prefix entry, with the shorter list as ``a``.

    The overlap of two lists is bounded by the length of either suffix (``rest``) starting at their
    first common entry. Prefixes assume the best case: for the shorter list, that the other has the
    same size; for the longer list, that the other equals its suffix.
    """
    shorter_prefixes = entries.filter(
        _meets_similarity_threshold(F.col("rest"), "size", "size", threshold)
    )
    longer_prefixes = entries.filter(
        _meets_similarity_threshold(F.col("rest"), "size", "rest", threshold)
    )
    matches = balanced_join(
        shorter_prefixes.toDF("a", "a_size", "dst", "a_rest"),
        longer_prefixes.toDF("b", "b_size", "dst", "b_rest"),
        "dst",
    )
    return checkpoint(
        matches.filter("a_size < b_size OR (a_size = b_size AND a < b)")
        .filter(
            _meets_similarity_threshold(
                F.least("a_rest", "b_rest"), "a_size", "b_size", threshold
            )
        )
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


def _chunk_count(size: str) -> Column:
    """Return the number of hash chunks to split a list into.

    This is a power of two, so each chunk of a longer list maps to one chunk of a shorter list.
    """
    return F.expr(
        f"shiftleft(1L, int(greatest(ceil(log2({size} / {_PIECE_SIZE})), 0)))"
    )


def _with_intersection_size(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``shared`` to ``pairs`` by intersecting their lists in chunks of bounded size."""
    chunk_id = F.pmod(F.xxhash64("dst"), _chunk_count("size")).alias("piece")
    chunks = checkpoint(
        entries.groupBy("src", chunk_id).agg(F.collect_list("dst").alias("ids"))
    )
    pairs = pairs.withColumn(
        "b_piece", F.explode(F.sequence(F.lit(0), _chunk_count("b_size") - 1))
    )
    pairs = pairs.withColumn("a_piece", F.col("b_piece") % _chunk_count("a_size"))
    for side in "ab":
        join_keys = [side, f"{side}_piece"]
        pairs = lookup(pairs, chunks.toDF(*join_keys, f"{side}_ids"), join_keys)
    overlap = F.sum(F.size(F.array_intersect("a_ids", "b_ids")))
    return pairs.groupBy(*_PAIR_COLUMNS).agg(overlap.alias("shared"))


def find_similar_followee_lists(
    edges: DataFrame, threshold: float = 0.7, min_followees: int = 10
) -> DataFrame:
    """Find all vertex pairs whose followees have a Jaccard similarity of at least ``threshold``.

    Returns ``low_id, high_id, shared, similarity``. Only vertices with at least ``min_followees``
    followees are compared.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    threshold_fraction = Fraction(threshold).limit_denominator(10**6)
    graph = GraphWithStats(to_simple_edges(edges))
    entries = _get_shared_followee_entries(graph, min_followees)
    list_groups = _group_identical_lists(graph, entries)
    representatives = list_groups.filter(F.col("id") == F.col("first"))
    # Number entries from the end of each list, so an entry's position is its suffix length.
    entries = graph.attach(entries, representatives.select("id"), "src")
    entries = numbered(entries, ["src"], [F.desc("followers"), "dst"])
    entries = checkpoint(entries.selectExpr("src", "size", "dst", "position AS rest"))

    overlap = F.col("shared")
    candidates = _with_intersection_size(
        _generate_candidate_pairs(entries, threshold_fraction), entries
    )
    candidates = candidates.union(
        representatives.select("id", "size", "id", "size", "shared")
    )
    similar_pairs = candidates.filter(
        _meets_similarity_threshold(overlap, "a_size", "b_size", threshold_fraction)
    )
    for side in "ab":
        group_members = list_groups.select("first", "id").toDF(side, f"{side}_id")
        similar_pairs = balanced_join(checkpoint(similar_pairs), group_members, side)
    return similar_pairs.filter("a <> b OR a_id < b_id").select(
        F.least("a_id", "b_id").alias("low_id"),
        F.greatest("a_id", "b_id").alias("high_id"),
        "shared",
        (overlap / (F.col("a_size") + F.col("b_size") - overlap)).alias("similarity"),
    )
