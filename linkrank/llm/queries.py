"""Queries that run each corpus operator on the full tables in a data directory.

The ``_SQL`` constants are DuckDB reference queries for the output columns that SQL can express.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.bpe import ByteLevelBpe, round_trip
from linkrank.llm.decontamination import Benchmark, find_contamination
from linkrank.llm.embedding_duplicates import mark_embedding_duplicates
from linkrank.llm.licenses import build_license_index, scan_licenses
from linkrank.llm.near_duplicates import mark_near_duplicates
from linkrank.llm.quality import fit_quality, score_quality
from linkrank.llm.sharding import ShardTable, generate_shard_names, write_shards
from linkrank.llm.tables import read_corpus_table, get_tokenizer_path
from linkrank.llm.token_counts import TokenCounter, count_tokens
from linkrank.llm.toxicity import fit_toxicity, score_toxicity
from linkrank.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    label_by_host_words,
    mine_block_rules,
)
from linkrank.plans.checkpoints import new_work_dir

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)

# Hostname keywords that indicate advertising, adult, gambling, pharmacy and spam sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
)

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
NUM_SHARDS = 64


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", "doc_id", "text")


def _predicted_label() -> Column:
    return (F.col("score") >= 0.5).cast("int").alias("predicted")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the 20% held out to measure accuracy."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def token_digests() -> list[Column]:
    """Return a BPE round trip's token count and digests of its token IDs and decoded bytes."""
    return [
        (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to mined association rules.

    There are no hand-labeled URLs, so the rules are mined from weak labels based on hostnames.
    """
    pages = read_corpus_table(spark, data_dir, "pages", "page_id", "url")
    mined_rules = mine_block_rules(label_by_host_words(pages, BLOCKED_HOST_WORDS))
    return classify_urls(pages, mined_rules, SITE_RULES).drop("url")


SITE_RULE_VERDICTS_SQL = """
WITH site_rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path,
       arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       arg_max(r.verdict, length(r.host || r.path)) AS verdict
FROM parsed p
LEFT JOIN site_rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY ALL
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the probability that each document is ordinary prose, without the labels table."""
    documents = _texts(spark, data_dir)
    return score_quality(documents, fit_quality(documents)).select(
        "doc_id", "score", _predicted_label()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the probability that each document is toxic and report its most toxic clause."""
    documents = _texts(spark, data_dir)
    scored_df = score_toxicity(
        documents, fit_toxicity(documents, read_training_labels(spark, data_dir))
    )
    held_out = _is_held_out().alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "score", _predicted_label(), "n_clauses", "worst_clause"
    )


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests for verifying both steps."""
    tokenizer = ByteLevelBpe.from_file(get_tokenizer_path(BPE_RANKS))
    return round_trip(_texts(spark, data_dir), tokenizer).select(
        "doc_id", *token_digests()
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return mark_near_duplicates(_texts(spark, data_dir)).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards in the shared directory and return their shard assignments."""
    documents = read_corpus_table(spark, data_dir, "documents")
    shard_table = ShardTable(generate_shard_names(NUM_SHARDS))
    sharded_df = write_shards(documents, shard_table, new_work_dir(spark, "shards"))
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes")
    return sharded_df.select("doc_id", "slot", "shard", n_bytes)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, and which items match."""
    benchmark = Benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    joined_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(joined_item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.get("spans", 0)["start"].alias("first_hit_offset"),
    )


_WORDS_SQL = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item_id, words[place:place + 9] AS run
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS place FROM items)
    WHERE len(words) > 0
), runs AS (
    SELECT doc_id, place, words[place:place + size - 1] AS run
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place
          FROM texts, (SELECT DISTINCT len(run) AS size FROM windows))
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label vectors linked by cosine similarity >= 0.98."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return mark_embedding_duplicates(embeddings, 0.98, group_column="label")


EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_count(embedding) = len(embedding)
      AND list_bool_and([isfinite(x) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT a.vec_id AS src, b.vec_id AS dst FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, dst FROM reached JOIN links ON src = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE src = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counter = TokenCounter(get_tokenizer_path(COUNTING_TOKENIZER))
    counts_df = count_tokens(_texts(spark, data_dir), counter).drop("text")
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses in each document, by name (the base matches) or by notice text.

    The score is that of the best match: the matched fraction for a notice, or 0.5 for a name alone.
    Documents with no match score 0.
    """
    documents = _texts(spark, data_dir)
    scanned_df = scan_licenses(documents, build_license_index(documents))

    def join_labels(matches_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(matches_column)["label"])), ","
        )

    scores = F.transform(
        "matches", lambda m: F.when(m["is_name"], 0.5).otherwise(m["share"])
    )
    return scanned_df.withColumn(
        "names", F.filter("matches", lambda m: m["is_name"])
    ).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.first_word").alias("first_word"),
        F.array_max("names.first_word").alias("last_word"),
        join_labels("names").alias("base_labels"),
        join_labels("matches").alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
    )


LICENSE_NAMES_SQL = f"""
WITH names(label, phrase) AS (
    VALUES ('mit', ['mit', 'license']), ('apache', ['apache', 'license']),
           ('gpl', ['general', 'public', 'license'])
), texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, label, place
    FROM (SELECT *, unnest(range(len(words))) AS place FROM texts)
    JOIN names ON words[place + 1:place + len(phrase)] = phrase
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY ALL
"""
