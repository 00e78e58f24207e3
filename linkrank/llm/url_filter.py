"""URL filtering using manual site rules and association rules mined from labelled URLs.

FP-growth finds frequent token itemsets among blocked URLs; very long URLs are mined level-wise
instead. Itemsets that are rare among allowed URLs become rules. An inverted index keys each rule by
its rarest token, so a URL is checked against only a few candidate rules.
Everything here runs in the JVM.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import get_unused_column_name
from linkrank.llm.copies import GroupSummary, fingerprint
from linkrank.plans.checkpoints import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_measure,
)
from linkrank.plans.skew import lookup
from linkrank.session import empty_frame

ALLOW, BLOCK = "allow", "block"

MAX_BASKET_TOKENS = 12
"""URLs with more frequent tokens than this are mined level-wise, which produces the same rules.

FP-growth does not limit itemset size, so n frequent tokens could generate 2 ** n itemsets.
"""

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULES_SCHEMA = "tokens ARRAY<STRING>, support DOUBLE, confidence DOUBLE"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_index)


def extract_url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def extract_url_tokens(url: Column) -> Column:
    """Extract distinct tokens of up to 32 letters, like ``host:shop``, ``path:en``, ``query:id``."""

    def extract_prefixed_tokens(group_index: int, prefix: str) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_index)), F.lit(r"\p{L}{1,32}"), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(prefix), token))

    return F.array_distinct(
        F.concat(
            extract_prefixed_tokens(1, "host:"),
            extract_prefixed_tokens(2, "path:"),
            extract_prefixed_tokens(3, "query:"),
        )
    )


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks paths with the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str], url_column: str = "url"
) -> DataFrame:
    """Derive weak ``url, blocked`` labels from host keywords, for mining without labelled URLs."""
    seed_tokens = F.lit([f"host:{keyword}" for keyword in keywords]).cast(
        "array<string>"
    )
    url = F.col(url_column)
    return pages.select(
        url.alias("url"),
        F.arrays_overlap(extract_url_tokens(url), seed_tokens).alias("blocked"),
    )


class RuleIndex:
    """An inverted index of rules with ``tokens``, keyed by each rule's ``anchor`` token.

    Attributes:
        rules: The checkpointed rules. They can be written to a table and reindexed later.
    """

    def __init__(self, rules: DataFrame) -> None:
        self.rules, self._count = checkpoint_and_count(rules)

    def match(self, df: DataFrame) -> DataFrame:
        """Return each row once per ``rule`` whose tokens are a subset of the row's ``tokens``."""
        postings = self.rules.groupBy("anchor").agg(
            F.collect_list(F.struct("*")).alias("listed")
        )
        probes = df.withColumn("anchor", F.explode("tokens"))
        matching_rules = F.filter(
            "listed", lambda rule: F.size(F.array_except(rule.tokens, "tokens")) == 0
        )
        candidates = lookup(probes, postings, "anchor", table_rows=self._count)
        return candidates.select(*df.columns, F.explode(matching_rules).alias("rule"))


def _mine_frequent_itemsets(
    blocked_urls: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Use FP-growth to find the ``tokens`` itemsets that occur in at least ``min_count`` URLs."""
    baskets, num_baskets = checkpoint_and_count(
        blocked_urls.select(F.col("tokens").alias("items"))
    )
    if num_baskets < min_count:
        return empty_frame(blocked_urls.sparkSession, "tokens ARRAY<STRING>")
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / num_baskets).fit(baskets).freqItemsets
    )
    short_itemsets = itemsets.filter(F.size("items") <= max_tokens)
    return checkpoint(short_itemsets.select(F.sort_array("items").alias("tokens")))


def _basket_key() -> Column:
    return fingerprint(F.array_join("tokens", " ")).alias("key")


def _build_baskets(examples: DataFrame, min_count: int) -> DataFrame:
    """Collect each example's sorted frequent tokens as ``items``.

    The ``long`` column flags blocked baskets that are too large for FP-growth.
    """
    keyed = examples.select("*", _basket_key())
    exploded = keyed.select(
        "key", "blocked", "urls", F.explode("tokens").alias("token")
    )
    token_counts = exploded.groupBy("token").agg(F.sum("blocked").alias("blocked"))
    frequent_tokens, num_frequent = checkpoint_and_count(
        token_counts.filter(F.col("blocked") >= min_count)
    )
    return (
        lookup(
            exploded,
            frequent_tokens.select("token"),
            "token",
            "semi",
            table_rows=num_frequent,
        )
        .groupBy("key", "blocked", "urls")
        .agg(F.sort_array(F.collect_list("token")).alias("items"))
        .withColumn(
            "long", (F.col("blocked") > 0) & (F.size("items") > MAX_BASKET_TOKENS)
        )
    )


def _mine_long_basket_itemsets(
    baskets: DataFrame, min_count: int, min_confidence: float, max_tokens: int
) -> Iterator[DataFrame]:
    """Yield, by size, the ``tokens`` of rules that match a long basket, counted over all baskets.

    Itemsets are extended one item at a time, in sort order. An itemset is not extended if it is
    infrequent, is already a rule, or its last token excludes no allowed URL. In the last case, any
    rule extending it would still be a rule without that token.
    """
    blocked_count = F.col("blocked")
    allowed_count = F.col("urls") - F.col("blocked")
    is_rule = blocked_count / F.col("urls") >= min_confidence
    frontier = baskets.drop("key").withColumns(
        {
            "tokens": F.array().cast("array<string>"),
            "allowed_before": F.lit(None).cast("long"),
        }
    )
    for size in range(1, max_tokens + 1):
        extended = frontier.withColumn("token", F.explode("items"))
        if size > 1:
            extended = extended.filter(F.col("token") > F.element_at("tokens", -1))
        extended = extended.withColumn(
            "tokens", F.array_append("tokens", F.col("token"))
        ).drop("token")
        itemset_counts = extended.groupBy("tokens", "allowed_before").agg(
            *(F.sum(name).alias(name) for name in ("blocked", "urls")),
            F.max("long").alias("long"),
        )
        reduces_allowed_count = ~allowed_count.eqNullSafe(F.col("allowed_before"))
        itemsets, metrics = checkpoint_and_measure(
            itemset_counts.filter(
                F.col("long") & (blocked_count >= min_count) & reduces_allowed_count
            ),
            undecided=F.count_if(~is_rule),
        )
        yield itemsets.filter(is_rule).select("tokens")
        if size == max_tokens or not metrics["undecided"]:
            return
        extendable = itemsets.filter(~is_rule).select(
            "tokens", allowed_count.alias("allowed_before")
        )
        frontier = lookup(
            extended.drop("allowed_before"),
            extendable,
            "tokens",
            table_rows=metrics["undecided"],
        )


def _mine_candidate_itemsets(
    blocked_urls: DataFrame,
    examples: DataFrame,
    min_count: int,
    min_confidence: float,
    max_tokens: int,
) -> DataFrame:
    """Find the ``tokens`` of candidate rules when ``blocked_urls`` may contain long baskets.

    Every rule either matches a long basket or gets all of its support from short baskets.
    """
    baskets, metrics = checkpoint_and_measure(
        _build_baskets(examples, min_count), long=F.count_if("long")
    )
    keyed = blocked_urls.select("tokens", _basket_key())
    long_keys = baskets.filter("long").select("key")
    short_urls = lookup(keyed, long_keys, "key", "anti", table_rows=metrics["long"])
    candidates = _mine_frequent_itemsets(short_urls, min_count, max_tokens)
    if metrics["long"]:
        for itemsets in _mine_long_basket_itemsets(
            baskets, min_count, min_confidence, max_tokens
        ):
            candidates = candidates.union(itemsets)
    return checkpoint(candidates.distinct())


def _with_anchor_token(itemsets: DataFrame, examples: DataFrame) -> DataFrame:
    """Add an ``anchor`` column with each itemset's least frequent token in ``examples``."""
    frequencies = (
        examples.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    rarest_token = F.min(F.struct("count", "token"))["token"].alias("anchor")
    exploded = itemsets.withColumn("token", F.explode("tokens"))
    return exploded.join(frequencies, "token").groupBy("tokens").agg(rarest_token)


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.95,
    min_count: int = 5,
    max_tokens: int = 3,
) -> RuleIndex:
    """Mine rules (``tokens``, ``support``, ``confidence``) from all ``url, blocked`` rows.

    Unlabelled rows are ignored, and duplicate rows are counted individually. No rules are produced
    from fewer than ``min_count`` blocked rows. A rule is dropped if a proper subset of its tokens is
    already a rule. A rule's tokens may appear anywhere in a URL, regardless of its length.

    Args:
        min_support: Minimum fraction of blocked rows that a rule must match.
        min_confidence: Minimum fraction of a rule's matching rows that must be blocked.
        min_count: Minimum number of blocked rows that a rule must match.
        max_tokens: Maximum number of tokens per rule.
    """
    if not (
        0 < min_support <= 1
        and 0 < min_confidence <= 1
        and min(min_count, max_tokens) > 0
    ):
        raise ValueError("shares must be above 0 and up to 1, and counts positive")
    tokenized = labelled.select(
        extract_url_tokens(F.col("url")).alias("tokens"),
        F.col("blocked").cast("boolean"),
    ).dropna()
    count_exprs = F.count_if("blocked").alias("blocked"), F.count("*").alias("urls")
    examples, metrics = checkpoint_and_measure(
        tokenized.groupBy("tokens").agg(*count_exprs),
        blocked=F.zeroifnull(F.sum("blocked")),
        longest=F.max(F.when(F.col("blocked") > 0, F.size("tokens"))),
    )
    min_support_count = max(min_count, math.ceil(min_support * metrics["blocked"]))
    if metrics["blocked"] < min_support_count:
        return RuleIndex(
            empty_frame(labelled.sparkSession, f"{_RULES_SCHEMA}, anchor STRING")
        )

    blocked_urls = tokenized.filter("blocked")
    if metrics["longest"] <= MAX_BASKET_TOKENS:
        itemsets = _mine_frequent_itemsets(blocked_urls, min_support_count, max_tokens)
    else:
        itemsets = _mine_candidate_itemsets(
            blocked_urls, examples, min_support_count, min_confidence, max_tokens
        )
    blocked_count = F.sum("blocked")
    rule_index = RuleIndex(
        RuleIndex(_with_anchor_token(itemsets, examples))
        .match(examples)
        .groupBy("rule")
        .agg(
            blocked_count.alias("blocked"),
            (blocked_count / F.sum("urls")).alias("confidence"),
        )
        .filter(
            (F.col("blocked") >= min_support_count)
            & (F.col("confidence") >= min_confidence)
        )
        .withColumn("support", F.col("blocked") / metrics["blocked"])
        .select("rule.tokens", "support", "confidence", "rule.anchor")
    )
    redundant_rules = rule_index.match(rule_index.rules.select("tokens")).filter(
        "rule.tokens != tokens"
    )
    return RuleIndex(
        rule_index.rules.join(redundant_rules.select("tokens"), "tokens", "anti")
    )


def _match_longest_site_rule(site_rules: Sequence[SiteRule]) -> Column:
    """Return ``name, verdict`` of the longest rule matching ``host`` and ``path``, or null."""
    sorted_rules = sorted(
        site_rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
    )
    match_exprs = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("STRUCT<name: STRING, verdict: STRING>")
    )


def classify_urls(
    pages: DataFrame,
    mined_rules: RuleIndex,
    site_rules: Sequence[SiteRule] = (),
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and its ``confidence``.

    ``rule`` is the longest matching site rule and determines the verdict; block rules win ties. If
    no site rule matches, a URL is blocked when it contains all tokens of a mined rule. The mined
    rule with the highest confidence is reported, with ties broken by higher support and then by the
    tokens that sort last.

    A URL that is null or has no ``://`` has an empty host and path, and no tokens. Duplicate rows
    are preserved, and empty input gives empty output. Existing columns with the same names as the
    output columns are overwritten.
    """
    url = F.col(url_column)
    key_column = get_unused_column_name(pages, "url_key")
    best_rule_column = get_unused_column_name(pages, "best_rule")
    keyed = pages.withColumn(key_column, fingerprint(F.coalesce(url, F.lit(""))))
    distinct_urls = GroupSummary(keyed, key_column, F.first(url).alias("address"))
    best_matches, num_matches = checkpoint_and_count(
        mined_rules.match(
            distinct_urls.table.select(
                key_column, extract_url_tokens(F.col("address")).alias("tokens")
            )
        )
        .groupBy(key_column)
        .agg(
            F.max(F.struct("rule.confidence", "rule.support", "rule.tokens")).alias(
                best_rule_column
            )
        )
    )
    site_rule = _match_longest_site_rule(site_rules)
    mined_verdict = F.when(F.col(best_rule_column).isNull(), ALLOW).otherwise(BLOCK)
    output_columns = {
        "rule": site_rule["name"],
        "verdict": F.coalesce(site_rule["verdict"], mined_verdict),
        "mined_rule": F.array_join(F.col(best_rule_column)["tokens"], " & "),
        "confidence": F.col(best_rule_column)["confidence"],
    }
    return (
        lookup(
            keyed,
            best_matches,
            key_column,
            "left",
            hot=distinct_urls.hot,
            table_rows=num_matches,
        )
        .withColumns({"host": extract_url_host(url), "path": extract_url_path(url)})
        .withColumns(output_columns)
        .drop(key_column, best_rule_column)
    )
