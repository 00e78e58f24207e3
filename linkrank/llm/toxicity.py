"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A clause's score is its grammar weight (see :mod:`linkrank.llm.abuse_grammar`) times the severity of
its offensive terms. A document's log odds are the sum of its clause scores, plus a bias, minus a
length penalty. Additional insults and all of these parameters can be learned from labelled data.
"""

from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.abuse_grammar import AbuseGrammar, tokenize_for_clauses, get_stems
from linkrank.llm.arrays import to_list_array, flatten
from linkrank.llm.batches import map_texts, text_of, with_struct_fields
from linkrank.llm.copies import fingerprint
from linkrank.llm.logistic import SparseRows, fit_logistic, sigmoid
from linkrank.llm.tables import read_model, write_model
from linkrank.plans.checkpoints import checkpoint_and_measure

# Untrained defaults: two untargeted insults, or one targeted insult or threat, make a text toxic.
_LISTED_SEVERITY, _BIAS = 3.0, -5.0

_MIN_TOXIC_TEXTS = 3
_MIN_LIFT = 0.2
_MIN_SEVERITY = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar with per-term severities, a bias and a length penalty per 1000 words."""

    grammar: AbuseGrammar
    severities: np.ndarray
    bias: float = _BIAS
    allowance: float = 0.0

    @classmethod
    def untrained(cls) -> "ToxicityModel":
        """Return the default model, which uses only the built-in lexicon."""
        grammar = AbuseGrammar()
        return cls(grammar, np.full(grammar.listed, _LISTED_SEVERITY))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later corpora can be scored consistently."""
        lexicon = {
            "terms": self.grammar.terms.to_pylist(),
            "severities": self.severities.tolist(),
        }
        write_model(spark, path, **lexicon, bias=self.bias, allowance=self.allowance)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model. Built-in terms added since it was saved get the default severity."""
        saved = read_model(spark, path)
        grammar = AbuseGrammar(saved.terms)
        severity_by_term = dict(zip(saved.terms, saved.severities))
        severities = [
            severity_by_term.get(term, _LISTED_SEVERITY)
            for term in grammar.terms.to_pylist()
        ]
        return cls(grammar, np.array(severities), saved.bias, saved.allowance)

    def learned_insults(self) -> dict[str, float]:
        """Return the terms added to the lexicon during training, with their severities."""
        term_severities = zip(self.grammar.terms.to_pylist(), self.severities.tolist())
        return dict(list(term_severities)[self.grammar.listed :])

    def score(self, texts: pa.Array) -> dict:
        """Compute the output columns of :func:`score_toxicity` for a batch of texts."""
        words = tokenize_for_clauses(texts)
        clauses = self.grammar.match(words)
        clause_scores = clauses.offences.times(self.severities)
        text_scores = np.bincount(clauses.owners, clause_scores, len(texts))
        ranked_clauses = np.argsort(-clause_scores, kind="stable")[
            : np.count_nonzero(clause_scores)
        ]
        worst_clauses = [None] * len(texts)
        for clause in ranked_clauses[
            np.unique(clauses.owners[ranked_clauses], return_index=True)[1]
        ]:
            span = clauses.starts[clause], clauses.stops[clause]
            worst_clauses[clauses.owners[clause]] = words.spell(*span)
        return {
            "score": sigmoid(
                self.bias + text_scores - self.allowance * words.counts / 1000
            ),
            "n_clauses": np.bincount(
                clauses.owners[ranked_clauses], minlength=len(texts)
            ),
            "worst_clause": worst_clauses,
        }


def _extract_distinct_terms(texts: pa.Array) -> dict:
    """Return the distinct words and stems of each text."""
    words = tokenize_for_clauses(texts)
    stems = get_stems(words.distinct).dictionary_encode()
    terms = pa.concat_arrays([words.distinct, stems.dictionary])
    stem_codes = stems.indices.fill_null(-1).to_numpy()[words.codes]
    key_offsets = words.owners() * len(terms)
    stem_keys = (key_offsets + len(words.distinct) + stem_codes)[stem_codes >= 0]
    keys, _ = np.unique(
        np.append(key_offsets + words.codes, stem_keys), return_counts=True
    )
    text_indices, codes = np.divmod(keys, max(len(terms), 1))
    return {"terms": to_list_array(terms.take(codes), text_indices, len(texts))}


def _find_candidate_terms(sample: DataFrame, toxic_rate: float) -> list[str]:
    """Return the sorted terms whose texts are toxic at well above the overall rate."""
    terms = map_texts(
        sample.sparkSession, _extract_distinct_terms, "terms ARRAY<STRING>", "text"
    )
    term_counts = (
        sample.select("toxic", F.explode(terms["terms"]).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    excess_rate = F.col("toxic") / F.col("texts") - toxic_rate
    candidates = term_counts.filter(
        (F.col("toxic") >= _MIN_TOXIC_TEXTS)
        & (excess_rate >= _MIN_LIFT * (1 - toxic_rate))
    )
    return sorted(candidates.select("term").toArrow()["term"].to_pylist())


def _extract_offensive_terms(grammar: AbuseGrammar, texts: pa.Array) -> dict:
    """Return each text's offensive terms, their summed clause weights and its word count."""
    words = tokenize_for_clauses(texts)
    clauses = grammar.match(words)
    offences = clauses.offences
    text_term_keys = (
        clauses.owners[offences.rows] * len(grammar.terms) + offences.columns
    )
    unique_keys, key_indices = np.unique(text_term_keys, return_inverse=True)
    text_indices, terms = np.divmod(unique_keys, len(grammar.terms))
    return {
        "terms": to_list_array(terms, text_indices, len(texts)),
        "weights": to_list_array(
            np.bincount(key_indices, offences.values), text_indices, len(texts)
        ),
        "n_words": words.counts,
    }


@dataclass(frozen=True)
class _Examples:
    """Training examples: the offensive term weights, word count and label of each text."""

    offences: SparseRows
    lengths: np.ndarray
    labels: np.ndarray

    def fit(self, grammar: AbuseGrammar) -> np.ndarray:
        """Fit a logistic regression and return the term severities, bias and length penalty."""
        num_terms = len(grammar.terms)
        group_sizes = [grammar.listed, num_terms - grammar.listed, 1, 1]
        return fit_logistic(
            self.offences.with_column(num_terms, 1.0).with_column(
                num_terms + 1, -self.lengths / 1000
            ),
            self.labels,
            prior=np.repeat([_LISTED_SEVERITY, 0.0, _BIAS, 0.0], group_sizes),
            ridge=np.repeat([0.02, 0.02, 0.1, 1.0], group_sizes),
            lasso=np.repeat([0.0, 0.3, 0.0, 0.0], group_sizes),
            lowest=np.repeat([0.0, 0.0, -np.inf, 0.0], group_sizes),
        )

    def with_halves(self, severities: np.ndarray) -> "_Examples":
        """Augment the examples by randomly splitting the terms of toxic ones into two halves.

        Most toxic texts contain more insults than are needed to classify them, so rare insults get
        no weight. Splitting reduces that redundancy. Only one text per set of severe terms is
        split; otherwise the harmless words of a heavily duplicated text would gain weight too.
        """
        rng = np.random.default_rng(0)
        num_rows, rows, terms, values = astuple(self.offences)
        term_hashes = (severities >= 1) * rng.random(len(severities))
        toxic_rows = np.flatnonzero(self.labels)
        _, first_indices = np.unique(
            np.bincount(rows, term_hashes[terms], num_rows)[toxic_rows],
            return_index=True,
        )
        split_entries = np.flatnonzero(np.isin(rows, toxic_rows[first_indices]))
        half_ids = 2 * rows[split_entries] + rng.integers(2, size=len(split_entries))
        halves, half_rows = np.unique(half_ids, return_inverse=True)
        offences = SparseRows(
            num_rows + len(halves),
            np.append(rows, num_rows + half_rows),
            np.append(terms, terms[split_entries]),
            np.append(values, values[split_entries]),
        )
        lengths = np.append(self.lengths, self.lengths[halves // 2] / 2)
        return _Examples(
            offences, lengths, np.append(self.labels, np.ones(len(halves)))
        )


def _fit_severities(sample: DataFrame, grammar: AbuseGrammar) -> ToxicityModel:
    """Fit all severities jointly, so terms that only co-occur with real insults are pruned."""
    schema = "terms ARRAY<INT>, weights ARRAY<DOUBLE>, n_words BIGINT"
    features = map_texts(
        sample.sparkSession, partial(_extract_offensive_terms, grammar), schema, "text"
    )
    table = with_struct_fields(sample, features).drop("text").toArrow().sort_by("id")
    (terms, text_indices), (values, _) = flatten(table["terms"]), flatten(
        table["weights"]
    )
    offences = SparseRows(len(table), text_indices, terms, values)
    examples = _Examples(
        offences, table["n_words"].to_numpy(), table["toxic"].to_numpy()
    )

    *severities, bias, length_penalty = examples.with_halves(examples.fit(grammar)).fit(
        grammar
    )
    num_builtin = grammar.listed
    num_terms = len(severities)
    learned_terms = [
        term
        for term in range(num_builtin, num_terms)
        if severities[term] >= _MIN_SEVERITY
    ]
    pruned_grammar = AbuseGrammar(
        [grammar.terms[term].as_py() for term in learned_terms]
    )
    return ToxicityModel(
        pruned_grammar,
        np.take(severities, [*range(num_builtin), *learned_terms]),
        bias,
        length_penalty,
    )


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Return one ``id, toxic, text`` row per text, so duplicates do not inflate term counts."""
    majority_label = (F.avg("toxic") >= 0.5).cast("int").alias("toxic")
    by_digest = labelled.groupBy(fingerprint(text_of("text")).alias("digest"))
    return by_digest.agg(
        F.min("id").alias("id"), majority_label, F.min("text").alias("text")
    ).drop("digest")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 40_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Learn additional insults and per-term severities from labelled documents.

    Labels with a null id or value are ignored, and an id with conflicting labels counts as toxic.
    Identical texts are deduplicated, and count as toxic if at least half are labelled toxic.
    Returns the untrained model unless both toxic and clean documents are labelled.

    Args:
        labels: A DataFrame with the id column and ``toxic`` (1 or 0).
        max_training_rows: Maximum number of training documents, sampled by id hash. An id with
            several texts counts once, using the text that sorts first.
    """
    sampled_labels = (
        labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("int"))
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_training_rows)
    )
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    labelled = texts.join(F.broadcast(sampled_labels), "id").groupBy("id", "toxic")
    sample, metrics = checkpoint_and_measure(
        _deduplicate_texts(labelled.agg(F.min("text").alias("text"))),
        toxic_share=F.avg("toxic"),
    )
    if metrics["toxic_share"] in (None, 0, 1):
        return ToxicityModel.untrained()
    candidate_terms = _find_candidate_terms(sample, metrics["toxic_share"])
    return _fit_severities(sample, AbuseGrammar(candidate_terms))


def _score_texts(
    documents: DataFrame, model: ToxicityModel, text_column: str
) -> Column:
    schema = "score DOUBLE, n_clauses BIGINT, worst_clause STRING"
    return map_texts(documents.sparkSession, model.score, schema, text_column)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_clauses`` (match count) and ``worst_clause`` (its words).

    Each row is scored independently on its full text, without a shuffle, so duplicate rows get the
    same score and empty input gives empty output. A null or empty text has no matches: its score
    depends only on the bias, and its worst clause is null. Ties go to the first clause. Existing
    columns with the same names as the output columns are overwritten.
    """
    return with_struct_fields(documents, _score_texts(documents, model, text_column))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below ``threshold``, adding no columns."""
    return documents.filter(
        _score_texts(documents, model, text_column)["score"] < threshold
    )
