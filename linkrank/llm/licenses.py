"""Detect licences with a positional inverted index of rare words.

Spark computes the document frequency of every template word. Each template is then indexed by its
rarest words (anchors) and their positions. When anchors occur in a document at the same relative
offsets as in the template, the passage is checked for the key phrases and aligned to the template.
"""

from collections.abc import Iterable, Sequence
from difflib import SequenceMatcher
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from linkrank.llm.batches import map_texts, with_struct_fields
from linkrank.llm.license_templates import TEMPLATES, LicenseTemplate
from linkrank.llm.words import TokenizedTexts

MAX_DRIFT_WORDS = 8
"""Maximum shift in word position from insertions or deletions in a notice, e.g. a program name."""

_ROUNDING_TOLERANCE = 1e-6

_MATCH_SCHEMA = "first_word: BIGINT, end_word: BIGINT, label: STRING, is_name: BOOLEAN, share: DOUBLE"


class _Match(NamedTuple):
    first_word: int
    end_word: int
    label: str
    is_name: bool
    share: float


def _vocabulary(templates: Sequence[LicenseTemplate]) -> pa.Array:
    phrases = [
        text
        for template in templates
        for text in (template.text, *template.key_phrases)
    ]
    return TokenizedTexts(pa.array(phrases)).distinct


def _encode_word_ids(numbers: np.ndarray) -> str:
    """Encode each word ID as one character so that string searches operate on whole words."""
    return (numbers + 1).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


class _IndexedTemplate:
    """A template encoded as word IDs, with the positions of its anchor words.

    The anchors' total IDF weight is at least twice the weight a match may be missing, unless every
    word is already an anchor. Every match therefore contains anchors with a total weight of at
    least ``needed``, so filtering on anchors produces no false negatives.
    """

    def __init__(
        self,
        template: LicenseTemplate,
        vocabulary: pa.Array,
        idf: np.ndarray,
        min_share: float,
    ) -> None:
        phrases = [template.text, *(template.key_phrases or [template.text])]
        phrase_word_ids = [
            TokenizedTexts(pa.array([phrase])).numbered_by(vocabulary)
            for phrase in phrases
        ]
        if not all(map(len, phrase_word_ids)):
            raise ValueError(
                f"a template for {template.label} has a wording without words"
            )
        self.template = template
        self.numbers = phrase_word_ids[0]
        self._text, *self._key_phrases = map(_encode_word_ids, phrase_word_ids)
        self._weights = idf[self.numbers]
        self._min_share = 1.0 if template.is_name else min_share
        self.drift = 0 if template.is_name else MAX_DRIFT_WORDS

        max_missing_weight = (1 - self._min_share) * self._weights.sum()
        rarest_first = np.argsort(-self._weights, kind="stable")
        num_anchors = (
            np.searchsorted(
                np.cumsum(self._weights[rarest_first]), 2 * max_missing_weight
            )
            + 1
        )
        self.anchors = rarest_first[:num_anchors]
        self.needed = self._weights[self.anchors].sum() - max_missing_weight

    def _verify(self, encoded_text: str, start: int) -> _Match | None:
        """Return the match beginning near word offset ``start``, or None if there is none."""
        passage_start = max(start - self.drift, 0)
        passage = encoded_text[passage_start : start + len(self._text) + self.drift]
        if not all(phrase in passage for phrase in self._key_phrases):
            return None
        if (match_offset := passage.find(self._text)) >= 0:
            blocks = [(0, match_offset, len(self._text))]
        else:
            blocks = SequenceMatcher(
                None, self._text, passage, False
            ).get_matching_blocks()[:-1]
        matched_weight = sum(
            self._weights[offset : offset + size].sum() for offset, _, size in blocks
        )
        coverage = min(matched_weight / self._weights.sum(), 1.0)
        if coverage < self._min_share - _ROUNDING_TOLERANCE:
            return None
        first_word = passage_start + blocks[0][1]
        end_word = passage_start + blocks[-1][1] + blocks[-1][2]
        return _Match(
            first_word, end_word, self.template.label, self.template.is_name, coverage
        )

    def matches(self, encoded_text: str, starts: Iterable[int]) -> list[_Match]:
        """Return the matches near the given ``starts``, which must be in ascending order.

        When notice matches overlap, only the one with the highest coverage is returned.
        """
        results = []
        for match in filter(
            None, (self._verify(encoded_text, start) for start in starts)
        ):
            if not results or match.is_name or match.first_word >= results[-1].end_word:
                results.append(match)
            elif match.share > results[-1].share:
                results[-1] = match
        return results


class LicenseIndex:
    """Inverted index from each anchor word to its (template, position) postings."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], idf: np.ndarray, min_share: float
    ) -> None:
        self._vocabulary = _vocabulary(templates)
        self._idf = idf
        self._templates = [
            _IndexedTemplate(template, self._vocabulary, idf, min_share)
            for template in templates
        ]
        postings = sorted(
            (indexed.numbers[position], template_id, position)
            for template_id, indexed in enumerate(self._templates)
            for position in indexed.anchors
        )
        anchor_word_ids, self._posted_templates, self._posted_positions = np.array(
            postings
        ).T
        # The extra trailing entry is for out-of-vocabulary words (ID -1).
        self._posting_counts = np.bincount(anchor_word_ids, minlength=len(idf) + 1)
        self._needed = np.array([indexed.needed for indexed in self._templates])
        self._longest = max(len(indexed.numbers) for indexed in self._templates)

    def _candidates(self, tokens: TokenizedTexts, numbers: np.ndarray) -> np.ndarray:
        """Return sorted (text, template, start word) rows with enough aligned anchor weight."""
        hits = np.flatnonzero(self._posting_counts[numbers])
        counts = self._posting_counts[numbers[hits]]
        postings = concat_ranges(
            lengths_to_offsets(self._posting_counts)[numbers[hits]], counts
        )
        hits = np.repeat(hits, counts)
        template_ids = self._posted_templates[postings]
        text_indices = np.searchsorted(tokens.offsets, hits, "right") - 1
        starts = hits - self._posted_positions[postings] - tokens.offsets[text_indices]

        stride = len(numbers) + self._longest + MAX_DRIFT_WORDS
        keys = (text_indices * len(self._templates) + template_ids) * stride + starts
        keys, first_indices, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        prefix_sums = np.append(
            0, np.cumsum(np.bincount(inverse, self._idf[numbers[hits]]))
        )
        anchor_weights = (
            prefix_sums[np.searchsorted(keys, keys + MAX_DRIFT_WORDS, "right")]
            - prefix_sums[:-1]
        )
        selected = first_indices[
            anchor_weights
            >= self._needed[template_ids[first_indices]] - _ROUNDING_TOLERANCE
        ]
        return np.column_stack(
            (text_indices[selected], template_ids[selected], starts[selected])
        )

    def scan(self, texts: pa.Array) -> dict:
        """Compute the output columns of :func:`scan_licenses` for a batch of texts."""
        tokens = TokenizedTexts(texts)
        word_ids = tokens.numbered_by(self._vocabulary)
        encoded = _encode_word_ids(word_ids)
        offsets = tokens.offsets.tolist()
        encoded_texts = [encoded[start:end] for start, end in zip(offsets, offsets[1:])]
        matches = [[] for _ in encoded_texts]
        candidates = self._candidates(tokens, word_ids).tolist()
        for (text_index, template_id), rows in groupby(candidates, lambda row: row[:2]):
            matches[text_index] += self._templates[template_id].matches(
                encoded_texts[text_index], (r[2] for r in rows)
            )
        return {"n_words": tokens.counts, "matches": list(map(sorted, matches))}


def _find_vocabulary_words(vocabulary: pa.Array, texts: pa.Array) -> dict:
    tokens = TokenizedTexts(texts)
    is_present = np.zeros((len(texts), len(vocabulary) + 1), bool)
    is_present[tokens.owners(), tokens.numbered_by(vocabulary)] = True
    text_indices, word_ids = np.nonzero(is_present[:, :-1])
    return {"numbers": to_list_array(word_ids, text_indices, len(texts))}


def build_license_index(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_share: float = 0.75,
    text_column: str = "text",
) -> LicenseIndex:
    """Index ``templates`` using the inverse document frequency (IDF) of words in ``documents``.

    If ``documents`` is empty, all words get the same weight.

    Args:
        min_share: Minimum IDF-weighted fraction of a notice's words required for a match.
    """
    if not templates or not 0 < min_share <= 1:
        raise ValueError("an index needs a template, and a share above 0 and up to 1")
    vocabulary = _vocabulary(templates)
    find_words = partial(_find_vocabulary_words, vocabulary)
    document_words = map_texts(
        documents.sparkSession, find_words, "numbers ARRAY<INT>", text_column
    )
    counts_df = (
        documents.select(F.explode(document_words["numbers"]).alias("word"))
        .groupBy("word")
        .count()
    )
    document_frequencies = np.zeros(len(vocabulary))
    for word_id, frequency in counts_df.collect():
        document_frequencies[word_id] = frequency
    idf = 1 + np.log((documents.count() + 1) / (document_frequencies + 1))
    return LicenseIndex(templates, idf, min_share)


def scan_licenses(
    documents: DataFrame, index: LicenseIndex, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words`` and all ``matches`` of the indexed templates in each row's full text.

    Each match has zero-based ``first_word`` and exclusive ``end_word`` offsets, the licence
    ``label``, ``is_name`` (true for a name-only match), and ``share`` (the IDF-weighted fraction
    of the template that matched). Matches are ordered by position. If several templates match at
    the same position, all are included.

    Documents are not shuffled. Duplicate rows are preserved, and empty input gives empty output.
    Null text has no words and no matches. Input columns with the same names as the output columns
    are overwritten.
    """
    schema = f"n_words BIGINT, matches ARRAY<STRUCT<{_MATCH_SCHEMA}>>"
    scan_results = map_texts(documents.sparkSession, index.scan, schema, text_column)
    return with_struct_fields(documents, scan_results)
