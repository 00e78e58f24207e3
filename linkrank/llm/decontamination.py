"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Benchmark items and documents are both normalised and tokenised by
:class:`linkrank.llm.words.TokenizedTexts`. The automaton indexes every window (word n-gram) of
every item and scans each document in a single pass.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import (
    map_texts,
    get_unused_column_name,
    text_of,
    with_struct_fields,
)
from linkrank.llm.words import TokenizedTexts
from linkrank.plans.checkpoints import RollingCheckpoint, checkpoint_and_measure

WINDOW_WORDS = 10

MAX_AUTOMATON_TEXT = 4 << 20
"""Maximum bytes of benchmark text per automaton. A worker needs about 100x this in memory."""

_SPANS_SCHEMA = (
    "ARRAY<STRUCT<first_word: BIGINT, end_word: BIGINT, start: BIGINT, end: BIGINT>>"
)


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Hash each word ID to one ASCII character, using NUL for out-of-vocabulary words (-1)."""
    return (
        np.where(word_ids < 0, 0, word_ids % 127 + 1)
        .astype(np.uint8)
        .tobytes()
        .decode()
    )


class WindowAutomaton:
    """Aho-Corasick automaton over the word windows of a set of benchmark texts.

    Each word is encoded as one character, which makes the automaton several times smaller than one
    built on the raw text. The encoding has collisions, so matches are verified against word IDs.
    """

    def __init__(self, item_ids: Sequence, texts: pa.Array, window: int) -> None:
        tokens = TokenizedTexts(texts)
        self._vocabulary = tokens.distinct
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        encoded = _encode_word_ids(tokens.codes)
        items_by_window = defaultdict(list)
        for item_id, offset, count in zip(
            item_ids, tokens.offsets.tolist(), tokens.counts.tolist()
        ):
            length = min(window, count)
            for start in range(offset, offset + count - length + 1) if count else ():
                self._automaton.add_word(encoded[start : start + length])
                items_by_window[tokens.codes[start : start + length].tobytes()].append(
                    item_id
                )
        self._items = dict(items_by_window)
        self._automaton.make_automaton()

    def _search(
        self, encoded: str, word_ids: np.ndarray
    ) -> tuple[list[tuple[int, int]], list]:
        """Return the merged word ranges matched in one text and the IDs of the matching items."""
        word_ranges, matched_windows = [], set()
        for last_index, length in self._automaton.iter(encoded) if self._items else ():
            start = last_index + 1 - length
            end = last_index + 1
            if (window := word_ids[start:end].tobytes()) in self._items:
                matched_windows.add(window)
                while word_ranges and word_ranges[-1][1] >= start:
                    start = min(start, word_ranges.pop()[0])
                word_ranges.append((start, end))
        item_ids = {
            item_id for window in matched_windows for item_id in self._items[window]
        }
        return word_ranges, sorted(item_ids - {None})

    def scan(self, texts: pa.Array) -> dict:
        """Compute ``n_words``, ``item_ids`` and ``spans`` for a batch of texts."""
        tokens = TokenizedTexts(texts)
        word_ids = tokens.numbered_by(self._vocabulary)
        encoded = _encode_word_ids(word_ids)
        offsets = tokens.offsets.tolist()
        spans, item_ids = [], []
        for text_index, (start, end) in enumerate(zip(offsets, offsets[1:])):
            word_ranges, matched_ids = self._search(
                encoded[start:end], word_ids[start:end]
            )
            spans.append(
                _add_char_offsets(tokens, text_index, np.array(word_ranges))
                if word_ranges
                else []
            )
            item_ids.append(matched_ids)
        return {"n_words": tokens.counts, "item_ids": item_ids, "spans": spans}


def _add_char_offsets(
    tokens: TokenizedTexts, text_index: int, word_ranges: np.ndarray
) -> list[tuple]:
    """Append to each word range its character offsets in the original, unnormalised text."""
    text_start, text_end = tokens.byte_offsets[text_index : text_index + 2]
    first_words, end_words = (word_ranges + tokens.offsets[text_index]).T
    byte_ranges = (
        np.column_stack((tokens.starts[first_words], tokens.ends[end_words - 1]))
        - text_start
    )
    continuation_offsets = np.flatnonzero(
        tokens.data[text_start:text_end] & 0xC0 == 0x80
    )
    char_ranges = byte_ranges - np.searchsorted(continuation_offsets, byte_ranges)
    return list(map(tuple, np.hstack((word_ranges, char_ranges)).tolist()))


class Benchmark:
    """The benchmark items to check documents against.

    A window is ``window`` consecutive words of one field. A shorter field forms a single window,
    and a field that is null or has no words produces none. Items are deduplicated. Items with a
    null ID still match, but their ID is not reported.

    Args:
        fields: The text columns of ``items``, such as a question and its answer.
        max_automaton_text: Maximum bytes of text to collect and broadcast at once. A larger
            benchmark is hash-partitioned into parts of about this size, each of which requires
            one pass over the documents.
    """

    def __init__(
        self,
        items: DataFrame,
        fields: Sequence[str] = ("text",),
        id_column: str = "item_id",
        window: int = WINDOW_WORDS,
        max_automaton_text: int = MAX_AUTOMATON_TEXT,
    ) -> None:
        if window < 1:
            raise ValueError("a window needs at least one word")
        texts = F.explode(F.array(*map(text_of, fields))).alias("text")
        self._texts, metrics = checkpoint_and_measure(
            items.select(F.col(id_column).alias("item_id"), texts).distinct(),
            size=F.sum(F.octet_length("text") + 8),
        )
        self._window = window
        self.parts = math.ceil((metrics["size"] or 1) / max_automaton_text)

    def scans(self, text_column: str) -> Iterator[Column]:
        """Yield a struct column of ``n_words``, ``item_ids`` and ``spans`` for each partition."""
        id_type = dict(self._texts.dtypes)["item_id"]
        schema = f"n_words BIGINT, item_ids ARRAY<{id_type}>, spans {_SPANS_SCHEMA}"
        partition_key = F.pmod(F.xxhash64("item_id", "text"), F.lit(self.parts))
        for partition in range(self.parts):
            item_ids, texts = (
                self._texts.filter(partition_key == partition).toArrow().columns
            )
            automaton = WindowAutomaton(
                item_ids.to_pylist(), texts.combine_chunks(), self._window
            )
            yield map_texts(
                self._texts.sparkSession, automaton.scan, schema, text_column
            )


def _merged(left: Column, right: Column) -> Column:
    """Combine two scan results, merging adjacent or overlapping spans."""

    def merge_span(spans: Column, span: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        extended = last.withField(
            "end_word", F.greatest(last["end_word"], span["end_word"])
        )
        extended = extended.withField("end", F.greatest(last["end"], span["end"]))
        merged_spans = F.array_append(F.slice(spans, 1, F.size(spans) - 1), extended)
        should_merge = last["end_word"] >= span["first_word"]
        return F.when(should_merge, merged_spans).otherwise(F.array_append(spans, span))

    spans = F.sort_array(F.concat(left["spans"], right["spans"]))
    return F.struct(
        left["n_words"].alias("n_words"),
        F.sort_array(F.array_union(left["item_ids"], right["item_ids"])).alias(
            "item_ids"
        ),
        F.aggregate(spans, F.array().cast(_SPANS_SCHEMA), merge_span).alias("spans"),
    )


def _with_scan_results(
    documents: DataFrame, result_column: str, scans: Iterator[Column]
) -> DataFrame:
    """Merge all ``scans`` into ``result_column``, running only one automaton at a time."""
    scanned_df = documents.withColumn(result_column, next(scans))
    temp_column = get_unused_column_name(scanned_df, "later")
    checkpointer = RollingCheckpoint()
    for scan in scans:
        combined_df = checkpointer.replace(scanned_df)[0].withColumn(temp_column, scan)
        scanned_df = combined_df.withColumn(
            result_column, _merged(F.col(result_column), F.col(temp_column))
        ).drop(temp_column)
    return scanned_df


def find_contamination(
    documents: DataFrame, benchmark: Benchmark, text_column: str = "text"
) -> DataFrame:
    """Annotate each row with the overlap between its full text and ``benchmark``.

    Adds ``n_words``, ``n_hit`` (the number of words covered by a matching window), the sorted
    ``item_ids`` of those windows, and ``spans``. A span is a maximal run of matched words, with
    word offsets ``first_word`` and ``end_word`` and character offsets ``start`` and ``end`` into
    the original text. Offsets are zero-based and end-exclusive.

    Documents are not shuffled. Duplicate rows are preserved, empty input gives empty output, and
    an empty benchmark matches nothing. Null text has no words. Input columns with the same names
    as the output columns are overwritten.
    """
    scan_column = get_unused_column_name(documents, "scan")
    scanned_df = _with_scan_results(
        documents, scan_column, benchmark.scans(text_column)
    )
    scan = F.col(scan_column)
    span_lengths = F.transform(
        scan["spans"], lambda span: span["end_word"] - span["first_word"]
    )
    hit_count = F.aggregate(
        span_lengths, F.lit(0).cast("long"), lambda total, length: total + length
    )
    return with_struct_fields(scanned_df, scan.withField("n_hit", hit_count)).drop(
        scan_column
    )


def drop_contaminated(
    documents: DataFrame, benchmark: Benchmark, text_column: str = "text"
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` matches, preserving the input schema."""
    scan_column = get_unused_column_name(documents, "scan")
    scanned_df = _with_scan_results(
        documents, scan_column, benchmark.scans(text_column)
    )
    return scanned_df.filter(F.size(F.col(scan_column)["spans"]) == 0).drop(scan_column)
