"""Count tokens with a ``tokenizers`` or ``sentencepiece`` file, without returning the tokens.

Texts are split into segments at safe boundaries, which no token can span. Segments missing from the
worker's cache are encoded in batches of roughly equal byte size.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkrank.llm.arrays import from_byte_buffers, segment_sums, to_byte_buffers
from linkrank.llm.batches import slice_by_bytes, map_texts, with_struct_fields
from linkrank.llm.boundaries import find_punctuation_boundaries, find_space_boundaries
from linkrank.llm.words import BoundedCache

BATCH_BYTES = 1 << 18
"""The batch size in bytes per tokenizer call, including 16 bytes of overhead per segment."""

SEGMENTS_AT_ONCE = 500_000
"""The maximum number of segments of a long text per cache lookup."""

# Splitting changes the token counts of these texts if tokens span boundaries, or if the tokenizer
# adds extra tokens to each input.
_PROBE_TEXTS = [
    "It's one of the  best , in the U.S. \n as well as 1 2 3 \t été à 東京 x \u0301y ( a ) ",
    'one\ntwo\r\nthree\tfour\n\n"five" (six); yes! no? well: so, then.',
    "https://www.example.com/a/b.html?c 3.14 1,000 12:30 e.g. and/or",
    "首都、都市。是的，好！真的？",
]


class TokenCounter:
    """Counts tokens as the tokenizer does, without adding special tokens, truncating or padding.

    The tokenizer file is read once and serialized with the job, so executors need no local copy.

    Args:
        path: A ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file.
        split: Whether to split texts at spaces. By default, splitting is enabled if it preserves
            the token counts of the probe texts and the tokenizer's added tokens. The same check
            decides whether to also split at line breaks and punctuation, which is never done for
            ``sentencepiece``. Pass ``False`` for a tokenizer with multi-word tokens.
    """

    def __init__(self, path: str, split: bool | None = None) -> None:
        if Path(path).suffix not in (".json", ".model"):
            raise ValueError(f"not a .json or .model tokenizer file: {path}")
        self._is_sentencepiece = Path(path).suffix == ".model"
        self._file = Path(path).read_bytes()
        self._library = self._load()
        self._known = BoundedCache()
        self.split = self._can_split(at_marks=False) if split is None else split
        allow_punctuation_split = self.split and not self._is_sentencepiece
        self._at_marks = allow_punctuation_split and self._can_split(at_marks=True)

    def __getstate__(self) -> dict:
        return {**vars(self), "_library": None}

    def _load(self) -> SentencePieceProcessor | Tokenizer:
        if self._is_sentencepiece:
            return SentencePieceProcessor(model_proto=self._file)
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _lengths(self, segments: list[bytes]) -> list[int]:
        if self._library is None:
            self._library = self._load()
        token_counts = []
        for batch in slice_by_bytes(
            np.array([len(segment) + 16 for segment in segments]), BATCH_BYTES
        ):
            texts = [segment.decode() for segment in segments[batch]]
            if self._is_sentencepiece:
                encodings = self._library.encode(texts, num_threads=1)
            else:
                encodings = self._library.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            token_counts += map(len, encodings)
        return token_counts

    def _can_split(self, at_marks: bool) -> bool:
        added_tokens = (
            {} if self._is_sentencepiece else self._library.get_added_tokens_decoder()
        )
        probes = [
            *_PROBE_TEXTS,
            *(f"a {token} b{token}c" for token in added_tokens.values()),
        ]
        unsplit_counts = self._lengths([probe.encode() for probe in probes])
        return self._in_segments(pa.array(probes), at_marks).tolist() == unsplit_counts

    def _cached_lengths(self, segments: pa.Array) -> np.ndarray:
        token_counts = np.zeros(len(segments), np.int64)
        for start in range(0, len(segments), SEGMENTS_AT_ONCE):
            batch = slice(start, start + SEGMENTS_AT_ONCE)
            encoded = segments[batch].dictionary_encode()
            distinct_segments = encoded.dictionary.to_numpy(zero_copy_only=False)
            cached_counts = np.array(
                self._known.values(distinct_segments, self._lengths), np.int64
            )
            token_counts[batch] = cached_counts[encoded.indices.to_numpy()]
        return token_counts

    def _in_segments(self, texts: pa.Array, at_marks: bool) -> np.ndarray:
        data, offsets = to_byte_buffers(texts)
        boundaries = find_space_boundaries(data, offsets)
        if at_marks:
            boundaries = np.sort(
                np.append(boundaries, find_punctuation_boundaries(data, offsets))
            )
        segment_offsets = np.sort(np.append(offsets, boundaries))
        first_segment_indices = np.searchsorted(boundaries, offsets) + np.arange(
            len(offsets)
        )
        if self._is_sentencepiece:
            # Remove the boundary spaces because SentencePiece prepends a space to each input.
            data = np.delete(data, boundaries)
            segment_offsets = segment_offsets - np.searchsorted(
                boundaries, segment_offsets
            )
        segments = from_byte_buffers(data, segment_offsets, pa.large_binary())
        return segment_sums(self._cached_lengths(segments), first_segment_indices)

    def count(self, texts: pa.Array) -> dict:
        """Compute the output columns of :func:`count_tokens` for a batch of texts."""
        if self.split:
            token_counts = self._in_segments(texts, self._at_marks)
        else:
            token_counts = self._lengths(texts.cast(pa.large_binary()).to_pylist())
        return {"n_bytes": pc.binary_length(texts), "n_tokens": token_counts}


def count_tokens(
    documents: DataFrame, counter: TokenCounter, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the UTF-8 byte length and token count of the full text.

    Each row is processed independently, without a shuffle, so duplicate rows are preserved and
    empty input gives empty output. Null texts are treated as empty. A long span with no safe
    boundary is encoded as a single segment. Existing ``n_bytes`` and ``n_tokens`` columns are
    overwritten.
    """
    schema = "n_bytes BIGINT, n_tokens BIGINT"
    counts = map_texts(documents.sparkSession, counter.count, schema, text_column)
    return with_struct_fields(documents, counts)
