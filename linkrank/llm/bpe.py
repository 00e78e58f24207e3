"""Byte-level BPE encoding and decoding with a two-tier lookup.

Each text is split into pre-tokens. A minimal perfect hash resolves those that are already in the
vocabulary. The rest are merged from their bytes, lowest rank first, using a heap over a linked
list. Long texts are pre-tokenized in batches, and long pre-tokens are merged in windows.

Letter classification follows the Unicode version of the ``regex`` package. A library with older
Unicode tables may split differently around newer characters.
"""

import base64
import heapq
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.arrays import from_byte_buffers, lengths_to_offsets, to_byte_buffers
from linkrank.llm.batches import slice_by_bytes, map_texts, share, with_struct_fields
from linkrank.llm.perfect_hash import PerfectHash
from linkrank.llm.words import BoundedCache

# Pre-tokenization pattern: contractions, and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

WINDOW_BYTES = 4096
"""Window size for merging long pre-tokens. It does not affect the resulting token ids."""

PRE_TOKENS_AT_ONCE = 250_000
"""Number of pre-tokens per lookup batch when encoding a long text."""

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BACKTRACK_TOKENS = 4


class ByteLevelBpe:
    """A byte-level BPE tokenizer defined by merge ranks. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._ranks = dict(ranks)
        self._whole = PerfectHash(pa.array(list(ranks), pa.large_binary()))
        slot_ids = np.array(
            [ranks[token] for token in self._whole.keys.to_pylist()], _TOKEN_ID_DTYPE
        )
        offsets = _TOKEN_ID_DTYPE.itemsize * np.arange(len(ranks) + 1)
        self._packed_slot_ids = from_byte_buffers(slot_ids, offsets, pa.large_binary())
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._merged = BoundedCache()

    @classmethod
    def from_file(cls, path: str) -> "ByteLevelBpe":
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merge(self, piece: bytes) -> list[int]:
        """Return the token ids of one pre-token in O(n log n). Ties merge the leftmost pair first."""
        get_rank, size = self._ranks.get, len(piece)
        # Parts are indexed by start offset. Each ends where the next begins, or at -1 once merged
        # into its predecessor.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pairs = (
            (get_rank(piece[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        )
        heap = [pair for pair in pairs if pair[0] is not None]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if middle < 0 or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, -1, start
            if (
                start > 0
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        return [
            get_rank(piece[start:end])
            for start, end in enumerate(ends[:size])
            if end > 0
        ]

    def _spell(self, ids: Iterable[int]) -> bytes:
        return b"".join(self._tokens[token_id].as_py() for token_id in ids)

    def merge_in_windows(
        self, piece: bytes, window_bytes: int = WINDOW_BYTES
    ) -> Sequence[int]:
        """Return the same ids as :meth:`merge`, using windows to keep the heap small.

        A merge can cross the boundary between two merged runs only if it also does so when the two
        boundary tokens are merged in isolation. Each window is therefore merged together with the
        last few preceding tokens, backtracking further until the boundary is stable.
        """
        if len(piece) <= window_bytes:
            return self.merge(piece)
        ids = array("I")
        for start in range(0, len(piece), window_bytes):
            window = piece[start : start + window_bytes]
            num_backtrack = _BACKTRACK_TOKENS
            while True:
                window = self._spell(ids[-num_backtrack:]) + window
                del ids[-num_backtrack:]
                merged = self.merge(window)
                boundary_ids = [*ids[-1:], merged[0]]
                if not ids or self.merge(self._spell(boundary_ids)) == boundary_ids:
                    break
                num_backtrack *= 2
            ids.extend(merged)
        return ids

    def _merge_all(self, pieces: list[bytes]) -> list[bytes]:
        return [
            np.asarray(self.merge_in_windows(piece), _TOKEN_ID_DTYPE).tobytes()
            for piece in pieces
        ]

    def _look_up(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the pre-tokens and each pre-token's offset into them."""
        encoded = (
            pa.array(pieces, pa.large_string())
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        slots = self._whole.find(encoded.dictionary)
        is_miss = slots < 0
        misses = encoded.dictionary.filter(is_miss).to_numpy(zero_copy_only=False)
        merged = pa.array(
            self._merged.values(misses, self._merge_all), pa.large_binary()
        )
        slots[is_miss] = len(self._packed_slot_ids) + np.arange(len(merged))
        lookup_table = pa.concat_arrays([self._packed_slot_ids, merged])
        packed, offsets = to_byte_buffers(
            lookup_table.take(slots[encoded.indices.to_numpy()])
        )
        return packed.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize

    def _encode_chunk(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode several short texts or one of any length. Return flat ids and per-text counts."""
        if len(texts) == 1:
            matches = self._pattern.finditer(texts[0], concurrent=False)
            id_batches = [np.zeros(0, _TOKEN_ID_DTYPE)]
            while pieces := [match[0] for match in islice(matches, PRE_TOKENS_AT_ONCE)]:
                id_batches.append(self._look_up(pieces)[0])
            return np.concatenate(id_batches), np.array([sum(map(len, id_batches))])
        pieces, piece_offsets = [], [0]
        for text in texts:
            pieces += self._pattern.findall(text, concurrent=False)
            piece_offsets.append(len(pieces))
        ids, offsets = self._look_up(pieces)
        return ids, np.diff(offsets[piece_offsets])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode one or more texts as lists of token ids."""
        chunks = slice_by_bytes(pc.binary_length(texts).to_numpy())
        encoded_chunks = (
            self._encode_chunk(texts[chunk].to_pylist()) for chunk in chunks
        )
        ids, counts = map(np.concatenate, zip(*encoded_chunks))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), ids.astype(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens, mask=ids.is_null())
        return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )


def encode(
    documents: DataFrame, tokenizer: ByteLevelBpe, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column encoding the full text. Special tokens are treated as plain text.

    Rows are encoded independently, without a shuffle, so duplicates are preserved and empty input
    gives empty output. Null or empty text yields an empty list. An existing ``token_ids`` column is
    replaced.
    """

    def encode_texts(texts: pa.Array) -> dict:
        return {"token_ids": tokenizer.encode(texts)}

    ids = map_texts(
        documents.sparkSession, encode_texts, "token_ids ARRAY<INT>", text_column
    )
    return with_struct_fields(documents, ids)


def decode(
    encoded_df: DataFrame, tokenizer: ByteLevelBpe, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column, replacing any existing column of that name.

    The column is binary because a truncated id list may end in the middle of a character. It is
    null if the list is null or contains a null or unknown id.
    """
    broadcast_tokenizer = share(encoded_df.sparkSession, tokenizer)

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            sizes = (
                _TOKEN_ID_DTYPE.itemsize * ids.value_lengths().fill_null(0).to_numpy()
            )
            yield from (
                broadcast_tokenizer.value.decode(ids[chunk])
                for chunk in slice_by_bytes(sizes)
            )

    return encoded_df.withColumn("decoded", decode_ids(ids_column))


def round_trip(
    documents: DataFrame, tokenizer: ByteLevelBpe, text_column: str = "text"
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, with the same edge-case handling.

    Adds ``decoded`` and ``packed_ids``. The latter holds the ids as little-endian unsigned 32-bit
    integers, which a training data loader can memory-map directly.
    """

    def encode_and_decode(texts: pa.Array) -> dict:
        ids = tokenizer.encode(texts)
        offsets = _TOKEN_ID_DTYPE.itemsize * ids.offsets.to_numpy().astype(np.int64)
        packed = from_byte_buffers(
            ids.values.to_numpy().astype(_TOKEN_ID_DTYPE), offsets, pa.large_binary()
        )
        return {"packed_ids": packed, "decoded": tokenizer.decode(ids)}

    schema = "packed_ids BINARY, decoded BINARY"
    results = map_texts(documents.sparkSession, encode_and_decode, schema, text_column)
    return with_struct_fields(documents, results)
