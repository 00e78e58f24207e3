"""Word tokenization for batches of texts, and a bounded cache for per-word results."""

from collections.abc import Callable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkrank.llm.arrays import (
    from_byte_buffers,
    hash_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    lookup_indices,
    to_byte_buffers,
)

_SPACE = ord(" ")

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else _SPACE for b in range(256)
).lower()

# Whitespace and punctuation from the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"


def normalize_unicode(texts: pa.Array) -> pa.Array:
    """Lowercase all scripts and replace non-ASCII punctuation with spaces, so it delimits words."""
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
    )


class TokenizedTexts:
    """A batch of texts split into words: runs of ASCII letters, digits and non-ASCII characters.

    A-Z are lowercased. Words are indexed consecutively across the whole batch.

    Attributes:
        data: The original bytes, with a newline after each text.
        byte_offsets: The start offset of each text in ``data``.
        starts, ends: The byte range of each word in ``data``.
        offsets: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
        distinct, codes: The dictionary encoding: the distinct words and each word's index in them.
    """

    def __init__(self, texts: pa.Array) -> None:
        lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.data, self.byte_offsets = to_byte_buffers(lines)
        normalized = self._translated(_BYTE_NORMALIZATION_TABLE)
        is_word_byte = normalized != _SPACE
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
        )
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        tokens = from_byte_buffers(
            normalized[is_word_byte],
            lengths_to_offsets(self.ends - self.starts),
            pa.large_string(),
        )
        encoded = tokens.dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def _translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_parent_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.distinct)[self.codes]

    def numbered_by(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each word in ``vocabulary``, or -1 if it is out of vocabulary."""
        return lookup_indices(self.distinct, vocabulary)[self.codes]

    def find(self, characters: bytes) -> np.ndarray:
        """Return the byte offsets in ``data`` of any of the given ASCII characters."""
        match_table = bytes(byte in characters for byte in range(256))
        return np.flatnonzero(self._translated(match_table).view(bool))

    def spell(self, start: int, stop: int) -> str:
        """Join the words from ``start`` to ``stop`` (exclusive) with spaces."""
        return " ".join(self.distinct.take(self.codes[start:stop]).to_pylist())


class BoundedCache:
    """A size-bounded cache for a function that computes values for a batch of keys.

    When full, it evicts the newer half of its entries. Frequent words tend to appear early, so they
    stay cached.
    """

    def __init__(self, capacity: int = 250_000) -> None:
        self._capacity = capacity
        self._known: dict = {}

    def values(self, keys: Sequence, compute: Callable[[list], Sequence]) -> list:
        """Return the value for each key, passing only the cache misses to ``compute``."""
        values = list(map(self._known.get, keys))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        if len(self._known) + len(miss_indices) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        for index, value in zip(
            miss_indices, compute([keys[index] for index in miss_indices])
        ):
            values[index] = value
            if len(keys[index]) <= 64:
                self._known[keys[index]] = value
        return values
