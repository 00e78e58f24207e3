"""NumPy and Arrow helpers for code that runs inside tasks.

Lists of lists are held flat: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of the list that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All ranges ``start, start + 1, ..., start + length - 1``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list of integers or booleans, 0 for an empty one."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(
    values: np.ndarray | pa.Array, owners: np.ndarray, count: int
) -> pa.Array:
    """``count`` Arrow lists of ``values``, whose ``owners`` must be in ascending order."""
    offsets = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def flatten(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, and the row that each comes from."""
    offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    return pc.list_flatten(lists).to_numpy(), offsets_to_parent_indices(offsets)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more equally long lists as the rows of a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of strings or binaries without nulls, and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The inverse of :func:`raw_bytes`. ``kind`` is the large string or the large binary type."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lookup_indices(strings: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """The position of each string in ``vocabulary``, or -1."""
    return pc.index_in(strings, vocabulary.cast(strings.type)).fill_null(-1).to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string or binary."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one-to-one, with the finalizer of SplitMix64."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_combine(*parts: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each tuple of integers. The arrays are broadcast against each other."""
    combined = parts[0].astype(np.uint64)
    for part in parts[1:]:
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + part.astype(
            np.uint64, copy=False
        )
    return mix64(combined)
