"""Hashed words of whole Arrow columns of texts, computed without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_WRITTEN = np.arange(256, dtype=np.uint8)
#: Bytes that separate words: white space alone, or every ASCII byte that is no letter or digit.
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SIGNS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def numbers(start: int, count: int) -> np.ndarray:
    """Fixed pseudo-random odd 64-bit numbers."""
    return mix(np.arange(start + 1, start + count + 1, dtype=U64) * U64(0x9E3779B97F4A7C15)) | U64(1)


BYTES = numbers(1 << 40, 256)


def parts(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """``column`` in runs of about ``most`` bytes, each with its first position."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype("i8"))
    first = 0
    while first < len(column):
        before = sizes[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield first, column.slice(first, end - first)
        first = end


def hashed_words(
    column: pa.Array, separators: np.ndarray = WHITE, letters: np.ndarray = LOWER
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and where each text's words start (with the end of the last).

    A-Z count as a-z unless ``letters`` is ``AS_WRITTEN``. A null text has no words.
    """
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    ended = pc.binary_join_element_wise(texts, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
    _, offsets, data = ended.buffers()
    offsets = np.frombuffer(offsets, "i8")[ended.offset:ended.offset + len(ended) + 1]
    data = letters[np.frombuffer(data, "u1")[offsets[0]:offsets[-1]]]
    inside = np.zeros(len(data) + 1, "i1")
    inside[1:] = ~separators[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, U64), np.zeros(len(column) + 1, "i8")
    lengths = ends - starts
    held = np.flatnonzero(inside[1:])
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(held)) - np.repeat(first, lengths)
    hashes = np.add.reduceat(BYTES[data[held]] * numbers(0, int(lengths.max()))[place], first)
    return mix(hashes ^ lengths.astype(U64)), np.searchsorted(starts, offsets - offsets[0])
