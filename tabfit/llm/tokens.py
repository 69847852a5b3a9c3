"""Vectorised tokenisation and n-gram hashing for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_WHITESPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Byte class lookup tables. A token is a run of same-class bytes; class 0 is a delimiter. UTF-8 characters are never split.
NON_WHITESPACE = bytes(byte not in _WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(byte not in _NOT_ALPHANUMERIC for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(map(sum, zip(NON_WHITESPACE, ALPHANUMERIC)))
LINES = bytes(byte != ord("\n") for byte in range(256))

# The odd number nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Tokens:
    """Flattened, dictionary-encoded tokens for a batch of texts.

    Text `i` is `data[offsets[i]:offsets[i + 1]]` and contains tokens `firsts[i]` to `firsts[i + 1]` (exclusive).
    Token `j` is `data[starts[j]:ends[j]]`, which equals `vocabulary[codes[j]]`.
    """

    data: bytes
    offsets: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())

    def vocabulary_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(
                xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
            ),
            np.uint64,
        )

    def windows(self, *widths: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each width, return the 64-bit hash of the window starting at each token and a mask of full windows.

        The mask is false for windows truncated by the end of their text.
        """
        hashes = self.vocabulary_hashes()[self.codes]
        remaining = np.repeat(self.firsts[1:], self.counts()) - np.arange(len(hashes))
        window_hashes = hashes.copy()
        hashes_by_width = {1: hashes}
        for step in range(1, max(widths)):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes ^= window_hashes >> np.uint64(32)
            window_hashes[:-step] += hashes[step:] * (remaining[:-step] > step)
            if step + 1 in widths:
                hashes_by_width[step + 1] = window_hashes.copy()
        return [(hashes_by_width[width], remaining >= width) for width in widths]


def joined(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as newline-terminated UTF-8 and return the bytes and offsets. Texts must not be null."""
    newline = pa.scalar(b"\n", pa.large_binary())
    terminated = pc.binary_join_element_wise(
        texts.cast(newline.type), newline, pa.scalar(b"", newline.type)
    )
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return (
        terminated.buffers()[2][: offsets[-1]].to_pybytes() if len(texts) else b""
    ), offsets


def tokenise(texts: pa.Array, class_table: bytes, lower: bool = False) -> Tokens:
    """Split texts into runs of bytes that share a class in `class_table`. If `lower`, lowercase A-Z first."""
    data, offsets = joined(texts)
    data = data.lower() if lower else data
    byte_classes = np.frombuffer(b"\0" + data.translate(class_table), np.uint8)
    bounds = np.append(np.flatnonzero(byte_classes[1:] != byte_classes[:-1]), len(data))
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    runs = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    token_idx = np.flatnonzero(byte_classes[1:][bounds[:-1]] != 0)
    encoded = runs.take(token_idx).dictionary_encode()
    starts = bounds[token_idx]
    token_offsets = np.searchsorted(starts, offsets)
    return Tokens(
        data,
        offsets,
        token_offsets,
        starts,
        bounds[token_idx + 1],
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def continuation_bytes(data: bytes) -> np.ndarray:
    """Return the positions of UTF-8 continuation bytes."""
    return np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, from 0 up to and including the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(starts)), stops - starts)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (starts - sizes_to_offsets(stops - starts)[:-1])[range_idx],
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def group_into_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, n_groups: int
) -> pa.Array:
    """Group values into `n_groups` lists. The values must already be sorted by `group_ids`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )
