"""Shingle sets, MinHash signatures (Broder, 1997), and exact similarity verification within a bounded group."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tabfit.llm.tokens import NON_WHITESPACE, sizes_to_offsets, tokenise

SHINGLE_BATCH_SIZE = 1024
# Maximum probability that signature verification rejects a pair at the similarity threshold.
VERIFICATION_MISS_PROBABILITY = 1e-9


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for matching texts whose word shingle sets have a Jaccard similarity of at least `min_percent`.

    With the defaults, a pair at the threshold shares no band with probability 7e-9.
    """

    min_percent: int = 85
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
        words = tokenise(texts, NON_WHITESPACE, lower=True)
        ((hashes, _),) = words.windows(self.shingle_words)
        sets = []
        for start, end in pairwise(words.firsts.tolist()):
            shingles = np.sort(
                hashes[
                    start : min(end, max(start + 1, end - self.shingle_words + 1))
                ].view(np.int64)
            )
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum hash under every function of a universal multiply-add-shift family."""
        multipliers, offsets = (
            self._constants(namespace)[:, None]
            for namespace in ("multiplier", "offset")
        )
        minima = np.full(
            (len(sets), len(multipliers)), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(minima, sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                hashes = multipliers * shingles[
                    start : start + SHINGLE_BATCH_SIZE
                ].view(np.uint64)
                hashes += offsets
                np.minimum(signature, hashes.min(axis=1), out=signature)
        return (minima >> np.uint64(32)).astype(np.uint32)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per LSH band, using a different hash function for each band."""
        terms = (signatures + np.uint64(1)) * self._constants("band")
        return (
            terms.reshape(len(signatures), self.bands, self.band_size)
            .sum(axis=2)
            .view(np.int64)
        )

    def min_agreement(self) -> int:
        """Return the number of matching signature values below which a pair is almost certainly under the threshold."""
        n_hashes = self.bands * self.band_size
        p = self.min_percent / 100
        tails = accumulate(
            math.comb(n_hashes, k) * p**k * (1 - p) ** (n_hashes - k)
            for k in range(n_hashes + 1)
        )
        return sum(tail <= VERIFICATION_MISS_PROBABILITY for tail in tails)

    def _constants(self, namespace: str) -> np.ndarray:
        keys = (f"{namespace} {i}".encode() for i in range(self.bands * self.band_size))
        return np.array(
            [xxhash.xxh3_64_intdigest(key, self.seed) | 1 for key in keys], np.uint64
        )


def find_spanning_edges(
    group: pa.Table, min_percent: int, min_agreement: int
) -> pa.Table:
    """Merge the `label`s of a group's near-duplicates, and return edges from merged labels to their component's minimum.

    Pairs that already share a label or have the same non-zero `side` are skipped. Other candidates are
    filtered by each member's overlap bound `reach`, by `signature` agreement and by a bitmap bound, and
    are finally verified against the full `shingles`.
    """
    initial_labels, sides, max_overlaps = (
        group[name].to_numpy() for name in ("label", "side", "reach")
    )
    signatures = np.frombuffer(
        b"".join(group["signature"].to_pylist()), np.uint32
    ).reshape(len(group), -1)
    shingle_lists = group["shingles"].combine_chunks()
    sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    sets = np.split(shingle_lists.flatten().to_numpy(), sizes.cumsum()[:-1])
    labels = initial_labels.copy()
    bitmaps = _parity_bitmaps(sets, words=int(sizes.mean()) // 16 + 1)

    def filter_by_jaccard(
        i: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            100 * overlaps >= min_percent * (sizes[i] + sizes[candidates] - overlaps)
        ]

    for i, shingles in enumerate(sets[:-1]):
        is_candidate = (labels != labels[i]) & ((sides != sides[i]) | (sides == 0))
        candidates = i + np.flatnonzero(is_candidate[i:])
        candidates = filter_by_jaccard(
            i, candidates, np.minimum(max_overlaps[i], max_overlaps[candidates])
        )
        candidates = candidates[
            (signatures[candidates] == signatures[i]).sum(axis=1) >= min_agreement
        ]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        candidates = filter_by_jaccard(
            i, candidates, (sizes[i] + sizes[candidates] - hamming_distances) // 2
        )
        if len(candidates):
            candidate_shingles = np.concatenate([sets[j] for j in candidates])
            is_shared = (
                shingles.take(
                    np.searchsorted(shingles, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            matches = filter_by_jaccard(
                i,
                candidates,
                np.add.reduceat(
                    is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
                ),
            )
            merged_labels = np.append(labels[matches], labels[i])
            labels[(labels[:, None] == merged_labels).any(axis=1)] = merged_labels.min()
    return pa.table(
        {
            "node": initial_labels[labels != initial_labels],
            "parent": labels[labels != initial_labels],
        }
    )


def _parity_bitmaps(sets: list[np.ndarray], words: int) -> np.ndarray:
    """Build bitmaps where each shingle flips one bit. Hamming distance is a lower bound on the symmetric difference."""
    parities = (
        np.bincount(shingles % (64 * words), minlength=64 * words) & 1
        for shingles in sets
    )
    return np.stack([np.packbits(bits.astype(bool)) for bits in parities]).view(
        np.uint64
    )
