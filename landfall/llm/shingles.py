"""Sets of word shingles and their circulant MinHash signatures, for a run of texts inside a task."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from landfall.llm.batches import (
    chain_hash,
    hash_strings,
    differs_from_previous,
    lengths_to_offsets,
    positions_in_segments,
    get_worker_cached,
    split_words,
)

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how candidates are looked for.

    Attributes:
        words: per shingle. A text with fewer words is one shingle, and one without words has none.
        percent: the least Jaccard similarity of the two sets.
        band_rows: signature coordinates per band. More of them give fewer false candidates but need more bands.
        miss_rate: the chance that a pair exactly at ``percent`` shares no band. It falls fast for closer pairs.
        universe_bits: the permutations act on that many bits of a shingle's hash.
    """

    words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    universe_bits: int = 22
    seed: int = 0

    @property
    def bands(self) -> int:
        """The fewest bands that reach ``miss_rate``."""
        band_misses = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log(band_misses))
            if band_misses
            else 1
        )

    def links(
        self, shared: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Whether sets of these sizes, with ``shared`` shingles in common, are similar enough."""
        return 100 * shared >= self.percent * (sizes + other_sizes - shared)

    def prefix_length(self, size: int) -> int:
        """One more than the number of a set's shingles that a similar set may lack."""
        return size * (100 - self.percent) // 100 + 1


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted 64-bit hashes."""
    words = split_words(texts)
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    # Zeros after each text complete the one shingle of a short text.
    starts = lengths_to_offsets(words.per_text + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[
        np.repeat(starts[:-1], words.per_text) + positions_in_segments(words.per_text)
    ] = hash_strings(words.distinct)[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for place in range(width):
        hashes = chain_hash(hashes, padded[place : place + len(hashes)])
    ordered = (
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    )
    return [shingles[differs_from_previous(shingles)] for shingles in ordered]


def minhash_signatures(
    sets: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """(set, coordinate): C-MinHash, after Li and Li (2022).

    The first permutation scatters the shingles. Coordinate ``k`` is the least value that the second one, shifted
    round by ``k`` places, has at any of them. So all coordinates of a shingle are one contiguous read.
    """
    length = similarity.bands * similarity.band_rows
    scatter, shifts = get_worker_cached(
        permutations, similarity.universe_bits, length, similarity.seed
    )
    result = np.full((len(sets), length), len(scatter), np.uint32)
    for signature, shingles in zip(result, sets):
        places = scatter[
            (shingles >> np.uint64(64 - similarity.universe_bits)).view(np.int64)
        ]
        for start in range(0, len(places), _SHINGLE_BATCH_SIZE):
            np.minimum(
                signature,
                shifts[places[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=signature,
            )
    return result


def permutations(bits: int, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and a view of the second one with its ``length`` shifts as columns."""
    rng = np.random.default_rng(seed)
    size = 1 << bits
    first = np.arange(size, dtype=np.uint32)
    second = np.arange(size + length - 1, dtype=np.uint32)
    rng.shuffle(first)
    rng.shuffle(second[:size])
    second[size:] = second[np.arange(length - 1) % size]
    return first, sliding_window_view(second, length)


def band_keys(sets: list[np.ndarray], similarity: SimilarityConfig) -> np.ndarray:
    """(set, band): a hash of the band's number and of its coordinates."""
    bands = (
        minhash_signatures(sets, similarity)
        .astype(np.uint64)
        .reshape(len(sets), similarity.bands, similarity.band_rows)
    )
    keys = np.arange(similarity.bands, dtype=np.uint64) << np.uint64(32)
    for row in range(similarity.band_rows):
        keys = chain_hash(keys, bands[:, :, row])
    return keys


def isin_sorted(shingles: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether each of ``shingles`` is in the sorted set ``other``, which is not empty."""
    return other.take(np.searchsorted(other, shingles), mode="clip") == shingles


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """(set, set): how many shingles two different sets share, by products of their incidence matrix."""
    shingles = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    order = np.argsort(shingles)
    number = np.cumsum(differs_from_previous(shingles[order])) - 1
    order = order[np.bincount(number)[number] > 1]
    owners = owners[order]
    columns = np.cumsum(differs_from_previous(shingles[order])) - 1

    shared = np.zeros((len(sets), len(sets)), np.int64)
    cuts = np.flatnonzero(differs_from_previous(columns // (4 * _SHINGLE_BATCH_SIZE)))[
        1:
    ]
    for some_owners, some_columns in zip(
        np.split(owners, cuts), np.split(columns, cuts)
    ):
        incidence = np.zeros((len(sets), 4 * _SHINGLE_BATCH_SIZE), np.float32)
        incidence[some_owners, some_columns % incidence.shape[1]] = 1
        shared += (incidence @ incidence.T).astype(np.int64)
    return shared
