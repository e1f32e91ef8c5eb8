"""Nearest-neighbour scan over rotated vectors, one block of dimensions at a time (ADSampling; Gao and Long, 2023).

After a random rotation, the first ``d`` of ``D`` dimensions account for about ``d / D`` of any squared distance. A
candidate whose partial distance exceeds the confidence bound is pruned without reading its remaining dimensions.
"""

from typing import NamedTuple

import numpy as np

from landfall.llm.batches import differs_from_previous

# Tolerance for floating-point error in rotated coordinates, relative to the squared vector norms.
_ROUNDING_TOLERANCE = 1e-12


class Matches(NamedTuple):
    """Pairs of query index and candidate id, with their exact distance."""

    query: np.ndarray
    vec_id: np.ndarray
    distance: np.ndarray


class Vectors(NamedTuple):
    """Ids, original vectors (vector, dimension), and rotated vectors in column blocks (block, vector, dimension)."""

    ids: np.ndarray
    original: np.ndarray
    blocks: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Vectors":
        """Return the vectors at ``indices``."""
        return Vectors(
            self.ids[indices], self.original[indices], self.blocks[:, indices]
        )


def random_rotation(
    dimensions: int, block_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a uniformly random rotation, padded to whole blocks, with shape (block, dimension, dimension in block)."""
    n_blocks = -(-dimensions // block_size)
    q, r = np.linalg.qr(rng.normal(size=(n_blocks * block_size, n_blocks * block_size)))
    return (
        (q * np.sign(np.diag(r)))[:dimensions]
        .reshape(dimensions, n_blocks, block_size)
        .swapaxes(0, 1)
        .copy()
    )


def prune_candidates(
    queries: Vectors, radii: np.ndarray, candidates: Vectors, confidence: float
) -> tuple[np.ndarray, ...]:
    """Return the query and candidate indices of pairs that pass every partial-distance test for the query's radius."""
    n_blocks, _, block_size = queries.blocks.shape
    blocks_read = np.arange(1, n_blocks + 1)
    ratios = np.minimum(
        blocks_read
        / n_blocks
        * (1 + confidence / np.sqrt(blocks_read * block_size)) ** 2,
        1,
    )
    thresholds = radii**2 * (
        1 + _ROUNDING_TOLERANCE
    ) + _ROUNDING_TOLERANCE * np.square(queries.blocks).sum(axis=(0, 2))

    query_block = queries.blocks[0]
    cand_block = candidates.blocks[0]
    first_sq_dist = (
        np.square(query_block).sum(axis=1)[:, None]
        + np.square(cand_block).sum(axis=1)
        - 2 * query_block @ cand_block.T
    )
    query_idx, cand_idx = np.nonzero(first_sq_dist <= (thresholds * ratios[0])[:, None])
    partial_sq_dist = first_sq_dist[query_idx, cand_idx]
    for query_block, cand_block, ratio in zip(
        queries.blocks[1:], candidates.blocks[1:], ratios[1:]
    ):
        diffs = query_block.take(query_idx, axis=0) - cand_block.take(cand_idx, axis=0)
        partial_sq_dist += np.einsum("ij,ij->i", diffs, diffs)
        keep_mask = partial_sq_dist <= thresholds[query_idx] * ratio
        query_idx = query_idx[keep_mask]
        cand_idx = cand_idx[keep_mask]
        partial_sq_dist = partial_sq_dist[keep_mask]
    return query_idx, cand_idx


def scan_candidates(
    queries: Vectors, radii: np.ndarray, candidates: Vectors, k: int, confidence: float
) -> Matches:
    """Find each query's ``k`` nearest candidates within its radius, excluding itself. Matches tighten the radii."""
    radii = radii.copy()
    top_k = Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    batch_size = max((1 << 21) // queries.original.size, k + 1)
    for start in range(0, len(candidates.ids), batch_size):
        batch = candidates.take(slice(start, start + batch_size))
        query_idx, cand_idx = prune_candidates(queries, radii, batch, confidence)
        is_not_self = queries.ids[query_idx] != batch.ids[cand_idx]
        query_idx = query_idx[is_not_self]
        cand_idx = cand_idx[is_not_self]
        distance = np.sqrt(
            np.square(queries.original[query_idx] - batch.original[cand_idx]).sum(
                axis=1
            )
        )
        top_k, ranks = top_k_matches(
            Matches(
                *map(
                    np.concatenate,
                    zip(top_k, (query_idx, batch.ids[cand_idx], distance)),
                )
            ),
            k,
        )
        np.minimum.at(
            radii, top_k.query[ranks == k - 1], top_k.distance[ranks == k - 1]
        )
    return top_k


def top_k_matches(matches: Matches, k: int) -> tuple[Matches, np.ndarray]:
    """Return each query's ``k`` nearest matches and their zero-based ranks, breaking ties by smallest id."""
    order = np.lexsort((matches.vec_id, matches.distance, matches.query))
    positions = np.arange(len(order))
    ranks = positions - np.maximum.accumulate(
        positions * differs_from_previous(matches.query[order])
    )
    return Matches(*(values[order[ranks < k]] for values in matches)), ranks[ranks < k]
