"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

The softmax is hierarchical (Morin and Bengio, 2005): each class has two children, either words or subclasses, of
roughly equal frequency. Every training word is a leaf of this tree, and one extra leaf represents all unknown words.

    P(word | history) = product of P(child | class, history) over the word's ancestor classes

The logit of each binary decision is the unigram log odds plus one weight per feature of the history. A feature's
context words hash to an offset in a shared table, where its weights begin, one per class. A token only uses the
weights of its ancestor classes. The tree grows with the vocabulary, and the table with the corpus.

For training, the table is partitioned into stripes. A weight slice (``stretches`` in the API) covers a segment of a
token's leaf-to-root path over which one feature's weights fall in a single stripe. It can be encoded in a few bytes,
far fewer than the errors computed from it.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from landfall.llm.batches import (
    chain_hash,
    hash_strings,
    lengths_to_offsets,
    positions_in_segments,
    split_words,
)

# Appended to every text. Words never contain whitespace, so it cannot collide with one.
END_TOKEN = "\n"
SMOOTHING = 0.5

# Each feature is a tuple of the lookback distances of its context tokens.
Features = tuple[tuple[int, ...], ...]

_START_TOKEN_HASH = np.uint64(0)
# A small corpus has too little data to outweigh hash collisions, and a table of this size is very cheap.
_MIN_HASH_BITS = 21
# Number of binary decisions evaluated per batch, chosen so that the arrays fit in the CPU cache.
_DECISION_BATCH_SIZE = 1 << 17
# Word IDs in each frequency tier need four more bits than those in the previous tier.
_TIER_GROWTH = 16


class Tokens(NamedTuple):
    """The concatenated, dictionary-encoded tokens of a batch of texts, with metadata for each distinct token."""

    codes: np.ndarray
    per_text: np.ndarray
    hashes: np.ndarray
    entries: np.ndarray
    counts: np.ndarray
    branches: np.ndarray
    depths: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary and its class hierarchy. Class ``c`` has the left branch ``2c`` and the right branch ``2c + 1``.

    Attributes:
        hashes: the word hashes, in tiers of descending frequency and sorted within each tier. A word's index here is
            its ID (``entries`` in the API), so most tokens have small IDs, which compress well.
        counts: each word's count. The unknown word comes last here and in ``word_branches`` and ``depths``.
        word_branches: the branch leading to each word.
        depths: the number of ancestor classes of each word.
        class_branches: the branch leading to each class except the first, which is the root.
        log_odds: the unigram log odds of each class's right child.
    """

    features: Features
    hashes: np.ndarray
    counts: np.ndarray
    word_branches: np.ndarray
    depths: np.ndarray
    class_branches: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def of(
        cls,
        features: Features,
        hashes: np.ndarray,
        counts: np.ndarray,
        groups: np.ndarray,
    ) -> "Lexicon":
        """Build a lexicon from unsigned word ``hashes``. Words in the same group with similar counts share classes."""
        order = _argsort_by_tier(hashes, counts)
        counts = np.append(counts[order], 0).astype(
            np.min_scalar_type(counts.max(initial=0))
        )
        leaves = np.lexsort((counts, np.append(groups[order], 0)))
        return cls(
            features, hashes[order], counts, *_build_class_hierarchy(leaves, counts)
        )

    def tokens(self, texts: pa.Array) -> Tokens:
        """Tokenize each text into its words plus the end token. Unknown words have count 0."""
        words = split_words(texts)
        hashes = hash_strings(
            pa.concat_arrays(
                [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
            )
        )
        codes = np.insert(
            words.codes, lengths_to_offsets(words.per_text)[1:], len(words.distinct)
        )
        entries = np.full(len(hashes), len(self.hashes))
        unmatched = np.argsort(hashes)
        for tier in _tier_slices(len(self.hashes)):
            positions = (
                tier.start + np.searchsorted(self.hashes[tier], hashes[unmatched])
            ).clip(max=tier.stop - 1)
            is_match = self.hashes[positions] == hashes[unmatched]
            entries[unmatched[is_match]] = positions[is_match]
            unmatched = unmatched[~is_match]
        metadata = (
            values[entries] for values in (self.counts, self.word_branches, self.depths)
        )
        return Tokens(codes, words.per_text + 1, hashes, entries, *metadata)

    def context_gains(self, tokens: Tokens, weights: np.ndarray) -> np.ndarray:
        """Return the natural log of the ratio of each token's probability in context to its unigram probability."""
        leaves = tokens.branches[tokens.codes]
        depths = tokens.depths[tokens.codes]
        offsets = self._token_starts(tokens, len(weights))
        gains = np.zeros(len(tokens.codes))
        order = (
            _cache_friendly_order(offsets[0], len(weights))
            if offsets
            else np.arange(len(gains))
        )
        for paths, branches, unigram_logits, logits in self._choices(
            offsets, leaves, depths, weights, order
        ):
            negated_signs = -_branch_signs(branches).astype(weights.dtype)
            ratios = (1 + np.exp(negated_signs * unigram_logits)) / (
                1 + np.exp(negated_signs * logits)
            )
            gains[paths] = np.log(ratios).sum(axis=0, dtype=np.float64)
        return gains

    def add_errors(
        self, tokens: Tokens, weights: np.ndarray, errors: np.ndarray
    ) -> None:
        """Accumulate the predicted probability of the wrong child into ``errors``, indexed by (weight, true child).

        The second column minus the first is the gradient of the log-likelihood.
        """
        offsets = self._token_starts(tokens, len(weights))
        for target_offsets in offsets:
            self._add_errors(
                offsets,
                target_offsets,
                tokens.branches[tokens.codes],
                tokens.depths[tokens.codes],
                weights,
                errors,
            )

    def routed(
        self, tokens: Tokens, size: int, parts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word IDs and routes of training ``tokens`` for a table of ``size`` with up to eight ``parts``.

        A route is a one-byte bitmask per feature and token, marking the parts that may contain its weights. Training
        words are never unknown, so the unknown word's ID is reused as padding before each text, with empty routes.
        """
        max_classes = tokens.branches[tokens.codes] >> 1
        part_size = size // parts
        routes = []
        for offsets in self._token_starts(tokens, size):
            bitmasks = (2 << (offsets + max_classes) // part_size) - (
                1 << offsets // part_size
            )
            routes.append(
                self._padded(
                    (bitmasks | bitmasks >> parts).astype(np.uint8), tokens.per_text, 0
                )
            )
        entries = tokens.entries.astype(self.index_type)[tokens.codes]
        return self._padded(entries, tokens.per_text, len(self.hashes)), np.array(
            routes, np.uint8
        )

    def stretches(
        self,
        entries: np.ndarray,
        mask: np.ndarray,
        size: int,
        width: int,
        has_weights: bool = True,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield weight slices by stripe of ``width``, for the :meth:`routed` tokens that ``mask`` selects per feature.

        Each slice is a column holding the feature, the starting branch, the number of steps and the context word IDs.
        Slices are sorted by step count, which groups branches of the same level and improves compression.
        If ``has_weights`` is false, the other features contribute nothing, so word IDs that only they use are zeroed.
        """
        slices = []
        for feature, positions in enumerate(map(np.flatnonzero, mask)):
            context = {
                lag: self._hashes_at(entries.take(positions - lag))
                for lag in self.features[feature]
            }
            offsets = self._starts(feature, context, size)
            word_ids = entries.take(positions).astype(np.intp)
            leaves = self.word_branches.take(word_ids)
            depths = self.depths.take(word_ids)
            for paths, stripes, start_branches, steps in self._cut(
                offsets, leaves, depths, width
            ):
                slices.append(
                    (
                        positions.take(paths),
                        stripes,
                        np.full(len(paths), feature),
                        start_branches,
                        steps,
                    )
                )
        if not slices:
            return
        positions, stripes, features, start_branches, steps = map(
            np.concatenate, zip(*slices)
        )
        slices.clear()
        fields = (
            features,
            start_branches,
            steps,
            *(entries.take(positions - lag) for lag in self._distances),
        )
        columns = np.stack(fields, dtype=self.index_type, casting="unsafe")
        if not has_weights:
            for lag, word_ids in zip(self._distances, columns[3:]):
                word_ids *= np.take([lag in lags for lags in self.features], features)
        order = np.argsort(steps, kind="stable")
        for stripe, indices in _group_indices(
            stripes.take(order) & (size // width - 1)
        ):
            yield stripe, columns.take(order.take(indices), axis=1)

    def stripe_errors(
        self, stretches: np.ndarray, size: int, width: int, weights: np.ndarray | None
    ) -> np.ndarray:
        """Compute one stripe's errors from its slices, as in :meth:`add_errors`. ``weights=None`` means all zeros."""
        features, start_branches, steps, *entries = stretches
        context = dict(zip(self._distances, map(self._hashes_at, entries)))
        offsets = [
            self._starts(feature, context, size)
            for feature in range(len(self.features))
        ]
        target_offsets = np.stack(offsets)[features, np.arange(len(features))]
        errors = np.zeros((width, 2), np.float32)
        self._add_errors(
            [] if weights is None else offsets,
            target_offsets,
            start_branches,
            steps,
            weights,
            errors,
        )
        return errors

    @property
    def index_type(self) -> np.dtype:
        """A dtype wide enough for any word ID or branch index."""
        return self.word_branches.dtype

    @property
    def stretch_fields(self) -> int:
        """The number of fields in an encoded weight slice."""
        return 3 + len(self._distances)

    @property
    def _distances(self) -> list[int]:
        return sorted({lag for lags in self.features for lag in lags})

    def _hashes_at(self, entries: np.ndarray) -> np.ndarray:
        hashes = self.hashes.take(entries, mode="clip")
        hashes[entries == len(self.hashes)] = _START_TOKEN_HASH
        return hashes

    def _padded(
        self, values: np.ndarray, lengths: np.ndarray, pad_value: int
    ) -> np.ndarray:
        """Left-pad each text's per-token ``values`` by the maximum lookback distance."""
        return np.insert(
            values,
            lengths_to_offsets(lengths)[:-1].repeat(max(self._distances, default=0)),
            pad_value,
        )

    def _token_starts(self, tokens: Tokens, size: int) -> list[np.ndarray]:
        hashes = tokens.hashes[tokens.codes]
        positions = positions_in_segments(tokens.per_text)
        context = {
            lag: np.where(positions >= lag, np.roll(hashes, lag), _START_TOKEN_HASH)
            for lag in self._distances
        }
        return [
            self._starts(feature, context, size)
            for feature in range(len(self.features))
        ]

    def _starts(
        self, feature: int, context: Mapping[int, np.ndarray], size: int
    ) -> np.ndarray:
        """Return a feature's weight offsets in a table of ``size``. ``context`` maps distances to word hashes."""
        hashes = reduce(
            chain_hash,
            (context[lag] for lag in self.features[feature]),
            np.uint64(feature + 1),
        )
        return hashes.view(np.int64) & (size - 1)

    def _cut(
        self, offsets: np.ndarray, branches: np.ndarray, depths: np.ndarray, width: int
    ) -> Iterator[tuple]:
        """Split paths at stripe boundaries, yielding each slice's path index, stripe, starting branch and step count.

        The stripe may lie past the end of the table. Class indices decrease towards the root, so once a path reaches
        the stripe containing its offset, it stays there.
        """
        paths, start_branches, steps = (
            np.arange(len(offsets)),
            branches,
            np.zeros_like(depths),
        )
        stripes = (offsets + (branches >> 1)) // width
        while len(paths):
            in_final_stripe = stripes == offsets // width
            done, active = np.flatnonzero(in_final_stripe), np.flatnonzero(
                ~in_final_stripe
            )
            yield paths.take(done), stripes.take(done), branches.take(
                done
            ), depths.take(done)
            paths, offsets, prev_stripes, start_branches = (
                values.take(active)
                for values in (paths, offsets, stripes, start_branches)
            )
            steps = steps.take(active) + 1
            depths = depths.take(active) - 1
            branches = self.class_branches.take(branches.take(active) >> 1)
            stripes = (offsets + (branches >> 1)) // width
            crossed = np.flatnonzero(stripes != prev_stripes)
            yield paths.take(crossed), prev_stripes.take(crossed), start_branches.take(
                crossed
            ), steps.take(crossed)
            start_branches[crossed], steps[crossed] = branches.take(crossed), 0

    def _add_errors(
        self,
        offsets: Sequence[np.ndarray],
        target_offsets: np.ndarray,
        start_branches: np.ndarray,
        steps: np.ndarray,
        weights: np.ndarray | None,
        errors: np.ndarray,
    ) -> None:
        """Accumulate the errors along each path for the single feature whose weights begin at its target offset."""
        order = _cache_friendly_order(target_offsets, len(errors))
        for paths, branches, _, logits in self._choices(
            offsets, start_branches, steps, weights, order
        ):
            error_probs = 1 / (1 + np.exp(_branch_signs(branches) * logits))
            indices = branches + (
                2 * target_offsets.take(paths) & (errors.size - 1)
            ).astype(np.min_scalar_type(errors.size))
            indices &= errors.size - 1
            np.add.at(
                errors.reshape(-1), indices.ravel().astype(np.intp), error_probs.ravel()
            )

    def _choices(
        self,
        offsets: Sequence[np.ndarray],
        start_branches: np.ndarray,
        steps: np.ndarray,
        weights: np.ndarray | None,
        order: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield the binary decisions for batches of equal-length paths, preserving ``order`` within each batch.

        A batch holds the path indices and, for each step up the tree, the branches, unigram logits and full logits.
        Weights are log count ratios, far too small for the odds to overflow.
        """
        for length, indices in _group_indices(steps.take(order)):
            batch_size = _DECISION_BATCH_SIZE // max(length, 1)
            for paths in np.split(
                order.take(indices), range(batch_size, len(indices), batch_size)
            ):
                branches, classes = self._climb(start_branches.take(paths), length)
                feature_weights = (
                    weights.take(classes + offset.take(paths), mode="wrap")
                    for offset in offsets
                )
                unigram_logits = self.log_odds.take(classes)
                yield paths, branches, unigram_logits, sum(
                    feature_weights, unigram_logits
                )

    def _climb(
        self, start_branches: np.ndarray, steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse from ``start_branches`` towards the root, returning each step's branches and parent classes."""
        branches, classes = (
            np.empty((steps, len(start_branches)), dtype)
            for dtype in (self.index_type, np.intp)
        )
        for step in range(steps):
            branches[step] = (
                self.class_branches.take(classes[step - 1]) if step else start_branches
            )
            classes[step] = branches[step] >> 1
        return branches, classes


def hash_bits(features: Features, tokens: int, words: int) -> int:
    """Return log2 of the weight table size, chosen to exceed the number of feature contexts possible in training."""
    max_contexts = sum(min((words + 1) ** len(lags), tokens) for lags in features)
    return max(max_contexts.bit_length(), _MIN_HASH_BITS)


def _branch_signs(branches: np.ndarray) -> np.ndarray:
    """Return -1 for left branches and 1 for right branches."""
    return 2 * (branches.astype(np.int8) & 1) - 1


def _tier_slices(words: int) -> Iterator[slice]:
    """Yield the word ID range of each frequency tier for a vocabulary of size ``words``."""
    start, stop = 0, _TIER_GROWTH
    while start < words:
        yield slice(start, min(stop, words))
        start, stop = stop, stop * _TIER_GROWTH


def _argsort_by_tier(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the indices that sort words by frequency tier, then hash. Hashes also break count ties across tiers."""
    by_hash = np.argsort(hashes)
    by_count = np.argsort(-counts[by_hash].astype(np.int64), kind="stable")
    for tier in _tier_slices(len(hashes)):
        by_count[tier].sort()
    return by_hash[by_count]


def _cache_friendly_order(offsets: np.ndarray, size: int) -> np.ndarray:
    """Return the indices that order ``offsets`` into a single pass over a table of ``size``, for cache locality."""
    return np.argsort(
        (((offsets & (size - 1)) << 16) // size).astype(np.uint16), kind="stable"
    )


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ``keys``. Keys must be small non-negative integers."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    groups = np.split(order, np.bincount(keys.astype(np.intp)).cumsum())
    return ((key, indices) for key, indices in enumerate(groups) if len(indices))


def _build_class_hierarchy(
    leaves: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Bisect ``leaves`` by probability mass down to single words. Return the last four :class:`Lexicon` fields."""
    size = len(leaves)
    index_type = np.min_scalar_type(2 * len(leaves))
    cum_mass = np.append(0, np.cumsum(counts[leaves] + SMOOTHING, dtype=np.float64))
    word_branches = np.zeros(size, index_type)
    depths = np.zeros(size, np.int8)
    class_branches = np.zeros(size - 1, index_type)
    log_odds = np.zeros(size - 1, np.float32)
    low, high, branches = (np.array([value], index_type) for value in (0, size, 0))
    n_classes = depth = 0
    while len(low):
        is_leaf = high - low == 1
        word_ids = leaves[low[is_leaf]]
        word_branches[word_ids], depths[word_ids] = branches[is_leaf], depth
        low, high = low[~is_leaf], high[~is_leaf]
        mid = (cum_mass[low] + cum_mass[high]) / 2
        split = np.searchsorted(cum_mass, mid)
        split = (
            (split - (cum_mass[split] - mid > mid - cum_mass[split - 1]))
            .clip(low + 1, high - 1)
            .astype(index_type)
        )
        classes = slice(n_classes, n_classes + len(split))
        class_branches[classes] = branches[~is_leaf]
        log_odds[classes] = np.log(
            (cum_mass[high] - cum_mass[split]) / (cum_mass[split] - cum_mass[low])
        )
        low = np.column_stack([low, split]).ravel()
        high = np.column_stack([split, high]).ravel()
        branches = np.arange(2 * n_classes, 2 * classes.stop, dtype=index_type)
        n_classes = classes.stop
        depth = depth + 1
    return word_branches, depths, class_branches, log_odds
