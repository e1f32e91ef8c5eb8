"""Trigram sketches: MinHash LSH buckets to find candidate pairs, and fingerprints to prune dissimilar ones."""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from landfall.functions.expressions import register_module_by_value

# Typical Jaccard index of unrelated names and addresses, due to common words such as "Ltd" and "Street".
_BASELINE_SIMILARITY = 0.1
_FALSE_POSITIVES_PER_BAND = 10
_MIN_ROWS = 4
_SEED = 1

# A fingerprint is the trigram count plus a 256-bit bitmap in which each trigram toggles one bit.
_BITSET_FIELDS = [f"bits_{word}" for word in range(4)]
_FINGERPRINT_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("size", *_BITSET_FIELDS)]
)

_LONG_ARRAY_TYPE = ArrayType(LongType())
_SKETCH_SCHEMA = (
    StructType()
    .add("trigrams", _LONG_ARRAY_TYPE)
    .add("buckets", _LONG_ARRAY_TYPE)
    .add("fingerprint", _FINGERPRINT_SCHEMA)
)


class Banding(NamedTuple):
    """LSH banding parameters. Two texts share a bucket if all ``rows`` MinHashes match in any of the ``bands``."""

    rows: int
    bands: int

    @classmethod
    def choose(
        cls, num_texts: int, threshold: float, false_negative_rate: float
    ) -> "Banding":
        """Choose enough rows to limit each text to a few false positives per band for any ``num_texts``, and
        enough bands to miss a pair at ``threshold`` with probability at most ``false_negative_rate``.
        """
        rows = max(
            _MIN_ROWS,
            math.ceil(
                math.log(
                    max(num_texts, 1) / _FALSE_POSITIVES_PER_BAND,
                    1 / _BASELINE_SIMILARITY,
                )
            ),
        )
        collision_prob = threshold**rows
        return cls(
            rows,
            (
                1
                if collision_prob >= 1
                else math.ceil(
                    math.log(false_negative_rate) / math.log1p(-collision_prob)
                )
            ),
        )


def trigram_sketch(text: Column, banding: Banding) -> Column:
    """Return a struct of distinct integer-encoded ``trigrams``, LSH ``buckets`` (one per band) and a ``fingerprint``.

    ``text`` must have at least three code points. Hashing is vectorized over each Arrow batch, which is far faster
    than evaluating a hundred array functions per row.
    """
    random_ints = np.random.default_rng(_SEED).integers(
        2**63, size=(banding.bands, banding.rows), dtype=np.uint64
    )

    def sketch(texts: pa.Array) -> pa.Array:
        return _compute_sketches(texts, multipliers=random_ints * 2 + 1)

    register_module_by_value(sketch)
    return F.arrow_udf(sketch, _SKETCH_SCHEMA)(text)


def may_be_similar(left: Column, right: Column, threshold: float) -> Column:
    """Return false if two fingerprints prove that the Jaccard index of their texts is below ``threshold``.

    Each differing bit implies a trigram present in only one text (Sandes et al., "Bitmap Filter", 2020).
    """
    hamming_distance = sum(
        F.bit_count(left[word].bitwiseXOR(right[word])) for word in _BITSET_FIELDS
    )
    return hamming_distance <= (left["size"] + right["size"]) * (
        (1 - threshold) / (1 + threshold) + 1e-9
    )


def _compute_sketches(texts: pa.Array, multipliers: np.ndarray) -> pa.Array:
    text_indices, trigrams = _distinct_trigrams(texts.to_pylist())
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    starts = offsets[:-1]
    hash_func = partial(_mix_hash, multipliers=multipliers[0, :2])
    hashes = hash_func(trigrams)

    buckets = np.zeros((len(multipliers), len(texts)), np.uint64)
    for bucket, band in zip(buckets, multipliers, strict=True):
        for multiplier in band:
            bucket[:] = hash_func(
                bucket + np.minimum.reduceat(hashes * multiplier, starts)
            )

    bit_masks = np.uint64(1) << (hashes & 63)
    word_indices = (hashes >> 6) % len(_BITSET_FIELDS)
    bitmap = [
        np.bitwise_xor.reduceat(bit_masks * (word_indices == word), starts).view(
            np.int64
        )
        for word in range(len(_BITSET_FIELDS))
    ]

    fields = [
        pa.ListArray.from_arrays(offsets, trigrams.view(np.int64)),
        pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(buckets), buckets.T.ravel().view(np.int64)
        ),
        pa.StructArray.from_arrays(
            [np.diff(offsets), *bitmap], _FINGERPRINT_SCHEMA.names
        ),
    ]
    return pa.StructArray.from_arrays(fields, _SKETCH_SCHEMA.names)


def _distinct_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and distinct trigrams per text, packed as three 21-bit code points."""
    text_indices = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    trigrams_pdf = pd.DataFrame(
        {
            "owner": text_indices[2:],
            "trigram": code_points[:-2] << 42
            | code_points[1:-1] << 21
            | code_points[2:],
        }
    )
    distinct_pdf = trigrams_pdf[text_indices[:-2] == text_indices[2:]].drop_duplicates()
    return distinct_pdf["owner"].to_numpy(), distinct_pdf["trigram"].to_numpy()


def _mix_hash(values: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    for multiplier in multipliers:
        values = (values ^ (values >> 31)) * multiplier
    return values ^ (values >> 31)
