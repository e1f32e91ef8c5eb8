"""Line deduplication across documents by sorting line hashes. The text itself is never sorted.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at least ``min_chars`` code points
that occurs in at least ``min_docs`` documents is kept only in the document with the largest id, which retains all of
its occurrences. An empty text counts as one empty line. Rows with the same id count as one document, but each row is
cleaned independently.
"""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import (
    differs_from_previous,
    split_lines,
    to_list_array,
    map_chunks,
    lengths_to_offsets,
    segment_indices,
    positions_in_segments,
)
from landfall.llm.corpus import materialize_for_join, select_texts
from landfall.operators.joins import lookup_join
from landfall.session import repartition_small_scan
from landfall.sources.storage import materialize

# The key columns hold a line key's 128-bit hash. The text hash ties a bitmap to the document version it was built for.
_KEY_COLUMNS = ["key_high", "key_low"]
_VERSION_COLUMNS = ["doc_id", "text_hash"]
_OCCURRENCE_SCHEMA = (
    "key_high long, key_low long, doc_id long, text_hash long, position int"
)
_RAW_DEFLATE_WBITS = -15


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``keep_bitmap`` for documents with lines to drop; see :func:`decode_bitmap`.

    Occurrences are range-partitioned and sorted by key, document and position. Hot keys are split across partitions
    to avoid skew. A scan then resolves every key that is fully contained in one batch. For a key that may span
    batches, only the first ``min_docs`` documents per batch are unresolved, and only those are aggregated globally.
    """
    texts = repartition_small_scan(select_texts(docs)).withColumn(
        "text_hash", F.xxhash64("text")
    )
    occurrences = materialize(
        map_chunks(
            texts, lambda run: _extract_occurrences(run, min_chars), _OCCURRENCE_SCHEMA
        ),
        "line-keys",
    )
    sort_keys = [*_KEY_COLUMNS, F.desc("doc_id"), "position"]
    sorted_df = occurrences.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    drop_candidates = map_chunks(
        sorted_df,
        lambda run: _select_drop_candidates(run, min_docs),
        f"{_OCCURRENCE_SCHEMA}, in_doubt boolean",
    )
    drop_candidates = materialize(drop_candidates, "line-verdicts")

    unresolved = drop_candidates.filter("in_doubt")
    boundary_keys = unresolved.groupBy(*_KEY_COLUMNS).agg(
        F.max("doc_id").alias("first"), F.count_distinct("doc_id").alias("docs")
    )
    duplicate_keys = boundary_keys.filter(F.col("docs") >= min_docs)
    boundary_drops = lookup_join(
        unresolved,
        duplicate_keys,
        _KEY_COLUMNS,
        "left_semi",
        F.col("doc_id") != F.col("first"),
    )
    dropped = drop_candidates.filter("NOT in_doubt").unionByName(boundary_drops)
    positions_by_doc = dropped.groupBy(*_VERSION_COLUMNS).agg(
        F.collect_set("position").alias("positions")
    )
    return map_chunks(
        positions_by_doc,
        _encode_bitmaps,
        "doc_id long, text_hash long, keep_bitmap binary",
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, the filtered ``text``, ``n_lines`` (before filtering) and ``n_dropped``.

    Documents without a bitmap are left unchanged.
    """
    texts = repartition_small_scan(select_texts(docs)).withColumn(
        "text_hash", F.xxhash64("text")
    )
    with_bitmaps = texts.join(
        materialize_for_join(bitmaps, "keep-bitmaps", F.length("keep_bitmap")),
        _VERSION_COLUMNS,
        "left",
    )
    return map_chunks(
        with_bitmaps,
        _filter_lines,
        "doc_id long, text string, n_lines long, n_dropped long",
    )


def encode_bitmap(dropped: list[int]) -> bytes:
    """Encode a DEFLATE-compressed bitmap with one bit per line up to the last dropped one. Set bits mark kept lines."""
    keep_mask = np.ones(max(dropped) // 8 * 8 + 8, bool)
    keep_mask[dropped] = False
    return zlib.compress(np.packbits(keep_mask).tobytes(), wbits=_RAW_DEFLATE_WBITS)


def decode_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decode a bitmap into a boolean mask of the lines to keep."""
    packed = zlib.decompress(bitmap, _RAW_DEFLATE_WBITS).ljust(
        n_lines // 8 + 1, b"\xff"
    )
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=n_lines).view(bool)


def _extract_occurrences(run: pa.RecordBatch, min_chars: int) -> dict:
    lines, line_counts = split_lines(run["text"])
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    is_eligible = pc.utf8_length(keys).to_numpy() >= min_chars
    key_bytes = (
        keys.filter(is_eligible).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    hash_halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, key_bytes)), "<i8")
    version = {
        name: run[name].take(segment_indices(line_counts)[is_eligible])
        for name in _VERSION_COLUMNS
    }
    return {
        "key_high": hash_halves[::2],
        "key_low": hash_halves[1::2],
        **version,
        "position": positions_in_segments(line_counts)[is_eligible],
    }


def _select_drop_candidates(run: pa.RecordBatch, min_docs: int) -> pa.RecordBatch:
    """Return the occurrences to drop from a sorted batch, plus those that cannot be resolved within the batch."""
    high, low, doc_id = (run[name].to_numpy() for name in (*_KEY_COLUMNS, "doc_id"))
    is_new_key = differs_from_previous(high, low)
    is_new_doc = differs_from_previous(high, low, doc_id)
    key_idx = np.cumsum(is_new_key) - 1
    doc_idx = np.cumsum(is_new_doc)
    doc_rank = doc_idx - doc_idx[is_new_key][key_idx]
    is_duplicate = np.bincount(key_idx[is_new_doc])[key_idx] >= min_docs
    is_unresolved = ((key_idx == 0) | (key_idx == key_idx[-1])) & (
        doc_rank < max(min_docs, 1)
    )
    should_drop = is_duplicate & (doc_rank > 0)
    return run.append_column("in_doubt", pa.array(is_unresolved)).filter(
        should_drop | is_unresolved
    )


def _encode_bitmaps(run: pa.RecordBatch) -> pa.RecordBatch:
    return run.append_column(
        "keep_bitmap",
        pa.array(map(encode_bitmap, run["positions"].to_pylist()), pa.binary()),
    )


def _filter_lines(run: pa.RecordBatch) -> dict:
    lines, line_counts = split_lines(run["text"])
    keep_mask = np.ones(len(lines), bool)
    offsets = lengths_to_offsets(line_counts)
    for row, bitmap in enumerate(run["keep_bitmap"].to_pylist()):
        if bitmap is not None:
            keep_mask[offsets[row] : offsets[row + 1]] = decode_bitmap(
                bitmap, line_counts[row]
            )
    kept_counts = np.diff(lengths_to_offsets(keep_mask)[offsets])
    text = pc.binary_join(
        to_list_array(lines.filter(keep_mask), kept_counts), pa.scalar("\n", lines.type)
    )
    return {
        "doc_id": run["doc_id"],
        "text": text,
        "n_lines": line_counts,
        "n_dropped": line_counts - kept_counts,
    }
