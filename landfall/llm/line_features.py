"""Language-independent numeric features for lines of text."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from landfall.llm.batches import (
    to_utf8_bytes,
    differs_from_previous,
    lengths_to_offsets,
    segment_indices,
    positions_in_segments,
    split_words,
)

# Unlisted bytes (the remaining ASCII symbols and control characters) fall into one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\r",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"|/\\<>[]{}=_",
)
_EXPLICIT_BYTE_CLASSES = {
    byte: class_id for class_id, members in enumerate(_BYTE_CLASSES) for byte in members
}
_BYTE_TO_CLASS = np.array(
    [_EXPLICIT_BYTE_CLASSES.get(byte, len(_BYTE_CLASSES)) for byte in range(256)]
)
_SENTENCE_ENDS = np.frombuffer(b".!?\"')", np.uint8)

# One fraction per byte class, followed by the other line measures.
NUM_MEASURES = len(_BYTE_CLASSES) + 1 + 9

_LINE_BATCH_SIZE = 1 << 14


def text_sizes_per_line(lines: pa.Array, line_counts: np.ndarray) -> np.ndarray:
    """Return the size in bytes of the text containing each line, counting one byte per line terminator."""
    return np.repeat(
        np.add.reduceat(
            to_utf8_bytes(lines)[1] + 1, lengths_to_offsets(line_counts)[:-1]
        ),
        line_counts,
    )


def measure_lines(lines: pa.Array, text_sizes: np.ndarray) -> np.ndarray:
    """Compute the (line, measure) matrix, given ``text_sizes`` from :func:`text_sizes_per_line`.

    The last measure is the line's size as a fraction of its text.
    """
    data, sizes = to_utf8_bytes(lines)
    n_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        segment_indices(sizes) * n_classes + _BYTE_TO_CLASS[data],
        minlength=len(sizes) * n_classes,
    )
    class_fractions = (
        class_counts.reshape(-1, n_classes) / np.maximum(sizes, 1)[:, None]
    )

    words = split_words(lines)
    line_idx = segment_indices(words.per_text)
    codes = words.codes.astype(np.int64)
    n_words = np.maximum(words.per_text, 1)
    bigram_starts = np.flatnonzero(line_idx[1:] == line_idx[:-1])
    bigrams = np.unique(
        codes[bigram_starts] * len(words.distinct) + codes[bigram_starts + 1],
        return_inverse=True,
    )[1]

    padded = np.append(data, 0)
    offsets = lengths_to_offsets(sizes)
    measures = [
        np.log1p(sizes),
        np.log1p(sizes / n_words),
        _count_repeats(line_idx, codes, len(sizes)) / n_words,
        _count_repeats(line_idx[bigram_starts], bigrams, len(sizes)) / n_words,
        (sizes > 0)
        & (_BYTE_TO_CLASS[padded[offsets[:-1]]] == _EXPLICIT_BYTE_CLASSES[ord("A")]),
        (sizes > 0) & np.isin(padded[offsets[1:] - 1], _SENTENCE_ENDS),
        np.log(text_sizes),
        text_sizes**-0.5,
        (sizes + 1) / text_sizes,
    ]
    return np.column_stack([np.sqrt(class_fractions), *measures]).astype(np.float32)


def build_context_features(
    measures: np.ndarray, line_counts: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Build a feature row per line: its own and both neighbours' standardised measures, first/last flags and a bias."""
    standardised = (measures - centre) / scale
    positions = positions_in_segments(line_counts)
    is_first = (positions == 0)[:, None]
    is_last = (positions == np.repeat(line_counts, line_counts) - 1)[:, None]
    prev_line = np.roll(standardised, 1, axis=0) * ~is_first
    next_line = np.roll(standardised, -1, axis=0) * ~is_last
    return np.hstack(
        [standardised, prev_line, next_line, is_first, is_last, np.ones_like(is_first)],
        dtype=np.float32,
    )


def iter_feature_blocks(
    lines: pa.Array,
    line_counts: np.ndarray,
    centre: np.ndarray,
    scale: np.ndarray,
    block_size: int = _LINE_BATCH_SIZE,
) -> Iterator[np.ndarray]:
    """Yield :func:`build_context_features` output in blocks, since features take far more memory than short lines."""
    text_sizes = text_sizes_per_line(lines, line_counts)
    offsets = lengths_to_offsets(line_counts)
    for start in range(0, len(lines), block_size):
        # Overlap by one line on each side so that lines at the block boundaries have their neighbours.
        low = max(start - 1, 0)
        high = start + block_size + 1
        measures = measure_lines(lines[low:high], text_sizes[low:high])
        yield build_context_features(
            measures, np.diff(offsets.clip(low, high)), centre, scale
        )[start - low :][:block_size]


def _count_repeats(
    line_idx: np.ndarray, values: np.ndarray, n_lines: int
) -> np.ndarray:
    """Count the duplicate ``values`` in each line, excluding first occurrences."""
    keys = np.sort(line_idx << 32 | values)
    return np.bincount(keys[~differs_from_previous(keys)] >> 32, minlength=n_lines)
