"""Helpers for processing Arrow batches of text with NumPy inside Spark tasks, in bounded memory."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.session import set_default_conf
from landfall.sources import storage

Resident = TypeVar("Resident")

CHUNK_BYTES = 2 << 20

# Match the seed of Spark's xxhash64, so that a word has the same hash in Python and in a column expression.
_SPARK_HASH_SEED = 42
_prepared_contexts = weakref.WeakSet()
_worker_cache = {}


def prepare_tasks(spark: SparkSession) -> None:
    """Get ``spark`` ready for Python tasks: have it send them small batches, and let them import this library.

    Spark's own bound on an Arrow batch is 64 MB, which every task then holds several times over outside the heap.
    A session that sets its own bound keeps it. The library is shipped once, unless it is run from an archive anyway.
    """
    set_default_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", CHUNK_BYTES)
    package_dir = Path(__file__).resolve().parent.parent
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{storage.new_work_folder(spark, 'library')}.zip"
    storage.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``func`` to row chunks of about ``CHUNK_BYTES``. It must return the columns of ``schema`` keyed by name."""
    prepare_tasks(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are reused across tasks. Sharing one allocator lets memory freed by both Arrow and NumPy be released.
        pa.set_memory_pool(pa.system_memory_pool())
        for chunk in iter_chunks(batches):
            result = func(chunk)
            yield pa.record_batch(
                [pa.array(result[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def get_worker_cached(factory: Callable[..., Resident], *args: object) -> Resident:
    """Return ``factory(*args)``, cached across tasks. Each worker caches one value, to bound memory across stages."""
    if (factory, args) not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[factory, args] = factory(*args)
    return _worker_cache[factory, args]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], run_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows, each with at most ``run_bytes`` of strings excluding its last row."""
    for batch in batches:
        row_sizes = np.ones(len(batch), np.int64)
        for values in batch.columns:
            if values.type in (pa.string(), pa.large_string()):
                row_sizes += pc.binary_length(values).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(
            differs_from_previous(lengths_to_offsets(row_sizes)[:-1] // run_bytes)
        )
        for start, length in zip(
            chunk_starts, np.diff(chunk_starts, append=len(batch))
        ):
            yield batch.slice(start, length)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the lengths of consecutive segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row in any of ``columns``."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return changed


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts``, which must be non-null, and the byte length of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array over ``data``, split at ``byte_offsets``."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lines of ``texts`` and the line count of each text, which is at least 1."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), pc.list_value_length(lines).to_numpy()


class EncodedWords(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts. ``codes`` indexes into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Lowercase A-Z and split on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    word_counts = np.diff(lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()])
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return Spark's ``xxhash64`` of each string as an unsigned integer."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array(
        [xxhash.xxh64_intdigest(value, _SPARK_HASH_SEED) for value in values], np.uint64
    )


def chain_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix ``values`` into the unsigned 64-bit hashes in ``state``. Chained calls are order-sensitive."""
    # An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
    mixed = (state ^ values) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))
