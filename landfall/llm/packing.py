"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into pools of thousands, each with the same length distribution as the corpus, and every
pool is packed independently by :mod:`.bin_packing`. No source, text or duplicate id can skew a pool.

An empty text yields one piece containing only the end token. Every row is packed, so duplicate rows yield duplicate
pieces. Length ties are broken by ``doc_id`` and ``piece``, which makes the output deterministic.
"""

import math
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from landfall.llm.batches import (
    to_binary_array,
    map_chunks,
    lengths_to_offsets,
    segment_indices,
    positions_in_segments,
    prepare_tasks,
    get_worker_cached,
)
from landfall.llm.bin_packing import pack
from landfall.llm.corpus import materialize_for_join, explode_range, select_texts
from landfall.llm.tokens import TOKEN_DTYPE, Encoder
from landfall.operators.joins import lookup_join
from landfall.session import repartition_small_scan

SEQUENCE_TOKENS = 1024
POOL_BYTES = 32 << 20

# An id with more rows than this is treated as a hot key.
_HOT_ID_THRESHOLD = 16


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. ``tokenizer_file`` is read only on the driver.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``, ``token_ids``
    (little-endian uint32), their checksum ``ids_crc32``, and a ``copy`` number that distinguishes identical rows of a
    hot id.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def split_batch(batch: pa.RecordBatch) -> dict:
        token_ids, token_counts = get_worker_cached(
            Encoder, tokenizer_json.value
        ).encode(batch["text"])
        token_ids, piece_counts = (
            np.insert(token_ids, lengths_to_offsets(token_counts)[1:], end_id),
            token_counts // capacity + 1,
        )
        doc_index = segment_indices(piece_counts)
        piece_index = positions_in_segments(piece_counts)
        first_length = (token_counts % capacity + 1)[doc_index]
        length = np.where(piece_index == 0, first_length, capacity)
        offsets = lengths_to_offsets(length)
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index,
            "start": first_length + piece_index * capacity - length,
            "length": length,
            "ids_crc32": [
                zlib.crc32(token_ids[start:end])
                for start, end in zip(offsets, offsets[1:])
            ],
            "token_ids": to_binary_array(token_ids, offsets * TOKEN_DTYPE.itemsize),
            "copy": batch["copy"].take(doc_index),
        }

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, token_ids binary, copy long"
    return map_chunks(_with_copy_numbers(select_texts(docs)), split_batch, schema)


def pool_count(docs: DataFrame, pool_bytes: int = POOL_BYTES) -> int:
    """Return the number of pools needed for each to cover about ``pool_bytes`` of text."""
    total_bytes = select_texts(docs).agg(F.sum(F.octet_length("text") + 256)).first()[0]
    return math.ceil((total_bytes or 1) / pool_bytes)


def pack_pieces(
    pieces: DataFrame, num_pools: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Bin-pack the output of :func:`tokenize_and_split`, adding ``sequence_id`` and ``offset`` and dropping ``copy``.

    Drop ``token_ids`` first if only the packing plan is needed.
    """
    prepare_tasks(pieces.sparkSession)
    pieces = pieces.drop("pool", "sequence_id", "offset")

    def pack_pool(rows: pa.Table) -> pa.Table:
        order = np.lexsort(
            [rows[name].to_numpy() for name in ("ids_crc32", "piece", "doc_id")]
        )
        placements = np.empty((2, len(order)), np.int64)
        placements[:, order] = pack(rows["length"].to_numpy()[order].tolist(), capacity)
        sequence_id = pa.array(placements[0] * num_pools + rows["pool"].to_numpy())
        return (
            rows.drop_columns("pool")
            .append_column("sequence_id", sequence_id)
            .append_column("offset", [placements[1]])
        )

    pooled = pieces.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "copy"), num_pools)
    ).drop("copy")
    placement_fields = StructField("sequence_id", LongType()), StructField(
        "offset", LongType()
    )
    schema = StructType([*pooled.drop("pool").schema, *placement_fields])
    # Narrow rows are small but expensive to pack, so set the partition count to stop AQE from coalescing pools.
    num_partitions = min(
        num_pools, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        pooled.repartition(num_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``token_ids``, and its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    columns = (
        token_ids.alias("token_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )
    return (
        packed_pieces.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)
    )


def _with_copy_numbers(texts: DataFrame) -> DataFrame:
    """Salt the identical rows of each hot id with a ``copy`` number so that hash partitioning spreads them out.

    Only the texts of hot ids are shuffled, pre-aggregated into counts.
    """
    counts = texts.groupBy("doc_id").count()
    hot_ids = materialize_for_join(
        counts.filter(F.col("count") > _HOT_ID_THRESHOLD).select("doc_id"), "hot-ids"
    )
    unsalted = repartition_small_scan(texts).withColumn("copy", F.lit(0).cast("long"))
    if hot_ids.isEmpty():
        return unsalted
    salted = (
        lookup_join(texts, hot_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id", "text")
        .count()
    )
    salted = explode_range(salted, F.lit(0), F.col("count"), "copy").drop("count")
    return lookup_join(unsalted, hot_ids, ["doc_id"], "left_anti").unionByName(salted)
