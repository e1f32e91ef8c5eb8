import math
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, combinations, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from landfall.llm.bin_packing import best_fit_decreasing, pack, reduce_instance
from landfall.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    pool_count,
)
from landfall.llm.queries import packed_pieces, tokenizer_file
from landfall.llm.tokens import Encoder
from tests.llm.support import EDGE_CASE_TEXTS, make_df, generate_sentence
from tests.support.faults import fail_first_task_attempts
from tests.support.rows import assert_rows, read_rows, collect_tuples

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
SNIPPETS = [
    *" \n\t\r\x0b\x1f\x85\u00a0\u2028\u3000'.!7éè😀語",
    " ",
    " ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@cache
def fewest_bins(lengths, capacity):
    if not lengths:
        return 0
    other_indices = range(1, len(lengths))
    subsets = (
        subset
        for size in range(len(lengths))
        for subset in combinations(other_indices, size)
    )
    feasible = (
        subset
        for subset in subsets
        if lengths[0] + sum(lengths[i] for i in subset) <= capacity
    )
    subproblems = (
        tuple(lengths[i] for i in other_indices if i not in subset)
        for subset in feasible
    )
    return 1 + min(fewest_bins(remaining, capacity) for remaining in subproblems)


def compute_expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -capacity))])
        ):
            yield doc_id, piece, start, end - start, zlib.crc32(ids[start:end])


def assert_packing_efficiency(packed_df, capacity, waste):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sum(sequences[sequence_id]) <= capacity - length
        sequences[sequence_id].append(length)
    assert len(sequences) <= (1 + waste) * math.ceil(
        sum(map(sum, sequences.values())) / capacity
    )


def test_reduction_preserves_optimal_bin_count():
    rng, items_per_bin = Random(9), []
    for _ in range(1500):
        lengths = sorted(
            rng.randint(rng.choice([1, 5, 7]), rng.choice([12, 16, 28]))
            for _ in range(8)
        )
        fixed_bins, remaining = reduce_instance(lengths, 28)
        assert sorted(sum(fixed_bins, remaining)) == lengths
        assert all(sum(items) <= 28 for items in fixed_bins)
        assert len(fixed_bins) + fewest_bins(tuple(remaining), 28) == fewest_bins(
            tuple(lengths), 28
        )
        items_per_bin += map(len, fixed_bins)
    assert set(items_per_bin) == {1, 2, 3}


def test_reduction_uses_fewer_bins_overall_than_best_fit():
    instances = [
        [Random(seed * 50 + i).randint(22, 50) for i in range(12)]
        for seed in range(300)
    ]
    bins_saved = [
        len(best_fit_decreasing(lengths, 100)) - len(set(pack(lengths, 100)[0]))
        for lengths in instances
    ]
    assert sum(bins_saved) > 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = Random(1)
    tokenizer_json = Path(tokenizer_file()).with_name(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    random_texts = [
        "".join(rng.choices(SNIPPETS, k=rng.randint(0, 12))) for _ in range(4000)
    ]
    for texts in (random_texts, random_texts[::-1], [""], ["a"]):
        ids, counts = encoder.encode(pa.array(texts))
        actual = [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_encoder_matches_reference_tokenizer_across_unicode_scripts():
    tokenizer_json = Path(tokenizer_file()).read_text(encoding="utf-8")
    texts = [
        f"{char}a b{char}c, {char}. d{char}"
        for char in map(chr, [*range(0x600), *range(0x3000, 0xD800, 7)])
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert Encoder(tokenizer_json).encode(pa.array(texts))[0].tolist() == [
        token for encoding in expected for token in encoding.ids
    ]


def test_packs_edge_case_rows_across_pools_with_task_retries(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_sentence(0, 20_000),
        *(generate_sentence(n, n % 40) for n in range(400)),
    ]
    rows = [*enumerate(texts), (8, texts[8])]
    docs = make_df(spark, [*rows, (None, "no id")])
    assert pool_count(docs, pool_bytes=100_000) == 3
    packed_df = pack_pieces(
        tokenize_and_split(docs, tokenizer_file(), 2, 64), 3, 64
    ).cache()
    assert_rows(packed_df.select(PIECE_COLUMNS), compute_expected_pieces(rows, 64))
    assert_packing_efficiency(packed_df, 64, waste=0.02)

    pieces = fail_first_task_attempts(
        tokenize_and_split(
            make_df(spark, rows[::-1], partitions=2), tokenizer_file(), 2, 64
        )
    )
    assert_rows(pack_pieces(pieces, 3, 64), collect_tuples(packed_df))

    unpacked_checksums = [
        (doc_id, zlib.crc32(row.token_ids[4 * start : 4 * end]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise(accumulate(row.lengths, initial=0))
        )
    ]
    assert_rows(packed_df.select("doc_id", "ids_crc32"), unpacked_checksums)
    packed_df.unpersist()


def test_skewed_doc_id_is_distributed_across_pools(spark):
    rows = [(7, "the same again")] * 5000 + [
        (7, generate_sentence(seed, 3)) for seed in range(2000)
    ]
    rows += [(100 + seed, generate_sentence(seed, 3)) for seed in range(1000)]
    packed_df = pack_pieces(
        tokenize_and_split(make_df(spark, rows), tokenizer_file(), 2, 64), 8, 64
    ).cache()
    assert_rows(packed_df.select(PIECE_COLUMNS), compute_expected_pieces(rows, 64))
    assert (
        max(
            count
            for _, count in collect_tuples(
                packed_df.groupBy(packed_df.sequence_id % 8).count()
            )
        )
        < 1200
    )
    packed_df.unpersist()


def test_handles_empty_input(spark):
    docs = make_df(spark, [])
    assert pack_pieces(
        tokenize_and_split(docs, tokenizer_file(), 2), pool_count(docs)
    ).isEmpty()


def test_packs_sample_corpus(spark, sample_dir):
    packed_df = packed_pieces(spark, sample_dir)
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_rows(packed_df.select(PIECE_COLUMNS), compute_expected_pieces(rows, 1024))
    assert_packing_efficiency(packed_df, 1024, waste=0.01)
