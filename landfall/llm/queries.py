"""Named queries: each applies one operator, with its production settings, to a whole table in ``data_dir``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.corpus import in_fold
from landfall.llm.exact_dedup import find_exact_duplicates
from landfall.llm.language_id import identify_languages, train_language_model
from landfall.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from landfall.llm.lm_scoring import score_texts, train_maxent
from landfall.llm.mixing import cyclic_weights, document_sizes, mix_sources
from landfall.llm.near_dedup import find_near_duplicates
from landfall.llm.neighbours import build_index
from landfall.llm.packing import tokenize_and_split, pack_pieces, pool_count
from landfall.llm.quality import score_quality, train_quality_model
from landfall.llm.shingles import SimilarityConfig
from landfall.sources.datasets import read_table, table_path

DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"
LABELS = "labels"

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    sizes = document_sizes(read_table(spark, data_dir, DOCUMENTS))
    return mix_sources(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS)).per_document()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    decisions = find_exact_duplicates(spark, table_path(data_dir, DOCUMENTS))
    return decisions.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM hashed
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(5, 0)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and the SHA-256 of the remaining text."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    cleaned = apply_keep_bitmaps(docs, build_keep_bitmaps(docs))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
),
repeated AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT *, coalesce(doc_id != keeper, false) AS goes FROM keyed LEFT JOIN repeated USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using three-word shingles and an 85% Jaccard threshold."""
    return find_near_duplicates(
        read_table(spark, data_dir, DOCUMENTS), SimilarityConfig(words=3, percent=85)
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability with a language model, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(5, 1)
    model = train_maxent(docs.filter(~held_out))
    count_cols = (
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
    )
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, EMBEDDINGS)
    return build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document piece after packing into 1,024-token sequences."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_file(), END_ID).drop("token_ids"),
        pool_count(docs),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier, holding out the labels in one of three folds from training."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(3, 1)
    model = train_quality_model(
        docs, read_table(spark, data_dir, LABELS).filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def tokenizer_file(directory: str | None = None) -> str:
    """Return the tokenizer's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER)
