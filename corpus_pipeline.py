"""Build packed training sequences from raw documents: quality filter, exact and near deduplication, mixing and packing.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains the ``documents`` and ``labels`` tables. Each stage consumes the previous stage's full output.
Results are materialized in the shared ``spark.checkpoint.dir``, so losing an executor does not recompute earlier stages.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from landfall.llm.exact_dedup import drop_exact_duplicates
from landfall.llm.mixing import (
    cyclic_weights,
    document_sizes,
    mix_sources,
    repeat_documents,
)
from landfall.llm.near_dedup import drop_near_duplicates
from landfall.llm.packing import tokenize_and_split, pack_pieces, pool_count
from landfall.llm.quality import drop_low_quality, train_quality_model
from landfall.llm.queries import (
    DOCUMENTS,
    END_ID,
    LABELS,
    SOURCE_WEIGHTS,
    tokenizer_file,
)
from landfall.session import build_session
from landfall.sources.datasets import read_table
from landfall.sources.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, LABELS))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by 80% overlap of five-word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document is dropped, kept, or emitted as two identical rows."""
    sizes = document_sizes(docs)
    return repeat_documents(
        docs, mix_sources(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_file(), END_ID), pool_count(docs)
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
