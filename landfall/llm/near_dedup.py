"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity on full shingle sets.

1. Compute all signatures in one pass. Documents with identical shingle sets collapse to one representative.
2. Representatives that match on a band share a bucket. Small buckets are compared pairwise.
3. In a hot bucket, each member is compared only with a pivot. This resolves a bucket of near duplicates in linear time.
4. An unmatched member (one that is not similar to its pivot) may still match another member. Prefix filtering finds
   every neighbourhood where that is possible, and these are compared in tiles of bounded size. This step separates
   documents that only have a passage in common.

Any two similar documents that share a band therefore end up connected, without truncating or collecting hot buckets.

A text with no words is never linked. Rows with the same id are deduplicated, keeping the largest shingle set.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.batches import to_list_array, map_chunks
from landfall.llm.corpus import materialize_for_join, select_texts, exclude_doc_ids
from landfall.llm.shingles import (
    SimilarityConfig,
    band_keys,
    isin_sorted,
    pairwise_intersection_sizes,
    shingle_sets,
)
from landfall.operators.dedupe import latest_by_key
from landfall.operators.graph import connected_components
from landfall.operators.joins import lookup_join
from landfall.session import repartition_small_scan
from landfall.sources.storage import materialize, materialize_and_measure

_MAX_DOCUMENTS_PER_BLOCK = 512


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    small_bucket: int = 8,
    block_shingles: int = 1 << 17,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` (whether the
    document has that id).

    Args:
        small_bucket: maximum bucket size for pairwise comparison; larger buckets are hot. Does not affect recall.
        block_shingles: approximate number of shingles in each of a tile's two blocks. Does not affect recall.
    """
    texts = repartition_small_scan(select_texts(docs)).withColumn(
        "text_hash", F.xxhash64("text")
    )
    schema = "doc_id long, n_shingles long, text_hash long, set_digest binary, buckets array<long>"
    signatures = map_chunks(
        texts, lambda batch: _compute_signature_columns(batch, similarity), schema
    )
    signatures = materialize(
        latest_by_key(signatures, ["doc_id"], ["n_shingles"]), "signatures"
    )
    non_empty = signatures.filter("n_shingles > 0")
    representatives = non_empty.groupBy("set_digest").agg(
        F.min("doc_id").alias("first"), F.first("buckets").alias("buckets")
    )

    candidates = materialize(
        _generate_candidate_pairs(representatives, small_bucket), "candidates"
    )
    candidate_texts = _select_candidate_texts(candidates, texts, signatures)
    links = _confirmed_links(candidates, candidate_texts, similarity, block_shingles)

    components = connected_components(links).toDF("first", "component")
    labelled = lookup_join(
        lookup_join(signatures, representatives.drop("buckets"), ["set_digest"]),
        components,
        ["first"],
    )
    component = F.coalesce("component", "first", "doc_id")
    is_kept = F.col("doc_id") == component
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the rows of the smallest ``doc_id`` in each near-duplicate group, preserving all columns."""
    return exclude_doc_ids(
        docs, find_near_duplicates(docs, similarity).filter("NOT kept")
    )


def _generate_candidate_pairs(
    representatives: DataFrame, small_bucket: int
) -> DataFrame:
    """Return candidate pairs (``doc_id``, ``other``), with ``is_pivot`` set when ``other`` is a hot bucket's pivot."""
    entries = representatives.select(
        F.col("first").alias("doc_id"), F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize_for_join(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"),
        "shared-buckets",
    )
    members = materialize(
        lookup_join(entries, shared_buckets, ["bucket"], "inner"), "bucket-members"
    )

    small_groups = (
        members.filter(F.col("size") <= small_bucket)
        .groupBy("bucket")
        .agg(F.collect_list("doc_id").alias("ids"))
    )
    small_bucket_pairs = small_groups.withColumn("doc_id", F.explode("ids")).select(
        "doc_id", F.explode("ids").alias("other")
    )

    # Use the member with the largest total hot bucket size as the pivot: it is the most likely to match all the others.
    hot_members = members.filter(F.col("size") > small_bucket)
    scored_members = hot_members.withColumn(
        "reach", F.sum("size").over(Window.partitionBy("doc_id"))
    )
    pivots = scored_members.groupBy("bucket").agg(
        F.max(F.struct("reach", "doc_id"))["doc_id"].alias("other")
    )
    pivot_pairs = (
        lookup_join(hot_members, pivots, ["bucket"], "inner")
        .filter("doc_id != other")
        .select("doc_id", "other")
    )

    pairs = small_bucket_pairs.filter("doc_id > other").withColumn(
        "is_pivot", F.lit(False)
    )
    pairs = pairs.union(pivot_pairs.withColumn("is_pivot", F.lit(True)))
    return pairs.groupBy("doc_id", "other").agg(F.max("is_pivot").alias("is_pivot"))


def _select_candidate_texts(
    candidates: DataFrame, texts: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``text`` for the documents in ``candidates``. No other text is shuffled or stored."""
    candidate_ids = candidates.select(
        F.explode(F.array("doc_id", "other")).alias("doc_id")
    )
    join_key = F.xxhash64("doc_id", "text_hash")
    candidate_keys = materialize_for_join(
        signatures.join(candidate_ids.distinct(), "doc_id", "left_semi").select(
            join_key.alias("wanted")
        ),
        "wanted",
    )
    matched_texts = texts.join(candidate_keys, join_key == F.col("wanted"), "left_semi")
    return materialize(
        matched_texts.select("doc_id", "text").dropDuplicates(["doc_id"]),
        "candidate-texts",
    )


def _confirmed_links(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return enough verified pairs to connect all similar documents that share a bucket."""
    # Join the pivot text second, when the rows are already wide enough for the skewed join to be split.
    pairs = lookup_join(candidates, texts, ["doc_id"], "inner")
    pairs = lookup_join(pairs, texts.toDF("other", "other_text"), ["other"], "inner")
    schema = (
        "doc_id long, other long, linked boolean, n_shingles long, probes array<long>"
    )
    comparisons = map_chunks(
        pairs, lambda batch: _verify_pairs(batch, similarity), schema
    )
    is_unmatched = ~F.col("linked") & (F.size("probes") > 0)
    comparisons, metrics = materialize_and_measure(
        comparisons, "comparisons", F.count_if(is_unmatched).alias("strangers")
    )
    links = comparisons.filter("linked").select("doc_id", "other")
    if not metrics["strangers"]:
        return links
    tiles = _build_tiles(
        _build_neighbourhoods(comparisons), texts, block_shingles
    ).groupBy("neighbourhood", "tile")
    return links.union(
        tiles.applyInArrow(
            lambda tile: _tile_spanning_forest(tile, similarity),
            "doc_id long, other long",
        )
    )


def _build_neighbourhoods(comparisons: DataFrame) -> DataFrame:
    """Group each pivot's candidates into components by shared probes, ignoring probes that no unmatched member has."""
    pairs = comparisons.withColumn("node", F.xxhash64("other", "doc_id"))
    probes = pairs.withColumn("probe", F.explode("probes"))
    probes = probes.select(
        "node", "linked", F.xxhash64("other", "probe").alias("probe")
    )
    is_relevant = ((F.count("*") > 1) & ~F.bool_and("linked")).alias("matters")
    hubs = (
        probes.groupBy("probe")
        .agg(F.min("node").alias("hub"), is_relevant)
        .filter("matters")
    )
    edges = lookup_join(probes, hubs, ["probe"], "inner")
    non_root_nodes = connected_components(edges.select("node", "hub"))
    nodes = non_root_nodes.union(
        non_root_nodes.select("component", "component").distinct()
    ).toDF("node", "neighbourhood")
    return pairs.join(nodes, "node").select(
        "neighbourhood", "doc_id", "linked", "n_shingles"
    )


def _build_tiles(
    members: DataFrame, texts: DataFrame, block_shingles: int
) -> DataFrame:
    """Partition neighbourhoods into blocks, unmatched members first, and pair each unmatched block with every block.

    Members that matched the pivot are already connected through it, so their blocks are never paired with each other.
    """
    block_fraction = F.least(
        F.greatest(
            F.col("n_shingles") / block_shingles, F.lit(1 / _MAX_DOCUMENTS_PER_BLOCK)
        ),
        F.lit(1),
    )
    linked = F.col("linked")
    unmatched_blocks = F.col("strange")
    matched_blocks = F.col("settled")
    block_counts = members.groupBy("neighbourhood").agg(
        F.ceil(F.sum(F.when(~linked, block_fraction))).alias("strange"),
        F.ceil(F.sum(F.when(linked, block_fraction).otherwise(0))).alias("settled"),
    )
    id_hash = F.xxhash64("doc_id")
    block_id = F.when(
        linked, unmatched_blocks + F.pmod(id_hash, matched_blocks)
    ).otherwise(F.pmod(id_hash, unmatched_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(linked, unmatched_blocks).otherwise(unmatched_blocks + matched_blocks)
        - 1,
    )
    tile_id = F.least(block_id, F.col("partner")) * (
        unmatched_blocks + matched_blocks
    ) + F.greatest(block_id, F.col("partner"))
    tile_rows = lookup_join(
        lookup_join(members, block_counts, ["neighbourhood"], "inner"),
        texts,
        ["doc_id"],
        "inner",
    )
    tile_rows = tile_rows.withColumn("partner", F.explode(partner_blocks))
    return tile_rows.select("neighbourhood", tile_id.alias("tile"), "doc_id", "text")


def _compute_signature_columns(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> dict:
    sets = shingle_sets(batch["text"], similarity.words)
    keys = band_keys(sets, similarity).view(np.int64)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": list(map(len, sets)),
        "text_hash": batch["text_hash"],
        "set_digest": list(map(xxhash.xxh3_128_digest, sets)),
        "buckets": to_list_array(keys.ravel(), np.full(len(sets), similarity.bands)),
    }


def _verify_pairs(batch: pa.RecordBatch, similarity: SimilarityConfig) -> dict:
    """Check each pair's exact Jaccard similarity and compute prefix-filter probes for hot bucket members.

    Under any fixed shingle ordering, two similar sets share at least one of their first ``prefix_length`` shingles.
    In a hot bucket the pivot's shingles are ordered last, since those are what the members have in common. The probes
    are that prefix, with a single zero sentinel replacing all of the pivot's shingles in it.
    """
    texts = pa.concat_arrays([batch["text"], batch["other_text"]]).dictionary_encode()
    sets = shingle_sets(texts.dictionary, similarity.words)
    linked, sizes, probes = [], [], []
    for doc_index, other_index, is_pivot in zip(
        *texts.indices.to_numpy().reshape(2, -1), batch["is_pivot"].to_pylist()
    ):
        shingles = sets[doc_index]
        is_shared = isin_sorted(sets[doc_index], sets[other_index])
        linked.append(
            similarity.links(
                int(is_shared.sum()), len(shingles), len(sets[other_index])
            )
        )
        sizes.append(len(shingles))
        prefix_length = similarity.prefix_length(len(shingles)) if is_pivot else 0
        probes.append(np.append(shingles[~is_shared].view(np.int64), 0)[:prefix_length])
    return {
        "doc_id": batch["doc_id"],
        "other": batch["other"],
        "linked": linked,
        "n_shingles": sizes,
        "probes": probes,
    }


def _tile_spanning_forest(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the tile's similarity graph, so the output has fewer rows than documents."""
    ids = tile["doc_id"].to_numpy()
    sets = shingle_sets(tile["text"].combine_chunks(), similarity.words)
    sizes = np.array(list(map(len, sets)))
    adjacency = similarity.links(
        pairwise_intersection_sizes(sets), sizes[:, None], sizes
    )
    parents = np.full(len(ids), -1)
    for root in range(len(ids)):
        if parents[root] < 0:
            parents[root], queue = root, [root]
            for node in queue:
                children = np.flatnonzero(adjacency[node] & (parents < 0))
                parents[children] = node
                queue.extend(children)
    has_parent = parents != np.arange(len(ids))
    return pa.table({"doc_id": ids[has_parent], "other": ids[parents[has_parent]]})
