"""Approximate Euclidean nearest neighbour search over an inverted file (IVF) index, using :mod:`.dimension_scan`.

Input tables need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id is null, or its
vector is null, empty, all zeros, or contains a null or non-finite value. Shorter vectors are zero-padded. Rows with
the same id are deduplicated, keeping the lexicographically greatest vector. Distance ties are broken by the smaller
id. A query never matches its own id, and an empty table gives an empty result.

Inverted lists are split into segments and their queries into blocks, and a task scans one segment against one block
at a time. Neither a hot list nor the full query set has to fit in memory.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.batches import to_list_array, map_chunks, prepare_tasks
from landfall.llm.corpus import bounded_sample
from landfall.llm.dimension_scan import Vectors, random_rotation, scan_candidates
from landfall.operators.joins import lookup_join
from landfall.sources.storage import materialize, materialize_and_measure

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_MAX_BATCH_ELEMENTS = 1 << 22
_MIN_SAMPLES_PER_LIST = 16


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Attributes:
        max_sample: maximum number of vectors used to fit the centroids. Every vector is still indexed.
        block_dimensions: number of dimensions scanned between pruning tests.
        confidence: margin of the pruning test. A test prunes a true neighbour with probability at most about
            ``exp(-confidence ** 2)``.
        segment_numbers: approximate number of vector elements per list segment or query block.
        target_recall: recall used to tune the number of probed lists, on at most ``max_tuning_queries`` queries.
    """

    max_sample: int = 1 << 16
    kmeans_passes: int = 8
    block_dimensions: int = 16
    confidence: float = 2.1
    segment_numbers: int = 1 << 17
    target_recall: float = 0.98
    max_tuning_queries: int = 128
    seed: int = 0


@dataclass(frozen=True)
class Quantizer:
    """Coarse quantizer holding the inverted list centroids and the rotation matrix."""

    centroids: np.ndarray
    rotation: np.ndarray

    def vectors(self, rows: pa.Table | pa.RecordBatch) -> Vectors:
        """Return the original and rotated vectors of ``rows``."""
        original = _to_matrix(rows["embedding"], self.centroids.shape[1])
        return Vectors(rows["vec_id"].to_numpy(), original, original @ self.rotation)

    def nearest_lists(self, embeddings: pa.Array, count: int) -> np.ndarray:
        """Return the ids of each vector's nearest lists, ordered by centroid distance, with shape (vectors, count)."""
        return _nearest_centroids(
            _to_matrix(embeddings, self.centroids.shape[1]), self.centroids, count
        )


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index with every vector assigned to an inverted list.

    Attributes:
        members: ``vec_id``, ``embedding`` and ``list_id``.
        lists: ``list_id`` and its number of ``segments``.
        segments: ``list_id``, ``segment``, and the segment's :class:`Vectors` arrays serialized as bytes.
    """

    settings: IndexSettings
    quantizer: Broadcast
    members: DataFrame
    lists: DataFrame
    segments: DataFrame

    def search(
        self, queries: DataFrame, k: int = 10, probes: int | None = None
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (exact distance).

        Each query first scans its nearest list, which sets the pruning radius for the other ``probes - 1`` lists.
        ``probes`` defaults to the result of :meth:`probes_for_recall`. A query that still has fewer than ``k`` matches
        falls back to scanning all remaining lists.
        """
        queries = materialize(_clean_vectors(queries), "queries")
        num_lists = len(self.quantizer.value.centroids)
        probes = min(probes or self.probes_for_recall(queries, k), num_lists)
        matches = materialize(
            self._scan(_with_infinite_radii(queries), 0, 1, k), "matches"
        )
        if probes > 1:
            closer_matches = self._scan(_with_radii(queries, matches, k), 1, probes, k)
            matches = materialize(
                _top_k_per_query(matches.union(closer_matches), k), "matches"
            )
        incomplete_queries = _with_radii(queries, matches, k).filter(
            F.col("radius") == math.inf
        )
        if probes < num_lists and not incomplete_queries.isEmpty():
            matches = matches.union(
                self._scan(incomplete_queries, probes, num_lists, k)
            )
        return _top_k_per_query(matches, k).select(
            "query_id", _rank().alias("rank"), "vec_id", "score"
        )

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact top ``k`` as ``query_id``, ``vec_id`` and ``score``.

        Scans all lists with probabilistic pruning disabled.
        """
        return self._scan(
            _with_infinite_radii(_clean_vectors(queries)),
            0,
            len(self.quantizer.value.centroids),
            k,
            math.inf,
        )

    def probes_for_recall(self, queries: DataFrame, k: int) -> int:
        """Return the minimum number of lists to probe to reach ``target_recall`` on a bounded sample of ``queries``."""
        sample = bounded_sample(
            queries, "vec_id", self.settings.max_tuning_queries, self.settings.seed
        )
        sample = materialize(sample, "tuning-queries")
        ground_truth = (
            self.exact_search(sample, k)
            .join(self.members, "vec_id")
            .select("query_id", "list_id")
            .collect()
        )
        if not ground_truth:
            return 1
        rows = sample.toArrow()
        quantizer = self.quantizer.value
        list_ranks = np.argsort(
            quantizer.nearest_lists(rows["embedding"], len(quantizer.centroids)), axis=1
        )
        list_ranks_by_query = dict(zip(rows["vec_id"].to_pylist(), list_ranks))
        required_probes = [
            list_ranks_by_query[query_id][list_id] + 1
            for query_id, list_id in ground_truth
        ]
        return int(
            np.quantile(required_probes, self.settings.target_recall, method="higher")
        )

    def _scan(
        self,
        queries: DataFrame,
        start: int,
        stop: int,
        k: int,
        confidence: float | None = None,
    ) -> DataFrame:
        """Return each query's top ``k`` within its ``radius``, from lists ranked ``start:stop`` by centroid distance."""
        quantizer, confidence = self.quantizer, confidence or self.settings.confidence
        dimensions = quantizer.value.centroids.shape[1]

        def assign_probe_lists(batch: pa.RecordBatch) -> pa.RecordBatch:
            list_ids = quantizer.value.nearest_lists(batch["embedding"], stop)[
                :, start:
            ]
            return batch.append_column(
                "lists",
                to_list_array(list_ids.ravel(), np.full(len(batch), stop - start)),
            )

        def scan_segment(query_rows: pa.Table, segment_rows: pa.Table) -> pa.Table:
            if not len(query_rows) or not len(segment_rows):
                return pa.schema(
                    {
                        "query_id": pa.int64(),
                        "vec_id": pa.int64(),
                        "score": pa.float64(),
                    }
                ).empty_table()
            query_vectors = quantizer.value.vectors(query_rows)
            ids, original, blocks = (
                segment_rows[name][0].as_py() for name in Vectors._fields
            )
            ids = np.frombuffer(ids, np.int64)
            original = np.frombuffer(original).reshape(-1, dimensions)
            candidates = Vectors(
                ids,
                original,
                np.frombuffer(blocks).reshape(len(query_vectors.blocks), len(ids), -1),
            )
            matches = scan_candidates(
                query_vectors,
                query_rows["radius"].to_numpy(),
                candidates,
                k,
                confidence,
            )
            return pa.table(
                {
                    "query_id": query_vectors.ids[matches.query],
                    "vec_id": matches.vec_id,
                    "score": matches.distance,
                }
            )

        routed_queries = map_chunks(
            queries,
            assign_probe_lists,
            "vec_id long, embedding array<double>, radius double, lists array<int>",
        )
        probes = (
            materialize(routed_queries, "probes")
            .withColumn("list_id", F.explode("lists"))
            .drop("lists")
        )
        num_query_blocks = _num_segments(F.count("*"), dimensions, self.settings).alias(
            "query_blocks"
        )
        split_counts = (
            probes.groupBy("list_id").agg(num_query_blocks).join(self.lists, "list_id")
        )
        query_side = lookup_join(probes, split_counts, ["list_id"], "inner").withColumn(
            "segment", _explode_indices("segments")
        )
        query_side = query_side.withColumn(
            "query_block", F.pmod(F.xxhash64("vec_id"), "query_blocks")
        )
        index_side = lookup_join(self.segments, split_counts, ["list_id"], "inner")
        index_side = index_side.withColumn(
            "query_block", _explode_indices("query_blocks")
        )
        group_keys = ["list_id", "segment", "query_block"]
        query_side = query_side.select(
            *group_keys, "vec_id", "embedding", "radius"
        ).groupBy(*group_keys)
        index_side = index_side.select(*group_keys, *Vectors._fields).groupBy(
            *group_keys
        )
        return _top_k_per_query(
            query_side.cogroup(index_side).applyInArrow(scan_segment, _MATCH_SCHEMA), k
        )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Fit about ``sqrt(n)`` centroids for ``n`` vectors and store each vector in its nearest centroid's list."""
    prepare_tasks(vectors.sparkSession)
    metric_exprs = F.count("*").alias("rows"), F.max(F.size("embedding")).alias(
        "dimensions"
    )
    valid_vectors, metrics = materialize_and_measure(
        _clean_vectors(vectors), "vectors", *metric_exprs
    )
    dimensions = metrics["dimensions"] or 1
    rng = np.random.default_rng(settings.seed)
    sample = bounded_sample(
        valid_vectors, "vec_id", settings.max_sample, settings.seed, metrics["rows"]
    ).toArrow()
    num_lists = max(
        min(math.isqrt(metrics["rows"]), len(sample) // _MIN_SAMPLES_PER_LIST), 1
    )
    centroids = _kmeans(
        _to_matrix(sample["embedding"], dimensions), num_lists, settings.kmeans_passes
    )
    rotation = random_rotation(dimensions, settings.block_dimensions, rng)
    quantizer = vectors.sparkSession.sparkContext.broadcast(
        Quantizer(centroids, rotation)
    )

    def assign_list(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column(
            "list_id",
            pa.array(quantizer.value.nearest_lists(batch["embedding"], 1).ravel()),
        )

    def serialize_segment(rows: pa.Table) -> pa.Table:
        arrays = {
            name: [values.tobytes()]
            for name, values in quantizer.value.vectors(rows)._asdict().items()
        }
        return pa.table(
            {"list_id": rows["list_id"][:1], "segment": rows["segment"][:1], **arrays}
        )

    members = materialize(
        map_chunks(
            valid_vectors,
            assign_list,
            "vec_id long, embedding array<double>, list_id int",
        ),
        "members",
    )
    segment_counts = members.groupBy("list_id").agg(
        _num_segments(F.count("*"), dimensions, settings).alias("segments")
    )
    segment_counts = materialize(segment_counts, "lists")
    segment = F.pmod(F.xxhash64("vec_id"), "segments")
    segmented = lookup_join(members, segment_counts, ["list_id"], "inner").withColumn(
        "segment", segment
    )
    schema = "list_id int, segment long, ids binary, original binary, blocks binary"
    segments = materialize(
        segmented.groupBy("list_id", "segment").applyInArrow(serialize_segment, schema),
        "segments",
    )
    return VectorIndex(settings, quantizer, members, segment_counts, segments)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    df = df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _num_segments(
    row_count: Column, dimensions: int, settings: IndexSettings
) -> Column:
    return F.ceil(row_count / max(settings.segment_numbers // dimensions, 1))


def _explode_indices(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _rank() -> Column:
    return F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` nearest matches per query. Spark also applies the limit in each task, before the shuffle."""
    return matches.withColumn("rank", _rank()).filter(F.col("rank") <= k).drop("rank")


def _with_infinite_radii(queries: DataFrame) -> DataFrame:
    return queries.withColumn("radius", F.lit(math.inf))


def _with_radii(queries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Add ``radius``: the distance to each query's current ``k``-th match, or infinity if it has fewer matches."""
    radius = F.when(F.count("*") == k, F.max("score")).alias("radius")
    radii = matches.groupBy(F.col("query_id").alias("vec_id")).agg(radius)
    return queries.join(radii, "vec_id", "left").fillna(math.inf, ["radius"])


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).to_numpy()
    if lengths.max(initial=0) > dimensions:
        raise ValueError(
            f"A query has {lengths.max()} dimensions, but the index has {dimensions}"
        )
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    batch_size = max(_MAX_BATCH_ELEMENTS // len(centroids), 1)
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    nearest = np.empty((len(points), count), np.int32)
    for start in range(0, len(points), batch_size):
        distance_scores = (
            half_sq_norms - points[start : start + batch_size] @ centroids.T
        )
        order = (
            distance_scores.argmin(axis=1)[:, None]
            if count == 1
            else np.argsort(distance_scores, axis=1, kind="stable")
        )
        nearest[start : start + batch_size] = order[:, :count]
    return nearest


def _kmeans(sample: np.ndarray, num_clusters: int, iterations: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialized from the first points of an already shuffled sample."""
    centroids = (
        sample[:num_clusters].copy() if len(sample) else np.zeros((1, sample.shape[1]))
    )
    for _ in range(iterations):
        assignments = _nearest_centroids(sample, centroids, 1).ravel()
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        sizes = np.bincount(assignments, minlength=len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
