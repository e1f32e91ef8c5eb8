"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

1. :func:`compute_mix_targets` converts weights into a target token count per source.
2. :func:`allocate_shard_quotas` allocates each shard's token blocks to the sources with the highest quotients.
3. :func:`select_spans` fills each quota with blocks in seeded random order and maps them to document spans.

Tokens are words. Only IDs and sizes are shuffled, and no step gathers all documents, blocks or sources in one task.

A null source is treated like any other. A text without words has size 0 and is never sampled. Rows are deduplicated
by ID, keeping the greatest size and then source. Ties between quotients are broken by source order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.expressions import floor_div
from landfall.llm.corpus import (
    WORD_PATTERN,
    materialize_for_join,
    deterministic_rand,
    explode_range,
    select_texts,
    with_prefix_sums,
)
from landfall.operators.joins import lookup_join
from landfall.sources.storage import materialize


@dataclass(frozen=True)
class MixPlan:
    """Size and sharding settings for a mix.

    Attributes:
        budget: the size of the mix as a multiple of the corpus.
        max_epochs: the maximum number of times a token may be sampled.
        block_tokens: tokens per block, the unit of apportionment. A source's last block may be partial.
        shard_blocks: the number of blocks in every shard except the last.
    """

    budget: float = 1.5
    max_epochs: int = 2
    block_tokens: int = 128
    shard_blocks: int = 8192
    seed: int = 0


class Mix(NamedTuple):
    """The DataFrames that describe a mix. ``source_key`` is the non-null join key for a source."""

    sizes: DataFrame
    targets: DataFrame
    quotas: DataFrame
    spans: DataFrame

    def per_document(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, the source's ``target`` and tokens ``taken`` over all epochs."""
        token_counts = self.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        docs = lookup_join(
            self.sizes.join(token_counts, "doc_id", "left"),
            self.targets.drop("source"),
            ["source_key"],
        )
        return docs.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``size`` in words, ``source`` and ``source_key``, materialized so texts are scanned once."""
    size = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
    sizes = select_texts(docs, F.col("source").cast("string").alias("source")).select(
        "doc_id", size, "source"
    )
    deduplicated = (
        sizes.groupBy("doc_id")
        .agg(F.max(F.struct("size", "source")).alias("row"))
        .select("doc_id", "row.*")
    )
    return materialize(
        deduplicated.withColumn("source_key", _source_key()), "document-sizes"
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = with_prefix_sums(
        sizes.select("source_key", "source").distinct(),
        [],
        ["source_key"],
        {"place": F.lit(1)},
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("place") % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def mix_sources(sizes: DataFrame, weights: DataFrame, plan: MixPlan = MixPlan()) -> Mix:
    """Build a mix from :func:`document_sizes` and a ``weight`` per ``source``. Sources with no weight are excluded."""
    targets = materialize(
        _with_rounded_targets(compute_mix_targets(sizes, weights, plan)), "mix-targets"
    )
    quotas = materialize(allocate_shard_quotas(targets, plan), "mix-quotas")
    return Mix(sizes, targets, quotas, select_spans(sizes, targets, quotas, plan))


def compute_mix_targets(
    sizes: DataFrame, weights: DataFrame, plan: MixPlan
) -> DataFrame:
    """Compute each source's ``source_size`` and weighted ``target``, redistributing any excess over a source's cap.

    This is water-filling: sources reach their caps in order of ``cap / weight``. Assuming all sources before a given
    one are capped yields a candidate number of tokens per unit of weight for the rest. The largest is the true value.
    """
    totals = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        totals.join(source_weights, "source_key", "left"), "mix-sources"
    )
    cap = F.col("source_size") * plan.max_epochs
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    corpus_size, total_cap = sources.agg(
        F.sum("source_size"), F.sum(F.when(weight > 0, cap))
    ).first()

    # Sum in reverse order to avoid catastrophic cancellation when computing the remaining weight.
    desc_order = [(cap / weight).desc(), "source_key"]
    ordered = with_prefix_sums(
        sources.filter(weight > 0),
        [],
        desc_order,
        {"later_caps": cap, "later_weight": weight},
    )
    remaining_budget = plan.budget * (corpus_size or 0) - (
        (total_cap or 0) - F.col("later_caps") - cap
    )
    scale = (
        ordered.agg(F.max(remaining_budget / (F.col("later_weight") + weight))).first()[
            0
        ]
        or 0.0
    )
    return sources.select(
        "source_key",
        "source",
        "source_size",
        F.least(cap, weight * scale).alias("target"),
    )


def allocate_shard_quotas(targets: DataFrame, plan: MixPlan) -> DataFrame:
    """Return ``shard``, ``source_key`` and ``quota``, the number of blocks the source contributes to the shard.

    A source's quotients are ``target / 1``, ``target / 3``, ``target / 5`` and so on. Blocks fill the shards in
    descending quotient order, so any prefix of the shards is itself apportioned exactly. Each source has just enough
    quotients to cover its ``due`` tokens, so even the smallest is eventually allocated a block.
    """
    n_blocks = floor_div(F.col("due") + plan.block_tokens - 1, plan.block_tokens)
    quotients = explode_range(targets.filter("due > 0"), F.lit(0), n_blocks, "bid")
    quotients = quotients.select(
        "source_key", (F.col("target") / (2 * F.col("bid") + 1)).alias("quotient")
    )
    ranked = with_prefix_sums(
        quotients, [], [F.desc("quotient"), "source_key"], {"rank": F.lit(1)}
    )
    shard = floor_div(F.col("rank"), plan.shard_blocks).alias("shard")
    return ranked.groupBy(shard, "source_key").agg(F.count("*").alias("quota"))


def select_spans(
    sizes: DataFrame, targets: DataFrame, quotas: DataFrame, plan: MixPlan
) -> DataFrame:
    """Return the sampled token spans as ``shard``, ``doc_id``, ``epoch``, ``start`` and ``length``.

    Each source's documents are concatenated in seeded random order, once per epoch, and split into blocks. Shards are
    assigned their quotas of consecutive blocks in seeded random order too. Documents are therefore split only at quota
    boundaries, and none is repeated until its whole source has been sampled. A source's last shard is assigned last,
    so it gets the partial block.
    """
    quotas = lookup_join(
        quotas,
        quotas.groupBy("source_key").agg(F.max("shard").alias("last_shard")),
        ["source_key"],
    )
    shard_order = [
        F.col("shard") == F.col("last_shard"),
        deterministic_rand(plan.seed, "source_key", "shard"),
        "shard",
    ]
    block_ranges = with_prefix_sums(
        quotas, ["source_key"], shard_order, {"first": F.col("quota")}
    )
    blocks = explode_range(
        block_ranges, F.col("first"), F.col("quota"), "block"
    ).select("source_key", "block", "shard")

    non_empty = sizes.filter("size > 0").select("doc_id", "source_key", "size")
    doc_offsets = with_prefix_sums(
        non_empty,
        ["source_key"],
        [deterministic_rand(plan.seed, "doc_id"), "doc_id"],
        {"at": F.col("size")},
    )
    start = F.col("at") + F.col("epoch") * F.col("source_size")
    end = F.least(start + F.col("size"), F.col("due"))
    overlapping_blocks = F.sequence(
        floor_div(start, plan.block_tokens), floor_div(end - 1, plan.block_tokens)
    )
    low = F.greatest(start, F.col("block") * plan.block_tokens)
    high = F.least(end, (F.col("block") + 1) * plan.block_tokens)
    block_spans = (
        lookup_join(
            doc_offsets,
            targets.select("source_key", "source_size", "due"),
            ["source_key"],
            "inner",
        )
        .withColumn("epoch", F.explode(F.lit(list(range(plan.max_epochs)))))
        .filter(start < end)
        .withColumn("block", F.explode(overlapping_blocks))
        .select(
            "source_key",
            "block",
            "doc_id",
            "epoch",
            (low - start).alias("start"),
            (high - low).alias("length"),
        )
    )
    # Force a sort-merge join: the blocks come from so few quota rows that Spark would underestimate and broadcast them.
    spans = block_spans.join(blocks.hint("merge"), ["source_key", "block"])
    return spans.groupBy("shard", "doc_id", "epoch").agg(
        F.min("start").alias("start"), F.sum("length").alias("length")
    )


def repeat_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Repeat each row of ``docs`` as often as it was sampled, rounding the count of a source's one partial document."""
    n_repeats = F.round(F.try_divide("taken", "size")).cast("int").alias("times")
    repeats = materialize_for_join(
        mix.per_document().select("doc_id", n_repeats).filter("times > 0"),
        "mix-repeats",
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(repeats, "doc_id")
    return rows.select(F.inline(F.array_repeat("row", "times")))


def _with_rounded_targets(targets: DataFrame) -> DataFrame:
    """Add ``due``, the target rounded to whole tokens by the largest remainder method to preserve the total."""
    remainder = F.col("target") - F.floor("target")
    # Floating-point sums vary slightly between runs, so add a tolerance to keep the token counts deterministic.
    n_round_up = math.floor((targets.agg(F.sum(remainder)).first()[0] or 0) + 0.25)
    ranked = with_prefix_sums(
        targets, [], [F.round(remainder, 6).desc(), "source_key"], {"rank": F.lit(1)}
    )
    rounded_target = F.when(F.col("rank") < n_round_up, F.ceil("target")).otherwise(
        F.floor("target")
    )
    return ranked.select(*targets.columns, rounded_target.alias("due"))


def _source_key() -> Column:
    """Build a non-null join key that preserves the sort order of ``source``, with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-"))
