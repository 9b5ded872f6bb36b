"""Mixes the sources of a corpus to target weights and assigns them to shuffled shards, using only DataFrame functions.

Each source's documents are ordered by hash and split into blocks of roughly equal word count. The source's target,
which may span several epochs, then becomes an exact quota of blocks. A splitting tree distributes the quotas across
shards, a permutation of each quota maps a shard's draws to blocks, and each shard is shuffled independently. Planning
uses only document sizes; the text is shuffled only to route it to its shards.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlake.llm.frames import store, stores_result, unwrap_documents
from commentlake.llm.splitting_tree import assign_blocks_to_shards
from commentlake.operators.joins import lookup_join
from commentlake.operators.ranking import add_row_numbers

_WORDS_PER_SHARD = 4_000_000
_MIN_SHARDS = 16
_MIN_BUCKETS = 256
# The prime exceeds any quota, so multiplying by it modulo the quota is a permutation.
_PRIME = 2**61 - 1
_UNIT_KEY = ["source_key", "unit"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing. Sizes are word counts.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a sequence that is assigned
    cyclically to the sources in code point order, nulls last. The total budget, ``total_share`` times the corpus size,
    is split into per-source targets by weight. Each target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed to the other sources. ``shards`` defaults to one per four million words, and at least 16.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: int = 3
    shards: int | None = None
    block_words: int = 4096
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        sizes = self.total_share, self.max_epochs, self.block_words, self.shards or 1
        if not weights or min(weights) < 0 or min(sizes) <= 0:
            raise ValueError(
                "A recipe needs weights that are not negative, and positive sizes"
            )


def mix_sources(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return each document once per ``epoch`` it is sampled in, with its ``shard``, shuffled within each shard.

    Documents are never split, so a source misses its target by at most half a document. Any number of sources is
    supported, null counts as a regular source, and ids may be null. Existing ``epoch`` and ``shard`` columns are
    overwritten. Texts that are null or have no words are never sampled. Rows with the same id, source and text are
    sampled or skipped together. The result does not depend on partitioning. Empty input gives empty output.
    """
    keyed = documents.select(F.struct("*").alias("document"), *_unit_key_columns())
    assigned = keyed.join(
        _placements(_compute_document_sizes(documents), recipe), _UNIT_KEY
    )
    sort_key = F.xxhash64("unit", "epoch", F.lit(recipe.seed))
    shuffled = assigned.repartition("shard").sortWithinPartitions("shard", sort_key)
    return unwrap_documents(
        shuffled, {"shard": F.col("shard"), "epoch": F.col("epoch")}
    )


@stores_result
def account_for_mix(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Report how :func:`mix_sources` samples each row, without shuffling any text.

    Returns ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken`` (words sampled, including
    repeats), ``source``, and the ``shards`` that the document is assigned to.
    """
    sizes = store(_compute_document_sizes(documents))
    assigned = (
        _placements(sizes, recipe)
        .groupBy(_UNIT_KEY)
        .agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    )
    joined = _join_sources(sizes, _compute_source_targets(sizes, recipe)).join(
        assigned, _UNIT_KEY, "left"
    )
    shards = F.coalesce("shards", F.array().cast("array<int>"))
    sampled_words = (F.col("size") * F.size(shards)).alias("taken")
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source_key.source",
        shards.alias("shards"),
    )


def _unit_key_columns() -> list[Column]:
    """Return the key columns of a sampling unit. The source is wrapped in a struct to make joins null-safe."""
    return [
        F.struct("source").alias("source_key"),
        F.xxhash64("doc_id", "text").alias("unit"),
    ]


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")
    return documents.select("doc_id", *_unit_key_columns(), word_count.alias("size"))


def _join_sources(units: DataFrame, sources: DataFrame) -> DataFrame:
    return lookup_join(units, sources, ["source_key"], "inner", spread_by="unit")


def _compute_source_targets(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each source's ``source_number``, ``source_size``, row count (``rows``) and ``target``."""
    sources = sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    with_sort_keys = sources.selectExpr(
        "*", "source_key.source IS NULL AS is_null", "source_key.source"
    )
    sources = add_row_numbers(with_sort_keys, "is_null, source").withColumn(
        "source_number", F.col("place") - 1
    )
    if isinstance(recipe.weights, Mapping):
        weights = [0, *recipe.weights.values()]
        source_keys = F.array(
            *(
                F.struct(F.lit(name).cast("string").alias("source"))
                for name in recipe.weights
            )
        )
        index = F.array_position(source_keys, F.col("source_key")).cast("int")
    else:
        weights, index = recipe.weights, (
            F.col("source_number") % len(recipe.weights)
        ).cast("int")
    weight = F.get(F.lit([float(value) for value in weights]), index)
    cap = F.col("source_size") * F.signum(weight) * recipe.max_epochs
    sources = sources.withColumns({"weight": weight, "cap": cap})

    # Water-filling: capped sources raise the level (words per unit weight) for the rest, which may then be capped too.
    sources = store(sources)
    level = 0.0
    prev_level = None
    while level != prev_level:
        is_capped = F.col("cap") <= F.col("weight") * level
        remaining = recipe.total_share * F.sum("source_size") - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        level, prev_level = max(next_level or 0.0, level), level
    target = F.least("cap", F.col("weight") * level)
    return sources.select(
        "source_key", "source_number", "source_size", "rows", target.alias("target")
    )


@stores_result
def _placements(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return one row for each time a unit is sampled, with its ``epoch`` and ``shard``."""
    units = store(sizes.groupBy(_UNIT_KEY).agg(F.sum("size").alias("size")))
    num_blocks = F.ceil(F.col("source_size") / recipe.block_words)
    sources = (
        _compute_source_targets(units, recipe)
        .filter("target > 0")
        .withColumn("blocks", num_blocks)
    )
    quota = f"floor(target / source_size) * blocks + ceil(target % source_size / {recipe.block_words})"
    sources = store(sources.withColumn("quota", F.expr(quota)))
    total_words = sources.agg(F.sum("target")).first()[0] or 0
    num_shards = recipe.shards or max(
        _MIN_SHARDS, math.ceil(total_words / _WORDS_PER_SHARD)
    )

    draws = lookup_join(
        assign_blocks_to_shards(sources, num_shards, recipe.seed),
        sources,
        ["source_number"],
        "inner",
        "draw",
    )
    slot = f"bigint(pmod(CAST(draw AS decimal(17)) * {_PRIME} + xxhash64(source_key, {recipe.seed}), quota))"
    sampled_blocks = draws.selectExpr(
        "source_key",
        "shard",
        f"int({slot} DIV blocks) AS epoch",
        f"{slot} % blocks AS block",
    )
    unit_offsets = _with_offsets(
        _join_sources(units.filter("size > 0"), sources), recipe.seed
    )
    unit_blocks = unit_offsets.withColumn(
        "block", F.expr(f"offset DIV {recipe.block_words}")
    )
    # Force a sort-merge join: the draws expand from one row, so Spark would underestimate them and broadcast them.
    assigned = unit_blocks.join(sampled_blocks.hint("merge"), ["source_key", "block"])
    # Truncate the last block of each quota at the document boundary closest to the target.
    return assigned.filter("epoch * source_size + offset + size / 2 < target").select(
        *_UNIT_KEY, "epoch", "shard"
    )


def _with_offsets(units: DataFrame, seed: int) -> DataFrame:
    """Add each unit's word offset in its shuffled source, using a prefix sum of ``n`` units in ``sqrt(n)`` buckets."""
    sort_key = F.xxhash64("unit", F.lit(seed))
    units = units.withColumn(
        "bucket",
        F.pmod(sort_key, F.greatest(F.ceil(F.sqrt("rows")), F.lit(_MIN_BUCKETS))),
    )
    buckets = units.groupBy("source_key", "bucket").agg(F.sum("size").alias("size"))

    def sum_preceding(*partition_by: str, order_by: list) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - F.col("size")

    bucket_offsets = buckets.select(
        "source_key",
        "bucket",
        sum_preceding("source_key", order_by=["bucket"]).alias("bucket_offset"),
    )
    offset = F.col("bucket_offset") + sum_preceding(
        "source_key", "bucket", order_by=[sort_key, "unit"]
    )
    return units.join(bucket_offsets, ["source_key", "bucket"]).withColumn(
        "offset", offset
    )
