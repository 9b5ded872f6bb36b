"""Assigns exact block quotas to shards, distributed like a uniform shuffle of all blocks, using only Spark SQL.

Each tree node holds a shard range and one block range per source. The lower child samples its target number of blocks
without replacement, so the per-source counts are multivariate hypergeometric; the upper child gets the remainder.
Sampling is a deterministic function of the seed and the node, so task retries produce the same result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCES_PER_TREE = 1024

_LEVELS_PER_STAGE = 8
_MAX_STDDEVS = 10


def assign_blocks_to_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Return one (``source_number``, ``draw``, ``shard``) row for each ``draw`` below each source's ``quota``.

    Shard sizes differ by at most one block. Each group of ``SOURCES_PER_TREE`` sources gets its own tree, which bounds
    the row size. A tree's per-shard block counts are allocated round-robin, continuing where the previous tree ended.
    """
    ranges_expr = "sort_array(collect_list(struct(source_number, 0L AS first, bigint(quota) AS count))) AS ranges"
    trees = quotas.filter("quota > 0").groupBy(
        F.expr(f"source_number DIV {SOURCES_PER_TREE} AS tree")
    )
    sizes = trees.agg(F.sum("quota").alias("size"))
    roots = trees.agg(F.expr(ranges_expr)).join(
        sizes.selectExpr("*", "sum(size) OVER (ORDER BY tree) AS end"), "tree"
    )
    nodes = roots.selectExpr(
        "end - size AS start",
        "end",
        "0 AS first_shard",
        f"{shards} AS shards",
        "ranges",
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, shards, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("start", "first_shard")
    leaves = nodes.selectExpr("first_shard AS shard", "inline(ranges)").repartition(
        "shard", "source_number"
    )
    return leaves.selectExpr(
        "source_number", "explode(sequence(first, first + count - 1)) AS draw", "shard"
    )


def sample_hypergeometric(population: str, successes: str, draws: str, key: str) -> str:
    """Build a SQL expression that samples the number of ``successes`` among ``draws`` items from ``population``.

    All arguments are bigint SQL expressions; ``key`` seeds the sample. Uses the Gumbel-max trick: it accumulates
    log-probabilities from the ratios of consecutive outcomes, adds Gumbel noise and takes the argmax. Outcomes beyond
    ten standard deviations are skipped, as they are too unlikely for 64 random bits to ever select.
    """
    mean = f"coalesce(try_divide(double({draws}) * {successes}, {population}), 0)"
    radius = f"{_MAX_STDDEVS} * (sqrt({mean}) + 2)"
    lower_bound = (
        f"greatest({draws} + {successes} - {population}, floor({mean} - {radius}), 0)"
    )
    upper_bound = f"least({successes}, {draws}, ceil({mean} + {radius}))"
    ratio = f"({successes} - k) / (k + 1) * ({draws} - k) / ({population} - {successes} - {draws} + k + 1)"
    uniform = f"(shiftrightunsigned(xxhash64({key}, k), 12) + 0.5D) / {2**52}"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        CAST(struct(0, NULL) AS struct<log_weight: double, best: struct<value: double, outcome: bigint>>),
        (walk, k) -> struct(
            walk.log_weight + ln({ratio}) AS log_weight,
            greatest(walk.best, struct(walk.log_weight - ln(-ln({uniform})) AS value, k AS outcome)) AS best)
    ).best.outcome"""


def _split_nodes(nodes: DataFrame, total_shards: int, seed: int) -> DataFrame:
    """Split each node into two children and drop empty ones. A single-shard node has an empty lower child."""

    def build_quota_expr(blocks: str) -> str:
        remainder = (
            f"least(greatest({blocks} % {total_shards} - first_shard, 0), lower_shards)"
        )
        return f"({blocks} DIV {total_shards} * lower_shards + {remainder})"

    key = f"xxhash64({seed}, first_shard, shards, own.source_number)"
    # For each source in order, sample its share of the lower child's remaining quota.
    lower_counts = f"""aggregate(
        ranges,
        CAST(struct(total, {build_quota_expr('end')} - {build_quota_expr('start')}, array())
             AS struct<blocks: bigint, due: bigint, counts: array<bigint>>),
        (urn, own) -> transform(
            array({sample_hypergeometric("urn.blocks", "own.count", "urn.due", key)}),
            drawn -> struct(
                urn.blocks - own.count AS blocks, urn.due - drawn AS due, array_append(urn.counts, drawn) AS counts)
        )[0]
    ).counts"""

    def build_child_expr(first_shard: str, shards: str, first: str, count: str) -> str:
        source_range = f"struct(own.source_number AS source_number, {first} AS first, {count} AS count)"
        ranges = f"filter(zip_with(ranges, lower_counts, (own, lower) -> {source_range}), own -> own.count > 0)"
        return f"struct({first_shard} AS first_shard, {shards} AS shards, {ranges} AS ranges)"

    lower = build_child_expr("first_shard", "lower_shards", "own.first", "lower")
    upper = build_child_expr(
        "first_shard + lower_shards",
        "shards - lower_shards",
        "own.first + lower",
        "own.count - lower",
    )
    total = "aggregate(ranges, 0L, (blocks, own) -> blocks + own.count) AS total"
    return (
        nodes.selectExpr("*", "int(shards DIV 2) AS lower_shards", total)
        .selectExpr("*", f"{lower_counts} AS lower_counts")
        .selectExpr(
            "start",
            "end",
            f"inline(filter(array({lower}, {upper}), node -> size(node.ranges) > 0))",
        )
    )
