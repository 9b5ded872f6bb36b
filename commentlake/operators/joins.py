"""Joins that handle data skew by broadcasting the lookup table or salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SHARD = 200_000
MAX_HOT_KEYS = 100_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str | None,
) -> DataFrame:
    """Join ``facts`` to a narrow ``lookup`` table with few rows per join key.

    The lookup is broadcast if its measured size is small enough. Otherwise each hot key is salted by the hash of
    ``spread_by``, with a shard count proportional to its row count, and only those keys' lookup rows are replicated
    per shard. If ``spread_by`` is ``None``, the join keys must not be skewed. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    if _is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    if spread_by is None:
        return facts.join(lookup.hint("merge"), keys, how)
    return sharded_join(facts, lookup, keys, how, spread_by, ROWS_PER_SHARD)


def sharded_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    spread_by: str,
    rows_per_shard: int,
) -> DataFrame:
    """Run the salted join of :func:`lookup_join` for a ``lookup`` known to be large. ``facts`` is scanned twice."""
    shard_counts = facts.groupBy(*keys).agg(
        F.expr(f"ceil(count(*) / {rows_per_shard}) AS _shards")
    )
    # Any key outside the top MAX_HOT_KEYS has under 1/100,000 of the fact rows and is joined in a single shard.
    hot_keys = F.broadcast(
        shard_counts.filter("_shards > 1")
        .orderBy(F.desc("_shards"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    salted_facts = facts.join(hot_keys, keys, "left").selectExpr(
        *facts.columns, f"pmod(xxhash64({spread_by}), coalesce(_shards, 1)) AS _shard"
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").selectExpr(
        *lookup.columns, "explode(sequence(0, coalesce(_shards, 1) - 1)) AS _shard"
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, "_shard"], how
    ).drop("_shard")


def _is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether ``lookup`` is within both the row and byte limits for a broadcast join."""
    size_exprs = [
        _estimate_size_expr(f"`{name}`", dtype) for name, dtype in lookup.dtypes
    ]
    row_count, size_bytes = lookup.selectExpr(
        "count(*)", f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).first()
    return row_count <= MAX_BROADCAST_ROWS and size_bytes <= MAX_BROADCAST_BYTES


def _estimate_size_expr(column: str, kind: str) -> str:
    is_fixed_width = not kind.startswith(("string", "binary", "array", "map", "struct"))
    return "8" if is_fixed_width else f"8 + coalesce(octet_length(string({column})), 0)"
