"""Helpers for embedding small Python values in SQL expressions."""

import json
import zlib
from collections.abc import Iterable, Mapping

_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\044"})


def quote(value: str) -> str:
    """Return a SQL string literal. ``$`` is also escaped, because Spark substitutes ``${...}`` in SQL text."""
    return f"'{value.translate(_ESCAPES)}'"


def complex_literal(value: object, data_type: str) -> str:
    """Embed a nested value of any size as a single JSON string that Spark constant-folds during query planning."""
    return (
        f"from_json({quote(json.dumps(value, separators=(',', ':')))}, '{data_type}')"
    )


def string_array(values: Iterable[str]) -> str:
    """Return an ``array<string>`` literal."""
    return complex_literal(list(values), "array<string>")


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` is in ``choices``, which may be empty."""
    in_list = ", ".join(map(quote, sorted(choices)))
    return f"({value} IN ({in_list}))" if in_list else "false"


def lookup(key: str, mapping: Mapping[str, object], value_type: str) -> str:
    """Look up ``key`` in ``mapping`` in constant time, returning null if it is missing.

    Spark map lookups are linear scans, so the entries are hashed into small buckets using CRC32, which gives the same
    result in Python and Spark.
    """
    buckets = [{} for _ in range(len(mapping) or 1)]
    for entry_key, value in sorted(mapping.items()):
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    buckets_expr = complex_literal(buckets, f"array<map<string, {value_type}>>")
    return f"{buckets_expr}[int(crc32(binary({key})) % {len(buckets)})][{key}]"


def evaluate_once(value: str) -> str:
    """Wrap ``value`` in a one-row generator so Spark cannot inline an expensive expression into downstream filters."""
    return f"explode(array({value}))"
