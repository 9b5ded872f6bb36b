"""Caches lookup tables in a Python worker across tasks, for one operator at a time.

Workers are reused across stages. With a separate cache per operator, a pipeline would end up holding every operator's
tables in memory.
"""

from collections.abc import Callable
from functools import wraps

_CACHE: dict[Callable, tuple[tuple, object]] = {}


def worker_cache(build: Callable) -> Callable:
    """Cache the latest result of ``build``, evicting it on a cache miss by a function from another module."""

    @wraps(build)
    def wrapper(*args):
        entry = _CACHE.get(build)
        if entry is None or entry[0] != args:
            for func in [
                func
                for func in _CACHE
                if func is build or func.__module__ != build.__module__
            ]:
                _CACHE.pop(func, None)
            entry = _CACHE[build] = args, build(*args)
        return entry[1]

    return wrapper
