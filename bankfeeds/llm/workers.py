"""Large objects that a Python worker keeps between tasks.

Spark reuses its Python workers, for other jobs too.  A tokenizer with full
caches takes hundreds of MB there, so it stays only until the worker turns to
work of another kind.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

_kept: list[Callable] = []


def kept[T](make: Callable[[str | bytes], T]) -> Callable[[str | bytes], T]:
    """Keep what ``make`` returned last, until ``release``."""
    cached = lru_cache(maxsize=1)(make)
    _kept.append(cached)
    return cached


def release() -> None:
    """Forget all kept objects; tasks that still use one keep it until they end."""
    for cached in _kept:
        if cached.cache_info().currsize:
            cached.cache_clear()
