"""What a Python worker keeps from task to task: one large object at a time."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa

_kept: dict[Any, Any] = {}


def kept(key: Any, build: Callable[[], Any]) -> Any:
    """The object that ``build`` makes, made again only after an object with another ``key`` took its place.

    Workers outlive jobs. With one place for all operators, a job's tables don't stay in memory during the next job.
    """
    if key not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[key] = build()
    return _kept[key]
