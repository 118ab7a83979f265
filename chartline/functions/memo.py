"""Reuse of built column expressions within one Spark application.

The chronology expressions are large trees; building one from Python costs thousands of
calls into the JVM. They depend only on column names and parameters, so each is built once
per Spark context and shared by every DataFrame that uses it (a Column is an immutable,
unresolved expression, resolved anew by each plan).
"""

from __future__ import annotations

import functools
from collections.abc import Callable

_BUILT: dict = {}


def per_context(builder: Callable) -> Callable:
    """Memoize ``builder`` (hashable arguments only) for the active Spark context."""

    @functools.wraps(builder)
    def wrapper(*args):
        from pyspark import SparkContext

        sc = SparkContext._active_spark_context
        key = (builder.__module__, builder.__qualname__, id(sc), sc.applicationId if sc else None, args)
        if key not in _BUILT:
            _BUILT[key] = builder(*args)
        return _BUILT[key]

    return wrapper
