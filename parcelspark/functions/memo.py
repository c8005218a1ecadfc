"""Build large column expressions once per JVM.

The page layouts are big trees of higher-order functions; building one from
Python takes thousands of calls into the JVM. They depend only on column names,
never on data, so each is built once per running JVM and reused by every job.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def built_once(fn):
    """Cache ``fn(*args)`` (a Column or a mapping of Columns) per running JVM."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        key = (id(sc._jvm) if sc is not None else None, args)
        if key not in cache:
            cache[key] = fn(*args)
        value = cache[key]
        return dict(value) if isinstance(value, dict) else value

    return wrapper
