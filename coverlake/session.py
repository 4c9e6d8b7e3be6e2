"""Helpers for the Spark session.

The library works in any session and leaves its configuration unchanged. :func:`build_session` is
a convenience for the command line and for notebooks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Reports share their cleaning stages, so keep the generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("coverlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs do not leave the cluster idle.

    Waits for all actions to finish before returning or raising the first failure.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so its functions are serialized with their tasks.

    Executors then do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
