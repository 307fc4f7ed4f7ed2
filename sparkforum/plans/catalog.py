"""The batch queries by name, for the command-line runner."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparkforum.plans import access, comments, feed, joined, links, members, membership, posts, release, search, stores

Query = Callable[[SparkSession, str], DataFrame]


_MODULES = (access, comments, feed, joined, links, members, membership, posts, release, search, stores)


def batch_queries() -> dict[str, Query]:
    """Every batch query of the library, keyed by its function name."""
    return _functions(lambda name, params: not name.endswith("_job") and params[:2] == ["spark", "data_dir"])


def write_jobs() -> dict[str, Callable]:
    """Every job that writes files, keyed by its name without ``_job``."""
    jobs = _functions(lambda name, params: name.endswith("_job") and params[:1] == ["spark"])
    return {name.removesuffix("_job"): fn for name, fn in jobs.items()}


def _functions(wanted: Callable[[str, list[str]], bool]) -> dict[str, Callable]:
    return {name: fn for module in _MODULES for name, fn in sorted(vars(module).items())
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
            and wanted(name, list(inspect.signature(fn).parameters))}
