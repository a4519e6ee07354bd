"""Every job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopfloor.plans import exports, incremental, landing, reports, requests
from shopfloor.streaming import jobs as streaming

MODULES = [reports, landing, requests, exports, incremental, streaming]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name (the function name without ``_job``) to job function."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.endswith("_job") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                out[name[: -len("_job")]] = fn
    return dict(sorted(out.items()))
