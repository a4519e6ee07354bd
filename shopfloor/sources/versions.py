"""Versioned table folders: a rerun writes a new version and switches to it atomically.

A table lives under a base folder as ``v<millis>-<id>/`` versions. A version
counts only once its ``_PUBLISHED`` marker exists, and the marker is written
after every file of the version is committed. Readers take the newest
published version, so they see either the old or the new table, never a mix,
and nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from shopfloor.sources import fs

MARKER = "_PUBLISHED"


def new_version(base: str) -> str:
    """Path of a new, not yet published version under ``base``."""
    return f"{base.rstrip('/')}/v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def new_epoch_version(base: str, query: str, epoch: int) -> str:
    """Path of a new attempt of stream ``query`` at writing its ``epoch`` under ``base``."""
    return f"{new_version(base)}-{query}-{epoch}"


def epoch_published(spark: SparkSession, base: str, query: str, epoch: int) -> bool:
    """Whether some attempt of stream ``query`` at ``epoch`` was fully written and published.

    An attempt cut short by a failure leaves an unpublished folder, which
    readers ignore; the replayed epoch writes a new attempt.
    """
    base = base.rstrip("/")
    return any(
        name.endswith(f"-{query}-{epoch}") and fs.exists(spark, f"{base}/{name}/{MARKER}")
        for name in fs.list_names(spark, base)
    )


def publish(spark: SparkSession, version_path: str, note: str = "") -> str:
    """Mark a fully written version as the current one."""
    fs.write_marker(spark, f"{version_path}/{MARKER}", note)
    return version_path


def latest(spark: SparkSession, base: str) -> str | None:
    """The newest published version under ``base``, or None."""
    base = base.rstrip("/")
    for name in reversed(fs.list_names(spark, base)):
        if name.startswith("v") and fs.exists(spark, f"{base}/{name}/{MARKER}"):
            return f"{base}/{name}"
    return None
