"""Versioned folders: readers see only complete, published versions."""

from __future__ import annotations

import os

from shopfloor.sources import versions


def test_latest_ignores_unpublished(spark, scratch):
    base = os.path.join(scratch, "table")
    assert versions.latest(spark, base) is None
    first = versions.new_version(base)
    spark.range(3).write.parquet(first)
    assert versions.latest(spark, base) is None
    versions.publish(spark, first)
    assert versions.latest(spark, base) == first
    broken = versions.new_version(base)
    spark.range(1).write.parquet(broken)
    assert versions.latest(spark, base) == first


def test_epochs_publish_once(spark, scratch):
    base = os.path.join(scratch, "snap")
    assert not versions.epoch_published(spark, base, "q1", 4)
    attempt = versions.new_epoch_version(base, "q1", 4)
    spark.range(2).write.parquet(attempt)
    assert not versions.epoch_published(spark, base, "q1", 4)
    versions.publish(spark, attempt)
    assert versions.epoch_published(spark, base, "q1", 4)
    assert not versions.epoch_published(spark, base, "q1", 5)
    assert versions.latest(spark, base) == attempt
    assert not versions.epoch_published(spark, base, "q2", 4)
