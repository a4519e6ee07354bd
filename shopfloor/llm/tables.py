"""Small helpers shared by the corpus operators: reading tables and cutting lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.workspace import stored

# Groups joined by broadcast: all others hold less than one row in so many.
LARGEST_GROUPS = 1000


def whole_text(name: str = "text") -> Column:
    """The text column with NULL read as an empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` saved in the shared folder: for small tables inside loops.

    Read back from files, a table has its true size. Spark's own checkpoints
    keep the estimate, which joins multiply, so it explodes in a loop.
    """
    return stored(df, "step")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, how: str = "inner") -> DataFrame:
    """``rows`` joined on ``keys`` to ``groups``, a stored table with one row per group and a measure of its ``size``.

    The rows of the ``LARGEST_GROUPS`` largest groups stay where they are, as
    those groups are broadcast; so no task has to read a whole large group.
    The rows of all other groups are shuffled. Both parts together are the
    plain join, inner or left; no key may be NULL.
    """
    largest = checkpointed(groups.orderBy(F.desc(size), *keys).limit(LARGEST_GROUPS))
    others = rows.join(F.broadcast(largest.select(keys)), keys, "left_anti")
    return rows.join(F.broadcast(largest), keys).unionByName(others.join(groups, keys, how))


def training_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``docs`` with the columns of ``labels`` for at most ``max_rows`` labelled ``doc_id``, chosen by their hashes.

    The choice is made among the labels alone, so no text moves but those of
    the sample. Long and NULL texts take part like all others.
    """
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.join(F.broadcast(picked), "doc_id")
