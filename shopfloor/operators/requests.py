"""Answering logged dashboard requests in bulk, one Spark job per route.

Each request is a small query against the production log. Instead of running
them one by one, the requests become a table and are answered with joins and
grouped aggregates, so thousands of requests cost a few passes over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor import schema as S
from shopfloor.functions.parsing import parse_iso_date_arg
from shopfloor.operators.filters import SEARCH_LIMIT, search_order
from shopfloor.operators.kpis import machine_details_all
from shopfloor.sources.json_export import json_safe
from shopfloor.sources.tables import parts_for
from shopfloor.sources.workspace import stored

SEARCH_ENDPOINT = "/search/"
DETAILS_ENDPOINT = "/machines/{id}/details"


def details_requests(requests: DataFrame) -> DataFrame:
    """The logged machine drill-down requests: ``request_id``, ``machine_id``."""
    return requests.where(F.col("endpoint") == F.lit(DETAILS_ENDPOINT)).select("request_id", "machine_id")


def batch_machine_exists(requests: DataFrame, log: DataFrame) -> DataFrame:
    """For each drill-down request, whether its machine id occurs in the log.

    The log is first reduced to its distinct machine ids (a partial
    aggregate per task, so a hot machine costs nothing extra), then joined
    to the requests. Ids compare exactly; a NULL id is never found.
    """
    known = log.select(S.MACHINE).where(F.col(S.MACHINE).isNotNull()).distinct().withColumn("found", F.lit(True))
    return (
        details_requests(requests)
        .join(known, F.col("machine_id") == known[S.MACHINE], "left")
        .select("request_id", F.col("machine_id").alias(S.MACHINE),
                F.coalesce(F.col("found"), F.lit(False)).alias("found"))
    )


def batch_machine_details(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Each drill-down request with its machine's summary; unknown machines give no row.

    Summaries are aggregated once per machine before the join, so the join
    sees one row per machine whatever the number of requests.
    """
    summary = machine_details_all(log.where(F.col(S.MACHINE).isNotNull()))
    req = details_requests(requests)
    joined = req.join(summary, req["machine_id"] == summary[S.MACHINE], "inner")
    return joined.select("request_id", F.col("machine_id").alias(S.MACHINE),
                         *[c for c in summary.columns if c != S.MACHINE])


def _blank_to_null(c: str):
    return F.when(F.col(c) != F.lit(""), F.col(c))


def parse_search_requests(requests: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split logged searches into valid filters and rejected requests.

    Valid rows carry ``request_id``, the columns named in ``keep`` and the
    filter ``m``, ``s``, ``d0``, ``d1`` (NULL means no filter). A non-empty date argument that is not a
    strict ISO day rejects the request; rejected rows carry ``request_id``
    and a ``reason``.
    """
    r = requests.where(F.col("endpoint") == F.lit(SEARCH_ENDPOINT)).select(
        "request_id", *(keep or []),
        _blank_to_null(S.MACHINE).alias("m"),
        _blank_to_null(S.SHIFT).alias("s"),
        _blank_to_null("date_from").alias("t0"),
        _blank_to_null("date_to").alias("t1"),
    ).select("*", parse_iso_date_arg("t0").alias("d0"), parse_iso_date_arg("t1").alias("d1"))
    bad0 = F.col("t0").isNotNull() & F.col("d0").isNull()
    bad1 = F.col("t1").isNotNull() & F.col("d1").isNull()
    rejected = r.where(bad0 | bad1).select(
        "request_id",
        F.concat_ws("; ", F.when(bad0, F.concat(F.lit("date_from is not an ISO date: "), F.col("t0"))),
                    F.when(bad1, F.concat(F.lit("date_to is not an ISO date: "), F.col("t1")))).alias("reason"),
    )
    valid = r.where(~(bad0 | bad1)).select("request_id", *(keep or []), "m", "s", "d0", "d1")
    return valid, rejected


# Days are numbered from 1970-01-01, as ``unix_date`` does. Rows without a date come first in the search
# order, so they lie on the lowest day.
NO_DATE, LAST_DAY = -(2**31), 2**31 - 1
# What a filter asks for: whether it names a machine and a shift, and which. A part that it does not name is empty.
KEY = ["has_m", "has_s", "km", "ks"]
# Log rows for each task that sorts rows of the searched days, and rows of one day that are dealt to the same task.
ROWS_AT_ONCE, SHARE_ROWS = 500_000, 50_000


def _keyed_by_shape(rows: DataFrame, shapes: list[tuple[bool, bool]], *columns: str) -> DataFrame:
    """Each row once per filter shape, with the ``KEY`` that filters of that shape ask for and the named ``columns``.

    A shape says whether a filter names a machine and a shift.
    """
    keys = F.array(*(
        F.struct(
            F.lit(has_m).alias("has_m"), F.lit(has_s).alias("has_s"),
            (F.col(S.MACHINE) if has_m else F.lit("")).alias("km"), (F.col(S.SHIFT) if has_s else F.lit("")).alias("ks"),
        )
        for has_m, has_s in shapes
    ))
    return rows.select(F.inline(keys), *columns).where(F.col("km").isNotNull() & F.col("ks").isNotNull())


def _days_by_key(placed: DataFrame, shapes: list[tuple[bool, bool]], limit: int) -> DataFrame:
    """Per key the ``days`` that have rows, in order, each with the number of rows ``before`` it and the ``shares`` they are dealt in.

    ``upto`` is the machine and shift with which a day's first ``limit`` rows
    are complete. It is NULL where all rows of the day may be needed, as for
    keys that name both.
    """
    counts = placed.groupBy(S.MACHINE, S.SHIFT, "day").agg(F.count("*").alias("n")).withColumn("at", F.struct(S.MACHINE, S.SHIFT))
    so_far = F.sum("n").over(Window.partitionBy(*KEY, "day").orderBy("at"))
    per_day = (
        _keyed_by_shape(counts, shapes, "day", "at", "n")
        .withColumn("enough", ~(F.col("has_m") & F.col("has_s")) & (so_far >= limit))
        .groupBy(*KEY, "day").agg(F.sum("n").alias("n"), F.min(F.when(F.col("enough"), F.col("at"))).alias("upto"))
    )
    before = F.sum("n").over(Window.partitionBy(*KEY).orderBy("day")) - F.col("n")
    shares = F.ceil(F.col("n") / SHARE_ROWS).cast("int").alias("shares")
    return per_day.withColumn("before", before).groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("day", "before", "upto", shares))).alias("days"))


def search_many(filters: DataFrame, log: DataFrame, limit: int = SEARCH_LIMIT) -> DataFrame:
    """Answer many searches at once: the first ``limit`` rows of each, in search order.

    ``filters`` has a key column ``fkey`` and ``m``, ``s``, ``d0``, ``d1``.
    The search order starts with the date, so an answer is made of the
    earliest matching days that hold ``limit`` rows together. Row counts per
    key and day tell which days these are, and how many rows of the answer
    come before each. So a row's rank follows from its place in its day, and
    answers are never sorted or moved. Of the log, only rows of days that some
    search needs leave their task. They are dealt to tasks small enough to sort
    them in memory, those of a busy day to several, and each task keeps at most
    ``limit`` per key and day (``WindowGroupLimit``), so a hot machine or day
    never lands whole in one task.
    """
    # With no date bound, rows without a date match too.
    first = F.when(F.col("d0").isNotNull(), F.unix_date("d0")).when(F.col("d1").isNotNull(), NO_DATE + 1).otherwise(NO_DATE)
    asked = filters.select(
        "fkey", F.col("m").isNotNull().alias("has_m"), F.col("s").isNotNull().alias("has_s"),
        F.coalesce("m", F.lit("")).alias("km"), F.coalesce("s", F.lit("")).alias("ks"),
        first.alias("first"), F.coalesce(F.unix_date("d1"), F.lit(LAST_DAY)).alias("last"),
    )
    # Only the shapes that some filter has are computed (at most four, read on the driver).
    shapes = [(r["has_m"], r["has_s"]) for r in asked.select("has_m", "has_s").distinct().collect()] or [(False, False)]
    placed = log.withColumn("day", F.coalesce(F.unix_date(S.DATE), F.lit(NO_DATE)))

    matching = F.filter("days", lambda d: (d["day"] >= F.col("first")) & (d["day"] <= F.col("last")))
    skipped = F.col("matching")[0]["before"]
    needed = stored(
        asked.join(_days_by_key(placed, shapes, limit), KEY).select("fkey", *KEY, matching.alias("matching")).where(F.size("matching") > 0)
        .select("fkey", *KEY, skipped.alias("skipped"), F.inline(F.filter("matching", lambda d: d["before"] < skipped + limit))),
        "searched-days")

    # One small row per machine and shift asked for, whatever the number of searches and log rows.
    wanted = needed.groupBy(*KEY).agg(F.collect_set(F.struct("day", "upto", "shares")).alias("wanted")).select(
        *KEY, F.col("wanted.day").alias("days"), F.col("wanted.shares").alias("shares"), F.col("wanted.upto").alias("upto"))
    at = F.array_position("days", F.col("day")).cast("int")
    # Structs compare in search order: NULL comes first, before an empty name.
    early = F.coalesce(F.struct(S.MACHINE, S.SHIFT) <= F.get("upto", at - 1), F.lit(True))
    rows = _keyed_by_shape(placed, shapes, "day", *S.ENRICHED_COLUMNS).join(F.broadcast(wanted), KEY).where((at > 0) & early)
    place = F.row_number().over(Window.partitionBy(*KEY, "day").orderBy(*search_order()))
    share = F.pmod(F.xxhash64(*S.LOG_COLUMNS), F.get("shares", at - 1)).cast("int").alias("share")
    small = rows.select(*KEY, "day", *S.ENRICHED_COLUMNS, share).repartition(parts_for(log, ROWS_AT_ONCE), *KEY, "day", "share")
    heads = small.drop("share").withColumn("place", place).where(F.col("place") <= limit)
    rank = (F.col("before") - F.col("skipped") + F.col("place")).cast("int")
    return needed.drop("upto", "shares").join(heads, [*KEY, "day"]).select("fkey", *S.ENRICHED_COLUMNS, rank.alias("rank")).where(F.col("rank") <= limit)


def batch_search_requests(requests: DataFrame, log: DataFrame, limit: int = SEARCH_LIMIT) -> tuple[DataFrame, DataFrame]:
    """Answer every logged search against the enriched log, as ``search`` would one by one.

    Returns ``(answers, rejected)``: one answer row per (request, returned
    row) with ``rank`` its 1-based position, and the requests whose date
    arguments are invalid, with the reason.
    """
    valid, rejected = parse_search_requests(requests)
    answers = search_many(valid.withColumnRenamed("request_id", "fkey"), log, limit)
    return answers.select(F.col("fkey").alias("request_id"), "rank", *S.ENRICHED_COLUMNS), rejected


JSON_OPTIONS = {"ignoreNullFields": "false"}


def replay_requests(requests: DataFrame, log: DataFrame, reports: DataFrame) -> DataFrame:
    """Recompute the response of every logged request, one row per request.

    Columns: ``request_id``, ``endpoint``, ``status`` (200, 400 for invalid
    search dates, 404 for unknown machines and routes), ``items`` (elements in the
    response), ``body`` (the JSON response text) and ``body_path``.
    ``reports`` holds the response of every route that answers all its
    requests alike: ``endpoint``, ``items`` and either ``body`` or, for
    reports that grow with the plant or the log, ``body_path``, the folder they are stored in.
    """
    no_path = F.lit(None).cast("string").alias("body_path")
    # One small row per route, whatever the size of the reports.
    own_answer = F.coalesce(F.col("endpoint").isin(DETAILS_ENDPOINT, SEARCH_ENDPOINT), F.lit(False))
    alike = requests.where(~own_answer).join(F.broadcast(reports.withColumn("known", F.lit(True))), "endpoint", "left").select(
        "request_id", "endpoint", F.when(F.col("known"), 200).otherwise(404).alias("status"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.when(F.col("known"), F.col("body")).otherwise(F.lit('{"error":"unknown route"}')).alias("body"), "body_path")

    req = details_requests(requests)
    summary = json_safe(machine_details_all(log.where(F.col(S.MACHINE).isNotNull())))
    det = req.join(summary, req["machine_id"] == summary[S.MACHINE], "left")
    found = det[S.MACHINE].isNotNull()
    detail_obj = F.to_json(F.struct(F.col("machine_id").alias("machine"),
                                    *[summary[c] for c in summary.columns if c != S.MACHINE]), JSON_OPTIONS)
    details_out = det.select(
        "request_id", F.lit(DETAILS_ENDPOINT).alias("endpoint"),
        F.when(found, 200).otherwise(404).alias("status"),
        F.when(found, 1).otherwise(0).cast("bigint").alias("items"),
        F.when(found, detail_obj).otherwise(F.lit('{"error":"machine not found"}')).alias("body"), no_path)

    answers, rejected = batch_search_requests(requests, log)
    search_req = requests.where(F.col("endpoint") == F.lit(SEARCH_ENDPOINT)).select("request_id")
    per_request = json_safe(answers).groupBy("request_id").agg(
        F.to_json(F.sort_array(F.collect_list(F.struct("rank", *S.ENRICHED_COLUMNS))), JSON_OPTIONS).alias("body"),
        F.count(F.lit(1)).alias("items"))
    search_out = (
        search_req.join(per_request, "request_id", "left")
        .join(rejected.withColumn("bad", F.lit(True)), "request_id", "left")
        .select(
            "request_id", F.lit(SEARCH_ENDPOINT).alias("endpoint"),
            F.when(F.col("bad"), 400).otherwise(200).alias("status"),
            F.when(F.col("bad"), 0).otherwise(F.coalesce(F.col("items"), F.lit(0))).cast("bigint").alias("items"),
            F.when(F.col("bad"), F.to_json(F.struct(F.col("reason").alias("error"))))
            .otherwise(F.coalesce(F.col("body"), F.lit("[]"))).alias("body"), no_path)
    )
    return alike.unionByName(details_out).unionByName(search_out)
