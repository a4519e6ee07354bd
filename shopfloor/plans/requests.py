"""Jobs that answer the logged dashboard requests in bulk."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import schema as S
from shopfloor.operators import requests as rq
from shopfloor.operators.asof import LINES_AT_ONCE, search_as_of_request
from shopfloor.operators.enrich import enrich
from shopfloor.operators.normalize import normalize_types
from shopfloor.operators.streaks import request_sessions
from shopfloor.plans.exports import refresh_dashboard
from shopfloor.sources.json_export import read_json_lines
from shopfloor.sources.tables import API_REQUESTS, PRODUCTION_RAW, parts_for, read_enriched_log, read_log, read_table
from shopfloor.sources.workspace import new_run_dir


def batch_machine_exists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Found / not found for every logged drill-down request."""
    return rq.batch_machine_exists(read_table(spark, data_dir, API_REQUESTS), read_log(spark, data_dir))


def batch_machine_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machine summary answering every logged drill-down request."""
    return rq.batch_machine_details(read_table(spark, data_dir, API_REQUESTS), read_log(spark, data_dir))


def batch_search_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every logged search; requests with invalid dates go to a quarantine table."""
    answers, rejected = rq.batch_search_requests(read_table(spark, data_dir, API_REQUESTS),
                                                 read_enriched_log(spark, data_dir))
    rejected.write.mode("errorifexists").parquet(new_run_dir(spark, "rejected-search-requests"))
    return answers


# The stored dashboard report that answers each route, as a list of rows or as one object.
LIST_ROUTES = {"/kpi/machines": "kpi_machines", "/kpi/shifts": "kpi_shifts", "/kpi/operators": "kpi_operators",
               "/kpi/trends": "kpi_trends", "/kpi/alerts": "kpi_alerts", "/machines/": "machines"}
OBJECT_ROUTES = {"/kpi/global": "kpi_global", "/health/": "health"}


def replay(requests: DataFrame, log: DataFrame, base: str) -> DataFrame:
    """The response of every logged request; lists are stored once under ``base`` and returned by their path."""
    spark = log.sparkSession
    path, _ = refresh_dashboard(log, base)
    lists = [
        read_json_lines(spark, f"{path}/{name}").agg(F.count("*").alias("items")).select(
            F.lit(route).alias("endpoint"), "items", F.lit(None).cast("string").alias("body"), F.lit(f"{path}/{name}").alias("body_path"))
        for route, name in LIST_ROUTES.items()
    ]
    objects = [
        read_json_lines(spark, f"{path}/{name}").select(
            F.lit(route).alias("endpoint"), F.lit(1).cast("bigint").alias("items"), F.col("json").alias("body"),
            F.lit(None).cast("string").alias("body_path"))
        for route, name in OBJECT_ROUTES.items()
    ]
    return rq.replay_requests(requests, log, reduce(DataFrame.unionByName, lists + objects))


def replay_api_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recomputed response of every logged request, of every route."""
    return replay(read_table(spark, data_dir, API_REQUESTS), read_enriched_log(spark, data_dir), new_run_dir(spark, "replay"))


def search_as_of_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every logged search could show when it was made, from the delivered lines."""
    raw = read_table(spark, data_dir, PRODUCTION_RAW)
    parts = parts_for(raw, LINES_AT_ONCE)
    # Dealt by a hash: to deal lines out in turn, Spark would sort every input split first.
    lines = enrich(normalize_types(raw.repartition(parts, S.SOURCE_FILE, S.LINE_NO), keep=[S.RECEIVED_AT]))
    return search_as_of_request(read_table(spark, data_dir, API_REQUESTS), lines, parts=parts)


def request_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits of every caller, with the routes asked for."""
    return request_sessions(read_table(spark, data_dir, API_REQUESTS))
