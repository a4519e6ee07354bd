"""Successive days, visits and levels: runs of days in alert, visits to the dashboard, and lasting shifts of a rate."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor import schema as S
from shopfloor.functions.measures import DEFAULT_MAX_DEFECT_RATE, DEFAULT_MAX_DOWNTIME, DEFAULT_MIN_EFFICIENCY
from shopfloor.sources.workspace import stored

# Two means or costs that differ by less count as equal.
TOLERANCE = 1e-9
SHORTEST_STRETCH = 7


def alert_streaks(log: DataFrame, max_defect_rate: float = DEFAULT_MAX_DEFECT_RATE, max_downtime: float = DEFAULT_MAX_DOWNTIME,
                  min_efficiency: float = DEFAULT_MIN_EFFICIENCY) -> DataFrame:
    """The periods of successive days on which a machine's daily means breach a threshold.

    One row per period: ``machine``, ``debut`` and ``fin``, ``jours`` and
    ``cycles``. A day without rows ends a period, as one without alert does.
    Rows without a machine or date are left out. The log is first reduced to
    one row per machine and day.
    """
    alerting = (
        (F.avg(S.DEFECT_RATE) > max_defect_rate + TOLERANCE) | (F.avg(S.DOWNTIME) > max_downtime + TOLERANCE)
        | (F.avg(S.EFFICIENCY) < min_efficiency - TOLERANCE)
    )
    days = (
        log.where(F.col(S.MACHINE).isNotNull() & F.col(S.DATE).isNotNull())
        .groupBy(S.MACHINE, S.DATE).agg(F.count("*").alias("cycles"), alerting.alias("alerting")).where("alerting")
    )
    # Along successive days the date grows as fast as its number, so their difference stays the same.
    number = F.row_number().over(Window.partitionBy(S.MACHINE).orderBy(S.DATE))
    return days.withColumn("streak", F.unix_date(S.DATE) - number).groupBy(S.MACHINE, "streak").agg(
        F.min(S.DATE).alias("debut"), F.max(S.DATE).alias("fin"), F.count("*").cast("int").alias("jours"), F.sum("cycles").alias("cycles")
    ).drop("streak")


def request_sessions(requests: DataFrame, minutes: int = 30) -> DataFrame:
    """The visits of each caller: requests that follow each other by at most ``minutes``.

    One row per visit: ``client_addr``, ``debut`` and ``fin``, ``requetes``,
    the ``routes`` asked for in order, and ``sessions_identiques``, how many
    visits of all callers asked for just these.
    """
    # A request exactly at the end of the time allowed still joins the window.
    visit = F.session_window("requested_at", f"{minutes} minutes")
    asked = F.sort_array(F.collect_list(F.struct("requested_at", "request_id", "endpoint")))
    visits = requests.groupBy("client_addr", visit).agg(
        F.min("requested_at").alias("debut"), F.max("requested_at").alias("fin"), F.count("*").alias("requetes"), asked.getField("endpoint").alias("routes")
    )
    visits = stored(visits.drop("session_window"), "request-sessions")
    alike = visits.groupBy("routes").agg(F.count("*").alias("sessions_identiques"))
    return visits.join(alike, "routes").select("client_addr", "debut", "fin", "requetes", "routes", "sessions_identiques")


def defect_rate_breaks(log: DataFrame) -> DataFrame:
    """Each machine's days cut into stretches on which its defect rate kept one level.

    The series of a machine has the median defect rate of each day. Of all ways
    to cut it into stretches of at least 7 values, the one with the smallest
    squared distances from the stretches' means is chosen, where every cut costs
    twice the series' noise times the logarithm of its length. One row per
    stretch: ``machine``, ``debut``, ``fin``, ``jours`` and ``Taux_moyen``. A
    machine's series has no more values than there are days.
    """
    days = (
        log.where(F.col(S.MACHINE).isNotNull() & F.col(S.DATE).isNotNull() & F.col(S.DEFECT_RATE).isNotNull())
        .groupBy(S.MACHINE, S.DATE).agg(F.median(S.DEFECT_RATE).alias("rate"))
    )
    return days.groupBy(S.MACHINE).applyInPandas(_stretches, "machine string, debut date, fin date, jours int, Taux_moyen double")


def _stretches(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values(S.DATE)
    rates, dates = days["rate"].to_numpy(), days[S.DATE].to_numpy()
    cuts = cut_levels(rates)
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pd.DataFrame({
        "machine": days[S.MACHINE].iloc[0], "debut": [dates[a] for a, _ in spans], "fin": [dates[b - 1] for _, b in spans],
        "jours": [b - a for a, b in spans], "Taux_moyen": [rates[a:b].mean() for a, b in spans],
    })


def cut_levels(values: np.ndarray, shortest: int = SHORTEST_STRETCH) -> list[int]:
    """Where the stretches of the best cut start, followed by the number of values.

    The best cut of the first values is known for every shorter start, so each
    further value needs one look at all places of the last cut.
    """
    size = len(values)
    if size < 2 * shortest:
        return [0, size]
    price = np.mean(np.diff(values) ** 2) * np.log(size)
    centred = values - values.mean()
    sums, squares = np.append(0, centred.cumsum()), np.append(0, (centred**2).cumsum())
    best, count, last = np.full(size + 1, np.inf), np.zeros(size + 1, int), np.zeros(size + 1, int)
    best[0] = -price
    for end in range(shortest, size + 1):
        start = np.arange(end - shortest + 1)
        cost = best[start] + price + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        least = cost.min()
        equal = np.flatnonzero(cost <= least + TOLERANCE * max(1.0, abs(least)))
        chosen = equal[np.lexsort((cost[equal], count[equal]))[0]]
        best[end], count[end], last[end] = cost[chosen], count[chosen] + 1, chosen
    cuts = [size]
    while cuts[-1]:
        cuts.append(int(last[cuts[-1]]))
    return cuts[::-1]
