"""Process control: days out of a machine's own limits, what defects go along with, and values that look like errors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor import schema as S
from shopfloor.sources.workspace import stored

BASELINE_DAYS = 30
DEVIATIONS = 3
TOLERANCE = 1e-9
TERMS = [S.QUANTITY, S.DOWNTIME, S.MAINTENANCE, S.TEMPERATURE, S.HUMIDITY]
SENSOR_FAULT = -999.0
MEASURES = [S.QUANTITY, S.DEFECTS, S.DOWNTIME, S.TEMPERATURE, S.HUMIDITY]


def defect_control_chart(log: DataFrame) -> DataFrame:
    """Each machine's daily mean defect rate with the control limits of its previous 30 days.

    The limits are the mean of the earlier days' rates, minus and plus three
    sample standard deviations. The log is first reduced to one row per
    machine and day, so a machine's window holds no more rows than days.
    """
    days = (
        log.where(F.col(S.MACHINE).isNotNull() & F.col(S.DATE).isNotNull())
        .groupBy(S.MACHINE, S.DATE)
        .agg(F.avg(S.DEFECT_RATE).alias("Taux_jour"))
        .where(F.col("Taux_jour").isNotNull())
    )
    earlier = Window.partitionBy(S.MACHINE).orderBy(F.unix_date(S.DATE)).rangeBetween(-BASELINE_DAYS, -1)
    mean, spread = F.avg("Taux_jour").over(earlier), DEVIATIONS * F.stddev_samp("Taux_jour").over(earlier)
    charted = days.withColumns({"Taux_reference": mean, "Limite_basse": mean - spread, "Limite_haute": mean + spread})
    outside = (F.col("Taux_jour") < F.col("Limite_basse") - TOLERANCE) | (F.col("Taux_jour") > F.col("Limite_haute") + TOLERANCE)
    return charted.select(
        S.MACHINE, S.DATE, "Taux_jour", "Taux_reference", "Limite_basse", "Limite_haute",
        F.coalesce(outside, F.lit(False)).alias("hors_controle"),
    )


def defect_drivers(log: DataFrame) -> DataFrame:
    """Least-squares fit of a cycle's defects on volume, downtime, maintenance and workshop conditions.

    One row per term with its coefficient and standard error; both are NULL
    if the rows do not determine the fit. Spark sums the products of the
    centred terms; only those few sums reach the driver.
    """
    names = [*TERMS, S.DEFECTS]
    rows = log.select(*(F.col(c).cast("double").alias(c) for c in names)).where(F.col(S.TEMPERATURE) != SENSOR_FAULT)
    for c in names:
        rows = rows.where(F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    count, *means = rows.agg(F.count("*"), *map(F.avg, names)).first()
    terms, size = ["intercept", *TERMS], len(TERMS)
    result = [(t, None, None, count) for t in terms]
    if count > len(terms):
        off = [F.col(c) - F.lit(m) for c, m in zip(names, means, strict=True)]
        pairs = [(i, j) for i in range(size + 1) for j in range(i, size + 1)]
        cross = np.zeros((size + 1, size + 1))
        for (i, j), value in zip(pairs, rows.agg(*(F.sum(off[i] * off[j]) for i, j in pairs)).first(), strict=True):
            cross[i, j] = cross[j, i] = value
        scale = np.sqrt(np.diag(cross)[:size])
        if scale.all() and np.linalg.matrix_rank(cross[:size, :size] / np.outer(scale, scale), tol=1e-9) == size:
            inverse = np.linalg.inv(cross[:size, :size] / np.outer(scale, scale)) / np.outer(scale, scale)
            slopes, center = inverse @ cross[:size, size], np.array(means[:size])
            variance = max(0.0, cross[size, size] - slopes @ cross[:size, size]) / (count - len(terms))
            errors = np.sqrt(variance * np.append(1 / count + center @ inverse @ center, np.diag(inverse)))
            values = np.append(means[size] - slopes @ center, slopes)
            result = [(t, float(v), float(e), count) for t, v, e in zip(terms, values, errors, strict=True)]
    return log.sparkSession.createDataFrame(result, "terme string, coefficient double, erreur_type double, cycles bigint")


def suspect_measures(log: DataFrame, times: float = 10) -> DataFrame:
    """Measured values further from their machine's median than ``times`` the median distance from it.

    One row per cycle and such value, with the two medians (``mediane``,
    ``ecart_median``). A measure that hardly varies, with a median distance of
    0, has no suspect values. NULL and NaN are skipped; a NULL machine is one of
    its own. Medians come from counts of each machine's different values, so a
    machine with many cycles takes no more room than others.
    """
    values = F.array(*(F.struct(F.lit(c).alias("mesure"), F.col(c).cast("double").alias("valeur")) for c in MEASURES))
    measured = log.select(S.DATE, S.MACHINE, S.SHIFT, S.OPERATOR, F.inline(values)).where(F.col("valeur").isNotNull() & ~F.isnan("valeur"))
    counts = stored(measured.groupBy(S.MACHINE, "mesure", "valeur").agg(F.count("*").alias("n")), "measure-counts")
    medians = counts.groupBy(S.MACHINE, "mesure").agg(F.percentile("valeur", 0.5, F.col("n")).alias("mediane")).toDF("of", "what", "mediane")
    same = F.col(S.MACHINE).eqNullSafe(F.col("of")) & (F.col("mesure") == F.col("what"))
    distance = F.abs(F.col("valeur") - F.col("mediane"))
    spreads = counts.join(medians, same).groupBy("of", "what", "mediane").agg(F.percentile(distance, 0.5, F.col("n")).alias("ecart_median"))
    usual = stored(spreads.where("ecart_median > 0"), "usual-measures")
    return measured.join(usual, same & (distance > times * F.col("ecart_median") + TOLERANCE)).drop("of", "what")
