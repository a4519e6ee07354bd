"""Report jobs over the stored production log of a data folder.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. Parameters
default to the dashboard's standing reports (machine A001, the review
periods of 2025) and can be passed explicitly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from shopfloor import operators as op
from shopfloor import schema as S
from shopfloor.operators.control import defect_control_chart, defect_drivers, suspect_measures
from shopfloor.operators.enrich import with_efficiency
from shopfloor.operators.kpis import kpi_by_plant
from shopfloor.operators.normalize import audit_deliveries
from shopfloor.operators.notes import downtime_note_words
from shopfloor.operators.people import match_operators, shared_operators
from shopfloor.operators.sheets import merge_sheets, reconcile_sheets
from shopfloor.operators.streaks import alert_streaks, defect_rate_breaks
from shopfloor.operators.summaries import daily_downtime, downtime_quantiles
from shopfloor.sources.tables import ALERT_THRESHOLDS, read_enriched_log, read_log, read_table, spread
from shopfloor.sources.workspace import new_run_dir, stored

FOCUS_MACHINE = "A001"


def enrich_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production log with defect rate and efficiency added."""
    return read_enriched_log(spark, data_dir)


def with_defect_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production log with the defect rate added."""
    return op.with_defect_rate(read_log(spark, data_dir).select(*S.LOG_COLUMNS))


def with_efficiency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production log with the efficiency score added."""
    return op.with_efficiency(read_log(spark, data_dir).select(*S.LOG_COLUMNS))


def filter_machine_job(spark: SparkSession, data_dir: str, machine: str = FOCUS_MACHINE) -> DataFrame:
    """Enriched cycles of one machine."""
    return op.filter_machine(read_enriched_log(spark, data_dir), machine)


def filter_shift_job(spark: SparkSession, data_dir: str, shift: str = "Après-midi") -> DataFrame:
    """Enriched cycles of one shift (precomposed accent)."""
    return op.filter_shift(read_enriched_log(spark, data_dir), shift)


def filter_date_range_job(spark: SparkSession, data_dir: str,
                          date_from="2025-03-01", date_to="2025-03-31") -> DataFrame:
    """Enriched cycles of one month."""
    return op.filter_date_range(read_enriched_log(spark, data_dir), date_from, date_to)


def search_job(spark: SparkSession, data_dir: str, machine: str | None = FOCUS_MACHINE, shift: str | None = "Nuit",
               date_from="2025-05-01", date_to="2025-06-15", limit: int = 100) -> DataFrame:
    """The first 100 matching cycles of a search, ranked."""
    return op.search(read_enriched_log(spark, data_dir), machine, shift, date_from, date_to, limit)


def alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alerting cycle at the default thresholds."""
    return op.alerts(read_enriched_log(spark, data_dir))


def alerts_for_machine_period_job(spark: SparkSession, data_dir: str, machine: str = FOCUS_MACHINE,
                                  date_from="2025-08-01", date_to="2025-08-31") -> DataFrame:
    """Alerting cycles of one machine during one month."""
    return op.alerts_for_machine_period(read_enriched_log(spark, data_dir), machine, date_from, date_to)


def alerts_by_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerting cycles under every stored threshold profile."""
    return op.alerts_by_profile(read_enriched_log(spark, data_dir), read_table(spark, data_dir, ALERT_THRESHOLDS))


def alert_counts_by_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerting and total cycles under every stored threshold profile."""
    return op.alert_counts_by_profile(read_enriched_log(spark, data_dir),
                                      read_table(spark, data_dir, ALERT_THRESHOLDS))


def alert_counts_by_machine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycles, alerting cycles and alert share per machine."""
    return op.alert_counts_by_machine(read_enriched_log(spark, data_dir))


def daily_alert_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycles and alerting cycles per production day."""
    return op.daily_alert_counts(read_enriched_log(spark, data_dir))


def kpi_by_machine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine KPIs."""
    return op.kpi_by_machine(read_enriched_log(spark, data_dir))


def kpi_by_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift KPIs."""
    return op.kpi_by_shift(read_enriched_log(spark, data_dir))


def kpi_by_operator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator KPIs."""
    return op.kpi_by_operator(read_enriched_log(spark, data_dir))


def daily_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily trend, in date order."""
    return op.daily_trend(read_enriched_log(spark, data_dir))


def daily_trend_by_machine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily trend of each machine."""
    return op.daily_trend_by_machine(read_enriched_log(spark, data_dir))


def global_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant-wide totals."""
    return op.global_stats(read_enriched_log(spark, data_dir))


def approx_global_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant-wide totals with sketched distinct counts."""
    return op.approx_global_stats(read_enriched_log(spark, data_dir))


def machine_details_job(spark: SparkSession, data_dir: str, machine: str = FOCUS_MACHINE) -> DataFrame:
    """Drill-down summary of one machine."""
    return op.machine_details(read_enriched_log(spark, data_dir), machine)


def machine_details_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill-down summary of every machine."""
    return op.machine_details_all(read_enriched_log(spark, data_dir))


def machine_exists_job(spark: SparkSession, data_dir: str,
                       machines: tuple[str, ...] = (FOCUS_MACHINE, "a001", "Z999")) -> DataFrame:
    """Whether each of a few machine ids occurs in the log."""
    return op.machine_exists(read_log(spark, data_dir), list(machines))


def list_machines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct machine ids."""
    return op.list_machines(read_log(spark, data_dir))


def record_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cycles in the log (the health figure)."""
    return op.record_count(read_log(spark, data_dir))


def kpi_by_machine_for_period_job(spark: SparkSession, data_dir: str,
                                  date_from="2025-04-01", date_to="2025-06-30") -> DataFrame:
    """Machine KPIs of one quarter."""
    return op.kpi_by_machine_for_period(read_enriched_log(spark, data_dir), date_from, date_to)


def kpi_by_operator_for_period_job(spark: SparkSession, data_dir: str,
                                   date_from="2025-10-01", date_to="2025-12-31") -> DataFrame:
    """Operator KPIs of one quarter."""
    return op.kpi_by_operator_for_period(read_enriched_log(spark, data_dir), date_from, date_to)


def kpi_by_shift_for_machine_job(spark: SparkSession, data_dir: str, machine: str = FOCUS_MACHINE) -> DataFrame:
    """Shift KPIs of one machine."""
    return op.kpi_by_shift_for_machine(read_enriched_log(spark, data_dir), machine)


def daily_trend_for_period_job(spark: SparkSession, data_dir: str,
                               date_from="2025-02-01", date_to="2025-02-28") -> DataFrame:
    """The daily trend of one month."""
    return op.daily_trend_for_period(read_enriched_log(spark, data_dir), date_from, date_to)


def period_global_stats_job(spark: SparkSession, data_dir: str,
                            date_from: str | _dt.date = "2025-07-01", date_to: str | _dt.date = "2025-09-30") -> DataFrame:
    """Plant-wide totals of one quarter."""
    return op.period_global_stats(read_enriched_log(spark, data_dir), date_from, date_to)


def kpi_by_machine_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of every (machine, shift) pair."""
    return op.kpi_by_machine_shift(read_enriched_log(spark, data_dir))


def sheet_kpi_by_machine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine KPIs over the hand-kept shift sheets, mapped onto the log schema."""
    from shopfloor.operators.enrich import enrich
    from shopfloor.operators.sheets import sheets_as_log
    from shopfloor.sources.tables import SHIFT_SHEETS

    return op.kpi_by_machine(enrich(sheets_as_log(read_table(spark, data_dir, SHIFT_SHEETS))))


def downtime_by_machine_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly downtime figures of every machine."""
    return op.downtime_by_machine_week(read_log(spark, data_dir))


def kpi_by_plant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of every plant of the group."""
    return kpi_by_plant(with_efficiency(read_table(spark, data_dir, "plant_log")))


def defect_control_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a machine's defect rate leaves its own control limits."""
    return defect_control_chart(read_enriched_log(spark, data_dir))


def defect_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How volume, downtime, maintenance and workshop conditions relate to defects."""
    return defect_drivers(read_log(spark, data_dir))


def audit_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered, missing, unreadable and late lines of every delivered file."""
    return audit_deliveries(read_table(spark, data_dir, "production_raw"))


def reconcile_sheets_with_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production of each machine day in the log against the hand-kept sheets."""
    return reconcile_sheets(read_log(spark, data_dir), read_table(spark, data_dir, "shift_sheets"))


def merge_sheets_into_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log completed with hand-kept sheets, written as a table of its own and read back."""
    path = new_run_dir(spark, "merged-log")
    merge_sheets(read_log(spark, data_dir), read_table(spark, data_dir, "shift_sheets")).write.parquet(path)
    return spark.read.parquet(path)


def alert_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a machine stayed in alert day after day."""
    return alert_streaks(read_enriched_log(spark, data_dir))


def defect_rate_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days on which a machine's defect rate kept one level."""
    return defect_rate_breaks(read_enriched_log(spark, data_dir))


def downtime_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly downtime quantiles of every machine, from a stored table of daily summaries."""
    return downtime_quantiles(stored(daily_downtime(read_log(spark, data_dir)), "daily-downtime"))


def shared_operators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of machines that are run by the same people."""
    return shared_operators(read_log(spark, data_dir))


def match_sheet_operators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operator that each hand-written name on the sheets means."""
    return match_operators(read_table(spark, data_dir, "shift_sheets"), read_log(spark, data_dir))


def suspect_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured values that are probably entry or sensor errors."""
    return suspect_measures(read_log(spark, data_dir))


def downtime_note_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of the plants' notes, with the downtime of the lines that have them."""
    return downtime_note_words(spread(read_table(spark, data_dir, "production_raw")))
