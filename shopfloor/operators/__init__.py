"""Lazy ``DataFrame -> DataFrame`` operators over the production log.

None of them collects, caches or changes session settings; they chain with
``DataFrame.transform``.
"""

from shopfloor.operators.alerts import (
    alert_counts_by_machine,
    alert_counts_by_profile,
    alerts,
    alerts_by_profile,
    alerts_for_machine_period,
    daily_alert_counts,
)
from shopfloor.operators.enrich import enrich, with_defect_rate, with_efficiency
from shopfloor.operators.filters import filter_date_range, filter_machine, filter_shift, search
from shopfloor.operators.kpis import (
    approx_global_stats,
    daily_trend,
    daily_trend_by_machine,
    daily_trend_for_period,
    downtime_by_machine_week,
    global_stats,
    kpi_by_machine,
    kpi_by_machine_for_period,
    kpi_by_machine_shift,
    kpi_by_operator,
    kpi_by_operator_for_period,
    kpi_by_shift,
    kpi_by_shift_for_machine,
    list_machines,
    machine_details,
    machine_details_all,
    machine_exists,
    period_global_stats,
    record_count,
)
from shopfloor.operators.normalize import normalize_rejects, normalize_types

__all__ = [
    "alert_counts_by_machine",
    "alert_counts_by_profile",
    "alerts",
    "alerts_by_profile",
    "alerts_for_machine_period",
    "approx_global_stats",
    "daily_alert_counts",
    "daily_trend",
    "daily_trend_by_machine",
    "daily_trend_for_period",
    "downtime_by_machine_week",
    "enrich",
    "filter_date_range",
    "filter_machine",
    "filter_shift",
    "global_stats",
    "kpi_by_machine",
    "kpi_by_machine_for_period",
    "kpi_by_machine_shift",
    "kpi_by_operator",
    "kpi_by_operator_for_period",
    "kpi_by_shift",
    "kpi_by_shift_for_machine",
    "list_machines",
    "machine_details",
    "machine_details_all",
    "machine_exists",
    "normalize_rejects",
    "normalize_types",
    "period_global_stats",
    "record_count",
    "search",
    "with_defect_rate",
    "with_efficiency",
]
