"""Finding the job function of a report by name, for tests."""

from __future__ import annotations

from shopfloor.plans.catalog import jobs


def job_for(name: str):
    return jobs()[name]
