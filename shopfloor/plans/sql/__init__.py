"""DuckDB SQL stating what each report returns, over the stored tables as views.

Each file is named for the report it computes. Tests run them with DuckDB and
compare with the Spark jobs; they are specifications, not used by the jobs.
"""

from __future__ import annotations

from importlib import resources


def report_sql(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def report_sql_names() -> list[str]:
    """Names of every report with a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
