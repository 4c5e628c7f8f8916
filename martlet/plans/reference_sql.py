"""Reference SQL for the jobs whose result can be stated in plain SQL.

Each ``sql/<job>.sql`` file states, in DuckDB's dialect over views named
after the raw tables, what the job of the same name returns. The test suite
runs both and compares the rows. ``{calendar}`` expands to the reporting
calendar (2024-01-01..2025-12-31) as a CTE named ``cal``.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("martlet.plans").joinpath("sql", name).read_text()


def reference_sql(job: str) -> str:
    """The reference SQL of ``job``, with the calendar CTE expanded."""
    text = _read(f"{job}.sql")
    calendar = "\n".join(line for line in _read("_calendar.sql").splitlines()
                         if not line.startswith("--"))
    return text.replace("{calendar}", calendar)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("martlet.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
