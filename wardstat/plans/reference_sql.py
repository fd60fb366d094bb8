"""DuckDB reference SQL stating what each query returns.

The files in ``sql/`` are written against the operational tables registered
as views under their own names.  ``${as_of}``, ``${cutoff12}`` and
``${cutoff24}`` stand for the reporting date and the trailing-window
cutoffs (month end maps to month end).
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from wardstat import DEFAULT_AS_OF
from wardstat.functions.dates import as_date, months_before

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    """Names of the queries with reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str, as_of=DEFAULT_AS_OF) -> str:
    """The reference SQL of one query for a reporting date."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    day = as_date(as_of)
    return Template(text).substitute(
        as_of=day.isoformat(),
        cutoff12=months_before(day, 12).isoformat(),
        cutoff24=months_before(day, 24).isoformat(),
    )
