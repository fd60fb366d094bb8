"""wardstat: hospital operations analytics on Spark.

Every job is a plain DataFrame function: it takes tables as DataFrames,
declares its plan with Spark's own expressions and returns a lazy DataFrame,
so Catalyst prunes columns, pushes date filters into the Parquet scan and
picks join strategies by size.
"""

from datetime import date

DEFAULT_AS_OF = date(2024, 12, 31)
"""Reporting date used when a job is run without one: the last admission day
of the operational history."""
