"""Import headed CSV extracts back into tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.sources.csv import read_csv_extract, read_csv_with_defects
from wardstat.sources.schemas import SCHEMAS
from wardstat.sources.sinks import append_table, overwrite_table
from wardstat.sources.tables import load_table

logger = logging.getLogger(__name__)

IMPORT_STATUS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("ok", T.BooleanType()),
])


def import_extracts(spark: SparkSession, paths: Mapping[str, str], target) -> DataFrame:
    """Read each extract with its table's declared schema (header checked),
    replace the table at ``target`` and report rows loaded per table.

    A file with a wrong header or bad values fails only its own table
    (ok = false); the others are still loaded.
    """
    status = []
    for name, path in paths.items():
        try:
            overwrite_table(read_csv_extract(spark, path, SCHEMAS[name]), target, name)
            status.append((name.lower(), True))
        except Exception:
            logger.exception("loading extract %s failed", name)
            status.append((name.lower(), False))
    parts = []
    for name, ok in status:
        if ok:
            parts.append(load_table(spark, target, name).agg(
                F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count"),
                F.lit(True).alias("ok")))
        else:
            parts.append(spark.createDataFrame([(name, 0, False)], IMPORT_STATUS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def import_partner_files(spark: SparkSession, path: str, target, name: str = "admissions") -> DataFrame:
    """Append the sound rows of headed CSV files from partners to table ``name``.

    Rows with an unreadable value go to ``<name>_quarantine`` instead, with their
    original text and the names of the columns at fault.  Returns all rows as
    read, with ``defects``.
    """
    schema = SCHEMAS[name]
    rows = read_csv_with_defects(spark, path, schema)
    append_table(rows.where(F.size("defects") == 0), target, name, schema.fieldNames())
    kept = T.StructType([*(T.StructField(c, T.StringType()) for c in schema.fieldNames()),
                         T.StructField("defects", T.ArrayType(T.StringType()))])
    append_table(rows.where(F.size("defects") > 0).select("original.*", "defects"), target, f"{name}_quarantine",
                 kept.fieldNames(), kept)
    return rows.drop("original")
