"""Table sinks: append, reload, seed, merge and extract writing.

Targets are Parquet folders (``<folder>/<table>.parquet``) or JDBC tables.
Every load is all or nothing: rows are written beside the table first and become
its contents in one step, a new version of a Parquet table (see ``versions``) or
one transaction of the database.  A load that breaks off leaves the old rows,
and a table may be loaded from its own rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.sources.csv import write_csv_extract
from wardstat.sources.schemas import SCHEMAS
from wardstat.sources.stored import jdbc_tables
from wardstat.sources.tables import JdbcSource, load_table, table_path
from wardstat.sources.versions import Load

logger = logging.getLogger(__name__)

STATUS_SCHEMA = T.StructType([
    T.StructField("extract_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("ok", T.BooleanType()),
])

COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def _fill_columns(df: DataFrame, target_schema: T.StructType, columns: Iterable[str]) -> DataFrame:
    """The listed columns of ``df`` in the target layout; others NULL."""
    wanted = {c.lower() for c in columns}
    cols = []
    for field in target_schema.fields:
        if field.name.lower() in wanted:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(cols)


def _jdbc_transaction(spark: SparkSession, source: JdbcSource, statements: list[str]) -> None:
    """Run statements in one transaction on the database (no data moves
    through the driver; only the statements do)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in source.properties.items():
        if key.lower() in ("user", "password"):
            props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(source.url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _write_jdbc(df: DataFrame, target: JdbcSource, name: str) -> None:
    writer = df.write.format("jdbc").option("url", target.url).option("dbtable", name)
    for key, value in target.properties.items():
        writer = writer.option(key, value)
    writer.mode("errorifexists").save()


def _load_jdbc(df: DataFrame, target: JdbcSource, name: str, replace: bool) -> None:
    """Write to a fresh staging table, then move its rows into the table in one transaction."""
    spark, staging = df.sparkSession, f"{name}_staging_{uuid.uuid4().hex[:8]}"
    if name.lower() not in (stored.lower() for stored in jdbc_tables(spark, target)):
        _write_jdbc(df.limit(0), target, name)
    # Spark creates JDBC tables with quoted column names; quote them alike.
    names = ", ".join(f'"{c}"' for c in df.columns)
    _write_jdbc(df.limit(0), target, staging)
    try:
        writer = df.write.format("jdbc").option("url", target.url).option("dbtable", staging)
        for key, value in target.properties.items():
            writer = writer.option(key, value)
        writer.mode("append").save()
        emptied = [f"DELETE FROM {name}"] if replace else []
        _jdbc_transaction(spark, target, [*emptied, f"INSERT INTO {name} ({names}) SELECT {names} FROM {staging}"])
    finally:
        _jdbc_transaction(spark, target, [f"DROP TABLE {staging}"])


def append_table(df: DataFrame, target, name: str, columns: Iterable[str],
                 schema: T.StructType | None = None) -> None:
    """Append the named ``columns`` of ``df`` to table ``name`` as one load.

    Target columns not listed are written as NULL.  A failure leaves the
    table unchanged.
    """
    rows = _fill_columns(df, schema or SCHEMAS[name], list(columns))
    if isinstance(target, JdbcSource):
        _load_jdbc(rows, target, name, replace=False)
        return
    load = Load(df.sparkSession, table_path(target, name))
    load.write(rows)
    load.switch(keep=True)


def overwrite_table(df: DataFrame, target, name: str) -> None:
    """Replace a table's contents with ``df`` (never appends).

    Readers see all old or all new rows; a failure leaves the old ones.
    """
    if isinstance(target, JdbcSource):
        _load_jdbc(df, target, name, replace=True)
        return
    load = Load(df.sparkSession, table_path(target, name))
    load.write(df)
    load.switch()


def empty_frame(spark: SparkSession, name: str) -> DataFrame:
    """A table with no rows and the declared schema."""
    return spark.createDataFrame([], SCHEMAS[name])


# Children are emptied before the tables they reference, and loaded after.
RELOAD_ORDER = ["billing", "admissions", "departments", "hospitals", "patients"]


def table_row_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Tables by name with their stored row counts (duplicates included), in
    one job: one count aggregate per table, unioned."""
    parts = [df.agg(F.lit(name.lower()).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in frames.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", F.col("row_count").cast("long"))


def reload_tables(spark: SparkSession, frames: Mapping[str, DataFrame], target: str,
                  untouched: Iterable[str] = ("medical_conditions",)) -> DataFrame:
    """Replace the five operational tables in a folder with ``frames``.

    All new rows are written first; if that fails, every table keeps its old
    ones.  Only then are the tables emptied, children before parents, and
    switched to their new rows, parents before children, so no reader ever
    meets a child whose parents are gone.  Frames may be read from the tables
    they replace.  Tables in ``untouched`` are neither emptied nor loaded.
    Returns the row count of every table afterwards.
    """
    loads = {name: Load(spark, table_path(target, name)) for name in RELOAD_ORDER}
    for name, load in loads.items():
        load.write(frames[name])
    for name in RELOAD_ORDER:
        loads[name].switch(empty=True)
    for name in reversed(RELOAD_ORDER):
        loads[name].switch()
    names = [*reversed(RELOAD_ORDER), *untouched]
    return table_row_counts({n: load_table(spark, target, n) for n in names})


def _reason(error: Exception) -> str:
    """The first line of an error's message, or its kind if it has none."""
    return next(iter(str(error).strip().splitlines()), type(error).__name__)


def replace_tables(spark: SparkSession, frames: Mapping[str, DataFrame], target) -> DataFrame:
    """Replace each table with its frame, whole or not at all, and go on after a failure.

    Returns per table whether it was loaded, its rows afterwards, and the error
    of a load that failed; that table keeps its old rows, and a later run loads
    it like any other.
    """
    errors = {}
    for name, df in frames.items():
        try:
            overwrite_table(df, target, name)
        except Exception as error:
            logger.exception("loading table %s failed", name)
            errors[name] = _reason(error)
    status = spark.createDataFrame([(n.lower(), n not in errors, errors.get(n)) for n in frames],
                                   "table_name string, ok boolean, error string")
    counts = table_row_counts({n: load_table(spark, target, n) for n in frames})
    return status.join(counts, "table_name").select("table_name", "ok", "row_count", "error")


def reset_tables(spark: SparkSession, target, seed: DataFrame, loaded_at) -> DataFrame:
    """Empty the five operational tables, children first, then seed the
    diagnosis table only if it holds no rows.  Returns rows per table."""
    for name in RELOAD_ORDER:
        overwrite_table(empty_frame(spark, name), target, name)
    seed_table_if_empty(spark, target, "medical_conditions", seed, loaded_at)
    names = [*RELOAD_ORDER, "medical_conditions"]
    return table_row_counts({n: load_table(spark, target, n) for n in names})


def seed_if_empty(existing: DataFrame, seed: DataFrame, loaded_at) -> DataFrame:
    """``existing`` unchanged when it has any row; otherwise the seed rows
    stamped with ``loaded_at`` as created_date.  Never merges."""
    if not existing.isEmpty():
        return existing
    text = loaded_at if isinstance(loaded_at, str) else loaded_at.isoformat(sep=" ")
    stamp = F.to_timestamp_ntz(F.lit(text))
    stamped = seed.drop("created_date").withColumn("created_date", stamp)
    return stamped.select(*[F.col(c).cast(existing.schema[c].dataType) for c in existing.columns])


def seed_table_if_empty(spark: SparkSession, target, name: str, seed: DataFrame, loaded_at) -> bool:
    """Append the seed rows to table ``name`` only when it holds no rows.
    Returns True when seeded.  A table that exists but cannot be read is an
    error, never an empty table."""
    try:
        if not load_table(spark, target, name).isEmpty():
            return False
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    rows = seed_if_empty(empty_frame(spark, name), seed, loaded_at)
    append_table(rows, target, name, rows.columns)
    return True


def write_extracts(frames: Mapping[str, DataFrame | Callable[[], DataFrame]], directory: str,
                   single_file: Iterable[str] = ()) -> DataFrame:
    """Write each frame as a headed CSV extract ``<directory>/<name>``.

    A frame may be given as a function that builds it.  An extract that fails,
    or whose frame cannot be built, is logged and reported with ok = false and
    the ``reason``, and does not stop the others; reruns replace the extracts.
    Names in ``single_file`` are gathered into one part file.  Returns one
    status row per extract.
    """
    spark = SparkSession.active()
    single = set(single_file)
    status = []
    for name, df in frames.items():
        try:
            df = df() if callable(df) else df
            rows = write_csv_extract(df, f"{directory.rstrip('/')}/{name}", single_file=name in single)
            status.append((name.lower(), rows, True, None))
        except Exception as error:
            logger.exception("extract %s failed", name)
            status.append((name.lower(), 0, False, _reason(error)))
    return spark.createDataFrame(status, T.StructType([*STATUS_SCHEMA, T.StructField("reason", T.StringType())]))


def export_extracts(frames: Mapping[str, DataFrame | Callable[[], DataFrame]], directory: str,
                    single_file: Iterable[str] = ()) -> DataFrame:
    """:func:`write_extracts` with the name, data rows and success of each extract."""
    return write_extracts(frames, directory, single_file).drop("reason")


def merge_by_key(target: DataFrame, batch: DataFrame, key: str = "admission_id",
                 order_by: str = "created_date") -> DataFrame:
    """Upsert ``batch`` into ``target`` by ``key``.

    Batch rows replace target rows with the same key; other batch keys are
    inserted once.  Within the batch the latest ``order_by`` wins (re-sent
    copies are identical).  Applying the same batch again gives the same
    table.
    """
    cols = target.columns
    others = [c for c in cols if c != key]
    latest = batch.select(*cols).groupBy(key).agg(
        F.max(F.struct(F.col(order_by), *[F.col(c) for c in others if c != order_by])).alias("r"))
    latest = latest.select(key, *[F.col(f"r.{c}").alias(c) for c in others]).select(*cols)
    kept = target.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest)
