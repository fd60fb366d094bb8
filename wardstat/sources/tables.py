"""Table sources: Parquet folders and JDBC databases, always with the
declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.sources.schemas import SCHEMAS
from wardstat.sources.versions import read_current


class JdbcSource:
    """Connection details of a database holding the operational tables.

    ``partition_columns`` maps a table to (column, lower, upper, partitions)
    so that a full scan is split into parallel key-range queries; ``predicates``
    maps a table to explicit WHERE clauses, one per partition.
    """

    def __init__(self, url: str, properties: Mapping[str, str] | None = None,
                 partition_columns: Mapping[str, tuple[str, int, int, int]] | None = None,
                 predicates: Mapping[str, list[str]] | None = None,
                 fetch_size: int = 10000):
        self.url = url
        self.properties = dict(properties or {})
        self.partition_columns = dict(partition_columns or {})
        self.predicates = dict(predicates or {})
        self.fetch_size = fetch_size


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order with declared types."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(cols)


def table_path(folder: str, name: str) -> str:
    """Location of a table inside a Parquet folder: ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, source, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Full scan of one named table with its declared schema.

    ``source`` is a folder of Parquet tables or a :class:`JdbcSource`.  JDBC
    reads are split on a key range or on explicit predicates when given, so
    the scan runs in parallel instead of through one connection.
    """
    schema = schema or SCHEMAS[name]
    if isinstance(source, JdbcSource):
        reader = spark.read.format("jdbc").option("url", source.url).option("dbtable", name) \
            .option("fetchsize", source.fetch_size).option("preferTimestampNTZ", "true")
        for key, value in source.properties.items():
            reader = reader.option(key, value)
        if name in source.predicates:
            props = {**source.properties, "preferTimestampNTZ": "true"}
            df = spark.read.jdbc(source.url, name, predicates=source.predicates[name],
                                 properties=props)
        else:
            if name in source.partition_columns:
                col, lower, upper, parts = source.partition_columns[name]
                reader = reader.option("partitionColumn", col).option("lowerBound", lower) \
                    .option("upperBound", upper).option("numPartitions", parts)
            df = reader.load()
        return conform(df, schema)
    return read_current(spark, table_path(source, name), schema)


def load_tables(spark: SparkSession, source, names: Iterable[str]) -> dict[str, DataFrame]:
    """Several tables by name from one source."""
    return {name: load_table(spark, source, name) for name in names}


class StoredTables(Mapping):
    """Tables by name from one source, each opened when it is asked for, so
    that a missing table fails only the work that needs it."""

    def __init__(self, spark: SparkSession, source, names: Iterable[str]):
        self.spark, self.source, self.names = spark, source, list(names)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.names:
            raise KeyError(name)
        return load_table(self.spark, self.source, name)

    def __iter__(self) -> Iterator[str]:
        return iter(self.names)

    def __len__(self) -> int:
        return len(self.names)


def run_query(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame] | None = None,
              source: JdbcSource | None = None) -> DataFrame:
    """Ad hoc SQL as a distributed frame.

    With ``tables`` the frames are registered as temporary views first; with a
    JDBC ``source`` the text is pushed to the database as a subquery.
    """
    if source is not None:
        reader = spark.read.format("jdbc").option("url", source.url).option("query", sql)
        for key, value in source.properties.items():
            reader = reader.option(key, value)
        return reader.load()
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
