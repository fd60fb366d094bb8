"""What a database really holds, asked of the database itself."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.sources.tables import JdbcSource


def jdbc_tables(spark: SparkSession, source: JdbcSource) -> list[str]:
    """The user's tables in a JDBC database, without views and the database's own tables, as spelled there."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in source.properties.items():
        props.setProperty(key, value)
    if "driver" in source.properties:
        jvm.java.lang.Class.forName(source.properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(source.url, props)
    try:
        kinds = spark.sparkContext._gateway.new_array(jvm.java.lang.String, 1)
        kinds[0] = "TABLE"
        found, names = connection.getMetaData().getTables(connection.getCatalog(), connection.getSchema(), "%", kinds), []
        while found.next():
            names.append(found.getString("TABLE_NAME"))
        return names
    finally:
        connection.close()


def stored_tables(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """``table_name`` in lower case and ``row_count`` of every table that exists now; views are left out.

    ``source`` is a database of the session's catalog or a JDBC database.  All
    tables are counted in one job, where they lie: a JDBC database counts its own.
    """
    if isinstance(source, JdbcSource):
        reader = spark.read.format("jdbc").option("url", source.url)
        for key, value in source.properties.items():
            reader = reader.option(key, value)
        counts = {name: reader.option("query", f'SELECT COUNT(*) AS "rows" FROM "{name}"').load()
                  for name in jdbc_tables(spark, source)}
    else:
        tables = [t.name for t in spark.catalog.listTables(source) if t.tableType not in ("VIEW", "TEMPORARY")]
        counts = {name: spark.table(f"`{source}`.`{name}`").agg(F.count("*").alias("rows")) for name in tables}
    rows = [df.select(F.lit(name.lower()).alias("table_name"), F.col("rows").cast("long").alias("row_count"))
            for name, df in counts.items()]
    return reduce(DataFrame.unionByName, rows) if rows \
        else spark.createDataFrame([], "table_name string, row_count long")
