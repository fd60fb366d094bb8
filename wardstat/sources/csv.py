"""Headed CSV extracts.

Extracts carry upper-case headers, write NULL as an empty field and an empty
string as "", keep leading and trailing spaces, quote values holding commas,
quotes or line breaks (quotes doubled) and write timestamps with
microseconds.  Reading checks every file's header against the declared schema,
matching names regardless of case and order, and never infers types.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


# Quoted empty fields ("") are read as this marker and turned back into empty
# strings, so that they stay distinct from unquoted empty fields (NULL).
EMPTY_MARKER = "\u0001"


class HeaderMismatch(ValueError):
    """The CSV header does not name exactly the declared columns."""


def write_csv_extract(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as a headed CSV extract at ``path`` (replacing it) and
    return the number of data lines written.

    Each task writes its own part file with a header, so large tables are
    written in parallel; ``single_file`` gathers a small extract into one
    file.  The row count is observed while writing, in the same pass.
    """
    out = df.toDF(*[c.upper() for c in df.columns])
    if single_file:
        out = out.coalesce(1)
    seen = Observation("written")
    out = out.observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("overwrite")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)
    return int(seen.get["rows"])


def _first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a file, unpacked if its name says that it is compressed; None for an empty file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        return jvm.java.io.BufferedReader(text).readLine()
    finally:
        stream.close()


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of an extract by the column names of their headers, as written.

    Only the first line of each file is read here.
    """
    files = [r.path for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    with ThreadPoolExecutor(16) as pool:
        lines = list(pool.map(lambda file: _first_line(spark, file), files))
    found = defaultdict(list)
    for file, line in zip(files, lines):
        if line is not None:
            found[tuple(next(csv.reader([line.removeprefix("\ufeff")])))].append(file)
    return dict(found)


def _read(spark: SparkSession, path: str, schema: T.StructType, mode: str, as_text: bool = False,
          extra: tuple[str, ...] = ()) -> DataFrame:
    """All rows in the declared column order; files with the same header are read together."""
    declared, parts = {f.name.lower(): f for f in schema.fields}, []
    for header, files in files_by_header(spark, path).items():
        found = [h.lower() for h in header]
        missing, unknown = sorted(set(declared) - set(found)), sorted(set(found) - set(declared))
        if missing or unknown or len(found) != len(set(found)):
            raise HeaderMismatch(f"{files[0]}: missing {missing}, unexpected {unknown}")
        kinds = [T.StringType() if as_text else declared[h].dataType for h in found]
        fields = [T.StructField(h, kind) for h, kind in zip(found, kinds)]
        reader = spark.read.schema(T.StructType([*fields, *(T.StructField(c, T.StringType()) for c in extra)])) \
            .option("multiLine", "true").option("mode", mode)
        for key, value in CSV_OPTIONS.items():
            reader = reader.option(key, value)
        for column in extra:
            reader = reader.option("columnNameOfCorruptRecord", column)
        rows = reader.option("emptyValue", EMPTY_MARKER).csv(files)
        texts = {f.name for f in fields if isinstance(f.dataType, T.StringType)}
        parts.append(rows.select(*(_with_empty_text(f.name) if f.name.lower() in texts else F.col(f.name.lower()).alias(f.name)
                                   for f in schema.fields), *extra))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _with_empty_text(name: str) -> Column:
    column = F.col(name.lower())
    return F.when(column == EMPTY_MARKER, F.lit("")).otherwise(column).alias(name)


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV extract with a declared schema.

    The files of an extract may have their columns in different orders.  A
    missing or extra column in any header raises :class:`HeaderMismatch`.  The
    result has the declared column order and types.
    """
    return _read(spark, path, schema, "FAILFAST")


def read_csv_with_defects(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like :func:`read_csv_extract`, but no bad value stops the run.

    A text that is no value of its column's type is read as NULL.  ``defects``
    names these columns in declared order, and ``original`` holds the row as
    text.  A line with too few or too many fields has all columns as defects.
    """
    texts = _read(spark, path, schema, "PERMISSIVE", as_text=True, extra=("_line",))
    broken = F.col("_line").isNotNull()

    def value(field: T.StructField) -> Column:
        return F.when(~broken, F.expr(f"try_cast(`{field.name}` AS {field.dataType.simpleString()})"))

    wrong = [F.when(broken | (F.col(f.name).isNotNull() & value(f).isNull()), F.lit(f.name)) for f in schema.fields]
    return texts.select(*(value(f).alias(f.name) for f in schema.fields), F.array_compact(F.array(*wrong)).alias("defects"),
                        F.struct(*schema.fieldNames()).alias("original"))
