"""Parquet tables whose contents change in one step.

The rows of a table lie in data folders that are never written again.  A version
is a small file that lists the data folders that make up the table:

    admissions.parquet/_versions/00000007     the seventh version: a list of folders
    admissions.parquet/_data/3f0c.../         rows written by one load

A load first writes its rows and then adds the next version file, by a rename
that fails if the file exists.  Readers take the newest version, so they see all
old or all new rows, a load that breaks off changes nothing, and rows may be read
from the very table that they replace.  A plain folder of Parquet files is a
table without versions; loads leave its files in place as the oldest rows.

Data folders of older versions stay, so that running queries can finish and an
earlier version can be read again.  Those that the newest version does not list
may be deleted when nothing reads them any more; loads never delete them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSIONS, DATA = "_versions", "_data"


class ConcurrentLoad(RuntimeError):
    """Another load published the same version first; this one changed nothing."""


def _store(spark: SparkSession, folder: str):
    """The file system of a folder, and a function that makes paths below it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(folder)
    return root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), lambda name: hadoop.Path(root, name)


def _versions(spark: SparkSession, folder: str) -> list[str]:
    store, path = _store(spark, folder)
    whole = path(".")
    if not store.exists(whole) or not store.getFileStatus(whole).isDirectory() or not store.exists(path(VERSIONS)):
        return []
    names = [f.getPath().getName() for f in store.listStatus(path(VERSIONS))]
    return sorted(n for n in names if n.isdigit())


def data_folders(spark: SparkSession, folder: str) -> list[str] | None:
    """The folders that hold the rows of the table now; None for a table without versions."""
    versions = _versions(spark, folder)
    if not versions:
        return None
    store, path = _store(spark, folder)
    stream = store.open(path(f"{VERSIONS}/{versions[-1]}"))
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return [f"{folder}/{name}" if name else folder for name in json.loads(text)]


def read_current(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows that the table holds now."""
    folders = data_folders(spark, folder)
    if folders == []:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(folders or [folder]))


def publish(spark: SparkSession, folder: str, names: list[str], after: int) -> None:
    """Make the data folders ``names`` the table's contents, as the version that follows number ``after``."""
    jvm = spark.sparkContext._jvm
    store, path = _store(spark, folder)
    draft, version = path(f"{VERSIONS}/draft-{uuid.uuid4().hex}"), path(f"{VERSIONS}/{after + 1:08d}")
    stream = store.create(draft, False)
    stream.write(bytearray(json.dumps(names).encode()))
    stream.close()
    try:
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            store.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
        context.rename(store.makeQualified(draft), store.makeQualified(version),
                       spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
    except Exception as error:
        store.delete(draft, False)
        if "FileAlreadyExists" in str(error):
            raise ConcurrentLoad(f"{folder}: version {after + 1} was published by another load") from error
        raise


class Load:
    """One load of a table: ``write`` the rows, then ``switch`` to them.  Nothing changes before the switch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.after = int((_versions(spark, folder) or ["0"])[-1])
        self.written: list[str] = []

    def write(self, rows: DataFrame) -> None:
        name = f"{DATA}/{uuid.uuid4().hex}"
        try:
            rows.write.parquet(f"{self.folder}/{name}")
        except Exception:
            store, path = _store(self.spark, self.folder)
            store.delete(path(name), True)
            raise
        self.written.append(name)

    def switch(self, keep: bool = False, empty: bool = False) -> None:
        """Publish the written rows, beside the present ones if ``keep``; ``empty`` publishes no rows."""
        names = [] if empty else list(self.written)
        if keep:
            present = data_folders(self.spark, self.folder)
            if present is None:
                present = [self.folder] if _holds_rows(self.spark, self.folder) else []
            names = [p.removeprefix(self.folder).lstrip("/") for p in present] + names
        publish(self.spark, self.folder, names, self.after)
        self.after += 1


def _holds_rows(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.parquet(folder)
        return True
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
