"""Building blocks of the streaming jobs.

Sources are folders (or single files) of Parquet read with the declared
schema.  Sinks are batch logs: every micro-batch writes its rows to
``<log>/batch_id=<n>`` in overwrite mode, so replaying a batch after a
failure rewrites the same folder instead of appending twice; together with
the query checkpoint this gives exactly-once results.  A log of updated
aggregates is read back as the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.sources.schemas import SCHEMAS
from wardstat.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<folder>/<name>.parquet`` as a stream of files in arrival
    order, with its declared schema.  The location may be a landing folder
    of files or a single file."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        # Landing folders may nest files by arrival (one subfolder per drop).
        return reader.option("recursiveFileLookup", "true").parquet(path)
    # A single file: a one-file glob keeps the file source happy.
    return reader.option("basePath", folder).parquet(path[:-1] + "[" + path[-1] + "]")


class BatchLog:
    """Rows written once per micro-batch under ``<path>/batch_id=<n>``."""

    def __init__(self, path: str, schema: T.StructType | None = None):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def writer(self):
        """A ``foreachBatch`` function writing each batch to the log."""
        def write_batch(df: DataFrame, batch_id: int) -> None:
            self.write(df, batch_id)
        return write_batch

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows one batch wrote, read back from the log."""
        return spark.read.parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """All logged rows (with batch_id), optionally of batches before one."""
        if not _is_dir(spark, self.path):
            return None
        df = spark.read.parquet(self.path)
        if before is not None:
            df = df.filter(F.col("batch_id") < before)
        return df


def latest_by_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for every key of an update log."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    picked = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("r"))
    return picked.select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])


def run_available(query_builder, checkpoint: str, name: str):
    """Start a stream that processes every available file and stops, then
    wait for it.  A later run with the same checkpoint resumes after the
    last committed batch."""
    query = query_builder.option("checkpointLocation", f"{checkpoint}/{name}") \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return query
