"""Streaming jobs over files landing in several arrivals, with a stop and a
restart in between, end in the same state as the batch queries."""

import os
import tempfile

import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_over
from wardstat.plans.reference_sql import reference_sql
from wardstat.sources.tables import load_table
from wardstat.streaming import jobs as streams

FEEDS = {"admissions": "created_date", "billing": "billing_id", "lab_results": "lab_result_id"}
PARTS = 4


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """The tables of the smallest scale split into four files each, in
    arrival order; re-sent copies and late rows fall into later files."""
    root = tempfile.mkdtemp(prefix="wardstat-landing-")
    first, second = f"{root}/first", f"{root}/all"
    for name, order in FEEDS.items():
        df = load_table(spark, sf0001, name).withColumn(
            "_part", F.ntile(PARTS).over(Window.orderBy(order, F.monotonically_increasing_id())))
        for i in range(1, PARTS + 1):
            part = df.filter(F.col("_part") == i).drop("_part").coalesce(1)
            for folder in ([first, second] if i <= PARTS // 2 else [second]):
                part.write.mode("overwrite").parquet(f"{folder}/{name}.parquet/part{i}")
    return root


def run_twice(spark, landing, job, *extra):
    """Run on the first half of the files, then restart on all of them with
    the same checkpoint and state; files are taken one per batch."""
    state = tempfile.mkdtemp(prefix="wardstat-stream-")
    first = f"{state}/src"
    shutil.copytree(f"{landing}/first", first)
    args = [f"{state}/{x}" for x in extra]
    job(spark, first, *args, max_files_per_trigger=1)
    for name in FEEDS:
        for part in sorted(os.listdir(f"{landing}/all/{name}.parquet")):
            dest = f"{first}/{name}.parquet/{part}"
            if not os.path.exists(dest):
                shutil.copytree(f"{landing}/all/{name}.parquet/{part}", dest)
    return job(spark, first, *args, max_files_per_trigger=1)


@pytest.fixture(scope="module")
def duck(sf0001):
    return duckdb_over(sf0001)


def test_ingest_is_exactly_once_across_restart(spark, landing, duck):
    out = run_twice(spark, landing, streams.ingest_admissions, "sink", "quarantine", "checkpoint")
    assert_same(out, duck, reference_sql("stream_ingest_admissions"))
