"""The landing stream over a folder the test fills with made-up archives."""

import os

from pyspark.sql import functions as F

from tarmac.plans.warehouse import Warehouse
from tarmac.queries import csv_tolerant_scan
from tarmac.session import new_run_dir
from tarmac.streaming.landing import delivered_files, ingested_records, landing_folder, rejected_files, start_landing_stream

from tests.helpers import bag, csv_text, make_zip, record


def _drop(folder, name, content, mtime):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(content)
    os.utime(path, (mtime, mtime))


def test_each_file_lands_once_across_restarts(spark):
    root = new_run_dir(spark, "stream-test")
    landing = f"{root}/landing"
    local = landing.removeprefix("file:")
    os.makedirs(local)
    good = make_zip([("m.csv", csv_text([record(i) for i in range(4)]))])
    _drop(local, "ontime_2023_5_1.zip", good, 1_600_000_000)
    _drop(local, "ontime_2023_6_2.zip", make_zip([("notes.txt", "x")]), 1_600_000_100)
    wh = Warehouse(spark, f"{root}/warehouse")
    checkpoint = f"{root}/checkpoint"

    start_landing_stream(landing_folder(spark, landing, 1), wh, checkpoint).awaitTermination()
    assert ingested_records(wh).count() == 4

    # Restart: the first files are not taken again; a copy under a new name is.
    _drop(local, "ontime_2023_5_3.zip", good, 1_600_000_200)
    start_landing_stream(landing_folder(spark, landing, 1), wh, checkpoint).awaitTermination()
    per_file = {r.path.rsplit("/", 1)[-1]: r["count"]
                for r in ingested_records(wh).groupBy("path").count().collect()}
    assert per_file == {"ontime_2023_5_1.zip": 4, "ontime_2023_5_3.zip": 4}
    rejected = {r.path.rsplit("/", 1)[-1]: r.reason for r in rejected_files(wh).collect()}
    assert rejected == {"ontime_2023_6_2.zip": "no_csv"}
    periods = {tuple(r) for r in ingested_records(wh).select("year", "month").distinct().collect()}
    assert periods == {(2023, 5)}
    assert ingested_records(wh).where(F.col("Distance") == 500.0).count() == 8
    assert wh.raw().count() == 8


def test_delivered_files_reach_the_raw_table(spark, sf001):
    wh = Warehouse(spark, new_run_dir(spark, "stream-test"))
    table = f"{sf001}/month_archives.parquet"
    for _ in range(2):  # the second run finds nothing new
        start_landing_stream(delivered_files(spark, table), wh, f"{wh.root}/checkpoint").awaitTermination()
    assert bag(ingested_records(wh).collect()) == bag(csv_tolerant_scan(spark, sf001).join(
        ingested_records(wh).select("path", "year", "month").distinct(), "path").collect())
    delivered = {r.path for r in spark.read.parquet(table).select("path").collect()}
    taken = {r.path for r in wh.loads().select("path").distinct().collect()}
    assert taken | {r.path for r in rejected_files(wh).where("reason is not null").collect()} == delivered


def test_a_growing_table_is_taken_in_bounded_batches(spark, sf001):
    root = new_run_dir(spark, "stream-test")
    archives = spark.read.parquet(f"{sf001}/month_archives.parquet")
    archives.repartition(3).write.parquet(f"{root}/arrivals.parquet")
    wh = Warehouse(spark, f"{root}/warehouse")
    query = start_landing_stream(delivered_files(spark, f"{root}/arrivals.parquet", 1), wh, f"{root}/checkpoint")
    query.awaitTermination()
    parts = len(spark.read.parquet(f"{root}/arrivals.parquet").inputFiles())
    assert parts > 1 and query.lastProgress["batchId"] >= parts - 1
    assert {r.path for r in wh.loads().select("path").distinct().collect()} == {
        r.path for r in csv_tolerant_scan(spark, sf001).select("path").distinct().collect()}
