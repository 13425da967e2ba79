"""Stored tables outlive a session and its failures; emptied periods and damaged files are handled."""

import datetime
import io
import os
import time
import zipfile

import pytest

from pyspark.sql import functions as F
from tests.helpers import csv_text, make_zip, record
from tarmac.plans import refresh as rf
from tarmac.plans.warehouse import Conflict, Warehouse
from tarmac.schemas import ARCHIVES_SCHEMA


def _archives(spark, contents):
    at = datetime.datetime(2023, 6, 1)
    return spark.createDataFrame([(path, at, len(c), c) for path, c in contents.items()], ARCHIVES_SCHEMA)


def test_tables_are_found_by_a_later_session(spark, tmp_path):
    df = spark.sql("SELECT DATE'2023-05-01' AS flight_month, 'x' AS v UNION ALL SELECT NULL, 'y'")
    Warehouse(spark, str(tmp_path)).replace_table("marts", df.limit(0), "flight_month")
    Warehouse(spark, str(tmp_path)).replace_table("marts", df, "flight_month")
    later = Warehouse(spark.newSession(), str(tmp_path)).table("marts")
    assert later.dtypes == df.dtypes and sorted(r.v for r in later.collect()) == ["x", "y"]


def test_a_file_without_records_empties_its_period(spark, tmp_path):
    full, none = "/in/ontime_2023_5_1.zip", "/in/ontime_2023_5_2.zip"
    files = _archives(spark, {full: make_zip([("a.csv", csv_text([record(1), record(2)]))]), none: make_zip([("a.csv", csv_text([]))])})
    wh = Warehouse(spark, str(tmp_path))
    wh.create_raw()
    rf.raw_append(wh, files.where(F.col("path") == full))
    assert wh.raw().count() == 2 and rf.lake_partitioned_write(wh, files.where(F.col("path") == full)).first()["rows"] == 2
    assert rf.raw_month_replace(wh, files, none).count() == 0
    assert spark.read.parquet(wh.lake_path).count() == 0


def test_given_flights_stay_in_place(spark, sf001, tmp_path):
    given = f"{sf001}/ontime_rows.parquet"
    wh = Warehouse(spark, str(tmp_path), given)
    before = wh.raw().count()
    assert before == spark.read.parquet(given).count()
    rf.staging_view(wh, "staged_live")
    staged = spark.table("staged_live").count()
    period = wh.raw().select("year", "month").orderBy("year", "month").first()
    lost = wh.raw().where((F.col("year") == period.year) & (F.col("month") == period.month)).count()
    name = f"/in/ontime_{period.year}_{period.month}_1.zip"
    files = _archives(spark, {name: make_zip([("a.csv", csv_text([record(1), record(2)]))])})
    assert rf.raw_month_replace(wh, files, name).count() == before - lost + 2
    assert 0 < spark.table("staged_live").count() < staged
    assert spark.table("staged_live").where("carrier_code = 'QK'").count() >= 2


def _files_in(folders):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for folder in folders for d, _, names in os.walk(folder) for f in names}


def _mart(spark, rows):
    return spark.createDataFrame([(d and datetime.date(2023, d, 1), v) for d, v in rows], "flight_month date, v string")


def test_months_of_a_table_are_replaced_alone(spark, tmp_path):
    wh, other = Warehouse(spark, str(tmp_path)), Warehouse(spark, str(tmp_path))
    wh.replace_tables({"m": _mart(spark, [(1, "a"), (2, "b"), (None, "c")]), "n": _mart(spark, [(1, "x")])}, "flight_month")
    before, base = _files_in(wh.folders("m")), wh.state()
    may, none = datetime.date(2023, 2, 1), None
    wh.replace_tables({"m": _mart(spark, [(2, "B"), (2, "BB")])}, "flight_month", {"m": [may]}, base)
    # Another upsert from the same state touches other months, and one the same month.
    other.replace_tables({"m": _mart(spark, [])}, "flight_month", {"m": [none]}, base)
    with pytest.raises(Conflict):
        other.replace_tables({"m": _mart(spark, [(2, "late")])}, "flight_month", {"m": [may]}, base)
    with pytest.raises(Conflict):
        other.replace_tables({"m": _mart(spark, [(2, "late")])}, "flight_month", base=base)
    assert sorted(r.v for r in wh.table("m").collect()) == ["B", "BB", "a"] and wh.rows("m") == 3 and wh.nulls("m") == {"flight_month": 0, "v": 0}
    assert before.items() <= _files_in(wh.folders("m")).items()
    assert sorted(r.v for r in wh.table("m", base).collect()) == ["a", "b", "c"] and wh.rows("n") == 1
    wh.replace_tables({"m": _mart(spark, [(1, "A")])}, "flight_month", {"m": [datetime.date(2023, 1, 1)]})
    assert not before.keys() & _files_in(wh.folders("m")).keys()


def test_a_replacement_stopped_midway_leaves_the_old_rows(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    files = _archives(spark, {f"/in/ontime_2023_{m}_1.zip": make_zip([("a.csv", csv_text([record(m)] * m))]) for m in (4, 5)})
    rf.raw_append(wh, files)

    def stop(change):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(wh._commits, "commit", stop)
        wh.replace_raw_period(wh.loads().where("month = 5").limit(1), 2023, 5)
    assert {r.month: r["count"] for r in wh.raw().groupBy("month").count().collect()} == {4: 4, 5: 5}
    wh.replace_raw_period(wh.loads().where("month = 5").limit(1), 2023, 5)
    assert {r.month: r["count"] for r in wh.raw().groupBy("month").count().collect()} == {4: 4, 5: 1}


def test_unused_folders(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.replace_table("m", _mart(spark, [(1, "a")]), "flight_month")
    old = wh.folders("m")
    staged = wh.materialize(_mart(spark, [(1, "a")]), "x")
    time.sleep(1.5)
    wh.replace_table("m", _mart(spark, [(1, "b")]), "flight_month")
    assert wh.unused_folders(3600) == []
    assert wh.unused_folders(1)[1:] == [] and "/stage/x-" in wh.unused_folders(1)[0]  # the old rows were still in force then
    time.sleep(1.5)
    assert old[0] in wh.unused_folders(1) and not set(wh.folders("m")) & set(wh.unused_folders(0))
    assert staged.count() == 1
    wh.drop_staged()
    assert not [f for f in os.listdir(f"{tmp_path}/stage") if not f.endswith(".crc")]
