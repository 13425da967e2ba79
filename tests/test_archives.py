"""Archive unpacking and validation on archives the tests build.

All flight records below are made up for the tests.
"""

import collections
import datetime
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from tarmac.plans.refresh import unpack_delivery
from tarmac.plans.warehouse import Warehouse
from tarmac.schemas import ARCHIVES_SCHEMA, REQUIRED_COLUMNS
from tarmac.session import new_run_dir

from tests.helpers import HEADER, csv_text, make_zip, record

@pytest.fixture(scope="module")
def delivery(spark):
    good = [record(i) for i in range(5)]
    odd_rows = [record(0, OriginCityName="Alpha\nCity, ST"), record(1)[:-10], record(2) + ["surplus"],
                record(3, Reporting_Airline=" QK\t")]
    files = [
        ("ontime_2023_5_1.zip", make_zip([("readme.html", "<p>x</p>"), ("ontime_2023_05.csv", csv_text(good)),
                                          ("second.csv", csv_text(good[:1]))])),
        ("ontime_2023_5_2.zip", make_zip([("a.csv", csv_text(odd_rows, newline="\r\n"))])),
        ("ontime_2023_6_3.zip", make_zip([("layout.txt", "nothing")])),
        ("ontime_2023_6_4.zip", make_zip([("m.csv", csv_text(good))])[:40]),
        ("ontime_2023_6_5.zip", b""),
        ("ontime_2023_7_6.zip", make_zip([("m.csv", csv_text([r[:-4] + r[-2:] for r in good],
                                                            header=HEADER[:-4] + HEADER[-2:]))])),
        ("ontime_2023_8_7.zip", make_zip([("m.csv", csv_text([record(0, DepDelay="N/A")] + good))])),
        ("ontime_2023_9_8.zip", make_zip([("m.csv", "\ufeff" + csv_text([r[2:-2] for r in good],
                                                                        header=REQUIRED_COLUMNS))])),
        ("ontime_2023_10_9.zip", make_zip([("m.csv", csv_text([record(0, CRSDepTime="1e30")] + good))])),
    ]
    when = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(f"file:/landing/{n}", when, len(c), c) for n, c in files], ARCHIVES_SCHEMA)
    wh = Warehouse(spark, new_run_dir(spark, "archive-test"))
    return unpack_delivery(wh, df, minimum=3)


def test_statuses(delivery):
    got = {r.path.rsplit("/", 1)[-1]: (r.status, r.records) for r in delivery.report.collect()}
    assert got == {
        "ontime_2023_5_1.zip": ("loaded", 5),
        "ontime_2023_5_2.zip": ("loaded", 4),
        "ontime_2023_6_3.zip": ("no_csv", None),
        "ontime_2023_6_4.zip": ("unreadable", None),
        "ontime_2023_6_5.zip": ("unreadable", None),
        "ontime_2023_7_6.zip": ("missing_columns", 5),
        "ontime_2023_8_7.zip": ("bad_value", 6),
        "ontime_2023_9_8.zip": ("loaded", 5),
        "ontime_2023_10_9.zip": ("bad_value", 6),
    }


def test_first_csv_member_and_missing_columns(delivery):
    got = {r.path.rsplit("/", 1)[-1]: (r.csv_member, r.missing) for r in delivery.report.collect()}
    assert got["ontime_2023_5_1.zip"] == ("ontime_2023_05.csv", [])
    assert got["ontime_2023_7_6.zip"] == ("m.csv", ["AirTime", "Distance"])


def test_tolerant_parsing(delivery):
    rows = (delivery.usable_records().where(F.col("path").endswith("_2.zip"))
            .orderBy("record_no").collect())
    assert rows[0].OriginCityName == "Alpha\nCity, ST"
    assert rows[1].Distance is None and rows[1].Origin == "AAA"
    assert rows[2].Distance == 500.0
    assert rows[3].Reporting_Airline == " QK\t"
    first = delivery.usable_records().where(F.col("path").endswith("_1.zip")).orderBy("record_no").first()
    assert (first.CRSDepTime, first.DepDelay, first.ArrDelay, first.CancellationCode) == (905, 5.0, -3.0, None)
    assert first.FlightDate == datetime.date(2023, 5, 1)


def _python_parse(content):
    """Record count and raw text rows of an archive's first CSV member, parsed
    with the standard library alone (None when there is no readable member)."""
    import csv

    try:
        zf = zipfile.ZipFile(io.BytesIO(content or b""))
        member = next((i for i in zf.infolist() if i.filename.endswith(".csv")), None)
        if member is None:
            return None
        text = zf.read(member).decode("utf-8", errors="replace")
    except (zipfile.BadZipFile, OSError, ValueError):
        return None
    rows = list(csv.reader(io.StringIO(text, newline="")))
    header, data = rows[0], [r for r in rows[1:] if r]
    return header, data


def test_matches_a_plain_python_parse(spark, sf001):
    import pyarrow.parquet as pq

    from tarmac.sources.tables import read_table

    listing = pq.read_table(f"{sf001}/month_archives.parquet").to_pylist()
    archives = read_table(spark, sf001, "month_archives")
    wh = Warehouse(spark, new_run_dir(spark, "archive-brute"))
    d = unpack_delivery(wh, archives)
    report = {r.path: r for r in d.report.collect()}
    texts = ["Reporting_Airline", "Tail_Number", "OriginCityName", "DestCityName", "CancellationCode"]
    for item in listing:
        parsed = _python_parse(item["content"])
        got = report[item["path"]]
        if parsed is None:
            assert got.records is None
            continue
        header, data = parsed
        zf = zipfile.ZipFile(io.BytesIO(item["content"]))
        member = next(i for i in zf.infolist() if i.filename.endswith(".csv"))
        assert (got.zip_status, got.csv_member, got.csv_bytes) == ("ok", member.filename, member.file_size)
        assert got.records == len(data)
        missing = [c for c in REQUIRED_COLUMNS if c not in header]
        assert got.missing == missing
        if not got.usable:
            continue
        pos = {c: header.index(c) for c in texts}
        expected = collections.Counter(
            tuple((r[pos[c]] or None) if pos[c] < len(r) else None for c in texts) for r in data)
        rows = d.usable_records().where(F.col("path") == item["path"]).select(*texts).collect()
        assert collections.Counter(tuple(r) for r in rows) == expected
