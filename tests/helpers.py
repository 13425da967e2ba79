"""Small builders shared by the tests."""

from __future__ import annotations

import collections
import datetime
import io
import zipfile

from tarmac.schemas import RAW_COLUMNS, RAW_SCHEMA, REQUIRED_COLUMNS


def raw_row(**values):
    """A raw flight row with every column NULL except those given."""
    return tuple(values.get(c) for c in RAW_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame([raw_row(**r) for r in rows], RAW_SCHEMA)


def flight(date, carrier, number, origin, dep_delay, cancelled=0.0, diverted=0.0, causes=None,
           year=None, month=None, **extra):
    """A raw flight with the fields the marts read (destination A1, 09:00)."""
    d = datetime.date.fromisoformat(date)
    row = dict(FlightDate=d, Reporting_Airline=carrier, Flight_Number_Reporting_Airline=number,
               Origin=origin, OriginCityName=f"City {origin}", OriginState="S1", Dest="A1",
               DestCityName="City A1", DestState="S1", CRSDepTime=900, DepDelay=dep_delay,
               Cancelled=cancelled, Diverted=diverted,
               year=year or d.year, month=month or d.month)
    if causes is not None:
        (row["CarrierDelay"], row["WeatherDelay"], row["NASDelay"], row["SecurityDelay"],
         row["LateAircraftDelay"]) = causes
    row.update(extra)
    return row


def bag(rows):
    """Order-insensitive multiset of rows with floats rounded."""
    def norm(v):
        return round(v, 9) + 0.0 if isinstance(v, float) else v
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


# Archive builders.  The flight records they make are invented for the tests.

HEADER = ["Year", "Month"] + REQUIRED_COLUMNS + ["Extra", ""]


def line(values):
    out = []
    for v in values:
        v = "" if v is None else str(v)
        out.append('"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\n') else v)
    return ",".join(out)


def record(i, **over):
    base = {c: "" for c in REQUIRED_COLUMNS}
    base.update(FlightDate="2023-05-%02d" % (1 + i % 28), Reporting_Airline="QK", Tail_Number="N1",
                Flight_Number_Reporting_Airline=str(100 + i), Origin="AAA", OriginCityName="Alpha, ST",
                OriginState="ST", Dest="BBB", DestCityName="Beta, ST", DestState="ST",
                CRSDepTime="0905", DepTime="0910", DepDelay="5.00", DepDelayMinutes="5.00",
                CRSArrTime="1100", ArrTime="1105", ArrDelay="-3.00", ArrDelayMinutes="0.00",
                Cancelled="0.00", CancellationCode="", Diverted="0.00", AirTime="100.00", Distance="500.00")
    base.update(over)
    return ["2023", "5"] + [base[c] for c in REQUIRED_COLUMNS] + ["x", ""]


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members:
            zf.writestr(name, text)
    return buf.getvalue()


def csv_text(rows, header=HEADER, newline="\n"):
    return newline.join([line(header)] + [line(r) if isinstance(r, list) else r for r in rows]) + newline
