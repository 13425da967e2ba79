"""Load periods of refresh runs and the load history read from task logs.

Runs, options and log messages below are made up for the tests.
"""

import datetime
from tarmac.schemas import DAG_RUNS_SCHEMA

UTC = datetime.timezone.utc


def runs(spark, rows):
    full = []
    for run_id, start, conf in rows:
        full.append((run_id, "refresh", "manual", start, start, conf, "success", start, start,
                     start + datetime.timedelta(hours=1)))
    return spark.createDataFrame(full, DAG_RUNS_SCHEMA)


def test_refresh_entry_point_uses_the_interval(spark, sf001):
    from tarmac.plans import refresh as rf
    from tarmac.plans.warehouse import Warehouse
    from tarmac.session import new_run_dir
    from tarmac.sources.tables import read_airports, read_carriers, read_table

    wh = Warehouse(spark, new_run_dir(spark, "interval"))
    wh.create_raw()
    archives = read_table(spark, sf001, "month_archives")
    start = datetime.datetime(2021, 9, 1, 6, tzinfo=UTC)
    try:
        rf.refresh_for_interval(wh, archives, 5, start, None, read_carriers(spark, sf001),
                                read_airports(spark, sf001), minimum=1)
    except rf.qc.QualityGateError:
        pass
    periods = {(r.year, r.month) for r in wh.raw().select("year", "month").distinct().collect()}
    assert periods == {(2021, 8)}
