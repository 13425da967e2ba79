"""Global numbering and ranking, checked against plain Python."""

from pyspark.sql import functions as F

from tarmac.operators.sequence import number_rows, rank_desc


def test_number_rows_follows_the_order_without_gaps(spark):
    rows = [(m, v, i) for i, (m, v) in enumerate(
        [(3, 1.0), (3, 5.0), (1, 2.0), (None, 9.0), (2, 2.0), (2, 2.0), (1, 7.0), (None, 1.0), (3, 5.0)])]
    df = spark.createDataFrame(rows, "m int, v double, id int")
    out = number_rows(df, [("m", True, True)], [F.col("v").desc()]).collect()
    positions = sorted(r.position for r in out)
    assert positions == list(range(1, len(rows) + 1))
    ordered = [(r.m, r.v) for r in sorted(out, key=lambda r: r.position)]
    expected = sorted(((m, v) for m, v, _ in rows),
                      key=lambda t: (t[0] is None, -(t[0] or 0), -t[1]))
    assert ordered == expected


def test_rank_desc_shares_ranks_on_ties(spark):
    values = [50.0, 70.0, 70.0, 10.0, None, 50.0, 90.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, pct double")
    got = {r.id: r.rank for r in rank_desc(df, "pct").collect()}
    known = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            assert got[i] == len(known) + 1
        else:
            assert got[i] == 1 + sum(1 for w in known if w > v)


def test_sorted_marts_number_every_row_in_order(spark, sf001):
    import datetime

    from tarmac import queries as q

    low = datetime.date.min
    for query, rate in ((q.sort_airlines, "on_time_pct"), (q.sort_airports, "delay_rate_pct")):
        rows = sorted(query(spark, sf001).collect(), key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        keys = [(r.flight_month is None, -(r.flight_month or low).toordinal(), -r[rate]) for r in rows]
        assert keys == sorted(keys)
    causes = sorted(q.sort_causes(spark, sf001).collect(), key=lambda r: r.position)
    months = [r.flight_month for r in causes]
    assert months == sorted(months, key=lambda m: (m is not None, m or low))
