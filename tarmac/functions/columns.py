"""Scalar rules of the pipeline as ``Column`` expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schemas import DELAY_BANDS, DELAY_OVERFLOW_BAND, DELAY_THRESHOLD_MIN

# Characters stripped from both ends of codes and names: space, tab, line
# feed, carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip white space (not only blanks) from both ends; case and inner text kept."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def null_if_empty(c) -> Column:
    """NULL when the value is the empty string."""
    return F.nullif(_col(c), F.lit(""))


def number_text(c) -> Column:
    """A whole number as plain decimal text ('5865'); NULL stays NULL."""
    return _col(c).cast("long").cast("string")


def hhmm_whole(c) -> Column:
    """An HHMM clock field as a whole number, rounding a fraction half away from zero."""
    return F.round(_col(c).cast("double"), 0).cast("long")


def cancelled_flag(c) -> Column:
    """True only when the raw value is 1; NULL and anything else give false."""
    return _col(c).eqNullSafe(F.lit(1.0))


def kept_not_diverted(c) -> Column:
    """Staging keeps a row whose Diverted value is 0 or NULL."""
    c = _col(c)
    return c.isNull() | (c == F.lit(0.0))


def delayed_flag(c, threshold: float = DELAY_THRESHOLD_MIN) -> Column:
    """Departure delay strictly above the threshold; NULL counts as not delayed."""
    return F.coalesce(_col(c) > F.lit(float(threshold)), F.lit(False))


def delay_category(c) -> Column:
    """Delay band label; bounds are inclusive and NULL is on time."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(DELAY_BANDS[0][1]))
    for bound, label in DELAY_BANDS:
        expr = expr.when(c <= F.lit(float(bound)), F.lit(label))
    return expr.otherwise(F.lit(DELAY_OVERFLOW_BAND))


def month_trunc(c) -> Column:
    """First day of the month, still a date (not a timestamp)."""
    return F.trunc(_col(c), "month")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def round_half_away(c, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero, never -0.0.

    The value is scaled by 10^digits as a double, rounded to a whole number
    (Spark's ``round`` is HALF_UP, i.e. away from zero) and scaled back.
    """
    scale = float(10 ** digits)
    rounded = F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)
    return F.when(rounded == F.lit(0.0), F.lit(0.0)).otherwise(rounded)


def pct(part, whole) -> Column:
    """part / whole * 100 as a double; NULL when whole is 0 or NULL."""
    part, whole = _col(part), _col(whole)
    return F.when(whole != F.lit(0), part / whole * F.lit(100.0))


def sum_or_null(c) -> Column:
    """Sum skipping NULLs; NULL (never 0) when every value is NULL."""
    return F.sum(_col(c))


def greatest_strict(*cols) -> Column:
    """Largest argument, but NULL as soon as any argument is NULL."""
    cs = [_col(c) for c in cols]
    all_known = reduce(lambda a, b: a & b, [c.isNotNull() for c in cs])
    return F.when(all_known, F.greatest(*cs))


def dominant_cause(late, carrier, weather, nas) -> Column:
    """Label of the largest of four cause sums under the strict NULL rule.

    A cause wins only when it and every cause after it in the order
    late aircraft, carrier, weather, NAS are known and it is at least each of
    them; ties therefore go to the earlier cause and a NULL anywhere before
    NAS hands the decision down the chain.  Security is not considered.
    """
    L, C, W, N = (_col(x) for x in (late, carrier, weather, nas))

    def known(*xs):
        return reduce(lambda a, b: a & b, [x.isNotNull() for x in xs])

    return (
        F.when(known(L, C, W, N) & (L >= C) & (L >= W) & (L >= N), F.lit("Late aircraft"))
        .when(known(C, W, N) & (C >= W) & (C >= N), F.lit("Carrier"))
        .when(known(W, N) & (W >= N), F.lit("Weather"))
        .otherwise(F.lit("NAS / ATC"))
    )


def partition_path(year, month) -> Column:
    """Lake folder of a load period: 'year=2023/month=05'."""
    return F.format_string("year=%04d/month=%02d", _col(year), _col(month))


# First whole number in free text: digits with optional thousands commas.
WHOLE_NUMBER_PATTERN = r"(\d{1,3}(?:,\d{3})+(?!\d)|\d+)"


def whole_number_in_text(c) -> Column:
    """First whole number in a message ('appended 1,204 rows' gives 1204)."""
    found = F.regexp_extract(_col(c), WHOLE_NUMBER_PATTERN, 1)
    return F.when(found != F.lit(""), F.regexp_replace(found, ",", "").cast("long"))
