"""Date parts and stay features of a search.

Stay dates arrive as text and are often dirty (`2015-02-30`, `20150611`, a leading space);
`parse_stay_date` accepts only a real calendar date in yyyy-MM-dd after trimming, else null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_stay_date(text: Column | str) -> Column:
    """A DATE when the trimmed text is exactly yyyy-MM-dd and a real calendar date."""
    t = F.trim(_c(text))
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), t.try_cast("date"))


def two_digit_year(ts: Column | str = "date_time") -> Column:
    return (F.year(_c(ts)) % 100).cast("int")


def month0(ts: Column | str = "date_time") -> Column:
    return (F.month(_c(ts)) - 1).cast("int")


def year_fraction(ts: Column | str = "date_time") -> Column:
    return F.dayofyear(_c(ts)) / F.lit(365.0)


def date_unit(ts: Column | str = "date_time") -> Column:
    """(dayofyear/365 + year - 2013) / 3: the search time on a three-year scale."""
    return (year_fraction(ts) + (F.year(_c(ts)) - 2013)) / F.lit(3.0)


def nights(ci: Column, co: Column) -> Column:
    """Calendar days from check-in to check-out (negative and zero kept)."""
    return F.datediff(co, ci)


def lead_days(ts: Column | str, ci: Column) -> Column:
    return F.datediff(ci, F.to_date(_c(ts)))


def weekday_share(ci: Column, n: Column) -> Column:
    """Share of Sunday-to-Wednesday days among stay days 0..n inclusive, divided by n.

    With weekday d0 of check-in (Sunday = 0) the count of i in [0, n] with (d0 + i) % 7 < 4
    is 4 per full week plus the part of the last partial week: closed form, no arrays.
    Null when n <= 0 or a date is missing.
    """
    d0 = (F.dayofweek(ci) - 1).cast("int")          # Spark: Sunday = 1
    total = n + 1                                   # days 0..n inclusive
    full = F.floor(total / 7).cast("int")
    rest = (total % 7).cast("int")
    # days i in [0, rest) with (d0 + i) % 7 < 4; count over the window [d0, d0 + rest)
    first = F.least(F.greatest(F.lit(4) - d0, F.lit(0)), rest)       # days before wrap < 4
    wrap = F.greatest(d0 + rest - F.lit(7), F.lit(0))                # days after wrapping to 0
    counted = full * 4 + first + F.least(wrap, F.lit(4))
    return F.when(n > 0, counted / n.cast("double"))


def kid_fraction(children: Column | str = "srch_children_cnt", adults: Column | str = "srch_adults_cnt") -> Column:
    c, a = _c(children), _c(adults)
    return F.try_divide(c.cast("double"), (c + a).cast("double"))
