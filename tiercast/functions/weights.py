"""Recency and booking weights of a history row, held as exact integers.

The weights the recommender ranks by are

    w0 = (year - 2012) + dayofyear / 365          recency
    w1 = w0^3 * (6 + 19 * is_booking)              recency, bookings count 25/6 of a click
    w2 = 2 + 8 * is_booking                        booking only
    m  = (year - 2012) * 12 + month                month recency (rule recommender)
    m3 = m^3 * (6 + 19 * is_booking)

Summing doubles in shuffle order makes equal totals differ in the last bit, so ranks would
flicker between runs. Multiplying by a constant keeps the order, so each weight is kept as
an integer: W0 = 365*w0, W1 = 365^3*w1. Every per-row value fits a BIGINT; sums over huge
groups may not, so W1 is summed in two 20-bit halves (see `exact_sum_parts`) and recombined
as DECIMAL(38,0). Scores are reported as doubles after dividing by the scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_YEAR = 2012
DAYS = 365
SPLIT_BITS = 20


def w0_scaled(ts: Column | str = "date_time") -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ((F.year(ts) - BASE_YEAR) * DAYS + F.dayofyear(ts)).cast("bigint")


def w0(ts: Column | str = "date_time") -> Column:
    """w0 as a double, for features and display."""
    return w0_scaled(ts) / F.lit(float(DAYS))


def booking_factor(booking: Column | str = "is_booking", click: int = 6, extra: int = 19) -> Column:
    booking = F.col(booking) if isinstance(booking, str) else booking
    return (F.lit(click) + F.lit(extra) * booking).cast("bigint")


def w1_scaled(ts: Column | str = "date_time", booking: Column | str = "is_booking") -> Column:
    w = w0_scaled(ts)
    return w * w * w * booking_factor(booking)


def w2(booking: Column | str = "is_booking") -> Column:
    return booking_factor(booking, 2, 8)


def month_weight(ts: Column | str = "date_time") -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ((F.year(ts) - BASE_YEAR) * 12 + F.month(ts)).cast("bigint")


def month_weight_booking(ts: Column | str = "date_time", booking: Column | str = "is_booking") -> Column:
    m = month_weight(ts)
    return m * m * m * booking_factor(booking)


def month_weight_from_start(ts: Column | str = "date_time") -> Column:
    """Months since January 2013, the first month of the log."""
    return month_weight(ts) - 13


def month_square_booking(ts: Column | str = "date_time", booking: Column | str = "is_booking") -> Column:
    m = month_weight_from_start(ts)
    return m * m * booking_factor(booking, 30, 176)


def discounted(booking: Column | str = "is_booking", click_share_per_mille: int = 150) -> Column:
    """1 for a booking, click_share/1000 for a click, scaled by 1000."""
    booking = F.col(booking) if isinstance(booking, str) else booking
    return F.when(booking == 1, F.lit(1000)).otherwise(F.lit(click_share_per_mille)).cast("bigint")


@dataclass(frozen=True)
class Weight:
    """A per-row integer weight, its scale (score = sum / scale) and whether sums may
    outgrow a BIGINT (then it is summed in two halves)."""

    name: str
    scale: int
    big: bool = False

    def expr(self) -> Column:
        return WEIGHT_EXPRS[self.name]()


WEIGHT_EXPRS = {
    "w0": lambda: w0_scaled(),
    "w1": lambda: w1_scaled(),
    "w2": lambda: w2(),
    "m": lambda: month_weight(),
    "m3": lambda: month_weight_booking(),
    "q": lambda: month_weight_from_start(),
    "q2": lambda: month_square_booking(),
    "b556": lambda: booking_factor("is_booking", 300, 556),
    "rows": lambda: F.lit(1).cast("bigint"),
    "bookings": lambda: F.col("is_booking").cast("bigint"),
    "disc150": lambda: discounted(click_share_per_mille=150),
    "disc167": lambda: discounted(click_share_per_mille=167),
}

WEIGHTS = {
    "w0": Weight("w0", DAYS),
    "w1": Weight("w1", DAYS ** 3, big=True),
    "w2": Weight("w2", 1),
    "m": Weight("m", 1),
    "m3": Weight("m3", 1),
    "q": Weight("q", 1),
    "q2": Weight("q2", 10),
    "b556": Weight("b556", 100),
    "rows": Weight("rows", 1),
    "bookings": Weight("bookings", 1),
    "disc150": Weight("disc150", 1000),
    "disc167": Weight("disc167", 1000),
}

# Three ways to weigh the history: by day, by month, and by the square of the months since
# the log began. Each gives the recency, recency-booking and booking weights of the lookups.
FORMULAS = {
    "day": {w: WEIGHTS[w] for w in ("w0", "w1", "w2")},
    "month": {"w0": WEIGHTS["m"], "w1": WEIGHTS["m3"], "w2": WEIGHTS["w2"]},
    "month_square": {"w0": WEIGHTS["q"], "w1": WEIGHTS["q2"], "w2": WEIGHTS["b556"]},
}


def exact_sum_parts(value: Column, name: str) -> list[Column]:
    """Aggregates whose recombination (`exact_sum_total`) is the exact sum of `value`.

    The high and low 20-bit halves are summed as BIGINTs, which keeps the hot aggregation in
    fast primitive arithmetic and cannot overflow below 2^43 rows per group.
    """
    return [F.sum(F.shiftright(value, SPLIT_BITS)).alias(f"{name}__hi"),
            F.sum(value.bitwiseAND(F.lit((1 << SPLIT_BITS) - 1))).alias(f"{name}__lo")]


def exact_sum_total(name: str) -> Column:
    hi = F.col(f"{name}__hi").cast("decimal(38,0)")
    lo = F.col(f"{name}__lo").cast("decimal(38,0)")
    return (hi * F.lit(1 << SPLIT_BITS).cast("decimal(38,0)") + lo).cast("decimal(38,0)")
