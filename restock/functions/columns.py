"""Column expressions shared by the operators: date parsing, calendars, exact rounding.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType

# A date text counts when it starts with a YYYY-MM-DD date, alone or followed by a
# blank or 'T' and a time of day.
DATE_TEXT_PATTERN = r"^(\d{4}-\d{2}-\d{2})([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$"


def parse_date_text(col: Column | str) -> Column:
    """Parse order-export date text to a date; junk, impossible dates and NULL give NULL."""
    head = F.regexp_extract(F.col(col) if isinstance(col, str) else col, DATE_TEXT_PATTERN, 1)
    # The pattern already fixed the YYYY-MM-DD layout, so a plain cast parses it;
    # impossible dates such as 2023-02-30 and the empty text cast to NULL.
    return head.try_cast(DateType())


def week_start(date_col: Column) -> Column:
    """Monday on or before the date (a date, not a timestamp)."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date_col, "month")


def monday_week_number(date_col: Column) -> Column:
    """Week of the year counted by Mondays: days before the first Monday are week 0."""
    return F.floor((F.dayofyear(date_col) + 6 - F.weekday(date_col)) / 7).cast("int")


def iso_year(date_col: Column) -> Column:
    """ISO-8601 year: the calendar year of the Thursday of the date's week."""
    return F.year(F.date_add(date_col, 3 - F.weekday(date_col)))


def round_half_away(value: Column, digits: int) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(value, digits)


def exact_ratio(num: Column, den: Column, num_scale: int) -> Column:
    """num / den as a decimal with enough digits for an exact later rounding.

    ``num`` is a decimal (or integer) sum with ``num_scale`` digits after the point
    and ``den`` a count. Casting to decimal(22, s) / decimal(15, 0) makes Spark keep
    s + 16 fractional digits, far more than any ratio of counts below 10^15 needs to
    decide a rounding tie correctly. A zero denominator gives NULL.
    """
    n = num.cast(DecimalType(22, num_scale))
    d = F.nullif(den, F.lit(0)).cast(DecimalType(15, 0))
    return n / d


def ratio_rounded(num: Column, den: Column, digits: int, num_scale: int = 0) -> Column:
    """Round num / den half away from zero from the exact value, as a double."""
    return F.round(exact_ratio(num, den, num_scale), digits).cast(DoubleType())


def pct_ratio_rounded(num: Column, den: Column, digits: int, num_scale: int = 0) -> Column:
    """100 * num / den rounded half away from zero from the exact value, as a double."""
    return ratio_rounded(num * F.lit(100), den, digits, num_scale)


def half_even(value: Column, digits: int) -> Column:
    """Round a double half to even, as a planner's spreadsheet would."""
    return F.bround(value, digits)


def normal_upper_tail(z: Column) -> Column:
    """1 - Phi(z) for the standard normal distribution, within 7.5e-8.

    Abramowitz and Stegun 26.2.17, applied to |z| and mirrored for negative z.
    """
    a = F.abs(z)
    t = 1.0 / (1.0 + 0.2316419 * a)
    poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    density = F.exp(-a * a / 2.0) / math.sqrt(2.0 * math.pi)
    tail = density * poly
    return F.when(z >= 0, tail).otherwise(1.0 - tail)


def decimal_ratio_rounded(num: Column, den: Column, digits: int, num_scale: int = 0, den_scale: int = 0) -> Column:
    """Round num / den half away from zero from the exact value, for two decimal sums.

    Both sides are cast to decimal(20, s); Spark then keeps 18 fraction digits,
    enough to decide ties for sums below 10^18. A zero denominator gives NULL.
    """
    n = num.cast(DecimalType(20, num_scale))
    d = F.nullif(den, F.lit(0)).cast(DecimalType(20, den_scale))
    return F.round(n / d, digits).cast(DoubleType())
