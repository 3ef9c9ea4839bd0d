"""Built-in Spark expressions for the warehouse's rounding, ratio and time rules.

Everything here is a ``Column`` built from ``pyspark.sql.functions``, so it stays
inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC2 = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
OPEN_END = "9999-12-31 00:00:00"
EPOCH = "1970-01-01 00:00:00"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text (no time-zone shift)."""
    return F.lit(text).cast("timestamp_ntz")


def round_to(x, digits: int) -> Column:
    """Round a double to ``digits`` decimals by rounding ``x * 10^digits`` to a whole number.

    Halves of the scaled double go away from zero; this is how double-based SQL
    engines round, so results agree with them to the last digit.
    """
    scale = float(10 ** digits)
    return F.round(_c(x).cast("double") * scale, 0) / scale


def d2(x) -> Column:
    """Round a double to cents, halves away from zero, as decimal(10,2).

    Rounds ``x * 100`` to a whole number in doubles, then scales back, so the
    result follows the double value exactly as a double-based engine rounds it.
    """
    return round_to(x, 2).cast(DEC2)


def ratio_d2(num, den) -> Column:
    """``d2(num / den)`` in doubles; NULL when the denominator is zero or NULL."""
    den = _c(den).cast("double")
    return d2(_c(num).cast("double") / F.nullif(den, F.lit(0.0)))


def pct(num, den) -> Column:
    """``d2(num / den * 100)`` in doubles; NULL when the denominator is zero or NULL."""
    den = _c(den).cast("double")
    return d2(_c(num).cast("double") / F.nullif(den, F.lit(0.0)) * 100)


def mean_d2(x) -> Column:
    """Mean of a column (NULLs skipped) rounded by :func:`d2`.

    The mean is taken in doubles as ``sum / count`` of the exact sum, so decimal
    and integer inputs round the same way regardless of Spark's decimal average
    precision rules.
    """
    c = _c(x)
    return d2(F.sum(c).cast("double") / F.nullif(F.count(c), F.lit(0)).cast("double"))


def cents(x) -> Column:
    """A money amount stored as double, rounded to the nearest cent as :func:`d2` rounds."""
    return d2(x)


def norm(x) -> Column:
    """Lower-cased, trimmed text for category comparisons."""
    return F.lower(F.trim(_c(x)))


def _units_since_epoch(unit: str, ts) -> Column:
    return F.timestamp_diff(unit, ntz(EPOCH), _c(ts))


def minutes_crossed(start, end) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (both truncated to the minute)."""
    return _units_since_epoch("MINUTE", end) - _units_since_epoch("MINUTE", start)


def hours_crossed(start, end) -> Column:
    """Hour boundaries crossed: 10:59:59 to 11:00:01 is one hour."""
    return _units_since_epoch("HOUR", end) - _units_since_epoch("HOUR", start)


def calendar_days(start, end) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``, as bigint."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start))).cast("bigint")


def whole_seconds(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def hour_bucket(ts) -> Column:
    """Whole hours since 1970 of a time: a bucket that never decreases as time does."""
    return _units_since_epoch("HOUR", ts)


def hour_slot(ts) -> Column:
    """The hour of ``ts`` as ``HH:00`` text; NULL for a NULL time."""
    return F.concat(F.lpad(F.hour(_c(ts)).cast("string"), 2, "0"), F.lit(":00"))


def month_start(ts) -> Column:
    """First day of the month of ``ts`` as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))
