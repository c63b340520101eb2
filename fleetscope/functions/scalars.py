"""Scalar column helpers shared by the operators.

All helpers return JVM-side Column expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: str | _dt.datetime | Column) -> Column:
    """A timestamp literal (strings are read in the session zone, which jobs pin to UTC)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


def to_minute(c: ColumnOrName) -> Column:
    """Cut a timestamp to the minute (the grain of I/O collection stamps)."""
    return F.date_trunc("minute", _col(c))


def to_hour(c: ColumnOrName) -> Column:
    return F.date_trunc("hour", _col(c))


def utc_day(c: ColumnOrName) -> Column:
    return F.to_date(_col(c))


def half_away_ratio(num: ColumnOrName, den: ColumnOrName, scale: int, precision: int = 20) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as decimal.

    Exact integer arithmetic on longs: sign * ((2*|num|*10^scale + |den|) div (2*|den|)).
    NULL when an operand is NULL or ``den`` is 0.
    """
    n, d = _col(num).cast("long"), F.nullif(_col(den).cast("long"), F.lit(0).cast("long"))
    factor = 10 ** scale
    sign = (F.signum(n) * F.signum(d)).cast("decimal(38,0)")
    twice = (F.abs(n).cast("decimal(38,0)") * (2 * factor) + F.abs(d)).cast("decimal(38,0)")
    # div keeps whole numbers; a decimal quotient would be rounded before it is cut
    magnitude = F.call_function("div", twice, (F.abs(d).cast("decimal(38,0)") * 2).cast("decimal(38,0)")).cast("decimal(38,0)")
    scaled = (sign * magnitude).cast("decimal(38,0)") / F.lit(factor).cast("decimal(38,0)")
    return scaled.cast(f"decimal({precision},{scale})")


def kb_to_mb(c: ColumnOrName, precision: int = 20) -> Column:
    """Kilobytes to megabytes, two decimals, half away from zero."""
    return half_away_ratio(c, F.lit(1024), 2, precision)


def pages_to_mb(c: ColumnOrName, precision: int = 20) -> Column:
    """8 KB pages to megabytes, two decimals, half away from zero."""
    return half_away_ratio(c, F.lit(128), 2, precision)


def int_div_or_zero(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Integer division truncating toward zero; 0 when the divisor is 0."""
    n, d = _col(num), _col(den)
    quotient = F.call_function("div", n.cast("long"), F.nullif(d.cast("long"), F.lit(0).cast("long")))
    return F.when(d == 0, F.lit(0).cast("long")).otherwise(quotient)


def safe_double_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def trimmed_lower(c: ColumnOrName) -> Column:
    """Name comparison form: trailing spaces removed, case ignored."""
    return F.lower(F.rtrim(_col(c)))


def bracket_quote(c: ColumnOrName) -> Column:
    """Quote an identifier in brackets, doubling any closing bracket inside it."""
    return F.concat(F.lit("["), F.replace(_col(c), F.lit("]"), F.lit("]]")), F.lit("]"))


def boundaries_crossed(unit: str, begin: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole ``unit`` boundaries crossed from begin to end (negative when reversed)."""
    grain = {"HOUR": "hour", "MINUTE": "minute", "SECOND": "second"}[unit]
    b = F.date_trunc(grain, _col(begin))
    e = F.date_trunc(grain, _col(end))
    seconds = {"HOUR": 3600, "MINUTE": 60, "SECOND": 1}[unit]
    delta = F.unix_seconds(e) - F.unix_seconds(b)
    return (delta / F.lit(seconds)).cast("long")


def span_text(begin: ColumnOrName, end: ColumnOrName) -> Column:
    """'H / M / S' of a span, each counted in unit boundaries; NULL if a bound is NULL."""
    return F.concat(
        boundaries_crossed("HOUR", begin, end).cast("string"), F.lit(" / "),
        boundaries_crossed("MINUTE", begin, end).cast("string"), F.lit(" / "),
        boundaries_crossed("SECOND", begin, end).cast("string"),
    )


def major_version(c: ColumnOrName) -> Column:
    """Integer before the first dot of a product version string."""
    return F.substring_index(_col(c), ".", 1).cast("int")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Fractional days from start to end, as double."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return micros.cast("double") / F.lit(86_400_000_000.0)
