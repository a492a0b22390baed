"""Column functions that read the raw time texts and measure durations.

All parsers are strict: a text that does not match the expected shape, or names
an impossible date or time, gives null, so callers can quarantine the row. They
build timestamps without a zone (``timestamp_ntz``) so results never depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations of the event export, in calendar order.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

# dd-MON-yy or dd-MON-yyyy, then hh.mm.ss.fraction (1-9 digits) and AM/PM.
EVENT_TIME_PATTERN = (
    r"^([0-9]{2})-([A-Za-z]{3})-([0-9]{4}|[0-9]{2}) "
    r"([0-9]{2})\.([0-9]{2})\.([0-9]{2})\.([0-9]{1,9}) ([AaPp][Mm])$"
)

# yyyy-MM-dd HH:mm:ss-NN, where NN is hundredths of a second or an hour offset.
PING_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})-([0-9]{2})$"
)

# Report period bounds, month first: MM-dd-yy HH:mm:ss.
PERIOD_BOUND_PATTERN = (
    r"^([0-9]{2})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
)


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def _seconds_with_fraction(whole: Column, micros_text: Column) -> Column:
    """``ss`` plus a six-digit microsecond text as decimal(8,6); null past 59."""
    secs = F.concat(whole, F.lit("."), micros_text).cast("decimal(8,6)")
    return F.when(whole.cast("int") < 60, secs)


def event_time_parts(text: Column) -> tuple[Column, Column]:
    """``(ok, parts)``: whether the trimmed text has the event-time shape, and its fields."""
    t = F.trim(text)
    return t.rlike(EVENT_TIME_PATTERN), F.split(t, "[-. ]")


def event_time_from_parts(ok: Column, parts: Column) -> Column:
    """Build the event time from :func:`event_time_parts` (null unless ``ok``).

    Computing the parts once in a projection below this expression keeps the
    split from being re-evaluated for every field.
    """
    months = F.lit("".join(MONTH_ABBREVIATIONS))
    pos = F.instr(months, F.upper(F.get(parts, 1)))
    year_text = F.get(parts, 2)
    year = F.when(F.length(year_text) == 2, year_text.cast("int") + 2000) \
        .otherwise(year_text.cast("int"))
    hour12 = F.get(parts, 3).cast("int")
    pm = F.upper(F.get(parts, 7)) == "PM"
    hour = F.when((hour12 >= 1) & (hour12 <= 12),
                  F.pmod(hour12, F.lit(12)) + F.when(pm, 12).otherwise(0))
    micros = F.rpad(F.substring(F.get(parts, 6), 1, 6), 6, "0")
    secs = _seconds_with_fraction(F.get(parts, 5), micros)
    return F.when(ok & (F.pmod(pos, F.lit(3)) == 1), F.try_make_timestamp_ntz(
        year, ((pos + 2) / 3).cast("int"), F.get(parts, 0).cast("int"), hour,
        F.get(parts, 4).cast("int"), secs))


def event_time(text: Column) -> Column:
    """Parse ``dd-MON-yy hh.mm.ss.fffffffff AM`` (or a four-digit year).

    Month and AM/PM may be in any case, two-digit years are 20yy, the 12-hour
    clock runs 01-12 and the fraction is truncated to microseconds.
    """
    return event_time_from_parts(*event_time_parts(text))


def ping_time_parts(text: Column) -> tuple[Column, Column]:
    """``(ok, parts)``: whether the trimmed text has the ping-time shape, and its fields."""
    t = F.trim(text)
    return t.rlike(PING_TIME_PATTERN), F.split(t, "[- :]")


def _ping_parts(text: Column):
    ok, parts = ping_time_parts(text)
    return ok, [F.get(parts, i) for i in range(7)]


def ping_time_from_parts(ok: Column, parts: Column, suffix: str = "fraction") -> Column:
    """Build the ping time from :func:`ping_time_parts` (null unless ``ok``)."""
    y, mo, d, h, mi, s, nn = [F.get(parts, i) for i in range(7)]
    frac = F.concat(nn, F.lit("0000")) if suffix == "fraction" else F.lit("000000")
    local = F.try_make_timestamp_ntz(
        y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"),
        _seconds_with_fraction(s, frac))
    if suffix == "fraction":
        return F.when(ok, local)
    micros = epoch_micros(local) + nn.cast("long") * F.lit(3_600_000_000)
    return F.when(ok & local.isNotNull(), F.timestamp_micros(micros))


def ping_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss-NN`` reading NN as hundredths of a second."""
    ok, (y, mo, d, h, mi, s, nn) = _ping_parts(text)
    secs = _seconds_with_fraction(s, F.concat(nn, F.lit("0000")))
    return F.when(ok, F.try_make_timestamp_ntz(
        y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"), secs))


def ping_time_offset(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss-NN`` as local time at UTC minus NN hours.

    Returns the instant as a ``timestamp`` (with local time zone semantics).
    """
    ok, (y, mo, d, h, mi, s, nn) = _ping_parts(text)
    secs = _seconds_with_fraction(s, F.lit("000000"))
    local = F.try_make_timestamp_ntz(
        y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"), secs)
    micros = epoch_micros(local) + nn.cast("long") * F.lit(3_600_000_000)
    return F.when(ok & local.isNotNull(), F.timestamp_micros(micros))


def period_bound(text: Column) -> Column:
    """Parse a month-first report bound ``MM-dd-yy HH:mm:ss`` (years 20yy)."""
    t = F.trim(text)
    p = PERIOD_BOUND_PATTERN
    secs = _seconds_with_fraction(_group(t, p, 6), F.lit("000000"))
    return F.when(t.rlike(p), F.try_make_timestamp_ntz(
        _group(t, p, 3).cast("int") + 2000, _group(t, p, 1).cast("int"),
        _group(t, p, 2).cast("int"), _group(t, p, 4).cast("int"),
        _group(t, p, 5).cast("int"), secs))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts)


def whole_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a zone-less timestamp (fraction truncated)."""
    micros = epoch_micros(ts)
    toward_zero = F.timestamp_diff("SECOND", _epoch_ntz(), ts)
    return toward_zero - F.when((micros < 0) & (F.pmod(micros, F.lit(1_000_000)) != 0), 1) \
        .otherwise(0)


def duration(start: Column, end: Column, unit: str = "s") -> Column:
    """Difference of whole epoch seconds, optionally in minutes or hours.

    Both times are truncated to whole seconds first, then subtracted.
    """
    secs = whole_seconds(end) - whole_seconds(start)
    if unit == "s":
        return secs
    divisor = {"min": 60.0, "h": 3600.0}[unit]
    return secs / F.lit(divisor)
