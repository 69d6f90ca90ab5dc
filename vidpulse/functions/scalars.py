"""Scalar column functions of the channel job.

All of them are built from `pyspark.sql.functions`, so they stay inside
whole-stage code generation and never leave the JVM.  The session runs with
ANSI mode on, so every conversion uses the `try_` family: bad input becomes
NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 duration grammar accepted for video lengths: weeks, days, then after a
# 'T' hours, minutes and seconds (seconds may carry a fraction after '.' or ',').
# At least one number must follow 'P', and a 'T' must be followed by a number.
DURATION_PATTERN = (
    r"^P(?=\d|T\d)(?:(\d+)W)?(?:(\d+)D)?"
    r"(?:T(?=\d)(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z"
)
# Seconds per week, day, hour, minute and second, in the order of the groups above.
DURATION_UNIT_SECONDS = (604800, 86400, 3600, 60, 1)

# An integer text: optional sign and ASCII digits, surrounding white space allowed.
WHOLE_NUMBER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"

# A UTC instant as landed: date, 'T', time, optional fraction, then 'Z'.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"

SHORT_VIDEO_SECONDS = 60
LOOKBACK_DAYS = 7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: Column | str) -> Column:
    """Integer text to a 64-bit integer; anything else, overflow included, is NULL."""
    t = _col(text)
    digits = F.regexp_extract(t, WHOLE_NUMBER_PATTERN, 1)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("long"))


def duration_seconds(text: Column | str) -> Column:
    """ISO 8601 duration text to whole seconds, fractions truncated.

    Forms outside the grammar above (years, months, signs, bare 'P' or 'PT',
    lower case, junk) give NULL, and so does a value beyond 64 bits.
    """
    t = _col(text)
    total = F.lit(0).cast("long")
    for group, weight in enumerate(DURATION_UNIT_SECONDS, start=1):
        part = F.regexp_extract(t, DURATION_PATTERN, group)
        number = F.when(part == "", F.lit(0).cast("long")).otherwise(part.try_cast("long"))
        total = F.try_add(total, F.try_multiply(number, F.lit(weight).cast("long")))
    return F.when(t.rlike(DURATION_PATTERN), total)


def is_short(seconds: Column | str, limit: int = SHORT_VIDEO_SECONDS) -> Column:
    """True strictly below `limit` seconds (zero included)."""
    return _col(seconds) < F.lit(limit)


def iso_instant(text: Column | str) -> Column:
    """`yyyy-MM-ddTHH:mm:ss[.fraction]Z` text to a timestamp; other text is NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def publish_day(text: Column | str) -> Column:
    """The text before the first 'T', with no time-zone conversion."""
    return F.substring_index(_col(text), "T", 1)


def engagement_ratio(numerator: Column | str, views: Column | str) -> Column:
    """numerator / views as a double; NULL for a NULL operand or zero views."""
    n = _col(numerator).cast("double")
    v = _col(views).cast("double")
    return F.when(v != 0, F.try_divide(n, v))


def _as_date(run_date: Column | str | dt.date) -> Column:
    if isinstance(run_date, (dt.date, str)) and not isinstance(run_date, Column):
        if isinstance(run_date, str) and not _looks_like_date(run_date):
            return F.col(run_date)
        return F.lit(str(run_date)).cast("date")
    return run_date


def _looks_like_date(s: str) -> bool:
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def window_start(run_date: Column | str | dt.date, days: int = LOOKBACK_DAYS) -> Column:
    """Midnight UTC `days` days before the run date: the inclusive lower bound for
    refreshing and ranking (it spans days + 1 calendar dates up to the run)."""
    d = F.date_sub(_as_date(run_date), days)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d),
                            F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"), F.lit("UTC"))


def extraction_cutoff_text(run_ts: Column | str, days: int = LOOKBACK_DAYS) -> Column:
    """The search cutoff sent with a run: run instant minus days x 24 hours, as
    `yyyy-MM-ddTHH:mm:ssZ` in UTC."""
    cutoff = _col(run_ts) - F.expr(f"INTERVAL {int(days) * 24} HOURS")
    utc = F.to_utc_timestamp(cutoff, F.current_timezone())
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def mean_rank(*ranks: Column | str) -> Column:
    """Mean of the given ranks as a double; quarters are exact."""
    cols = [_col(r) for r in ranks]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total.cast("double") / F.lit(float(len(cols)))
