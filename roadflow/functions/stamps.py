"""Observation stamp parsing.

Feeds stamp each observation as text ``YYYYMMDD-HHMM`` in local time with no
zone. A stamp is *valid* when it is exactly eight digits, a hyphen and four
digits (nothing before or after, not even a newline) and names a real
calendar date and a time from 00:00 to 23:59. Everything else parses to NULL.

Parsing never goes through the session time zone: validity is one regular
expression that encodes the calendar, and the text outputs are cut from the
stamp itself, so a daylight-saving gap cannot shift a stamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a stamp: eight digits, a hyphen, four digits, anchored at both ends.
# \A and \z are used because Java's $ also matches before a final newline.
STAMP_SHAPE = r"\A[0-9]{8}-[0-9]{4}\z"

# Outcomes of stamp_outcome(), in report order.
STAMP_OUTCOMES = ("null", "empty", "wrong_shape", "impossible", "valid")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def well_shaped(stamp: str | Column) -> Column:
    """True when the text has the stamp shape (the value may still be impossible)."""
    return _c(stamp).rlike(STAMP_SHAPE)


# A valid stamp as one anchored pattern: a year from 0001, a month with its
# real number of days (February 29 only in leap years: divisible by 4 and not
# by 100, or divisible by 400), a hyphen, an hour 00-23 and a minute 00-59.
# One regular expression per row is far cheaper than building a timestamp,
# which matters because filters on the derived date and hour are pushed
# down to the observation scan.
_LEAP_YEAR = "(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:0[48]|[2468][048]|[13579][26])00)"
_YEAR = "(?!0000)[0-9]{4}"
_MONTH_DAY = (
    "(?:(?:0[13578]|1[02])(?:0[1-9]|[12][0-9]|3[01])"
    "|(?:0[469]|11)(?:0[1-9]|[12][0-9]|30)"
    "|02(?:0[1-9]|1[0-9]|2[0-8]))"
)
_TIME = "-(?:[01][0-9]|2[0-3])[0-5][0-9]"
VALID_STAMP = f"\\A(?:{_YEAR}{_MONTH_DAY}|{_LEAP_YEAR}0229){_TIME}\\z"


def valid_stamp(stamp: str | Column) -> Column:
    """True when the text has the stamp shape and names a real calendar date
    (year 1 or later, leap years included) and a time from 00:00 to 23:59."""
    return F.coalesce(_c(stamp).rlike(VALID_STAMP), F.lit(False))


def parse_stamp(stamp: str | Column) -> Column:
    """The stamp as a ``TIMESTAMP_NTZ`` at minute precision, NULL unless valid."""
    s = _c(stamp)

    def part(pos: int, n: int) -> Column:
        return F.substring(s, pos, n).try_cast("int")

    made = F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), F.lit(0)
    )
    return F.when(valid_stamp(s), made)


def _valid(s: Column, valid: Column | None) -> Column:
    return valid if valid is not None else valid_stamp(s)


def stamp_date(stamp: str | Column, valid: Column | None = None) -> Column:
    """``YYYY-MM-DD`` text of a valid stamp, else NULL."""
    s = _c(stamp)
    ok = _valid(s, valid)
    return F.when(
        ok,
        F.concat(F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2), F.lit("-"), F.substring(s, 7, 2)),
    )


def stamp_time(stamp: str | Column, valid: Column | None = None) -> Column:
    """``HH:MM:00`` text of a valid stamp, else NULL."""
    s = _c(stamp)
    ok = _valid(s, valid)
    return F.when(ok, F.concat(F.substring(s, 10, 2), F.lit(":"), F.substring(s, 12, 2), F.lit(":00")))


def stamp_year(stamp: str | Column, valid: Column | None = None) -> Column:
    """Four-digit year text of a valid stamp, else NULL."""
    s = _c(stamp)
    ok = _valid(s, valid)
    return F.when(ok, F.substring(s, 1, 4))


def stamp_parts(stamp: str | Column, valid: Column | None = None) -> Column:
    """Record ``(date, time, year_segment)`` of a valid stamp, else NULL."""
    s = _c(stamp)
    ok = _valid(s, valid)
    return F.when(
        ok,
        F.struct(
            stamp_date(s, ok).alias("date"),
            stamp_time(s, ok).alias("time"),
            stamp_year(s, ok).alias("year_segment"),
        ),
    )


def stamp_outcome(stamp: str | Column) -> Column:
    """Classify stamp text: null, empty, wrong_shape, impossible or valid."""
    s = _c(stamp)
    return (
        F.when(s.isNull(), F.lit("null"))
        .when(s == "", F.lit("empty"))
        .when(~well_shaped(s), F.lit("wrong_shape"))
        .when(~valid_stamp(s), F.lit("impossible"))
        .otherwise(F.lit("valid"))
    )


MINUTES_A_DAY = 1440


def stamp_minute(stamp: str | Column) -> Column:
    """Minutes from 1970-01-01 00:00 to a valid stamp as BIGINT, else NULL. No
    time zone takes part, so a difference of two is the time between them."""
    moment = parse_stamp(stamp)
    days = F.unix_date(moment.cast("date")).cast("bigint")
    return days * MINUTES_A_DAY + F.hour(moment) * 60 + F.minute(moment)


def minute_time(minute: str | Column) -> Column:
    """The ``TIMESTAMP_NTZ`` that ``stamp_minute`` counted to."""
    m = _c(minute)
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        days=F.floor(m / MINUTES_A_DAY).cast("int"), mins=F.pmod(m, F.lit(MINUTES_A_DAY)).cast("int"))
