"""Value rules of the staging and mart models, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Travel-time bounds of staging: values outside [0, 600] seconds are nulled.
STT_LOW = 0.0
STT_HIGH = 600.0

# A link travel time above this many seconds is a long trip.
LONG_TRIP_SECONDS = 300.0

# Direction codes and their names; any other code, NULL included, is Unknown.
DIRECTION_NAMES = {1: "North", 2: "South", 3: "East", 4: "West"}
UNKNOWN_DIRECTION = "Unknown"

# Geometry text used when a route link has none.
UNKNOWN_GEOMETRY = "UNKNOWN"

# Printable location of a junction with a missing coordinate.
UNKNOWN_LOCATION = "Unknown Location"

# Trip type labels.
LONG_TRIP = "Long Trip"
SHORT_TRIP = "Short Trip"
UNKNOWN_TRIP = "Unknown"

# Full English weekday names, Monday first, and their 1-7 numbers.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_outside(value: str | Column, low: float = STT_LOW, high: float = STT_HIGH) -> Column:
    """The value when ``low <= value <= high``, else NULL (both bounds kept)."""
    v = _c(value)
    return F.when(v.between(low, high), v)


def null_negative(value: str | Column) -> Column:
    """The value when it is zero or more, else NULL; no upper bound."""
    v = _c(value)
    return F.when(v >= 0, v)


def default_geometry(wkt: str | Column) -> Column:
    """Geometry text, with NULL replaced by ``UNKNOWN``; an empty text stays."""
    return F.coalesce(_c(wkt), F.lit(UNKNOWN_GEOMETRY))


def direction_name(direction: str | Column) -> Column:
    """North, South, East or West for codes 1-4; Unknown otherwise."""
    d = _c(direction)
    expr = None
    for code, name in DIRECTION_NAMES.items():
        expr = (F.when(d == code, F.lit(name)) if expr is None else expr.when(d == code, F.lit(name)))
    return expr.otherwise(F.lit(UNKNOWN_DIRECTION))


def trip_type(stt: str | Column, threshold: float = LONG_TRIP_SECONDS) -> Column:
    """Long Trip above the threshold, Short Trip up to it, Unknown for NULL."""
    s = _c(stt)
    return (
        F.when(s > threshold, F.lit(LONG_TRIP))
        .when(s <= threshold, F.lit(SHORT_TRIP))
        .otherwise(F.lit(UNKNOWN_TRIP))
    )


def coordinate_text(value: str | Column) -> Column:
    """A coordinate as plain decimal text: no exponent, no trailing zeros after
    the point and no point when whole (``715000``, ``730498.9``).

    Every digit of the double's shortest text is kept; only the point moves to
    where the exponent puts it. Text of a value that is not finite stays.
    """
    number = _c(value).cast("double")
    text = F.abs(number).cast("string")
    mantissa = F.regexp_extract(text, r"\A[0-9.]+", 0)
    exponent = F.coalesce(F.regexp_extract(text, r"E(-?[0-9]+)\z", 1).try_cast("int"), F.lit(0))
    point = F.instr(mantissa, ".") - 1 + exponent
    digits = F.concat(F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0))), F.replace(mantissa, F.lit("."), F.lit("")))
    point = F.greatest(point, F.lit(1))
    digits = F.rpad(digits, F.greatest(F.length(digits), point), F.lit("0"))
    plain = F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1))
    return F.when(mantissa == "", number.cast("string")).otherwise(
        F.concat(F.when(number < 0, "-").otherwise(""), F.regexp_replace(plain, r"\.?0*\z", "")))


def full_location(name: str | Column, x: str | Column, y: str | Column) -> Column:
    """``name, x, y``; Unknown Location when a coordinate is missing; NULL when
    the coordinates are present but the name is NULL."""
    xc, yc = _c(x), _c(y)
    return F.when(xc.isNull() | yc.isNull(), F.lit(UNKNOWN_LOCATION)).otherwise(
        F.concat(_c(name), F.lit(", "), coordinate_text(xc), F.lit(", "), coordinate_text(yc))
    )


def hour_of_time(time_text: str | Column) -> Column:
    """Hour 0-23 of an ``HH:MM:SS`` text, NULL when the text is not a time."""
    t = _c(time_text)
    ok = t.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(ok, F.substring(t, 1, 2).try_cast("int"))


def weekday_name(date: str | Column) -> Column:
    """Full English weekday name of a date (Monday ... Sunday)."""
    d = _c(date)
    # dayofweek is 1 for Sunday ... 7 for Saturday; shift to Monday = 1.
    number = ((F.dayofweek(d) + 5) % 7) + 1
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAYS]), number)
