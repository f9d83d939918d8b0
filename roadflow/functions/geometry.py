"""Line geometry given as text, ``LINESTRING(x y, x y, ...)`` in metres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
# Two or more points of two numbers each. The possessive repeats (``++``) keep
# the matcher from recursing once per point, so a line may have any length.
LINE = rf"(?i)\A\s*+LINESTRING\s*+\(\s*+{NUMBER}\s++{NUMBER}\s*+(?:,\s*+{NUMBER}\s++{NUMBER}\s*+)++\)\s*+\z"


def is_line(wkt: str | Column) -> Column:
    """True when the text is a well-formed line of two or more points. Letter
    case and extra white space do not matter."""
    text = F.col(wkt) if isinstance(wkt, str) else wkt
    return F.coalesce(text.rlike(LINE), F.lit(False))


def line_length(wkt: str | Column) -> Column:
    """Sum of the straight distances between successive points, NULL for text
    that is not a line. The distances are added in order of size, so a line
    and its reverse have exactly the same length."""
    text = F.col(wkt) if isinstance(wkt, str) else wkt
    points = F.transform(
        F.regexp_extract_all(text, F.lit(rf"{NUMBER}\s+{NUMBER}"), F.lit(0)),
        lambda point: F.transform(F.split(point, r"\s+"), lambda number: number.cast("double")))
    steps = F.size(points) - 1
    distances = F.zip_with(F.slice(points, 1, steps), F.slice(points, 2, steps),
                           lambda a, b: F.hypot(b[0] - a[0], b[1] - a[1]))
    return F.when(is_line(text), F.aggregate(F.array_sort(distances), F.lit(0.0), lambda total, step: total + step))
