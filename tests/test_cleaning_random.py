"""The line cleaner on random lines that are put together from known fields."""

from __future__ import annotations

import random

from roadflow.plans import landing as L

# Made-up fields, and what may stand around them: spaces, tabs, a carriage
# return, a wide space and other white space.
FIELDS = ["", "a", "12", "b 2", 'say "x"', "é", "ß1", "\ufeffb"]
PADDING = ["", "", " ", "\t", " \t", "\u3000", "\x1c", "\x85"]


def test_cleaner_keeps_full_lines_and_reports_the_rest(spark):
    rng = random.Random(20310501)
    known = {n: [rng.choice(FIELDS) for _ in range(rng.choice([1, 2, 3, 3, 3, 4]))] for n in range(2, 402)}
    lines = [("f.csv", 1, " a , b ,c\t")]
    for number, fields in known.items():
        padded = [rng.choice(PADDING) + field + rng.choice(PADDING) for field in fields]
        lines.append(("f.csv", number, ",".join(padded) + rng.choice(["", "\r"])))
    result = L.clean(spark.createDataFrame(lines, "file_path string, line_no bigint, line string"))
    kept = {r.line_no: r.clean_line for r in result.kept.collect()}
    rejected = {r.line_no: (r.field_count, r.expected_count) for r in result.rejected.collect()}
    assert kept == {n: ",".join(fields) for n, fields in known.items() if len(fields) == 3}
    assert rejected == {n: (len(fields), 3) for n, fields in known.items() if len(fields) != 3}
