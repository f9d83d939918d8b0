"""Cleaning landed CSV lines.

Input is one row per landed line: ``(file_path, line_no, line)``, line 1 of
each file being its header. A data line is kept when it splits into as many
fields as its header; kept lines are written back with every field stripped
and joined by single commas.

Plan shape: the headers (one row per file) are split once and joined to the
data lines with a broadcast hash join after a size check, so the lines are
never shuffled and a file holding a large share of all lines does not skew
any task. Everything else is per-line column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import text as X
from roadflow.operators.sizing import maybe_broadcast


def _split(line, quote_aware: bool):
    return X.split_quoted_fields(line) if quote_aware else X.split_fields(line)


def headers(lines: DataFrame, quote_aware: bool = False) -> DataFrame:
    """One row per file with a header line: ``file_path``, ``header_fields``,
    ``header`` (cleaned names joined by commas) and ``field_count``."""
    head = lines.where(F.col("line_no") == 1).select("file_path", _split(F.col("line"), quote_aware).alias("hf"))
    return head.select(
        "file_path",
        F.col("hf").alias("header_fields"),
        F.array_join("hf", ",").alias("header"),
        F.size("hf").cast("int").alias("field_count"),
    )


def classify_lines(lines: DataFrame, header_rows: DataFrame, quote_aware: bool = False,
                   broadcast_headers: bool = False) -> DataFrame:
    """Every data line (line 2 on) with its fields, piece count, expected
    count and whether it is kept. A file without a header line keeps nothing."""
    data = lines.where(F.col("line_no") >= 2)
    hdr = maybe_broadcast(
        header_rows.select(F.col("file_path").alias("h_path"), F.col("field_count").alias("expected_count")),
        broadcast_headers,
    )
    fields = _split(F.col("line"), quote_aware)
    classified = data.join(hdr, data.file_path == hdr.h_path, "left").select(
        "file_path", "line_no", "line", fields.alias("fields"), "expected_count"
    )
    count = F.size("fields")
    return classified.select(
        "file_path", "line_no", "line", "fields",
        F.when(F.col("fields").isNotNull(), count).cast("int").alias("field_count"),
        F.col("expected_count").cast("int").alias("expected_count"),
        F.coalesce(F.col("fields").isNotNull() & (count == F.col("expected_count")), F.lit(False)).alias("kept"),
    )


def kept_lines(classified: DataFrame) -> DataFrame:
    """Kept data lines: ``file_path``, ``line_no``, ``clean_line``."""
    return classified.where("kept").select("file_path", "line_no", F.array_join("fields", ",").alias("clean_line"))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected data lines with their original text and both counts."""
    return classified.where(~F.col("kept")).select("file_path", "line_no", "line", "field_count", "expected_count")


def header_summary(lines: DataFrame, header_rows: DataFrame, classified: DataFrame) -> DataFrame:
    """Per file: cleaned header, field count, and data/kept/rejected line counts."""
    files = lines.select(F.col("file_path").alias("f_path")).distinct()
    counts = classified.groupBy(F.col("file_path").alias("c_path")).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if("kept").alias("kept_lines"),
        F.count_if(~F.col("kept")).alias("rejected_lines"),
    )
    out = files.join(header_rows, files.f_path == header_rows.file_path, "left").join(
        counts, files.f_path == counts.c_path, "left"
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        F.col("f_path").alias("file_path"),
        "header",
        "field_count",
        F.coalesce("data_lines", zero).cast("bigint").alias("data_lines"),
        F.coalesce("kept_lines", zero).cast("bigint").alias("kept_lines"),
        F.coalesce("rejected_lines", zero).cast("bigint").alias("rejected_lines"),
    )


def cleaned_file_name(file_path) -> object:
    """Relative path of a landed file's cleaned copy: its base name with every
    ``.csv`` replaced by ``_cleaned.csv``, in the same relative folder."""
    path = F.col(file_path) if isinstance(file_path, str) else file_path
    folder = F.regexp_extract(path, r"\A(.*/)?[^/]*\z", 1)
    base = F.regexp_extract(path, r"([^/]*)\z", 1)
    return F.concat(folder, F.replace(base, F.lit(".csv"), F.lit("_cleaned.csv")))
