"""Landing jobs: cleaning landed CSV lines, publishing the cleaned copies and
loading them into the raw tables.

The landed lines come from the ``landing_lines`` table of a tables folder
(or from ``sources.landing.scan_landing`` over a real landing folder). The
``*_SQL`` constants state the cleaning results in plain SQL (see ``tests/``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow import schemas
from roadflow.functions import text as X
from roadflow.operators import cleaning as CL
from roadflow.operators.sizing import all_at_most
from roadflow.sources import landing as LD
from roadflow.sources import storage
from roadflow.sources import tables as T

# Which landed files load into which raw table: a path prefix (a folder,
# ending in '/') or an exact path, relative to the landing folder's parent.
TABLE_FILES = {
    "trips_raw": "landing/trips/",
    "routes": "landing/routes.csv",
    "junctions": "landing/seed/junctions.csv",
}


@dataclass
class Cleaned:
    """Outputs of one cleaning pass over landed lines."""

    lines: DataFrame
    headers: DataFrame
    classified: DataFrame
    kept: DataFrame
    rejected: DataFrame
    summary: DataFrame
    broadcast_headers: bool


def clean(lines: DataFrame, quote_aware: bool = False) -> Cleaned:
    """Classify every landed line against its file's header."""
    header_rows = CL.headers(lines, quote_aware)
    small = all_at_most([header_rows])
    classified = CL.classify_lines(lines, header_rows, quote_aware, broadcast_headers=small)
    return Cleaned(lines, header_rows, classified, CL.kept_lines(classified), CL.rejected_lines(classified),
                   CL.header_summary(lines, header_rows, classified), small)


def publish_cleaned(cleaned: Cleaned, location: str) -> None:
    """Write the cleaned copy of every landed file as one new version."""
    LD.publish_cleaned_files(cleaned.kept, cleaned.headers, location, broadcast_headers=cleaned.broadcast_headers)


def clean_landing_files(spark: SparkSession, tables_dir: str, publish: bool = True) -> DataFrame:
    """Kept lines of every landed file, stripped and re-joined; with
    ``publish`` the cleaned copies are written as one new version."""
    result = clean(T.landing_lines(spark, tables_dir))
    if publish:
        publish_cleaned(result, storage.table_location(spark, "cleaned_landing"))
    return result.kept


def clean_landing_folder(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Clean every file below a landing folder and publish the copies at
    ``location`` (default: the table ``cleaned_landing``) and the rejected lines
    at ``<location>_rejects``.

    Returns per file whether it was ``readable``, its header and how many lines
    were kept and rejected. A file that cannot be read has no copy and does not
    keep the others from theirs.
    """
    location = location or storage.table_location(spark, "cleaned_landing")
    lines, unreadable = LD.scan_landing(spark, folder)
    result = clean(lines)
    publish_cleaned(result, location)
    storage.publish(result.rejected, f"{location}_rejects")
    skipped = spark.createDataFrame([(path, False) for path in unreadable], "file_path string, readable boolean")
    return result.summary.withColumn("readable", F.lit(True)).unionByName(skipped, allowMissingColumns=True)


def landing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines rejected for a field count that differs from the header's."""
    return clean(T.landing_lines(spark, tables_dir)).rejected


def landing_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: cleaned header and data, kept and rejected line counts."""
    return clean(T.landing_lines(spark, tables_dir)).summary


def quote_aware_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines when fields are split by CSV quoting."""
    return clean(T.landing_lines(spark, tables_dir), quote_aware=True).kept


# ---------------------------------------------------------------------------
# Loading


def table_files_condition(table_name: str, path_column: str = "file_path"):
    rule = TABLE_FILES[table_name]
    path = F.col(path_column)
    return path.startswith(rule) if rule.endswith("/") else path == rule


def typed_rows(kept: DataFrame, schema: StructType) -> DataFrame:
    """Kept lines parsed by position into ``schema``.

    Fields are split at commas, lose their wrapping double quotes, and an
    empty field is NULL. A line with the wrong number of fields, or a value
    that does not convert to its column's type, raises an error inside the
    task, which fails the job: a table is loaded whole or not at all.
    """
    width = len(schema.fields)
    fields = F.split(F.col("clean_line"), ",", -1)
    wrong_width = F.size(fields) != width
    columns = []
    for i, field in enumerate(schema.fields):
        raw = X.unquote(F.get(fields, i))
        value = F.when(raw != "", raw)
        converted = value.try_cast(field.dataType)
        bad = value.isNotNull() & converted.isNull()
        message = F.concat(
            F.lit(f"cannot load column {field.name} from "), F.col("file_path"), F.lit(" line "),
            F.col("line_no").cast("string"),
        )
        columns.append(
            F.when(wrong_width, F.raise_error(F.concat(F.lit("wrong field count in "), F.col("file_path"),
                                                       F.lit(" line "), F.col("line_no").cast("string"))))
            .when(bad, F.raise_error(message))
            .otherwise(converted)
            .cast(field.dataType)
            .alias(field.name)
        )
    return kept.select(*columns)


def load_table(kept: DataFrame, lines: DataFrame, table_name: str, root: str | None = None) -> dict:
    """Load one raw table from the kept lines of its files and replace it.

    Returns ``{"table_name", "files", "rows_loaded", "status"}``. If a value does
    not convert, the status is ``failed`` and the previous content stays
    visible; any other error is raised.
    """
    spark = kept.sparkSession
    schema = schemas.RAW_TABLES[table_name]
    files = lines.where(table_files_condition(table_name)).select("file_path").distinct().count()
    rows = typed_rows(kept.where(table_files_condition(table_name)), schema)
    location = storage.table_location(spark, table_name, root)
    try:
        version = storage.publish(rows, location)
    except Exception as error:
        if "USER_RAISED_EXCEPTION" not in str(error):
            raise
        return {"table_name": table_name, "files": files, "rows_loaded": 0, "status": "failed"}
    loaded = spark.read.schema(schema).parquet(version).count()
    return {"table_name": table_name, "files": files, "rows_loaded": loaded, "status": "loaded"}


LOAD_REPORT = "table_name string, files bigint, rows_loaded bigint, status string"


def load_raw_tables_from(lines: DataFrame, kept: DataFrame, root: str | None = None) -> list[dict]:
    """Load every raw table; a failure does not stop the next table."""
    return [load_table(kept, lines, name, root) for name in TABLE_FILES]


def load_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the landed lines and load trips_raw, routes and junctions;
    one report row per table."""
    result = clean(T.landing_lines(spark, tables_dir))
    report = load_raw_tables_from(result.lines, result.kept)
    return spark.createDataFrame([tuple(r.values()) for r in report], LOAD_REPORT)


def loaded_table(spark: SparkSession, table_name: str, root: str | None = None) -> DataFrame:
    """The current content of a loaded raw table."""
    location = storage.table_location(spark, table_name, root)
    return storage.read_current(spark, location, schemas.RAW_TABLES[table_name])


# ---------------------------------------------------------------------------
# The cleaning results in plain SQL over landing_lines.

_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_STRIP = f"'^{_WS}+|{_WS}+$'"

CLASSIFIED_LINES_SQL = rf"""
WITH h AS (
  SELECT file_path, len(string_split(line, ',')) AS expected_count,
         array_to_string(list_transform(string_split(line, ','), lambda x: regexp_replace(x, {_STRIP}, '', 'g')), ',')
           AS header
  FROM landing_lines WHERE line_no = 1),
d AS (
  SELECT l.file_path, l.line_no, l.line,
         list_transform(string_split(l.line, ','), lambda x: regexp_replace(x, {_STRIP}, '', 'g')) AS fields,
         h.expected_count
  FROM landing_lines l LEFT JOIN h ON h.file_path = l.file_path WHERE l.line_no >= 2),
classified AS (
  SELECT file_path, line_no, line, fields, CAST(len(fields) AS INTEGER) AS field_count,
         CAST(expected_count AS INTEGER) AS expected_count,
         coalesce(len(fields) = expected_count, false) AS kept
  FROM d)
"""

CLEAN_LANDING_FILES_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_path, line_no, array_to_string(fields, ',') AS clean_line FROM classified WHERE kept
"""

LANDING_REJECTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_path, line_no, line, field_count, expected_count FROM classified WHERE NOT kept
"""

LANDING_HEADERS_SQL = CLASSIFIED_LINES_SQL + """
SELECT f.file_path, h.header, CAST(h.expected_count AS INTEGER) AS field_count,
       CAST(coalesce(c.data_lines, 0) AS BIGINT) AS data_lines, CAST(coalesce(c.kept_lines, 0) AS BIGINT) AS kept_lines,
       CAST(coalesce(c.rejected_lines, 0) AS BIGINT) AS rejected_lines
FROM (SELECT DISTINCT file_path FROM landing_lines) f
LEFT JOIN h ON h.file_path = f.file_path
LEFT JOIN (SELECT file_path, count(*) AS data_lines, count(*) FILTER (WHERE kept) AS kept_lines,
                  count(*) FILTER (WHERE NOT kept) AS rejected_lines FROM classified GROUP BY file_path) c
  ON c.file_path = f.file_path
"""
