"""Declared data-quality checks on the raw tables.

Three kinds of check:

- ``not_null`` (severity error): rows where a column is NULL.
- ``relationships`` (severity warn): rows whose non-NULL site id is not a
  junction ``SiteID``.
- ``accepted_values`` (severity warn): distinct non-NULL values outside an
  accepted list.

Each table is scanned once for all its checks: the site-id columns are
left-joined to the distinct junction ids (a bounded list, broadcast after a
size check), which keeps one row per observation, and a single aggregate
counts every NULL and every orphan. The counts are then unpivoted into one
row per check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.operators.sizing import maybe_broadcast

ERROR = "error"
WARN = "warn"

# Columns checked for NULLs, per raw table.
NOT_NULL_COLUMNS = {
    "trips_raw": ("timestamp", "route", "link", "direction", "stt", "acc_stt", "tcs1", "tcs2"),
    "routes": ("route", "link", "direction", "tcs1", "tcs2", "wkt"),
}
# Columns that must name a junction site, per raw table.
RELATIONSHIP_COLUMNS = {"trips_raw": ("tcs1", "tcs2"), "routes": ("tcs1", "tcs2")}
# The only accepted route geometry text.
ACCEPTED_WKT = ("string",)

REPORT_COLUMNS = ("table_name", "column_name", "check_name", "severity", "failures", "status")


def site_ids(junctions: DataFrame) -> DataFrame:
    """Distinct non-NULL junction site ids."""
    return junctions.where(F.col("SiteID").isNotNull()).select(F.col("SiteID").alias("site_id")).distinct()


def with_orphan_flags(table: DataFrame, columns: tuple[str, ...], ids: DataFrame, broadcast_ids: bool) -> DataFrame:
    """``table`` plus ``_orphan_<column>`` flags: the value is not NULL and
    is no junction id. The id list is distinct, so rows are not multiplied."""
    out = table
    for column in columns:
        side = maybe_broadcast(ids.select(F.col("site_id").alias(f"_id_{column}")), broadcast_ids)
        out = out.join(side, out[column] == side[f"_id_{column}"], "left")
        out = out.withColumn(
            f"_orphan_{column}", F.col(column).isNotNull() & F.col(f"_id_{column}").isNull()
        ).drop(f"_id_{column}")
    return out


def _unpivot(counts: DataFrame, entries: list[tuple[str, str, str, str, str]]) -> DataFrame:
    """Turn one row of counts into one row per check. ``entries`` holds
    (count column, table, column, check, severity)."""
    pieces = ", ".join(
        f"'{t}', '{c}', '{k}', '{s}', `{n}`" for n, t, c, k, s in entries
    )
    stacked = counts.selectExpr(
        f"stack({len(entries)}, {pieces}) AS (table_name, column_name, check_name, severity, failures)"
    )
    return stacked.select(
        "table_name", "column_name", "check_name", "severity",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"),
    )


def table_checks(table: DataFrame, table_name: str, ids: DataFrame, broadcast_ids: bool,
                 not_null: tuple[str, ...] | None = None, relationships: tuple[str, ...] | None = None) -> DataFrame:
    """not_null and relationships checks of one table, from a single scan."""
    not_null = NOT_NULL_COLUMNS.get(table_name, ()) if not_null is None else not_null
    relationships = RELATIONSHIP_COLUMNS.get(table_name, ()) if relationships is None else relationships
    flagged = with_orphan_flags(table, relationships, ids, broadcast_ids) if relationships else table
    aggs: list[Column] = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null]
    aggs += [F.count_if(F.col(f"_orphan_{c}")).alias(f"orphan_{c}") for c in relationships]
    counts = flagged.agg(*aggs)
    entries = [(f"null_{c}", table_name, c, "not_null", ERROR) for c in not_null]
    entries += [(f"orphan_{c}", table_name, c, "relationships", WARN) for c in relationships]
    return _unpivot(counts, entries)


def accepted_values_check(table: DataFrame, table_name: str, column: str,
                          accepted: tuple[str, ...] = ACCEPTED_WKT, severity: str = WARN) -> DataFrame:
    """Number of distinct non-NULL values of ``column`` outside ``accepted``."""
    c = F.col(column)
    counts = table.where(c.isNotNull() & ~c.isin(*accepted)).agg(F.count_distinct(c).alias("bad"))
    return _unpivot(counts, [("bad", table_name, column, "accepted_values", severity)])


def quality_report(trips_raw: DataFrame, routes: DataFrame, junctions: DataFrame,
                   broadcast_ids: bool = False) -> DataFrame:
    """All declared checks: 14 not_null, 4 relationships, 1 accepted_values."""
    ids = site_ids(junctions)
    return (
        table_checks(trips_raw, "trips_raw", ids, broadcast_ids)
        .unionByName(table_checks(routes, "routes", ids, broadcast_ids))
        .unionByName(accepted_values_check(routes, "routes", "wkt"))
    )


def orphan_site_references(tables: dict[str, DataFrame], junctions: DataFrame,
                           broadcast_ids: bool = False) -> DataFrame:
    """Per (table, column, site id) not in the junction list: rows holding it.

    Each table's site-id columns are unpivoted into (column, value) pairs,
    anti-joined to the id list, and counted with a partial aggregate.
    """
    ids = maybe_broadcast(site_ids(junctions), broadcast_ids)
    out = None
    for table_name, columns in RELATIONSHIP_COLUMNS.items():
        pairs = tables[table_name].select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
            .alias("p")
        ).select(F.lit(table_name).alias("table_name"), "p.column_name", F.col("p.value").alias("site_id"))
        orphans = pairs.where(F.col("site_id").isNotNull()).join(
            ids, pairs.site_id == ids.site_id, "left_anti"
        )
        counted = orphans.groupBy("table_name", "column_name", "site_id").agg(F.count(F.lit(1)).alias("rows"))
        out = counted if out is None else out.unionByName(counted)
    return out


def rejected_values(table: DataFrame, column: str, accepted: tuple[str, ...] = ACCEPTED_WKT) -> DataFrame:
    """Each distinct non-NULL value outside ``accepted`` with its row count."""
    c = F.col(column)
    return table.where(c.isNotNull() & ~c.isin(*accepted)).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
