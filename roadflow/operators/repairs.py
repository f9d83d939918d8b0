"""Restoring what is wrong or missing in an observation's link, from the route list."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.values import DIRECTION_NAMES
from roadflow.operators.sizing import all_at_most, maybe_broadcast

PLACE = ("route", "link", "direction", "tcs1", "tcs2")


def listed_links(routes: DataFrame, junctions: DataFrame) -> DataFrame:
    """Distinct complete links with a known direction between known junctions."""
    sites = junctions.where("SiteID is not null").select("SiteID").distinct()
    links = routes.select(*PLACE).dropna().where(F.col("direction").isin(*DIRECTION_NAMES)).distinct()
    for end in ("tcs1", "tcs2"):
        links = links.join(sites.withColumnRenamed("SiteID", end), end, "left_semi")
    return links.select(*PLACE)


def repair(trips_raw: DataFrame, links: DataFrame) -> DataFrame:
    """Observations with one of ``PLACE`` taken from the list, if they agree
    with no listed link but with exactly one in the other four columns.
    ``repaired_column`` names it; it is NULL where nothing changed.

    For every column there is a lookup by the other four: how many links have
    these, and one's value. The list is small and its size checked, so the
    observations stay where they are and are joined in one pass.
    """
    small = all_at_most([links])
    found = trips_raw.join(
        maybe_broadcast(links.select(*PLACE, F.lit(1).alias("whole")), small), [*PLACE], "left")
    for column in PLACE:
        others = [name for name in PLACE if name != column]
        lookup = links.groupBy(*others).agg(
            F.count(F.lit(1)).alias(f"{column}_links"), F.min(column).alias(f"{column}_listed"))
        found = found.join(maybe_broadcast(lookup, small), others, "left")
    near = reduce(add, [F.coalesce(f"{column}_links", F.lit(0)) for column in PLACE])
    wrong = F.coalesce(*[F.when(F.col(f"{column}_links") == 1, F.lit(column)) for column in PLACE])
    repaired = found.withColumn("repaired_column", F.when(F.col("whole").isNull() & (near == 1), wrong))
    return repaired.select(*[
        F.when(F.col("repaired_column") == name, F.col(f"{name}_listed")).otherwise(F.col(name)).alias(name)
        if name in PLACE else F.col(name) for name in trips_raw.columns], "repaired_column")
