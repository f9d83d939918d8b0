"""The dashboard computed from published tables.

The fact and the route dimension are published once. Every figure and chart is
then computed from the stored copies, so observations that change later change
no figure, and no chart scans the raw observations again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from roadflow import schemas
from roadflow.functions import values as V
from roadflow.operators import charts as C
from roadflow.operators import dimensions as D
from roadflow.operators import frame as FR
from roadflow.operators import kpis as K
from roadflow.plans.star import star
from roadflow.session import checkpoint_dir
from roadflow.sources import storage

# Each stored result: its computation from the selection, and its key columns.
RESULTS = {
    "dashboard_kpis": (K.kpis, []),
    "hourly_travel_time": (C.hourly_travel_time, ["hour"]),
    "hourly_volume": (C.hourly_volume, ["hour"]),
    "weekday_volume": (C.weekday_volume, ["day_of_week"]),
    "travel_time_histogram": (C.travel_time_histogram, ["bin"]),
    "top_junction_pairs": (C.top_junction_pairs, ["rank"]),
    "top_start_junctions": (C.top_start_junctions, ["rank"]),
    "top_end_junctions": (C.top_end_junctions, ["rank"]),
    "slowest_routes": (C.slowest_routes, ["rank"]),
    "daily_top_routes": (C.daily_top_routes, ["date", "route"]),
}


def publish_models(spark: SparkSession, tables_dir: str, root: str | None = None) -> None:
    """Publish ``fact_trips`` and ``dim_routes``, replacing their old content."""
    models = star(spark, tables_dir)
    storage.publish(models.fact, storage.table_location(spark, "fact_trips", root))
    storage.publish(models.dim_routes, storage.table_location(spark, "dim_routes", root))


def published_selection(spark: SparkSession, root: str | None = None, **filters) -> DataFrame:
    """The filtered frame in compact form, from the published tables alone. The
    fact may have been published by another tool: a row whose time is no
    ``HH:MM:SS`` text is left out."""
    fact = storage.read_current(spark, storage.table_location(spark, "fact_trips", root), schemas.FACT_TRIPS)
    timed = fact.where(V.hour_of_time("time").isNotNull())
    dim_routes = storage.read_current(spark, storage.table_location(spark, "dim_routes", root))
    return FR.apply_filters(FR.compact_frame(timed, D.route_attributes(dim_routes)), **filters)


def store_results(spark: SparkSession, root: str | None = None, **filters) -> None:
    """Compute every result from the published tables and publish each under
    its name. The selection is computed once and checkpointed."""
    checkpoint_dir(spark)
    selection = published_selection(spark, root, **filters).checkpoint()
    for name, (compute, _) in RESULTS.items():
        storage.publish(compute(selection), storage.table_location(spark, name, root))


def cells(result: DataFrame, name: str, key: list[str]) -> DataFrame:
    """One row per row and column of ``result`` outside its key."""
    values = [
        F.struct(F.lit(field.name).alias("column_name"),
                 (F.col(field.name) if number else F.lit(None)).cast("double").alias("number"),
                 (F.lit(None) if number else F.col(field.name)).cast("string").alias("text"))
        for field in result.schema.fields if field.name not in key
        for number in [isinstance(field.dataType, NumericType)]
    ]
    row_key = F.concat_ws(" ", *[F.col(column).cast("string") for column in key]) if key else F.lit("")
    return result.select(F.lit(name).alias("result_name"), row_key.alias("row_key"),
                         F.explode(F.array(*values)).alias("cell")).select("result_name", "row_key", "cell.*")


def dashboard_from_published_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the fact and route dimension, store every dashboard result
    computed from them, and return the stored results cell by cell."""
    publish_models(spark, tables_dir, root)
    store_results(spark, root)
    stored = [cells(storage.read_current(spark, storage.table_location(spark, name, root)), name, key)
              for name, (_, key) in RESULTS.items()]
    return reduce(DataFrame.unionByName, stored)
