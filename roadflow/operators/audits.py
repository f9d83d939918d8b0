"""Audits of the raw data and of the models: how stamps and travel times are
treated, which keys repeat, and whether the fact counts what staging holds.

Every audit is a single aggregate over its input (partial per task, one
small shuffle) and returns a small DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import stamps as S

TRIP_COLUMNS = ("timestamp", "route", "link", "direction", "stt", "acc_stt", "tcs1", "tcs2")


def _spine(spark, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def stamp_parse_audit(trips_raw: DataFrame) -> DataFrame:
    """Rows per stamp outcome (null, empty, wrong_shape, impossible, valid),
    all five always present."""
    counts = trips_raw.groupBy(S.stamp_outcome("timestamp").alias("o")).agg(F.count(F.lit(1)).alias("n"))
    spine = _spine(trips_raw.sparkSession, [(o, i) for i, o in enumerate(S.STAMP_OUTCOMES)],
                   "outcome string, ord int")
    return (
        spine.join(F.broadcast(counts), spine.outcome == counts.o, "left")
        .select("outcome", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows"))
    )


def travel_time_outliers(trips_raw: DataFrame, low: float = 0.0, high: float = 600.0) -> DataFrame:
    """How staging treats the two time columns of rows with a stamp: seven
    (column, outcome) counts from one pass."""
    rows = trips_raw.where(F.col("timestamp").isNotNull())
    stt, acc = F.col("stt"), F.col("acc_stt")
    counts = rows.agg(
        F.count_if(stt.isNull()).alias("stt_null"),
        F.count_if(stt < low).alias("stt_below"),
        F.count_if(stt > high).alias("stt_above"),
        F.count_if(stt.between(low, high)).alias("stt_kept"),
        F.count_if(acc.isNull()).alias("acc_null"),
        F.count_if(acc < 0).alias("acc_below"),
        F.count_if(acc >= 0).alias("acc_kept"),
    )
    return counts.selectExpr(
        "stack(7, 'stt', 'null', stt_null, 'stt', 'below_zero', stt_below, 'stt', 'above_600', stt_above, "
        "'stt', 'kept', stt_kept, 'acc_stt', 'null', acc_null, 'acc_stt', 'below_zero', acc_below, "
        "'acc_stt', 'kept', acc_kept) AS (column_name, outcome, rows)"
    ).select("column_name", "outcome", F.col("rows").cast("bigint").alias("rows"))


def duplicate_route_keys(dim_routes: DataFrame) -> DataFrame:
    """(route, link, direction) with a non-NULL direction held by two or more
    dimension rows."""
    return (
        dim_routes.where(F.col("direction").isNotNull())
        .groupBy("route", "link", "direction")
        .agg(F.count(F.lit(1)).alias("dim_rows"))
        .where(F.col("dim_rows") >= 2)
    )


def duplicate_junction_ids(dim_junctions: DataFrame) -> DataFrame:
    """Junction ids held by two or more rows, with their distinct names."""
    return (
        dim_junctions.groupBy("junction_id")
        .agg(F.count(F.lit(1)).alias("dim_rows"), F.count_distinct("junction_name").alias("names"))
        .where(F.col("dim_rows") >= 2)
    )


def junction_namesakes(dim_junctions: DataFrame) -> DataFrame:
    """Non-NULL names held by two or more distinct junction ids."""
    return (
        dim_junctions.where(F.col("junction_name").isNotNull())
        .groupBy("junction_name")
        .agg(F.count_distinct("junction_id").alias("sites"))
        .where(F.col("sites") >= 2)
    )


def repeated_observations(trips_raw: DataFrame) -> DataFrame:
    """Distinct raw rows (all columns, NULL equal to NULL) occurring more
    than once, with their number of copies. Repeats arrive shortly after the
    original, so the map-side partial count already merges most of them."""
    return (
        trips_raw.groupBy(*TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def fact_reconciliation(stg_trips: DataFrame, fact: DataFrame) -> DataFrame:
    """Per route (NULL as its own row): staged observations with a travel
    time, trips counted by the fact, and the difference."""
    observed = stg_trips.where(F.col("stt").isNotNull()).groupBy(F.col("route").alias("o_route")).agg(
        F.count(F.lit(1)).alias("observations")
    )
    counted = fact.groupBy(F.col("route").alias("f_route")).agg(F.sum("trip_count").alias("fact_trips"))
    joined = observed.join(counted, observed.o_route.eqNullSafe(counted.f_route), "full")
    obs = F.coalesce(F.col("observations"), F.lit(0)).cast("bigint")
    fct = F.coalesce(F.col("fact_trips"), F.lit(0)).cast("bigint")
    return joined.select(
        F.coalesce(F.col("o_route"), F.col("f_route")).alias("route"),
        obs.alias("observations"),
        fct.alias("fact_trips"),
        (fct - obs).alias("extra"),
    )
