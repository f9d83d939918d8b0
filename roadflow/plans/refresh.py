"""The scheduled refresh: clean landed files, load the raw tables, check
their quality and rebuild the models; plus the model-building job alone and
the fact table's partitioned publish.

Every output is replaced through ``sources.storage``: a new version is
written completely and then committed, so a run stopped at any point leaves
each table with its complete old or complete new content, and simply running
again produces what one uninterrupted run produces.

Jobs accept an ``on_step`` callback, called with a step name before each
step starts (cleaning, each load, the quality report, each model); it is a
hook for progress reporting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.operators import fact as FT
from roadflow.operators import quality as Q
from roadflow.operators.sizing import all_at_most
from roadflow.plans import landing as LJ
from roadflow.plans.star import star, star_from_raw
from roadflow.sources import landing as LD
from roadflow.sources import storage
from roadflow.sources import tables as T

MODEL_NAMES = ("stg_trips_raw", "stg_routes", "stg_junctions", "dim_routes", "dim_junctions", "dim_time",
               "fact_trips")
RAW_NAMES = ("trips_raw", "routes", "junctions")
STAGING_VIEWS = MODEL_NAMES[:3]

Step = Callable[[str], None] | None


def _step(on_step: Step, name: str) -> None:
    if on_step is not None:
        on_step(name)


def build_models(trips_raw: DataFrame, routes: DataFrame, junctions: DataFrame, root: str | None = None,
                 on_step: Step = None) -> dict[str, int]:
    """Publish the staging views, then the dimensions, then the fact read
    from the published dimensions; return each model's row count."""
    spark = trips_raw.sparkSession
    models = star_from_raw(trips_raw, routes, junctions)
    counts: dict[str, int] = {}
    for name, df in (("stg_trips_raw", models.stg_trips), ("stg_routes", models.stg_routes),
                     ("stg_junctions", models.stg_junctions)):
        _step(on_step, f"model:{name}")
        df.createOrReplaceTempView(name)
        counts[name] = spark.table(name).count()
    published: dict[str, DataFrame] = {}
    for name, df in (("dim_routes", models.dim_routes), ("dim_junctions", models.dim_junctions),
                     ("dim_time", models.dim_time)):
        _step(on_step, f"model:{name}")
        location = storage.table_location(spark, name, root)
        published[name] = storage.publish_and_read(df, location)
        counts[name] = published[name].count()
    _step(on_step, "model:fact_trips")
    small = all_at_most([published["dim_routes"], published["dim_junctions"]])
    fact = FT.fact_trips(spark.table("stg_trips_raw"), published["dim_routes"], published["dim_junctions"],
                         broadcast_dims=small)
    location = storage.table_location(spark, "fact_trips", root)
    counts["fact_trips"] = storage.publish_and_read(fact, location, schemas.FACT_TRIPS).count()
    return counts


def transform_models(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild all seven models from the raw tables; one row per model."""
    counts = build_models(T.trips_raw(spark, tables_dir), T.routes(spark, tables_dir),
                          T.junctions(spark, tables_dir), root)
    return spark.createDataFrame([(n, counts[n]) for n in MODEL_NAMES], "model_name string, row_count bigint")


def _current_count(spark: SparkSession, name: str, root: str | None) -> int:
    if name in STAGING_VIEWS:
        return spark.table(name).count() if spark.catalog.tableExists(name) else 0
    version = storage.current_version(spark, storage.table_location(spark, name, root))
    return spark.read.parquet(version).count() if version else 0


REFRESH_REPORT = "table_name string, row_count bigint, status string"


def full_refresh_from(lines: DataFrame, root: str | None = None, on_step: Step = None,
                      stop_on_quality_error: bool = False) -> list[tuple[str, int, str]]:
    """Run the whole refresh over landed lines; one (table, rows, status) per table."""
    spark = lines.sparkSession
    _step(on_step, "clean")
    cleaned = LJ.clean(lines)
    LD.publish_cleaned_files(cleaned.kept, cleaned.headers, storage.table_location(spark, "cleaned_landing", root),
                             broadcast_headers=cleaned.broadcast_headers)
    report = []
    for name in RAW_NAMES:
        _step(on_step, f"load:{name}")
        report.append(LJ.load_table(cleaned.kept, lines, name, root))
    status = {r["table_name"]: r["status"] for r in report}
    rows: list[tuple[str, int, str]] = []
    for r in report:
        rows.append((r["table_name"], _current_count(spark, r["table_name"], root), r["status"]))
    if any(s == "failed" for s in status.values()):
        return rows + [(n, _current_count(spark, n, root), "skipped") for n in MODEL_NAMES]

    raw = {n: LJ.loaded_table(spark, n, root) for n in RAW_NAMES}
    _step(on_step, "quality")
    small = all_at_most([raw["junctions"]])
    quality = Q.quality_report(raw["trips_raw"], raw["routes"], raw["junctions"], broadcast_ids=small)
    checks = storage.publish_and_read(quality, storage.table_location(spark, "quality_report", root))
    if stop_on_quality_error and checks.where(F.col("status") == "error").limit(1).count() > 0:
        return rows + [(n, _current_count(spark, n, root), "skipped") for n in MODEL_NAMES]
    counts = build_models(raw["trips_raw"], raw["routes"], raw["junctions"], root, on_step)
    return rows + [(n, counts[n], "built") for n in MODEL_NAMES]


def full_refresh(spark: SparkSession, tables_dir: str, root: str | None = None, on_step: Step = None) -> DataFrame:
    """The monthly job over the landed lines of ``tables_dir``."""
    rows = full_refresh_from(T.landing_lines(spark, tables_dir), root, on_step)
    return spark.createDataFrame(rows, REFRESH_REPORT)


def publish_partitioned_fact(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the fact table partitioned by its date text and read it back.

    Undated rows form their own partition. Rows are gathered by date first, so
    that a date has few files; a date with very many rows is split over tasks.
    The read uses the fact's schema, so the partition column comes back as
    text, not as an inferred date.
    """
    fact = star(spark, tables_dir).fact
    location = storage.table_location(spark, "fact_trips_by_date", root)
    version = storage.publish(fact.hint("rebalance", "date"), location, partition_by=["date"])
    back = spark.read.schema(schemas.FACT_TRIPS).parquet(version)
    return back.select(*[f.name for f in schemas.FACT_TRIPS.fields])
