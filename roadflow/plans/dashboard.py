"""Dashboard jobs: the analysis frame, the filtered selection and every
figure, chart dataset, picker and table the dashboard shows.

Each job reads the raw tables, builds the star schema lazily and returns one
DataFrame; nothing is collected. The ``*_SQL`` constants state the same
results in plain SQL over the raw tables (see ``tests/``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import charts as C
from roadflow.operators import dimensions as D
from roadflow.operators import frame as FR
from roadflow.operators import kpis as K
from roadflow.operators import staging as ST
from roadflow.plans.star import STAR_CTES_SQL, star
from roadflow.sources import tables as T


def frame(spark: SparkSession, tables_dir: str, fan_out: bool = True, compact: bool = False) -> DataFrame:
    """The analysis frame over the raw tables in ``tables_dir``.

    ``compact=True`` gives each dated fact row once with its ``copies``
    (``frame.compact_frame``): every aggregate over the frame is computed on
    that form, about twenty times fewer rows than the fanned-out frame.
    """
    models = star(spark, tables_dir)
    attrs = D.route_attributes(models.dim_routes) if fan_out else None
    if compact:
        return FR.compact_frame(models.dated_fact, attrs, models.dims_broadcast, dated=True)
    return FR.analysis_frame(models.dated_fact, attrs, fan_out, models.dims_broadcast, dated=True)


def selection(spark: SparkSession, tables_dir: str, start_date=None, end_date=None,
              hour_lo: int = FR.DEFAULT_HOUR_LO, hour_hi: int = FR.DEFAULT_HOUR_HI,
              trip_type=FR.ALL, route=FR.ALL, fan_out: bool = True, compact: bool = False) -> DataFrame:
    """The filtered analysis frame; defaults are the dashboard's."""
    return FR.apply_filters(frame(spark, tables_dir, fan_out, compact), start_date, end_date, hour_lo, hour_hi,
                            trip_type, route)


def compact_selection(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """The filtered frame in compact form (rows with ``copies``)."""
    return selection(spark, tables_dir, compact=True, **filters)


def build_analysis_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frame(spark, tables_dir)


def filtered_selection(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return selection(spark, tables_dir, **filters)


def dashboard_kpis(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return K.kpis(compact_selection(spark, tables_dir, **filters))


def kpi_labels(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return K.kpi_labels(dashboard_kpis(spark, tables_dir, **filters))


def kpis_without_fan_out(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return K.kpis(selection(spark, tables_dir, fan_out=False, compact=True, **filters))


def weighted_kpis(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return K.kpis(selection(spark, tables_dir, fan_out=False, compact=True, **filters), weighted=True)


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.filter_options(frame(spark, tables_dir, compact=True))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.date_bounds(frame(spark, tables_dir, compact=True))


def hourly_travel_time(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return C.hourly_travel_time(compact_selection(spark, tables_dir, **filters))


def hourly_volume(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return C.hourly_volume(compact_selection(spark, tables_dir, **filters))


def peak_hour_by_route(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return C.peak_hour_by_route(compact_selection(spark, tables_dir, **filters))


def weekday_volume(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return C.weekday_volume(compact_selection(spark, tables_dir, **filters))


def travel_time_histogram(spark: SparkSession, tables_dir: str, bins: int = C.HISTOGRAM_BINS,
                          **filters) -> DataFrame:
    return C.travel_time_histogram(compact_selection(spark, tables_dir, **filters), bins)


def sampled_travel_time_histogram(spark: SparkSession, tables_dir: str, n: int = 100_000,
                                  bins: int = C.HISTOGRAM_BINS, seed: int | None = None, **filters) -> DataFrame:
    return C.sampled_travel_time_histogram(selection(spark, tables_dir, **filters), n, bins, seed)


def junction_pair_counts(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return C.junction_pair_counts(compact_selection(spark, tables_dir, **filters))


def top_junction_pairs(spark: SparkSession, tables_dir: str, k: int = 10, **filters) -> DataFrame:
    return C.top_junction_pairs(compact_selection(spark, tables_dir, **filters), k)


def top_start_junctions(spark: SparkSession, tables_dir: str, k: int = 10, **filters) -> DataFrame:
    return C.top_start_junctions(compact_selection(spark, tables_dir, **filters), k)


def top_end_junctions(spark: SparkSession, tables_dir: str, k: int = 10, **filters) -> DataFrame:
    return C.top_end_junctions(compact_selection(spark, tables_dir, **filters), k)


def route_stats(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return C.route_stats(compact_selection(spark, tables_dir, **filters))


def slowest_routes(spark: SparkSession, tables_dir: str, k: int = 10, **filters) -> DataFrame:
    """The k routes with the highest mean travel time, 06:00 to 20:59 by default."""
    return C.slowest_routes(compact_selection(spark, tables_dir, **filters), k)


def top_routes(spark: SparkSession, tables_dir: str, k: int = 3, **filters) -> DataFrame:
    return C.top_routes(compact_selection(spark, tables_dir, **filters), k)


def daily_top_routes(spark: SparkSession, tables_dir: str, k: int = 3, **filters) -> DataFrame:
    return C.daily_top_routes(compact_selection(spark, tables_dir, **filters), k)


def busiest_route_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest route of the default selection, as a one-row ``route`` column."""
    return dashboard_kpis(spark, tables_dir).select(F.col("busiest_route").alias("route"))


def daily_route_trend(spark: SparkSession, tables_dir: str, route=None, **filters) -> DataFrame:
    """Daily mean travel time of one route. Without a route, the busiest
    route of the default selection is used (found by a scalar subquery)."""
    chosen = route if route is not None else busiest_route_id(spark, tables_dir).scalar()
    return C.daily_route_trend(compact_selection(spark, tables_dir, route=chosen, **filters))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 100, **filters) -> DataFrame:
    models = star(spark, tables_dir)
    attrs = D.route_attributes(models.dim_routes)
    compact = FR.apply_filters(FR.compact_frame(models.dated_fact, attrs, models.dims_broadcast, dated=True), **filters)
    return C.preview_rows(compact, n, attrs, models.dims_broadcast)


def default_routes(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The smallest route ids of the fact table. A route is in the fact when an
    observation of it has a travel time, so the fact itself isn't built."""
    return C.default_routes(ST.stg_trips(T.trips_raw(spark, tables_dir)).where(F.col("stt").isNotNull()), n)


def _chosen_routes(spark: SparkSession, tables_dir: str, routes) -> list[int]:
    return [row.route for row in default_routes(spark, tables_dir).collect()] if routes is None else list(routes)


def daily_travel_time_for_routes(spark: SparkSession, tables_dir: str, routes=None) -> DataFrame:
    """Daily mean over a list of routes on the plain fact (default: the three
    smallest route ids)."""
    return C.daily_travel_time_for_routes(star(spark, tables_dir).dated_fact, _chosen_routes(spark, tables_dir, routes))


def route_volume(spark: SparkSession, tables_dir: str, routes=None) -> DataFrame:
    """Summed trip count per chosen route on the plain fact."""
    return C.route_volume(star(spark, tables_dir).fact, _chosen_routes(spark, tables_dir, routes))


def fact_row_cap(spark: SparkSession, tables_dir: str, n: int = 200_000) -> DataFrame:
    return C.fact_row_cap(star(spark, tables_dir).fact, n)


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

FRAME_CTES_SQL = STAR_CTES_SQL + r""",
analysis_frame AS (
  SELECT f.route, CAST(f.date AS DATE) AS date, f.time, f.avg_travel_time, f.trip_count, f.trip_type,
         f.junction_start, f.junction_end, CAST(substr(f.time, 1, 2) AS INTEGER) AS hour,
         dayname(CAST(f.date AS DATE)) AS day_of_week, a.link, a.direction_name
  FROM fact_trips f
  LEFT JOIN (SELECT DISTINCT route, link, direction_name FROM dim_routes) a ON f.route = a.route
  WHERE f.date IS NOT NULL AND f.time IS NOT NULL),
plain_frame AS (
  SELECT route, CAST(date AS DATE) AS date, time, avg_travel_time, trip_count, trip_type,
         CAST(substr(time, 1, 2) AS INTEGER) AS hour
  FROM fact_trips WHERE date IS NOT NULL AND time IS NOT NULL),
sel AS (SELECT * FROM analysis_frame WHERE hour BETWEEN 6 AND 20),
plain_sel AS (SELECT * FROM plain_frame WHERE hour BETWEEN 6 AND 20)
"""


def _w(select: str) -> str:
    return "WITH " + FRAME_CTES_SQL + select


def _kpi_sql(source: str) -> str:
    return _w(f"""
SELECT CAST(count(*) AS BIGINT) AS total_trips, avg(avg_travel_time) AS average_travel_time,
       CAST((SELECT hour FROM {source} GROUP BY hour ORDER BY sum(trip_count) DESC, hour LIMIT 1) AS INTEGER)
         AS peak_hour,
       CAST((SELECT route FROM {source} WHERE route IS NOT NULL GROUP BY route
             ORDER BY count(*) DESC, route LIMIT 1) AS INTEGER) AS busiest_route
FROM {source}""")


ANALYSIS_FRAME_SQL = _w("SELECT * FROM analysis_frame")
FILTERED_SELECTION_SQL = _w("SELECT * FROM sel")
DASHBOARD_KPIS_SQL = _kpi_sql("sel")
KPIS_WITHOUT_FAN_OUT_SQL = _kpi_sql("plain_sel")
PEAK_HOUR_BY_ROUTE_SQL = _w("""
SELECT route, hour AS peak_hour, CAST(volume AS BIGINT) AS trip_count
FROM (SELECT route, hour, sum(trip_count) AS volume FROM sel WHERE route IS NOT NULL GROUP BY route, hour)
QUALIFY row_number() OVER (PARTITION BY route ORDER BY volume DESC, hour) = 1
""")
WEIGHTED_KPIS_SQL = _w("""
SELECT CAST(coalesce(sum(trip_count), 0) AS BIGINT) AS total_trips,
       sum(avg_travel_time * trip_count) / sum(trip_count) AS average_travel_time,
       CAST((SELECT hour FROM plain_sel GROUP BY hour ORDER BY sum(trip_count) DESC, hour LIMIT 1) AS INTEGER)
         AS peak_hour,
       CAST((SELECT route FROM plain_sel WHERE route IS NOT NULL GROUP BY route
             ORDER BY sum(trip_count) DESC, route LIMIT 1) AS INTEGER) AS busiest_route
FROM plain_sel""")
FILTER_OPTIONS_SQL = _w("""
SELECT 'trip_type' AS option_kind, trip_type AS value,
       CAST(row_number() OVER (ORDER BY trip_type) AS INTEGER) AS position
FROM (SELECT DISTINCT trip_type FROM analysis_frame WHERE trip_type IS NOT NULL)
UNION ALL
SELECT 'route', CAST(route AS VARCHAR), CAST(row_number() OVER (ORDER BY route) AS INTEGER)
FROM (SELECT DISTINCT route FROM analysis_frame WHERE route IS NOT NULL)""")
DATE_BOUNDS_SQL = _w("SELECT min(date) AS min_date, max(date) AS max_date FROM analysis_frame")
HOURLY_TRAVEL_TIME_SQL = _w("SELECT hour, avg(avg_travel_time) AS avg_travel_time FROM sel GROUP BY hour")
HOURLY_VOLUME_SQL = _w("SELECT hour, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM sel GROUP BY hour")
WEEKDAY_VOLUME_SQL = _w("""
SELECT d.day_of_week, CAST(d.day_number AS INTEGER) AS day_number,
       CAST(coalesce(s.trip_count, 0) AS BIGINT) AS trip_count
FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4), ('Friday', 5),
             ('Saturday', 6), ('Sunday', 7)) d(day_of_week, day_number)
LEFT JOIN (SELECT day_of_week, sum(trip_count) AS trip_count FROM sel GROUP BY day_of_week) s
  ON s.day_of_week = d.day_of_week""")
TRAVEL_TIME_HISTOGRAM_SQL = "WITH " + FRAME_CTES_SQL + """,
bounds AS (SELECT min(avg_travel_time) AS lo, max(avg_travel_time) AS hi FROM sel)
SELECT CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * ((hi - lo) / 50.0) AS bin_lo,
       lo + bin * ((hi - lo) / 50.0) AS bin_hi, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT CASE WHEN hi = lo THEN 1
                  ELSE least(CAST(floor((avg_travel_time - lo) / ((hi - lo) / 50.0)) AS BIGINT) + 1, 50) END AS bin,
             lo, hi
      FROM sel, bounds WHERE avg_travel_time IS NOT NULL)
GROUP BY bin, lo, hi"""
JUNCTION_PAIR_COUNTS_SQL = _w("""
SELECT junction_start, junction_end, CAST(count(*) AS BIGINT) AS rows FROM sel
WHERE junction_start IS NOT NULL AND junction_end IS NOT NULL GROUP BY junction_start, junction_end""")
TOP_JUNCTION_PAIRS_SQL = _w("""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, junction_start, junction_end) AS INTEGER) AS rank,
       junction_start, junction_end, rows
FROM (SELECT junction_start, junction_end, CAST(count(*) AS BIGINT) AS rows FROM sel
      WHERE junction_start IS NOT NULL AND junction_end IS NOT NULL GROUP BY junction_start, junction_end)
ORDER BY rows DESC, junction_start, junction_end LIMIT 10""")
TOP_START_JUNCTIONS_SQL = _w("""
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, junction_start) AS INTEGER) AS rank,
       junction_start, trip_count
FROM (SELECT junction_start, CAST(count(*) AS BIGINT) AS trip_count FROM sel
      WHERE junction_start IS NOT NULL GROUP BY junction_start)
ORDER BY trip_count DESC, junction_start LIMIT 10""")
TOP_END_JUNCTIONS_SQL = _w("""
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, junction_end) AS INTEGER) AS rank,
       junction_end, trip_count
FROM (SELECT junction_end, CAST(count(*) AS BIGINT) AS trip_count FROM sel
      WHERE junction_end IS NOT NULL GROUP BY junction_end)
ORDER BY trip_count DESC, junction_end LIMIT 10""")
ROUTE_STATS_SQL = _w("""
SELECT route, avg(avg_travel_time) AS avg_travel_time, CAST(sum(trip_count) AS BIGINT) AS trip_count
FROM sel WHERE route IS NOT NULL GROUP BY route""")
SLOWEST_ROUTES_SQL = _w("""
SELECT CAST(row_number() OVER (ORDER BY avg_travel_time DESC, route) AS INTEGER) AS rank,
       route, avg_travel_time, trip_count
FROM (SELECT route, avg(avg_travel_time) AS avg_travel_time, CAST(sum(trip_count) AS BIGINT) AS trip_count
      FROM sel WHERE route IS NOT NULL GROUP BY route)
ORDER BY avg_travel_time DESC, route LIMIT 10""")
TOP_ROUTES_SQL = _w("""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, route) AS INTEGER) AS rank, route, rows
FROM (SELECT route, CAST(count(*) AS BIGINT) AS rows FROM sel WHERE route IS NOT NULL GROUP BY route)
ORDER BY rows DESC, route LIMIT 3""")
DAILY_TOP_ROUTES_SQL = _w("""
SELECT date, route, avg(avg_travel_time) AS avg_travel_time FROM sel
WHERE route IN (SELECT route FROM sel WHERE route IS NOT NULL GROUP BY route ORDER BY count(*) DESC, route LIMIT 3)
GROUP BY date, route""")
DAILY_ROUTE_TREND_SQL = _w("""
SELECT date, avg(avg_travel_time) AS avg_travel_time FROM sel
WHERE route = (SELECT route FROM sel WHERE route IS NOT NULL GROUP BY route ORDER BY count(*) DESC, route LIMIT 1)
GROUP BY date""")
PREVIEW_ROWS_SQL = _w("""
SELECT CAST(row_number() OVER (ORDER BY route NULLS FIRST, date NULLS FIRST, time NULLS FIRST,
         avg_travel_time NULLS FIRST, trip_count NULLS FIRST, trip_type NULLS FIRST, junction_start NULLS FIRST,
         junction_end NULLS FIRST, hour NULLS FIRST, day_of_week NULLS FIRST, link NULLS FIRST,
         direction_name NULLS FIRST) AS INTEGER) AS position, *
FROM sel
ORDER BY position LIMIT 100""")
DEFAULT_ROUTES_SQL = _w("""
SELECT CAST(row_number() OVER (ORDER BY route) AS INTEGER) AS position, route
FROM (SELECT DISTINCT route FROM fact_trips WHERE route IS NOT NULL) ORDER BY route LIMIT 3""")
DAILY_TRAVEL_TIME_FOR_ROUTES_SQL = _w("""
SELECT date, avg(avg_travel_time) AS avg_travel_time FROM fact_trips
WHERE date IS NOT NULL AND route IN (SELECT DISTINCT route FROM fact_trips WHERE route IS NOT NULL ORDER BY route LIMIT 3)
GROUP BY date""")
ROUTE_VOLUME_SQL = _w("""
SELECT route, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM fact_trips
WHERE route IN (SELECT DISTINCT route FROM fact_trips WHERE route IS NOT NULL ORDER BY route LIMIT 3)
GROUP BY route""")


def export_selection_csv(spark: SparkSession, tables_dir: str, as_of=None, folder: str | None = None,
                         **filters) -> DataFrame:
    """Export the whole selection as one CSV file ``traffic_<as_of>.csv``
    (default: today's date) and return the file read back."""
    import datetime as _dt

    from roadflow import schemas
    from roadflow.sources import export, storage

    day = as_of if as_of is not None else _dt.date.today()
    target_folder = folder or storage.table_location(spark, "exports")
    models = star(spark, tables_dir)
    attrs = D.route_attributes(models.dim_routes)
    sel = FR.apply_filters(FR.compact_frame(models.dated_fact, attrs, models.dims_broadcast, dated=True), **filters)
    text = export.selection_text(sel, attrs, models.dims_broadcast)
    path = export.export_text(text, FR.FRAME_COLUMNS, target_folder, day)
    return export.read_export(spark, path, schemas.ANALYSIS_FRAME)


def dashboard_results(spark: SparkSession, tables_dir: str, as_of=None, export_folder: str | None = None,
                      **filters) -> dict[str, DataFrame]:
    """Every dashboard result for one filter choice, from one selection.

    The compact selection is stored once in the shared checkpoint folder, as
    Parquet, so the fact and frame are computed a single time and every result
    below reads the columns that it needs; only the export expands the rows, into a
    folder of compressed CSV parts with headers that are written in parallel. With a route filter the route's daily trend is
    shown, otherwise the daily trend of the three busiest routes.
    """
    import datetime as _dt

    from roadflow import schemas
    from roadflow.session import join_path, scratch_path
    from roadflow.sources import export, storage

    models = star(spark, tables_dir)
    attrs = D.route_attributes(models.dim_routes)
    small = models.dims_broadcast
    sel = FR.apply_filters(FR.compact_frame(models.dated_fact, attrs, small, dated=True), **filters)
    stored = scratch_path(spark, "selection")
    sel.write.parquet(stored)
    sel = spark.read.schema(sel.schema).parquet(stored)
    route = filters.get("route", FR.ALL)
    one_route = route is not None and not (isinstance(route, str) and route == FR.ALL)
    figures = K.kpis(sel)
    results = {
        "kpis": figures,
        "kpi_labels": K.kpi_labels(figures),
        "hourly_travel_time": C.hourly_travel_time(sel),
        "hourly_volume": C.hourly_volume(sel),
        "weekday_volume": C.weekday_volume(sel),
        "travel_time_histogram": C.travel_time_histogram(sel),
        "top_junction_pairs": C.top_junction_pairs(sel),
        "top_start_junctions": C.top_start_junctions(sel),
        "top_end_junctions": C.top_end_junctions(sel),
        "slowest_routes": C.slowest_routes(sel),
        "daily_trend": C.daily_route_trend(sel) if one_route else C.daily_top_routes(sel),
        "preview_rows": C.preview_rows(sel, 100, attrs, small),
    }
    day = as_of if as_of is not None else _dt.date.today()
    location = join_path(export_folder or storage.table_location(spark, "exports"), export.export_name(day))
    path = export.publish_parts(export.selection_text(sel, attrs, small), FR.FRAME_COLUMNS, location)
    results["export"] = export.read_export(spark, path, schemas.ANALYSIS_FRAME)
    return results


def dashboard_refresh(spark: SparkSession, tables_dir: str, root: str | None = None, **filters) -> DataFrame:
    """Compute every dashboard result in one run and publish each as the table
    ``refresh_<result name>``; one row per result with its stored row count."""
    from roadflow.sources import storage

    counts = []
    for name, result in dashboard_results(spark, tables_dir, **filters).items():
        if name != "export":  # stored already, as CSV
            location = storage.table_location(spark, f"refresh_{name}", root)
            storage.publish(result, location)
            result = storage.read_current(spark, location)
        counts.append((name, result.count()))
    return spark.createDataFrame(counts, "result_name string, row_count bigint")
