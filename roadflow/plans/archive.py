"""The observation archive: deliveries are taken in once, whatever is sent again.

Every run of the job adds one part to each of three tables under ``root``:

    archive      observations, the opening stock being part 0
    quarantine   incomplete rows with their batch id
    ledger       what became of each batch

The ledger's part is written last and makes the run count: parts of the other
tables without one are not read, and the next run writes them anew. The fact
table follows from the archive's parts, each aggregated once. So a job that was
stopped anywhere is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas
from roadflow.operators import deliveries as DL
from roadflow.operators import dimensions as D
from roadflow.operators import incremental as INC
from roadflow.operators import staging as ST
from roadflow.operators.sizing import all_at_most, broadcast_if_small
from roadflow.session import checkpoint_dir, scratch_path
from roadflow.sources import storage
from roadflow.sources import tables as T
from roadflow.streaming.batches import batch_location, committed_batches, publish_batch, read_batches

OBSERVATION = schemas.TRIPS_RAW.fieldNames()


def runs_taken(spark: SparkSession, root: str) -> int:
    return len(committed_batches(spark, storage.table_location(spark, "ledger", root)))


def archived(spark: SparkSession, root: str) -> DataFrame:
    """All archived observations."""
    return read_batches(spark, storage.table_location(spark, "archive", root), schemas.TRIPS_RAW, runs_taken(spark, root))


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """All incomplete rows that were set aside, with their batch id."""
    return read_batches(spark, storage.table_location(spark, "quarantine", root), schemas.TRIP_ARRIVALS,
                        runs_taken(spark, root))


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row for every batch ever delivered."""
    return read_batches(spark, storage.table_location(spark, "ledger", root), DL.LEDGER_SCHEMA)


def take_in(arrivals: DataFrame, opening: DataFrame, root: str) -> None:
    """Add the batches that the archive at ``root`` does not know yet. A new
    archive starts with the observations in ``opening``."""
    spark = arrivals.sparkSession

    def add_run(**parts: DataFrame) -> None:
        number = runs_taken(spark, root)
        for name in ("archive", "quarantine", "ledger"):
            publish_batch(parts[name], storage.table_location(spark, name, root), number)

    if runs_taken(spark, root) == 0:
        add_run(archive=opening.select(*OBSERVATION), quarantine=spark.createDataFrame([], schemas.TRIP_ARRIVALS),
                ledger=spark.createDataFrame([], DL.LEDGER_SCHEMA))
    checkpoint_dir(spark)
    batches = DL.new_batches(arrivals, ledger(spark, root)).checkpoint()
    if not batches.isEmpty():
        rows = arrivals.join(broadcast_if_small(batches.where("repeat_of IS NULL").select("batch_id")), "batch_id")
        add_run(archive=rows.where(~DL.incomplete(OBSERVATION)).select(*OBSERVATION),
                quarantine=rows.where(DL.incomplete(OBSERVATION)).select("batch_id", *OBSERVATION), ledger=batches)


def update_fact(routes: DataFrame, junctions: DataFrame, root: str) -> None:
    """Bring table ``fact_trips`` up to the archive.

    Only parts of the archive that the fact lacks are read, all in one pass. Partial results are
    kept for one state of the route and junction lists: when a list changes, all
    parts are aggregated again.
    """
    spark = routes.sparkSession
    lists = " ".join(df.agg(DL.contents(df, df.columns)).first()[0] for df in (routes, junctions))
    done = storage.table_location(spark, "fact_updates", root)
    runs = runs_taken(spark, root)
    if storage.current_version(spark, done) and storage.read_current(spark, done).first()[:] == (runs, lists):
        return
    state = storage.table_location(spark, "fact_state_" + lists.replace(" ", "_"), root)
    dims = D.dim_routes(ST.stg_routes(routes)), D.dim_junctions(ST.stg_junctions(junctions))
    small = all_at_most([routes, junctions])
    merged = max((last for _, _, last, _ in INC.current_runs(spark, state)), default=-1)
    archive = storage.table_location(spark, "archive", root)
    parts = [storage.current_version(spark, batch_location(archive, number)) for number in range(merged + 1, runs)]
    if parts:
        new = spark.read.schema(schemas.TRIPS_RAW).parquet(*parts)
        INC.merge_into_store(INC.partial_state(ST.stg_trips(new), *dims, small), state, runs - 1, first=merged + 1)
    storage.publish(INC.state_to_fact(INC.read_store(spark, state)), storage.table_location(spark, "fact_trips", root))
    storage.publish(spark.createDataFrame([(runs, lists)], "runs int, lists string"), done)


def archive_arrivals(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Take the delivered batches into the archive and the fact table at
    ``root`` (a new archive in the checkpoint folder by default) and report what
    became of every batch. Run again on the same batches, it changes nothing."""
    root = root or scratch_path(spark, "archive")
    take_in(T.trip_arrivals(spark, tables_dir), T.trips_raw(spark, tables_dir), root)
    update_fact(T.routes(spark, tables_dir), T.junctions(spark, tables_dir), root)
    return ledger(spark, root).drop("contents")


ARCHIVE_ARRIVALS_SQL = f"""
WITH rows_of AS (SELECT batch_id, {", ".join(f'"{c}"' for c in OBSERVATION)} FROM trip_arrivals),
batches AS (
  SELECT batch_id, count(*) AS "rows",
         count(*) FILTER (WHERE {" OR ".join(f'"{c}" IS NULL' for c in OBSERVATION)}) AS incomplete,
         list_sort(list(row({", ".join(f'"{c}"' for c in OBSERVATION)}))) AS contents
  FROM rows_of GROUP BY batch_id),
firsts AS (SELECT *, min(batch_id) OVER (PARTITION BY contents) AS first_id FROM batches)
SELECT batch_id, CASE WHEN first_id < batch_id THEN first_id END AS repeat_of, "rows",
       CASE WHEN first_id < batch_id THEN 0 ELSE incomplete END AS quarantined_rows,
       CASE WHEN first_id < batch_id THEN 0 ELSE "rows" - incomplete END AS archived_rows
FROM firsts
"""
