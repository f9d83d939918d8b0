"""The observation archive: against SQL, over several deliveries, after a stop."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.operators import incremental as INC
from roadflow.plans import archive as AC
from roadflow.plans import star
from roadflow.sources import storage
from roadflow.sources import tables as T
from tests.compare import check_against_sql


def _delivery(spark, *rows):
    """Made-up deliveries: (batch, stamp, travel time); the rest is alike."""
    return spark.createDataFrame([(batch, stamp, 1, 1, 1, stt, 1.0, 1, 2) for batch, stamp, stt in rows],
                                 schemas.TRIP_ARRIVALS)


def _files(root):
    return sorted(os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names)


def _fact_equals_rebuilt(spark, tables_dir, root):
    routes, junctions = T.routes(spark, tables_dir), T.junctions(spark, tables_dir)
    rebuilt = star.star_from_raw(AC.archived(spark, root), routes, junctions).fact
    kept = storage.read_current(spark, storage.table_location(spark, "fact_trips", root))
    rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in rebuilt.dtypes]
    rebuilt, kept = rebuilt.select(rounded), kept.select(rounded)
    assert kept.count() > 0
    assert kept.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(kept).isEmpty()


@pytest.fixture
def root(scratch):
    return os.path.join(scratch, f"archive-{uuid.uuid4().hex[:8]}")


def test_report_and_tables(spark, odd_dir, sf_mid, root):
    check_against_sql(AC.archive_arrivals(spark, sf_mid), sf_mid, AC.ARCHIVE_ARRIVALS_SQL)
    report = AC.archive_arrivals(spark, odd_dir, root)
    check_against_sql(report, odd_dir, AC.ARCHIVE_ARRIVALS_SQL)
    total = report.agg(F.sum("archived_rows"), F.sum("quarantined_rows")).first()
    assert AC.archived(spark, root).count() == T.trips_raw(spark, odd_dir).count() + total[0]
    assert AC.quarantined(spark, root).count() == total[1]
    _fact_equals_rebuilt(spark, odd_dir, root)
    before = _files(root)
    assert AC.archive_arrivals(spark, odd_dir, root).count() == report.count()
    assert _files(root) == before


def test_batches_are_compared_with_earlier_deliveries(spark, root):
    opening = _delivery(spark, (0, "20310501-0800", 9.0))
    first = _delivery(spark, (1, "20310501-0800", 1.0), (1, "20310501-0800", 1.0), (1, "bad", 0.0), (2, None, 1.0))
    AC.take_in(first, opening, root)
    later = _delivery(spark, (3, "bad", -0.0), (3, "20310501-0800", 1.0), (3, "20310501-0800", 1.0),  # as 1
                      (4, "20310501-0800", 1.0), (4, "bad", 0.0),  # one row fewer
                      (5, "", 1.0), (6, None, 1.0), (7, "", 1.0))
    AC.take_in(first.unionByName(later), opening, root)
    assert sorted(map(tuple, AC.ledger(spark, root).drop("contents").collect())) == [
        (1, None, 3, 0, 3), (2, None, 1, 1, 0), (3, 1, 3, 0, 0), (4, None, 2, 0, 2), (5, None, 1, 0, 1),
        (6, 2, 1, 0, 0), (7, 5, 1, 0, 0)]
    assert AC.archived(spark, root).count() == 1 + 3 + 2 + 1
    assert [r.batch_id for r in AC.quarantined(spark, root).collect()] == [2]


def test_new_parts_are_added_to_the_fact_in_one_pass(spark, sf_small, root):
    AC.archive_arrivals(spark, sf_small, root)
    [state] = [name for name in os.listdir(root + "/roadflow") if name.startswith("fact_state_")]
    assert [run[:3] for run in INC.current_runs(spark, f"{root}/roadflow/{state}")] == [(0, 0, 1)]
    _fact_equals_rebuilt(spark, sf_small, root)


def test_a_stopped_run_is_made_up_for(spark, sf_small, root, monkeypatch):
    arrivals, opening = T.trip_arrivals(spark, sf_small), T.trips_raw(spark, sf_small)
    lists = T.routes(spark, sf_small), T.junctions(spark, sf_small)
    AC.take_in(arrivals.where("batch_id % 2 = 0"), opening, root)
    AC.update_fact(*lists, root)
    known = AC.archived(spark, root).count()

    def stop_at_ledger(df, location, number):
        if location.endswith("ledger"):
            raise KeyboardInterrupt
        return publish(df, location, number)

    publish = AC.publish_batch
    monkeypatch.setattr(AC, "publish_batch", stop_at_ledger)
    with pytest.raises(KeyboardInterrupt):
        AC.take_in(arrivals, opening, root)
    monkeypatch.undo()
    assert AC.archived(spark, root).count() == known
    AC.take_in(arrivals, opening, root)
    total = AC.ledger(spark, root).agg(F.sum("archived_rows")).first()[0]
    assert AC.archived(spark, root).count() == opening.count() + total
    AC.update_fact(*lists, root)
    _fact_equals_rebuilt(spark, sf_small, root)
    changed = lists[0].where("route > 1").limit(5), lists[1].limit(0)
    AC.update_fact(*changed, root)
    fact = storage.read_current(spark, storage.table_location(spark, "fact_trips", root))
    assert fact.where("junction_start IS NOT NULL").isEmpty() and not fact.isEmpty()
