"""Landed-line cleaning and loading."""

from __future__ import annotations

import pytest

from roadflow.plans import landing as L
from roadflow.sources import storage
from tests.compare import check_against_sql, spark_rows

CASES = [
    (L.clean_landing_files, L.CLEAN_LANDING_FILES_SQL),
    (L.landing_rejects, L.LANDING_REJECTS_SQL),
    (L.landing_headers, L.LANDING_HEADERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_cleaning_matches_sql(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), odd_dir, sql)


# Made-up landed files for the test: a header with spaces, and the dirty
# line shapes the cleaner must handle.
DIRTY = [
    ("landing/x/a.csv", 1, "a, b ,c"),
    ("landing/x/a.csv", 2, "1,2,3"),
    ("landing/x/a.csv", 3, "1 ,\t2, 3\r"),
    ("landing/x/a.csv", 4, "1,2,"),
    ("landing/x/a.csv", 5, "1,2"),
    ("landing/x/a.csv", 6, "1,2,3,4"),
    ("landing/x/a.csv", 7, ""),
    ("landing/x/a.csv", 8, '1,"x,y",3'),
    ("landing/x/a.csv", 9, '1,"x",3'),
    ("landing/x/a.csv", 10, "a, b ,c"),
    ("landing/x/a.csv", 11, '"open,2,3'),
    ("landing/sub/b.csv", 1, "p,q"),
    ("landing/sub/b.csv", 2, "1,2"),
    ("landing/sub/empty.csv", 1, "only,header"),
]


def _dirty(spark):
    return spark.createDataFrame(DIRTY, "file_path string, line_no bigint, line string")


def test_dirty_lines_naive(spark):
    result = L.clean(_dirty(spark))
    kept = {(r.file_path, r.line_no): r.clean_line for r in result.kept.collect()}
    assert kept == {
        ("landing/x/a.csv", 2): "1,2,3",
        ("landing/x/a.csv", 3): "1,2,3",
        ("landing/x/a.csv", 4): "1,2,",
        ("landing/x/a.csv", 9): '1,"x",3',
        ("landing/x/a.csv", 10): "a,b,c",
        ("landing/x/a.csv", 11): '"open,2,3',
        ("landing/sub/b.csv", 2): "1,2",
    }
    rejected = {(r.line_no, r.field_count) for r in result.rejected.collect()}
    assert rejected == {(5, 2), (6, 4), (7, 1), (8, 4)}
    summary = {r.file_path: (r.header, r.field_count, r.data_lines, r.kept_lines, r.rejected_lines)
               for r in result.summary.collect()}
    assert summary["landing/x/a.csv"] == ("a,b,c", 3, 10, 6, 4)
    assert summary["landing/sub/empty.csv"] == ("only,header", 2, 0, 0, 0)


def test_dirty_lines_quote_aware(spark):
    result = L.clean(_dirty(spark), quote_aware=True)
    kept = {r.line_no: r.clean_line for r in result.kept.where("file_path = 'landing/x/a.csv'").collect()}
    assert kept[8] == '1,"x,y",3'
    assert 11 not in kept and 5 not in kept
    assert kept[3] == "1,2,3"


def test_cleaned_copies_start_with_header(spark, scratch):
    lines = _dirty(spark)
    result = L.clean(lines)
    from roadflow.sources import landing as LD
    location = scratch + "/cleaned-copies"
    version = LD.publish_cleaned_files(result.kept, result.headers, location, chunk_lines=3)
    assert storage.list_files(spark, version) == ["_SUCCESS", "landing"]
    assert storage.list_files(spark, version + "/landing/sub") == ["b_cleaned.csv", "empty_cleaned.csv"]
    back = spark.read.csv(version + "/landing/x/a_cleaned.csv", header=True, quote="")
    assert back.columns == ["a", "b", "c"]
    kept = [r.clean_line for r in result.kept.where("file_path = 'landing/x/a.csv'").orderBy("line_no").collect()]
    assert sorted(",".join(value or "" for value in row) for row in back.collect()) == sorted(kept)
    assert spark.read.csv(version + "/landing/sub/empty_cleaned.csv", header=True).columns == ["only", "header"]
    assert storage.current_version(spark, location) == version


def test_load_fails_whole_table_on_bad_value(spark, scratch):
    # Made-up trips lines: the second data line holds a value that is not a number.
    lines = spark.createDataFrame([
        ("landing/trips/m/p.csv", 1, "timestamp,route,link,direction,stt,acc_stt,tcs1,tcs2"),
        ("landing/trips/m/p.csv", 2, '20310501-0000,1,2,3,"4.5",5,6,'),
        ("landing/routes.csv", 1, "route,link,direction,tcs1,tcs2,wkt"),
        ("landing/routes.csv", 2, "1,2,3,4,5,string"),
        ("landing/routes.csv", 3, "1,2,x,4,5,string"),
    ], "file_path string, line_no bigint, line string")
    result = L.clean(lines)
    root = scratch + "/load-root"
    report = {r["table_name"]: r for r in L.load_raw_tables_from(lines, result.kept, root)}
    assert report["trips_raw"]["status"] == "loaded" and report["trips_raw"]["rows_loaded"] == 1
    assert report["routes"]["status"] == "failed" and report["routes"]["rows_loaded"] == 0
    assert report["junctions"]["files"] == 0
    trips = L.loaded_table(spark, "trips_raw", root).collect()
    assert trips[0].stt == 4.5 and trips[0].tcs2 is None
    assert storage.current_version(spark, storage.table_location(spark, "routes", root)) is None


def test_load_raw_tables_reports_each_table(spark, odd_dir):
    rows = {r.table_name: r for r in L.load_raw_tables(spark, odd_dir).collect()}
    assert set(rows) == {"trips_raw", "routes", "junctions"}
    kept = spark_rows(L.clean_landing_files(spark, odd_dir, publish=False).where("file_path like 'landing/trips/%'"))
    assert {row.status for row in rows.values()} == {"loaded"}
    assert rows["trips_raw"].rows_loaded == len(kept)
