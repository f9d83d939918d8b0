"""Scanning a landing folder into numbered lines, across file splits."""

from __future__ import annotations

import os

from roadflow.plans import landing as L
from roadflow.sources import storage
from roadflow.sources.landing import read_cleaned_files, scan_landing


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("\n".join(lines) + "\n")


def test_scan_numbers_lines_across_splits(spark, scratch):
    root = os.path.join(scratch, "scan", "landing")
    # Made-up landed files: a large trips file that is read in many splits, a
    # routes file with a header carrying spaces, and a header-only file.
    trips = ["timestamp,route,link"] + [f"20310501-{i % 24:02d}{i % 60:02d},{i % 7},{i}" for i in range(3000)]
    _write(os.path.join(root, "trips", "2031-05", "part-1.csv"), trips)
    _write(os.path.join(root, "routes.csv"), ["route, link ,wkt", "1,2,string\r", "3,4"])
    _write(os.path.join(root, "seed", "notes", "only-header.csv"), ["a,b"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines, unreadable = scan_landing(spark, root)
        got = {(r.file_path, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {("landing/trips/2031-05/part-1.csv", i + 1): text for i, text in enumerate(trips)}
    expected.update({("landing/routes.csv", 1): "route, link ,wkt", ("landing/routes.csv", 2): "1,2,string",
                     ("landing/routes.csv", 3): "3,4", ("landing/seed/notes/only-header.csv", 1): "a,b"})
    assert got == expected and not unreadable

    result = L.clean(spark.createDataFrame([(p, n, t) for (p, n), t in got.items()],
                                           "file_path string, line_no bigint, line string"))
    summary = {r.file_path: (r.header, r.data_lines, r.kept_lines) for r in result.summary.collect()}
    assert summary["landing/routes.csv"] == ("route,link,wkt", 2, 1)
    assert summary["landing/trips/2031-05/part-1.csv"] == ("timestamp,route,link", 3000, 3000)


def test_a_landing_folder_becomes_cleaned_copies(spark, scratch):
    root, location = os.path.join(scratch, "folder", "landing"), os.path.join(scratch, "folder", "cleaned")
    # Made-up landed file with one line too short.
    _write(os.path.join(root, "trips", "may.csv"), ["a, b", " 1 ,2", "3", "4,5"])
    for run in range(2):
        found = L.clean_landing_folder(spark, root, location).collect()
        assert [(r.file_path, r.header, r.kept_lines, r.rejected_lines) for r in found] == [
            ("landing/trips/may.csv", "a,b", 2, 1)]
        copy = storage.current_version(spark, location) + "/landing/trips/may_cleaned.csv"
        assert sorted(map(tuple, spark.read.csv(copy, header=True).collect())) == [("1", "2"), ("4", "5")]
        assert os.path.basename(storage.current_version(spark, location)).startswith(f"v-{run + 1:020d}-")


def test_unreadable_files_are_skipped_and_named(spark, scratch):
    root, location = os.path.join(scratch, "unreadable", "landing"), os.path.join(scratch, "unreadable", "cleaned")
    _write(os.path.join(root, "good.csv"), ["a,b", "1,2"])
    # Deliberately broken for this test: contents that do not fit their checksum, and bytes that are no text.
    _write(os.path.join(root, "sub", "broken.csv"), ["a,b", "1,2"])
    with open(os.path.join(root, "sub", ".broken.csv.crc"), "wb") as handle:
        handle.write(b"crc\0\0\0\2\0\1\2\3\4")
    with open(os.path.join(root, "packed.csv"), "wb") as handle:
        handle.write(b"a,b\n\xff\xfe,2\n")
    found = {r.file_path: (r.readable, r.kept_lines) for r in L.clean_landing_folder(spark, root, location).collect()}
    assert found == {"landing/good.csv": (True, 1), "landing/sub/broken.csv": (False, None), "landing/packed.csv": (False, None)}
    assert [tuple(r) for r in read_cleaned_files(spark, location).collect()] == [("landing/good.csv", "good_cleaned.csv", "1,2")]


def test_every_name_and_line_ending_counts(spark, scratch):
    root, location = os.path.join(scratch, "names", "landing"), os.path.join(scratch, "names", "cleaned")
    names = ["a.csv", "x/a.csv", "_hidden.csv", ".dot/deep/er/b", "plain.csv.gz", "two words%20 \u00e9.CSV", "a.csv.csv"]
    for number, name in enumerate(names):  # made-up files with all three line endings, one line too long
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as handle:
            handle.write(f"h , i\r\n{number}, 1\r{number},2\n\n{number},2\n1,2,3")
    summary = L.clean_landing_folder(spark, root, location).collect()
    assert sorted((r.file_path, r.header, r.kept_lines, r.rejected_lines) for r in summary) == \
        sorted((f"landing/{name}", "h,i", 3, 2) for name in names)
    copies = [("landing/" + name, name.rsplit("/", 1)[-1].replace(".csv", "_cleaned.csv"), line)
              for number, name in enumerate(names) for line in (f"{number},1", f"{number},2", f"{number},2")]
    assert sorted(tuple(r) for r in read_cleaned_files(spark, location).collect()) == sorted(copies)
    assert storage.read_current(spark, location + "_rejects").count() == 2 * len(names)
