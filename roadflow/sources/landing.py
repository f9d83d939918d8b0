"""Landed CSV files: scanning a landing folder into numbered lines, and
publishing the cleaned copies.

Scanning reads every file under a folder (sub-folders included, whatever a
file is called) as text and numbers each file's lines from 1 without moving
any line between tasks: lines are counted per file split, a running total over
the splits of each file (one small table) gives every split its first line
number, and each line adds its position within the split. A file that cannot
be read, or is not UTF-8 text, is left out and named.

Publishing writes each landed file's kept lines as its cleaned copy
``<base name>_cleaned.csv`` (every ``.csv`` of the base name replaced), in
the file's relative folder. A copy is a folder of part files, one per block
of ``CHUNK_LINES`` lines, and every part starts with the cleaned header, so
``spark.read.csv(path, header=True)`` reads a copy back exactly and a large
file is written by many tasks in parallel.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.operators.cleaning import cleaned_file_name
from roadflow.operators.sizing import all_at_most, maybe_broadcast
from roadflow.session import checkpoint_dir, join_path, scratch_path
from roadflow.sources import storage

# Lines per part file of a cleaned copy.
CHUNK_LINES = 1_000_000
# Copies that are given their names at the same time.
RENAME_THREADS = 16


# Names that Spark passes over (hidden files and folders), takes for a pattern
# or would decompress.
SPECIAL_NAME = re.compile(r"(^|/)[_.]|[][{}*?\\]|\.(gz|gzip|bz2|deflate|zst|snappy|lz4)$", re.IGNORECASE)


def scan_landing(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Every line of every file under ``folder`` as (file_path, line_no, line),
    and the files that could not be read.

    ``file_path`` is relative to ``folder``'s parent, ``line_no`` counts from 1.
    A carriage return, a newline or the two together end a line. Files under
    special names are read through copies in the scratch folder.

    The scan is checkpointed before numbering: the per-split positions depend
    on how the files were split, so both numbering passes must see the same
    split layout.
    """
    checkpoint_dir(spark)
    root = _without_scheme(storage.qualified_uri(spark, folder)).rstrip("/")
    copies = scratch_path(spark, "landed")
    plain, copied, unreadable = [], [], []
    for path in map(_without_scheme, storage.files_below(spark, folder)):
        relative = path[len(root) + 1:]
        if not SPECIAL_NAME.search(relative):
            plain.append(path)
            continue
        copy = join_path(copies, *[f"~{part}" for part in relative.split("/")]) + ".text"
        try:
            storage.copy_file(spark, path, copy)
            copied = [copies]
        except Py4JJavaError:
            unreadable.append(path)
    raw = _readable_lines(spark, plain, copied, unreadable)
    splits = raw.groupBy("full_path", "block").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n"), F.bool_and(F.is_valid_utf8("line")).alias("text"))
    # Spark gives paths percent-encoded.
    splits = splits.withColumn(
        "file_path", _landed_name(F.url_decode(F.replace("full_path", F.lit("+"), F.lit("%2B"))), root, copies))
    no_text = splits.where("not text").select("file_path").distinct()
    by_file = Window.partitionBy("full_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(by_file), F.lit(0))) \
        .join(no_text, "file_path", "left_anti")
    splits = maybe_broadcast(splits, all_at_most([splits]))
    numbered = raw.join(splits, ["full_path", "block"]).select(
        "file_path",
        (F.col("before") + (F.col("row_id") - F.col("first_id")) + 1).cast("bigint").alias("line_no"),
        "line",
    )
    name = root.rsplit("/", 1)[-1]
    return numbered, sorted([name + path[len(root):] for path in unreadable] + [row.file_path for row in no_text.collect()])


def _readable_lines(spark: SparkSession, files: list[str], folders: list[str], unreadable: list[str]) -> DataFrame:
    """Checkpointed lines of ``files`` and of all files in ``folders``. When
    reading fails on one of ``files``, it moves to ``unreadable`` and the rest
    is read anew."""
    while files or folders:
        lines = spark.read.option("recursiveFileLookup", "true").text([*files, *folders]).select(
            F.col("_metadata.file_path").alias("full_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line"),
        )
        try:
            return lines.checkpoint()
        except Py4JJavaError as error:
            path = _failed_file(error)
            if path not in files:
                raise
            files.remove(path)
            unreadable.append(path)
    return spark.createDataFrame([], "full_path string, block bigint, row_id bigint, line string")


def _failed_file(error: Py4JJavaError) -> str | None:
    """The file whose reading made a job fail, None if it failed otherwise."""
    found = re.search(r"\[FAILED_READ_FILE\S*\] Encountered error while reading file (.+?)\. ", str(error))
    return found and unquote(_without_scheme(found.group(1)))


def _landed_name(full_path: Column, root: str, copies: str) -> Column:
    """Path of a file relative to the parent of the folder at ``root``."""
    path = F.regexp_replace(full_path, SCHEME_AND_AUTHORITY, "")
    copied = _without_scheme(copies)
    relative = F.when(path.startswith(copied + "/"), F.regexp_replace(
        F.regexp_replace(F.substring(path, len(copied) + 1, 1 << 30), "/~", "/"), r"\.text\z", "")
    ).otherwise(F.substring(path, len(root) + 1, 1 << 30))
    return F.concat(F.lit(root.rsplit("/", 1)[-1]), relative)


# A URI's scheme and authority (``file:``, ``file://``, ``hdfs://host:8020``).
SCHEME_AND_AUTHORITY = r"\A[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?"


def _without_scheme(uri: str) -> str:
    """The path part of a URI: ``/a/b`` for ``file:/a/b``, ``file:///a/b`` or
    ``hdfs://host/a/b``."""
    return re.sub(SCHEME_AND_AUTHORITY.replace("\\A", "^"), "", uri)


def cleaned_rows(kept: DataFrame, header_rows: DataFrame, chunk_lines: int = CHUNK_LINES,
                 broadcast_headers: bool = False) -> DataFrame:
    """Rows of the cleaned copies: (cleaned_file, chunk, line_no, value), the
    header as line 0 of every chunk, and of chunk 0 for a file with no kept line."""
    with_chunk = kept.select(
        cleaned_file_name("file_path").alias("cleaned_file"),
        F.floor(F.col("line_no") / chunk_lines).cast("bigint").alias("chunk"),
        "line_no",
        F.col("clean_line").alias("value"),
        "file_path",
    )
    chunks = with_chunk.select("file_path", "chunk").distinct().unionByName(
        header_rows.select("file_path", F.lit(0).cast("bigint").alias("chunk"))
    ).distinct()
    heads = chunks.join(maybe_broadcast(header_rows.select("file_path", "header"), broadcast_headers),
                        "file_path").select(
        cleaned_file_name("file_path").alias("cleaned_file"), "chunk",
        F.lit(0).cast("bigint").alias("line_no"), F.col("header").alias("value"),
    )
    return with_chunk.drop("file_path").unionByName(heads)


def publish_cleaned_files(kept: DataFrame, header_rows: DataFrame, location: str,
                          chunk_lines: int = CHUNK_LINES, broadcast_headers: bool = False) -> str:
    """Publish the cleaned copies under ``location`` (atomically, as one
    version). Each (copy, chunk) is written by exactly one task, sorted by
    line number, so every part file starts with its header."""
    spark = kept.sparkSession
    rows = cleaned_rows(kept, header_rows, chunk_lines, broadcast_headers)
    ordered = rows.repartition("cleaned_file", "chunk").sortWithinPartitions("cleaned_file", "chunk", "line_no")

    def name_copies(version: str) -> None:
        with ThreadPoolExecutor(RENAME_THREADS) as threads:
            list(threads.map(lambda written: name_copy(version, written), storage.list_files(spark, version)))

    def name_copy(version: str, written: str) -> None:
        if not written.startswith("cleaned_file="):
            return
        copy = join_path(version, unquote(written.removeprefix("cleaned_file=")))
        for chunk in storage.list_files(spark, join_path(version, written)):
            for part in storage.list_files(spark, join_path(version, written, chunk)):
                storage.move_into(spark, join_path(version, written, chunk, part),
                                  join_path(copy, f"part-{int(chunk.removeprefix('chunk=')):06d}.csv"))
            storage.remove_empty(spark, join_path(version, written, chunk))
        storage.remove_empty(spark, join_path(version, written))

    return storage.publish(
        ordered.select("cleaned_file", "chunk", "value"), location,
        partition_by=["cleaned_file", "chunk"], fmt="text", arrange=name_copies,
    )


def read_cleaned_files(spark: SparkSession, location: str) -> DataFrame:
    """The data lines of the current cleaned copies: ``file_path`` of the landed
    file, ``copy_name`` and ``clean_line``."""
    lines, unreadable = scan_landing(spark, storage.current_version(spark, location))
    if unreadable:
        raise OSError(f"cannot read cleaned copies: {unreadable}")
    # A copy is a folder of parts, each with the header as its first line.
    folder = F.regexp_extract("file_path", r"(?s)\A[^/]*/(.*/)?[^/]*/[^/]*\z", 1)
    copy_name = F.regexp_extract("file_path", r"(?s)([^/]*)/[^/]*\z", 1)
    return lines.where("line_no > 1").select(
        F.concat(folder, F.replace(copy_name, F.lit("_cleaned.csv"), F.lit(".csv"))).alias("file_path"),
        copy_name.alias("copy_name"), F.col("line").alias("clean_line"))
