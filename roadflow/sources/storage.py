"""Publishing tables so that a replacement becomes visible all at once.

Spark's ``mode("overwrite")`` deletes the old files before writing the new
ones, so a job stopped part-way leaves a table empty or half written. Here a
table is a folder of versions:

    <table>/v-<stamp>-<id>/          one complete Parquet dataset per publish
    <table>/_commits/<stamp>-<id>    marker naming a finished version

A publish writes a new version folder with an ordinary Spark write and, only
after that job has committed, creates the marker. Readers take the newest
marker's version, so they see either the complete old content or the
complete new content, never a mix. A publish that fails removes what it wrote; one that
is killed leaves an unmarked folder that nobody reads.
Old versions are kept (nothing is deleted), like a table's history.

File-system calls go through Hadoop's ``FileSystem`` API, so the same code
works for local paths and for any cluster file system.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from roadflow.session import join_path, warehouse_dir

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder of table ``name`` under ``root`` (default: the warehouse)."""
    return join_path(root or warehouse_dir(spark), "roadflow", name)


def _next_version_id(last: str | None) -> str:
    """An id that sorts after the committed version at ``last``, whatever the
    clock says."""
    number = int(last.rsplit("/v-", 1)[1].split("-")[0]) + 1 if last else 1
    return f"{number:020d}-{uuid.uuid4().hex[:10]}"


def current_version(spark: SparkSession, location: str) -> str | None:
    """Path of the newest committed version of the table, or None."""
    fs, commits = _fs(spark, join_path(location, COMMITS))
    if not fs.exists(commits):
        return None
    names = sorted(status.getPath().getName() for status in fs.listStatus(commits))
    names = [n for n in names if not n.startswith(".") and not n.startswith("_")]
    if not names:
        return None
    return join_path(location, f"v-{names[-1]}")


def publish(df: DataFrame, location: str, partition_by: list[str] | None = None,
            fmt: str = "parquet", options: dict[str, str] | None = None,
            arrange: Callable[[str], None] | None = None) -> str:
    """Write ``df`` as the new content of the table at ``location`` and make
    it visible atomically. ``arrange`` may move files of the new version before
    it becomes visible. Returns the version path."""
    spark = df.sparkSession
    version = _next_version_id(current_version(spark, location))
    target = join_path(location, f"v-{version}")
    writer: DataFrameWriter = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    try:
        writer.save(target)
        if arrange is not None:
            arrange(target)
    except BaseException:
        fs, unfinished = _fs(spark, target)
        fs.delete(unfinished, True)
        raise
    fs, marker = _fs(spark, join_path(location, COMMITS, version))
    stream = fs.create(marker, False)
    stream.write(bytearray(f"v-{version}\n", "utf-8"))
    stream.close()
    return target


def read_current(spark: SparkSession, location: str, schema=None) -> DataFrame:
    """The newest committed content of the table at ``location``."""
    version = current_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no committed version of the table at {location}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version)


def publish_and_read(df: DataFrame, location: str, schema=None, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` and return the published table read back."""
    publish(df, location, partition_by=partition_by)
    return read_current(df.sparkSession, location, schema if schema is not None else df.schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def files_below(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of all files in ``folder`` and its sub-folders, whatever
    their names."""
    fs, jpath = _fs(spark, folder)
    found, names = fs.listFiles(jpath, True), []
    while found.hasNext():
        names.append(str(found.next().getPath().toString()))
    return sorted(names)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, making the folders that the target needs."""
    source_fs, src = _fs(spark, source)
    target_fs, dst = _fs(spark, target)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(source_fs, src, target_fs, dst, False, conf)


def rename_file(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file; the target must not exist."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    return bool(fs.rename(src, dst))


def move_into(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file to ``target``, making the folders that it needs."""
    fs, folder = _fs(spark, target.rsplit("/", 1)[0])
    fs.mkdirs(folder)
    if not rename_file(spark, source, target):
        raise OSError(f"cannot rename {source} to {target}")


def remove_empty(spark: SparkSession, folder: str) -> None:
    """Remove a folder; one that still holds something raises an error."""
    fs, jpath = _fs(spark, folder)
    fs.delete(jpath, False)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """``path`` fully qualified with its file-system scheme, as a URI string
    (the form Spark reports in ``_metadata.file_path``)."""
    fs, jpath = _fs(spark, path)
    return str(fs.makeQualified(jpath).toUri().toString())
