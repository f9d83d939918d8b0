"""What becomes of delivered batches: taken, or recognised as delivered before."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_SCHEMA = ("batch_id bigint, repeat_of bigint, rows bigint, quarantined_rows bigint, archived_rows bigint, "
                 "contents string")


def contents(df: DataFrame, columns: list[str]) -> Column:
    """An aggregate that is equal for equal rows, in any order: the row count
    and two sums of 60 bits of each row's SHA-256.

    Rows are compared by value: NULL equals NULL, 0.0 equals -0.0, text counts
    exactly. A sum is combined before the shuffle, so a large batch costs one
    short row per task.
    """
    types = dict(df.dtypes)
    values = [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if types[c] == "double" else F.col(c) for c in columns]
    row = F.sha2(F.concat_ws(",", *[F.coalesce(F.hex(v.cast("string")), F.lit("-")) for v in values]), 256)
    sums = [F.sum(F.conv(F.substring(row, start, 15), 16, 10).cast("decimal(20,0)")) for start in (1, 16)]
    return F.concat_ws(" ", F.count(F.lit(1)), *sums)


def incomplete(columns: list[str]) -> Column:
    """True for a row with a NULL in any of ``columns``."""
    return reduce(or_, [F.col(c).isNull() for c in columns])


def new_batches(arrivals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows of the batches in ``arrivals`` that ``ledger`` lacks.

    A batch that holds the same rows as one taken before, or as a new one with
    a smaller id, is a redelivery: ``repeat_of`` names that batch and no row
    counts as quarantined or archived. Of any other batch, rows with a NULL are
    quarantined and the rest archived.
    """
    columns = [c for c in arrivals.columns if c != "batch_id"]
    found = arrivals.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(incomplete(columns)).alias("incomplete"),
        contents(arrivals, columns).alias("contents"),
    ).join(ledger.select("batch_id"), "batch_id", "left_anti")
    taken = ledger.where("repeat_of IS NULL").select("contents", F.lit(False).alias("new"), "batch_id")
    first = taken.unionByName(found.select("contents", F.lit(True).alias("new"), "batch_id")) \
        .groupBy("contents").agg(F.min(F.struct("new", "batch_id")).alias("first"))
    repeated = F.col("first.batch_id") != F.col("batch_id")
    return found.join(first, "contents").select(
        "batch_id", F.when(repeated, F.col("first.batch_id")).alias("repeat_of"), "rows",
        F.when(repeated, 0).otherwise(F.col("incomplete")).cast("bigint").alias("quarantined_rows"),
        F.when(repeated, 0).otherwise(F.col("rows") - F.col("incomplete")).cast("bigint").alias("archived_rows"),
        "contents")
