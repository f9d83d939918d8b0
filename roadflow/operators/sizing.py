"""Join-side sizing.

A side is broadcast only after its row count is shown to be under a bound;
beyond the bound the join is left to the planner, which shuffles both sides
(sort-merge) and lets adaptive execution re-plan with the real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every task. Route links and
# junction sites are fixed-size lists of a few thousand rows.
BROADCAST_MAX_ROWS = 2_000_000


def rows_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows. Reads at most
    ``max_rows + 1`` rows, so the check stays cheap on a large input."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its size is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if rows_at_most(df, max_rows) else df


def all_at_most(frames: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when every frame has at most ``max_rows`` rows, checked in one
    Spark job that reads at most ``max_rows + 1`` rows of each frame."""
    parts = [
        df.limit(max_rows + 1).select(F.lit(i).alias("frame")) for i, df in enumerate(frames)
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counts = union.groupBy("frame").count().collect()
    return all(row["count"] <= max_rows for row in counts)


def maybe_broadcast(df: DataFrame, allowed: bool) -> DataFrame:
    """Hint a broadcast when the caller has proven the side small; otherwise
    leave the choice to the planner (shuffle join beyond its threshold)."""
    return F.broadcast(df) if allowed else df
