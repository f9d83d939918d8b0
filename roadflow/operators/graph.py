"""The road network as a graph of junctions joined by route links.

Both algorithms are iterative DataFrame jobs over edge lists: every round is
a few joins and aggregates, and the state is checkpointed to the shared
checkpoint folder each round so lineage stays short and a lost executor
only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import checkpoint_dir


def undirected_pairs(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct (src, dst) in both directions for pairs with both ends."""
    ends = pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    forward = ends.select(F.col(a).alias("src"), F.col(b).alias("dst"))
    backward = ends.select(F.col(b).alias("src"), F.col(a).alias("dst"))
    return forward.unionByName(backward).distinct()


def undirected_edges(dim_routes: DataFrame) -> DataFrame:
    """Junction pairs joined by a route link, in both directions."""
    return undirected_pairs(dim_routes, "tcs1", "tcs2")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected part.

    Rounds alternate a propagation step (each node takes the smallest label
    among itself and its neighbours) with a jump step (each node takes its
    label's label), which halves distances to the root; the loop ends when a
    round changes nothing.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    edges = edges.checkpoint()
    labels = edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("m")).select(
        "node", F.least("node", "m").alias("label")
    ).checkpoint()
    changed = True
    while changed:
        neighbour = edges.join(labels.select(F.col("node").alias("src"), F.col("label").alias("l")), "src") \
            .groupBy(F.col("dst").alias("node")).agg(F.min("l").alias("nl"))
        propagated = labels.join(neighbour, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        parents = labels.select(F.col("node").alias("label"), F.col("label").alias("pl"))
        jumped = propagated.join(parents, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("pl", "label")).alias("label")
        ).checkpoint()
        changed = bool(jumped.where(F.col("label") != F.col("old")).take(1))
        labels = jumped.drop("old")
    return labels


def component_table(labels: DataFrame) -> DataFrame:
    """junction_id, component_id and component_size per labelled node."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("junction_id"), F.col("label").alias("component_id"),
        F.col("component_size").cast("bigint").alias("component_size"),
    )


def travel_edges(stg_trips: DataFrame) -> DataFrame:
    """Directed (src, dst, weight): mean observed ``stt`` per junction pair,
    repeated observations each counting."""
    rows = stg_trips.where(F.col("tcs1").isNotNull() & F.col("tcs2").isNotNull() & F.col("stt").isNotNull())
    return rows.groupBy(F.col("tcs1").alias("src"), F.col("tcs2").alias("dst")).agg(F.avg("stt").alias("weight"))


def shortest_times(edges: DataFrame, source: int | None) -> DataFrame:
    """Smallest path time from ``source`` to every reachable node (the
    source itself at 0), by rounds of relaxing the edges leaving the nodes
    improved in the previous round. Weights are travel times, never
    negative, so the rounds end once no distance improves."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    edges = edges.checkpoint()
    best = spark.createDataFrame([(source, 0.0)], "node int, time double").where(F.col("node").isNotNull())
    frontier = best
    while True:
        reached = frontier.join(edges, frontier.node == edges.src).groupBy(F.col("dst").alias("node")).agg(
            F.min(F.col("time") + F.col("weight")).alias("time")
        )
        improved = reached.join(best.withColumnRenamed("time", "old"), "node", "left").where(
            F.col("old").isNull() | (F.col("time") < F.col("old"))
        ).select("node", "time").checkpoint()
        if improved.limit(1).count() == 0:
            break
        best = best.unionByName(improved).groupBy("node").agg(F.min("time").alias("time")).checkpoint()
        frontier = improved
    return best.select(F.col("node").alias("junction_id"), F.col("time").alias("travel_time"))
