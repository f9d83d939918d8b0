"""From links between nodes to classes of rows, for near-duplicate operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.graph import connected_components, undirected_pairs

# What a comparison of two blocks says about each linked node: the number of
# rows linked to it and the first node of its side of the comparison.
LINKS = "node binary, first binary, links long"


def smallest_connected(found: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it connects to."""
    label = np.arange(len(found))
    while True:
        reached = np.minimum(label, np.where(found, label[None, :], len(found)).min(axis=1))
        reached = reached[reached]
        if (reached == label).all():
            return label
        label = reached


def summarise(nodes: list[bytes], weights: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    """``LINKS`` rows of a symmetric link matrix between all ``nodes``."""
    links = found @ weights
    first = smallest_connected(found)
    keep = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([
        pa.array([nodes[i] for i in keep], pa.binary()), pa.array([nodes[i] for i in first[keep]], pa.binary()),
        pa.array(links[keep].astype(np.int64))], names=["node", "first", "links"])


def across(cross: np.ndarray) -> np.ndarray:
    """The symmetric link matrix of two sides, given the links from one side
    to the other."""
    a, b = cross.shape
    found = np.zeros((a + b, a + b), dtype=bool)
    found[:a, a:], found[a:, :a] = cross, cross.T
    return found


def node_classes(nodes: DataFrame, compared: DataFrame) -> DataFrame:
    """Per node its ``class_key``, ``class_id`` and ``n_links``.

    ``nodes`` has ``node``, ``weight`` (rows that are this node) and
    ``min_id``; ``compared`` has ``LINKS``. A class is what links connect, its
    id the smallest of its rows, and ``n_links`` counts the other rows linked
    to a row directly, the node's own copies too.
    """
    groups = connected_components(undirected_pairs(compared.where("node != first"), "node", "first"))
    members = nodes.select("node", "weight", "min_id").join(groups, "node", "left") \
        .join(compared.groupBy("node").agg(F.sum("links").alias("links")), "node", "left") \
        .withColumn("label", F.coalesce("label", "node"))
    smallest = members.groupBy("label").agg(F.min("min_id").alias("class_id"))
    return members.join(smallest, "label").select(
        "node", F.col("label").alias("class_key"), "class_id",
        (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
