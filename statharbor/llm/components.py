"""Compute the connected components of an edge list by star contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from statharbor.llm.batches import coalesce_batches
from statharbor.sources.workspace import materialize

MAX_EDGES_PER_BATCH = 1_000_000


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _contract_partitions(edges: DataFrame, links_at_once: int) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, links_at_once):
            star_edges = build_star_edges(
                table["node"].to_numpy(), table["root"].to_numpy()
            )
            yield pa.record_batch(list(star_edges), names=["node", "root"])

    return edges.mapInArrow(contract, "node bigint, root bigint")


def _find_parents(star_edges: DataFrame) -> DataFrame:
    """Return each node's smallest root, flagging nodes that have several roots or are also a root as `unsettled`."""
    root_nodes = star_edges.select(
        col("root").alias("node"), lit(True).alias("is_root")
    )
    all_nodes = star_edges.withColumn("is_root", lit(False)).unionByName(
        root_nodes, allowMissingColumns=True
    )
    unsettled = F.max("is_root") | (F.min("root") != F.max("root"))
    return (
        all_nodes.groupBy("node")
        .agg(F.min("root").alias("parent"), unsettled.alias("unsettled"))
        .dropna()
    )


def _relink_to_parents(star_edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Attach each node's other roots to its parent, then repoint every edge to its root's parent (pointer jumping)."""
    child = when(col("root") == col("parent"), col("node")).otherwise(col("root"))
    relinked = star_edges.join(parents, "node").select(
        child.alias("node"), col("parent").alias("root")
    )
    with_grandparents = relinked.join(parents.toDF("root", "above"), "root", "left")
    return with_grandparents.select("node", coalesce("above", "root").alias("root"))


def connected_components(
    edges: DataFrame, links_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Return `(node, component_id)` for an undirected edge list with two integer columns.

    The component id is the smallest node in the component, which gets no row itself. Edges with a null endpoint are
    ignored. Each iteration contracts batches of up to `links_at_once` edges within each task, then halves the
    remaining path lengths with joins, so the edge count never grows and no task has to hold a whole component. Every
    iteration is materialized to the shared scratch directory.
    """
    edges = edges.toDF("node", "root").dropna()
    while True:
        star_edges = materialize(
            _contract_partitions(materialize(edges, "links"), links_at_once), "stars"
        )
        parents = materialize(_find_parents(star_edges), "parents")
        if parents.filter("unsettled").isEmpty():
            return parents.select("node", col("parent").alias("component_id"))
        edges = _relink_to_parents(star_edges, parents.drop("unsettled"))
