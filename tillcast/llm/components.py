"""Distributed connected components that never load the whole graph into one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tillcast.llm.frames import join_narrow, store

EDGES_SCHEMA = "node bigint, parent bigint"

_MAX_EDGES_PER_BATCH = 1 << 20


def compute_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, (src, dst) = np.unique(np.stack([src, dst]), return_inverse=True)
    parents = np.arange(len(nodes))
    while (is_unmerged := parents[src] != parents[dst]).any():
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    is_leaf = parents != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[parents[is_leaf]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, working in chunks to bound memory use."""

    def contract_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return compute_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
        )

    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= _MAX_EDGES_PER_BATCH:
            yield contract_batches(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield contract_batches(buffer)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and every parent is a root."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("as_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("as_child").alias("as_child"), count("*").alias("uses")
    )
    return degrees.filter("as_child = 1 AND uses > 1").count() == 0


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    """Link each node's smallest parent to its other parents and apply one pointer-jumping step."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("best"))
    grandparents = min_parents.toDF("parent", "grandparent")
    joined = join_narrow(edges, grandparents, "parent", col("node")).join(
        min_parents, "node"
    )
    node = when(col("parent") == col("best"), col("node")).otherwise(col("best"))
    return joined.select(
        node.alias("node"), coalesce("grandparent", "parent").alias("parent")
    )


def connected_components(input_edges: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``parent``.

    ``input_edges`` must have two non-null integer columns. Each iteration roughly halves the
    remaining path lengths and is materialized in ``checkpoint_dir``.
    """
    edges = input_edges.toDF("node", "parent")
    while True:
        edges = store(
            edges.distinct().mapInArrow(_contract_partition, EDGES_SCHEMA),
            checkpoint_dir,
        )
        if _is_star_forest(edges):
            return edges
        edges = _hook_and_shortcut(edges)
