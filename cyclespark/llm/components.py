"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from cyclespark.sources.folders import materialize_steps, materialize

EDGE_SCHEMA = "id long, root long"
EDGES_PER_TASK = 1_000_000


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return roots


def build_star_edges(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root id to its root."""
    is_non_root = roots != np.arange(len(ids))
    return pa.record_batch({"id": ids[is_non_root], "root": ids[roots[is_non_root]]})


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``id`` to the smallest id in its component, ``root``. Roots themselves are omitted.

    ``links`` is an edge list with the same two columns, and either may hold the smaller id. Each
    task first contracts its own edges to stars. Rounds of hooking and pointer jumping (Liu and
    Tarjan, 2019) then merge stars across tasks; the number of rounds is logarithmic in the length
    of the longest chain. Each round is materialized to the shared folder, replacing the previous
    one, which also lets Spark split joins that are skewed by a hot root.
    """
    links = materialize(links.select("id", "root").distinct(), "links")
    n_tasks = max(1, math.ceil(links.count() / edges_per_task))
    contracted = links.coalesce(n_tasks).mapInArrow(
        lambda b: _contract_edges(b, edges_per_task), EDGE_SCHEMA
    )
    links = materialize(contracted, "stars")
    if n_tasks > 1:
        rounds = materialize_steps(links, repeat(("stars", _hook_and_jump)))
        links = next(
            round_df for round_df in rounds if round_df.filter("moved").isEmpty()
        )
    return links.select("id", "root")


def _contract_edges(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    def contract_to_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        ]
        ids, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        return build_star_edges(
            ids, find_component_roots(len(ids), *np.split(node_indices, 2))
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > capacity:
            yield contract_to_stars(buffer)
            buffer = []
    if buffer:
        yield contract_to_stars(buffer)


def _hook_and_jump(links: DataFrame) -> DataFrame:
    """Redirect each node's parent edge to its grandparent; move other edges to the parents."""
    parents = materialize(
        links.groupBy("id").agg(F.min("root").alias("parent")), "parents"
    )
    node = col("id")
    root = col("root")
    parent = col("parent")
    new_src = when(root == parent, node).otherwise(parent)
    new_dst = coalesce("root_parent", root)
    return (
        links.join(parents, "id")
        .join(parents.toDF("root", "root_parent"), "root", "left")
        .filter(new_src != new_dst)
        .select(
            greatest(new_src, new_dst).alias("id"),
            least(new_src, new_dst).alias("root"),
            ((new_src != node) | (new_dst != root)).alias("moved"),
        )
        .groupBy("id", "root")
        .agg(bool_or("moved").alias("moved"))
    )
