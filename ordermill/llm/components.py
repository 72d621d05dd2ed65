"""Connected components of a graph of integer ids, using randomised contraction.

Each node is mapped to the node with the lowest hash among itself and its neighbours. This preserves
the components and removes at least a quarter of the nodes on average (Boegeholz, Brand and Todor,
"In-database connected component analysis"). Contraction repeats until the graph fits in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.spread import join_lookup
from ordermill.storage.scratch import materialize

# About 100 MB of working memory.
EDGES_PER_TASK = 1_000_000


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids in an edge list and the minimum id of each node's component."""
    ids, edges = np.unique(np.stack([left, right]), return_inverse=True)
    parent = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    return ids, ids[parent]


def find_connected_components(
    edges: DataFrame, id_column: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-isolated node (``id_column``) to its component's minimum id (``component_id``).

    ``edges`` has two id columns. Edge direction, duplicates and nulls are ignored.
    """
    edges = edges.toDF("left", "right").selectExpr(
        "bigint(left) left", "bigint(right) right"
    )
    return _find_components_recursively(edges, edges_per_task, seed=0).toDF(
        id_column, "component_id"
    )


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        yield pa.record_batch(
            list(find_local_components(*endpoints)), ["id", "smallest"]
        )


def _find_components_recursively(
    edges: DataFrame, edges_per_task: int, seed: int
) -> DataFrame:
    edges = materialize(edges.filter("left != right"))
    if edges.count() <= edges_per_task:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _label_partition_components, "id long, smallest long"
            )
        )

    adjacency = edges.union(edges.select("right", "left")).toDF("id", "other")
    hashed_ids = (
        F.struct(F.xxhash64(name, F.lit(seed)), F.col(name).alias("id"))
        for name in adjacency.columns
    )
    leaders = materialize(
        adjacency.groupBy("id").agg(F.min(F.least(*hashed_ids))["id"].alias("leader"))
    )
    left_contracted = (
        join_lookup(edges.toDF("id", "other"), leaders, "id")
        .select("other", "leader")
        .distinct()
    )
    contracted = join_lookup(
        materialize(left_contracted).toDF("id", "other"), leaders, "id"
    ).selectExpr("least(other, leader) as left", "greatest(other, leader) as right")
    roots = _find_components_recursively(
        contracted.distinct(), edges_per_task, seed + 1
    ).toDF("leader", "root")
    node_roots = materialize(
        join_lookup(leaders, roots, "leader").selectExpr(
            "id", "coalesce(root, leader) as root"
        )
    )
    min_ids = node_roots.groupBy("root").agg(F.min("id").alias("smallest"))
    return materialize(
        join_lookup(node_roots, min_ids, "root").select("id", "smallest")
    )
