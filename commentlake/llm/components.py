"""Distributed connected components using iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlake.llm.arrays import mix64
from commentlake.llm.frames import prepare_workers, store, stores_result, with_leader

EDGES_PER_TASK = 1_000_000


@stores_result
def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component``, the minimum node ID reachable from it.

    ``links`` is an edge list with two non-null integer columns, and is scanned twice. Edges are partitioned evenly
    regardless of node degree, and each task contracts its partition to star graphs. A node in several stars connects
    their centres, giving a smaller graph that is solved recursively. Centres are chosen by hash so that even a long
    path shrinks by a constant factor per round.
    """
    prepare_workers(links.sparkSession)
    num_tasks = max(1, math.ceil(links.count() / links_per_task))
    stars = links.repartition(num_tasks).mapInArrow(
        _contract_edges, "node bigint, centre bigint, priority bigint, least bigint"
    )
    if num_tasks == 1:
        return stars.select("node", F.col("least").alias("component"))

    stars = store(with_leader(store(stars), "node", F.struct("priority", "centre")))
    stars = stars.select("node", "centre", F.col("leader.centre").alias("best_centre"))
    centre_edges = store(
        stars.filter("centre != best_centre").select("centre", "best_centre").distinct()
    )
    centre_components = connected_components(centre_edges, links_per_task).toDF(
        "centre", "group"
    )
    node_groups = stars.filter("centre = best_centre").join(
        centre_components, "centre", "left"
    )
    node_groups = store(
        node_groups.select("node", F.coalesce("group", "centre").alias("group"))
    )
    return with_leader(node_groups, "group", "node").select(
        "node", F.col("leader").alias("component")
    )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node index in its component, given undirected edges ``src``-``dst``."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.hstack(endpoints).astype(np.int64), return_inverse=True
    )
    labels = local_connected_components(len(nodes), *node_indices.reshape(2, -1))
    priorities = mix64(nodes.view(np.uint64)).view(np.int64)
    order = np.lexsort((priorities, labels))
    centres = order[np.searchsorted(labels[order], labels)]
    stars = {
        "node": nodes,
        "centre": nodes[centres],
        "priority": priorities[centres],
        "least": nodes[labels],
    }
    yield pa.record_batch(stars)
