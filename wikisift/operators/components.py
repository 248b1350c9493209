"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each pass
merges every node into the lowest-hash node that any task can connect it to. The candidates include
all its direct neighbours, so a pass removes a constant fraction of the nodes regardless of the
graph's diameter. The edge table never grows.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.operators.skew import find_hot_keys, skew_join
from wikisift.session import ship_package
from wikisift.sources.scratch import discard, materialize, materialize_with_metrics

_ENDPOINT_COLUMNS = ("source", "target")
# With Arrow batches of the default size, a task holds two million edges at a time.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the undirected ``(source, target)`` edges.

    Nodes are bigints, and each component is identified by one of its nodes. ``edges`` should be
    materialized.
    """
    ship_package(edges.sparkSession)
    merge_maps: list[DataFrame] = []
    while True:
        merge_maps.append(materialize(_merge_targets(edges, seed=len(merge_maps))))
        contracted, metrics = materialize_with_metrics(
            _contract_edges(edges, merge_maps[-1]), edges=F.count("*")
        )
        if len(merge_maps) > 1:
            discard(edges)
        if not metrics["edges"]:
            break
        edges = contracted

    components = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        labels = components.toDF("into", "component")
        components = skew_join(merge_map, labels, "into").select(
            "node", F.coalesce("component", "into")
        )
    return components.toDF("node", "component")


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashes = {
        f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in _ENDPOINT_COLUMNS
    }
    candidates = edges.withColumns(hashes).mapInArrow(
        _emit_merge_candidates, "node bigint, into bigint, hash bigint"
    )
    return candidates.groupBy("node").agg(F.min_by("into", "hash").alias("into"))


def _emit_merge_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a chunk of edges to the lowest-hash node connected to it in that chunk."""
    for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
        nodes = np.concatenate(
            [chunk[endpoint].to_numpy() for endpoint in _ENDPOINT_COLUMNS]
        )
        hashes = np.concatenate(
            [chunk[f"{endpoint}_hash"].to_numpy() for endpoint in _ENDPOINT_COLUMNS]
        )
        # The hash is collision-free on 64-bit integers, so nodes can be indexed by their hashes.
        hashes, first_indices, endpoint_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = nodes[first_indices]
        labels = local_component_labels(len(hashes), *endpoint_indices.reshape(2, -1))
        yield pa.record_batch(
            [nodes, nodes[labels], hashes[labels]], ["node", "into", "hash"]
        )


def local_component_labels(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node in its component."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[sources] != labels[targets]).any():
        sources = labels[sources[unmerged]]
        targets = labels[targets[unmerged]]
        np.minimum.at(
            labels, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while ((next_labels := labels[labels]) != labels).any():
            labels = next_labels
    return labels


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    remapped = edges
    for side in _ENDPOINT_COLUMNS:
        remapped = skew_join(
            remapped,
            merge_map.toDF(side, f"new_{side}"),
            side,
            "inner",
            find_hot_keys(edges, side),
        )
    return (
        remapped.filter("new_source != new_target")
        .select(
            F.least("new_source", "new_target").alias("source"),
            F.greatest("new_source", "new_target").alias("target"),
        )
        .distinct()
    )
