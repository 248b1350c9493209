"""Approximate nearest neighbour search over unit vectors, using an inverted file (IVF) index.

About sqrt(n) vectors are sampled as cell centroids. Each item is assigned to its nearest cell, and
each query probes its few nearest cells. The probe count is calibrated by running an exact search
for a small sample of queries and choosing enough probes to reach the target recall.
Large cells are split into tiles, which bounds the number of vectors a task holds.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.operators.ranking import top_k
from wikisift.operators.skew import shuffle_partitions
from wikisift.session import ship_package
from wikisift.sources.scratch import materialize, materialize_with_metrics

# These bound all collected or broadcast data: the centroids and the calibration queries.
_MAX_CELLS = 65_536
_CALIBRATION_QUERIES = 256
# Maximum number of similarity scores a task holds in memory at a time.
_MAX_MATRIX_ENTRIES = 1 << 20


def nearest_neighbours(
    points: DataFrame, k: int, recall: float = 0.97, tile: int = 16_384
) -> DataFrame:
    """Return ``(query, item, similarity, rank)`` for each query's ``k`` most similar items.

    ``points`` has one row ``(item, query, vector)`` per item. ``query`` is a unique name for rows
    to find neighbours for and null otherwise; a query's own item is included in its results.
    Every query gets ``k`` rows if there are that many items. ``recall`` is the approximate
    fraction of true neighbours found.
    """
    spark = points.sparkSession
    points, metrics = materialize_with_metrics(points, queries=F.count("query"))
    if not metrics["queries"]:
        return points.selectExpr(
            "query", "item", "0D AS similarity", "0 AS rank"
        ).limit(0)

    ship_package(spark)
    num_cells = min(math.isqrt(metrics["queries"]), _MAX_CELLS)
    sample = _sample_queries(
        points, num_cells + _CALIBRATION_QUERIES, metrics["queries"]
    )
    centroids = sample[:num_cells]
    calibration = sample[num_cells:]
    num_probes = (
        _estimate_probe_count(points, centroids, calibration, k, recall)
        if len(calibration)
        else num_cells
    )
    assignments = materialize(
        _assign_cells(points, spark.sparkContext.broadcast(centroids), num_probes)
    )

    # Every tile also searches the same fallback items, in case a query's cells have fewer than k.
    fallback_items = points.orderBy("item").limit(k).select("item", "vector").toArrow()

    def search(rows: pa.Table) -> pa.Table:
        return _search_tile(rows, fallback_items, k)

    tile_key = ["cell", "item_part", "query_part"]
    candidates = (
        _tile_cells(assignments, tile)
        .repartition(shuffle_partitions(spark), *tile_key)
        .groupBy(tile_key)
        .applyInArrow(search, "query string, item string, similarity double")
    )
    deduplicated = candidates.groupBy("query", "item").agg(
        F.max("similarity").alias("similarity")
    )
    return top_k(deduplicated, ["query"], [F.desc("similarity"), "item"], k)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _top_k_similar(
    queries: np.ndarray, items: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and similarities of each query's ``k`` closest items, closest first."""
    k = min(k, len(items))
    batch_size = max(1, _MAX_MATRIX_ENTRIES // len(items))
    indices, scores = [], []
    for start in range(0, len(queries), batch_size):
        similarities = queries[start : start + batch_size] @ items.T
        top_indices = np.argpartition(similarities, -k, axis=1)[:, -k:]
        top_scores = np.take_along_axis(similarities, top_indices, axis=1)
        order = np.argsort(-top_scores, axis=1)
        indices.append(np.take_along_axis(top_indices, order, axis=1))
        scores.append(np.take_along_axis(top_scores, order, axis=1))
    return np.concatenate(indices), np.concatenate(scores)


def _sample_queries(
    points: DataFrame, sample_size: int, num_queries: int
) -> np.ndarray:
    """Deterministically sample up to ``sample_size`` query vectors, regardless of partitioning."""
    hashed_queries = points.filter("query IS NOT NULL").withColumn(
        "lot", F.pmod(F.xxhash64("query"), F.lit(num_queries))
    )
    sample = (
        hashed_queries.filter(F.col("lot") < 2 * sample_size)
        .orderBy("lot", "query")
        .limit(sample_size)
    )
    return _to_matrix(sample.select("vector").toArrow()["vector"])


def _estimate_probe_count(
    points: DataFrame, centroids: np.ndarray, queries: np.ndarray, k: int, recall: float
) -> int:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_vectors = queries[:0]
        for batch in batches:
            top_vectors = np.concatenate([top_vectors, _to_matrix(batch["vector"])])
            top_vectors = top_vectors[
                np.unique(_top_k_similar(queries, top_vectors, k)[0])
            ]
        if len(top_vectors):
            top_indices, similarity = _top_k_similar(queries, top_vectors, k)
            query_indices = np.repeat(np.arange(len(queries)), top_indices.shape[1])
            columns = [
                query_indices,
                similarity.ravel(),
                pa.array(list(top_vectors[top_indices.ravel()])),
            ]
            yield pa.record_batch(columns, ["trial", "similarity", "vector"])

    schema = "trial bigint, similarity double, vector array<double>"
    candidates = points.select("vector").mapInArrow(search_partition, schema)
    exact_neighbours = top_k(
        candidates, ["trial"], [F.desc("similarity"), "vector"], k
    ).toArrow()
    neighbour_cells = _top_k_similar(
        _to_matrix(exact_neighbours["vector"]), centroids, 1
    )[0][:, 0]
    required_probes = []
    for query_index, cell in zip(exact_neighbours["trial"].to_numpy(), neighbour_cells):
        centroid_scores = centroids @ queries[query_index]
        required_probes.append(
            np.count_nonzero(centroid_scores >= centroid_scores[cell])
        )
    return int(np.quantile(required_probes, recall, method="higher"))


def _assign_cells(
    points: DataFrame, centroids: Broadcast, num_probes: int
) -> DataFrame:
    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _top_k_similar(
                _to_matrix(batch["vector"]), centroids.value, num_probes
            )[0]
            offsets = np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)
            cell_lists = pa.ListArray.from_arrays(
                offsets, cells.ravel().astype(np.int32)
            )
            yield batch.append_column("cells", cell_lists)

    schema = "item string, query string, vector array<double>, cells array<int>"
    return points.select("item", "query", "vector").mapInArrow(add_cells, schema)


def _tile_cells(assignments: DataFrame, tile: int) -> DataFrame:
    """Replicate item and query rows so that each item-query pair in a cell shares exactly one tile."""
    items = assignments.selectExpr(
        "cells[0] AS cell", "item", "CAST(NULL AS string) AS query", "vector"
    )
    queries = assignments.filter("query IS NOT NULL").selectExpr(
        "explode(cells) AS cell", "CAST(NULL AS string) AS item", "query", "vector"
    )
    rows = items.union(queries)
    part_counts = rows.groupBy("cell").agg(
        *(
            F.expr(f"int(count({side}) DIV {tile}) + 1 AS {side}_parts")
            for side in ("item", "query")
        )
    )
    rows = rows.join(F.broadcast(part_counts), "cell")
    for side in ("item", "query"):
        hashed_part = f"array(pmod(hash({side}), {side}_parts))"
        all_parts = f"sequence(0, {side}_parts - 1)"
        rows = rows.withColumn(
            f"{side}_part",
            F.expr(f"explode(IF({side} IS NULL, {all_parts}, {hashed_part}))"),
        )
    return rows.drop("item_parts", "query_parts")


def _search_tile(rows: pa.Table, fallback_items: pa.Table, k: int) -> pa.Table:
    queries = rows.select(["query", "vector"]).drop_null()
    items = rows.select(["item", "vector"]).drop_null()
    top_indices = np.empty((0, 1), dtype=int)
    similarity = np.empty(0)
    if queries.num_rows:
        missing_items = fallback_items.filter(
            ~np.isin(fallback_items["item"].to_numpy(), items["item"].to_numpy())
        )
        items = pa.concat_tables([items, missing_items.cast(items.schema)])
        top_indices, similarity = _top_k_similar(
            _to_matrix(queries["vector"]), _to_matrix(items["vector"]), k
        )
    query_indices = np.repeat(np.arange(queries.num_rows), top_indices.shape[1])
    columns = [
        queries["query"].take(query_indices),
        items["item"].take(top_indices.ravel()),
        similarity.ravel(),
    ]
    return pa.table(columns, ["query", "item", "similarity"])
