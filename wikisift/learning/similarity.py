"""Title clustering and semantic search based on the cosine similarity of summed word vectors."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.operators.neighbours import nearest_neighbours
from wikisift.operators.ranking import top_k
from wikisift.operators.skew import skew_join
from wikisift.session import run_concurrently
from wikisift.sources.scratch import materialize, materialize_with_metrics
from wikisift.topics.models import with_unit_vectors

_VECTORS_PER_TASK = 100_000


def cluster_titles(
    titles: DataFrame,
    token_vectors: DataFrame,
    num_clusters: int = 26,
    seed: int = 1,
    num_runs: int = 3,
) -> DataFrame:
    """Cluster distinct ``titles`` with k-means, keeping the lowest-cost model of ``num_runs`` runs.

    Titles without a vector get a null ``cluster``.
    """
    vectors = with_unit_vectors(titles.select("title"), token_vectors)
    vectors, metrics = materialize_with_metrics(vectors, points=F.count("vector"))
    unclustered = vectors.filter("vector IS NULL").selectExpr(
        "title", "CAST(NULL AS int) AS cluster"
    )
    if not metrics["points"]:
        return unclustered

    features = vectors.dropna().select(
        "title", array_to_vector(F.col("vector")).alias("features")
    )
    # Initial centroids are sampled per partition. Repartition and sort by title so the clusters
    # are deterministic regardless of the input layout.
    num_partitions = metrics["points"] // _VECTORS_PER_TASK + 4
    training_data = features.repartition(num_partitions, "title").sortWithinPartitions(
        "title"
    )
    # The block solver fails if there are fewer distinct points than clusters.
    estimators = [
        KMeans(k=num_clusters, seed=seed + n, maxIter=100, tol=0.002, solver="row")
        for n in range(num_runs)
    ]
    models = run_concurrently(
        titles.sparkSession,
        *(partial(kmeans.fit, training_data) for kmeans in estimators),
    )
    # Round the cost so floating-point summation order cannot break ties between equally good runs.
    model = min(
        models,
        key=lambda model: round(model.summary.trainingCost / metrics["points"], 9),
    )
    return unclustered.union(model.transform(features).select("title", "prediction"))


def find_similar_titles(
    titles: DataFrame, token_vectors: DataFrame, k: int = 5
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each of the distinct ``titles`` with a vector.

    Many titles share a vector. Each distinct vector is queried once, and only ``k + 1`` of its
    titles are kept as candidates, since any others could only tie with them.
    """
    vector_hash = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), "vector")) for seed in (1, 2))
    )
    vectors = with_unit_vectors(titles.select("title"), token_vectors)
    vectors = materialize(vectors).dropna().withColumn("point", vector_hash)
    candidates = top_k(vectors, ["point"], ["title"], k + 1).selectExpr(
        "title AS item", "IF(rank = 1, point, NULL) AS query", "vector"
    )
    neighbours = nearest_neighbours(candidates, k + 1).selectExpr(
        "query AS point",
        "item AS related",
        "greatest(-1D, least(1D, similarity)) AS similarity",
    )
    title_pairs = skew_join(
        vectors.select("title", "point"), neighbours, "point", "inner"
    ).filter("related != title")
    ranked = top_k(title_pairs, ["title"], [F.desc("similarity"), "related"], k)
    return ranked.select("title", "rank", "related", "similarity")
