"""Embedding clustering using Lloyd's k-means with exact integer arithmetic and Orchard's search (``orchard``).

Integer sums are order-independent, so the clusters are deterministic across partitionings and task retries.
Each iteration is a single scan in which a task emits one partial sum per cluster, regardless of cluster size.
The vectors are never shuffled.

Operators read the columns ``vec_id`` and ``embedding``. Duplicate rows and rows with a null id are included.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wakeline import schemas
from wakeline.llm.arrays import to_list_array
from wakeline.llm.orchard import Nearest, OrchardIndex
from wakeline.llm.stages import PortableBroadcast, checkpoint
from wakeline.sources.tables import create_small_df
from wakeline.workspace import materialize_with_metrics

# The neighbour lists for this many centroids use 200 MB.
MAX_CLUSTERS = 4096

_TILE_ROWS = 2048
_ASSIGNMENT_SCHEMA = schemas.struct(
    vec_id=schemas.LONG, cluster=schemas.INT, distance=schemas.LONG
)
_CENTROID_SCHEMA = schemas.struct(cluster=schemas.INT, centroid=ArrayType(schemas.LONG))


@dataclass(frozen=True)
class KMeans:
    """Settings for ``rounds`` k-means iterations on vectors of size ``dimensions``, quantised as ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash order. Null ids
    sort last, and ties between duplicate ids are broken by the vector components.
    """

    n_clusters: int
    dimensions: int
    rounds: int = 10
    scale: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 1 <= self.n_clusters <= MAX_CLUSTERS
            or self.dimensions < 1
            or self.scale < 1
            or self.rounds < 0
        ):
            raise ValueError(
                f"There must be 1 to {MAX_CLUSTERS} clusters, and sizes must be positive: {self}"
            )


@dataclass(frozen=True)
class Clustering:
    """Result of a k-means run.

    ``assignments`` has the ``vec_id``, ``cluster`` and squared ``distance`` of every valid vector.
    ``clusters`` has one row per centroid, at most ``MAX_CLUSTERS``: ``cluster``, ``centroid``, ``size`` and
    ``cluster_inertia``, the sum of its squared distances. ``inertia`` is the total over all clusters.
    """

    assignments: DataFrame
    clusters: DataFrame
    inertia: int


def cluster_embeddings(
    embeddings: DataFrame, settings: KMeans, warm_start: DataFrame | None = None
) -> Clustering:
    """Cluster the embeddings that have exactly ``settings.dimensions`` components, all finite.

    Each vector is assigned to its nearest centroid, with ties going to the lowest cluster id. Each centroid is updated
    to the floored mean of its vectors, or left unchanged if its cluster is empty. With fewer vectors than clusters
    there is one centroid per vector, and none for an empty table. Raises ``ValueError`` if the components are large
    enough for distances or sums to overflow int64.

    Pass the ``clusters`` of a previous run with the same scale as ``warm_start`` to resume from its centroids and
    preserve their cluster ids. With ``rounds=0``, this assigns new embeddings to the stored clusters.
    """
    stored_centroids = (
        None if warm_start is None else _load_centroids(warm_start, settings)
    )
    spark = embeddings.sparkSession
    vectors = _quantise_embeddings(embeddings, settings, stored_centroids)
    centroids = (
        _init_centroids(vectors, settings)
        if stored_centroids is None
        else stored_centroids
    )
    assignments = create_small_df(spark, [], _ASSIGNMENT_SCHEMA)
    if len(centroids):
        for _ in range(settings.rounds):
            centroids, prev_centroids = _update_centroids(centroids, vectors), centroids
            if np.array_equal(centroids, prev_centroids):
                break
        assignments = checkpoint(_assign_clusters(vectors, centroids))

    totals = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("cluster_inertia")
    )
    summary = (
        create_small_df(spark, enumerate(centroids.tolist()), _CENTROID_SCHEMA)
        .join(totals, "cluster", "left")
        .fillna(0)
    )
    clusters, _, inertia = materialize_with_metrics(
        summary, F.zeroifnull(F.sum("cluster_inertia"))
    )
    return Clustering(assignments, clusters, inertia)


def _quantise_embeddings(
    embeddings: DataFrame, settings: KMeans, centroids: np.ndarray | None
) -> DataFrame:
    """Materialize the valid rows as ``vec_id`` and an integer ``vector`` for reuse across iterations."""
    components = F.col("embedding").cast("array<double>")
    is_valid = (F.size(components) == settings.dimensions) & F.forall(
        components, lambda x: F.abs(x) < float("inf")
    )
    vector = F.transform(components, lambda x: F.floor(x * settings.scale))
    vectors = embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )
    vectors, count, low, high = materialize_with_metrics(
        vectors, F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    )
    if count and centroids is not None:
        low = min(low, int(centroids.min()))
        high = max(high, int(centroids.max()))
    if (
        count
        and max(settings.dimensions * (high - low) ** 2, count * max(high, -low))
        >= np.iinfo(np.int64).max
    ):
        raise ValueError(
            f"Components from {low} to {high} are too large for exact distances; choose a smaller scale."
        )
    return vectors


def _init_centroids(vectors: DataFrame, settings: KMeans) -> np.ndarray:
    sort_key = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256
    )
    sample = (
        vectors.withColumn("lot", sort_key)
        .orderBy(F.asc_nulls_last("lot"), "vector")
        .take(settings.n_clusters)
    )
    return np.array([row.vector for row in sample], np.int64).reshape(
        -1, settings.dimensions
    )


def _load_centroids(clusters: DataFrame, settings: KMeans) -> np.ndarray:
    rows = (
        clusters.select("cluster", "centroid")
        .orderBy("cluster")
        .take(settings.n_clusters + 1)
    )
    if not 1 <= len(rows) <= settings.n_clusters or [
        cluster_id for cluster_id, _ in rows
    ] != list(range(len(rows))):
        raise ValueError(
            f"There must be 1 to {settings.n_clusters} stored centroids, numbered from 0 without a gap."
        )
    if any(
        centroid is None or None in centroid or len(centroid) != settings.dimensions
        for _, centroid in rows
    ):
        raise ValueError(
            f"All stored centroids must have {settings.dimensions} components."
        )
    return np.array([centroid for _, centroid in rows], np.int64)


def _search(
    batches: Iterator[pa.RecordBatch], index: OrchardIndex
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Nearest]]:
    """Split a partition's batches into tiles and yield each tile with its vector matrix and nearest centroids."""
    for batch in batches:
        for start in range(0, len(batch), _TILE_ROWS):
            tile = batch[start : start + _TILE_ROWS]
            matrix = tile["vector"].flatten().to_numpy().reshape(len(tile), -1)
            yield tile, matrix, index.nearest(matrix)


def _update_centroids(centroids: np.ndarray, vectors: DataFrame) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    broadcast_index = PortableBroadcast(
        vectors.sparkSession, OrchardIndex.plant(centroids)
    )
    # Each row holds a cluster's per-dimension sums followed by its vector count.
    n_clusters = len(centroids)
    width = centroids.shape[1] + 1

    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_clusters, width), np.int64)
        for _, matrix, nearest in _search(batches, broadcast_index.load()):
            np.add.at(
                sums,
                nearest.clusters,
                np.pad(matrix, ((0, 0), (0, 1)), constant_values=1),
            )
        non_empty = np.flatnonzero(sums[:, -1])
        yield pa.record_batch(
            {
                "cluster": non_empty,
                "sums": to_list_array(
                    sums[non_empty].ravel(), np.arange(len(non_empty) + 1) * width
                ),
            }
        )

    partial_sums = vectors.select("vector").mapInArrow(
        sum_by_cluster, "cluster long, sums array<long>"
    )
    merged_sums = (
        partial_sums.select("cluster", F.posexplode("sums"))
        .groupBy("cluster", "pos")
        .agg(F.sum("col"))
        .toArrow()
    )
    broadcast_index.release()
    clusters, positions, values = (column.to_numpy() for column in merged_sums.columns)
    totals = np.zeros((n_clusters, width), np.int64)
    totals[clusters, positions] = values
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def _assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    broadcast_index = PortableBroadcast(
        vectors.sparkSession, OrchardIndex.plant(centroids)
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, _, nearest in _search(batches, broadcast_index.load()):
            yield pa.record_batch(
                [tile["vec_id"], nearest.clusters, nearest.distances],
                _ASSIGNMENT_SCHEMA.names,
            )

    return vectors.mapInArrow(assign, _ASSIGNMENT_SCHEMA)
