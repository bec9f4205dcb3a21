import hashlib
import math
import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import collect_sorted_rows
from tests.support import assert_same_rows, run_sql
from wakeline.llm import queries, queries_sql
from wakeline.llm.clustering import KMeans, cluster_embeddings
from wakeline.llm.orchard import OrchardIndex

POINTS = st.lists(
    st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1, max_size=30
).map(np.array)
CENTROID_SCHEMA = "cluster int, centroid array<long>"


def embeddings(spark, rows, n_partitions=3):
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).repartition(n_partitions)
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in ("vector", "cluster", "distance", "lot", "a.b")
        ),
    )


def brute_force_kmeans(rows, settings):
    """Run a pure-Python reference k-means and return the ``(vec_id, cluster, distance)`` rows and the centroids."""
    vectors = [
        (vec_id, [math.floor(settings.scale * x) for x in embedding])
        for vec_id, embedding in rows
    ]
    shuffled = sorted(
        vectors,
        key=lambda row: (
            hashlib.sha256(f"{settings.seed}:{row[0]}".encode()).digest(),
            row[1],
        ),
    )
    centroids = [vector for _, vector in shuffled[: settings.n_clusters]]

    def find_nearest(vector):
        return min(
            (sum((x - c) ** 2 for x, c in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(settings.rounds):
        assignments = [find_nearest(vector)[1] for _, vector in vectors]
        for cluster_id in set(assignments):
            members = [
                vector
                for (_, vector), assigned_id in zip(vectors, assignments)
                if assigned_id == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return (
        sorted((vec_id, *find_nearest(vector)[::-1]) for vec_id, vector in vectors),
        centroids,
    )


@given(POINTS, POINTS)
def test_search_finds_nearest_centroid_and_breaks_ties_by_index(centroids, vectors):
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    result = OrchardIndex.plant(centroids).nearest(vectors)
    assert result.clusters.tolist() == distances.argmin(axis=1).tolist()
    assert result.distances.tolist() == distances.min(axis=1).tolist()


def test_search_prunes_only_beyond_twice_the_distance():
    at_bound, beyond_bound = (
        OrchardIndex.plant(np.array([[0, 0], centroid]))
        for centroid in ([10, 0], [10, 1])
    )
    assert [
        index.nearest(np.array([[0, 5]])).n_measured[0]
        for index in (at_bound, beyond_bound)
    ] == [2, 1]


def test_search_computes_few_distances_for_well_separated_clusters():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-10_000, 10_000, (400, 2))
    result = OrchardIndex.plant(centroids).nearest(
        centroids + rng.integers(-3, 3, centroids.shape)
    )
    assert result.clusters.tolist() == list(range(400))
    assert result.n_measured.mean() < 60


def test_clusters_match_reference_kmeans_for_any_partitioning(spark):
    rng = random.Random(1)
    settings = KMeans(n_clusters=12, dimensions=3, rounds=4, scale=4, seed=5)
    rows = [
        (vec_id, [rng.gauss(vec_id % 5 - 2, 0.7) for _ in range(3)])
        for vec_id in range(200)
    ]
    rows += [(vec_id, [0.5, -0.5, 0.0]) for vec_id in range(200, 300)] + rows[:3]
    expected, centroids = brute_force_kmeans(rows, settings)
    for n_partitions in (1, 7):
        result = cluster_embeddings(embeddings(spark, rows, n_partitions), settings)
        assert (
            collect_sorted_rows(result.assignments, "vec_id", "cluster", "distance")
            == expected
        )
        assert result.inertia == sum(distance for *_, distance in expected)
        assert collect_sorted_rows(
            result.clusters, "cluster", "centroid", "size", "cluster_inertia"
        ) == [
            (
                cluster_id,
                centroid,
                len(
                    distances := [
                        d for _, assigned_id, d in expected if assigned_id == cluster_id
                    ]
                ),
                sum(distances),
            )
            for cluster_id, centroid in enumerate(centroids)
        ]


def test_warm_start_from_stored_clusters_matches_uninterrupted_run(spark, tmp_path):
    rng = random.Random(2)
    settings = KMeans(n_clusters=6, dimensions=2, rounds=1)
    rows = [(vec_id, [rng.gauss(0, 1), rng.gauss(0, 1)]) for vec_id in range(150)]
    cluster_embeddings(embeddings(spark, rows), settings).clusters.write.parquet(
        str(tmp_path / "clusters")
    )
    result = cluster_embeddings(
        embeddings(spark, rows),
        settings,
        spark.read.parquet(str(tmp_path / "clusters")),
    )
    expected, centroids = brute_force_kmeans(rows, replace(settings, rounds=2))
    assert (
        collect_sorted_rows(result.assignments, "vec_id", "cluster", "distance")
        == expected
    )
    assert collect_sorted_rows(result.clusters, "cluster", "centroid") == list(
        enumerate(centroids)
    )


def test_assigns_new_embeddings_without_updating_stored_centroids(spark):
    stored = [(0, [0, 0]), (1, [4, 0]), (2, [90, 90])]
    new_df = embeddings(spark, [(1, [2.0, 0.0]), (2, [3.0, 1.0]), (3, None)])
    result = cluster_embeddings(
        new_df,
        KMeans(3, 2, rounds=0, scale=1),
        spark.createDataFrame(stored, CENTROID_SCHEMA),
    )
    assert collect_sorted_rows(result.assignments, "vec_id", "cluster", "distance") == [
        (1, 0, 4),
        (2, 1, 2),
    ]
    assert collect_sorted_rows(result.clusters, "cluster", "centroid") == stored


@pytest.mark.parametrize(
    "stored",
    [
        [],
        [(1, [0])],
        [(0, [0]), (1, [1]), (2, [2])],
        [(0, None)],
        [(0, [0, 0])],
        [(0, [1 << 40])],
    ],
)
def test_rejects_invalid_stored_centroids(spark, stored):
    with pytest.raises(ValueError, match="stored centroids|smaller scale"):
        cluster_embeddings(
            embeddings(spark, [(0, [0.0])]),
            KMeans(2, 1),
            spark.createDataFrame(stored, CENTROID_SCHEMA),
        )


def test_clusters_match_sql_reference_on_sample_data(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    assert_same_rows(
        queries.embedding_clusters(spark, sf_dir),
        run_sql(queries_sql.EMBEDDING_CLUSTERS, sf_dir),
    )


def test_drops_invalid_vectors_and_retains_empty_cluster(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (7, [-0.001, 1.0]),
        (8, [-0.001, 1.0]),
        (None, [9.0, 9.0]),
    ]
    result = cluster_embeddings(
        embeddings(spark, rows), KMeans(n_clusters=5, dimensions=2)
    )
    assert collect_sorted_rows(result.assignments, "vec_id", "cluster", "distance") == [
        (7, 0, 0),
        (8, 0, 0),
        (None, 2, 0),
    ]
    assert collect_sorted_rows(result.clusters, "size", "centroid") == [
        (0, [-1, 256]),
        (1, [2304, 2304]),
        (2, [-1, 256]),
    ]


def test_empty_input_yields_no_clusters(spark):
    result = cluster_embeddings(
        embeddings(spark, []), KMeans(n_clusters=3, dimensions=2)
    )
    assert (result.assignments.count(), result.clusters.count(), result.inertia) == (
        0,
        0,
        0,
    )


def test_raises_if_distances_would_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        cluster_embeddings(
            embeddings(spark, [(0, [1e30]), (1, [0.0])]),
            KMeans(n_clusters=1, dimensions=1),
        )
