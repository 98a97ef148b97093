import math
import random
from hashlib import sha256

import pytest

from tableferry.llm.clustering import assign_clusters, cluster_vectors, quantize
from tableferry.llm.queries import embedding_clusters
from tests.helpers import bag, get_query_plan
from tests.llm.corpus import make_df, read_table_rows, with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def reference_clusters(
    rows, dimensions: int, n_clusters: int, n_iterations: int, seed: int
):
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in values])
        for vec_id, values in rows
        if len(values or ()) == dimensions
        and all(x is not None and math.isfinite(x) for x in values)
    ]

    def sampling_key(row):
        return row[0] is None, sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]

    def find_nearest_centroid(vector):
        distances = (
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        )
        return min(
            (distance, cluster_id) for cluster_id, distance in enumerate(distances)
        )

    centroids = [vector for _, vector in sorted(vectors, key=sampling_key)[:n_clusters]]
    for _ in range(n_iterations):
        labels = [find_nearest_centroid(vector)[1] for _, vector in vectors]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(vectors, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]

    assignments = [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in vectors
    ]
    inertias = [
        sum(d for _, d, label in assignments if label == cluster_id)
        for cluster_id in range(len(centroids))
    ]
    return [
        (vec_id, label, d, inertias[label], sum(inertias))
        for vec_id, d, label in assignments
    ], centroids


def assert_matches_reference(spark, rows, dimensions, n_clusters, n_iterations=4):
    df = with_clashing_columns(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), "vector", "cluster", "draw"
    )
    assignments_df, centroids = cluster_vectors(
        quantize(df, dimensions), n_clusters, n_iterations, seed=1
    )
    expected, expected_centroids = reference_clusters(
        rows, dimensions, n_clusters, n_iterations, seed=1
    )
    assert (bag(assignments_df), centroids) == (bag(expected), expected_centroids)


def test_drops_invalid_vectors_and_keeps_null_or_duplicate_ids(spark):
    rng = random.Random(1)
    rows = [(i - 20, [rng.uniform(-1, 1) for _ in range(3)]) for i in range(60)]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0] * 4,
        [0.0, None, 0.0],
        [math.nan] * 3,
        [0.0, 0.0, -math.inf],
    ]
    edge_case_rows = [*rows[:5], (None, [0.5, -0.0, -1e-9]), (3, [0.1, 0.2, 0.3])]
    assert_matches_reference(
        spark, [*rows, *enumerate(invalid_vectors, 100), *edge_case_rows], 3, 5
    )


def test_breaks_ties_by_lowest_cluster_id_and_keeps_empty_cluster_centroids(spark):
    duplicates = [(vec_id, [-0.3, 0.7]) for vec_id in range(6)]
    assert_matches_reference(spark, [*duplicates, (9, [1.0, 1.0])], 2, 4)
    equidistant_df = make_df(spark, [(1, [0])], "vec_id long, vector array<long>")
    assert bag(assign_clusters(equidistant_df, [[9], [2], [-2]]).drop("vector")) == bag(
        [(1, 1, 4)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [-3.0, 4.0])]])
def test_fewer_vectors_than_clusters(spark, rows):
    assert_matches_reference(spark, rows, 2, 8)


def test_rejects_distances_that_overflow_int64(spark):
    vectors_df = quantize(
        make_df(spark, [(1, [1e30]), (2, [0.0])], EMBEDDINGS_SCHEMA), 1
    )
    with pytest.raises(ValueError, match="smaller scale"):
        cluster_vectors(vectors_df, 1, 1)


def test_assignment_plan_has_no_shuffle_join_or_python_udf(spark, corpus_dir):
    vectors_df = quantize(spark.read.parquet(f"{corpus_dir}/embeddings.parquet"), 64)
    plan = get_query_plan(assign_clusters(vectors_df, [[0] * 64, [1] * 64]))
    assert not any(operator in plan for operator in ("Exchange", "Join", "Python"))
    assert plan.count("array_min") == 1


def test_query_matches_reference_k_means(spark, corpus_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(corpus_dir, "embeddings")
    ]
    expected, centroids = reference_clusters(rows, 64, 8, 10, seed=3)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    result = embedding_clusters(spark, corpus_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    assert bag(result) == bag((*row, digests[row[1]]) for row in expected)
