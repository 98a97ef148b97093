"""Lloyd's k-means in exact integer arithmetic, with built-in functions only.

Integer sums don't depend on the order of their terms, so neither partitioning nor a retried task
can change a result. The centroids are literals in the plan: a round is one scan that shuffles a
row per task and cluster, however many vectors the largest cluster has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    asc_nulls_last,
    col,
    concat,
    count,
    expr,
    floor,
    forall,
    get,
    lit,
    sha2,
    size,
    struct,
    transform,
    zip_with,
)

from tableferry.functions.names import column
from tableferry.llm.frames import materialize

Centroids = Sequence[Sequence[int]]

MAX_LONG = 2**63 - 1
MAX_LITERALS = 1_000_000


def quantize(
    embeddings: DataFrame,
    dimensions: int,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``vec_id`` and ``vector``, in which each component x has become ``floor(scale * x)``.

    Null vectors, those of another length and those with a null, infinite or NaN component are
    left out. Other columns are ignored.
    """
    values = column(vector).cast("array<double>")
    is_finite = forall(values, lambda value: F.abs(value) < float("inf"))
    return embeddings.where((size(values) == dimensions) & is_finite).select(
        column(id_column).alias("vec_id"),
        transform(values, lambda value: floor(value * scale)).alias("vector"),
    )


def cluster_vectors(
    vectors: DataFrame, n_clusters: int, n_rounds: int, seed: int = 0
) -> tuple[DataFrame, Centroids]:
    """Cluster the result of ``quantize``. Returns each vector's assignment, and the centroids.

    The assignments have ``vec_id``, ``cluster``, the squared ``distance``, and its sums over the
    cluster and over all vectors, ``cluster_inertia`` and ``inertia``.

    Centroids start as the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Null ids come
    last, and equal ids go by their vectors. A repeated row counts each time. With fewer vectors
    than clusters there are fewer centroids, and an empty table gives no row and no centroid.
    Vectors so long that a distance might not fit into 64 bits raise a ``ValueError``, and an
    inertia that doesn't fit is null.
    """
    if n_clusters < 1:
        raise ValueError("n_clusters must be positive")
    vectors = materialize(vectors, "vectors")
    _validate_size(vectors, n_clusters)
    centroids = _init_centroids(vectors, n_clusters, seed)
    for _ in range(n_rounds if centroids else 0):
        previous = centroids
        centroids = _update_centroids(vectors, centroids)
        if centroids == previous:
            break
    assigned = materialize(
        assign_clusters(vectors, centroids).drop("vector"), "clusters"
    )
    return _with_inertia(assigned, len(centroids)), centroids


def assign_clusters(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """``vec_id`` and ``vector`` with the nearest ``cluster`` and its squared ``distance``.

    Ties go to the smaller number. Nothing is shuffled, so this also works on a stream.
    """
    choices = [
        struct(
            _squared_distance(centroid).alias("distance"), lit(number).alias("cluster")
        )
        for number, centroid in enumerate(centroids)
    ]
    nearest = array_min(
        array(*choices).cast("array<struct<distance: long, cluster: int>>")
    )
    chosen = vectors.select("vec_id", "vector", nearest.alias("nearest"))
    return chosen.select("vec_id", "vector", "nearest.cluster", "nearest.distance")


def _squared_distance(centroid: Sequence[int]) -> Column:
    # As text, a centroid is one call into the JVM instead of one per component.
    literal = expr(f"array({', '.join(f'{int(value)}L' for value in centroid)})")
    differences = zip_with("vector", literal, lambda value, centre: value - centre)
    return aggregate(
        differences, lit(0).cast("long"), lambda total, gap: total + gap * gap
    )


def _validate_size(vectors: DataFrame, n_clusters: int) -> None:
    square = aggregate(
        "vector", lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    dimensions, longest = vectors.agg(F.max(size("vector")), F.max(square)).collect()[0]
    if n_clusters * (dimensions or 0) > MAX_LITERALS:
        raise ValueError(
            f"the centroids may have at most {MAX_LITERALS} components together"
        )
    # No mean is longer than the longest vector, so no distance exceeds twice that length.
    if 4 * (longest or 0) >= MAX_LONG:
        raise ValueError(
            "squared distances may not fit into 64 bits; choose a smaller scale"
        )


def _init_centroids(vectors: DataFrame, n_clusters: int, seed: int) -> Centroids:
    draw = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    drawn = vectors.select(draw.alias("draw"), "vector")
    first = drawn.orderBy(asc_nulls_last("draw"), "vector").limit(n_clusters)
    return [row.vector for row in first.collect()]


def _update_centroids(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Each cluster's mean, rounded down. A centroid without vectors stays where it is."""
    sums = (expr(f"sum(vector[{at}])") for at in range(len(centroids[0])))
    totals = (
        assign_clusters(vectors, centroids).groupBy("cluster").agg(count("*"), *sums)
    )
    moved = list(centroids)
    for cluster, n_vectors, *components in totals.collect():
        moved[cluster] = [total // n_vectors for total in components]
    return moved


def _with_inertia(assigned: DataFrame, n_clusters: int) -> DataFrame:
    def long_or_null(total: int) -> Column:
        return lit(total if total <= MAX_LONG else None).cast("long")

    total = F.sum(col("distance").cast("decimal(38,0)"))
    sums = dict(assigned.groupBy("cluster").agg(total).collect())
    inertias = [int(sums.get(cluster, 0)) for cluster in range(n_clusters)]
    by_cluster = array(*map(long_or_null, inertias)).cast("array<long>")
    return assigned.withColumns(
        {
            "cluster_inertia": get(by_cluster, "cluster"),
            "inertia": long_or_null(sum(inertias)),
        }
    )
