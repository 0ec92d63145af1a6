"""Cluster films by their rating distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.sql import sql_call, aliased_columns, quote_identifier
from reelyard.operators.columns import with_columns
from reelyard.workspace import checkpoint

FILMS_PER_TASK = 200_000


def cluster_by_reception(
    counts: DataFrame, n_clusters: int = 8, min_ratings: int = 20, seed: int = 7
) -> DataFrame:
    """Return the k-means ``cluster_id`` and ``squared_distance`` to the centroid for films with at least ``min_ratings``.

    ``counts`` is the output of ``ratings.rating_counts``; a film's profile is its proportion of each rating value.
    """
    count_exprs = [
        f"nvl({quote_identifier(name)}, 0)"
        for name in counts.columns
        if name != "movie_id"
    ]
    eligible_films = with_columns(counts, rating_count=" + ".join(count_exprs)).filter(
        f"rating_count >= {min_ratings}"
    )
    proportions = sql_call("array", (f"{expr} / rating_count" for expr in count_exprs))
    profiles = checkpoint(
        eligible_films.select(
            "movie_id", "rating_count", *aliased_columns(profile=proportions)
        )
    )
    profiles = profiles.withColumn("features", array_to_vector("profile"))

    n_films = profiles.count()
    if n_films == 0:
        clustered = with_columns(profiles, cluster_id="0")
    else:
        # Seeded initialisation samples per partition, so partitioning must depend only on the data to be reproducible.
        repartitioned = profiles.repartition(
            n_films // FILMS_PER_TASK + 1, "movie_id"
        ).sortWithinPartitions("movie_id")
        k_means = KMeans(k=n_clusters, seed=seed, predictionCol="cluster_id", tol=0.005)
        clustered = k_means.fit(repartitioned).transform(profiles)

    centroids = clustered.groupBy("cluster_id").agg(
        *aliased_columns(
            centre=sql_call(
                "array", (f"avg(profile[{i}])" for i in range(len(count_exprs)))
            )
        )
    )
    squared_distance = " + ".join(
        f"pow(profile[{i}] - centre[{i}], 2)" for i in range(len(count_exprs))
    )
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "movie_id",
        "rating_count",
        "cluster_id",
        *aliased_columns(squared_distance=squared_distance),
    )
