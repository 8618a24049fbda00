"""Cluster films by rating distribution, such as mostly high, mostly low or polarized."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from reelwright.models import UNTIL_CONVERGED
from reelwright.plans.ratings import HALF_STAR_COLUMNS, half_star_counts
from reelwright.scratch import materialize_with_count


def cluster_rating_distributions(
    ratings: DataFrame, num_clusters: int = 6, min_ratings: int = 50
) -> DataFrame:
    """Return ``movie_id``, ``rating_count`` and a 1-based ``cluster_no`` for films with at least ``min_ratings``.

    Runs k-means on the fraction of each film's ratings at each half star.
    """
    fractions = ", ".join(f"{column} / rating_count" for column in HALF_STAR_COLUMNS)
    films, film_count = materialize_with_count(
        half_star_counts(ratings)
        .withColumn("rating_count", expr(" + ".join(HALF_STAR_COLUMNS)))
        .filter(f"rating_count >= {min_ratings}")
        .selectExpr("movie_id", "rating_count", f"array({fractions}) AS shape")
    )
    cluster_no = lit(1)
    if film_count:
        distributions = films.withColumn("features", array_to_vector(col("shape")))
        # Only the row solver handles fewer distinct distributions than clusters.
        k_means = KMeans(
            k=num_clusters, solver="row", maxIter=UNTIL_CONVERGED, tol=1e-3, seed=1
        )
        films = k_means.fit(distributions).transform(distributions)
        cluster_no = col("prediction") + 1
    return films.select("movie_id", "rating_count", cluster_no.alias("cluster_no"))
