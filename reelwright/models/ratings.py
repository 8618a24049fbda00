"""Model ratings as a global mean plus a bias (offset) per user and per film."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, zeroifnull

from reelwright.operators.joins import lookup_join
from reelwright.operators.solver import solve_grouped_system
from reelwright.plans.ratings import HALF_STARS, filter_valid_ratings
from reelwright.scratch import materialize, materialize_with_metrics
from reelwright.session import task_count_for_rows

_SCALE_MIDPOINT = (HALF_STARS[0] + HALF_STARS[-1]) / 2


def _aggregate_ratings(ratings: DataFrame, key: str) -> tuple[DataFrame, float]:
    """Return the rating count ``n`` and sum ``total`` per ``key``, along with the global mean."""
    totals = ratings.groupBy(key).agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    mean = expr(f"coalesce(sum(total) / sum(n), {_SCALE_MIDPOINT}D)")
    materialized, metrics = materialize_with_metrics(totals, mean=mean)
    return materialized, metrics["mean"]


def compute_debiased_scores(
    ratings: DataFrame, penalty: float = 10.0, max_error: float = 1e-7
) -> DataFrame:
    """Return each ``movie_id`` with its ``rating_count`` and the ``score`` an average user would give it.

    The offsets minimize the squared error plus ``penalty`` times the squared offsets. A user's optimal
    offset follows from the film offsets, so substituting it leaves one equation per film, coupled
    to the others through shared users. Every score is within ``max_error`` of the exact solution.
    """
    valid_ratings = filter_valid_ratings(ratings)
    users, mean = _aggregate_ratings(valid_ratings, "user_id")
    n = col("n")
    residual_sum = col("total") - col("n") * mean
    user_terms = users.select(
        "user_id", 1 / (n + penalty), residual_sum / (n + penalty)
    )
    user_film_totals = (
        valid_ratings.repartition(
            task_count_for_rows(ratings.sparkSession, ratings.count()),
            "user_id",
            "movie_id",
        )
        .groupBy("user_id", "movie_id")
        .agg(count("*").alias("n"), F.sum("rating").alias("total"))
    )
    links = materialize(
        lookup_join(
            user_film_totals,
            user_terms.toDF("user_id", "coupling", "lone_offset"),
            "user_id",
        )
        .select(
            "movie_id",
            "user_id",
            "n",
            "coupling",
            residual_sum - n * col("lone_offset"),
        )
        .toDF("node", "group", "weight", "coupling", "surplus")
    )
    # The system is diagonally dominant by this margin, so the solution error is bounded by
    # the largest ratio of equation residual to margin.
    margin = (1 + F.sum(expr("weight * coupling"))) * penalty
    films = materialize(
        links.groupBy("node").agg(
            F.sum("weight").alias("rating_count"),
            (F.sum("weight") + penalty).alias("diagonal"),
            F.sum("surplus").alias("target"),
            (margin * max_error).alias("tolerance"),
        )
    )
    solution = films.join(solve_grouped_system(films, links), "node")
    return solution.select("node", "rating_count", col("value") + mean).toDF(
        "movie_id", "rating_count", "score"
    )


@dataclass(frozen=True)
class RatingModel:
    """Baseline rating predictor, fitted in one iteration: film offsets first, then user offsets."""

    mean: float
    film_offsets: DataFrame
    user_offsets: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, film_penalty: float = 10.0, user_penalty: float = 3.0
    ) -> "RatingModel":
        """Fit the model on valid ratings. Each penalty acts as a pseudo-count of ratings at the mean."""
        films, mean = _aggregate_ratings(ratings, "movie_id")
        film_offset = (col("total") - col("n") * mean) / (col("n") + film_penalty)
        film_offsets = films.select("movie_id", film_offset.alias("film_offset"))
        residual_sum = F.sum(col("rating") - col("film_offset") - mean)
        user_offsets = (
            lookup_join(ratings, film_offsets, "movie_id")
            .groupBy("user_id")
            .agg((residual_sum / (count("*") + user_penalty)).alias("user_offset"))
        )
        return cls(mean, film_offsets, materialize(user_offsets))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, clipped to the rating scale. Unseen users and films get a zero offset."""
        with_films = lookup_join(df, self.film_offsets, "movie_id", "left")
        with_users = lookup_join(with_films, self.user_offsets, "user_id", "left")
        estimate = zeroifnull("film_offset") + zeroifnull("user_offset") + self.mean
        clipped = least(greatest(estimate, lit(HALF_STARS[0])), lit(HALF_STARS[-1]))
        return with_users.select(*df.columns, clipped.alias("predicted_rating"))
