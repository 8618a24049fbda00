"""Impute missing catalog values. Recent films are held out for model evaluation."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, get, greatest, least, lit, lower, when

from reelwright.functions.conversions import is_blank
from reelwright.models.linear import linear_score
from reelwright.models.naive_bayes import classify_words
from reelwright.plans.catalog import extract_entry_names
from reelwright.scratch import materialize, materialize_with_metrics

HOLDOUT_FROM = date(2012, 1, 1)


def _assign_split(has_label: Column, holdout_from: date) -> Column:
    """Assign each row a split: ``unknown`` if unlabelled, ``holdout`` if recent, otherwise ``train``."""
    is_recent = col("release_date") >= holdout_from
    return (
        when(has_label & is_recent, "holdout")
        .when(has_label, "train")
        .otherwise("unknown")
    )


def _revenue_features() -> Column:
    """Build log-scaled features and indicators, plus interaction terms for films without a known budget."""
    features = ["1", "int(belongs_to_collection IS NOT NULL)"]
    for column in ("budget", "runtime", "popularity", "vote_count", "vote_average"):
        is_valid = f"{column} > 0 AND {column} < double('inf')"
        features += [f"if({is_valid}, ln({column}), 0)", f"if({is_valid}, 0, 1)"]
    no_budget_features = [f"if(budget > 0, 0, {feature})" for feature in features]
    return expr(f"array({', '.join(features + no_budget_features)})")


def estimate_revenue(
    catalog: DataFrame, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Return ``pos``, ``row_use``, ``revenue`` and ``estimated_revenue`` for each clean row.

    Fits a ridge regression on log revenue in one pass. Estimates are clipped to the range of the
    training revenues. Without training data, the estimate falls back to the film's budget.
    """
    split = _assign_split(col("revenue") > 0, holdout_from).alias("row_use")
    label = (
        "if(row_use = 'train' AND revenue < double('inf'), ln(revenue), NULL) AS label"
    )
    films, metrics = materialize_with_metrics(
        catalog.select(
            "pos", split, "revenue", "budget", _revenue_features().alias("signals")
        ).selectExpr("*", label),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if metrics["lowest"] is None:
        estimate = greatest("budget", lit(1.0))
    elif metrics["lowest"] == metrics["highest"]:
        estimate = lit(math.exp(metrics["lowest"]))
    else:
        features = array_to_vector(col("signals"))
        training = films.filter("label IS NOT NULL").withColumn("features", features)
        model = LinearRegression(solver="normal", regParam=0.01).fit(training)
        lower_clipped = greatest(linear_score("signals", model), lit(metrics["lowest"]))
        estimate = exp(least(lower_clipped, lit(metrics["highest"])))
    return films.select(
        "pos", "row_use", "revenue", estimate.alias("estimated_revenue")
    )


def predict_genres(catalog: DataFrame, holdout_from: date = HOLDOUT_FROM) -> DataFrame:
    """Return ``pos``, ``row_use``, ``genre`` and ``predicted_genre`` for each clean row with an overview.

    The label is the film's first listed genre. Naive Bayes over the word counts of the whole overview
    chooses among all training genres.
    """
    genre = get(extract_entry_names("genres"), 0)
    words = F.split(lower("overview"), r"[^\p{L}\p{M}\p{N}]+")
    films = materialize(
        catalog.filter(~is_blank(col("overview"))).select(
            "pos",
            _assign_split(genre.isNotNull(), holdout_from).alias("row_use"),
            genre.alias("genre"),
            words.alias("words"),
        )
    )
    training = films.filter("row_use = 'train'").selectExpr("genre AS label", "words")
    predictions = classify_words(training, films.select("pos", "words"), "pos")
    return films.join(predictions, "pos").selectExpr(
        "pos", "row_use", "genre", "label AS predicted_genre"
    )
