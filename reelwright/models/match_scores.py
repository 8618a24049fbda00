"""Estimate the probability that a joined pair describes two different films.

The pairs are unlabelled, so synthetic mismatches are generated by pairing each page with the catalog
row of another film. A classifier learns to separate these from the joined pairs, and joined pairs
that score like synthetic ones are likely mismatches (positive-unlabelled learning; Elkan and Noto, 2008).
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    expr,
    lag,
    least,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
    year,
)

from reelwright.models import UNTIL_CONVERGED
from reelwright.models.linear import linear_score
from reelwright.plans.identity import normalize_title
from reelwright.plans.movies import MEASURES
from reelwright.scratch import materialize_with_count, materialize_with_metrics

# Saturation scale for each difference between the sources; larger gaps add little information.
GAPS = {
    "title_gap": 1,
    "year_gap": 3,
    "runtime_gap": 0.2,
    "budget_gap": 1,
    "revenue_gap": 1,
}

_SHUFFLE_GROUP_ROWS = 1_000


def _build_source_pairs(matches: DataFrame) -> DataFrame:
    """Return each match with the values from its two sources in the structs ``kaggle`` and ``wiki``."""
    source_structs = [
        struct(
            normalize_title(f"title_{source}").alias("title"),
            year(f"release_date_{source}").alias("year"),
            *(
                log(columns[index]).alias(measure)
                for measure, columns in MEASURES.items()
            ),
        ).alias(source)
        for index, source in enumerate(("kaggle", "wiki"))
    ]
    return matches.select("catalog_pos", "imdb_id", "bad_match", *source_structs)


def _sample_negative_pairs(pairs: DataFrame, pair_count: int) -> DataFrame:
    """Generate mismatches by pairing each page with the previous catalog row in a small hash bucket.

    A wrong link points to a film with the same title or from the same year. To simulate both, half
    of the pairs keep their titles, and the rest take the previous row ordered by year.
    """
    num_buckets = max(pair_count // _SHUFFLE_GROUP_ROWS, 1)
    row_hash = xxhash64("catalog_pos")
    window = Window.partitionBy(pmod(row_hash, lit(num_buckets)))
    previous_row = lag(struct("imdb_id", "kaggle"))
    same_title_row = previous_row.over(window.orderBy(row_hash)).withField(
        "kaggle.title", col("kaggle.title")
    )
    similar_year_row = previous_row.over(window.orderBy("kaggle.year", row_hash))
    return (
        pairs.withColumn(
            "other", when(row_hash < 0, same_title_row).otherwise(similar_year_row)
        )
        .filter("other.imdb_id <> imdb_id")
        .withColumn("kaggle", col("other.kaggle"))
        .drop("other")
    )


def _with_gaps(pairs: DataFrame) -> DataFrame:
    """Replace the source structs with the ``GAPS`` columns; a gap is null if either value is missing."""
    max_title_length = "greatest(length(wiki.title), length(kaggle.title))"
    return pairs.selectExpr(
        "* EXCEPT (wiki, kaggle)",
        f"try_divide(levenshtein(wiki.title, kaggle.title), {max_title_length}) AS title_gap",
        "abs(wiki.year - kaggle.year) AS year_gap",
        *(
            f"nanvl(abs(wiki.{name} - kaggle.{name}), NULL) AS {name}_gap"
            for name in MEASURES
        ),
    )


def _gap_features() -> Column:
    """Build a scaled value and a null indicator per gap. Using tanh keeps one unit error from dominating."""
    features = (
        f"nvl(tanh({gap} / {scale}), 0), int({gap} IS NULL)"
        for gap, scale in GAPS.items()
    )
    return expr(f"array({', '.join(features)})")


def score_matches(matches: DataFrame) -> DataFrame:
    """Return each match with its ``GAPS``, the rule-based ``bad_match`` and a ``mismatch_probability``.

    The title gap is the normalized edit distance, and the gaps of the measures are absolute log
    ratios. ``bad_match`` is not a model input. With a single film the probability is null.
    """
    joined, pair_count = materialize_with_count(_build_source_pairs(matches))
    synthetic = _sample_negative_pairs(joined, pair_count).withColumn("label", lit(1.0))
    examples, metrics = materialize_with_metrics(
        _with_gaps(joined.withColumn("label", lit(0.0)).union(synthetic)),
        made=expr("count_if(label = 1)"),
    )
    probability = lit(None).cast("double")
    if metrics["made"]:
        examples = examples.withColumn("signals", _gap_features())
        classifier = LogisticRegression(
            regParam=1e-3, maxIter=UNTIL_CONVERGED, tol=1e-4
        )
        model = classifier.fit(
            examples.withColumn("features", array_to_vector(col("signals")))
        )
        odds = exp(linear_score("signals", model))
        mean_joined_prob = (
            examples.filter("label = 1").agg(avg(1 / (1 + odds))).first()[0]
        )
        # Calibrate so that the probability reaches 1 at the odds of the average synthetic pair.
        probability = least(
            odds * (mean_joined_prob / (1 - mean_joined_prob)), lit(1.0)
        )
    return examples.filter("label = 0").select(
        "catalog_pos",
        "imdb_id",
        *GAPS,
        "bad_match",
        probability.alias("mismatch_probability"),
    )
