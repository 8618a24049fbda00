"""Multinomial naive Bayes with weights stored in a DataFrame, to scale to any number of labels and words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    from_json,
    lit,
    log,
    size,
    to_json,
)

from reelwright.operators.joins import lookup_join
from reelwright.operators.ordering import dedup_first
from reelwright.scratch import materialize, materialize_with_metrics
from reelwright.session import task_count_for_rows


def _fixed_point_log(value: Column) -> Column:
    """Return the log in integer millionths. Integer sums are order-independent, so equal texts score equally."""
    return F.round(log(value) * 1e6).cast("bigint")


def classify_words(
    examples: DataFrame, texts: DataFrame, key: str, smoothing: float = 0.3
) -> DataFrame:
    """Train on ``examples`` (``label``, ``words``) and predict a ``label`` for each ``key`` of ``texts``.

    All words unseen for a label have the same log-likelihood, so only observed (word, label) pairs are
    stored, as their gain over that baseline. The best label for a text is then either one that shares
    a word with it, or the one with the highest baseline score for the text's length.
    A text with no in-vocabulary words gets the most frequent label, or null if there are no examples.
    """
    counts = materialize(
        examples.select("label", explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    vocabulary = counts.select("word").distinct()
    labels, label_metrics = materialize_with_metrics(
        examples.groupBy("label").agg(
            count("*").alias("examples"), F.sum(size("words")).alias("tokens")
        ),
        commonest=expr("min(struct(-examples, label)).label"),
    )
    unseen_log_prob = _fixed_point_log(
        smoothing / (col("tokens") + smoothing * max(vocabulary.count(), 1))
    )

    # Words compress well, so one file split holds far more of them than a single task should aggregate.
    tasks = task_count_for_rows(
        texts.sparkSession, texts.agg(F.sum(array_size("words"))).first()[0] or 0
    )
    terms = (
        texts.repartition(tasks, key)
        .select(key, explode("words").alias("word"))
        .groupBy(key, "word")
        .count()
    )
    known_terms = materialize(lookup_join(terms, vocabulary, "word", "semi"))
    gains = counts.select(
        "word", "label", _fixed_point_log(1 + col("count") / smoothing).alias("gain")
    )
    matches = lookup_join(known_terms.repartition(tasks, key), gains, "word")
    total_gains = matches.groupBy(key, "label").agg(expr("sum(count * gain) AS gain"))
    # Safe to collect: texts totalling n words have fewer than sqrt(2n) distinct lengths.
    lengths, length_metrics = materialize_with_metrics(
        known_terms.groupBy(key).agg(F.sum("count").alias("length")),
        lengths=to_json(collect_set("length")),
    )
    exploded_lengths = explode(
        from_json(lit(length_metrics["lengths"]), "array<bigint>")
    )
    base_score = _fixed_point_log(col("examples")) + col("length") * unseen_log_prob
    defaults = dedup_first(
        labels.withColumn("length", exploded_lengths),
        ["length"],
        [base_score.desc(), "label"],
    )
    matched_labels = lookup_join(total_gains, labels, "label").join(lengths, key)
    candidates = matched_labels.unionByName(
        lookup_join(lengths, defaults, "length").withColumn("gain", lit(0))
    )
    predictions = dedup_first(
        candidates, [key], [(base_score + col("gain")).desc(), "label"]
    )
    label = coalesce("label", lit(label_metrics["commonest"])).alias("label")
    return texts.select(key).join(predictions, key, "left").select(key, label)
