"""Quality filters with cutoffs calibrated to bound the false rejection rate on good documents.

Implements Learn then Test (Angelopoulos et al., 2021). The candidate cutoffs are fixed before any
label is seen, so all labelled rows serve as the holdout set. Each subset of the rules defines a
sequence of steps in which all its cutoffs tighten together. A step is certified for a stratum if an
exact binomial test shows that it rejects at most ``risk`` of that stratum's good documents. The steps
of a subset are nested, so fixed-sequence testing needs no correction; a Bonferroni correction covers
the subsets and strata. All guarantees then hold simultaneously at the stated confidence, so any
certified step may be selected.

The guarantee applies to documents that pass the base rules, and assumes that labelled documents are
sampled independently from their stratum. Only built-in expressions are used, and no text is shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    col,
    exp,
    explode,
    expr,
    floor,
    getbit,
    inline,
    lit,
    log,
    log1p,
    sequence,
    size,
    struct,
    when,
)

from reelwright.functions.names import quoted_col
from reelwright.llm.corpus import sanitize_text
from reelwright.llm.text_statistics import text_statistics
from reelwright.operators.joins import lookup_join
from reelwright.operators.ordering import dedup_first
from reelwright.scratch import materialize

NUM_CUTOFF_STEPS = 32
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


class QualityRule(NamedTuple):
    """Rejects a text whose ``signal``, a SQL expression over its statistics, exceeds a positive cutoff."""

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoffs(self) -> Column:
        """Return the candidate cutoffs, geometrically spaced from lenient to strict."""
        ratio = self.strict / self.lenient
        values = (
            self.lenient * ratio ** (step / (NUM_CUTOFF_STEPS - 1))
            for step in range(NUM_CUTOFF_STEPS)
        )
        return expr(f"array({', '.join(f'{value!r}D' for value in values)})")


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.02),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.8, 0.08),
    QualityRule("stutters", "try_divide(n_stutters, n_words)", 0.8, 0.05),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 20.0, 9.0),
)


def measure_quality(docs: DataFrame, stratum_col: str) -> DataFrame:
    """Return ``doc_id``, ``stratum``, the ``text_statistics`` counts and ``base_failed`` for each row."""
    counts = inline(array(text_statistics(sanitize_text())))
    metrics_df = docs.select("doc_id", quoted_col(stratum_col).alias("stratum"), counts)
    return materialize(
        metrics_df.withColumn("base_failed", expr(BASE_FAILURE_CONDITION))
    )


def max_tolerated_failures(trials: Column, risk: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= alpha, or -1 if there is none."""

    def make_state(log_pmf: Column, cdf: Column, max_failures: Column) -> Column:
        return struct(
            log_pmf.alias("log_mass"),
            cdf.alias("below"),
            max_failures.alias("tolerated"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc["below"] + exp(acc["log_mass"])
        next_log_pmf = acc["log_mass"] + log(
            (trials - k) / (k + 1) * (risk / (1 - risk))
        )
        return make_state(
            next_log_pmf, cdf, when(cdf <= alpha, k).otherwise(acc["tolerated"])
        )

    initial_state = make_state(
        trials * log1p(lit(-risk)), lit(0.0), lit(-1).cast("bigint")
    )
    return aggregate(sequence(lit(0), floor(trials * risk)), initial_state, add_term)[
        "tolerated"
    ]


def _first_rejecting_step(rule: QualityRule) -> Column:
    """Return the first step that rejects the text, or ``NUM_CUTOFF_STEPS`` if it passes every cutoff."""
    return NUM_CUTOFF_STEPS - size(
        F.filter(rule.cutoffs(), lambda cutoff: expr(rule.signal) > cutoff)
    )


def _when_rule_enabled(rule_index: int, value: Column) -> Column:
    """Return ``value`` if the rule's bit is set in ``ladder``, the rule subset bitmask, otherwise null."""
    return when(getbit("ladder", lit(rule_index)) == 1, value)


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    risk: float = 0.05,
    confidence: float = 0.9,
) -> DataFrame:
    """Select the certified ``cutoffs`` per ``stratum`` that maximize bad minus good documents rejected.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null labels are ignored, and
    duplicate ids count as one trial. ``cutoffs`` has one value per rule, null if the rule is disabled;
    the other columns hold the supporting counts. A stratum is omitted if no certified step rejects
    more bad documents than good ones, for example when it has too few labels.
    """
    if not (0 < risk < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "The risk must lie between 0 and 1, and the confidence from 0.5 up to 1."
        )
    doc_labels_df = (
        labels.groupBy("doc_id").agg(expr("max(quality) = 1 AS good")).dropna()
    )
    rejecting_steps = array(*map(_first_rejecting_step, rules)).alias("rungs")
    eligible_df = metrics_df.filter("NOT base_failed").select(
        "doc_id", struct("stratum").alias("key"), rejecting_steps
    )
    trials_df = dedup_first(eligible_df, ["doc_id"], ["key", "rungs"]).join(
        doc_labels_df, "doc_id"
    )
    label_counts_df = materialize(
        trials_df.groupBy("key", "rungs").agg(
            expr("count_if(good) AS good"), expr("count_if(!good) AS bad")
        )
    )

    num_subsets = 2 ** len(rules) - 1
    strata_df = label_counts_df.groupBy("key").agg(F.sum("good").alias("good_labels"))
    alpha = (1 - confidence) / (num_subsets * max(strata_df.count(), 1))
    strata_df = strata_df.withColumn(
        "tolerated", max_tolerated_failures(col("good_labels"), risk, alpha)
    )

    first_step = array_min(
        array(*(_when_rule_enabled(i, col("rungs")[i]) for i in range(len(rules))))
    )
    cumulative_window = Window.partitionBy("key", "ladder").orderBy("rung")
    rejections_df = (
        label_counts_df.withColumn(
            "ladder", explode(sequence(lit(1), lit(num_subsets)))
        )
        .groupBy("key", "ladder", first_step.alias("rung"))
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .filter(col("rung") < NUM_CUTOFF_STEPS)
        .withColumns(
            {
                f"{label}_rejected": F.sum(label).over(cumulative_window)
                for label in ("good", "bad")
            }
        )
    )
    certified_df = lookup_join(rejections_df, strata_df, "key").filter(
        "good_rejected <= tolerated"
    )
    net_cost = col("good_rejected") - col("bad_rejected")
    best_df = dedup_first(
        certified_df.filter(net_cost < 0), ["key"], [net_cost, "rung", "ladder"]
    )
    cutoffs = array(
        *(
            _when_rule_enabled(i, rule.cutoffs()[col("rung")])
            for i, rule in enumerate(rules)
        )
    )
    count_cols = ("good_labels", "tolerated", "good_rejected", "bad_rejected")
    return best_df.select("key.stratum", cutoffs.alias("cutoffs"), *count_cols)


def apply_cutoffs(
    metrics_df: DataFrame, cutoffs_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add the ``kept`` flag and ``failed_rules``, the names of the calibrated rules that reject the text."""
    join_key = struct("stratum").alias("key")
    joined_df = lookup_join(
        metrics_df.select("*", join_key),
        cutoffs_df.select(join_key, "cutoffs"),
        "key",
        "left",
    )
    failures = [
        when(expr(r.signal) > col("cutoffs")[i], r.name) for i, r in enumerate(rules)
    ]
    failed_rules = array_compact(array(*failures))
    passes_rules = ~col("base_failed") & (size(failed_rules) == 0)
    return joined_df.select(
        *metrics_df.columns,
        passes_rules.alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    risk: float = 0.05,
    confidence: float = 0.9,
) -> DataFrame:
    """Compute quality metrics, calibrate cutoffs on the labelled rows, and apply them to all rows.

    Null or empty text has no words and fails the base rules. Null is treated as a separate stratum,
    and a stratum without cutoffs uses only the base rules. A signal equal to its cutoff passes.
    Long texts are not truncated. Duplicate rows get identical results, extra columns are ignored
    regardless of name, and empty input gives an empty result.
    """
    metrics_df = measure_quality(docs, stratum_col)
    return apply_cutoffs(
        metrics_df,
        calibrate_cutoffs(metrics_df, labels, rules, risk, confidence),
        rules,
    )
