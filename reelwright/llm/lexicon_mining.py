"""Mine toxicity lexicons from labelled texts, for languages and slang that no word list covers."""

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    explode,
    expr,
    inline,
    log,
    when,
    zeroifnull,
)

from reelwright.llm.shingles import hash_shingles
from reelwright.llm.voters import tokenize_words
from reelwright.scratch import materialize, materialize_with_metrics, release

STEM_LENGTHS = range(4, 9)

# Cap on a term's count within one text, and the minimum number of toxic texts that must contain it.
MAX_TERM_FREQUENCY = 3
MIN_DOCUMENT_FREQUENCY = 3

# Minimum lift (rate in toxic texts / rate in clean texts) for the "likely" and "sure" tiers.
LIKELY_LIFT = 20
SURE_LIFT = 100

SIGNIFICANCE = 0.05

_TERMS_SCHEMA = pa.schema(
    {
        "terms": pa.list_(pa.string()),
        "uses": pa.list_(pa.int8()),
        "marks": pa.list_(pa.int64()),
    }
)


def _extract_features(text: str) -> dict[str, list]:
    """Extract words and stems with capped counts, plus four MinHash values for near-duplicate detection."""
    words = tokenize_words(text)
    term_counts = Counter(words)
    for length in STEM_LENGTHS:
        term_counts.update(
            [word[:length] + "*" for word in words if len(word) >= length]
        )
    shingles = hash_shingles([word.encode() for word in words], 3).view("int64")
    minhashes = [
        agg_fn(hashes) for hashes in (shingles, shingles << 24) for agg_fn in (min, max)
    ]
    return {
        "terms": list(term_counts),
        "uses": [min(n, MAX_TERM_FREQUENCY) for n in term_counts.values()],
        "marks": minhashes,
    }


def _extract_batch_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), 100):
            chunk = batch.slice(offset, 100)
            features = pa.RecordBatch.from_pylist(
                list(map(_extract_features, chunk["text"].to_pylist())), _TERMS_SCHEMA
            )
            yield features.append_column("doc_id", chunk["doc_id"]).append_column(
                "toxic", chunk["toxic"]
            )


def _get_deduplicated_ids(features: DataFrame) -> DataFrame:
    """Return the ids of texts that share no MinHash value with a lower-id text of the same label.

    Without deduplication, a heavily duplicated toxic text would make every rare word in it look toxic.
    """
    minhashes = features.selectExpr("doc_id", "toxic", "array_distinct(marks) AS marks")
    first_doc_per_hash = (
        minhashes.select("*", explode("marks").alias("mark"))
        .groupBy("mark", "toxic")
        .agg(expr("min(struct(doc_id, size(marks) AS marks)) AS first"))
    )
    return (
        first_doc_per_hash.groupBy("first")
        .count()
        .filter("count = first.marks")
        .select("first.doc_id")
    )


def mine_lexicons(examples: DataFrame) -> dict[str, list[str]]:
    """Mine "sure" and "likely" toxic words and stems from a bounded sample of ``doc_id``, ``text`` and ``label``.

    A term must be far more frequent in texts with label 1 and pass a likelihood-ratio test, with
    Bonferroni correction for the number of terms tested. The sample size bounds both the broadcast
    ids and the terms collected to the driver.
    """
    features = materialize(
        examples.selectExpr(
            "bigint(doc_id) AS doc_id", "label = 1 AS toxic", "text"
        ).mapInArrow(
            _extract_batch_features,
            "terms array<string>, uses array<tinyint>, marks array<bigint>, doc_id bigint, toxic boolean",
        )
    )
    term_stats, totals = materialize_with_metrics(
        features.join(broadcast(_get_deduplicated_ids(features)), "doc_id")
        .select("toxic", inline(arrays_zip("terms", "uses")).alias("term", "uses"))
        .groupBy("term")
        .agg(
            expr("sum(if(toxic, uses, 0)) AS toxic_uses"),
            expr("sum(if(toxic, 0, uses)) AS clean_uses"),
            expr(f"count_if(toxic) >= {MIN_DOCUMENT_FREQUENCY} AS tried"),
        ),
        toxic=expr("greatest(sum(toxic_uses), 1)"),
        clean=expr("greatest(sum(clean_uses), 1)"),
        tried=expr("greatest(count_if(tried), 1)"),
    )
    toxic_rate = col("toxic_uses") / totals["toxic"]
    clean_rate = col("clean_uses") / totals["clean"]
    pooled_rate = expr("toxic_uses + clean_uses") / (totals["toxic"] + totals["clean"])
    log_likelihood_ratio = col("toxic_uses") * log(toxic_rate / pooled_rate)
    log_likelihood_ratio += zeroifnull(
        col("clean_uses") * log(clean_rate / pooled_rate)
    )
    is_significant = col("tried") & (
        log_likelihood_ratio >= math.log(totals["tried"] / SIGNIFICANCE)
    )
    tier_col = when(toxic_rate >= SURE_LIFT * clean_rate, "sure").otherwise("likely")
    toxic_terms = term_stats.filter(
        is_significant & (toxic_rate >= LIKELY_LIFT * clean_rate)
    ).select("term", tier_col)

    lexicons = {
        f"{tier}_{kind}": []
        for tier in ("sure", "likely")
        for kind in ("words", "stems")
    }
    for term, tier in sorted(toxic_terms.collect()):
        lexicons[f"{tier}_{'stems' if term.endswith('*') else 'words'}"].append(term)
    release(features, term_stats)
    return lexicons
