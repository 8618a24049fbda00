"""Queries ``(spark, data_dir) -> DataFrame`` that run the corpus operators with production settings.

A data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, sha2

from reelwright.filesystem import delete_on_exit
from reelwright.llm.bpe import encode_texts, load_tokenizer
from reelwright.llm.exact_dedup import mark_exact_duplicates
from reelwright.llm.fill_in_middle import fill_in_middle, restore_text
from reelwright.llm.language import fit_language_model, identify_languages
from reelwright.llm.mixing import assign_cyclic_weights, plan_mix
from reelwright.llm.near_dedup import mark_near_duplicates
from reelwright.llm.quality import evaluate_quality
from reelwright.llm.sharding import assign_shards
from reelwright.llm.templates import extract_articles
from reelwright.llm.token_files import TokenStore
from reelwright.llm.token_store import (
    fetch_documents,
    read_stored_keys,
    write_token_store,
)
from reelwright.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from reelwright.llm.urls import classify_urls, build_rule_table
from reelwright.scratch import new_scratch_path

SHARDS = 16
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
STORE_TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_sql_definition(name: str) -> str:
    """Read the DuckDB statement in ``sql/<name>.sql`` that defines all or part of a query's result."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _in_fold(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, holding out the labels of one of five folds."""
    return fit_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
            ~_in_fold(5, 0)
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _in_fold(5, 0).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules calibrated for its language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(docs, labels).select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the trust and distrust propagated to its host."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def language_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of four folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        col("probability").alias("score"),
        "rejected",
    )


def tokenize_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each text's ``token_ids``, token count, and SHA-256 digests of the ids and decoded text.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = load_tokenizer(docs.sparkSession, path)
    return encode_texts(docs, tokenizer, decoded=True).select(
        "doc_id",
        expr("bigint(size(token_ids)) AS n_tokens"),
        expr(
            "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_round_trip(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and its canonical document."""
    marked_df = mark_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return marked_df.selectExpr(
        "* EXCEPT (digest)", "lower(hex(digest)) AS text_sha256"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the host's template and surrounding boilerplate."""
    articles_df = extract_articles(read_corpus_table(spark, data_dir, "pages"))
    return articles_df.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    return mark_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards whose row counts differ by at most one."""
    metadata_df = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) + 1 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(metadata_df, SHARDS).selectExpr(
        *metadata_df.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with source weights cycling 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and the restored text."""
    return fill_in_middle(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(col("output"), col("form")), 256).alias("restored_sha256"),
    )


def stored_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, fetch each document by key, and return its offset, length and checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], STORE_TOKENIZER_FILE
    )
    store_dir = new_scratch_path(spark, "tokens")
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        load_tokenizer(spark, path),
        store_dir,
    )
    delete_on_exit(spark, store_dir)
    store = TokenStore.open(store_dir)
    return fetch_documents(
        read_stored_keys(spark, store), store, as_bytes=True
    ).selectExpr(
        "doc_id",
        "start",
        "octet_length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )
