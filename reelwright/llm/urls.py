"""URL filtering by explicit rules, falling back to host reputation for unmatched URLs.

Uses only built-in expressions and joins. The HTML is scanned once to extract links and is never
shuffled.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from reelwright.functions.names import quote_literals
from reelwright.llm.link_graph import propagate_trust
from reelwright.operators.joins import lookup_join
from reelwright.scratch import materialize, release

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HREF_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``; empty if there is no host component."""
    return _extract_url_part(url, 2)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a ``verdict`` and ``rule`` DataFrame from a short list of pairs like ``("block", "example.com/de/")``."""
    pairs_sql = ", ".join(f"({quote_literals(pair)})" for pair in rules)
    return spark.range(1).selectExpr(
        f"inline(CAST(array({pairs_sql}) AS array<struct<verdict: string, rule: string>>))"
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest ``rule`` matching each ``host`` and ``path``, and its ``verdict``; null if none matches.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. Block rules win
    ties on length. Rules are matched by an equi-join on host suffixes, so the rule table can be any size.
    """
    rules = (
        rules.select("rule", "verdict")
        .dropna()
        .distinct()
        .selectExpr(
            "substring_index(rule, '/', 1) AS suffix",
            "struct(length(rule) AS length, verdict, rule, regexp_extract(rule, '(?s)/.*', 0) AS path) AS entry",
        )
    )
    max_depth = rules.agg(expr("max(size(split(suffix, '[.]')))")).first()[0] or 1
    suffixes_sql = f"array_distinct(transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n)))"
    host_suffixes = (
        urls.select("host")
        .distinct()
        .selectExpr("host", f"explode({suffixes_sql}) AS suffix")
    )
    host_rules = (
        lookup_join(host_suffixes, rules, "suffix")
        .groupBy("host")
        .agg(collect_list("entry").alias("own"))
    )
    best_match = expr(
        "array_max(filter(own, entry -> startswith(path, entry.path))) AS best"
    )
    matched = lookup_join(urls, host_rules, "host", "left").select(
        *urls.columns, best_match
    )
    return matched.select(*urls.columns, "best.rule", "best.verdict")


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build the host link graph, with one edge of ``weight`` 1 per distinct ``src`` and ``dst`` pair."""
    linked_hosts = transform(
        regexp_extract_all("html", lit(_HREF_HOST_PATTERN)), _ascii_lower
    )
    links = pages.select(
        extract_host(col("url")).alias("src"), explode_outer(linked_hosts).alias("dst")
    )
    return (
        links.filter("src <> '' AND src <> dst")
        .distinct()
        .withColumn("weight", lit(1.0))
    )


def select_seed_hosts(rule_matches: DataFrame) -> DataFrame:
    """Select hosts where the rules allow (``trusted`` is true) or block (false) a majority of pages."""
    trusted_sql = """CASE WHEN 2 * count_if(verdict = 'block') > count(1) THEN false
                      WHEN 2 * count_if(verdict = 'allow') > count(1) THEN true END"""
    return rule_matches.groupBy("host").agg(expr(trusted_sql).alias("trusted")).dropna()


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    min_distrust: float = 0.1,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for each row.

    ``rules`` has ``rule`` and ``verdict`` (``allow`` or ``block``). If no rule matches, a page is blocked
    when its host's distrust is at least ``min_distrust`` and exceeds its trust. Both scores propagate only
    along links, starting from :func:`select_seed_hosts` and any extra ``seeds`` (``host`` and ``trusted``).
    Neither the hostname nor sharing a domain with other hosts affects the scores.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed, as is a host that is
    unreachable from the seeds or has equal trust and distrust. Null HTML has no links, and URLs and HTML
    are never truncated. Duplicate rows get identical results, extra columns are ignored regardless of
    name, and empty input yields an empty result.
    """
    url = col("url")
    urls = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    rule_matches = materialize(match_rules(urls, rules))
    edges = materialize(build_host_edges(pages))
    all_seeds = (
        select_seed_hosts(rule_matches)
        if seeds is None
        else select_seed_hosts(rule_matches).union(seeds.select("host", "trusted"))
    )
    host_reputation = propagate_trust(edges, all_seeds)
    release(edges)
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    return (
        lookup_join(rule_matches, host_reputation, "host", "left")
        .fillna(0.0, ["trust", "distrust"])
        .withColumn(
            "verdict",
            coalesce("verdict", when(is_distrusted, "block").otherwise("allow")),
        )
    )
