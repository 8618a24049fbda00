"""HTML content extraction using per-host template induction (Arasu and Garcia-Molina, 2003).

Tokens generated by the same part of a template have equal counts on every page of a host. So:

1. Tokens with the same occurrence vector across the host's pages form an equivalence class.
2. A class is valid if it is frequent, contains markup, has a consistent token order, and always
   appears at the same position in its parent class. The nested valid classes form the template.
3. Content not generated by the template is a slot value, and :mod:`reelwright.llm.slots` selects the
   article from those values.

No task needs all of a host's pages. Occurrence vectors are represented by linear fingerprints, which
support partial aggregation, and order and nesting are validated per page and then aggregated.
Classes and templates are sent to each task once; see :mod:`reelwright.llm.host_values`.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bool_and,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    monotonically_increasing_id,
    sort_array,
)

from reelwright.llm.corpus import sanitize_text
from reelwright.llm.host_values import BROADCAST_THRESHOLD_BYTES, map_with_host_values
from reelwright.llm.markup import END, KIND_MASK, START, TEXT, parse_page
from reelwright.llm.slots import BOILERPLATE_WORDS, extract_article_text
from reelwright.llm.urls import extract_host
from reelwright.operators.joins import lookup_join
from reelwright.scratch import materialize, release

_TOKENIZED_TYPE = pa.struct(
    {"tokens": pa.list_(pa.int64()), "prose": pa.list_(pa.int32())}
)

# Upper bound on the size of one token in a class or template.
_TOKEN_BYTES = 16


class TokenPosition(NamedTuple):
    """A class token's position on one page and the amount of non-template prose in the element it opens.

    ``follows`` is the preceding token in the same class. For the first token of a class, it is the most
    recent token of the parent class, or the token itself at the top level. It is None if the order or
    nesting is inconsistent.
    """

    token: int
    follows: int | None
    prose: int


def classes_by_token(
    classes: Iterable[Sequence[int]] | None,
) -> dict[int, Sequence[int]]:
    """Map each token to the members of its equivalence class."""
    return {token: members for members in classes or () for token in members}


def locate_class_tokens(
    tokens: Sequence[int],
    prose_sizes: Sequence[int],
    token_to_class: Mapping[int, Sequence[int]],
) -> Iterator[TokenPosition]:
    """Locate a page's class tokens in one pass, using a stack of open class occurrences."""
    predecessors: dict[int, int | None] = {}
    enclosed_prose: dict[int, int] = defaultdict(int)
    stack: list[list[int]] = []
    depth_by_class: dict[int, int] = {}
    cumulative_prose = 0

    def unwind_stack(depth: int) -> None:
        while len(stack) > depth:
            first_token = stack.pop()[0]
            predecessors[first_token] = None
            del depth_by_class[token_to_class[first_token][0]]

    for token, size in zip(tokens, prose_sizes, strict=True):
        if (members := token_to_class.get(token)) is None:
            cumulative_prose += size
            continue
        unwind_stack(depth_by_class.setdefault(members[0], len(stack) + 1))
        prev_token = stack[-1][-1] if stack else token
        predecessors[token] = (
            prev_token if predecessors.get(token, prev_token) == prev_token else None
        )
        if len(stack) < depth_by_class[members[0]]:
            stack.append([])
        stack[-1].append(token)
        if len(stack[-1]) == len(members):
            del stack[-1], depth_by_class[members[0]]
        if token & KIND_MASK == START:
            enclosed_prose[token] -= cumulative_prose
        elif token & KIND_MASK == END:
            enclosed_prose[token - END] += cumulative_prose
    unwind_stack(0)
    return (
        TokenPosition(token, prev_token, enclosed_prose[token])
        for token, prev_token in predecessors.items()
    )


def _tokenize(pages: DataFrame) -> DataFrame:
    """Materialize ``page_no``, ``tokens`` and per-token ``prose`` for each page with a host. No text is stored."""

    def tokenize_page(html: pa.Scalar) -> tuple[list[int], list[int]]:
        page = parse_page(html.as_py())
        prose_by_token = {block.token: block.prose for block in page.blocks}
        return page.tokens, [prose_by_token.get(token, 0) for token in page.tokens]

    @arrow_udf("tokens array<bigint>, prose array<int>")
    def tokenize_udf(column: pa.Array) -> pa.Array:
        return pa.array(map(tokenize_page, column), _TOKENIZED_TYPE)

    valid_pages = pages.select(extract_host(col("url")).alias("host"), "html").filter(
        "host <> '' AND html <> ''"
    )
    tokenized = valid_pages.select(
        "host", tokenize_udf(sanitize_text("html")).alias("page")
    )
    return materialize(
        tokenized.select(
            "host", monotonically_increasing_id().alias("page_no"), "page.*"
        )
    )


def _equivalence_classes(
    tokenized: DataFrame, min_support: float, min_text_pages: int
) -> DataFrame:
    """Return ``host``, ``members`` and ``pages`` for each frequent equivalence class that contains markup."""
    hash_exprs = (
        "hash(xxhash64(page_no, 1)) AS mark",
        "hash(xxhash64(page_no, 2)) AS other_mark",
    )
    occurrences = tokenized.selectExpr(
        "host", "explode(tokens) AS token", *hash_exprs, "0 AS pages"
    )
    distinct_page_tokens = tokenized.selectExpr(
        "host", "explode(array_distinct(tokens))", "0", "0", "1"
    )
    vectors = (
        occurrences.union(distinct_page_tokens)
        .groupBy("host", "token")
        .agg(
            expr("struct(sum(mark), sum(other_mark)) AS vector"),
            F.sum("pages").alias("pages"),
        )
        .filter(f"pages >= if(token & {KIND_MASK} = {TEXT}, {min_text_pages}, 2)")
    )
    return (
        lookup_join(vectors, tokenized.groupBy("host").count(), "host")
        .filter(col("pages") >= min_support * col("count"))
        .groupBy("host", "vector", "pages")
        .agg(sort_array(collect_list("token")).alias("members"))
        .filter(f"exists(members, token -> token & {KIND_MASK} = {START})")
        .drop("vector")
    )


def _locate_tokens(
    tokenized: DataFrame, classes: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Return ``host`` and the ``TokenPosition`` fields for each distinct class token on each page."""
    positions_type = pa.list_(
        pa.struct(dict.fromkeys(TokenPosition._fields, pa.int64()))
    )

    def locate_batch(
        batch: pa.RecordBatch, class_maps: list[Mapping[int, Sequence[int]]]
    ) -> pa.RecordBatch:
        pages = zip(batch["tokens"], batch["prose"], class_maps, strict=True)
        positions = (
            list(locate_class_tokens(tokens.as_py(), prose.as_py(), class_map))
            for tokens, prose, class_map in pages
        )
        return batch.select(["host"]).append_column(
            "placed", pa.array(positions, positions_type)
        )

    return map_with_host_values(
        tokenized,
        classes.groupBy("host").agg(collect_list("members").alias("value")),
        _TOKEN_BYTES * F.size(flatten("value")),
        classes_by_token,
        locate_batch,
        "host string, placed array<struct<token: bigint, follows: bigint, prose: bigint>>",
        broadcast_bytes,
    ).select("host", inline("placed"))


def deduce_templates(
    pages: DataFrame,
    min_support: float = 0.1,
    min_text_pages: int = 4,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return one row per ``host`` and template ``token``, with its ``class_id``, ``follows`` and ``prose``.

    ``follows`` links the tokens into the nested template, as in ``TokenPosition``, and ``prose`` is averaged
    over pages. A class must appear on at least a ``min_support`` fraction of the host's pages, so a template
    has at most 1 / ``min_support`` times as many tokens as an average page. Text is treated as part of the
    template only if it appears on at least ``min_text_pages`` pages.
    """
    tokenized = _tokenize(pages)
    classes = materialize(_equivalence_classes(tokenized, min_support, min_text_pages))
    position_stats = (
        _locate_tokens(tokenized, classes, broadcast_bytes)
        .groupBy("host", "token")
        .agg(
            expr("count(follows) = count(1) AND min(follows) = max(follows) AS steady"),
            F.min("follows").alias("follows"),
            avg("prose").alias("prose"),
        )
    )
    members = classes.selectExpr(
        "host", "members[0] AS class_id", "explode(members) AS token"
    )
    is_valid = bool_and("steady").over(Window.partitionBy("host", "class_id"))
    candidates = position_stats.join(members, ["host", "token"]).withColumn(
        "valid", is_valid
    )
    templates = materialize(
        candidates.filter("valid").select(
            "host", "token", "class_id", "follows", "prose"
        )
    )
    release(tokenized, classes)
    return templates


def extract_articles(
    pages: DataFrame,
    templates: DataFrame | None = None,
    furniture_words: Iterable[str] = BOILERPLATE_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text``, one block per line, for each input row.

    By default, ``templates`` are inferred from ``pages``. Null or empty HTML yields empty text. A page acts
    as its own template if it has no host, is its host's only page, or shares the host only with duplicates.
    HTML is never truncated, and no block is dropped because of its size. If slots tie on prose size, the
    first is used as the main content. Duplicate rows get identical results, extra columns are ignored
    regardless of name, and empty input yields an empty result. Pages are shuffled only if the total
    template size exceeds ``broadcast_bytes``, which does not affect the result.
    """
    boilerplate_words = frozenset(furniture_words)

    def extract_batch(
        batch: pa.RecordBatch, page_templates: list[Mapping[int, float]]
    ) -> pa.RecordBatch:
        pairs = zip(batch["text"], page_templates, strict=True)
        texts = (
            extract_article_text(parse_page(html.as_py()), template, boilerplate_words)
            for html, template in pairs
        )
        return batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    templates = (
        deduce_templates(pages, broadcast_bytes=broadcast_bytes)
        if templates is None
        else templates
    )
    sanitized_pages = pages.select(
        "page_id", "url", sanitize_text("html").alias("text")
    )
    return map_with_host_values(
        sanitized_pages.withColumn("host", extract_host(col("url"))),
        templates.groupBy("host").agg(
            expr("map_from_entries(collect_list(struct(token, prose))) AS value")
        ),
        _TOKEN_BYTES * F.size("value"),
        lambda entries: dict(entries or ()),
        extract_batch,
        sanitized_pages.schema,
        broadcast_bytes,
    )
