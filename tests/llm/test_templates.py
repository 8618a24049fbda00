"""Tests for article extraction on synthetic sites."""

import html
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import collect_list, sort_array

from reelwright.llm import queries
from reelwright.llm.markup import KIND_MASK, START, parse_page
from reelwright.llm.slots import extract_article_text
from reelwright.llm.templates import (
    classes_by_token,
    deduce_templates,
    extract_articles,
    locate_class_tokens,
)
from tests.llm.support import (
    LONG_TEXT,
    PAGES,
    prose,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import make_df, rows

LAYOUTS = {
    "named": """<header><h1>The site</h1><nav><a href=/>Home</a></nav></header><div id=cookie-bar>{other}</div>
        <div class="page has-sidebar"><main><article><header><h1>{title}</h1></header><div class=body>{body}</div>
        <div class=share-box>{other}</div><form><label>{other}</label></form><footer>{other}</footer></article>
        <section id=comments><article><p>{long}</p></article></section></main><aside>{other}</aside></div>""",
    "nameless": """<div><a href=/a>{other}</a></div><div>{other}</div><div><div><h1>{title}</h1>
        <div>Filed by our staff</div>{body}<p>Tell your friends!</p></div><div><div>{other}</div></div></div>
        <div>All rights reserved</div>""",
    "numbered": """<div class=c1>{other}</div><div class=c2><h2>{title}</h2>{body}</div><div class=c3>{other}</div>""",
    "opaque": """<div class=zk>{other}</div><div class=qa><h1>{title}</h1><div class=wm>{body}</div>
        <p class=cookieHint>{other}</div><div class=yx><h3>{other}</h3><div><p>{other}</p></div></div>""",
    "table": """<table><tr><td><a href=/>Home</a><td><h2>{title}</h2>{body}<td>{legal}<tr><td>{other}</table>""",
}


def generate_site_pages(layout, num_pages):
    for n in range(num_pages):
        title, paragraphs = prose((layout, n), 4), [
            prose((layout, n, p), 40) for p in range(1 + n % 4)
        ]
        markup = LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            other=prose(n, 5),
            long=prose(n, 400),
            legal=prose("legal", 250),
        )
        yield f"https://{layout}.test/{n}", markup, "\n".join([title, *paragraphs])


def test_query_extracts_every_article(spark, corpus):
    expected = []
    for page in read_stored_rows(corpus, "pages"):
        blocks = re.split(
            r"</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", page["html"])[1],
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(queries.page_articles(spark, corpus)) == sorted(expected)
    without_keywords = extract_articles(
        queries.read_corpus_table(spark, corpus, "pages"), furniture_words=()
    )
    assert rows(without_keywords) == sorted(row[:3] for row in expected)


def test_template_removes_boilerplate_that_single_page_extraction_misses(spark):
    samples = [page for layout in LAYOUTS for page in generate_site_pages(layout, 12)]
    pages = make_df(
        spark, PAGES, [(n, url, markup) for n, (url, markup, _) in enumerate(samples)]
    )
    templates = deduce_templates(pages.filter("page_id % 12 < 9"))
    assert [row[2] for row in rows(extract_articles(pages, templates))] == [
        text for *_, text in samples
    ]
    for layout in ("nameless", "table"):
        _, markup, text = next(generate_site_pages(layout, 1))
        assert extract_article_text(parse_page(markup), {}) != text


def test_templates_too_large_to_broadcast_give_the_same_articles(spark):
    samples = [
        *(page for layout in LAYOUTS for page in generate_site_pages(layout, 12)),
        (None, "<p>lone", "lone"),
        ("", None, ""),
    ]
    pages = make_df(
        spark, PAGES, [(n, url, markup) for n, (url, markup, _) in enumerate(samples)]
    )
    assert [row[2] for row in rows(extract_articles(pages, broadcast_bytes=0))] == [
        text for *_, text in samples
    ]


def test_keeps_variable_article_content_regardless_of_size_or_element_name(spark):
    layout = """<div class=zk>{short}</div><{tag}><h1>{}</h1><div class=lead>{}</div><section><p>{}</p></section>
        <section id=related-work><h2>{}</h2><p>{}</p></section><section id=market-share><p>{}</p></section>
        <div class=ad-slot>{long}</div><div class=conclusion>{}</div><div>{}</div>
        <div class=comments><p>{long}</p></div>{nested}</{tag}><div class=yx><p>{long}</p></div>"""
    pages, expected = [], []
    for n, tag in enumerate(["article", "main", "div"] * 8):
        parts = [
            prose((n, i), num_words)
            for i, num_words in enumerate((4, 50, 400, 3, 60, 60, 100, 1))
        ]
        nested = f"<article><p>{prose(-n, 900)}</p></article>" * (tag == "article")
        markup = layout.format(
            *parts, tag=tag, short=prose(n, 5), long=prose(n, 40), nested=nested
        )
        pages.append((n, f"https://{tag}.test/{n}", markup))
        expected.append(parts)
    assert [
        row[2].split("\n")
        for row in rows(extract_articles(make_df(spark, PAGES, pages)))
    ] == expected


def test_article_slot_is_selected_per_host_not_per_page(spark):
    bodies = [prose(n, 60 if n else 3) for n in range(8)]
    markup = [
        f"<div class=a>{prose(-n - 1, 20)}</div><div class=b><p>{text}</div>"
        for n, text in enumerate(bodies)
    ]
    pages = make_df(
        spark, PAGES, [(n, "http://a.test/", page) for n, page in enumerate(markup)]
    )
    assert [row[2] for row in rows(extract_articles(pages))] == bodies
    assert extract_article_text(parse_page(markup[0]), {}) != bodies[0]


def test_equivalence_classes_match_grouping_by_full_occurrence_vector(spark):
    optional = "</div><div class=extra><ul><li>x</ul></div>"
    markup = [
        page + optional * (n % 3 == 0)
        for n, (_, page, _) in enumerate(generate_site_pages("named", 12))
    ]
    counts = [Counter(parse_page(page).tokens) for page in markup]
    by_vector = defaultdict(set)
    for token in set().union(*counts):
        by_vector[tuple(page[token] for page in counts)].add(token)
    frequent = [
        tokens
        for vector, tokens in by_vector.items()
        if len(vector) - vector.count(0) >= 2
    ]
    expected = sorted(
        sorted(tokens)
        for tokens in frequent
        if any(token & KIND_MASK == START for token in tokens)
    )
    template = deduce_templates(
        make_df(spark, PAGES, [(0, "http://a.test/", page) for page in markup])
    )
    classes = template.groupBy("class_id").agg(sort_array(collect_list("token")))
    assert len(expected) == 3 and [tokens for _, tokens in rows(classes)] == expected


def test_template_excludes_classes_with_inconsistent_token_order(spark):
    parts = ["<div class=a>Fixed</div>", "<div class=b>Also fixed</div>"]
    pages = [(n, "http://steady.test/", "".join(parts) + prose(n, 9)) for n in range(6)]
    pages += [
        (n, "http://moving.test/", "".join(parts[:: (-1) ** n]) + prose(n, 9))
        for n in range(6)
    ]
    templates = deduce_templates(make_df(spark, PAGES, pages))
    tokens = parse_page("".join(parts)).tokens
    token_pairs = zip(tokens, [tokens[0], *tokens[:-1]], strict=True)
    assert rows(templates.select("host", "token", "follows")) == sorted(
        ("steady.test", *pair) for pair in token_pairs
    )


def test_classes_must_nest():
    def get_predecessors(tokens):
        classes = classes_by_token([[2, 6, 10], [14, 18]])
        return {
            p.token: p.follows
            for p in locate_class_tokens(tokens, [0] * len(tokens), classes)
        }

    assert get_predecessors([2, 14, 18, 14, 18, 6, 10]) == {
        2: 2,
        6: 2,
        10: 6,
        14: 2,
        18: 14,
    }
    assert get_predecessors([2, 14, 6, 18, 10])[14] is None
    assert get_predecessors([2, 14, 18, 6, 14, 18, 10])[14] is None


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<P title='a>b'>x &amp;lt; y&#33;\n <B>bo</B>ld&nbsp;<p>next<br>line",
            "x &lt; y! bold\nnext\nline",
        ),
        (
            "<title>t</title><script>'<p>'</script><!-- <p>c --><style>p{}</style>1 < 2",
            "1 < 2",
        ),
        (
            "<article><ul><li>a<li><a href=x>b</a></ul><p hidden>c<p>d<button>e</button></article>",
            "a\nb\nd",
        ),
        (
            "<form><div class=nav>menu</div><h1>Title</h1><p>All in a form</form>",
            "Title\nAll in a form",
        ),
        ("<div class=a>tied</div><div class=b>also</div>", "tied"),
        (
            "<div><h1>A</h1><div>one</div><div><a href=/>Home</a></div><div>two</div></div>",
            "A\none\ntwo",
        ),
        ("</div></p><p>kept<script>never closed", "kept"),
    ],
)
def test_extracts_text_without_a_template(markup, text):
    assert extract_article_text(parse_page(markup), {}) == text


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>", "</i>", "<a b='", "<!--", "<", "<script", "&#", "<p a=b c "],
)
def test_pathological_markup_takes_linear_time(piece):
    start_time = time.process_time()
    extract_article_text(parse_page(piece * 50_000), {})
    assert time.process_time() - start_time < 10


def test_edge_cases(spark):
    duplicate_markup = "<div class=ad>{}</div><article><h1>Same</h1><p>One article, many addresses</article>"
    pages = [
        (n, "http://copies.test/", duplicate_markup.format(prose(n, 20)))
        for n in range(6)
    ]
    pages += [
        (6, None, f"<p>{LONG_TEXT}"),
        (7, "http://a.test", None),
        (8, "", ""),
        (9, None, "&#" + "9" * 5_000),
    ]
    pages_df = with_colliding_columns(
        make_df(spark, PAGES, [*pages, *[(None, "http://b.test", "twice")] * 2])
    )
    texts = [row[2] for row in rows(extract_articles(pages_df))]
    assert texts == ["twice"] * 2 + ["Same\nOne article, many addresses"] * 6 + [
        LONG_TEXT,
        "",
        "",
        "\ufffd",
    ]
    assert extract_articles(pages_df.limit(0)).count() == 0
