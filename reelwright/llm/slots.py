"""Article extraction from the variable regions (slots) of a host's page template.

Static template content is not article text. The variable slot with the most prose across the host is the
main text. The article container is the smallest element holding both that text and the variable headline,
or the enclosing ``article`` or ``main`` element. All variable content in it is kept, regardless of length.

The template cannot distinguish comments or ads inside the article from paragraphs, since all of them vary.
Only this case is resolved by markup: an element is removed only if its tag or a whole name marks it as boilerplate.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping

from reelwright.llm.markup import SECTION_TAGS, CONTAINER_TAGS, Block, Element, Page

# Boilerplate tags, boilerplate keywords, and layout words that may accompany a keyword in an element name.
# For example, "share-box" is boilerplate but "market-share" is not.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container entry form hint icons inline inner item "
    "left links list main page panel post posts reader right section signup site slot thread top unit user "
    "wrap wrapper".split()
)

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _get_block_tag(page: Page, block: Block) -> str:
    return page.elements[block.element].tag


def _get_path_to_root(page: Page, index: int) -> list[int]:
    """Return the indices of an element and its ancestors, up to the root."""
    path = [index]
    while path[-1]:
        path.append(page.elements[path[-1]].parent)
    return path


def _find_enclosing_element(page: Page, index: int, tags: Collection[str]) -> int:
    """Return the nearest ancestor-or-self with one of ``tags``, or the root if there is none."""
    return next(
        (i for i in _get_path_to_root(page, index) if page.elements[i].tag in tags), 0
    )


def _find_containing_elements(page: Page, blocks: Iterable[Block]) -> set[int]:
    """Return the indices of the elements that contain any of the blocks, at any depth."""
    containers = {block.element for block in blocks}
    for index in range(len(page.elements) - 1, 0, -1):
        if index in containers:
            containers.add(page.elements[index].parent)
    return containers


def _find_main_text_block(
    page: Page, blocks: list[Block], template: Mapping[int, float]
) -> Block:
    """Return the first block of the slot with the most prose, host-wide if in the template, else on this page."""
    page_prose: Counter[int] = Counter()
    for block in blocks:
        page_prose[page.elements[block.element].token] += block.prose
    parent_indices = {element.parent for element in page.elements}

    def score_block(block: Block) -> tuple[bool, float]:
        token = page.elements[block.element].token
        prose = (
            page_prose[token]
            if block.element in parent_indices
            else template.get(token, page_prose[token])
        )
        return _get_block_tag(page, block) not in _HEADINGS, prose

    return max(blocks, key=score_block)


def _has_boilerplate_name(element: Element, keywords: frozenset[str]) -> bool:
    word_sets = (
        {word.lower() for word in _NAME_WORD.findall(name)} for name in element.names
    )
    return any(
        words & keywords and words - keywords <= LAYOUT_WORDS for words in word_sets
    )


def _remove_boilerplate(
    page: Page, blocks: list[Block], main_block: Block, keywords: frozenset[str]
) -> list[Block]:
    """Drop boilerplate blocks. An element containing both an ``h1`` and ``main_block`` is never boilerplate."""
    wrappers = _find_containing_elements(
        page, [main_block]
    ) & _find_containing_elements(
        page, (b for b in blocks if _get_block_tag(page, b) == "h1")
    )
    is_boilerplate, in_article = [False], [False]
    for index, element in enumerate(page.elements[1:], 1):
        is_page_header = (
            "header" in (element.tag, *element.names) and not in_article[element.parent]
        )
        is_flagged = (
            is_page_header
            or element.tag in BOILERPLATE_TAGS
            or _has_boilerplate_name(element, keywords)
        )
        is_boilerplate.append(
            is_boilerplate[element.parent] or (is_flagged and index not in wrappers)
        )
        in_article.append(
            in_article[element.parent] or element.tag in ("article", "main")
        )
    return [block for block in blocks if not is_boilerplate[block.element]]


def _find_main_text_section(page: Page, main_block: Block) -> int:
    """Return the section containing the main text, or its parent if the text continues in similar siblings."""
    index = _find_enclosing_element(
        page, main_block.element, SECTION_TAGS | {"td", "main"}
    )
    section = page.elements[index]
    num_similar = sum(
        (e.parent, e.tag, e.names) == (section.parent, section.tag, section.names)
        for e in page.elements
    )
    is_fragment = (
        section.tag == "div"
        and num_similar > 1
        and (section.names or index == main_block.element)
    )
    return section.parent if is_fragment or section.tag == "section" else index


def _find_article_container(page: Page, blocks: list[Block], main_block: Block) -> int:
    """Return the index of the element containing the article whose main text starts at ``main_block``."""
    main_path = set(_get_path_to_root(page, main_block.element))
    common_ancestors = [0]
    for index, element in enumerate(page.elements[1:], 1):
        common_ancestors.append(
            index if index in main_path else common_ancestors[element.parent]
        )

    container = _find_main_text_section(page, main_block)
    preceding_headings = (
        b
        for b in blocks[: blocks.index(main_block)]
        if _get_block_tag(page, b) in _HEADINGS and b.prose
    )
    if headings := [
        *preceding_headings,
        *(b for b in blocks if _get_block_tag(page, b) == "h1"),
    ]:
        headline = min(
            headings,
            key=lambda b: (_get_block_tag(page, b), -common_ancestors[b.element]),
        )
        if (
            _get_block_tag(page, headline) == "h1"
            and headline.prose
            and (
                headline_article := _find_enclosing_element(
                    page, headline.element, ["article"]
                )
            )
        ):
            return headline_article
        container = min(container, common_ancestors[headline.element])
    return (
        _find_enclosing_element(page, container, ["article"])
        or _find_enclosing_element(page, container, ["main"])
        or container
    )


def _within(page: Page, blocks: list[Block], container: int) -> list[Block]:
    """Return the blocks inside ``container``, excluding comments or menus.

    If the container is an ``article``, nested articles are treated as comments. Otherwise, nested
    containers with only links are treated as menus.
    """
    is_article = page.elements[container].tag == "article"
    prose_elements = _find_containing_elements(
        page, (b for b in blocks if b.prose or _get_block_tag(page, b) in _HEADINGS)
    )
    included = {container}
    for index, element in enumerate(page.elements):
        is_excluded = (
            element.tag == "article"
            if is_article
            else element.tag in CONTAINER_TAGS and index not in prose_elements
        )
        if element.parent in included and not is_excluded:
            included.add(index)
    return [block for block in blocks if block.element in included]


def _find_article(
    page: Page, template: Mapping[int, float], keywords: frozenset[str]
) -> tuple[Element, list[Block]]:
    blocks = [block for block in page.blocks if block.token not in template]
    blocks = blocks and _remove_boilerplate(
        page, blocks, _find_main_text_block(page, blocks, template), keywords
    )
    container = (
        _find_article_container(
            page, blocks, _find_main_text_block(page, blocks, template)
        )
        if blocks
        else 0
    )
    return page.elements[container], _within(page, blocks, container)


def extract_article_text(
    page: Page,
    template: Mapping[int, float],
    boilerplate_words: frozenset[str] = BOILERPLATE_WORDS,
) -> str:
    """Return the article's text blocks in page order, one per line.

    ``template`` maps each static token to the mean amount of variable prose in the element it opens.
    With an empty template, all markup is treated as static and all text as variable. The same fallback
    applies when the template misclassifies an article with a heading as static because the host serves
    it at many URLs.
    """

    def has_heading(blocks: list[Block]) -> bool:
        return any(_get_block_tag(page, block) in _HEADINGS for block in blocks)

    _, article_blocks = _find_article(page, template, boilerplate_words)
    if template and not has_heading(article_blocks):
        element, fallback_blocks = _find_article(page, {}, boilerplate_words)
        is_duplicate = has_heading(fallback_blocks) and (
            element.tag == "article"
            or all(b.token in template for b in fallback_blocks)
        )
        article_blocks = (
            fallback_blocks if is_duplicate or not article_blocks else article_blocks
        )
    return "\n".join(block.text for block in article_blocks)
