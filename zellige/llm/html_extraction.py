"""Extract the main article from a web page by scoring its DOM tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weight. Container scores are discounted by link density. The top-scoring container is
selected, along with any siblings that appear to continue the article.
"""

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zellige.llm.documents import sanitize_text
from zellige.llm.html_tree import HEADING_TAGS, Block, Element, parse_page

# Keywords in tags, classes, ids and roles that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer form header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())
# A class such as `has-sidebar`, `tag-social` or `comments-open` describes the page, not the element.
_PAGE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S+|\S+[-_](?:enabled|disabled|free)|comments[-_]open)(?!\S)"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Paragraph-level elements and their structural wrappers; scoring starts at the enclosing container.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 5


def extract_articles(pages: DataFrame) -> DataFrame:
    """Add or replace the `text` column with the article extracted from each full `html` page.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    blank lines in document order. Null or empty HTML and pages without an article produce an empty string.
    Malformed markup is parsed on a best-effort basis. Rows are processed independently and not deduplicated.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html.as_py()) for html in htmls], pa.string()
        )

    return pages.withColumn("text", extract(sanitize_text("html")))


def extract_article_text(html: str) -> str:
    """Extract the article text from one page. Ties between containers are broken by document order."""
    elements, blocks = parse_page(
        html, lambda names: not _BOILERPLATE_KEYWORDS.isdisjoint(_tokenize_names(names))
    )
    is_boilerplate = _mark_boilerplate(elements, blocks)
    blocks = [block for block in blocks if not is_boilerplate[block.element]]
    if not blocks:
        return ""
    total_chars = _sum_subtrees(
        elements, ((block.element, len(block.text)) for block in blocks)
    )
    link_chars = _sum_subtrees(
        elements, ((block.element, block.link_chars) for block in blocks)
    )
    link_density = [
        linked / max(total, 1) for linked, total in zip(link_chars, total_chars)
    ]
    scores = {
        index: score * (1 - link_density[index])
        for index, score in _compute_content_scores(elements, blocks).items()
    }

    best_index = _find_best_container(
        elements, _select_candidates(elements, blocks, scores), link_density
    )
    selected = _include_siblings(best_index, elements, scores, link_density)
    for index, element in enumerate(elements):
        if element.parent in selected:
            selected.add(index)
    article_blocks = (
        block
        for block in blocks
        if block.element in selected
        and not _is_link_list(elements, block, link_density)
    )
    return "\n\n".join(block.text for block in article_blocks)


def _mark_boilerplate(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Flag boilerplate elements, such as menus and ads, and their descendants.

    Article wrappers are exempt, even if they are forms or have sidebar-like names. Headings in an
    article's own header are also exempt.
    """
    h1_counts = _sum_subtrees(
        elements,
        ((index, element.tag == "h1") for index, element in enumerate(elements)),
    )
    is_main = (
        element.tag == "main" or (element.tag == "article" and n > 0)
        for element, n in zip(elements, h1_counts)
    )
    main_counts = _sum_subtrees(elements, enumerate(is_main))
    non_link_chars = _sum_subtrees(
        elements,
        ((block.element, len(block.text) - block.link_chars) for block in blocks),
    )
    name_tokens = [
        {element.tag, *_tokenize_names(element.names)} for element in elements
    ]
    sidebar_parents = {
        element.parent
        for element, tokens in zip(elements, name_tokens)
        if tokens & {"aside", "sidebar"}
    }
    layout_containers = sidebar_parents & {
        element.parent for element in elements if element.tag == "article"
    }

    is_boilerplate = [False]
    in_article = [False]
    in_article_header = [False]
    for index, element in enumerate(elements[1:], start=1):
        tokens, parent = name_tokens[index], element.parent
        is_content_wrapper = (
            element.tag in ("div", "form")
            and h1_counts[index]
            and 2 * non_link_chars[index] > non_link_chars[0]
        )
        is_title = element.tag in HEADING_TAGS and in_article_header[parent]
        effective_tokens = (
            tokens - {"sidebar"}
            if index in layout_containers and not _ARTICLE_KEYWORDS.isdisjoint(tokens)
            else tokens
        )
        has_boilerplate_hint = is_boilerplate[
            parent
        ] or not _BOILERPLATE_KEYWORDS.isdisjoint(effective_tokens)
        is_boilerplate.append(
            has_boilerplate_hint
            and not (main_counts[index] or is_content_wrapper or is_title)
        )
        in_article.append(
            not is_boilerplate[index]
            and (in_article[parent] or not _ARTICLE_KEYWORDS.isdisjoint(tokens))
        )
        in_article_header.append(
            in_article_header[parent] or (in_article[parent] and "header" in tokens)
        )
    return is_boilerplate


def _sum_subtrees(
    elements: list[Element], indexed_values: Iterable[tuple[int, int]]
) -> list[int]:
    """Sum the values of each element and all its descendants, given `(index, value)` pairs."""
    sums = [0] * len(elements)
    for index, value in indexed_values:
        sums[index] += value
    for index in range(len(elements) - 1, 0, -1):
        sums[elements[index].parent] += sums[index]
    return sums


def _compute_content_scores(
    elements: list[Element], blocks: list[Block]
) -> dict[int, float]:
    scores = {}
    for block in blocks:
        comma_count = sum(block.text.count(comma) for comma in ",،、，")
        block_score = (
            min(len(block.text) / 25, 1) + comma_count + min(len(block.text) // 100, 3)
        )
        block_score *= 1 - block.link_chars / len(block.text)
        container = block.element
        while elements[container].tag in _PROSE_TAGS:
            container = elements[container].parent
        for weight in _ANCESTOR_WEIGHTS:
            scores[container] = scores.get(container, 0) + block_score * weight
            if (container := elements[container].parent) < 0:
                break
    return scores


def _select_candidates(
    elements: list[Element], blocks: list[Block], scores: dict[int, float]
) -> dict[int, float]:
    """Return the scores of the candidate article containers.

    If the page's only title is unlinked and inside an `article` with body text, only that subtree is
    considered, so an outside comment thread cannot outscore it, regardless of its length or name.
    """
    outermost_article = [0]
    for index, element in enumerate(elements[1:], start=1):
        outermost_article.append(
            outermost_article[element.parent] or index * (element.tag == "article")
        )
    titles = [block for block in blocks if elements[block.element].tag == "h1"]
    if (
        len(titles) != 1
        or titles[0].link_chars
        or not (article := outermost_article[titles[0].element])
    ):
        return scores
    if all(
        elements[block.element].tag in HEADING_TAGS
        for block in blocks
        if outermost_article[block.element] == article
    ):
        return scores
    return {
        index: score
        for index, score in scores.items()
        if outermost_article[index] == article
    }


def _find_best_container(
    elements: list[Element], scores: dict[int, float], link_density: list[float]
) -> int:
    """Return the index of the top-scoring container, or of its enclosing `article` element if it has one."""

    def compute_adjusted_score(index: int) -> float:
        has_article_hint = not _ARTICLE_KEYWORDS.isdisjoint(
            [elements[index].tag, *_tokenize_names(elements[index].names)]
        )
        return scores[index] + _ARTICLE_BONUS * (index > 0 and has_article_hint) * (
            1 - link_density[index]
        )

    best_index = ancestor = max(sorted(scores), key=compute_adjusted_score)
    while ancestor >= 0 and elements[ancestor].tag != "article":
        ancestor = elements[ancestor].parent
    return best_index if ancestor < 0 else ancestor


def _include_siblings(
    best_index: int,
    elements: list[Element],
    scores: dict[int, float],
    link_density: list[float],
) -> set[int]:
    """Return `best_index` plus siblings that score well, match its markup, or are paragraphs or their headings."""
    best_element = elements[best_index]
    siblings = [
        index
        for index, element in enumerate(elements)
        if element.parent == best_element.parent
    ]
    if best_element.tag in ("article", "main"):
        # Semantic markup already delimits the article; only the title may be outside it.
        return {
            best_index,
            *(
                index
                for index in siblings
                if index == best_index - 1 and elements[index].tag == "h1"
            ),
        }

    def is_continuation(index: int) -> bool:
        has_same_markup = elements[index] == best_element and (
            best_element.tag == "section" or bool(best_element.names.strip())
        )
        meets_threshold = scores.get(index, 0) >= max(
            _SIBLING_SCORE_RATIO * scores[best_index], _MIN_SIBLING_SCORE
        )
        return (
            has_same_markup or meets_threshold or elements[index].tag in _PROSE_TAGS
        ) and link_density[index] < 0.25

    selected = {best_index, *filter(is_continuation, siblings)}
    last_content_index = max(
        index for index in selected if elements[index].tag not in HEADING_TAGS
    )
    return {index for index in selected if index <= last_content_index}


def _is_link_list(
    elements: list[Element], block: Block, link_density: list[float]
) -> bool:
    """Return whether a block is mostly links. For a paragraph or list item, its parent must be mostly links too."""
    element = elements[block.element]
    surrounded_by_prose = (
        element.tag in _PROSE_TAGS and link_density[element.parent] <= 0.5
    )
    return 2 * block.link_chars > len(block.text) and not surrounded_by_prose


def _tokenize_names(names: str) -> list[str]:
    return (
        [
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(_PAGE_CLASS_PATTERN.sub("", names))
        ]
        if names
        else []
    )
