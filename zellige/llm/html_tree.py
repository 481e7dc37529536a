"""Parse a web page into a tree of block elements and their text, tolerating malformed HTML."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Block containers, and inline elements that pages use as containers between blocks, as they do custom elements.
_CONTAINER_TAGS = frozenset("article body div main section".split())
_INLINE_CONTAINER_TAGS = frozenset(["ins", "span"])
# Elements whose content is never rendered as prose.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Void elements, and tags that do not affect the extracted text.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class Element:
    """A block element. `parent` indexes the page's elements; `names` joins the class, id, role and any custom tag."""

    tag: str
    parent: int
    names: str


@dataclass(frozen=True)
class Block:
    """Whitespace-normalised text within one element. `link_chars` counts the characters inside links."""

    element: int
    text: str
    link_chars: int


def parse_page(
    html: str, is_container: Callable[[str], bool]
) -> tuple[list[Element], list[Block]]:
    """Return a page's block elements and visible text blocks in document order. Element 0 is the body.

    A span or custom element between blocks also counts as a block element if `is_container` accepts its names.
    """
    builder = _TreeBuilder(is_container)
    builder.feed(html)
    builder.close()
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    def __init__(self, is_container: Callable[[str], bool]) -> None:
        super().__init__()
        self._is_box = is_container
        self.elements = [Element("body", -1, "")]
        self.blocks = []
        # Stack of open tags: (tag name, index of the block element that owns its text, whether the text is visible).
        self._open = [("body", 0, True)]
        self._open_counts = Counter()
        self._parts = []
        self._link_chars = 0
        self._has_text = False
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _IGNORED_TAGS:
            self._end_implied_by(tag)
            self._open_tag(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self._open[-1][0] == tag:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_counts[tag]:
            return
        depth = next(
            i for i in reversed(range(len(self._open))) if self._open[i][0] == tag
        )
        is_block = self._open[depth][1] != self._open[depth - 1][1]
        if is_block:
            self.end_block()
        # A misnested inline end tag does not close the elements opened inside it.
        to_close = slice(
            depth, None if is_block or not self._open[depth][2] else depth + 1
        )
        for name, _, _ in self._open[to_close]:
            self._open_counts[name] -= 1
        del self._open[to_close]

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._parts.append(data)
            self._has_text |= not data.isspace()
            self._after_break &= data.isspace()
            if self._open_counts["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(self._open[-1][1], text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars, self._has_text, self._after_break = (
            [],
            0,
            False,
            False,
        )

    def _open_tag(self, tag: str, attributes: dict[str, str | None]) -> None:
        _, element_index, is_visible = self._open[-1]
        is_visible = (
            is_visible
            and tag not in _NON_CONTENT_TAGS
            and not (attributes and _is_hidden(attributes))
        )
        names = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        if "-" in tag:
            names = f"{tag} {names}"
        if is_visible and (tag in _BLOCK_TAGS or self._opens_box(tag, names)):
            self.end_block()
            is_main = tag in _CONTAINER_TAGS and attributes.get("role") == "main"
            self.elements.append(
                Element(
                    "main" if is_main and tag != "article" else tag,
                    element_index,
                    names,
                )
            )
            element_index = len(self.elements) - 1
        elif is_visible and tag != "a" and not self._open_counts[tag]:
            # Keep formatting tags off the stack so end tags never scan them, however deeply they are nested.
            return
        self._open.append((tag, element_index, is_visible))
        self._open_counts[tag] += 1

    def _opens_box(self, tag: str, names: str) -> bool:
        if (
            not (tag in _INLINE_CONTAINER_TAGS or "-" in tag)
            or self._open_counts["pre"]
        ):
            return False
        return (
            not self._has_text
            and self.elements[self._open[-1][1]].tag in _CONTAINER_TAGS
            and self._is_box(names)
        )

    def _end_implied_by(self, tag: str) -> None:
        _, element_index, is_visible = self._open[-1]
        enclosing_tag = self.elements[element_index].tag
        if (
            is_visible
            and tag in _BLOCK_TAGS
            and (enclosing_tag == "p" or enclosing_tag in HEADING_TAGS)
        ):
            self.handle_endtag(enclosing_tag)
        to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_counts[name] for name in to_close):
            nearest_tag = next(
                name
                for name, _, _ in reversed(self._open)
                if name in to_close or name in scope_tags
            )
            if nearest_tag in to_close:
                self.handle_endtag(nearest_tag)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style_match = _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    return (
        bool(style_match)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
