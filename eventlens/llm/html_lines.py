"""Extract lines of text from a page using the standard library's event-based HTML parser.

Most pages are minified, so a line is what a browser would render as a block, not a line of the source.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote caption dd details dl dt figcaption figure hgroup hr legend li ol p pre summary".split(),
    "table td th tr ul".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IMPLIED_TAGS = frozenset({"html", "head", "body"})
# The elements that a start tag implicitly closes if their end tag was omitted. Every block closes a paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles, and words in class names and ids that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply search share sidebar social sponsor sponsored subscribe widget".split()
)
# Neutral words in a boilerplate name, as in "site-footer" or "related-posts". Any other word weakens it to a hint.
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container form icons inner item left links list main page "
    "post posts primary right secondary section signup site slot stories text thread top unit user wrapper".split()
)
# Text weights for elements whose name explicitly marks them as boilerplate, and for those whose name only hints at it.
DECLARED_WEIGHT, _HINTED_WEIGHT = 0.002, 0.3
# The labels of an actual input form total fewer characters than this.
_FORM_CHARS = 1_000
_HINT_ATTRIBUTES = frozenset({"class", "hidden", "id", "role", "style"})
# Class names such as "tag-social" or "has-sidebar" describe an element's topic or contents rather than its role, and a
# "post-header" contains the headline.
_QUALIFIER = re.compile(
    r"\b(?:category|has|no|tag|with)[-_]\S+|\b(?:article|entry|post|story)[-_]+header"
)
# Headings that mark the start of a comments section.
_COMMENTS_HEADING = re.compile(
    r"\d+ (?:comments?|repl(?:y|ies)|responses?)|(?:reader |user )?comments(?: \(\d+\))?|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_START_OF_MARKUP = re.compile("<[A-Za-z/!?]")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: "Element | None" = None
    # DOM path hash, equal for elements reached through the same tags and classes.
    build: int = 0
    # The nearest enclosing block and the nearest <article> or <main>, each of which may be this element.
    block: "Element | None" = None
    story: "Element | None" = None
    # The container whose lines are kept or dropped together with this element's.
    holder: "Element | None" = None
    unseen: bool = False
    weight: float = 1.0
    first_line: int = 0
    # Aggregated over the element's subtree.
    n_lines: int = 0
    n_chars: int = 0
    has_headline: bool = False
    opens_with_heading: bool = False


class Line(NamedTuple):
    text: str
    n_link_chars: int
    # Number of tags since the previous line.
    n_tags: int
    block: Element
    # Whether all of the line's text is inside inline boilerplate or same-page links.
    is_aside: bool

    @property
    def weight(self) -> float:
        return 0.0 if self.is_aside else self.block.weight


def parse_lines(html: str) -> list[Line]:
    """Return the page's lines in order, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._current = Element("body")
        self._current.block = self._current
        self._elements = [self._current]
        self._open_tags = Counter()
        self._parts = []
        self._n_link_chars = 0
        self._n_tags = 0
        self._after_break = False
        self._has_own_words = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_line()
            while tag != "br" and self._current.block.tag in (
                "p",
                *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
            ):
                self._close(self._current.block.tag)
        elif tag == "a":
            self._close(tag)
        self._n_tags += 1
        attributes = dict(attrs)
        is_anchor_without_href = tag == "a" and "href" not in attributes
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif not (tag in _VOID_TAGS or tag in _IMPLIED_TAGS or is_anchor_without_href):
            self._open(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += tag not in _VOID_TAGS
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            is_inline_boilerplate = (
                self._current is not self._current.block
                and self._current.weight <= DECLARED_WEIGHT
            )
            self._has_own_words |= not (is_inline_boilerplate or data.isspace())
            self._parts.append(data)
            self._n_link_chars += (
                len(" ".join(data.split())) if self._open_tags["a"] else 0
            )
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard the rest of the page after unterminated markup, as browsers do. The base class may instead
        # retry from each later "<", which takes quadratic time.
        if _START_OF_MARKUP.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        root, *descendants = self._elements
        for element in reversed(descendants):
            element.parent.n_lines += element.n_lines
            element.parent.n_chars += element.n_chars
            element.parent.has_headline |= element.has_headline
        title_indices = (
            i
            for i, line in enumerate(self.lines)
            if line.block.story or line.block.tag in ("h1", "h2")
        )
        first_title_index, root.holder = next(title_indices, -1), root
        for element in descendants:
            _finalize_element(element, root, first_title_index)

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        element = Element(
            tag,
            parent,
            block=parent.block,
            story=parent.story,
            unseen=parent.unseen or tag in _IGNORED_TAGS,
        )
        # Inside an article, a header contains the headline and a nested article is a reader comment.
        in_article = bool(parent.story) and parent.story.tag == "article"
        if not _HINT_ATTRIBUTES.isdisjoint(attributes):
            element.unseen |= "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style") or "")
            )
            names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
            element.weight = _compute_name_weight(names, in_article)
        if tag in _BLOCK_TAGS:
            element.block, element.has_headline = element, tag in ("h1", "main")
            element.build = hash((parent.block.build, tag, attributes.get("class")))
            if tag in ("article", "main") or attributes.get("role") == "main":
                element.story = element
            if tag in _BOILERPLATE_TAGS ^ (
                {"header", "article"} if in_article else set()
            ):
                element.weight = 0.0
        elif (
            self._open_tags["pre"]
            or self._open_tags["code"]
            or parent.block.tag in HEADING_TAGS
        ):
            # In code, a class such as "comment" is only syntax highlighting, and a heading may link to itself.
            element.weight = 1.0
        elif (attributes.get("href") or "").startswith("#"):
            element.weight = 0.0
        elif parent is not parent.block:
            element.weight = min(element.weight, parent.weight)
        element.first_line = len(self.lines)
        self._elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, and everything that was left open inside it."""
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(0, target_depth):
            if self._current is self._current.block:
                self._end_line()
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block = self._current.block
            block.n_lines, block.n_chars = block.n_lines + 1, block.n_chars + len(text)
            self.lines.append(
                Line(
                    text,
                    self._n_link_chars,
                    self._n_tags,
                    block,
                    not self._has_own_words,
                )
            )
            self._n_tags = 0
            if (
                block.tag in HEADING_TAGS
                and block.parent.parent
                and block.parent.first_line == len(self.lines) - 1
            ):
                block.parent.opens_with_heading = True
                if block.parent is not block.story and _COMMENTS_HEADING.fullmatch(
                    text
                ):
                    block.parent.weight = 0.0
        self._parts, self._n_link_chars, self._after_break, self._has_own_words = (
            [],
            0,
            False,
            False,
        )


def _compute_name_weight(names: str, in_article: bool) -> float:
    weight = 1.0
    for name in _QUALIFIER.sub("", names).split():
        words = {part.lower() for part in _NAME_PART.findall(name)} - (
            {"header"} if in_article else set()
        )
        if not words.isdisjoint(_BOILERPLATE_NAMES):
            weight = min(
                weight,
                (
                    _HINTED_WEIGHT
                    if words - _BOILERPLATE_NAMES - _LAYOUT_WORDS
                    else DECLARED_WEIGHT
                ),
            )
    return weight


def _finalize_element(element: Element, root: Element, first_title_index: int) -> None:
    """Set an element's final `weight` and `holder`. Its size must be known and its parent already finalized."""
    parent = element.parent
    # A form or a "sidebar-layout" that wraps the title and most of the text is a page wrapper, not boilerplate.
    has_title = (
        element.has_headline
        or 0 <= first_title_index - element.first_line < element.n_lines
    )
    is_most_of_page = element.n_lines > 1 and element.n_chars > root.n_chars / 2
    is_form = element.tag == "form"
    may_wrap = (
        has_title or element.n_chars > _FORM_CHARS
        if is_form
        else has_title and element.weight > 0
    )
    # Sections and headings are often named after their topic, as in "related-work".
    has_topic = element.opens_with_heading or element.tag in (
        "article",
        "main",
        "section",
        *HEADING_TAGS,
    )
    if may_wrap and is_most_of_page or has_topic and element.weight == _HINTED_WEIGHT:
        element.weight = 1.0
    has_paragraphs = element.n_lines > 1 and (
        element.tag in _CONTAINER_TAGS or element.tag == "td"
    )
    starts_group = (
        element.weight < 1
        or element is element.story
        or has_paragraphs
        and not element.story
    )
    element.holder = element if starts_group else parent.holder
    element.weight = min(element.weight, parent.weight)
