"""Tokenize HTML into tags and text runs, each with a token type that can be weighted.

A token type is a (setting, name) pair. The name is the tag name or, for text, `#` plus the
enclosing block tag or `#link`. The setting comes from the markup: `aside` inside boilerplate,
`article` inside the page's article, and `rest` outside the article or main element. Otherwise it
falls back to the token's zone: `core` inside the element with the most prose, and `margin`
elsewhere. If the core has its own heading, only continuous text around it counts as `margin`, and
isolated snippets are also labeled `rest`.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML element names, grouped by how they affect the text.
PROSE_BLOCK_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre br".split())
EMPHASIS_TAGS = frozenset(
    "b i u s em strong code mark small sub sup q cite abbr".split()
)
_BLOCK_TAGS = PROSE_BLOCK_TAGS | frozenset(
    """html body main article section div center address header footer nav aside form fieldset
    figure figcaption details summary dialog menu hr ul ol li dl dt dd table caption thead tbody
    tfoot tr td th""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form menu dialog button select svg template object video audio".split()
)
_CONTAINER_TAGS = frozenset("body main article section div center td".split())
_KNOWN_TAGS = _BLOCK_TAGS | EMPHASIS_TAGS | {"a", "span", "img"}

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """navigation banner contentinfo complementary search dialog alert nav navbar menu breadcrumb
    breadcrumbs pagination pager header masthead topbar toolbar footer copyright sidebar widget
    related recommended trending share sharing social byline notice cookie cookies consent popup
    modal newsletter subscribe signup login ad ads advert adverts advertisement advertising sponsor
    sponsored promo comment comments reply replies""".split()
)

# An element with at least this many links and high link density is treated as a menu.
_MIN_MENU_LINKS = 3
# Maximum word count of a headline, including its byline and similar metadata.
_MAX_HEADING_WORDS = 40
# Blocks up to this word count are labels (e.g. a commenter's name) rather than paragraphs.
_MAX_LABEL_WORDS = 6

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)(?:>|\Z)
             .*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Classes such as has-sidebar or entry-header describe the content and do not indicate boilerplate.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|no|tag|category)[-_]|^(?:article|entry|post|story)[-_]*[hH]eader$"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Token(NamedTuple):
    """A decoded text run with its word count, or a tag (`text` is a space for block tags)."""

    setting: str
    zone: str
    name: str
    text: str
    words: int


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: "_Element | None"
    # Nearest container ancestor, or None if this element is itself a container.
    container: "_Element | None" = None
    # Token name for text directly inside this element.
    text_kind: str = "#body"
    furniture: frozenset[str] = frozenset()
    # 'article' or 'main' if the tag or ARIA role marks this element as content.
    landmark: str | None = None
    has_headline: bool = False
    # Like `has_headline`, but also counts h2 headings.
    has_heading: bool = False
    # Whether this is a landmark, or is nested in one with no boilerplate element in between.
    in_landmark: bool = False
    words: int = 0
    linked_words: int = 0
    links: int = 0
    # Prose score: non-link words in its own blocks, plus a third of those in child containers.
    prose: float = 0
    setting: str | None = None
    zone: str = "margin"


# (element, text, word count) for a text run, or (element, None, 0) for a tag.
_Part = tuple[_Element, str | None, int]


def tokenize(html: str) -> list[Token]:
    """Tokenize possibly malformed HTML, skipping scripts, styles, comments and the title.

    Boilerplate elements keep only their outer tags, so one in mid-article incurs little penalty.
    """
    elements, parts = _parse_html(html)
    _mark_boilerplate(elements)
    _assign_contexts(elements, parts)
    tokens = []
    for element, text, word_count in parts:
        enclosing = element.parent if text is None else element
        context = enclosing.setting or enclosing.zone, enclosing.zone
        if text is not None:
            tokens.append(Token(*context, element.text_kind, text, word_count))
        elif enclosing.setting != "aside":
            name = element.name if element.name in _KNOWN_TAGS else "other"
            name = "aside" if element.setting == "aside" else name
            tokens.append(Token(*context, name, " " * (element.name in _BLOCK_TAGS), 0))
    return tokens


def render(tokens: list[Token]) -> str:
    """Return the text of the tokens with boilerplate removed and whitespace normalized."""
    return " ".join(
        "".join(token.text for token in tokens if token.setting != "aside").split()
    )


def _parse_html(html: str) -> tuple[list[_Element], list[_Part]]:
    """Parse HTML into its elements (parents first) and its tags and text runs in document order."""
    current = _Element("", None)
    elements, parts, open_tag_counts, position = [current], [], Counter(), 0

    def add_text(end: int) -> None:
        if end > position:
            text = _decode_entities(html[position:end])
            parts.append((current, text, word_count := len(text.split())))
            current.words += word_count

    def close_tag(name: str) -> None:
        nonlocal current
        while open_tag_counts[name]:
            closed, current = current, current.parent
            open_tag_counts[closed.name] -= 1
            parts.append((closed, None, 0))
            if closed.name == name:
                return

    for match in _MARKUP_PATTERN.finditer(html):
        add_text(match.start())
        position = match.end()
        _, closing, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        if closing:
            close_tag(name)
            continue
        if name in _BLOCK_TAGS and name != "br":
            close_tag("p")
        if name == current.name and name in ("li", "dt", "dd", "td", "th", "a"):
            close_tag(name)
        element = _create_element(name, attributes, current)
        elements.append(element)
        parts.append((element, None, 0))
        if name not in _VOID_TAGS and not attributes.endswith("/"):
            current = element
            open_tag_counts[name] += 1
    add_text(len(html))
    return elements, parts


def _decode_entities(text: str) -> str:
    # Truncate numeric references: int() rejects thousands of digits, and code points need only 7.
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def _create_element(name: str, attributes: str, parent: _Element) -> _Element:
    hints, landmark = (
        _parse_attributes(attributes) if attributes else (frozenset(), None)
    )
    if name in _BOILERPLATE_TAGS:
        hints |= {name}
    text_kind = parent.text_kind
    if name == "a" or name in _BLOCK_TAGS:
        text_kind = "#link" if name == "a" else f"#{name}"
    boilerplate_hints = frozenset() if name in ("html", "body", "main") else hints
    landmark = name if name in ("article", "main") else landmark
    container = None if name in _CONTAINER_TAGS else parent.container or parent
    heading_flags = name == "h1", name in ("h1", "h2")
    in_landmark = bool(landmark) or (parent.in_landmark and not boilerplate_hints)
    return _Element(
        name,
        parent,
        container,
        text_kind,
        boilerplate_hints,
        landmark,
        *heading_flags,
        in_landmark,
    )


@lru_cache(maxsize=256)
def _parse_attributes(attributes: str) -> tuple[frozenset[str], str | None]:
    """Extract an element's boilerplate hints and ARIA landmark role from its attributes."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    # Multi-word ARIA labels are free text and could match a keyword by accident.
    if len(aria_words := values.get("aria-label", "").split()) == 1:
        labels += aria_words
    label_text = " ".join(
        label for label in labels if not _DESCRIPTIVE_CLASS_PATTERN.search(label)
    )
    hints = _BOILERPLATE_KEYWORDS.intersection(
        map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", label_text))
    )
    if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        hints |= {"hidden"}
    return hints, role if (role := values.get("role")) in ("article", "main") else None


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Classify boilerplate bottom-up and aggregate the word counts of the remaining elements."""
    wrappers = set()
    page_words = sum(element.words for element in elements)
    for element in elements:
        element.linked_words = element.words * (element.text_kind == "#link")
    for element in reversed(elements[1:]):
        parent = element.parent
        # An element that wraps the main content is never boilerplate, regardless of its hints.
        has_body = (
            element.landmark
            or element.words - element.linked_words > _MAX_HEADING_WORDS
        )
        is_content = (
            element.landmark == "main"
            or (element.has_headline and has_body)
            or (element.name == "form" and has_body and 2 * element.words > page_words)
        )
        if is_content or element in wrappers:
            element.furniture = frozenset()
            wrappers.add(parent)
        elif (
            element.furniture == {"header"}
            and element.has_heading
            and parent.in_landmark
        ):
            element.furniture = frozenset()
        elif (
            element.links >= _MIN_MENU_LINKS
            and element.linked_words > 0.8 * element.words
        ):
            element.furniture |= {"menu"}
        if not element.furniture:
            parent.words += element.words
            parent.linked_words += element.linked_words
            parent.links += element.links + (element.name == "a")
            parent.has_headline |= element.has_headline
            parent.has_heading |= element.has_heading


def _assign_contexts(elements: list[_Element], parts: list[_Part]) -> None:
    root, *descendants = elements
    for element in descendants:
        if element.furniture or element.parent.setting:
            element.setting = "aside"
    candidates = [element for element in elements if not element.setting]
    core = _find_main_content(candidates, parts)
    core.zone = "core"
    core_path = set(_iter_self_and_ancestors(core))
    # An article with neither the headline nor the core is a teaser for another page, or a comment.
    main_landmark = max(
        (e for e in candidates if e.landmark and (e.has_headline or e in core_path)),
        key=lambda e: (e.has_headline, e.landmark == "article", e.words),
        default=None,
    )
    root.setting = main_landmark and "rest"
    for element in candidates[1:]:
        if element.parent.zone == "core" or element.name == "h1":
            element.zone = "core"
        element.setting = element.parent.setting
        if element is main_landmark:
            element.setting = "article" if element.landmark == "article" else None
        elif (
            element.name == element.setting == "article"
            and 2 * element.words < main_landmark.words
        ):
            element.setting = "aside"
    if core.has_heading:
        _mark_snippets(candidates, core)


def _mark_snippets(candidates: list[_Element], core: _Element) -> None:
    """Label isolated snippets outside the core as `rest`.

    Sibling sections and groups of paragraphs are exempt because they may continue the article.
    """
    paragraph_counts = Counter(
        element.container
        for element in candidates
        if element.name == "h2"
        or (element.name == "p" and element.words > _MAX_LABEL_WORDS)
    )
    # Unless the core contains the headline, skip earlier elements: they may be the lead paragraph.
    for element in (
        candidates if core.has_headline else candidates[candidates.index(core) :]
    ):
        container = element.container or element
        is_sibling_section = (
            container.name == core.name == "section" and container.parent is core.parent
        )
        if (
            element.zone == "margin"
            and paragraph_counts[container] < 2
            and not is_sibling_section
        ):
            element.setting = element.setting or "rest"


def _find_main_content(candidates: list[_Element], parts: list[_Part]) -> _Element:
    """Return the element with the most prose, or an ancestor adding just a headline and lead."""
    for element, _, word_count in parts:
        if word_count and not element.setting and element.text_kind != "#link":
            container = element.container or element
            container.prose += word_count
            if container.parent:
                (container.parent.container or container.parent).prose += word_count / 3
    core = max(
        candidates, key=lambda element: element.prose * (1 + element.has_headline)
    )
    preceding = candidates[: candidates.index(core)]
    lead_words = sum(
        e.words for e in preceding if e.name == "p" and e.parent is core.parent
    )
    max_words = core.words + lead_words + _MAX_HEADING_WORDS
    wrappers = [
        e
        for e in _iter_self_and_ancestors(core)
        if e.name not in ("", "html", "body") and e.words <= max_words
    ]
    return max(
        [core, *wrappers],
        key=lambda element: (element.has_headline, element.has_heading),
    )


def _iter_self_and_ancestors(element: _Element | None) -> Iterator[_Element]:
    while element:
        yield element
        element = element.parent
