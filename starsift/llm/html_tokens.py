"""Tokenize a web page into tags and text runs, with features for content scoring.

The features are the token's kind, the shape of its text block, and the strongest boilerplate hint
(menus, adverts, forms, comments and so on) among its enclosing elements. Hints are only scoring
signals: this module drops only content that a browser would not render.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

WORD = "word"
INLINE = "inline"
TEXT_TAG = "text tag"
CONTAINER = "container"
LANDMARK = "landmark"
# Block shapes: mostly links, short text directly inside a container, or otherwise prose.
LINKS, LOOSE, PROSE = "links", "loose", "prose"
LONG_BLOCK_WORDS = 25
# Boilerplate hints, weakest first: none, a partial name match, a full name match, a tag match.
NO_HINT, MENTION, FURNITURE_NAME, FURNITURE_TAG = range(4)

# HTML elements grouped by role.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q"
    " ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = _HEADING_TAGS.union(
    "blockquote br caption dd dt figcaption li p pre td th".split()
)
_SECTIONING_TAGS = frozenset("article main section".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAG_PATTERN = (
    "iframe|noembed|noframes|noscript|script|style|template|textarea|title"
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
_TRACKED_ANCESTOR_TAGS = _SECTIONING_TAGS.union("a code pre".split())
_PARAGRAPH_CLOSING_TAGS = _HEADING_TAGS.union(
    "address article aside blockquote details div dl fieldset figure footer form header hr main"
    " menu nav ol p pre section table ul".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Words in a class, id or role that suggest boilerplate, words that only describe layout, and
# prefixes of modifier classes that do not describe the element itself.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies share"
    " sharing sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box buttons container item left links list main page posts right section"
    " site slot top wrap wrapper".split()
)
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_PATTERN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    rf"|<({_UNRENDERED_TAG_PATTERN})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTE_LIST_PATTERN})>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/\Z""")
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Token(NamedTuple):
    """A single tag or a run of ``size`` words. Block-level tags have a space as their ``text``.

    ``in_article`` is a content label derived from the page's markup. It is never used as a feature.
    """

    kind: str
    shape: str
    hint: int
    size: int
    text: str
    in_article: bool


@dataclass(eq=False, slots=True)
class _Element:
    parent: _Element | None
    name: str
    hint: int = NO_HINT
    is_hidden: bool = False
    within: frozenset[str] = frozenset()
    holder: str = ""
    holds_title: bool = False
    holds_page: bool = False
    in_article: bool = False
    n_words: int = 0


@dataclass(slots=True)
class _Block:
    holder: str = ""
    n_words: int = 0
    n_linked: int = 0

    def shape(self, page_has_paragraphs: bool) -> str:
        if 2 * self.n_linked > self.n_words:
            return LINKS
        is_loose = self.holder not in _TEXT_TAGS and 0 < self.n_words < LONG_BLOCK_WORDS
        return LOOSE if is_loose and page_has_paragraphs else PROSE


def _get_name_hint(name: str, is_class: bool) -> int:
    """Return the boilerplate hint for a class, id or role name.

    Ids are often generated from headings, so an id is a full match only if it consists entirely
    of boilerplate and layout words.
    """
    words = [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
    if name.startswith(_MODIFIER_PREFIXES) or _BOILERPLATE_WORDS.isdisjoint(words):
        return NO_HINT
    all_words_match = all(
        word in _BOILERPLATE_WORDS or word in _LAYOUT_WORDS for word in words
    )
    is_boilerplate_name = all_words_match or (
        is_class and words[-1] in _BOILERPLATE_WORDS
    )
    return FURNITURE_NAME if is_boilerplate_name else MENTION


@lru_cache(maxsize=4_096)
def _classify_tag(name: str, attributes: str) -> tuple[str, int, bool]:
    """Return a tag's effective element name, its own hint, and whether it is hidden."""
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if name in ("html", "body", "main") or attrs.get("role") == "main":
        return "main" if attrs.get("role") == "main" else name, NO_HINT, False
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    names = [
        (value, key)
        for key in ("class", "id", "role")
        for value in attrs.get(key, "").split()
    ]
    hint = max(
        (_get_name_hint(value, key == "class") for value, key in names), default=NO_HINT
    )
    if name in _BOILERPLATE_TAGS:
        return name, FURNITURE_TAG, is_hidden
    if name in _HEADING_TAGS:
        return name, min(hint, MENTION), is_hidden
    is_header = name == "div" and any(
        value.lower().endswith("header") for value, _ in names
    )
    return "header" if is_header else name, hint, is_hidden


def _parse(html: str) -> tuple[list[_Element], list[tuple[_Element, str, str]]]:
    """Return the elements in document order, and each tag or text run as (element, tag name, text).

    A tag belongs to the element that it opens or closes. An end tag also closes any open
    descendants of its element, and an unmatched end tag closes nothing.
    """
    elements = [_Element(None, "")]
    fragments: list[tuple[_Element, str, str]] = []
    stack = [("", elements[0])]
    n_open = Counter()
    position = 0

    def close_element(name: str) -> _Element:
        while True:
            closed_name, element = stack.pop()
            n_open[closed_name] -= 1
            if closed_name == name:
                return element

    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            fragments.append((stack[-1][1], "", html[position : markup.start()]))
        position = markup.end()
        _, slash, name, attributes = markup.groups()
        if not name:
            continue
        name = name.lower()
        if slash and n_open[name]:
            element = close_element(name)
        else:
            if n_open["p"] and name in _PARAGRAPH_CLOSING_TAGS:
                close_element("p")
            elif name in _SIBLING_CLOSED_TAGS and name == stack[-1][0]:
                close_element(name)
            element = _Element(stack[-1][1], *_classify_tag(name, attributes))
            elements.append(element)
            if not (
                slash or name in _VOID_TAGS or _SELF_CLOSING_PATTERN.search(attributes)
            ):
                stack.append((name, element))
                n_open[name] += 1
        fragments.append((element, name, ""))
    fragments.append((stack[-1][1], "", html[position:]))
    return elements, fragments


def _aggregate_subtree_stats(elements: list[_Element]) -> None:
    """Sum word counts per subtree, and flag subtrees that contain a title or the main content."""
    for element in reversed(elements[1:]):
        parent, name = element.parent, element.name
        element.holds_title |= name == "h1"
        element.holds_page |= name == "main" or (
            name == "article" and element.holds_title
        )
        parent.n_words += 0 if element.is_hidden else element.n_words
        parent.holds_title |= element.holds_title
        parent.holds_page |= element.holds_page


def _get_element_hint(element: _Element, n_page_words: int) -> int:
    """Return the element's hint, ignoring it for page wrappers, section headers and code markup."""
    name = element.name
    ancestor_tags = element.parent.within
    has_most_words = 2 * element.n_words > n_page_words
    is_wrapper = has_most_words and (
        name == "form" or (element.holds_title and name != "header")
    )
    is_section_header = name == "header" and not ancestor_tags.isdisjoint(
        _SECTIONING_TAGS
    )
    is_code = element.hint != FURNITURE_TAG and not ancestor_tags.isdisjoint(
        ("code", "pre")
    )
    return (
        NO_HINT
        if element.holds_page or is_wrapper or is_section_header or is_code
        else element.hint
    )


def _propagate_to_descendants(elements: list[_Element]) -> None:
    """Propagate hints, visibility and enclosing tags from ancestors to descendants."""
    for element in elements[1:]:
        parent, name = element.parent, element.name
        own_hint = element.hint and _get_element_hint(element, elements[0].n_words)
        element.hint = max(own_hint, parent.hint)
        element.is_hidden |= parent.is_hidden
        element.holder = parent.holder if name in _INLINE_TAGS else name
        element.within = (
            parent.within | {name} if name in _TRACKED_ANCESTOR_TAGS else parent.within
        )


def _mark_article(elements: list[_Element]) -> None:
    """If the page has exactly one titled article, set ``in_article`` on it and its descendants."""
    articles = [
        element
        for element in elements
        if element.name == "article" and element.holds_title
    ]
    if len(articles) == 1:
        for element in elements[1:]:
            element.in_article = element is articles[0] or element.parent.in_article


def _get_tag_kind(name: str, element: _Element) -> str:
    if element.name in ("article", "main") and "article" not in element.parent.within:
        return LANDMARK
    return (
        INLINE
        if name in _INLINE_TAGS
        else TEXT_TAG if name in _TEXT_TAGS else CONTAINER
    )


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, decoding character references. Any string is accepted as input.

    A tag between two blocks takes the shape of the one that is less like prose.
    """
    elements, fragments = _parse(html)
    texts = [
        unescape(_OVERLONG_REFERENCE_PATTERN.sub(_REPLACEMENT_CHARACTER, text))
        for _, _, text in fragments
    ]
    word_counts = [len(text.split()) for text in texts]
    for (element, _, _), size in zip(fragments, word_counts):
        element.n_words += size
    _aggregate_subtree_stats(elements)
    _propagate_to_descendants(elements)
    _mark_article(elements)

    blocks, raw_tokens, has_paragraphs = [_Block()], [], False
    for (element, name, _), text, size in zip(fragments, texts, word_counts):
        kind, block = _get_tag_kind(name, element) if name else WORD, blocks[-1]
        if element.is_hidden or not (name or text):
            continue
        is_boundary = kind not in (WORD, INLINE)
        raw_tokens.append(
            (kind, len(blocks) - 1, is_boundary, element, 1 if name else size, text)
        )
        if is_boundary:
            blocks.append(_Block())
        elif size:
            block.holder, block.n_words = element.holder, block.n_words + size
            block.n_linked += size * ("a" in element.within)
            has_paragraphs |= element.holder == "p" and element.hint <= MENTION

    shapes = [block.shape(has_paragraphs) for block in blocks]
    tokens = []
    for kind, block_index, is_boundary, element, size, text in raw_tokens:
        shape = shapes[block_index + (is_boundary and shapes[block_index] == PROSE)]
        text = " " if is_boundary else text
        tokens.append(Token(kind, shape, element.hint, size, text, element.in_article))
    return tokens


def tokens_to_text(tokens: Iterable[Token]) -> str:
    """Join tokens into text, collapsing whitespace and separating blocks with a single space."""
    return " ".join("".join(token.text for token in tokens).split())
