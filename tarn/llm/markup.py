"""Parse possibly malformed HTML into a tree of block elements and the text blocks between them.

An element's *role* is a hash of the tags and class names on its path from the root, so the same
position in a site's layout has the same role on every page.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

ROOT_ROLE = 0
ARTICLE_TAGS = ("article", "main")
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain or structure prose, as opposed to page layout elements.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption table thead tbody tfoot tr td th "
    "caption hgroup address".split()
)

_CONTENT_SIGNAL_TAGS = HEADING_TAGS | {"main", "p"}
_LAYOUT_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html legend main "
    "menu nav section summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "iframe", "noscript", "noembed")
}
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Words in class names, ids and ARIA roles that indicate boilerplate.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert advertisement adverts breadcrumb breadcrumbs comments disqus gdpr masthead "
    "navbar newsletter popup promo sidebar signup sponsored subscribe".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    "alert banner comment complementary consent contentinfo cookie cookies dialog foot footer "
    "header menu modal nav navigation notice pager pagination related replies reply search share "
    "sharing social sponsor toolbar widget".split()
)
# A weak boilerplate word is ignored next to any other word not listed here, as in "share-price".
_NEUTRAL_WORDS = frozenset(
    "area article articles b bar block body bottom box btn button buttons column container content "
    "entry form global icons inline inner item items js left link links list main media mobile "
    "news page panel post posts primary respond right secondary section site slot sticky stories "
    "text thread tools top unit user wrap wrapper".split()
)
# Even a strong boilerplate word is ignored next to one of these, as in "category-ads".
_MODIFIER_WORDS = frozenset("category free has no tag with without".split())
_HEADER_WORDS = frozenset(["banner", "header", "masthead"])
_COMMENT_WORDS = frozenset(["comment", "comments", "replies", "reply"])
# Class names and ids on these tags describe the content, so they never indicate boilerplate.
_NEVER_BOILERPLATE_TAGS = HEADING_TAGS | frozenset(
    "caption code dd dt main pre tbody tfoot th thead tr".split()
)
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}}
_CLOSED_BY |= {"th": {"td", "th"}, "tr": {"tr", "td", "th"}}

_TAG_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``marks`` holds the words or tag that flag it as boilerplate.

    ``is_marked`` is true if those markers apply in context, and ``is_furniture`` if the element or
    an ancestor is marked. ``is_doubtful`` is true if a name merely contains a boilerplate word.
    ``container`` is the nearest layout element: the element itself or, for prose, an ancestor.
    """

    tag: str
    role: int
    parent: "Element | None" = None
    is_named: bool = False
    marks: frozenset[str] = frozenset()
    is_doubtful: bool = False
    holds: set[str] = field(default_factory=set)
    is_in_article: bool = False
    is_marked: bool = False
    is_furniture: bool = False
    container: "Element | None" = None

    def lineage(self) -> "list[Element]":
        """Return this element and its ancestors, innermost first."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


class Block(NamedTuple):
    text: str
    element: Element
    link_chars: int

    def token(self) -> int:
        """Return a hash of the block's text and its element's role."""
        return _hash(self.text, self.element.role)


class Page(NamedTuple):
    """A page's elements and text blocks in document order. The first element is the root."""

    elements: list[Element]
    blocks: list[Block]


def parse(source: str) -> Page:
    """Parse HTML, decoding character references and collapsing whitespace in text blocks."""
    parser, cursor = _PageParser(), 0
    while match := _TAG_PATTERN.search(source, cursor):
        if match.start() > cursor:
            parser.add_text(source[cursor : match.start()])
        cursor = match.end()
        tag = (match[2] or "").lower()
        if match[1]:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            cursor = (
                cursor
                if match[3].endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(source, cursor).end()
            )
        elif tag:
            parser.open(tag, match[3])
    parser.add_text(source[cursor:])
    return parser.finish()


class _Attributes(NamedTuple):
    """Parsed start tag attributes. ``name`` is the first class or id, with digits removed."""

    name: str = ""
    marks: frozenset[str] = frozenset()
    is_doubtful: bool = False
    is_hidden: bool = False
    is_main: bool = False


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    is_link: bool
    is_unseen: bool


class _PageParser:
    def __init__(self) -> None:
        self._page = Page([Element("body", ROOT_ROLE)], [])
        self._stack = [_OpenElement("", self._page.elements[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._fragments: list[str] = []
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        if not self._stack[-1].is_unseen:
            self._fragments.append(
                html.unescape(_sanitize_oversized_char_refs(raw_text))
            )
            if self._stack[-1].is_link:
                self._link_chars += len(self._fragments[-1])

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            self._fragments.append(" " if tag in ("br", "hr") else "")
            return
        is_block = tag in PROSE_TAGS or tag in _LAYOUT_TAGS
        if is_block:
            self._end_block()
            self.close("p")
            while self._stack[-1].element.tag in _CLOSED_BY.get(tag, ()):
                self._pop()
        elif attribute_text.endswith("/") and tag != "a":
            return
        name, markers, has_boilerplate_word, is_hidden, is_main = _parse_attributes(
            attribute_text
        )
        if (
            tag in _NEVER_BOILERPLATE_TAGS
            or self._open_tags["pre"]
            or self._open_tags["code"]
        ):
            markers = frozenset()
        elif tag == "article":
            markers &= _COMMENT_WORDS
        elif (
            markers
            and not is_block
            and tag != "a"
            and self._stack[-1].element.tag in PROSE_TAGS
        ):
            markers &= _STRONG_BOILERPLATE_WORDS
        _, element, is_link, skip_text = self._stack[-1]
        if is_block:
            markers |= {tag} & _BOILERPLATE_TAGS
            effective_tag = "main" if is_main else tag
            role = _hash(f"{tag}.{name}", element.role)
            element = Element(
                effective_tag, role, element, bool(name), markers, has_boilerplate_word
            )
            self._page.elements.append(element)
        skip_text |= (
            is_hidden or tag in _NON_RENDERED_TAGS or (bool(markers) and not is_block)
        )
        self._stack.append(_OpenElement(tag, element, is_link or tag == "a", skip_text))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close ``tag`` and any unclosed descendants. Unmatched end tags are ignored."""
        if tag == "br":
            self._fragments.append(" ")
        elif self._open_tags[tag]:
            if self._stack[-1].tag != tag or tag in PROSE_TAGS or tag in _LAYOUT_TAGS:
                self._end_block(unless_within=tag)
            while self._pop() != tag:
                pass

    def finish(self) -> Page:
        self._end_block()
        for element in reversed(self._page.elements[1:]):
            element.parent.holds |= element.holds | (
                {element.tag} & _CONTENT_SIGNAL_TAGS
            )
        self._page.elements[0].container = self._page.elements[0]
        for element in self._page.elements[1:]:
            element.is_in_article = (
                element.parent.is_in_article or element.tag in ARTICLE_TAGS
            )
            element.is_marked = _is_marked_boilerplate(element)
            element.is_furniture = element.parent.is_furniture or element.is_marked
            element.container = (
                element if _is_layout_element(element) else element.parent.container
            )
        return self._page

    def _pop(self) -> str:
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self, unless_within: str | None = None) -> None:
        """End the current block, unless closing the given tag leaves its element open."""
        element = self._stack[-1].element
        if (
            unless_within
            and unless_within not in PROSE_TAGS
            and unless_within not in _LAYOUT_TAGS
        ):
            open_entry = next(
                entry for entry in reversed(self._stack) if entry.tag == unless_within
            )
            if open_entry.element is element:
                return
        if text := " ".join("".join(self._fragments).split()):
            self._page.blocks.append(
                Block(text, element, min(self._link_chars, len(text)))
            )
        self._fragments, self._link_chars = [], 0


def _is_layout_element(element: Element) -> bool:
    """Check whether the element is used for layout. Table cells with paragraphs count."""
    if element.tag == "td":
        return bool(element.holds & {"main", "h1", "p"})
    return element.tag != "header" and element.tag not in PROSE_TAGS


def _is_marked_boilerplate(element: Element) -> bool:
    """Check for boilerplate markers, ignoring article wrappers like ``<div class="has-sidebar">``."""
    if not element.marks or "main" in element.holds:
        return False
    if element.is_in_article and _is_article_content(element):
        return False
    if element.marks <= _HEADER_WORDS:
        return not (element.is_in_article and element.holds & HEADING_TAGS)
    return element.tag in ("aside", "footer", "nav") or not {"h1", "p"} <= element.holds


def _is_article_content(element: Element) -> bool:
    """Check for a data cell, a quote attribution, or a section named after its topic."""
    if element.marks & _STRONG_BOILERPLATE_WORDS:
        return False
    if element.tag == "section":
        is_ancillary = element.marks & (
            _COMMENT_WORDS | {"notice", "related", "sponsor"}
        )
        return (
            not is_ancillary
            and "p" in element.holds
            and bool(element.holds & HEADING_TAGS)
        )
    return (
        element.tag == "td" and not element.holds
    ) or element.parent.tag == "blockquote"


def _parse_attributes(text: str) -> _Attributes:
    if not text:
        return _Attributes()
    attributes = {
        groups[0].lower(): "".join(groups[1:])
        for groups in _ATTRIBUTE_PATTERN.findall(text)
    }
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    markers, has_boilerplate_word = set(), False
    for words in (
        set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) for name in names
    ):
        if not words & _MODIFIER_WORDS and (
            matched_words := words & _BOILERPLATE_WORDS
        ):
            markers |= (
                matched_words
                if words - _NEUTRAL_WORDS == matched_words
                else matched_words & _STRONG_BOILERPLATE_WORDS
            )
            has_boilerplate_word = True
    return _Attributes(
        name=re.sub(r"\d+", "", (names or [""])[0]),
        marks=frozenset(markers),
        is_doubtful=has_boilerplate_word,
        is_hidden="hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))),
        is_main=attributes.get("role") == "main",
    )


def _sanitize_oversized_char_refs(raw_text: str) -> str:
    """Replace oversized numeric character references with U+FFFD.

    They are not valid code points, and Python refuses to parse integers with thousands of digits.
    """
    if "&#" not in raw_text:
        return raw_text
    return re.sub(r"&#[0-9]{8,};?", "�", re.sub(r"&#0+(?=[0-9])", "&#", raw_text))


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1
