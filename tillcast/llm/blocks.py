"""Parse HTML into a sequence of leaf text blocks, each with its DOM path.

Tags are tokenized by a single regex in linear time. The standard library's parser takes minutes
on some malformed pages and fails on others.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

UNMARKED, MAIN, BOILERPLATE = range(3)

# Elements that do not break a line of text. All other elements start and end a block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_INVISIBLE_TAGS = frozenset(
    "canvas iframe noscript object script style svg template title".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())

# Tags, ARIA roles and class/id keywords that identify main content or boilerplate.
_MAIN_TAGS = frozenset("article articlebody main".split())
_MAIN_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_TAGS = frozenset(
    "alert aside banner button complementary contentinfo dialog footer form label menu nav "
    "navigation search select textarea".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
# Prefixes of class names that describe an element's neighbours or topic, not the element itself.
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Matches a comment, tag or declaration. As in a browser, an unterminated one extends to EOF.
_MARKUP = re.compile(
    r"""
      <!-- (?: -?> | .*? (?: --!?> | \Z ) )
    | < (?P<closing> /? ) (?P<tag> [a-zA-Z][^\s/>]*+ )
        (?P<attributes> (?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+ ) >?
    | <[!?/] [^>]*+ >?
    """,
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Inside raw text elements, only the element's own end tag counts as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE) for tag in ("script", "style")
}
_FORM_END_OR_ARTICLE = re.compile(r"</form\b|(?P<article><article\b)|\Z", re.IGNORECASE)
# Truncate to eight digits, which already exceeds the Unicode range; int() fails on thousands.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MAX_PATH_NAMES = 12


class Block(NamedTuple):
    """A text block with its innermost tags and class/id words, classification and link density."""

    text: str
    path: tuple[str, ...]
    marking: int
    link_share: float


class _Element(NamedTuple):
    tag: str
    path: tuple[str, ...] = ()
    marking: int = UNMARKED
    is_link: bool = False
    is_unseen: bool = False
    is_inline_boilerplate: bool = False


def _classify_element(parent_marking: int, roles: set[str], words: list[str]) -> int:
    if roles & _BOILERPLATE_TAGS:
        return BOILERPLATE
    if "main" in roles:
        return MAIN
    is_page_header = parent_marking != MAIN and ("header" in roles or "header" in words)
    if (
        parent_marking == BOILERPLATE
        or is_page_header
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    ):
        return BOILERPLATE
    return (
        MAIN
        if roles & _MAIN_TAGS or not _MAIN_WORDS.isdisjoint(words)
        else parent_marking
    )


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str]
) -> _Element:
    roles = {tag}
    words = []
    is_invisible = tag in _INVISIBLE_TAGS
    if attributes and tag not in ("html", "body"):
        roles.update(attributes.get(name, "").lower() for name in ("role", "itemprop"))
        for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
            if not name.startswith(_DESCRIPTIVE_PREFIXES):
                words += map(str.lower, _WORD.findall(name))
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        is_invisible = is_invisible or bool(is_hidden)
    is_link = parent.is_link or (tag == "a" and "href" in attributes)
    if tag in _INLINE_TAGS:
        path, marking = parent.path, parent.marking
        is_boilerplate = (
            parent.is_inline_boilerplate
            or _classify_element(MAIN, roles, words) == BOILERPLATE
        )
    else:
        path = (*parent.path, *words, f"<{tag}>")[-_MAX_PATH_NAMES:]
        marking = _classify_element(parent.marking, roles, words)
        is_boilerplate = False
    return _Element(
        tag, path, marking, is_link, parent.is_unseen or is_invisible, is_boilerplate
    )


def _parse_attributes(source: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(source)
    return {name.lower(): "".join(values) for name, *values in reversed(matches)}


class _BlockParser:
    """Builds text blocks from tag and text events in document order."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.open = [_Element("")]
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0
        self.has_own_text = False

    def start(
        self, tag: str, attributes: dict[str, str], is_wrapper: bool = False
    ) -> None:
        """Open an element. A wrapper inherits its parent's path and classification unchanged."""
        if tag in _IMPLICITLY_CLOSED_TAGS and self.open[-1].tag == tag:
            self.end(tag)
        parent = self.open[-1]
        element = (
            parent._replace(tag=tag)
            if is_wrapper
            else _create_child_element(parent, tag, attributes)
        )
        if tag not in _INLINE_TAGS and not element.is_unseen:
            self.end_block()
        if tag not in _VOID_TAGS:
            self.open.append(element)
            self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close the element and any unclosed descendants; ignore an unmatched end tag."""
        while self.open_tags[tag]:
            element = self.open[-1]
            if element.tag not in _INLINE_TAGS and not element.is_unseen:
                self.end_block()
            self.open_tags[self.open.pop().tag] -= 1
            if element.tag == tag:
                break

    def text(self, source: str) -> None:
        if source and not self.open[-1].is_unseen:
            text = unescape(_DECIMAL_REFERENCE.sub(r"&#\1", source))
            self.parts.append(text)
            if length := len(text.strip()):
                self.linked += length if self.open[-1].is_link else 0
                self.has_own_text |= not self.open[-1].is_inline_boilerplate

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                element = self.open[-1]
                link_density = min(1.0, self.linked / len(text))
                # Inline elements make a block boilerplate only if they contain all of its text.
                marking = element.marking if self.has_own_text else BOILERPLATE
                self.blocks.append(Block(text, element.path, marking, link_density))
            self.parts, self.linked, self.has_own_text = [], 0, False


def parse_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser, pos, has_form = _BlockParser(), 0, False
    while markup := _MARKUP.search(html, pos):
        parser.text(html[pos : markup.start()])
        # Titles contain no markup; close any open one so a missing end tag cannot hide the page.
        parser.end("title")
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closing"]:
            parser.end(tag)
        elif tag == "form" and not has_form:
            # Some sites wrap the whole page in a form; only the first form can be such a wrapper.
            has_form = True
            contains_article = _FORM_END_OR_ARTICLE.search(html, pos)["article"]
            parser.start(
                tag,
                _parse_attributes(markup["attributes"]),
                is_wrapper=bool(contains_article),
            )
        elif tag:
            parser.start(tag, _parse_attributes(markup["attributes"]))
            if tag in _INVISIBLE_TAGS and markup["attributes"].endswith("/"):
                parser.end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    parser.text(html[pos:])
    parser.end_block()
    return parser.blocks
