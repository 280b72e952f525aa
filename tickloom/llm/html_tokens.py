"""Tokenize HTML into a flat sequence of tags and text runs, each labelled with its zone of the page.

Any string is accepted and parsed in linear time. Unclosed elements end with their parent or at the end of the page.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Token zones: inside the marked-up article, outside it, or on a page with no article markup.
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# Token kinds: three for text and five for tags. The "furniture" kinds are boilerplate around or within an article.
WORDS = "words"
LINK_WORDS = "link words"
FURNITURE_WORDS = "furniture words"
INLINE = "inline"
LINK = "link"
PROSE = "prose"
LAYOUT = "layout"
FURNITURE = "furniture"

# HTML elements, grouped by role.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe template".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
_PROSE_TAGS = set(
    "blockquote br caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre td th tr ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg".split()
)
_PAGE_CONTAINER_TAGS = {"html", "body", "main"}
_IMPLICITLY_CLOSED_TAGS = {"li", "dd", "dt", "td", "th", "tr"}

# Keywords in a class, id or role that indicate boilerplate, and qualifiers that cancel a match, as in "has-sidebar".
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related share sharing sidebar social sponsor sponsored subscribe".split()
)
_QUALIFIERS = {"has", "no", "with", "without", "category", "tag"}

# Maximum fraction of a page's text that a teaser for another article is assumed to contain.
_TEASER_RATIO = 0.25

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_SEPARATOR = re.compile(r"[-_\d]+|(?<=[a-z])(?=[A-Z])")
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A tag, or a run of ``text`` with its character references decoded. ``breaks`` is true at a block boundary."""

    zone: str
    kind: str
    text: str | None = None
    breaks: bool = False


class _Element(NamedTuple):
    """An open element with its own or inherited flags. ``marked`` is 2 in an article, else 1 in main content, else 0."""

    name: str
    marked: int
    is_furniture: bool
    is_link: bool


def tokenize_page(html: str) -> list[Token]:
    """Tokenize a page, skipping comments, scripts, styles and tags nested in boilerplate."""
    parser = _PageParser(html, frames=set())
    if wrapper_indices := parser.mistaken_frames():
        parser = _PageParser(html, wrapper_indices)
    return parser.tokens()


class _PageParser:
    """Single-pass HTML parser. ``frames`` holds the start indices of page wrappers, which are never boilerplate."""

    def __init__(self, html: str, frames: set[int]):
        self._frames = frames
        self._chars = 0
        self._headlines = 0
        self._found: list[tuple[int, str, str | None, bool]] = []
        self._stack = [_Element("", 0, False, False)]
        self._open_names = Counter()
        self._beginnings: list[tuple[int, int, int]] = []
        self._chars_around_headlines: dict[int, int] = {}
        self._headline_marks: set[int] = set()
        for idx, (name, is_end_tag, content) in enumerate(_scan(html)):
            if name:
                self._add_tag(idx, name, is_end_tag, content)
            else:
                self._add_text(content)
        while self._beginnings:
            self._close(self._stack[-1].name)

    def mistaken_frames(self) -> set[int]:
        """Return the start indices of boilerplate that wraps a headline and most of the text, e.g. a page-wide form."""
        return {
            idx
            for idx, char_count in self._chars_around_headlines.items()
            if 2 * char_count > self._chars
        }

    def tokens(self) -> list[Token]:
        """Return tokens zoned by the highest ``marked`` level with text, ignoring teasers (short, headline outside)."""
        char_counts = [0, 0, 0]
        for level, kind, text, _ in self._found:
            if kind == WORDS:
                char_counts[level] += len(text.strip())
        headline_level = max(self._headline_marks, default=2)
        valid_levels = [
            level
            for level in (1, 2)
            if char_counts[level]
            > (0 if level <= headline_level else _TEASER_RATIO * sum(char_counts))
        ]
        zones = [
            (
                UNMARKED
                if not valid_levels
                else INSIDE if level >= valid_levels[-1] else OUTSIDE
            )
            for level in range(3)
        ]
        return [Token(zones[level], *rest) for level, *rest in self._found]

    def _add_text(self, content: str) -> None:
        parent = self._stack[-1]
        kind = (
            FURNITURE_WORDS
            if parent.is_furniture
            else LINK_WORDS if parent.is_link else WORDS
        )
        self._found.append(
            (
                parent.marked,
                kind,
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", content)),
                False,
            )
        )
        self._chars += len(content.strip())

    def _add_tag(self, idx: int, name: str, is_end_tag: bool, attributes: str) -> None:
        stack = self._stack
        is_block = name != "a" and name not in _INLINE_TAGS
        if is_end_tag:
            element = self._close(name) if self._open_names[name] else stack[-1]
            parent = stack[-1]
        else:
            if (
                self._open_names["p"]
                and is_block
                and name not in ("br", "button", "select", "svg", "input", "label")
            ):
                self._close("p")
            if name in _IMPLICITLY_CLOSED_TAGS and stack[-1].name == name:
                self._close(name)
            parent = stack[-1]
            element = self._open(idx, name, attributes)
        if not (parent.is_furniture and element.is_furniture):
            self._found.append(
                (parent.marked, _tag_kind(name, element), None, is_block)
            )

    def _open(self, idx: int, name: str, attributes: str) -> _Element:
        element = _opened(
            name,
            attributes,
            self._stack[-1],
            name in _PAGE_CONTAINER_TAGS or idx in self._frames,
        )
        if name == "h1":
            self._headlines += 1
            if not element.is_furniture:
                self._headline_marks.add(element.marked)
        if (
            name not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._stack.append(element)
            self._beginnings.append((idx, self._chars, self._headlines))
            self._open_names[name] += 1
        return element

    def _close(self, name: str) -> _Element:
        while True:
            element, (start_idx, chars_before, headlines_before) = (
                self._stack.pop(),
                self._beginnings.pop(),
            )
            self._open_names[element.name] -= 1
            if element.is_furniture and headlines_before < self._headlines:
                self._chars_around_headlines[start_idx] = self._chars - chars_before
            if element.name == name:
                return element


def _scan(html: str) -> Iterator[tuple[str, bool, str]]:
    """Yield ``(name, is_end_tag, attributes)`` for each tag and ``("", False, text)`` for each text run."""
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield "", False, html[position : match.start()]
        position = match.end()
        name = (match[2] or "").lower()
        if name not in _RAW_TEXT_END:
            if name:
                yield name, bool(match[1]), match[3]
        elif not match[1] and not match[3].endswith("/"):
            position = _RAW_TEXT_END[name].search(html, position).end()
    if position < len(html):
        yield "", False, html[position:]


def _opened(
    name: str, attributes: str, parent: _Element, is_page_wrapper: bool
) -> _Element:
    raw_attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    attrs = {key: value.lower() for key, value in raw_attrs.items()}
    boilerplate_roles = {name} & _BOILERPLATE_TAGS
    for label in " ".join(
        raw_attrs.get(key, "") for key in ("class", "id", "role")
    ).split():
        parts = {
            part.lower()
            for variant in (label, label.lower())
            for part in _NAME_SEPARATOR.split(variant)
        }
        if _QUALIFIERS.isdisjoint(parts):
            boilerplate_roles |= _BOILERPLATE_NAMES.intersection(parts)
    if parent.marked == 2:
        # A header inside an article contains its title, so it is not boilerplate.
        boilerplate_roles.discard("header")
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_main = name == "main" or attrs.get("role") == "main"
    is_article = name == "article" or attrs.get("itemprop") == "articlebody"
    is_boilerplate = not (is_main or is_page_wrapper) and (
        parent.is_furniture or is_hidden or bool(boilerplate_roles)
    )
    is_link = parent.is_link or (name == "a" and "href" in attrs)
    return _Element(
        name, max(parent.marked, 2 * is_article, is_main), is_boilerplate, is_link
    )


def _tag_kind(name: str, element: _Element) -> str:
    if element.is_furniture:
        return FURNITURE
    return (
        LINK
        if name == "a"
        else (
            INLINE if name in _INLINE_TAGS else PROSE if name in _PROSE_TAGS else LAYOUT
        )
    )
