"""Parse HTML, including malformed markup, into text blocks and an element tree in linear time."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape

# Elements whose content is neither parsed as markup nor rendered as body text.
RAW_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
# Text in form controls, graphics and templates is not body text either.
_NON_CONTENT_TAGS = frozenset("button label select svg template".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rb rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_CLOSING_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote dd details div dl dt fieldset figure footer form header li main
    menu nav ol p pre section table td th tr ul""".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _PARAGRAPH_CLOSING_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

# No alternative fails once its prefix matches: unterminated markup runs to the end of input, as in a browser.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?
    |(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
    (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits; eight digits already exceed the Unicode range.
_LONG_NUMERIC_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    parent: "Element | None" = None
    in_link: bool = False
    is_unseen: bool = False


@dataclass(slots=True)
class Block:
    """Whitespace-normalised text between block boundaries, with its containing `element` and link density."""

    text: str
    element: Element
    link_share: float


class Document:
    """A parsed page: its `elements`, parents first, and its visible text `blocks`, in document order.

    An inline element gets its own blocks if ``is_standalone(element, follows_text)`` returns true.
    """

    def __init__(self, html: str, is_standalone: Callable[[Element, bool], bool]):
        self.elements, self.blocks = [Element("")], []
        self._stands_apart = is_standalone
        # Stack of open elements, each paired with its nearest block container (itself or an ancestor).
        self._open = [(self.elements[0], self.elements[0])]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._has_text = False
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["closing"]:
                self._close(tag)
            elif tag in RAW_TAGS and not markup["attributes"].endswith("/"):
                position = _RAW_END_TAG_PATTERNS[tag].search(html, position).end()
            elif tag:
                self._start(tag, markup["attributes"])
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        if text and not self._open[-1][0].is_unseen:
            self._parts.append(text)
            self._has_text = self._has_text or not text.isspace()
            self._link_chars += len(text.strip()) if self._open[-1][0].in_link else 0

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(
                        text, self._open[-1][1], min(self._link_chars / len(text), 1.0)
                    )
                )
            self._parts, self._link_chars, self._has_text = [], 0, False

    def _start(self, tag: str, raw_attributes: str) -> None:
        if (
            tag in VOID_TAGS
            or raw_attributes == "/"
            or raw_attributes.endswith(('"/', "'/", " /"))
        ):
            self._add_text("" if tag in INLINE_TAGS else " ")
            return
        while tag in _IMPLICITLY_CLOSED_BY.get(
            unclosed_tag := self._open[-1][1].tag, ()
        ):
            self._close(unclosed_tag)
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        parent, container = self._open[-1]
        element = Element(
            tag,
            attributes,
            container,
            parent.in_link or (tag == "a" and "href" in attributes),
        )
        element.is_unseen = parent.is_unseen or _is_hidden(tag, attributes)
        may_be_standalone = attributes and not element.is_unseen
        if tag not in INLINE_TAGS or (
            may_be_standalone and self._stands_apart(element, self._has_text)
        ):
            self._end_block()
            self.elements.append(container := element)
        self._open.append((element, container))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self._add_text("" if tag in INLINE_TAGS else " ")
            return
        while True:
            element, container = self._open[-1]
            if element is container:
                self._end_block()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Check whether an element is hidden or is a non-content element.

    ``html`` and ``body`` count as visible, since a whole page is hidden only until its scripts have run.
    """
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    return tag in _NON_CONTENT_TAGS or (is_hidden and tag not in ("html", "body"))
