"""Heuristics that classify an HTML element as content or boilerplate from its tag, role, class and id."""

import re
from enum import IntEnum

from mergewright.llm.html_blocks import HEADING_TAGS, Element

_LANDMARK_TAGS = frozenset("aside dialog footer menu nav".split())
_LANDMARK_ROLES = frozenset(
    "banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)

# Class and id keywords that indicate boilerplate, followed by stems for comments and adverts in
# Portuguese, Spanish, French and German.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies dialog disqus footer gdpr menu menubar modal nav navbar
    navigation newsletter pager pagination popup promo replies sidebar signup sponsor sponsored subscribe
    toolbar topbar""".split()
)
_BOILERPLATE_STEMS = (
    "coment",
    "commentaire",
    "kommentar",
    "publici",
    "anunci",
    "werbung",
    "anzeige",
)
# Keywords that often indicate boilerplate, but can also name an article's topic or its wrapper element.
_AMBIGUOUS_WORDS = frozenset(
    """alert copyright disclaimer discussion foot login notice recommended related reply respond search share
    sharing social widget widgets""".split()
)
_HEADER_WORDS = frozenset("header masthead".split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" describe an element without identifying its purpose.
_DESCRIPTIVE_CLASS = re.compile(r"(?:has|no|with|without|tag|category)[-_]")
_SENTENCE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dt figcaption li p pre td th".split()
)


class Cue(IntEnum):
    """Markup signals: content cues first, then boilerplate cues in order of increasing confidence."""

    NONE = 0
    CONTENT = 1
    ARTICLE = 2
    # An ambiguous keyword, as in "related-work".
    DOUBTFUL = 3
    # A form, or a boilerplate keyword that only qualifies another word, as in "sidebar-right".
    LIKELY = 4
    HEADER = 5
    # A name that ends in a boilerplate keyword, as in "reader-comments".
    NAMED = 6
    LANDMARK = 7


def get_element_cue(element: Element, heading: str = "") -> Cue:
    """Return the element's cue, ignoring ancestors. `heading` is the text of its leading heading, if any."""
    attributes, tag = element.attributes, element.tag
    if tag in ("html", "body"):
        return Cue.NONE
    if tag in _LANDMARK_TAGS or attributes.get("role") in _LANDMARK_ROLES:
        return Cue.LANDMARK
    tag_cues = {
        "header": Cue.HEADER,
        "form": Cue.LIKELY,
        "article": Cue.ARTICLE,
        "main": Cue.CONTENT,
    }
    return max(
        tag_cues.get(tag, Cue.NONE),
        _cue_from_attributes(element, heading) if attributes else Cue.NONE,
    )


def stands_apart(inline: Element, follows_text: bool) -> bool:
    """Return True if an inline element should be classified separately from the surrounding sentence."""
    cue = get_element_cue(inline)
    if not follows_text and inline.parent.tag not in _SENTENCE_TAGS:
        return cue >= Cue.DOUBTFUL
    # In a code block, a class such as "comment" is only syntax highlighting.
    return cue >= Cue.NAMED and inline.tag != "a" and inline.parent.tag != "pre"


def is_section(element: Element, heading: str) -> bool:
    """Return True if the element's id is a section anchor. Such ids derive from a heading and name a topic."""
    words = _words(element.attributes.get("id", ""))
    return bool(words) and (element.tag == "section" or words == _words(heading))


def _cue_from_attributes(element: Element, heading: str) -> Cue:
    names = f"{element.attributes.get('class', '')} {element.attributes.get('role', '')}".split()
    cues = {
        _cue_from_words(_words(name))
        for name in names
        if not _DESCRIPTIVE_CLASS.match(name)
    }
    if element.tag not in HEADING_TAGS:
        id_cue = _cue_from_words(_words(element.attributes.get("id", "")))
        cues.add(
            Cue.DOUBTFUL
            if Cue.DOUBTFUL < id_cue < Cue.NAMED and is_section(element, heading)
            else id_cue
        )
    if Cue.CONTENT in cues and Cue.LIKELY in cues:
        cues = cues - {Cue.LIKELY} | {Cue.DOUBTFUL}
    return max(cues, default=Cue.NONE)


def _cue_from_words(words: list[str]) -> Cue:
    is_boilerplate = [
        word in _BOILERPLATE_WORDS or word.startswith(_BOILERPLATE_STEMS)
        for word in words
    ]
    if any(is_boilerplate):
        return Cue.NAMED if is_boilerplate[-1] else Cue.LIKELY
    keyword_cues = (
        (_HEADER_WORDS, Cue.HEADER),
        (_AMBIGUOUS_WORDS, Cue.DOUBTFUL),
        (_CONTENT_WORDS, Cue.CONTENT),
    )
    return next(
        (cue for keywords, cue in keyword_cues if not keywords.isdisjoint(words)),
        Cue.NONE,
    )


def _words(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]
