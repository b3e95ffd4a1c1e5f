"""Layout features for each text block, derived from a page's markup and element tree.

Markup can mislead: an article may be inside a "widget", or a whole page inside a form. Each cue is therefore
checked against the location of the title and prose, and the remaining cues only serve as classifier features.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from mergewright.llm.html_blocks import HEADING_TAGS, Block, Document, Element
from mergewright.llm.html_cues import Cue, get_element_cue, is_section, stands_apart

# Prose near a title is an article, not a byline, once it reaches this length or this share of the page's prose.
_ARTICLE_CHARS, _ARTICLE_SHARE = 400, 0.2
# Minimum lengths, in characters, of a sentence (bylines are shorter) and of an article section.
_SENTENCE_CHARS, _SECTION_CHARS = 40, 300


class LayoutFeatures(NamedTuple):
    """Classifier features that describe a block's location in the page."""

    # In the main prose region around the title.
    in_core: bool
    # Inside or outside the elements identified as the article.
    inside_article: bool
    outside_article: bool
    # In a header, footer, navigation or similar landmark, identified by tag or role.
    in_landmark: bool
    # In an element with a boilerplate name, or in one of several that look like user comments.
    in_boilerplate: bool
    # In an ambiguously named element that does not look like article content.
    in_doubtful: bool
    # Outside the core, in an element whose boilerplate cue was cleared because it looks like article content.
    in_cleared: bool

    @property
    def is_suspect(self) -> bool:
        return self.in_landmark or self.in_boilerplate or self.in_doubtful


class Layout:
    """A page's visible `blocks`, with the layout features of each in `evidence`."""

    def __init__(self, html: str):
        document = Document(html, stands_apart)
        self._elements = document.elements
        self.blocks = document.blocks
        self._firsts = _first_block_by_element(self.blocks)
        self._cues = self._own_cues()
        headlines = self._headlines()
        cleared = self._clear_wrappers(headlines) + self._clear_sections()
        flagged = self._under(Cue.DOUBTFUL)
        self._open_blocks = [
            block for block in self.blocks if block.element not in flagged
        ]
        self._prose = self._totals(self._open_blocks, map(_prose, self._open_blocks))
        # A heading below h1 is the title only if it is the only one at its level.
        tag_counts = Counter(block.element.tag for block in self._open_blocks)
        self._titles = [
            e
            for e in headlines
            if e not in flagged and (e.tag == "h1" or tag_counts[e.tag] == 1)
        ]
        self._roles = self._inherited_roles()

        core = self._with_descendants([self._core()])
        inside, candidates = self._article(core)
        cue_regions = (
            self._with_descendants(
                e for e, cue in self._cues.items() if cue in cue_group
            )
            for cue_group in (
                (Cue.HEADER, Cue.LANDMARK),
                (Cue.LIKELY, Cue.NAMED),
                (Cue.DOUBTFUL,),
            )
        )
        outside = set(self._elements) - candidates - inside
        cleared_outside_core = self._with_descendants(cleared) - core
        regions = (core, inside, outside, *cue_regions, cleared_outside_core)
        self.evidence = [
            LayoutFeatures(*(block.element in region for region in regions))
            for block in self.blocks
        ]

    def labels_by_tags(self) -> list[bool] | None:
        """Return a content label per block from tags alone, or None unless there is exactly one article."""
        articles = [element for element in self._elements if element.tag == "article"]
        if len(articles) != 1:
            return None
        content = self._with_descendants(articles) - self._under(Cue.LANDMARK)
        return [block.element in content for block in self.blocks]

    def _own_cues(self) -> dict[Element, Cue]:
        """Return the cue of each element that has text. Nested articles are treated as likely comments."""
        block_counts = self._totals(self.blocks, [1] * len(self.blocks))
        cues = {}
        in_article = set()
        with_byline = []
        for element in (
            element for element in self._elements if element in self._firsts
        ):
            first_block = self._firsts[element]
            heading = self._heading(element)
            cue = cues[element] = get_element_cue(element, heading)
            if element.parent in in_article:
                cues[element] = {Cue.HEADER: Cue.NONE, Cue.ARTICLE: Cue.LIKELY}.get(
                    cue, cue
                )
            if element.parent in in_article or element.tag == "article":
                in_article.add(element)
            is_byline = (
                not heading
                and first_block.link_share
                and len(first_block.text) < _SENTENCE_CHARS
            )
            if element.tag == "div" and is_byline and 1 < block_counts[element]:
                with_byline.append(element)
        # Siblings with the same structure that each start with a linked name are also likely comments.
        signature_counts = Counter(
            (element.parent, _get_css_classes(element), block_counts[element])
            for element in with_byline
        )
        comments = (
            e
            for e in with_byline
            if signature_counts[e.parent, _get_css_classes(e), block_counts[e]] > 1
        )
        return cues | {element: max(cues[element], Cue.LIKELY) for element in comments}

    def _heading(self, element: Element) -> str:
        """Return the element's leading heading, or "" if it is missing or too long to be the source of an id."""
        first_block = self._firsts[element]
        return (
            first_block.text
            if first_block.element.tag in HEADING_TAGS
            and len(first_block.text) < _SECTION_CHARS
            else ""
        )

    def _headlines(self) -> list[Element]:
        """Return the h1 headings, plus the best lower-level heading if no h1 is outside headers and boilerplate."""
        headings = [
            b.element
            for b in self.blocks
            if b.element.tag in HEADING_TAGS and b.link_share < 1
        ]
        h1_headings = [element for element in headings if element.tag == "h1"]
        boilerplate = self._under(Cue.HEADER)
        if not boilerplate.issuperset(h1_headings):
            return h1_headings
        subheadings = [element for element in headings if element.tag != "h1"]
        return (
            h1_headings
            + sorted(
                subheadings, key=lambda element: (element in boilerplate, element.tag)
            )[:1]
        )

    def _clear_wrappers(self, headlines: Sequence[Element]) -> list[Element]:
        """Clear boilerplate cues on elements with over a third of the prose and the title or first sentence."""
        title_ancestors = _with_ancestors(
            [*headlines, *(e for e in self._elements if e.tag == "main")]
        )
        in_content = self._with_descendants(
            e for e, cue in self._cues.items() if cue == Cue.CONTENT
        )
        excluded = self._with_descendants(
            e
            for e, cue in self._cues.items()
            if cue >= Cue.HEADER and e not in title_ancestors
        )
        blocks = [block for block in self.blocks if block.element not in excluded]
        prose_chars = self._totals(blocks, map(_prose, blocks))
        block_counts = self._totals(blocks, (b.link_share < 1 for b in blocks))

        flagged, leading_elements, headlines = (
            self._under(Cue.LIKELY),
            [],
            set(headlines),
        )
        start = next(
            (index for index, block in enumerate(blocks) if block.element in headlines),
            0,
        )
        for block in blocks[start:]:
            if _is_sentence(block) and block.element not in flagged:
                break
            leading_elements.append(block.element)
        leading_ancestors = _with_ancestors(leading_elements)

        def is_content_wrapper(element: Element, cue: Cue) -> bool:
            if (
                cue == Cue.HEADER
                and element in title_ancestors
                and element in in_content
            ):
                return True  # The article's own header.
            is_substantial = (
                3 * prose_chars[element] > prose_chars[None]
                and block_counts[element] > 1
            )
            has_article_start = element in title_ancestors or (
                cue == Cue.LIKELY and element in leading_ancestors
            )
            return is_substantial and has_article_start and element.tag != "header"

        return self._clear(
            e
            for e, cue in self._cues.items()
            if cue >= Cue.LIKELY and is_content_wrapper(e, cue)
        )

    def _clear_sections(self) -> list[Element]:
        """Clear ambiguous cues on elements that are mostly prose and are sections or a large part of the text."""
        flagged = self._under(Cue.LIKELY)
        blocks = [block for block in self.blocks if block.element not in flagged]
        ambiguous = [
            element for element, cue in self._cues.items() if cue == Cue.DOUBTFUL
        ]
        if not ambiguous:
            return []
        prose_chars = self._totals(blocks, map(_prose, blocks))
        text_chars = self._totals(blocks, (len(b.text) for b in blocks))
        h1_ancestors = _with_ancestors(
            block.element for block in blocks if block.element.tag == "h1"
        )
        # Page builders wrap each paragraph in its own element, so aggregate prose length by CSS class.
        prose_by_class = Counter()
        for element in ambiguous:
            prose_by_class.update(
                dict.fromkeys(_get_css_classes(element), prose_chars[element])
            )

        def is_article_content(element: Element) -> bool:
            combined_chars = max(
                [
                    prose_chars[element],
                    *(prose_by_class[name] for name in _get_css_classes(element)),
                ]
            )
            is_article_part = element in h1_ancestors or is_section(
                element, self._heading(element)
            )
            is_large = (
                prose_chars[element] >= _SECTION_CHARS
                or 3 * combined_chars > prose_chars[None]
            )
            return 3 * prose_chars[element] >= 2 * text_chars[element] and (
                is_article_part or is_large
            )

        return self._clear(filter(is_article_content, ambiguous))

    def _clear(self, elements: Iterable[Element]) -> list[Element]:
        cleared = list(elements)
        self._cues |= {
            element: Cue.ARTICLE if element.tag == "article" else Cue.NONE
            for element in cleared
        }
        return cleared

    def _inherited_roles(self) -> dict[Element | None, Cue]:
        """Propagate the highest cue down the tree, to find elements inside an article or content container."""
        roles = {None: Cue.NONE}
        for element in self._elements:
            own_cue = self._cues.get(element, Cue.NONE)
            roles[element] = max(roles[element.parent], own_cue)
        return roles

    def _core(self) -> Element:
        """Return the smallest element with the title and its article, or else with two thirds of the prose."""
        prose_chars = self._prose
        total_chars = self._prose[None]
        if self._titles:
            element = title = max(self._titles, key=self._roles.get)
            min_chars = prose_chars[title] + min(
                _ARTICLE_CHARS, _ARTICLE_SHARE * total_chars
            )
            while element.parent and (
                prose_chars[element] < min_chars or element.tag == "section"
            ):
                element = element.parent
            return element
        block_counts = self._totals(
            self._open_blocks, (block.link_share < 1 for block in self._open_blocks)
        )
        candidates = (
            e
            for e in reversed(self._elements)
            if 3 * prose_chars[e] >= 2 * total_chars and block_counts[e] > 1
        )
        return next(candidates, self._elements[0])

    def _article(self, core: set[Element]) -> tuple[set[Element], set[Element]]:
        """Return the elements inside the article and the candidates (all elements if no article is marked).

        Marked containers are accepted if they contain a title, or else a third of the prose. A name such as
        "main" or "content" often covers more than the article, so it only counts within the core.
        """
        title_ancestors = _with_ancestors(self._titles)
        for role in (Cue.ARTICLE, Cue.CONTENT):
            outermost = [
                e
                for e in self._elements
                if self._roles[e] == role > self._roles[e.parent]
            ]
            # An article may be split across sibling elements.
            parents = {
                element.parent for element in outermost if element in title_ancestors
            }
            accepted = [element for element in outermost if element.parent in parents]
            has_only_titles = self._prose_of(accepted) <= self._prose_of(self._titles)
            if has_only_titles and 3 * self._prose_of(outermost) > self._prose[None]:
                accepted = outermost
            elif has_only_titles and role == Cue.CONTENT:
                accepted = []
            if accepted:
                candidates = self._with_descendants(accepted)
                inside = candidates if role == Cue.ARTICLE else candidates & core
                return (
                    inside | {*self._titles[:1]}
                    if candidates.isdisjoint(self._titles)
                    else inside
                ), candidates
        return set(), set(self._elements)

    def _prose_of(self, elements: Iterable[Element]) -> float:
        return sum(self._prose[element] for element in elements)

    def _totals(
        self, blocks: Sequence[Block], values: Iterable[float]
    ) -> Counter[Element | None]:
        """Sum the per-block values over each element's subtree. The None key holds the page total."""
        totals = Counter()
        for block, value in zip(blocks, values):
            totals[block.element] += value
        for element in reversed(self._elements):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals

    def _under(self, min_cue: Cue) -> set[Element]:
        return self._with_descendants(
            element for element, cue in self._cues.items() if cue >= min_cue
        )

    def _with_descendants(self, roots: Iterable[Element]) -> set[Element]:
        found = set(roots)
        for element in self._elements if found else ():
            if element.parent in found:
                found.add(element)
        return found


def ends_sentence(block: Block) -> bool:
    return block.text[-1] in ".!?…。！？"


def _is_sentence(block: Block) -> bool:
    return (
        _prose(block) >= _SENTENCE_CHARS
        and ends_sentence(block)
        and block.element.tag not in HEADING_TAGS
    )


def _get_css_classes(element: Element) -> tuple[str, ...]:
    return tuple(element.attributes.get("class", "").split())


def _first_block_by_element(blocks: Sequence[Block]) -> dict[Element, Block]:
    first_blocks = {}
    for block in blocks:
        element = block.element
        while element and element not in first_blocks:
            first_blocks[element], element = block, element.parent
    return first_blocks


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    found = set()
    for element in elements:
        while element and element not in found:
            found.add(element)
            element = element.parent
    return found


def _prose(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)
