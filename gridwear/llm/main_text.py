"""Main content extraction from web pages by scoring DOM elements.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors
with a weight that decays at each level. A container's score is discounted by its link density.
The top-scoring container is kept, along with any siblings that appear to continue its content.

A class or id that suggests boilerplate initially only lowers the scores in its subtree. Ancestors
of the top container are kept regardless of such hints, and a faintly hinted element inside it is
removed only if its text also looks like boilerplate.
"""

from collections import Counter
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from gridwear.llm.batches import map_slices
from gridwear.llm.columns import sanitize_text
from gridwear.llm.page_tree import (
    CONTAINER_TAGS,
    PARAGRAPH_TAGS,
    Element,
    BoilerplateHint,
    Page,
)

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
MIN_SENTENCE_CHARS = 25
CONTENT_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.8
HINT_WEIGHTS = {
    BoilerplateHint.NONE: 1,
    BoilerplateHint.FAINT: 1 / 3,
    BoilerplateHint.FIRM: 1 / 5,
}
# Approximate score of one good paragraph. Caps the score of elements under a firm hint.
PARAGRAPH_SCORE = 3
# Some sites wrap the whole page in a form, so a form with this share of the text is not boilerplate.
WRAPPING_FORM_RATIO = 0.9

_COMMAS = ",，、،"
# Containers that hold part of an article but never the whole article.
_STRUCTURAL_TAGS = frozenset(
    "ul ol dl blockquote figure hgroup header table thead tbody tr".split()
)

Block = tuple[Element, str, int]


def _score_text(text: str) -> float:
    if len(text) < MIN_SENTENCE_CHARS:
        return len(text) / MIN_SENTENCE_CHARS
    return 1 + sum(map(text.count, _COMMAS)) + min(len(text) / 100, 3)


def _subtree_totals(page: Page, element_values) -> Counter:
    totals = Counter()
    for element, value in element_values:
        totals[element] += value
    for element in reversed(page.elements):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _with_descendants(page: Page, roots) -> set[Element]:
    subtree_elements = set(roots)
    for element in page.elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _with_ancestors(page: Page, elements) -> set[Element]:
    """Return the given elements and all their ancestors."""
    return set(_subtree_totals(page, ((element, 1) for element in elements)))


def _find_content_wrappers(page: Page) -> set[Element]:
    """Return the main-content landmarks and page-wrapping forms, along with their ancestors."""
    landmarks = [e for e in page.elements if e.is_main or (e.tag == "h1" and e.article)]
    if forms := [element for element in page.elements if element.tag == "form"]:
        char_counts = _subtree_totals(
            page, ((element, len(text)) for element, text, _ in page.blocks)
        )
        min_chars = WRAPPING_FORM_RATIO * char_counts[page.elements[0]]
        landmarks += [
            form
            for form in forms
            if char_counts[form] >= min_chars and not form.in_content
        ]
    return _with_ancestors(page, landmarks)


class _ScoredPage:
    """Content scores for a subset of a page's blocks, ignoring boilerplate hints on `wrappers`."""

    def __init__(self, page: Page, blocks: list[Block], wrappers: set[Element]):
        self.page = page
        self.blocks = blocks
        self.wrappers = wrappers
        self.hints = {None: BoilerplateHint.NONE}
        for element in page.elements:
            self.hints[element] = max(
                self.hints[element.parent], self.own_hint(element)
            )
        self.chars = _subtree_totals(page, ((e, len(text)) for e, text, _ in blocks))
        self.linked = _subtree_totals(
            page, ((e, link_chars) for e, _, link_chars in blocks)
        )
        self.paragraphs = _subtree_totals(
            page, ((e, e.tag in PARAGRAPH_TAGS) for e, _, _ in blocks)
        )
        self.points = Counter()
        for element, text, link_chars in blocks:
            starts_at_parent = (
                element.tag in PARAGRAPH_TAGS
                and self.own_hint(element) != BoilerplateHint.FIRM
            )
            ancestor = element.parent if starts_at_parent else element
            block_score = (
                _score_text(text)
                * (1 - link_chars / len(text))
                * HINT_WEIGHTS[self.hints[element]]
            )
            for weight in ANCESTOR_WEIGHTS:
                self.points[ancestor] += block_score * weight
                if self.own_hint(ancestor) == BoilerplateHint.FIRM or not (
                    ancestor := ancestor.parent
                ):
                    break

    def own_hint(self, element: Element) -> BoilerplateHint:
        return BoilerplateHint.NONE if element in self.wrappers else element.hint

    def link_density(self, element: Element) -> float:
        return self.linked[element] / self.chars[element]

    def score(self, element: Element) -> float:
        hint = self.hints[element]
        bonus = CONTENT_BONUS * HINT_WEIGHTS[hint] if element.looks_like_content else 0
        score = (self.points[element] + bonus) * (1 - self.link_density(element))
        return min(score, PARAGRAPH_SCORE) if hint == BoilerplateHint.FIRM else score

    def without_hinted(self) -> "_ScoredPage":
        """Rescore the page without the hinted elements that the first pass confirms as boilerplate."""
        has_content = any(
            e.in_content and self.hints[e] < BoilerplateHint.FIRM
            for e in self.page.elements
        )

        def is_candidate(element: Element) -> bool:
            is_multi_paragraph = self.paragraphs[element] > 1
            return self.hints[element] < BoilerplateHint.FIRM or (
                is_multi_paragraph and not has_content
            )

        def is_confirmed_boilerplate(element: Element) -> bool:
            if (
                element.hint == BoilerplateHint.FIRM
                or self.link_density(element) > PROSE_LINK_DENSITY
            ):
                return True
            return (
                not self.paragraphs[element]
                and self.chars[element] < 4 * MIN_SENTENCE_CHARS
            )

        top_candidate = max(
            filter(is_candidate, self.points),
            key=self.score,
            default=self.page.elements[0],
        )
        wrappers = self.wrappers | _with_ancestors(self.page, [top_candidate])
        hinted = (e for e in self.chars if e not in wrappers and e.hint)
        boilerplate = _with_descendants(
            self.page, filter(is_confirmed_boilerplate, hinted)
        )
        return _ScoredPage(
            self.page, [b for b in self.blocks if b[0] not in boilerplate], wrappers
        )

    def best_container(self) -> Element:
        """Return the top-scoring element (the first on ties), expanded to its enclosing container."""
        best = max(self.points, key=self.score)
        best = best.article or best
        while best.parent and not best.article:
            is_fragment = best.tag in _STRUCTURAL_TAGS or best.tag in PARAGRAPH_TAGS
            if not is_fragment and self.chars[best.parent] > self.chars[best]:
                break
            best = best.parent
        return best

    def continues(self, best: Element, sibling: Element) -> bool:
        """Check whether a sibling of the best container belongs to the same article."""
        if self.link_density(sibling) > PROSE_LINK_DENSITY:
            return False
        same_tag_and_class = (sibling.tag, sibling.style_class) == (
            best.tag,
            best.style_class,
        )
        if sibling.hint and not same_tag_and_class:
            return False
        if best.tag == "article" or best.is_main:
            return same_tag_and_class and self.points[
                sibling
            ] >= SIBLING_SCORE_RATIO * self.score(best)
        return (
            sibling.tag in PARAGRAPH_TAGS
            or sibling.tag in _STRUCTURAL_TAGS
            or (
                same_tag_and_class
                and (best.tag == "section" or best.style_class is not None)
            )
            or self.score(sibling)
            >= max(MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * self.score(best))
        )

    def headline(self, selected: set[Element]) -> list[Element]:
        """If `selected` has no `h1`, return the last preceding one, provided it is marked as content."""
        if any(element.tag == "h1" for element in selected):
            return []
        preceding = takewhile(
            lambda element: element not in selected, (block[0] for block in self.blocks)
        )
        headings = [element for element in preceding if element.tag == "h1"]
        return [e for e in headings[-1:] if e.in_content or e.parent.looks_like_content]

    def article(self) -> list[str]:
        if not self.blocks:
            return []
        best = self.best_container()
        siblings = (e for e in self.chars if e and e.parent is best.parent)
        roots = [
            best,
            *(sibling for sibling in siblings if self.continues(best, sibling)),
        ]
        containers = (
            e for e in self.chars if e and e.tag in CONTAINER_TAGS and e.tag != "td"
        )
        selected = _with_descendants(self.page, roots)
        menus = [
            e
            for e in containers
            if e in selected and self.link_density(e) >= MENU_LINK_DENSITY
        ]
        menu_elements = _with_descendants(self.page, menus)
        selected.update(self.headline(selected))
        return [
            text
            for element, text, link_chars in self.blocks
            if element in selected
            and not (link_chars and element in menu_elements and element.tag != "h1")
        ]


def extract_article(html: str) -> str:
    """Extract the article text from a single page. See `extract_main_text` for details."""
    wrappers = _find_content_wrappers(page := Page(html))
    boilerplate_roots = (
        e for e in page.elements if e.is_furniture and e not in wrappers
    )
    boilerplate = _with_descendants(page, boilerplate_roots)
    blocks = [block for block in page.blocks if block[0] not in boilerplate]
    return "\n\n".join(_ScoredPage(page, blocks, wrappers).without_hinted().article())


def _extract_articles(pages: pa.Array) -> pa.Array:
    return pa.array([extract_article(html) for html in pages.to_pylist()], pa.string())


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add or replace `text_col` with each page's article text, without a shuffle.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, hidden elements and
    reader comments are removed; the article's own headings are kept. Character references are
    decoded, whitespace within a block is collapsed to one space, and blocks are joined in document
    order with a blank line. A single `<br>` counts as whitespace, and two in a row end a block.

    Pages are parsed in full regardless of length or nesting depth. A null or empty page, or one
    with no article, gives an empty string. Ties between containers go to the first. All rows are
    preserved.
    """
    article_text = map_slices(
        sanitize_text(html_col), lambda: _extract_articles, pa.string()
    )
    return pages.withColumn(text_col, article_text)
