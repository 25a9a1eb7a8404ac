"""Parse possibly malformed HTML into an element tree and its text blocks."""

import re
from collections import defaultdict
from enum import IntEnum
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold one block of text, and elements that group such blocks.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption address summary".split()
)
CONTAINER_TAGS = frozenset(
    """html body main article section div center blockquote figure details hgroup ul ol dl table
    thead tbody tfoot tr td th header footer nav aside menu dialog form fieldset""".split()
)

_BLOCK_LEVEL_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | {"hr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """title script style template noscript iframe object svg canvas audio video select datalist
    textarea button label rt rp""".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# Tags and ARIA roles that explicitly mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("header footer nav aside menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search toolbar""".split()
)
# Class and id tokens that suggest boilerplate: the strong indicators first, then the full set.
_STRONG_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies disqus footer gdpr navbar newsletter pagination
    popup promo signup sponsor sponsored subscribe""".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    """banner header masthead menu modal nav navigation notice pager related replies reply respond
    share sharing sidebar social toolbar topbar widget""".split()
)
# Tokens that only describe position or layout.
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons container global icons inner item left links list
    page panel posts primary reader right secondary section site slot stories top unit user wrap
    wrapper""".split()
)
# Names such as "has-sidebar" or "tag-cookies" describe a property of an element, not its role.
_QUALIFIERS = frozenset("has with without no and tag category".split())
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


class BoilerplateHint(IntEnum):
    """How strongly an element's class and id suggest that it is boilerplate."""

    NONE = 0
    FAINT = 1
    FIRM = 2


def _tokenize_names(value: str | None) -> list[set[str]]:
    """Split each name in a class or id into lowercase tokens, skipping names with a qualifier."""
    token_sets = (
        {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
        for name in (value or "").split()
    )
    return [tokens for tokens in token_sets if not tokens & _QUALIFIERS]


def _get_boilerplate_hint(
    tokens: set[str], in_content: bool, trust_strong_words: bool
) -> BoilerplateHint:
    """Classify a name: FIRM if unambiguous, like "ad-slot"; FAINT if ambiguous, like "related-work"."""
    matches = tokens & _BOILERPLATE_WORDS
    has_content_word = bool(tokens & _CONTENT_WORDS)
    if in_content or (has_content_word and "main" not in tokens):
        matches -= {"header"}
    if not matches:
        return BoilerplateHint.NONE
    # Page builders wrap everything in widgets, and a "content-sidebar" layout also holds content.
    if matches == {"widget"} or (matches == {"sidebar"} and has_content_word):
        return BoilerplateHint.FAINT
    all_tokens_known = not tokens - _BOILERPLATE_WORDS - _LAYOUT_WORDS - _CONTENT_WORDS
    return (
        BoilerplateHint.FIRM
        if all_tokens_known
        or (trust_strong_words and matches & _STRONG_BOILERPLATE_WORDS)
        else BoilerplateHint.FAINT
    )


def _is_hidden(attributes: dict) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


class Element:
    """A tree node with content and boilerplate flags derived from its tag and attributes."""

    def __init__(self, tag: str, attributes: dict, parent: "Element | None"):
        self.tag = tag
        self.parent = parent
        self.style_class = attributes.get("class")
        self.block = (
            self if parent is None or tag in _BLOCK_LEVEL_TAGS else parent.block
        )
        self.article = self if tag == "article" else parent and parent.article
        self.is_main = tag == "main" or attributes.get("role") == "main"
        self.looks_like_content = self.is_main or tag == "article"
        self.in_content = self.looks_like_content or bool(parent and parent.in_content)
        self.hint = BoilerplateHint.FIRM if tag == "form" else BoilerplateHint.NONE
        self.is_furniture = tag in _BOILERPLATE_TAGS and not (
            tag == "header" and self.in_content
        )
        self.is_silent = parent is not None and (
            parent.is_silent or tag in _NON_TEXT_TAGS
        )
        if attributes and tag not in ("html", "body"):
            self._read(attributes)
        self.in_hinted_span = self.block is not self and bool(
            self.hint or parent.in_hinted_span
        )

    def _read(self, attributes: dict) -> None:
        # Ignore a heading's class and id: they repeat its text, which may be about cookies or menus.
        name_attrs = {} if self.tag in HEADING_TAGS else attributes
        classes = _tokenize_names(name_attrs.get("class"))
        ids = _tokenize_names(name_attrs.get("id"))
        non_boilerplate = (
            tokens
            for tokens in classes + ids
            if not _get_boilerplate_hint(tokens, self.in_content, False)
        )
        self.looks_like_content |= any(
            tokens & _CONTENT_WORDS for tokens in non_boilerplate
        )
        hints = [
            _get_boilerplate_hint(tokens, self.in_content, not self.looks_like_content)
            for tokens in classes
        ]
        self.hint = max(
            [
                self.hint,
                *hints,
                *(
                    _get_boilerplate_hint(tokens, self.in_content, False)
                    for tokens in ids
                ),
            ]
        )
        self.is_furniture &= not (self.tag == "header" and self.looks_like_content)
        self.is_furniture |= attributes.get("role") in _BOILERPLATE_ROLES
        self.is_silent |= _is_hidden(attributes)
        # In preformatted code, a class like "comment" is only syntax highlighting.
        if self.block is not self and self.block.tag != "pre":
            self.is_silent |= self.is_furniture or any(
                tokens & _STRONG_BOILERPLATE_WORDS for tokens in classes
            )


class Page(HTMLParser):
    """A parsed HTML page.

    `elements` lists parents before children; `blocks` holds (element, text, link character count).
    Text in inline elements with a boilerplate hint is kept only if its block has other text too.
    """

    def __init__(self, html: str):
        super().__init__()
        self._current = Element("", {}, None)
        self.elements = [self._current]
        self.blocks: list[tuple[Element, str, int]] = []
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = 0
        self._has_own_text = False
        self._in_link = False
        self._after_break = False
        self.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
        # Drop an unterminated tag or comment, as browsers do. Calling close() would convert it to
        # text, in quadratic time.
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_implied(tag)
            if not self._current.is_silent:
                self._end_block()
        if tag == "br":
            self._line_break()
        elif tag not in _VOID_TAGS:
            attributes = dict(attrs)
            self._current = Element(tag, attributes, self._current)
            self.elements.append(self._current)
            self._open[tag].append(self._current)
            self._in_link |= tag == "a" and "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open[tag]:
            element = self._open[tag][-1]
            # A misnested </b> must not close a paragraph that was opened after its <b>.
            if (
                tag in _BLOCK_LEVEL_TAGS
                or element.is_silent
                or element.block is self._current.block
            ):
                self._end(element)

    def handle_data(self, data: str) -> None:
        if not self._current.is_silent:
            self._pieces.append(data)
            self._linked += len(data) if self._in_link else 0
            self._has_own_text |= not (self._current.in_hinted_span or data.isspace())
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip "<![...>" as browsers do, where the base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def _line_break(self) -> None:
        if not self._current.is_silent:
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True

    def _end_implied(self, tag: str) -> None:
        if self._current.block.tag == "p" and self._current.tag not in _NON_TEXT_TAGS:
            self._end(self._current.block)
        while self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(self._current.block)

    def _end(self, element: Element) -> None:
        if element.block is element and not element.parent.is_silent:
            self._end_block()
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._in_link &= self._current.tag != "a"
            self._current = self._current.parent

    def _end_block(self) -> None:
        if self._has_own_text and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                (self._current.block, text, min(self._linked, len(text)))
            )
        self._pieces, self._linked, self._has_own_text = [], 0, False
