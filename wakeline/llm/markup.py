"""Strip HTML markup and convert a page's text to lines, one per block.

Source line breaks are meaningless in minified HTML, so lines are derived from the tags. Paragraphs have no blank lines
between them, and a container boundary adds one. A multi-line container is surrounded by gaps of blank lines, and
boilerplate is replaced by a gap. No blank lines are added after a headline or within an article.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import pairwise
from typing import NamedTuple

# HTML elements grouped by their effect on text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li ol p pre "
    "section summary table tbody tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset("article body center div fieldset main td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())

# Keywords that commonly identify boilerplate in a class, id or ARIA role.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Classes with these prefixes, such as "has-sidebar", describe an element's state rather than its purpose.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# How strongly a tag or role indicates main content.
_CONTENT_TAG_PRIORITY = {"main": 1, "article": 2}


class Line(NamedTuple):
    """A text block preceded by `blanks` blank lines. `plain_chars` excludes link text, except within an article."""

    text: str
    blanks: int
    plain_chars: int
    standing: int
    is_headline: bool


class _Element(NamedTuple):
    tag: str = ""
    is_stripped: bool = False
    is_link: bool = False
    standing: int = 0
    edge_blanks: int | None = None
    place: tuple[int, int] = (0, 0)
    first_line: int = 0


def _is_boilerplate(tag: str, attributes: dict[str, str], in_main_text: bool) -> bool:
    """Detect boilerplate by tag, class, id or role. A header in the main text is exempt, as it holds the headline."""
    if tag in _BOILERPLATE_TAGS and not (tag == "header" and in_main_text):
        return True
    if tag in ("html", "body", "main"):
        return False
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    words = {
        word.lower()
        for name in names
        if not name.startswith(_MODIFIER_PREFIXES)
        for word in _NAME_TOKEN_PATTERN.findall(name)
    }
    return not words.isdisjoint(_BOILERPLATE_KEYWORDS) or (
        "header" in words and not in_main_text
    )


class _HTMLTextParser(HTMLParser):
    """Parse HTML into text lines. Elements at `exempt_positions` in the source are never treated as boilerplate."""

    def __init__(
        self, max_blanks: int, exempt_positions: frozenset[tuple[int, int]]
    ) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.around_headline: frozenset[tuple[int, int]] = frozenset()
        self.lost_main_text = False
        self._gap = max_blanks
        self._spared = exempt_positions
        self._open = [_Element()]
        self._open_counts = Counter[str]()
        self._pieces: list[str] = []
        self._blanks = self._plain_chars = 0
        self._after_break = False

    def read(self, html: str) -> _HTMLTextParser:
        self.feed(html)
        self.close()
        self._end_line(0)
        return self

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_line(0)
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            innermost = self._open[-1].tag
            if (innermost == "p" and tag in _BLOCK_TAGS) or (
                innermost == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self._close_innermost()
            element = self._element(tag, {name: value or "" for name, value in attrs})
            self._end_line(element.edge_blanks)
            self._open.append(
                element._replace(place=self.getpos(), first_line=len(self.lines))
            )
            self._open_counts[tag] += 1
            if tag == "h1" and not self.around_headline:
                self._note_headline()

    def _note_headline(self) -> None:
        """Record the positions of the enclosing elements if the current `h1` is the page's headline.

        The headline is the first `h1` inside declared main content or outside all boilerplate tags other than `form`.
        """
        in_main_text = any(map(self._open_counts.get, _CONTENT_TAG_PRIORITY))
        if in_main_text or not any(
            map(self._open_counts.get, _BOILERPLATE_TAGS - {"form"})
        ):
            self.around_headline = frozenset(
                element.place for element in self._open if element.tag != "aside"
            )
            self.lost_main_text = in_main_text and self._open[-1].is_stripped

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        if (
            parent.is_stripped
            or tag in _NON_TEXT_TAGS
            or (is_hidden and tag not in ("html", "body"))
        ):
            return _Element(tag, is_stripped=True)
        in_article = parent.standing == _CONTENT_TAG_PRIORITY["article"]
        priority = max(
            parent.standing,
            _CONTENT_TAG_PRIORITY.get(tag, 0),
            _CONTENT_TAG_PRIORITY.get(attributes.get("role"), 0),
        )
        is_exempt = (
            self.getpos() in self._spared
            or self._open_counts["pre"]
            or self._open_counts["code"]
        )
        is_boilerplate = not is_exempt and _is_boilerplate(
            tag, attributes, parent.standing > 0
        )
        blanks = (
            0
            if in_article
            else (
                self._gap
                if is_boilerplate or priority > parent.standing
                else int(tag in _CONTAINER_TAGS)
            )
        )
        is_link = not in_article and (
            parent.is_link or (tag == "a" and "href" in attributes)
        )
        return _Element(
            tag,
            is_boilerplate,
            is_link,
            priority,
            blanks if tag in _BLOCK_TAGS else None,
        )

    def handle_endtag(self, tag: str) -> None:
        if self._open_counts[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag == "p" and not self._open[-1].is_stripped:
            self._end_line(0)

    def _close_innermost(self) -> str:
        self._end_line(self._open[-1].edge_blanks)
        element = self._open.pop()
        self._open_counts[element.tag] -= 1
        if element.edge_blanks and len(self.lines) > element.first_line + 1:
            self._blanks = self._gap
            self.lines[element.first_line] = self.lines[element.first_line]._replace(
                blanks=self._gap
            )
        return element.tag

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_stripped:
            self._pieces.append(data)
            visible_chars = len(" ".join(data.split()))
            self._plain_chars += 0 if self._open[-1].is_link else visible_chars
            self._after_break &= not visible_chars

    def _end_line(self, blanks: int | None) -> None:
        """Flush the current block and add `blanks` blank lines after it. Do nothing if `blanks` is None."""
        if blanks is not None:
            if text := " ".join("".join(self._pieces).split()):
                is_headline = self._open_counts["h1"] > 0
                self.lines.append(
                    Line(
                        text,
                        self._blanks,
                        self._plain_chars,
                        self._open[-1].standing,
                        is_headline,
                    )
                )
                self._blanks = 0
            self._pieces, self._plain_chars, self._blanks = (
                [],
                0,
                min(self._blanks + blanks, self._gap),
            )


def text_lines(html: str, max_blanks: int) -> list[Line]:
    """Return a page's text lines, with at most `max_blanks` consecutive blank lines.

    Some sites wrap the whole page in a form, or in a container named after its sidebar. If this strips the declared
    main content or leaves no text, the page is reparsed with the headline's ancestors exempt from boilerplate removal.
    """
    # HTMLParser fails on unknown marked sections and overlong numeric references; rewrite them to match browsers.
    html = _LONG_CHAR_REF_PATTERN.sub(
        r"&#\1", html.replace("<![", "<!-[")
    ).removeprefix("\N{BYTE ORDER MARK}")
    page = _HTMLTextParser(max_blanks, frozenset()).read(html)
    if page.lost_main_text or (
        page.around_headline and not any(line.plain_chars for line in page.lines)
    ):
        page = _HTMLTextParser(max_blanks, page.around_headline).read(html)
    remaining_lines = (
        line._replace(blanks=0) if prev.is_headline else line
        for prev, line in pairwise(page.lines)
    )
    return [*page.lines[:1], *remaining_lines]
