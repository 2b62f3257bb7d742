"""Extract the visible text lines of an HTML page, skipping boilerplate identified by its markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Void tags have no content, block tags end a line, and sibling tags are implicitly closed by the next of their kind.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body br caption dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table td th tr ul".split()
)
_SIBLING_TAGS = set("dd dt li td th tr".split())

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form iframe menu nav noscript script select style svg template textarea title".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo related "
    "replies share sidebar social sponsor sponsored subscribe".split()
)
# A class such as "has-sidebar" or "tag-cookies" describes an element's content, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"\S*\b(?:category|has|no|tag|with)-\S+")
_LETTERS = re.compile("[a-z]+")

_PAGE, _MAIN, _ARTICLE = range(3)
_MENU_LINK_SHARE = 0.8


class PageLines(NamedTuple):
    lines: list[str]
    # Whether the markup identifies these lines as the article or main content.
    marked: bool


def extract_page_lines(html: str | None) -> PageLines:
    """Extract one line per block or line break, decoding character references and collapsing whitespace."""
    reader = _LineReader()
    # The parser fails on unknown marked sections, which browsers treat as comments.
    reader.feed((html or "").replace("<![", "<!-["))
    reader.close()
    best_region = max((region for region, _ in reader.lines), default=_PAGE)
    return PageLines(
        [text for region, text in reader.lines if region == best_region],
        best_region != _PAGE,
    )


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    region: int = _PAGE
    in_link: bool = False
    in_furniture: bool = False

    def child(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        region = self.region
        in_boilerplate = self.in_furniture or tag in _BOILERPLATE_TAGS
        if tag == "main" or attributes.get("role") == "main":
            region, in_boilerplate = max(region, _MAIN), False
        elif tag not in ("html", "body") and (attributes or tag == "header"):
            in_boilerplate |= _is_boilerplate(tag, attributes, region)
        block = tag if tag in _BLOCK_TAGS else self.block
        return _Element(
            tag,
            block,
            _ARTICLE if tag == "article" else region,
            self.in_link or tag == "a",
            in_boilerplate,
        )


def _is_boilerplate(tag: str, attributes: dict[str, str | None], region: int) -> bool:
    labels = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).lower()
    words = {tag, *_LETTERS.findall(_DESCRIPTIVE_CLASS.sub("", labels))}
    is_hidden = "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
    # Keep a header inside the article, since it contains the headline.
    return (
        is_hidden
        or bool(words & _BOILERPLATE_WORDS)
        or ("header" in words and region != _ARTICLE)
    )


class _LineReader(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[tuple[int, str]] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            parent_block = self._open[-1].block
            if (parent_block == "p" and tag != "br") or (
                parent_block == tag and tag in _SIBLING_TAGS
            ):
                self.handle_endtag(parent_block)
        if tag not in _VOID_TAGS:
            self._open.append(self._open[-1].child(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].in_furniture:
            self._pieces.append(data)
            if self._open[-1].in_link:
                self._linked += sum(map(str.isalnum, data))

    def close(self) -> None:
        super().close()
        self._end_line()

    def _end_line(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        region = self._open[-1].region
        is_menu = (
            region != _ARTICLE
            and self._linked
            and self._linked >= _MENU_LINK_SHARE * sum(map(str.isalnum, text))
        )
        if text and not is_menu:
            self.lines.append((region, text))
        self._pieces, self._linked = [], 0
