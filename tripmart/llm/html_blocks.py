"""Split an HTML page into text blocks annotated with markup features."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open siblings it implicitly closes, as their end tags are optional.
IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLICITLY_CLOSED_BY["tr"] = ("td", "th", "tr")

# Tags, and keywords in a class, id or role, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split()
)
# Keywords that mark a name as a layout modifier rather than boilerplate, as in "has-sidebar".
LAYOUT_NAMES = frozenset("category has no tag with without".split())

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Region(IntEnum):
    """Semantic page region, ordered by how strongly it indicates main content."""

    UNDECLARED = 0
    MAIN = 1
    ARTICLE = 2


class Block(NamedTuple):
    """Text between two block-level tags, with character references decoded and whitespace collapsed."""

    text: str
    link_density: float
    tag: str  # Tag of the innermost block-level element
    region: Region
    furniture_depth: (
        int  # Depth of the innermost boilerplate ancestor, or 0 if there is none
    )
    shared_depth: int  # Number of ancestors shared with the previous block


class _Element(NamedTuple):
    """An open element and the state inherited by the text inside it."""

    tag: str = ""
    depth: int = 1
    block_tag: str = ""
    unread: bool = False
    in_link: bool = False
    region: Region = Region.UNDECLARED
    furniture_depth: int = 0

    def child(self, tag: str, attributes: dict[str, str]) -> "_Element":
        is_main = "main" in (tag, attributes.get("role"))
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        boilerplate_depth = (
            self.depth + 1
            if _is_boilerplate(tag, attributes, self.region)
            else self.furniture_depth
        )
        is_hidden = "hidden" in attributes or bool(
            _INVISIBLE.search(attributes.get("style", ""))
        )
        return _Element(
            tag=tag,
            depth=self.depth + 1,
            block_tag=tag if tag in BLOCK_TAGS else self.block_tag,
            unread=self.unread or is_hidden or tag in SKIPPED_TAGS,
            in_link=self.in_link or (tag == "a" and "href" in attributes),
            region=(
                Region.ARTICLE
                if is_article
                else Region.MAIN if is_main else self.region
            ),
            furniture_depth=0 if is_main else boilerplate_depth,
        )


def split_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in document order, tolerating missing and unmatched end tags."""
    parser = _BlockParser()
    # Browsers treat "<![...>" as a comment, but the standard library parser raises on unknown keywords.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return _unmark_page_wrappers(parser.blocks)


def _unmark_page_wrappers(blocks: list[Block]) -> list[Block]:
    """Unmark page-wide wrappers, such as a form or "sidebar-layout", if they contain nested boilerplate."""
    common_depth = min((block.shared_depth for block in blocks[1:]), default=0)
    if all(block.furniture_depth <= common_depth for block in blocks):
        return blocks
    return [
        (
            block
            if block.furniture_depth > common_depth
            else block._replace(furniture_depth=0)
        )
        for block in blocks
    ]


def _is_boilerplate(tag: str, attributes: dict[str, str], region: Region) -> bool:
    if tag in ("html", "body"):
        return False
    matches = {tag} & BOILERPLATE_TAGS
    for name in " ".join(
        attributes.get(attribute, "") for attribute in ("class", "id", "role")
    ).split():
        parts = {part.lower() for part in _NAME_PARTS.findall(name)}
        if not parts & LAYOUT_NAMES:
            matches |= parts & BOILERPLATE_NAMES
    # Unlike the page header, an article's header contains its title, so it is not boilerplate.
    return bool(matches - {"header"} if region else matches)


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[str, _Element]] = []
        self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (unclosed_tag := self._open[-1].block_tag) in (
                "p",
                *IMPLICITLY_CLOSED_BY.get(tag, ()),
            ):
                self._close(unclosed_tag)
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._open.append(
                self._open[-1].child(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._runs.append((data, self._open[-1]))

    def end_block(self) -> None:
        """Flush the buffered text into a block, dropping inline boilerplate if there is other text."""
        runs, self._runs = self._runs, []
        if any(not element.furniture_depth and data.strip() for data, element in runs):
            runs = [
                (data, element) for data, element in runs if not element.furniture_depth
            ]
        if not (text := " ".join("".join(data for data, _ in runs).split())):
            return
        link_text = " ".join(
            " ".join(data for data, element in runs if element.in_link).split()
        )
        first_element = next(element for data, element in runs if data.strip())
        markup = (
            first_element.block_tag,
            first_element.region,
            first_element.furniture_depth,
            self._shared_depth,
        )
        self.blocks.append(Block(text, min(len(link_text) / len(text), 1.0), *markup))
        self._shared_depth = len(self._open)

    def _close(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while 0 <= target_count < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1
        self._shared_depth = min(self._shared_depth, len(self._open))
