"""Split HTML into text blocks, tolerating unclosed and unmatched tags."""

import re
from html import unescape
from typing import NamedTuple

# Page zones inferred from the markup: main content, boilerplate, or neither.
CONTENT = "content"
FURNITURE = "furniture"
UNMARKED = "unmarked"

# HTML tags, grouped by how they affect text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
_BLOCK_TAGS = (
    HEADINGS
    | _BOILERPLATE_TAGS
    | frozenset(
        """address article blockquote body caption center dd details div dl dt fieldset figcaption
    figure hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split()
    )
)

# Keywords that commonly identify page sections in classes, ids and ARIA roles.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer
    gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    recommended related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar""".split()
)
_CONTENT_NAMES = frozenset(
    """article article-body article-content articlebody entry-content main post-body post-content
    story-body""".split()
)
# Names with these prefixes describe the page, not the element: "has-sidebar", "tag-social".
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

_MAX_DEPTH = 256
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)
            (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?][^>]*>?
      | (?P<text>[^<]+|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")


class Block(NamedTuple):
    """A run of text between block-level tags.

    `path` holds the numeric ids of the enclosing elements, and `lineage` their tags and classes.
    `part` is the length of the path prefix that identifies the block's page section. That prefix
    ends at the block's landmark element or, if it has none, at its parent.
    """

    text: str
    link_density: float
    tag: str
    zone: str
    path: tuple[int, ...]
    lineage: tuple[str, ...]
    part: int

    def shared_depth(self, other: "Block") -> int:
        """Return the number of ancestors common to both blocks."""
        return len(set(self.path).intersection(other.path))


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    zone: str = UNMARKED
    path: tuple[int, ...] = ()
    lineage: tuple[str, ...] = ()
    landmark: int = 0
    shown: bool = True
    linked: bool = False


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


def _classify_zone(
    tag: str, attributes: dict[str, str], ancestors: list[_Element]
) -> str:
    parent_zone = ancestors[-1].zone
    names = " ".join(
        attributes.get(key, "") for key in ("class", "id", "itemprop", "role")
    ).split()
    if tag in ("body", "html"):
        return parent_zone
    if tag == "main" or attributes.get("role") == "main":
        return CONTENT
    if tag == "h1" and ancestors[-1].tag == "header" and ancestors[-2].zone == CONTENT:
        return CONTENT
    words = re.findall(
        "[a-z0-9]+", " ".join(n for n in names if not n.startswith(_MODIFIER_PREFIXES))
    )
    if tag in _BOILERPLATE_TAGS or not _BOILERPLATE_NAMES.isdisjoint(words):
        return FURNITURE
    if tag == "article" or not _CONTENT_NAMES.isdisjoint(names):
        # Some frameworks wrap the whole page in a form.
        wrapper = next(
            (element.tag for element in ancestors if element.zone == FURNITURE), "form"
        )
        return CONTENT if wrapper == "form" else FURNITURE
    return parent_zone


class _BlockParser:
    """Tracks the stack of open elements for one page and collects its text blocks."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._parts: list[str] = []
        self._link_length = 0
        self._after_break = False

    def text(self, raw: str) -> None:
        if self._open[-1].shown:
            text = (
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw)) if "&" in raw else raw
            )
            self._parts.append(text)
            self._after_break &= text.isspace()
            if self._open[-1].linked:
                self._link_length += len(" ".join(text.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            _, tag, zone, path, lineage, landmark, _, _ = self._open[-1]
            link_density = self._link_length / len(text)
            section_depth = landmark or max(len(path) - 1, 0)
            self.blocks.append(
                Block(text, link_density, tag, zone, path, lineage, section_depth)
            )
        self._parts, self._link_length = [], 0

    def line_break(self) -> None:
        """Treat a single `<br>` as whitespace, and two in a row as the end of the block."""
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True

    def start(self, tag: str, raw_attributes: str, element_id: int) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            if self._open[-1].block_tag == "p":
                self.end("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self._open[-1].tag,
            self._open[-1].block_tag,
        ):
            self.end(tag)
        if tag in _VOID_TAGS or (
            tag in _NON_TEXT_TAGS and raw_attributes.endswith("/")
        ):
            return
        if len(self._open) > _MAX_DEPTH:
            # As in browsers, deeper elements become siblings. Their text is kept.
            self._open.pop()

        attribute_pairs = _ATTRIBUTE.findall(raw_attributes.lower())
        attributes = {name: value.strip("\"'") for name, value in attribute_pairs}
        _, block_tag, zone, path, lineage, landmark, is_visible, in_link = self._open[
            -1
        ]
        if is_block:
            block_tag = tag
            zone = _classify_zone(tag, attributes, self._open)
            path = (*path, element_id)
            lineage = (*lineage, f"{tag}.{attributes.get('class', '')}")
            if zone == CONTENT and (tag == "article" or not landmark):
                landmark = len(path)
        is_visible = (
            is_visible and tag not in _NON_TEXT_TAGS and not _is_hidden(attributes)
        )
        in_link = in_link or (tag == "a" and "href" in attributes)
        self._open.append(
            _Element(tag, block_tag, zone, path, lineage, landmark, is_visible, in_link)
        )

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                if self._open[depth].path != self._open[-1].path:
                    self.end_block()
                del self._open[depth:]
                return


def split_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    for token_index, match in enumerate(_MARKUP.finditer(html)):
        _, closing, tag, attributes, text = match.groups("")
        tag = tag.lower()
        if text:
            parser.text(text)
        elif tag == "br":
            parser.line_break()
        elif closing:
            parser.end(tag)
        elif tag:
            parser.start(tag, attributes, token_index)
    parser.end_block()
    return parser.blocks
