"""Parse an HTML page into text blocks and the elements that contain them."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Container tags group other blocks. Block tags, which include containers, start a new text block.
CONTAINER_TAGS = frozenset(
    "article aside center div dl footer form header main menu nav ol section table td tr ul".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address blockquote body button caption dd details dialog dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hgroup legend li p pre summary tbody tfoot th thead""".split()
)
# Elements whose content is never rendered as page text.
NON_TEXT_TAGS = "script|style|title|noscript|template|textarea|select|iframe|svg|object|canvas|audio|video"
# Start tags that implicitly close an open element. In addition, any block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Python rejects integer strings with thousands of digits. Eight are enough to detect an out-of-range reference.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
        | (?P<unshown>{NON_TEXT_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unshown)\s*>|\Z)
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
        | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


@dataclass(slots=True)
class Element:
    """A subtree spanning the text blocks in ``[start, stop)``. ``digest`` is a hash of its tags and text."""

    tag: str
    attributes: str
    start: int
    stop: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)


class Outline:
    """A parsed page: its text ``blocks``, the link text length of each (``linked``), and its block ``elements``.

    Character references are decoded and whitespace is collapsed. Elements are in document order, and those without
    text are omitted. Malformed markup is handled roughly as in browsers: an end tag closes all open descendants,
    unmatched end tags are ignored, and the end of input closes the rest. Runs in linear time at any nesting depth.
    """

    def __init__(self, page: str):
        self.blocks: list[str] = []
        self.linked: list[int] = []
        self.elements: list[Element] = []
        self._open = [Element("", "", 0)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_characters = 0
        self._in_link = False
        position = 0
        for markup in _MARKUP.finditer(page):
            self._text(page[position : markup.start()])
            position = markup.end()
            if markup["tag"]:
                self._tag(
                    markup["tag"].lower(), markup["attributes"], bool(markup["end"])
                )
        self._text(page[position:])
        self._end_block()
        while len(self._open) > 1:
            self._close()
        self.elements = [
            element for element in self.elements if element.stop > element.start
        ]

    def _text(self, text: str) -> None:
        if text:
            self._pieces.append(
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self._in_link:
                self._link_characters += len(self._pieces[-1].strip())

    def _tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "a":
            self._in_link = not is_end_tag
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in BLOCK_TAGS and not is_end_tag:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._open.append(Element(tag, attributes, len(self.blocks)))
            self._open_tags[tag] += 1
            self.elements.append(self._open[-1])
        elif self._open_tags[tag]:
            self._end_block()
            self._in_link = False
            while self._close() != tag:
                pass

    def _end_block(self) -> None:
        if block := " ".join("".join(self._pieces).split()):
            self.blocks.append(block)
            self.linked.append(self._link_characters)
            self._open[-1].content.append(block)
        self._pieces, self._link_characters = [], 0

    def _close(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.stop = len(self.blocks)
        if element.content:
            element.digest = (
                xxhash.xxh3_64_intdigest(
                    "\n".join([element.tag, *element.content]).encode()
                )
                - 2**63
            )
            self._open[-1].content.append(str(element.digest))
        return element.tag
