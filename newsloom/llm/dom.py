"""Parse the block structure of an HTML page, tolerating malformed markup as a browser would."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# A node's label and its distinct child shapes. Siblings with the same shape are deduplicated.
Shape = tuple[str, tuple["Shape", ...]]

MAX_DEPTH = 100

# HTML elements grouped by structural role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary "
    "table td th tr ul".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    **dict.fromkeys(HEADINGS, HEADINGS | {"p"}),
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav noscript object select svg template".split()
)
_BOILERPLATE_WORDS = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|banner|breadcrumbs?|comments?"
    r"|complementary|consent|contentinfo|cookies?|footer|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo|related|share|sidebar|sponsor\w*|subscribe)(?![a-z])"
)

_MARKUP = re.compile(
    r"""<(?:(script|style|title|textarea|iframe)(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Node:
    """A block element. ``place`` is its pre-order index in the page's shape."""

    __slots__ = (
        "tag",
        "label",
        "parent",
        "is_furniture",
        "depth",
        "shapes",
        "size",
        "place",
    )

    def __init__(self, tag: str, label: str, parent: Node | None, is_boilerplate: bool):
        self.tag = tag
        self.label = label
        self.parent = parent
        self.is_furniture = is_boilerplate
        self.depth = parent.depth + 1 if parent else 0
        self.shapes: dict[Shape, int] = {}
        self.size, self.place = 1, 0

    def lineage(self) -> list[Node]:
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


@dataclass(slots=True)
class Block:
    """A run of text between two block boundaries."""

    node: Node
    text: str
    is_links: bool


class Page:
    """A parsed page: its ``title``, ``shape``, and ``nodes`` and text ``blocks`` in document order.

    Unclosed elements are closed with their parent and unmatched end tags are ignored. Elements
    nested deeper than ``MAX_DEPTH`` still separate blocks, but do not get their own nodes.
    """

    def __init__(self, html: str):
        self.title = ""
        self.nodes = [Node("html", "html", None, False)]
        self.blocks: list[Block] = []
        # One entry per open element: (tag, node that receives its text, is_hidden).
        self._stack = [("", self.nodes[0], False)]
        self._open = defaultdict(int)
        self._texts, self._link_chars = [], 0

        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for raw_tag, raw_text, slash, tag, attributes, text in zip(
            *[iter(parts[1:])] * 6
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or raw_text
            if text:
                self._add_text(text)
        self._end_block()
        while len(self._stack) > 1:
            self._pop()
        for node in self.nodes[1:]:
            node.place += node.parent.place
        self.shape: Shape = ("html", tuple(self.nodes[0].shapes))

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1][1].tag, ()):
                self._pop()
        if tag == "br":
            self._add_text(" ")
        is_empty = tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/"))
        if is_empty or tag in ("html", "head", "body"):
            return
        _, node, is_hidden = self._stack[-1]
        label, is_boilerplate = self._describe(tag, attributes)
        if is_block and node.depth < MAX_DEPTH:
            node = Node(tag, label, node, is_boilerplate)
            self.nodes.append(node)
        elif is_boilerplate:
            is_hidden = True
        self._stack.append((tag, node, is_hidden))
        self._open[tag] += 1

    def _describe(self, tag: str, attributes: str) -> tuple[str, bool]:
        """Return an element's label (tag plus first class without digits) and boilerplate flag."""
        if not attributes and tag != "header":
            return tag, tag in _BOILERPLATE_TAGS
        matches = _ATTRIBUTE.findall(attributes.lower())
        values = {name: value.strip("\"'") for name, value in matches}
        classes = values.get("class", "")
        names = f"{tag} {classes} {values.get('id', '')} {values.get('role', '')}"
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or "hidden" in values
            or "display:none" in values.get("style", "").replace(" ", "")
            or ("header" in names and not (self._open["article"] or self._open["main"]))
            or _BOILERPLATE_WORDS.search(names) is not None
        )
        first_class = re.sub(r"(?s)\d+|\s.*", "", classes.strip()) if classes else ""
        return f"{tag}.{first_class}" if first_class else tag, is_boilerplate

    def _end(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _pop(self) -> str:
        tag, node, _ = self._stack[-1]
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._stack.pop()
        self._open[tag] -= 1
        if node is not (parent := self._stack[-1][1]):
            node.place = parent.shapes.setdefault(
                (node.label, tuple(node.shapes)), parent.size
            )
            if node.place == parent.size:
                parent.size += node.size
        return tag

    def _add_text(self, text: str) -> None:
        if not self._stack[-1][2]:
            self._texts.append(unescape(text))
            if self._open["a"]:
                self._link_chars += len(self._texts[-1].strip())

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                is_link_dense = 3 * self._link_chars > 2 * len(text)
                self.blocks.append(Block(self._stack[-1][1], text, is_link_dense))
            self._texts, self._link_chars = [], 0
