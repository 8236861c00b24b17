"""Parse an HTML page into a tree of block elements, with no depth limit.

Repeated siblings, such as an article's paragraphs, are collapsed into one node, so pages that share a template
have the same compact shape regardless of their length.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Container, Iterable
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import xxhash

# A tree's nodes in preorder, as (label, parent index) pairs. The root's parent index is -1.
# A label is a tag, optionally followed by `.name` and then optionally by one of the two markers below.
Shape = tuple[tuple[str, int], ...]

# The markup explicitly identifies the element as boilerplate, e.g. `<nav>` or `class="comment-list"`.
BOILERPLATE_MARKER = "!"
# The element's name merely contains a boilerplate keyword, e.g. `id="social-history"`.
HINT_MARKER = "?"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# When unnamed, these elements are distinguished only by position.
_LAYOUT_TAGS = frozenset("article div form table tr td".split())

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    HEADINGS
    | _LAYOUT_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        """address blockquote caption center dd details dl dt fieldset figcaption figure hgroup li main ol p pre
    section summary th ul""".split()
    )
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# The open elements that a start tag implicitly closes within the nearest list or table.
_CLOSED_BY = {
    tag: peers
    for peers in ({"li"}, {"dd", "dt"}, {"td", "th"}, {"tr"})
    for tag in peers
}
_SCOPE_TAGS = frozenset("dl menu ol table ul".split())
# Keywords in a class, id or role that indicate boilerplate rather than article content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
# Words that accompany boilerplate keywords in a name and describe only position or structure.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container entry form icons inline inner item
    items left link links list main outer page panel post posts primary reader right section signup site slot text
    thread top unit user wrap wrapper""".split()
)
# Class names with these prefixes describe an element's state or topic, not its role.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "without-", "tag-", "category-")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z]))[^>]*>?"
    r"|<(iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A block of text, with its node's preorder index and the number of characters inside links."""

    node: int
    text: str
    linked: int


class SubtreeRegistry:
    """Assigns an ID to each distinct subtree and stores its label, child subtree IDs and node count."""

    def __init__(self) -> None:
        self.labels: list[str] = []
        self.children: list[tuple[int, ...]] = []
        self.sizes: list[int] = []
        self._numbers: dict[tuple[str, tuple[int, ...]], int] = {}

    def of(self, label: str, children: Iterable[int]) -> int:
        children = tuple(children)
        subtree_id = self._numbers.setdefault((label, children), len(self.labels))
        if subtree_id == len(self.labels):
            self.labels.append(label)
            self.children.append(children)
            self.sizes.append(1 + sum(self.sizes[child] for child in children))
        return subtree_id

    def of_shape(self, shape: Shape) -> int:
        children_by_parent = [[] for _ in range(len(shape) + 1)]
        for index in reversed(range(len(shape))):
            label, parent = shape[index]
            children_by_parent[parent].append(
                self.of(label, reversed(children_by_parent[index]))
            )
        return children_by_parent[-1][0]

    def shape_of(self, subtree_id: int) -> Shape:
        nodes, stack = [], [(subtree_id, -1)]
        while stack:
            subtree_id, parent = stack.pop()
            stack += [
                (child, len(nodes)) for child in reversed(self.children[subtree_id])
            ]
            nodes.append((self.labels[subtree_id], parent))
        return tuple(nodes)


@dataclass(slots=True, eq=False, repr=False)
class _Node:
    label: str
    children: list[_Node] = field(default_factory=list)
    by_label: dict[str, _Node] = field(default_factory=dict)
    kind: int = 0
    number: int = 0


class _OpenElement(NamedTuple):
    """An open element, the node that receives its text, and whether that text is visible."""

    tag: str
    node: _Node
    seen: bool


class _TreeBuilder:
    def __init__(self) -> None:
        self.blocks: list[tuple[_Node, str, int]] = []
        self._nodes = [_Node("page")]
        self._stack = [_OpenElement("", self._nodes[0], True)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False

    def text(self, text: str) -> None:
        if self._stack[-1].seen:
            # Python rejects integers with thousands of digits. Truncate to eight, which is already out of range.
            self._parts.append(
                html.unescape(
                    _NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
                )
            )
            self._linked += len(self._parts[-1].strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in _IGNORED_TAGS and not attributes.endswith("/"):
            _, marker, is_hidden = _parse_attributes(attributes)
            # An element that continues a sentence is part of that sentence, even if it has a boilerplate name.
            is_boilerplate = (
                marker == BOILERPLATE_MARKER
                and self._stack[-1].tag != "p"
                and not any(map(str.strip, self._parts))
            )
            # Track inline elements only if they are hidden, or if their end tag would close a hidden one too early.
            if (
                tag in _HIDDEN_TAGS
                or is_boilerplate
                or is_hidden
                or tag == self._stack[-1].tag
            ):
                self._push(_OpenElement(tag, self._stack[-1].node, False))

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(HEADINGS if tag in HEADINGS else {tag}, within=())

    def end_block(self) -> None:
        if self._parts and self._stack[-1].seen:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    (self._stack[-1].node, text, min(self._linked, len(text)))
                )
                self._in_link = False
            self._parts, self._linked = [], 0

    def finish(self) -> Shape:
        """Collapse repeated siblings bottom-up, assign each node its index in the collapsed tree, and return the shape."""
        while not self._stack[-1].seen:
            self._pop()
        self.end_block()
        registry = SubtreeRegistry()
        for node in reversed(self._nodes):
            node.kind = registry.of(
                node.label,
                (
                    subtree_id
                    for subtree_id, _ in groupby(child.kind for child in node.children)
                ),
            )
        for node in self._nodes:
            index = node.number + 1
            for subtree_id, siblings in groupby(
                node.children, lambda child: child.kind
            ):
                for child in siblings:
                    child.number = index
                index += registry.sizes[subtree_id]
        return registry.shape_of(self._nodes[0].kind)

    def _start_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        if self._stack[-1].tag == "p" or self._stack[-1].tag in HEADINGS:
            self._pop()
        if tag in _CLOSED_BY:
            self._close(_CLOSED_BY[tag], within=_SCOPE_TAGS)
        name, marker, is_hidden = _parse_attributes(attributes)
        label = f"{tag}.{name}" if name else tag
        parent = self._stack[-1]
        is_positional = label in _LAYOUT_TAGS
        if not ("header" in label and self._open_tags["article"]):
            label += BOILERPLATE_MARKER if tag in _BOILERPLATE_TAGS else marker
        if is_positional or label not in parent.node.by_label:
            self._nodes.append(_Node(label))
            parent.node.children.append(self._nodes[-1])
            parent.node.by_label[label] = self._nodes[-1]
        self._push(
            _OpenElement(
                tag, parent.node.by_label[label], parent.seen and not is_hidden
            )
        )

    def _close(self, tags: Collection[str], within: Container[str]) -> None:
        """Close the innermost open element in `tags`, unless an element in `within` is above it on the stack."""
        if not any(map(self._open_tags.get, tags)):
            return
        innermost = next(
            element
            for element in reversed(self._stack)
            if element.tag in tags or element.tag in within
        )
        if innermost.tag in tags:
            while self._stack[-1] is not innermost:
                self._pop()
            self.end_block()
            self._pop()

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> None:
        self._open_tags[self._stack.pop().tag] -= 1


def parse(page: str) -> tuple[Shape, list[Block]]:
    """Parse HTML, even if malformed, and return its collapsed shape and visible text blocks in document order."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(page)
    builder.text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    shape = builder.finish()
    return shape, [
        Block(node.number, text, link_chars)
        for node, text, link_chars in builder.blocks
    ]


def _parse_attributes(attributes: str) -> tuple[str, str, bool]:
    """Return an element's name without numeric suffixes, its marker (if any), and whether it is hidden."""
    if not attributes:
        return "", "", False
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    roles = [name for name in names if not name.startswith(_MODIFIER_PREFIXES)]
    candidates = [
        words
        for role in roles
        if (words := set(re.findall("[a-z]+", role))) & _BOILERPLATE_WORDS
    ]
    marker = (
        BOILERPLATE_MARKER
        if any(words - _BOILERPLATE_WORDS <= _LAYOUT_WORDS for words in candidates)
        else HINT_MARKER * bool(candidates)
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return re.match("[a-z_-]*", " ".join(roles))[0], marker, is_hidden


def get_tag(label: str) -> str:
    return label.rstrip(BOILERPLATE_MARKER + HINT_MARKER).partition(".")[0]


def get_marker(label: str) -> str:
    return label[-1] if label[-1] in (BOILERPLATE_MARKER, HINT_MARKER) else ""


def short_hash(text: str) -> int:
    """Return a 63-bit hash, which fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace")) >> 1
