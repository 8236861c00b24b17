"""Per-host extraction wrappers, which identify a page's template text and the slots that contain its article.

The *main slot* is the slot that typically contains the most non-template text. Boilerplate hints in the markup
down-weight the text inside a node, but the main slot and its ancestors are kept regardless of their markup.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from fundlake.llm.dom import (
    BOILERPLATE_MARKER,
    HEADINGS,
    HINT_MARKER,
    Block,
    Shape,
    get_marker,
    parse,
    short_hash,
    get_tag,
)
from fundlake.llm.tree_matching import assign_node_slots

# Layout elements. All other elements are treated as prose.
_CONTAINERS = frozenset("article center div form main section table td tr".split())
_LANDMARKS = frozenset("article h1 h2 main".split())

# A node contains the article if it exceeds _DOMINANT_SHARE of the non-template text,
# unless its sibling prose exceeds _PROSE_SHARE.
_DOMINANT_SHARE = 0.5
_PROSE_SHARE = 0.15

# A slot is treated as a menu if its link density exceeds this threshold.
_MENU_SHARE = 0.5

# Weight multiplier for text in a marked node, indexed by the number of signals that it still contains the article.
_CREDIT = (0.0, 0.02, 1.0)


@dataclass(slots=True, eq=False, repr=False)
class _PageNode:
    """A DOM node. `own` is the typical non-template text length of its slot; `weight` also includes descendants."""

    number: int
    parent: int
    tag: str
    mark: str
    own: float
    is_linked: bool
    children: list[_PageNode] = field(default_factory=list)
    landmarks: frozenset[str] = frozenset()
    weight: float = 0.0

    @property
    def is_doubtful(self) -> bool:
        """Whether this is a div whose name hints at boilerplate. Only its position can qualify it as content."""
        return self.mark == HINT_MARKER and self.tag == "div"

    def walk(self, into_doubtful: bool = True) -> Iterator[_PageNode]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += (
                child
                for child in reversed(node.children)
                if into_doubtful or not child.is_doubtful
            )


class Wrapper:
    """Article extractor loaded from `induce_wrappers` JSON. Without it, each page is scored on its own content."""

    def __init__(self, wrapper_json: str | None) -> None:
        spec = (
            json.loads(wrapper_json)
            if wrapper_json
            else {"pattern": "null", "slots": []}
        )
        self._pattern = parse_shape(spec["pattern"])
        self._usual = {
            slot["slot"]: (slot["size"], slot["linked"]) for slot in spec["slots"]
        }
        self._constants = {
            slot["slot"]: set(slot["constants"])
            for slot in spec["slots"]
            if slot["constants"]
        }
        self._slots: dict[Shape, list[int]] = {}

    def extract(self, html: str) -> str:
        """Return the non-template text blocks of the page's article, one per line."""
        shape, blocks = parse(html)
        if shape not in self._slots:
            self._slots[shape] = assign_node_slots(shape, self._pattern)
        slots = self._slots[shape]
        non_template_blocks = [
            block for block in blocks if not self._is_template(slots[block.node], block)
        ]
        text_stats = [[0, 0] for _ in slots]
        for block in non_template_blocks:
            text_stats[block.node][0] += len(block.text)
            text_stats[block.node][1] += block.linked
        nodes = _parts(
            shape,
            (
                self._usual.get(slot, node_stats)
                for slot, node_stats in zip(slots, text_stats)
            ),
        )
        _unblock_main_slot_ancestors(nodes)
        for node in nodes:
            node.children = [
                child for child in node.children if child.mark != BOILERPLATE_MARKER
            ]
        _compute_weights(nodes)
        content_indices = _select_content_nodes(nodes)
        return "\n".join(
            block.text for block in non_template_blocks if block.node in content_indices
        )

    def _is_template(self, slot: int, block: Block) -> bool:
        return (
            slot in self._constants and short_hash(block.text) in self._constants[slot]
        )


def parse_shape(shape_json: str) -> Shape | None:
    return (shape := json.loads(shape_json)) and tuple(map(tuple, shape))


def _parts(shape: Shape, text_stats: Iterable[tuple[float, float]]) -> list[_PageNode]:
    nodes = []
    for (label, parent), (text_length, link_length) in zip(shape, text_stats):
        tag = get_tag(label)
        is_linked = link_length > _MENU_SHARE * text_length and tag not in ("h1", "p")
        nodes.append(
            _PageNode(
                len(nodes),
                parent,
                tag,
                get_marker(label),
                0 if is_linked else text_length - link_length,
                is_linked,
            )
        )
        if parent >= 0:
            nodes[parent].children.append(nodes[-1])
    _compute_weights(nodes)
    return nodes


def _compute_weights(nodes: list[_PageNode]) -> None:
    for node in reversed(nodes):
        is_landmark = node.tag in _LANDMARKS and (
            node.tag != "h2" or node.own or node.is_linked
        )
        node.weight, node.landmarks = node.own, frozenset(
            [node.tag] if is_landmark else ()
        )
        for child in node.children:
            node.weight += 0 if child.is_doubtful else child.weight
            node.landmarks |= child.landmarks


def _unblock_main_slot_ancestors(nodes: list[_PageNode]) -> None:
    """Clear the markers on the main slot and its ancestors.

    Some sites wrap the whole page in a form, or in an element named after the adjacent sidebar.
    """
    multipliers = [1.0]
    for node in nodes[1:]:
        num_signals = (
            2
            if node.landmarks & {"h1", "main"}
            else ("h2" in node.landmarks) + (node.mark == HINT_MARKER)
        )
        multipliers.append(
            multipliers[node.parent]
            * (_CREDIT[num_signals * (node.tag in _CONTAINERS)] if node.mark else 1)
        )
    score, index = max(
        (node.own * multiplier, node.number)
        for node, multiplier in zip(nodes, multipliers)
    )
    while score and index >= 0:
        nodes[index].mark, index = "", nodes[index].parent


def _select_content_nodes(nodes: list[_PageNode]) -> set[int]:
    """Return the indices of the article's nodes, plus the preceding title if the article has none."""
    roots = _find_article_nodes(nodes[0])
    article_nodes = [
        node
        for root in roots
        for node in root.walk(into_doubtful=root.tag == "article")
    ]
    if roots[0].tag != "article":
        text_indices = [node.number for node in article_nodes if node.own] or [0]
        ambiguous_divs = [
            child
            for node in article_nodes
            for child in node.children
            if child.is_doubtful
        ]
        article_nodes += [
            node
            for div in ambiguous_divs
            if text_indices[0] < div.number < text_indices[-1]
            for node in div.walk()
        ]
    # Keep a linked heading only if it accompanies prose. Otherwise it is an item in a list of teasers.
    article_nodes = [
        node
        for node in article_nodes
        if not node.is_linked or node.tag in HEADINGS and nodes[node.parent].weight
    ]
    if not any(node.tag == "h1" for node in article_nodes):
        start = min((node.number for node in article_nodes), default=0)
        article_nodes += [
            node
            for node in nodes[0].walk()
            if node.tag == "h1" and node.own and node.number < start
        ][-1:]
    return {node.number for node in article_nodes}


def _find_article_nodes(node: _PageNode) -> list[_PageNode]:
    """Descend to the container whose semantic tags mark the article, or else that has most of the non-template text.

    Sibling sections are selected together.
    """
    while node.tag != "article":
        containers = [
            child
            for child in node.children
            if child.tag in _CONTAINERS and child.weight and not child.is_doubtful
        ]
        semantic_containers = [
            child
            for child in containers
            if "main" in child.landmarks or child.landmarks >= {"article", "h1"}
        ]
        if not (
            candidates := semantic_containers
            or [
                child
                for child in containers
                if child.children or child.tag == "article"
            ]
        ):
            break
        best_candidate = max(candidates, key=lambda child: child.weight)
        if not semantic_containers:
            selected = [
                child
                for child in containers
                if child is best_candidate
                or child.tag == best_candidate.tag == "section"
            ]
            prose_weight = node.weight - sum(child.weight for child in containers)
            if (
                sum(child.weight for child in selected) <= _DOMINANT_SHARE * node.weight
                or prose_weight > _PROSE_SHARE * node.weight
            ):
                break
            if len(selected) > 1:
                return selected
        node = best_candidate
    return [node]
