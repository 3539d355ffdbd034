"""Parse possibly malformed HTML into text blocks and their root-to-leaf tag paths."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import pairwise
from typing import NamedTuple

from tideweir.llm.page_roles import (
    BLOCK_TAGS,
    CELL_TAGS,
    FURNITURE,
    HEADER,
    HEADINGS,
    PROSE_TAGS,
    WRAPPER,
    classify_element,
)

# List elements, elements with no visible text, and void elements (which have no end tag).
_LIST_TAGS = frozenset({"ul", "ol"})
_INVISIBLE_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video button select textarea label".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the elements it implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": CELL_TAGS,
    "th": CELL_TAGS,
    "tr": CELL_TAGS | {"tr"},
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_PUNCTUATION = ".,;:!?。，、；：！？،؟।"
_LINK_DENSITY_THRESHOLD = 0.8


@dataclass
class TagPath:
    """A tag path, stored as its last segment and parent path index, with statistics for its direct text blocks."""

    parent: int
    tag: str
    role: str = WRAPPER
    has_headline: bool = False
    characters: int = 0
    """Character count, excluding alphanumeric characters inside links."""
    punctuation: int = 0
    containers: int = 0
    link_share: float = 0.0
    """Fraction of alphanumeric characters inside links. Table cells use their whole rows; headings are skipped."""


class _Node(NamedTuple):
    parent: int
    tag: str
    names: str
    container: int


class _Block(NamedTuple):
    node: int
    text: str
    linked: int


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the state inherited by the text inside it."""

    tag: str
    node: int
    is_unseen: bool
    is_link: bool


def parse_page(html: str) -> tuple[list[TagPath], list[tuple[int, str]]]:
    """Return a page's tag paths, parents first, and its visible blocks as (path index, text) in document order.

    Inline elements are excluded from paths. Wrappers get separate paths if their names differ or if only one
    contains the headline. Lists with high link density are also kept separate from other lists.
    """
    parser = _PageParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    parser.end_block()

    nodes = parser.nodes
    blocks_by_container = _group_blocks(
        parser.blocks, lambda block: parser.nodes[block.node].container
    )
    roles = [
        classify_element(
            node.tag,
            node.names,
            _container_title(nodes, blocks_by_container.get(node_id)),
        )
        for node_id, node in enumerate(nodes)
    ]
    headline_lineage = set(
        lineage(nodes, _find_headline(nodes, roles, blocks_by_container))
    )
    blocks_by_parent = _group_blocks(
        parser.blocks, lambda block: nodes[block.node].parent
    )
    link_lists = {
        node_id
        for node_id in blocks_by_parent
        if nodes[node_id].tag in _LIST_TAGS
        and _link_density(blocks_by_parent[node_id]) >= _LINK_DENSITY_THRESHOLD
    }
    # Treat link lists that follow a heading or colon, or belong directly to an article, as references, not navigation.
    nodes_with_lead_in = {
        nodes[block.node].parent
        for previous, block in pairwise(parser.blocks)
        if _is_lead_in(nodes, previous)
    }
    reference_lists = {
        node_id
        for node_id in link_lists
        if node_id in nodes_with_lead_in
        or nodes[nodes[node_id].container].tag == "article"
    }

    paths = [TagPath(0, "")]
    node_to_path = [0]
    key_to_path = {}
    for node_id, (parent, tag, names, _) in enumerate(nodes[1:], 1):
        segment = (
            node_to_path[parent],
            tag,
            roles[node_id],
            node_id in headline_lineage,
        )
        discriminator = (
            (node_id in link_lists, node_id in reference_lists)
            if tag in PROSE_TAGS or tag == "section"
            else names
        )
        node_to_path.append(
            key_to_path.setdefault((*segment, discriminator), len(paths))
        )
        if node_to_path[-1] == len(paths):
            paths.append(TagPath(*segment))
    for path_id, blocks in _group_blocks(
        parser.blocks, lambda block: node_to_path[block.node]
    ).items():
        path, parents = paths[path_id], {nodes[block.node].parent for block in blocks}
        path.characters = sum(len(block.text) - block.linked for block in blocks)
        path.punctuation = sum(
            block.text.count(mark) for block in blocks for mark in _PUNCTUATION
        )
        path.containers = len({nodes[block.node].container for block in blocks})
        if path.tag not in HEADINGS and parents.isdisjoint(reference_lists):
            density_blocks = (
                [cell for row in parents for cell in blocks_by_parent[row]]
                if path.tag in CELL_TAGS
                else blocks
            )
            path.link_share = _link_density(density_blocks)
    return paths, [(node_to_path[block.node], block.text) for block in parser.blocks]


def lineage(tree: Sequence[TagPath | _Node], index: int) -> Iterator[int]:
    """Yield ``index`` and the indices of its ancestors, excluding the root."""
    while index:
        yield index
        index = tree[index].parent


def _group_blocks(
    blocks: Sequence[_Block], key: Callable[[_Block], int]
) -> dict[int, list[_Block]]:
    groups = {}
    for block in blocks:
        groups.setdefault(key(block), []).append(block)
    return groups


def _container_title(nodes: Sequence[_Node], blocks: Sequence[_Block] | None) -> str:
    """Return a container's leading heading, or an empty string if there is none or its last block is a heading."""
    has_title = (
        blocks
        and nodes[blocks[0].node].tag in HEADINGS
        and nodes[blocks[-1].node].tag not in HEADINGS
    )
    return blocks[0].text if has_title else ""


def _find_headline(
    nodes: Sequence[_Node],
    roles: Sequence[str],
    blocks_by_container: Mapping[int, Sequence[_Block]],
) -> int:
    """Return the node index of the article's headline, or the root if there is none.

    The longest ``h1`` is preferred, unless it is in the page header or boilerplate, where it may be the site name.
    In that case, a lower-level heading takes priority: the one that starts the container with the most text.
    """
    in_article, in_boilerplate = [False], [False]
    for node, role in zip(nodes[1:], roles[1:], strict=True):
        in_article.append(in_article[node.parent] or node.tag in ("article", "main"))
        in_boilerplate.append(
            in_boilerplate[node.parent]
            or role == FURNITURE
            or (role == HEADER and not in_article[-1])
        )
    candidates = [(0, 0, 0)]
    for blocks in blocks_by_container.values():
        h1_blocks = [block for block in blocks if nodes[block.node].tag == "h1"]
        candidates += [
            (
                1 if in_boilerplate[block.node] else 3,
                len(block.text) - block.linked,
                block.node,
            )
            for block in h1_blocks
        ]
        if _container_title(nodes, blocks) and not in_boilerplate[blocks[0].node]:
            candidates.append(
                (2, sum(len(block.text) for block in blocks), blocks[0].node)
            )
    return max(candidates)[2]


def _is_lead_in(nodes: Sequence[_Node], block: _Block) -> bool:
    return nodes[block.node].tag in HEADINGS - {"h1"} or block.text.endswith(":")


def _link_density(blocks: Sequence[_Block]) -> float:
    link_chars = sum(block.linked for block in blocks)
    return link_chars and link_chars / sum(
        _count_alphanumeric(block.text) for block in blocks
    )


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [_Node(0, "", "", 0)]
        self.blocks: list[_Block] = []
        self._open = [_OpenElement("", 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder = self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].is_unseen:
                self.end_block()
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag in BLOCK_TAGS:
            self._end_implied(tag)
        _, node_id, is_hidden, is_link = self._open[-1]
        if tag in BLOCK_TAGS:
            if not is_hidden:
                self.end_block()
            container = (
                self.nodes[node_id].container
                if tag in PROSE_TAGS and tag != "li"
                else len(self.nodes)
            )
            self.nodes.append(
                _Node(node_id, tag, _element_names(tag, attributes), container)
            )
            node_id = len(self.nodes) - 1
        is_hidden = is_hidden or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        self._open.append(
            _OpenElement(
                tag,
                node_id,
                is_hidden,
                is_link or (tag == "a" and "href" in attributes),
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close open elements up to the matching tag. Ignore an inline end tag that would cross a block boundary."""
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.tag in BLOCK_TAGS:
                if tag not in BLOCK_TAGS and tag not in _INVISIBLE_TAGS:
                    return
                if not element.is_unseen:
                    self.end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._pieces.append(data)
            self._holder = element.node
            if element.is_link:
                self._linked += _count_alphanumeric(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat marked sections as comments: HTML has none, and some Python versions raise on malformed ones."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self.blocks.append(_Block(self._holder, text, self._linked))
        self._pieces, self._linked = [], 0

    def _end_implied(self, tag: str) -> None:
        if self._open[-1].is_unseen and self._open[-1].tag not in BLOCK_TAGS:
            return
        while (
            block_tag := self.nodes[self._open[-1].node].tag
        ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(block_tag)


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))


def _element_names(tag: str, attributes: Mapping[str, str]) -> str:
    """Return the element's class, id and role as a space-separated string.

    Heading ids are ignored because they only repeat the heading text. Trailing digits are stripped
    from other ids because they only number siblings.
    """
    element_id = (
        "" if tag in HEADINGS else attributes.get("id", "").rstrip(string.digits)
    )
    return " ".join(
        [attributes.get("class", ""), element_id, attributes.get("role", "")]
    )


def _is_hidden(attributes: Mapping[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )
