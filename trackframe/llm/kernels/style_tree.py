"""Map a page's elements and text blocks to keys in its host's site style tree.

Pages are aligned in two ways. Elements are aligned by position: the key is a hash of the parent key, the label and the
position among siblings with that label. Text blocks are aligned by content: the key is a hash of the text and its tag
path, so it stays the same when siblings are added or removed.
"""

import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from xxhash import xxh3_64_intdigest

from trackframe.llm.kernels.markup import (
    FURNITURE,
    HEADINGS,
    HINTED,
    IN_ARTICLE,
    ContainerNode,
    PageParser,
    TextBlock,
)

# Thresholds for classifying a container as a menu: link count, and fraction of its text inside links.
MENU_LINKS, MENU_LINK_SHARE = 3, 0.75

# Block kinds. Headings use their level; ITEM covers list items, table cells, quotes and code.
PARAGRAPH = len(HEADINGS) + 1
ITEM = len(HEADINGS) + 2

# The heading that starts a comment section, and the link text that ends a single comment.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ (?:responses?|replies)|(?:\w+ )?comments?)[\W\d]*", re.IGNORECASE
)
_REPLY_LINK = "reply"

_TAG_KINDS = {
    tag: level for level, tag in enumerate(HEADINGS, start=1)
} | dict.fromkeys(
    "li dt dd th td caption figcaption summary blockquote pre".split(), ITEM
)


class Node(NamedTuple):
    """A container element. ``style`` hashes its child layout; ``record`` flags repeated siblings with the same label."""

    key: int
    style: int
    parent: int
    weight: float
    marked: int
    plain: bool
    record: bool


class Block(NamedTuple):
    """A text block within a node. ``prose`` is its character count excluding headings and links."""

    key: int
    node: int
    kind: int
    chars: int
    prose: int


NODE_TYPE = pa.struct(
    zip(
        Node._fields,
        [*2 * [pa.int64()], pa.int32(), pa.float64(), pa.int32(), *2 * [pa.bool_()]],
    )
)
BLOCK_TYPE = pa.struct(zip(Block._fields, [pa.int64(), *4 * [pa.int32()]]))


def outline(pages: pa.Array) -> list[pa.Array]:
    """Parse each page (a host line followed by HTML) into a digest, nodes, blocks and newline-separated block text."""
    parser, rows = PageParser(), []
    for page in pages.to_pylist():
        host, _, html = page.partition("\n")
        containers, text_blocks = parser.read(html)
        nodes, blocks = _nodes(containers, text_blocks, _hash(host)), _blocks(
            containers, text_blocks, _hash(host)
        )
        digest = _hash(repr([item.key for item in (*nodes, *blocks)]))
        rows.append(
            (digest, nodes, blocks, "\n".join(block.text for block in text_blocks))
        )
    types = [pa.int64(), pa.list_(NODE_TYPE), pa.list_(BLOCK_TYPE), pa.large_string()]
    return [pa.array(values, dtype) for values, dtype in zip(zip(*rows), types)]


def _nodes(
    containers: list[ContainerNode], text_blocks: list[TextBlock], root_key: int
) -> list[Node]:
    totals = Counter((container.parent, container.label) for container in containers)
    seen = Counter()
    nodes = []
    comment_indices = _find_comment_branches(text_blocks)
    for index, (container, is_menu) in enumerate(
        zip(containers, _flag_menus(containers, text_blocks))
    ):
        seen[group := (container.parent, container.label)] += 1
        key = _hash(
            f"{container.label} {seen[group]}/{totals[group]}",
            nodes[container.parent].key if nodes else root_key,
        )
        weight = FURNITURE if index in comment_indices else container.weight
        if is_menu:
            # Inside an article or paragraph, a list of links may be references rather than navigation.
            weight = min(
                weight,
                (
                    HINTED
                    if container.marked == IN_ARTICLE or container.tag == "p"
                    else FURNITURE
                ),
            )
        is_record = (
            totals[group] > 1
            and container.label != container.tag
            and container.tag != "p"
        )
        style = _hash(" ".join(container.style))
        nodes.append(
            Node(
                key,
                style,
                container.parent,
                weight,
                container.marked,
                container.plain and not is_menu,
                is_record,
            )
        )
    return nodes


def _blocks(
    containers: list[ContainerNode], text_blocks: list[TextBlock], root_key: int
) -> list[Block]:
    path_hashes, blocks = [root_key], []
    for container in containers[1:]:
        path_hashes.append(_hash(container.tag, path_hashes[container.parent]))
    for node_index, tag, link_chars, text in text_blocks:
        kind = _TAG_KINDS.get(tag, PARAGRAPH)
        prose_chars = max(len(text) - link_chars, 0) if kind >= PARAGRAPH else 0
        blocks.append(
            Block(
                _hash(f"<{tag}>{text}", path_hashes[node_index]),
                node_index,
                kind,
                len(text),
                prose_chars,
            )
        )
    return blocks


def _find_comment_branches(text_blocks: list[TextBlock]) -> set[int]:
    """Return the indices of containers that start with a comments heading or end with a reply link."""
    first_blocks, last_blocks = (
        {block.branch: block for block in ordered}.values()
        for ordered in (reversed(text_blocks), text_blocks)
    )
    with_heading = {
        block.branch
        for block in first_blocks
        if block.tag in HEADINGS[1:] and _COMMENTS_HEADING.fullmatch(block.text)
    }
    return with_heading | {
        block.branch
        for block in last_blocks
        if block.link_chars and block.text.lower() == _REPLY_LINK
    }


def _flag_menus(
    containers: list[ContainerNode], text_blocks: list[TextBlock]
) -> list[bool]:
    link_counts = [container.links for container in containers]
    excess_link_chars = [0.0] * len(containers)
    for block in text_blocks:
        excess_link_chars[block.branch] += block.link_chars - MENU_LINK_SHARE * len(
            block.text
        )
    for index in range(len(containers) - 1, 0, -1):
        # Leave menus out of the roll-up, so a parent is not flagged just for containing one.
        if link_counts[index] < MENU_LINKS or excess_link_chars[index] <= 0:
            link_counts[containers[index].parent] += link_counts[index]
            excess_link_chars[containers[index].parent] += excess_link_chars[index]
    return [
        False,
        *(
            count >= MENU_LINKS and excess > 0
            for count, excess in zip(link_counts[1:], excess_link_chars[1:])
        ),
    ]


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
