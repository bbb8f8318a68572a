"""Prune low-importance subtrees from a page using node statistics from the site style tree."""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import compress, islice
from typing import NamedTuple

import pyarrow as pa

from trackframe.llm.kernels.markup import FURNITURE, UNMARKED
from trackframe.llm.kernels.style_tree import PARAGRAPH, Block, Node

# Weights for content outside the inferred article (the subtree with the title and most of the novel text), and for
# content outside an article declared in the markup.
BESIDE_ARTICLE, OUTSIDE_ARTICLE = 0.6, 0.2

# Each additional style of a node shifts this fraction of the remaining weight from content to presentation.
STYLE_WEIGHT = 0.1

# Minimum number of pages a node must appear on before its statistics can override the markup.
MIN_PAGES = 3

# A line is template text if it appears on this fraction of its node's pages, with one added to the denominator.
TEMPLATE_SHARE = 0.8

_LOWEST_TITLE_LEVEL = 2
_COPYRIGHT_MARKERS = ("©", "copyright", "rights reserved")
_ROW_BATCH_SIZE = 64


class NodeStats(NamedTuple):
    """Statistics for a node or text in the style tree. Only the page count ``seen`` applies to texts."""

    seen: int
    n_styles: int
    presentation: float
    content: float
    new_chars: float


def prune_pages(pages: pa.Table, tree: pa.Table, min_importance: float) -> pa.Array:
    """Return the retained ``lines`` of each page. ``tree`` holds statistics for their nodes and repeated texts."""
    stats = dict(
        zip(
            tree["key"].to_pylist(),
            map(NodeStats, *(tree[name].to_pylist() for name in NodeStats._fields)),
        )
    )
    texts = [
        "\n".join(
            _Page(nodes, blocks, stats, min_importance).pruned(
                lines.as_py().split("\n")
            )
        )
        for batch in pages.to_batches(_ROW_BATCH_SIZE)
        for nodes, blocks, lines in zip(
            _iter_lists(batch["nodes"], Node),
            _iter_lists(batch["blocks"], Block),
            batch["lines"],
        )
    ]
    return pa.array(texts, pages["lines"].type)


def _iter_lists(lists: pa.ListArray, item_type: type) -> Iterator[list]:
    items = map(
        item_type,
        *(
            field.to_numpy(zero_copy_only=False).tolist()
            for field in lists.flatten().flatten()
        )
    )
    return (list(islice(items, size)) for size in lists.value_lengths().to_pylist())


class _Page:
    """Scores a page's content relative to its main node, the node with the most novel text across the host's pages.

    Markup only weights these statistics. It cannot remove the main node or any of its ancestors.
    """

    def __init__(
        self,
        nodes: list[Node],
        blocks: list[Block],
        tree: Mapping[int, NodeStats],
        share: float,
    ) -> None:
        self._nodes = nodes
        self._blocks = blocks
        self._share = share
        self._figures = [tree[node.key] for node in nodes]
        self._new = [stats.new_chars * stats.content**2 for stats in self._figures]
        self._repeats = [
            tree[block.key].seen if block.key in tree else 1 for block in blocks
        ]
        # One minus the text's entropy over the host's pages. Add-one smoothing keeps two or three pages inconclusive.
        self._rarity = [
            1 - math.log(n_pages, self._figures[0].seen + 1)
            for n_pages in self._repeats
        ]
        self._importance = [
            (rarity + self._figures[block.node].content) / 2
            for rarity, block in zip(self._rarity, blocks)
        ]

        headings = self._own_headings()
        priors = self._priors(headings)
        self._title = next(
            (idx for idx in headings if self._may_be_title(blocks[idx], priors)), None
        )
        scores = self._claims(priors)
        self._main = scores.index(max(scores))
        self._spine = set(self._upwards(self._main))
        self._inside = self._article(self._summed(enumerate(scores)))
        self._weights = self._final_weights()

    def pruned(self, lines: list[str]) -> Iterable[str]:
        """Return the lines that meet the importance threshold or belong to an important subtree of the article."""
        threshold = self._share * self._of_main(self._importance)
        is_template = self._template()
        keep_node, keep_text = self._branches(threshold)
        keep_line = [
            keep_node[block.node]
            and (
                keep_text[block.node]
                or importance * self._weights[block.node] >= threshold
            )
            for block, importance in zip(self._blocks, self._importance)
        ]
        if self._title is not None:
            keep_line[self._title] = True
        content_indices = [
            idx for idx, keep in enumerate(keep_line) if keep and not is_template[idx]
        ]
        for idx in compress(range(len(keep_line)), is_template):
            keep_line[idx] &= bool(content_indices) and self._belongs(
                idx, content_indices, lines[idx]
            )
        return compress(lines, keep_line)

    def _own_headings(self) -> list[int]:
        """Return the indices of page-specific, title-level headings, sorted by level and then position."""
        threshold = self._share * max(self._rarity, default=0)
        headings = sorted(
            (block.kind, i)
            for i, block in enumerate(self._blocks)
            if block.kind <= _LOWEST_TITLE_LEVEL
        )
        return [i for _, i in headings if self._rarity[i] >= threshold]

    def _priors(self, headings: list[int]) -> list[float]:
        """Return each node's product of weights from the root, or 0 for boilerplate seen on too few pages to override.

        A subtree with a top heading and most of the novel text is treated as an article wrapper, whatever its markup.
        """
        novelty = self._summed(enumerate(self._new))
        has_majority = [2 * total > novelty[0] for total in novelty]
        relaxed_priors = self._multiplied(has_majority)
        candidates = [
            self._blocks[idx]
            for idx in headings
            if relaxed_priors[self._blocks[idx].node] > FURNITURE
        ]
        title_counts = self._summed(
            (block.node, block.kind == candidates[0].kind) for block in candidates
        )
        priors = self._multiplied(
            [
                majority and n_titles > 0
                for majority, n_titles in zip(has_majority, title_counts)
            ]
        )
        return [
            prior * (prior > FURNITURE or stats.seen >= MIN_PAGES)
            for prior, stats in zip(priors, self._figures)
        ]

    def _multiplied(self, exempt: list[bool]) -> list[float]:
        products = [1.0]
        for node, is_exempt in zip(self._nodes[1:], exempt[1:]):
            products.append(products[node.parent] * (1 if is_exempt else node.weight))
        return products

    @staticmethod
    def _may_be_title(heading: Block, priors: list[float]) -> bool:
        return priors[heading.node] > (0 if heading.kind == 1 else FURNITURE)

    def _claims(self, priors: list[float]) -> list[float]:
        """Score main node candidates. Outside the title's marked article, nodes are penalised and boilerplate is 0."""
        if self._title is None:
            is_content = (
                prior > FURNITURE and novelty > 0
                for prior, novelty in zip(priors, self._new)
            )
            mark_level = max(
                (node.marked for node in compress(self._nodes, is_content)),
                default=UNMARKED,
            )
        else:
            mark_level = self._nodes[self._blocks[self._title].node].marked
        return [
            novelty
            * prior
            * (OUTSIDE_ARTICLE * (prior > FURNITURE) if node.marked < mark_level else 1)
            for node, novelty, prior in zip(self._nodes, self._new, priors)
        ]

    def _article(self, scores: list[float]) -> list[bool]:
        """Return a mask of the smallest subtree with the main node, the title and at least half the total score."""
        title_path = (
            self._spine
            if self._title is None
            else set(self._upwards(self._blocks[self._title].node))
        )
        root = next(
            node
            for node in self._upwards(self._main)
            if node in title_path and 2 * scores[node] >= scores[0]
        )
        in_article = [root == 0]
        for idx, node in enumerate(self._nodes[1:], start=1):
            in_article.append(idx == root or in_article[node.parent])
        return in_article

    def _final_weights(self) -> list[float]:
        """Combine position and markup weights. Markup applies from where a subtree leaves the path to the main node.

        Entropy cannot distinguish reader comments from the article, so they are detected as records without headings
        in a container outside it.
        """
        n_headings = self._summed(
            (block.node, block.kind < PARAGRAPH) for block in self._blocks
        )
        weights = []
        for idx, (node, in_article) in enumerate(zip(self._nodes, self._inside)):
            is_comment = node.record and not (
                in_article or n_headings[idx] or node.parent in self._spine
            )
            weights.append(
                1
                if idx in self._spine
                else weights[node.parent] * (FURNITURE if is_comment else node.weight)
            )
        return [
            weight * position_weight
            for weight, position_weight in zip(weights, self._place_weights())
        ]

    def _place_weights(self) -> Iterator[float]:
        """Yield each node's weight based on its position relative to the article.

        Outside nodes are penalised further if they precede the main title or vary less than the main node does.
        """
        title = None if self._title is None else self._blocks[self._title]
        root = self._inside.index(True)
        mark_level = self._nodes[self._main].marked
        main_content = self._figures[self._main].content
        for idx, (node, stats) in enumerate(zip(self._nodes, self._figures)):
            if self._inside[idx]:
                yield (
                    1
                    if node.marked or not mark_level or title and idx == title.node
                    else OUTSIDE_ARTICLE
                )
            elif (
                node.marked < mark_level
                or title
                and title.kind == 1
                and idx < root
                and idx not in self._spine
            ):
                yield OUTSIDE_ARTICLE
            else:
                yield BESIDE_ARTICLE * (
                    stats.content / main_content if stats.content < main_content else 1
                )

    def _branches(self, threshold: float) -> tuple[list[bool], list[bool]]:
        """Return masks of the nodes to keep, and of the article nodes whose text bypasses the per-line threshold."""
        keep_node, keep_text = [], []
        for idx, (node, importance) in enumerate(
            zip(self._nodes, self._composite_importance())
        ):
            in_article = self._inside[idx]
            important = importance * self._weights[idx] >= threshold
            keep_node.append(
                idx in self._spine or in_article or important and keep_node[node.parent]
            )
            keep_text.append(
                idx == self._main
                or in_article
                and (important or node.plain and keep_text[node.parent])
            )
        return keep_node, keep_text

    def _composite_importance(self) -> list[float]:
        """Compute each subtree's mean text importance bottom-up, boosted by its presentation importance."""
        chars, weighted_chars, composite = ([0.0] * len(self._nodes) for _ in range(3))
        for block, importance in zip(self._blocks, self._importance):
            chars[block.node] += block.chars
            weighted_chars[block.node] += block.chars * importance
        for idx in reversed(range(len(self._nodes))):
            node, stats = self._nodes[idx], self._figures[idx]
            if chars[idx]:
                content = weighted_chars[idx] / chars[idx]
                weight = (1 - STYLE_WEIGHT) ** (stats.n_styles - 1)
                composite[idx] = max(
                    content, weight * content + (1 - weight) * stats.presentation
                )
            if idx:
                chars[node.parent] += node.weight * chars[idx]
                weighted_chars[node.parent] += node.weight * chars[idx] * composite[idx]
        return composite

    def _template(self) -> list[bool]:
        threshold = self._share * self._of_main(self._rarity)
        return [
            rarity < threshold
            and n_pages >= TEMPLATE_SHARE * (self._figures[block.node].seen + 1)
            for block, rarity, n_pages in zip(self._blocks, self._rarity, self._repeats)
        ]

    def _belongs(self, idx: int, content_indices: list[int], line: str) -> bool:
        """Return whether a template line is part of the article, such as a subheading, table header or sign-off.

        A sign-off is the last line of an element that starts with page-specific text and is not the whole page.
        """
        block = self._blocks[idx]
        node = self._nodes[self._blocks[idx].node]
        if block.kind != PARAGRAPH:
            return idx < content_indices[-1] and (
                idx > content_indices[0] or node.marked != UNMARKED
            )
        if (
            idx != content_indices[-1] + 1
            or block.node != self._main
            or all(self._inside[1:])
        ):
            return False
        in_main = [
            i for i, other in enumerate(self._blocks) if other.node == self._main
        ]
        return (
            in_main[0] in content_indices
            and in_main[-1] == idx
            and not any(marker in line.lower() for marker in _COPYRIGHT_MARKERS)
        )

    def _of_main(self, values: list[float]) -> float:
        """Return the mean of ``values`` over the main node's blocks, weighted by length divided by page count."""
        weights = [
            (block.node == self._main) * block.chars / count
            for block, count in zip(self._blocks, self._repeats)
        ]
        return math.sumprod(weights, values) / sum(weights) if any(weights) else 1.0

    def _summed(self, node_values: Iterable[tuple[int, float]]) -> list[float]:
        """Sum ``(node index, value)`` pairs over each node's subtree."""
        totals = [0.0] * len(self._nodes)
        for idx, value in node_values:
            totals[idx] += value
        for idx in range(len(totals) - 1, 0, -1):
            totals[self._nodes[idx].parent] += totals[idx]
        return totals

    def _upwards(self, idx: int) -> Iterator[int]:
        while idx >= 0:
            yield idx
            idx = self._nodes[idx].parent
