"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

Each host's DOM trees are merged by aggregating on node keys, so no task has to hold an entire host in memory.
A node's presentation importance is the entropy of its child layouts. A text's importance is one minus its entropy
across the host's pages: 1 if it occurs once, and near 0 if it occurs on every page. A node's content importance
decreases with the mean entropy of each page's rarest text in that node. Low-importance subtrees are then pruned.

Markup hints only weight these scores. For hosts with one or two pages, they are the only available signal.

Pages are parsed once and materialized in blocks. Only keys and statistics are shuffled, and each block receives just
the statistics it needs.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, lower, regexp_extract, struct
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from trackframe.functions.expressions import aliased_exprs
from trackframe.llm.frames import (
    MaterializedBlocks,
    with_kernel_columns,
    column,
    sanitize_text,
)
from trackframe.llm.kernels.pruning import prune_pages
from trackframe.llm.kernels.style_tree import BLOCK_TYPE, NODE_TYPE, outline
from trackframe.operators.joins import balanced_join
from trackframe.sources.scratch import materialize

PAGES_PER_BLOCK = 1024

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    min_importance: float = 0.5,
) -> DataFrame:
    """Replace the HTML column with ``text``: retained blocks in page order, one per line, decoded and space-normalized.

    A subtree is retained if its importance is at least ``min_importance`` times that of the page's main content. Pages
    are parsed in full regardless of length or malformed markup. Null, empty and boilerplate-only pages yield an empty
    string. Ties for the main node resolve to the first. Pages without a host are grouped as one site. Duplicate rows
    and pages with identical content count once in the tree, but each gets its text. Empty input produces empty output.
    """
    passthrough_cols = pages.drop(column(html_col)).drop("text").columns
    host = lower(regexp_extract(sanitize_text(url_col), _HOST_PATTERN, 1))
    source = concat(host, lit("\n"), sanitize_text(html_col))
    sources = pages.select(struct(*map(column, passthrough_cols)), source).toDF(
        "page", "source"
    )
    schema = f"digest long, nodes {_array_type_ddl(NODE_TYPE)}, blocks {_array_type_ddl(BLOCK_TYPE)}, lines string"
    parsed = MaterializedBlocks(
        with_kernel_columns(sources, col("source"), outline, schema).drop("source"),
        PAGES_PER_BLOCK,
    )

    keys = parsed.rows.selectExpr(
        parsed.block, parsed.row, "explode(concat(nodes.key, blocks.key)) AS key"
    )
    block_stats = balanced_join(
        keys, materialize(build_site_tree(parsed.rows)), ["key"], spread_by=[parsed.row]
    )
    return parsed.apply(
        block_stats.drop(parsed.row).distinct(),
        lambda block, tree: pa.table(
            {"page": block["page"], "text": prune_pages(block, tree, min_importance)}
        ),
        StructType([parsed.rows.schema["page"]]).add("text", "string"),
    ).select("page.*", "text")


def build_site_tree(outlines: DataFrame) -> DataFrame:
    """Return one row of ``pruning.NodeStats`` fields per ``key``, covering all nodes and all recurring texts."""
    page_aggs = aliased_exprs(
        styles="min(transform(nodes, node -> struct(node.key, node.style)))",
        texts="min(transform(blocks, block -> struct(block.key, nodes[block.node].key AS node, block.prose)))",
    )
    unique_pages = materialize(outlines.groupBy("digest").agg(*page_aggs))
    text_keys = unique_pages.selectExpr("explode(array_distinct(texts.key)) AS key")
    recurring_texts = materialize(
        text_keys.groupBy("key").agg(*aliased_exprs(seen="count(*)")).where("seen > 1")
    )
    content_stats = (
        balanced_join(
            unique_pages.selectExpr("digest", "inline(texts)"),
            recurring_texts,
            ["key"],
            "left",
            spread_by=["digest"],
        )
        .fillna({"seen": 1})
        .groupBy("digest", "node")
        .agg(*aliased_exprs(rarest="min(seen)", different="sum(prose / seen)"))
        .groupBy(*aliased_exprs(key="node"))
        .agg(*aliased_exprs(spread="avg(ln(rarest))", different="sum(different)"))
    )
    presentation_stats = (
        unique_pages.selectExpr("inline(styles)")
        .groupBy("key", "style")
        .agg(*aliased_exprs(n="count(*)"))
        .groupBy("key")
        .agg(
            *aliased_exprs(
                seen="sum(n)",
                n_styles="count(*)",
                entropy="ln(sum(n)) - sum(n * ln(n)) / sum(n)",
            )
        )
    )
    node_stats = presentation_stats.join(content_stats, "key", "left").selectExpr(
        "key",
        "seen",
        "n_styles",
        "round(if(seen = 1, 1, entropy / ln(seen)), 9) AS presentation",
        "round(exp(-nvl(spread, 0)), 9) AS content",
        "round(nvl(different / seen, 0), 6) AS new_chars",
    )
    return node_stats.unionByName(recurring_texts, allowMissingColumns=True)


def _array_type_ddl(element_type: pa.DataType) -> str:
    return f"array<{from_arrow_type(element_type).simpleString()}>"
