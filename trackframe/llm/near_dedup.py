"""Near-duplicate detection with MinHash and an LSH forest (Bawa, Condie and Ganesan, 2005).

1. Compute a MinHash signature for each text, and deduplicate texts with identical shingle sets.
2. For each tree, sort the texts by that tree's slice of the signature. Candidate pairs are longest-common-prefix
   neighbours in the sort order, at a depth that adapts to local density. Buckets too large for all-pairs candidates
   are chained together instead, so a hot bucket never separates two similar texts.
3. Group candidates into clusters (the ``family`` column), so each text is fetched once rather than once per pair.
4. Verify edges on the full shingle sets of each cluster, in tiles of bounded size. This finds every match within a
   cluster of any size without materializing all its pairs. In a multi-tile cluster, texts are compared only if they
   share one of their rarest shingles, so common boilerplate does not trigger comparisons.

Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size is a single shingle.
Null texts, texts with no words and rows with a null id never match. Rows that share an id are treated as one
document. Texts are never truncated, and empty input returns no rows.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, octet_length

from trackframe.functions.expressions import derive, aliased_exprs
from trackframe.llm.bloom import split_by_keys
from trackframe.llm.frames import (
    with_kernel_columns,
    column,
    unique_column_name,
    sanitize_text,
)
from trackframe.llm.kernels.forest import NeighbourFinder
from trackframe.llm.kernels.shingles import Shingler, count_shared
from trackframe.operators.graphs import connected_components
from trackframe.operators.joins import balanced_join
from trackframe.sources.scratch import materialize


@dataclass(frozen=True)
class LshForestConfig:
    """LSH forest parameters and block sizes for candidate verification.

    ``miss_chance`` is the probability that a pair exactly at the threshold shares no bucket in any tree. A block holds
    about ``block_rows`` short texts or ``block_bytes`` of long ones; neither setting affects the result.
    """

    n_trees: int = 20
    max_depth: int = 12
    region_size: int = 8
    miss_chance: float = 5e-5
    seed: int = 0
    block_rows: int = 192
    block_bytes: int = 4 * 2**20

    def finder(self, threshold: float) -> NeighbourFinder:
        """Build the neighbour finder for a similarity threshold.

        It allows twice the threshold distance, since two near duplicates of the same text can be that far apart.
        """
        depths = range(1, self.max_depth + 1)
        safe_depths = [
            depth
            for depth in depths
            if (1 - threshold**depth) ** self.n_trees <= self.miss_chance
        ]
        expected_bits = self.n_trees * self.max_depth * (1 - threshold) / 2
        max_differing_bits = math.ceil(
            expected_bits + max(expected_bits, 5 * math.sqrt(expected_bits))
        )
        return NeighbourFinder(
            max(safe_depths, default=1), self.region_size, max_differing_bits
        )

    def load(self) -> Column:
        """Return the fraction of a block's capacity that a row uses, based on its ``text`` column."""
        return greatest(
            octet_length("text") / self.block_bytes, lit(1 / self.block_rows)
        )


def find_near_copies(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row of ``docs``.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least ``threshold``. Each
    connected component is labelled with its smallest id, and that document is kept. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    shingler = Shingler(
        shingle_words, exact_threshold, forest.n_trees * forest.max_depth, forest.seed
    )
    texts = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    schema = "n_shingles long, digest binary, signature binary, bits binary"
    sketches = materialize(
        with_kernel_columns(texts, col("text"), shingler.sketch, schema).drop("text")
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND id IS NOT NULL")

    distinct = valid_sketches.groupBy("digest").agg(
        *aliased_exprs(id="min(id)", signature="first(signature)", bits="first(bits)")
    )
    clusters = materialize(
        connected_components(_candidates(distinct, forest, threshold)).toDF(
            "id", "family"
        )
    )
    members = split_by_keys(texts, "id", clusters.select("id"))[0].join(clusters, "id")
    members = materialize(members.withColumn("load", forest.load()))
    edges = _build_verified_edges(members, shingler).union(
        _build_duplicate_edges(valid_sketches)
    )

    components = materialize(
        connected_components(materialize(edges)).withColumnRenamed("node", "id")
    )
    labelled = balanced_join(
        sketches.select("id", "n_shingles"),
        components,
        ["id"],
        "left",
        spread_by=["n_shingles"],
    )
    component = coalesce("component", "id")
    return labelled.select(
        col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", **options
) -> DataFrame:
    """Return, unchanged, the rows with the smallest id in each component found by :func:`find_near_copies`."""
    dropped_id_col = unique_column_name(docs, "gone")
    labelled = find_near_copies(docs, threshold, id_col=id_col, **options)
    dropped_ids = materialize(
        labelled.filter("NOT kept").select(column(id_col).alias(dropped_id_col))
    )
    candidates, unmatched = split_by_keys(docs, id_col, dropped_ids)
    return unmatched.union(
        candidates.join(dropped_ids, column(id_col) == col(dropped_id_col), "left_anti")
    )


def _build_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Build an edge from each document to the smallest id with an identical shingle set."""
    canonical = (
        sketches.groupBy("digest")
        .agg(*aliased_exprs(dst="min(id)", last="max(id)"))
        .filter("dst != last")
        .drop("last")
    )
    sources = sketches.selectExpr("id AS src", "digest")
    return (
        balanced_join(sources, canonical, ["digest"], spread_by=["src"])
        .filter("src != dst")
        .select("src", "dst")
    )


def _candidates(
    sketches: DataFrame, forest: LshForestConfig, threshold: float
) -> DataFrame:
    """Materialize the distinct pairs that are neighbours in any tree.

    Partition boundaries need a second pass, as range partitioning can split even a run of equal labels.
    """
    finder = forest.finder(threshold)
    width = 2 * forest.max_depth
    id_type = dict(sketches.dtypes)["id"]
    sort_cols = ["tree", "label", "id"]
    leaves = (
        sketches.selectExpr("*", f"explode(sequence(0, {forest.n_trees - 1})) AS tree")
        .selectExpr(
            "tree",
            f"substring(signature, 1 + tree * {width}, {width}) AS label",
            "id",
            "bits",
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr("struct(*) AS leaf", "spark_partition_id() AS part")
    )
    pair_schema = f"src {id_type}, dst {id_type}"
    leaf_type = dict(leaves.dtypes)["leaf"]
    scanned = materialize(
        leaves.mapInArrow(finder.scan, f"{pair_schema}, seam int, leaf {leaf_type}")
    )
    boundary_pairs = (
        scanned.filter("seam IS NOT NULL")
        .groupBy("seam")
        .applyInArrow(lambda rows: finder.close_seam(rows), pair_schema)
    )
    pairs = scanned.filter("seam IS NULL").select("src", "dst").union(boundary_pairs)
    return materialize(
        pairs.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()
    )


def _build_verified_edges(members: DataFrame, shingler: Shingler) -> DataFrame:
    """Build edges connecting exactly those members of each cluster that match, directly or transitively.

    Most clusters fit in one tile. Larger ones are split into prefix groups, most of which also fit in one tile.
    Larger groups are hash-partitioned into blocks twice, which connects most members; the rest are compared with
    every block that could contain a match. Comparisons are planned on ids alone, without the texts.
    """
    large_clusters = materialize(_n_blocks(members).filter("n_blocks > 1"))
    members = balanced_join(
        members, large_clusters, ["family"], "left", spread_by=["id"]
    )
    edges = _link_tiles(
        derive(members.filter("n_blocks IS NULL"), component="id", tile="0L"), shingler
    )
    if large_clusters.isEmpty():
        return edges
    oversized = members.filter("n_blocks > 1")
    texts = oversized.select("id", "text")
    groups = materialize(_group_by_prefix_filter(oversized, shingler))
    groups = balanced_join(
        groups, materialize(_n_blocks(groups)), ["family"], spread_by=["id"]
    )
    replicated = derive(
        texts.join(groups, "id"),
        component="id",
        deal="explode(sequence(0, int(n_blocks > 1)))",
    )
    tiled = derive(replicated, tile="array(deal, pmod(xxhash64(id, deal), n_blocks))")
    edges = materialize(edges.union(_link_tiles(tiled, shingler)))

    components = connected_components(edges).withColumnRenamed("node", "id")
    large_groups = derive(
        groups.filter("n_blocks > 1").join(components, "id", "left"),
        component="nvl(component, id)",
    )
    blocks = materialize(_assign_unconnected_blocks(materialize(large_groups)))
    candidate_blocks = "filter(sequence(0L, 4 * array_max(sizes) - 1), n -> n & block & 3 = 0 AND n div 4 < sizes[int(n & 3)])"
    tile_expr = f"explode(transform({candidate_blocks}, other -> sort_array(array(block, other))))"
    return edges.union(
        _link_tiles(derive(texts.join(blocks, "id"), tile=tile_expr), shingler)
    )


def _n_blocks(members: DataFrame) -> DataFrame:
    """Return the number of blocks needed for each ``family`` with more than one row."""
    return (
        members.groupBy("family")
        .agg(*aliased_exprs(n_blocks="ceil(sum(load))", n="count(*)"))
        .filter("n > 1")
        .drop("n")
    )


def _link_tiles(tiled: DataFrame, shingler: Shingler) -> DataFrame:
    id_type = dict(tiled.dtypes)["component"]
    tiles = tiled.select("family", "tile", "component", "text").groupBy(
        "family", "tile"
    )
    return tiles.applyInArrow(
        lambda tile: shingler.link(tile), f"src {id_type}, dst {id_type}"
    )


def _group_by_prefix_filter(members: DataFrame, shingler: Shingler) -> DataFrame:
    """Split large clusters into possibly overlapping prefix groups, so that every matching pair shares a group.

    This is the exact prefix filter (Xiao et al., 2008). At the rarest shingle two matching texts share, each text's
    ``size`` must be at most the other's size bound, ``reach``. The smaller text therefore satisfies its own bound,
    which makes it a ``hub`` of that shingle. All texts compatible in size with a shingle's hubs join the group of one
    of those hubs, chosen by hash so that most shingles of a text select the same group.
    Returns each member's group as ``family``, its ``id`` and ``load``, and whether it is a ``hub`` in that group.
    """
    id_type = dict(members.dtypes)["id"]
    block_keys = ["family", "block"]
    key_schema = f"family {id_type}, block long"
    counts_schema = "shingles array<long>, counts array<long>"
    blocks = derive(members, block="pmod(xxhash64(id), n_blocks)")
    shared_counts = materialize(
        blocks.groupBy(block_keys)
        .applyInArrow(
            lambda texts: shingler.deal(texts),
            f"{key_schema}, share long, {counts_schema}",
        )
        .groupBy("family", "share")
        .applyInArrow(count_shared, f"{key_schema}, {counts_schema}")
    )
    prefixes = materialize(
        blocks.groupBy(block_keys)
        .cogroup(shared_counts.groupBy(block_keys))
        .applyInArrow(
            lambda texts, counts: shingler.prefixes(texts, counts),
            f"{key_schema}, shingle long, holders array<struct<id: {id_type}, load: double, size: long, reach: long>>",
        )
    )
    hubs = (
        derive(prefixes, hubs="filter(holders, text -> text.size <= text.reach)")
        .filter("size(hubs) > 0")
        .groupBy("family", "shingle")
        .agg(
            *aliased_exprs(
                leader="min(array_min(transform(hubs.id, id -> struct(xxhash64(id), id AS id)))).id",
                smallest="min(array_min(hubs.size))",
                farthest="max(array_max(hubs.reach))",
            )
        )
    )
    size_filter = (
        "filter(holders, text -> smallest <= text.reach AND text.size <= farthest)"
    )
    members_expr = f"transform({size_filter}, text -> struct(text.id, text.load, text.size <= text.reach AS hub))"
    return (
        balanced_join(prefixes, hubs, ["family", "shingle"], spread_by=["block"])
        .groupBy("leader", "block")
        .agg(
            *aliased_exprs(
                members=f"array_distinct(flatten(collect_set({members_expr})))"
            )
        )
        .selectExpr("leader AS family", "inline(members)")
        .groupBy("family", "id")
        .agg(*aliased_exprs(load="max(load)", hub="any(hub)"))
    )


def _assign_unconnected_blocks(members: DataFrame) -> DataFrame:
    """Assign a ``block`` to each member of the prefix groups that still have more than one component.

    Bit 0 of a block id marks non-hub members, and bit 1 marks members of the group's largest component. Comparing two
    blocks that have the same bit set cannot add an edge. ``sizes`` counts the blocks for each combination of bits.
    """
    loads = members.groupBy("family", "component").agg(
        *aliased_exprs(hubs="sum(if(hub, load, 0))", others="sum(if(hub, 0, load))")
    )
    largest = "max_by(struct(component, hubs, others), hubs + others)"
    totals = loads.groupBy("family").agg(
        *aliased_exprs(
            hubs="sum(hubs)", others="sum(others)", top=largest, n="count(*)"
        )
    )
    sizes = "array(ceil(hubs - top.hubs), ceil(others - top.others), ceil(top.hubs), ceil(top.others))"
    layout = materialize(
        totals.filter("n > 1").selectExpr(
            "family", "top.component AS largest", f"{sizes} AS sizes"
        )
    )
    return derive(
        balanced_join(members, layout, ["family"], spread_by=["id"]),
        kind="int(NOT hub) + 2 * int(component = largest)",
        block="4 * pmod(xxhash64(id), sizes[kind]) + kind",
    ).select("family", "id", "component", "block", "sizes")
