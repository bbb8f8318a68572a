"""Hard negative mining for contrastive training, with exact integer scores.

A hard negative has a different label from its anchor, yet scores nearly as high as one of the anchor's positives.
Candidates that score even higher are excluded as likely false negatives (Moreira et al., 2024).

Anchors are scored against candidates in tiles of bounded size, so no label or vector causes skew. A tile packs several
candidates into each 64-bit word, multiplies once per anchor component, and unpacks the scores. Each task emits only
the top k per anchor, so the cross product is never materialized. Candidates are not shuffled for scoring, regardless
of the number of anchors.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark import Broadcast
from pyspark.sql import DataFrame

from trackframe.functions.expressions import derive, double, aliased_exprs
from trackframe.llm.frames import column
from trackframe.llm.kernels.kronecker import (
    MAX_SCORE,
    HitSelector,
    first_negatives,
    first_positives,
    in_tiles,
)
from trackframe.sources.scratch import materialize, new_scratch_path
from trackframe.sources.tables import read_stage, write_stage

_NORM = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Each vector component ``x`` is quantised to ``floor(scale * x)``. A negative must score between ``min_percent`` and
    ``max_percent`` of its positive's score. ``tile_values`` is the approximate number of components on each side of a
    tile and does not affect results.
    """

    n_positives: int = 5
    n_negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    tile_values: int = 2**21


def mine_hard_negatives(
    candidates: DataFrame,
    anchors: DataFrame,
    config: MiningConfig = MiningConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with ``rank`` and both scores.

    Candidates are ranked by descending integer inner product with the anchor, breaking ties by the smallest id. The
    candidate with the anchor's own id is excluded. Positives are the top candidates with the anchor's label. Each is
    paired with the top candidates that have a different label and score within the configured percentage range,
    inclusive. ``rank`` numbers these negatives from 1. If fewer candidates qualify than requested, all are returned,
    so a positive that scores below zero produces no rows.

    Rows are dropped if their id, label or vector is null, or if any component is null or non-finite. Shorter vectors
    are treated as zero-padded. Rows are deduplicated by id, keeping the smallest label and then vector. Other columns
    are ignored, and the result is empty if either input is. Raises ValueError if the norms are so large that a score
    could overflow 64 bits.
    """
    input_cols = (id_col, label_col, vector_col)
    candidates, anchors = (
        materialize(_quantise_vectors(df, config.scale, *input_cols))
        for df in (candidates, anchors)
    )
    tiles = _Tiles(candidates, anchors, config.tile_values)
    positives = materialize(
        tiles.best(anchors, first_positives, config.n_positives).selectExpr(
            "anchor_id",
            "rank - 1 AS band",
            "id AS positive_id",
            "score AS positive_score",
        )
    )
    one_percent = "cast(positive_score AS decimal(19)) / 100"
    min_score = f"ceil({config.min_percent} * {one_percent})"
    max_score = f"floor({config.max_percent} * {one_percent})"
    band_expr = f"struct(band, bigint({min_score}) AS low, bigint({max_score}) AS high)"
    bands = positives.groupBy(*aliased_exprs(id="anchor_id")).agg(
        *aliased_exprs(bands=f"sort_array(collect_list({band_expr}))")
    )
    negatives = tiles.best(
        anchors.join(bands, "id"), first_negatives, config.n_negatives
    )
    return negatives.join(positives, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class _Tiles:
    """Tiled top-k search. Anchors are hash-partitioned by id into tile-sized blocks, broadcast one at a time."""

    def __init__(
        self, candidates: DataFrame, anchors: DataFrame, tile_values: int
    ) -> None:
        stat_exprs = ("count(*)", "nvl(max(size(vector)), 0)", f"nvl(max({_NORM}), 0D)")
        (_, n_anchors), dims, norms = zip(
            *(df.selectExpr(*stat_exprs).first() for df in (candidates, anchors))
        )
        if (
            max(norms) > MAX_SCORE
            or math.prod(norms) > MAX_SCORE
            and _max_norm_product(candidates, anchors) > MAX_SCORE
        ):
            raise ValueError("scores might not fit 64 bits; lower the scale")
        self._candidates = derive(candidates, is_anchor="false")
        self._side_rows = tile_values // (max(dims) + 1) + 1
        self._n_blocks = math.ceil(n_anchors / self._side_rows) or 1
        id_type = dict(candidates.select("id").union(anchors.select("id")).dtypes)["id"]
        self._hit = f"anchor_id {id_type}, band long, id {id_type}, score long"

    def best(self, anchors: DataFrame, choose: HitSelector, k: int) -> DataFrame:
        """Return the global top ``k`` hits selected by ``choose`` per ``anchor_id`` and ``band``, with ``rank``."""
        spark = anchors.sparkSession
        anchors = derive(anchors, is_anchor="true")
        if self._n_blocks == 1:
            return self._best_of_block(
                spark.sparkContext.broadcast(anchors.toArrow()), choose, k
            )
        partitioned = derive(
            anchors, block=f"pmod(xxhash64(id), {self._n_blocks})"
        ).repartition("block")
        blocks = write_stage(partitioned, new_scratch_path(spark, "anchors"), ["block"])
        hits_path = new_scratch_path(spark, "hits")
        for block_id in range(self._n_blocks):
            broadcast_anchors = spark.sparkContext.broadcast(
                blocks.filter(f"block = {block_id}").drop("block").toArrow()
            )
            try:
                hits = write_stage(
                    self._best_of_block(broadcast_anchors, choose, k),
                    f"{hits_path}/block={block_id}",
                )
            finally:
                broadcast_anchors.destroy()
        return read_stage(spark, hits_path, hits.schema).drop("block")

    def _best_of_block(
        self, anchors: Broadcast, choose: HitSelector, k: int
    ) -> DataFrame:
        score_partition = partial(
            in_tiles, anchors=anchors, choose=choose, k=k, side_rows=self._side_rows
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY anchor_id, band ORDER BY score DESC, id)"
        )
        return derive(
            self._candidates.mapInArrow(score_partition, self._hit), rank=rank_expr
        ).filter(f"rank <= {k}")


def _max_norm_product(candidates: DataFrame, anchors: DataFrame) -> float:
    """Return the largest product of norms over candidate-anchor pairs with different ids."""
    norm_dfs = (df.selectExpr("id", f"{_NORM} AS norm") for df in (candidates, anchors))
    top_pairs = product(
        *(df.orderBy("norm", ascending=False).take(2) for df in norm_dfs)
    )
    return max(
        (
            candidate.norm * anchor.norm
            for candidate, anchor in top_pairs
            if candidate.id != anchor.id
        ),
        default=0,
    )


def _quantise_vectors(df: DataFrame, scale: int, *input_cols: str) -> DataFrame:
    valid_df = (
        df.select(*map(column, input_cols))
        .toDF("id", "label", "vector")
        .filter(
            "id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('Infinity'))"
        )
    )
    return (
        valid_df.groupBy("id")
        .agg(*aliased_exprs(first="min(struct(label, vector))"))
        .selectExpr(
            "id",
            "first.label",
            f"transform(first.vector, x -> floor({double(scale)} * double(x))) AS vector",
        )
    )
