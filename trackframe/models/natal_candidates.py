"""Estimate the probability that each candidate area is the true natal territory, trained on observed nests."""

from pyspark.sql import DataFrame

from trackframe.functions.expressions import derive, double, aliased_exprs
from trackframe.functions.geometry import area, distance_to_ring, edges
from trackframe.functions.projection import Projection, project, is_valid_position
from trackframe.models.classifier import Classification, classify
from trackframe.operators.joins import balanced_join
from trackframe.settings import DEFAULTS

NEST_RADIUS_M = 30.0

PREDICTORS = {
    "is_best": "double(area_rank = 1)",
    "is_exclusive": "double(cooccur = 1)",
    "users": "ln(cooccur)",
    "nights": "ln(ndays)",
    "share_of_nights": "ndays / sum(ndays) OVER (PARTITION BY ind)",
    "is_earliest": "double(c = min(c) OVER (PARTITION BY ind))",
    "extent": f"ln(1 + {area('hull')})",
}


def label_candidates(
    ranked_df: DataFrame,
    nests_df: DataFrame,
    projection: Projection = DEFAULTS.projection,
) -> DataFrame:
    """Return each candidate's ``PREDICTORS`` and ``natal`` label: whether a known nest of the bird is in or near it."""
    join_keys = ["ind", "area_rank"]
    valid_nests_df = project(
        nests_df.filter(is_valid_position()).select("ind", "lat", "lon"), projection
    )
    labels_df = (
        balanced_join(
            valid_nests_df,
            ranked_df.selectExpr(*join_keys, f"{edges('hull')} AS edges"),
            ["ind"],
            spread_by=["x", "y"],
        )
        .groupBy(join_keys)
        .agg(
            *aliased_exprs(
                natal=f"min({distance_to_ring('edges', 'x', 'y')}) <= {double(NEST_RADIUS_M)}"
            )
        )
    )
    return (
        derive(ranked_df, **PREDICTORS)
        .join(labels_df, join_keys, "left")
        .select(*join_keys, "natal", *PREDICTORS)
    )


def score_candidates(
    ranked_df: DataFrame,
    nests_df: DataFrame,
    projection: Projection = DEFAULTS.projection,
) -> Classification:
    """Score every candidate, including those of birds with no observed nest."""
    return classify(
        label_candidates(ranked_df, nests_df, projection), "natal", list(PREDICTORS)
    )
