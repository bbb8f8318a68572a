"""Detect the days on which a tag was detached: a lost tag becomes permanently stationary."""

from pyspark.sql import DataFrame

from trackframe.functions.calendar import utc_date
from trackframe.functions.expressions import derive, aliased_exprs
from trackframe.functions.geometry import distance_to, length
from trackframe.models.classifier import Classification, classify
from trackframe.operators.quantiles import aggregate_quantiles, median, percentile

# Daily spread or displacement above this threshold exceeds GPS noise.
STATIONARY_RADIUS_M = 60

LATEST_FIRST_WINDOW = "(PARTITION BY ind ORDER BY utc_date DESC)"

PREDICTORS = {
    "spread": "ln(1 + spread_m)",
    "shift": "ln(1 + nvl(shift_m, 0))",
    "is_first_day": "double(shift_m IS NULL)",
    "from_last_place": "ln(1 + from_last_m)",
    "moves_later": f"avg(double(greatest(spread_m, from_last_m) > {STATIONARY_RADIUS_M})) OVER {LATEST_FIRST_WINDOW}",
    "days_left": f"ln(count(*) OVER {LATEST_FIRST_WINDOW})",
    "sparseness": "1 / n_fixes",
}


def build_daily_tag_features(
    fixes_df: DataFrame, individuals_df: DataFrame
) -> DataFrame:
    """Return the ``PREDICTORS`` and the registry's ``lost`` label for each individual and day with a located fix.

    ``fixes_df`` must include the fixes transmitted after a tag was lost.
    """
    quartile_aggs = {
        f"{axis}{percent}": percentile(axis, percent)
        for axis in "xy"
        for percent in (25, 75)
    }
    located_df = fixes_df.filter("x IS NOT NULL").selectExpr(
        "ind", "ts", f"{utc_date('ts')} AS utc_date", "x", "y"
    )
    daily_aggs = {
        "n_fixes": "count(*)",
        "first_ts": "min(ts)",
        "x": median("x"),
        "y": median("y"),
    }
    daily_df = (
        aggregate_quantiles(
            located_df, ["ind", "utc_date"], **daily_aggs, **quartile_aggs
        )
        .transform(derive, spread_m=length("x75 - x25", "y75 - y25"))
        .transform(
            derive,
            before=f"lead(struct(x, y)) OVER {LATEST_FIRST_WINDOW}",
            last=f"first(struct(x, y)) OVER {LATEST_FIRST_WINDOW}",
        )
        .transform(
            derive, shift_m=distance_to("before"), from_last_m=distance_to("last")
        )
    )
    is_lost = "if(registered, nvl(first_ts > tag_lost, false), NULL)"
    registry_df = individuals_df.selectExpr("ind", "tag_lost", "true AS registered")
    return daily_df.join(registry_df, "ind", "left").select(
        "ind", "utc_date", *aliased_exprs(lost=is_lost, **PREDICTORS)
    )


def score_lost_tags(fixes_df: DataFrame, individuals_df: DataFrame) -> Classification:
    """Predict each day's probability that the tag was lost. A high score with no reported loss warrants a field check."""
    return classify(
        build_daily_tag_features(fixes_df, individuals_df), "lost", list(PREDICTORS)
    )
