"""Classify juveniles and adults by monthly movement: juveniles range farther and change roosts more in winter."""

from pyspark.sql import DataFrame

from trackframe.functions.calendar import month_start, utc_date
from trackframe.functions.expressions import derive, aliased_exprs
from trackframe.functions.geometry import length
from trackframe.models.classifier import Classification, classify
from trackframe.operators.quantiles import aggregate_quantiles, median
from trackframe.operators.selections import filter_located

# First month of the biological year.
FLEDGING_MONTH = 5

# Movement features in log metres; null if the month has too few fixes of the required type.
MOVEMENT = {
    "daily_span": "avg(if(n_fixes > 1, ln(1 + span_m), NULL))",
    "commute": f"avg(ln(1 + {length('day_x - night_x', 'day_y - night_y')}))",
    "roost_spread": "ln(1 + sqrt(var_samp(night_x) + var_samp(night_y)))",
    "feeding_spread": "ln(1 + sqrt(var_samp(day_x) + var_samp(day_y)))",
}
SEASON = {
    "season": f"double(pmod(month(month_start) - {FLEDGING_MONTH}, 12))",
    "season_sin": "sin(season * pi() / 6)",
    "season_cos": "cos(season * pi() / 6)",
}

# Centre movement features on about 400 m, so that imputing 0 for a null gives a typical value.
TYPICAL_LOG_M = 6
PREDICTORS = (
    SEASON
    | {f"{name}_excess": f"nvl({name} - {TYPICAL_LOG_M}, 0)" for name in MOVEMENT}
    | {f"{name}_missing": f"double({name} IS NULL)" for name in MOVEMENT}
    | {
        f"{name}_{trig_fn}": f"{name}_excess * season_{trig_fn}"
        for name in MOVEMENT
        for trig_fn in ("sin", "cos")
    }
)


def build_monthly_features(tracks_df: DataFrame) -> DataFrame:
    """Return the ``PREDICTORS`` and the ``juvenile`` label for each individual and month with a located fix."""
    position_aggs = {
        f"{phase}_{axis}": median(f"if(sunpos = '{phase}', {axis}, NULL)")
        for phase in ("day", "night")
        for axis in "xy"
    }
    daily_aggs = {
        "age": "max(age)",
        "n_fixes": "count(*)",
        "span_m": length("max(x) - min(x)", "max(y) - min(y)"),
    }
    monthly_df = (
        aggregate_quantiles(
            derive(filter_located(tracks_df), day=utc_date("ts")),
            ["ind", "day"],
            **daily_aggs,
            **position_aggs,
        )
        .groupBy("ind", *aliased_exprs(month_start=month_start("day")))
        .agg(*aliased_exprs(juvenile="max(age) = 0", **MOVEMENT))
    )
    return derive(monthly_df, **PREDICTORS).drop(*MOVEMENT)


def score_age_classes(tracks_df: DataFrame) -> Classification:
    """Predict the probability of being a juvenile for each individual and month, including those of unknown age."""
    return classify(build_monthly_features(tracks_df), "juvenile", list(PREDICTORS))
