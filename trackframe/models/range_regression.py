"""Estimate the effects of age and season on daily range, controlling for the number of fixes per day."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from trackframe.functions.expressions import derive, double, comma_join
from trackframe.operators.selections import select_cohorts
from trackframe.settings import DEFAULTS

TERMS = {
    "intercept": "1D",
    "log_npoints": "ln(npoints)",
    "juvenile": "double(age <=> 0)",
    "season_sin": "sin(2 * pi() * dayofyear(utc_date) / 365.25D)",
    "season_cos": "cos(2 * pi() * dayofyear(utc_date) / 365.25D)",
    "juvenile_sin": "juvenile * season_sin",
    "juvenile_cos": "juvenile * season_cos",
}

# Terms are treated as linearly dependent if their Gram matrix has an eigenvalue below this fraction of the largest.
RANK_TOLERANCE = 1e-13


def daily_range_model(
    daily_df: DataFrame, cohorts: Sequence[str] = DEFAULTS.cohorts
) -> DataFrame:
    """Regress log range on ``TERMS`` by least squares; coefficients and ``rmse`` are null if the fit is not unique.

    One pass aggregates the normal equations and a second the squared residuals. Spark ML's solver is avoided because
    it would silently pick one of the many solutions of a singular system.
    """
    design_df = derive(
        select_cohorts(daily_df, cohorts).filter("range_m > 0"),
        **TERMS,
        response="ln(range_m)",
    )
    sum_exprs = (
        f"nvl(sum({row} * {column}), 0)"
        for row in TERMS
        for column in [*TERMS, "response"]
    )
    normal_equations = np.reshape(
        design_df.selectExpr(*sum_exprs).first(), (len(TERMS), -1)
    )
    coefficients = ["double(NULL)"] * len(TERMS)
    if np.linalg.matrix_rank(
        normal_equations[:, :-1], rtol=RANK_TOLERANCE, hermitian=True
    ) == len(TERMS):
        coefficients = [
            double(value)
            for value in np.linalg.solve(
                normal_equations[:, :-1], normal_equations[:, -1]
            )
        ]
    coefficients_by_term = dict(zip(TERMS, coefficients, strict=True))
    prediction = " + ".join(
        f"{coefficient} * {term}" for term, coefficient in coefficients_by_term.items()
    )
    stack_args = comma_join(
        f"'{term}', {coefficient}" for term, coefficient in coefficients_by_term.items()
    )
    return design_df.selectExpr(
        "count(*) AS n_days", f"sqrt(avg(pow(response - ({prediction}), 2))) AS rmse"
    ).selectExpr(
        f"stack({len(TERMS)}, {stack_args}) AS (term, coefficient)", "n_days", "rmse"
    )
