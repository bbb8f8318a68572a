"""A two-state (resting/moving) hidden Markov model of log step lengths, fitted jointly to all individuals.

Each Baum-Welch iteration is a single pass that returns two rows of expected counts. Each contiguous sequence of steps
is stored as one row, whose size is bounded because there is at most one step per hour.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from trackframe.functions.calendar import HOUR_US, micros_between
from trackframe.functions.expressions import derive, double, aliased_exprs
from trackframe.functions.geometry import distance_to
from trackframe.kernels.markov import (
    TwoStateModel,
    expected_counts,
    second_state_posteriors,
)
from trackframe.operators.selections import filter_located
from trackframe.sources.scratch import materialize

# The fit runs on values scaled to [0, 1] and converges once every parameter changes by less than this.
CONVERGENCE_TOLERANCE = 2e-4

# Standard deviation floor. A stuck receiver repeats the same position, onto which a state would otherwise collapse.
MIN_DEVIATION = 0.005

# Number of histogram bins used to initialise the model.
BINS = 5000

_SUFFICIENT_STATS = ("weight", "total", "squares", "starts", "to_first", "to_second")


@dataclass(frozen=True)
class MovementStates:
    """Steps with ``p_moving`` and ``activity``, and the model (resting state first; None if no step lengths differ)."""

    steps: DataFrame
    model: TwoStateModel | None = None
    iterations: int = 0
    final_change: float | None = None


def hourly_steps(hourly_df: DataFrame) -> DataFrame:
    """Return the steps between positions one hour apart; ``restart`` marks the start of each contiguous sequence."""
    hourly_window = "(PARTITION BY ind ORDER BY hour_ts)"
    return (
        derive(
            filter_located(hourly_df),
            before=f"lag(struct(hour_ts, x, y)) OVER {hourly_window}",
        )
        .filter(f"{micros_between('before.hour_ts', 'hour_ts')} = {HOUR_US}")
        .selectExpr(
            "ind",
            "hour_ts",
            f"{distance_to('before')} AS step_m",
            f"NOT before.hour_ts <=> lag(hour_ts) OVER {hourly_window} AS restart",
        )
    )


def movement_states(hourly_df: DataFrame) -> MovementStates:
    """Fit the model and label each step by its posterior probability of moving, given the full sequence."""
    materialized_df = materialize(
        derive(
            hourly_steps(hourly_df),
            sequence_no="count_if(restart) OVER (PARTITION BY ind ORDER BY hour_ts)",
        )
        .groupBy("ind", "sequence_no")
        .agg(
            *aliased_exprs(
                steps="sort_array(collect_list(struct(hour_ts, step_m, ln(1 + step_m) AS value, restart)))"
            )
        )
        .selectExpr(
            "ind",
            "steps.hour_ts",
            "steps.step_m",
            "steps.value AS values",
            "steps.restart AS restarts",
        )
    )
    low, high = materialized_df.selectExpr(
        "min(array_min(values))", "max(array_max(values))"
    ).first()
    if low == high:
        return MovementStates(
            _label_activity(
                derive(materialized_df, p_moving="array_repeat(0D, size(values))")
            )
        )

    scaled_df = derive(
        materialized_df,
        values=f"transform(values, value -> (value - {double(low)}) / {double(high - low)})",
    )
    sequences_df = scaled_df.select("values", "restarts")
    model, iterations, final_change = _fit(
        sequences_df, _initialise_model(sequences_df)
    )
    posterior_udf = arrow_udf(
        lambda values, restarts: second_state_posteriors(values, restarts, model),
        "array<double>",
    )
    log_metres_model = model._replace(
        means=[low + mean * (high - low) for mean in model.means],
        deviations=[deviation * (high - low) for deviation in model.deviations],
    )
    steps_df = _label_activity(
        scaled_df.withColumn("p_moving", posterior_udf("values", "restarts"))
    )
    return MovementStates(steps_df, log_metres_model, iterations, final_change)


def _label_activity(sequences_df: DataFrame) -> DataFrame:
    steps_df = sequences_df.selectExpr(
        "ind", "inline(arrays_zip(hour_ts, step_m, p_moving))"
    )
    return derive(steps_df, activity="if(p_moving > 0.5, 'moving', 'resting')")


def _estimate_emissions(
    weight: np.ndarray, total: np.ndarray, sum_sq: np.ndarray
) -> tuple[list[float], list[float]]:
    means = total / weight
    return (
        means.tolist(),
        np.sqrt(np.maximum(sum_sq / weight - means**2, MIN_DEVIATION**2)).tolist(),
    )


def _initialise_model(sequences_df: DataFrame) -> TwoStateModel:
    """Initialise the two states by splitting the values at the threshold that minimises within-class variance."""
    histogram = (
        sequences_df.selectExpr("explode(values) AS value")
        .groupBy(*aliased_exprs(bin=f"floor(value * {BINS})"))
        .agg(
            *aliased_exprs(
                weight="count(*)", total="sum(value)", squares="sum(value * value)"
            )
        )
        .collect()
    )
    cumulative_stats = np.array(sorted(histogram))[:, 1:].cumsum(axis=0)
    low = cumulative_stats[:-1]
    high = cumulative_stats[-1] - cumulative_stats[:-1]
    split = np.argmax(low[:, 1] ** 2 / low[:, 0] + high[:, 1] ** 2 / high[:, 0])
    uniform = [0.5, 0.5]
    return TwoStateModel(
        *_estimate_emissions(*np.column_stack([low[split], high[split]])),
        uniform,
        [uniform, uniform],
    )


def _fit(
    sequences_df: DataFrame, model: TwoStateModel
) -> tuple[TwoStateModel, int, float]:
    """Run Baum-Welch to convergence. Return the model, the iteration count and the final maximum parameter change."""
    schema = ", ".join(
        ["state bigint", *(f"{name} double" for name in _SUFFICIENT_STATS)]
    )
    sum_exprs = aliased_exprs(**{name: f"sum({name})" for name in _SUFFICIENT_STATS})
    iterations, max_change = 0, math.inf
    while max_change >= CONVERGENCE_TOLERANCE:
        rows = (
            sequences_df.mapInArrow(partial(expected_counts, model=model), schema)
            .groupBy("state")
            .agg(*sum_exprs)
            .collect()
        )
        counts = np.array(sorted(rows))[:, 1:]
        state_order = np.argsort(counts[:, 1] / counts[:, 0])
        counts = counts[state_order]
        # Laplace smoothing keeps all initial and transition probabilities nonzero.
        start_counts = counts[:, 3] + 1
        transition_counts = counts[:, 4:][:, state_order] + 1
        initial = start_counts / start_counts.sum()
        transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)
        previous, model = model, TwoStateModel(
            *_estimate_emissions(*counts[:, :3].T),
            initial.tolist(),
            transitions.tolist(),
        )
        max_change = max(
            np.abs(np.subtract(new, old)).max()
            for new, old in zip(model, previous, strict=True)
        )
        iterations += 1
    # Round for reproducibility: less significant digits depend on summation order.
    rounded = TwoStateModel(
        *(
            np.vectorize(lambda value: float(f"{value:.7g}"))(param).tolist()
            for param in model
        )
    )
    return rounded, iterations, float(max_change)
