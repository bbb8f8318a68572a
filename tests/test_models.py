"""Check models against held-out labels, direct solutions, and simulations with known ground truth."""

import json
import math
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from tests.comparison import assert_same_rows, run_sql
from tests.rows import create_df, hour, run, collect_tuples
from trackframe.models import age_classes, smoothing
from trackframe.models.classifier import classify
from trackframe.models.movement_states import CONVERGENCE_TOLERANCE, movement_states
from trackframe.models.range_regression import TERMS, daily_range_model
from trackframe.models.strategies import Z_SCORE_COLUMNS, movement_strategies
from trackframe.operators.clustering import dbscan
from trackframe.operators.communal import communal_by_season

HOURLY_SCHEMA = "ind string, hour_ts timestamp, x double, y double"
HDOP_FIXES_SCHEMA = (
    "ind string, ts timestamp, sunpos string, x double, y double, hdop double"
)


def report(study, name: str) -> dict:
    return json.loads(Path(study.path(f"models/{name}.json")).read_text())


def roc_auc(predictions, label: str) -> float:
    positive = predictions[label].astype(bool)
    return (predictions.score.rank()[positive].mean() - (positive.sum() + 1) / 2) / (
        ~positive
    ).sum()


@pytest.mark.parametrize(
    ("job", "label", "least_auc"),
    [
        ("lost_tag_model", "lost", 0.9),
        ("age_class_model", "juvenile", 0.65),
        ("natal_candidate_model", "natal", 0.8),
    ],
)
def test_classifier_meets_min_auc_on_held_out_birds(study, job, label, least_auc):
    scores = run(study, job)
    assert_same_rows(
        scores.drop("held_out", "score"),
        run_sql(job.replace("model", "labels"), study.input_dir),
    )
    predictions = scores.toPandas()
    assert predictions.score.between(0, 1).all()
    assert (
        predictions.held_out
        == predictions.ind.map(lambda ind: sum(map(ord, ind)) % 4 == 0)
    ).all()
    training, held_out = (
        split for _, split in predictions.dropna().groupby("held_out")
    )
    assert min(roc_auc(training, label), roc_auc(held_out, label)) >= least_auc
    assert report(study, job)["held_out_auc"] == pytest.approx(
        roc_auc(held_out, label), abs=1e-3
    )


def test_saved_classifier_scores_match_rerun(study):
    run(study, "age_class_model")
    monthly_features = age_classes.build_monthly_features(study.table("clean_tracks"))
    predictions = PipelineModel.load(study.path("models/age_class_model")).transform(
        monthly_features
    )
    scores = predictions.select(
        "ind", "month_start", vector_to_array("probability")[1].alias("score")
    )
    assert_same_rows(scores, run(study, "age_class_model").select(scores.columns))


def test_single_class_training_set_yields_neutral_scores(spark):
    rows = [
        ("A", True, 1.0),
        ("B", None, 2.0),
        ("D", False, 3.0),
        ("🐤", False, 4.0),
        ("", False, 5.0),
    ]
    fitted = classify(
        create_df(spark, "ind string, label boolean, size double", rows),
        "label",
        ["size"],
    )
    assert fitted.model is None
    assert collect_tuples(fitted.scores, "ind", "held_out", "score") == sorted(
        (ind, label is False, 0.5) for ind, label, _ in rows
    )


def test_range_model_matches_direct_least_squares_fit(study):
    days = (
        run_sql("daily_range", study.input_dir)
        .to_pandas()
        .query("range_m > 0 and cohort in ['2020', '2021', '2022', '2024']")
    )
    angle = (
        2
        * np.pi
        * np.array([day.timetuple().tm_yday for day in days.utc_date])
        / 365.25
    )
    is_juvenile = days.age == 0
    sine = np.sin(angle)
    cosine = np.cos(angle)
    design_matrix = np.column_stack(
        [
            np.ones(len(days)),
            np.log(days.npoints),
            is_juvenile,
            sine,
            cosine,
            is_juvenile * sine,
            is_juvenile * cosine,
        ]
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, np.log(days.range_m))
    expected = [
        (term, value, len(days), math.sqrt(rss / len(days)))
        for term, value in zip(TERMS, coefficients, strict=True)
    ]
    assert collect_tuples(run(study, "daily_range_model")) == [
        pytest.approx(row, abs=1e-7) for row in sorted(expected)
    ]


def test_range_model_has_null_coefficients_if_all_birds_are_juveniles(study):
    fit = daily_range_model(study.table("daily_range").where("age = 0"))
    assert (
        collect_tuples(fit.selectExpr("coefficient", "rmse", "n_days > 0"))
        == [(None, None, True)] * 7
    )


def test_movement_states_recover_simulated_markov_chain(spark):
    rng = np.random.default_rng(10)
    moving = np.cumsum(rng.random(3000) < 0.1) % 2
    x = np.cumsum(np.expm1(rng.normal(2.5 + 3 * moving, 0.8)))
    rows = [
        (f"B{step // 500}", hour(step), x[step], 0.0)
        for step in range(3000)
        if step % 97
    ]
    fitted = movement_states(
        create_df(spark, HOURLY_SCHEMA, [*rows, ("B0", hour(97), None, None)])
    )
    assert fitted.model.means == pytest.approx([2.5, 5.5], abs=0.1)
    assert np.diag(fitted.model.transitions) == pytest.approx([0.9, 0.9], abs=0.03)
    steps = [step for step in range(3000) if step % 500 and step % 97 > 1]
    hours, activities = zip(
        *collect_tuples(fitted.steps, "hour_ts", "activity"), strict=True
    )
    assert list(hours) == [hour(step) for step in steps]
    assert np.mean((np.array(activities) == "moving") == moving[steps]) > 0.97


@pytest.mark.parametrize(
    ("places", "expected"),
    [
        ([0, 5, 10], ["resting"] * 2),
        ([0, 5, 10, 910], ["resting", "resting", "moving"]),
    ],
)
def test_movement_states_handle_very_few_steps(spark, places, expected):
    steps = movement_states(
        create_df(
            spark,
            HOURLY_SCHEMA,
            [("A", hour(n), float(x), 0.0) for n, x in enumerate(places)],
        )
    ).steps
    assert [
        activity for _, activity in collect_tuples(steps, "hour_ts", "activity")
    ] == expected


def test_study_movement_states_separate_short_and_long_steps(study):
    steps = run(study, "movement_states").toPandas()
    model_report = report(study, "movement_states")
    assert (
        steps.p_moving.between(0, 1).all()
        and model_report["means"][0] < model_report["means"][1]
    )
    assert (
        model_report["iterations"] > 1
        and model_report["final_change"] < CONVERGENCE_TOLERANCE
    )
    values = np.sort(np.log1p(steps.step_m))
    split_index = min(
        range(1, len(values)),
        key=lambda n: n * values[:n].var() + (len(values) - n) * values[n:].var(),
    )
    assert (
        np.mean(
            (steps.activity == "moving")
            == (np.log1p(steps.step_m) >= values[split_index])
        )
        > 0.85
    )


def test_nearly_equal_step_lengths_yield_two_states(spark):
    positions = np.cumsum([0] + [100, 100.05] * 600)
    steps = movement_states(
        create_df(
            spark,
            HOURLY_SCHEMA,
            [("A", hour(n), x, 0.0) for n, x in enumerate(positions)],
        )
    ).steps
    assert [
        activity for _, activity in collect_tuples(steps, "hour_ts", "activity")
    ] == ["resting", "moving"] * 600


def min_k_means_cost(points: np.ndarray) -> float:
    rng, min_cost = np.random.default_rng(0), math.inf
    for _ in range(300):
        centres = rng.choice(points, 4, replace=False)
        for _ in range(20):
            sq_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
            centres = np.array(
                [
                    points[sq_distances.argmin(axis=1) == cluster].mean(axis=0)
                    for cluster in set(sq_distances.argmin(axis=1))
                ]
            )
        min_cost = min(min_cost, sq_distances.min(axis=1).sum())
    return min_cost


def test_strategy_clusters_are_compact_ordered_and_deterministic(study):
    actual = run(study, "movement_strategies")
    assert_same_rows(
        actual.drop("strategy"), run_sql("strategy_scores", study.input_dir)
    )
    assert_same_rows(actual, run(study, "movement_strategies"))
    birds = actual.toPandas()
    clusters = birds.groupby("strategy")[list(Z_SCORE_COLUMNS)]
    assert (
        list(clusters.mean().index) == [0, 1, 2, 3]
        and clusters.mean().z_range.is_monotonic_increasing
    )
    assert clusters.mean().values == pytest.approx(
        np.array(report(study, "movement_strategies")["centres"])
    )
    points = birds[list(Z_SCORE_COLUMNS)].values
    assert (
        (points - clusters.transform("mean").values) ** 2
    ).sum() <= 1.2 * min_k_means_cost(points)


def test_strategies_converge_when_many_iterations_are_needed(spark):
    # On isotropic data, the four centroids keep rotating for many iterations.
    rows = [
        (f"B{i}", *point)
        for i, point in enumerate(np.random.default_rng(5).normal(size=(6000, 3)))
    ]
    fitted = movement_strategies(
        create_df(spark, "ind string, range double, shift double, social double", rows)
    )
    birds = fitted.individuals.toPandas()
    sq_distances = (
        (birds[list(Z_SCORE_COLUMNS)].values[:, None] - np.array(fitted.centres)) ** 2
    ).sum(axis=2)
    assert max(fitted.iterations) > 50
    assert (sq_distances.argmin(axis=1) == birds.strategy).all() and sq_distances.min(
        axis=1
    ).sum() == pytest.approx(fitted.cost)


def test_few_distinct_feature_vectors_each_get_their_own_strategy(spark):
    rows = [
        ("A", 3.0, 0.1, 0.0),
        ("B", 1.0, 0.1, 0.0),
        ("C", 1.0, 0.1, 0.0),
        ("D", 3.0, 0.1, 0.0),
    ]
    fitted = movement_strategies(
        create_df(spark, "ind string, range double, shift double, social double", rows)
    )
    assert collect_tuples(fitted.individuals) == [
        ("A", 1, 0, 0, 1),
        ("B", -1, 0, 0, 0),
        ("C", -1, 0, 0, 0),
        ("D", 1, 0, 0, 1),
    ]


def test_smoothing_reduces_error_and_reports_calibrated_uncertainty(spark):
    rng = np.random.default_rng(11)
    ground_truth = np.repeat(
        rng.uniform(0, 3000, (150, 2)), rng.integers(1, 20, 150), axis=0
    )
    hdop = rng.choice([0.8, 1.2, 2.0, 6.0], len(ground_truth))
    measured = ground_truth + rng.normal(0, 5 * hdop[:, None], ground_truth.shape)
    rows = [
        ("A", hour(n / 2), "night", *measured[n], None if n % 50 == 0 else hdop[n])
        for n in range(len(ground_truth))
    ]
    fixes = create_df(spark, HDOP_FIXES_SCHEMA, rows)

    error_m = smoothing.estimate_receiver_error(fixes)
    assert error_m == pytest.approx(5, rel=0.15)
    smoothed = np.array(
        [
            row[1:]
            for row in collect_tuples(
                smoothing.smooth_tracks(fixes, error_m),
                "ts",
                "smooth_x",
                "smooth_y",
                "sigma_m",
            )
        ]
    )
    errors = np.linalg.norm(smoothed[:, :2] - ground_truth, axis=1)
    assert errors.mean() < 0.4 * np.linalg.norm(measured - ground_truth, axis=1).mean()
    assert (
        0.9 < np.mean(errors <= math.sqrt(-2 * math.log(0.05)) * smoothed[:, 2]) < 0.995
    )


def test_longer_stay_has_lower_uncertainty_regardless_of_block_size(spark):
    measured = np.random.default_rng(13).normal(0, 3, (100, 2)) + 600_000
    stays = {"long": 100, "short": 7}
    rows = [
        (ind, hour(n / 12), "night", *measured[n], 1.0)
        for ind, size in stays.items()
        for n in range(size)
    ]
    single_block, multi_block = (
        smoothing.smooth_tracks(create_df(spark, HDOP_FIXES_SCHEMA, rows), 5.0, size)
        for size in (1000, 8)
    )
    assert_same_rows(multi_block, single_block)
    actual = single_block.toPandas().sort_values("ts").groupby("ind")
    for ind, size in stays.items():
        diff_matrix = np.diff(np.eye(size), axis=0)
        covariance = np.linalg.pinv(
            np.eye(size) / 25
            + 12 * diff_matrix.T @ diff_matrix / smoothing.DRIFT_M2_PER_H
        )
        assert actual.get_group(ind).smooth_x.values == pytest.approx(
            covariance @ measured[:size, 0] / 25, abs=1e-4
        )
        assert actual.get_group(ind).sigma_m.values == pytest.approx(
            np.sqrt(covariance.diagonal())
        )
    assert actual.sigma_m.mean()["long"] < actual.sigma_m.mean()["short"] / 2


def test_dbscan_separates_adjacent_roosts_only_after_smoothing(spark):
    rng = np.random.default_rng(14)
    rows = [
        (
            "A",
            hour(24 * night + n / 10),
            "night",
            *rng.normal([60 * (night % 2), 0], 10),
            2.0,
        )
        for night in range(4)
        for n in range(60)
    ]
    smoothed = smoothing.smooth_tracks(create_df(spark, HDOP_FIXES_SCHEMA, rows), 5.0)
    stacked = smoothed.selectExpr(
        "ts", "stack(2, 'raw', x, y, 'smooth', smooth_x, smooth_y) AS (kind, x, y)"
    )
    clusters = (
        dbscan(stacked, eps=30, min_samples=3, by=["kind"], order=["ts"])
        .select("kind", "c")
        .distinct()
    )
    assert collect_tuples(clusters) == [("raw", 0), ("smooth", 0), ("smooth", 1)]


def test_smoothing_preserves_all_located_fixes(study):
    smoothed = run(study, "smooth_tracks")
    fix_cols = ["ind", "ts", "x", "y"]
    assert_same_rows(
        smoothed.select(fix_cols), run_sql("steps", study.input_dir).select(fix_cols)
    )
    assert (
        smoothed.toPandas()
        .eval("sigma_m > 0 and abs(smooth_x - x) < 500 and n_effective > 0.999")
        .all()
    )


def test_corrected_rates_preserve_raw_columns_and_stay_in_bounds(study):
    raw = run_sql("first_winter_roosting", study.input_dir)
    corrected = run(study, "corrected_communal_rate")
    assert_same_rows(corrected.select(raw.column_names), raw)
    assert corrected.where("corrected_rate NOT BETWEEN communal_rate AND 1").isEmpty()
    assert corrected.where("corrected_rate = 1 AND communal_rate < 1").isEmpty()
