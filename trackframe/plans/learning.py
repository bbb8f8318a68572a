"""Jobs that fit a model, save it under ``models`` in the study directory, and return its per-row predictions."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from trackframe.functions.projection import project
from trackframe.models import (
    age_classes,
    detection,
    lost_tags,
    natal_candidates,
    range_regression,
    smoothing,
    strategies,
)
from trackframe.models import movement_states as states
from trackframe.models.classifier import Classification
from trackframe.operators.loading import apply_loading_rules, one_fix_per_time
from trackframe.operators.roosts import roost_shifts, same_night_roost_mates
from trackframe.plans.study import Study
from trackframe.sources.files import FileSystemClient
from trackframe.sources.scratch import materialize

log = logging.getLogger(__name__)


def _save_report(study: Study, name: str, report: dict) -> None:
    FileSystemClient(study.spark).write_text(
        study.path(f"models/{name}.json"), json.dumps(report, indent=2)
    )
    log.info("%s: %s", name, report)


def _save_classifier(study: Study, name: str, fit_result: Classification) -> DataFrame:
    fs = FileSystemClient(study.spark)
    path = study.path(f"models/{name}")
    if fit_result.model:
        with fs.replacing(path) as target:
            fit_result.model.save(target)
    else:
        fs.set_aside(path)
    _save_report(study, name, fit_result.report)
    return fit_result.scores


def lost_tag_model(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Train a classifier on reported tag losses to detect the days on which a tag was detached."""
    study = Study(spark, input_dir, **options)
    untrimmed_fixes = project(
        one_fix_per_time(apply_loading_rules(study.input("fixes"), study.settings)),
        study.settings.projection,
    )
    return _save_classifier(
        study,
        "lost_tag_model",
        lost_tags.score_lost_tags(untrimmed_fixes, study.input("individuals")),
    )


def age_class_model(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Train a juvenile/adult classifier on movement features, and score birds of unknown age."""
    study = Study(spark, input_dir, **options)
    return _save_classifier(
        study,
        "age_class_model",
        age_classes.score_age_classes(study.table("clean_tracks")),
    )


def natal_candidate_model(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Train a classifier on known nests to predict the probability that each candidate is the natal territory."""
    study = Study(spark, input_dir, **options)
    nests = study.input("known_nests")
    fit_result = natal_candidates.score_candidates(
        study.table("ranked_candidates"), nests, study.settings.projection
    )
    return _save_classifier(study, "natal_candidate_model", fit_result)


def daily_range_model(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Estimate the effects of age and season on daily range. The returned coefficients fully define the model."""
    study = Study(spark, input_dir, **options)
    return range_regression.daily_range_model(
        study.table("daily_range"), study.settings.cohorts
    )


def movement_states(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Fit a model of resting and moving states to hourly steps, and label every step."""
    study = Study(spark, input_dir, **options)
    fit_result = states.movement_states(study.table("resample_hourly"))
    report = {
        "states": ["resting", "moving"],
        "iterations": fit_result.iterations,
        "final_change": fit_result.final_change,
    }
    _save_report(
        study,
        "movement_states",
        report | (fit_result.model._asdict() if fit_result.model else {}),
    )
    return fit_result.steps


def movement_strategies(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Cluster individuals into four movement strategies."""
    study = Study(spark, input_dir, **options)
    study.build(["daily_range", "night_roosts"])
    roosts = study.table("night_roosts")
    roost_mates = same_night_roost_mates(roosts, study.settings.communal_radius_m)
    fit_result = strategies.movement_strategies(
        strategies.build_strategy_features(
            study.table("daily_range"), roost_shifts(roosts), roost_mates
        )
    )
    convergence = {"iterations": fit_result.iterations, "cost": fit_result.cost}
    _save_report(
        study,
        "movement_strategies",
        {"scaling": fit_result.scaling, "centres": fit_result.centres} | convergence,
    )
    return fit_result.individuals


def strategy_silhouettes(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compute each individual's silhouette score and nearest alternative movement strategy."""
    return strategies.compute_silhouettes(
        movement_strategies(spark, input_dir, **options)
    )


def smooth_tracks(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Calibrate receiver error, then estimate the true position and uncertainty of each located clean fix."""
    study = Study(spark, input_dir, **options)
    fixes = study.input("fixes", hdop="double")
    tracks = materialize(
        smoothing.with_hdop(study.table("clean_tracks"), fixes, study.settings)
    )
    error_m = smoothing.estimate_receiver_error(tracks)
    _save_report(study, "smooth_tracks", {"error_m_at_hdop_1": error_m})
    return smoothing.smooth_tracks(tracks, error_m)


def corrected_communal_rate(
    spark: SparkSession, input_dir: str, **options
) -> DataFrame:
    """Correct each young bird's communal roosting rate for the number of tagged birds nearby."""
    study = Study(spark, input_dir, **options)
    fit_result = detection.corrected_communal_rate(
        study.table("communal_roost_nights"),
        study.table("night_roosts"),
        study.settings,
    )
    _save_report(
        study,
        "corrected_communal_rate",
        {
            "communal_chance": fit_result.communal_chance,
            "reveal_chance": fit_result.reveal_chance,
        },
    )
    return fit_result.rates
