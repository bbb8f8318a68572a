"""Output table definitions for a study, including the sources and settings each table depends on."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from trackframe.operators import (
    cleaning,
    communal,
    loading,
    ranges,
    resampling,
    roosts,
    selections,
    territories,
)
from trackframe.sources import track_archive


@dataclass(frozen=True)
class OutputSpec:
    """An output table definition. ``compute`` takes settings and one DataFrame per input or output in ``sources``."""

    sources: tuple[str, ...]
    settings: tuple[str, ...]
    compute: Callable[..., DataFrame]
    is_layer: bool = False
    layout: Mapping[str, Sequence[str]] = field(default_factory=dict)


_LOAD_SETTINGS = ("id_width", "excluded_ids", "fallback_protocol", "age_cutoff")

OUTPUTS = {
    "load_tracks": OutputSpec(
        sources=("fixes", "individuals"),
        settings=_LOAD_SETTINGS,
        compute=lambda settings, fixes, individuals: loading.flag_lost_tags(
            fixes, individuals, settings
        ),
    ),
    "featurize_tracks": OutputSpec(
        sources=("fixes", "individuals"),
        settings=(*_LOAD_SETTINGS, "epsg"),
        compute=lambda settings, fixes, individuals: loading.featurize(
            loading.flag_lost_tags(fixes, individuals, settings), settings.projection
        ),
    ),
    "clean_tracks": OutputSpec(
        sources=("fixes", "individuals"),
        settings=(*_LOAD_SETTINGS, "epsg", "max_kmh", "max_km"),
        compute=lambda settings, fixes, individuals: cleaning.flag_invalid_fixes(
            fixes, individuals, settings
        ),
    ),
    "track_archive": OutputSpec(
        sources=("clean_tracks",),
        settings=(),
        compute=lambda _, tracks: track_archive.repartition_by_month(tracks),
        layout=track_archive.ARCHIVE_LAYOUT,
    ),
    "resample_hourly": OutputSpec(
        sources=("clean_tracks",),
        settings=("resample_limit",),
        compute=lambda settings, tracks: resampling.resample_hourly(
            tracks, settings.resample_limit
        ),
    ),
    "night_roosts": OutputSpec(
        sources=("clean_tracks",),
        settings=("epsg",),
        compute=lambda settings, tracks: roosts.night_roosts(
            tracks, settings.projection
        ),
    ),
    "communal_roost_nights": OutputSpec(
        sources=("night_roosts",),
        settings=("communal_radius_m", "winters", "excluded_cohorts"),
        compute=lambda settings, night_roosts: communal.communal_by_season(
            night_roosts, settings
        ),
    ),
    "first_winter_roosting": OutputSpec(
        sources=("communal_roost_nights",),
        settings=(),
        compute=lambda _, flagged_roosts: communal.communal_rate(flagged_roosts),
    ),
    "territorial_season": OutputSpec(
        sources=("clean_tracks",),
        settings=("season_months",),
        compute=lambda settings, tracks: selections.filter_by_season(
            tracks, settings.season_months
        ),
    ),
    "juvenile_nights": OutputSpec(
        sources=("territorial_season",),
        settings=("cohorts",),
        compute=lambda settings, season_fixes: selections.juvenile_nights(
            season_fixes, settings.cohorts
        ),
    ),
    "candidate_areas": OutputSpec(
        sources=("juvenile_nights",),
        settings=("cluster_dist_m", "cluster_min_days", "cluster_min_core_points"),
        compute=lambda settings, night_fixes: territories.candidate_areas(
            night_fixes, settings
        ),
    ),
    "ranked_candidates": OutputSpec(
        sources=("candidate_areas", "territorial_season"),
        settings=("cooccur_min_days", "cooccur_same_year"),
        compute=lambda settings, areas, season_fixes: territories.ranked_candidates(
            areas, season_fixes, settings
        ),
    ),
    "natal_territories": OutputSpec(
        sources=("ranked_candidates",),
        settings=(),
        compute=lambda _, candidates: territories.natal_territories(candidates),
        is_layer=True,
    ),
    "daily_range": OutputSpec(
        sources=("clean_tracks",),
        settings=("range_min_points",),
        compute=lambda settings, tracks: ranges.daily_range(
            tracks, settings.range_min_points
        ),
    ),
}

DEFAULT_TARGETS = ("daily_range", "natal_territories")

# The final result tables of a study; the other outputs are intermediate.
RESULT_NAMES = tuple(
    name
    for name in OUTPUTS
    if name
    not in ("load_tracks", "featurize_tracks", "track_archive", "candidate_areas")
)
