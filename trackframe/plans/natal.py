"""Jobs that infer natal territories from juveniles' night fixes and build reports for reviewing them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trackframe.operators import clustering, territories, territory_reports
from trackframe.operators.selections import slice_tracks
from trackframe.plans.study import Study
from trackframe.sources.layers import export_layer, read_geojson_vertices
from trackframe.sources.scratch import materialize

LABEL_COLUMNS = ("ind", "shifted_ts", "c", "core")


def territorial_season(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Materialize the fixes of all individuals, filtered to the months of the territorial season."""
    return Study(spark, input_dir, **options).table("territorial_season")


def juvenile_nights(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Materialize the study cohorts' first-year night fixes, with timestamps shifted so each night has one date."""
    return Study(spark, input_dir, **options).table("juvenile_nights")


def candidate_areas(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Materialize the polygons of the areas where each juvenile roosted repeatedly."""
    return Study(spark, input_dir, **options).table("candidate_areas")


def ranked_candidates(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Materialize each juvenile's candidate areas, ranked by fewest regular users and most nights."""
    return Study(spark, input_dir, **options).table("ranked_candidates")


def natal_territories(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Materialize each juvenile's top-ranked candidate as a WKT map layer and read it back."""
    return Study(spark, input_dir, **options).table("natal_territories")


def _get_individual_clusters(study: Study) -> DataFrame:
    return clustering.dbscan_by(
        study.table("juvenile_nights"),
        study.settings.cluster_dist_m,
        study.settings.cluster_min_days,
    )


def _get_pooled_clusters(study: Study) -> DataFrame:
    return clustering.dbscan(
        study.table("juvenile_nights"),
        study.settings.cluster_dist_m,
        study.settings.cluster_min_days,
    )


def _get_pooled_areas(study: Study) -> DataFrame:
    thresholds = study.settings.cluster_min_days, study.settings.cluster_min_core_points
    return clustering.cluster_areas(_get_pooled_clusters(study), *thresholds, by=())


def night_cluster_labels(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Assign DBSCAN cluster labels to night fixes, clustering each juvenile separately."""
    return _get_individual_clusters(Study(spark, input_dir, **options)).select(
        *LABEL_COLUMNS
    )


def night_cluster_summary(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Summarise all clusters per juvenile with a ``candidate`` flag, showing how close rejects came to qualifying."""
    study = Study(spark, input_dir, **options)
    predicate = f"ndays >= {study.settings.cluster_min_days} AND ncore >= {study.settings.cluster_min_core_points}"
    return clustering.summarise_clusters(
        _get_individual_clusters(study), 1, 1
    ).selectExpr("*", f"{predicate} AS candidate")


def pooled_cluster_labels(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Assign DBSCAN cluster labels to night fixes pooled across all juveniles."""
    return _get_pooled_clusters(Study(spark, input_dir, **options)).select(
        *LABEL_COLUMNS
    )


def pooled_cluster_areas(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Write the polygons of regularly used roosting areas, pooled across all juveniles."""
    study = Study(spark, input_dir, **options)
    return study.save("pooled_cluster_areas", _get_pooled_areas(study))


def pooled_area_cooccurrence(
    spark: SparkSession, input_dir: str, **options
) -> DataFrame:
    """Write the pooled juvenile roosting areas with the number of individuals that use each regularly."""
    study = Study(spark, input_dir, **options)
    areas = materialize(_get_pooled_areas(study))
    season_fixes = study.table("territorial_season")
    area_counts = territories.with_cooccurrence(
        areas, season_fixes, study.settings.cooccur_min_days, same_year=False, key=["c"]
    )
    return study.save(
        "pooled_area_cooccurrence",
        area_counts.select("c", "npoints", "ndays", "cooccur", "hull"),
    )


def label_night_fixes(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Label each night fix with the juvenile's own candidate area containing it and the days since its first fix."""
    study = Study(spark, input_dir, **options)
    night_fixes = territory_reports.days_since_first(study.table("juvenile_nights"))
    labelled_fixes = territory_reports.label_points(
        night_fixes, study.table("ranked_candidates")
    )
    return labelled_fixes.select("ind", "shifted_ts", "area_rank", "days_since_first")


def _get_season_and_candidates(
    study: Study, owner_ids: Sequence[str] | None
) -> tuple[DataFrame, DataFrame]:
    """Return season fixes and candidates. Only candidates are filtered by owner, since any bird can be a visitor."""
    return study.table("territorial_season"), slice_tracks(
        study.table("ranked_candidates"), owner_ids
    )


def visitor_fixes(
    spark: SparkSession,
    input_dir: str,
    individuals: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Return other individuals' fixes inside the candidate areas of all or selected juveniles."""
    tables = _get_season_and_candidates(Study(spark, input_dir, **options), individuals)
    return territory_reports.filter_visitor_fixes(
        territory_reports.join_fixes_to_candidates(*tables)
    )


def visitor_counts(
    spark: SparkSession,
    input_dir: str,
    individuals: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Count how often each individual was recorded in the candidate areas of all or selected juveniles."""
    return territory_reports.visitor_counts(
        *_get_season_and_candidates(Study(spark, input_dir, **options), individuals)
    )


def visitor_timeline(
    spark: SparkSession,
    input_dir: str,
    individuals: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Report the individuals present in the candidate areas of all or selected juveniles, by month and sun phase."""
    return territory_reports.visitor_timeline(
        *_get_season_and_candidates(Study(spark, input_dir, **options), individuals)
    )


def territory_tenure(
    spark: SparkSession,
    input_dir: str,
    individuals: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Classify monthly candidate area occupancy (exclusive, shared or absent) for all or selected juveniles."""
    return territory_reports.territory_tenure(
        *_get_season_and_candidates(Study(spark, input_dir, **options), individuals)
    )


def mutual_visits(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Find mutual visits to juveniles' candidate areas and measure reciprocity, to separate siblings from intruders."""
    return territory_reports.find_mutual_visits(
        visitor_counts(spark, input_dir, **options)
    )


def candidate_review(
    spark: SparkSession,
    input_dir: str,
    individuals: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Summarise night use, daytime use and visitors for each candidate area of all or selected juveniles."""
    study = Study(spark, input_dir, **options)
    candidates, night_fixes, tracks = (
        slice_tracks(study.table(name), individuals)
        for name in ("ranked_candidates", "juvenile_nights", "clean_tracks")
    )
    return territory_reports.candidate_review(
        candidates, night_fixes, study.table("territorial_season"), tracks
    )


def candidate_counts(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Count the candidate areas, if any, of each juvenile."""
    study = Study(spark, input_dir, **options)
    return territory_reports.count_candidates(
        study.table("juvenile_nights"), study.table("ranked_candidates")
    )


def territory_report(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Report each natal territory's location and distance from the capture site."""
    study = Study(spark, input_dir, **options)
    return territory_reports.build_territory_report(
        territories.select_top_candidates(study.table("ranked_candidates")),
        study.settings,
    )


def distance_density(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Estimate the distribution of the territories' distances from the capture site."""
    return territory_reports.estimate_distance_density(
        territory_report(spark, input_dir, **options)
    )


def _get_territories(study: Study) -> DataFrame:
    return territories.natal_territories(study.table("ranked_candidates"))


def export_territory_layer(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Write the territories as GeoJSON lines to ``geojson/natal_territories``, and read their vertices back."""
    study = Study(spark, input_dir, **options)
    features = _get_territories(study).select(
        "ind", "area_year", "npoints", "ndays", "cooccur", "hull"
    )
    path = export_layer(
        features,
        study.path("geojson"),
        "natal_territories",
        "geojson",
        study.settings.epsg,
    )
    vertices = read_geojson_vertices(
        spark, path, features.select("ind", "area_year").schema
    )
    return vertices.select(
        "ind", "vertex_no", "area_year", "geometry_type", "lon", "lat"
    )


def territory_overlaps(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Find overlapping territories, which may indicate siblings, reused nests or a misclassified communal roost."""
    return territory_reports.territory_overlaps(
        _get_territories(Study(spark, input_dir, **options))
    )


def natal_dispersal(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compute the distance between each bird's roosts and its natal territory, by month."""
    study = Study(spark, input_dir, **options)
    study.build(["ranked_candidates", "night_roosts"])
    return territory_reports.compute_natal_dispersal(
        _get_territories(study),
        study.table("night_roosts"),
        study.settings.cluster_dist_m,
    )


def territory_distance_sweep(
    spark: SparkSession, input_dir: str, **options
) -> DataFrame:
    """Return each juvenile's top-ranked candidate for clustering distances of 15, 30 and 60 m."""
    study = Study(spark, input_dir, **options)
    night_fixes = study.table("juvenile_nights")
    season_fixes = study.table("territorial_season")
    return territories.sweep_cluster_distances(
        night_fixes, season_fixes, settings=study.settings
    )


def _run_regular_use_sweep(study: Study, owner_ids: Sequence[str] | None) -> DataFrame:
    areas = slice_tracks(study.table("candidate_areas"), owner_ids)
    season_fixes = study.table("territorial_season")
    return territories.regular_use_sweep(
        areas, season_fixes, same_year=study.settings.cooccur_same_year
    )


def regular_use_sweep(
    spark: SparkSession,
    input_dir: str,
    individuals: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Rank the candidates of all or selected juveniles at regular-use thresholds of 1, 2, 3, 5 and 7 days."""
    return _run_regular_use_sweep(Study(spark, input_dir, **options), individuals)


def territory_confidence(
    spark: SparkSession,
    input_dir: str,
    individuals: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Compute territory confidence for all or selected juveniles, so ambiguous cases can be reviewed first."""
    study = Study(spark, input_dir, **options)
    candidates = slice_tracks(study.table("ranked_candidates"), individuals)
    return territories.compute_territory_confidence(
        candidates, _run_regular_use_sweep(study, individuals)
    )
