"""Restartable end-to-end pipeline that builds segments, reports and a map layer from the raw inputs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.colors import cluster_color, rainbow_palette
from areascope.operators import kmeans
from areascope.operators.rules import NameRuleSet
from areascope.plans.areas import directory
from areascope.plans.rents import delivered
from areascope.plans.segments import maps, reports, segmentation
from areascope.plans.segments.models import SEED, DEFAULT_NUM_CLUSTERS
from areascope.plans.segments.themes import descriptions, load_theme_terms
from areascope.plans.venues import features, searches
from areascope.runtime import materialize, run_concurrently
from areascope.sinks.geojson import write_points
from areascope.sinks.versioned import Output
from areascope.sources import delimited, responses
from areascope.sources.tables import Tables

INPUTS = ("postal_pages", "csv_files", "name_rules", "venue_responses")


def location_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    city: str | None = None,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = SEED,
    ranks: int = features.TOP_RANKS,
    themes: DataFrame | None = None,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Run the full study, from stored pages, CSV files and venue responses to segments, reports and a map layer.

    Stages exchange data only through persisted tables. Rerun with the same output directory to resume an
    interrupted run: completed stages are skipped unless their dependencies have changed. Returns each area with
    its cluster's mean rent, venue count and colour. `aliases` is a table written by `district_aliases`.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    tables.check(*INPUTS)
    run_concurrently(
        spark,
        partial(_run_coordinates_stage, tables, output, city),
        partial(_run_rents_stage, tables, output, aliases),
        partial(_run_venues_stage, tables, output),
    )
    _run_profiles_stage(output)
    run_concurrently(
        spark,
        partial(_run_model_stage, output, k, seed),
        partial(_run_map_views_stage, output),
    )
    _run_segments_stage(output, ranks)
    _run_reports_stage(output, rainbow_palette(k), ranks, load_theme_terms(themes))

    # Broadcast the summary, which has at most k rows.
    areas = output.read("segments").join(
        F.broadcast(output.read("cluster_summary")), "cluster", "left"
    )
    return areas.select(
        "postal_code",
        "city",
        "rent",
        "cluster",
        F.col("mean_rent").alias("cluster_rent"),
        F.col("venue_count").alias("cluster_venues"),
        cluster_color(F.col("cluster"), rainbow_palette(k)).alias("color"),
    )


def _run_coordinates_stage(tables: Tables, output: Output, city: str | None) -> None:
    stage = output.stage(
        depends_on=[tables.fingerprint("postal_pages", "name_rules"), city]
    )
    if stage.holds("postal_coordinates", "postal_countries", "rejected_places"):
        return
    rules = NameRuleSet(tables.read("name_rules"))
    places = materialize(
        directory.parse_place_records(directory.load_page_tables(tables), rules)
    )
    stage.write_all(
        postal_coordinates=directory.get_latest_coordinates(places, city),
        postal_countries=directory.get_latest_countries(places),
        rejected_places=directory.rejected_places(places),
    )


def _run_rents_stage(tables: Tables, output: Output, aliases: DataFrame | None) -> None:
    aliases_hash = (
        []
        if aliases is None
        else aliases.selectExpr("bit_xor(xxhash64(to_json(struct(*))))").first()
    )
    stage = output.stage(
        depends_on=[tables.fingerprint("csv_files", "name_rules"), *aliases_hash]
    )
    if stage.holds(
        "district_rents",
        "postal_district_rents",
        "rejected_rent_lines",
        "rejected_bridge_lines",
    ):
        return
    lines = materialize(delivered.load_lines(tables))
    rules = NameRuleSet(tables.read("name_rules"), aliases)

    def write_rents() -> None:
        pairs, rents = delivered.compute_pairs_and_rents(lines, rules)
        pair_rents = delivered.join_district_rents(pairs, rents)
        stage.write_all(
            district_rents=rents.drop(*delimited.FILE_SERIES_KEYS),
            postal_district_rents=pair_rents,
        )

    run_concurrently(
        output.spark, write_rents, partial(delivered.write_rejected_lines, lines, stage)
    )


def _run_venues_stage(tables: Tables, output: Output) -> None:
    stage = output.stage(depends_on=[tables.fingerprint("venue_responses")])
    if stage.holds("nearby_venues", "area_mixes", "rejected_responses"):
        return
    current, rejected = responses.split_responses(searches.load_responses(tables))
    stage.write_all(
        nearby_venues=searches.explode_venues(current),
        area_mixes=features.build_response_mixes(current),
        rejected_responses=rejected,
    )


def _run_profiles_stage(output: Output) -> None:
    sources = ["postal_coordinates", "postal_district_rents"]
    stage = output.stage(reads=sources)
    if not stage.holds("area_rent_profile"):
        stage.write(
            "area_rent_profile",
            delivered.build_area_profiles(*map(stage.read, sources)),
        )


def _run_model_stage(output: Output, k: int, seed: int) -> None:
    sources = ["area_rent_profile", "area_mixes"]
    stage = output.stage(reads=sources, depends_on=[k, seed])
    if not stage.holds("centres"):
        centres = segmentation.fit_to_profiles(*map(stage.read, sources), k, seed)
        stage.write("centres", kmeans.centres_to_df(output.spark, centres))


def _run_map_views_stage(output: Output) -> None:
    stage = output.stage(reads=["area_rent_profile"])
    if not stage.holds("map_views"):
        stage.write("map_views", maps.map_views(stage.read("area_rent_profile")))


def _run_segments_stage(output: Output, ranks: int) -> None:
    sources = ["area_rent_profile", "area_mixes", "centres"]
    stage = output.stage(reads=sources, depends_on=[ranks])
    if not stage.holds("segments"):
        profiles, mixes, centres = map(stage.read, sources)
        stage.write(
            "segments",
            segmentation.segments(profiles, mixes, kmeans.load_centres(centres), ranks),
        )


def _run_reports_stage(
    output: Output,
    palette: Sequence[str],
    ranks: int,
    theme_terms: list[tuple[str, str]],
) -> None:
    sources = ["segments", "area_mixes", "postal_district_rents"]
    stage = output.stage(reads=sources, depends_on=theme_terms)
    report_names = "mean_rent", "venue_counts", "summary", "descriptions", "members"
    if stage.holds(*(f"cluster_{name}" for name in report_names), "markers"):
        return
    segments, mixes, pair_rents = map(stage.read, sources)
    clustered = segments.dropna(subset="cluster")
    labelled = mixes.join(clustered.select("postal_code", "cluster"), "postal_code")

    def write_reports() -> None:
        # The stats are no larger than the model. Coalesce each to one partition so the reports need no shuffle.
        stats = reports.ClusterStats(
            *(
                df.coalesce(1)
                for df in reports.compute_cluster_stats(labelled, pair_rents)
            )
        )
        stage.write_all(
            cluster_mean_rent=stats.rents,
            cluster_venue_counts=stats.sizes.drop("area_count"),
            cluster_summary=reports.summarize_clusters(stats),
            cluster_descriptions=descriptions(stats, theme_terms),
        )

    run_concurrently(
        output.spark,
        write_reports,
        lambda: stage.write(
            "cluster_members",
            reports.members(clustered, ranks),
            partition_by=["cluster"],
        ),
        lambda: write_points(maps.markers(segments, palette), stage.table("markers")),
    )
