"""The investor-facing study report: a heading and member list per cluster, and a map per city."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.colors import rainbow_palette
from areascope.operators.geocoding import best_entries, resolve
from areascope.operators.mixes import rank_columns
from areascope.operators.skew import skew_join
from areascope.plans.segments.maps import markers
from areascope.plans.segments.models import SEED, DEFAULT_NUM_CLUSTERS
from areascope.plans.study import location_study
from areascope.plans.venues.features import TOP_RANKS
from areascope.runtime import materialize, run_concurrently
from areascope.sinks.geojson import write_points
from areascope.sinks.versioned import Output
from areascope.sources.tables import Tables

CITY_ZOOM = 11
# Heading templates for regular and single-area clusters, and the placeholder for missing values.
HEADING = "CLUSTER %s: // Avg rent price: %sEUR (EUR/Sq meter) // %s venues // %s"
OUTLIER_HEADING = "CLUSTER %s: Outlier"
MISSING = "n/a"

_MAP = ["city", "country"]
_VIEW = ["map_latitude", "map_longitude", "zoom"]


def study_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    city: str | None = None,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = SEED,
    ranks: int = TOP_RANKS,
    themes: DataFrame | None = None,
    zoom: int = CITY_ZOOM,
) -> DataFrame:
    """Publish the investor report: cluster headings, member lists with the top `ranks` categories and city maps.

    The study is run or resumed in the same folder, so all outputs use the same fitted model. In addition to its
    `segments` and `cluster_members`, this writes `cluster_headings`, `city_maps`, `city_markers` (GeoJSON, each
    marker with its map's initial view) and `report`. Returns `report`, which has one row per area.

    Each map is centred on the gazetteer entry for 'city, country'. If there is no match, the centre is null and
    the map's areas are retained.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    tables.check("gazetteer")
    location_study(
        spark,
        data_dir,
        output.folder,
        city=city,
        k=k,
        seed=seed,
        ranks=ranks,
        themes=themes,
    )

    sources = [
        "segments",
        "postal_countries",
        "cluster_summary",
        "cluster_descriptions",
    ]
    stage = output.stage(
        reads=sources, depends_on=[tables.fingerprint("gazetteer"), zoom]
    )
    if not stage.holds("cluster_headings", "city_maps", "city_markers", "report"):
        segments, countries, summary, descriptions = map(stage.read, sources)
        areas = segments.join(countries, "postal_code").withColumn("zoom", F.lit(zoom))
        headings, maps = stage.write_all(
            cluster_headings=cluster_headings(summary, descriptions),
            city_maps=city_maps(areas, tables.read("gazetteer")),
        ).values()
        areas_with_maps = skew_join(
            areas,
            maps.drop("zoom"),
            _MAP,
            "left",
            spread_by="postal_code",
            size="area_count",
        )
        run_concurrently(
            spark,
            lambda: write_points(
                markers(areas_with_maps, rainbow_palette(k), *_MAP, *_VIEW),
                stage.table("city_markers"),
            ),
            lambda: stage.write(
                "report", _report_rows(areas_with_maps, headings, ranks)
            ),
        )
    return stage.read("report")


def cluster_headings(summary: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Format each cluster's `heading` from its summary statistics and join its theme and description."""

    def format_value(value: Column) -> Column:
        return F.coalesce(value.cast("string"), F.lit(MISSING))

    rent = F.when(
        F.col("mean_rent").isNotNull(), F.format_string("%.2f", F.round("mean_rent", 2))
    )
    formatted_values = map(
        format_value, (rent, F.col("venue_count"), F.col("typical_categories"))
    )
    heading = F.when(F.col("outlier"), F.format_string(OUTLIER_HEADING, "cluster"))
    with_headings = summary.withColumn(
        "heading",
        heading.otherwise(F.format_string(HEADING, "cluster", *formatted_values)),
    )
    return with_headings.join(descriptions, "cluster", "left").select(
        "cluster", "heading", "theme", "description"
    )


def city_maps(areas: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return one map per `city` and `country`, with its area count, geocoded centre and `zoom`."""
    maps = materialize(
        areas.groupBy(*_MAP, "zoom").agg(F.count("*").alias("area_count"))
    )
    address = F.concat("city", F.lit(", "), "country")
    lookups = maps.select(
        F.struct("*").alias("view"),
        F.xxhash64(*_MAP).alias("lookup_id"),
        address.alias("address"),
    )
    geocoded = resolve(lookups, best_entries(gazetteer))
    return geocoded.selectExpr(
        "view.*", "latitude AS map_latitude", "longitude AS map_longitude"
    )


def _report_rows(
    areas_with_maps: DataFrame, headings: DataFrame, ranks: int
) -> DataFrame:
    category_columns = rank_columns(ranks)
    top_venues = F.when(
        F.coalesce(*category_columns).isNotNull(), F.concat_ws("//", *category_columns)
    )
    # There are at most k headings, so they are safe to broadcast.
    with_headings = areas_with_maps.join(F.broadcast(headings), "cluster", "left")
    return with_headings.select(
        "postal_code",
        *_MAP,
        "cluster",
        "heading",
        top_venues.alias("top_venues"),
        *_VIEW,
    )
