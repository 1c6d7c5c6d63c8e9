"""Venue category features in long and wide format, built from each postal area's latest usable search response."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.operators.encoding import Vocabulary
from areascope.operators.mixes import (
    explode_mixes,
    rank_columns,
    with_mix,
    with_top_categories,
)
from areascope.plans.venues.searches import load_responses, explode_venues
from areascope.runtime import materialize
from areascope.sinks.versioned import Output
from areascope.sources.responses import get_current_responses
from areascope.sources.tables import Tables

TOP_RANKS = 10


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of nearby venues per area and category, used as clustering features."""
    return explode_mixes(load_mixes(Tables(spark, data_dir)), "postal_code")


def area_top_venues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ranks: int = TOP_RANKS,
    pad: bool = True
) -> DataFrame:
    """Write each area's top categories, one column per rank. `pad` fills empty ranks with zero-count categories."""
    ranked = with_top_categories(
        materialize(load_mixes(Tables(spark, data_dir))), ranks, pad
    )
    return Output(spark, output_dir).write(
        "area_top_venues", ranked.select("postal_code", *rank_columns(ranks))
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each nearby venue's category and write the result with a column dictionary.

    Returns validation metrics for each written row: its `width`, its number of `ones` and its `hot_index`.
    """
    tables = Tables(spark, data_dir)
    responses = get_current_responses(load_responses(tables, ["category"]))
    venues = explode_venues(materialize(tables.spread("venue_responses", responses)))
    vocabulary = Vocabulary.of(venues)
    written = Output(spark, output_dir).write_all(
        venue_indicators=vocabulary.indicators(venues, "postal_code", "item_no"),
        venue_indicator_columns=vocabulary.dictionary(spark),
    )
    vectors = written["venue_indicators"].withColumn(
        "flags", vocabulary.as_array("int")
    )
    return vectors.selectExpr(
        "postal_code",
        "item_no",
        "size(flags) AS width",
        "size(array_remove(flags, 0)) AS ones",
        "int(nullif(array_position(flags, 1), 0) - 1) AS hot_index",
    )


def category_share_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide area-by-category share matrix and its column dictionary for downstream tools.

    Returns the dictionary with each column's non-zero row count and mean, computed from the written matrix.
    """
    mixes = materialize(load_mixes(Tables(spark, data_dir)))
    vocabulary = Vocabulary.of(explode_mixes(mixes))
    written = Output(spark, output_dir).write_all(
        share_matrix=vocabulary.shares(mixes, "postal_code"),
        share_matrix_columns=vocabulary.dictionary(spark),
    )
    cells = written["share_matrix"].select(
        F.posexplode(vocabulary.as_array("double")).alias("column_no", "share")
    )
    column_stats = cells.groupBy("column_no").agg(
        F.count_if(F.col("share") > 0).alias("area_count"),
        F.avg("share").alias("mean_share"),
    )
    column_summary = written["share_matrix_columns"].join(column_stats, "column_no")
    return column_summary.select(
        "category", "column_no", "column_name", "area_count", "mean_share"
    )


def load_mixes(
    tables: Tables, count_named: bool = False, stored: DataFrame | None = None
) -> DataFrame:
    """Load the category mix of each postal code with venues. `count_named` also parses names to add `named_count`.

    Pass a study's `area_mixes` table as `stored` to avoid parsing the responses again.
    """
    if stored is not None:
        return stored
    fields = ["category", "venue"] if count_named else ["category"]
    return build_response_mixes(get_current_responses(load_responses(tables, fields)))


def load_city_mixes(tables: Tables, stored: DataFrame | None = None) -> DataFrame:
    """Load category mixes joined to their `city` from `postal_areas`, dropping postal codes without one."""
    cities = tables.read("postal_areas").select("postal_code", "city").dropna()
    return load_mixes(tables, stored=stored).join(cities, "postal_code")


def build_response_mixes(responses: DataFrame) -> DataFrame:
    """Build each non-empty response's category mix without a shuffle, adding `named_count` if names were parsed."""
    has_names = "venue" in responses.schema["items"].dataType.elementType.names
    extra_columns = (
        [F.size(F.array_compact("items.venue")).alias("named_count")]
        if has_names
        else []
    )
    areas = responses.filter(F.size("items") > 0).select(
        "postal_code", "items.category", *extra_columns
    )
    return with_mix(areas, F.col("category")).drop("category")
