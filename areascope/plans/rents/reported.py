"""District and postal area rents, aggregated from the individual reports in `rent_reports`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.values import is_finite
from areascope.operators.fuzzy import match_closest_names
from areascope.operators.relational import suffix_overlapping_columns
from areascope.operators.skew import skew_join
from areascope.operators.spatial import (
    POSITION_COLUMNS,
    locate,
    pairs_per_position,
    join_to_places,
)
from areascope.plans.areas.districts import DISTRICT_KEYS
from areascope.runtime import materialize
from areascope.sources.tables import Tables

# Treat rents within this tolerance as equal, to allow for floating-point error in their means.
RENT_TOLERANCE = 1e-9


def area_mean_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the district mean rents per postal code, so districts with more reports carry no extra weight."""
    tables = Tables(spark, data_dir)
    return mean_area_rents(
        join_reported_rents(tables.read("district_codes"), tables.read("rent_reports"))
    )


def district_vs_area_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's rent (`rent_x`) with the rent of every postal area it overlaps (`rent_y`)."""
    tables = Tables(spark, data_dir)
    district_rents = join_reported_rents(
        tables.read("district_codes"), tables.read("rent_reports")
    )
    districts, areas = suffix_overlapping_columns(
        district_rents, mean_area_rents(district_rents), ["postal_code"]
    )
    joined = skew_join(districts, areas, ["postal_code"], spread_by="row_no")
    return joined.select("row_no", "postal_code", *DISTRICT_KEYS, "rent_x", "rent_y")


def unmatched_district_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the district names that the rent join would silently drop, with suggested corrections.

    A suggestion is the closest district name for the same city in the other table, within an edit distance of 2.
    """
    tables = Tables(spark, data_dir)
    source_tables = ["rent_reports", "district_codes"]

    def count_rows_by_district(table: str, id_col: str) -> DataFrame:
        distinct_rows = (
            tables.read(table).select(*DISTRICT_KEYS, id_col).dropna().distinct()
        )
        return distinct_rows.groupBy(*DISTRICT_KEYS).agg(F.count("*").alias(table))

    joined = count_rows_by_district("rent_reports", "report_id").join(
        count_rows_by_district("district_codes", "row_no"), DISTRICT_KEYS, "full"
    )
    district_counts = materialize(
        joined.withColumn("row_count", F.coalesce(*source_tables))
    )
    counts_by_source = district_counts.unpivot(
        [*DISTRICT_KEYS, "row_count"], source_tables, "side", "rows"
    )
    missing = counts_by_source.filter("rows IS NULL")
    present = counts_by_source.filter("rows IS NOT NULL")
    only_in = F.when(F.col("side") == "rent_reports", "district_codes").otherwise(
        "rent_reports"
    )
    suggestions = match_closest_names(missing, present, "district", by=["city", "side"])
    return suggestions.select(
        *DISTRICT_KEYS, only_in.alias("only_in"), "row_count", "suggestion", "edits"
    )


def rent_gap_fill(
    spark: SparkSession, data_dir: str, *, radius_m: float = 2000
) -> DataFrame:
    """Impute missing area rents from nearby reported rents, weighted by inverse squared distance."""
    tables = Tables(spark, data_dir)
    areas = materialize(
        tables.read("postal_areas")
        .drop("city")
        .join(load_area_rents(tables), "postal_code", "left")
    )
    donors = (
        areas.dropna()
        .groupBy(*POSITION_COLUMNS)
        .agg(F.sum("rent").alias("total"), F.count("*").alias("areas"))
    )
    weight = F.pow(F.greatest("distance_m", F.lit(1.0)), -2)
    estimate = F.sum(F.col("total") * weight) / F.sum(F.col("areas") * weight)
    pairs = pairs_per_position(
        areas.filter("rent IS NULL"), locate(donors), radius_m, point_id="x"
    )
    estimates = pairs.groupBy(*POSITION_COLUMNS).agg(
        estimate.alias("estimate"), F.sum("areas").alias("donors")
    )
    origin = (
        F.when(F.col("rent").isNotNull(), "reported")
        .when(F.col("donors") > 0, "estimated")
        .otherwise("unknown")
    )
    return join_to_places(estimates, areas, "postal_code", "left").select(
        "postal_code",
        F.coalesce("rent", "estimate").alias("rent"),
        origin.alias("origin"),
        F.when(origin == "estimated", F.col("donors"))
        .otherwise(0)
        .alias("donor_count"),
    )


def approx_rent_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate each city's p10, p50 and p90 rent, with a relative rank error of at most 1/`accuracy`."""
    reports = filter_finite_reports(
        Tables(spark, data_dir).read("rent_reports"), "city"
    ).select("report_id", "city", "rent")
    quantiles = F.percentile_approx("rent", [0.1, 0.5, 0.9], accuracy)
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(("p10", "p50", "p90"))
    ]
    return (
        reports.distinct()
        .groupBy("city")
        .agg(F.count("*").alias("report_count"), *quantile_cols)
    )


def load_area_rents(tables: Tables) -> DataFrame:
    """Load the mean reported `rent` for each `postal_code`."""
    return area_mean_rent(tables.spark, tables.folder).drop("district_rows")


def filter_finite_reports(reports: DataFrame, *required_cols: str) -> DataFrame:
    """Keep reports with a finite rent and no nulls in `required_cols`. Outliers are not removed."""
    return reports.dropna(subset=list(required_cols)).filter(is_finite(F.col("rent")))


def join_reported_rents(district_codes: DataFrame, reports: DataFrame) -> DataFrame:
    """Join district rows that have a postal code to their district's mean `rent`, matching names exactly."""
    valid_reports = (
        filter_finite_reports(reports, *DISTRICT_KEYS)
        .select("report_id", *DISTRICT_KEYS, "rent")
        .distinct()
    )
    district_means = valid_reports.groupBy(*DISTRICT_KEYS).agg(
        F.avg("rent").alias("rent")
    )
    return skew_join(
        district_codes.dropna(), district_means, DISTRICT_KEYS, spread_by="row_no"
    )


def mean_area_rents(district_rents: DataFrame) -> DataFrame:
    """Aggregate the output of `join_reported_rents` to a row count and mean rent per postal code."""
    return district_rents.groupBy("postal_code").agg(
        F.count("*").alias("district_rows"), F.avg("rent").alias("rent")
    )
