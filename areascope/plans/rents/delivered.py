"""District and postal area rents, computed from the latest delivered CSV files.

The optional `aliases` argument is a table written by `district_aliases`. Aliases are applied before the name rules.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.operators.decimals import means_to_cents
from areascope.operators.ranking import with_global_row_number
from areascope.operators.relational import require_unique
from areascope.operators.rules import NameRuleSet
from areascope.operators.skew import skew_join
from areascope.plans.areas.directory import load_coordinates
from areascope.plans.areas.districts import DISTRICT_KEYS
from areascope.runtime import materialize, run_concurrently
from areascope.sinks.versioned import Output
from areascope.sources.delimited import (
    FILE_SERIES_KEYS,
    filter_accepted_lines,
    parse_bridge_lines,
    explode_data_lines,
    get_latest_file_versions,
    rejected_lines,
    parse_rent_lines,
)
from areascope.sources.tables import Tables

CHART_CITY = "Velmünd"


def district_rents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Normalize district names, average merged districts, and write the district rents and rejected lines."""
    tables = Tables(spark, data_dir)
    lines = materialize(parse_rent_lines(load_lines(tables)))
    rents = mean_district_rents(lines, NameRuleSet(tables.read("name_rules"), aliases))
    written_tables = Output(spark, output_dir).write_all(
        district_rents=rents.drop(*FILE_SERIES_KEYS),
        rejected_rent_lines=rejected_lines(lines),
    )
    return written_tables["district_rents"]


def postal_district_rents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Write each delivered district-code pair with the district's rent, and write the rejected lines."""
    tables = Tables(spark, data_dir)
    lines, rules = run_concurrently(
        spark,
        lambda: materialize(load_lines(tables)),
        lambda: NameRuleSet(tables.read("name_rules"), aliases),
    )
    output = Output(spark, output_dir)
    pair_rents, _ = run_concurrently(
        spark,
        lambda: output.write(
            "postal_district_rents",
            join_district_rents(*compute_pairs_and_rents(lines, rules)),
        ),
        lambda: write_rejected_lines(lines, output),
    )
    return pair_rents


def area_rent_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    city: str | None = None,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Write each postal area's combined district names, mean rent and coordinates."""
    return Output(spark, output_dir).write(
        "area_rent_profile", load_profiles(Tables(spark, data_dir), city, aliases)
    )


def city_rent_chart(
    spark: SparkSession, data_dir: str, *, city: str = CHART_CITY
) -> DataFrame:
    """Return one city's district rents for a bar chart, numbered in district name order."""
    tables = Tables(spark, data_dir)
    lines = parse_rent_lines(load_lines(tables).filter(F.col("city") == city))
    rents = mean_district_rents(lines, NameRuleSet(tables.read("name_rules")))
    return with_global_row_number(
        rents, ["district", "file_id", "group_name"], "bar_no"
    ).select("bar_no", "district", "rent")


def load_lines(tables: Tables) -> DataFrame:
    """Load the data lines from the latest version of each file."""
    return explode_data_lines(get_latest_file_versions(tables.read("csv_files")))


def load_pair_rents(tables: Tables, rules: NameRuleSet) -> DataFrame:
    """Compute the `postal_district_rents` table without writing it."""
    return join_district_rents(*compute_pairs_and_rents(load_lines(tables), rules))


def load_profiles(
    tables: Tables, city: str | None = None, aliases: DataFrame | None = None
) -> DataFrame:
    """Compute the `area_rent_profile` table without writing it."""
    rules = NameRuleSet(tables.read("name_rules"), aliases)
    coordinates, pair_rents = run_concurrently(
        tables.spark,
        lambda: materialize(load_coordinates(tables, rules, city)),
        lambda: load_pair_rents(tables, rules),
    )
    return build_area_profiles(coordinates, pair_rents)


def compute_pairs_and_rents(lines: DataFrame, rules: NameRuleSet) -> list[DataFrame]:
    """Run `normalize_district_pairs` and `mean_district_rents` concurrently and materialize both results."""
    return run_concurrently(
        lines.sparkSession,
        lambda: materialize(normalize_district_pairs(parse_bridge_lines(lines), rules)),
        lambda: materialize(mean_district_rents(parse_rent_lines(lines), rules)),
    )


def write_rejected_lines(lines: DataFrame, output: Output) -> None:
    """Write the rejected lines from the rent and bridge files."""
    output.write_all(
        rejected_rent_lines=rejected_lines(parse_rent_lines(lines)),
        rejected_bridge_lines=rejected_lines(parse_bridge_lines(lines)),
    )


def mean_district_rents(lines: DataFrame, rules: NameRuleSet) -> DataFrame:
    """Return the mean rent, rounded to cents, and the normalized `district` name per file and `group_name`.

    'rent_before' rules determine which lines are averaged together; 'rent_after' rules only rename the results.
    """
    normalized = rules.rewrite_lines(
        rules.rename(filter_accepted_lines(lines), "district"),
        "district",
        "rent_before",
    )
    means = means_to_cents(
        normalized, [*FILE_SERIES_KEYS, "file_id", *DISTRICT_KEYS], "rent"
    )
    renamed = rules.rewrite_lines(
        means.withColumn("group_name", F.col("district")), "district", "rent_after"
    )
    return renamed.select(
        *FILE_SERIES_KEYS, "file_id", "group_name", *DISTRICT_KEYS, "rent"
    )


def normalize_district_pairs(
    lines: DataFrame, rules: NameRuleSet, *extra_columns: str
) -> DataFrame:
    """Return the accepted district-code pairs, with district names normalized to match the rent files."""
    normalized = rules.rewrite_lines(
        rules.rename(filter_accepted_lines(lines), "district"),
        "district",
        "bridge",
        by_row=True,
    )
    line_id = F.xxhash64("file_id", "row_no").alias("line_id")
    return normalized.select(
        *FILE_SERIES_KEYS, *DISTRICT_KEYS, "postal_code", line_id, *extra_columns
    )


def join_district_rents(pairs: DataFrame, rents: DataFrame) -> DataFrame:
    """Join each district-code pair to its district's rent, keeping duplicates and dropping unmatched pairs."""
    join_inputs = pairs.select(*DISTRICT_KEYS, "postal_code", "line_id"), rents.select(
        *DISTRICT_KEYS, "rent", "file_id", "group_name"
    )
    joined = skew_join(*join_inputs, DISTRICT_KEYS, spread_by="line_id", many=True)
    return joined.select("postal_code", *DISTRICT_KEYS, "rent")


def aggregate_rents_by_code(pair_rents: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each postal code's sorted, '//'-separated district names and mean rent, including duplicate pairs."""
    district_totals = pair_rents.groupBy("postal_code", *extra_keys, "district").agg(
        F.count("*").cast("int").alias("repeats"),
        F.sum("rent").alias("total"),
        F.count("rent").alias("priced"),
    )
    district_names_sql = "transform(sort_array(collect_list(struct(district, repeats))), e -> array_repeat(e.district, e.repeats))"
    return district_totals.groupBy("postal_code", *extra_keys).agg(
        F.array_join(F.flatten(F.expr(district_names_sql)), "//").alias(
            "combined_districts"
        ),
        F.try_divide(F.sum("total"), F.sum("priced")).alias("rent"),
    )


def build_area_profiles(coordinates: DataFrame, pair_rents: DataFrame) -> DataFrame:
    """Build profiles for postal codes with both coordinates and districts. Fails if a code has multiple coordinate rows."""
    joined = require_unique(coordinates, "postal_code").join(
        aggregate_rents_by_code(pair_rents), "postal_code"
    )
    return joined.select(
        "postal_code", "city", "combined_districts", "rent", "latitude", "longitude"
    )
