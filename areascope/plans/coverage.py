"""Data quality checks for silent gaps in a study: postal codes dropped by joins and inactive name rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.values import nested_literal
from areascope.operators.rules import NameRuleSet, is_valid_regex
from areascope.operators.skew import skew_join
from areascope.plans.areas.directory import load_coordinates
from areascope.plans.areas.districts import DISTRICT_KEYS
from areascope.plans.rents.delivered import load_lines, compute_pairs_and_rents
from areascope.plans.venues.searches import load_responses
from areascope.sources.delimited import get_latest_file_versions
from areascope.sources.responses import get_current_responses
from areascope.sources.tables import Tables

# The file kind that each rule type can be scoped to. Place and venue rules cannot be scoped to a file.
_FILE_KINDS = {
    "rent_before": "rent",
    "rent_after": "rent",
    "bridge": "bridge",
    "place": None,
    "venue": None,
}


def study_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stage of the study each delivered postal code reaches, to explain gaps in the map.

    `outcome` is the first failed check ('no_coordinates', 'no_district', 'no_rent_file_match' or
    'no_venues'), or 'segmented' if all checks pass.
    """
    tables = Tables(spark, data_dir)
    rules = NameRuleSet(tables.read("name_rules"))
    pairs, rents = compute_pairs_and_rents(load_lines(tables), rules)
    rent_districts = rents.select(
        *DISTRICT_KEYS, F.lit(True).alias("matched")
    ).distinct()
    match_counts = (
        skew_join(pairs, rent_districts, DISTRICT_KEYS, "left", spread_by="postal_code")
        .groupBy("postal_code")
        .agg(
            F.count("*").alias("district_rows"),
            F.count("matched").alias("matched_rows"),
        )
    )
    responses = get_current_responses(load_responses(tables, ["category"]))
    outcome = (
        F.when(F.col("city").isNull(), "no_coordinates")
        .when(F.col("district_rows") == 0, "no_district")
        .when(F.col("matched_rows") == 0, "no_rent_file_match")
        .when(F.col("venue_count") == 0, "no_venues")
        .otherwise("segmented")
    )
    return (
        load_coordinates(tables, rules)
        .select("postal_code", "city")
        .join(match_counts, "postal_code", "full")
        .join(
            responses.select("postal_code", F.size("items").alias("venue_count")),
            "postal_code",
            "full",
        )
        .fillna(0)
        .withColumn("outcome", outcome)
    )


def name_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each name rule still applies, since inapplicable rules are silently skipped.

    `status` is one of 'active', 'unknown_sort', 'bad_pattern', 'bad_range', 'unknown_file', 'wrong_file_kind'
    or 'superseded_file'. The last means that the rule is scoped to a file that a newer version has replaced.
    """
    tables = Tables(spark, data_dir)
    files = tables.read_once(
        "csv_files", "file_id", "file_kind", "file_name", "issued_at"
    )
    latest_files = get_latest_file_versions(files).select(
        "file_id", F.lit(True).alias("current")
    )
    file_metadata = files.join(latest_files, "file_id", "left")
    rules = skew_join(
        tables.read("name_rules"),
        file_metadata,
        ["file_id"],
        "left",
        spread_by="rule_id",
    )

    pattern = F.col("find_regex")
    rule_type = F.col("applies_to")
    has_valid_range = (
        (rule_type == "bridge") & (F.col("first_row") <= F.col("last_row"))
    ).eqNullSafe(True)
    status = (
        F.when(~rule_type.isin(*_FILE_KINDS), "unknown_sort")
        .when(pattern.isNotNull() & ~is_valid_regex(pattern), "bad_pattern")
        .when(pattern.isNull() & ~has_valid_range, "bad_range")
        .when(F.col("file_id").isNull(), "active")
        .when(F.col("file_kind").isNull(), "unknown_file")
        .when(
            ~nested_literal(_FILE_KINDS, "map<string, string>")[rule_type].eqNullSafe(
                F.col("file_kind")
            ),
            "wrong_file_kind",
        )
        .when(F.col("current").isNull(), "superseded_file")
        .otherwise("active")
    )
    return rules.select(
        "rule_id", "applies_to", "file_id", "file_name", status.alias("status")
    )
