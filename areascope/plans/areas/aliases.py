"""Standardize district names to one canonical spelling across all sources."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.operators.aliases import compose_aliases, with_final_names
from areascope.operators.ranking import top_per_group
from areascope.operators.skew import skew_join
from areascope.plans.areas.districts import DISTRICT_KEYS
from areascope.runtime import materialize, run_concurrently
from areascope.sinks.versioned import Output
from areascope.sources.delimited import (
    filter_accepted_lines,
    parse_bridge_lines,
    explode_data_lines,
    parse_rent_lines,
)
from areascope.sources.tables import Tables

DISTRICT_RULES = ("rent_before", "rent_after", "bridge")
# A pattern with no regex metacharacters is a literal name.
_PLAIN_NAME = r"\A[^\\^$.|?*+()\[\]{}]++\z"


def district_aliases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    renames: DataFrame | None = None
) -> DataFrame:
    """Write the alias table for all district renames and map each source's names to their `canonical` spelling.

    The `district_aliases` table maps each `old_name` to its `final_name` per `city`. Rows with a null city are the
    fallback when there is no city-specific row. The rent jobs and the study accept this table as `aliases`. The
    returned DataFrame has row counts per `source`, city and district.

    `renames` has the columns `rule_id`, `city` (null for all cities), `old_name` and `new_name`. Each rename is
    applied once, in id order, and matches whole names only. It defaults to the district rules with a literal pattern.
    """
    tables = Tables(spark, data_dir)
    renames = load_renames(tables) if renames is None else renames
    aliases, district_names = run_concurrently(
        spark,
        lambda: Output(spark, output_dir).write(
            "district_aliases", compose_aliases(renames)
        ),
        lambda: materialize(load_district_names(tables)),
    )
    return with_final_names(district_names, aliases, "district", "canonical")


def load_renames(tables: Tables) -> DataFrame:
    """Load district rules with a literal pattern, scoped to their file's city, or to all cities if they have no file."""
    is_rename = F.col("applies_to").isin(*DISTRICT_RULES) & F.col("find_regex").rlike(
        _PLAIN_NAME
    )
    rules = tables.read("name_rules").filter(is_rename)
    file_cities = tables.read_once("csv_files", "file_id", "city")
    rules_with_city = skew_join(
        rules, file_cities, ["file_id"], "left", spread_by="rule_id"
    )
    valid_rules = rules_with_city.filter("file_id IS NULL OR city IS NOT NULL")
    return valid_rules.selectExpr(
        "rule_id", "city", "find_regex AS old_name", "new_text AS new_name"
    )


def load_district_names(tables: Tables) -> DataFrame:
    """Return the `row_count` per `source`, city and district, counting all file editions but not duplicates."""
    files = tables.read("csv_files").select("file_id", "file_kind", "city", "csv_text")
    lines = explode_data_lines(top_per_group(files, ["file_id"], ["file_id"]))
    sources = {
        "rent": filter_accepted_lines(parse_rent_lines(lines)),
        "bridge": filter_accepted_lines(parse_bridge_lines(lines)),
        "rent_reports": tables.read_once("rent_reports", "report_id", *DISTRICT_KEYS),
        "district_codes": tables.read("district_codes"),
    }
    tagged_dfs = (
        df.select(F.lit(source).alias("source"), *DISTRICT_KEYS)
        for source, df in sources.items()
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .dropna()
        .groupBy("source", *DISTRICT_KEYS)
        .agg(F.count("*").alias("row_count"))
    )
