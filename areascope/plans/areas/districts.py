"""The stored mapping between districts and postal codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.operators.components import connected_components
from areascope.operators.ranking import with_global_row_number
from areascope.operators.skew import skew_join
from areascope.runtime import materialize
from areascope.sinks.versioned import Output
from areascope.sources.delimited import (
    filter_accepted_lines,
    parse_bridge_lines,
    explode_data_lines,
    get_latest_file_versions,
)
from areascope.sources.tables import Tables

DISTRICT_KEYS = ["city", "district"]
_DISTRICT_CODE_KEYS = [*DISTRICT_KEYS, "postal_code"]


def multi_key_sort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the district directory, sorted by postal code and district and numbered by `sort_no`.

    Nulls sort last. Reading the output files in filename order preserves the sort order.
    """
    district_codes = (
        Tables(spark, data_dir)
        .read("district_codes")
        .select("row_no", "postal_code", "district")
    )
    sort_order = [
        F.asc_nulls_last("postal_code"),
        F.asc_nulls_last("district"),
        "row_no",
    ]
    directory = with_global_row_number(district_codes, sort_order, "sort_no").select(
        "row_no", "sort_no", "postal_code", "district"
    )
    return Output(spark, output_dir).write("district_directory", directory)


def district_codes_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest delivered files into the district list and return the border changes.

    The first run starts from `district_codes`; later runs in the same folder start from the last merged result.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    target_table = output.table("district_list")
    existing = (
        target_table.read() if target_table.exists() else tables.read("district_codes")
    )
    incoming = filter_accepted_lines(
        parse_bridge_lines(
            explode_data_lines(get_latest_file_versions(tables.read("csv_files")))
        )
    )
    changes = output.write("border_changes", border_changes(existing, incoming))
    target_table.write(
        changes.filter(F.col("outcome") != "removed").select(*_DISTRICT_CODE_KEYS)
    )
    return changes


def district_code_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postal codes into regions: the connected components of codes that share a district.

    Each region is identified by its lowest postal code. Rents are reported per district and venues per postal
    code; at region level, both cover the same geographic area.
    """
    return build_regions(Tables(spark, data_dir).read("district_codes"))


def border_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the merge `outcome` of every district-code pair. A district's incoming codes replace its existing ones."""
    existing_pairs = (
        existing.select(*_DISTRICT_CODE_KEYS)
        .dropna()
        .distinct()
        .withColumn("stored", F.lit(True))
    )
    incoming_pairs = materialize(
        incoming.select(*_DISTRICT_CODE_KEYS)
        .distinct()
        .withColumn("delivered", F.lit(True))
    )
    incoming_districts = (
        incoming_pairs.select(*DISTRICT_KEYS)
        .distinct()
        .withColumn("redrawn", F.lit(True))
    )
    outcome = (
        F.when(F.col("stored") & F.col("delivered"), "confirmed")
        .when(F.col("delivered"), "added")
        .when(F.col("redrawn"), "removed")
        .otherwise("kept")
    )
    flagged_pairs = skew_join(
        existing_pairs,
        incoming_districts,
        DISTRICT_KEYS,
        "left",
        spread_by="postal_code",
    )
    return flagged_pairs.join(incoming_pairs, _DISTRICT_CODE_KEYS, "full").select(
        *_DISTRICT_CODE_KEYS, outcome.alias("outcome")
    )


def build_regions(district_codes: DataFrame) -> DataFrame:
    """Return each postal code's `region_code` with the region's postal code and district counts."""
    pairs = district_codes.select(*_DISTRICT_CODE_KEYS).dropna().distinct()
    # Linking each code to its district's lowest code connects the district with one edge per code.
    min_codes = pairs.groupBy(*DISTRICT_KEYS).agg(F.min("postal_code").alias("dst"))
    edges = skew_join(
        pairs, min_codes, DISTRICT_KEYS, spread_by="postal_code"
    ).withColumnRenamed("postal_code", "src")
    components = materialize(
        connected_components(edges, locality="city").toDF("postal_code", "region_code")
    )
    district_counts = min_codes.groupBy(F.col("dst").alias("postal_code")).agg(
        F.count("*").alias("districts")
    )
    region_sizes = (
        components.join(district_counts, "postal_code", "left")
        .groupBy("region_code")
        .agg(
            F.count("*").alias("code_count"), F.sum("districts").alias("district_count")
        )
    )
    regions = skew_join(
        components, region_sizes, ["region_code"], spread_by="postal_code"
    )
    return regions.select("postal_code", "region_code", "code_count", "district_count")
