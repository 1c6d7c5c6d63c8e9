"""Jobs that profile and preview the input tables before a study."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.operators.relational import count_non_missing, drop_columns_strict
from areascope.sources.tables import Tables

TABULAR_INPUTS = (
    "postal_areas",
    "rent_reports",
    "district_codes",
    "venues",
    "gazetteer",
)


def table_shape(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] = TABULAR_INPUTS
) -> DataFrame:
    """Count the rows, columns and non-missing values per column of the named tables, scanning each once."""
    tables = Tables(spark, data_dir)
    shapes = [
        count_non_missing(tables.read_as_stored(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in names
    ]
    return reduce(lambda acc, df: acc.unionByName(df), shapes)


def table_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    rows: int = 5,
    without: Sequence[str] = ("postal_code", "updated_at")
) -> DataFrame:
    """Return the venues with the lowest IDs, excluding the columns in `without`. Unknown columns raise an error.

    The ID cutoff is computed first from the ID column alone, so Parquet predicate pushdown can skip most of the data.
    """
    venues = Tables(spark, data_dir).read("venues")
    preview_columns = drop_columns_strict(venues, without).columns
    lowest_ids = venues.select("venue_id").distinct().orderBy("venue_id").limit(rows)
    max_id = lowest_ids.agg(F.max("venue_id")).first()[0]
    return (
        venues.filter(F.col("venue_id") <= F.lit(max_id))
        .distinct()
        .orderBy("venue_id")
        .limit(rows)
        .select(*preview_columns)
    )
