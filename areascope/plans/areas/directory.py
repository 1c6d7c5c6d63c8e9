"""Extract postal codes and their coordinates from stored postal directory pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.geo import is_valid_point
from areascope.functions.text import (
    PLAIN_DECIMAL,
    null_unless_matches,
    to_postal_code,
    words,
)
from areascope.functions.values import evaluate_once
from areascope.operators.ranking import top_per_group
from areascope.operators.rules import NameRuleSet
from areascope.runtime import materialize
from areascope.sinks.versioned import Output
from areascope.sources.html_tables import fold_rows, table_cells, with_table
from areascope.sources.tables import Tables

# The directory lists its places in each page's third table.
PLACES_TABLE_INDEX = 2
# Skips a URL's optional scheme and host, and captures the first path segment, which identifies the country.
_FIRST_SEGMENT = "^(?:[^:/?#]+:)?(?://[^/?#]*)?/?([^/?#]*)"


def html_table_scan(
    spark: SparkSession, data_dir: str, *, position: int = PLACES_TABLE_INDEX
) -> DataFrame:
    """Extract the table at zero-based `position` from every stored page as one row per cell."""
    return table_cells(load_page_tables(Tables(spark, data_dir), position))


def fold_row_pairs(
    spark: SparkSession, data_dir: str, *, position: int = PLACES_TABLE_INDEX
) -> DataFrame:
    """Reassemble records that span two consecutive HTML table rows, returning one row per field."""
    records = fold_rows(load_page_tables(Tables(spark, data_dir), position))
    return table_cells(records).withColumnsRenamed(
        {"row_no": "record_no", "cell": "folded"}
    )


def postal_coordinates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    city: str | None = None
) -> DataFrame:
    """Write each postal code's city and coordinates from its latest page, along with the rejected records."""
    tables = Tables(spark, data_dir)
    places = materialize(
        parse_place_records(
            load_page_tables(tables), NameRuleSet(tables.read("name_rules"))
        )
    )
    outputs = Output(spark, output_dir).write_all(
        postal_coordinates=get_latest_coordinates(places, city),
        rejected_places=rejected_places(places),
    )
    return outputs["postal_coordinates"]


def area_register_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly scraped coordinates into the area register, recording each postal code's `outcome`.

    The register is initialized from `postal_areas`. Later runs in the same directory build on the merged result.
    """
    tables = Tables(spark, data_dir)
    register = Output(spark, output_dir).table("area_register")
    existing = register.read() if register.exists() else tables.read("postal_areas")
    return register.write(
        upsert_areas(
            existing, load_coordinates(tables, NameRuleSet(tables.read("name_rules")))
        )
    )


def load_page_tables(tables: Tables, position: int = PLACES_TABLE_INDEX) -> DataFrame:
    """Deduplicate the stored pages by `page_id` and extract the HTML table at `position` from each."""
    pages = top_per_group(
        tables.read("postal_pages").filter("page_id IS NOT NULL"),
        ["page_id"],
        ["fetched_at"],
    )
    return with_table(tables.spread("postal_pages", pages), position)


def load_coordinates(
    tables: Tables, rules: NameRuleSet, city: str | None = None
) -> DataFrame:
    """Compute the `postal_coordinates` result without writing it."""
    return get_latest_coordinates(
        parse_place_records(load_page_tables(tables), rules), city
    )


def parse_place_records(page_tables: DataFrame, rules: NameRuleSet) -> DataFrame:
    """Parse each place's postal code, city and coordinates, adding a rejection `reason` to invalid records.

    A place spans two rows, the second holding 'latitude/longitude' across all columns. The last two tokens of the
    merged Place field are therefore the coordinates, and the city name can have any number of words. A page with
    no records produces one row so that it appears in the rejected output.
    """

    def get_field(header: str) -> Column:
        return F.get("record", (F.array_position("header", header) - 1).cast("int"))

    def parse_coordinate(from_end: int) -> Column:
        return null_unless_matches(
            F.try_element_at("place_words", F.lit(-from_end)), PLAIN_DECIMAL
        ).try_cast("double")

    page_cols = ["page_id", "url", "fetched_at"]
    records = fold_rows(page_tables).select(
        *page_cols, "header", F.posexplode_outer("rows").alias("record_no", "record")
    )
    raw_fields = records.withColumns(
        {"place_text": get_field("Place"), "code_text": get_field("Code")}
    )
    cleaned_place = F.replace(
        rules.rewrite(F.col("place_text"), "place"), F.lit("/"), F.lit(" ")
    )
    parsed = raw_fields.withColumn(
        "place_words", evaluate_once(words(cleaned_place))
    ).withColumns(
        {
            "postal_code": to_postal_code(F.substring_index("code_text", " ", 1)),
            "city": F.expr(
                "array_join(slice(place_words, 1, greatest(size(place_words) - 2, 0)), ' ')"
            ),
            "latitude": parse_coordinate(2),
            "longitude": parse_coordinate(1),
        }
    )
    rejection_reason = (
        F.when(F.col("header").isNull(), "no_table")
        .when(F.col("record_no").isNull(), "no_records")
        .when(
            F.col("place_text").isNull() | F.col("code_text").isNull(), "missing_column"
        )
        .when(F.col("postal_code").isNull(), "bad_code")
        .when(
            ~is_valid_point(F.col("latitude"), F.col("longitude")).eqNullSafe(True),
            "bad_coordinates",
        )
        .when(F.col("city") == "", "no_city")
    )
    return parsed.withColumn("reason", evaluate_once(rejection_reason)).drop(
        "header", "record", "place_words"
    )


def get_latest_coordinates(places: DataFrame, city: str | None = None) -> DataFrame:
    """Return one valid record per postal code (latest page, then first record), optionally filtered by `city`."""
    latest = _get_latest_records(places)
    if city is not None:
        latest = latest.filter(F.col("city") == city)
    return latest.select("postal_code", "city", "latitude", "longitude")


def get_latest_countries(places: DataFrame) -> DataFrame:
    """Extract each postal code's `country` from the URL that supplied its coordinates, or null if it has none."""
    country = F.nullif(F.regexp_extract("url", _FIRST_SEGMENT, 1), F.lit(""))
    return _get_latest_records(places).select("postal_code", country.alias("country"))


def rejected_places(places: DataFrame) -> DataFrame:
    """Return the rejected pages and records with their source location and rejection reason."""
    rejected = places.filter(F.col("reason").isNotNull())
    return rejected.select(
        "page_id", "url", "record_no", "reason", "place_text", "code_text"
    )


def upsert_areas(existing: DataFrame, scraped: DataFrame) -> DataFrame:
    """Upsert `scraped` into `existing` by postal code. No rows are deleted."""
    values = F.struct("city", "latitude", "longitude")
    old = existing.select("postal_code", values.alias("old"))
    new = scraped.select("postal_code", values.alias("new"))
    outcome = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    merged = old.join(new, "postal_code", "full").withColumn(
        "merged", F.coalesce("new", "old")
    )
    return merged.select("postal_code", "merged.*", outcome.alias("outcome"))


def _get_latest_records(places: DataFrame) -> DataFrame:
    order_by = [F.desc("fetched_at"), F.desc("page_id"), "record_no"]
    return top_per_group(
        places.filter(F.col("reason").isNull()), ["postal_code"], order_by
    )
