"""Jobs on stored venue search responses: venue extraction, data quality checks and request planning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.geo import distance_m, is_valid_point
from areascope.functions.values import MICROSECONDS_PER_DAY
from areascope.operators.skew import skew_join
from areascope.sinks.versioned import Output
from areascope.sources.responses import (
    SEARCH_LIMIT,
    SEARCH_RADIUS_M,
    VENUE_FIELDS,
    parse_responses,
    split_responses,
    usable,
)
from areascope.sources.tables import InputError, Tables

# A HyperLogLog sketch of 2^14 registers takes at most about 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14


def nearby_venues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the venues from each area's latest usable response to one table, and rejected responses to another.

    With `strict`, any unusable response raises `InputError` and nothing is written.
    """
    current, rejected = split_responses(load_responses(Tables(spark, data_dir)))
    if strict and (first_rejected := rejected.orderBy("response_id").first()):
        raise InputError(
            f"Response {first_rejected.response_id} is unusable: {first_rejected.reason}"
        )
    written = Output(spark, output_dir).write_all(
        nearby_venues=explode_venues(current), rejected_responses=rejected
    )
    return written["nearby_venues"]


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each response's status, whether it hit the item limit, and its incomplete or out-of-radius item counts."""

    def is_outside_radius(item: Column) -> Column:
        distance = distance_m(
            F.col("latitude"),
            F.col("longitude"),
            item["venue_latitude"],
            item["venue_longitude"],
        )
        return distance > SEARCH_RADIUS_M

    audited = load_responses(Tables(spark, data_dir)).select(
        "response_id",
        "postal_code",
        "status",
        F.array_size("items").alias("item_count"),
        (F.array_size("items") >= SEARCH_LIMIT).alias("capped"),
        F.array_size(F.filter("items", lambda item: item["venue"].isNull())).alias(
            "unnamed"
        ),
        F.array_size(F.filter("items", lambda item: item["category"].isNull())).alias(
            "uncategorised"
        ),
        F.array_size(F.filter("items", is_outside_radius)).alias("too_far"),
    )
    return audited.distinct()


def venue_request_plan(
    spark: SparkSession, data_dir: str, *, max_age_days: int = 180
) -> DataFrame:
    """List the search requests needed for areas with no responses, only failed responses or stale responses.

    Age is measured from the latest stored response, so the plan is reproducible. No requests are sent.
    """
    tables = Tables(spark, data_dir)
    fetched_us = F.unix_micros("fetched_at")
    as_of_us = tables.read("venue_responses").select(F.max(fetched_us)).scalar()
    request_history = (
        load_responses(tables, ["service_id"])
        .groupBy("postal_code")
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.when(F.col("status") == "usable", fetched_us)).alias("answered"),
        )
    )
    reason = (
        F.when(F.col("attempts").isNull(), "never")
        .when(F.col("answered").isNull(), "failed")
        .when(
            as_of_us - F.col("answered") > max_age_days * MICROSECONDS_PER_DAY, "stale"
        )
    )
    request = F.format_string(
        f"ll=%.6f,%.6f&radius={SEARCH_RADIUS_M}&limit={SEARCH_LIMIT}",
        "latitude",
        "longitude",
    )
    areas = tables.read("postal_areas").filter(
        is_valid_point(F.col("latitude"), F.col("longitude"))
    )
    candidates = areas.join(request_history, "postal_code", "left")
    return candidates.select(
        "postal_code", reason.alias("reason"), request.alias("request")
    ).dropna(subset="reason")


def approx_distinct_venues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct venues found per city, and write mergeable HyperLogLog sketches."""
    tables = Tables(spark, data_dir)
    sketches = venue_sketches(
        load_responses(tables, ["service_id"]), tables.read("postal_areas")
    )
    return estimate_distinct_venues(
        Output(spark, output_dir).write("venue_sketches", sketches)
    )


def load_responses(tables: Tables, fields: Sequence[str] = VENUE_FIELDS) -> DataFrame:
    """Load all stored responses, including duplicates, parsing only the given item fields."""
    return parse_responses(
        tables.spread("venue_responses", tables.read("venue_responses")), fields
    )


def explode_venues(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per item, numbered in stored order."""
    items = responses.select(
        "postal_code",
        "latitude",
        "longitude",
        F.posexplode("items").alias("item_no", "item"),
    )
    return items.select("postal_code", "item_no", "latitude", "longitude", "item.*")


def venue_sketches(responses: DataFrame, areas: DataFrame) -> DataFrame:
    """Aggregate non-null venue ids per city into an occurrence count (`sightings`) and a HyperLogLog `sketch`."""
    # Hash the ids to shorten them and to count empty strings, which the sketch would otherwise skip.
    hashed_ids = F.transform(
        F.array_compact("items.service_id"), lambda service_id: F.xxhash64(service_id)
    )
    deduped = (
        usable(responses)
        .select("response_id", "postal_code", hashed_ids.alias("ids"))
        .distinct()
    )
    joined = skew_join(
        deduped,
        areas.select("postal_code", "city").dropna(),
        ["postal_code"],
        spread_by="response_id",
    )
    by_city = joined.select("city", F.explode("ids").alias("id")).groupBy("city")
    return by_city.agg(
        F.count("*").alias("sightings"),
        F.hll_sketch_agg("id", SKETCH_BITS).alias("sketch"),
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches from multiple batches into one per city. The batches must not share responses."""
    by_city = sketches.groupBy("city")
    return by_city.agg(
        F.sum("sightings").alias("sightings"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_venues(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct venue count from each sketch."""
    return sketches.select(
        "city", "sightings", F.hll_sketch_estimate("sketch").alias("venue_estimate")
    )
