"""Point-in-time history (SCD Type 2) of each postal area.

Each page, file and response is parsed once, regardless of the number of timestamps. Each source yields changes to one
part of an area's state: its location, its districts and rent, or its cluster. These are then merged chronologically.
"""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.operators import kmeans
from areascope.operators.mixes import with_mix
from areascope.operators.ranking import top_per_group
from areascope.operators.rules import NameRuleSet
from areascope.operators.skew import lookup_join
from areascope.operators.timeline import (
    PERIOD_COLUMNS,
    as_of,
    join_point_in_time,
    join_overlapping_periods,
    with_valid_to,
    with_previous_non_null,
)
from areascope.operators.vectors import Centres
from areascope.plans.areas.directory import load_page_tables, parse_place_records
from areascope.plans.areas.districts import DISTRICT_KEYS
from areascope.plans.rents.delivered import (
    normalize_district_pairs,
    aggregate_rents_by_code,
    mean_district_rents,
)
from areascope.plans.segments.labels import load_model
from areascope.plans.venues.searches import load_responses
from areascope.runtime import materialize, run_concurrently
from areascope.sinks.versioned import Output
from areascope.sources.delimited import (
    FILE_SERIES_KEYS,
    parse_bridge_lines,
    explode_data_lines,
    parse_rent_lines,
)
from areascope.sources.responses import usable
from areascope.sources.tables import Tables

# Mean rents within this tolerance are treated as equal, since floating-point sums depend on order.
RENT_TOLERANCE = 1e-9

_CHANGE_KEYS = ["postal_code", "valid_from"]
_STATE_COLUMNS = ("place", "rents", "label")


def area_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: DataFrame | None = None,
) -> DataFrame:
    """Write each postal area's city, districts, rent, coordinates and cluster, with one row per validity period.

    An area's state is its rent profile and the label from the saved model, based on the data delivered up to that
    time. An area without a profile has no state, so its history may have gaps. `valid_to` is exclusive, and null
    for the current period. Deliveries with the same timestamp take effect together.
    """
    tables = Tables(spark, data_dir)
    rules = NameRuleSet(tables.read("name_rules"))
    changes = run_concurrently(
        spark,
        lambda: materialize(
            place_changes(parse_place_records(load_page_tables(tables), rules))
        ),
        lambda: materialize(rent_changes(tables.read("csv_files"), rules)),
        lambda: materialize(
            label_changes(
                load_responses(tables, ["category"]), load_model(tables, model)
            )
        ),
    )
    return Output(spark, output_dir).write(
        "area_history", build_state_periods(*changes)
    )


def areas_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    at: str | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Return a point-in-time snapshot of all postal areas from a saved `area_history`.

    `at` is an ISO date or timestamp, in UTC unless it includes an offset. If omitted, the latest state is returned.
    """
    history = area_history(spark, data_dir) if history is None else history
    if at is None:
        return history.filter("valid_to IS NULL").drop(*PERIOD_COLUMNS)
    timestamp = datetime.fromisoformat(at)
    return as_of(history, F.lit(timestamp.replace(tzinfo=timestamp.tzinfo or UTC)))


def place_changes(places: DataFrame) -> DataFrame:
    """Return each postal code's `place` at every timestamp with a valid page record."""
    accepted = places.filter("reason IS NULL").withColumnRenamed(
        "fetched_at", "valid_from"
    )
    deduplicated = top_per_group(
        accepted, _CHANGE_KEYS, [F.desc("page_id"), "record_no"]
    )
    return deduplicated.select(
        *_CHANGE_KEYS, F.struct("city", "latitude", "longitude").alias("place")
    )


def label_changes(responses: DataFrame, centres: Centres) -> DataFrame:
    """Return each postal code's `label` at every timestamp with a usable response. Empty responses clear the cluster."""
    mixes = with_mix(
        usable(responses).withColumnRenamed("fetched_at", "valid_from"),
        F.col("items.category"),
    )
    cluster = F.when(F.col("item_count") > 0, kmeans.nearest_centre(centres)["cluster"])
    labels = mixes.select(
        *_CHANGE_KEYS, "response_id", F.struct(cluster.alias("cluster")).alias("label")
    )
    return top_per_group(labels, _CHANGE_KEYS, [F.desc("response_id")]).drop(
        "response_id"
    )


def rent_changes(files: DataFrame, rules: NameRuleSet) -> DataFrame:
    """Return each postal code's `rents` at every start or end of its rent periods, with null fields if none is active."""
    rent_periods = materialize(_build_pair_rent_periods(files, rules))
    boundaries = materialize(
        rent_periods.select(
            "postal_code", F.explode(F.array(*PERIOD_COLUMNS)).alias("at")
        )
        .dropna()
        .distinct()
    )
    rents = aggregate_rents_by_code(
        join_point_in_time(rent_periods, boundaries, ["postal_code"], "at"), "at"
    )
    changes = boundaries.join(rents, ["postal_code", "at"], "left").withColumnRenamed(
        "at", "valid_from"
    )
    return changes.select(
        *_CHANGE_KEYS, F.struct("combined_districts", "rent").alias("rents")
    )


def build_state_periods(
    places: DataFrame, rents: DataFrame, labels: DataFrame
) -> DataFrame:
    """Merge changes into one row per postal code and contiguous period of unchanged, non-null state."""
    changes = reduce(
        lambda acc, df: acc.join(df, _CHANGE_KEYS, "full"), (places, rents, labels)
    )
    with_previous = with_previous_non_null(
        changes,
        ["postal_code"],
        ["valid_from"],
        **{f"old_{column}": column for column in _STATE_COLUMNS},
    )
    old_state = _build_state_struct(
        *(F.col(f"old_{column}") for column in _STATE_COLUMNS)
    )
    new_state = _build_state_struct(
        *(F.coalesce(column, f"old_{column}") for column in _STATE_COLUMNS)
    )
    is_rent_unchanged = old_state["rent"].eqNullSafe(new_state["rent"]) | (
        F.abs(old_state["rent"] - new_state["rent"]) <= RENT_TOLERANCE
    )
    is_unchanged = old_state.dropFields("rent").eqNullSafe(
        new_state.dropFields("rent")
    ) & is_rent_unchanged.eqNullSafe(True)
    periods = with_valid_to(
        with_previous.filter(~is_unchanged).select(
            *_CHANGE_KEYS, new_state.alias("state")
        ),
        ["postal_code"],
    )
    return periods.filter("state IS NOT NULL").select(
        "postal_code", *PERIOD_COLUMNS, "state.*"
    )


def _build_pair_rent_periods(files: DataFrame, rules: NameRuleSet) -> DataFrame:
    """Join district-code pairs to district rents over the periods in which both source files were current."""
    file_versions = top_per_group(
        files, [*FILE_SERIES_KEYS, "issued_at"], [F.desc("file_id")]
    )
    version_starts = file_versions.select(
        *FILE_SERIES_KEYS, "file_id", F.col("issued_at").alias("valid_from")
    )
    lines, periods = run_concurrently(
        files.sparkSession,
        lambda: materialize(explode_data_lines(file_versions)),
        lambda: materialize(
            with_valid_to(version_starts, FILE_SERIES_KEYS).select(
                "file_id", *PERIOD_COLUMNS
            )
        ),
    )

    def with_validity_period(
        df: DataFrame, value_column: str, spread_by: str
    ) -> DataFrame:
        joined = lookup_join(df, periods, ["file_id"], "inner", spread_by=spread_by)
        return materialize(
            joined.select(*DISTRICT_KEYS, value_column, spread_by, *PERIOD_COLUMNS)
        )

    pairs, rents = run_concurrently(
        files.sparkSession,
        lambda: with_validity_period(
            normalize_district_pairs(parse_bridge_lines(lines), rules, "file_id"),
            "postal_code",
            "line_id",
        ),
        lambda: with_validity_period(
            mean_district_rents(parse_rent_lines(lines), rules), "rent", "group_name"
        ),
    )
    return join_overlapping_periods(pairs, rents, DISTRICT_KEYS).select(
        "postal_code", "district", "rent", *PERIOD_COLUMNS
    )


def _build_state_struct(place: Column, rents: Column, label: Column) -> Column:
    field_sources = {
        "city": place,
        "combined_districts": rents,
        "rent": rents,
        "latitude": place,
        "longitude": place,
    }
    fields = (
        source[name].alias(name)
        for name, source in (field_sources | {"cluster": label}).items()
    )
    return F.when(
        place.isNotNull() & rents["combined_districts"].isNotNull(), F.struct(*fields)
    )
