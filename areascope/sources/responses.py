"""Parse stored responses from the venue search API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.functions.values import evaluate_once
from areascope.operators.ranking import top_per_group
from areascope.runtime import materialize

# Request parameters used for every search.
SEARCH_RADIUS_M = 500
SEARCH_LIMIT = 100

VENUE_FIELDS = ("venue", "venue_latitude", "venue_longitude", "category")

# Maps each item field to its fragment of the `venue` schema and the path used to extract it.
_LOCATION = "location: struct<lat: double, lng: double>"
_ITEM_FIELDS = {
    "service_id": ("id: string", "item.venue.id"),
    "venue": ("name: string", "item.venue.name"),
    "venue_latitude": (_LOCATION, "item.venue.location.lat"),
    "venue_longitude": (_LOCATION, "item.venue.location.lng"),
    "category": (
        "categories: array<struct<name: string>>",
        "get(item.venue.categories, 0).name",
    ),
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# Any JSON value parses as a string, so a JSON path lookup is needed to tell a group object from a quoted string.
_ITEMS_BY_LEVEL = """transform(
    transform(
        if(get_json_object(get(untyped.parts, 0), '$.response.groups[0].items') IS NULL, NULL, from_json(
            get(from_json(get(untyped.parts, 0), 'response struct<groups: array<string>>').response.groups, 0),
            'items array<string>').items),
        item -> from_json(item, 'venue struct<id: string, name: string, location: string, categories: string>').venue),
    found -> struct(struct(
        found.id AS id,
        found.name AS name,
        try_cast(from_json(found.location, 'lat string, lng string') AS struct<lat: double, lng: double>) AS location,
        transform(from_json(found.categories, 'array<string>'), entry -> from_json(entry, 'name string')) AS categories
    ) AS venue))"""


def parse_responses(
    responses: DataFrame, fields: Sequence[str] = VENUE_FIELDS
) -> DataFrame:
    """Replace `body` with a parse `status` and the `items` of its first group, as structs of `fields`.

    `status` is 'no_body', 'malformed', 'no_items' or 'usable'. `items` is null unless the status is 'usable'.

    Spark's JSON parsers ignore trailing content after the first value. To detect it, each body is wrapped in an
    array followed by a sentinel (`seal`), and is well-formed only if the sentinel parses as the second element.
    On a schema mismatch, the body is reparsed one level at a time, so a value of the wrong type becomes null
    without affecting other values. The status never depends on `fields`.
    """
    venue_schema = ", ".join(dict.fromkeys(_ITEM_FIELDS[field][0] for field in fields))
    items_schema = f"array<struct<venue: struct<{venue_schema}>>>"
    part_schema = f"struct<response: struct<groups: array<struct<items: {items_schema}>>>, seal: bigint>"
    passthrough_columns = [column for column in responses.columns if column != "body"]

    wrapped_json = F.concat(
        F.lit('{"parts":['), "body", F.lit(',{"seal":'), "seal", F.lit("}]}")
    )
    typed = F.from_json(
        wrapped_json, f"parts array<{part_schema}>, misfit string", _STRICT_JSON_OPTIONS
    )
    untyped = F.from_json(
        wrapped_json, "parts array<string>, misfit string", _STRICT_JSON_OPTIONS
    )
    with_sentinel = responses.withColumns(
        {"seal": F.xxhash64("body"), "blank": F.coalesce("body", F.lit("")) == ""}
    )
    parsed = with_sentinel.withColumn("typed", evaluate_once(typed))
    parsed = parsed.withColumn(
        "untyped", evaluate_once(F.when(F.col("typed.misfit").isNotNull(), untyped))
    )

    def build_result_sql(source: str, sentinel_sql: str, items_sql: str) -> str:
        fields_sql = ", ".join(
            f"{_ITEM_FIELDS[field][1]} AS {field}" for field in fields
        )
        is_valid_sql = f"{source}.misfit IS NULL AND size({source}.parts) = 2 AND {sentinel_sql}.seal <=> seal"
        return f"struct({is_valid_sql} AS intact, transform({items_sql}, item -> struct({fields_sql})) AS items)"

    typed_sql = build_result_sql(
        "typed",
        "get(typed.parts, 1)",
        "get(get(typed.parts, 0).response.groups, 0).items",
    )
    fallback_sql = build_result_sql(
        "untyped", "from_json(get(untyped.parts, 1), 'seal bigint')", _ITEMS_BY_LEVEL
    )
    results = parsed.withColumn(
        "read",
        evaluate_once(F.expr(f"if(typed.misfit IS NULL, {typed_sql}, {fallback_sql})")),
    )
    status = (
        F.when(F.col("blank"), "no_body")
        .when(~F.col("read.intact"), "malformed")
        .when(F.col("read.items").isNull(), "no_items")
        .otherwise("usable")
    )
    return results.select(
        *passthrough_columns,
        status.alias("status"),
        F.when(status == "usable", F.col("read.items")).alias("items"),
    )


def usable(parsed: DataFrame) -> DataFrame:
    """Return the responses that contain an items array, even if it is empty."""
    return parsed.filter(F.col("status") == "usable").drop("status")


def get_current_responses(parsed: DataFrame) -> DataFrame:
    """Return the latest usable response for each postal code."""
    return top_per_group(usable(parsed), ["postal_code"], _order_by_latest())


def split_responses(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest usable response per postal code and all rejected responses with a `reason`, in one pass."""
    rejected_id = F.when(F.col("status") != "usable", F.col("response_id"))
    keyed = parsed.withColumn("rejected_id", rejected_id)
    deduplicated = materialize(
        top_per_group(keyed, ["postal_code", "rejected_id"], _order_by_latest()).drop(
            "rejected_id"
        )
    )
    rejected = deduplicated.filter(F.col("status") != "usable")
    return usable(deduplicated), rejected.select(
        "response_id", "postal_code", "fetched_at", F.col("status").alias("reason")
    )


def _order_by_latest() -> list[Column]:
    return [F.desc("fetched_at"), F.desc("response_id")]
