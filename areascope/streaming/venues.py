"""Streaming jobs for venue responses and catalogue changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.values import utc_month
from areascope.operators import kmeans
from areascope.operators.mixes import with_mix
from areascope.operators.spatial import locate, join_within_radius
from areascope.plans.segments.labels import load_model
from areascope.plans.venues.catalogue import VENUE_POINT_COLUMNS
from areascope.plans.venues.proximity import load_area_points
from areascope.runtime import materialize
from areascope.sinks.versioned import Output
from areascope.sources.responses import SEARCH_RADIUS_M, parse_responses, usable
from areascope.sources.tables import Tables, stream_files
from areascope.streaming.runner import (
    FILES_PER_BATCH,
    append_rows,
    foreach_batch_writer,
    deduplicate_stream,
    upsert_rows,
)


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Flatten incoming responses into an append-only item history, processing each response exactly once.

    The table is partitioned by `status`: items go to 'usable', and each unusable response has one row under its
    rejection reason. Sharing a table ensures that both are committed together.
    """
    responses = deduplicate_stream(
        Tables(spark, data_dir).stream("venue_responses", files_per_batch),
        "response_id",
    )
    items = parse_responses(responses).select(
        "*", F.posexplode_outer("items").alias("item_no", "item")
    )
    history = items.filter("item_no IS NOT NULL OR status != 'usable'").select(
        "response_id", "item_no", "postal_code", "fetched_at", "item.*", "status"
    )
    return usable(
        append_rows(
            history,
            Output(spark, output_dir),
            "response_history",
            every,
            partition_by=["status"],
        )
    )


def stream_area_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert each postal area's cluster label from its latest response, ignoring stale and unusable responses."""
    tables = Tables(spark, data_dir)
    centroids = load_model(tables)
    responses = tables.spread(
        "venue_responses", tables.stream("venue_responses", files_per_batch)
    )
    search = F.struct("fetched_at", "response_id", "items")
    latest = (
        usable(parse_responses(responses, ["category"]))
        .groupBy("postal_code")
        .agg(F.max(search).alias("search"))
    )
    cluster = F.when(
        F.col("item_count") > 0, kmeans.nearest_centre(centroids)["cluster"]
    )
    labels = with_mix(latest, F.col("search.items.category")).select(
        "postal_code", "search.response_id", "item_count", cluster.alias("cluster")
    )
    return upsert_rows(
        labels, Output(spark, output_dir), "current_labels", ["postal_code"], every
    )


def stream_nearby_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_m: float = SEARCH_RADIUS_M,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain monthly counts of upserts and distinct upserted venues near each postal area.

    The first query spatially joins each micro-batch to the areas, splitting that batch's skewed locations, and
    appends the pairs to a table. The second aggregates them. Streaming does not support exact distinct counts,
    so each pair is unpivoted into a change row and a venue row. These rows are deduplicated, which also handles
    replayed batches, and then counted by kind.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    keys = ["postal_code", "month_start"]
    areas = materialize(load_area_points(tables))
    pairs_path = output.path("nearby_changes")

    def append_pairs(changes: DataFrame) -> None:
        month = utc_month(F.col("changed_at")).alias("month_start")
        upserts = changes.filter(F.col("change_kind") == "upsert").select(
            "change_id", "venue_id", month, *VENUE_POINT_COLUMNS
        )
        nearby = join_within_radius(
            areas, locate(upserts, *VENUE_POINT_COLUMNS), radius_m, point_id="change_id"
        )
        nearby.select(*keys, "change_id", "venue_id").write.mode("append").parquet(
            pairs_path
        )

    pairs_writer = foreach_batch_writer(
        tables.stream("venue_changes", files_per_batch), append_pairs
    )
    schema = "postal_code bigint, month_start date, change_id bigint, venue_id bigint"
    pairs = stream_files(
        spark, output.folder, "nearby_changes", schema, FILES_PER_BATCH
    )
    unpivoted = pairs.selectExpr(
        *keys, "stack(2, 'change', change_id, 'venue', venue_id) AS (kind, id)"
    )
    grouped = deduplicate_stream(unpivoted, *unpivoted.columns).groupBy(*keys)
    monthly_counts = grouped.agg(
        F.count_if(F.col("kind") == "change").alias("change_count"),
        F.count_if(F.col("kind") == "venue").alias("venue_count"),
    )
    return upsert_rows(
        monthly_counts,
        output,
        "monthly_changes",
        keys,
        every,
        nearby_changes=pairs_writer,
    )
