"""Apply the venue change feed to the catalogue and to the counts derived from it.

Catalogue rows and changes are converted to a common record schema, and a venue's latest record is its current state.
Deletes are kept as tombstones. Applying the feed is therefore idempotent and independent of batching and order.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.values import create_literal_df
from areascope.operators.ranking import top_per_group
from areascope.operators.spatial import locate, join_to_places, sums_per_position
from areascope.plans.venues.catalogue import VENUE_POINT_COLUMNS
from areascope.plans.venues.proximity import load_area_positions
from areascope.runtime import materialize
from areascope.sinks.keyed import KeyedTable
from areascope.sinks.versioned import Output
from areascope.sources.responses import SEARCH_RADIUS_M
from areascope.sources.tables import Tables

_VALUE_COLUMNS = ("venue", *VENUE_POINT_COLUMNS, "category", "postal_code")
_COUNT_KEYS = ["postal_code", "category"]


def venue_catalog_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed of upserts and deletes into the catalogue and return the active venues.

    The first run starts from `venues`; later runs in the same directory start from the merged catalogue. The
    output is partitioned into `deleted=false` and `deleted=true`. The latter holds tombstones, which prevent a
    late-arriving upsert from restoring a deleted venue.
    """
    tables = Tables(spark, data_dir)
    catalogue = Output(spark, output_dir).table("venue_catalogue")
    incoming = changes_to_records(tables.read("venue_changes"))
    if catalogue.exists():
        merged = apply_records(catalogue.read(incoming.schema), incoming)
    else:
        merged = get_latest_records(
            venues_to_records(tables.read("venues")).unionByName(incoming)
        )
    written = catalogue.write(merged, partition_by=["deleted"])
    return written.filter(~F.col("deleted")).select(
        "venue_id", *_VALUE_COLUMNS, "updated_at"
    )


def category_counts_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_m: float = SEARCH_RADIUS_M,
) -> DataFrame:
    """Refresh the stored category counts per postal area from the change feed and return the counts before and after.

    `count_before` covers the base catalogue; `count_after` includes all changes applied in the output directory.
    A full recompute happens on the first run and whenever the base catalogue, the areas or the radius change.
    Otherwise only changed venues are joined to the areas, and only the affected areas are written.
    """
    tables = Tables(spark, data_dir)
    counts = CategoryCounts(
        Output(spark, output_dir),
        load_area_positions(tables),
        tables.read("venues"),
        radius_m,
    )
    counts.apply(tables.read("venue_changes"))
    before = counts.initial().withColumnRenamed("venue_count", "count_before")
    after = counts.read().withColumnRenamed("venue_count", "count_after")
    return before.join(after, _COUNT_KEYS, "full").fillna(
        0, ["count_before", "count_after"]
    )


def venues_to_records(venues: DataFrame) -> DataFrame:
    """Convert catalogue rows to records with a null `change_id`."""
    return venues.selectExpr(
        "venue_id",
        *_VALUE_COLUMNS,
        "updated_at",
        "bigint(NULL) AS change_id",
        "false AS deleted",
    )


def changes_to_records(changes: DataFrame) -> DataFrame:
    """Convert upserts and deletes to records, ignoring any other kind of change."""
    return changes.filter(F.col("change_kind").isin("upsert", "delete")).selectExpr(
        "venue_id",
        *_VALUE_COLUMNS,
        "changed_at AS updated_at",
        "change_id",
        "change_kind = 'delete' AS deleted",
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per venue. A change must be strictly newer than the catalogue row to replace it."""
    return top_per_group(
        records,
        ["venue_id"],
        [F.desc_nulls_last("updated_at"), F.desc_nulls_first("change_id")],
    )


def apply_records(state: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge `incoming` into `state`, keeping one record per venue. Venues with no incoming record are unchanged."""
    changed_ids = incoming.select("venue_id").distinct()
    candidates = state.join(changed_ids, "venue_id", "left_semi").unionByName(incoming)
    return state.join(changed_ids, "venue_id", "left_anti").unionByName(
        get_latest_records(candidates)
    )


class CategoryCounts:
    """Incrementally maintained venue counts per area and category, for a catalogue plus the changes applied so far.

    One keyed table stores three kinds of entry so that they commit atomically: 'area' (an area's counts), 'venue'
    (a changed venue's latest change) and 'basis' (a fingerprint of the base catalogue, areas and radius).
    """

    def __init__(
        self, output: Output, areas: DataFrame, venues: DataFrame, radius_m: float
    ):
        self._areas, self._radius_m = areas, radius_m
        self._catalogue = venues_to_records(venues).drop("venue", "postal_code")
        self._basis = _content_hash(radius_m, areas, self._catalogue)
        self._output = output.labelled(f"{self._basis:x}")
        record_type = self._catalogue.schema.simpleString()
        schema = f"kind string, id bigint, category string, venue_count bigint, change {record_type}"
        self._table = KeyedTable(
            output.table("category_counts"), ["kind", "id"], schema
        )

    def initial(self) -> DataFrame:
        """Return the base catalogue's counts before any changes. They are written once per input fingerprint."""
        if not self._output.holds("initial_category_counts"):
            venues = self._catalogue.select(
                "venue_id", "category", *VENUE_POINT_COLUMNS
            ).distinct()
            self._output.write(
                "initial_category_counts",
                self._count(venues.withColumn("sign", F.lit(1))),
            )
        return self._output.read("initial_category_counts")

    def read(self) -> DataFrame:
        """Return the current counts as `postal_code`, `category` and a positive `venue_count`."""
        return self._entries("area").selectExpr(
            "id AS postal_code", "category", "venue_count"
        )

    def apply(self, changes: DataFrame) -> None:
        """Update the counts by subtracting each changed venue's old state and adding its new state."""
        incoming = changes_to_records(changes).select(*self._catalogue.columns)
        applied = self._entries("venue").select("change.*")
        if not self._entries("basis").filter(F.col("id") == self._basis).isEmpty():
            entries, affected_areas = self._refreshed(self.read(), applied, incoming)
            self._table.upsert(
                entries,
                withdrawn=affected_areas.selectExpr(
                    "'area' AS kind", "postal_code AS id"
                ),
            )
            return
        entries, affected_areas = self._refreshed(
            self.initial(), applied.limit(0), applied.unionByName(incoming)
        )
        unchanged_entries = _to_area_entries(
            self.initial().join(affected_areas, "postal_code", "left_anti")
        )
        basis_entry = create_literal_df(
            self._output.spark, [("basis", self._basis)], "kind string, id bigint"
        )
        self._table.replace(_union_entries(entries, unchanged_entries, basis_entry))

    def _refreshed(
        self, counts: DataFrame, applied: DataFrame, incoming: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return updated entries for newly changed venues and their areas, along with the affected postal codes."""
        candidates = applied.join(incoming, "venue_id", "left_semi").unionByName(
            incoming
        )
        pending = materialize(
            get_latest_records(candidates).join(
                applied, ["venue_id", "change_id"], "left_anti"
            )
        )
        old_state = materialize(
            get_latest_records(
                self._catalogue.unionByName(applied).join(
                    pending, "venue_id", "left_semi"
                )
            )
        )
        new_state = materialize(get_latest_records(old_state.unionByName(pending)))
        signed_records = old_state.withColumn("sign", F.lit(-1)).unionByName(
            new_state.withColumn("sign", F.lit(1))
        )
        deltas = materialize(self._count(signed_records.filter(~F.col("deleted"))))

        affected_areas = deltas.select("postal_code").distinct()
        grouped = (
            counts.join(affected_areas, "postal_code", "left_semi")
            .unionByName(deltas)
            .groupBy(*_COUNT_KEYS)
        )
        updated_counts = grouped.agg(F.sum("venue_count").alias("venue_count")).filter(
            "venue_count > 0"
        )
        record = F.struct(*self._catalogue.columns).alias("change")
        venue_entries = pending.select(
            F.lit("venue").alias("kind"), F.col("venue_id").alias("id"), record
        )
        return (
            _union_entries(_to_area_entries(updated_counts), venue_entries),
            affected_areas,
        )

    def _count(self, venues: DataFrame) -> DataFrame:
        """Sum `sign` over nearby venues per area and category, dropping zero sums."""
        points = locate(venues.dropna(subset="category"), *VENUE_POINT_COLUMNS)
        measures = {"venue_count": F.col("sign")}
        sums = sums_per_position(
            self._areas,
            points,
            self._radius_m,
            "category",
            measures,
            point_id="venue_id",
        )
        return join_to_places(
            sums.filter("venue_count != 0"), self._areas, "postal_code"
        )

    def _entries(self, kind: str) -> DataFrame:
        return self._table.read().filter(F.col("kind") == kind)


def _to_area_entries(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "'area' AS kind", "postal_code AS id", "category", "venue_count"
    )


def _union_entries(*entries: DataFrame) -> DataFrame:
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), entries
    )


def _content_hash(setting: float, *dfs: DataFrame) -> int:
    """Hash a setting together with the DataFrames' rows, independent of row order and file layout."""
    row_hashes = reduce(
        DataFrame.union, (df.select(F.xxhash64("*").alias("hash")) for df in dfs)
    )
    hash_sum = F.sum(F.col("hash").cast("decimal(28, 0)"))
    return row_hashes.agg(
        F.shiftrightunsigned(F.xxhash64(hash_sum, F.lit(float(setting))), 1)
    ).first()[0]
