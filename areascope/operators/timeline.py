"""Operators for ordered rows and validity periods that scale to groups of any size.

A period is the half-open interval [`valid_from`, `valid_to`). A null `valid_to` means it is open-ended.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascope.functions.values import nested_literal
from areascope.operators.skew import skew_join_with_exact_counts
from areascope.runtime import materialize

PERIOD_COLUMNS = ("valid_from", "valid_to")

# Time bucket width grows by this many bits from one scale to the next.
_SCALE_BITS = 3
_MAX_TIMESTAMP = 2**63 - 1


def with_previous_non_null(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], **columns: str
) -> DataFrame:
    """For each `name=column`, add `name` with the last non-null value of `column` in the group's preceding rows.

    A single window would send a whole group to one task. Instead, rows are range-partitioned and each partition's last
    values are carried forward to later ones. Null keys form a group. Ties in `order_by` are ordered arbitrarily.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = materialize(partitioned.withColumns(id_cols)).withColumn(
        "_group", F.struct(*keys)
    )

    def previous_non_null(
        column: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(column, ignorenulls=True).over(window)

    def last_non_null(column: str) -> Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("_place")))

    range_keys = ["_group", "_range"]
    carry_cols = {f"_{name}": column for name, column in columns.items()}
    last_values = indexed.groupBy(*range_keys).agg(
        *(last_non_null(column).alias(name) for name, column in carry_cols.items())
    )
    carried_values = last_values.withColumns(
        {name: previous_non_null(name, ["_group"], "_range") for name in carry_cols}
    )
    # Only a partition's first group can start in an earlier one, so this broadcasts at most one row per partition.
    joined = indexed.join(
        F.broadcast(carried_values.dropna(how="all", subset=list(carry_cols))),
        range_keys,
        "left",
    )
    previous_values = {
        name: F.coalesce(previous_non_null(column, range_keys, "_place"), f"_{name}")
        for name, column in columns.items()
    }
    return joined.withColumns(previous_values).select(*df.columns, *columns)


def with_valid_to(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `valid_to` as the next `valid_from` in the group. `valid_from` must be unique within each group."""
    return with_previous_non_null(
        df, keys, [F.desc("valid_from")], valid_to="valid_from"
    )


def join_point_in_time(
    periods: DataFrame, events: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Join each event to the materialized `periods` that match its keys and are valid at its `timestamp_col`.

    Time bucketing avoids a cross product per key. Each period is assigned to the one or two buckets it overlaps, at
    a scale close to its own duration, and each event probes its bucket at every scale in use.
    """
    start = F.unix_micros("valid_from")
    end = F.coalesce(F.unix_micros("valid_to") - 1, F.lit(_MAX_TIMESTAMP))
    duration_bits = F.length(
        F.bin(F.coalesce(F.try_subtract(end, start), F.lit(_MAX_TIMESTAMP)))
    )
    with_scale = periods.filter(start <= end).withColumn(
        "_scale", (F.ceil(duration_bits / _SCALE_BITS) * _SCALE_BITS).cast("int")
    )
    scales = with_scale.agg(F.collect_set("_scale")).first()[0]

    def time_bucket(micros: Column) -> Column:
        return F.call_function("shiftright", micros, F.col("_scale"))

    bucketed_periods = with_scale.withColumn(
        "_cell", F.explode(F.sequence(time_bucket(start), time_bucket(end)))
    )
    probes = events.withColumn("_row", F.xxhash64("*"))
    probes = probes.withColumn(
        "_scale", F.explode(nested_literal(scales, "array<int>"))
    )
    probes = probes.withColumn("_cell", time_bucket(F.unix_micros(timestamp_col)))
    candidates = skew_join_with_exact_counts(
        probes, bucketed_periods, [*keys, "_scale", "_cell"], spread_by="_row"
    )
    return candidates.filter(F.unix_micros(timestamp_col).between(start, end)).drop(
        "_row", "_scale", "_cell"
    )


def join_overlapping_periods(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join two materialized tables on equal keys and overlapping periods, returning each pair with its overlap."""

    def join_starting_within(later: DataFrame, earlier: DataFrame) -> DataFrame:
        starts = later.withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})
        return join_point_in_time(
            earlier, starts.filter("_to IS NULL OR _to > _from"), keys, "_from"
        )

    pairs = join_starting_within(left, right).unionByName(
        join_starting_within(right, left).filter("_from > valid_from")
    )
    overlap_cols = {
        "valid_from": F.col("_from"),
        "valid_to": F.least("valid_to", "_to"),
    }
    return pairs.withColumns(overlap_cols).drop("_from", "_to")


def as_of(periods: DataFrame, timestamp: Column) -> DataFrame:
    """Return the rows valid at `timestamp`, without the period columns."""
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    return periods.filter((F.col("valid_from") <= timestamp) & not_expired).drop(
        *PERIOD_COLUMNS
    )
