"""Rankings and order statistics that never sort a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascope.functions.values import nested_literal
from areascope.runtime import materialize

# Up to this rank, Spark applies the per-group limit map-side, before the shuffle.
MAP_SIDE_RANKS = 1000
_NUM_SALTS = 256
# `monotonically_increasing_id` stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first `count` rows of each group, with their 1-based rank in `rank_col` if given."""
    if count < 1:
        raise ValueError("Keep at least one row per group.")

    def limit_per_group(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("_rank", row_number).filter(F.col("_rank") <= count)

    if count > MAP_SIDE_RANKS:
        df = limit_per_group(df, *keys, F.pmod(F.xxhash64("*"), F.lit(_NUM_SALTS)))
    ranked = limit_per_group(df, *keys)
    return (
        ranked.withColumnRenamed("_rank", rank_col)
        if rank_col
        else ranked.drop("_rank")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort all rows and number them consecutively from 1. `order_by` must uniquely identify each row.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are collected,
    to compute each partition's offset. The result is sorted both across and within partitions.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        ordered.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = F.get(nested_literal(list(offsets), "array<bigint>"), partition_id)
    return numbered.withColumn(output_col, offset + F.col(output_col) % 2**_ROW_BITS)


def group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Compute each group's `size` and the exact `median` of `value_col`. `id_col` must uniquely identify a row.

    A group's middle rows are looked up by position after one distributed sort, regardless of group size.
    """
    ordered = with_global_row_number(
        df.select(*keys, value_col, id_col), [*keys, value_col, id_col], "position"
    )
    groups = ordered.groupBy(*keys).agg(
        F.min("position").alias("start"), F.count("*").alias("size")
    )
    middle_positions = groups.selectExpr(
        *keys,
        "size",
        "explode(array(start + (size - 1) div 2, start + size div 2)) position"
    )
    middle_values = middle_positions.join(
        ordered.select("position", value_col), "position"
    )
    return middle_values.groupBy(*keys, "size").agg(F.avg(value_col).alias("median"))
