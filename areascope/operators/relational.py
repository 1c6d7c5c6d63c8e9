"""DataFrame helpers for operations that Spark lacks or does not validate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.functions.values import nested_literal
from areascope.operators.skew import skew_join
from areascope.runtime import materialize


def drop_columns_strict(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising ValueError if any of them does not exist."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"Cannot drop unknown columns: {', '.join(missing_cols)}")
    return df.drop(*columns)


def suffix_overlapping_columns(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join with their overlapping non-key columns suffixed `_x` and `_y`."""
    overlapping_cols = set(left.columns) & set(right.columns) - set(join_keys)
    return (
        left.withColumnsRenamed({name: f"{name}_x" for name in overlapping_cols}),
        right.withColumnsRenamed({name: f"{name}_y" for name in overlapping_cols}),
    )


def require_unique(df: DataFrame, key: str) -> DataFrame:
    """Add a lazy uniqueness check that fails on a duplicate `key`, without an extra pass over the data."""
    non_key_aggs = [F.first(name).alias(name) for name in df.columns if name != key]
    counted = df.groupBy(key).agg(F.count("*").alias("_rows"), *non_key_aggs)
    duplicate_error = F.raise_error(
        F.concat(F.lit(f"More than one row has the {key} "), F.col(key))
    )
    return counted.filter(
        F.when(F.col("_rows") == 1, True).otherwise(duplicate_error)
    ).select(*df.columns)


def cross_join_values(
    df: DataFrame, output_col: str, values: Sequence, data_type: str
) -> DataFrame:
    """Cross join `df` with a short list of values, stored in `output_col`.

    Spark's size estimate ignores the rows that `explode` adds, so it would broadcast a table far above the
    broadcast threshold. The values are therefore looked up by a join, whose estimate grows with their number.
    """
    value = F.get(
        nested_literal(list(values), f"array<{data_type}>"), F.col("id").cast("int")
    )
    lookup = df.sparkSession.range(len(values), numPartitions=1).select(
        F.col("id").alias("_each"), value.alias(output_col)
    )
    replicated = df.withColumn(
        "_each", F.explode(nested_literal(list(range(len(values))), "array<bigint>"))
    )
    return replicated.join(F.broadcast(lookup), "_each").drop("_each")


def with_group_size(df: DataFrame, group: str, key: str, output_col: str) -> DataFrame:
    """Add the number of rows in each row's group. Unlike a window, this spreads a large group over many tasks."""
    df = materialize(df)
    group_sizes = materialize(df.groupBy(group).agg(F.count("*").alias(output_col)))
    return skew_join(df, group_sizes, [group], spread_by=key, size=output_col).select(
        *df.columns, output_col
    )


def count_non_missing(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, the table's dimensions and its non-null, non-NaN count."""

    def build_column_stats(col_index: int, name: str, data_type: str) -> Column:
        value = F.col("`" + name.replace("`", "``") + "`")
        non_missing = (
            F.when(~F.isnan(value), value)
            if data_type in ("float", "double")
            else value
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(col_index).alias("col_no"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count(non_missing).alias("filled_count"),
        )

    column_stats = [
        build_column_stats(i, name, data_type)
        for i, (name, data_type) in enumerate(df.dtypes)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
