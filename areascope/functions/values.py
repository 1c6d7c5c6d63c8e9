"""Helpers for numbers, dates and literals."""

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROSECONDS_PER_DAY = 86_400_000_000


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a literal column with a single `lit` call, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike with `createDataFrame`, reading it needs no Python worker."""
    names = [field.split()[0] for field in schema.split(",")]
    return spark.tvf.inline(
        nested_literal(
            [dict(zip(names, row)) for row in rows], f"array<struct<{schema}>>"
        )
    )


def evaluate_once(value: Column) -> Column:
    """Evaluate `value` once per row, regardless of downstream use. Can be used only once per `select`.

    Predicate pushdown inlines a column's expression into every filter on it, including the null checks inferred
    from joins. Wrapping the expression in a generator prevents this.
    """
    return F.explode(F.array(value))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar month in UTC, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    days = F.round(
        (micros - F.pmod(micros, F.lit(MICROSECONDS_PER_DAY))) / MICROSECONDS_PER_DAY
    )
    return F.trunc(F.date_from_unix_date(days.cast("int")), "month")


def assign_holdout_split(is_labelled: Column, key: Column) -> Column:
    """Assign labelled rows to 'test' if `key` is divisible by 5, otherwise 'train'. Unlabelled rows get 'unknown'."""
    return F.when(
        is_labelled, F.when(key % 5 == 0, "test").otherwise("train")
    ).otherwise("unknown")
