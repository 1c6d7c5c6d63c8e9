"""Equi-joins that handle data skew by salting hot keys.

Adaptive Query Execution splits a partition only when its input is large in bytes. That misses joins whose cost
is driven by the number of matches, and it does not apply when one side was just aggregated by the join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.functions.values import create_literal_df

ROWS_PER_PIECE = 50_000
PAIRS_PER_SALT = 5_000_000
# Limits the data collected and broadcast (two numbers per key). Any other key has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4096
MAX_BROADCAST_BYTES = 64 << 20
# Row counts per key are estimated from a 1-in-N sample. This affects partition balance, never the join result.
_SAMPLE_MODULUS = 64


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    size: str | None = None,
    many: bool = False,
    strategy: str | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of `left` by a hash of the `spread_by` column.

    Only the `right` rows of hot keys are replicated, once per salt value. Without hot keys, this is a plain join.
    Hot keys are detected eagerly, either from the `size` column of `right` (each key's left row count), if given,
    or with an extra scan of `left`, which should therefore be cheap to read. Set `many` if a key can have many
    right rows: both sides are then sampled, and salt counts account for matching pairs. `strategy` is a Spark
    join hint.

    A plain lookup against a table that Spark will broadcast needs no shuffle, so it skips detection and salting.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Copied rows would make a {how} join wrong.")
    _check_join_key_types(left, right, keys)
    if not (size or many or strategy) and will_be_broadcast(right):
        return left.join(right, list(keys), how)
    if size:
        salt_estimates = right.select(
            F.xxhash64(*keys).alias("_key"),
            (F.col(size) / ROWS_PER_PIECE).alias("_load"),
        )
    else:
        salt_estimates = _estimate_salt_counts(
            _sample(left, spread_by),
            _sample(right, "*") if many else None,
            keys,
            _SAMPLE_MODULUS,
        )
    hot_key_rows = _select_hot_keys(salt_estimates).collect()
    if not hot_key_rows:
        return left.join(right.hint(strategy) if strategy else right, list(keys), how)
    hot_keys_df = create_literal_df(
        left.sparkSession, hot_key_rows, "_key bigint, _pieces bigint"
    )
    return _salted_join(left, right, keys, how, spread_by, hot_keys_df, strategy)


def skew_join_with_exact_counts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    tasks: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner `skew_join` on inputs that are materialized or come from a shuffle.

    This triggers no job and does no sampling. Exact key counts for both sides are part of the query plan, and
    Spark computes them by reusing the shuffles that the join already reads.

    If `tasks` is set, the join uses that many partitions, which Spark will not coalesce. The result then keeps the
    salt column `_piece`, so it can be grouped by the salt and the join keys without another shuffle.
    """
    _check_join_key_types(left, right, keys)
    if not tasks and will_be_broadcast(right):
        return left.join(right, list(keys))
    # Filter null keys up front. Otherwise the join adds these filters to only one use of each side,
    # which prevents shuffle reuse.
    left, right = (
        side.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        for side in (left, right)
    )
    return _salted_join(
        left,
        right,
        keys,
        "inner",
        spread_by,
        _select_hot_keys(_estimate_salt_counts(left, right, keys)),
        tasks=tasks,
    )


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
    size: str | None = None,
) -> DataFrame:
    """Broadcast join a materialized table if its measured size is small enough, otherwise use `skew_join`."""
    # A row's JSON size, including field names, approximates its size in a hash table.
    right_size_bytes = (
        right.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if right_size_bytes <= MAX_BROADCAST_BYTES:
        return left.join(F.broadcast(right), list(keys), how)
    return skew_join(left, right, keys, how, spread_by=spread_by, size=size)


def will_be_broadcast(df: DataFrame) -> bool:
    """Whether Spark's own estimate of the table's size is within `spark.sql.autoBroadcastJoinThreshold`."""
    session_state = df.sparkSession._jsparkSession.sessionState()
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        session_state.planner()
        .JoinSelection()
        .canBroadcastBySize(plan, session_state.conf())
    )


def _check_join_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"The keys {', '.join(keys)} must have the same types on both sides."
        )


def _sample(side: DataFrame, hash_columns: str) -> DataFrame:
    # Unlike a random sample, a hash-based filter is pushed down below a deduplication shuffle.
    return side.filter(f"hash({hash_columns}, 'estimate') % {_SAMPLE_MODULUS} = 0")


def _estimate_salt_counts(
    left: DataFrame,
    right: DataFrame | None,
    keys: Sequence[str],
    sample_weight: int = 1,
) -> DataFrame:
    """Estimate the salts needed per key hash from its row or pair count, weighting each row by `sample_weight`."""

    def tag_join_side(side: DataFrame, is_left: bool) -> DataFrame:
        return side.select(
            F.xxhash64(*keys).alias("_key"), F.lit(is_left).alias("_left")
        )

    def estimate_row_count(condition: Column) -> Column:
        return F.count_if(condition) * float(sample_weight)

    tagged_keys = (
        tag_join_side(left, True)
        if right is None
        else tag_join_side(left, True).union(tag_join_side(right, False))
    )
    left_count = estimate_row_count(F.col("_left"))
    right_count = estimate_row_count(~F.col("_left"))
    return tagged_keys.groupBy("_key").agg(
        F.greatest(
            left_count / ROWS_PER_PIECE, left_count * right_count / PAIRS_PER_SALT
        ).alias("_load")
    )


def _select_hot_keys(salt_estimates: DataFrame) -> DataFrame:
    hot_keys_df = salt_estimates.filter("_load > 1").selectExpr(
        "_key", f"least(ceil(_load), {MAX_SALTS}) AS _pieces"
    )
    return hot_keys_df.orderBy(F.desc("_pieces"), "_key").limit(MAX_HOT_KEYS)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    hot_keys_df: DataFrame,
    strategy: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    def add_salt_counts(side: DataFrame) -> DataFrame:
        return side.withColumn("_key", F.xxhash64(*keys)).join(
            F.broadcast(hot_keys_df), "_key", "left"
        )

    salt_count = F.coalesce("_pieces", F.lit(1))
    salted_left = add_salt_counts(left).withColumn(
        "_piece", F.pmod(F.xxhash64(spread_by), salt_count)
    )
    replicated_right = add_salt_counts(right).withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    if tasks:
        salted_left, replicated_right = (
            side.repartition(tasks, *keys, "_piece")
            for side in (salted_left, replicated_right)
        )
    joined = salted_left.join(
        replicated_right.hint(strategy) if strategy else replicated_right,
        [*keys, "_piece"],
        how,
    )
    return (
        joined.drop("_key", "_pieces")
        if tasks
        else joined.drop("_key", "_pieces", "_piece")
    )
