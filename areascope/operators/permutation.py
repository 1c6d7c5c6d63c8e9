"""A distributed permutation test of the variance explained by labels, for many groups of any size at once.

No task holds more than one block of a group. A uniform permutation of the labels is equivalent to sampling each
block's label counts and then permuting within blocks. The counts are sampled by repeatedly bisecting the group with
hypergeometric draws. Each draw is seeded by the range it splits, so blocks compute consistent counts independently.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.functions.values import evaluate_once
from areascope.operators.ranking import with_global_row_number
from areascope.operators.skew import skew_join
from areascope.runtime import group_without_coalescing, materialize

# Maximum number of values held by a task, which keeps one copy of its block per permutation.
VALUES_PER_BLOCK = 2_000_000
# Absolute tolerance for treating values, and explained variance fractions, as equal.
TOLERANCE = 1e-9


def run_permutation_test(
    rows: DataFrame,
    group: str,
    key: str,
    label: str,
    value: str,
    num_permutations: int,
    seed: int,
) -> DataFrame:
    """Return `row_count`, `label_count`, the fraction of variance `explained` and its `p_value` for each `group`.

    The p-value is the fraction of labellings that explain at least as much variance, among the observed one and
    `num_permutations` random ones. `explained` and `p_value` are null for groups with one label or constant values.
    Rows containing a null are dropped. `key` identifies a row within its group, and makes the permutations
    independent of row order.
    """
    if num_permutations < 1:
        raise ValueError("Make at least one shuffle.")
    renamed = rows.select(group, key, label, F.col(value).cast("double")).toDF(
        "group", "key", "label", "value"
    )
    ordered = with_global_row_number(
        materialize(renamed.dropna()), ["group", "key"], "position"
    )
    groups = materialize(_compute_group_stats(ordered))

    block_size = max(VALUES_PER_BLOCK // num_permutations, 1)
    testable = groups.filter((F.size("labels") > 1) & (F.col("spread") > TOLERANCE))
    blocked_rows = skew_join(
        ordered, testable, ["group"], spread_by="position", size="row_count"
    ).withColumns(
        {
            "block": F.expr(f"(position - start) div {block_size}"),
            "slot": F.array_position("labels", F.col("label")) - 1,
            "deviation": F.col("value") - F.col("mean"),
            "entropy": F.shiftrightunsigned(F.xxhash64("group", F.lit(seed)), 1),
        }
    )
    # Most groups fit in one block, so a single task produces their final sums and no further shuffle is needed.
    is_multi_block = F.col("row_count") > block_size
    complete_sums, partial_sums = (
        _compute_block_sums(
            blocked_rows.filter(condition), num_permutations, block_size
        )
        for condition in (~is_multi_block, is_multi_block)
    )
    results = groups.join(
        _compute_test_results(
            complete_sums.unionByName(_merge_block_sums(partial_sums)), num_permutations
        ),
        "group",
        "left",
    )
    label_count = F.size("labels").alias("label_count")
    return results.select(
        F.col("group").alias(group), "row_count", label_count, "explained", "p_value"
    )


def sample_block_label_counts(
    sizes: np.ndarray, block: int, block_size: int, num_permutations: int, entropy: int
) -> np.ndarray:
    """Sample one block's label counts for each permutation, given the whole group's label counts in `sizes`."""
    counts = np.tile(sizes, (num_permutations, 1))
    low = 0
    high = -(-int(sizes.sum()) // block_size)
    while high - low > 1:
        rng = np.random.default_rng([entropy, low, high])
        mid = (low + high) // 2
        left_counts = np.empty_like(counts)
        remaining = np.full(num_permutations, (mid - low) * block_size)
        for i in range(len(sizes)):
            left_counts[:, i] = rng.hypergeometric(
                counts[:, i], counts[:, i + 1 :].sum(axis=1), remaining
            )
            remaining -= left_counts[:, i]
        counts, low, high = (
            (left_counts, low, mid)
            if block < mid
            else (counts - left_counts, mid, high)
        )
    return counts


def _compute_group_stats(ordered: DataFrame) -> DataFrame:
    """Compute each group's sorted `labels` and their `sizes`, its start position, and its values' mean and range."""
    label_stats = ordered.groupBy("group", "label").agg(
        F.count("*").alias("size"),
        F.min("position").alias("start"),
        F.sum("value").alias("total"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    sorted_labels = F.sort_array(F.collect_list(F.struct("label", "size")))
    return label_stats.groupBy("group").agg(
        sorted_labels["label"].alias("labels"),
        sorted_labels["size"].alias("sizes"),
        F.sum("size").alias("row_count"),
        F.min("start").alias("start"),
        (F.sum("total") / F.sum("size")).alias("mean"),
        (F.max("high") - F.min("low")).alias("spread"),
    )


def _compute_block_sums(
    blocked_rows: DataFrame, num_permutations: int, block_size: int
) -> DataFrame:
    """Compute each block's sum of squared deviations (`squares`) and its deviation `sums` by label.

    `sums` is a flat array with the observed labelling first, followed by each permutation.
    """

    def permute_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        block_id, entropy, sizes = (
            block[name][0].as_py() for name in ("block", "entropy", "sizes")
        )
        deviations = block["deviation"].to_numpy()
        rng = np.random.default_rng([entropy, block_id, block_id + 1])
        prefix_sums = np.pad(
            rng.permuted(np.tile(deviations, (num_permutations, 1)), axis=1).cumsum(
                axis=1
            ),
            ((0, 0), (1, 0)),
        )
        end_offsets = sample_block_label_counts(
            np.array(sizes), block_id, block_size, num_permutations, entropy
        ).cumsum(axis=1)
        permuted_sums = np.diff(
            np.take_along_axis(prefix_sums, end_offsets, axis=1), prepend=0
        )
        sums = np.append(
            np.bincount(block["slot"].to_numpy(), deviations, len(sizes)), permuted_sums
        )
        sum_squares = deviations @ deviations
        return pa.table(
            {
                "group": block["group"].take([0]),
                "sizes": [sizes],
                "squares": [sum_squares],
                "sums": [sums],
            }
        )

    projected = blocked_rows.select(
        "group", "sizes", "block", "entropy", "position", "slot", "deviation"
    )
    group_type = dict(projected.dtypes)["group"]
    schema = (
        f"group {group_type}, sizes array<bigint>, squares double, sums array<double>"
    )
    return group_without_coalescing(projected, "group", "block").applyInArrow(
        permute_block, schema
    )


def _merge_block_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge the per-block output of `_compute_block_sums` into one row per group."""
    exploded = partial_sums.select(
        "group", "sizes", "squares", F.posexplode("sums").alias("cell", "sum")
    )
    totals = exploded.groupBy("group", "sizes", "cell").agg(
        F.sum("squares").alias("squares"), F.sum("sum").alias("sum")
    )
    ordered_sums = F.sort_array(F.collect_list(F.struct("cell", "sum")))["sum"]
    return totals.groupBy("group", "sizes").agg(
        F.max("squares").alias("squares"), ordered_sums.alias("sums")
    )


def _compute_test_results(groups: DataFrame, num_permutations: int) -> DataFrame:
    def build_sum_sql(array_sql: str) -> str:
        return f"aggregate({array_sql}, 0D, (so_far, number) -> so_far + number)"

    # Correct for rounding error in the mean, without which the deviations would sum to 0.
    correction_sql = f"pow({build_sum_sql('slice(sums, 1, size(sizes))')}, 2) / {build_sum_sql('sizes')}"
    between_ss_sql = build_sum_sql(
        "zip_with(slice(sums, deal * size(sizes) + 1, size(sizes)), sizes, (sum, n) -> sum * sum / n)"
    )
    fractions_sql = f"transform(sequence(0, {num_permutations}), deal -> try_divide({between_ss_sql} - drift, squares - drift))"
    scored = groups.withColumn("drift", F.expr(correction_sql)).select(
        "group", evaluate_once(F.expr(fractions_sql)).alias("fractions")
    )
    observed = F.col("fractions")[0]
    extreme_count = F.size(
        F.filter("fractions", lambda fraction: fraction >= observed - TOLERANCE)
    )
    explained = F.when(observed < TOLERANCE, 0.0).otherwise(
        F.least(observed, F.lit(1.0))
    )
    return scored.select(
        "group",
        explained.alias("explained"),
        (extreme_count / (num_permutations + 1)).alias("p_value"),
    )
