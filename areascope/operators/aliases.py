"""Compose ordered, exact-match rename rules into a single lookup table that can be applied with a join.

A rule's successor is the next rule that matches its output, so each rule has at most one. The resulting chains are
resolved by pointer jumping, with a number of joins that is logarithmic in the length of the longest chain.

A rule is either scoped to one city or shared by all cities. Shared rules are composed once. A city gets copies of
only the shared rules that lead to one of its own rules, which avoids O(cities * rules) work.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.operators.relational import require_unique
from areascope.operators.skew import skew_join_with_exact_counts, skew_join
from areascope.operators.timeline import with_previous_non_null
from areascope.runtime import materialize_as_parquet

_SHARED_SCOPE = ""


def compose_aliases(rules_df: DataFrame) -> DataFrame:
    """Resolve rename rules (`rule_id`, `city`, `old_name`, `new_name`) to a `final_name` per `city` and `old_name`.

    Each rule is applied once, in id order, to the output of earlier rules, so cycles terminate. A null city means
    all cities in both the input and the output; city-specific output rows take precedence over shared ones. Rules
    with a null name or id are ignored, identical rows are deduplicated, and different rules with the same id raise
    an error.
    """
    normalized_df = rules_df.select(
        "rule_id", _scope_key(F.col("city")).alias("scope"), "old_name", "new_name"
    )
    valid_df = require_unique(normalized_df.dropna().distinct(), "rule_id")
    linked_df = _with_shared_successors(valid_df.toDF("step", "scope", "old", "new"))
    resolved_df = _resolve_rename_chains(
        _with_successors(
            linked_df.unionByName(_copy_shared_renames_to_scopes(linked_df))
        )
    )

    earliest_df = resolved_df.groupBy("scope", "old").agg(
        F.min(F.struct("step", "final")).alias("first")
    )
    shared_df = earliest_df.filter(F.col("scope") == _SHARED_SCOPE).select(
        "old", F.col("first").alias("shared")
    )
    # A city's copy has the same step as the shared rule it came from, and takes precedence on a tie.
    final_name = F.when(
        F.col("shared.step") < F.col("first.step"), F.col("shared.final")
    ).otherwise(F.col("first.final"))
    city = F.when(F.col("scope") != _SHARED_SCOPE, F.substr("scope", F.lit(2)))
    joined_df = skew_join(earliest_df, shared_df, ["old"], "left", spread_by="scope")
    return joined_df.select(city, "old", final_name).toDF(
        "city", "old_name", "final_name"
    )


def with_final_names(
    df: DataFrame, aliases_df: DataFrame, name_col: str, output_col: str | None = None
) -> DataFrame:
    """Resolve `name_col` against a materialized `compose_aliases` table, in place or into `output_col`.

    Only shared aliases apply when `city` is null or the column is absent.
    """
    shared_df = (
        aliases_df.filter("city IS NULL")
        .select("old_name", "final_name")
        .toDF(name_col, "_shared")
    )
    joined_df = skew_join(
        df.withColumn("_row", F.xxhash64("*")),
        shared_df,
        [name_col],
        "left",
        spread_by="_row",
    )
    override_cols = []
    if "city" in df.columns:
        scoped_df = (
            aliases_df.filter("city IS NOT NULL")
            .select("city", "old_name", "final_name")
            .toDF("city", name_col, "_own")
        )
        joined_df = skew_join(
            joined_df, scoped_df, ["city", name_col], "left", spread_by="_row"
        )
        override_cols = ["_own"]
    renamed_df = joined_df.withColumn(
        output_col or name_col, F.coalesce(*override_cols, "_shared", name_col)
    )
    return renamed_df.select(*dict.fromkeys([*df.columns, output_col or name_col]))


def _scope_key(city: Column) -> Column:
    """Encode a nullable city as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), city), F.lit(_SHARED_SCOPE))


def _with_shared_successors(rules_df: DataFrame) -> DataFrame:
    """Add the step of the next shared rule matching each rule's `new` name (`feeds`) and `old` name (`forestalls`)."""
    exploded_df = rules_df.select(
        "*", F.posexplode(F.array("old", "new")).alias("side", "name")
    )
    candidates_df = exploded_df.withColumn(
        "offer",
        F.when((F.col("scope") == _SHARED_SCOPE) & (F.col("side") == 0), F.col("step")),
    )
    filled_df = with_previous_non_null(
        candidates_df, ["name"], [F.desc("step"), F.desc("side")], following="offer"
    )
    next_for_old, next_for_new = (
        F.max(F.when(F.col("side") == side, F.col("following"))) for side in (0, 1)
    )
    linked_df = filled_df.groupBy(*rules_df.columns).agg(
        next_for_new.alias("feeds"), next_for_old.alias("forestalls")
    )
    return materialize_as_parquet(linked_df)


def _copy_shared_renames_to_scopes(rules_df: DataFrame) -> DataFrame:
    """Return per-scope copies of the shared rules that lead, directly or transitively, to a rule in that scope."""
    shared_df = rules_df.filter(F.col("scope") == _SHARED_SCOPE)
    scoped_df = rules_df.filter(F.col("scope") != _SHARED_SCOPE)

    def build_join_key(name_col: str, next_step_col: str) -> Column:
        return F.struct(
            F.col(name_col).alias("name"), F.col(next_step_col).alias("until")
        ).alias("wait")

    consumers_df = scoped_df.groupBy("scope", build_join_key("old", "forestalls")).agg(
        F.max("step").alias("taken_at")
    )
    matched_df = skew_join_with_exact_counts(
        shared_df.select("step", build_join_key("new", "feeds")),
        consumers_df,
        ["wait"],
        spread_by="step",
    )
    copies_df = materialize_as_parquet(
        matched_df.filter("step < taken_at").select("scope", "step")
    )

    edges_df = shared_df.selectExpr("step AS source", "feeds AS step").dropna()
    previous_count = 0
    while (current_count := copies_df.count()) > previous_count:
        if previous_count:
            two_hop_df = skew_join(
                edges_df, edges_df.toDF("step", "beyond"), ["step"], spread_by="source"
            )
            edges_df = materialize_as_parquet(
                two_hop_df.selectExpr("source", "beyond AS step")
            )
        upstream_df = skew_join_with_exact_counts(
            edges_df, copies_df, ["step"], spread_by="source"
        ).select("scope", "source")
        copies_df = materialize_as_parquet(copies_df.union(upstream_df).distinct())
        previous_count = current_count
    return skew_join(copies_df, shared_df.drop("scope"), ["step"], spread_by="scope")


def _with_successors(rules_df: DataFrame) -> DataFrame:
    """Return each rule with the scope and step of the `next` rule that matches its output."""
    exploded_df = rules_df.select(
        "*", F.posexplode(F.array("old", "new")).alias("side", "name")
    )
    candidates_df = exploded_df.withColumn(
        "offer", F.when(F.col("side") == 0, F.col("step"))
    )
    filled_df = with_previous_non_null(
        candidates_df, ["scope", "name"], [F.desc("step"), F.desc("side")], own="offer"
    ).filter("side = 1")
    next_step = F.least("own", "feeds")
    next_scope = F.when(F.col("own") == next_step, F.col("scope")).otherwise(
        _SHARED_SCOPE
    )
    successor = F.when(
        next_step.isNotNull(),
        F.struct(next_scope.alias("scope"), next_step.alias("step")),
    )
    return filled_df.select(
        "scope", "step", "old", F.col("new").alias("final"), successor.alias("next")
    )


def _resolve_rename_chains(rules_df: DataFrame) -> DataFrame:
    """Resolve chains by pointer jumping: copy `final` and `next` from each rule's successor until no rule has one."""
    rules_df = materialize_as_parquet(rules_df)
    while not (unresolved_df := rules_df.filter("next IS NOT NULL")).isEmpty():
        successors_df = rules_df.select(
            F.struct("scope", "step").alias("next"),
            "final",
            F.col("next").alias("beyond"),
        )
        updated_df = skew_join(
            unresolved_df.drop("final"), successors_df, ["next"], spread_by="step"
        )
        updated_df = updated_df.drop("next").withColumnRenamed("beyond", "next")
        rules_df = materialize_as_parquet(
            rules_df.filter("next IS NULL").unionByName(updated_df)
        )
    return rules_df
