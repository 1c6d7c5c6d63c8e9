"""Ordered, table-driven replacement rules that normalise names across sources."""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascope.functions.text import escape_replacement
from areascope.functions.values import nested_literal, evaluate_once
from areascope.operators.aliases import with_final_names
from areascope.runtime import collect_bounded

# Every row is evaluated against all shared rules and all rules for its file, so both counts are limited.
MAX_RULES = 100_000
# Up to this many rules are inlined as nested expressions, whose patterns are compiled once per task.
MAX_INLINED_RULES = 64

# Backreferences, named groups, flags and quoting can interfere with other patterns in a combined regex.
_NOT_COMBINABLE = re.compile(r"\\[1-9kQ]|\(\?(?!:)")
_RULES_TYPE = "array<struct<rule_id: bigint, pattern: string, text: string, first_row: bigint, last_row: bigint>>"


class NameRuleSet:
    """The rules of a `name_rules` table. Each is applied once, in `rule_id` order, to the previous rule's output.

    A rule with a pattern (a Java regular expression) replaces every match with its literal text. A rule without
    one overwrites the value on a range of rows. Empty or invalid patterns are ignored. Rules without a `file_id`
    are shared by all inputs; per-file rules grow in number with the input and are joined on `file_id`.

    Every name is checked against every rule, so long lists of whole-name renames belong in `aliases`
    (see `compose_aliases`).
    """

    def __init__(self, name_rules: DataFrame, aliases: DataFrame | None = None):
        self._aliases = aliases
        pattern = F.col("find_regex")
        text = F.when(pattern.isNull(), F.col("new_text")).otherwise(
            escape_replacement(F.col("new_text"))
        )
        rule = F.struct(
            "rule_id",
            pattern.alias("pattern"),
            text.alias("text"),
            "first_row",
            "last_row",
        )

        def select_valid_rules(rules: DataFrame) -> DataFrame:
            valid_rules = rules.filter(pattern.isNull() | is_valid_regex(pattern))
            return valid_rules.select("applies_to", "file_id", rule.alias("rule"))

        shared_rules = select_valid_rules(name_rules.filter(F.col("file_id").isNull()))
        self._shared = collect_bounded(shared_rules, MAX_RULES, "rules without a file")
        self._per_file = select_valid_rules(
            name_rules.filter(F.col("file_id").isNotNull())
        )

    def rename(self, rows: DataFrame, column: str) -> DataFrame:
        """Resolve aliases in `column`. This should run before any rule is applied."""
        return (
            rows
            if self._aliases is None
            else with_final_names(rows, self._aliases, column)
        )

    def rewrite(self, text: Column, applies_to: str) -> Column:
        """Apply the shared pattern rules in the `applies_to` scope to `text`."""
        rules = [
            rule
            for rule in self._shared_rules(applies_to)
            if rule["pattern"] is not None
        ]
        if len(rules) > MAX_INLINED_RULES:
            rewritten = F.aggregate(nested_literal(rules, _RULES_TYPE), text, _replace)
        else:
            rewritten = reduce(_replace, rules, text)
        if not rules or any(_NOT_COMBINABLE.search(rule["pattern"]) for rule in rules):
            return rewritten
        # Text that initially matches no rule cannot change, so one combined regex search lets most names skip them.
        return F.when(
            text.rlike("|".join(f"(?:{rule['pattern']})" for rule in rules)), rewritten
        ).otherwise(text)

    def rewrite_lines(
        self, lines: DataFrame, column: str, applies_to: str, by_row: bool = False
    ) -> DataFrame:
        """Apply the shared rules and the rules for each line's `file_id` to `column`.

        With `by_row`, range rules are also applied, matching on `row_no` with inclusive bounds.
        """

        def apply_rule(text: Column, rule: Column) -> Column:
            result = F.when(rule["pattern"].isNotNull(), _replace(text, rule))
            if by_row:
                result = result.when(
                    F.col("row_no").between(rule["first_row"], rule["last_row"]),
                    rule["text"],
                )
            return result.otherwise(text)

        shared_rules = self._shared_rules(applies_to)
        file_rules = F.coalesce("_own", F.array())
        rewritten = F.aggregate(
            F.sort_array(
                F.concat(file_rules, nested_literal(shared_rules, _RULES_TYPE))
            ),
            column,
            apply_rule,
        )
        if shared_rules and all(rule["pattern"] is not None for rule in shared_rules):
            # Patterns read from a column are recompiled for each row. Shared rules can avoid that if they run first.
            shared_first = F.aggregate(
                file_rules, self.rewrite(F.col(column), applies_to), apply_rule
            )
            rewritten = F.when(
                F.get(file_rules, 0)["rule_id"] < shared_rules[-1]["rule_id"], rewritten
            ).otherwise(shared_first)

        file_rule_count = F.count("*").over(Window.partitionBy("file_id"))
        limit_error = F.raise_error(
            F.concat(
                F.lit(f"There are more than {MAX_RULES:,} rules for the file "),
                "file_id",
            )
        )
        scoped_rules = self._per_file.filter(
            F.col("applies_to") == applies_to
        ).withColumn("_count", file_rule_count)
        scoped_rules = scoped_rules.filter(
            F.when(F.col("_count") <= MAX_RULES, True).otherwise(limit_error)
        )
        rules_by_file = scoped_rules.groupBy("file_id").agg(
            F.sort_array(F.collect_list("rule")).alias("_own")
        )
        # Rebalancing gives this side its own shuffle, which lets AQE split the skewed partition of a very long file.
        joined = lines.join(rules_by_file.hint("rebalance"), "file_id", "left")
        return joined.withColumn(column, evaluate_once(rewritten)).drop("_own")

    def _shared_rules(self, applies_to: str) -> list[dict]:
        rules = [
            row.rule.asDict() for row in self._shared if row.applies_to == applies_to
        ]
        return sorted(rules, key=lambda rule: rule["rule_id"])


def is_valid_regex(pattern: Column) -> Column:
    """Check whether `pattern` is a non-empty regular expression that Spark can compile."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    return F.coalesce(compiled, F.lit("")) != ""


def _replace(text: Column, rule: Column | dict) -> Column:
    return F.regexp_replace(text, rule["pattern"], rule["text"])
