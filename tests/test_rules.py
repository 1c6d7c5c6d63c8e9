import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from areascope.operators import rules as rules_module
from areascope.operators.rules import NameRuleSet
from areascope.plans.coverage import name_rule_audit
from areascope.plans.venues.catalogue import canonicalize_names
from areascope.sources.tables import SCHEMAS
from tests.support import day, append_input_tables, rows


def make_rule_book(spark, *rules: tuple) -> NameRuleSet:
    """Build a rule set from (file_id, pattern, text, first_row, last_row) tuples.

    Rules apply in the given order but are stored in reverse.
    """
    rule_rows = [
        (rule_id, "bridge", *rule, None, None)[:7] for rule_id, rule in enumerate(rules)
    ]
    return NameRuleSet(spark.createDataFrame(rule_rows[::-1], SCHEMAS["name_rules"]))


def apply_rewrite_rules(spark, rules: NameRuleSet, *texts: str | None) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [
        row[0] for row in df.select(rules.rewrite(F.col("text"), "bridge")).collect()
    ]


@pytest.mark.parametrize("inlined", [64, 1])
def test_rules_apply_once_in_order_with_literal_replacements(
    spark, monkeypatch, inlined
):
    monkeypatch.setattr(rules_module, "MAX_INLINED_RULES", inlined)
    rules = make_rule_book(
        spark,
        (None, "c", "never"),
        (None, "a", "ab"),
        (None, "(b)", r"$1\c"),
        (None, "^x$", ""),
    )
    assert apply_rewrite_rules(spark, rules, "aA", "x", "z", None) == [
        r"a$1\cA",
        "",
        "z",
        None,
    ]


def test_rewrite_ignores_empty_invalid_and_out_of_scope_rules(spark):
    rules = make_rule_book(
        spark,
        (None, "", "!"),
        (None, "(a", "!"),
        (None, "*a", "!"),
        (None, None, "!", 0, 9),
        (7, "a", "!"),
    )
    assert apply_rewrite_rules(spark, rules, "a") == ["a"]


def test_pattern_backreferences_are_preserved(spark):
    assert apply_rewrite_rules(
        spark, make_rule_book(spark, (None, "(x)", "y"), (None, r"(o)\1", "0")), "moon"
    ) == ["m0n"]


def test_file_and_global_rules_apply_in_rule_id_order(spark):
    rules = make_rule_book(
        spark, (1, "a", "b"), (None, "b", "c"), (1, "c", "d"), (2, "c", "e")
    )
    lines = spark.createDataFrame(
        [(file_id, "ab") for file_id in (1, 2, 3)], "file_id bigint, name string"
    )
    assert rows(rules.rewrite_lines(lines, "name", "bridge")) == [
        (1, "dd"),
        (2, "ae"),
        (3, "ac"),
    ]


def test_row_range_rules_are_inclusive_and_chain_with_later_rules(spark):
    rules = make_rule_book(
        spark,
        (1, None, "$x", 1, 3),
        (None, None, "y", 3, 3),
        (1, None, "open", 0, None),
        (1, "y", "z"),
    )
    lines = spark.createDataFrame(
        [(1, row_no, "a") for row_no in range(5)],
        "file_id bigint, row_no bigint, name string",
    )
    rewritten = rules.rewrite_lines(lines, "name", "bridge", by_row=True)
    assert [name for _, _, name in rows(rewritten)] == ["a", "$x", "$x", "z", "a"]
    assert rows(rules.rewrite_lines(lines, "name", "bridge")) == rows(lines)


def test_exceeding_global_rule_limit_raises(spark, monkeypatch):
    monkeypatch.setattr(rules_module, "MAX_RULES", 1)
    with pytest.raises(ValueError, match="more than 1 rules"):
        make_rule_book(spark, (None, "a", "b"), (None, "b", "c"))


def test_changed_flag_is_set_only_when_final_value_differs(spark, tmp_path):
    venues = [
        (1, "a", 0.0, 0.0, None, 1, None),
        (2, None, 0.0, 0.0, "1", 1, None),
        (3, *[None] * 6),
    ]
    replacements = [("a", "b"), ("b", "a"), ("1", "")]
    rules = [
        (rule_id, "venue", None, old, new, None, None)
        for rule_id, (old, new) in enumerate(replacements)
    ]
    assert rows(
        canonicalize_names(
            spark, append_input_tables(tmp_path, venues=venues * 2, name_rules=rules)
        )
    ) == [
        (1, "a", None, 1, False),
        (2, None, "", 1, True),
        (3, None, None, None, False),
    ]


def test_audit_reports_why_rules_are_inactive(spark, tmp_path):
    cases = {
        "active": ("rent_after", 2, "a", "", None, None),
        "unknown_sort": ("street", None, "a", "", None, None),
        "bad_pattern": ("venue", None, "[a", "", None, None),
        "bad_range": ("bridge", None, None, "", 3, None),
        "unknown_file": ("bridge", 9, None, "", 0, 0),
        "wrong_file_kind": ("place", 2, "a", "", None, None),
        "superseded_file": ("rent_before", 1, "a", "", None, None),
    }
    file_versions = [
        (file_id, "rent", "sheet", "Town", day(file_id), "") for file_id in (1, 2)
    ]
    rule_rows = [(rule_id, *rule) for rule_id, rule in enumerate(cases.values())]
    audit = name_rule_audit(
        spark,
        append_input_tables(tmp_path, csv_files=file_versions, name_rules=rule_rows),
    )
    assert rows(audit, "rule_id", "status") == list(enumerate(cases))


def test_exceeding_per_file_rule_limit_raises(spark, monkeypatch):
    monkeypatch.setattr(rules_module, "MAX_RULES", 2)
    rules_df = spark.createDataFrame(
        [(n, "bridge", 7, "a", "b", None, None) for n in range(3)],
        SCHEMAS["name_rules"],
    )
    lines = spark.createDataFrame([(7, "a")], "file_id bigint, district string")
    with pytest.raises(PySparkException, match="more than 2 rules for the file 7"):
        NameRuleSet(rules_df).rewrite_lines(lines, "district", "bridge").collect()
