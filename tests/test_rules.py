"""The rule model: catalog phrases, rule sets and the catalog self-check."""

import pytest

from fundcheck.operators import validate
from fundcheck.operators.rules import (
    PAYMENT_CATALOG,
    CatalogError,
    RuleSet,
    as_run_rules,
    declared_rules,
    overlapping_rules,
    parse_phrase,
    require_consistent,
    rule_from_catalog,
    rules_from_table,
)
from tests.rows import frame, payment


def test_phrases():
    assert parse_phrase("", True) is None
    assert parse_phrase("X or 0", True) == (("X", "0"), False)
    assert parse_phrase("<> F,G or H", True) == (("F", "G", "H"), True)
    assert parse_phrase("= F,G or H", True) == (("F", "G", "H"), False)
    assert parse_phrase("<>H", True) == (("H",), True)
    assert parse_phrase("D or N", False) == (("D", "N"), False)


@pytest.mark.parametrize("bad", ["n/a", "X or", "<> F;G", "=", "A and B", "'Z'"])
def test_unreadable_phrases_are_rejected(bad):
    with pytest.raises(CatalogError):
        rule_from_catalog(1, "r", "R01", "A", "RECUR", bad, "", "", "")


def test_single_characters_required_for_positions():
    with pytest.raises(CatalogError):
        rule_from_catalog(1, "r", "R01", "A", "RECUR", "ZZ", "", "", "")


def test_declared_scopes_never_overlap():
    assert overlapping_rules(declared_rules()) == []


def test_as_run_scopes_overlap():
    pairs = {(a, b) for a, b, _ in overlapping_rules(as_run_rules())}
    assert {(1, 2), (1, 4), (1, 5)} <= pairs


def test_conflicting_catalog_is_refused():
    rules = [rule_from_catalog(1, "a", "R01", "A", "RECUR", "", "X", "", ""),
             rule_from_catalog(2, "b", "R02", "A", "RECUR", "Z", "", "", "")]
    with pytest.raises(CatalogError):
        require_consistent(rules)
    same = [rule_from_catalog(1, "a", "R01", "A", "RECUR", "", "X", "", ""),
            rule_from_catalog(2, "b", "R01", "A", "RECUR", "Z", "", "", "")]
    require_consistent(same)


def test_negated_sets_overlap_only_when_room_is_left():
    a = rule_from_catalog(1, "a", "R01", "A", "", "", "", "H", "")
    b = rule_from_catalog(2, "b", "R02", "A", "", "", "", "<>H", "")
    assert overlapping_rules([a, b]) == []


def test_catalog_table_reads_as_declared(spark, sf0001):
    table = rules_from_table(spark.read.parquet(f"{sf0001}/funding_rules.parquet"))
    assert [(r.number, r.name, r.code, r.scope) for r in table] == \
        [(r.number, r.name, r.code, r.scope) for r in declared_rules()]
    assert len(PAYMENT_CATALOG) == 11


def test_catalog_size_is_bounded(spark):
    rows = [(str(i), i, "R01", "A", "RECUR", "", "", "", "") for i in range(5)]
    df = spark.createDataFrame(rows, "rule_name string, rule_no long, ttc string, txn_type string, "
                                     "txn_category string, char7 string, char10 string, char18 string, "
                                     "last_char string")
    with pytest.raises(CatalogError):
        rules_from_table(df, max_rules=3)


def test_a_catalog_of_seventy_rules(spark):
    # Rule i selects type Ti and expects code C0i.
    rules = RuleSet("many", tuple(
        rule_from_catalog(i, f"r{i}", f"C{i:02}", f"T{i}", "RECUR", "", "", "", "") for i in range(1, 71)))
    rows = [payment(pid=str(i), ttype=f"T{i}", funding=f"F.D.C{i:02}") for i in range(1, 71)]
    wrong = [payment(pid=str(i), ttype=f"T{i}", funding="F.D.C01") for i in range(1, 71)]
    failed = {r.Testcase_number: r.Failed_record_count
              for r in validate.summarize(frame(spark, rows), frame(spark, wrong), rules).collect()}
    assert failed == {1: 0} | {i: 1 for i in range(2, 71)}
    found = validate.violations(frame(spark, rows), frame(spark, wrong), rules).collect()
    assert sorted((r.rule_no, r.PaymentID) for r in found) == [(i, str(i)) for i in range(2, 71)]
