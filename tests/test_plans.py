"""Plan shape: one pairing for all rules, pruned scans, no Python in the plan."""

import re
from dataclasses import replace

from fundcheck.operators.hotspots import judged_groups
from fundcheck.operators.rules import RuleSet, declared_rules
from fundcheck.operators.validate import violations
from fundcheck.plans import files, profiling, validation
from fundcheck.sources.tables import payment_extracts


def _physical(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def _joins(plan: str) -> int:
    return len(re.findall(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin|BroadcastNestedLoopJoin|CartesianProduct)", plan))


def test_summary_uses_one_join_and_no_python(spark, sf0001):
    for job in (validation.summary_as_run, validation.summary_declared, validation.count_failures_declared,
                validation.rule_scope_coverage, validation.reconcile_counts):
        plan = _physical(job(spark, sf0001))
        assert _joins(plan) == 1, plan
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_violations_pair_once_for_all_rules(spark, sf0001):
    plan = _physical(validation.violations_declared(spark, sf0001))
    assert _joins(plan) == 1
    assert "Python" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    df = validation.summary_declared(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().simpleString())
    assert schemas, plan
    for s in schemas:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert not cols & {"PaymentAmount", "PaymentDate", "source_file", "loaded_at"}


def test_key_filters_reach_the_scan(spark, sf0001):
    text = validation.violations_declared(spark, sf0001)._jdf.queryExecution().simpleString()
    assert "PushedFilters: [IsNotNull(PayeeID), IsNotNull(PaymentID), IsNotNull(TransactionCode)" in text


def test_no_python_in_file_parsing(spark, sf0001):
    plan = _physical(files.parse_extract_files(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_current_state_has_no_window(spark, sf0001):
    plan = _physical(profiling.upsert_current_target(spark, sf0001))
    assert "Window" not in plan


def test_single_checks_test_the_target_before_the_shuffle(spark, sf0001):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = validation.check_special(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    below = plan[plan.rindex("Exchange"):]
    assert "split_part" in below or "element_at" in below or "StringSplitSQL" in below, plan


def test_hotspots_shuffle_target_rows_once_before_the_join(spark, sf0001):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        groups = judged_groups(*payment_extracts(spark, sf0001), declared_rules())
        plan = groups._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    target = min(plan.split("SortMergeJoin")[1].split("FileScan")[:2], key=lambda side: side.count("Exchange"))
    assert target.count("Exchange hashpartitioning(PayeeID") == 1, plan


def test_target_filter_has_one_test_for_each_rule(spark, sf0001):
    """The filter before the shuffle must not grow with the square of the catalog."""
    for copies in (1, 6):
        rules = RuleSet("many", tuple(replace(r, number=r.number + 100 * n) for n in range(copies) for r in declared_rules()))
        source, target = payment_extracts(spark, sf0001)
        plan = violations(source, target, rules)._jdf.queryExecution().optimizedPlan().toString()
        tests = [line for line in plan.splitlines() if "Filter" in line and "_char10_" in line and "AccountFunding" in line]
        assert len(tests) == 1 and "CASE WHEN" not in tests[0]
        assert 11 <= tests[0].count("AccountFunding#") <= 2 * len(rules)
