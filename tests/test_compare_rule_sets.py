"""Two readings of the rules compared; the payment rows are made up for the tests."""

from fundcheck.operators.rules import as_run_rules, declared_rules
from fundcheck.operators.validate import compare_rule_sets, violations
from tests.rows import frame, payment


def test_counts_repeats_with_one_counter_for_each_key(spark):
    code = "TXN001RPYX000001A"
    source = frame(spark, [payment(pid=str(i % 4), code=code) for i in range(10)])
    target = frame(spark, [payment(pid=str(i % 5), code=code, funding=f"F1.D1.{c}.01")
                           for i in range(10) for c in ("R01", "X99", "R04")] + [payment(code=code, funding=None)])
    compared = compare_rule_sets(source, target, as_run_rules(), declared_rules())
    for rules, column in ((as_run_rules(), "failed_as_run"), (declared_rules(), "failed_declared")):
        want = {r.rule_no: r["count"] for r in violations(source, target, rules).groupBy("rule_no").count().collect()}
        assert {r.rule_no: r[column] for r in compared.collect() if r[column]} == want != {}
    plan = compared._jdf.queryExecution().optimizedPlan().toString()
    by_key = [line for line in plan.splitlines() if "Aggregate [PayeeID" in line]
    assert by_key and all(line.count("count(") == 1 for line in by_key)
