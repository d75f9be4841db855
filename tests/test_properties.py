"""Laws of the validation on generated rows with colliding and repeated keys.

The payment rows here are made up for the tests.
"""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundcheck.operators import validate as v
from fundcheck.operators.rules import as_run_rules, declared_rules
from tests.rows import frame, payment

CODES = ["TXN001ZPYX000001A", "TXN001RPYX000001F", "TXN001SPYN000001AH", " TXN001WPYN000001B",
         "TXN001ZPY0000001A", "TXN001ZPYN000001A", "TXN1"]
row = st.builds(
    lambda payee, pid, code, ttype, cat, funding: payment(payee=payee, pid=pid, code=code, ttype=ttype,
                                                          category=cat, funding=funding),
    st.sampled_from(["P1", "P2", None]),
    st.sampled_from(["001", "002"]),
    st.sampled_from(CODES),
    st.sampled_from(["A", "D", "N", "A ", "d", None]),
    st.sampled_from(["RECUR", " RECUR", "ADHOC", None]),
    st.sampled_from(["F.D.R01.01", "F.D.E04", "F.D", None, "F.D.MH1.9", "F.D.X99.01"]),
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(row, max_size=8), st.lists(row, max_size=8))
def test_counts_equal_rows_and_laws_hold(spark, src_rows, tgt_rows):
    src, tgt = frame(spark, src_rows), frame(spark, tgt_rows)
    for rules in (as_run_rules(), declared_rules()):
        flagged = v.violations(src, tgt, rules).collect()
        per_rule = Counter(r.rule_no for r in flagged)
        summary = v.summarize(src, tgt, rules).collect()
        for s in summary:
            assert s.Failed_record_count == per_rule.get(s.Testcase_number, 0)
            assert s.Passed_record_count + s.Failed_record_count == s.Total_Records_Count == len(tgt_rows)
        if rules.name == "as_run":
            def bag(n):
                return Counter(tuple(r)[1:] for r in flagged if r.rule_no == n)

            assert not bag(2) - bag(1)
        else:
            pairs = Counter(tuple(r)[1:] for r in flagged)
            assert sum(pairs.values()) == len(flagged)
    cov = {r.rule_no: r for r in v.scope_coverage(src, tgt, declared_rules()).collect()}
    for r in cov.values():
        assert r.flagged + r.null_funding <= r.pairs_in_scope


@SETTINGS
@given(st.lists(row, max_size=8))
def test_declared_scopes_are_disjoint(spark, src_rows):
    src = frame(spark, src_rows)
    masks = v.with_scope(src, declared_rules(), "m").collect()
    assert all(r.m.count("1") <= 1 and len(r.m) == 11 for r in masks)
