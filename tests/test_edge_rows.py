"""Hand-made rows for each semantic trap of the checks.

Each case is one source row and one target row with the same raw key; the
expected sets list the as-run checks and the declared rules that flag it.
The rows are made up for the tests.
"""

import pytest

from fundcheck.operators import validate as v
from fundcheck.operators.rules import as_run_rules, declared_rules
from tests.rows import frame, payment

# case: (type, category, code, target funding, as-run flags, declared flags)
CASES = {
    "correct_row_fails_as_run": ("A", "RECUR", "TXN001ZPYX000001A", "F.D.R01.01", {1, 2}, set()),
    "wrong_row_passes_as_run": ("A", "RECUR", "TXN001ZPYX000001A", "F.D.X99.01", set(), {1}),
    "overlapping_scopes": ("A", "RECUR", "TXN001RPYX000001A", "F.D.R01.01", {1, 4}, {4}),
    "tax_free_unchecked_as_run": ("A", "RECUR", "TXN001ZPYX000001F", "F.D.X99.01", set(), {2}),
    "missing_char18_is_not_h": ("D", "RECUR", "TXN001ZPYN000001A", "F.D.X99.01", {3}, {3}),
    "h_in_position_17": ("D", "RECUR", "TXN001ZPYN000001H", "F.D.X99.01", {3}, {3}),
    "h_in_position_18": ("D", "RECUR", "TXN001ZPYN000001AH", "F.D.X99.01", {11}, {11}),
    "missing_segment_fails": ("A", "RECUR", "TXN001SPYX000001A", "F.D", {5}, {5}),
    "null_funding_passes": ("A", "RECUR", "TXN001SPYX000001A", None, set(), set()),
    "last_char_not_17th": ("A", "RECUR", "TXN001ZPYN000001FB", "F.D.X99.01", {6}, {6}),
    "last_char_h_18th": ("A", "RECUR", "TXN001ZPYN000001AH", "F.D.X99.01", {7}, {7}),
    "digit_zero_char10": ("D", "RECUR", "TXN001ZPY0000001A", "F.D.X99.01", {8}, {8}),
    "funding_not_trimmed": ("A", "RECUR", "TXN001RPYN000001A", "F.D.E05 ", {9}, {9}),
    "scope_columns_trimmed": ("A ", " RECUR", " TXN001WPYN000001A ", "F.D.X99.01", {10}, {10}),
    "w_special_only_novated": ("A", "RECUR", "TXN001WPYX000001A", "F.D.X99.01", set(), set()),
    "case_sensitive": ("a", "RECUR", "TXN001RPYX000001A", "F.D.X99.01", set(), set()),
    "type_n": ("N", "RECUR", "TXN001ZPYX000001AH", "F.D.X99.01", {11}, {11}),
    "other_category": ("A", "ADHOC", "TXN001RPYX000001A", "F.D.X99.01", set(), set()),
    "length_not_enforced": ("A", "RECUR", "TXN001RPYX", "F.D.X99.01", {4}, {4}),
    "clean_row": ("A", "RECUR", "TXN001RPYX000001A", "F.D.R05.01", set(), set()),
    "tab_is_not_trimmed": ("\tA", "RECUR", "TXN001RPYX000001A", "F.D.X99.01", set(), set()),
    "no_break_space_is_not_trimmed": ("A\u00a0", "RECUR", "TXN001RPYX000001A", "F.D.X99.01", set(), set()),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_edge_case(spark, case):
    ttype, cat, code, funding, as_run, declared = CASES[case]
    src = frame(spark, [payment(code=code, ttype=ttype, category=cat, funding="F.D.000.01")])
    tgt = frame(spark, [payment(code=code, ttype=ttype, category=cat, funding=funding)])
    got_run = {r.rule_no for r in v.violations(src, tgt, as_run_rules()).collect()}
    got_decl = {r.rule_no for r in v.violations(src, tgt, declared_rules()).collect()}
    assert got_run == as_run
    assert got_decl == declared
    counts_run = {r.rule_no: r.failed for r in v.failure_counts(src, tgt, as_run_rules()).collect()}
    assert {k for k, n in counts_run.items() if n} == as_run


BASE = dict(ttype="D", category="RECUR", code="TXN001ZPYN000001A", funding="F.D.X99.01")


def _summary_c3(spark, src_rows, tgt_rows):
    src, tgt = frame(spark, src_rows), frame(spark, tgt_rows)
    row = [r for r in v.summarize(src, tgt, as_run_rules()).collect() if r.Testcase_number == 3][0]
    return row.Total_Records_Count, row.Failed_record_count, row.Passed_record_count, row.Test_Status


def test_repeats_multiply_and_passed_goes_negative(spark):
    r = payment(**BASE)
    assert _summary_c3(spark, [r, r], [r, r]) == (2, 4, -2, "Fail")


def test_null_key_never_pairs(spark):
    r = payment(payee=None, **BASE)
    assert _summary_c3(spark, [r], [r]) == (1, 0, 1, "Pass")


def test_code_padded_on_one_side_escapes(spark):
    src = payment(**BASE)
    tgt = payment(**{**BASE, "code": BASE["code"] + " "})
    assert _summary_c3(spark, [src], [tgt]) == (1, 0, 1, "Pass")


def test_empty_source_passes(spark):
    assert _summary_c3(spark, [], [payment(**BASE)]) == (1, 0, 1, "Pass")


def test_empty_target_passes_with_zero_total(spark):
    assert _summary_c3(spark, [payment(**BASE)], []) == (0, 0, 0, "Pass")


def test_scope_reads_source_side(spark):
    src = payment(**BASE)
    tgt = payment(**{**BASE, "ttype": "A"})
    assert _summary_c3(spark, [src], [tgt]) == (1, 1, 0, "Fail")


def test_summary_counts_equal_violation_rows(spark, sf0001):
    from fundcheck.sources.tables import payment_extracts

    src, tgt = payment_extracts(spark, sf0001)
    for rules in (as_run_rules(), declared_rules()):
        summary = {r.Testcase_number: r for r in v.summarize(src, tgt, rules).collect()}
        rows = v.violations(src, tgt, rules).groupBy("rule_no").count().collect()
        by_rule = {r.rule_no: r["count"] for r in rows}
        for n, s in summary.items():
            assert s.Passed_record_count + s.Failed_record_count == s.Total_Records_Count
            assert s.Failed_record_count == by_rule.get(n, 0)


def test_corrections_replace_segment_three(spark):
    from fundcheck.operators.report import corrections

    rows = []
    for pid, funding in (("1", "F.D.X99.01"), ("2", "F.D"), ("3", "F"), ("4", "F.D.X99.01.SUB1.SUB2")):
        rows.append((payment(pid=pid, **BASE), payment(pid=pid, **{**BASE, "funding": funding})))
    src, tgt = frame(spark, [s for s, _ in rows]), frame(spark, [t for _, t in rows])
    got = {r.PaymentID: r.corrected_funding
           for r in corrections(v.violations(src, tgt, declared_rules()), declared_rules()).collect()}
    assert got == {"1": "F.D.R04.01", "2": "F.D.R04", "3": "F..R04", "4": "F.D.R04.01.SUB1.SUB2"}


def test_amounts_too_large_for_a_total_do_not_stop_the_job(spark):
    from fundcheck.operators.profile import amount_at_risk

    found = {}
    for amount in ("1234567890123456789", "9" * 36, "12.50"):
        source = frame(spark, [payment(code="TXN001ZPYN000001A", ttype="D", amount=amount)])
        target = frame(spark, [payment(code="TXN001ZPYN000001A", funding="F.D.X99.01")] * 2)
        found[amount] = amount_at_risk(source, target, declared_rules()).where("rule_no = 3").first()
    assert {len(a): (r.flagged, r.amount and str(r.amount), r.unparsed) for a, r in found.items()} == {
        19: (2, None, 0), 36: (2, None, 0), 5: (2, "25.00", 0)}
