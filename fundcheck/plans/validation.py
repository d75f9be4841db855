"""Validation jobs over the source (``payment``) and target (``preprocessed``)
extracts: the individual checks, the whole rule sets, counts, summaries,
reports and error records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcheck.operators import report as rpt
from fundcheck.operators import validate as v
from fundcheck.operators.pairing import join_pairs as _join_pairs
from fundcheck.operators.rules import as_run_rules, declared_rules
from fundcheck.sources.tables import payment_extracts, read_table

AS_RUN = as_run_rules()
DECLARED = declared_rules()


def _check(spark: SparkSession, base_dir: str, rules, number: int) -> DataFrame:
    source, target = payment_extracts(spark, base_dir)
    return v.check(source, target, rules.rule(number))


def check_regular_payment(spark, base_dir):
    """Check 1 as run: regular payments whose target code EQUALS R01."""
    return _check(spark, base_dir, AS_RUN, 1)


def check_tax_free(spark, base_dir):
    """Check 2 as run: regular scope narrowed to character 7 Z, flagging R01."""
    return _check(spark, base_dir, AS_RUN, 2)


def check_convenience(spark, base_dir):
    """Convenience payments whose target code is not R04."""
    return _check(spark, base_dir, DECLARED, 3)


def check_reimbursement(spark, base_dir):
    """Reimbursement payments whose target code is not R05."""
    return _check(spark, base_dir, DECLARED, 4)


def check_special(spark, base_dir):
    """Special payments whose target code is not R06."""
    return _check(spark, base_dir, DECLARED, 5)


def check_novated_regular_payment(spark, base_dir):
    """Novated regular payments whose target code is not E01."""
    return _check(spark, base_dir, DECLARED, 6)


def check_novated_tax_free(spark, base_dir):
    """Novated tax-free payments whose target code is not E03."""
    return _check(spark, base_dir, DECLARED, 7)


def check_novated_convenience(spark, base_dir):
    """Novated convenience payments whose target code is not E04."""
    return _check(spark, base_dir, DECLARED, 8)


def check_novated_reimbursement(spark, base_dir):
    """Novated reimbursement payments whose target code is not E05."""
    return _check(spark, base_dir, DECLARED, 9)


def check_novated_special(spark, base_dir):
    """Novated special payments whose target code is not E06."""
    return _check(spark, base_dir, DECLARED, 10)


def check_h_deduction(spark, base_dir):
    """H deductions whose target code is not MH1."""
    return _check(spark, base_dir, DECLARED, 11)


def check_regular_payment_declared(spark, base_dir):
    """Regular payments as the catalog declares them, flagged when not R01."""
    return _check(spark, base_dir, DECLARED, 1)


def check_tax_free_declared(spark, base_dir):
    """Tax-free payments as the catalog declares them, flagged when not R03."""
    return _check(spark, base_dir, DECLARED, 2)


def join_pairs(spark, base_dir):
    """Every source/target pair on the raw key, with both sides' type,
    category and funding."""
    source, target = payment_extracts(spark, base_dir)
    return _join_pairs(source, target)


def count_total(spark, base_dir):
    """Rows of the target extract, before any pairing."""
    return read_table(spark, base_dir, "preprocessed").agg(F.count(F.lit(1)).alias("total_records"))


def count_failures_as_run(spark, base_dir):
    """Flagged pairs per as-run check, zero included."""
    source, target = payment_extracts(spark, base_dir)
    return v.failure_counts(source, target, AS_RUN)


def count_failures_declared(spark, base_dir):
    """Flagged pairs per declared rule, zero included."""
    source, target = payment_extracts(spark, base_dir)
    return v.failure_counts(source, target, DECLARED)


def summary_as_run(spark, base_dir):
    """Pass/fail summary of the as-run checks; Test_Case repeats the status."""
    source, target = payment_extracts(spark, base_dir)
    return v.summarize(source, target, AS_RUN)


def summary_declared(spark, base_dir):
    """Pass/fail summary of the declared rules; Test_Case names the rule."""
    source, target = payment_extracts(spark, base_dir)
    return v.summarize(source, target, DECLARED)


def violations_as_run(spark, base_dir):
    """Every flagged pair of the as-run checks, tagged with the check."""
    source, target = payment_extracts(spark, base_dir)
    return v.violations(source, target, AS_RUN)


def violations_declared(spark, base_dir):
    """Every flagged pair of the declared rules, tagged with the rule."""
    source, target = payment_extracts(spark, base_dir)
    return v.violations(source, target, DECLARED)


def violations_filtered(source: DataFrame, target: DataFrame, code: str = "", account: str = "") -> DataFrame:
    """Declared violations limited to one trimmed source transaction code
    and/or one exact source funding account (empty means no limit).  The
    limits apply to the source before pairing."""
    where = F.lit(True)
    if code:
        where = where & (F.trim(F.col("TransactionCode")) == F.lit(code))
    if account:
        where = where & (F.col("AccountFunding") == F.lit(account))
    return v.violations(source, target, DECLARED, source_where=where)


def violations_for_filter(spark, base_dir, code: str = "", account: str = ""):
    """Declared violations for one transaction code and/or funding account."""
    source, target = payment_extracts(spark, base_dir)
    return violations_filtered(source, target, code, account)


def sample_violations(spark, base_dir, n: int = 30):
    """Up to ``n`` flagged pairs per as-run check, values untruncated."""
    source, target = payment_extracts(spark, base_dir)
    flagged = v.violations(source, target, AS_RUN).drop("PayeeID")
    return v.sample_violations(flagged, n)


def overlapping_checks_as_run(spark, base_dir):
    """Pairs flagged by more than one as-run check."""
    source, target = payment_extracts(spark, base_dir)
    return v.overlapping_violations(source, target, AS_RUN)


def null_funding_strict(spark, base_dir):
    """Pairs in a declared scope whose target funding is NULL."""
    source, target = payment_extracts(spark, base_dir)
    return v.null_funding_in_scope(source, target, DECLARED)


def rule_scope_coverage(spark, base_dir):
    """Per declared rule: source rows and pairs in scope, flagged, NULL funding."""
    source, target = payment_extracts(spark, base_dir)
    return v.scope_coverage(source, target, DECLARED)


def reconcile_counts(spark, base_dir):
    """One-row reconciliation of the two extracts."""
    source, target = payment_extracts(spark, base_dir)
    return v.reconcile(source, target, DECLARED)


def as_run_vs_declared(spark, base_dir):
    """Per rule number: flagged pairs as run, as declared, and one-sided."""
    source, target = payment_extracts(spark, base_dir)
    return v.compare_rule_sets(source, target, AS_RUN, DECLARED)


def report_lines_as_run(spark, base_dir):
    """The fixed-width report of the as-run summary."""
    return rpt.report_lines(spark, summary_as_run(spark, base_dir), AS_RUN)


def report_lines_declared(spark, base_dir):
    """The fixed-width report of the declared summary, rule names last."""
    return rpt.report_lines(spark, summary_declared(spark, base_dir), DECLARED)


def error_records_as_run(spark, base_dir):
    """Error records for every as-run violation."""
    return rpt.error_records(violations_as_run(spark, base_dir), AS_RUN)


def error_records_declared(spark, base_dir):
    """Error records for every declared violation."""
    return rpt.error_records(violations_declared(spark, base_dir), DECLARED)


def funding_corrections(spark, base_dir):
    """Per declared violation, the corrected target funding value."""
    return rpt.corrections(violations_declared(spark, base_dir), DECLARED)
