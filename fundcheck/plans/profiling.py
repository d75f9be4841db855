"""Profiling, reconciliation and current-state jobs over the two extracts."""

from __future__ import annotations

from fundcheck.operators import profile as prof
from fundcheck.operators import validate as v
from fundcheck.operators.current import latest_rows
from fundcheck.operators.hotspots import hotspots, judged_groups
from fundcheck.operators.pairing import PAYMENT_COLUMNS, unmatched
from fundcheck.operators.rules import declared_rules
from fundcheck.sources.tables import payment_extracts, read_table

DECLARED = declared_rules()


def funding_code_distribution(spark, base_dir):
    """How often each target funding code occurs among a rule's pairs."""
    source, target = payment_extracts(spark, base_dir)
    return prof.code_distribution(source, target, DECLARED)


def funding_other_segment_changes(spark, base_dir):
    """Pairs whose funding changed outside segment 3."""
    source, target = payment_extracts(spark, base_dir)
    return prof.other_segment_changes(source, target)


def failures_by_payee_top(spark, base_dir, top: int = 20):
    """The payees with the most declared-rule violations."""
    source, target = payment_extracts(spark, base_dir)
    return prof.failures_by_payee(source, target, DECLARED, top)


def violation_hotspots(spark, base_dir, top: int = 100):
    """What the payments that fail most above the usual rate have in common."""
    return hotspots(judged_groups(*payment_extracts(spark, base_dir), DECLARED), top=top)


def daily_failure_trend(spark, base_dir):
    """Per payment date and rule: pairs in scope and flagged."""
    source, target = payment_extracts(spark, base_dir)
    return prof.daily_trend(source, target, DECLARED)


def failures_by_file(spark, base_dir):
    """Per delivered target file: rows, paired rows, pairs, violations."""
    source, target = payment_extracts(spark, base_dir)
    return prof.failures_by_file(source, target, DECLARED)


def failures_by_day_and_file(spark, base_dir):
    """Per target file and payment date: pairs in scope and violations."""
    source, target = payment_extracts(spark, base_dir)
    return prof.failures_by_day_and_file(source, target, DECLARED)


def transaction_code_length_check(spark, base_dir):
    """Rows whose trimmed transaction code is not 17 or 18 characters."""
    source, target = payment_extracts(spark, base_dir)
    return prof.code_length_issues(source, target)


def amount_at_risk(spark, base_dir):
    """Per rule: flagged pairs and the source amount they carry."""
    source, target = payment_extracts(spark, base_dir)
    return prof.amount_at_risk(source, target, DECLARED)


def scope_value_profile(spark, base_dir):
    """Raw type and category values with counts and trimmed forms."""
    return prof.scope_values(read_table(spark, base_dir, "payment"), DECLARED)


def inferred_code_rules(spark, base_dir):
    """The code the target actually assigns to each scope signature."""
    source, target = payment_extracts(spark, base_dir)
    return prof.inferred_rules(prof.signature_code_counts(source, target))


def pair_column_diffs(spark, base_dir):
    """Per pair: which payment columns differ between the sides."""
    source, target = payment_extracts(spark, base_dir)
    return prof.column_diffs(source, target)


def unmatched_source_rows(spark, base_dir):
    """Source rows with no target row on the raw key."""
    source, target = payment_extracts(spark, base_dir)
    return unmatched(source.select(*PAYMENT_COLUMNS), target)


def unmatched_target_rows(spark, base_dir):
    """Target rows with no source row on the raw key."""
    source, target = payment_extracts(spark, base_dir)
    return unmatched(target.select(*PAYMENT_COLUMNS), source)


def duplicate_keys_source(spark, base_dir):
    """Keys held by more than one source row."""
    return prof.duplicate_keys(read_table(spark, base_dir, "payment"))


def duplicate_keys_target(spark, base_dir):
    """Keys held by more than one target row: repeats versus re-sends."""
    return prof.duplicate_keys(read_table(spark, base_dir, "preprocessed"))


def uncovered_recurring_rows(spark, base_dir):
    """Recurring source payments no declared rule looks at."""
    return prof.uncovered_rows(read_table(spark, base_dir, "payment"), DECLARED)


def padded_key_near_matches(spark, base_dir):
    """Unmatched source rows that match once key padding is ignored."""
    source, target = payment_extracts(spark, base_dir)
    return prof.near_matches(source, target)


def side_disagreements(spark, base_dir):
    """Pairs whose type or category differs between the sides."""
    source, target = payment_extracts(spark, base_dir)
    return prof.side_disagreements(source, target)


def funding_segment_split(spark, base_dir):
    """Every target funding value split into its segments."""
    return prof.segment_split(read_table(spark, base_dir, "preprocessed"))


def late_target_arrivals(spark, base_dir):
    """Target rows loaded two days or more after their payment date."""
    return prof.late_arrivals(read_table(spark, base_dir, "preprocessed"))


def resend_corrections(spark, base_dir):
    """Keys re-sent later with a different funding value."""
    return prof.resends(read_table(spark, base_dir, "preprocessed"))


def upsert_current_target(spark, base_dir):
    """The merged current target: per key, the latest load wins."""
    return latest_rows(read_table(spark, base_dir, "preprocessed"))


def validate_current_target(spark, base_dir):
    """Declared violations against the merged current target."""
    source, target = payment_extracts(spark, base_dir)
    return v.violations(source, latest_rows(target), DECLARED)
