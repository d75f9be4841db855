"""Approximate, sampled and learned jobs over the two extracts."""

from __future__ import annotations

from fundcheck.operators import estimate as est
from fundcheck.operators.learn import FundingCodeModel, anomaly_scores
from fundcheck.operators.rules import declared_rules
from fundcheck.sources.tables import payment_extracts

DECLARED = declared_rules()


def approx_failing_payees(spark, base_dir):
    """Estimated distinct payees with a violation, per declared rule."""
    source, target = payment_extracts(spark, base_dir)
    return est.failing_payees(source, target, DECLARED)


def approx_distinct_keys(spark, base_dir):
    """Estimated distinct payment keys on each side."""
    source, target = payment_extracts(spark, base_dir)
    return est.distinct_keys(source, target)


def sampled_failure_rate(spark, base_dir, fraction: float = 0.1, seed: int | None = None):
    """Each declared rule's failure rate estimated from a sample of pairs."""
    source, target = payment_extracts(spark, base_dir)
    return est.sampled_rates(source, target, DECLARED, fraction, seed)


def approx_amount_quantiles(spark, base_dir):
    """Approximate quartiles of the source amount of flagged payments."""
    source, target = payment_extracts(spark, base_dir)
    return est.amount_quantiles(source, target, DECLARED)


def learned_funding_code_model(spark, base_dir):
    """The learned code per source signature."""
    source, target = payment_extracts(spark, base_dir)
    return FundingCodeModel.fit(source, target).table()


def learned_anomaly_scores(spark, base_dir):
    """How unusual each pair's target code is for its source signature."""
    source, target = payment_extracts(spark, base_dir)
    return anomaly_scores(source, target)
