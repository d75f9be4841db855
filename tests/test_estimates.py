"""Approximate, sampled and learned jobs against exact answers."""

import math
from collections import Counter

from fundcheck.operators import estimate as est
from fundcheck.operators import validate as v
from fundcheck.operators.learn import FundingCodeModel, anomaly_scores
from fundcheck.operators.profile import signature_code_counts
from fundcheck.operators.rules import declared_rules
from fundcheck.sources.tables import payment_extracts

R = declared_rules()


def test_distinct_keys_within_two_percent(spark, sf001):
    src, tgt = payment_extracts(spark, sf001)
    got = {r.side: r.approx_keys for r in est.distinct_keys(src, tgt).collect()}
    for name, df in (("source", src), ("target", tgt)):
        exact = df.dropna(subset=["PayeeID", "PaymentID", "TransactionCode"]) \
            .select("PayeeID", "PaymentID", "TransactionCode").distinct().count()
        assert abs(got[name] - exact) <= 0.02 * exact


def test_failing_payees_within_five_percent(spark, sf001):
    src, tgt = payment_extracts(spark, sf001)
    got = {r.rule_no: r.approx_payees for r in est.failing_payees(src, tgt, R).collect()}
    exact = Counter()
    from pyspark.sql import functions as F

    for rule_no, payees in v.violations(src, tgt, R).groupBy("rule_no") \
            .agg(F.countDistinct("PayeeID")).collect():
        exact[rule_no] = payees
    assert sorted(got) == list(range(1, 12))
    for n, g in got.items():
        assert abs(g - exact[n]) <= 0.05 * exact[n]


def test_sampled_rates_within_bounds(spark, sf001):
    src, tgt = payment_extracts(spark, sf001)
    cov = {r.rule_no: r for r in v.scope_coverage(src, tgt, R).collect()}
    for r in est.sampled_rates(src, tgt, R, 0.1, seed=7).collect():
        n, p = cov[r.rule_no].pairs_in_scope, (cov[r.rule_no].flagged / cov[r.rule_no].pairs_in_scope
                                               if cov[r.rule_no].pairs_in_scope else 0)
        assert abs(r.sampled_in_scope - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
        assert r.sampled_flagged <= r.sampled_in_scope
        if r.sampled_in_scope:
            assert abs(r.est_rate - p) <= 4 * math.sqrt(p * (1 - p) / (0.1 * n)) + 0.01
        else:
            assert r.est_rate is None


def test_learned_model_reaches_majority_accuracy(spark, sf001):
    src, tgt = payment_extracts(spark, sf001)
    counts = signature_code_counts(src, tgt).collect()
    table = {tuple(r[:6]): r.predicted_code for r in FundingCodeModel.fit(src, tgt).table().collect()}
    by_sig = {}
    for r in counts:
        by_sig.setdefault(tuple(r[:6]), Counter())[r.code] += r.n
    total = sum(sum(c.values()) for c in by_sig.values())
    best = sum(max(c.values()) for c in by_sig.values())
    right = sum(c[table[s]] for s, c in by_sig.items())
    assert right >= 0.98 * best and total > 0


def test_anomaly_scores_are_probabilities(spark, sf0001):
    src, tgt = payment_extracts(spark, sf0001)
    rows = anomaly_scores(src, tgt).collect()
    assert rows
    assert all(0 < r.probability <= 1 and r.score >= 0 for r in rows)
    rare = min(rows, key=lambda r: r.probability)
    assert rare.segment3 != rare.expected_code


def test_model_predicts_unseen_signatures(spark, sf0001):
    src, tgt = payment_extracts(spark, sf0001)
    model = FundingCodeModel.fit(src, tgt)
    probe = spark.createDataFrame([("A", "RECUR", "?", "X", "", False)],
                                  "ttype string, category string, char7 string, char10 string, "
                                  "char18 string, fgh boolean")
    assert model.predict(probe).collect()[0].predicted_code is not None


def test_sample_is_a_bounded_sub_bag(spark, sf001):
    from fundcheck.operators.rules import as_run_rules

    src, tgt = payment_extracts(spark, sf001)
    flagged = v.violations(src, tgt, as_run_rules()).drop("PayeeID")
    full = Counter(tuple(r) for r in flagged.collect())
    sample = Counter(tuple(r) for r in v.sample_violations(flagged, 30).collect())
    assert not sample - full
    per_rule_full = Counter(k[0] for k in full.elements())
    per_rule_sample = Counter(k[0] for k in sample.elements())
    for rule_no, n in per_rule_full.items():
        assert per_rule_sample[rule_no] == min(30, n)


def test_learned_model_on_held_out_keys(spark, sf001):
    from pyspark.sql import functions as F

    src, tgt = payment_extracts(spark, sf001)
    half = (F.xxhash64("PayeeID", "PaymentID", "TransactionCode") % 2 == 0)
    model = FundingCodeModel.fit(src.where(half), tgt.where(half))
    held = signature_code_counts(src.where(~half), tgt.where(~half))
    scored = model.predict(held.select("ttype", "category", "char7", "char10", "char18", "fgh", "code", "n"))
    rows = scored.collect()
    total_n = sum(r.n for r in rows)
    right = sum(r.n for r in rows if r.predicted_code == r.code)
    by_sig = {}
    for r in rows:
        by_sig.setdefault(tuple(r[:6]), Counter())[r.code] += r.n
    best = sum(max(c.values()) for c in by_sig.values())
    assert total_n > 0 and right >= 0.9 * best
