"""Approximate answers: sketches and samples, all mergeable across tasks.

HyperLogLog sketches (``hll_sketch_agg``) and ``percentile_approx``
summaries aggregate partially on every task and merge, so no group --
however hot -- is brought to one place.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcheck.functions.values import parse_amount
from fundcheck.operators.pairing import KEY, key_present, pair_collapsed
from fundcheck.operators.rules import RuleSet
from fundcheck.operators.validate import (
    _per_rule_rows,
    flag_sql,
    source_profile,
    target_profile,
    total,
    violations,
    any_rule_sql,
    in_rule_sql,
    with_scope,
)


def _key_text(keys: Sequence[str]):
    """An unambiguous text form of a composite key (length-prefixed parts)."""
    parts = []
    for k in keys:
        parts += [F.length(k).cast("string"), F.lit(":"), F.col(k)]
    return F.concat(*parts)


def failing_payees(source: DataFrame, target: DataFrame, rules: RuleSet, lg_k: int = 14,
                   keys: Sequence[str] = KEY) -> DataFrame:
    """Per rule: estimated distinct payees with a flagged pair (0 when none).

    Per-key flag counts are exploded into (rule, payee) rows and summarised
    by a HyperLogLog sketch per rule (``2**lg_k`` buckets, about
    ``1.04 / 2**(lg_k/2)`` relative error)."""
    src = source_profile(source, rules, keys, scoped_only=True)
    tgt = target_profile(target, rules, keys, present_only=True)
    joined = src.join(tgt, list(keys), "inner")
    hits = F.array_compact(F.array(*[
        F.when(F.col(f"s_{i}") * F.col(f"f_{i}") > 0, F.lit(r.number).cast("int"))
        for i, r in enumerate(rules)]))
    per_rule = joined.select(
        # Sketches skip empty strings, so no value may be one.
        F.concat(F.lit("="), "PayeeID").alias("PayeeID"), F.explode(hits).alias("rule_no")).groupBy("rule_no").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("PayeeID", lg_k)).cast("double").alias("approx_payees"))
    spark = source.sparkSession
    numbers = spark.createDataFrame([(r.number,) for r in rules], "rule_no int")
    return numbers.join(per_rule, "rule_no", "left").select(
        "rule_no", F.coalesce(F.col("approx_payees"), F.lit(0.0)).alias("approx_payees"))


def distinct_keys(source: DataFrame, target: DataFrame, lg_k: int = 16,
                  keys: Sequence[str] = KEY) -> DataFrame:
    """Per side: estimated distinct present keys (HyperLogLog sketch)."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.where(key_present(keys)).agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(_key_text(keys), lg_k)).cast("double").alias("approx_keys")
        ).select(F.lit(name).alias("side"), "approx_keys")

    return one(source, "source").unionByName(one(target, "target"))


def _binomial(count: Column, fraction: float, seed: int | None) -> Column:
    """Kept copies when each of ``count`` identical pairs is kept
    independently with probability ``fraction``: one Binomial draw per row.

    No built-in draws from a binomial, so this is an Arrow-batched pandas
    UDF; it runs over distinct pair combinations only, never over copies."""

    @F.pandas_udf("long")
    def draw(n: pd.Series, salt: pd.Series) -> pd.Series:
        entropy = None if seed is None else [seed, int(salt.iloc[0]) & 0xFFFFFFFF] if len(salt) else [seed]
        rng = np.random.default_rng(entropy)
        return pd.Series(rng.binomial(n.to_numpy(dtype="int64"), fraction), dtype="int64")

    return draw(count, F.xxhash64(F.spark_partition_id(), F.monotonically_increasing_id()))


def sampled_rates(source: DataFrame, target: DataFrame, rules: RuleSet, fraction: float = 0.1,
                  seed: int | None = None, keys: Sequence[str] = KEY) -> DataFrame:
    """Per rule, from pairs kept independently with probability ``fraction``:
    kept pairs in scope, kept pairs flagged and their ratio.

    Identical pairs are not enumerated: both sides are collapsed to distinct
    (key, scope bitmask) and (key, failure bitmask) rows with copy counts,
    and the kept number of each combination's ``m x n`` copies is drawn from
    a binomial distribution -- exactly the law of independent per-pair
    sampling."""
    s = with_scope(source.where(key_present(keys)), rules).where(any_rule_sql()).select(*keys, "_scope")
    fails = " | ".join(f"(CASE WHEN {flag_sql(r, r.field)} THEN {1 << i}L ELSE 0L END)"
                       for i, r in enumerate(rules)) or "0L"
    t = target.where(key_present(keys)).select(*keys, F.expr(fails).alias("_fail"))
    combos = pair_collapsed(s, t, keys)
    kept = combos.select("_scope", "_fail", _binomial(F.col("_copies"), fraction, seed).alias("_kept"))
    aggs = []
    for i in range(len(rules)):
        bit = in_rule_sql(i)
        aggs += [total(f"CASE WHEN {bit} THEN _kept END", f"n_{i}"),
                 total(f"CASE WHEN {bit} AND (_fail & {1 << i}L) != 0 THEN _kept END", f"k_{i}")]
    rows = _per_rule_rows(kept.agg(*aggs), rules, {"sampled_in_scope": "n", "sampled_flagged": "k"})
    rate = F.when(F.col("sampled_in_scope") > 0,
                  F.col("sampled_flagged") / F.col("sampled_in_scope")).cast("double")
    return rows.select("rule_no", "sampled_in_scope", "sampled_flagged", rate.alias("est_rate"))


def amount_quantiles(source: DataFrame, target: DataFrame, rules: RuleSet,
                     probabilities: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000,
                     keys: Sequence[str] = KEY) -> DataFrame:
    """Per rule with parsed amounts among its flagged pairs: their number and
    approximate quantiles (rank error about ``1/accuracy``)."""
    flagged = violations(source, target, rules, keys,
                         extra_source={"amount": parse_amount("PaymentAmount").cast("double")})
    q = F.percentile_approx("amount", list(probabilities), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    agg = flagged.where(F.col("amount").isNotNull()).groupBy("rule_no").agg(
        F.count(F.lit(1)).alias("n_amounts"), q.alias("_q"))
    return agg.select("rule_no", "n_amounts", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
