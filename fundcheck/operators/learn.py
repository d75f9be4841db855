"""A learned model of the funding code the target assigns, and anomaly scores.

The features of a pair are categorical -- trimmed type and category,
characters 7, 10 and 18 of the trimmed code and whether it ends in F, G or
H -- so the maximum-likelihood classifier over their joint value (the
"signature") predicts each signature's most frequent code.  Fitting is two
aggregations over per-key counts; the fitted table has one row per signature
seen.  Unseen signatures back off to coarser signatures.

Anomaly scores are the surprise ``-ln P(code | signature)`` under additively
smoothed code frequencies: a pair whose target code is rare for its source
signature scores high even when no rule covers it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcheck.operators.joins import bounded_broadcast
from fundcheck.operators.pairing import KEY, key_present, pair, side
from fundcheck.operators.profile import SIGNATURE, inferred_rules, signature_code_counts, signature_columns
from fundcheck.functions.strings import segment
from fundcheck.session import shared_dir

# Coarser signatures tried in turn for a signature never seen in training.
BACKOFF = (
    ("ttype", "category", "char10", "char18", "fgh"),
    ("ttype", "category", "char10"),
    ("ttype",),
    (),
)


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


class FundingCodeModel:
    """Majority-code classifier over source signatures, with back-off."""

    def __init__(self, counts: DataFrame):
        self.counts = counts  # (signature..., code, n)

    @classmethod
    def fit(cls, source: DataFrame, target: DataFrame, keys: Sequence[str] = KEY,
            reliable: bool = False) -> "FundingCodeModel":
        """Count codes per signature.  With ``reliable`` the counts are
        checkpointed to the session's shared folder, so later predictions and
        size checks read them instead of pairing the extracts again."""
        counts = signature_code_counts(source, target, keys)
        if reliable:
            shared_dir(source.sparkSession)
            counts = counts.checkpoint(eager=True)
        return cls(counts)

    def table(self) -> DataFrame:
        """One row per signature seen: the signature and ``predicted_code``."""
        return inferred_rules(self.counts).select(*SIGNATURE, F.col("top_code").alias("predicted_code"))

    def _level(self, cols: Sequence[str]) -> DataFrame:
        best = F.min_by("code", F.struct((-F.col("n")).alias("neg"), F.col("code").alias("code")))
        g = self.counts.groupBy(*cols, "code").agg(F.sum("n").alias("n"))
        return g.groupBy(*cols).agg(best.alias("code"))

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with the signature columns) plus ``predicted_code``.

        Each back-off level is one row per coarser signature seen, joined
        with a size check (broadcast when small) on null-safe equality."""
        out = rows
        levels = [SIGNATURE] + [tuple(b) for b in BACKOFF]
        for depth, cols in enumerate(levels):
            lv = self._level(cols).select(*[F.col(c).alias(f"_l{depth}_{c}") for c in cols],
                                          F.col("code").alias(f"_p{depth}"))
            if cols:
                lv, _ = bounded_broadcast(lv, F.lit(64))
                cond = F.lit(True)
                for c in cols:
                    cond = cond & out[c].eqNullSafe(lv[f"_l{depth}_{c}"])
                out = out.join(lv, cond, "left").drop(*[f"_l{depth}_{c}" for c in cols])
            else:
                overall = lv.first()  # the single overall majority code
                out = out.withColumn(f"_p{depth}", F.lit(overall[f"_p{depth}"] if overall else None))
        pred = F.coalesce(*[F.col(f"_p{d}") for d in range(len(levels))])
        return out.select(*rows.columns, pred.alias("predicted_code"))


def anomaly_scores(source: DataFrame, target: DataFrame, alpha: float = 1.0,
                   keys: Sequence[str] = KEY, funding: str = "AccountFunding") -> DataFrame:
    """Per pair with a target code: the code, the model's expected code,
    the smoothed probability of the code given the source signature and the
    surprise score ``-ln p``."""
    shared_dir(source.sparkSession)
    # small (signatures x codes); checkpointed once so the size checks and
    # the scoring join below do not pair the extracts again
    counts = signature_code_counts(source, target, keys, funding).checkpoint(eager=True)
    totals = counts.groupBy(*SIGNATURE).agg(F.sum("n").alias("n_sig"), F.max("n").alias("n_top"),
                                            F.min_by("code", F.struct((-F.col("n")).alias("a"),
                                                                      F.col("code").alias("b"))).alias("expected"))
    n_codes = counts.agg(F.countDistinct("code").alias("k")).first()["k"]  # one number
    sig = signature_columns()
    s = side(source, sig, keys, key_present(keys))
    t = side(target, {"code": segment(funding, 3), "target_funding": F.col(funding)}, keys,
             key_present(keys) & F.col(funding).isNotNull())
    pairs = pair(s, t, keys)
    cnt, _ = bounded_broadcast(counts, F.lit(96))
    tot, _ = bounded_broadcast(totals, F.lit(96))
    scored = (pairs.join(cnt, _null_safe(pairs, cnt, SIGNATURE + ("code",)), "left")
              .select(*[pairs[c] for c in pairs.columns], F.coalesce(cnt["n"], F.lit(0)).alias("n_code")))
    scored = scored.join(tot, _null_safe(scored, tot, SIGNATURE), "left").select(
        *[scored[c] for c in scored.columns], tot["n_sig"], tot["expected"])
    p = (F.col("n_code") + F.lit(alpha)) / (F.col("n_sig") + F.lit(alpha) * F.lit(n_codes))
    return scored.select(*keys, *SIGNATURE, "target_funding", F.col("code").alias("segment3"),
                         F.col("expected").alias("expected_code"), p.cast("double").alias("probability"),
                         (-F.log(p)).cast("double").alias("score"))
