"""Profiling and reconciliation of the two extracts.

Counting jobs reuse the per-key profiles of :mod:`fundcheck.operators.validate`
so that repeated and hot keys are reduced before any shuffle.  Jobs that must
return one row per pair (column differences, side disagreements, segment
changes) pair distinct rows with copy counts and repeat only their results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fundcheck.functions.strings import (
    char_at,
    last_char,
    normal_payment_id,
    segment,
    segment_count,
    segments,
    trim_spaces,
)
from fundcheck.functions.values import parse_amount, parse_payment_date
from fundcheck.operators.pairing import (
    KEY,
    PAYMENT_COLUMNS,
    key_present,
    pair_collapsed,
    replicate,
    side,
    unmatched,
)
from fundcheck.operators.rules import CATEGORY_COLUMN, TYPE_COLUMN, RuleSet, quote_name
from fundcheck.operators.validate import (
    any_rule_sql,
    flag_sql,
    in_rule_sql,
    source_profile,
    sql_agg,
    target_profile,
    total,
    with_scope,
    z,
)

COMPARED_COLUMNS = ("TransactionType", "TransactionCategory", "AccountFunding", "PaymentAmount", "PaymentDate")


def _explode_rules(rules: RuleSet, values: dict[str, callable]) -> Column:
    """Array of per-rule structs ``(rule_no, <name>: values[name](i))``,
    where each value function returns SQL text."""
    structs = []
    for i, r in enumerate(rules):
        fields = [f"CAST({r.number} AS INT) AS rule_no"]
        fields += [f"{fn(i)} AS {quote_name(name)}" for name, fn in values.items()]
        structs.append("struct(" + ", ".join(fields) + ")")
    return F.expr("array(" + ", ".join(structs) + ")")


def _tested_segment(rules: RuleSet, value: Column) -> Column:
    first = next(iter(rules))
    return first.found(value)


# --------------------------------------------------------------------------
# Rule-level profiles
# --------------------------------------------------------------------------


def code_distribution(source: DataFrame, target: DataFrame, rules: RuleSet,
                      keys: Sequence[str] = KEY) -> DataFrame:
    """Per rule and target segment-3 value: in-scope pairs and their share."""
    src = source_profile(source, rules, keys, scoped_only=True)
    seg = _tested_segment(rules, F.col(next(iter(rules)).field))
    tgt = target.where(key_present(keys)).groupBy(*keys, seg.alias("segment3")).agg(
        F.count(F.lit(1)).alias("n"))
    joined = tgt.join(src, list(keys), "inner")
    per_rule = joined.select("segment3", F.inline(_explode_rules(
        rules, {"pairs": lambda i: f"s_{i} * n"})))
    counts = per_rule.where(F.col("pairs") > 0).groupBy("rule_no", "segment3").agg(
        F.sum("pairs").alias("n_pairs"))
    # one row per rule: a proven bound, so the totals join as a broadcast
    totals = counts.groupBy("rule_no").agg(F.sum("n_pairs").alias("_total"))
    return counts.join(F.broadcast(totals), "rule_no").select(
        "rule_no", "segment3", "n_pairs", (F.col("n_pairs") / F.col("_total")).cast("double").alias("share"))


def failures_by_payee(source: DataFrame, target: DataFrame, rules: RuleSet, top: int = 20,
                      keys: Sequence[str] = KEY) -> DataFrame:
    """The ``top`` payees by flagged pairs (ties by payee id), with the
    number of distinct target payment ids among their flagged pairs."""
    src = source_profile(source, rules, keys, scoped_only=True)
    tgt = target_profile(target, rules, keys, present_only=True)
    flagged = " + ".join(f"s_{i} * f_{i}" for i in range(len(rules)))
    per_key = src.join(tgt, list(keys), "inner").select("PayeeID", "PaymentID", sql_agg(flagged, "flagged"))
    per_payee = per_key.where(F.col("flagged") > 0).groupBy("PayeeID").agg(
        F.sum("flagged").alias("failed"), F.countDistinct("PaymentID").alias("payments"))
    order = [F.col("failed").desc(), F.col("PayeeID").asc()]
    best = per_payee.orderBy(*order).limit(top)
    # the window sees at most ``top`` rows
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "PayeeID", "failed", "payments")


def daily_trend(source: DataFrame, target: DataFrame, rules: RuleSet,
                keys: Sequence[str] = KEY) -> DataFrame:
    """Per source payment date and rule: pairs in scope and flagged pairs."""
    src = source_profile(source, rules, keys, scoped_only=True,
                         by={"payment_date": parse_payment_date("PaymentDate")})
    tgt = target_profile(target, rules, keys, present_only=True)
    joined = src.join(tgt, list(keys), "inner")
    per_rule = joined.select("payment_date", F.inline(_explode_rules(rules, {
        "in_scope": lambda i: f"s_{i} * n_tgt",
        "flagged": lambda i: f"s_{i} * f_{i}",
    })))
    return (per_rule.where(F.col("in_scope") > 0)
            .groupBy("payment_date", "rule_no")
            .agg(F.sum("in_scope").alias("in_scope"), F.sum("flagged").alias("flagged")))


def failures_by_day_and_file(source: DataFrame, target: DataFrame, rules: RuleSet,
                              keys: Sequence[str] = KEY) -> DataFrame:
    """Per delivered target file and source payment date: pairs in some
    rule's scope and flagged pairs, to tell a bad delivery from a bad day.

    Source rows are counted per (key, date) and target rows per (key, file)
    before the join, so copies never expand."""
    src = source_profile(source, rules, keys, scoped_only=True,
                         by={"payment_date": parse_payment_date("PaymentDate")})
    in_scope = " + ".join(f"s_{i}" for i in range(len(rules)))
    fails = [sql_agg(f"count_if({flag_sql(r, r.field)})", f"f_{i}") for i, r in enumerate(rules)]
    tgt = target.where(key_present(keys)).groupBy(*keys, "source_file").agg(
        sql_agg("count(1)", "n_tgt"), *fails)
    flagged = " + ".join(f"s_{i} * f_{i}" for i in range(len(rules)))
    return (src.join(tgt, list(keys), "inner")
            .groupBy("source_file", "payment_date")
            .agg(total(f"({in_scope}) * n_tgt", "in_scope"), total(flagged, "flagged")))


def failures_by_file(source: DataFrame, target: DataFrame, rules: RuleSet,
                     keys: Sequence[str] = KEY) -> DataFrame:
    """Per delivered target file: rows, paired rows, pairs and flagged pairs.

    Target rows are counted per (key, file) before the join, so a key that
    holds many of them joins as one row for each file."""
    src = source_profile(source.where(key_present(keys)), rules, keys)
    rows = target.groupBy(*keys, "source_file").agg(sql_agg("count(1)", "n_tgt"), *[
        sql_agg(f"count_if({flag_sql(r, r.field)})", f"f_{i}") for i, r in enumerate(rules)])
    joined = rows.join(src, list(keys), "left")
    flagged = " + ".join(f"{z(f's_{i}')} * f_{i}" for i in range(len(rules)))
    return joined.groupBy("source_file").agg(
        total("n_tgt", "target_rows"),
        total("CASE WHEN n_src IS NOT NULL THEN n_tgt END", "paired_rows"),
        total("n_src * n_tgt", "pairs"),
        total(flagged, "flagged"),
    )


def amount_at_risk(source: DataFrame, target: DataFrame, rules: RuleSet,
                   keys: Sequence[str] = KEY) -> DataFrame:
    """Per rule: flagged pairs, total parsed source amount of those pairs and
    flagged pairs whose amount does not parse.  A total is NULL if it, or an amount
    in it, has more than 18 digits before the point."""
    priced = source.withColumn("_amount", parse_amount("PaymentAmount"))
    extra = []
    for i in range(len(rules)):
        scoped = in_rule_sql(i)
        extra += [sql_agg(f"sum(CASE WHEN {scoped} THEN TRY_CAST(_amount AS DECIMAL(20,2)) END)", f"a_{i}"),
                  sql_agg(f"count_if({scoped} AND _amount IS NOT NULL AND TRY_CAST(_amount AS DECIMAL(20,2)) IS NULL)",
                          f"b_{i}"),
                  sql_agg(f"count_if({scoped} AND _amount IS NULL)", f"u_{i}")]
    src = source_profile(priced, rules, keys, scoped_only=True, extra_aggs=extra)
    tgt = target_profile(target, rules, keys, present_only=True)
    joined = src.join(tgt, list(keys), "inner")
    aggs = []
    for i in range(len(rules)):
        aggs += [total(f"s_{i} * f_{i}", f"flagged_{i}"),
                 sql_agg(f"CASE WHEN coalesce(sum(b_{i} * f_{i}), 0) = 0 "
                         f"THEN TRY_CAST(coalesce(sum(a_{i} * f_{i}), 0) AS DECIMAL(20,2)) END", f"amount_{i}"),
                 total(f"u_{i} * f_{i}", f"unparsed_{i}")]
    one = joined.agg(*aggs)
    return one.select(F.inline(_explode_rules(rules, {
        "flagged": lambda i: f"flagged_{i}",
        "amount": lambda i: f"amount_{i}",
        "unparsed": lambda i: f"unparsed_{i}",
    })))


def _allowed_values(rules: RuleSet, column: str) -> list[str]:
    values: set[str] = set()
    for r in rules:
        for c in r.scope:
            if c.column == column and c.accessor == "field" and not c.negate:
                values |= set(c.values)
    return sorted(values)


def scope_values(source: DataFrame, rules: RuleSet) -> DataFrame:
    """Distinct raw type and category values with counts, trimmed form and
    whether the trimmed form is one the rules select."""
    stacked = source.select(F.inline(F.array(
        F.struct(F.lit(TYPE_COLUMN).alias("column"), F.col(TYPE_COLUMN).alias("value")),
        F.struct(F.lit(CATEGORY_COLUMN).alias("column"), F.col(CATEGORY_COLUMN).alias("value")),
    )))
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    trimmed = trim_spaces("value")
    types, cats = _allowed_values(rules, TYPE_COLUMN), _allowed_values(rules, CATEGORY_COLUMN)
    in_rules = F.when(F.col("column") == TYPE_COLUMN, trimmed.isin(*types)).otherwise(trimmed.isin(*cats))
    return counts.select("column", "value", "n_rows", trimmed.alias("trimmed"),
                         F.coalesce(in_rules, F.lit(False)).alias("in_rules"))


def uncovered_rows(source: DataFrame, rules: RuleSet, category: str = "RECUR") -> DataFrame:
    """Source rows of the given trimmed category that no rule's scope meets."""
    recurring = source.where(trim_spaces(CATEGORY_COLUMN) == category)
    return with_scope(recurring, rules).where(f"NOT {any_rule_sql()}").select(*PAYMENT_COLUMNS)


# --------------------------------------------------------------------------
# Signatures: what the target actually assigns
# --------------------------------------------------------------------------

SIGNATURE = ("ttype", "category", "char7", "char10", "char18", "fgh")


def signature_columns() -> dict[str, Column]:
    code = trim_spaces("TransactionCode")
    return {
        "ttype": trim_spaces(TYPE_COLUMN),
        "category": trim_spaces(CATEGORY_COLUMN),
        "char7": char_at(code, 7),
        "char10": char_at(code, 10),
        "char18": char_at(code, 18),
        "fgh": last_char(code).isin("F", "G", "H"),
    }


def signature_code_counts(source: DataFrame, target: DataFrame, keys: Sequence[str] = KEY,
                          funding: str = "AccountFunding", seg: int = 3, sep: str = ".") -> DataFrame:
    """Pairs per (signature, target segment): both sides are counted per key
    first and the counts multiplied, so no pair is materialised."""
    sig = signature_columns()
    src = source.where(key_present(keys)).groupBy(*keys, *[c.alias(n) for n, c in sig.items()]).agg(
        F.count(F.lit(1)).alias("ns"))
    tgt = (target.where(key_present(keys) & F.col(funding).isNotNull())
           .groupBy(*keys, segment(funding, seg, sep).alias("code")).agg(F.count(F.lit(1)).alias("nt")))
    return (src.join(tgt, list(keys), "inner")
            .groupBy(*SIGNATURE, "code").agg(F.sum(F.col("ns") * F.col("nt")).alias("n")))


def inferred_rules(counts: DataFrame) -> DataFrame:
    """Per signature: pairs, most frequent code (ties to the smallest) and
    its share."""
    best = F.min_by("code", F.struct((-F.col("n")).alias("neg"), F.col("code").alias("code")))
    return counts.groupBy(*SIGNATURE).agg(
        F.sum("n").alias("n_pairs"), best.alias("top_code"), F.max("n").alias("top_pairs"),
    ).select(*SIGNATURE, "n_pairs", "top_code", "top_pairs",
             (F.col("top_pairs") / F.col("n_pairs")).cast("double").alias("share"))


# --------------------------------------------------------------------------
# Pair-level comparisons
# --------------------------------------------------------------------------


def column_diffs(source: DataFrame, target: DataFrame, columns: Sequence[str] = COMPARED_COLUMNS,
                 keys: Sequence[str] = KEY) -> DataFrame:
    """Per pair with any difference: the differing columns, in order (raw
    text; two NULLs agree)."""
    s = side(source, {f"s_{c}": F.col(c) for c in columns}, keys, key_present(keys))
    t = side(target, {f"t_{c}": F.col(c) for c in columns}, keys, key_present(keys))
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}")), F.lit(c)) for c in columns]))
    found = pair_collapsed(s, t, keys).select(*keys, diffs.alias("diff_columns"), "_copies")
    return replicate(found.where(F.size("diff_columns") > 0))


def side_disagreements(source: DataFrame, target: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Pairs whose trimmed type or category differs between the sides."""
    s = side(source, {"source_type": F.col(TYPE_COLUMN), "source_category": F.col(CATEGORY_COLUMN)},
             keys, key_present(keys))
    t = side(target, {"target_type": F.col(TYPE_COLUMN), "target_category": F.col(CATEGORY_COLUMN)},
             keys, key_present(keys))
    differs = (~trim_spaces("source_type").eqNullSafe(trim_spaces("target_type"))) | (
        ~trim_spaces("source_category").eqNullSafe(trim_spaces("target_category")))
    return replicate(pair_collapsed(s, t, keys).where(differs).select(
        *keys, "source_type", "target_type", "source_category", "target_category", "_copies"))


def other_segment_changes(source: DataFrame, target: DataFrame, keys: Sequence[str] = KEY,
                          seg: int = 3, sep: str = ".") -> DataFrame:
    """Pairs whose funding differs outside the tested segment."""
    s = side(source, {"source_funding": F.col("AccountFunding")}, keys,
             key_present(keys) & F.col("AccountFunding").isNotNull())
    t = side(target, {"TransactionCategory": F.col(CATEGORY_COLUMN), "TransactionType": F.col(TYPE_COLUMN),
                      "target_funding": F.col("AccountFunding")}, keys,
             key_present(keys) & F.col("AccountFunding").isNotNull())

    def rest(c: str) -> Column:
        return F.filter(segments(c, sep), lambda x, i: i != seg - 1)

    return replicate(pair_collapsed(s, t, keys).where(rest("target_funding") != rest("source_funding")).select(
        "PayeeID", "PaymentID", "TransactionCategory", "TransactionType", "TransactionCode",
        "target_funding", "source_funding", "_copies"))


def near_matches(source: DataFrame, target: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Source rows with no raw-key match that match a target row once key
    spaces and payment-id leading zeros are ignored."""
    payee, payment, code = keys

    def normal(df: DataFrame, prefix: str) -> DataFrame:
        return df.where(key_present(keys)).select(
            trim_spaces(payee).alias("_n1"), normal_payment_id(payment).alias("_n2"),
            trim_spaces(code).alias("_n3"),
            F.col(payee).alias(f"{prefix}_payee"), F.col(payment).alias(f"{prefix}_payment"),
            F.col(code).alias(f"{prefix}_code"))

    lonely = unmatched(source.where(key_present(keys)).select(*keys), target, keys)
    return normal(lonely, "src").join(normal(target, "tgt"), ["_n1", "_n2", "_n3"]).select(
        "src_payee", "src_payment", "src_code", "tgt_payee", "tgt_payment", "tgt_code")


# --------------------------------------------------------------------------
# Single-extract profiles
# --------------------------------------------------------------------------


def code_length_issues(source: DataFrame, target: DataFrame) -> DataFrame:
    """Rows of either side whose trimmed code is NULL or not 17/18 long."""
    def one(df: DataFrame, name: str) -> DataFrame:
        n = F.length(trim_spaces("TransactionCode"))
        return df.where(n.isNull() | ~n.isin(17, 18)).select(
            F.lit(name).alias("side"), "PayeeID", "PaymentID", "TransactionCode", "source_file",
            n.cast("int").alias("code_length"))

    return one(source, "source").unionByName(one(target, "target"))


def duplicate_keys(df: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Keys held by more than one row: rows, distinct rows, distinct loads.

    Exact repeats collapse in a first aggregation over all columns, so a key
    repeated millions of times reaches the per-key step as few rows."""
    rows = df.where(key_present(keys)).groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    return rows.groupBy(*keys).agg(
        F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.countDistinct("loaded_at").alias("n_loads"),
    ).where(F.col("n_rows") > 1)


def segment_split(target: DataFrame, funding: str = "AccountFunding", n: int = 4, sep: str = ".") -> DataFrame:
    """Each target row with its funding's part count and first ``n`` parts."""
    f = F.col(funding)
    return target.select(
        "PayeeID", "PaymentID", "TransactionCode", funding,
        F.when(f.isNotNull(), segment_count(f, sep)).cast("int").alias("n_segments"),
        *[segment(f, k, sep).alias(f"seg{k}") for k in range(1, n + 1)])


def late_arrivals(target: DataFrame, min_lag_seconds: int = 172800) -> DataFrame:
    """Rows loaded at least ``min_lag_seconds`` after their payment date's
    UTC midnight, with the whole hours of lag."""
    day = parse_payment_date("PaymentDate")
    lag = F.unix_seconds("loaded_at") - F.unix_date(day).cast("long") * 86400
    return target.where(day.isNotNull() & (lag >= min_lag_seconds)).select(
        *PAYMENT_COLUMNS, F.floor(lag / 3600).cast("long").alias("lag_hours"))


def resends(target: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Keys re-sent in a later load with a different funding value."""
    latest = F.max(F.struct(F.col("loaded_at").alias("t"), F.col("AccountFunding").alias("f")))
    g = target.where(key_present(keys)).groupBy(*keys).agg(
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"),
        F.countDistinct("loaded_at").alias("n_loads"),
        (F.countDistinct("AccountFunding") + F.max(F.col("AccountFunding").isNull().cast("long")))
        .alias("_n_funding"),
        latest.alias("_latest"))
    return g.where((F.col("n_loads") >= 2) & (F.col("_n_funding") >= 2)).select(
        *keys, "first_loaded", "last_loaded", "n_loads", F.col("_latest.f").alias("last_funding"))
