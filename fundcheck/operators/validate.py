"""Validation of paired extracts against a rule set.

Two plan shapes cover every job:

* **Row level** (violations, error records, samples): the source is reduced
  to rows in some rule's scope, tagged with a mask of the rules it meets,
  and both sides are projected to the columns the output needs and
  collapsed to distinct rows with copy counts.  The distinct rows are paired
  once; each combination is exploded into one row per rule it violates and
  repeated as many times as its copies multiply.  One join serves all rules,
  and copies that pass never expand.

* **Counts** (summaries, coverage, reconciliation): scope depends only on the
  source row and the code test only on the target row, so for a key with
  source rows ``S`` and target rows ``T`` the flagged pairs of rule ``r``
  number ``|S in scope r| * |T failing r|``.  Each side is aggregated per key
  first (partial aggregation collapses repeated and hot keys map-side), the
  two per-key profiles are joined on the key -- both already hash-partitioned
  on it, so the join adds no shuffle -- and a global aggregate sums the
  products.  No pair is ever materialised for a count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fundcheck.operators.pairing import COPIES, KEY, key_present, pair_collapsed, replicate, side
from fundcheck.operators.rules import Rule, RuleSet, derived_columns, quote_name, quote_text

EVIDENCE = (
    "PaymentID",
    "TransactionCategory",
    "TransactionType",
    "TransactionCode",
    "target_funding",
    "source_funding",
)
VIOLATION_COLUMNS = ("rule_no", "PayeeID") + EVIDENCE


# --------------------------------------------------------------------------
# Rule expressions over a whole rule set
# --------------------------------------------------------------------------


def with_scope(df: DataFrame, rules: RuleSet, name: str = "_scope") -> DataFrame:
    """``df`` with the mask column ``name``: a text with one character for
    each rule, ``1`` where the row meets its scope and else ``0``.

    The accessed values are derived once in their own projection and the
    mask is computed over them, which keeps the generated code per row
    short and free of repeated string work."""
    staged = _with_tested_values(df, rules)
    parts = [f"CASE WHEN {r.scope_test_sql()} THEN '1' ELSE '0' END" for r in rules]
    mask = F.expr(f"concat({', '.join(parts)})" if parts else "''")
    return staged.select(*[F.col(c) for c in df.columns], mask.alias(name))


def _with_tested_values(df: DataFrame, rules: RuleSet) -> DataFrame:
    """``df`` with each value that the scopes test in a column of its own.

    A one-row generator derives them: filters are then evaluated over these
    short columns instead of being pushed down and re-expanded into one long
    predicate over the raw text."""
    fields = ", ".join(f"{sql} AS {quote_name(n)}" for n, sql in derived_columns(rules).items())
    return df.select("*", F.expr(f"inline(array(struct({fields})))")) if fields else df


def in_rule_sql(i: int, mask: str = "_scope") -> str:
    """Whether the mask column names the rule at position ``i``."""
    return f"(substring({quote_name(mask)}, {i + 1}, 1) = '1')"


def any_rule_sql(mask: str = "_scope") -> str:
    """Whether the mask column names any rule."""
    return f"contains({quote_name(mask)}, '1')"


def _rule_no(rule: Rule, rule_type: str) -> Column:
    return F.lit(rule.number).cast(rule_type)


def _fields(rules: RuleSet) -> list[str]:
    return sorted({r.field for r in rules})


def flag_sql(rule: Rule, name: str) -> str:
    return f"coalesce({rule.violation_sql(name)}, false)"


def _flag(rule: Rule, name: str) -> Column:
    """The code test on column ``name`` as a non-NULL boolean (NULL values
    never fail)."""
    return F.expr(flag_sql(rule, name))


# --------------------------------------------------------------------------
# Row level
# --------------------------------------------------------------------------


def _scoped_source(source: DataFrame, rules: RuleSet, keys: Sequence[str],
                   extra: dict[str, Column] | None = None,
                   where: Column | None = None) -> DataFrame:
    cols = {"source_funding": F.col("AccountFunding"), "_scope": F.col("_scope")}
    cols.update(extra or {})
    present = key_present(keys) if where is None else key_present(keys) & where
    s = side(with_scope(source.where(present), rules), cols, keys)
    return s.where(any_rule_sql())


def _target_side(target: DataFrame, rules: RuleSet, keys: Sequence[str],
                 extra: dict[str, Column] | None = None, flagged_only: bool = True) -> DataFrame:
    cols = {
        "TransactionCategory": F.col("TransactionCategory"),
        "TransactionType": F.col("TransactionType"),
        "target_funding": F.col("AccountFunding"),
    }
    for f in _fields(rules):
        if f != "AccountFunding":
            cols[f"_field_{f}"] = F.col(f)
    cols.update(extra or {})
    where = key_present(keys)
    if flagged_only:
        # a NULL tested value is never flagged, so such rows cannot violate
        for f in _fields(rules):
            where = where & F.col(f).isNotNull()
        return side(_within_reach(target.where(where), rules, keys), cols, keys)
    return side(target, cols, keys, where)


def scope_rules(rules: RuleSet, mask: str = "_scope") -> Column:
    """Array of the rules that the mask column names."""
    cases = [f"CASE WHEN {in_rule_sql(i, mask)} THEN CAST({r.number} AS INT) END" for i, r in enumerate(rules)]
    return F.expr(f"array_compact(array({', '.join(cases)}))")


def _key_scopes(rules: RuleSet, keys: Sequence[str]) -> RuleSet:
    """``rules`` with those scope conditions only that test key columns, which
    are equal on both sides of a pair."""
    return RuleSet(rules.name, tuple(
        replace(r, scope=tuple(c for c in r.scope if c.column in keys)) for r in rules))


def failing_rules(rules: RuleSet, keys: Sequence[str] = KEY) -> Column:
    """Array of the rules that would flag a target row if it paired with a source
    row in their scope.  Rules whose scope the row's own key excludes are left
    out."""
    cases = [f"CASE WHEN {r.scope_sql()} AND {flag_sql(r, r.field)} THEN CAST({r.number} AS INT) END"
             for r in _key_scopes(rules, keys)]
    return F.expr(f"array_compact(array({', '.join(cases)}))")


def _within_reach(target: DataFrame, rules: RuleSet, keys: Sequence[str]) -> DataFrame:
    """Target rows that some rule could flag, whatever they pair with.

    Key columns are equal on both sides of a pair, so the scope conditions on
    them select target rows too; together with the code test they leave few
    rows to shuffle.  Each rule is one test."""
    on_keys = _key_scopes(rules, keys)
    tests = [f"({r.scope_test_sql()} AND {flag_sql(r, r.field)})" for r in on_keys]
    return _with_tested_values(target, on_keys).where(" OR ".join(tests) or "false").select(*target.columns)


def _tested(rule: Rule) -> str:
    return "target_funding" if rule.field == "AccountFunding" else f"_field_{rule.field}"


def rule_hits(rules: RuleSet, rule_type: str = "int", tested=None, mask: str = "_scope") -> Column:
    """Array of rule numbers a pair violates (source scope and target code)."""
    tested = tested or _tested
    cases = [f"CASE WHEN {in_rule_sql(i, mask)} AND {flag_sql(r, tested(r))} THEN CAST({r.number} AS {rule_type}) END"
             for i, r in enumerate(rules)]
    return F.expr(f"array_compact(array({', '.join(cases)}))")


def violations(source: DataFrame, target: DataFrame, rules: RuleSet,
               keys: Sequence[str] = KEY, rule_type: str = "int",
               source_where: Column | None = None,
               extra_source: dict[str, Column] | None = None) -> DataFrame:
    """One row per (rule, flagged pair), repeats kept.

    Columns: ``rule_no``, ``PayeeID`` and the evidence columns (target
    payment id, category, type and code, target and source funding), plus any
    ``extra_source`` columns.
    """
    s = _scoped_source(source, rules, keys, extra_source, source_where)
    t = _target_side(target, rules, keys)
    pairs = pair_collapsed(s, t, keys)
    hits = pairs.select("*", F.explode(rule_hits(rules, rule_type)).alias("rule_no"))
    extra = list((extra_source or {}).keys())
    return replicate(hits.select(*VIOLATION_COLUMNS, *extra, "_copies"))


def check(source: DataFrame, target: DataFrame, rule: Rule, keys: Sequence[str] = KEY) -> DataFrame:
    """Flagged pairs of a single rule, as the six evidence columns."""
    return violations(source, target, RuleSet(rule.name, (rule,)), keys).select(*EVIDENCE)


def overlapping_violations(source: DataFrame, target: DataFrame, rules: RuleSet,
                           keys: Sequence[str] = KEY) -> DataFrame:
    """Pairs flagged by two or more rules, with the ascending rule numbers."""
    s = _scoped_source(source, rules, keys)
    t = _target_side(target, rules, keys)
    pairs = pair_collapsed(s, t, keys).withColumn("rule_nos", F.array_sort(rule_hits(rules)))
    return replicate(pairs.where(F.size("rule_nos") >= 2).select(
        "PayeeID", *EVIDENCE, "rule_nos", "_copies"))


def null_funding_in_scope(source: DataFrame, target: DataFrame, rules: RuleSet,
                          keys: Sequence[str] = KEY) -> DataFrame:
    """Strict mode: (rule, pair) in scope whose target funding is NULL."""
    s = _scoped_source(source, rules, keys)
    t = _target_side(target, rules, keys, flagged_only=False).where(F.col("target_funding").isNull())
    hits = F.expr("array_compact(array(" + ", ".join(
        f"CASE WHEN {in_rule_sql(i)} THEN CAST({r.number} AS INT) END" for i, r in enumerate(rules)) + "))")
    flagged = pair_collapsed(s, t, keys).select("*", F.explode(hits).alias("rule_no"))
    return replicate(flagged.select(*VIOLATION_COLUMNS, "_copies"))


def sample_violations(flagged: DataFrame, n: int = 30, salt_buckets: int = 64) -> DataFrame:
    """Up to ``n`` rows per rule, chosen repeatably, never more than exist.

    A plain per-rule window would put a whole rule's violations in one task.
    Instead rows are first limited to ``n`` per (rule, salt bucket) -- Spark
    applies that group limit before the shuffle -- and only the at most
    ``n * salt_buckets`` survivors per rule meet in the final window.
    """
    order = [F.col(c).asc_nulls_first() for c in flagged.columns if c != "rule_no"]
    salted = flagged.withColumn("_salt", F.pmod(F.xxhash64(*flagged.columns), F.lit(salt_buckets)))
    w1 = Window.partitionBy("rule_no", "_salt").orderBy(*order)
    stage1 = salted.withColumn("_rn", F.row_number().over(w1)).where(F.col("_rn") <= n)
    w2 = Window.partitionBy("rule_no").orderBy(*order, F.col("_salt"), F.col("_rn"))
    stage2 = stage1.withColumn("_rn2", F.row_number().over(w2)).where(F.col("_rn2") <= n)
    return stage2.drop("_salt", "_rn", "_rn2")


# --------------------------------------------------------------------------
# Per-key profiles and counts
# --------------------------------------------------------------------------


def source_profile(source: DataFrame, rules: RuleSet, keys: Sequence[str] = KEY,
                   scoped_only: bool = False, by: dict[str, Column] | None = None,
                   extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Per key (and any ``by`` columns): source rows ``n_src``, rows in each
    rule's scope ``s_i`` and rows in no scope ``n_uncovered``.

    Only referenced columns survive Catalyst's pruning, so selecting ``*``
    here costs nothing at the scan.
    """
    by = by or {}
    df = with_scope(source, rules).select("*", *[c.alias(n) for n, c in by.items()])
    if scoped_only:
        df = df.where(key_present(keys)).where(any_rule_sql())
    aggs = [sql_agg("count(1)", "n_src"), sql_agg(f"count_if(NOT {any_rule_sql()})", "n_uncovered")]
    aggs += [sql_agg(f"count_if({in_rule_sql(i)})", f"s_{i}") for i in range(len(rules))]
    return df.groupBy(*keys, *by.keys()).agg(*aggs, *extra_aggs)


def target_profile(target: DataFrame, rules: RuleSet, keys: Sequence[str] = KEY,
                   present_only: bool = False) -> DataFrame:
    """Per key: target rows ``n_tgt``, rows failing each rule's code test
    ``f_i`` and rows with a NULL tested value ``n_null``."""
    df = target
    if present_only:
        df = df.where(key_present(keys))
    aggs = [sql_agg("count(1)", "n_tgt"), sql_agg("count_if(AccountFunding IS NULL)", "n_null")]
    aggs += [sql_agg(f"count_if({flag_sql(r, r.field)})", f"f_{i}") for i, r in enumerate(rules)]
    return df.groupBy(*keys).agg(*aggs)


def z(c: str) -> str:
    """SQL: column ``c`` with NULL read as 0."""
    return f"coalesce({quote_name(c)}, 0L)"


def sql_agg(sql: str, name: str) -> Column:
    """One aggregate (or any expression) from SQL text, named ``name``;
    building it is a single call into the JVM."""
    return F.expr(f"{sql} AS {quote_name(name)}")


def total(sql: str, name: str) -> Column:
    """``sum(sql)`` with an empty sum read as 0."""
    return sql_agg(f"coalesce(sum({sql}), 0L)", name)


def _per_rule_rows(one_row: DataFrame, rules: RuleSet, fields: dict[str, str],
                   rule_type: str = "int") -> DataFrame:
    """Turn a one-row aggregate with ``<prefix>_<i>`` columns into rule rows."""
    structs = []
    for i, r in enumerate(rules):
        parts = [f"CAST({r.number} AS {rule_type}) AS rule_no", f"{quote_text(r.name)} AS rule_name"]
        parts += [f"{quote_name(f'{prefix}_{i}')} AS {quote_name(name)}" for name, prefix in fields.items()]
        structs.append("struct(" + ", ".join(parts) + ")")
    return one_row.selectExpr(f"inline(array({', '.join(structs)}))")


def rule_totals(source: DataFrame, target: DataFrame, rules: RuleSet,
                keys: Sequence[str] = KEY) -> DataFrame:
    """One row: ``total`` target rows and ``failed_i`` flagged pairs per rule."""
    src = source_profile(source, rules, keys, scoped_only=True)
    tgt = target_profile(target, rules, keys)
    joined = tgt.join(src, list(keys), "left")
    aggs = [total("n_tgt", "total")]
    aggs += [total(f"{z(f's_{i}')} * f_{i}", f"failed_{i}") for i in range(len(rules))]
    return joined.agg(*aggs)


def failure_counts(source: DataFrame, target: DataFrame, rules: RuleSet,
                   keys: Sequence[str] = KEY) -> DataFrame:
    """One row per rule, zero included: ``rule_no``, ``rule_name``, ``failed``."""
    return _per_rule_rows(rule_totals(source, target, rules, keys), rules, {"failed": "failed"})


def summarize(source: DataFrame, target: DataFrame, rules: RuleSet,
              keys: Sequence[str] = KEY, test_case: str | None = None) -> DataFrame:
    """The per-rule pass/fail summary in report order.

    ``Total_Records_Count`` counts every target row; ``Passed_record_count``
    is total minus failed and is not clamped, so repeated keys can make it
    negative.  ``Test_Case`` repeats the status (``'status'``) or names the
    rule (``'name'``).
    """
    mode = test_case or rules.test_case
    totals = rule_totals(source, target, rules, keys)
    per_rule = _per_rule_rows(
        totals.selectExpr("*", *[f"total AS total_{i}" for i in range(len(rules))]),
        rules, {"failed": "failed", "total": "total"})
    fields = {r.number: r.field for r in rules}
    if len(set(fields.values())) == 1:
        column = quote_text(next(iter(fields.values())))
    else:
        column = "CASE rule_no " + " ".join(
            f"WHEN {n} THEN {quote_text(f)}" for n, f in fields.items()) + " END"
    status = "CASE WHEN failed > 0 THEN 'Fail' ELSE 'Pass' END"
    return per_rule.selectExpr(
        "CAST(rule_no AS INT) AS Testcase_number",
        "CAST(total AS BIGINT) AS Total_Records_Count",
        f"{column} AS `Column`",
        "'85-100' AS Pos",
        "'NA' AS Default_values",
        "CAST(total - failed AS BIGINT) AS Passed_record_count",
        "CAST(failed AS BIGINT) AS Failed_record_count",
        f"{status} AS Test_Status",
        f"{'rule_name' if mode == 'name' else status} AS Test_Case",
    )


def keyed_profile(source: DataFrame, target: DataFrame, rules: RuleSet,
                  keys: Sequence[str] = KEY) -> DataFrame:
    """Full outer join of the two per-key profiles (NULL keys stay unmatched)."""
    return source_profile(source, rules, keys).join(
        target_profile(target, rules, keys), list(keys), "full")


def scope_coverage(source: DataFrame, target: DataFrame, rules: RuleSet,
                   keys: Sequence[str] = KEY) -> DataFrame:
    """Per rule: source rows in scope, pairs in scope, flagged, NULL funding."""
    prof = keyed_profile(source, target, rules, keys)
    aggs = []
    for i in range(len(rules)):
        s = z(f"s_{i}")
        aggs += [
            total(s, f"src_{i}"),
            total(f"{s} * {z('n_tgt')}", f"pairs_{i}"),
            total(f"{s} * {z(f'f_{i}')}", f"flag_{i}"),
            total(f"{s} * {z('n_null')}", f"null_{i}"),
        ]
    rows = _per_rule_rows(prof.agg(*aggs), rules, {
        "source_in_scope": "src", "pairs_in_scope": "pairs", "flagged": "flag", "null_funding": "null"})
    return rows.drop("rule_name")


def flagged_by_file(source: DataFrame, target: DataFrame, rules: RuleSet, file: str = "file_name",
                    keys: Sequence[str] = KEY) -> DataFrame:
    """``file`` and ``flagged``: for every file of either side, how many flagged
    pairs hold one of its rows, repeats counted.

    Rows are counted for each key, rule and file first; a file's flagged pairs
    then are its count times that of all files of the other side."""
    in_scope = with_scope(source.where(key_present(keys)), rules).select(
        *keys, file, F.explode(scope_rules(rules)).alias("rule_no"), F.lit(True).alias("_source"))
    failing = target.where(key_present(keys)).select(
        *keys, file, F.explode(failing_rules(rules, keys)).alias("rule_no"), F.lit(False).alias("_source"))
    counts = in_scope.union(failing).groupBy(*keys, "rule_no", "_source", file).agg(F.count(F.lit(1)).alias("_n"))
    other = lambda side: F.sum(F.when(F.col("_source") == side, F.col("_n"))).over(Window.partitionBy(*keys, "rule_no"))
    facing = counts.select(file, "_n", F.when(F.col("_source"), other(False)).otherwise(other(True)).alias("_facing"))
    return facing.where("_facing is not null").groupBy(file).agg(F.sum(F.expr("_n * _facing")).alias("flagged"))


def reconcile(source: DataFrame, target: DataFrame, rules: RuleSet,
              keys: Sequence[str] = KEY) -> DataFrame:
    """One row reconciling the extracts: rows, pairs, unmatched, NULL funding,
    source rows no rule covers."""
    prof = keyed_profile(source, target, rules, keys)
    return prof.agg(
        total(z("n_src"), "source_rows"),
        total(z("n_tgt"), "target_rows"),
        total("n_src * n_tgt", "pairs"),
        total("CASE WHEN n_tgt IS NULL THEN n_src END", "source_unmatched"),
        total("CASE WHEN n_src IS NULL THEN n_tgt END", "target_unmatched"),
        total(z("n_null"), "target_null_funding"),
        total(z("n_uncovered"), "source_uncovered"),
    )


def compare_rule_sets(source: DataFrame, target: DataFrame, first: RuleSet, second: RuleSet,
                      keys: Sequence[str] = KEY) -> DataFrame:
    """Per rule number: flagged pairs under each set and under one only.

    Both sides are reduced to rows that some rule could flag and to what the
    rules test there.  Equal rows are counted before they are paired, so no task
    holds counters for each key and rule."""
    numbers = [r.number for r in first]
    if numbers != [r.number for r in second]:
        raise ValueError("rule sets must number their rules alike")
    unnamed = {replace(r, number=0, name="") for rules in (first, second) for r in rules}
    reach = RuleSet("either", tuple(replace(r, number=i) for i, r in enumerate(sorted(unnamed, key=repr))))
    scoped = with_scope(with_scope(source.where(key_present(keys)), first, "_sa"), second, "_sb")
    s = side(scoped.where(f"{any_rule_sql('_sa')} OR {any_rule_sql('_sb')}"),
             {"_sa": F.col("_sa"), "_sb": F.col("_sb")}, keys)
    t = side(_within_reach(target.where(key_present(keys)), reach, keys),
             {_tested(r): F.col(r.field) for r in reach}, keys)
    aggs = []
    for i, (a, b) in enumerate(zip(first, second)):
        fa = f"{in_rule_sql(i, '_sa')} AND {flag_sql(a, _tested(a))}"
        fb = f"{in_rule_sql(i, '_sb')} AND {flag_sql(b, _tested(b))}"
        aggs += [total(f"CASE WHEN {test} THEN {COPIES} END", f"{name}_{i}")
                 for name, test in (("a", fa), ("b", fb), ("ab", f"{fa} AND {fb}"))]
    totals = pair_collapsed(s, t, keys).agg(*aggs)
    rows = _per_rule_rows(totals.selectExpr("*", *[
        f"a_{i} - ab_{i} AS oa_{i}" for i in range(len(first))] + [
        f"b_{i} - ab_{i} AS ob_{i}" for i in range(len(first))]),
        first, {"failed_as_run": "a", "failed_declared": "b", "only_as_run": "oa", "only_declared": "ob"})
    return rows.drop("rule_name")


def catalog_changes(source: DataFrame, target: DataFrame, before: RuleSet, after: RuleSet,
                    keys: Sequence[str] = KEY) -> DataFrame:
    """Pairs that other rules flag under the catalog ``after`` than under ``before``,
    repeats kept: the key, ``target_funding``, the rule numbers ``failed_before`` and
    ``failed_after``, and ``contradiction``: ``after`` has rules for the pair that
    expect different codes, so that none could pass.

    Only rules that differ between the catalogs can change a pair, so rows out of
    their reach leave both sides before the join."""
    unnamed = [{replace(r, name="") for r in rules} for rules in (before, after)]
    changed = sorted(unnamed[0] ^ unnamed[1], key=repr)
    reach = RuleSet("changed", tuple(replace(r, number=i) for i, r in enumerate(changed)))
    near = with_scope(source.where(key_present(keys)), reach, "_near").where(any_rule_sql("_near"))
    codes = F.array(*[F.when(F.expr(in_rule_sql(i, "_after")), F.lit(r.code)) for i, r in enumerate(after)])
    s = side(with_scope(with_scope(near, before, "_before"), after, "_after"), {
        "_before": F.col("_before"), "_after": F.col("_after"),
        "contradiction": F.size(F.array_distinct(F.array_compact(codes))) > 1}, keys)
    t = _target_side(target, reach, keys).drop("TransactionCategory", "TransactionType")
    failed = lambda rules, mask: F.array_sort(rule_hits(rules, "bigint", mask=mask).cast("array<bigint>"))
    pairs = pair_collapsed(s, t, keys).select(
        *keys, "target_funding", failed(before, "_before").alias("failed_before"),
        failed(after, "_after").alias("failed_after"), "contradiction", COPIES)
    return replicate(pairs.where("failed_before <> failed_after"))
