"""Writing the expected funding code into payment records.

This is the step that the checks judge, done from the same rules: a record in a
rule's scope gets the rule's code in the tested segment.  Everything else in
the record stays as it is, so doing it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcheck.functions.strings import segments
from fundcheck.operators.rules import FUNDING_COLUMN, RuleSet, quote_text, require_consistent
from fundcheck.operators.validate import in_rule_sql, with_scope


def with_segment(value: Column, n: int, part: Column, sep: str = ".") -> Column:
    """``value`` with part ``n`` (1-based) of a split on ``sep`` replaced; a value
    with fewer parts is first extended with empty ones.  NULL stays NULL."""
    parts = segments(value, sep)
    padded = F.concat(parts, F.array_repeat(F.lit(""), F.greatest(F.lit(n) - F.size(parts), F.lit(0))))
    after = F.slice(padded, F.lit(n + 1), F.greatest(F.size(padded) - n, F.lit(0)))
    return F.array_join(F.concat(F.slice(padded, 1, n - 1), F.array(part), after), sep)


def assign_codes(records: DataFrame, rules: RuleSet) -> DataFrame:
    """``records`` with the rules' codes in their funding, and ``rule_no``: the
    rule that a record falls under, NULL if none.

    Where scopes overlap, the smallest rule number counts; rules that overlap but
    expect different codes are refused.  Records without a rule and NULL funding
    stay as they are."""
    require_consistent(list(rules))
    ranked = sorted(enumerate(rules), key=lambda item: item[1].number)
    found = " ".join(f"WHEN {in_rule_sql(i)} THEN struct({r.number}L AS rule_no, {quote_text(r.code)} AS code, "
                     f"{r.segment} AS place)" for i, r in ranked)
    scoped = with_scope(records, rules).select(*records.columns, F.expr(f"CASE {found} END" if found else
                        "CAST(NULL AS struct<rule_no: bigint, code: string, place: int>)").alias("_rule"))
    funding = F.col(FUNDING_COLUMN)
    for place, sep in sorted({(r.segment, r.sep) for r in rules}):
        funding = F.when(F.col("_rule.place") == place,
                         with_segment(F.col(FUNDING_COLUMN), place, F.col("_rule.code"), sep)).otherwise(funding)
    return scoped.select(*[funding.alias(c) if c == FUNDING_COLUMN else F.col(c) for c in records.columns],
                         F.col("_rule.rule_no").alias("rule_no"))
