"""Rendering of summaries and violations into their delivered layouts.

The fixed-width report has a header line and one line per rule: nine
pipe-separated fields, the first eight left-aligned and right-padded to at
least 20, 20, 40, 10, 30, 20, 20 and 10 characters (never truncated), the
ninth unpadded.  ``Test_Status`` is eleven characters in a field of ten, so
the header overflows by one, as in the established layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcheck.operators.rules import RuleSet

# Report field names in order, with the minimum width of each padded field.
REPORT_FIELDS = (
    ("Testcase_number", 20),
    ("Total_Records_Count", 20),
    ("Column", 40),
    ("Pos", 10),
    ("Default_values", 30),
    ("Passed_record_count", 20),
    ("Failed_record_count", 20),
    ("Test_Status", 10),
    ("Test_Case", None),
)

# Header of the per-violation error file; the two AccountFunding fields are
# the target's then the source's.
ERROR_FILE_HEADER = (
    "Testcase_number", "PayeeID", "PaymentID", "TransactionCode",
    "AccountFunding", "AccountFunding", "Value_in_File", "Field",
)

ERROR_COLUMNS = (
    "Testcase_number", "PayeeID", "PaymentID", "TransactionCode",
    "target_funding", "source_funding", "Value_in_File", "Field",
)


def _pattern() -> str:
    return "|".join(f"%-{w}s" if w else "%s" for _, w in REPORT_FIELDS)


def header_line() -> str:
    return _pattern() % tuple(name for name, _ in REPORT_FIELDS)


def report_lines(spark: SparkSession, summary: DataFrame, rules: RuleSet) -> DataFrame:
    """``(line_no, line)``: the header as line 1, then one line per rule in
    rule-set order.  NULL values render as empty fields."""
    position = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.number), F.lit(i + 2))])
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name, _ in REPORT_FIELDS]
    body = summary.select(
        F.element_at(position, F.col("Testcase_number")).cast("int").alias("line_no"),
        F.format_string(_pattern(), *values).alias("line"),
    )
    head = spark.range(0, 1, 1, 1).select(F.lit(1).alias("line_no"), F.lit(header_line()).alias("line"))
    return head.unionByName(body)


def parse_report(lines: DataFrame) -> DataFrame:
    """The rule lines of a written report as its nine columns, rule number and
    counts as numbers."""
    parts = F.split("value", r"\|", len(REPORT_FIELDS))
    fields = lines.select(*[F.rtrim(F.get(parts, F.lit(i))).alias(name) for i, (name, _) in enumerate(REPORT_FIELDS)])
    kinds = {"Testcase_number": "int", **{name: "long" for name, _ in REPORT_FIELDS if name.endswith("_count") or name.endswith("_Count")}}
    return fields.where(F.col("Testcase_number") != REPORT_FIELDS[0][0]).select(
        *[F.col(name).cast(kinds.get(name, "string")).alias(name) for name, _ in REPORT_FIELDS])


def error_records(flagged: DataFrame, rules: RuleSet) -> DataFrame:
    """One error record per violation: rule, key, both funding values, the
    segment found in the target and the tested field name."""
    seg = {r.number: r.segment for r in rules}
    field = {r.number: r.field for r in rules}
    if len(set(seg.values())) == 1 and len(set(field.values())) == 1:
        r0 = next(iter(rules))
        found = r0.found(F.col("target_funding"))
        field_name = F.lit(r0.field)
    else:
        found = F.coalesce(*[F.when(F.col("rule_no") == r.number, r.found(F.col("target_funding")))
                             for r in rules])
        field_name = F.element_at(F.create_map(*[x for n, f in field.items() for x in (F.lit(n), F.lit(f))]),
                                  F.col("rule_no"))
    return flagged.select(
        F.col("rule_no").cast("int").alias("Testcase_number"),
        "PayeeID", "PaymentID", "TransactionCode", "target_funding", "source_funding",
        found.alias("Value_in_File"),
        field_name.alias("Field"),
    )


def corrections(flagged: DataFrame, rules: RuleSet) -> DataFrame:
    """Per violation: the expected code and the target funding with its tested
    segment replaced by it (missing segments before it added empty).

    A correction file for the upstream step; the rule's code is looked up from
    a literal map of at most one entry per rule."""
    r0 = next(iter(rules))
    codes = F.create_map(*[x for r in rules for x in (F.lit(r.number), F.lit(r.code))])
    code = F.element_at(codes, F.col("rule_no").cast("long"))
    parts = F.split(F.col("target_funding"), "\\" + r0.sep, -1)
    keep = r0.segment - 1
    before = F.concat(F.slice(parts, 1, keep),
                      F.array_repeat(F.lit(""), F.greatest(F.lit(keep) - F.size(parts), F.lit(0))))
    after = F.slice(parts, r0.segment + 1, F.greatest(F.size(parts) - F.lit(r0.segment), F.lit(0)))
    fixed = F.array_join(F.concat(before, F.array(code), after), r0.sep)
    return flagged.select("rule_no", "PayeeID", "PaymentID", "TransactionCode", "target_funding",
                          code.alias("expected_code"), fixed.alias("corrected_funding"))
