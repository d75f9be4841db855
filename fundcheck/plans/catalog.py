"""Jobs driven by the rule catalog table, and user-written SQL checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcheck.operators import validate as v
from fundcheck.operators.pairing import KEY
from fundcheck.operators.rules import RuleSet, overlapping_rules, require_consistent, rules_from_table
from fundcheck.sources.tables import payment_extracts, read_table


def catalog_rules(spark: SparkSession, base_dir: str) -> RuleSet:
    """The rules of the ``funding_rules`` table; unreadable phrases raise."""
    return rules_from_table(read_table(spark, base_dir, "funding_rules"))


def tag_rules(source: DataFrame, rules: RuleSet) -> DataFrame:
    """One row per (source row, rule whose scope it meets)."""
    hits = F.array_compact(F.array(*[
        F.when(r.scope_expr(), F.lit(r.number).cast("long")) for r in rules]))
    return source.select(*KEY, F.explode(hits).alias("rule_no"))


def match_rules(spark, base_dir):
    """Each source row tagged with the catalog rules whose scope it meets."""
    source = read_table(spark, base_dir, "payment")
    return tag_rules(source, catalog_rules(spark, base_dir))


def rule_table_validation(spark, base_dir):
    """Violations of the rules read from the catalog table, one pairing for
    all rules; refuses a catalog whose overlapping rules disagree on codes."""
    rules = catalog_rules(spark, base_dir)
    require_consistent(rules)
    source, target = payment_extracts(spark, base_dir)
    return v.violations(source, target, rules, rule_type="long")


def try_catalog(spark: SparkSession, base_dir: str, proposed: DataFrame) -> DataFrame:
    """What would change if the catalog table ``proposed`` replaced the present one
    (see :func:`fundcheck.operators.validate.catalog_changes`)."""
    source, target = payment_extracts(spark, base_dir)
    return v.catalog_changes(source, target, catalog_rules(spark, base_dir), rules_from_table(proposed))


def rule_overlap_check(spark, base_dir):
    """Pairs of catalog rules whose scopes some transaction could meet at
    once.  The catalog is configuration of bounded size, checked as such."""
    rules = catalog_rules(spark, base_dir)
    rows = overlapping_rules(rules)
    return spark.createDataFrame(rows, "rule_a bigint, rule_b bigint, same_code boolean")


# A SQL check over the extracts registered as ``payment`` (source) and
# ``preprocessed`` (target): paired targets whose funding has fewer than three
# segments, so that it cannot hold a funding code.
DEFAULT_SQL_CHECK = """
SELECT t.PayeeID, t.PaymentID, t.TransactionCode, t.AccountFunding AS target_funding, count(*) AS source_rows
FROM preprocessed t
JOIN payment s USING (PayeeID, PaymentID, TransactionCode)
WHERE t.AccountFunding NOT LIKE '%.%.%'
GROUP BY ALL
"""


def run_sql_check(spark: SparkSession, source: DataFrame, target: DataFrame, query: str,
                  source_name: str = "payment", target_name: str = "preprocessed") -> DataFrame:
    """Register both extracts under fixed names and return the rows a
    user-written SQL check selects."""
    source.createOrReplaceTempView(source_name)
    target.createOrReplaceTempView(target_name)
    return spark.sql(query)


def sql_check(spark, base_dir, query: str = DEFAULT_SQL_CHECK):
    """Rows selected by a SQL check over the two extracts."""
    source, target = payment_extracts(spark, base_dir)
    return run_sql_check(spark, source, target, query)
