"""What failing payments have in common.

Judged pairs are counted for each combination of a few attributes.  A
combination's *excess* is how many more of its pairs fail than would at the
overall rate.  Every subset of the attributes is a candidate, which multiplies
the groups; but a combination cannot have more failures than each of its single
values, so values with too few to reach the report drop out before that.  So do the
sets of attributes under which no combination has enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcheck.functions.strings import segment
from fundcheck.operators.joins import bounded_broadcast
from fundcheck.operators.pairing import KEY, key_present
from fundcheck.operators.rules import FUNDING_COLUMN, RuleSet
from fundcheck.operators.validate import failing_rules, scope_rules, with_scope
from fundcheck.session import shared_dir

ATTRIBUTES = ("rule_no", "PayeeID", "source_file", "fund", "department")


def judged_groups(source: DataFrame, target: DataFrame, rules: RuleSet, keys: Sequence[str] = KEY) -> DataFrame:
    """``judged`` and ``flagged`` pairs for each combination of all
    :data:`ATTRIBUTES`, repeats counted.

    Judged are pairs in a rule's scope with a target funding.  Source rows are
    counted for each key and rule first, so a target row meets one row for each rule
    however often its key repeats, and needs no count of its own before the join."""
    scoped = (with_scope(source.where(key_present(keys)), rules).select(*keys, F.explode(scope_rules(rules)).alias("rule_no"))
              .groupBy(*keys, "rule_no").agg(F.count(F.lit(1)).alias("_s")))
    coded = target.where(key_present(keys) & F.col(FUNDING_COLUMN).isNotNull()).select(
        *dict.fromkeys([*keys, "source_file", *[r.field for r in rules], FUNDING_COLUMN]))
    fails = F.array_contains(failing_rules(rules, keys), F.col("rule_no"))
    pairs = coded.join(scoped, list(keys)).select(
        "rule_no", "PayeeID", "source_file", segment(FUNDING_COLUMN, 1).alias("fund"), segment(FUNDING_COLUMN, 2).alias("department"),
        "_s", F.when(fails, F.col("_s")).otherwise(0).alias("_f"))
    return pairs.groupBy(*ATTRIBUTES).agg(F.sum("_s").alias("judged"), F.sum("_f").alias("flagged"))


def hotspots(groups: DataFrame, attributes: Sequence[str] = ATTRIBUTES, top: int = 100) -> DataFrame:
    """The ``top`` combinations of values with the greatest excess of ``flagged``
    over the usual share of ``judged``, with their ``rank``.

    ``groups`` counts both for each combination of all ``attributes``, which may
    not be NULL; in the result, NULL marks an attribute that a combination leaves
    open.  Combinations that only narrow down a wider one without a greater excess
    are left out.  Excesses are compared as whole numbers (times all judged pairs),
    and equal ones are ordered by their values."""
    shared_dir(groups.sparkSession)
    groups = groups.select(*attributes, "judged", "flagged").checkpoint()
    whole = groups.agg(F.sum("judged").alias("n"), F.sum("flagged").alias("f")).first()
    n, f = whole["n"] or 0, whole["f"] or 0
    number = lambda value: f"CAST({value} AS DECIMAL(18,0))"
    excess = F.expr(f"{number('flagged')} * {number(n)} - {number('judged')} * {number(f)}").alias("_excess")
    most = F.expr(f"{number('flagged')} * {number(n - f)}")
    sums = F.sum("judged").alias("judged"), F.sum("flagged").alias("flagged")

    # A single value narrows nothing down, so it always stands.  The report
    # reaches down to the last of the best single values, or lower if they are few.
    single = groups.groupingSets([[a] for a in attributes], *attributes).agg(*sums).select("*", excess).checkpoint()
    best = single.where("_excess > 0").orderBy(F.desc("_excess")).limit(top).agg(
        F.count(F.lit(1)).alias("n"), F.min("_excess").alias("last")).first()
    least = F.lit(best["last"] if best["n"] == top else 1)

    able, small = bounded_broadcast(single.where(most >= least).select(*attributes), F.lit(100))
    for a in attributes:
        values = able.where(F.col(a).isNotNull()).select(a, F.lit(True).alias("_able"))
        groups = groups.join(F.broadcast(values) if small else values, a, "left").withColumn(
            a, F.when(F.col("_able"), F.col(a))).drop("_able")
    subsets = [kept for size in range(1, len(attributes) + 1) for kept in combinations(attributes, size)]
    is_open = [F.grouping(a).alias(f"_open_{a}") for a in attributes]

    def counted(rows: DataFrame, subsets: Sequence[Sequence[str]]) -> DataFrame:
        each = rows.groupBy(*attributes).agg(*sums).groupingSets(subsets, *attributes).agg(*sums, *is_open)
        for a in attributes:
            each = each.where((F.col(f"_open_{a}") == 1) | F.col(a).isNotNull())
        return each

    # The groups with failures hold all failures of a combination, so they tell which
    # sets of attributes have one that can reach the report.  Only these are counted
    # over all groups: sets of many attributes have the most combinations, each with few failures.
    reaching = counted(groups.where("flagged > 0"), subsets).where(most >= least)
    given = [tuple(a for a in attributes if not r[f"_open_{a}"])
             for r in reaching.select(*[f"_open_{a}" for a in attributes]).distinct().collect()]
    found = counted(groups, given or subsets[:1]).select(
        F.struct(*attributes).alias("_values"), "judged", "flagged", excess).where(F.col("_excess") >= least).checkpoint()

    types = dict(groups.dtypes)
    wider = F.array(*[F.struct(*[(F.col(f"_values.{a}") if a in kept else F.lit(None).cast(types[a])).alias(a) for a in attributes])
                      for kept in subsets if len(kept) < len(attributes)])
    narrowed = found.select("_values", "_excess", F.explode(F.array_distinct(wider)).alias("_wider")).where("_wider <> _values")
    others = found.select(F.col("_values").alias("_wider"), F.col("_excess").alias("_other"))
    explained = narrowed.join(others, "_wider").where("_other >= _excess").select("_values").distinct()
    order = [F.desc("_excess"), *[F.asc_nulls_first(a) for a in attributes]]
    report = found.join(explained, "_values", "left_anti").select("_values.*", "judged", "flagged", "_excess").orderBy(*order).limit(top)
    return report.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *attributes, "judged", "flagged",
                         (F.col("_excess").cast("double") / F.lit(float(n or 1))).alias("excess"))
