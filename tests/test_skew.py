"""Hot keys: large groups of copies on both sides neither expand nor get lost.

The payment rows here are made up for the tests.
"""

import time

from pyspark.sql.functions import spark_partition_id

from fundcheck.operators import validate as v
from fundcheck.operators.pairing import collapse, replicate
from fundcheck.operators.profile import column_diffs
from fundcheck.operators.rules import declared_rules
from tests.rows import frame, payment

HOT = dict(code="TXN001ZPYN000001A", ttype="D")


def test_passing_copies_never_expand(spark):
    # 3,000 x 3,000 identical rows would be nine million pairs if expanded
    src = frame(spark, [payment(**HOT)]).crossJoin(spark.range(3000)).drop("id")
    tgt = frame(spark, [payment(funding="F.D.R04.01", **HOT)]).crossJoin(spark.range(3000)).drop("id")
    start = time.time()
    assert v.violations(src, tgt, declared_rules()).count() == 0
    assert column_diffs(src, tgt).count() == 9_000_000
    assert time.time() - start < 120
    counts = {r.rule_no: r.failed for r in v.failure_counts(src, tgt, declared_rules()).collect()}
    assert counts[3] == 0


def test_failing_copies_repeat_exactly(spark):
    src = frame(spark, [payment(**HOT)] * 40 + [payment(pid="2", **HOT)])
    tgt = frame(spark, [payment(funding="F.D.X99.01", **HOT)] * 70 + [payment(pid="2", funding="F.D", **HOT)] * 3)
    rows = v.violations(src, tgt, declared_rules()).collect()
    assert len(rows) == 40 * 70 + 3
    counts = {r.rule_no: r.failed for r in v.failure_counts(src, tgt, declared_rules()).collect()}
    assert counts[3] == 40 * 70 + 3


def test_replicate_counts(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2500), ("c", 1024)], "k string, _copies long")
    got = {r.k: r["count"] for r in replicate(df).groupBy("k").count().collect()}
    assert got == {"a": 1, "b": 2500, "c": 1024}
    back = collapse(replicate(df).select("k")).collect()
    assert sorted((r.k, r._copies) for r in back) == [("a", 1), ("b", 2500), ("c", 1024)]


def test_sampling_copies_draws_instead_of_enumerating(spark):
    from fundcheck.operators.estimate import sampled_rates

    # 2,000 x 2,000 identical in-scope, flagged pairs: four million pairs, none enumerated
    src = frame(spark, [payment(**HOT)]).crossJoin(spark.range(2000)).drop("id")
    tgt = frame(spark, [payment(funding="F.D.X99.01", **HOT)]).crossJoin(spark.range(2000)).drop("id")
    row = [r for r in sampled_rates(src, tgt, declared_rules(), 0.1, seed=3).collect() if r.rule_no == 3][0]
    n = 4_000_000
    assert abs(row.sampled_in_scope - 0.1 * n) <= 4 * (0.09 * n) ** 0.5
    assert row.sampled_flagged == row.sampled_in_scope and row.est_rate == 1.0


def test_copies_of_one_row_are_written_by_many_tasks(spark):
    df = spark.createDataFrame([("a", 500_000), ("b", 1)], "k string, _copies long")
    tasks = replicate(df).groupBy("k", spark_partition_id().alias("task")).count().where("k = 'a'").collect()
    assert sum(t["count"] for t in tasks) == 500_000
    assert len(tasks) == 8 and max(t["count"] for t in tasks) < 120_000
