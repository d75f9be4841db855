"""The current target, and its violations, kept up to date as loads arrive.

Every batch of the stream touches some payment keys.  Only their stored rows are
read, merged with the load and validated against their source rows; the result is
written as one more batch of the state.  Only the rows that fail are paired with
their source rows once more, for the table of violations.  What is current for a key is what the last
batch that touched it wrote.  Every so often a batch also carries over all other
keys, so a reader never needs more than the batches since then.

Stored tables are parted into buckets by key, and a batch reads the buckets that it
touches.  Batch folders are written once and named by batch id: after a stop, the
stream repeats its last batch, and what that had completed is kept.  Merging is
independent of order, so neither the split into batches, nor late or repeated
rows, change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcheck.operators.current import latest_rows, with_flags
from fundcheck.operators.pairing import KEY, PAYMENT_COLUMNS, key_present
from fundcheck.operators.rules import RuleSet
from fundcheck.operators.validate import (
    VIOLATION_COLUMNS,
    any_rule_sql,
    violations,
    with_scope,
)
from fundcheck.sources import committed
from fundcheck.streaming.jobs import run_available

#: Parts of the stored tables, and batches from one full copy to the next.
BUCKETS = 32
FULL_EVERY = 16

TYPES = {"loaded_at": "timestamp", "rule_no": "int"}
MARKS = "touched long, bucket int"


def _schema(columns: Sequence[str], more: str = "") -> str:
    return ", ".join([f"{c} {TYPES.get(c, 'string')}" for c in columns] + ([more] if more else []) + [MARKS])


STATE = _schema(PAYMENT_COLUMNS, "flagged long, rules array<int>")
VIOLATIONS = _schema(VIOLATION_COLUMNS)


def _bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.hash(*keys), F.lit(BUCKETS)).alias("bucket")


def _since_full(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """Folders of the batches since the last full copy."""
    done = {i: f for i, f in committed.committed(spark, root).items() if before is None or i < before}
    since = max(done, default=0) // FULL_EVERY * FULL_EVERY
    return [f for i, f in done.items() if i >= since]


def _stored(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of the batches since the last full copy, replaced ones included."""
    folders = _since_full(spark, root, before)
    none = spark.createDataFrame([], schema).where("false")  # known to be empty when a query is planned
    rows = spark.read.schema(schema).option("basePath", root).parquet(*folders) if folders else none
    return rows.select(*none.columns)


def _last_touch(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    return state.groupBy(*keys).agg(F.max("touched").alias("touched"))


def current_target(spark: SparkSession, root: str, keys: Sequence[str] = KEY) -> DataFrame:
    """The current target rows, each with ``flagged``, the number of violations
    that it gives rise to, and the ``rules`` that it violates."""
    state = _stored(spark, f"{root}/state", STATE)
    if len(_since_full(spark, f"{root}/state")) > 1:  # one batch alone holds no replaced rows
        state = state.join(_last_touch(state, keys), [*keys, "touched"])
    return state.select(*PAYMENT_COLUMNS, "flagged", "rules")


def current_violations(spark: SparkSession, root: str, keys: Sequence[str] = KEY) -> DataFrame:
    """The violations of the current target, without those of replaced rows."""
    touch = _last_touch(_stored(spark, f"{root}/state", STATE), keys)
    return _stored(spark, f"{root}/violations", VIOLATIONS).join(touch, [*keys, "touched"]).select(*VIOLATION_COLUMNS)


def current_target_stream(target_stream: DataFrame, source: DataFrame, rules: RuleSet, root: str, checkpoint: str,
                          keys: Sequence[str] = KEY) -> None:
    """Merge all rows that have arrived into the current target under ``root``.

    The static source is reduced to the rows in some rule's scope and stored by
    bucket once; a restarted stream uses it again."""
    spark = source.sparkSession
    scoped = with_scope(source.where(key_present(keys)), rules).where(any_rule_sql()).select(
        *keys, *[c for c in ("TransactionType", "TransactionCategory", "AccountFunding") if c not in keys], _bucket(keys))
    committed.write_batch(scoped.hint("rebalance", "bucket"), f"{root}/source", 0, ["bucket"])
    static = spark.read.schema(scoped.schema).parquet(committed.committed(spark, f"{root}/source")[0])

    def merge(batch: DataFrame, batch_id: int) -> None:
        load = batch.where(key_present(keys)).select(*PAYMENT_COLUMNS)
        buckets = list(range(BUCKETS))  # the first load is all that has arrived until then
        if batch_id:
            buckets = [r.bucket for r in load.select(_bucket(keys)).distinct().collect()]  # BUCKETS numbers at most
        own = lambda df, touched: df.where(F.col("bucket").isin(buckets)).join(touched.select(*keys), list(keys), "left_semi")
        stored = _stored(spark, f"{root}/state", STATE, batch_id)
        merged = own(stored, load).select(*PAYMENT_COLUMNS).union(load)
        marks = [F.lit(batch_id).cast("long").alias("touched"), _bucket(keys)]
        state = with_flags(latest_rows(merged, keys), own(static, load), rules, keys).select(
            *PAYMENT_COLUMNS, "flagged", "rules", *marks).persist()  # holds every touched key, and no other
        state.count()  # the join below reads the state on both sides, and each would compute it at the same time
        failing = state.where("flagged > 0")
        found = violations(own(static, failing), failing, rules, keys).select(*VIOLATION_COLUMNS, *marks)
        flagged = state
        if batch_id and batch_id % FULL_EVERY == 0:
            last = _last_touch(stored, keys).join(state.select(*keys), list(keys), "left_anti")
            flagged = flagged.unionByName(stored.join(last, [*keys, "touched"], "left_semi"))
            found = found.unionByName(_stored(spark, f"{root}/violations", VIOLATIONS, batch_id)
                                .join(last, [*keys, "touched"], "left_semi"))
        committed.write_batch(found.hint("rebalance", "bucket"), f"{root}/violations", batch_id, ["bucket"])
        committed.write_batch(flagged.hint("rebalance", "bucket"), f"{root}/state", batch_id, ["bucket"])
        state.unpersist()

    run_available(target_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))
