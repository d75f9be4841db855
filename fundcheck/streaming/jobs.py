"""Continuous validation of an arriving target extract and delivered files.

Every job reads its input with ``readStream`` and writes through a sink
whose progress is checkpointed:

* appends go to a file sink, whose commit log makes output exactly-once;
* running results (summaries, windows) are complete-mode aggregations
  written by ``foreachBatch`` as one new version of the table per batch
  (read the latest with :func:`fundcheck.sources.committed.read_latest`);
* delivered files are parsed per micro-batch and written to folders named
  by batch id.

Batch folders are write-once (:mod:`fundcheck.sources.committed`): a
replayed batch that is already complete is skipped, so nothing is lost,
repeated, overwritten or deleted.

The static source extract is reduced once to what the stream needs (scope
mask per row, or per-key scope counts) and written to the run folder, so
micro-batches join a small, already-materialised table instead of
recomputing it.  No watermark drops late rows: state is bounded by
``rules x windows`` for windowed counts and by distinct rows for
de-duplication (which accepts an optional watermark when arrival order is
guaranteed).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcheck.operators.pairing import KEY, PAYMENT_COLUMNS, key_present
from fundcheck.operators.rules import RuleSet
from fundcheck.operators.validate import (
    VIOLATION_COLUMNS,
    _flag,
    _rule_no,
    any_rule_sql,
    rule_hits,
    with_scope,
    source_profile,
)
from fundcheck.sources import committed
from fundcheck.sources import delimited as dl


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder under ``folder`` and read it back,
    cutting its lineage."""
    path = f"{folder.rstrip('/')}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


#: Keeps the state of a stream on the executors' disks, with bounded memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """``settings`` hold for the streams started within."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def run_available(writer) -> None:
    """Start a stream writer, process everything available, wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _hits(rules: RuleSet) -> F.Column:
    return rule_hits(rules, "int", lambda r: "target_funding")


def validate_stream(target_stream: DataFrame, source: DataFrame, rules: RuleSet, out: str,
                    checkpoint: str, work: str, keys: Sequence[str] = KEY) -> None:
    """Append each arriving target row's violations to the table at ``out``."""
    scoped = materialize(
        with_scope(source.where(key_present(keys)), rules).select(
            *keys, F.col("AccountFunding").alias("source_funding"), "_scope")
        .where(any_rule_sql()), f"{work}/scoped_source")
    t = target_stream.where(key_present(keys) & F.col("AccountFunding").isNotNull()).select(
        *keys, "TransactionCategory", "TransactionType", F.col("AccountFunding").alias("target_funding"))
    flagged = t.join(scoped, list(keys), "inner").select("*", F.explode(_hits(rules)).alias("rule_no"))
    run_available(flagged.select(*VIOLATION_COLUMNS).writeStream.format("parquet")
                  .option("path", out).option("checkpointLocation", checkpoint).outputMode("append"))


def _key_profile(source: DataFrame, rules: RuleSet, work: str, keys: Sequence[str]) -> DataFrame:
    return materialize(source_profile(source, rules, keys, scoped_only=True), f"{work}/source_profile")


def _failed_terms(rules: RuleSet) -> list:
    return [(F.coalesce(F.col(f"s_{i}"), F.lit(0).cast("long")) *
             _flag(r, r.field).cast("long")).alias(f"failed_{i}")
            for i, r in enumerate(rules)]


def _version_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        committed.write_batch(batch, path, batch_id)
    return write


def running_summary_stream(target_stream: DataFrame, source: DataFrame, rules: RuleSet, out: str,
                           checkpoint: str, work: str, keys: Sequence[str] = KEY) -> None:
    """Keep the per-rule summary of all target rows seen so far at ``out``."""
    prof = _key_profile(source, rules, work, keys)
    rows = target_stream.join(prof, list(keys), "left").select(*_failed_terms(rules))
    totals = rows.agg(F.count(F.lit(1)).alias("total"),
                      *[F.sum(f"failed_{i}").alias(f"failed_{i}") for i in range(len(rules))])
    summary = totals.select(F.inline(F.array(*[
        F.struct(F.lit(r.number).cast("int").alias("Testcase_number"),
                 F.col("total").cast("long").alias("Total_Records_Count"),
                 F.coalesce(F.col(f"failed_{i}"), F.lit(0)).cast("long").alias("Failed_record_count"))
        for i, r in enumerate(rules)])))
    summary = summary.select(
        "*", (F.col("Total_Records_Count") - F.col("Failed_record_count")).alias("Passed_record_count"),
        F.when(F.col("Failed_record_count") > 0, F.lit("Fail")).otherwise(F.lit("Pass")).alias("Test_Status"))
    run_available(summary.writeStream.outputMode("complete").foreachBatch(_version_each_batch(out))
                  .option("checkpointLocation", checkpoint))


def daily_windows_stream(target_stream: DataFrame, source: DataFrame, rules: RuleSet, out: str,
                         checkpoint: str, work: str, keys: Sequence[str] = KEY,
                         width: str = "1 day") -> None:
    """Keep violations counted per window of target load time at ``out``."""
    prof = _key_profile(source, rules, work, keys)
    rows = target_stream.join(prof, list(keys), "inner").select("loaded_at", *_failed_terms(rules))
    per_rule = rows.select("loaded_at", F.inline(F.array(*[
        F.struct(_rule_no(r, "int").alias("rule_no"), F.col(f"failed_{i}").alias("n"))
        for i, r in enumerate(rules)]))).where(F.col("n") > 0)
    counts = per_rule.groupBy(F.window("loaded_at", width).alias("w"), "rule_no").agg(
        F.sum("n").alias("flagged"))
    result = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "rule_no", "flagged")
    run_available(result.writeStream.outputMode("complete").foreachBatch(_version_each_batch(out))
                  .option("checkpointLocation", checkpoint))


def dedup_stream(target_stream: DataFrame, out: str, checkpoint: str,
                 columns: Sequence[str] = PAYMENT_COLUMNS, watermark: str | None = None) -> None:
    """Append the first occurrence of every distinct row to ``out``.

    Without ``watermark`` the state holds every distinct row seen, on disk, and
    no row is ever treated as late.  With a watermark on ``loaded_at`` (for
    feeds guaranteed to arrive in load order) state older than the
    watermark is evicted."""
    rows = target_stream.select(*columns)
    if watermark:
        rows = rows.withWatermark("loaded_at", watermark)
    with session_settings(target_stream.sparkSession, STATE_ON_DISK):
        run_available(rows.dropDuplicates(list(columns)).writeStream.format("parquet")
                      .option("path", out).option("checkpointLocation", checkpoint).outputMode("append"))


def unmatched_stream(target_stream: DataFrame, source: DataFrame, out: str, checkpoint: str,
                     work: str, keys: Sequence[str] = KEY) -> None:
    """Append arriving target rows whose raw key has no source row."""
    present = materialize(source.where(key_present(keys)).select(*keys).distinct()
                          .withColumn("_found", F.lit(True)), f"{work}/source_keys")
    lonely = target_stream.join(present, list(keys), "left").where(F.col("_found").isNull())
    run_available(lonely.select(*PAYMENT_COLUMNS).writeStream.format("parquet")
                  .option("path", out).option("checkpointLocation", checkpoint).outputMode("append"))


def ingest_stream(lines_stream: DataFrame, landed: Callable[[], DataFrame], out: str, checkpoint: str) -> None:
    """Parse delivered files as their lines land.

    ``landed`` reads all lines that have landed so far.  Every batch looks up
    its files' headers there, since a file may be spread over many batches; a
    file's first line has to land no later than the others.

    Per micro-batch, records go to ``<out>/<feed>/batch=<id>`` and malformed
    lines to ``<out>/quarantine/batch=<id>``; a replayed batch whose folders
    are complete is skipped, so no record is lost or repeated."""
    root = out.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = dl.parse_lines(batch, heads=dl.headers(landed())).persist()
        try:
            for feed in ("source", "target"):
                committed.write_batch(dl.records(parsed.where(F.col("feed") == feed)),
                                      f"{root}/{feed}", batch_id)
            committed.write_batch(dl.quarantined(parsed), f"{root}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    run_available(lines_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


RECORD_SCHEMA = ("feed string, file_name string, line_no bigint, "
                 + ", ".join(f"{c} string" for c in dl.PAYMENT_FIELDS))


def read_ingested(spark: SparkSession, out: str, feeds: Sequence[str] = ("source", "target")) -> DataFrame:
    """All records written by :func:`ingest_stream`."""
    frames = [committed.read_batches(spark, f"{out.rstrip('/')}/{feed}", RECORD_SCHEMA) for feed in feeds]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result
