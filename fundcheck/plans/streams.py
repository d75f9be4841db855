"""Streaming jobs over the tables of a folder: the target extract (or the
delivered lines) is read as a stream and the source extract as a static
table.  Each call runs in a fresh folder under the session's shared
checkpoint folder and returns the job's output table once the stream has
caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundcheck.operators.rules import declared_rules
from fundcheck.session import run_dir
from fundcheck.sources import committed
from fundcheck.sources.tables import read_stream, read_table
from fundcheck.streaming import jobs
from fundcheck.streaming.current import current_target, current_target_stream

DECLARED = declared_rules()


def _target_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_stream(spark, base_dir, "preprocessed")


def stream_target_validation(spark, base_dir):
    """Violations appended as target rows arrive."""
    run = run_dir(spark, "stream_target_validation")
    jobs.validate_stream(_target_stream(spark, base_dir), read_table(spark, base_dir, "payment"),
                         DECLARED, f"{run}/out", f"{run}/checkpoint", run)
    return spark.read.parquet(f"{run}/out")


def stream_running_summary(spark, base_dir):
    """The per-rule summary kept up to date as target rows arrive."""
    run = run_dir(spark, "stream_running_summary")
    jobs.running_summary_stream(_target_stream(spark, base_dir), read_table(spark, base_dir, "payment"),
                                DECLARED, f"{run}/out", f"{run}/checkpoint", run)
    return committed.read_latest(spark, f"{run}/out")


def stream_daily_failure_windows(spark, base_dir):
    """Violations per day of target load time, kept as rows arrive."""
    run = run_dir(spark, "stream_daily_failure_windows")
    jobs.daily_windows_stream(_target_stream(spark, base_dir), read_table(spark, base_dir, "payment"),
                              DECLARED, f"{run}/out", f"{run}/checkpoint", run)
    return committed.read_latest(spark, f"{run}/out")


def stream_target_dedup(spark, base_dir):
    """Arriving target rows with exact repeats dropped."""
    run = run_dir(spark, "stream_target_dedup")
    jobs.dedup_stream(_target_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def stream_unmatched_targets(spark, base_dir):
    """Arriving target rows with no source row on the raw key."""
    run = run_dir(spark, "stream_unmatched_targets")
    jobs.unmatched_stream(_target_stream(spark, base_dir), read_table(spark, base_dir, "payment"),
                          f"{run}/out", f"{run}/checkpoint", run)
    return spark.read.parquet(f"{run}/out")


def stream_current_target(spark, base_dir):
    """The current target with its violations, merged load by load."""
    run = run_dir(spark, "stream_current_target")
    current_target_stream(_target_stream(spark, base_dir), read_table(spark, base_dir, "payment"), DECLARED,
                          run, f"{run}/checkpoint")
    return current_target(spark, run)


def stream_file_ingest(spark, base_dir):
    """Delivered files parsed and appended per feed as they land."""
    run = run_dir(spark, "stream_file_ingest")
    jobs.ingest_stream(read_stream(spark, base_dir, "extract_lines"),
                       lambda: read_table(spark, base_dir, "extract_lines"), f"{run}/out", f"{run}/checkpoint")
    return jobs.read_ingested(spark, f"{run}/out")
