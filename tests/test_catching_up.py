"""A stream that has several files to catch up with reads its static side once.

The payment rows here are made up for the tests.
"""

import os

import pytest

from fundcheck.plans import streams
from tests.rows import frame, payment

HEADER = "PayeeID\tPaymentID\tTransactionCode"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    frame(spark, [payment(pid=str(i)) for i in range(3)]).write.parquet(f"{base}/payment.parquet")
    lines = "feed string, file_name string, line_no long, line string"
    for i in range(4):  # one file a load
        frame(spark, [payment(pid=str(i), funding="F1.D1.X99.01")]).coalesce(1).write.mode("append").parquet(
            f"{base}/preprocessed.parquet")
        spark.createDataFrame([("source", f"{i}.tsv", 1, HEADER), ("source", f"{i}.tsv", 2, f"P\t{i}\tC")], lines).coalesce(
            1).write.mode("append").parquet(f"{base}/extract_lines.parquet")
    return base


@pytest.mark.parametrize("job, rows", [
    ("stream_current_target", 4),
    ("stream_unmatched_targets", 1),
    ("stream_running_summary", 11),
    ("stream_daily_failure_windows", 1),
    ("stream_target_dedup", 4),
    ("stream_file_ingest", 4),
    ("stream_target_validation", 3),
])
def test_all_that_has_arrived_is_one_batch(spark, tables, tmp_path, monkeypatch, job, rows):
    monkeypatch.setattr(streams, "run_dir", lambda spark, name: str(tmp_path / name))
    assert getattr(streams, job)(spark, tables).count() == rows
    assert [n for n in os.listdir(tmp_path / job / "checkpoint" / "commits") if n.isdigit()] == ["0"]


def test_rows_seen_are_kept_on_disk(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "run_dir", lambda spark, name: str(tmp_path / name))
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    streams.stream_target_dedup(spark, tables)
    assert list((tmp_path / "stream_target_dedup" / "checkpoint" / "state").rglob("*.zip"))  # in memory: only .delta
    assert spark.conf.get(provider) == before
