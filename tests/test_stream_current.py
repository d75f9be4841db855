"""The streamed current target equals the batch one, however loads are split.

The payment rows here are made up for the tests.
"""

import datetime as dt
import random

from fundcheck.operators.current import latest_rows
from fundcheck.operators.rules import declared_rules
from fundcheck.operators.validate import violations
from fundcheck.sources.tables import stream_path
from fundcheck.streaming import current
from tests.compare import normalise
from tests.rows import SCHEMA, frame, payment

DECLARED = declared_rules()


def made_up(draw, n, codes):
    return [payment(payee=draw.choice(["P1", "P2", None]), pid=str(draw.randint(1, 12)), code="TXN001ZPYN000001A",
                    ttype=draw.choice("DDA"), funding=draw.choice([f"F.D.{c}.01" for c in codes] + [None]),
                    loaded_at=dt.datetime(2026, 2, draw.randint(1, 9))) for _ in range(n)]


def test_any_split_gives_the_batch_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(current, "FULL_EVERY", 2)
    monkeypatch.setattr(current, "BUCKETS", 3)
    draw = random.Random(6)
    source = frame(spark, made_up(draw, 60, ["000"]))
    loads = [made_up(draw, 15, ["R04", "E01", "X99"]) for _ in range(5)]
    loads[3] = loads[1]  # a load that arrives twice
    arrived, root = f"{tmp_path}/in", f"{tmp_path}/out"

    def arrive(rows):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(arrived)

    def run():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(stream_path(spark, arrived))
        current.current_target_stream(stream, source, DECLARED, root, f"{tmp_path}/checkpoint")

    for stop in (3, 5):  # the second run goes on from the saved progress
        for rows in loads[0 if stop == 3 else 3:stop]:
            arrive(rows)
        run()
        state = latest_rows(frame(spark, [r for rows in loads[:stop] for r in rows]))
        found = current.current_target(spark, root).collect()
        assert normalise(tuple(r)[:10] for r in found) == normalise(map(tuple, state.collect()))
        want = violations(source, state, DECLARED).collect()
        assert normalise(map(tuple, current.current_violations(spark, root).collect())) == normalise(map(tuple, want))
        assert len(want) == sum(r.flagged for r in found) > 0
        assert all((r.flagged > 0) == bool(r.rules) for r in found)


def test_violations_are_looked_up_for_failing_rows_only(spark, tmp_path, monkeypatch):
    judged = []

    def recorded(sources, state, *more):
        judged.append((sources.count(), sorted(r.PaymentID for r in state.collect())))
        return violations(sources, state, *more)

    monkeypatch.setattr(current, "violations", recorded)
    key = dict(code="TXN001ZPYN000001A", ttype="D")  # expects R04
    source = frame(spark, [payment(pid=p, **key) for p in ("1", "2", "2", "3", "4")])
    load = [payment(pid="1", funding="F.D.R04.01", **key), payment(pid="3", funding=None, **key),
            payment(pid="5", funding="F.D.X99.01", **key), payment(payee=None, funding="F.D.X99.01", **key)]
    load += [payment(pid="2", funding="F.D.X99.01", **key)] * 2  # a repeated row
    arrived, root = f"{tmp_path}/in", f"{tmp_path}/out"
    frame(spark, load).coalesce(1).write.parquet(arrived)
    stream = spark.readStream.schema(SCHEMA).parquet(stream_path(spark, arrived))
    current.current_target_stream(stream, source, DECLARED, root, f"{tmp_path}/checkpoint")
    assert judged == [(2, ["2"])]
    assert {(r.PaymentID, r.flagged, *r.rules) for r in current.current_target(spark, root).collect()} == {
        ("1", 0), ("2", 2, 3), ("3", 0), ("5", 0)}
    assert current.current_violations(spark, root).count() == 2


def test_the_merged_rows_are_kept_before_they_are_joined_with_themselves(spark, tmp_path, monkeypatch):
    kept = []

    def recorded(sources, state, *more):
        kept.extend(x.numCachedPartitions() for x in spark.sparkContext._jsc.sc().getRDDStorageInfo())
        return violations(sources, state, *more)

    monkeypatch.setattr(current, "violations", recorded)
    spark.catalog.clearCache()
    rows, arrived = frame(spark, [payment(), payment(pid="2")]), f"{tmp_path}/in"
    rows.coalesce(1).write.parquet(arrived)
    stream = spark.readStream.schema(SCHEMA).parquet(stream_path(spark, arrived))
    current.current_target_stream(stream, rows, DECLARED, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert sum(kept) > 0


def test_an_empty_state_is_not_joined(spark, tmp_path):
    load = frame(spark, [payment()])
    joined = current._stored(spark, f"{tmp_path}/none", current.STATE).join(load.select("PayeeID"), "PayeeID", "left_semi")
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()
