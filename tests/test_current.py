"""Current state from successive loads: latest wins, order and repeats do not matter.

The payment rows here are made up for the tests.
"""

import datetime as dt

from fundcheck.operators.current import CurrentStateTable, latest_rows, merge_load
from tests.compare import normalise
from tests.rows import frame, payment

T1, T2 = dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 9)


def _bag(df):
    return normalise([tuple(r) for r in df.collect()])


def test_latest_wins_and_ties_kept(spark):
    load1 = frame(spark, [payment(funding="F.D.X99.01", loaded_at=T1), payment(pid="2", loaded_at=T1),
                          payment(payee=None, loaded_at=T1)])
    load2 = frame(spark, [payment(funding="F.D.R01.01", loaded_at=T2), payment(funding="F.D.R01.01", loaded_at=T2),
                          payment(funding="F.D.E01.01", loaded_at=T2)])
    state = latest_rows(load1.unionByName(load2))
    got = sorted((r.PaymentID, r.AccountFunding) for r in state.collect())
    assert got == [("000000000001", "F.D.E01.01"), ("000000000001", "F.D.R01.01"), ("2", "F1.D1.000.01")]
    forward = merge_load(latest_rows(load1), load2)
    backward = merge_load(latest_rows(load2), load1)
    twice = merge_load(forward, load2)
    assert _bag(forward) == _bag(backward) == _bag(twice) == _bag(state)


def test_versioned_table(spark, tmp_path):
    table = CurrentStateTable(spark, str(tmp_path / "current"))
    table.apply(frame(spark, [payment(loaded_at=T1)]))
    table.apply(frame(spark, [payment(funding="F.D.R01.01", loaded_at=T2)]))
    again = table.apply(frame(spark, [payment(funding="F.D.R01.01", loaded_at=T2)]))
    assert [r.AccountFunding for r in again.collect()] == ["F.D.R01.01"]
