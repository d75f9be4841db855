"""Hand-worked histories: findings and balances over several loads.

The payment rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal
from fundcheck.operators.rules import declared_rules
from tests.rows import frame, payment

DECLARED = declared_rules()
KEY3 = dict(code="TXN001ZPYN000001A", ttype="D")  # in the scope of rule 3, code R04
RIGHT, WRONG = "F.D.R04.01", "F.D.X99.01"


def day(n, hour=20):
    return dt.datetime(2026, 3, n, hour)


def test_release_gate_writes_both_sides(spark, tmp_path):
    from fundcheck.operators.current import release_decisions
    from fundcheck.sources import committed
    from fundcheck.sources.delimited import read_delimited
    from fundcheck.sources.sinks import write_release

    source = [payment(pid=str(n), **KEY3) for n in range(1, 6)]
    target = [payment(pid="1", funding=RIGHT, date=None, **KEY3), payment(pid="2", funding=WRONG, **KEY3),
              payment(pid="3", funding=WRONG, loaded_at=day(1), **KEY3), payment(pid="3", funding=RIGHT, loaded_at=day(2), **KEY3),
              payment(pid="4", funding=RIGHT, amount="1", **KEY3), payment(pid="4", funding=None, amount="2", **KEY3),
              payment(pid="9", funding=RIGHT, **KEY3), payment(pid=None, funding=RIGHT, **KEY3)]
    decisions = release_decisions(frame(spark, source), frame(spark, target * 2), DECLARED)
    found = sorted((str(r.PaymentID), r.released, r.reasons) for r in decisions.collect())
    assert found == [
        ("1", True, []), ("2", False, ["wrong_code"]), ("3", True, []), ("4", False, ["several_versions"]),
        ("4", False, ["several_versions", "no_funding"]), ("9", False, ["no_source"]), ("None", False, ["no_key"])]
    write_release(decisions, str(tmp_path))
    sent = read_delimited(spark, committed.version(spark, f"{tmp_path}/released"))
    assert sorted((r.PaymentID, r.AccountFunding, r.PaymentDate) for r in sent.collect()) == [
        ("1", RIGHT, None), ("3", RIGHT, "2026-01-05")]
    assert spark.read.parquet(committed.version(spark, f"{tmp_path}/held")).count() == 5
