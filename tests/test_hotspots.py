"""Common traits of failing payments, unusual loads and catalog changes.

The payment rows here are made up for the tests.
"""

import datetime as dt
import random
from dataclasses import replace
from itertools import combinations

import pytest
from fundcheck.operators.hotspots import ATTRIBUTES, hotspots, judged_groups
from fundcheck.operators.rules import RuleSet, declared_rules
from fundcheck.operators.validate import catalog_changes
from tests.rows import frame, payment

DECLARED = declared_rules()
KEY3 = dict(code="TXN001ZPYN000001A", ttype="D")  # in the scope of rule 3, code R04
RIGHT, WRONG = "F.D.R04.01", "F.D.X99.01"


def plain_hotspots(groups, top):
    """All subsets of all groups, each compared with all of its own subsets."""
    n, f = sum(g[5] for g in groups), sum(g[6] for g in groups)
    counts = {}
    for *values, judged, flagged in groups:
        for size in range(1, 6):
            for kept in combinations(range(5), size):
                c = counts.setdefault(tuple(x if i in kept else None for i, x in enumerate(values)), [0, 0])
                c[0] += judged
                c[1] += flagged
    excess = {c: b * n - a * f for c, (a, b) in counts.items()}

    def wider(c):
        given = [i for i in range(5) if c[i] is not None]
        return (tuple(c[i] if i in kept else None for i in range(5))
                for size in range(1, len(given)) for kept in combinations(given, size))

    stand = [c for c, e in excess.items() if e > 0 and all(excess[w] < e for w in wider(c))]
    stand.sort(key=lambda c: (-excess[c], [(x is not None, x) for x in c]))
    return [(i, *c, *counts[c], pytest.approx(excess[c] / n)) for i, c in enumerate(stand[:top], 1)]


@pytest.mark.parametrize("top", [3, 12, 1000])
def test_hotspots_match_a_plain_search(spark, top):
    rng = random.Random(top)
    groups = {}
    for _ in range(300):
        values = (rng.randint(1, 3), f"P{rng.randint(1, 40)}", rng.choice(["a", "b"]), rng.choice(["", "F1", "F2"]), rng.choice("xy"))
        bad = 0.7 if values[0] == 2 and values[3] == "F1" else 0.1
        judged = rng.randint(1, 9)
        groups[values] = (judged, sum(rng.random() < bad for _ in range(judged)))
    rows = [(*k, *c) for k, c in groups.items()]
    table = spark.createDataFrame(rows, "rule_no int, PayeeID string, source_file string, fund string, department string, "
                                  "judged long, flagged long")
    assert [tuple(r) for r in hotspots(table, top=top).collect()] == plain_hotspots(rows, top)


def test_repeated_pairs_count_and_null_funding_does_not(spark):
    source = [payment(**KEY3)] * 2 + [payment(payee=None, **KEY3)]
    target = [payment(funding=WRONG, **KEY3)] * 3 + [payment(funding="F", **KEY3), payment(funding=None, **KEY3),
                                                     payment(funding=RIGHT, source_file="f2.tsv", **KEY3)]
    groups = judged_groups(frame(spark, source), frame(spark, target), DECLARED)
    payee = "P000000001"
    assert {tuple(r) for r in groups.select(*ATTRIBUTES, "judged", "flagged").collect()} == {
        (3, payee, "f1.tsv", "F", "D", 6, 6), (3, payee, "f1.tsv", "F", "", 2, 2), (3, payee, "f2.tsv", "F", "D", 2, 0)}
    assert [tuple(r)[:8] for r in hotspots(groups).collect()] == [(1, None, None, "f1.tsv", None, None, 8, 8),
                                                               (2, None, None, None, None, "", 2, 2)]
    for rows in ([], [payment(funding=RIGHT, **KEY3)]):
        assert hotspots(judged_groups(frame(spark, source), frame(spark, rows), DECLARED)).isEmpty()


def test_sets_of_attributes_without_a_common_failure_are_not_counted(spark, monkeypatch):
    groups = [(rule, f"P{i}", file, "F", f"D{i % 7}", 4, 4 if file == "bad" and i % 2 else 0)
              for i, (rule, file) in enumerate([(1, "bad"), (2, "bad"), (1, "good"), (2, "good"), (3, "good")] * 12)]
    table = spark.createDataFrame(groups, "rule_no int, PayeeID string, source_file string, fund string, department string, "
                                  "judged long, flagged long")
    counted, grouping_sets = [], type(table).groupingSets
    monkeypatch.setattr(type(table), "groupingSets", lambda df, sets, *columns: counted.append(
        {tuple(x) for x in sets}) or grouping_sets(df, sets, *columns))
    assert [tuple(r) for r in hotspots(table, top=3).collect()] == plain_hotspots(groups, 3)
    assert len(counted) == 3 and ("source_file", "fund") in counted[-1] and ATTRIBUTES not in counted[-1]


def test_catalog_changes(spark):
    fundings = ("F.D.R04", "F.D.X99", "F.D.R09", None)
    source = [payment(pid=str(i), **KEY3) for i in range(4)] + [payment(pid="other", ttype="A")]
    target = [payment(pid=str(i), funding=f, **KEY3) for i, f in enumerate(fundings)] * 2 + [payment(pid="other", funding="F.D.X")]
    source, target = frame(spark, source), frame(spark, target)
    rules = list(DECLARED)
    after = RuleSet("new", (replace(rules[2], number=40, code="R09"), *rules))

    def changes(a, b):
        return sorted((r.PaymentID, r.target_funding, r.failed_before, r.failed_after, r.contradiction)
                      for r in catalog_changes(source, target, a, b).collect())

    want = [("0", "F.D.R04", [], [40], True), ("1", "F.D.X99", [3], [3, 40], True)]
    assert changes(DECLARED, after) == [row for row in want for _ in range(2)]
    assert changes(DECLARED, RuleSet("turned", tuple(rules[::-1]))) == []
    other_code = RuleSet("code", tuple(replace(r, code="R09") if r.number == 3 else r for r in rules))
    assert changes(DECLARED, other_code) == [row for row in [("0", "F.D.R04", [], [3], False), ("2", "F.D.R09", [3], [], False)]
                                             for _ in range(2)]
    assert changes(RuleSet("none", ()), RuleSet("none", ())) == []
