"""A delivery run over landed lines that are made up for the test."""

from fundcheck.plans.files import run_delivery
from fundcheck.sources import committed
from fundcheck.sources.sinks import read_report

HEADER = "PayeeID\tPaymentID\tTransactionCode\tTransactionType\tTransactionCategory\tAccountFunding"
CODE = "TXN001ZPYN000001A\tD\tRECUR"  # in the scope of the rule that expects R04


def landed(spark, files):
    rows = [(feed, name, i, line) for feed, name, lines in files for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "feed string, file_name string, line_no long, line string")


def account(df):
    return {r.file_name: (len(r.missing), r.accepted, r.records, r.quarantined, r.validated, r.flagged) for r in df.collect()}


def test_every_file_is_accounted_for(spark, tmp_path):
    record = lambda payment, code: f"P1\t{payment}\t{CODE}\tF.D.{code}.01"
    files = [
        ("source", "s1", [HEADER, record(1, "000"), record(1, "000"), record(2, "000"), "P1\tshort"]),
        ("source", "s2", [HEADER, record(1, "000")]),
        ("target", "t1", [HEADER, record(1, "X99"), record(2, "R04"), "", record(3, "X99")]),
        ("target", "t2", [HEADER, record(1, "X99"), record(1, "X98"), 'P1\t"open']),
        ("target", "t3", ["PayeeID\tPaymentID", "P1\t1"]),
        ("target", "t4", [HEADER]),
    ]
    headless = landed(spark, [("target", "t5", ["", record(1, "X99")])]).where("line_no > 1")
    lines = landed(spark, files).union(headless)
    first = account(run_delivery(lines, str(tmp_path)))
    assert first == {
        "s1": (0, True, 4, 1, 3, 6), "s2": (0, True, 1, 0, 1, 3),
        "t1": (0, True, 3, 0, 3, 3), "t2": (0, True, 3, 1, 2, 6),
        "t3": (4, False, 1, 0, 0, 0), "t4": (0, True, 0, 0, 0, 0), "t5": (6, False, 1, 1, 0, 0),
    }
    records = spark.read.parquet(committed.version(spark, f"{tmp_path}/records"))
    bad = {(r.file_name, r.line_no): (r.line, r.reason) for r in records.where("state = 'quarantined'").collect()}
    assert bad["s1", 5] == ("P1\tshort", "too_few") and bad["t2", 4] == ('P1\t"open', "open_quote") and len(bad) == 3
    assert records.where("state = 'rejected'").first().file_name == "t3"

    # Without the rejected files, the next run's report replaces the first one.
    second = account(run_delivery(lines.where("file_name not in ('t3', 't5')"), str(tmp_path)))
    assert second == {name: row for name, row in first.items() if name not in ("t3", "t5")}
    report = [r.value for r in read_report(spark, f"{tmp_path}/report").collect()]
    assert len(report) == 12 and report[3].split("|")[1].strip() == "5" and report[3].split("|")[6].strip() == "9"
    assert spark.read.text(committed.version(spark, f"{tmp_path}/errors")).count() == 10
