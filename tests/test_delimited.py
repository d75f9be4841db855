"""Parsing of delivered lines, quarantine, header checks and file round trips.

The delivered lines below, malformed ones included, are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from fundcheck.operators import report as rpt
from fundcheck.operators import validate as v
from fundcheck.operators.rules import declared_rules
from fundcheck.sources import delimited as dl
from fundcheck.sources.sinks import write_errors, write_report
from tests.rows import frame, payment

HEADER = "PayeeID\tPaymentID\tTransactionCode\tTransactionType\tTransactionCategory\tAccountFunding\tPaymentAmount\tPaymentDate"
SWAPPED = "PaymentID\tPayeeID\tTransactionCode\tTransactionType\tTransactionCategory\tPaymentAmount\tAccountFunding\tPaymentDate\tRemarks"


def lines(spark, files):
    rows = [(feed, name, i + 1, text) for feed, name, texts in files for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "feed string, file_name string, line_no long, line string")


def test_field_grammar(spark):
    df = lines(spark, [("source", "a.tsv", [
        HEADER,
        'P1\t007\t"TX\tN"\t"x""y"\t\t""\t 1.00 \t2026-01-05',   # tab in quotes, escaped quote, NULLs, spaces kept
        "   ",                                                 # all spaces: skipped
        "",                                                    # blank: skipped
        "P2\t008",                                             # too few fields
        "P3\t009\tC\tA\tRECUR\tF\t1\t2\textra",                # too many fields
        'P4\t010\t"open\tquote',                               # unclosed quote runs to line end
        "P5\t011\tC\tA\tRECUR\tF\t1\t2\r",                     # trailing carriage return dropped
    ])])
    parsed = {r.line_no: r for r in dl.parse_lines(df).collect()}
    assert sorted(parsed) == [2, 5, 6, 7, 8]
    r = parsed[2]
    assert (r.PayeeID, r.PaymentID, r.TransactionCode, r.TransactionType) == ("P1", "007", "TX\tN", 'x"y')
    assert r.TransactionCategory is None and r.AccountFunding is None
    assert r.PaymentAmount == " 1.00 "
    assert parsed[5].TransactionCode is None and parsed[5].n_fields == 2
    assert parsed[6].n_fields == 9 and parsed[6].PaymentDate == "2"
    assert parsed[7].open_quote and parsed[7].TransactionCode == "open\tquote" and parsed[7].n_fields == 3
    assert parsed[8].PaymentDate == "2" and parsed[8].n_fields == 8
    bad = {r.line_no: r.reason for r in dl.quarantined(dl.parse_lines(df)).collect()}
    assert bad == {5: "too_few", 6: "too_many", 7: "open_quote"}


def test_each_file_uses_its_own_header(spark):
    df = lines(spark, [
        ("source", "a.tsv", [HEADER, "P1\t001\tC1\tA\tRECUR\tF.D.R01.01\t1.00\t2026-01-05"]),
        ("target", "b.tsv", [SWAPPED + "\r", "001\tP1\tC1\tA\tRECUR\t1.00\tF.D.R01.01\t2026-01-05\tnote\r"]),
    ])
    recs = {r.file_name: r for r in dl.records(dl.parse_lines(df)).collect()}
    assert recs["a.tsv"].PayeeID == recs["b.tsv"].PayeeID == "P1"
    assert recs["b.tsv"].AccountFunding == "F.D.R01.01" and recs["b.tsv"].PaymentAmount == "1.00"
    assert recs["b.tsv"].PaymentDate == "2026-01-05"


def test_header_check(spark):
    df = lines(spark, [
        ("source", "a.tsv", [HEADER, "x", " ", "y"]),
        ("target", "b.tsv", ["PayeeID\tPaymentID", "z"]),
    ])
    got = {r.file_name: r for r in dl.header_check(df).collect()}
    assert got["a.tsv"].ok and got["a.tsv"].records == 2 and got["a.tsv"].missing == []
    assert not got["b.tsv"].ok
    assert got["b.tsv"].missing == ["TransactionCode", "TransactionType", "TransactionCategory", "AccountFunding"]


def test_csv_reader_round_trip(spark, tmp_path):
    path = tmp_path / "in.tsv"
    path.write_text(HEADER + "\n" + 'P1\t007\t"TX\tN"\t"x""y"\t\t\t 1.00 \t2026-01-05\n\n')
    df = dl.read_delimited(spark, str(path))
    r = df.collect()
    assert len(r) == 1
    assert (r[0].PaymentID, r[0].TransactionCode, r[0].TransactionType, r[0].PaymentAmount) == \
        ("007", "TX\tN", 'x"y', " 1.00 ")
    assert r[0].TransactionCategory is None


def _read_text(place):
    folder = max((f for f in place.iterdir() if f.is_dir()), key=lambda f: int(f.name.removeprefix("batch=")))
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return "".join(open(os.path.join(folder, p)).read() for p in parts)


def test_report_and_error_files(spark, tmp_path):
    rules = declared_rules()
    src = frame(spark, [payment(code=" TXN001ZPYN000001A ", ttype="D", funding="F.D.000.01")])
    tgt = frame(spark, [payment(code=" TXN001ZPYN000001A ", ttype="D", funding=" F.D.X99|x.01 ")])
    lines_df = rpt.report_lines(spark, v.summarize(src, tgt, rules), rules)
    write_report(lines_df, str(tmp_path / "report"))
    text = _read_text(tmp_path / "report").split("\n")
    assert len(text) == 13 and text[-1] == ""
    assert len(text[0]) == 188 and text[0].startswith("Testcase_number     |")
    assert text[3].endswith("|Fail      |Convenience")
    write_errors(rpt.error_records(v.violations(src, tgt, rules), rules), str(tmp_path / "errors"))
    err = _read_text(tmp_path / "errors").split("\n")
    assert err[0] == "Testcase_number|PayeeID|PaymentID|TransactionCode|AccountFunding|AccountFunding|Value_in_File|Field"
    import csv
    import io

    back = list(csv.reader(io.StringIO("\n".join(err[1:])), delimiter="|", quotechar='"'))
    back = [r for r in back if r]
    assert len(back) == 1
    assert back[0][3] == " TXN001ZPYN000001A " and back[0][4] == " F.D.X99|x.01 "
    assert back[0][6] == "X99|x" and back[0][7] == "AccountFunding"


def test_golden_lines(spark):
    rules = declared_rules()
    summary = spark.createDataFrame(
        [(3, 14963, "AccountFunding", "85-100", "NA", 14663, 300, "Fail", "Fail")],
        "Testcase_number int, Total_Records_Count long, Column string, Pos string, Default_values string, "
        "Passed_record_count long, Failed_record_count long, Test_Status string, Test_Case string")
    got = dict(rpt.report_lines(spark, summary, rules).select("line_no", "line").collect())
    assert got[1] == ("Testcase_number     |Total_Records_Count |Column                                  |"
                      "Pos       |Default_values                |Passed_record_count |Failed_record_count |"
                      "Test_Status|Test_Case")
    assert got[4] == ("3                   |14963               |AccountFunding                          |"
                      "85-100    |NA                            |14663               |300                 |"
                      "Fail      |Fail")
    assert len(got[4]) == 182
    wide = summary.withColumn("Passed_record_count", F.lit("-123456789012345678901").cast("decimal(30,0)"))
    assert "|-123456789012345678901|" in dict(rpt.report_lines(spark, wide, rules).collect())[4]


def test_command_line_end_to_end(spark, tmp_path):
    from fundcheck.__main__ import main

    src = tmp_path / "payment.tsv"
    tgt = tmp_path / "p_payment.tsv"
    src.write_text(HEADER + "\nP1\t001\tTXN001ZPYN000001A\tD\tRECUR\tF.D.000.01\t1.00\t2026-01-05\n")
    tgt.write_text(HEADER + "\nP1\t001\tTXN001ZPYN000001A\tD\tRECUR\tF.D.X99.01\t1.00\t2026-01-05\n")
    assert main(["--source", str(src), "--target", str(tgt), "--out", str(tmp_path / "run")]) == 0
    report = _read_text(tmp_path / "run" / "report").split("\n")
    assert report[3].startswith("3                   |1                   |") and report[3].endswith("|Convenience")
    errors = _read_text(tmp_path / "run" / "errors").split("\n")
    assert errors[1].startswith("3|P1|001|TXN001ZPYN000001A|F.D.X99.01|F.D.000.01|X99|AccountFunding")


def test_command_line_reads_folders_with_several_layouts(spark, tmp_path):
    from fundcheck.__main__ import main

    for feed, code in (("source", "000"), ("target", "X99")):
        folder = tmp_path / feed
        folder.mkdir()
        (folder / "a 1.tsv").write_text(HEADER + f"\nP1\t001\tTXN001ZPYN000001A\tD\tRECUR\tF.D.{code}.01\t1.00\t2026-01-05\n")
        (folder / "b.tsv").write_text(SWAPPED + f"\n002\tP2\tTXN001ZPYN000001A\tD\tRECUR\t1.00\tF.D.{code}.01\t2026-01-05\tnote\n")
    assert main(["--source", str(tmp_path / "source"), "--target", str(tmp_path / "target"),
                 "--out", str(tmp_path / "run")]) == 0
    errors = _read_text(tmp_path / "run" / "errors").split("\n")
    assert sorted(e[:8] for e in errors[1:] if e) == ["3|P1|001", "3|P2|002"]
    (tmp_path / "target" / "c.tsv").write_text("PayeeID\tPaymentID\nP1\t001\n")
    with pytest.raises(dl.HeaderError, match="c.tsv lacks the columns TransactionCode"):
        main(["--source", str(tmp_path / "source"), "--target", str(tmp_path / "target"),
              "--out", str(tmp_path / "run2")])
    assert not (tmp_path / "run2").exists()


def test_each_delivered_file_is_scanned_once(spark, tmp_path):
    import gzip

    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a b%.tsv").write_text("\n" + HEADER + "\nP1\n")
    with gzip.open(folder / "b.tsv.gz", "wt") as file:
        file.write(SWAPPED + "\n002\tP2\n")
    found = dl.read_delimited(spark, str(folder))
    assert sorted((r.PayeeID, r.PaymentID) for r in found.collect()) == [("P1", None), ("P2", "002")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 2 and "FileScan text" not in plan
