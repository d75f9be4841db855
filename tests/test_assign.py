"""Funding codes written into delivered records, and the files made of them.

The payment lines here are made up for the tests.
"""

from pathlib import Path

from pyspark.sql import functions as F

from fundcheck.operators import validate as v
from fundcheck.operators.assign import assign_codes, with_segment
from fundcheck.operators.rules import declared_rules
from fundcheck.plans.files import assign_delivered_codes
from fundcheck.sources import committed
from fundcheck.sources import delimited as dl

DECLARED = declared_rules()
LINES = "feed string, file_name string, line_no long, line string"
HEADER = "PaymentID\tPayeeID\tTransactionCode\tTransactionType\tTransactionCategory\tAccountFunding\tNote\tPaymentDate"


def line(pid, funding, code="TXN001ZPYX000001A", payee="P1", date="2026-01-05"):
    return f"{pid}\t{payee}\t{code}\tA\tRECUR\t{funding}\tnote\t{date}"


def test_one_part_is_replaced_and_the_rest_stays(spark):
    cases = {"F01": "F01..R01", "": "..R01", "a.b": "a.b.R01", "a.b.c": "a.b.R01", " a . b .c. d.. ": " a . b .R01. d.. ",
             "...": "..R01.", None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "value string")
    found = {r[0]: r[1] for r in rows.select("value", with_segment(F.col("value"), 3, F.lit("R01"))).collect()}
    assert found == cases


def test_files_hold_the_same_records_with_right_codes(spark, tmp_path):
    odd = ['"two\ttabs ""and"" quotes"', '"open quote\twith tab', "plain \"inner\" quote", "  spaces  ", '""', "\rx", "x\r\r"]
    delivered = {
        "a b=1.tsv": [HEADER, line(1, "F.D.X99.1"), "", line(2, ""), line(3, "F"), *[line(n, "F.D.R01", date=t) for n, t in enumerate(odd, 4)]],
        "none.tsv": [HEADER],
        "other.tsv": [HEADER, *[line(n, f"F.{n}.000", code="TXN001ZPYX000001H" if n % 2 else "short") for n in range(500)]],
    }
    lines = spark.createDataFrame([("source", f, n, t) for f, ls in delivered.items() for n, t in enumerate(ls, 1)], LINES)
    records = assign_delivered_codes(lines.repartition(7), str(tmp_path), DECLARED)
    funding = {(r.file_name, r.PaymentID): (r.AccountFunding, r.rule_no) for r in records.collect()}
    assert [funding["a b=1.tsv", str(n)] for n in (1, 2, 3)] == [("F.D.R01.1", 1), (None, 1), ("F..R01", 1)]
    assert funding["other.tsv", "7"] == ("F.7.R03", 2) and funding["other.tsv", "8"] == ("F.8.000", None)

    root = Path(committed.version(spark, f"{tmp_path}/files").removeprefix("file:"))
    written = list(root.rglob("*.txt"))
    assert len(written) == 3
    texts = {spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName(
        f.parent.name.removeprefix("file_name=")): f.read_bytes().decode() for f in written}
    again = spark.createDataFrame([("target", name, n, t) for name, text in texts.items()
                                   for n, t in enumerate(text.removesuffix("\n").split("\n"), 1)], LINES)
    read = dl.records(dl.parse_lines(again))
    in_order = lambda rows: [tuple(r)[3:] for r in sorted(rows, key=lambda r: (r.file_name, r.line_no))]
    assert in_order(read.collect()) == in_order(records.select(F.lit("source").alias("feed"), *read.columns[1:]).collect())
    assert read.count() == 510

    twice = assign_codes(records.drop("rule_no"), DECLARED)
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, records.select(*twice.columns).collect()))
    assert v.violations(records, read, DECLARED).isEmpty()


def test_no_rules_and_no_records(spark):
    from fundcheck.operators.rules import RuleSet

    records = spark.createDataFrame([("A", "RECUR", "C", "F.D.X")], "TransactionType string, TransactionCategory string, "
                                    "TransactionCode string, AccountFunding string")
    assert [tuple(r) for r in assign_codes(records, RuleSet("none", ())).collect()] == [("A", "RECUR", "C", "F.D.X", None)]
    assert assign_codes(records.limit(0), DECLARED).isEmpty()
