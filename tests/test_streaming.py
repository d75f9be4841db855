"""Streaming jobs: arrival in several batches and restart from saved progress.

The payment rows here are made up for the tests.
"""

import datetime as dt

from fundcheck.operators import validate as v
from fundcheck.operators.pairing import PAYMENT_COLUMNS
from fundcheck.operators.rules import declared_rules
from fundcheck.sources import committed
from fundcheck.sources import delimited as dl
from fundcheck.streaming import jobs
from tests.compare import normalise
from tests.rows import frame, payment


def _rows(n, day):
    at = dt.datetime(2026, 1, day, 20, 0, 0)
    out = []
    for i in range(n):
        code = f"TXN{i:03d}ZPYN{i:06d}A" if i % 2 else f"TXN{i:03d}RPYX{i:06d}AH"
        ttype = "D" if i % 2 else "N"
        funding = f"F.D.{'X99' if i % 3 else 'R04'}.01"
        out.append(payment(pid=f"{i:012d}", code=code, ttype=ttype, funding=funding, loaded_at=at,
                           source_file=f"t{day}.tsv"))
    return out


def _land(spark, folder, name, rows):
    frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _bag(df):
    return normalise([tuple(r) for r in df.collect()])


def test_validation_survives_restart(spark, tmp_path):
    rules = declared_rules()
    landing = tmp_path / "landing"
    day1, day2 = _rows(12, 5), _rows(12, 6)
    src_rows = [payment(pid=r[1], code=r[2], ttype=r[3], funding="F.D.000.01") for r in day1]
    source = frame(spark, src_rows + src_rows[:3])  # repeated source rows multiply pairs
    _land(spark, landing, "d1", day1 + day1[:2])   # a file loaded twice within the batch
    schema = frame(spark, []).schema
    out, ck, work = str(tmp_path / "out"), str(tmp_path / "ck"), str(tmp_path / "work")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        jobs.validate_stream(stream, source, rules, out, ck, work)

    run()
    first = spark.read.parquet(out).count()
    _land(spark, landing, "d2", day2)
    run()                      # restart: only the new file is processed
    run()                      # nothing new: no output repeated
    target = frame(spark, day1 + day1[:2] + day2)
    expected = v.violations(source, target, rules)
    assert first > 0
    assert _bag(spark.read.parquet(out)) == _bag(expected)


def test_running_summary_and_windows(spark, tmp_path):
    rules = declared_rules()
    landing = tmp_path / "landing"
    day1, day2 = _rows(10, 5), _rows(10, 7)
    source = frame(spark, [payment(pid=r[1], code=r[2], ttype=r[3]) for r in day1 + day2])
    _land(spark, landing, "d1", day1)
    _land(spark, landing, "d2", day2 + [payment(payee=None)])
    schema = frame(spark, []).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    jobs.running_summary_stream(stream, source, rules, str(tmp_path / "s"), str(tmp_path / "sck"),
                                str(tmp_path / "sw"))
    target = frame(spark, day1 + day2 + [payment(payee=None)])
    expected = v.summarize(source, target, rules).select(
        "Testcase_number", "Total_Records_Count", "Failed_record_count", "Passed_record_count", "Test_Status")
    assert _bag(committed.read_latest(spark, str(tmp_path / "s"))) == _bag(expected)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    jobs.daily_windows_stream(stream, source, rules, str(tmp_path / "w"), str(tmp_path / "wck"),
                              str(tmp_path / "ww"))
    got = {(r.window_start.day, r.rule_no): r.flagged
           for r in committed.read_latest(spark, str(tmp_path / "w")).collect()}
    flagged = v.violations(source, target, rules).collect()
    assert sum(got.values()) == len(flagged)
    assert {d for d, _ in got} == {5, 7}


def test_dedup_and_unmatched(spark, tmp_path):
    landing = tmp_path / "landing"
    day1 = _rows(6, 5)
    _land(spark, landing, "d1", day1 + day1[:2])
    _land(spark, landing, "d2", day1[:2] + [payment(pid="999999999999")])
    schema = frame(spark, []).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    jobs.dedup_stream(stream, str(tmp_path / "d"), str(tmp_path / "dck"))
    got = spark.read.parquet(str(tmp_path / "d")).select(*PAYMENT_COLUMNS)
    assert _bag(got) == _bag(frame(spark, day1 + [payment(pid="999999999999")]))
    source = frame(spark, day1[:3])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    jobs.unmatched_stream(stream, source, str(tmp_path / "u"), str(tmp_path / "uck"), str(tmp_path / "uw"))
    lonely = spark.read.parquet(str(tmp_path / "u")).collect()
    assert sorted(r.PaymentID for r in lonely) == sorted([r[1] for r in day1[3:]] + ["999999999999"])


def test_file_ingest_restart(spark, tmp_path):
    header = "PayeeID\tPaymentID\tTransactionCode\tTransactionType\tTransactionCategory\tAccountFunding"
    landing = tmp_path / "lines"

    def land(name, feed, file_name, texts):
        rows = [(feed, file_name, i + 1, t) for i, t in enumerate(texts)]
        (spark.createDataFrame(rows, "feed string, file_name string, line_no long, line string")
         .coalesce(1).write.mode("overwrite").parquet(f"{landing}/{name}"))

    land("a", "source", "s1.tsv", [header, "P1\t1\tC\tA\tRECUR\tF", "P2\t2"])
    schema = spark.read.parquet(f"{landing}/a").schema
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        jobs.ingest_stream(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*"),
                           lambda: spark.read.schema(schema).parquet(f"{landing}/*"), out, ck)

    run()
    land("b", "target", "t1.tsv", [header, "P1\t1\tC\tA\tRECUR\tF.D.R01"])
    run()
    run()
    got = jobs.read_ingested(spark, out).collect()
    assert sorted((r.file_name, r.line_no) for r in got) == [("s1.tsv", 2), ("s1.tsv", 3), ("t1.tsv", 2)]
    assert committed.read_batches(spark, f"{out}/quarantine").count() == 1


def test_committed_batches_are_written_once(spark, tmp_path):
    root = str(tmp_path / "t")
    one = spark.createDataFrame([(1,)], "x int")
    committed.write_batch(one, root, 0)
    committed.write_batch(one, root, 0)            # replay of a complete batch: skipped
    (tmp_path / "t" / "batch=1").mkdir()           # a partial folder left by a failed attempt
    committed.write_batch(one, root, 1)            # the retry writes a sibling folder
    assert sorted(committed.committed(spark, root)) == [0, 1]
    assert committed.read_batches(spark, root).count() == 2
    assert (tmp_path / "t" / "batch=1").exists()   # nothing is deleted


def test_running_summary_restarts_from_state(spark, tmp_path):
    rules = declared_rules()
    landing = tmp_path / "landing"
    day1, day2 = _rows(8, 5), _rows(8, 6)
    source = frame(spark, [payment(pid=r[1], code=r[2], ttype=r[3]) for r in day1])
    schema = frame(spark, []).schema
    out, ck, work = str(tmp_path / "s"), str(tmp_path / "ck"), str(tmp_path / "w")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        jobs.running_summary_stream(stream, source, rules, out, ck, work)

    _land(spark, landing, "d1", day1)
    run()
    _land(spark, landing, "d2", day2 + day1[:1])
    run()                                   # resumes from the saved aggregation state
    expected = v.summarize(source, frame(spark, day1 + day2 + day1[:1]), rules).select(
        "Testcase_number", "Total_Records_Count", "Failed_record_count", "Passed_record_count", "Test_Status")
    assert _bag(committed.read_latest(spark, out)) == _bag(expected)
    assert len(committed.committed(spark, out)) == 2


def test_file_ingest_of_one_file_over_several_batches(spark, tmp_path):
    landing = tmp_path / "lines"
    texts = ["PaymentID\tPayeeID\tTransactionCode", "1\tP1\tA", "2\tP2\tB", "3\tP3\tC"]
    rows = [("source", "s1.tsv", i, t) for i, t in enumerate(texts, 1)]
    for part in (rows[:2], rows[2:]):
        (spark.createDataFrame(part, "feed string, file_name string, line_no long, line string")
         .coalesce(1).write.mode("append").parquet(str(landing)))
    lines = spark.read.parquet(str(landing))
    jobs.ingest_stream(spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(str(landing)),
                       lambda: spark.read.parquet(str(landing)), str(tmp_path / "out"), str(tmp_path / "ck"))
    got = jobs.read_ingested(spark, str(tmp_path / "out"))
    assert len(committed.committed(spark, str(tmp_path / "out" / "source"))) == 2
    assert _bag(got) == _bag(dl.records(dl.parse_lines(lines)))
    assert {(r.PayeeID, r.PaymentID) for r in got.collect()} == {("P1", "1"), ("P2", "2"), ("P3", "3")}
