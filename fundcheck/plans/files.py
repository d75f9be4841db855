"""Jobs over delivered files: parsing, quarantine, header checks and the
end-to-end validation from files to report and error file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcheck.operators import report as rpt
from fundcheck.operators import validate as v
from fundcheck.operators.assign import assign_codes
from fundcheck.operators.joins import bounded_broadcast
from fundcheck.operators.rules import RuleSet, as_run_rules, declared_rules
from fundcheck.plans.catalog import catalog_rules
from fundcheck.session import run_dir
from fundcheck.sources import committed
from fundcheck.sources import delimited as dl
from fundcheck.sources.sinks import write_deliveries, write_errors, write_report
from fundcheck.sources.tables import read_table

AS_RUN = as_run_rules()
DECLARED = declared_rules()

#: Columns of a parsed record.
RECORD = "feed string, file_name string, line_no long, " + ", ".join(f"{c} string" for c in dl.PAYMENT_FIELDS)


def _lines(spark, base_dir):
    return read_table(spark, base_dir, "extract_lines")


def parse_extract_files(spark, base_dir):
    """Records of every delivered file, parsed by the file's own header."""
    return dl.records(dl.parse_lines(_lines(spark, base_dir)))


def quarantine_bad_lines(spark, base_dir):
    """Delivered lines whose field count misfits their header, or with an
    unclosed quote."""
    return dl.quarantined(dl.parse_lines(_lines(spark, base_dir)))


def header_schema_check(spark, base_dir):
    """Each delivered file's header checked for the columns validation needs."""
    return dl.header_check(_lines(spark, base_dir))


def _feeds(spark, base_dir) -> tuple[DataFrame, DataFrame]:
    recs = dl.records(dl.parse_lines(_lines(spark, base_dir)))
    return recs.where(F.col("feed") == "source"), recs.where(F.col("feed") == "target")


def _report(spark, base_dir, rules: RuleSet) -> DataFrame:
    source, target = _feeds(spark, base_dir)
    return rpt.report_lines(spark, v.summarize(source, target, rules), rules)


def validation_report_as_run(spark, base_dir):
    """The original job end to end: both feeds, 11 checks as run, report."""
    return _report(spark, base_dir, AS_RUN)


def validation_report_declared(spark, base_dir):
    """End to end under the declared rules, rule names in the report."""
    return _report(spark, base_dir, DECLARED)


def validation_errors_from_files(spark, base_dir):
    """End to end: both feeds to the declared per-violation error records."""
    source, target = _feeds(spark, base_dir)
    return rpt.error_records(v.violations(source, target, DECLARED), DECLARED)


def validate_delivered_files(spark: SparkSession, source_path: str, target_path: str, out_dir: str,
                             rules: RuleSet | None = None) -> DataFrame:
    """Run a validation over delivered tab-separated files and write the
    report to ``<out_dir>/report`` and the error file to ``<out_dir>/errors``.

    Returns the summary.  A later run to the same ``out_dir`` publishes new
    versions.  A file that lacks a column the rules need is refused before
    anything is written."""
    rules = rules or DECLARED
    source = dl.read_delimited(spark, source_path, required=dl.REQUIRED_FIELDS)
    target = dl.read_delimited(spark, target_path, required=dl.REQUIRED_FIELDS)
    summary = v.summarize(source, target, rules)
    write_report(rpt.report_lines(spark, summary, rules), f"{out_dir.rstrip('/')}/report")
    write_errors(rpt.error_records(v.violations(source, target, rules), rules),
                 f"{out_dir.rstrip('/')}/errors")
    return summary


def run_delivery(lines: DataFrame, out_dir: str, rules: RuleSet | None = None) -> DataFrame:
    """Validate delivered lines and account for every file.

    Files whose header lacks a required column are rejected, and malformed lines
    are quarantined.  The rest is validated.  Under ``out_dir``, the run publishes
    a new version of

    * ``records``: every record, parsed once, in the folders ``state=validated``,
      ``state=rejected`` and ``state=quarantined``,
    * ``report`` and ``errors``: the report and the error file,
    * ``files``: the account, which is also returned.  For each file: ``feed``,
      ``file_name``, ``missing`` (columns), ``accepted``, ``records``,
      ``quarantined``, ``validated`` and ``flagged``, the flagged pairs that hold one
      of its records.

    The account comes last, so a run that was cut off has none and is repeated
    as a whole.
    """
    spark, root, rules = lines.sparkSession, out_dir.rstrip("/"), rules or DECLARED
    files = dl.files_accepted(lines)
    accepted, _ = bounded_broadcast(files.select("file_name", "accepted"), F.length("file_name") + 16)
    state = F.when(dl.fault().isNotNull(), "quarantined").when(F.col("accepted"), "validated").otherwise("rejected")
    place = committed.new_version(spark, f"{root}/records")
    (dl.parse_lines(lines).join(accepted, "file_name").select(
        "feed", "file_name", "line_no", *dl.PAYMENT_FIELDS, "line", dl.fault().alias("reason"), state.alias("state"))
     .write.mode("errorifexists").partitionBy("state").parquet(place))
    records = spark.read.schema(f"{RECORD}, line string, reason string, state string").parquet(place)

    valid = records.where("state = 'validated'")
    source, target = valid.where("feed = 'source'"), valid.where("feed = 'target'")
    write_report(rpt.report_lines(spark, v.summarize(source, target, rules), rules), f"{root}/report")
    write_errors(rpt.error_records(v.violations(source, target, rules), rules), f"{root}/errors")

    counts = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("state") == "quarantined").alias("quarantined"),
        F.count_if(F.col("state") == "validated").alias("validated"))
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    account = files.join(counts, "file_name", "left").join(v.flagged_by_file(source, target, rules), "file_name", "left")
    place = committed.new_version(spark, f"{root}/files")
    account.select("feed", "file_name", "missing", "accepted", *map(
        number, ("records", "quarantined", "validated", "flagged"))).write.mode("errorifexists").parquet(place)
    return spark.read.parquet(place)


def delivery_validation_run(spark, base_dir):
    """A whole delivery run over the landed lines, with an account of every file."""
    return run_delivery(_lines(spark, base_dir), run_dir(spark, "delivery"))


def assign_delivered_codes(lines: DataFrame, out_dir: str, rules: RuleSet) -> DataFrame:
    """Put the rules' funding codes into all delivered records in ``lines``.

    Under ``out_dir``, publishes a new version of ``records``, which is also returned
    (the record with ``rule_no``), and of ``files``: a target file for each file of
    ``lines``, also for those without a record."""
    spark, root = lines.sparkSession, out_dir.rstrip("/")
    place = committed.new_version(spark, f"{root}/records")
    assign_codes(dl.records(dl.parse_lines(lines)).drop("feed"), rules).write.mode("errorifexists").parquet(place)
    records = spark.read.parquet(place)
    write_deliveries(records, lines.select("file_name").distinct(), f"{root}/files")
    return records


def assign_funding_codes(spark, base_dir):
    """The upstream step itself: every delivered source record with the catalog's
    funding code, also written as target files to replace a faulty delivery."""
    lines = _lines(spark, base_dir).where("feed = 'source'")
    return assign_delivered_codes(lines, run_dir(spark, "assigned"), catalog_rules(spark, base_dir))
