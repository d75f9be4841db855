"""Loading the payment tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLE = "payment"
TARGET_TABLE = "preprocessed"
LINES_TABLE = "extract_lines"
CATALOG_TABLE = "funding_rules"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` as a DataFrame (filters and column
    pruning reach the Parquet scan)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def payment_extracts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The source extract and the target extract."""
    return read_table(spark, base_dir, SOURCE_TABLE), read_table(spark, base_dir, TARGET_TABLE)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file as a one-file glob (the source lists folders, not files)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """``<base_dir>/<name>.parquet`` as a stream of its files, schema taken
    from the table as it stands.

    All files that have arrived make one batch unless ``files_per_batch`` limits
    it: every batch reads the static tables and stored results that it is joined
    with, so catching up in many small batches would read them many times."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))
