"""Write-once output folders, for outputs that are appended or versioned.

Nothing here deletes or overwrites.  Each batch (or version) is written to
its own folder with Spark's ``errorifexists`` mode, and a folder counts only
once Spark has written its ``_SUCCESS`` marker.  A replayed batch whose
folder is already complete is skipped -- a streaming source replays a batch
id with the same data -- and a partial folder left by a failed attempt is
ignored by readers while the retry writes a sibling folder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^batch=(\d+)(?:\.[0-9a-f]+)?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Complete batch folders under ``root``: batch id -> folder."""
    p, fs, jvm = _fs(spark, root)
    if not fs.exists(p):
        return {}
    out: dict[int, str] = {}
    for st in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        m = _NAME.match(st.getPath().getName())
        if m and st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.setdefault(int(m.group(1)), st.getPath().toString())
    return out


def new_version(spark: SparkSession, root: str) -> str:
    """The folder for a version newer than all under ``root``, complete or not."""
    p, fs, _ = _fs(spark, root)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    taken = [int(m.group(1)) for m in map(_NAME.match, names) if m]
    return f"{root.rstrip('/')}/batch={max(taken, default=0) + 1}"


def version(spark: SparkSession, root: str, back: int = 0) -> str:
    """The folder of the latest complete version, or the one ``back`` before it."""
    done = committed(spark, root)
    if len(done) <= back:
        raise FileNotFoundError(f"{root} has {len(done)} complete versions")
    return done[sorted(done)[-1 - back]]


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as batch ``batch_id`` under ``root`` unless that batch is
    already complete there."""
    spark = df.sparkSession
    if batch_id in committed(spark, root):
        return
    folder = f"{root.rstrip('/')}/batch={batch_id}"
    p, fs, _ = _fs(spark, folder)
    if fs.exists(p):
        folder = f"{folder}.{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All complete batches under ``root`` (one folder per batch id)."""
    folders = list(committed(spark, root).values())
    if not folders:
        if schema is None:
            raise FileNotFoundError(f"no complete batch under {root}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*folders)


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The complete batch with the highest id under ``root``."""
    done = committed(spark, root)
    if not done:
        if schema is None:
            raise FileNotFoundError(f"no complete batch under {root}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(done[max(done)])
