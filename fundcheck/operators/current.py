"""Current state of a keyed extract delivered as a sequence of loads.

Per key the rows with the greatest ``loaded_at`` win; identical rows collapse
and distinct rows tied on ``loaded_at`` are all kept.  The merge is a
latest-per-key reduction followed by a semi-join back to the rows, not a
per-key window: a key holding a large share of all rows then costs one
partial aggregate, and adaptive execution splits its join partition.
Because the result depends only on the multiset of loads, applying loads in
any order, or one load twice, gives the same state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcheck.operators.pairing import KEY, PAYMENT_COLUMNS, key_present
from fundcheck.operators.rules import RuleSet
from fundcheck.operators.validate import failing_rules, scope_rules, with_scope


def latest_rows(rows: DataFrame, keys: Sequence[str] = KEY, time_column: str = "loaded_at",
                columns: Sequence[str] = PAYMENT_COLUMNS) -> DataFrame:
    """Rows carrying the greatest ``time_column`` of their key, deduplicated.
    Rows with a NULL key part are left out."""
    present = rows.where(key_present(keys)).select(*columns)
    latest = present.groupBy(*keys).agg(F.max(time_column).alias("_latest"))
    winners = present.join(latest, list(keys), "inner").where(F.col(time_column) == F.col("_latest"))
    return winners.select(*columns).distinct()


def merge_load(current: DataFrame, load: DataFrame, keys: Sequence[str] = KEY,
               time_column: str = "loaded_at", columns: Sequence[str] = PAYMENT_COLUMNS) -> DataFrame:
    """The state after applying ``load`` to ``current``; idempotent."""
    return latest_rows(current.select(*columns).unionByName(load.select(*columns)), keys, time_column, columns)


def with_flags(state: DataFrame, source: DataFrame, rules: RuleSet, keys: Sequence[str] = KEY) -> DataFrame:
    """``state`` with ``paired`` (whether a source row has the key), ``flagged``, the
    number of violations that a row gives rise to, and the ``rules`` it violates.

    Source rows are counted for each key and rule, so no pair is built."""
    per_rule = (with_scope(source.where(key_present(keys)), rules)
                .select(*keys, F.explode_outer(scope_rules(rules)).alias("rule"))
                .groupBy(*keys, "rule").agg(F.count(F.lit(1)).alias("n")))
    counts = per_rule.groupBy(*keys).agg(F.map_from_entries(F.collect_list(
        F.when(F.col("rule").isNotNull(), F.struct("rule", "n")))).alias("_sources"))
    hits = F.filter(failing_rules(rules, keys), lambda r: F.coalesce(F.map_contains_key("_sources", r), F.lit(False)))
    return (state.join(counts, list(keys), "left").withColumn("paired", F.col("_sources").isNotNull())
            .withColumn("rules", F.array_sort(hits))
            .withColumn("flagged", F.aggregate("rules", F.lit(0).cast("long"), lambda n, r: n + F.col("_sources")[r]))
            .drop("_sources"))


def release_decisions(source: DataFrame, target: DataFrame, rules: RuleSet, keys: Sequence[str] = KEY,
                      columns: Sequence[str] = PAYMENT_COLUMNS) -> DataFrame:
    """The current target rows, and those without a complete key, with ``released``
    and the ``reasons`` for which a row is held back: ``no_key``, ``no_source``,
    ``several_versions`` (another current row has the key), ``no_funding`` and
    ``wrong_code``, in this order."""
    state = latest_rows(target, keys, columns=columns)
    several = F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1
    judged = with_flags(state, source, rules, keys).select(*columns, F.array_compact(F.array(
        F.when(~F.col("paired"), "no_source"), F.when(several, "several_versions"),
        F.when(F.col("AccountFunding").isNull(), "no_funding"), F.when(F.col("flagged") > 0, "wrong_code"))).alias("reasons"))
    keyless = target.where(~key_present(keys)).select(*columns).distinct().select("*", F.array_compact(F.array(
        F.lit("no_key"), F.when(F.col("AccountFunding").isNull(), "no_funding"))).alias("reasons"))
    return judged.union(keyless).select(*columns, (F.size("reasons") == 0).alias("released"), "reasons")


class CurrentStateTable:
    """A current-state table kept as numbered versions under ``path``.

    Each :meth:`apply` writes the merged state as a new version and reads it
    back, which cuts the lineage of repeated merges; earlier versions (and
    any partial version left by a failed attempt) stay in place, and only
    versions Spark completed are read.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = KEY,
                 time_column: str = "loaded_at", columns: Sequence[str] = PAYMENT_COLUMNS):
        self.spark, self.path = spark, path.rstrip("/")
        self.keys, self.time_column, self.columns = tuple(keys), time_column, tuple(columns)

    def _all_versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return []
        return sorted(int(st.getPath().getName()[2:]) for st in fs.listStatus(root)
                      if st.getPath().getName().startswith("v=") and st.getPath().getName()[2:].isdigit())

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/v={versions[-1]}")

    def apply(self, load: DataFrame) -> DataFrame:
        cur = self.current()
        state = latest_rows(load.select(*self.columns), self.keys, self.time_column, self.columns) \
            if cur is None else merge_load(cur, load, self.keys, self.time_column, self.columns)
        taken = self._all_versions()  # complete or left partial by a failed attempt
        nxt = (taken[-1] + 1) if taken else 1
        state.write.mode("errorifexists").parquet(f"{self.path}/v={nxt}")
        return self.spark.read.parquet(f"{self.path}/v={nxt}")
