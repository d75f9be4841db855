"""Allowing and blocking URLs: fixed rules first, then learned path templates.

Paths of a host become templates: segments that vary are wildcards.  The
templates' prefixes form a tree under their host.  Labelled URLs count along
the branches, and each branch's share of blocked URLs is smoothed towards that
of the branch above it; a branch that does not differ clearly from the one
above is merged with it.  URLs whose template ends in a share that is too high
are blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcheck.llm.tables import saved

#: A segment is variable if it has a digit or more characters than this.
LONGEST_NAME = 40
#: A host's segments at one depth that are rarer than this share of its URLs
#: there are variable, too.
RAREST_NAME = 0.002
#: Labelled URLs that the share above a branch counts for.
SMOOTHING = 5.0
#: Standard errors by which a branch must differ from the one above it.
CLEARLY = 2.0
#: Smoothed share of blocked URLs from which a template is blocked.
MOST_BLOCKED = 0.7

ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of a URL; both empty if it is
    null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def match_rules(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The text and the verdict of the longest rule (verdict, host, path) that
    fits; null if none does.  A rule fits its host and all subdomains, for
    paths that start with its own.  Of equally long rules the last one wins."""
    text = verdict = F.lit(None).cast("string")
    for what, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        text = F.when(fits, F.lit(rule_host + rule_path)).otherwise(text)
        verdict = F.when(fits, F.lit(what)).otherwise(verdict)
    return text, verdict


def _segments(path: Column) -> Column:
    """The segments of a path, variable ones as ``*``."""
    names = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(names, lambda s: F.when(
        s.rlike("[0-9]") | (F.char_length(s) > LONGEST_NAME), F.lit("*")).otherwise(s))


def template_shares(urls: DataFrame) -> DataFrame:
    """``host``, ``segments``, ``template`` and ``blocked_share`` of every path,
    from rows of ``host``, ``segments`` and ``label`` (allow, block or null).

    Paths are taken apart into one row for each segment.  A branch of the tree is
    told by the combined hashes of the segments down to it, so the work grows
    with the number of segments, however long a single URL is."""
    key = ["host", "path_key"]
    paths = urls.groupBy("host", "segments").agg(
        F.count(F.lit(1)).alias("urls"), F.count("label").alias("labelled"),
        F.count_if(F.col("label") == BLOCK).alias("blocked")).withColumn("path_key", F.md5(F.concat_ws("/", "segments")))
    paths = saved(paths)
    steps = paths.select(*key, "urls", "labelled", "blocked", F.posexplode("segments").alias("depth", "segment"))
    # Rare segments of a host become wildcards as well.
    names = steps.groupBy("host", "depth", "segment").agg(F.sum("urls").alias("seen"))
    depths = names.groupBy("host", "depth").agg(F.sum("seen").alias("all"))
    common = names.join(depths, ["host", "depth"]).where(F.col("seen") >= RAREST_NAME * F.col("all")).select(
        "host", "depth", "segment", F.col("segment").alias("name"))
    named = steps.join(common, ["host", "depth", "segment"], "left").withColumn("name", F.coalesce("name", F.lit("*")))
    down = Window.partitionBy(*key).orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = ["labelled", "blocked"]
    below = named.select(*key, *counts, (F.col("depth") + 1).alias("depth"), "name",
                         F.bit_xor(F.xxhash64("depth", "name")).over(down).alias("branch"))
    # The tree: each path counts in all branches above it, the host included.
    top = paths.select(*key, *counts, F.lit(0).alias("depth"), F.lit(None).cast("string").alias("name"),
                       F.lit(0).cast("long").alias("branch"))
    branches = saved(below.union(top))
    nodes = branches.groupBy("host", "depth", "branch").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"))
    overall = paths.agg(((F.coalesce(F.sum("blocked"), F.lit(0)) + 1)
                         / (F.coalesce(F.sum("labelled"), F.lit(0)) + 4)).alias("prior"))
    chains = branches.join(nodes, ["host", "depth", "branch"]).groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("depth", "n", "bad", "name"))).alias("chain"))
    differs = lambda above, x: F.abs(x.bad - x.n * above) > CLEARLY * F.sqrt(x.n * above * (1 - above))
    share = F.aggregate("chain", F.col("prior"), lambda above, x: F.when(
        differs(above, x), (x.bad + SMOOTHING * above) / (x.n + SMOOTHING)).otherwise(above))
    shares = chains.withColumn("prior", overall.scalar()).select(
        *key, share.alias("blocked_share"), F.array_compact(F.col("chain.name")).alias("template"))
    return paths.select(*key, "segments").join(shares, key).drop("path_key")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    URLs that a rule judges are the labelled ones from which the templates of
    all others are judged.  A null URL, or one without ``://``, has an empty
    host and path."""
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = match_rules(F.col("host"), F.col("path"), rules)
    rows = rows.select("*", rule.alias("rule"), verdict.alias("label"), _segments(F.col("path")).alias("segments"))
    shares = template_shares(rows).select("host", "segments", "template", "blocked_share")
    learned = F.when(F.col("blocked_share") >= MOST_BLOCKED, BLOCK).otherwise(ALLOW)
    return rows.join(shares, ["host", "segments"], "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("label", learned).alias("verdict"),
        F.concat_ws("/", "template").alias("template"), "blocked_share")
