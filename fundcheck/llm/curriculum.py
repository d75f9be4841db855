"""Mixing sources to target weights along a curriculum that changes over time.

Each source has a share of the training run, and a schedule that says when its
share is due.  The integral of the schedule is the number of words demanded
from the source up to a point of the run; inverting it gives each document,
which lies at a known number of words within its source, its position.
Sorting by position yields the training order.  Only DataFrame functions are
used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcheck.llm.tables import saved

#: (weight, drift) of the first, second, third source and so on, repeating.  A
#: source's weight moves evenly from ``weight * (1 + drift)`` at the start of
#: the run to ``weight * (1 - drift)`` at its end.
SCHEDULES = ((3.0, 0.5), (1.0, 0.0), (2.0, -0.5))

#: Words of the mix, as a share of the words of all documents.
SHARE = 1.5

#: How often a source, and each of its documents, is taken at most.
MOST_REPEATS = 2

#: Slots that each source's documents are dealt to by the hash of their id.
#: Totals by slot make running sums possible without one long scan.
SLOTS = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space.  (Splitting takes time in proportion to
    the text; counting matches of a pattern copies the text for each.)"""
    text = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(text == "", 0).otherwise(F.size(F.split(text, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(sizes: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES,
                   share: float = SHARE) -> DataFrame:
    """``source``, ``source_size``, ``target``, ``drift`` from rows of
    ``source`` and ``size``.

    Sources take turns through ``schedules`` in code-point order, null last.
    A source's target is its weight times a common level, but not over
    ``MOST_REPEATS`` times its size; the level is the one at which the targets
    add up to ``share`` of all words.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(schedules)))
    pick = lambda k: F.element_at(F.array(*[F.lit(float(s[k])) for s in schedules]), (turn + 1).cast("int"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Sources that run out first come first: one is used up if the words left
    # by those before it, shared by weight, would exceed what it can give.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("wanted") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .select("source", "source_size", pick(0).alias("weight"), pick(1).alias("drift"),
                    (F.col("source_size") * float(MOST_REPEATS)).alias("most"))
            .withColumn("wanted", F.sum("source_size").over(everything) * share)
            .withColumn("used_up", F.col("most") * F.sum("weight").over(after) <= left * F.col("weight"))
            .withColumn("level", (F.col("wanted") - F.sum(F.expr("if(used_up, most, 0)")).over(everything))
                        / F.sum(F.expr("if(used_up, 0, weight)")).over(everything))
            .select("source", "source_size", "drift",
                    F.expr("if(used_up, most, least(most, level * weight))").alias("target")))


def _position(share: Column, drift: Column) -> Column:
    """When ``share`` of a source's words are due, from 0 to 1: the inverse of
    the integrated schedule ``(1 + drift) * t - drift * t * t``."""
    rise = 1 + drift
    root = F.sqrt(F.greatest(rise * rise - 4 * drift * share, F.lit(0.0)))
    return F.when(drift == 0, share).otherwise((rise - root) / (2 * drift))


def training_positions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       source_col: str = "source", schedules: Sequence[tuple[float, float]] = SCHEDULES,
                       share: float = SHARE, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``row`` (its columns, or those in ``keep``), ``size`` in
    words, ``source_size``, ``target`` of its source, and ``positions``, one
    for each time that the mix takes the document.

    A source wanted r times over gives every document floor(r) times, and once
    more those that come first by hash, until the rest of the target is met
    to within a document.  A null text has no words; null is a source of its
    own.  Reruns agree.
    """
    hashed = F.xxhash64(F.col(id_col), F.lit("order"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"), hashed.alias("hash"),
        F.pmod(F.shiftright(hashed, 20), F.lit(SLOTS)).alias("slot"))
    slots = saved(rows.groupBy("source", "slot").agg(F.sum("size").alias("size")))
    targets = source_targets(slots, schedules, share)
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.select("source", "slot", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("slot_start"))
    plan = (starts.alias("a").join(targets.alias("b"), F.expr("a.source <=> b.source"))
            .select("a.source", "slot", "slot_start", "source_size", "target", "drift"))
    within = (Window.partitionBy("source", "slot").orderBy("hash", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.withColumn("through", F.sum("size").over(within)).alias("a").join(
        plan.alias("b"), F.expr("a.source <=> b.source and a.slot = b.slot"))
    rounds = "cast(if(source_size = 0, 0, floor(target / source_size)) as int)"
    return (placed.select("row", "a.size", "source_size", "target", "drift",
                          (F.col("slot_start") + F.col("through") - F.col("a.size")).alias("start"))
            .withColumn("copies", F.expr(f"{rounds} + if(start + size / 2 < target - {rounds} * source_size, 1, 0)"))
            .withColumn("turns", F.expr("if(copies > 0, sequence(0, copies - 1), array())"))
            .withColumn("positions", F.transform("turns", lambda n: F.least(F.lit(1.0), _position(
                (n * F.col("source_size") + F.col("start")) / F.col("target"), F.col("drift")))))
            .select("row", "size", "source_size", "target", "positions"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in training order, range-sorted by position; those
    taken several times are repeated, those not taken are left out.  Options
    as in :func:`training_positions`."""
    placed = training_positions(docs, **options)
    return placed.select("row", F.explode("positions").alias("position")).orderBy("position").select("row.*")
