"""Runs of words that repeat with a fixed period.

A run is a stretch of words in which words one period apart are equal and which
no neighbouring word extends.  Periods are searched octave by octave: an octave
holds the periods from b to 2b - 1 for a power of two b.  A text is cut into
overlapping tiles for each octave, as long as its periods need, and tiles are
solved on their own.  At every b-th word, a boundary, a tile looks for the next
place at which the following 2b words start again.  If it lies one period of the
octave ahead, the words on both sides of the boundary that agree with those one
period on (the values of the tile's Z-function for that shift, forwards and
backwards) make a fragment of a run.  Fragments of one text and period are then
shuffled together and stitched where they touch.

A run of four periods or more always holds a boundary with 2b words and one
period after it, so none is missed, also where it crosses tiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcheck.llm.batches import text_slices
from fundcheck.llm.shingles import SLICE_BYTES, find_words, mixed
from fundcheck.llm.tables import saved
from fundcheck.operators.joins import bounded_broadcast

#: A run has this many words, and periods, or more.
LEAST_WORDS = 6
LEAST_PERIODS = 4

#: Words in a tile of the lowest octaves; each further group of octaves has
#: tiles this many times as long as its longest period.
TILE_WORDS = 1 << 16
TILE_PERIODS = 32

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
WORD_GAP = r"[\x20\x09-\x0D]+"


def tiles(size: int, length: int = TILE_WORDS) -> Iterator[tuple[int, int, int, int]]:
    """Start, stop, first octave and end of the octaves of each tile of a text
    of ``size`` words.  Tiles overlap by what a boundary at their end needs."""
    first, length = 0, TILE_WORDS
    while True:
        last = (length // TILE_PERIODS).bit_length() if size > length else size.bit_length()
        step = length - (4 << last)
        for start in range(0, max(1, size - (4 << last)), step) if size > length else (0,):
            yield start, min(size, start + length), first, last
        if size <= length:
            return
        first, length = last, length * TILE_PERIODS


class Ranks:
    """Numbers for the words of several tiles and for their runs of 2, 4, 8 ...
    words: equal ones in one tile have equal numbers, and single ones have
    numbers below zero."""

    def __init__(self, words: np.ndarray, tile: np.ndarray):
        keys = mixed(words ^ mixed(tile.astype(np.uint64) + np.uint64(1)))
        self.levels = [self._numbers(np.arange(len(keys)), keys, len(keys))]

    @staticmethod
    def _numbers(places: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
        out = -1 - np.arange(size)
        if not len(keys):
            return out
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[True], keys[order][1:] != keys[order][:-1], [True]])
        again = ~(new[1:] & new[:-1])
        out[places[order[again]]] = np.cumsum(new[:-1])[again]
        return out

    def double(self) -> np.ndarray:
        """Adds the numbers of runs twice as long; returns the places of those
        that occur again."""
        last, step = self.levels[-1], 1 << len(self.levels) - 1
        places = np.flatnonzero(last[:-step] >= 0) if len(last) > step else np.zeros(0, np.int64)
        places = places[last[places + step] >= 0]
        self.levels.append(self._numbers(places, last[places] * (len(last) + 1) + last[places + step], len(last)))
        return places[self.levels[-1][places] >= 0]

    def agree(self, at: np.ndarray, shift: np.ndarray, level: int, way: int) -> np.ndarray:
        """How many words from ``at`` on (``way`` 1) or before it (``way`` -1)
        equal those ``shift`` further on, up to 2 ** (level + 1) - 1."""
        found = np.zeros(len(at), np.int64)
        for k in range(level, -1, -1):
            start = at + way * found - (1 << k) * (way < 0)
            inside = (start >= 0) & (start + shift < len(self.levels[k]))
            numbers = self.levels[k]
            same = inside & (numbers[np.where(inside, start, 0)] == numbers[np.where(inside, start + shift, 0)])
            found += same << k
        return found


def fragments(words: np.ndarray, sizes: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[tuple]:
    """Tile, start, stop and period of the run fragments in tiles of ``sizes``
    words that follow each other in ``words``, for octaves from ``first`` up to
    ``last``, which is left out."""
    tile, begins = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    ranks = Ranks(words, tile)
    again = ranks.double()
    for octave in range(int(last.max(initial=0))):
        if not len(again):
            return
        width = 1 << octave
        numbers = ranks.levels[octave + 1][again]
        order = np.argsort(numbers, kind="stable")
        near = np.flatnonzero(numbers[order][1:] == numbers[order][:-1])
        at = again[order[near]]
        period = again[order[near + 1]] - at
        here = tile[at]
        # A nearer repeat would show a shorter period, of a lower octave.
        keep = ((period >= width) & (period < 2 * width) & ((at - begins[here]) % width == 0)
                & (first[here] <= octave) & (octave < last[here]))
        at, period = at[keep], period[keep]
        if len(at):
            order = np.lexsort([at, period])
            at, period = at[order], period[order]
            # Only the outer boundaries of a chain have words left to compare.
            joint = np.concatenate([[True], (np.diff(at) > 2 * width) | (np.diff(period) != 0), [True]])
            head, tail = np.flatnonzero(joint[:-1]), np.flatnonzero(joint[1:])
            start = at[head] - ranks.agree(at[head], period[head], octave, -1)
            stop = at[tail] + 2 * width
            stop += ranks.agree(stop, period[tail], octave, 1) + period[tail]
            here = tile[at[head]]
            yield here, start - begins[here], stop - begins[here], period[head]
        again = ranks.double()


def find_runs(texts: DataFrame, text_col: str = "text", tile_words: int = TILE_WORDS) -> DataFrame:
    """``digest`` (MD5 of the text), ``start``, ``length`` and ``period`` of all
    runs in the distinct texts.  Equal texts are told by their digest, so copies
    are stitched once however many there are."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 0, SLICE_BYTES):
            found = find_words(part.column(0), fold_case=False)
            cut = [(text, *tile) for text, size in enumerate(np.diff(found.places).tolist()) if size >= LEAST_WORDS
                   for tile in tiles(size, tile_words)]
            if not cut:
                continue
            text, start, stop, first, last = np.array(cut).T
            begin = found.places[text] + start
            words = np.concatenate([found.hashes[b:b + n] for b, n in zip(begin.tolist(), (stop - start).tolist())])
            rows = [np.concatenate(c) for c in zip(*fragments(words, stop - start, first, last))]
            if rows:
                tile, begins, ends, period = rows
                digests = {t: md5(part.column(0)[t].as_buffer()).hexdigest() for t in np.unique(text[tile]).tolist()}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([digests[t] for t in text[tile].tolist()]), pa.array(begins + start[tile]),
                     pa.array(ends + start[tile]), pa.array(period)], ["digest", "start", "stop", "period"])

    pieces = texts.select(text_col).mapInArrow(
        find, "digest string, start long, stop long, period long").distinct()
    # Fragments of one run share at least a period's words.
    line = Window.partitionBy("digest", "period").orderBy("start", "stop")
    before = F.max("stop").over(line.rowsBetween(Window.unboundedPreceding, -1))
    marked = pieces.withColumn("fresh", F.coalesce(F.col("start") + F.col("period") > before, F.lit(True)).cast("int"))
    stitched = marked.withColumn("run", F.sum("fresh").over(line)).groupBy("digest", "period", "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"))
    return (stitched.select("digest", "start", (F.col("stop") - F.col("start")).alias("length"), "period")
            .where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_PERIODS * F.col("period"))))


def periodic_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs",
                  collapsed_col: str = "collapsed_text", tile_words: int = TILE_WORDS) -> DataFrame:
    """All rows and columns of ``docs`` with their runs, by start and period, and
    the text with only the first period of each run.

    Words are parted by ASCII white space and numbered from 0; those that stay
    are joined by one space.  A null or blank text has no runs and an empty
    collapsed text.  Rows are matched by their text alone, so ids may repeat or
    be missing.
    """
    runs = find_runs(docs, text_col, tile_words)
    # What to keep lies between the parts that runs repeat.
    line = Window.partitionBy("digest").orderBy("from", "start", "period")
    repeated = runs.withColumn("from", F.col("start") + F.col("period"))
    reached = F.max(F.col("start") + F.col("length")).over(line.rowsBetween(Window.unboundedPreceding, -1))
    listed = repeated.withColumn("reached", F.coalesce(reached, F.lit(0).cast("long"))).groupBy("digest").agg(
        F.array_sort(F.collect_list(F.struct("start", "length", "period"))).cast(RUNS).alias("runs"),
        F.array_sort(F.collect_list(F.when(F.col("from") > F.col("reached"), F.struct(
            F.col("reached").alias("start"), (F.col("from") - F.col("reached")).alias("length"))))).alias("kept"),
        F.max(F.col("start") + F.col("length")).alias("end"))
    listed, _ = bounded_broadcast(saved(listed), 24 * F.size("runs") + 16 * F.size("kept") + 64, max_bytes=64 << 20)
    listed = listed.select(F.struct("*").alias("found"))
    row = docs.select(F.struct("*").alias("row"), F.trim(F.regexp_replace(
        F.coalesce(text_col, F.lit("")), WORD_GAP, " ")).alias("plain"), F.md5(text_col).alias("digest"))
    joined = row.join(listed, F.col("digest") == F.col("found.digest"), "left")
    words = F.split("plain", " ")
    kept = F.flatten(F.transform("found.kept", lambda k: F.slice(
        F.col("words"), (k["start"] + 1).cast("int"), k["length"].cast("int"))))
    rest = F.slice(F.col("words"), (F.col("found.end") + 1).cast("int"), F.size("words"))
    return joined.withColumn("words", F.when(F.col("found").isNotNull(), words)).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in (runs_col, collapsed_col)],
        F.coalesce("found.runs", F.array().cast(RUNS)).alias(runs_col),
        F.when(F.col("found").isNull(), F.col("plain")).otherwise(
            F.array_join(F.concat(kept, rest), " ")).alias(collapsed_col))
