"""Removal of passages that occur earlier in the corpus.

A passage is a window of consecutive words.  Every window has an anchor, its
smallest run of a few words by hash; neighbouring windows with one anchor make
a phrase.  Equal windows have equal anchors, so phrases only have to be
compared with others of their anchor.  Equal phrases are reduced to their first
occurrence before anything else.  The different phrases of an anchor meet in a
shard with a full-text index (:mod:`fundcheck.llm.fm_index`), where backward
search finds the earliest place of each of their windows.  Anchors with too many
phrases for a shard are compared window by window: equal windows are reduced to
their earliest place where they are read, so a passage that many documents
share with different surroundings is one row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcheck.llm import shingles
from fundcheck.llm.batches import text_slices
from fundcheck.llm.fm_index import earliest_matches
from fundcheck.llm.tables import saved
from fundcheck.operators.joins import bounded_broadcast

#: Words in a window and in an anchor.
WINDOW = 20
ANCHOR = 5

#: Phrases in one shard's index, about.
SHARD_PHRASES = 10_000
#: Different phrases from which an anchor is too frequent for one shard; its
#: windows are then grouped one by one.
FREQUENT = 2_000
#: Parts in which the occurrences of a window are joined with its earliest place.
PARTS = 64

ALL = -1  # every window of a phrase occurs earlier


def _phrases(texts: pa.Array, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each text its words (hashed) and, for each phrase, the anchor, a hash
    of the whole phrase, the first word and the number of windows."""
    words, places = shingles.word_hashes(texts, fold_case=False)
    runs, none = shingles.window_hashes(words, ANCHOR), np.zeros(0, np.int64)
    power, inverse = shingles.powers(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power[:len(words)])])
    width = window - ANCHOR + 1
    for start, stop in zip(places[:-1].tolist(), places[1:].tolist()):
        if stop - start < window:
            yield words[start:stop], none, none, none, none
            continue
        own = np.lib.stride_tricks.sliding_window_view(runs[start:stop - ANCHOR + 1], width)
        anchors = own.argmin(axis=1) + np.arange(len(own))
        first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        count = np.diff(np.append(first, len(anchors)))
        begin, end = start + first, start + first + count + window - 1
        whole = shingles.mixed((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))
        yield words[start:stop], runs[start + anchors[first]].view(np.int64), whole.view(np.int64), first, count


def _slices(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    return text_slices(batches, column, shingles.SLICE_BYTES)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = WINDOW) -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept_text`` of every row.

    A word is removed if it lies in a window of ``window`` words whose words
    also start earlier: in a document with a smaller id, or earlier in the
    same one.  Windows are judged on the texts as given.  Words that stay are
    joined by one space; a null text has none.  Ids are whole numbers; rows
    that share one are judged as equals, each against smaller ids and itself.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def occur(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 1):
            ids, found = np.asarray(part.column(0).fill_null(0)), list(_phrases(part.column(1), window))
            once = [np.unique(whole, return_index=True)[1] for _, _, whole, _, _ in found]
            anchors, wholes = (np.concatenate([f[k][o] for f, o in zip(found, once)]) for k in (1, 2))
            again = np.repeat([len(o) < len(f[2]) for o, f in zip(once, found)], [len(o) for o in once])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors), pa.array(wholes), pa.array(np.repeat(ids, [len(o) for o in once])),
                 pa.array(again, pa.bool_())], ["anchor", "phrase", "id", "again"])

    # `again` marks texts that repeat a phrase of their own.
    occurrences = saved(texts.mapInArrow(occur, "anchor long, phrase long, id long, again boolean"))
    firsts = occurrences.groupBy("anchor", "phrase").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("docs"))
    # How many different phrases an anchor has; a phrase alone with its anchor
    # and found in one document only is unique.
    rivals = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("phrases")).where("phrases > 1")
    rivals, _ = bounded_broadcast(saved(rivals), F.lit(16))
    firsts = saved(firsts.join(rivals, "anchor", "left").where("phrases > 1 or docs > 1"))

    # First occurrences of phrases that share their anchor with others.
    rivals = firsts.where("phrases > 1")
    frequent = F.col("phrases") > FREQUENT

    def chosen(phrases: DataFrame) -> DataFrame:
        """Texts with those of the phrases that they are the first to hold."""
        wanted = phrases.groupBy(F.col("first").alias("id")).agg(F.collect_list("phrase").alias("wanted"))
        wanted, _ = bounded_broadcast(wanted, 8 * F.size("wanted") + 16)
        return texts.join(wanted, "id").select("id", "text", "wanted")

    shards = max(1, -(-rivals.where(~frequent).count() // SHARD_PHRASES))

    def found(part: pa.RecordBatch) -> Iterator[tuple]:
        """Id, words, anchor, phrase, first word and number of windows of each
        wanted phrase."""
        for id_, wanted, (words, anchor, whole, first, count) in zip(
                part.column(0).to_pylist(), part.column(2).to_pylist(), _phrases(part.column(1), window)):
            once = np.sort(np.unique(whole, return_index=True)[1])
            for k in once[np.isin(whole[once], np.array(wanted, np.int64))].tolist():
                yield id_, words, int(anchor[k]), int(whole[k]), int(first[k]), int(count[k])

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 1):
            rows = [(anchor % shards, phrase, id_, first, words[first:first + count + window - 1].tobytes())
                    for id_, words, anchor, phrase, first, count in found(part)]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (
                pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["shard", "phrase", "id", "begin", "words"])

    def fetch_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 1):
            rows = [(anchor, int(key), phrase, id_, first + piece, 1 << piece)
                    for id_, words, anchor, phrase, first, count in found(part)
                    for piece, key in enumerate(shingles.window_hashes(
                        words[first:first + count + window - 1], window).view(np.int64))]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns],
                                             ["anchor", "window", "phrase", "id", "begin", "mask"])

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        # Places in the corpus as plain numbers: documents in the order of
        # their ids, each with room for its words.
        shard = shard.sort_values(["id", "begin"], ignore_index=True)
        runs = [np.frombuffer(w, np.uint64) for w in shard["words"]]
        begin = shard["begin"].to_numpy()
        room = begin + [len(r) for r in runs]
        number = np.concatenate([[0], np.cumsum(np.diff(shard["id"].to_numpy()) != 0)])
        size = np.zeros(number[-1] + 1, np.int64)
        np.maximum.at(size, number, room)
        places = (np.cumsum(size) - size)[number] + begin
        earliest = earliest_matches(runs, places, window)
        masks = [int(sum(1 << j for j in np.flatnonzero(e < p + np.arange(len(e))).tolist()))
                 for e, p in zip(earliest, places)]
        return pd.DataFrame({"id": shard["id"], "phrase": shard["phrase"], "mask": masks})

    searched = (chosen(rivals.where(~frequent))
                .mapInArrow(fetch, "shard long, phrase long, id long, begin long, words binary")
                .groupBy("shard").applyInPandas(compare, "id long, phrase long, mask long").where("mask <> 0"))

    if not rivals.where(frequent).isEmpty():
        windows = saved(chosen(rivals.where(frequent)).mapInArrow(
            fetch_windows, "anchor long, window long, phrase long, id long, begin long, mask long"))
        earliest = saved(windows.groupBy("anchor", "window").agg(
            F.min(F.struct("id", "begin")).alias("earliest"), F.count(F.lit(1)).alias("places"))
            .where("places > 1").select("anchor", "window", "earliest"))
        earliest, small = bounded_broadcast(earliest, F.lit(48))
        keys = ["anchor", "window"]
        if not small:  # a window's occurrences are spread over several tasks
            windows = windows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
            earliest = earliest.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
            keys.append("part")
        later = windows.join(earliest, keys).where(F.struct("id", "begin") > F.col("earliest"))
        searched = searched.union(later.groupBy("id", "phrase").agg(F.bit_or("mask").alias("mask")))

    copied, _ = bounded_broadcast(firsts.where("docs > 1").select("phrase", "first"), F.lit(16))
    repeats = occurrences.join(copied, "phrase").where("id > first").select(
        "id", "phrase", F.lit(ALL).cast("long").alias("mask"))
    own = occurrences.where("again").select("id").distinct().select("id", F.lit(0).cast("long"), F.lit(0).cast("long"))
    marks = saved(repeats.union(searched).union(own).groupBy("id").agg(F.collect_list(F.struct("phrase", "mask")).alias("marks")))
    marks, _ = bounded_broadcast(marks, 16 * F.size("marks") + 16)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 1):
            kept, counts, removed = [], [], []
            texts, marks_of = part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist()
            marked = pa.array([t if m else None for t, m in zip(texts, marks_of)], pa.binary())
            for text, marks, (_, _, whole, first, count) in zip(texts, marks_of, _phrases(marked, window)):
                words = (text or b"").split()  # of bytes: at ASCII white space only
                counts.append(len(words))
                removed.append(0)
                if marks:
                    masks = {}
                    for m in marks:  # a phrase may have been compared window by window
                        masks[m["phrase"]] = masks.get(m["phrase"], 0) | m["mask"]
                    gone = _covered(len(words), masks, whole, first, count, window)
                    removed[-1] = int(gone.sum())
                    words = [words[i] for i in np.flatnonzero(~gone).tolist()]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept_text"])

    return texts.join(marks, "id", "left").select("id", "text", "marks").mapInArrow(
        remove, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)


def _covered(size: int, marks: dict[int, int], whole: np.ndarray, first: np.ndarray, count: np.ndarray,
             window: int) -> np.ndarray:
    """Which of a text's words lie in a window that occurs earlier.  A phrase
    that the text repeats occurs earlier in the text itself."""
    edges = np.zeros(size + 1, np.int64)
    again = np.ones(len(whole), bool)
    again[np.unique(whole, return_index=True)[1]] = False
    masks = [ALL if a else marks.get(w, 0) for a, w in zip(again.tolist(), whole.tolist())]
    for k in [k for k, mask in enumerate(masks) if mask]:
        begins = first[k] + np.array([j for j in range(count[k]) if masks[k] >> j & 1], np.int64)
        np.add.at(edges, begins, 1)
        np.add.at(edges, begins + window, -1)
    return np.cumsum(edges)[:-1] > 0
