"""Collocations: phrases that occur more often than their parts suggest.

Texts are indexed shard by shard, where they are read.  A shard's index holds
the Burrows-Wheeler transform of its words and that of the same words backwards
(:mod:`fundcheck.llm.fm_index`).  A phrase is an interval in both; the symbols
before the interval's rows are the words that precede the phrase, so grouping
them gives all phrases that are one word longer, with their counts and their
intervals.  The words on either side also show whether a phrase only ever occurs
inside a longer one.  Counts of all shards are then summed.

A phrase is frequent only if every shorter phrase in it is.  Words are therefore
counted first, then pairs of frequent words, then three words whose pairs are
frequent.  Phrases of all lengths are counted last: pairs in texts cut where a pair
is too rare, longer ones in texts cut where three words in a row are.  Pairs and threes are only counted to tell
which are rare, so a 32-bit number stands for each, and what is frequent reaches
the shards as a bitmap of fixed size: where these err, they let a rare phrase
through, which the last count then rejects.

A phrase that starts or ends with a word that occurs ``c`` times scores at most
``1000 * n / c``, where its language has ``n`` words: the part without that word
occurs at least as often as the phrase.  Once a language's list is full, its last
score thus tells which words are too common to start or end a listed phrase.
The last count therefore begins with phrases between rarer words, and takes in
more common ones only for languages whose list could still change.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from hashlib import blake2b
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcheck.llm.batches import text_slices
from fundcheck.llm.fm_index import FMIndex
from fundcheck.llm.shingles import find_words, mixed
from fundcheck.llm.tables import saved

#: Most words in a phrase, fewest occurrences, and phrases listed for a language.
MOST_WORDS = 5
LEAST_COUNT = 100
LISTED = 2000

#: Occurrences of the words that listed phrases are first sought between, for each
#: phrase to list and each time it has to occur; and how they grow if that is too few.
FIRST_ENDS = 32
MORE_ENDS = 8

#: Characters that part pieces, which no phrase crosses; blanks part words.
PIECE_ENDS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"

#: The language of texts that have none.
UNKNOWN = "und"

#: Bytes of text in a shard.
SHARD_BYTES = 4 << 20

#: Bits in a bitmap of frequent phrases (8 MB).
BITMAP_BITS = 1 << 26
BUCKET_BITS = 1 << 15  # what one bitmap aggregate holds

#: Limits that no word id reaches: several words, or none, stand beside a phrase.
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def bitmap(numbers: DataFrame) -> np.ndarray:
    """The bits of the one column of ``numbers``, modulo BITMAP_BITS."""
    bit = numbers.toDF("number").select((F.col("number").bitwiseAND(BITMAP_BITS - 1)).alias("bit"))
    parts = bit.groupBy(F.expr(f"bit div {BUCKET_BITS}").alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("bit") % BUCKET_BITS).alias("bits"))
    out = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part in parts.toLocalIterator():
        out[part.bucket * BUCKET_BITS // 8:][:len(part.bits)] = np.frombuffer(part.bits, np.uint8)
    return out


def in_bitmap(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    place = numbers & (BITMAP_BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def phrase_numbers(words: Sequence[np.ndarray]) -> np.ndarray:
    """A 32-bit number for each phrase, from the ids of its first words, of its
    second ones and so on."""
    number = words[0]
    for place, word in enumerate(words[1:], 1):
        number = number ^ (word >> 9 * place)
    return number.astype(np.int32)


def extended_phrases(text: np.ndarray, longest: int, sides: bool = True) -> Iterator[tuple[np.ndarray, ...]]:
    """Phrases of 2 to ``longest`` symbols in ``text``, length by length: their
    symbols, their counts, and the symbol that precedes and that follows all
    occurrences of each, 0 if there is no such symbol.  Zeros in ``text`` part
    pieces and stand at both ends.  Without ``sides``, those symbols are not
    looked for."""
    ahead = FMIndex(text, longest)
    before, most = text[ahead.suffixes - 1], int(text.max())
    back = FMIndex(text[::-1], longest) if sides else None
    after = text[::-1][back.suffixes - 1] if back else None
    phrases = np.arange(1, most + 1)[:, None]
    low, high = ahead.firsts[1:-1], ahead.firsts[2:]
    back_low = low
    for length in range(1, longest + 1):
        count = high - low
        owner = np.repeat(np.arange(len(low)), count)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        keys, counts = np.unique(owner * (most + 1) + before[low[owner] + within], return_counts=True)
        group, symbol = np.divmod(keys, most + 1)
        first = np.searchsorted(group, np.arange(len(low)))
        if length > 1:
            only = np.diff(np.append(first, len(group))) == 1
            left, right = np.where(only, symbol[first], 0), np.zeros(len(low), np.int64)
            if back and length < longest and len(low):
                beside, starts = after[back_low[owner] + within], np.cumsum(count) - count
                right = np.minimum.reduceat(beside, starts)
                right[right != np.maximum.reduceat(beside, starts)] = 0
            yield phrases, count, left, right
        if length == longest:
            return
        # In the backward index, longer phrases lie in the order of their new word.
        smaller = np.cumsum(counts) - counts
        back_low = back_low[group] + smaller - smaller[first][group]
        real = symbol > 0
        group, symbol, back_low, counts = group[real], symbol[real], back_low[real], counts[real]
        if not len(group):
            return
        phrases = np.concatenate([symbol[:, None], phrases[group]], axis=1)
        if sides or length + 1 < longest:
            low, high = ahead.extend(symbol, low[group], high[group])
        else:
            yield phrases, counts, None, None
            return


class Shard:
    """The words of a batch of texts as numbers that their languages share no
    part of, and where a piece begins."""

    def __init__(self, part: pa.RecordBatch):
        langs = part.column(0).dictionary_encode()
        own = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little")
                        for x in langs.dictionary.to_pylist()], np.uint64)
        self.words = find_words(part.column(1), True, BLANKS + PIECE_ENDS)
        self.text = np.repeat(np.arange(part.num_rows), np.diff(self.words.places))
        self.ids = mixed(self.words.hashes ^ own[np.asarray(langs.indices)][self.text]).view(np.int64)
        ends = np.zeros(256, bool)
        ends[list(PIECE_ENDS)] = True
        piece = np.searchsorted(np.flatnonzero(ends[self.words.data]), self.words.starts) + self.text
        self.begins = np.concatenate([[True], piece[1:] != piece[:-1]]) if len(piece) else np.zeros(0, bool)

    def joined(self, frequent: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The text as symbols from 1, and the word of each symbol.  ``frequent``
        are the bitmaps of words, and of pairs and threes if they are known.

        Stretches of frequent pairs are left, or of frequent threes if those are
        known, parted by 0.  Words that two stretches share are there twice, so
        each phrase of that length or more is there as often as in the text."""
        def held(length: int) -> np.ndarray:
            ends = len(self.ids) - length + 1
            numbers = phrase_numbers([self.ids[i:i + ends] for i in range(length)])
            return np.append(np.zeros(length - 1, bool), in_bitmap(frequent[length - 1], numbers))

        if len(self.ids) < len(frequent):
            return np.zeros(1, np.int64), self.ids[:0]
        often = held(1)
        near = often & np.append(False, often[:-1]) & ~self.begins
        if len(frequent) > 1:
            near &= held(2)
        linked = near & np.append(False, near[:-1])
        if len(frequent) > 2:
            linked &= held(3)
            near = linked | np.append(linked[1:], False)
        second = np.flatnonzero(near)
        parted = ~linked[second]
        after = np.cumsum(np.where(parted, 3, 1))
        word = np.full(int(after[-1]) + 1 if len(after) else 1, -1)
        word[after - 1] = second
        word[after[parted] - 2] = second[parted] - 1
        ids, symbols = np.unique(self.ids[word[word >= 0]], return_inverse=True)
        text = np.zeros(len(word), np.int64)
        text[word >= 0] = symbols + 1
        return text, ids


def _columns(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names.split())


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``id`` and ``n`` of all words."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1, SHARD_BYTES):
            shard = Shard(part)
            ids, first, n = np.unique(shard.ids, return_index=True, return_counts=True)
            data, at = shard.words.data.tobytes(), shard.words
            words = [data[a:b] for a, b in zip(at.starts[first].tolist(), at.stops[first].tolist())]
            yield _columns("lang word id n", part.column(0).take(pa.array(shard.text[first])),
                           pa.array(words, pa.binary()).cast(pa.string()), ids, n)

    return texts.mapInArrow(count, "lang string, word string, id long, n long").groupBy("lang", "word").agg(
        F.min("id").alias("id"), F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, frequent: Sequence[Broadcast], least: int) -> Broadcast:
    """The bitmap of phrases that occur ``least`` times or more and are one word
    longer than those of the last bitmap in ``frequent``."""
    length = len(frequent) + 1

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1, SHARD_BYTES):
            text, ids = Shard(part).joined([f.value for f in frequent])
            for phrases, n, *_ in extended_phrases(text, length, sides=False) if len(ids) else ():
                if phrases.shape[1] == length:
                    yield _columns("number n", phrase_numbers(ids[phrases - 1].T), n)

    counts = texts.mapInArrow(count, "number int, n long").groupBy("number").agg(F.sum("n").alias("n"))
    return texts.sparkSession.sparkContext.broadcast(bitmap(counts.where(F.col("n") >= least).select("number")))


def count_phrases(texts: DataFrame, frequent: Sequence[Broadcast], ends: Broadcast, longest: int) -> DataFrame:
    """``words`` (ids) and ``n`` of phrases whose pairs and threes are all
    frequent and that start or end with a word of the bitmap ``ends``, and
    whether one word precedes, or follows, all occurrences (``inside``)."""
    def pairs(shard: Shard) -> Iterator[tuple[np.ndarray, ...]]:
        text, ids = shard.joined([f.value for f in frequent[:2]])
        for phrases, *rest in islice(extended_phrases(text, min(3, longest)), 1) if len(ids) else ():
            yield phrases, ids, *rest

    def longer(shard: Shard) -> Iterator[tuple[np.ndarray, ...]]:
        text, ids = shard.joined([f.value for f in frequent])
        for phrases, *rest in islice(extended_phrases(text, longest), 1, None) if len(ids) else ():
            yield phrases, ids, *rest

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1, SHARD_BYTES):
            shard = Shard(part)
            for phrases, ids, n, *beside in chain(pairs(shard), longer(shard)):
                sides, sought = [], in_bitmap(ends.value, ids)[phrases[:, [0, -1]] - 1].any(axis=1)
                phrases, n = phrases[sought], n[sought]
                for symbols in (side[sought] for side in beside):
                    one = ids[np.maximum(symbols, 1) - 1]
                    sides += [np.where(symbols > 0, one, LOWEST), np.where(symbols > 0, one, HIGHEST)]
                offsets = np.arange(len(phrases) + 1, dtype=np.int32) * phrases.shape[1]
                words = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[phrases - 1].ravel()))
                yield _columns("words n left_low left_high right_low right_high", words, n, *sides)

    found = texts.mapInArrow(count, "words array<long>, n long, left_low long, left_high long, "
                                    "right_low long, right_high long")
    one = lambda side: F.min(f"{side}_low") == F.max(f"{side}_high")
    return found.groupBy("words").agg(F.sum("n").alias("n"), (one("left") | one("right")).alias("inside")).withColumn(
        "inside", F.col("inside") & (F.size("words") < longest))


def rare_words(often: DataFrame, occurrences: int) -> DataFrame:
    """For each ``lang``, a count (``rare``) such that the words up to it occur about
    ``occurrences`` times together, or all words do if that is less."""
    levels = often.groupBy("lang", F.floor(4 * F.log2("n")).alias("level")).agg(
        F.sum("n").alias("n"), F.max("n").alias("most"))
    rarer = F.sum("n").over(Window.partitionBy("lang").orderBy("level")) - F.col("n")
    return levels.withColumn("rarer", rarer).where(F.col("rarer") < occurrences).groupBy("lang").agg(
        F.max("most").alias("rare"))


def strongest(found: DataFrame, often: DataFrame, ends: DataFrame, listed: int) -> DataFrame:
    """The phrases of ``found`` between two words of ``ends`` that can be among the
    ``listed`` strongest of their language, with their scores."""
    parts = found.select("words", "n").union(often.select(F.array("id"), "n"))
    cuts = (found.where("not inside").withColumnRenamed("n", "a")
            .join(ends.select(F.col("id").alias("leading"), "lang", "total"), F.get("words", F.lit(0)) == F.col("leading"))
            .join(ends.select(F.col("id").alias("trailing")), F.element_at("words", -1) == F.col("trailing"))
            .select("lang", "words", "a", "total", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")))
    cuts = cuts.select("*", F.expr("slice(words, 1, cut) as first"), F.expr("slice(words, cut + 1, size(words)) as rest"))
    scored = cuts.join(parts.toDF("first", "l"), "first").join(parts.toDF("rest", "r"), "rest")
    exact = "1000 * cast(a as decimal(19, 0)) * cast(total as decimal(19, 0))"
    scored = scored.withColumn("score", F.expr(f"{exact} div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
    lowest = scored.groupBy("lang", "words", "a", F.col("total").alias("n")).agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("cut")).select("lang", "words", "a", "n", "cut.*")
    rank = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    return lowest.withColumn("rank", rank).where(F.col("rank") <= listed)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = MOST_WORDS,
                 least: int = LEAST_COUNT, listed: int = LISTED) -> DataFrame:
    """The ``listed`` strongest phrases of each language: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Phrases have 2 to ``longest`` words, A-Z in either case alike, lie in one
    piece of text and occur ``a`` times, ``least`` or more.  Cut in two parts
    that occur ``l`` and ``r`` times among the language's ``n`` words, a phrase
    scores ``1000 * a * n / (l * r)``, rounded down; its lowest-scoring cut
    counts, the earliest of several.  Phrases that only occur inside a longer
    one are left out.  Null texts are empty, null languages are ``und``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    words = saved(count_words(texts))
    often = words.where(F.col("n") >= least)
    frequent = [spark.sparkContext.broadcast(bitmap(often.select("id")))]
    while len(frequent) < min(3, longest):
        frequent.append(frequent_phrases(texts, frequent, least))

    best, occurrences = [], FIRST_ENDS * listed * least
    sought = words.groupBy("lang").agg(F.sum("n").alias("total"), F.max("n").alias("most"), F.lit(None).cast("long").alias("enough"))
    while True:
        limits = saved(sought.join(rare_words(often, occurrences), "lang").select(
            "lang", "total", "most", F.least("enough", "rare").alias("limit")))
        ends = often.join(limits, "lang").where(F.col("n") <= F.col("limit")).select("id", "lang", "total")
        allowed = spark.sparkContext.broadcast(bitmap(ends.select("id")))
        found = saved(count_phrases(texts, frequent, allowed, longest).where(F.col("n") >= least))
        best.append(saved(strongest(found, often, ends, listed)))
        # More common words than `enough` can't start or end a phrase as strong as the last one listed.
        last = best[-1].groupBy("lang").agg(F.count(F.lit(1)).alias("phrases"), F.min("score").alias("score"))
        sought = limits.join(last, "lang", "left").withColumn(
            "enough", F.when(F.col("phrases") >= listed, F.expr("1000 * total div nullif(score, 0)"))).where(
            (F.col("limit") < F.col("most")) & (F.col("enough").isNull() | (F.col("enough") > F.col("limit"))))
        if sought.isEmpty():
            break
        best[-1] = best[-1].join(sought, "lang", "left_anti")
        occurrences *= MORE_ENDS

    # Only phrases that can be listed are spelt out.
    spelt = reduce(DataFrame.union, best).select("*", F.posexplode("words").alias("place", "id")).join(
        often.select("id", "word"), "id").groupBy("lang", "words", "a", "l", "r", "n", "score").agg(F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return spelt.withColumn("rank", rank.cast("long")).where(F.col("rank") <= listed).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
