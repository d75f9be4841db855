"""Near copies: documents whose sets of word runs overlap by a given share.

The join is exact.  Two sets with a Jaccard similarity of t or more share one
of the first ``n - ceil(t * n) + 1`` elements of each, whatever order the
elements have, as long as it is the same for all sets.  So sets meet in tiles,
one for each such element, where they are sorted by size: a set only has to be
compared with those of its size band.  Elements that many documents hold come
last in the order, which keeps the tiles small.

A pair that meets goes through ever dearer tests: sizes, then bitmap
signatures, whose differing bits bound the overlap from above, then the
intersection of the sorted sets themselves.

Members of large groups of near copies would meet in all pairs.  A first pass
therefore compares each set only with a few others of the tile, and the second
pass only compares sets that the links so far do not connect.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcheck.llm.batches import text_slices
from fundcheck.llm.components import connected_components
from fundcheck.llm.shingles import SLICE_BYTES, distinct, mixed, shingle_sets
from fundcheck.llm.tables import saved

#: Words in a run, and the share in percent from which documents are linked.
RUN_WORDS = 5
PERCENT = 80

#: Least and most bits of a signature; between them, it has one or two for each
#: element.  Each bit is the parity of the elements that fall on it.
LEAST_BITS, MOST_BITS = 512, 1 << 16

#: Documents in which an element is common, and how many common elements the
#: order knows at most.  Both only affect speed.
COMMON = 16
MOST_COMMON = 500_000

#: Elements that a task counts at once.
COUNTED_AT_ONCE = 1 << 21

#: Sets from which a tile is large: its largest group is then only compared with
#: the other groups, one of their sets at a time.
LARGE_TILE = 512

#: How far back in a tile the first pass looks for a set that may be similar.
FIRST_PASS_STEPS = 16

#: In the first pass, a set is also compared with the last one before it whose
#: number has none of these bits, and such sets with the next rarer kind: links
#: then lead through large groups in a few steps.
STOPS = (0xF, 0xFF, 0xFFF, 0xFFFF)

#: Documents up to which their ids are broadcast to fetch their texts.
MOST_BROADCAST = 1_000_000


def _node(elements: np.ndarray) -> int:
    """A number for a set: sets with one number and one size are the same."""
    spread = mixed(elements)
    either = np.array([np.bitwise_xor.reduce(spread)]), np.array([np.add.reduce(spread)])
    return int(mixed(either[0] ^ mixed(either[1])).view(np.int64)[0])


def _signature(elements: np.ndarray) -> bytes:
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << len(elements).bit_length()))
    counts = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def _differing_bits(a: bytes, b: bytes) -> int:
    """Bits that differ after the longer signature, of a larger size band, is
    folded to the length of the other."""
    a, b = sorted((np.frombuffer(x, np.uint64) for x in (a, b)), key=len)
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def _brief(signature: bytes) -> np.ndarray:
    """A signature folded to the least length, as 64-bit numbers."""
    bits = np.frombuffer(signature, np.int64)
    while len(bits) > LEAST_BITS // 64:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def _prefix(elements: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The elements of which a similar set must share one, common ones last."""
    length = len(elements) + 1 + (-percent * len(elements)) // 100
    if len(common):
        place = np.minimum(np.searchsorted(common, elements), len(common) - 1)
        late = common[place] == elements
        elements = np.concatenate([elements[~late], elements[late]])
    return elements[:length]


def _slices(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    return text_slices(batches, column, SLICE_BYTES)


def _table(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names.split())


def common_elements(texts: DataFrame, words: int) -> np.ndarray:
    """The elements that most documents hold, sorted.  Tasks count theirs, some
    millions at a time, and pass on those that they met twice; a count is short by
    one each time at most."""
    def seen_twice(sets: list[np.ndarray]) -> pa.RecordBatch:
        every = np.sort(np.concatenate(sets))
        firsts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else every
        counts = np.diff(np.append(firsts, len(every)))
        return _table("element seen", every[firsts[counts > 1]].view(np.int64), counts[counts > 1])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for part in _slices(batches, 0):
            sets += shingle_sets(part.column(0), words)
            held += sum(map(len, sets[-part.num_rows:]))
            if held >= COUNTED_AT_ONCE:
                yield seen_twice(sets)
                sets, held = [], 0
        if sets:
            yield seen_twice(sets)

    rows = (texts.mapInArrow(count, "element long, seen long").groupBy("element").agg(F.sum("seen").alias("seen"))
            .where(F.col("seen") >= COMMON).orderBy(F.desc("seen"), "element").limit(MOST_COMMON).select("element"))
    return np.sort(rows.toPandas()["element"].to_numpy(np.int64).view(np.uint64))


def _tile_pairs(all_pairs: bool, percent: int):
    """Pairs of nodes that meet in a tile and whose sizes and brief signatures
    allow a link.  Rows come sorted by element, size and node."""
    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, found = None, []

        def sweep(rows: np.ndarray) -> None:
            """Compares the sets of each tile in ``rows``."""
            if all_pairs and rows.shape[1]:
                # Tiles of a single group have nothing left to compare.
                first = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
                sizes = np.diff(np.append(first, rows.shape[1]))
                groups = rows[4]
                mixed_groups = np.minimum.reduceat(groups, first) != np.maximum.reduceat(groups, first)
                for k in np.flatnonzero(mixed_groups & (sizes >= LARGE_TILE)).tolist():
                    sweep_large(rows[:, first[k]:first[k] + sizes[k]])
                rows = rows[:, np.repeat(mixed_groups & (sizes < LARGE_TILE), sizes)]
            element, size, node, before, group, *bits = rows

            def compare(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, bool]:
                """Those of ``b`` that may be similar to their ``a``, and
                whether any pair lies in one size band."""
                near = (element[a] == element[b]) & (100 * size[a] >= percent * size[b])
                in_band = bool(near.any())
                near &= group[a] != group[b]
                return likely(rows, a[near], b[near]), in_band

            place, step, in_band = np.arange(len(node)), 1, True
            if all_pairs:
                while in_band and step < len(node):
                    in_band, step = compare(place[:-step], place[step:])[1], step + 1
                return
            alone = np.ones(len(node), bool)
            while in_band and step < min(len(node), FIRST_PASS_STEPS + 1):
                b = place[step:][alone[step:]]
                linked, in_band = compare(b - step, b)
                alone[linked], step = False, step + 1
            for mask in STOPS:
                stop = np.maximum.accumulate(np.where(node & mask == 0, place, -1))
                b = place[1:][node[1:] & (mask >> 4) == 0]
                b = b[stop[b - 1] >= 0]
                compare(stop[b - 1], b)

        def sweep_large(tile: np.ndarray) -> None:
            size, group = tile[1], tile[4]
            groups, counts = np.unique(group, return_counts=True)
            largest = group == groups[counts.argmax()]
            low = np.searchsorted(size, -(-percent * size // 100))
            high = np.searchsorted(size, 100 * size // percent, "right")
            for a in np.flatnonzero(~largest).tolist():
                b = np.arange(low[a], high[a])
                b = b[(group[b] != group[a]) & (largest[b] | (b > a))]
                likely(tile, np.full(len(b), a), b)

        def likely(rows: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
            """Those of ``b`` whose signature allows a link with their ``a``.  A
            pair that also shares the element before this one is left to that
            element's tile."""
            element, size, node, before, _, *bits = rows
            differing = sum(np.bitwise_count((x[a] ^ x[b]).view(np.uint64)).astype(np.int64) for x in bits)
            sizes = size[a] + size[b]
            most = (sizes - differing) // 2
            near = 100 * most >= percent * (sizes - most)
            a, b = a[near], b[near]
            here = (before[a] != before[b]) | (before[a] == element[a])
            found.append(np.stack([node[a[here]], node[b[here]]], axis=1))
            return b

        def distinct_pairs() -> np.ndarray:
            pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            return pairs[pairs[:, 0] != pairs[:, 1]]

        for batch in batches:
            rows = np.stack([np.asarray(c).astype(np.int64) for c in batch.columns])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            last = np.searchsorted(rows[0], rows[0, -1]) if len(rows[0]) else 0
            sweep(rows[:, :last])
            rest = rows[:, last:]
            if sum(map(len, found)) > 1_000_000:
                found[:] = [distinct_pairs()]
        if rest is not None:
            sweep(rest)
        if found:
            yield _table("a b", *distinct_pairs().T)

    return pairs


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = RUN_WORDS,
                percent: int = PERCENT) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row.

    A document's set holds its distinct runs of ``words`` words, A-Z in either
    case alike; a shorter text is one run, and a null or blank one has an empty
    set, which is linked with nothing.  Documents are linked if they share
    ``percent`` of their runs or more; ``component_id`` is the smallest id that
    links lead to.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    brief = [f"bits_{k}" for k in range(LEAST_BITS // 64)]
    common = spark.sparkContext.broadcast(common_elements(texts.select("text"), words))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 1):
            sets = shingle_sets(part.column(1), words)
            signatures = [_signature(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_node(s) if len(s) else None for s in sets], pa.int64()), pa.array(signatures, pa.binary()),
                 *map(pa.array, np.stack([_brief(s) for s in signatures]).T)],
                ["id", "size", "node", "signature", *brief])

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 0):
            sets = [s for s in shingle_sets(part.column(0), words) if len(s)]
            firsts = [_prefix(s, common.value, percent) for s in sets]
            counts = [len(f) for f in firsts]
            if sets:
                # The element before each; the first is its own.
                before = np.concatenate([np.concatenate([f[:1], f[:-1]]) for f in firsts])
                yield _table("element size node before", np.concatenate(firsts).view(np.int64),
                             np.repeat([len(s) for s in sets], counts), np.repeat([_node(s) for s in sets], counts),
                             before.view(np.int64))

    described = saved(texts.mapInArrow(
        describe, f"id {id_type}, size long, node long, signature binary, {', '.join(f'{b} long' for b in brief)}"))
    nodes = described.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("size", "signature", *brief)])
    tiles = texts.select("text").mapInArrow(spread, "element long, size long, node long, before long")
    in_order = lambda df: df.repartition("element").sortWithinPartitions("element", "size", "node")

    # Only elements that several sets hold are looked at again.
    def shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.stack([np.asarray(c) for c in batch.columns])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            rows = rows[:, np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])]
            last = np.searchsorted(rows[0], rows[0, -1])
            yield from several(rows[:, :last])
            rest = rows[:, last:]
        if rest is not None:
            yield from several(rest)

    def several(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        same = np.concatenate([[False], rows[0, 1:] == rows[0, :-1], [False]])
        kept = rows[:, same[1:] | same[:-1]] if rows.shape[1] else rows
        if kept.shape[1]:
            yield _table("element size node before", *kept)

    tiles = saved(in_order(tiles).mapInArrow(shared, "element long, size long, node long, before long"))

    def links(pairs: DataFrame) -> DataFrame:
        return saved(verified_links(texts, nodes, pairs.distinct(), words, percent))

    tile_pairs = lambda df, every: in_order(df).mapInArrow(_tile_pairs(every, percent), "a long, b long")
    with_bits = lambda df: df.join(nodes.select("node", *brief), "node").select(
        "element", "size", "node", "before", "group", *brief)
    first = links(tile_pairs(with_bits(tiles.withColumn("group", F.col("node"))), False))
    joined = connected_components(first)
    grouped = tiles.join(joined, "node", "left").withColumn("group", F.coalesce("component", "node"))
    second = links(tile_pairs(with_bits(grouped), True))
    if not second.isEmpty():
        joined = connected_components(joined.toDF("a", "b").union(second))

    # Components of sets become components of documents.
    placed = described.join(joined, "node", "left").select(
        "id", "size", F.coalesce("component", "node").alias("group"))
    least = placed.where("group is not null").groupBy("group").agg(F.min("id").alias("least"))
    return placed.join(least, "group", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def verified_links(texts: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar enough."""
    def bound(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, sizes, *signatures = batch.columns
            differing = np.array([_differing_bits(x, y) for x, y in zip(*(s.to_pylist() for s in signatures))], np.int64)
            # A bit differs only if an element does, so the shared elements
            # are at most half of what both sizes leave.
            most = (np.asarray(sizes) - differing) // 2
            kept = pa.array(100 * most >= percent * (np.asarray(sizes) - most))
            yield pa.RecordBatch.from_arrays([a.filter(kept), b.filter(kept)], ["a", "b"])

    side = lambda name: nodes.select(F.col("node").alias(name), F.col("size").alias(f"{name}_size"),
                                     F.col("signature").alias(f"{name}_signature"))
    likely = saved(pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", (F.col("a_size") + F.col("b_size")).alias("sizes"), "a_signature", "b_signature",
    ).mapInArrow(bound, "a long, b long"))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 1):
            found = shingle_sets(part.column(1), words)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([s.tobytes() for s in found], pa.binary())], ["node", "elements"])

    wanted = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "id"), "node")
    if 2 * likely.count() <= MOST_BROADCAST:
        wanted = F.broadcast(wanted)
    elements = saved(texts.join(wanted, "id").select("node", "text").mapInArrow(sets, "node long, elements binary"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 2):
            kept = []
            for x, y in zip(*(part.column(k).to_pylist() for k in (2, 3))):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(x) + len(y)
                shared = both - len(distinct(np.concatenate([x, y])))
                kept.append(100 * shared >= percent * (both - shared))
            kept = pa.array(kept, pa.bool_())
            yield pa.RecordBatch.from_arrays([part.column(0).filter(kept), part.column(1).filter(kept)], ["a", "b"])

    side = lambda name: elements.select(F.col("node").alias(name), F.col("elements").alias(f"{name}_elements"))
    return likely.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "a_elements", "b_elements").mapInArrow(compare, "a long, b long")
