"""Approximate nearest neighbours by inner product.

The vectors are dealt to shards of bounded size.  Each shard is a hierarchical
navigable small-world graph: a table of nodes with flat arrays of neighbour
numbers.  Every query walks every shard's graph and the shards' best are
merged.

An extra component gives all stored vectors of a shard one length, so that the
largest inner product with a query is also its smallest distance, which the
graph needs.  Vectors are dealt to shards by their length, within a factor of two:
beside a far longer one, the others would all seem alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors, or queries, that one task works on at once, about.
SHARD_ROWS = 8192
QUERY_ROWS = 8192
#: Neighbours of a node on the lowest layer; upper layers have half as many.
LINKS = 32
#: Nearest nodes from which a node's neighbours are chosen.
POOL = 64
#: Best nodes that a walk remembers on the lowest layer and above it.
BEAM, UPPER_BEAM = 128, 12
#: Nodes that a walk looks at in one step, and queries that walk together.
STEP, TOGETHER = 4, 256


def _usable(vector: Column) -> Column:
    """Neither null nor zero, all components finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def _of_one_length(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` over the greatest length, with a component that makes each 1 long."""
    lengths = np.linalg.norm(vectors, axis=1)
    scaled = vectors / lengths.max()
    rest = np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0)
    return np.hstack([scaled, np.sqrt(rest)[:, None]]).astype(np.float32)


def _layer_links(points: np.ndarray, members: np.ndarray, links: int) -> np.ndarray:
    """Neighbours (-1 where there are fewer) of each of ``members``: of its
    nearest, those that are nearer to it than to a neighbour already chosen,
    then nodes that have chosen it."""
    own, table = points[members], np.full((len(members), links), -1, np.int32)
    pool, edges = min(POOL, len(members) - 1), []
    if pool < 1:
        return table
    for start in range(0, len(members), TOGETHER):
        near = own[start:start + TOGETHER] @ own.T
        rows = np.arange(len(near))
        near[rows, start + rows] = -np.inf
        found = np.argpartition(near, -pool, axis=1)[:, -pool:]
        found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable"), 1)
        closeness = np.take_along_axis(near, found, 1)
        between = own[found] @ own[found].transpose(0, 2, 1)
        chosen = np.zeros(found.shape, bool)
        for k in range(pool):
            hidden = (chosen[:, :k] & (between[:, k, :k] > closeness[:, k, None])).any(axis=1)
            chosen[:, k] = ~hidden & (chosen[:, :k].sum(axis=1) < links // 2)
        line, column = np.nonzero(chosen)
        edges.append(np.stack([start + line, found[line, column]]))
    source, target = np.concatenate(edges, axis=1)
    # Own choices first, then the reverse links, as far as there is room.
    ends = np.concatenate([np.stack([source, target]), np.stack([target, source])], axis=1)
    _, first = np.unique(ends[0].astype(np.int64) * len(members) + ends[1], return_index=True)
    ends = ends[:, np.sort(first)]
    ends = ends[:, np.argsort(ends[0], kind="stable")]
    place = np.arange(ends.shape[1]) - np.searchsorted(ends[0], ends[0])
    fits = place < links
    table[ends[0][fits], place[fits]] = members[ends[1][fits]]
    return table


def build_shard(ids: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
    """The graph of one shard: ``node``, ``ids`` (all rows with this vector),
    ``vector``, and ``neighbours``, the lowest layer's first and then those of
    each layer above that the node reaches."""
    vectors, place = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, place.ravel()))
    groups = np.split(ids[order], np.cumsum(np.bincount(place.ravel()))[:-1])
    points = _of_one_length(vectors)
    height = np.random.default_rng(len(ids)).exponential(1 / np.log(LINKS / 2), len(vectors)).astype(int)
    neighbours = list(_layer_links(points, np.arange(len(points)), LINKS))
    for layer in range(1, height.max() + 1):
        members = np.flatnonzero(height >= layer)
        for node, row in zip(members, _layer_links(points, members, LINKS // 2)):
            neighbours[node] = np.concatenate([neighbours[node], row])
    return pd.DataFrame({"node": np.arange(len(vectors), dtype=np.int32), "ids": groups,
                         "vector": list(vectors), "neighbours": neighbours})


def _walk(points: np.ndarray, table: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int) -> np.ndarray:
    """The best ``beam`` nodes that each query reaches over ``table`` from its
    ``starts`` (-1 where there are fewer)."""
    lines = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)
    marks = np.zeros(seen.shape, np.int32)

    def score(nodes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Scores of the nodes that a query meets for the first time."""
        rows = lines[:len(nodes)] * 0 + at[:, None]
        columns = np.arange(nodes.shape[1], dtype=np.int32)[None]
        marks[rows, nodes] = columns
        new = (nodes >= 0) & ~seen[rows, nodes] & (marks[rows, nodes] == columns)
        seen[rows, nodes] = True
        return np.where(new, np.einsum("qnd,qd->qn", points[nodes], queries[at]), -np.inf)

    everyone = np.arange(len(queries))
    best, closeness = np.full((2, len(queries), beam), -1, np.int64)
    closeness = np.full(best.shape, -np.inf, np.float32)
    width = min(beam, starts.shape[1])
    best[:, :width], closeness[:, :width] = starts[:, :width], score(starts[:, :width], everyone)
    done = np.isneginf(closeness)
    while len(at := np.flatnonzero(~done.all(axis=1))):
        waiting = np.where(done[at], -np.inf, closeness[at])
        step = min(STEP, beam)
        picks = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
        real = ~np.isneginf(np.take_along_axis(waiting, picks, 1))
        done[at[:, None], picks] = True
        nodes = np.where(real[:, :, None], table[best[at[:, None], picks]], -1).reshape(len(at), -1)
        scores = np.concatenate([closeness[at], score(nodes, at)], axis=1)
        top = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
        closeness[at] = np.take_along_axis(scores, top, 1)
        best[at] = np.take_along_axis(np.concatenate([best[at], nodes], axis=1), top, 1)
        done[at] = np.take_along_axis(np.concatenate([done[at], np.zeros(nodes.shape, bool)], axis=1), top, 1)
        done[at] |= np.isneginf(closeness[at])
    return np.where(np.isneginf(closeness), -1, best)


def search_shard(index: pd.DataFrame, query_ids: np.ndarray, queries: np.ndarray, count: int) -> pd.DataFrame:
    """``query_id``, ``vec_id``, ``score`` of the ``count`` best rows that each
    query finds in one shard; never the query's own row."""
    index = index.sort_values("node")
    vectors, groups = np.stack(index["vector"]).astype(float), index["ids"].to_numpy()
    points = _of_one_length(vectors)
    reach = np.array([(len(x) - LINKS) // (LINKS // 2) for x in index["neighbours"]])
    tables = []
    for layer in range(reach.max() + 1):
        links, at = (LINKS, 0) if not layer else (LINKS // 2, LINKS + (layer - 1) * (LINKS // 2))
        table = np.full((len(vectors), links), -1, np.int64)
        for node in np.flatnonzero(reach >= layer):
            table[node] = index["neighbours"].iat[node][at:at + links]
        tables.append(table)
    summit, found = np.flatnonzero(reach == reach.max())[None, :UPPER_BEAM], []
    for start in range(0, len(queries), TOGETHER):
        exact = queries[start:start + TOGETHER]
        walkers = exact / np.linalg.norm(exact, axis=1)[:, None]
        walkers = np.hstack([walkers, np.zeros((len(exact), 1))]).astype(np.float32)
        nodes = np.repeat(summit, len(exact), axis=0)
        for layer in range(reach.max(), -1, -1):
            nodes = _walk(points, tables[layer], walkers, nodes, UPPER_BEAM if layer else max(BEAM, 2 * count))
        scores = np.einsum("qnd,qd->qn", vectors[nodes], exact)
        scores[nodes < 0] = -np.inf
        for line, own in enumerate(query_ids[start:start + TOGETHER]):
            order, rows = np.argsort(-scores[line], kind="stable"), []
            for node, score in zip(nodes[line][order], scores[line][order]):
                if node < 0 or len(rows) >= count and score < rows[-1][2]:
                    break
                rows += [(own, i, score) for i in groups[node][:count + 1] if i != own]
            found += sorted(rows, key=lambda x: (-x[2], x[1]))[:count]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, count: int, id_col: str = "vec_id",
            vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of the ``count`` rows with
    the largest inner product that each query finds among all other rows.

    ``is_query`` picks the queries by their ``id_col``.  Scores are computed in
    double precision on the original vectors; ties go to the smaller id.
    Vectors that are null, zero, or hold a null or non-finite component take
    no part, nor do those of another length than most.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          is_query.alias("is_query")).where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries"))
    most = lengths.orderBy(F.desc("rows"), "length").first()
    queries, length = (most.queries, most.length) if most else (0, 0)
    rows = rows.where(F.size("vector") == length)
    # Shards for each power of two that a length is nearest to; there are few.
    power = F.rint(F.log2(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)) / 2)
    rows = rows.withColumn("power", power)
    pieces = {r.power: -(-r["count"] // shard_rows) for r in rows.groupBy("power").count().orderBy("power").collect()}
    first = dict(zip(pieces, np.cumsum([0, *pieces.values()]).tolist()))
    shards, blocks = max(1, sum(pieces.values())), max(1, -(-queries // QUERY_ROWS))

    deal = lambda pieces: F.pmod(F.xxhash64("vec_id"), pieces).cast("int")
    of_power = lambda numbers: F.create_map(*[F.lit(x) for item in numbers.items() for x in item])[F.col("power")]
    shard = (of_power(first) + deal(of_power(pieces))).cast("int") if pieces else F.lit(0)
    every = lambda pieces: F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        built = build_shard(group["vec_id"].to_numpy(), np.stack(group["vector"]))
        return built.assign(shard=group["shard"].iat[0])

    def search(walkers: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if not len(walkers) or not len(index):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_shard(index, walkers["vec_id"].to_numpy(), np.stack(walkers["vector"]), count)

    index = rows.select("vec_id", "vector", shard.alias("shard")).groupBy("shard").applyInPandas(
        build, "shard int, node int, ids array<long>, vector array<double>, neighbours array<int>")
    walkers = rows.where("is_query").select("vec_id", "vector", deal(F.lit(blocks)).alias("block"),
                                            every(shards).alias("shard"))
    found = walkers.groupBy("shard", "block").cogroup(
        index.select("*", every(blocks).alias("block")).groupBy("shard", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
