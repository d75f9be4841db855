"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcheck.llm.tables import saved


#: Links that a task contracts at once.
LINKS_AT_ONCE = 500_000


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links as links from each node to the smallest one that they lead to."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place.reshape(2, -1)
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    own = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[own], nodes[root[own]]


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task, some at a time, contracted among themselves."""
    held = np.zeros((2, 0), np.int64)
    for batch in batches:
        held = np.concatenate([held, [np.asarray(c) for c in batch.columns]], axis=1)
        if held.shape[1] >= LINKS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _roots(*held)], ["a", "b"])
            held = held[:, :0]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in _roots(*held)], ["a", "b"])


def _settled(stars: DataFrame) -> bool:
    """Whether each node has one link to a smaller node, which has none."""
    return not (stars.selectExpr("stack(2, a, 1, b, 0) as (node, up)")
                .groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
                .where("ups > 1 or ups = 1 and least = 0").count())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every linked node but
    the smallest ones themselves; ``links`` has two long columns, ``a`` and
    ``b``.

    Links are moved towards smaller nodes, those of larger neighbours and of
    smaller ones in turn, until every node is linked to its component's
    smallest.  The number of rounds grows with the logarithm of the longest
    path, and no round makes more links than there were.
    """
    stars = saved(links.select("a", "b").mapInArrow(_contract, "a long, b long"))
    while not _settled(stars):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        # A node's link to its least neighbour stays; the others move there.
        stars = saved(larger.join(least, "a").select(F.expr("if(b = least, a, b)").alias("a"), F.col("least").alias("b"))
                      .distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
