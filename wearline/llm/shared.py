"""Helpers shared by the corpus operators: size-checked broadcasts, sums of arrays and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.session import materialize

BROADCAST_ROWS = 2_000_000
CONTRACTED_LINKS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` (a few narrow columns) for broadcast when it has at most ``max_rows`` rows.

    Beyond that it is returned as it is and joins shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


#: Columns of tables that hold 64-bit integer arrays by number.
ARRAYS = "block int, counts binary"


def packed_arrays(arrays: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``arrays`` as rows of a table of ``ARRAYS``, a few at a time."""
    blocks = list(arrays)
    for k in range(0, len(blocks), 64):
        some = blocks[k: k + 64]
        yield pa.record_batch({"block": pa.array(some, pa.int32()), "counts": pa.array([arrays[b].tobytes() for b in some], pa.binary())})


def sum_arrays(parts: DataFrame) -> DataFrame:
    """One row for each block of ``parts`` (``ARRAYS``) with the sum of its arrays, added up as they stream in."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(counts, np.int64)
        yield from packed_arrays(total)

    return parts.repartition("block").mapInArrow(add, ARRAYS)


def _contracted(links: DataFrame) -> DataFrame:
    """Links (a, b) as distinct (node, up): within parts of the table, each node hangs on the smallest it reaches."""

    def hang(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
        nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
        a, b = ends[: len(a)], ends[len(a):]
        root = np.arange(len(nodes))
        while True:
            low, before = np.minimum(root[a], root[b]), root.copy()
            for end in (root[a], root[b], a, b):
                np.minimum.at(root, end, low)
            root = root[root]
            if (root == before).all():
                break
        moved = root != np.arange(len(nodes))
        return pd.DataFrame({"node": nodes[moved], "up": nodes[root[moved]]})

    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= CONTRACTED_LINKS:
                yield hang(*pd.concat(held).to_numpy().T)
                held, size = [], 0
        if held:
            yield hang(*pd.concat(held).to_numpy().T)

    return links.where("a <> b").select("a", "b").mapInPandas(contract, "node long, up long").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Parts of the table are solved by themselves first. Then two steps alternate until every node hangs
    on the smallest one of its component: every larger neighbour of a node is hung on the node's
    smallest neighbour, then every node's smaller neighbours are. The number of rounds grows with the
    logarithm of the graph's size. Each round is a written table, so a lost executor costs one round.
    No links: no rows. Self-links and repeated links change nothing.
    """
    hung = materialize(_contracted(links), "component-links")
    while True:
        ends = hung.select("node", F.lit(1).alias("ups"), F.lit(0).alias("is_up")).union(hung.select("up", F.lit(0), F.lit(1)))
        ends = ends.groupBy("node").agg(F.sum("ups").alias("ups"), F.max("is_up").alias("is_up"))
        if ends.where("ups > 1 or ups = 1 and is_up = 1").isEmpty():
            break
        both = hung.union(hung.select("up", "node"))
        lowest = both.groupBy("node").agg(F.min("up").alias("low")).select("node", F.least("node", "low").alias("low"))
        wide = (both.join(lowest, "node").where("up > node")
                .select(F.col("up").alias("node"), F.col("low").alias("up")).distinct())
        wide = materialize(wide, "component-links")
        lowest = wide.groupBy("node").agg(F.min("up").alias("low"))
        moved = wide.join(lowest, "node")
        hung = moved.where("up <> low").select(F.col("up").alias("node"), F.col("low").alias("up")).union(
            lowest.select("node", F.col("low").alias("up"))).distinct()
        hung = materialize(hung, "component-links")
    roots = hung.select(F.col("up").alias("node")).distinct()
    return hung.select("node", F.col("up").alias("component")).union(roots.select("node", F.col("node").alias("component")))
