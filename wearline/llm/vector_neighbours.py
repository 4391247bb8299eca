"""Link vectors of high cosine similarity by counting collisions in one-dimensional projections.

Two close vectors are close in every projection. Vectors are sorted by a first projection and cut into
blocks; blocks whose values lie within a window of each other are compared. A pair collides in a
projection when its values are within the window; pairs with enough collisions are verified. Windows
and the collision count follow from the similarity and the recall wanted for a pair that just has it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.shared import connected_components
from wearline.session import materialize

BLOCK_ROWS = 2048
FIRST, MORE = 8, 16
WIDTH = 2.0


def needed_collisions(projections: int, recall: float) -> int:
    """The highest count that a pair of just enough similarity reaches with probability ``recall``."""
    hit = math.erf(WIDTH / math.sqrt(2))
    total = 0.0
    for count in range(projections, -1, -1):
        total += math.comb(projections, count) * hit**count * (1 - hit) ** (projections - count)
        if total >= recall:
            return count
    return 0


def _directions(dimension: int) -> np.ndarray:
    drawn = np.random.default_rng(dimension).normal(size=(dimension, 1 + FIRST + MORE))
    return drawn / np.linalg.norm(drawn, axis=0)


def _close_pairs(a: np.ndarray, b: np.ndarray, cosine: float, window: float, recall: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of unit vectors that collide often enough and have the cosine."""
    axes = _directions(a.shape[1])[:, 1:]
    left, right = (a @ axes).T.astype(np.float32), (b @ axes).T.astype(np.float32)
    hits = np.zeros((len(a), len(b)), np.int8)
    for x, y in zip(left[:FIRST], right[:FIRST], strict=True):
        hits += np.abs(x[:, None] - y) <= window
    i, j = np.nonzero(hits >= needed_collisions(FIRST, recall))
    count = hits[i, j]
    for x, y in zip(left[FIRST:], right[FIRST:], strict=True):
        count += np.abs(x[i] - y[j]) <= window
    passed = count >= needed_collisions(FIRST + MORE, recall)
    i, j = i[passed], j[passed]
    if len(i) * 20 > hits.size:
        good = (a @ b.T)[i, j] >= cosine
    else:
        parts = range(0, len(i), 100_000)
        good = np.concatenate([np.zeros(0, bool), *(np.einsum("ij,ij->i", a[i[k:k + 100_000]], b[j[k:k + 100_000]]) >= cosine for k in parts)])
    return i[good], j[good]


def _roots(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches over the pairs (i, j)."""
    label = ids.copy()
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        if (new == label).all():
            return label
        label = new


def link_vectors(vectors: DataFrame, cosine: float = 0.95, row_key: str = "vec_id", vector: str = "embedding",
                 recall: float = 0.999) -> DataFrame:
    """(row_key, n_links, component_id, kept) for every row of ``vectors``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest key reachable
    over links, and ``kept`` marks the one row of each component that has it. Vectors that are null,
    empty or zero, or that hold null or non-finite components, link with nothing. Shorter vectors count
    as if filled up with zeros. Rows that repeat a key share their links.
    """
    rows = vectors.select(F.col(row_key).cast("long").alias("row_key"), F.col(vector).cast("array<double>").alias("v"))
    dimension = rows.agg(F.max(F.size("v"))).first()[0] or 0
    sound = rows.where(F.col("row_key").isNotNull() & F.coalesce(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
                       & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False)))
    window = WIDTH * math.sqrt(2 * (1 - cosine) / max(dimension, 1))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        axis = _directions(dimension)[:, 0]
        for batch in batches:
            x = np.zeros((len(batch), dimension))
            for k, v in enumerate(batch["v"]):
                x[k, : len(v)] = v
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            yield pd.DataFrame({"row_key": batch["row_key"], "at": x @ axis, "v": list(x)})

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = 0
        for batch in batches:
            yield batch.assign(part=TaskContext.get().partitionId(), row=np.arange(seen, seen + len(batch)))
            seen += len(batch)

    projected = materialize(sound.mapInPandas(project, "row_key long, at double, v array<double>"), "vector-projections")
    ordered = projected.repartitionByRange("at", "row_key").sortWithinPartitions("at", "row_key")
    ordered = materialize(ordered.mapInPandas(number, "row_key long, at double, v array<double>, part int, row long"), "vector-order")
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = ordered.join(F.broadcast(before), "part").select(
        "row_key", "at", "v", ((F.col("before") + F.col("row")) / BLOCK_ROWS).cast("long").alias("block"))
    placed = materialize(placed, "vector-blocks")

    reach = 1.5 * window  # the first projection decides alone, so its window is wider
    spans = placed.groupBy("block").agg(F.min("at").alias("lo"), F.max("at").alias("hi"))
    cells = lambda lo, hi: F.explode(F.sequence(F.floor(lo / reach), F.floor(hi / reach)))
    left = spans.select(F.col("block").alias("a"), F.col("hi").alias("hi_a"), cells(F.col("lo"), F.col("hi") + reach).alias("cell"))
    right = spans.select(F.col("block").alias("b"), F.col("lo").alias("lo_b"), cells(F.col("lo"), F.col("hi")).alias("cell"))
    tiles = materialize(left.join(right, "cell").where((F.col("a") <= F.col("b")) & (F.col("lo_b") <= F.col("hi_a") + reach))
                        .select("a", "b").distinct(), "vector-tiles")

    def compare(x: pd.DataFrame, y: pd.DataFrame) -> pd.DataFrame:
        same = bool(len(x)) and x["a"].iloc[0] == x["b"].iloc[0]
        p, q = np.stack(x["v"].to_list()), np.stack(y["v_right"].to_list())
        i, j = _close_pairs(p, q, cosine, window, recall)
        if same:
            j_ids, i_ids = y["row_key_right"].to_numpy()[j], x["row_key"].to_numpy()[i]
            i, j = i[i_ids < j_ids], j[i_ids < j_ids]
        ids = np.concatenate([x["row_key"], y["row_key_right"]])
        linked = np.bincount(i, minlength=len(ids)) + np.bincount(j + len(x), minlength=len(ids))
        some = np.flatnonzero(linked)
        return pd.DataFrame({"row_key": ids[some], "n": linked[some], "root": _roots(ids, i, j + len(x))[some]})

    left = placed.select("row_key", "v", F.col("block").alias("a")).join(F.broadcast(tiles), "a")
    right = placed.select("row_key", "v", F.col("block").alias("b")).join(F.broadcast(tiles), "b")
    right = right.toDF(*(f"{c}_right" for c in right.columns))
    found = left.groupBy("a", "b").cogroup(right.groupBy("a_right", "b_right")).applyInPandas(compare, "row_key long, n long, root long")
    found = materialize(found, "vector-links")
    components = connected_components(found.select(F.col("row_key").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("row_key").agg(F.sum("n").alias("n_links"))
    return (rows.select("row_key").join(counts, "row_key", "left").join(components.withColumnRenamed("node", "row_key"), "row_key", "left")
            .select(F.col("row_key").alias(row_key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "row_key").alias("component_id"),
                    F.coalesce(F.coalesce("component", "row_key") == F.col("row_key"), F.lit(True)).alias("kept")))
