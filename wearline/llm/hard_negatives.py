"""Mine hard negatives: for each anchor and close row of its label, rows of other labels that score a bit lower.

The angle between two vectors lies between the difference and the sum of their angles to any third
direction. Every row keeps its angles to a few reference directions; rows lie sorted by them, in small
cells. For an anchor and a cell the angles give an interval of cosines and, times the norms, one of scores.
Only where that interval meets a window of wanted scores are the integer scores computed. Anchors are
searched in blocks of bounded size, each with two passes over all rows: one for positives, one for negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.session import materialize

SCALE = 256
REFERENCES = 8
SAMPLE_ROWS = 1024
CELL_ROWS = 256
BLOCK_ANCHORS = 16_384
LOWEST = -np.iinfo(np.int64).max
EXACT = 2.0**53


class Anchors(NamedTuple):
    """A block of anchors with their windows of wanted scores."""

    keys: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    low: np.ndarray
    high: np.ndarray


def integer_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``, which hold whole numbers; held within 64 bits."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in some], object) for some in (a, b)]
    return np.clip(whole[0] @ whole[1].T, LOWEST + 1, -LOWEST).astype(np.int64)


def score_bounds(anchors: Anchors, norms: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor can have with any row of a cell, rounding errors included."""
    near, far = angles.min(0), angles.max(0)
    apart = np.maximum(np.maximum(near - anchors.angles, anchors.angles - far), 0).max(1)
    across = np.minimum(anchors.angles + far, 2 * np.pi - anchors.angles - near).min(1)
    top, bottom = np.cos(apart), np.cos(np.minimum(across, np.pi))
    longest, shortest = norms.max(), norms.min()
    slack = 1 + 1e-6 * anchors.norms * longest
    return (anchors.norms * bottom * np.where(bottom < 0, longest, shortest) - slack,
            anchors.norms * top * np.where(top > 0, longest, shortest) + slack)


class Best:
    """The ``count`` best rows of each anchor and window seen so far: higher scores first, then smaller keys."""

    def __init__(self, anchors: Anchors, count: int):
        self.anchors, self.count = anchors, count
        self.scores = np.full((*anchors.low.shape, count), LOWEST)
        self.keys = np.zeros(self.scores.shape, np.int64)

    def add(self, keys: np.ndarray, vectors: np.ndarray, norms: np.ndarray, angles: np.ndarray, who: np.ndarray) -> None:
        """Offer the rows of a cell to the anchors numbered in ``who``."""
        anchors = Anchors(*(x[who] for x in self.anchors))
        least = np.maximum(anchors.low, self.scores[who, :, -1])
        bottom, top = score_bounds(anchors, norms, angles)
        meets = ((top[:, None] >= least) & (bottom[:, None] <= anchors.high) & (least <= anchors.high)).any(1)
        who, least, high = who[meets], least[meets], anchors.high[meets]
        if not len(who):
            return
        scores = integer_scores(anchors.vectors[meets], vectors)
        other = keys != anchors.keys[meets, None]
        for window in range(least.shape[1]):
            fits = (scores >= least[:, window, None]) & (scores <= high[:, window, None]) & other
            if len(keys) > self.count and fits.sum() > 4 * self.count * len(who):
                ranked = np.partition(np.where(fits, scores, LOWEST), -self.count, axis=1)
                fits &= scores >= ranked[:, -self.count, None]
            row, at = np.nonzero(fits)
            if len(row):
                self._merge(who, window, row, scores[row, at], keys[at])

    def _merge(self, who: np.ndarray, window: int, row: np.ndarray, scores: np.ndarray, keys: np.ndarray) -> None:
        changed = np.unique(row)
        row = np.concatenate([np.repeat(changed, self.count), row])
        scores = np.concatenate([self.scores[who[changed], window].ravel(), scores])
        keys = np.concatenate([self.keys[who[changed], window].ravel(), keys])
        order = np.lexsort((keys, -scores, row))
        row, scores, keys = row[order], scores[order], keys[order]
        first = np.searchsorted(row, changed)[:, None] + np.arange(self.count)
        self.scores[who[changed], window], self.keys[who[changed], window] = scores[first], keys[first]

    def found(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.scores > LOWEST)
        return pa.record_batch({"anchor": self.anchors.keys[anchor], "window": window.astype(np.int32),
                                "score": self.scores[anchor, window, place], "row_key": self.keys[anchor, window, place]})


def whole_vectors(vectors: list[list[float]], width: int) -> np.ndarray:
    """Vectors times ``SCALE``, rounded down, as equally long rows; components are held within 1e150."""
    out = np.zeros((len(vectors), width))
    for k, v in enumerate(vectors):
        out[k, : len(v)] = v
    return np.floor(SCALE * np.clip(out, -1e150, 1e150))


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    """row_key, label, vector, norm and angles of a batch as arrays."""
    plain = lambda c: batch.column(c).to_numpy(zero_copy_only=False)
    wide = lambda c: batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    return [plain("row_key"), plain("label"), wide("v"), plain("norm"), wide("angles")]


def _best_rows(rows: DataFrame, anchors: Anchors, count: int, same_label: bool) -> DataFrame:
    """(anchor, window, score, row_key, rank): the best rows of each anchor's windows, of its own label or of others."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(shared.value, count)
        for batch in batches:
            if not len(batch):
                continue
            columns = _columns(batch)
            for label in np.unique(columns[1]):
                who = np.flatnonzero((best.anchors.labels == label) == same_label)
                own = np.flatnonzero(columns[1] == label)
                for begin in range(0, len(own) if len(who) else 0, CELL_ROWS):
                    keys, _, vectors, norms, angles = (c[own[begin: begin + CELL_ROWS]] for c in columns)
                    best.add(keys, vectors, norms, angles, who)
        yield best.found()

    found = rows.mapInArrow(scan, "anchor long, window int, score long, row_key long")
    ranked = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "row_key"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= count)


def _reference_directions(rows: DataFrame, width: int) -> np.ndarray:
    """Rows far from each other, as unit vectors, out of at most ``SAMPLE_ROWS``. They decide speed, never results."""
    sample = rows.orderBy(F.xxhash64("row_key"), "row_key").limit(SAMPLE_ROWS).select("v").toArrow()
    vectors = whole_vectors(sample.column("v").to_pylist(), width)
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    chosen = [0]
    for _ in range(min(REFERENCES, len(units)) - 1):
        chosen.append(int((units @ units[chosen].T).max(1).argmin()))
    return units[chosen]


def _with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """``rows`` with vectors of equal length, norms and angles, sorted by label and nearest reference."""
    width = references.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole_vectors(batch.column("v").to_pylist(), width)
            norms = np.linalg.norm(vectors, axis=1)
            cosines = vectors / np.maximum(norms, 1e-300)[:, None] @ references.T
            angles = np.arccos(np.clip(cosines, -1, 1))
            nearest = angles.argmin(1)
            table = {"row_key": batch.column("row_key"), "label": batch.column("label"), "v": pa.array(list(vectors), pa.list_(pa.float64())),
                     "norm": norms, "angles": pa.array(list(angles), pa.list_(pa.float64())), "near": nearest.astype(np.int32),
                     "angle": angles[np.arange(len(batch)), nearest]}
            yield pa.record_batch(table)

    schema = "row_key long, label long, v array<double>, norm double, angles array<double>, near int, angle double"
    return rows.mapInArrow(measure, schema)


def _percent(scores: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of whole scores, rounded down, without overflow."""
    return scores // 100 * percent + scores % 100 * percent // 100


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                        row_key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``is_anchor`` selects.

    Components are multiplied by ``SCALE`` and rounded down; a score is the inner product of the results.
    An anchor's positives are its ``positives`` best-scoring other rows of the same label. For each, the
    ``negatives`` best rows of other labels are returned that score ``low`` to ``high`` percent of it. Equal
    scores are ordered by key. Fewer rows are returned where fewer exist.

    Rows with a null key, label or vector, or with null or non-finite components, take no part. Shorter
    vectors count as filled up with zeros. Rows that repeat a key are rows of their own, except that a key
    is an anchor once and never its own partner. Scores are held within 64 bits.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(row_key).cast("long").alias("row_key"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("v"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.where(F.col("row_key").isNotNull() & F.col("label").isNotNull()
                      & F.coalesce(F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False)))
    size = rows.agg(F.count("*").alias("n"), F.coalesce(F.max(F.size("v")), F.lit(0)).alias("width"), F.count_if("is_anchor").alias("anchors")).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not size.anchors or not size.width:
        return spark.createDataFrame([], schema)
    references = _reference_directions(rows, size.width)
    parts = max(spark.sparkContext.defaultParallelism, size.n // 200_000)
    order = ["label", "near", "angle", "row_key"]
    measured = materialize(_with_angles(rows, references).repartitionByRange(parts, *order).sortWithinPartitions(*order), "vector-angles")
    wanted = rows.where("is_anchor").groupBy("row_key").agg(F.min(F.struct("label", "v")).alias("a")).select("row_key", "a.*")
    blocks = -(-size.anchors // BLOCK_ANCHORS)
    wanted = materialize(_with_angles(wanted, references).withColumn("block", F.pmod(F.xxhash64("row_key"), F.lit(blocks))), "anchors")

    done = []
    for block in range(blocks):
        table = wanted.where(F.col("block") == block).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        keys, labels, v, norms, angles = _columns(table.to_batches()[0])
        everything = np.full((len(keys), 1), LOWEST + 1)
        anchors = Anchors(keys, labels, v, norms, angles, everything, -everything)
        close = materialize(_best_rows(measured, anchors, positives, same_label=True), "positives")
        scored = close.select("anchor", "rank", "score").toArrow()
        scores, known = np.zeros((len(keys), positives), np.int64), np.zeros((len(keys), positives), bool)
        at = np.argsort(keys)
        row, rank = at[np.searchsorted(keys[at], scored["anchor"].to_numpy())], scored["rank"].to_numpy() - 1
        scores[row, rank], known[row, rank] = scored["score"].to_numpy(), True
        windows = np.where(known, -_percent(-scores, low), 1), np.where(known, _percent(scores, high), 0)
        far = _best_rows(measured, anchors._replace(low=windows[0], high=windows[1]), negatives, same_label=False)
        far = far.select("anchor", (F.col("window") + 1).alias("window"), "rank", F.col("row_key").alias("negative_id"), F.col("score").alias("negative_score"))
        close = close.select("anchor", F.col("rank").alias("window"), F.col("row_key").alias("positive_id"), F.col("score").alias("positive_score"))
        found = close.join(far, ["anchor", "window"]).select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id",
                                                             "positive_score", "negative_score")
        done.append(materialize(found, "hard-negatives"))
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out
