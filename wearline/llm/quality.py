"""Score documents for quality with gradient-boosted trees over text statistics.

The trees are fitted on the driver on a bounded sample of labelled rows, on feature histograms. The
fitted trees are a few flat arrays; tasks walk all rows of a batch through them at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.words import text_parts

FEATURES = [
    "log_bytes", "log_words", "word_length", "longest_word", "upper_share", "digit_share", "space_share", "stop_share",
    "comma_share", "symbol_share", "wide_share", "distinct_word_share", "distinct_line_share", "words_per_line",
    "top_word_share",
]
_IS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\n\r", "stop": b".?", "comma": b",;:",
    "symbol": b"!#$%&*+/<=>@\\^_`{|}~[]()\"", "wide": bytes(range(128, 256)),
}
_CLASSES = np.zeros((256, len(_IS)))
for _i, _chars in enumerate(_IS.values()):
    _CLASSES[list(_chars), _i] = 1.0


def text_statistics(text: str | None) -> list[float]:
    """The numbers in ``FEATURES`` for one text; null counts as empty. Language, source and ids play no part."""
    raw = (text or "").encode("utf-8", "replace")
    n = len(raw)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES / max(n, 1)
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x]
    w = max(len(words), 1)
    lengths = list(map(len, words)) or [0]
    counts = Counter(words)
    return [np.log1p(n), np.log1p(len(words)), sum(lengths) / w, max(lengths), *shares, len(counts) / w,
            len(set(lines)) / max(len(lines), 1), len(words) / max(len(lines), 1), max(counts.values(), default=0) / w]


@dataclass
class BoostedTrees:
    """Trees of equal depth: node i has children 2i+1 and 2i+2; rows above the cut go right."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    depth: int

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
              ridge: float = 2.0) -> BoostedTrees:
    """Fit to the logistic loss. Each feature is cut into at most ``bins`` quantile bins once.

    Without rows, or with one label only, the model is a constant.
    """
    inner = 2**depth - 1
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    none = np.zeros((0, inner))
    if len(y) == 0 or y.min() == y.max():
        return BoostedTrees(base, none.astype(np.int64), none, np.zeros((0, inner + 1)), depth)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], 1)
    n_features, total = x.shape[1], np.full(len(y), base)
    out_feature, out_cut, out_leaf = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = (node - first) * bins
            g = np.stack([np.bincount(at + b, slope, width * bins).reshape(width, bins) for b in binned.T], 1)
            h = np.stack([np.bincount(at + b, curve, width * bins).reshape(width, bins) for b in binned.T], 1)
            gl, hl = g.cumsum(2), h.cumsum(2)
            gt, ht = gl[:, :, -1:], hl[:, :, -1:]
            gain = gl**2 / (hl + ridge) + (gt - gl) ** 2 / (ht - hl + ridge) - gt**2 / (ht + ridge)
            gain[(hl < 1) | (ht - hl < 1)] = -1
            for k, best in enumerate(gain.reshape(width, -1).argmax(1)):
                f, b = divmod(int(best), bins)
                if gain[k, f, b] > 1e-6 and b < len(edges[f]):
                    feature[first + k], cut[first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > cut[node])
        slot = node - inner
        leaf = rate * np.bincount(slot, slope, inner + 1) / (np.bincount(slot, curve, inner + 1) + ridge)
        total += leaf[slot]
        out_feature.append(feature)
        out_cut.append(cut)
        out_leaf.append(leaf)
    return BoostedTrees(base, np.stack(out_feature), np.stack(out_cut), np.stack(out_leaf), depth)


def held_out(doc_id: Column) -> Column:
    """Rows kept from fitting: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 40_000) -> BoostedTrees:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id, none of them held out.

    ``labels`` has (doc_id, quality); rows with a null in either are ignored, and an id with several
    labels counts as good if one of them is 1.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_parts(batch.column("text")):
                x = pa.array([text_statistics(t) for t in texts], pa.list_(pa.float64()))
                ids, quality = batch.column("doc_id")[part].cast(pa.int64()), batch.column("quality")[part].cast(pa.int32())
                yield pa.record_batch({"doc_id": ids, "quality": quality, "x": x})

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .mapInArrow(measure, "doc_id long, quality int, x array<double>").toPandas().sort_values("doc_id", kind="stable"))
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
    return fit_trees(x, rows["quality"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: BoostedTrees, text: str = "text", out: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that a row's text is good in column ``out``.

    An input column of that name is replaced. Null and empty texts are scored like any other.
    """
    fields = [f for f in docs.schema if f.name != out]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", `{out}` double"
    names = [f.name for f in fields]
    at = names.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_parts(batch.column(at)):
                x = np.array([text_statistics(t) for t in texts], dtype=float)
                yield pa.RecordBatch.from_arrays([*batch[part].columns, pa.array(model.predict(x))], names=[*names, out])

    return docs.select(*names).mapInArrow(score, schema)
