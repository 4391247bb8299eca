"""Batch inference of a two-layer LSTM regressor over padded sensor windows.

The weights are supplied by the caller in the usual layout of a stacked LSTM
(``weight_ih_l{k}``, ``weight_hh_l{k}``, ``bias_ih_l{k}``, ``bias_hh_l{k}``, gates
in input/forget/cell/output order) plus a linear head (``head_weight``,
``head_bias``). They are small and bounded, so they travel to the executors in the
task closure; ``mapInPandas`` runs the forward pass on whole Arrow batches with
NumPy, and predictions are floored at 0.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

MAX_WEIGHTS = 5_000_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-x))


def lstm_forward(x: np.ndarray, weights: dict[str, np.ndarray], layers: int = 2) -> np.ndarray:
    """``x``: [batch, steps, features] -> [batch] predictions (before flooring)."""
    h_in = x
    for k in range(layers):
        w_ih, w_hh = weights[f"weight_ih_l{k}"], weights[f"weight_hh_l{k}"]
        b = weights[f"bias_ih_l{k}"] + weights[f"bias_hh_l{k}"]
        hidden = w_hh.shape[1]
        h = np.zeros((x.shape[0], hidden))
        c = np.zeros((x.shape[0], hidden))
        outs = []
        for t in range(h_in.shape[1]):
            gates = h_in[:, t, :] @ w_ih.T + h @ w_hh.T + b
            i, f, g, o = np.split(gates, 4, axis=1)
            c = _sigmoid(f) * c + _sigmoid(i) * np.tanh(g)
            h = _sigmoid(o) * np.tanh(c)
            outs.append(h)
        h_in = np.stack(outs, axis=1)
    return (h_in[:, -1, :] @ weights["head_weight"].T + weights["head_bias"]).reshape(-1)


def score_windows(windows: DataFrame, weights: dict[str, np.ndarray], window_col: str = "window",
                  out: str = "prediction") -> DataFrame:
    """Add the floored prediction of every row's window (``array<array<double>>``)."""
    size = sum(int(np.asarray(v).size) for v in weights.values())
    if size > MAX_WEIGHTS:
        raise ValueError(f"{size} weights exceed the bound of {MAX_WEIGHTS} for shipping with tasks")
    arrays = {k: np.asarray(v, dtype=float) for k, v in weights.items()}
    schema = StructType(list(windows.schema.fields) + [StructField(out, DoubleType())])

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                pdf[out] = pd.Series(dtype=float)
                yield pdf
                continue
            x = np.stack([np.stack([np.asarray(step, dtype=float) for step in w]) for w in pdf[window_col]])
            x = np.nan_to_num(x, nan=0.0)
            pdf[out] = np.maximum(lstm_forward(x, arrays), 0.0)
            yield pdf

    return windows.mapInPandas(run, schema)
