"""Trailing-window, lag, trend, spectral and degradation features.

All features of a table are built in one projection over shared window specs of
a :class:`~wearline.operators.sequence.Sequence`, so the rows are shuffled and
sorted once for every family; :func:`engineer` builds the full table of all families from
array frames, and :func:`rolling` means and deviations alone. Of the other families alone, the least-squares slope is
``regr_slope`` against the row position and the FFT power has a closed form
(Parseval), both guarded so a frame holding a NULL gives 0 as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import CYCLE_KEY, INFORMATIVE_SENSORS, LAGS, MACHINE, ROLL_WINDOWS, SPECTRAL_WINDOW
from .sequence import Sequence, bucket_of, frame_is_complete


def rolling_mean_col(s: str, seq: Sequence, k: int) -> Column:
    return F.avg(s).over(seq.frame(k))


def spectral_power_col(s: str, seq: Sequence, k: int = SPECTRAL_WINDOW) -> Column:
    """Mean squared magnitude of the real FFT of the de-meaned frame, over its
    ``floor(n/2) + 1`` non-negative frequencies.

    By Parseval the one-sided sum is ``(n^2 var_pop(x) + [n even] alt^2) / 2`` with
    ``alt = sum((-1)^j x_j)`` (the Nyquist bin), so no transform is computed.
    """
    spec = seq.frame(k)
    n = F.count(F.lit(1)).over(spec)
    var_pop = F.var_pop(s).over(spec)
    alt = F.sum(F.when(F.col("pos") % 2 == 0, F.col(s)).otherwise(-F.col(s))).over(spec)
    nyquist = F.when(n % 2 == 0, alt * alt).otherwise(F.lit(0.0))
    power = (n * n * var_pop + nyquist) / F.lit(2.0) / (F.floor(n / F.lit(2)) + F.lit(1))
    return F.when((n >= 4) & frame_is_complete(s, spec), power).otherwise(F.lit(0.0))


def lag_col(s: str, seq: Sequence, n: int) -> Column:
    return F.lag(s, n).over(seq.ordered())


def delta_col(s: str, seq: Sequence) -> Column:
    return F.col(s) - F.lag(s, 1).over(seq.ordered())


def mean_abs_z(terms: list[Column]) -> Column:
    """Mean of the non-null terms; NULL when every term is NULL."""
    present = F.filter(F.array(*terms), lambda x: x.isNotNull())
    return F.when(F.size(present) > 0,
                  F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x) / F.size(present))


def degradation_index(rows: DataFrame, sensors: list[str] | None = None, keys: list[str] | None = None,
                      name: str = "degradation_index") -> DataFrame:
    """Mean absolute z-score of each row against per-group statistics of its sensors.

    With ``keys`` = machine this reads the machine's whole history, later cycles
    included; with (dataset, split) it is the table-wide variant. The statistics are
    one aggregate (partial, so hot keys do not matter) joined back on the keys.
    """
    sensors = sensors or INFORMATIVE_SENSORS
    keys = keys or MACHINE
    # A constant sensor has mean exactly its value and spread exactly 0; summation noise
    # in avg/stddev would otherwise be amplified by the 1e-8 denominator.
    flat = {s: F.min(s) == F.max(s) for s in sensors}
    stats = rows.groupBy(*keys).agg(
        *[F.when(flat[s], F.min(s)).otherwise(F.avg(s)).alias(f"_m_{s}") for s in sensors],
        *[F.when(flat[s] & (F.count(s) > 1), F.lit(0.0)).otherwise(F.stddev_samp(s)).alias(f"_s_{s}")
          for s in sensors])
    terms = [F.abs(F.col(s) - F.col(f"_m_{s}")) / (F.col(f"_s_{s}") + F.lit(1e-8)) for s in sensors]
    joined = rows.join(stats, keys, "left")
    return joined.withColumn(name, mean_abs_z(terms)).drop(*[c for c in stats.columns if c.startswith("_")])


def causal_degradation_index(rows: DataFrame, sensors: list[str] | None = None, name: str = "causal_index") -> DataFrame:
    """Mean absolute z-score of each row against its machine's readings up to that row.

    Running sums go over buckets of cycles first and inside each bucket second, so a long history is
    spread over tasks; ``rows`` that are clustered by them (``_bucket``) aren't shuffled again. Readings are
    taken relative to the machine's first one to keep the sums exact.
    """
    sensors = sensors or INFORMATIVE_SENSORS
    if "_bucket" not in rows.columns:
        rows = rows.withColumn("_bucket", bucket_of("cycle"))
    seen = lambda s: F.when(F.col(s).isNotNull(), F.col("cycle"))
    per = rows.groupBy(*MACHINE, "_bucket").agg(*[c for s in sensors for c in (
        F.count(s).alias(f"_n_{s}"), F.avg(s).alias(f"_avg_{s}"), F.var_pop(s).alias(f"_var_{s}"),
        F.min(s).alias(f"_min_{s}"), F.max(s).alias(f"_max_{s}"), F.min_by(s, seen(s)).alias(f"_first_{s}"))])
    order = Window.partitionBy(*MACHINE).orderBy("_bucket")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    origin = {s: F.first(f"_first_{s}", ignorenulls=True).over(order) for s in sensors}
    per = per.withColumns({f"_from_{s}": origin[s] for s in sensors})
    columns = []
    for s in sensors:
        n, off = F.col(f"_n_{s}"), F.col(f"_avg_{s}") - F.col(f"_from_{s}")
        columns += [F.col(f"_from_{s}"), F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_n_{s}"),
                    F.coalesce(F.sum(n * off).over(before), F.lit(0.0)).alias(f"_s_{s}"),
                    F.coalesce(F.sum(n * (F.col(f"_var_{s}") + off * off)).over(before), F.lit(0.0)).alias(f"_q_{s}"),
                    F.min(f"_min_{s}").over(before).alias(f"_min_{s}"), F.max(f"_max_{s}").over(before).alias(f"_max_{s}")]
    # An inner join would add conditions on one side only, and rows would be shuffled twice.
    joined = rows.join(per.select(*MACHINE, "_bucket", *columns), [*MACHINE, "_bucket"], "left")
    upto = Window.partitionBy(*MACHINE, "_bucket").orderBy("cycle").rowsBetween(Window.unboundedPreceding, 0)
    terms = []
    for s in sensors:
        x = F.col(s) - F.col(f"_from_{s}")
        n = F.col(f"_n_{s}") + F.count(s).over(upto)
        total = F.col(f"_s_{s}") + F.coalesce(F.sum(x).over(upto), F.lit(0.0))
        squares = F.col(f"_q_{s}") + F.coalesce(F.sum(x * x).over(upto), F.lit(0.0))
        flat = F.least(f"_min_{s}", F.min(s).over(upto)) == F.greatest(f"_max_{s}", F.max(s).over(upto))
        spread = F.sqrt(F.greatest(squares - total * total / n, F.lit(0.0)) / (n - 1))
        terms.append(F.when(F.col(s).isNotNull() & (n > 1), F.when(flat, F.lit(0.0)).otherwise(
            F.abs(x - total / n) / (spread + F.lit(1e-8)))).alias(f"_t_{s}"))
    staged = joined.select(*[c for c in rows.columns if c != "_bucket"], *terms)
    return staged.withColumn(name, mean_abs_z([F.col(f"_t_{s}") for s in sensors])).drop(*[f"_t_{s}" for s in sensors])


def feature_columns(sensors: list[str], spectral: list[str], windows=ROLL_WINDOWS, lags=LAGS,
                    with_delta: bool = True, with_slope: bool = True, with_spectral: bool = True) -> list[str]:
    """Feature names in manifest order: per sensor rolling mean/std(/slope), lags, delta; then spectral."""
    names: list[str] = []
    for s in sensors:
        for k in windows:
            names += [f"{s}_roll{k}_mean", f"{s}_roll{k}_std"]
            if with_slope:
                names.append(f"{s}_roll{k}_slope")
        names += [f"{s}_lag{n}" for n in lags]
        if with_delta:
            names.append(f"{s}_delta1")
    if with_spectral:
        names += [f"{s}_spectral{SPECTRAL_WINDOW}_power" for s in spectral]
    return names


def window_features(x: np.ndarray, spectral: list[int]) -> dict[str, np.ndarray]:
    """Trailing-frame features of consecutive rows ``x`` (rows by sensors, NaN for missing), all from one set of frames.

    Keys are name endings; values have the shape of ``x``, or one column per position in ``spectral`` for the power.
    """
    rows, sensors = x.shape
    longest = max(*ROLL_WINDOWS, SPECTRAL_WINDOW)
    padded = np.concatenate([np.full((longest - 1, sensors), np.nan), x])
    out = {}
    for k in sorted({*ROLL_WINDOWS, SPECTRAL_WINDOW}):
        frames = np.lib.stride_tricks.sliding_window_view(padded, k, axis=0)[longest - k:]
        known = ~np.isnan(frames)
        count = known.sum(-1)
        size = np.minimum(np.arange(1, rows + 1), k)[:, None]
        mean = np.where(known, frames, 0).sum(-1) / np.where(count, count, np.nan)
        off = np.where(known, frames - mean[..., None], 0)
        squares = (off * off).sum(-1)
        if k in ROLL_WINDOWS:
            trend = off @ np.arange(k) / np.maximum(size * (size * size - 1.0) / 12, 0.5)
            out[f"roll{k}_mean"] = mean
            out[f"roll{k}_std"] = np.where(count > 1, np.sqrt(squares / np.maximum(count - 1, 1)), 0)
            out[f"roll{k}_slope"] = np.where((count == size) & (size > 1), trend, 0)
        if k == SPECTRAL_WINDOW:
            nyquist = np.where(size % 2 == 0, (off @ (-1.0) ** np.arange(k)) ** 2, 0)
            power = (size * squares + nyquist) / 2 / (size // 2 + 1)
            out[f"spectral{k}_power"] = np.where((count == size) & (size >= 4), power, 0)[:, spectral]
    for n in LAGS:
        out[f"lag{n}"] = padded[longest - 1 - n: longest - 1 - n + rows]
    out["delta1"] = x - padded[longest - 2: longest - 2 + rows]
    return out


def engineer(rows: DataFrame, sensors: list[str] | None = None, spectral: list[str] | None = None) -> DataFrame:
    """``rows`` with all features of :func:`feature_columns` and the degradation index.

    Each chunk of a machine's rows goes through :func:`window_features` once, instead of some 300 window expressions.
    """
    sensors = sensors if sensors is not None else INFORMATIVE_SENSORS
    spectral = [s for s in (spectral if spectral is not None else sensors[:5]) if s in sensors]
    seq = Sequence(degradation_index(rows, sensors), max(*ROLL_WINDOWS, SPECTRAL_WINDOW) - 1, positioned="pos" in rows.columns)
    names, places = feature_columns(sensors, spectral), [sensors.index(s) for s in spectral]

    def derive(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("pos")
        x = np.stack([chunk[s].to_numpy() for s in sensors], axis=1).astype(float)
        own = np.flatnonzero(~chunk["_halo"].to_numpy())
        found = {}
        for ending, values in window_features(x, places).items():
            for s, column in zip(spectral if "power" in ending else sensors, values[own].T, strict=True):
                found[f"{s}_{ending}"] = pa.array(column, from_pandas=True)
        chunk = chunk.take(pa.array(own))
        for name in names:
            chunk = chunk.append_column(name, found[name])
        return chunk

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in seq.df.schema), *(f"{n} double" for n in names)])
    return seq.df.groupBy(*MACHINE, "_chunk").applyInArrow(derive, schema).drop("_chunk", "_halo")


def rolling_statistic(x: np.ndarray, pos: np.ndarray, k: int, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """``mean`` or sample ``std`` of the known values in each trailing frame of ``k`` rows, and where there are none.

    ``x`` holds rows by sensors (NaN for missing) and ``pos`` each row's position in its machine, where frames end. Values
    are taken in row order, as Spark's aggregates take them. The std of fewer than two values is 0.
    """
    known = ~np.isnan(x)
    filled = np.where(known, x, 0)
    count, total, squares = np.zeros(x.shape), np.zeros(x.shape), np.zeros(x.shape)
    for back in reversed(range(min(k, len(x)))):
        seen = known[: len(x) - back] & (pos[back:, None] >= back)
        value, n, now = filled[: len(x) - back], count[back:], total[back:]
        n += seen
        if kind == "mean":
            now += np.where(seen, value, 0)
        else:
            off = np.where(seen, value - now, 0)
            step = off / np.maximum(n, 1)
            now += step
            squares[back:] += off * (off - step)
    if kind == "mean":
        return total / np.maximum(count, 1), count == 0
    return np.where(count > 1, np.sqrt(squares / np.maximum(count - 1, 1)), 0), np.zeros(x.shape, bool)


def rolling(seq: Sequence, sensors: list[str], kind: str, windows=ROLL_WINDOWS) -> DataFrame:
    """The key of each row of ``seq`` and, as ``{sensor}_{k}``, the mean or std of its trailing frames.

    Ordered rows are worked on in batches, whatever machines they belong to. The last rows of a batch lead the next one.
    """
    halo, names = seq.halo, [f"{s}_{k}" for k in windows for s in sensors]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, pos = np.empty((0, len(sensors))), np.empty(0, np.int64)
        for batch in batches:
            led = min(len(x), halo)
            new = np.stack([batch[s].to_numpy(zero_copy_only=False) for s in sensors], axis=1).astype(float)
            x, pos = np.concatenate([x[len(x) - led:], new]), np.concatenate([pos[len(pos) - led:], batch["pos"].to_numpy()])
            own = np.flatnonzero(~batch["_halo"].to_numpy(zero_copy_only=False))
            columns = batch.select(CYCLE_KEY).take(pa.array(own)).columns
            for k in windows:
                values, missing = (v[led + own].T for v in rolling_statistic(x, pos, k, kind))
                columns += [pa.array(v, mask=m) for v, m in zip(values, missing, strict=True)]
            yield pa.record_batch(columns, names=[*CYCLE_KEY, *names])

    rows = seq.df.select(*CYCLE_KEY, "pos", "_chunk", "_halo", *sensors)
    ordered = rows.repartition(*MACHINE, "_chunk").sortWithinPartitions(*MACHINE, "_chunk", "pos")
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*CYCLE_KEY).schema), *(f"{n} double" for n in names)])
    return ordered.mapInArrow(extend, schema)


def to_long(df: DataFrame, keys: list[str], sensors: list[str], fields: dict[str, str]) -> DataFrame:
    """One row per key and sensor: ``fields`` maps output column to a name template with ``{s}``."""
    structs = [F.struct(F.lit(s).alias("sensor"),
                        *[F.col(t.format(s=s)).alias(out) for out, t in fields.items()]) for s in sensors]
    return (df.select(*keys, F.explode(F.array(*structs)).alias("_x"))
              .select(*keys, "_x.sensor", *[f"_x.{out}" for out in fields]))


def add_rolling_slopes(seq: Sequence, df: DataFrame, sensors: list[str], windows=ROLL_WINDOWS,
                       name: str = "{s}_roll{k}_slope") -> DataFrame:
    """Trailing least-squares slopes for several frame sizes from running sums.

    Within a chunk, with local index ``q`` and centred values ``y = x - ref`` (``ref`` the
    chunk's first reading, for precision), the running sums ``C1 = sum(y)``, ``Cq = sum(q y)``
    and the running NULL count give every frame's sums as differences with the row ``k``
    back, so each row costs O(1) instead of re-aggregating its frame. With frame offsets
    ``i = 0..n-1``: ``slope = (n sum(i y) - n(n-1)/2 sum(y)) / (n^2 (n^2 - 1) / 12)``.
    Frames with fewer than 2 rows or any NULL give 0.
    """
    whole = seq.ordered().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = seq.ordered().rowsBetween(Window.unboundedPreceding, 0)
    q = F.row_number().over(seq.ordered()) - F.lit(1)
    staged = df.withColumn("_q", q)
    staged = staged.select("*", *[F.first(s, ignorenulls=True).over(whole).alias(f"_ref_{s}") for s in sensors])
    sums = []
    for s in sensors:
        y = F.coalesce(F.col(s) - F.col(f"_ref_{s}"), F.lit(0.0))
        sums += [F.sum(y).over(running).alias(f"_c1_{s}"),
                 F.sum(y * F.col("_q")).over(running).alias(f"_cq_{s}"),
                 F.sum(F.col(s).isNull().cast("long")).over(running).alias(f"_cn_{s}")]
    staged = staged.select("*", *sums)
    out = []
    for s in sensors:
        for k in windows:
            n = F.least(F.col("_q") + F.lit(1), F.lit(k)).cast("double")

            def back(c):
                return F.coalesce(F.lag(c, k).over(seq.ordered()), F.lit(0))
            f1 = F.col(f"_c1_{s}") - back(f"_c1_{s}")
            fq = F.col(f"_cq_{s}") - back(f"_cq_{s}")
            nulls = F.col(f"_cn_{s}") - back(f"_cn_{s}")
            start = F.col("_q") - n + F.lit(1)
            fi = fq - start * f1
            slope = (n * fi - n * (n - F.lit(1)) / F.lit(2.0) * f1) / (n * n * (n * n - F.lit(1)) / F.lit(12.0))
            out.append(F.when((n >= 2) & (nulls == 0), slope).otherwise(F.lit(0.0)).alias(name.format(s=s, k=k)))
    helpers = [c for c in staged.columns if c.startswith(("_ref_", "_c1_", "_cq_", "_cn_"))] + ["_q"]
    return staged.select("*", *out).drop(*helpers)
