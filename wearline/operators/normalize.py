"""Sensor selection, operating regimes, unit baselines and regime scaling.

Fitted state is small and bounded: regime centroids (datasets x k rows) and regime
scalers (datasets x regimes x sensors) are broadcast or inlined as literals; unit
baselines hold one row per machine and are joined, never broadcast blindly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import MACHINE, SETTINGS
from ..session import materialize
from .features import to_long

BASELINE_CYCLES = 5
MAX_CENTROIDS = 10_000
START_POINTS = 2_000
MAX_STEPS = 50


def round2(col: Column) -> Column:
    return F.rint(col * F.lit(100.0)) / F.lit(100.0)


def select_sensors(rows: DataFrame, drop: list[str]) -> DataFrame:
    """Drop the listed sensors (names absent from the table are ignored); kept ones as doubles."""
    keep = [c for c in rows.columns if c not in set(drop)]
    return rows.select(*[F.col(c).cast("double").alias(c) if c.startswith("sensor_") else F.col(c) for c in keep])


# ------------------------------------------------------------------ regimes

def rounded_setting_points(train_rows: DataFrame) -> DataFrame:
    """Distinct rounded settings per dataset with how many rows sit on each point."""
    return train_rows.groupBy("dataset_id", *[round2(F.col(c)).alias(c) for c in SETTINGS]).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))


def _first_centroids(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` of the ``points`` (x, y, z, weight), each drawn by its weighted squared distance to those before."""
    xyz, chosen = points[:, :3], [rng.choice(len(points), p=points[:, 3] / points[:, 3].sum())]
    while len(chosen) < k:
        far = points[:, 3] * ((xyz[:, None] - xyz[chosen]) ** 2).sum(-1).min(1)
        chosen.append(rng.choice(len(points), p=far / far.sum()) if far.sum() > 0 else chosen[0])
    return xyz[chosen]


def fit_regimes(train_rows: DataFrame, regimes: dict[str, int], seed: int = 42, starts: int = 10) -> DataFrame:
    """k-means per dataset on rounded settings weighted by row count; the cheapest of ``starts`` starts.

    Rows are first reduced to distinct rounded setting triplets. All starts of all datasets then advance
    together, with one aggregate over those points per step. Starts are drawn from at most
    ``START_POINTS`` points of a dataset.
    """
    spark = train_rows.sparkSession
    points = materialize(rounded_setting_points(train_rows.filter(F.col("dataset_id").isin(list(regimes)))).dropna(), "setting-points")
    order = Window.partitionBy("dataset_id").orderBy(F.xxhash64(*SETTINGS), *SETTINGS)
    drawn = points.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= START_POINTS).toPandas()
    centres = {}
    for dataset, some in drawn.groupby("dataset_id"):
        table = some.sort_values("_n")[[*SETTINGS, "weight"]].to_numpy()
        centres[dataset] = np.stack([_first_centroids(table, regimes[dataset], np.random.default_rng(seed + i)) for i in range(starts)])

    costs: dict = {}
    for _ in range(MAX_STEPS):
        now = centres

        def assign(batches):
            for batch in batches:
                for dataset, some in batch.groupby("dataset_id"):
                    xyz, weight = some[SETTINGS].to_numpy(), some["weight"].to_numpy()
                    for start, at in enumerate(now[dataset]):
                        apart = ((xyz[:, None] - at) ** 2).sum(-1)
                        near = apart.argmin(1)
                        sums = [np.bincount(near, w, len(at)) for w in (weight, *(weight * xyz.T), weight * apart.min(1))]
                        yield pd.DataFrame({"dataset_id": dataset, "start": start, "centre": range(len(at)), **dict(zip("wxyzc", sums, strict=True))})

        sums = (points.mapInPandas(assign, "dataset_id string, start int, centre int, w double, x double, y double, z double, c double")
                .groupBy("dataset_id", "start", "centre").agg(*(F.sum(c).alias(c) for c in "wxyzc")).toPandas())
        centres, moved = {d: c.copy() for d, c in now.items()}, 0.0
        for r in sums[sums["w"] > 0].itertuples():
            new = np.array([r.x, r.y, r.z]) / r.w
            moved = max(moved, np.abs(new - centres[r.dataset_id][r.start, r.centre]).max())
            centres[r.dataset_id][r.start, r.centre] = new
        costs = sums.groupby(["dataset_id", "start"])["c"].sum().to_dict()
        if moved < 1e-6:
            break
    rows = []
    for dataset, some in sorted(centres.items()):
        best = min(range(starts), key=lambda i: costs[dataset, i])
        rows += [(dataset, k, *map(float, c)) for k, c in enumerate(sorted(some[best].tolist()))]
    return spark.createDataFrame(rows, "dataset_id string, op_cluster int, c1 double, c2 double, c3 double")


def _centroid_literals(centroids: DataFrame) -> dict:
    n = centroids.count()
    if n > MAX_CENTROIDS:
        raise ValueError(f"{n} centroids exceed the inline bound of {MAX_CENTROIDS}")
    out: dict = {}
    for r in centroids.collect():
        key = r["dataset_id"] if "dataset_id" in centroids.columns else None
        out.setdefault(key, []).append((int(r["op_cluster"]), float(r["c1"]), float(r["c2"]), float(r["c3"])))
    return out


def nearest_centroid(points: list[Column], centroids: list[tuple]) -> Column:
    """Id of the nearest centroid by Euclidean distance; the smallest id wins ties."""
    cands = [F.struct(sum((p - F.lit(c)) * (p - F.lit(c)) for p, c in zip(points, cc[1:])).alias("d"),
                      F.lit(cc[0]).alias("id")) for cc in sorted(centroids)]
    return F.array_min(F.array(*cands))["id"]


def assign_regimes(rows: DataFrame, centroids: DataFrame, multi_regime: DataFrame | None = None) -> DataFrame:
    """Add ``op_cluster``: nearest centroid of the rounded settings, 0 for one-regime datasets.

    ``centroids`` is (op_cluster, c1, c2, c3), optionally with ``dataset_id`` for
    per-dataset fits; it is bounded and inlined as literal expressions. ``multi_regime``
    lists the dataset ids that use clustering (all when None).
    """
    table = _centroid_literals(centroids)
    pts = [round2(F.col(c)) for c in SETTINGS]
    if None in table:
        assigned = nearest_centroid(pts, table[None])
    else:
        assigned = F.lit(0)
        for ds, cs in table.items():
            assigned = F.when(F.col("dataset_id") == ds, nearest_centroid(pts, cs)).otherwise(assigned)
    if multi_regime is not None:
        ids = [r[0] for r in multi_regime.select("dataset_id").distinct().collect()]
        assigned = F.when(F.col("dataset_id").isin(ids), assigned).otherwise(F.lit(0))
    return rows.withColumn("op_cluster", assigned.cast("int"))


# ------------------------------------------------------------------ unit baselines

def unit_baselines(rows: DataFrame, sensors: list[str], cycles: int = BASELINE_CYCLES) -> DataFrame:
    """Per machine: mean and sample std of each sensor over its ``cycles`` earliest rows.

    A std that is undefined, zero, or from constant values becomes 1.0. The earliest rows
    are a per-machine top-k, which Spark limits within each task before the shuffle.
    """
    first = Window.partitionBy(*MACHINE).orderBy("cycle")
    early = rows.withColumn("_rk", F.row_number().over(first)).filter(F.col("_rk") <= cycles)
    aggs = []
    for s in sensors:
        sd = F.stddev_samp(s)
        aggs += [F.avg(s).alias(f"{s}__m"),
                 F.when(sd.isNull() | (sd == 0) | (F.min(s) == F.max(s)), F.lit(1.0)).otherwise(sd).alias(f"{s}__s")]
    return early.groupBy(*MACHINE).agg(*aggs)


def baselines_long(baselines: DataFrame, sensors: list[str]) -> DataFrame:
    return to_long(baselines, MACHINE, sensors, {"base_mean": "{s}__m", "base_std": "{s}__s"})


def baseline_normalize(rows: DataFrame, sensors: list[str], baselines: DataFrame | None = None,
                       stored: DataFrame | None = None, cycles: int = BASELINE_CYCLES,
                       parts: DataFrame | None = None) -> DataFrame:
    """``(x - mean) / (std + 1e-8)`` per machine.

    ``parts`` lists the machines' parts (``_bucket``) when ``rows`` are clustered by them: baselines then go to the
    rows, which aren't shuffled again.

    Machines present in ``stored`` (fitted on training machines) use those baselines; all
    others use their own earliest rows. Train and test never share a baseline because the
    machine key includes the split.
    """
    own = baselines if baselines is not None else unit_baselines(rows, sensors, cycles)
    if stored is not None:
        known = stored.select(*MACHINE, F.lit(True).alias("_known"),
                              *[F.col(c).alias(f"_k_{c}") for c in stored.columns if c not in MACHINE])
        own = own.join(known, MACHINE, "left").select(*MACHINE, *[
            F.when(F.col("_known"), F.col(f"_k_{c}")).otherwise(F.col(c)).alias(c) for c in own.columns if c not in MACHINE])
    joined = rows.join(own, MACHINE, "left") if parts is None else rows.join(parts.join(own, MACHINE), [*MACHINE, "_bucket"], "left")
    return joined.select(*[c for c in rows.columns if c not in sensors],
                         *[((F.col(s) - F.col(f"{s}__m")) / (F.col(f"{s}__s") + F.lit(1e-8))).alias(s)
                           for s in sensors])


# ------------------------------------------------------------------ regime scaling

def fit_regime_scalers(rows: DataFrame, sensors: list[str], fitted: Column | None = None) -> DataFrame:
    """Per dataset and regime: mean and population std of each sensor (std 1 when flat).

    Only rows that meet ``fitted`` count. Unlike a filter it leaves the plan of ``rows`` as it is, so that its
    shuffles can be shared with other uses of ``rows``.
    """
    fitted = fitted if fitted is not None else F.lit(True)
    aggs = []
    for s in sensors:
        x = F.when(fitted, F.col(s))
        sd = F.stddev_pop(x)
        aggs += [F.avg(x).alias(f"{s}__mu"),
                 F.when(sd.isNull() | (sd == 0) | (F.min(x) == F.max(x)), F.lit(1.0)).otherwise(sd).alias(f"{s}__sd")]
    scalers = rows.groupBy("dataset_id", "op_cluster").agg(F.count(F.when(fitted, 1)).alias("_fitted"), *aggs)
    return scalers.filter("_fitted > 0").drop("_fitted")


def apply_regime_scalers(rows: DataFrame, scalers: DataFrame, sensors: list[str],
                         scaled_datasets: list[str] | None = None) -> DataFrame:
    """Z-score within regime; regimes without a fit and unscaled datasets pass through.

    The scaler table has one row per dataset and regime, so it is broadcast.
    """
    joined = rows.join(F.broadcast(scalers), ["dataset_id", "op_cluster"], "left")
    active = F.col(f"{sensors[0]}__mu").isNotNull() | F.col(f"{sensors[0]}__sd").isNotNull() if sensors else F.lit(False)
    if scaled_datasets is not None:
        active = active & F.col("dataset_id").isin(scaled_datasets)
    out = []
    for s in sensors:
        out.append(F.when(active, (F.col(s) - F.col(f"{s}__mu")) / F.col(f"{s}__sd")).otherwise(F.col(s)).alias(s))
    return joined.select(*[c for c in rows.columns if c not in sensors], *out)
