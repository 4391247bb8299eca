"""Normalisation jobs: kept sensors, regimes, unit baselines and regime scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import normalize as N
from ..operators.features import to_long
from ..operators.sequence import bucket_of
from ..schema import CYCLE_KEY, INFORMATIVE_SENSORS as S, MACHINE, SENSORS, SETTINGS
from ..session import work_dir
from ..sources import tables as T
from . import sqlparts as Q


def _configs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return T.read_dataset_configs(spark, sf_dir)


def multi_regime(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _configs(spark, sf_dir).filter(F.col("operating_regimes") > 1).select("dataset_id")


def unit_baselines(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = N.unit_baselines(T.load_current_rows(spark, sf_dir), SENSORS)
    return N.baselines_long(base, SENSORS).select(*MACHINE, "sensor", "base_mean", "base_std")


UNIT_BASELINES_SQL = f"WITH e AS (SELECT * FROM ({Q.CURRENT_ROWS}) QUALIFY row_number() OVER " \
    "(PARTITION BY dataset_id, split, unit_id ORDER BY cycle) <= 5)\n" + "\nUNION ALL\n".join(
        f"SELECT dataset_id, split, unit_id, '{s}' AS sensor, avg({s}) AS base_mean, "
        f"CASE WHEN stddev_samp({s}) IS NULL OR stddev_samp({s}) = 0 OR min({s}) = max({s}) THEN 1.0 "
        f"ELSE stddev_samp({s}) END AS base_std FROM e GROUP BY ALL" for s in SENSORS)


def baseline_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = T.load_current_rows(spark, sf_dir).select(*CYCLE_KEY, *S)
    z = N.baseline_normalize(rows, S)
    return to_long(z, CYCLE_KEY, S, {"z": "{s}"})


BASELINE_NORMALIZE_SQL = f"""
WITH c AS ({Q.CURRENT_ROWS}),
e AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY dataset_id, split, unit_id ORDER BY cycle) <= 5),
b AS (SELECT dataset_id, split, unit_id, {", ".join(
    f"avg({s}) AS m_{s}, CASE WHEN stddev_samp({s}) IS NULL OR stddev_samp({s}) = 0 OR min({s}) = max({s}) THEN 1.0 ELSE stddev_samp({s}) END AS s_{s}"
    for s in S)} FROM e GROUP BY ALL)
""" + "\nUNION ALL\n".join(
    f"SELECT dataset_id, split, unit_id, cycle, '{s}' AS sensor, ({s} - m_{s}) / (s_{s} + 1e-8) AS z "
    f"FROM c JOIN b USING (dataset_id, split, unit_id)" for s in S)


def fit_regimes(spark: SparkSession, sf_dir: str, seed: int = 42, starts: int = 10) -> DataFrame:
    """k-means centroids of the rounded settings for every multi-regime dataset."""
    configs = _configs(spark, sf_dir).filter(F.col("operating_regimes") > 1)
    regimes = {r["dataset_id"]: int(r["operating_regimes"]) for r in configs.collect()}
    train = T.load_current_rows(spark, sf_dir, "train").select("dataset_id", *SETTINGS)
    return N.fit_regimes(train.filter(F.col("dataset_id").isin(list(regimes))), regimes, seed, starts)


def assign_regimes(spark: SparkSession, sf_dir: str, centroids: DataFrame | None = None) -> DataFrame:
    """Nearest operating-regime centroid per row; fitted on training rows unless given."""
    centroids = centroids if centroids is not None else fit_regimes(spark, sf_dir)
    rows = T.load_current_rows(spark, sf_dir).select(*CYCLE_KEY, *SETTINGS)
    return N.assign_regimes(rows, centroids, multi_regime(spark, sf_dir)).select(*CYCLE_KEY, "op_cluster")


def regime_scaled(spark: SparkSession, sf_dir: str, centroids: DataFrame | None = None,
                  sensors: list[str] | None = None) -> DataFrame:
    """Baseline-normalised readings z-scored within regime (wide, one column per sensor)."""
    sensors = sensors or S
    centroids = centroids if centroids is not None else fit_regimes(spark, sf_dir)
    raw = T.read_engine_cycles(spark, sf_dir)
    rows = T.clustered_current_rows(raw, bucket_of("cycle")).select(*CYCLE_KEY, "_bucket", *SETTINGS, *sensors)
    parts = raw.select(*MACHINE, bucket_of("cycle").alias("_bucket")).distinct()
    multi = multi_regime(spark, sf_dir)
    z = N.assign_regimes(N.baseline_normalize(rows, sensors, parts=parts).drop("_bucket"), centroids, multi)
    scalers = N.fit_regime_scalers(z, sensors, F.col("split") == "train")
    scaled_ids = [r[0] for r in multi.collect()]
    return N.apply_regime_scalers(z, scalers, sensors, scaled_ids)


def regime_scale(spark: SparkSession, sf_dir: str, centroids: DataFrame | None = None) -> DataFrame:
    wide = regime_scaled(spark, sf_dir, centroids)
    return to_long(wide, CYCLE_KEY + ["op_cluster"], S, {"scaled": "{s}"}).select(
        *CYCLE_KEY, "sensor", "op_cluster", "scaled")


def save_preprocessing(rows: DataFrame, centroids: DataFrame, multi: DataFrame, store: str, sensors: list[str] = S) -> None:
    """Fit unit baselines and regime scalers on training ``rows`` and write them, with the centroids, to ``store``."""
    N.unit_baselines(rows, sensors).write.mode("overwrite").parquet(f"{store}/baselines")
    baselines = rows.sparkSession.read.parquet(f"{store}/baselines")
    z = N.assign_regimes(N.baseline_normalize(rows, sensors, baselines), centroids, multi)
    N.fit_regime_scalers(z, sensors).write.mode("overwrite").parquet(f"{store}/scalers")
    centroids.write.mode("overwrite").parquet(f"{store}/centroids")


def load_and_apply_preprocessing(rows: DataFrame, multi: DataFrame, store: str, sensors: list[str] = S) -> DataFrame:
    """``rows`` normalised with what :func:`save_preprocessing` stored; machines unknown to it use their own early rows."""
    read = rows.sparkSession.read
    z = N.baseline_normalize(rows, sensors, stored=read.parquet(f"{store}/baselines"))
    z = N.assign_regimes(z, read.parquet(f"{store}/centroids"), multi)
    return N.apply_regime_scalers(z, read.parquet(f"{store}/scalers"), sensors, [r[0] for r in multi.collect()])


def apply_saved_preprocessing(spark: SparkSession, sf_dir: str, centroids: DataFrame, since: str,
                              store: str | None = None) -> DataFrame:
    """Normalise telemetry received from ``since`` on with preprocessing fitted on what came before, saved and reloaded."""
    store = store or work_dir(spark, "preprocessing")
    raw, new = T.read_engine_cycles(spark, sf_dir), F.col("received_at") >= F.lit(since).cast("timestamp_ntz")
    multi, columns = multi_regime(spark, sf_dir), [*CYCLE_KEY, *SETTINGS, *S]
    save_preprocessing(T.current_rows(raw.filter(~new & (F.col("split") == "train"))).select(*columns), centroids, multi, store)
    wide = load_and_apply_preprocessing(T.current_rows(raw.filter(new)).select(*columns), multi, store)
    return to_long(wide, CYCLE_KEY + ["op_cluster"], S, {"scaled": "{s}"}).select(
        *CYCLE_KEY, "sensor", "op_cluster", "scaled")


def apply_saved_preprocessing_sql(centroids: list[tuple], since: str) -> str:
    """Reference SQL for :func:`apply_saved_preprocessing` with fixed (id, c1, c2, c3) centroids."""
    old, new = (Q.CURRENT_ROWS.replace("FROM engine_cycles", f"FROM engine_cycles WHERE received_at {op} TIMESTAMP '{since}'") for op in ("<", ">="))
    regimes = assign_regimes_sql(centroids)
    spread = lambda f, x: f"CASE WHEN {f}({x}) IS NULL OR {f}({x}) = 0 OR min({x}) = max({x}) THEN 1.0 ELSE {f}({x}) END"
    long = lambda rows: f"SELECT * FROM (SELECT dataset_id, split, unit_id, cycle, {', '.join(S)} FROM ({rows})) UNPIVOT INCLUDE NULLS (x FOR sensor IN ({', '.join(S)}))"
    early = "QUALIFY dense_rank() OVER (PARTITION BY dataset_id, split, unit_id ORDER BY cycle) <= 5"
    base = f"dataset_id, split, unit_id, sensor, avg(x) AS m, {spread('stddev_samp', 'x')} AS s"
    return f"""
WITH o AS ({long(old)}), n AS ({long(new)}),
ro AS ({regimes.replace(Q.CURRENT_ROWS, old)}), rn AS ({regimes.replace(Q.CURRENT_ROWS, new)}),
saved AS (SELECT {base} FROM (SELECT * FROM o WHERE split = 'train' {early}) GROUP BY ALL),
own AS (SELECT {base} FROM (SELECT * FROM n {early}) GROUP BY ALL),
b AS (SELECT * FROM saved UNION ALL SELECT * FROM own ANTI JOIN saved USING (dataset_id, split, unit_id)),
f AS (SELECT dataset_id, op_cluster, sensor, avg(z) AS mu, {spread('stddev_pop', 'z')} AS sd FROM (
        SELECT dataset_id, op_cluster, sensor, (x - m) / (s + 1e-8) AS z FROM o JOIN saved USING (dataset_id, split, unit_id, sensor)
        JOIN ro USING (dataset_id, split, unit_id, cycle)) GROUP BY ALL)
SELECT dataset_id, split, unit_id, cycle, sensor, op_cluster,
  CASE WHEN sd IS NULL OR dataset_id NOT IN (SELECT dataset_id FROM dataset_configs WHERE operating_regimes > 1)
    THEN (x - m) / (s + 1e-8) ELSE ((x - m) / (s + 1e-8) - mu) / sd END AS scaled
FROM n JOIN b USING (dataset_id, split, unit_id, sensor) JOIN rn USING (dataset_id, split, unit_id, cycle)
LEFT JOIN f USING (dataset_id, op_cluster, sensor)
"""


def select_sensors(spark: SparkSession, sf_dir: str, drop: list[str] | None = None) -> DataFrame:
    """Keys, settings and the sensors left after ``drop`` (default: each dataset's prior list)."""
    rows = T.load_current_rows(spark, sf_dir).drop("received_at")
    if drop is None:
        prior = _configs(spark, sf_dir).select(F.explode("prior_drop_sensors")).distinct().collect()
        drop = [r[0] for r in prior]
    return N.select_sensors(rows, drop)


def select_sensors_sql(drop: list[str]) -> str:
    keep = [s for s in SENSORS if s not in set(drop)]
    return f"SELECT dataset_id, split, unit_id, cycle, {', '.join(SETTINGS + keep)} FROM ({Q.CURRENT_ROWS})"


def assign_regimes_sql(centroids: list[tuple]) -> str:
    """Reference SQL for :func:`assign_regimes` with fixed (id, c1, c2, c3) centroids."""
    r = ["round_even(op_setting_1 * 100, 0) / 100", "round_even(op_setting_2 * 100, 0) / 100",
         "round_even(op_setting_3 * 100, 0) / 100"]
    dists = ", ".join(
        "{'d': " + " + ".join(f"({x} - {c}) * ({x} - {c})" for x, c in zip(r, cc[1:])) + f", 'id': {cc[0]}}}"
        for cc in sorted(centroids))
    return (f"SELECT dataset_id, split, unit_id, cycle, CAST(CASE WHEN dataset_id IN (SELECT dataset_id FROM "
            f"dataset_configs WHERE operating_regimes > 1) THEN list_min([{dists}]).id ELSE 0 END AS INTEGER) AS op_cluster "
            f"FROM ({Q.CURRENT_ROWS})")
