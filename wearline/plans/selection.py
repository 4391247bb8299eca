"""Row and machine selection jobs over the training telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import labels as L
from ..operators import selection as SEL
from ..operators.features import to_long
from ..schema import CYCLE_KEY, MACHINE, RUL_CAP, SENSORS
from ..sources import tables as T
from . import sqlparts as Q


def _train(spark: SparkSession, sf_dir: str) -> DataFrame:
    return T.load_current_rows(spark, sf_dir, "train")


def split_units(spark: SparkSession, sf_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    machines = _train(spark, sf_dir).select(*MACHINE).distinct()
    return SEL.split_units(machines, fraction, seed, group=["dataset_id"]).select(*MACHINE, "fold")


def holdout_unit_rows(spark: SparkSession, sf_dir: str, units: DataFrame) -> DataFrame:
    """Current training rows of the machines listed in ``units`` (dataset_id, unit_id)."""
    wanted = units.select("dataset_id", "unit_id").distinct()
    return (_train(spark, sf_dir).select(*CYCLE_KEY, "sensor_2")
            .join(wanted, ["dataset_id", "unit_id"], "left_semi"))


def cap_rows(spark: SparkSession, sf_dir: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    return SEL.cap_rows(_train(spark, sf_dir).select(*CYCLE_KEY), CYCLE_KEY, n, seed)


def _train_rul(spark: SparkSession, sf_dir: str, cap: int = RUL_CAP) -> DataFrame:
    return L.rul_run_to_failure(_train(spark, sf_dir).select(*CYCLE_KEY), cap)


def balanced_weights(spark: SparkSession, sf_dir: str, horizon: int = 30) -> DataFrame:
    rows = _train_rul(spark, sf_dir).withColumn("label", (F.col("rul") <= horizon).cast("int"))
    return SEL.balanced_weights(rows, "label", []).select(*CYCLE_KEY, "label", "weight")


BALANCED_WEIGHTS_SQL = f"""
WITH r AS (SELECT dataset_id, split, unit_id, cycle,
             CAST(least(max(cycle) OVER (PARTITION BY dataset_id, split, unit_id) - cycle, 125) <= 30 AS INTEGER) AS label
           FROM ({Q.CURRENT_ROWS}) WHERE split = 'train')
SELECT dataset_id, split, unit_id, cycle, label,
  (SELECT count(*) FROM r) / ((SELECT count(DISTINCT label) FROM r) * count(*) OVER (PARTITION BY label)) AS weight FROM r
"""


def top_variance_features(spark: SparkSession, sf_dir: str, limit: int = 40,
                          candidates: list[str] | None = None) -> DataFrame:
    """Up to ``limit`` candidate features with the greatest sample variance (NULL read as 0)."""
    candidates = candidates or SENSORS
    wide = _train(spark, sf_dir).groupBy("dataset_id").agg(
        *[F.var_samp(F.coalesce(F.col(c), F.lit(0.0))).alias(f"{c}__v") for c in candidates])
    long = to_long(wide, ["dataset_id"], candidates, {"variance": "{s}__v"}).withColumnRenamed("sensor", "feature")
    w = Window.partitionBy("dataset_id").orderBy(F.col("variance").desc_nulls_last(), "feature")
    ranked = long.withColumn("_rank", F.row_number().over(w))
    keep = F.lit(len(candidates) <= limit) | (F.col("_rank") <= limit)
    return ranked.filter(keep).select("dataset_id", "feature", "variance")


def healthy_rows(spark: SparkSession, sf_dir: str, min_rul: int = 30) -> DataFrame:
    rows = _train_rul(spark, sf_dir)
    any_healthy = rows.groupBy("dataset_id").agg(F.max((F.col("rul") >= min_rul).cast("int")).alias("_any"))
    return (rows.join(F.broadcast(any_healthy), "dataset_id")
                .filter((F.col("rul") >= min_rul) | (F.col("_any") == 0))
                .select(*CYCLE_KEY, "rul"))


HEALTHY_ROWS_SQL = f"""
WITH r AS (SELECT dataset_id, split, unit_id, cycle,
             least(max(cycle) OVER (PARTITION BY dataset_id, split, unit_id) - cycle, 125) AS rul
           FROM ({Q.CURRENT_ROWS}) WHERE split = 'train')
SELECT * FROM r WHERE rul >= 30 OR dataset_id NOT IN (SELECT dataset_id FROM r WHERE rul >= 30)
"""
