"""How far the readings of machines to be scored have moved from those that models were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import SENSORS
from ..sources import tables as T
from . import sqlparts as Q

SLICES = 256


def telemetry_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic of train and test readings per dataset and sensor.

    Distinct readings are cut into slices at approximate quantiles. Running sums go over the slices
    first and inside each slice second, so no task sorts all readings of a sensor.
    """
    rows = T.load_current_rows(spark, sf_dir).select("dataset_id", "split", *SENSORS)
    long = rows.select("dataset_id", "split", F.explode(F.array(*[
        F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in SENSORS])).alias("r")).select(
        "dataset_id", "split", "r.sensor", "r.value")
    values = long.filter("value IS NOT NULL").groupBy("dataset_id", "sensor", "value").agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test"))
    cuts = values.groupBy("dataset_id", "sensor").agg(
        F.percentile_approx("value", [k / SLICES for k in range(1, SLICES)], 2000).alias("cuts"))
    sliced = values.join(F.broadcast(cuts), ["dataset_id", "sensor"]).withColumn(
        "slice", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")
    group = ["dataset_id", "sensor"]
    sums = sliced.groupBy(*group, "slice").agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
    order = Window.partitionBy(*group).orderBy("slice")
    total = Window.partitionBy(*group)
    before = sums.select(*group, "slice", *[f for s in ("train", "test") for f in (
        (F.sum(s).over(order) - F.col(s)).alias(f"{s}_before"), F.sum(s).over(total).alias(f"{s}_readings"))])
    inside = Window.partitionBy(*group, "slice").orderBy("value")
    upto = lambda s: (F.col(f"{s}_before") + F.sum(s).over(inside)) / F.nullif(F.col(f"{s}_readings"), F.lit(0))
    apart = sliced.join(F.broadcast(before), [*group, "slice"]).select(
        *group, "train_readings", "test_readings", F.abs(upto("train") - upto("test")).alias("apart"))
    found = apart.groupBy(*group).agg(F.max("train_readings").alias("train_readings"), F.max("test_readings").alias("test_readings"),
                                      F.max("apart").alias("drift"))
    every = rows.select("dataset_id").distinct().select("dataset_id", F.explode(F.array(*map(F.lit, SENSORS))).alias("sensor"))
    return every.join(found, group, "left").select(*group, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("train_readings", "test_readings")], "drift")


TELEMETRY_DRIFT_SQL = f"""
WITH v AS (UNPIVOT (SELECT dataset_id, split, {', '.join(SENSORS)} FROM ({Q.CURRENT_ROWS})) ON {', '.join(SENSORS)} INTO NAME sensor VALUE value),
n AS (SELECT dataset_id, sensor, count(*) FILTER (WHERE split = 'train') AS a, count(*) FILTER (WHERE split = 'test') AS b FROM v GROUP BY ALL),
f AS (SELECT dataset_id, sensor, count(*) FILTER (WHERE split = 'train') OVER w AS fa, count(*) FILTER (WHERE split = 'test') OVER w AS fb
      FROM v WINDOW w AS (PARTITION BY dataset_id, sensor ORDER BY value)),
d AS (SELECT dataset_id, sensor, CASE WHEN any_value(a) > 0 AND any_value(b) > 0 THEN max(abs(fa / a - fb / b)) END AS drift
      FROM f JOIN n USING (dataset_id, sensor) GROUP BY ALL)
SELECT k.dataset_id, s.sensor, coalesce(a, 0) AS train_readings, coalesce(b, 0) AS test_readings, drift
FROM (SELECT DISTINCT dataset_id FROM engine_cycles) k CROSS JOIN (SELECT unnest({SENSORS}) AS sensor) s
LEFT JOIN n USING (dataset_id, sensor) LEFT JOIN d USING (dataset_id, sensor)
"""
