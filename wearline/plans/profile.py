"""Dataset profiling: sensor spread, sensor selection, run lengths and settings.

All profiles are grouped aggregates over the current rows (map-side partial
aggregation, so a hot machine costs nothing extra); per-sensor results are
unpivoted from one wide aggregate rather than computed sensor by sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import labels as L
from ..operators.features import to_long
from ..schema import MACHINE, SENSORS, SETTINGS
from ..session import work_dir
from ..sources import tables as T
from . import sqlparts as Q

NEAR_CONSTANT_STD = 1e-6
STABLE_SETTING_STD = 1e-4
SPLIT = ["dataset_id", "split"]


def round2(col):
    """Round to 2 decimals half to even on the stored double (``rint(x * 100) / 100``)."""
    return F.rint(col * F.lit(100.0)) / F.lit(100.0)


def sensor_spread(rows: DataFrame, group: list[str]) -> DataFrame:
    """One row per group and sensor with sample std, min and max of the non-null values."""
    wide = rows.groupBy(*group).agg(
        *[F.stddev_samp(s).alias(f"{s}__std") for s in SENSORS],
        *[F.min(s).alias(f"{s}__min") for s in SENSORS],
        *[F.max(s).alias(f"{s}__max") for s in SENSORS])
    return to_long(wide, group, SENSORS, {"std": "{s}__std", "min_value": "{s}__min", "max_value": "{s}__max"})


def spread_status(std, lo, hi):
    return (F.when(std.isNull() | (lo == hi), "constant")
             .when(std < NEAR_CONSTANT_STD, "near_constant").otherwise("informative"))


def sensor_variance_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    prof = sensor_spread(T.load_current_rows(spark, sf_dir), SPLIT)
    return prof.withColumn("status", spread_status(F.col("std"), F.col("min_value"), F.col("max_value")))


SENSOR_VARIANCE_PROFILE_SQL = f"WITH c AS ({Q.CURRENT_ROWS})\n" + "\nUNION ALL\n".join(
    f"SELECT dataset_id, split, '{s}' AS sensor, stddev_samp({s}) AS std, min({s}) AS min_value, max({s}) AS max_value, "
    f"CASE WHEN stddev_samp({s}) IS NULL OR min({s}) = max({s}) THEN 'constant' "
    f"WHEN stddev_samp({s}) < 1e-6 THEN 'near_constant' ELSE 'informative' END AS status FROM c GROUP BY ALL"
    for s in SENSORS)


def sensor_number(col):
    return F.regexp_extract(col, r"(\d+)$", 1).cast("int")


def selection_table(rows: DataFrame, configs: DataFrame) -> DataFrame:
    """Per configured dataset and sensor: kept, its 1-based position among kept sensors, spectral."""
    prof = sensor_spread(rows, SPLIT).withColumn(
        "flat", F.col("std").isNull() | (F.col("std") < NEAR_CONSTANT_STD) | (F.col("min_value") == F.col("max_value")))
    ok = prof.groupBy("dataset_id", "sensor").agg(
        F.count_if((F.col("split") == "train") & ~F.col("flat")).alias("_train_ok"),
        F.count_if((F.col("split") == "test") & ~F.col("flat")).alias("_test_ok"))
    grid = F.broadcast(configs.select("dataset_id", "prior_drop_sensors")).crossJoin(
        F.broadcast(rows.sparkSession.createDataFrame([(s,) for s in SENSORS], "sensor string")))
    kept = ((F.coalesce(F.col("_train_ok"), F.lit(0)) > 0) & (F.coalesce(F.col("_test_ok"), F.lit(0)) > 0)
            & ~F.array_contains(F.col("prior_drop_sensors"), F.col("sensor")))
    table = grid.join(ok, ["dataset_id", "sensor"], "left").withColumn("kept", kept)
    w = Window.partitionBy("dataset_id", "kept").orderBy(sensor_number(F.col("sensor")))
    pos = F.when(F.col("kept"), F.row_number().over(w))
    return table.select("dataset_id", "sensor", "kept", pos.alias("position"),
                        (F.col("kept") & (pos <= 5)).alias("spectral"))


def sensor_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    return selection_table(T.load_current_rows(spark, sf_dir), T.read_dataset_configs(spark, sf_dir))


def dataset_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = T.read_engine_cycles(spark, sf_dir)
    cur = T.current_rows(raw).groupBy(*SPLIT).agg(F.count(F.lit(1)).alias("rows"),
                                                   F.count_distinct("unit_id").alias("units"))
    raw_counts = raw.groupBy(*SPLIT).agg(F.count(F.lit(1)).alias("raw_rows"))
    return cur.join(raw_counts, SPLIT).select(*SPLIT, "rows", "units", "raw_rows")


DATASET_SUMMARY_SQL = f"""
SELECT c.dataset_id, c.split, c.rows, c.units, r.raw_rows FROM
 (SELECT dataset_id, split, count(*) AS rows, count(DISTINCT unit_id) AS units FROM ({Q.CURRENT_ROWS}) GROUP BY ALL) c
 JOIN (SELECT dataset_id, split, count(*) AS raw_rows FROM engine_cycles GROUP BY ALL) r USING (dataset_id, split)
"""


def run_length_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    last = L.last_cycles(T.load_current_rows(spark, sf_dir).select("dataset_id", "split", "unit_id", "cycle"))
    return last.groupBy(*SPLIT).agg(
        F.count(F.lit(1)).alias("units"), F.min("last_cycle").alias("min_length"),
        F.max("last_cycle").alias("max_length"), F.avg("last_cycle").alias("mean_length"),
        F.median("last_cycle").alias("median_length"), F.stddev_samp("last_cycle").alias("std_length"))


RUN_LENGTH_STATS_SQL = f"""
SELECT dataset_id, split, count(*) AS units, min(l) AS min_length, max(l) AS max_length, avg(l) AS mean_length,
  median(l) AS median_length, stddev_samp(l) AS std_length
FROM (SELECT dataset_id, split, unit_id, max(cycle) AS l FROM ({Q.CURRENT_ROWS}) GROUP BY ALL) GROUP BY ALL
"""


def implied_failure_cycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    test = T.load_current_rows(spark, sf_dir, "test").select("dataset_id", "split", "unit_id", "cycle")
    pairs = L.match_end_labels(test, T.read_end_labels(spark, sf_dir), require_equal_counts=False)
    fail = F.col("last_cycle") + F.col("rul_end")
    return pairs.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("matched"), F.min(fail).alias("min_cycle"), F.max(fail).alias("max_cycle"),
        F.avg(fail).alias("mean_cycle"), F.median(fail).alias("median_cycle"))


IMPLIED_FAILURE_CYCLE_SQL = f"""
WITH m AS (SELECT dataset_id, unit_id, max(cycle) AS last_cycle,
             row_number() OVER (PARTITION BY dataset_id ORDER BY unit_id) AS i
           FROM ({Q.CURRENT_ROWS}) WHERE split = 'test' GROUP BY dataset_id, unit_id),
l AS (SELECT dataset_id, rul, row_number() OVER (PARTITION BY dataset_id ORDER BY line_no) AS i
      FROM (SELECT DISTINCT dataset_id, line_no, rul FROM end_labels))
SELECT dataset_id, count(*) AS matched, min(f) AS min_cycle, max(f) AS max_cycle, avg(f) AS mean_cycle,
  median(f) AS median_cycle
FROM (SELECT m.dataset_id, m.last_cycle + l.rul AS f FROM m JOIN l USING (dataset_id, i)) GROUP BY dataset_id
"""


def end_label_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return T.read_end_labels(spark, sf_dir).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("labels"), F.min("rul").alias("min_rul"), F.max("rul").alias("max_rul"),
        F.avg("rul").alias("mean_rul"), F.median("rul").alias("median_rul"))


END_LABEL_STATS_SQL = """
SELECT dataset_id, count(*) AS labels, min(rul) AS min_rul, max(rul) AS max_rul, avg(rul) AS mean_rul,
  median(rul) AS median_rul FROM end_labels GROUP BY dataset_id
"""


def setting_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    train = T.load_current_rows(spark, sf_dir, "train")
    triplet = F.struct(*[round2(F.col(c)) for c in SETTINGS])
    return train.groupBy("dataset_id").agg(
        *[F.count_distinct(c).alias(f"distinct_{i}") for i, c in enumerate(SETTINGS, 1)],
        F.count_distinct(triplet).alias("triplets"))


SETTING_CARDINALITY_SQL = f"""
SELECT dataset_id, count(DISTINCT op_setting_1) AS distinct_1, count(DISTINCT op_setting_2) AS distinct_2,
  count(DISTINCT op_setting_3) AS distinct_3,
  count(DISTINCT (round_even(op_setting_1 * 100, 0) / 100 + 0.0, round_even(op_setting_2 * 100, 0) / 100 + 0.0,
                  round_even(op_setting_3 * 100, 0) / 100 + 0.0)) AS triplets
FROM ({Q.CURRENT_ROWS}) WHERE split = 'train' GROUP BY dataset_id
"""


def unit_setting_stability(train_rows: DataFrame) -> DataFrame:
    """Per training machine: True when every setting's sample std is below the bound."""
    stds = [F.stddev_samp(c) for c in SETTINGS]
    stable = F.lit(True)
    for sd in stds:
        stable = stable & F.coalesce(sd < STABLE_SETTING_STD, F.lit(False))
    return train_rows.groupBy(*MACHINE).agg(stable.alias("stable"))


def setting_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    per_unit = unit_setting_stability(T.load_current_rows(spark, sf_dir, "train"))
    return per_unit.groupBy("dataset_id").agg(F.bool_and("stable").alias("stable"),
                                              F.count_if(~F.col("stable")).alias("unstable_units"))


SETTING_STABILITY_SQL = f"""
SELECT dataset_id, bool_and(s) AS stable, count(*) FILTER (WHERE NOT s) AS unstable_units FROM (
  SELECT dataset_id, unit_id, coalesce(stddev_samp(op_setting_1) < 1e-4, false)
    AND coalesce(stddev_samp(op_setting_2) < 1e-4, false) AND coalesce(stddev_samp(op_setting_3) < 1e-4, false) AS s
  FROM ({Q.CURRENT_ROWS}) WHERE split = 'train' GROUP BY dataset_id, unit_id) GROUP BY dataset_id
"""


def approx_sensor_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per sensor (mergeable sketches per task)."""
    rows = T.load_current_rows(spark, sf_dir)
    wide = rows.groupBy(*SPLIT).agg(
        *[F.count(s).alias(f"{s}__n") for s in SENSORS],
        *[F.percentile_approx(s, [0.05, 0.5, 0.95], accuracy).alias(f"{s}__q") for s in SENSORS])
    long = to_long(wide, SPLIT, SENSORS, {"n_values": "{s}__n", "_q": "{s}__q"})
    return long.select(*SPLIT, "sensor", "n_values", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                       F.col("_q")[2].alias("p95"))


def approx_active_machines(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct machines per dataset and arrival day (HyperLogLog++)."""
    raw = T.read_engine_cycles(spark, sf_dir)
    return (raw.groupBy("dataset_id", F.to_date("received_at").alias("day"))
               .agg(F.approx_count_distinct(F.concat_ws("\u0001", "split", F.col("unit_id").cast("string")), rsd)
                    .alias("machines"), F.count(F.lit(1)).alias("rows")))


def profile_table(rows: DataFrame, configs: DataFrame) -> DataFrame:
    """One profile record per configured dataset, with the settings derived for preprocessing."""
    counts = rows.groupBy("dataset_id").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_distinct(F.when(F.col("split") == "train", F.col("unit_id"))).alias("train_units"),
        F.count_distinct(F.when(F.col("split") == "test", F.col("unit_id"))).alias("test_units"))
    sel = selection_table(rows, configs).filter("kept").groupBy("dataset_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "sensor"))).alias("_k"))
    sel = sel.select("dataset_id", F.transform("_k", lambda x: x["sensor"]).alias("kept_sensors"))
    train = rows.filter(F.col("split") == "train")
    stable = unit_setting_stability(train).groupBy("dataset_id").agg(F.bool_and("stable").alias("settings_stable"))
    triplets = train.groupBy("dataset_id").agg(
        F.count_distinct(F.struct(*[round2(F.col(c)) for c in SETTINGS])).alias("setting_triplets"))
    runs = L.last_cycles(train.select(*MACHINE, "cycle")).groupBy("dataset_id").agg(
        F.min("last_cycle").alias("min_run_length"), F.max("last_cycle").alias("max_run_length"))
    out = (configs.select("dataset_id", "operating_regimes", "rul_cap", "failure_horizons")
           .join(counts, "dataset_id", "left").join(sel, "dataset_id", "left")
           .join(stable, "dataset_id", "left").join(triplets, "dataset_id", "left").join(runs, "dataset_id", "left"))
    kept = F.coalesce(F.col("kept_sensors"), F.array().cast("array<string>"))
    return out.select(
        "dataset_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ["train_rows", "test_rows", "train_units", "test_units"]],
        kept.alias("kept_sensors"), F.slice(kept, 1, 5).alias("spectral_sensors"),
        (F.col("operating_regimes") > 1).alias("regime_scaling"),
        F.coalesce(F.col("settings_stable"), F.lit(False)).alias("settings_stable"),
        F.coalesce(F.col("setting_triplets"), F.lit(0)).cast("long").alias("setting_triplets"),
        "min_run_length", "max_run_length", "rul_cap", "failure_horizons")


def profile_datasets(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Profile every configured dataset and write one record per dataset to ``output``."""
    table = profile_table(T.load_current_rows(spark, sf_dir), T.read_dataset_configs(spark, sf_dir))
    output = output or work_dir(spark, "profiles")
    table.write.mode("overwrite").partitionBy("dataset_id").parquet(output)
    return spark.read.parquet(output).select(*table.columns)


def kept_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per dataset: kept sensors in numeric order (a few rows, broadcast where joined)."""
    sel = selection_table(T.load_current_rows(spark, sf_dir), T.read_dataset_configs(spark, sf_dir))
    return (sel.filter("kept").groupBy("dataset_id")
               .agg(F.sort_array(F.collect_list(F.struct("position", "sensor"))).alias("_k"))
               .select("dataset_id", F.transform("_k", lambda x: x["sensor"]).alias("kept_sensors")))
