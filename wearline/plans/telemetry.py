"""Jobs over telemetry: labels, window features, sequences and snapshots.

Every job starts from the current rows (one per machine and cycle, latest
reading) and, where rows must be seen in cycle order, from a chunked
:class:`~wearline.operators.sequence.Sequence`, so no machine's history has to fit
in one task. Long outputs (one row per reading and sensor) are produced by a
single ``explode`` of an array of structs after the wide projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as FE
from ..operators import labels as L
from ..operators.sequence import Sequence, bucket_of, positioned_current_rows
from ..schema import CYCLE_KEY, INFORMATIVE_SENSORS as S, MACHINE, RUL_CAP, SENSORS, SEQUENCE_LENGTH
from ..schema import SPECTRAL_SENSORS
from ..sources import tables as T
from . import sqlparts as Q

WINDOWS = (5, 10, 30)


def _sequence(rows: DataFrame, halo: int) -> Sequence:
    return Sequence(rows, halo, positioned="pos" in rows.columns)


def _ordered_rows(spark: SparkSession, sf_dir: str, split: str | None = None, with_last: bool = False) -> DataFrame:
    """Current rows with their position per machine, shuffled once by (machine, cycle bucket)."""
    raw = T.read_engine_cycles(spark, sf_dir)
    if split is not None:
        raw = raw.filter(F.col("split") == split)
    return positioned_current_rows(raw, with_last=with_last)


def _train_rul(rows: DataFrame, cap: int = RUL_CAP) -> DataFrame:
    return rows.withColumn("rul", F.least(F.col("last_cycle") - F.col("cycle"), F.lit(cap))).drop("last_cycle")


def _long(df: DataFrame, fields: dict[str, str], sensors=S) -> DataFrame:
    return FE.to_long(df, CYCLE_KEY, list(sensors), fields)


# ------------------------------------------------------------------ window features

def _rolling(spark: SparkSession, sf_dir: str, kind: str) -> DataFrame:
    seq = _sequence(_ordered_rows(spark, sf_dir), max(WINDOWS) - 1)
    return _long(FE.rolling(seq, S, kind, WINDOWS), {f"{kind}_{k}": "{s}_" + str(k) for k in WINDOWS})


def rolling_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _rolling(spark, sf_dir, "mean")


def rolling_std(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _rolling(spark, sf_dir, "std")


def lag_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    seq = _sequence(_ordered_rows(spark, sf_dir), 5)
    cols = [FE.lag_col(s, seq, n).alias(f"{s}_l{n}") for s in S for n in (1, 3, 5)]
    cols += [FE.delta_col(s, seq).alias(f"{s}_d1") for s in S]
    wide = seq.finish(seq.df.select(*CYCLE_KEY, "pos", *cols))
    return _long(wide, {"lag_1": "{s}_l1", "lag_3": "{s}_l3", "lag_5": "{s}_l5", "delta_1": "{s}_d1"})


def rolling_slope(spark: SparkSession, sf_dir: str) -> DataFrame:
    seq = _sequence(_ordered_rows(spark, sf_dir), max(WINDOWS) - 1)
    slopes = FE.add_rolling_slopes(seq, seq.df.select(*CYCLE_KEY, "pos", "_chunk", "_halo", *S), S, WINDOWS,
                                   "{s}_t{k}")
    wide = seq.finish(slopes)
    return _long(wide, {f"slope_{k}": "{s}_t" + str(k) for k in WINDOWS})


def spectral_power(spark: SparkSession, sf_dir: str) -> DataFrame:
    seq = _sequence(_ordered_rows(spark, sf_dir), 9)
    cols = [FE.spectral_power_col(s, seq, 10).alias(f"{s}_p") for s in SPECTRAL_SENSORS]
    wide = seq.finish(seq.df.select(*CYCLE_KEY, "pos", *cols))
    return _long(wide, {"power": "{s}_p"}, SPECTRAL_SENSORS)


def degradation_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = T.load_current_rows(spark, sf_dir).select(*CYCLE_KEY, *S)
    return FE.degradation_index(rows, S, MACHINE).select(*CYCLE_KEY, "degradation_index")


def degradation_index_global(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = T.load_current_rows(spark, sf_dir).select(*CYCLE_KEY, *SENSORS)
    return FE.degradation_index(rows, SENSORS, ["dataset_id", "split"]).select(*CYCLE_KEY, "degradation_index")


def causal_degradation_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Degradation index that only knows a machine's past, for training features that don't leak its future."""
    raw = T.read_engine_cycles(spark, sf_dir).filter("cycle IS NOT NULL")
    rows = T.clustered_current_rows(raw, bucket_of("cycle")).select(*CYCLE_KEY, "_bucket", *S)
    return FE.causal_degradation_index(rows).select(*CYCLE_KEY, "causal_index")


_PAST_TERMS = ", ".join(
    f"CASE WHEN {s} IS NULL OR count({s}) OVER w < 2 THEN NULL WHEN min({s}) OVER w = max({s}) OVER w THEN 0 "
    f"ELSE abs({s} - avg({s}) OVER w) / (stddev_samp({s}) OVER w + 1e-8) END" for s in S)
CAUSAL_DEGRADATION_INDEX_SQL = f"""
SELECT dataset_id, split, unit_id, cycle, list_avg(list_filter([{_PAST_TERMS}], lambda x: x IS NOT NULL)) AS causal_index
FROM ({Q.CURRENT_ROWS}) WINDOW w AS (PARTITION BY dataset_id, split, unit_id ORDER BY cycle)
"""


def _readings(sensors=S):
    return F.array(*[F.coalesce(F.col(s), F.lit(0.0)) for s in sensors])


def training_sequences(spark: SparkSession, sf_dir: str, length: int = SEQUENCE_LENGTH,
                       cap: int = RUL_CAP) -> DataFrame:
    """Every full window of ``length`` rows of a training machine, with the next row's RUL."""
    rows = _train_rul(_ordered_rows(spark, sf_dir, "train", with_last=True), cap)
    seq = _sequence(rows.withColumn("_r", _readings()), length)
    window = F.collect_list("_r").over(seq.frame(length, end=-1))
    out = seq.finish(seq.df.select(*CYCLE_KEY, "pos", "rul", window.alias("window")))
    return (out.filter(F.size("window") == length)
               .select(*CYCLE_KEY, "window", F.col("rul").alias("target")))


def padded_sequences(spark: SparkSession, sf_dir: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The ``length``-row window ending at every row, left-padded with the machine's first row."""
    rows = _ordered_rows(spark, sf_dir).withColumn("_r", _readings())
    return pad_windows(rows, length).select(*CYCLE_KEY, "window")


def pad_windows(rows: DataFrame, length: int = SEQUENCE_LENGTH, readings: str = "_r") -> DataFrame:
    seq = _sequence(rows, length - 1)
    w = F.collect_list(readings).over(seq.frame(length))
    out = seq.finish(seq.df.select("*", w.alias("_w")))
    padded = F.concat(F.array_repeat(F.col("_w")[0], F.lit(length) - F.size("_w")), F.col("_w"))
    return out.withColumn("window", padded).drop("_w")


def sensor_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each machine's greatest-cycle row as a map of its non-missing sensor readings."""
    rows = T.load_current_rows(spark, sf_dir)
    latest = rows.groupBy(*MACHINE).agg(F.max(F.struct("cycle", *SENSORS)).alias("_l"))
    readings = F.map_filter(F.map_from_arrays(F.array(*[F.lit(s) for s in SENSORS]),
                                              F.array(*[F.col(f"_l.{s}") for s in SENSORS])),
                            lambda k, v: v.isNotNull())
    return latest.select(*MACHINE, F.col("_l.cycle").alias("cycle"), readings.alias("readings"))


# ------------------------------------------------------------------ labels and row selection

def rul_run_to_failure(spark: SparkSession, sf_dir: str, cap: int = RUL_CAP) -> DataFrame:
    rows = L.rul_run_to_failure(T.load_current_rows(spark, sf_dir, "train").select(*CYCLE_KEY), cap)
    return L.add_horizon_labels(rows).select(*CYCLE_KEY, "rul", "failure_30", "failure_72")


def rul_censored(spark: SparkSession, sf_dir: str, cap: int | None = RUL_CAP) -> DataFrame:
    test = T.load_current_rows(spark, sf_dir, "test").select(*CYCLE_KEY)
    return L.rul_censored(test, T.read_end_labels(spark, sf_dir), cap).select(*CYCLE_KEY, "rul")


def end_labels_by_unit(spark: SparkSession, sf_dir: str) -> DataFrame:
    test = T.load_current_rows(spark, sf_dir, "test").select(*CYCLE_KEY)
    labels = T.read_end_labels(spark, sf_dir)
    L.report_mismatches(test, labels)
    return L.match_end_labels(test, labels).select("dataset_id", "unit_id", "line_no", "last_cycle", "rul_end")


def failure_horizon_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per labelled row and configured horizon of its dataset."""
    configs = T.read_dataset_configs(spark, sf_dir).select("dataset_id", "rul_cap", "failure_horizons")
    rows = T.load_current_rows(spark, sf_dir).select(*CYCLE_KEY)
    train = L.rul_run_to_failure(rows.filter(F.col("split") == "train"), cap=None)
    test = L.rul_censored(rows.filter(F.col("split") == "test"), T.read_end_labels(spark, sf_dir), cap=None)
    labelled = train.unionByName(test).join(F.broadcast(configs), "dataset_id")
    return (labelled.withColumn("rul", F.least(F.col("rul"), F.col("rul_cap")))
                    .select(*CYCLE_KEY, F.explode("failure_horizons").alias("horizon"), "rul")
                    .withColumn("label", (F.col("rul") <= F.col("horizon")).cast("int")))


def survival_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = T.load_current_rows(spark, sf_dir).select(*CYCLE_KEY)
    return L.survival_labels(rows).select(*CYCLE_KEY, "duration", "event")


def degrading_rows(spark: SparkSession, sf_dir: str, cap: int = RUL_CAP) -> DataFrame:
    """Training rows below the life cap; their trailing mean still sees the dropped early rows."""
    rows = _train_rul(_ordered_rows(spark, sf_dir, "train", with_last=True), cap)
    seq = _sequence(rows, 29)
    out = seq.finish(seq.df.select(*CYCLE_KEY, "pos", "rul",
                                   FE.rolling_mean_col("sensor_2", seq, 30).alias("mean_30_sensor_2")))
    return out.filter(F.col("rul") < cap).select(*CYCLE_KEY, "rul", "mean_30_sensor_2")


def last_cycle_per_unit(spark: SparkSession, sf_dir: str, cap: int = RUL_CAP) -> DataFrame:
    rows = T.load_current_rows(spark, sf_dir)
    last = rows.groupBy(*MACHINE).agg(F.max(F.struct("cycle", "sensor_2", "sensor_3", "sensor_4")).alias("_l"))
    last = last.select(*MACHINE, "_l.cycle", "_l.sensor_2", "_l.sensor_3", "_l.sensor_4")
    labels = L.match_end_labels(rows.filter(F.col("split") == "test").select(*CYCLE_KEY),
                                T.read_end_labels(spark, sf_dir)).select(
        "dataset_id", "unit_id", F.lit("test").alias("split"), "rul_end")
    return (last.join(labels, MACHINE, "left")
                .withColumn("rul", F.when(F.col("split") == "train", F.lit(0).cast("long"))
                            .when(F.col("rul_end").isNotNull(), F.least(F.col("rul_end"), F.lit(cap))))
                .select(*CYCLE_KEY, "sensor_2", "sensor_3", "sensor_4", "rul"))


def non_terminal_rows(spark: SparkSession, sf_dir: str, cap: int = RUL_CAP) -> DataFrame:
    rows = L.with_last_cycle(T.load_current_rows(spark, sf_dir, "train").select(*CYCLE_KEY))
    return (rows.filter(F.col("cycle") < F.col("last_cycle"))
                .select(*CYCLE_KEY, F.least(F.col("last_cycle") - F.col("cycle"), F.lit(cap)).alias("rul")))


def asset_trajectory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each test machine's history with true (uncapped) remaining life and its latest predicted life.

    Where a dataset's end labels don't fit its machines in number, none can be trusted: the true life is null.
    """
    test = T.load_current_rows(spark, sf_dir, "test").select(*CYCLE_KEY, "sensor_2", "sensor_3")
    machines, labels = test.select(*CYCLE_KEY), T.read_end_labels(spark, sf_dir)
    L.report_mismatches(machines, labels)
    pairs = L.match_end_labels(machines, labels).select("dataset_id", "unit_id", "last_cycle", "rul_end")
    scores = T.read_unit_scores(spark, sf_dir)
    latest = (scores.groupBy("dataset_id", "unit_id")
                    .agg(F.max(F.struct("batch_id", "scored_at", "rul_pred")).alias("_s"))
                    .select("dataset_id", "unit_id", F.col("_s.rul_pred").alias("latest_rul_pred")))
    return (test.join(pairs, ["dataset_id", "unit_id"], "left")
                .join(latest, ["dataset_id", "unit_id"], "left")
                .select(*CYCLE_KEY, (F.col("rul_end") + F.col("last_cycle") - F.col("cycle")).alias("rul_true"),
                        "sensor_2", "sensor_3", "latest_rul_pred"))


# ------------------------------------------------------------------ reference SQL

def _frame(k: int, end: int = 0) -> str:
    tail = "CURRENT ROW" if end == 0 else f"{-end} PRECEDING"
    return f"OVER (PARTITION BY dataset_id, split, unit_id ORDER BY cycle ROWS BETWEEN {k - 1 - end} PRECEDING AND {tail})"


def _union_long(select_for_sensor, sensors=S) -> str:
    return "\nUNION ALL\n".join(select_for_sensor(s) for s in sensors)


ROLLING_MEAN_SQL = f"WITH c AS ({Q.CURRENT_ROWS})\n" + _union_long(
    lambda s: f"SELECT dataset_id, split, unit_id, cycle, '{s}' AS sensor, "
              + ", ".join(f"avg({s}) {_frame(k)} AS mean_{k}" for k in WINDOWS) + " FROM c")

ROLLING_STD_SQL = f"WITH c AS ({Q.CURRENT_ROWS})\n" + _union_long(
    lambda s: f"SELECT dataset_id, split, unit_id, cycle, '{s}' AS sensor, "
              + ", ".join(f"coalesce(stddev_samp({s}) {_frame(k)}, 0) AS std_{k}" for k in WINDOWS) + " FROM c")

_ORD = "OVER (PARTITION BY dataset_id, split, unit_id ORDER BY cycle)"
LAG_FEATURES_SQL = f"WITH c AS ({Q.CURRENT_ROWS})\n" + _union_long(
    lambda s: f"SELECT dataset_id, split, unit_id, cycle, '{s}' AS sensor, lag({s}, 1) {_ORD} AS lag_1, "
              f"lag({s}, 3) {_ORD} AS lag_3, lag({s}, 5) {_ORD} AS lag_5, {s} - lag({s}, 1) {_ORD} AS delta_1 FROM c")

ROLLING_SLOPE_SQL = (f"WITH c AS (SELECT *, row_number() {_ORD} AS pos FROM ({Q.CURRENT_ROWS}))\n" + _union_long(
    lambda s: f"SELECT dataset_id, split, unit_id, cycle, '{s}' AS sensor, "
              + ", ".join(f"CASE WHEN count(*) {_frame(k)} >= 2 AND count({s}) {_frame(k)} = count(*) {_frame(k)} "
                          f"THEN coalesce(regr_slope({s}, pos) {_frame(k)}, 0) ELSE 0 END AS slope_{k}"
                          for k in WINDOWS) + " FROM c"))

SPECTRAL_POWER_SQL = (f"WITH c AS (SELECT *, row_number() {_ORD} AS pos FROM ({Q.CURRENT_ROWS}))\n" + _union_long(
    lambda s: f"SELECT dataset_id, split, unit_id, cycle, '{s}' AS sensor, "
              f"CASE WHEN count(*) {_frame(10)} >= 4 AND count({s}) {_frame(10)} = count(*) {_frame(10)} THEN "
              f"(count(*) {_frame(10)} ^ 2 * var_pop({s}) {_frame(10)} + CASE WHEN count(*) {_frame(10)} % 2 = 0 THEN "
              f"(sum(CASE WHEN pos % 2 = 0 THEN {s} ELSE -{s} END) {_frame(10)}) ^ 2 ELSE 0 END) / 2.0 "
              f"/ (count(*) {_frame(10)} // 2 + 1) ELSE 0 END AS power FROM c", SPECTRAL_SENSORS))


def _degradation_sql(sensors, part: str) -> str:
    def flat(s):
        return f"(min({s}) OVER (PARTITION BY {part}) = max({s}) OVER (PARTITION BY {part}))"
    terms = [f"abs({s} - CASE WHEN {flat(s)} THEN min({s}) OVER (PARTITION BY {part}) ELSE avg({s}) OVER (PARTITION BY {part}) END)"
             f" / (CASE WHEN {flat(s)} AND count({s}) OVER (PARTITION BY {part}) > 1 THEN 0 "
             f"ELSE stddev_samp({s}) OVER (PARTITION BY {part}) END + 1e-8)" for s in sensors]
    arr = "list_filter([" + ", ".join(terms) + "], lambda x: x IS NOT NULL)"
    return (f"SELECT dataset_id, split, unit_id, cycle, CASE WHEN len(t) > 0 THEN list_sum(t) / len(t) END AS degradation_index "
            f"FROM (SELECT *, {arr} AS t FROM ({Q.CURRENT_ROWS}))")


DEGRADATION_INDEX_SQL = _degradation_sql(S, "dataset_id, split, unit_id")
DEGRADATION_INDEX_GLOBAL_SQL = _degradation_sql(SENSORS, "dataset_id, split")

_READINGS_SQL = "[" + ", ".join(f"coalesce({s}, 0)" for s in S) + "]"
_TRAIN_RUL = ("least(max(cycle) OVER (PARTITION BY dataset_id, split, unit_id) - cycle, 125)")

TRAINING_SEQUENCES_SQL = f"""
SELECT dataset_id, split, unit_id, cycle, w AS window, rul AS target FROM (
  SELECT *, list(r) {_frame(30, -1)} AS w FROM (
    SELECT *, {_READINGS_SQL} AS r, {_TRAIN_RUL} AS rul FROM ({Q.CURRENT_ROWS}) WHERE split = 'train'))
WHERE len(w) = 30
"""

PADDED_SEQUENCES_SQL = f"""
SELECT dataset_id, split, unit_id, cycle, list_concat(list_resize([w[1]], 30 - len(w), w[1]), w) AS window FROM (
  SELECT *, list(r) {_frame(30)} AS w FROM (SELECT *, {_READINGS_SQL} AS r FROM ({Q.CURRENT_ROWS})))
"""

SENSOR_SNAPSHOT_SQL = f"""
SELECT dataset_id, split, unit_id, cycle,
  map_from_entries(list_filter([{", ".join(f"{{'k': '{s}', 'v': {s}}}" for s in SENSORS)}], lambda e: e.v IS NOT NULL)) AS readings
FROM ({Q.CURRENT_ROWS}) QUALIFY row_number() OVER (PARTITION BY dataset_id, split, unit_id ORDER BY cycle DESC) = 1
"""

RUL_RUN_TO_FAILURE_SQL = f"""
SELECT dataset_id, split, unit_id, cycle, rul, CAST(rul <= 30 AS INTEGER) AS failure_30,
  CAST(rul <= 72 AS INTEGER) AS failure_72
FROM (SELECT *, {_TRAIN_RUL} AS rul FROM ({Q.CURRENT_ROWS}) WHERE split = 'train')
"""

_MATCH_SQL = f"""
m AS (SELECT dataset_id, unit_id, max(cycle) AS last_cycle,
        row_number() OVER (PARTITION BY dataset_id ORDER BY unit_id) AS i
      FROM ({Q.CURRENT_ROWS}) WHERE split = 'test' GROUP BY dataset_id, unit_id),
l AS (SELECT dataset_id, line_no, rul AS rul_end, row_number() OVER (PARTITION BY dataset_id ORDER BY line_no) AS i
      FROM (SELECT DISTINCT dataset_id, line_no, rul FROM end_labels)),
ok AS (SELECT dataset_id FROM (SELECT dataset_id, count(*) n FROM m GROUP BY 1) JOIN
       (SELECT dataset_id, count(*) k FROM l GROUP BY 1) USING (dataset_id) WHERE n = k),
pairs AS (SELECT m.dataset_id, m.unit_id, l.line_no, m.last_cycle, l.rul_end FROM m JOIN l USING (dataset_id, i)),
matched AS (SELECT * FROM pairs WHERE dataset_id IN (SELECT dataset_id FROM ok))
"""

END_LABELS_BY_UNIT_SQL = f"WITH {_MATCH_SQL} SELECT dataset_id, unit_id, line_no, last_cycle, rul_end FROM matched"

RUL_CENSORED_SQL = f"""
WITH {_MATCH_SQL}
SELECT c.dataset_id, c.split, c.unit_id, c.cycle, least(rul_end + last_cycle - c.cycle, 125) AS rul
FROM ({Q.CURRENT_ROWS}) c JOIN matched USING (dataset_id, unit_id) WHERE c.split = 'test'
"""

SURVIVAL_LABELS_SQL = f"""
SELECT dataset_id, split, unit_id, cycle, CAST(cycle AS DOUBLE) AS duration,
  CAST(split = 'train' AND cycle = max(cycle) OVER (PARTITION BY dataset_id, split, unit_id) AS INTEGER) AS event
FROM ({Q.CURRENT_ROWS})
"""

DEGRADING_ROWS_SQL = f"""
SELECT dataset_id, split, unit_id, cycle, rul, m AS mean_30_sensor_2 FROM (
  SELECT *, {_TRAIN_RUL} AS rul, avg(sensor_2) {_frame(30)} AS m FROM ({Q.CURRENT_ROWS}) WHERE split = 'train')
WHERE rul < 125
"""

LAST_CYCLE_PER_UNIT_SQL = f"""
WITH {_MATCH_SQL},
last AS (SELECT * FROM ({Q.CURRENT_ROWS}) QUALIFY row_number() OVER (PARTITION BY dataset_id, split, unit_id ORDER BY cycle DESC) = 1)
SELECT last.dataset_id, last.split, last.unit_id, last.cycle, sensor_2, sensor_3, sensor_4,
  CASE WHEN last.split = 'train' THEN 0 WHEN matched.rul_end IS NOT NULL THEN least(matched.rul_end, 125) END AS rul
FROM last LEFT JOIN matched ON last.split = 'test' AND last.dataset_id = matched.dataset_id AND last.unit_id = matched.unit_id
"""

NON_TERMINAL_ROWS_SQL = f"""
SELECT dataset_id, split, unit_id, cycle, rul FROM (
  SELECT *, {_TRAIN_RUL} AS rul, max(cycle) OVER (PARTITION BY dataset_id, split, unit_id) AS last
  FROM ({Q.CURRENT_ROWS}) WHERE split = 'train') WHERE cycle < last
"""

ASSET_TRAJECTORY_SQL = f"""
WITH {_MATCH_SQL},
sc AS (SELECT dataset_id, unit_id, rul_pred FROM (
         SELECT *, CASE WHEN isnan(rul_pred) THEN NULL ELSE rul_pred END AS rp FROM unit_scores)
       QUALIFY row_number() OVER (PARTITION BY dataset_id, unit_id ORDER BY batch_id DESC, scored_at DESC) = 1)
SELECT c.dataset_id, c.split, c.unit_id, c.cycle, p.rul_end + p.last_cycle - c.cycle AS rul_true, c.sensor_2, c.sensor_3,
  CASE WHEN isnan(sc.rul_pred) THEN NULL ELSE sc.rul_pred END AS latest_rul_pred
FROM ({Q.CURRENT_ROWS}) c LEFT JOIN matched p USING (dataset_id, unit_id) LEFT JOIN sc USING (dataset_id, unit_id)
WHERE c.split = 'test'
"""
