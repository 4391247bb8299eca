"""Jobs over stored unit scores: assessment, alerts, fleet reports and score metrics.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. The scores are
read once, NaN becomes NULL, and the newest row per (dataset, batch, unit) is taken
with a partial aggregate; everything after that is column expressions, small
aggregates and broadcasts of the fixed three-row escalation table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import alerts as AL
from ..functions.numeric import asset_name
from ..operators import metrics as M
from ..operators.sequence import with_positions
from ..sources import tables as T
from . import sqlparts as Q

KEY = ["dataset_id", "batch_id", "unit_id"]


def assessed_scores(spark: SparkSession, sf_dir: str, thresholds: AL.Thresholds = AL.DEFAULT_THRESHOLDS) -> DataFrame:
    """Newest row per (dataset, batch, unit) with p, a, health, level and asset name."""
    return AL.assess(T.latest_score_per_unit(T.read_unit_scores(spark, sf_dir)), thresholds)


def assessed_latest_batch(spark: SparkSession, sf_dir: str,
                          thresholds: AL.Thresholds = AL.DEFAULT_THRESHOLDS) -> DataFrame:
    """The greatest batch per dataset, one row per unit, assessed."""
    return AL.assess(T.latest_batch_scores(T.read_unit_scores(spark, sf_dir)), thresholds)


def resolve_tier(df: DataFrame, tiers: DataFrame, level_col: str = "alert_level") -> DataFrame:
    """Escalation tier: the trimmed stored tier when it names a known tier exactly, else the
    tier of the alert level, else ``L0-Normal``; then that tier's priority and SLA.

    ``tiers`` is the fixed escalation dimension (one row per tier), so it is broadcast.
    """
    t = F.broadcast(tiers)
    known = t.select(F.col("escalation_tier").alias("_known_tier"))
    by_level = t.select(F.col("alert_level").alias("_tier_level"), F.col("escalation_tier").alias("_level_tier"))
    attrs = t.select(F.col("escalation_tier").alias("tier"), "cmms_priority", "sla_response_hours", "sla_label")
    return (df.join(known, F.trim(F.col("escalation_tier")) == F.col("_known_tier"), "left")
              .join(by_level, F.col(level_col) == F.col("_tier_level"), "left")
              .withColumn("tier", F.coalesce("_known_tier", "_level_tier", F.lit("L0-Normal")))
              .drop("_known_tier", "_tier_level", "_level_tier")
              .join(F.broadcast(attrs), "tier", "left"))


# ------------------------------------------------------------------ per-unit assessment

def health_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Health 0-100 per scored unit; ``risk_score`` repeats it (higher is safer)."""
    df = assessed_scores(spark, sf_dir)
    return df.select(*KEY, F.col("health").alias("health_score"), F.col("health").alias("risk_score"))


HEALTH_SCORE_SQL = f"SELECT dataset_id, batch_id, unit_id, {Q.HEALTH} AS health_score, {Q.HEALTH} AS risk_score FROM ({Q.SCORES_LATEST})"


def alert_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    return assessed_scores(spark, sf_dir).select(*KEY, "alert_level")


ALERT_LEVEL_SQL = f"SELECT dataset_id, batch_id, unit_id, {Q.LEVEL} AS alert_level FROM ({Q.SCORES_LATEST})"


def alert_message(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = assessed_scores(spark, sf_dir)
    return df.select(*KEY, AL.alert_message(F.col("asset"), F.col("rul_pred"), F.col("p"), F.col("a"),
                                            F.col("alert_level"), F.col("health")).alias("alert_message"))


ALERT_MESSAGE_SQL = f"""
SELECT dataset_id, batch_id, unit_id,
  CASE WHEN rul_pred IS NULL OR p IS NULL THEN NULL
       WHEN lvl = 'critical' THEN 'Asset ' || asset || ': immediate maintenance required (RUL=' || printf('%.0f', rul_pred)
            || ' cycles, P(fail≤30)=' || printf('%.0f', p * 100.0) || '%, anomaly=' || printf('%.0f', a) || ')'
       WHEN lvl = 'warning' THEN 'Asset ' || asset || ': schedule maintenance soon (RUL=' || printf('%.0f', rul_pred)
            || ' cycles, P(fail≤30)=' || printf('%.0f', p * 100.0) || '%, anomaly=' || printf('%.0f', a) || ')'
       ELSE 'Asset ' || asset || ': operating normally (health=' || printf('%.0f', health) || '%)' END AS alert_message
FROM (SELECT *, {Q.P} AS p, {Q.A} AS a, {Q.LEVEL} AS lvl, {Q.HEALTH} AS health, {Q.ASSET} AS asset
      FROM ({Q.SCORES_LATEST}))
"""


def recommended_action(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = assessed_scores(spark, sf_dir)
    return df.select(*KEY, AL.action_class(F.col("alert_level"), F.col("rul_pred"), F.col("a")).alias("action"))


RECOMMENDED_ACTION_SQL = f"""
SELECT dataset_id, batch_id, unit_id,
  CASE WHEN lvl = 'critical' AND coalesce(rul_pred <= 5, false) THEN 'emergency'
       WHEN lvl = 'critical' THEN 'immediate'
       WHEN lvl = 'warning' AND coalesce(a >= 60, false) THEN 'plan_prioritised'
       WHEN lvl = 'warning' THEN 'plan' ELSE 'routine' END AS action
FROM (SELECT *, {Q.A} AS a, {Q.LEVEL} AS lvl FROM ({Q.SCORES_LATEST}))
"""


def escalation_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = resolve_tier(assessed_scores(spark, sf_dir), T.read_escalation_tiers(spark, sf_dir))
    return df.select(*KEY, "tier", "cmms_priority", "sla_response_hours", "sla_label")


ESCALATION_ROUTING_SQL = f"""
WITH s AS (SELECT *, {Q.LEVEL} AS lvl FROM ({Q.SCORES_LATEST})),
r AS (SELECT s.dataset_id, s.batch_id, s.unit_id,
        coalesce(k.escalation_tier, l.escalation_tier, 'L0-Normal') AS tier
      FROM s LEFT JOIN escalation_tiers k ON trim(s.escalation_tier) = k.escalation_tier
             LEFT JOIN escalation_tiers l ON s.lvl = l.alert_level)
SELECT r.*, t.cmms_priority, t.sla_response_hours, t.sla_label
FROM r LEFT JOIN escalation_tiers t ON r.tier = t.escalation_tier
"""


def alerting(df: DataFrame) -> DataFrame:
    return df.filter(F.col("alert_level") != "normal")


def generate_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Warning and critical units numbered ``ALT-000001`` onward within each (dataset, batch)."""
    df = assessed_scores(spark, sf_dir)
    created = df.groupBy("dataset_id", "batch_id").agg(F.max("scored_at").alias("created_at"))
    numbered = with_positions(alerting(df), ["dataset_id", "batch_id"], order="unit_id", bucket_cycles=1 << 16)
    return (numbered.join(created, ["dataset_id", "batch_id"])
            .select(*KEY, F.format_string("ALT-%06d", F.col("pos") + 1).alias("alert_id"), "alert_level",
                    F.when(F.col("alert_level") == "critical", "Critical Maintenance Alert")
                     .otherwise("Maintenance Warning").alias("title"),
                    "created_at", F.col("rul_pred").alias("rul"), F.col("p").alias("failure_probability")))


GENERATE_ALERTS_SQL = f"""
WITH s AS (SELECT *, {Q.P} AS p, {Q.LEVEL} AS lvl FROM ({Q.SCORES_LATEST})),
c AS (SELECT dataset_id, batch_id, max(scored_at) AS created_at FROM s GROUP BY ALL)
SELECT s.dataset_id, s.batch_id, s.unit_id,
  'ALT-' || lpad(CAST(row_number() OVER (PARTITION BY s.dataset_id, s.batch_id ORDER BY s.unit_id) AS VARCHAR), 6, '0') AS alert_id,
  lvl AS alert_level, CASE WHEN lvl = 'critical' THEN 'Critical Maintenance Alert' ELSE 'Maintenance Warning' END AS title,
  c.created_at, rul_pred AS rul, p AS failure_probability
FROM s JOIN c USING (dataset_id, batch_id) WHERE lvl <> 'normal'
"""


def parse_readings(json_col) -> F.Column:
    """JSON object of sensor name to reading as a map; NULL entries dropped, bad text gives {}."""
    parsed = F.from_json(json_col, "map<string,double>", {"mode": "PERMISSIVE"})
    return F.coalesce(F.map_filter(parsed, lambda k, v: v.isNotNull()),
                      F.create_map().cast("map<string,double>"))


def alerts_from_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = alerting(assessed_scores(spark, sf_dir))
    return df.select(*KEY, asset_name(F.col("asset_id"), F.col("unit_id")).alias("asset_id"), "alert_level",
                     parse_readings(F.col("sensor_readings_json")).alias("sensor_readings"),
                     F.coalesce(F.col("failure_prob_72"), F.lit(0.0)).alias("failure_prob_72"))


# ------------------------------------------------------------------ latest-batch fleet reports

def fleet_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = assessed_latest_batch(spark, sf_dir)
    return df.groupBy("dataset_id").agg(
        F.max("batch_id").alias("batch_id"), F.count(F.lit(1)).alias("units"),
        F.avg("health").alias("mean_health"), F.avg("anomaly_score").alias("mean_anomaly"),
        F.count_if(F.col("alert_level") == "critical").alias("critical"),
        F.count_if(F.col("alert_level") == "warning").alias("warning"))


FLEET_KPIS_SQL = f"""
SELECT dataset_id, max(batch_id) AS batch_id, count(*) AS units, avg(health) AS mean_health,
  avg(anomaly_score) AS mean_anomaly, count(*) FILTER (WHERE lvl = 'critical') AS critical,
  count(*) FILTER (WHERE lvl = 'warning') AS warning
FROM (SELECT *, {Q.HEALTH} AS health, {Q.LEVEL} AS lvl FROM ({Q.SCORES_LATEST_BATCH})) GROUP BY dataset_id
"""


def health_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = assessed_latest_batch(spark, sf_dir)
    return df.groupBy("dataset_id").agg(
        F.count("health").alias("n"), F.avg("health").alias("mean"), F.median("health").alias("median"),
        F.min("health").alias("min"), F.max("health").alias("max"), F.stddev_pop("health").alias("std"))


HEALTH_DISTRIBUTION_SQL = f"""
SELECT dataset_id, count(health) AS n, avg(health) AS mean, median(health) AS median, min(health) AS min,
  max(health) AS max, stddev_pop(health) AS std
FROM (SELECT *, {Q.HEALTH} AS health FROM ({Q.SCORES_LATEST_BATCH})) GROUP BY dataset_id
"""


def fleet_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = assessed_latest_batch(spark, sf_dir)
    return df.select("dataset_id", "unit_id", F.col("asset").alias("asset_id"), "cycle", "rul_pred", "p",
                     "anomaly_score", "health", "alert_level", AL.health_band(F.col("health")).alias("band"))


FLEET_OVERVIEW_SQL = f"""
SELECT dataset_id, unit_id, {Q.ASSET} AS asset_id, cycle, rul_pred, {Q.P} AS p, anomaly_score,
  {Q.HEALTH} AS health, {Q.LEVEL} AS alert_level,
  CASE WHEN {Q.HEALTH} >= 70 THEN 'healthy' WHEN {Q.HEALTH} >= 40 THEN 'caution' ELSE 'critical' END AS band
FROM ({Q.SCORES_LATEST_BATCH})
"""


def active_alerts(spark: SparkSession, sf_dir: str, levels: tuple[str, ...] = ("critical", "warning")) -> DataFrame:
    """Alerting units of the latest batch in the chosen levels, most urgent first per dataset."""
    df = assessed_latest_batch(spark, sf_dir).filter(F.col("alert_level").isin(list(levels)))
    from pyspark.sql import Window
    w = Window.partitionBy("dataset_id").orderBy(
        F.when(F.col("alert_level") == "critical", 0).otherwise(1), F.col("rul_pred").asc_nulls_last(), "unit_id")
    return df.select("dataset_id", "unit_id", "alert_level", "rul_pred", "p", "a",
                     F.row_number().over(w).alias("rank"))


ACTIVE_ALERTS_SQL = f"""
SELECT dataset_id, unit_id, lvl AS alert_level, rul_pred, p, a,
  CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY CASE WHEN lvl = 'critical' THEN 0 ELSE 1 END,
       rul_pred ASC NULLS LAST, unit_id) AS INTEGER) AS rank
FROM (SELECT *, {Q.P} AS p, {Q.A} AS a, {Q.LEVEL} AS lvl FROM ({Q.SCORES_LATEST_BATCH}))
WHERE lvl IN ('critical', 'warning')
"""


def asset_briefings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Template briefing sentence per unit of the latest batch, with no language model."""
    df = assessed_latest_batch(spark, sf_dir)
    urgency = (F.when(F.col("alert_level") == "critical", "high")
                .when(F.col("alert_level") == "warning", "medium").otherwise("low"))
    anomaly_note = F.when(F.col("a") >= 55, F.concat(F.lit(" Anomaly score "), AL.text_fixed(F.col("a")),
                                                     F.lit("/100 vs healthy baseline."))).otherwise(F.lit(""))
    cox_note = F.when(F.col("rul_pred_cox").isNotNull(), F.concat(
        F.lit(" Cox survival model estimates "), AL.text_fixed(F.col("rul_pred_cox")), F.lit(" cycles remaining"),
        F.when(F.col("survival_prob_30").isNotNull(),
               F.concat(F.lit(" with "), AL.text_percent(F.col("survival_prob_30")),
                        F.lit("% chance to operate 30+ more cycles"))).otherwise(F.lit("")),
        F.lit("."))).otherwise(F.lit(""))
    text = F.concat(F.col("asset"), F.lit(" health score "), AL.text_fixed(F.col("health")),
                    F.lit("/100 with predicted RUL "), AL.text_fixed(F.col("rul_pred")),
                    F.lit(" cycles (regression). Failure probability within 30 cycles: "),
                    AL.text_percent(F.col("p")), F.lit("%. Urgency: "), urgency, F.lit("."), anomaly_note, cox_note)
    return df.select("dataset_id", "unit_id",
                     F.when(F.col("rul_pred").isNotNull() & F.col("p").isNotNull(), text).alias("briefing"))


ASSET_BRIEFINGS_SQL = f"""
SELECT dataset_id, unit_id,
  CASE WHEN rul_pred IS NULL OR p IS NULL THEN NULL ELSE
    asset || ' health score ' || printf('%.0f', health) || '/100 with predicted RUL ' || printf('%.0f', rul_pred)
    || ' cycles (regression). Failure probability within 30 cycles: ' || printf('%.0f', p * 100.0) || '%. Urgency: '
    || CASE WHEN lvl = 'critical' THEN 'high' WHEN lvl = 'warning' THEN 'medium' ELSE 'low' END || '.'
    || CASE WHEN a >= 55 THEN ' Anomaly score ' || printf('%.0f', a) || '/100 vs healthy baseline.' ELSE '' END
    || CASE WHEN rul_pred_cox IS NOT NULL THEN ' Cox survival model estimates ' || printf('%.0f', rul_pred_cox)
         || ' cycles remaining' || CASE WHEN survival_prob_30 IS NOT NULL THEN ' with '
         || printf('%.0f', survival_prob_30 * 100.0) || '% chance to operate 30+ more cycles' ELSE '' END || '.'
       ELSE '' END END AS briefing
FROM (SELECT *, {Q.P} AS p, {Q.A} AS a, {Q.LEVEL} AS lvl, {Q.HEALTH} AS health, {Q.ASSET} AS asset
      FROM ({Q.SCORES_LATEST_BATCH}))
"""


def briefing_prompts(spark: SparkSession, sf_dir: str, max_sensors: int = 4) -> DataFrame:
    """One language-model prompt per unit of the latest batch, with its first sensor readings.

    The readings map is ordered by sensor number and its first ``max_sensors`` entries are
    written at one decimal.
    """
    df = assessed_latest_batch(spark, sf_dir)
    readings = parse_readings(F.col("sensor_readings_json"))
    entries = F.sort_array(F.transform(F.map_entries(readings), lambda e: F.struct(
        F.coalesce(F.regexp_extract(e["key"], r"(\d+)$", 1).try_cast("int"), F.lit(1 << 30)).alias("n"),
        e["key"].alias("k"), e["value"].alias("v"))))
    summary = F.array_join(F.transform(F.slice(entries, 1, max_sensors), lambda e: F.concat(
        e["k"], F.lit("="), AL.text_fixed(e["v"], 1))), ", ")
    prompt = F.concat(
        F.lit("You are a maintenance engineer. Brief the operator on asset "), F.col("asset"),
        F.lit(". Health score: "), AL.text_fixed(F.col("health"), 1),
        F.lit("/100. Predicted remaining useful life: "), AL.text_fixed(F.col("rul_pred")),
        F.lit(" cycles. Failure probability within 30 cycles: "), AL.text_percent(F.col("p")),
        F.lit("%. Anomaly score: "), AL.text_fixed(F.col("a")), F.lit("/100. Alert level: "),
        F.upper(F.col("alert_level")), F.lit(". Latest sensor readings: "),
        F.when(F.size(entries) > 0, summary).otherwise(F.lit("none")),
        F.lit(". Give the likely issue, the urgency and the next maintenance step in three sentences."))
    return df.select("dataset_id", "unit_id", F.col("asset").alias("asset_id"), "alert_level",
                     summary.alias("sensor_summary"), prompt.alias("prompt"))


def shift_handover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One alert list per dataset: a line per warning or critical unit, critical first."""
    df = assessed_latest_batch(spark, sf_dir)
    msg = F.when(F.col("alert_level") == "critical",
                 F.concat(F.lit("Asset "), F.col("asset"), F.lit(": immediate maintenance required"))) \
           .otherwise(F.concat(F.lit("Asset "), F.col("asset"), F.lit(": schedule maintenance soon")))
    line = F.concat(F.lit("- ["), F.upper(F.col("alert_level")), F.lit("] "), F.col("asset"), F.lit(": "), msg)
    keyed = F.when(F.col("alert_level") != "normal", F.struct(
        F.when(F.col("alert_level") == "critical", 0).otherwise(1).alias("o"), F.col("unit_id").alias("u"),
        line.alias("line")))
    agg = df.groupBy("dataset_id").agg(F.count(keyed).alias("alerts"),
                                       F.sort_array(F.collect_list(keyed)).alias("_lines"))
    return agg.select("dataset_id", "alerts", F.when(F.col("alerts") > 0, F.array_join(
        F.transform("_lines", lambda x: x["line"]), "\n")).otherwise(F.lit("No active alerts.")).alias("alerts_text"))


SHIFT_HANDOVER_SQL = f"""
SELECT dataset_id, count(*) FILTER (WHERE lvl <> 'normal') AS alerts,
  coalesce(string_agg(CASE WHEN lvl <> 'normal' THEN '- [' || upper(lvl) || '] ' || asset || ': Asset ' || asset ||
     CASE WHEN lvl = 'critical' THEN ': immediate maintenance required' ELSE ': schedule maintenance soon' END END,
     chr(10) ORDER BY CASE WHEN lvl = 'critical' THEN 0 ELSE 1 END, unit_id), 'No active alerts.') AS alerts_text
FROM (SELECT *, {Q.LEVEL} AS lvl, {Q.ASSET} AS asset FROM ({Q.SCORES_LATEST_BATCH})) GROUP BY dataset_id
"""


def approx_fleet_health_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate health quartiles per dataset (Greenwald-Khanna sketch, merged across tasks)."""
    df = T.latest_batch_scores(T.read_unit_scores(spark, sf_dir))
    p = F.coalesce(F.col("failure_prob_30"), F.col("failure_prob"), F.lit(0.0))
    health = (F.lit(0.6) * (F.least(F.col("rul_pred") / F.lit(125.0), F.lit(1.0)) * F.lit(100.0))
              + F.lit(0.4) * ((F.lit(1.0) - p) * F.lit(100.0)))
    q = F.percentile_approx(health, [0.25, 0.5, 0.75], accuracy)
    return (df.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("units"), q.alias("_q"))
              .select("dataset_id", "units", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"),
                      F.col("_q")[2].alias("q3")))


def read_unit_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = T.fill_failure_probabilities(T.read_unit_scores(spark, sf_dir))
    return df.select(*KEY, "failure_prob_30", "failure_prob")


READ_UNIT_SCORES_SQL = """
SELECT dataset_id, batch_id, unit_id,
  coalesce(CASE WHEN isnan(failure_prob_30) THEN NULL ELSE failure_prob_30 END,
           CASE WHEN isnan(failure_prob) THEN NULL ELSE failure_prob END) AS failure_prob_30,
  coalesce(CASE WHEN isnan(failure_prob) THEN NULL ELSE failure_prob END,
           CASE WHEN isnan(failure_prob_30) THEN NULL ELSE failure_prob_30 END) AS failure_prob
FROM unit_scores
"""


# ------------------------------------------------------------------ score metrics per (dataset, batch)

GROUP = ["dataset_id", "batch_id"]


def _distinct_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return T.read_unit_scores(spark, sf_dir).distinct()


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _distinct_scores(spark, sf_dir)
    main = M.regression_metrics(df, GROUP, "rul_true", "rul_pred")
    cox = M.regression_metrics(df, GROUP, "rul_true", "rul_pred_cox", prefix="cox_", finite_only=True)
    return main.join(cox, GROUP).select(*GROUP, "n", "rmse", "mae", "cox_rmse", "cox_mae")


REGRESSION_METRICS_SQL = f"""
SELECT dataset_id, batch_id,
  count(*) FILTER (WHERE rul_pred IS NOT NULL AND rul_true IS NOT NULL) AS n,
  sqrt(avg((rul_pred - rul_true) ^ 2)) AS rmse, avg(abs(rul_pred - rul_true)) AS mae,
  sqrt(avg(CASE WHEN isfinite(rul_pred_cox) AND isfinite(rul_true) THEN (rul_pred_cox - rul_true) ^ 2 END)) AS cox_rmse,
  avg(CASE WHEN isfinite(rul_pred_cox) AND isfinite(rul_true) THEN abs(rul_pred_cox - rul_true) END) AS cox_mae
FROM ({Q.SCORES_CLEAN}) GROUP BY ALL
"""


def asymmetric_rul_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    return M.asymmetric_score(_distinct_scores(spark, sf_dir), GROUP, "rul_true", "rul_pred")


ASYMMETRIC_RUL_SCORE_SQL = f"""
SELECT dataset_id, batch_id, count(d) AS n,
  avg(CASE WHEN d < 0 THEN exp(-d / 13.0) - 1 ELSE exp(d / 10.0) - 1 END) AS rul_score
FROM (SELECT *, rul_pred - rul_true AS d FROM ({Q.SCORES_CLEAN})) GROUP BY ALL
"""


def classification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _distinct_scores(spark, sf_dir)
    return M.confusion_metrics(df, GROUP, F.col("failure_30_true"), AL.failure_probability())


CLASSIFICATION_METRICS_SQL = f"""
WITH c AS (
  SELECT dataset_id, batch_id,
    count(*) FILTER (WHERE p IS NOT NULL AND failure_30_true = 1) AS positives,
    count(*) FILTER (WHERE p IS NOT NULL AND failure_30_true <> 1) AS negatives,
    count(*) FILTER (WHERE p > 0.5 AND failure_30_true = 1) AS tp,
    count(*) FILTER (WHERE p > 0.5 AND failure_30_true <> 1) AS fp,
    count(*) FILTER (WHERE p <= 0.5 AND failure_30_true = 1) AS fn,
    count(*) FILTER (WHERE p <= 0.5 AND failure_30_true <> 1) AS tn
  FROM (SELECT *, {Q.P} AS p FROM ({Q.SCORES_CLEAN})) GROUP BY ALL),
r AS (SELECT *, CASE WHEN positives + negatives = 0 THEN 0.0 ELSE (tp + tn) / (positives + negatives) END AS accuracy,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM r
"""


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _distinct_scores(spark, sf_dir)
    h30 = M.roc_auc(df, GROUP, F.col("failure_30_true"), AL.failure_probability()).withColumn("horizon", F.lit(30))
    h72 = M.roc_auc(df, GROUP, F.col("failure_72_true"), F.col("failure_prob_72")).withColumn("horizon", F.lit(72))
    return h30.unionByName(h72).select(*GROUP, "horizon", "auc")


ROC_AUC_SQL = f"""
WITH base AS ({Q.SCORES_CLEAN}),
sc AS (SELECT dataset_id, batch_id, 30 AS h, {Q.P} AS s, failure_30_true AS l FROM base WHERE {Q.P} IS NOT NULL
       UNION ALL
       SELECT dataset_id, batch_id, 72 AS h, failure_prob_72 AS s, failure_72_true AS l FROM base WHERE failure_prob_72 IS NOT NULL),
g AS (SELECT DISTINCT dataset_id, batch_id FROM base),
hz AS (SELECT * FROM (VALUES (30), (72)) t(h)),
cnt AS (SELECT dataset_id, batch_id, h, count(*) FILTER (WHERE l = 1) AS np, count(*) FILTER (WHERE l <> 1) AS nn
        FROM sc GROUP BY ALL),
w AS (SELECT a.dataset_id, a.batch_id, a.h,
        sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END) AS wins
      FROM sc a JOIN sc b ON a.dataset_id = b.dataset_id AND a.batch_id = b.batch_id AND a.h = b.h
      WHERE a.l = 1 AND b.l <> 1 GROUP BY ALL)
SELECT g.dataset_id, g.batch_id, CAST(hz.h AS INTEGER) AS horizon,
  CASE WHEN np > 0 AND nn > 0 THEN coalesce(wins, 0) / (np * nn) END AS auc
FROM g CROSS JOIN hz
LEFT JOIN cnt ON cnt.dataset_id = g.dataset_id AND cnt.batch_id = g.batch_id AND cnt.h = hz.h
LEFT JOIN w ON w.dataset_id = g.dataset_id AND w.batch_id = g.batch_id AND w.h = hz.h
"""


def anomaly_proxy_metrics(spark: SparkSession, sf_dir: str, rul_threshold: float = 30.0) -> DataFrame:
    df = _distinct_scores(spark, sf_dir)
    has = F.col("anomaly_score").isNotNull()
    base = df.groupBy(*GROUP).agg(
        F.count("anomaly_score").alias("n"), F.avg("anomaly_score").alias("mean_score"),
        F.try_divide(F.count_if(F.col("anomaly_score") >= 50), F.count("anomaly_score")).alias("share_high"),
        F.try_divide(F.count_if(has & (F.col("is_anomaly") == 1)), F.count("anomaly_score")).alias("share_flagged"))
    label = F.when(F.col("rul_true").isNotNull(), (F.col("rul_true") <= rul_threshold).cast("int"))
    auc = M.roc_auc(df, GROUP, label, F.col("anomaly_score"))
    return base.join(auc, GROUP).select(*GROUP, "n", "mean_score", "share_high", "share_flagged", "auc")


def concordance_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _distinct_scores(spark, sf_dir).filter(
        F.col("rul_pred_cox").isNotNull() & F.col("rul_true").isNotNull()
        & (F.abs("rul_pred_cox") != float("inf")) & (F.abs("rul_true") != float("inf")))
    return M.concordance(df, GROUP, "rul_true", "rul_pred_cox")


CONCORDANCE_INDEX_SQL = f"""
WITH s AS (SELECT * FROM ({Q.SCORES_CLEAN}) WHERE isfinite(rul_pred_cox) AND isfinite(rul_true))
SELECT a.dataset_id, a.batch_id, count(*) AS pairs,
  sum(CASE WHEN b.rul_pred_cox > a.rul_pred_cox THEN 1.0 WHEN b.rul_pred_cox = a.rul_pred_cox THEN 0.5 ELSE 0 END) / count(*) AS c_index
FROM s a JOIN s b ON a.dataset_id = b.dataset_id AND a.batch_id = b.batch_id AND a.rul_true < b.rul_true
GROUP BY ALL
"""
