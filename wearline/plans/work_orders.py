"""Work orders: routed outbox rows from alerts, the audit log and its readers.

Writes are bulk and idempotent. Each append lands in its own partition
(``append_batch``) with dynamic partition overwrite, so replaying the same scoring
batch rewrites that partition instead of adding rows, and a restart after a
failed write leaves no partial duplicates. The log is read back with schema
merging, so rows written before the routing columns existed read them as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import alerts as AL
from ..functions.numeric import asset_name
from ..operators.sequence import with_positions
from ..session import work_dir
from ..sources import tables as T
from .scores import resolve_tier

APPEND_PARTITION = "append_batch"


def routed_work_orders(scores: DataFrame, tiers: DataFrame) -> DataFrame:
    """Warning and critical units of the given scores as routed work orders, numbered per dataset."""
    df = scores.withColumn("p", AL.failure_probability())
    df = df.withColumn("alert_level", AL.alert_level(F.col("rul_pred"), F.col("p"), F.col("anomaly_score")))
    df = df.filter(F.col("alert_level") != "normal")
    numbered = with_positions(df, ["dataset_id"], order="unit_id", bucket_cycles=1 << 16)
    routed = resolve_tier(numbered, tiers)
    return routed.select(
        "dataset_id", "unit_id", "batch_id",
        F.format_string("WO-%06d", F.col("pos") + 1).alias("work_order_id"),
        F.format_string("ALT-%06d", F.col("pos") + 1).alias("alert_id"),
        asset_name(F.col("asset_id"), F.col("unit_id")).alias("asset_id"), "alert_level",
        F.col("tier").alias("escalation_tier"), "cmms_priority", "sla_response_hours", "sla_label",
        F.when(F.col("alert_level") == "critical", "high").otherwise("medium").alias("priority"),
        "p", "rul_pred", "failure_prob_72", "anomaly_score", "time_to_failure_cycles", "sensor_readings_json")


def audit_rows(orders: DataFrame, submit_status: str, source: str) -> DataFrame:
    """The audit-log shape of routed work orders, with payload JSON and submit time."""
    health = AL.health_score(F.col("rul_pred"), F.col("p"))
    action = AL.action_text(AL.action_class(F.col("alert_level"), F.col("rul_pred"),
                                            F.coalesce(F.col("anomaly_score"), F.lit(0.0))))
    description = F.concat(F.col("asset_id"), F.lit(" is "), F.upper(F.col("alert_level")),
                           F.lit(": predicted RUL "), AL.text_fixed(F.col("rul_pred")),
                           F.lit(" cycles, failure probability "), AL.text_percent(F.col("p")), F.lit("%"))
    payload = F.to_json(F.struct(
        "work_order_id", "asset_id", "dataset_id", "batch_id", "priority", "cmms_priority", "escalation_tier",
        "sla_response_hours", "alert_level", F.col("rul_pred").alias("predicted_rul"),
        F.col("p").alias("failure_probability_30")))
    return orders.select(
        "work_order_id", "alert_id", "asset_id", "dataset_id", F.lit(submit_status).alias("submit_status"),
        "priority", "cmms_priority", "escalation_tier", "sla_response_hours", "sla_label", "alert_level",
        health.alias("risk_score"), "time_to_failure_cycles", F.col("rul_pred").alias("predicted_rul"),
        F.col("p").alias("failure_probability_30"), F.col("failure_prob_72").alias("failure_probability_72"),
        "anomaly_score", action.alias("recommended_action"), description.alias("description"),
        "sensor_readings_json", payload.alias("payload_json"), F.lit(None).cast("string").alias("cmms_response_json"),
        F.localtimestamp().alias("submitted_at"), F.lit(source).alias("source"),
        F.concat_ws("__", "dataset_id", "batch_id").alias(APPEND_PARTITION))


def append_to_log(rows: DataFrame, log_path: str) -> None:
    """Add the work orders that the log lacks, in one write; rows once written stay as they are.

    An order is known by its batch and number, so submitting a batch again adds nothing and keeps the
    first submit times.
    """
    key = [APPEND_PARTITION, "work_order_id"]
    rows.limit(0).write.mode("append").partitionBy(APPEND_PARTITION).parquet(log_path)
    known = rows.sparkSession.read.schema(rows.schema).parquet(log_path).select(*key).distinct()
    rows.join(known, key, "left_anti").select(*rows.columns).write.mode("append").partitionBy(APPEND_PARTITION).parquet(log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(log_path)


def latest_batch_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    scores = T.latest_batch_scores(T.read_unit_scores(spark, sf_dir))
    return routed_work_orders(scores, T.read_escalation_tiers(spark, sf_dir))


def alerts_to_work_orders(spark: SparkSession, sf_dir: str, outbox: str | None = None) -> DataFrame:
    """Routed work orders for the latest batch, added to ``outbox`` once."""
    orders = latest_batch_orders(spark, sf_dir)
    outbox = outbox or work_dir(spark, "work-order-outbox")
    append_to_log(audit_rows(orders, "mock_logged", "batch_export"), outbox)
    return orders.select("dataset_id", "unit_id", "work_order_id", "asset_id", "alert_level", "escalation_tier",
                         "cmms_priority", "sla_response_hours", "priority")


def append_work_orders(spark: SparkSession, sf_dir: str, log_path: str) -> DataFrame:
    """Append the latest batch's work orders to the audit log at ``log_path`` and read it back."""
    append_to_log(audit_rows(latest_batch_orders(spark, sf_dir), "mock_logged", "batch_export"), log_path)
    return read_log(spark, log_path).select("work_order_id", "asset_id", "submit_status", "escalation_tier",
                                            "sla_response_hours", "source")


def work_order_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per (dataset, submission minute, asset, work order): the latest distinct row."""
    wo = T.read_work_orders(spark, sf_dir).distinct()
    key = [F.coalesce(F.col("dataset_id"), F.lit("")).alias("dataset_key"),
           F.date_trunc("minute", F.col("submitted_at")).cast("timestamp_ntz").alias("minute"), "asset_id",
           "work_order_id"]
    latest = F.max(F.struct("submitted_at", "payload_json", "alert_level", "submit_status", "source")).alias("_l")
    return wo.groupBy(*key).agg(latest).select(
        "dataset_key", "minute", "asset_id", "work_order_id", "_l.alert_level", "_l.submit_status",
        F.trim(F.col("_l.source")).alias("source"))


WORK_ORDER_LOG_SQL = """
SELECT coalesce(dataset_id, '') AS dataset_key, date_trunc('minute', submitted_at) AS minute, asset_id, work_order_id,
  alert_level, submit_status, trim(source) AS source
FROM (SELECT DISTINCT * FROM work_orders)
QUALIFY row_number() OVER (PARTITION BY coalesce(dataset_id, ''), date_trunc('minute', submitted_at), asset_id, work_order_id
  ORDER BY submitted_at DESC, payload_json DESC NULLS LAST, alert_level DESC NULLS LAST, submit_status DESC NULLS LAST,
  source DESC NULLS LAST) = 1
"""


def recent_work_orders(spark: SparkSession, sf_dir: str, limit: int = 25) -> DataFrame:
    """The newest audit rows (a top-k: each task keeps its own best ``limit`` before merging)."""
    wo = T.read_work_orders(spark, sf_dir).distinct()
    top = wo.orderBy(F.col("submitted_at").desc(), "work_order_id", "asset_id", "payload_json").limit(limit)
    w = Window.orderBy(F.col("submitted_at").desc(), "work_order_id", "asset_id", "payload_json")
    return top.select(F.row_number().over(w).alias("position"), "work_order_id", "asset_id", "dataset_id",
                      "alert_level", "cmms_priority", "escalation_tier", "sla_response_hours", "submit_status",
                      "predicted_rul", "risk_score", "submitted_at")


RECENT_WORK_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY submitted_at DESC, work_order_id, asset_id, payload_json) AS INTEGER) AS position,
  work_order_id, asset_id, dataset_id, alert_level, cmms_priority, escalation_tier, sla_response_hours, submit_status,
  predicted_rul, risk_score, submitted_at
FROM (SELECT DISTINCT * FROM work_orders) ORDER BY submitted_at DESC, work_order_id, asset_id, payload_json LIMIT 25
"""

ALERTS_TO_WORK_ORDERS_SQL = """
WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM unit_scores) u
           WHERE batch_id = (SELECT max(batch_id) FROM unit_scores x WHERE x.dataset_id = u.dataset_id)
           QUALIFY row_number() OVER (PARTITION BY dataset_id, unit_id ORDER BY scored_at DESC) = 1),
c AS (SELECT *, CASE WHEN isnan(rul_pred) THEN NULL ELSE rul_pred END AS r,
        coalesce(CASE WHEN isnan(failure_prob_30) THEN NULL ELSE failure_prob_30 END,
                 CASE WHEN isnan(failure_prob) THEN NULL ELSE failure_prob END) AS p,
        CASE WHEN isnan(anomaly_score) THEN NULL ELSE anomaly_score END AS a FROM s),
l AS (SELECT *, CASE WHEN coalesce(r <= 10, false) OR coalesce(p >= 0.85, false) OR (coalesce(a >= 75, false) AND coalesce(r <= 30, false)) THEN 'critical'
        WHEN coalesce(r <= 30, false) OR coalesce(p >= 0.60, false) OR coalesce(a >= 55, false) THEN 'warning' ELSE 'normal' END AS lvl FROM c),
n AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY unit_id) AS k FROM l WHERE lvl <> 'normal'),
t AS (SELECT n.*, coalesce(e1.escalation_tier, e2.escalation_tier, 'L0-Normal') AS tier FROM n
      LEFT JOIN escalation_tiers e1 ON trim(n.escalation_tier) = e1.escalation_tier
      LEFT JOIN escalation_tiers e2 ON n.lvl = e2.alert_level)
SELECT dataset_id, unit_id, 'WO-' || lpad(CAST(k AS VARCHAR), 6, '0') AS work_order_id,
  coalesce(asset_id, 'ENG-' || printf('%03d', unit_id)) AS asset_id, lvl AS alert_level, tier AS escalation_tier,
  e.cmms_priority, e.sla_response_hours, CASE WHEN lvl = 'critical' THEN 'high' ELSE 'medium' END AS priority
FROM t LEFT JOIN escalation_tiers e ON t.tier = e.escalation_tier
"""


def undelivered_work_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Machines with orders that never reached the maintenance system, and when a response is due.

    An order that failed or was only logged counts as delivered once an order for its machine was
    submitted at the same time or later.
    """
    orders = T.read_work_orders(spark, sf_dir).distinct().withColumn("dataset_id", F.coalesce("dataset_id", F.lit("")))
    machine = ["dataset_id", "asset_id"]
    delivered = orders.filter("submit_status = 'submitted'").groupBy(*machine).agg(F.max("submitted_at").alias("_delivered"))
    tiers = T.read_escalation_tiers(spark, sf_dir).groupBy("alert_level").agg(F.min("sla_response_hours").alias("_hours"))
    missing = (orders.filter(F.col("submit_status").isin("failed", "mock_logged")).join(delivered, machine, "left")
               .filter("_delivered IS NULL OR _delivered < submitted_at").join(F.broadcast(tiers), "alert_level", "left"))
    hours = F.coalesce("sla_response_hours", "_hours")
    urgency = F.when(F.col("alert_level") == "critical", 0).when(F.col("alert_level") == "warning", 1).otherwise(2)
    return missing.groupBy(*machine).agg(
        F.count(F.lit(1)).alias("orders"), F.min("submitted_at").alias("first_tried_at"),
        F.min_by("alert_level", urgency).alias("alert_level"),
        F.min(F.col("submitted_at") + F.make_dt_interval(hours=hours)).alias("due_at"))


UNDELIVERED_WORK_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * REPLACE (coalesce(dataset_id, '') AS dataset_id) FROM work_orders),
m AS (SELECT o.*, coalesce(o.sla_response_hours, (SELECT min(sla_response_hours) FROM escalation_tiers t WHERE t.alert_level = o.alert_level)) AS hours
      FROM o WHERE submit_status IN ('failed', 'mock_logged') AND NOT EXISTS (
        SELECT 1 FROM o d WHERE d.submit_status = 'submitted' AND d.dataset_id = o.dataset_id AND d.asset_id = o.asset_id
          AND d.submitted_at >= o.submitted_at))
SELECT dataset_id, asset_id, count(*) AS orders, min(submitted_at) AS first_tried_at,
  arg_min(alert_level, CASE alert_level WHEN 'critical' THEN 0 WHEN 'warning' THEN 1 ELSE 2 END) AS alert_level,
  min(submitted_at + to_hours(hours)) AS due_at
FROM m GROUP BY dataset_id, asset_id
"""
