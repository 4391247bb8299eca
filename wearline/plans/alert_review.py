"""Reviews of alerts across scoring batches: what changed for a shift, and how thresholds would have done."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import tables as T
from . import sqlparts as Q
from .scores import KEY, assessed_scores
from .telemetry import END_LABELS_BY_UNIT_SQL, end_labels_by_unit

ALERTING = ["warning", "critical"]


def alert_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Machines whose alert is new, escalated, eased, cleared or no longer scored since the batch before."""
    levels = assessed_scores(spark, sf_dir).select(*KEY, "alert_level")
    batches = levels.select("dataset_id", "batch_id").distinct()
    order = Window.partitionBy("dataset_id").orderBy("batch_id")
    batches = batches.select("dataset_id", "batch_id", F.lead("batch_id").over(order).alias("_next"),
                             F.lag("batch_id").over(order).alias("_before"))
    placed = levels.join(batches, ["dataset_id", "batch_id"])
    now = placed.filter(F.col("_before").isNotNull()).select(*KEY, "alert_level")
    before = placed.filter(F.col("_next").isNotNull()).select(
        "dataset_id", F.col("_next").alias("batch_id"), "unit_id", F.col("alert_level").alias("previous_level"))
    was = F.coalesce(F.col("previous_level").isin(ALERTING), F.lit(False))
    is_now = F.coalesce(F.col("alert_level").isin(ALERTING), F.lit(False))
    change = (F.when(~was & is_now, "new")
               .when(was & F.col("alert_level").isNull(), "unscored")
               .when(was & ~is_now, "cleared")
               .when(was & (F.col("previous_level") != F.col("alert_level")),
                     F.when(F.col("alert_level") == "critical", "escalated").otherwise("eased")))
    return (now.join(before, KEY, "full").withColumn("change", change).filter("change IS NOT NULL")
               .select(*KEY, "previous_level", "alert_level", "change"))


ALERT_CHANGES_SQL = f"""
WITH l AS (SELECT dataset_id, batch_id, unit_id, {Q.LEVEL} AS level FROM ({Q.SCORES_LATEST})),
b AS (SELECT dataset_id, batch_id, lag(batch_id) OVER (PARTITION BY dataset_id ORDER BY batch_id) AS before
      FROM (SELECT DISTINCT dataset_id, batch_id FROM l)),
u AS (SELECT DISTINCT dataset_id, unit_id FROM l),
x AS (SELECT b.dataset_id, b.batch_id, u.unit_id, p.level AS previous_level, n.level AS alert_level
      FROM b JOIN u USING (dataset_id)
      LEFT JOIN l p ON p.dataset_id = b.dataset_id AND p.batch_id = b.before AND p.unit_id = u.unit_id
      LEFT JOIN l n ON n.dataset_id = b.dataset_id AND n.batch_id = b.batch_id AND n.unit_id = u.unit_id
      WHERE b.before IS NOT NULL)
SELECT * FROM (SELECT *, CASE
  WHEN coalesce(previous_level, 'normal') = 'normal' AND alert_level IN ('warning', 'critical') THEN 'new'
  WHEN previous_level = 'warning' AND alert_level = 'critical' THEN 'escalated'
  WHEN previous_level = 'critical' AND alert_level = 'warning' THEN 'eased'
  WHEN previous_level IN ('warning', 'critical') AND alert_level = 'normal' THEN 'cleared'
  WHEN previous_level IN ('warning', 'critical') AND alert_level IS NULL THEN 'unscored' END AS change FROM x)
WHERE change IS NOT NULL
"""

SIGNALS = {
    "rul": list(range(5, 126, 5)),
    "failure_prob": list(range(5, 96, 5)),
    "anomaly": list(range(5, 96, 5)),
}


def alert_threshold_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alarms, hits and misses that each threshold on life, probability and anomaly would have given.

    A row only counts how many thresholds it trips; the thresholds are compared with those few counts.
    """
    scores = T.latest_score_per_unit(T.read_unit_scores(spark, sf_dir))
    trips = {
        "rul": lambda t: F.col("rul_pred") <= t,
        "failure_prob": lambda t: F.coalesce("failure_prob_30", "failure_prob") >= t / F.lit(100.0),
        "anomaly": lambda t: F.col("anomaly_score") >= t,
    }
    tripped = [F.struct(F.lit(signal).alias("signal"), F.when(trips[signal](F.lit(0)).isNotNull(), F.size(F.filter(
        F.array(*[F.lit(t) for t in thresholds]), trips[signal]))).alias("tripped")) for signal, thresholds in SIGNALS.items()]
    counts = (scores.select("dataset_id", (F.col("failure_30_true") == 1).cast("int").alias("failed"), F.explode(F.array(*tripped)).alias("s"))
              .filter("s.tripped IS NOT NULL").groupBy("dataset_id", "s.signal", "s.tripped")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("failed").alias("failures")))
    # Thresholds in the order in which they trip: the k-th one trips for rows that trip k or more.
    order = [(signal, k, t) for signal, thresholds in SIGNALS.items()
             for k, t in enumerate(sorted(thresholds, reverse=signal == "rul"), 1)]
    table = F.broadcast(spark.createDataFrame(order, "signal string, k int, threshold int"))
    alarm = F.col("tripped") >= F.col("k")
    sums = counts.join(table, "signal").groupBy("dataset_id", "signal", "threshold").agg(
        F.sum(F.when(alarm, F.col("rows")).otherwise(0)).alias("alarms"),
        F.sum(F.when(alarm, F.col("failures")).otherwise(0)).alias("hits"),
        F.sum(F.when(~alarm, F.col("failures")).otherwise(0)).alias("missed"))
    share = lambda part, whole: F.when(whole > 0, part / whole)
    return sums.select("*", share(F.col("hits"), F.col("alarms")).alias("precision"),
                       share(F.col("hits"), F.col("hits") + F.col("missed")).alias("recall"))


ALERT_THRESHOLD_ANALYSIS_SQL = f"""
WITH s AS ({Q.SCORES_LATEST}),
v AS (SELECT dataset_id, 'rul' AS signal, rul_pred AS value, failure_30_true AS y FROM s
      UNION ALL SELECT dataset_id, 'failure_prob', {Q.P}, failure_30_true FROM s
      UNION ALL SELECT dataset_id, 'anomaly', anomaly_score, failure_30_true FROM s),
t AS (SELECT 'rul' AS signal, CAST(unnest(range(5, 126, 5)) AS INTEGER) AS threshold
      UNION ALL SELECT 'failure_prob', CAST(unnest(range(5, 96, 5)) AS INTEGER)
      UNION ALL SELECT 'anomaly', CAST(unnest(range(5, 96, 5)) AS INTEGER)),
a AS (SELECT dataset_id, signal, threshold, y = 1 AS failed, CASE signal WHEN 'rul' THEN value <= threshold
        WHEN 'failure_prob' THEN value >= threshold / 100 ELSE value >= threshold END AS alarm
      FROM v JOIN t USING (signal) WHERE value IS NOT NULL)
SELECT dataset_id, signal, threshold, count(*) FILTER (WHERE alarm) AS alarms,
  count(*) FILTER (WHERE alarm AND failed) AS hits, count(*) FILTER (WHERE NOT alarm AND failed) AS missed,
  CASE WHEN alarms > 0 THEN hits / alarms END AS precision, CASE WHEN hits + missed > 0 THEN hits / (hits + missed) END AS recall
FROM a GROUP BY dataset_id, signal, threshold
"""


def alert_lead_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many cycles before its failure each scored machine first had an alert, and its first critical one.

    Machines without an end label are left out, since their failure is unknown. A machine that never had an
    alert has a row with nulls; a lead is negative if the alert came after the expected failure.
    """
    first = lambda levels: F.min(F.when(F.col("alert_level").isin(levels), F.col("cycle"))).cast("bigint")
    alerts = assessed_scores(spark, sf_dir).groupBy("dataset_id", "unit_id").agg(
        first(ALERTING).alias("first_alert_cycle"), first(["critical"]).alias("first_critical_cycle"))
    ends = end_labels_by_unit(spark, sf_dir).filter("rul_end IS NOT NULL").select(
        "dataset_id", "unit_id", (F.col("last_cycle") + F.col("rul_end")).cast("bigint").alias("failure_cycle"))
    return ends.join(alerts, ["dataset_id", "unit_id"]).select(
        "dataset_id", "unit_id", "failure_cycle", "first_alert_cycle", "first_critical_cycle",
        (F.col("failure_cycle") - F.col("first_alert_cycle")).alias("alert_lead"),
        (F.col("failure_cycle") - F.col("first_critical_cycle")).alias("critical_lead"))


ALERT_LEAD_TIME_SQL = f"""
WITH s AS (SELECT dataset_id, unit_id, cycle, {Q.LEVEL} AS level FROM ({Q.SCORES_LATEST})),
a AS (SELECT dataset_id, unit_id, min(cycle) FILTER (level <> 'normal') AS first_alert_cycle,
        min(cycle) FILTER (level = 'critical') AS first_critical_cycle FROM s GROUP BY ALL)
SELECT dataset_id, unit_id, last_cycle + rul_end AS failure_cycle, first_alert_cycle, first_critical_cycle,
  last_cycle + rul_end - first_alert_cycle AS alert_lead, last_cycle + rul_end - first_critical_cycle AS critical_lead
FROM ({END_LABELS_BY_UNIT_SQL}) JOIN a USING (dataset_id, unit_id) WHERE rul_end IS NOT NULL
"""


def scores_to_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Machines in service whose telemetry is newer than their score in the latest batch, or that have none there.

    ``new_cycles`` arrived only after the score; ``resent_cycles`` were known and arrived again. Records are
    reduced to one row per cycle before they meet the scores, so that long histories stay cheap.
    """
    machine = ["dataset_id", "unit_id"]
    cycles = (T.read_table(spark, sf_dir, "engine_cycles").filter("split = 'test'").groupBy(*machine, "cycle")
              .agg(F.min("received_at").alias("_first"), F.max("received_at").alias("_last")))
    scores = T.read_table(spark, sf_dir, "unit_scores").groupBy(*machine, "batch_id").agg(F.max("scored_at").alias("scored_at"))
    latest = scores.groupBy("dataset_id").agg(F.max("batch_id").alias("batch_id"))
    scores = scores.join(F.broadcast(latest), ["dataset_id", "batch_id"]).select(*machine, "scored_at")
    known = F.coalesce(F.col("_first") <= F.col("scored_at"), F.lit(False))
    late = F.coalesce(F.col("_last") > F.col("scored_at"), F.lit(True))
    return (cycles.join(scores, machine, "left").groupBy(*machine, "scored_at")
            .agg(F.count_if(~known).alias("new_cycles"), F.count_if(known & late).alias("resent_cycles"),
                 F.max("cycle").alias("latest_cycle"), (F.max("cycle") - F.max(F.when(known, F.col("cycle")))).alias("cycles_behind"))
            .filter("new_cycles + resent_cycles > 0"))


SCORES_TO_REFRESH_SQL = """
WITH s AS (SELECT dataset_id, unit_id, max(scored_at) AS scored_at FROM unit_scores u
           WHERE batch_id = (SELECT max(batch_id) FROM unit_scores b WHERE b.dataset_id = u.dataset_id) GROUP BY ALL),
r AS (SELECT e.dataset_id, e.unit_id, cycle, scored_at, scored_at IS NULL OR received_at > scored_at AS late
      FROM engine_cycles e LEFT JOIN s USING (dataset_id, unit_id) WHERE split = 'test')
SELECT dataset_id, unit_id, any_value(scored_at) AS scored_at,
  count(DISTINCT cycle) - count(DISTINCT cycle) FILTER (NOT late) AS new_cycles,
  count(DISTINCT cycle) FILTER (late) + count(DISTINCT cycle) FILTER (NOT late) - count(DISTINCT cycle) AS resent_cycles,
  max(cycle) AS latest_cycle, max(cycle) - max(cycle) FILTER (NOT late) AS cycles_behind
FROM r GROUP BY dataset_id, unit_id HAVING bool_or(late)
"""
