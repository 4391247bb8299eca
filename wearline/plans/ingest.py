"""Telemetry ingest: curated table, late-data merges and a defect report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sequence import bucket_of
from ..schema import CYCLE_KEY, MACHINE, SENSORS
from ..session import work_dir
from ..sources import curated as C
from ..sources import tables as T
from . import sqlparts as Q

SPLIT = ["dataset_id", "split"]


def ingest_engine_cycles(spark: SparkSession, sf_dir: str, root: str | None = None,
                         batch_id: str = "full-load") -> DataFrame:
    """Load the raw telemetry as one batch and return the compacted curated table."""
    root = root or work_dir(spark, "curated-cycles")
    C.write_batch(root, T.read_table(spark, sf_dir, "engine_cycles"), batch_id)
    return C.compact(spark, root)


def merge_batches(spark: SparkSession, root: str, batches: list[tuple[str, DataFrame]]) -> DataFrame:
    """Merge telemetry batches (id, rows) into the curated table at ``root`` and compact it."""
    for batch_id, rows in batches:
        C.write_batch(root, rows, batch_id)
    return C.compact(spark, root)


def ingest_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per dataset and split: raw rows, exact repeats, corrected cycles, late rows, gaps, NULL cells."""
    raw = T.read_engine_cycles(spark, sf_dir)
    distinct = raw.distinct()
    raw_counts = raw.groupBy(*SPLIT).agg(F.count(F.lit(1)).alias("raw_rows"))
    distinct_counts = distinct.groupBy(*SPLIT).agg(F.count(F.lit(1)).alias("_distinct"))
    corrected = (distinct.groupBy(*CYCLE_KEY).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                 .groupBy(*SPLIT).agg(F.count(F.lit(1)).alias("corrected_cycles")))
    late = late_rows(distinct).groupBy(*SPLIT).agg(F.count(F.lit(1)).alias("late_rows"))
    cur = T.current_rows(raw)
    gaps = (cur.groupBy(*MACHINE).agg((F.max("cycle") - F.min("cycle") + 1 - F.count(F.lit(1))).alias("_gap"))
               .groupBy(*SPLIT).agg(F.sum("_gap").alias("missing_cycles")))
    nulls = cur.groupBy(*SPLIT).agg(
        sum(F.count_if(F.col(s).isNull()) for s in SENSORS).alias("null_readings"))
    out = raw_counts.join(distinct_counts, SPLIT)
    for part in (corrected, late, gaps, nulls):
        out = out.join(part, SPLIT, "left")
    return out.select(*SPLIT, "raw_rows", (F.col("raw_rows") - F.col("_distinct")).alias("exact_repeats"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ["corrected_cycles", "late_rows", "missing_cycles", "null_readings"]])


def late_rows(distinct: DataFrame) -> DataFrame:
    """Distinct rows received after some distinct row of the same machine with a greater cycle.

    Needs, per cycle, the earliest arrival among all greater cycles of the machine: a
    suffix minimum. It is split into a suffix minimum over cycle buckets (a small table)
    and one within each (machine, bucket) partition, so a long history is never one task.
    """
    per_cycle = distinct.groupBy(*CYCLE_KEY).agg(F.min("received_at").alias("_first")).withColumn(
        "_bucket", bucket_of("cycle"))
    per_bucket = per_cycle.groupBy(*MACHINE, "_bucket").agg(F.min("_first").alias("_bmin"))
    later_buckets = Window.partitionBy(*MACHINE).orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    bucket_suffix = per_bucket.select(*MACHINE, "_bucket", F.min("_bmin").over(later_buckets).alias("_after_bucket"))
    later_cycles = Window.partitionBy(*MACHINE, "_bucket").orderBy("cycle").rowsBetween(1, Window.unboundedFollowing)
    suffix = (per_cycle.withColumn("_in_bucket", F.min("_first").over(later_cycles))
                       .join(bucket_suffix, [*MACHINE, "_bucket"])
                       .select(*CYCLE_KEY, F.least("_in_bucket", "_after_bucket").alias("_earliest_later")))
    return (distinct.join(suffix, CYCLE_KEY)
                    .filter(F.col("received_at") > F.col("_earliest_later"))
                    .drop("_earliest_later"))


INGEST_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM engine_cycles),
raw AS (SELECT dataset_id, split, count(*) AS raw_rows FROM engine_cycles GROUP BY ALL),
dc AS (SELECT dataset_id, split, count(*) AS nd FROM d GROUP BY ALL),
corr AS (SELECT dataset_id, split, count(*) AS corrected_cycles FROM
          (SELECT dataset_id, split, unit_id, cycle FROM d GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL),
pc AS (SELECT dataset_id, split, unit_id, cycle, min(received_at) AS f FROM d GROUP BY ALL),
sfx AS (SELECT *, min(f) OVER (PARTITION BY dataset_id, split, unit_id ORDER BY cycle
          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later FROM pc),
late AS (SELECT d.dataset_id, d.split, count(*) AS late_rows FROM d JOIN sfx USING (dataset_id, split, unit_id, cycle)
         WHERE d.received_at > sfx.later GROUP BY ALL),
cur AS (""" + Q.CURRENT_ROWS + """),
gaps AS (SELECT dataset_id, split, sum(g) AS missing_cycles FROM
          (SELECT dataset_id, split, unit_id, max(cycle) - min(cycle) + 1 - count(*) AS g FROM cur GROUP BY ALL) GROUP BY ALL),
nulls AS (SELECT dataset_id, split, sum(""" + " + ".join(
    f"CAST({s} IS NULL OR isnan({s}) AS INTEGER)" for s in SENSORS) + """) AS null_readings FROM cur GROUP BY ALL)
SELECT raw.dataset_id, raw.split, raw_rows, raw_rows - nd AS exact_repeats, coalesce(corrected_cycles, 0) AS corrected_cycles,
  coalesce(late_rows, 0) AS late_rows, coalesce(missing_cycles, 0) AS missing_cycles, coalesce(null_readings, 0) AS null_readings
FROM raw JOIN dc USING (dataset_id, split) LEFT JOIN corr USING (dataset_id, split) LEFT JOIN late USING (dataset_id, split)
LEFT JOIN gaps USING (dataset_id, split) LEFT JOIN nulls USING (dataset_id, split)
"""
