"""Readers for the fleet tables and the reductions every job starts from.

Telemetry arrives dirty: exact repeats, re-sent corrections, late rows and NaN
readings. :func:`current_rows` reduces it to one row per machine and cycle with
the latest received reading; it is a single hash-partitioned aggregate keyed by
machine *and* cycle, so a machine holding a large share of all rows still
spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from ..functions.numeric import nans_to_nulls
from ..schema import CYCLE_KEY, MACHINE, SENSORS, SETTINGS, TELEMETRY_COLUMNS
from ..session import table_path

ENGINE_CYCLES_SCHEMA = StructType(
    [StructField("dataset_id", StringType()), StructField("split", StringType()),
     StructField("unit_id", LongType()), StructField("cycle", LongType())]
    + [StructField(c, DoubleType()) for c in SETTINGS + SENSORS]
    + [StructField("received_at", TimestampNTZType())]
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def check_schema(df: DataFrame, expected: StructType, name: str) -> DataFrame:
    """Fail fast when a required column is missing or has another type; return the columns in order."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = [f"{f.name}: expected {f.dataType.simpleString()}, found "
                f"{actual[f.name].simpleString() if f.name in actual else 'nothing'}"
                for f in expected.fields if actual.get(f.name) != f.dataType]
    if problems:
        raise ValueError(f"{name} does not match its schema: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def read_engine_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw telemetry with its fixed schema checked."""
    return check_schema(read_table(spark, sf_dir, "engine_cycles"), ENGINE_CYCLES_SCHEMA, "engine_cycles")


def current_rows(raw: DataFrame) -> DataFrame:
    """One row per machine and cycle: NaN read as NULL, the latest ``received_at`` wins.

    Exact repeats collapse on the way. Ties on ``received_at`` resolve to the greatest
    remaining row, so the choice is deterministic whatever the partitioning.
    """
    df = nans_to_nulls(raw, SETTINGS + SENSORS)
    rest = [c for c in TELEMETRY_COLUMNS if c not in CYCLE_KEY and c != "received_at"]
    latest = F.max(F.struct("received_at", *rest)).alias("_latest")
    return (df.groupBy(*CYCLE_KEY).agg(latest)
              .select(*CYCLE_KEY, *[F.col(f"_latest.{c}").alias(c) for c in rest],
                      F.col("_latest.received_at").alias("received_at")))


def clustered_current_rows(raw: DataFrame, part: Column) -> DataFrame:
    """:func:`current_rows` with ``_bucket``, a ``part`` of a machine's history; each part stays in one task.

    The rows are shuffled by machine and part first. Everything in one query that starts from this table shares
    that shuffle, and so do joins on machine and ``_bucket``. Telemetry always names its machine; saying so here
    keeps joins from adding that condition to some uses only, which would part their shuffles.
    """
    named = raw.filter(" AND ".join(f"{c} IS NOT NULL" for c in MACHINE))
    df = nans_to_nulls(named, SETTINGS + SENSORS).withColumn("_bucket", part).repartition(*MACHINE, "_bucket")
    latest = F.max(F.struct("received_at", *SETTINGS, *SENSORS)).alias("_latest")
    return (df.groupBy(*MACHINE, "_bucket", "cycle").agg(latest)
              .select(*CYCLE_KEY, "_bucket", *[F.col(f"_latest.{c}").alias(c) for c in SETTINGS + SENSORS]))


def load_current_rows(spark: SparkSession, sf_dir: str, split: str | None = None) -> DataFrame:
    raw = read_engine_cycles(spark, sf_dir)
    if split is not None:
        raw = raw.filter(F.col("split") == split)
    return current_rows(raw)


# ---------------------------------------------------------------- stored unit scores

UNIT_SCORE_KEY = ["dataset_id", "batch_id", "unit_id"]


def read_unit_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored model outputs with NaN read as NULL (every row kept)."""
    return nans_to_nulls(read_table(spark, sf_dir, "unit_scores"))


def fill_failure_probabilities(scores: DataFrame) -> DataFrame:
    """Older batches fill only ``failure_prob``, newer ones ``failure_prob_30``: fill each from the other."""
    return scores.withColumns({
        "failure_prob_30": F.coalesce("failure_prob_30", "failure_prob"),
        "failure_prob": F.coalesce("failure_prob", "failure_prob_30"),
    })


def latest_score_per_unit(scores: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Per (dataset, batch, unit) keep the row of latest ``scored_at``; repeats collapse.

    Implemented as an aggregate of ``max(struct(scored_at, ...))`` so the reduction is
    partial (map-side) and ties resolve deterministically.
    """
    key = key or UNIT_SCORE_KEY
    rest = [c for c in scores.columns if c not in key and c != "scored_at"]
    return (scores.groupBy(*key).agg(F.max(F.struct("scored_at", *rest)).alias("_s"))
                  .select(*key, F.col("_s.scored_at").alias("scored_at"),
                          *[F.col(f"_s.{c}").alias(c) for c in rest]))


def latest_batch_scores(scores: DataFrame) -> DataFrame:
    """Rows of each dataset's greatest ``batch_id``, one per unit (latest ``scored_at``).

    The per-dataset maximum batch is a tiny aggregate; joining it back is a
    broadcast of at most one row per dataset.
    """
    newest = scores.groupBy("dataset_id").agg(F.max("batch_id").alias("batch_id"))
    latest = scores.join(F.broadcast(newest), ["dataset_id", "batch_id"], "left_semi")
    return latest_score_per_unit(latest)


def read_end_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "end_labels")


def read_dataset_configs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "dataset_configs")


def read_escalation_tiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "escalation_tiers")


def read_work_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "work_orders")


def read_model_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "model_runs")


def read_mill_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "mill_runs")
