"""Curated cycle table: validated, de-duplicated telemetry with late-data merges.

Layout under a table root:

* ``batches/batch_id=<id>/dataset_id=<ds>/split=<split>/`` holds every accepted batch as
  received (valid rows only, NaN as NULL). Writing a batch replaces its own partition,
  so replaying a batch or rerunning after a stop never duplicates rows.
* ``quarantine/batch_id=<id>/`` holds invalid rows with the reason they were rejected.
* ``snapshot/dataset_id=<ds>/split=<split>/`` is the compacted table, one row per
  machine and cycle, rewritten by :func:`compact`.

"Latest ``received_at`` wins" is an associative, commutative reduce, so the
curated table is the same whatever the order, size or repetition of batches: it
is :func:`~wearline.sources.tables.current_rows` over all stored batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.numeric import nans_to_nulls
from ..schema import SENSORS, SETTINGS, TELEMETRY_COLUMNS
from .tables import ENGINE_CYCLES_SCHEMA, check_schema, current_rows

VALID_SPLITS = ("train", "test")


def rejection_reason(df: DataFrame) -> F.Column:
    """Why a raw row is invalid, or NULL when it is valid."""
    return (F.when(F.col("dataset_id").isNull(), "missing dataset_id")
             .when(F.col("split").isNull(), "missing split")
             .when(F.col("unit_id").isNull(), "missing unit_id")
             .when(F.col("cycle").isNull(), "missing cycle")
             .when(F.col("received_at").isNull(), "missing received_at")
             .when(~F.col("split").isin(*VALID_SPLITS), "unknown split")
             .when(F.col("cycle") < 1, "cycle below 1"))


def validate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with NaN as NULL, invalid rows with a ``reason``)."""
    checked = check_schema(raw, ENGINE_CYCLES_SCHEMA, "telemetry batch").withColumn("_reason", rejection_reason(raw))
    valid = nans_to_nulls(checked.filter(F.col("_reason").isNull()).drop("_reason"), SETTINGS + SENSORS)
    invalid = checked.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, invalid


def write_batch(root: str, raw: DataFrame, batch_id: str) -> None:
    """Store one batch: valid rows under ``batches``, invalid ones under ``quarantine``.

    Both writes replace only this batch's partitions (dynamic overwrite), so the call is
    idempotent and safe to repeat after a failure.
    """
    valid, invalid = validate(raw)
    (valid.withColumn("batch_id", F.lit(batch_id))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("batch_id", "dataset_id", "split").parquet(f"{root}/batches"))
    (invalid.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(f"{root}/quarantine"))


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    schema = StructType(list(ENGINE_CYCLES_SCHEMA.fields) + [StructField("batch_id", StringType())])
    return spark.read.schema(schema).parquet(f"{root}/batches").select(*TELEMETRY_COLUMNS)


def read_curated(spark: SparkSession, root: str) -> DataFrame:
    """The merged table: latest reading per machine and cycle over every stored batch."""
    return current_rows(read_batches(spark, root)).select(*TELEMETRY_COLUMNS)


def compact(spark: SparkSession, root: str) -> DataFrame:
    """Materialise the merged table under ``snapshot`` (partitioned by dataset and split)."""
    merged = read_curated(spark, root)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("dataset_id", "split").parquet(f"{root}/snapshot"))
    return spark.read.parquet(f"{root}/snapshot").select(*TELEMETRY_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine")
