"""Readers for the raw text exports: whitespace telemetry, end-label lines, machine CSV.

The telemetry files have no header and 26 whitespace-separated fields per line (unit,
cycle, 3 settings, 21 sensors); the CSV reader cannot split on a regular expression, so
lines are read as text and split with ``split(trim(value), '\\s+')``. End labels carry no
key: their line order is the key, recovered from the file name and byte offset with
``monotonically_increasing_id`` ordering inside one file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import SENSORS, SETTINGS

TELEMETRY_FIELDS = ["unit_id", "cycle"] + SETTINGS + SENSORS


def read_telemetry_text(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a headerless whitespace-separated telemetry export; keys as long, the rest as double."""
    lines = spark.read.text(path).filter(F.trim("value") != "")
    parts = F.split(F.trim(F.col("value")), r"\s+")
    cols = [parts[i].cast("long" if i < 2 else "double").alias(name) for i, name in enumerate(TELEMETRY_FIELDS)]
    return lines.select(*cols, F.size(parts).alias("_n")).filter(F.col("_n") >= len(TELEMETRY_FIELDS)).drop("_n")


def read_end_labels_text(spark: SparkSession, path: str) -> DataFrame:
    """One remaining-life value per non-blank line, with its 1-based line position.

    Each file is read whole (one task per file; label files hold one number per test
    machine) and its lines are exploded with their positions.
    """
    files = spark.read.text(path, wholetext=True)
    lines = files.select(F.posexplode(F.split(F.col("value"), "\n")).alias("_i", "_line"))
    kept = lines.filter(F.trim("_line") != "")
    return kept.select((F.col("_i") + 1).alias("line_no"), F.trim("_line").cast("long").alias("rul"))


def clean_name(name: str) -> str:
    """Column name without surrounding blanks; brackets and spaces become underscores."""
    return re.sub(r"_+", "_", re.sub(r"[^0-9A-Za-z]+", "_", name.strip())).strip("_").lower()


def read_machine_table(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred types; column names trimmed and normalised."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    return df.toDF(*[clean_name(c) for c in df.columns])
