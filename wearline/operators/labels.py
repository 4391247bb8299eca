"""Remaining-life, failure-horizon and survival labels.

Test end labels carry no machine column: the i-th label of a dataset (by
``line_no``) belongs to its i-th test machine (by ``unit_id``). Both sides are
first reduced to one row per machine or label, then ranked with the same
skew-safe position operator the window features use, and joined on
(dataset, position).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import HORIZONS, MACHINE, RUL_CAP
from .sequence import with_positions

log = logging.getLogger(__name__)

ID_BUCKET = 1 << 16


def last_cycles(rows: DataFrame) -> DataFrame:
    """One row per machine with its greatest cycle."""
    return rows.groupBy(*MACHINE).agg(F.max("cycle").alias("last_cycle"))


def with_last_cycle(rows: DataFrame) -> DataFrame:
    """Attach each machine's greatest cycle (an aggregate joined back on the machine)."""
    return rows.join(last_cycles(rows), MACHINE)


def capped(col, cap):
    return col if cap is None else F.least(col, F.lit(cap))


def rul_run_to_failure(train_rows: DataFrame, cap: int | None = RUL_CAP) -> DataFrame:
    """``rul = least(last_cycle - cycle, cap)`` for run-to-failure machines."""
    return (with_last_cycle(train_rows)
            .withColumn("rul", capped(F.col("last_cycle") - F.col("cycle"), cap))
            .drop("last_cycle"))


def add_horizon_labels(df: DataFrame, horizons=HORIZONS, rul_col: str = "rul") -> DataFrame:
    return df.withColumns({f"failure_{h}": (F.col(rul_col) <= h).cast("int") for h in horizons})


def _ranked_machines(test_rows: DataFrame) -> DataFrame:
    machines = test_rows.groupBy("dataset_id", "unit_id").agg(F.max("cycle").alias("last_cycle"))
    return with_positions(machines, ["dataset_id"], order="unit_id", bucket_cycles=ID_BUCKET)


def _ranked_labels(end_labels: DataFrame) -> DataFrame:
    labels = end_labels.select("dataset_id", "line_no", F.col("rul").alias("rul_end")).distinct()
    return with_positions(labels, ["dataset_id"], order="line_no", bucket_cycles=ID_BUCKET)


def label_counts(test_rows: DataFrame, end_labels: DataFrame) -> DataFrame:
    """Per dataset: test machines, labels, and whether the two counts agree."""
    m = test_rows.groupBy("dataset_id").agg(F.count_distinct("unit_id").alias("machines"))
    labels = end_labels.select("dataset_id", "line_no").distinct().groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("labels"))
    return (m.join(labels, "dataset_id", "full")
             .fillna(0, ["machines", "labels"])
             .withColumn("matched", F.col("machines") == F.col("labels")))


def match_end_labels(test_rows: DataFrame, end_labels: DataFrame, require_equal_counts: bool = True) -> DataFrame:
    """(dataset_id, unit_id, line_no, last_cycle, rul_end) by position.

    With ``require_equal_counts`` a dataset whose label count differs from its test
    machine count yields no rows (a warning names it when :func:`report_mismatches` runs);
    otherwise surplus labels or machines are ignored.
    """
    pairs = (_ranked_machines(test_rows).join(_ranked_labels(end_labels), ["dataset_id", "pos"])
             .select("dataset_id", "unit_id", "line_no", "last_cycle", "rul_end"))
    if require_equal_counts:
        ok = label_counts(test_rows, end_labels).filter("matched").select("dataset_id")
        pairs = pairs.join(F.broadcast(ok), "dataset_id", "left_semi")
    return pairs


def report_mismatches(test_rows: DataFrame, end_labels: DataFrame) -> list[str]:
    """Log and return datasets whose end-label count differs from their test machine count."""
    bad = [r["dataset_id"] for r in label_counts(test_rows, end_labels).filter(~F.col("matched")).collect()]
    for ds in bad:
        log.warning("dataset %s: end-label count differs from test machine count; no labels attached", ds)
    return bad


def rul_censored(test_rows: DataFrame, end_labels: DataFrame, cap: int | None = RUL_CAP,
                 require_equal_counts: bool = True) -> DataFrame:
    """``rul = rul_end + last_cycle - cycle`` (capped unless ``cap`` is None) for cut-off machines."""
    pairs = match_end_labels(test_rows, end_labels, require_equal_counts).select(
        "dataset_id", "unit_id", "last_cycle", "rul_end")
    return (test_rows.join(pairs, ["dataset_id", "unit_id"])
            .withColumn("rul", capped(F.col("rul_end") + F.col("last_cycle") - F.col("cycle"), cap))
            .drop("last_cycle", "rul_end"))


def survival_labels(rows: DataFrame) -> DataFrame:
    """``duration = cycle``; ``event = 1`` on a training machine's last cycle, else 0."""
    return (with_last_cycle(rows)
            .withColumn("duration", F.col("cycle").cast("double"))
            .withColumn("event", ((F.col("split") == "train") & (F.col("cycle") == F.col("last_cycle"))).cast("int"))
            .drop("last_cycle"))
