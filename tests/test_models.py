"""Survival queries by hand, and laws that fitted models must keep."""

import math

import pytest
from wearline.plans import models, telemetry


def test_failure_labels_follow_remaining_life(spark, small_dir):
    key = ["dataset_id", "split", "unit_id", "cycle"]
    labels = telemetry.failure_horizon_labels(spark, small_dir).toPandas()
    rul = telemetry.rul_run_to_failure(spark, small_dir).select(*key, "rul").union(
        telemetry.rul_censored(spark, small_dir).select(*key, "rul")).toPandas()
    both = labels.merge(rul.rename(columns={"rul": "life"}), on=key)
    assert len(both) == len(labels)
    for h in (30, 72):
        part = both[both.horizon == h] if "horizon" in both else both
        column = "label" if "horizon" in both else f"failure_{h}"
        assert (part[column] == (part.life <= h)).all()


def test_survival_model_ranks_failures(spark, small_dir):
    fitted = models.cox_fit(spark, small_dir).toPandas()
    found = fitted.groupby("dataset_id").concordance.first().dropna()  # one machine alone has no pairs to rank
    assert len(found) and (found >= 0.6).all()
