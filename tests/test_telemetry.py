import os

import pytest

from wearline.plans import drift
from wearline.plans import telemetry as TM
from wearline.schema import SENSORS, SETTINGS

from .compare import assert_same, duck
from .conftest import data_root

K = ["dataset_id", "split", "unit_id", "cycle"]
CASES = [
    (TM.rolling_mean, TM.ROLLING_MEAN_SQL, K + ["sensor"], 1e-9),
    (TM.rolling_std, TM.ROLLING_STD_SQL, K + ["sensor"], 1e-7),
    (TM.lag_features, TM.LAG_FEATURES_SQL, K + ["sensor"], 1e-9),
    (TM.rolling_slope, TM.ROLLING_SLOPE_SQL, K + ["sensor"], 1e-6),
    (TM.spectral_power, TM.SPECTRAL_POWER_SQL, K + ["sensor"], 1e-6),
    (TM.degradation_index, TM.DEGRADATION_INDEX_SQL, K, 1e-6),
    (TM.degradation_index_global, TM.DEGRADATION_INDEX_GLOBAL_SQL, K, 1e-6),
    (TM.causal_degradation_index, TM.CAUSAL_DEGRADATION_INDEX_SQL, K, 1e-6),
    (drift.telemetry_drift, drift.TELEMETRY_DRIFT_SQL, ["dataset_id", "sensor"], 1e-9),
    (TM.training_sequences, TM.TRAINING_SEQUENCES_SQL, K, 1e-9),
    (TM.padded_sequences, TM.PADDED_SEQUENCES_SQL, K, 1e-9),
    (TM.sensor_snapshot, TM.SENSOR_SNAPSHOT_SQL, K[:3], 1e-9),
    (TM.rul_run_to_failure, TM.RUL_RUN_TO_FAILURE_SQL, K, 0),
    (TM.end_labels_by_unit, TM.END_LABELS_BY_UNIT_SQL, ["dataset_id", "unit_id"], 0),
    (TM.rul_censored, TM.RUL_CENSORED_SQL, K, 0),
    (TM.survival_labels, TM.SURVIVAL_LABELS_SQL, K, 0),
    (TM.degrading_rows, TM.DEGRADING_ROWS_SQL, K, 1e-9),
    (TM.last_cycle_per_unit, TM.LAST_CYCLE_PER_UNIT_SQL, K[:3], 0),
    (TM.non_terminal_rows, TM.NON_TERMINAL_ROWS_SQL, K, 0),
    (TM.asset_trajectory, TM.ASSET_TRAJECTORY_SQL, K, 0),
]


@pytest.mark.parametrize("fn,sql,key,tol", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, key, tol, folder):
    d = os.path.join(data_root(), folder)
    assert_same(fn(spark, d), duck(d, sql), key, tol=tol)


def test_unmatched_machines_have_no_remaining_life(spark):
    """In the small folder no dataset but one has as many end labels as test machines."""
    rows = TM.last_cycle_per_unit(spark, os.path.join(data_root(), "odd")).filter("split = 'test'").collect()
    known = {r.dataset_id for r in TM.end_labels_by_unit(spark, os.path.join(data_root(), "odd")).collect()}
    assert rows and all((r.rul is None) == (r.dataset_id not in known) for r in rows)


def test_end_labels_of_the_wrong_number_are_not_used(spark, tmp_path):
    """Two made-up datasets of two test machines each; the second one has a single end label."""
    keys = [(d, "test", u, c) for d in ("ds01", "ds02") for u in (3, 8) for c in (1, 2)]
    start = "timestamp_ntz'2026-01-01 00:00:00'"
    cycles = spark.createDataFrame(keys, "dataset_id string, split string, unit_id long, cycle long").selectExpr(
        "*", *[f"1.5D as {c}" for c in [*SETTINGS, *SENSORS]], f"{start} as received_at")
    cycles.write.parquet(str(tmp_path / "engine_cycles.parquet"))
    spark.createDataFrame([("ds01", 5, 10), ("ds01", 2, 40), ("ds02", 1, 7)], "dataset_id string, line_no long, rul long").write.parquet(
        str(tmp_path / "end_labels.parquet"))
    scores = spark.read.parquet(os.path.join(data_root(), "sf0.001", "unit_scores.parquet"))
    scores.limit(0).write.parquet(str(tmp_path / "unit_scores.parquet"))
    found = {(r.dataset_id, r.unit_id, r.cycle): r.rul_true for r in TM.asset_trajectory(spark, str(tmp_path)).collect()}
    assert found == {("ds01", 3, 1): 41, ("ds01", 3, 2): 40, ("ds01", 8, 1): 11, ("ds01", 8, 2): 10,
                     **{("ds02", u, c): None for u in (3, 8) for c in (1, 2)}}
