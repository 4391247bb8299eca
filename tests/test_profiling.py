import os

import pytest
from pyspark.sql import functions as F

from wearline.plans import mill, normalize, profile, selection

from .compare import assert_same, duck
from .conftest import data_root

K = ["dataset_id", "split", "unit_id", "cycle"]
CASES = [
    (profile.sensor_variance_profile, profile.SENSOR_VARIANCE_PROFILE_SQL, ["dataset_id", "split", "sensor"], 1e-6),
    (profile.dataset_summary, profile.DATASET_SUMMARY_SQL, ["dataset_id", "split"], 0),
    (profile.run_length_stats, profile.RUN_LENGTH_STATS_SQL, ["dataset_id", "split"], 1e-9),
    (profile.implied_failure_cycle, profile.IMPLIED_FAILURE_CYCLE_SQL, ["dataset_id"], 1e-9),
    (profile.end_label_stats, profile.END_LABEL_STATS_SQL, ["dataset_id"], 1e-9),
    (profile.setting_cardinality, profile.SETTING_CARDINALITY_SQL, ["dataset_id"], 0),
    (profile.setting_stability, profile.SETTING_STABILITY_SQL, ["dataset_id"], 0),
    (normalize.unit_baselines, normalize.UNIT_BASELINES_SQL, ["dataset_id", "split", "unit_id", "sensor"], 1e-7),
    (normalize.baseline_normalize, normalize.BASELINE_NORMALIZE_SQL, K + ["sensor"], 1e-6),
    (selection.balanced_weights, selection.BALANCED_WEIGHTS_SQL, K, 1e-9),
    (selection.healthy_rows, selection.HEALTHY_ROWS_SQL, K, 0),
    (mill.row_statistics, mill.ROW_STATISTICS_SQL, None, 1e-9),
    (mill.read_mill_runs, mill.READ_MILL_RUNS_SQL, None, 0),
]


@pytest.mark.parametrize("fn,sql,key,tol", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, key, tol, folder):
    d = os.path.join(data_root(), folder)
    assert_same(fn(spark, d), duck(d, sql), key, tol=tol)


def test_select_sensors_drop_list(spark, sf_dir):
    drop = ["sensor_1", "sensor_5", "sensor_6", "sensor_10", "sensor_16", "sensor_18", "sensor_19", "sensor_99"]
    got = normalize.select_sensors(spark, sf_dir, drop)
    assert_same(got, duck(sf_dir, normalize.select_sensors_sql(drop)), K)


def test_assign_regimes_fixed_centroids(spark, sf_dir):
    cents = [(0, 0.0, 0.0, 100.0), (1, 12.0, 0.3, 100.0), (2, 18.0, 0.55, 80.0), (3, 27.0, 0.65, 60.0),
             (4, 33.0, 0.8, 100.0), (5, 41.0, 0.85, 90.0)]
    table = spark.createDataFrame(cents, "op_cluster int, c1 double, c2 double, c3 double")
    got = normalize.assign_regimes(spark, sf_dir, table)
    assert_same(got, duck(sf_dir, normalize.assign_regimes_sql(cents)), K)


def test_split_units_exact_and_stable(spark, sf_dir):
    a = selection.split_units(spark, sf_dir).toPandas()
    b = selection.split_units(spark, sf_dir).repartition(7).toPandas()
    for ds, g in a.groupby("dataset_id"):
        assert (g.fold == "validation").sum() == max(1, int(len(g) * 0.2))
    key = ["dataset_id", "unit_id"]
    assert a.sort_values(key).fold.tolist() == b.sort_values(key).fold.tolist()


def test_cap_rows_exact(spark, sf_dir):
    assert selection.cap_rows(spark, sf_dir, n=1000).count() == 1000
    total = selection.cap_rows(spark, sf_dir, n=10**9).count()
    assert total == selection._train(spark, sf_dir).count()
    x = {tuple(r) for r in selection.cap_rows(spark, sf_dir, n=500).collect()}
    y = {tuple(r) for r in selection.cap_rows(spark, sf_dir, n=500).collect()}
    assert x == y


def test_row_holdout_stratified(spark, sf_dir):
    df = mill.row_holdout(spark, sf_dir).toPandas()
    n = len(df)
    test = df[df.fold == "test"]
    assert len(test) == -(-n * 2 // 10)
    for lab, g in df.groupby("machine_failure"):
        k = (g.fold == "test").sum()
        assert k in (int(len(g) * 0.2), -(-len(g) * 2 // 10))


def test_top_variance_keeps_all_when_few(spark, sf_dir):
    got = selection.top_variance_features(spark, sf_dir).toPandas()
    assert got.groupby("dataset_id").size().max() == 21


def test_sensor_selection_prior_and_flat(spark, sf_dir):
    got = profile.sensor_selection(spark, sf_dir).toPandas()
    ds01 = got[got.dataset_id == "ds01"].set_index("sensor")
    assert not ds01.loc["sensor_1", "kept"]
    kept = ds01[ds01.kept].sort_values("position")
    assert list(kept.position) == list(range(1, len(kept) + 1))
    assert kept.spectral.sum() == min(5, len(kept))


def test_profile_datasets(spark, sf_dir):
    got = profile.profile_datasets(spark, sf_dir).toPandas().set_index("dataset_id")
    assert set(got.index) == {"ds01", "ds02", "ds03", "ds04"}
    assert bool(got.loc["ds02", "regime_scaling"]) and not bool(got.loc["ds01", "regime_scaling"])
    assert list(got.loc["ds01", "spectral_sensors"]) == list(got.loc["ds01", "kept_sensors"])[:5]


def test_saved_preprocessing_is_applied_to_new_rows(spark, sf_dir):
    cents = [(0, 0.0, 0.0, 100.0), (1, 20.0, 0.7, 100.0), (2, 42.0, 0.84, 100.0)]
    table = spark.createDataFrame(cents, "op_cluster int, c1 double, c2 double, c3 double")
    since = "2026-07-01 00:00:00"
    assert_same(normalize.apply_saved_preprocessing(spark, sf_dir, table, since),
                duck(sf_dir, normalize.apply_saved_preprocessing_sql(cents, since)), K + ["sensor"], tol=1e-6)
