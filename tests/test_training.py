"""Window features, operating regimes and tree ensembles against plain versions, and a whole training run."""

import tracemalloc

import numpy as np
import pytest
from wearline.operators import normalize
from wearline.operators.features import window_features
from wearline.plans import training
from wearline.session import work_dir


def test_window_features_equal_frame_by_frame():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(70, 3)) * [1, 50, 0] + [0, 1e4, 7]
    x[[4, 30, 31], 0] = np.nan
    found = window_features(x, [0, 1])
    for i in range(70):
        for s in range(3):
            for k in (5, 10, 30):
                frame = x[max(0, i + 1 - k): i + 1, s]
                known = frame[~np.isnan(frame)]
                whole = len(known) == len(frame) > 1
                assert found[f"roll{k}_mean"][i, s] == pytest.approx(known.mean())
                assert found[f"roll{k}_std"][i, s] == pytest.approx(known.std(ddof=1) if len(known) > 1 else 0, abs=1e-9)
                assert found[f"roll{k}_slope"][i, s] == pytest.approx(np.polyfit(range(len(frame)), frame, 1)[0] if whole else 0, abs=1e-7)
            for n in (1, 3, 5):
                assert found[f"lag{n}"][i, s] == pytest.approx(x[i - n, s] if i >= n else np.nan, nan_ok=True)
        for s in (0, 1):
            frame = x[max(0, i - 9): i + 1, s]
            power = np.mean(np.abs(np.fft.rfft(frame - frame.mean())) ** 2) if len(frame) > 3 and not np.isnan(frame).any() else 0
            assert found["spectral10_power"][i, s] == pytest.approx(power, rel=1e-6, abs=1e-9)


def test_regimes_cost_as_little_as_the_true_ones(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0, 0, 100], [10, 0.3, 100], [20, 0.7, 60], [35, 0.8, 80.0]])
    points = (centres[rng.integers(4, size=2000)] + rng.normal(size=(2000, 3)) * 0.02).round(2)
    columns = "dataset_id string, op_setting_1 double, op_setting_2 double, op_setting_3 double"
    rows = spark.createDataFrame([(d, *p) for d in ("a", "b") for p in points.tolist()], columns)
    found = normalize.fit_regimes(rows, {"a": 4, "b": 2}).toPandas()
    cost = lambda at: ((points[:, None] - at) ** 2).sum(-1).min(1).sum()
    assert cost(found[found["dataset_id"] == "a"][["c1", "c2", "c3"]].to_numpy()) <= 1.01 * cost(centres)
    pairs = [np.stack([points[m].mean(0), points[~m].mean(0)]) for m in (points[:, 0] < x for x in (5, 15, 30))]
    assert cost(found[found["dataset_id"] == "b"][["c1", "c2", "c3"]].to_numpy()) <= 1.01 * min(map(cost, pairs))


def test_training_run_and_fleet_scores(spark, small_dir, monkeypatch):
    monkeypatch.setattr(training.HT.fit_boosted, "__defaults__", (5, 3, 0.3, 42))
    store = work_dir(spark, "store")
    metrics = training.train_select_refit(spark, small_dir, store).toPandas()
    assert not metrics.duplicated(["dataset_id", "model", "split"]).any()
    for _, some in metrics.groupby("dataset_id"):
        judged = some[(some["split"] == "validation") & some["model"].isin(["rf", "gbm"])]
        assert judged["is_winner"].sum() == some["is_winner"].sum() == 1
        assert judged.loc[judged["is_winner"], "rul_score"].item() == judged["rul_score"].min()
    history = spark.read.parquet(f"{store}/run_history")
    assert history.where("model = 'winner_refit' and metric = 'rmse'").count() == (metrics["model"] == "winner").sum()

    scores = training.score_fleet(spark, small_dir, store).toPandas()
    assert len(scores) and not scores.duplicated(["dataset_id", "unit_id"]).any()
    outputs = ["rul_pred", "rul_pred_cox", "failure_prob_30", "failure_prob_72", "anomaly_score", "survival_prob_30", "survival_prob_72", "alert_level"]
    assert not scores[outputs].isna().any().any()
    assert scores["anomaly_score"].between(0, 100).all() and (scores["survival_prob_72"] <= scores["survival_prob_30"]).all()
    again = scores.dropna(subset="rul_true").merge(metrics[metrics["model"] == "winner"], on="dataset_id")
    for _, some in again.groupby("dataset_id"):
        assert np.sqrt(((some["rul_pred"] - some["rul_true"]) ** 2).mean()) == pytest.approx(some["rmse"].iloc[0])
