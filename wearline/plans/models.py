"""Model jobs: RUL regressors, failure classifiers, anomaly and survival models.

Each job builds one feature table (current rows plus trailing means, one shuffle),
caches it for the per-dataset fits, and scores every test machine's latest cycle.
Ground truth for a test machine is its end label matched by position, capped.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import isolation as ISO
from ..models import survival as SV
from ..models import trees as TR
from ..operators import features as FE
from ..operators import labels as L
from ..operators import metrics as M
from ..operators import selection as SEL
from ..operators.sequence import Sequence, positioned_current_rows
from ..schema import CYCLE_KEY, INFORMATIVE_SENSORS as S, MACHINE, RUL_CAP, SENSORS, SETTINGS
from ..session import materialize, work_dir
from ..sources import tables as T

MEAN10 = [f"{s}_roll10_mean" for s in S]
FEATURES = SETTINGS + S + MEAN10
HORIZONS = (30, 72)


def feature_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current rows with settings, sensors and trailing 10-row means; RUL for training rows."""
    rows = positioned_current_rows(T.read_engine_cycles(spark, sf_dir), with_last=True)
    seq = Sequence(rows, 9, positioned=True)
    means = [FE.rolling_mean_col(s, seq, 10).alias(f"{s}_roll10_mean") for s in S]
    out = seq.finish(seq.df.select(*CYCLE_KEY, "last_cycle", *SETTINGS, *S, *means))
    out = out.withColumn("rul", F.when(F.col("split") == "train",
                                       F.least(F.col("last_cycle") - F.col("cycle"), F.lit(RUL_CAP))))
    return out.fillna(0.0, subset=FEATURES)


def scored_rows(spark: SparkSession, sf_dir: str, feats: DataFrame, cap: int = RUL_CAP,
                require_equal_counts: bool = False) -> DataFrame:
    """Each test machine's latest row with ``rul_true = least(rul_end, cap)`` (NULL when unmatched)."""
    test = feats.filter((F.col("split") == "test") & (F.col("cycle") == F.col("last_cycle")))
    labels = L.match_end_labels(feats.filter(F.col("split") == "test").select(*CYCLE_KEY),
                                T.read_end_labels(spark, sf_dir), require_equal_counts=require_equal_counts)
    truth = labels.select("dataset_id", "unit_id", F.least(F.col("rul_end"), F.lit(cap)).cast("double").alias("rul_true"))
    return test.join(truth, ["dataset_id", "unit_id"], "left")


def _datasets(df: DataFrame) -> list[str]:
    return sorted(r[0] for r in df.select("dataset_id").distinct().collect())


def _per_dataset(feats: DataFrame, fit, score_rows: DataFrame, label_filter=None):
    """Fit one model per dataset (concurrently) and score that dataset's rows."""
    datasets = _datasets(feats.filter(F.col("split") == "train"))

    def job(ds):
        train = feats.filter((F.col("split") == "train") & (F.col("dataset_id") == ds))
        if label_filter is not None:
            train = train.filter(label_filter)
        return lambda: fit(train)
    models = TR.fit_all({ds: job(ds) for ds in datasets})
    out = None
    for ds in datasets:
        part = models[ds].transform(score_rows.filter(F.col("dataset_id") == ds))
        out = part if out is None else out.unionByName(part)
    return out


def _rul_job(spark: SparkSession, sf_dir: str, fit) -> DataFrame:
    feats = feature_rows(spark, sf_dir).cache()
    targets = scored_rows(spark, sf_dir, feats)
    preds = _per_dataset(feats, fit, targets, F.col("rul") < RUL_CAP)
    out = preds.select(*MACHINE, "cycle", F.col("prediction").alias("rul_pred"), "rul_true")
    return materialize(out, "rul-predictions", (feats,))


def rul_random_forest(spark: SparkSession, sf_dir: str, seed: int = 42) -> DataFrame:
    return _rul_job(spark, sf_dir, lambda d: TR.fit_rf_regressor(d.withColumn("rul", F.col("rul").cast("double")),
                                                                 FEATURES, "rul", 100, 15, seed))


def rul_gradient_boosting(spark: SparkSession, sf_dir: str, seed: int = 42, max_rows: int = 250_000) -> DataFrame:
    def fit(d):
        d = SEL.cap_rows(d, CYCLE_KEY, max_rows, seed, group=["dataset_id"])
        return TR.fit_gbt_regressor(d.withColumn("rul", F.col("rul").cast("double")), FEATURES, "rul", 100, 5, 0.1, seed)
    return _rul_job(spark, sf_dir, fit)


def _classifier_job(spark: SparkSession, sf_dir: str, fit, workers: int | None = None) -> DataFrame:
    feats = feature_rows(spark, sf_dir).cache()
    targets = scored_rows(spark, sf_dir, feats)
    train_sets = {}
    for h in HORIZONS:
        labelled = feats.withColumn("label", (F.col("rul") <= h).cast("double"))
        train = SEL.balanced_weights(labelled.filter(F.col("split") == "train"), "label", ["dataset_id"])
        for ds in _datasets(feats.filter(F.col("split") == "train")):
            train_sets[(h, ds)] = train.filter(F.col("dataset_id") == ds)
    models = TR.fit_all({key: (lambda d=d: fit(d)) for key, d in train_sets.items()}, workers)
    out = None
    for (h, ds), model in sorted(models.items()):
        part = TR.positive_probability(model, targets.filter(F.col("dataset_id") == ds)).select(
            *MACHINE, F.lit(h).alias("horizon"), "probability",
            (F.col("rul_true") <= h).cast("int").alias("label_true"))
        out = part if out is None else out.unionByName(part)
    return materialize(out, "failure-probabilities", (feats,))


def failure_gradient_boosting(spark: SparkSession, sf_dir: str, seed: int = 42) -> DataFrame:
    return _classifier_job(spark, sf_dir, lambda d: TR.fit_gbt_classifier(
        d, FEATURES, "label", 100, 4, 0.1, seed, weight="weight"), TR.BOOSTING_WORKERS)


def failure_random_forest(spark: SparkSession, sf_dir: str, seed: int = 42) -> DataFrame:
    return _classifier_job(spark, sf_dir, lambda d: TR.fit_rf_classifier(
        d, FEATURES, "label", 100, TR.MAX_DEPTH, seed, weight="weight"))


def fitted_state_roundtrip(spark: SparkSession, sf_dir: str, seed: int = 42, store: str | None = None) -> DataFrame:
    """Fit the boosted RUL model per dataset, save it with its feature manifest, reload and rescore."""
    from pyspark.ml import PipelineModel
    feats = feature_rows(spark, sf_dir).cache()
    targets = scored_rows(spark, sf_dir, feats)
    store = store or work_dir(spark, "fitted-state")
    datasets = _datasets(feats.filter(F.col("split") == "train"))

    def job(ds):
        train = feats.filter((F.col("split") == "train") & (F.col("dataset_id") == ds) & (F.col("rul") < RUL_CAP))
        return lambda: TR.fit_gbt_regressor(train.withColumn("rul", F.col("rul").cast("double")), FEATURES, "rul",
                                            100, 5, 0.1, seed)
    fitted = TR.fit_all({ds: job(ds) for ds in datasets})
    out = None
    for ds in datasets:
        model = fitted[ds]
        path = f"{store}/{ds}"
        model.write().overwrite().save(f"{path}/model")
        spark.createDataFrame([(json.dumps(FEATURES),)], "features string").write.mode("overwrite").json(
            f"{path}/manifest")
        loaded = PipelineModel.load(f"{path}/model")
        manifest = json.loads(spark.read.json(f"{path}/manifest").first()["features"])
        rows = targets.filter(F.col("dataset_id") == ds)
        before = model.transform(rows).select(*MACHINE, F.col("prediction").alias("rul_pred_before"))
        after = loaded.transform(rows.fillna(0.0, subset=manifest)).select(
            *MACHINE, F.col("prediction").alias("rul_pred_after"))
        part = before.join(after, MACHINE)
        out = part if out is None else out.unionByName(part)
    return materialize(out, "roundtrip-predictions", (feats,))


# ------------------------------------------------------------------ anomaly model

def anomaly_training_rows(spark: SparkSession, sf_dir: str, min_rul: int = 30, max_rows: int = 100_000,
                          seed: int = 42) -> DataFrame:
    train = L.rul_run_to_failure(T.load_current_rows(spark, sf_dir, "train"))
    flag = train.groupBy("dataset_id").agg(F.max((F.col("rul") >= min_rul).cast("int")).alias("_any"))
    healthy = train.join(F.broadcast(flag), "dataset_id").filter((F.col("rul") >= min_rul) | (F.col("_any") == 0))
    capped = SEL.cap_rows(healthy, CYCLE_KEY, max_rows, seed, group=["dataset_id"])
    return capped.select(*CYCLE_KEY, *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in S])


def fit_anomaly(spark: SparkSession, sf_dir: str, trees: int = 200, seed: int = 42):
    train = anomaly_training_rows(spark, sf_dir, seed=seed).cache()
    nodes = ISO.grow_forest(ISO.tree_samples(train, S, CYCLE_KEY, trees, seed), S, seed)
    forest = ISO.Forest.collect(nodes)
    scored = ISO.raw_scores(train, forest, S)
    calib = scored.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("train_rows"), F.min("raw_score").alias("score_min"),
        F.max("raw_score").alias("score_max"), F.percentile("raw_score", 0.95).alias("threshold"))
    calib = materialize(calib, "anomaly-calibration", (train,))
    return forest, calib, train


def isolation_forest_fit(spark: SparkSession, sf_dir: str, trees: int = 200, seed: int = 42) -> DataFrame:
    forest, calib, train = fit_anomaly(spark, sf_dir, trees, seed)
    return calib.select("dataset_id", F.lit(trees).alias("trees"), "train_rows", "score_min", "score_max",
                        "threshold")


def anomaly_scores(spark: SparkSession, sf_dir: str, trees: int = 200, seed: int = 42) -> DataFrame:
    forest, calib, _ = fit_anomaly(spark, sf_dir, trees, seed)
    last = T.load_current_rows(spark, sf_dir, "test")
    last = last.groupBy(*MACHINE).agg(F.max(F.struct("cycle", *S)).alias("_l")).select(
        *MACHINE, "_l.cycle", *[F.coalesce(F.col(f"_l.{s}"), F.lit(0.0)).alias(s) for s in S])
    scored = ISO.raw_scores(last, forest, S).join(F.broadcast(calib), "dataset_id")
    span = F.col("score_max") - F.col("score_min")
    scaled = F.when(span > 0, (F.col("raw_score") - F.col("score_min")) / span * 100.0).otherwise(F.lit(0.0))
    return scored.select(*MACHINE, "cycle", F.least(F.greatest(scaled, F.lit(0.0)), F.lit(100.0)).alias("anomaly_score"),
                         (F.col("raw_score") > F.col("threshold")).cast("int").alias("is_anomaly"))


# ------------------------------------------------------------------ survival model

def survival_training_rows(spark: SparkSession, sf_dir: str, max_rows: int = 80_000, seed: int = 42) -> DataFrame:
    rows = L.survival_labels(T.load_current_rows(spark, sf_dir, "train"))
    return SEL.cap_rows(rows, CYCLE_KEY, max_rows, seed, group=["dataset_id"])


def cox_features(spark: SparkSession, sf_dir: str, limit: int = 40) -> dict[str, list[str]]:
    from .selection import top_variance_features
    table = top_variance_features(spark, sf_dir, limit).collect()
    out: dict[str, list[str]] = {}
    for r in table:
        out.setdefault(r["dataset_id"], []).append(r["feature"])
    return {ds: sorted(fs, key=lambda f: SENSORS.index(f) if f in SENSORS else 10**6) for ds, fs in out.items()}


def fit_cox_models(spark: SparkSession, sf_dir: str, penalizer: float = 0.05) -> dict[str, SV.CoxModel]:
    rows = survival_training_rows(spark, sf_dir).cache()

    def fit(ds: str, feats: list[str]) -> SV.CoxModel:
        part = rows.filter(F.col("dataset_id") == ds).fillna(0.0, subset=feats)
        model = SV.fit_cox(part, feats, "duration", "event", penalizer)
        risk_rows = part.select("dataset_id", "duration", "event", model.risk().alias("_risk"))
        conc = M.censored_concordance(risk_rows, ["dataset_id"], "duration", "event", "_risk").first()
        model.concordance = conc["c_index"] if conc else None
        return model

    models = TR.fit_all({ds: (lambda ds=ds, feats=feats: fit(ds, feats)) for ds, feats in sorted(cox_features(spark, sf_dir).items())})
    rows.unpersist()
    return models


def cox_fit(spark: SparkSession, sf_dir: str, penalizer: float = 0.05) -> DataFrame:
    rows = []
    for ds, m in fit_cox_models(spark, sf_dir, penalizer).items():
        for f, c in zip(m.features, m.coef):
            rows.append((ds, f, float(c), float(math.exp(c)), m.concordance))
    return spark.createDataFrame(rows, "dataset_id string, feature string, coef double, hazard_ratio double, "
                                       "concordance double")


def hazard_ratios(spark: SparkSession, sf_dir: str, top: int = 8, penalizer: float = 0.05) -> DataFrame:
    rows = []
    for ds, m in fit_cox_models(spark, sf_dir, penalizer).items():
        ranked = sorted(zip(m.features, m.coef, m.p_values), key=lambda x: (-abs(x[1]), x[0]))[:top]
        for i, (f, c, p) in enumerate(ranked, 1):
            rows.append((ds, i, f, float(c), float(math.exp(c)), float(min(max(p, 0.0), 1.0))))
    return spark.createDataFrame(rows, "dataset_id string, rank int, feature string, coef double, "
                                       "hazard_ratio double, p_value double")


def _latest_test_rows(spark: SparkSession, sf_dir: str, features: list[str]) -> DataFrame:
    cur = T.load_current_rows(spark, sf_dir, "test")
    last = cur.groupBy(*MACHINE).agg(F.max(F.struct("cycle", *features)).alias("_l"))
    return last.select(*MACHINE, "_l.cycle", *[F.col(f"_l.{f}").alias(f) for f in features])


def cox_remaining_life(spark: SparkSession, sf_dir: str, model: SV.CoxModel, search_max: int = 1000,
                       never: float = 200.0) -> DataFrame:
    """Median remaining life of each test machine's latest row under ``model``."""
    rows = _latest_test_rows(spark, sf_dir, model.features)
    h = SV.hazard_array(model.dense_hazard(search_max))
    return rows.select(*MACHINE, "cycle", SV.median_remaining(h, F.col("cycle"), model.risk(), search_max, never)
                       .alias("remaining"))


def _horizon(spark: SparkSession, sf_dir: str, extra: int) -> int:
    top = T.load_current_rows(spark, sf_dir, "test").agg(F.max("cycle")).first()[0] or 0
    return int(top) + extra


def conditional_survival(spark: SparkSession, sf_dir: str, model: SV.CoxModel, horizons=HORIZONS) -> DataFrame:
    rows = _latest_test_rows(spark, sf_dir, model.features)
    horizon = _horizon(spark, sf_dir, max(horizons))
    h = SV.hazard_array(model.dense_hazard(horizon))
    out = rows.withColumn("horizon", F.explode(F.array(*[F.lit(x) for x in horizons])))
    return out.select(*MACHINE, "horizon", SV.conditional_survival(h, F.col("cycle"), F.col("horizon"), model.risk(),
                                                                   horizon).alias("prob"))


def survival_curve(spark: SparkSession, sf_dir: str, model: SV.CoxModel, max_future: int = 80) -> DataFrame:
    rows = _latest_test_rows(spark, sf_dir, model.features)
    horizon = _horizon(spark, sf_dir, max_future)
    h = SV.hazard_array(model.dense_hazard(horizon))
    out = rows.withColumn("t", F.explode(F.sequence(F.col("cycle"), F.col("cycle") + F.lit(max_future))))
    return out.select(*MACHINE, "t", SV.conditional_survival(h, F.col("cycle"), F.col("t") - F.col("cycle"),
                                                             model.risk(), horizon).alias("survival_prob"))


# ------------------------------------------------------------------ sequence model

def sequence_scoring(spark: SparkSession, sf_dir: str, weights: dict, rows: str = "last") -> DataFrame:
    """Score padded 30-row sensor windows with a caller-supplied two-layer LSTM (floored at 0).

    ``rows="last"`` scores every test machine's latest cycle; ``rows="validation"`` scores
    every non-terminal training row, as used to compare against other RUL models.
    """
    from ..models.recurrent import score_windows
    from .telemetry import _ordered_rows, _readings, pad_windows
    ordered = _ordered_rows(spark, sf_dir, with_last=True).withColumn("_r", _readings())
    windows = pad_windows(ordered)
    if rows == "last":
        windows = windows.filter((F.col("split") == "test") & (F.col("cycle") == F.col("last_cycle")))
    else:
        windows = windows.filter((F.col("split") == "train") & (F.col("cycle") < F.col("last_cycle")))
    scored = score_windows(windows.select(*MACHINE, "cycle", "window"), weights)
    return scored.select(*MACHINE, "cycle", F.col("prediction").alias("rul_pred"))
