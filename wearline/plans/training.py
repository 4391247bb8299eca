"""Train, compare and save all models of every dataset in shared passes, and score the fleet from what was saved.

A model store is one folder: fitted preprocessing, the list of features with their bins, tree ensembles as flat
arrays, the anomaly forest and the survival models. Scoring reads nothing else but new telemetry.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import alerts as AL
from ..models import histogram_trees as HT
from ..models import isolation as ISO
from ..models import survival as SV
from ..models import trees as TR
from ..operators import features as FE
from ..operators import labels as L
from ..operators import metrics as M
from ..operators import normalize as N
from ..operators import selection as SEL
from ..schema import CYCLE_KEY, HORIZONS, INFORMATIVE_SENSORS, MACHINE, RUL_CAP, SENSORS, SETTINGS
from ..session import materialize, work_dir
from ..sources import tables as T
from . import normalize
from .model_store import load_cox, load_forest, save_cox, save_forest
from .profile import kept_sensors
from .runs import append_runs

FEATURES = [*FE.feature_columns(SENSORS, SENSORS), "degradation_index"]
TARGETS = ["rul", *(f"failure_{h}" for h in HORIZONS)]
#: Columns of the anomaly and survival models: short trends for the one, long ones for the other.
ANOMALY_FEATURES = [*(f"{s}_roll10_mean" for s in SENSORS), "degradation_index"]
SURVIVAL_FEATURES = [f"{s}_roll30_mean" for s in INFORMATIVE_SENSORS]
HEALTHY_RUL = 30
SEARCH_CYCLES = 1000
HELD = "|held"
METRIC_SCHEMA = ("dataset_id string, model string, split string, features long, scored_rows long, rmse double, mae double, "
                 "rul_score double, f1 double, roc_auc double, is_winner boolean")
TIERS = {"critical": "L2-Critical", "warning": "L1-Warning", "normal": "L0-Normal"}


# ------------------------------------------------------------------ features from saved preprocessing

def fit_preprocessing(spark: SparkSession, sf_dir: str, store: str) -> None:
    """Fit kept sensors, operating regimes, unit baselines and regime scalers on training rows and save them."""
    kept_sensors(spark, sf_dir).write.mode("overwrite").parquet(f"{store}/kept")
    train = T.load_current_rows(spark, sf_dir, "train").select(*CYCLE_KEY, *SETTINGS, *SENSORS)
    regimes = materialize(normalize.fit_regimes(spark, sf_dir), "regimes")
    normalize.save_preprocessing(train, regimes, normalize.multi_regime(spark, sf_dir), store, SENSORS)


def saved_features(spark: SparkSession, sf_dir: str, store: str, split: str | None = None) -> DataFrame:
    """All feature columns of current rows under saved preprocessing; gaps and dropped sensors are 0."""
    rows = T.load_current_rows(spark, sf_dir, split).select(*CYCLE_KEY, *SETTINGS, *SENSORS)
    wide = normalize.load_and_apply_preprocessing(rows, normalize.multi_regime(spark, sf_dir), store, SENSORS)
    kept = spark.read.parquet(f"{store}/kept")
    wide = wide.join(F.broadcast(kept), "dataset_id").select(
        *CYCLE_KEY, "kept_sensors", *[F.when(F.array_contains("kept_sensors", s), F.col(s)).alias(s) for s in SENSORS])
    features = FE.engineer(materialize(wide, "normalised"), SENSORS, SENSORS)
    spectral = {f"{s}_spectral10_power": s for s in SENSORS}
    listed = lambda c: F.when(F.array_position(F.slice("kept_sensors", 1, 5), spectral[c]) > 0, F.col(c)) if c in spectral else F.col(c)
    return features.select(*CYCLE_KEY, *[F.coalesce(listed(c), F.lit(0.0)).alias(c) for c in FEATURES])


def _labelled(spark: SparkSession, sf_dir: str, features: DataFrame) -> DataFrame:
    """``features`` with targets; null for test rows of datasets whose end labels don't fit their machines."""
    keys = T.load_current_rows(spark, sf_dir).select(*CYCLE_KEY)
    test, ends = keys.filter(F.col("split") == "test"), T.read_end_labels(spark, sf_dir)
    L.report_mismatches(test, ends)
    labels = L.rul_run_to_failure(keys.filter(F.col("split") == "train"), RUL_CAP).unionByName(L.rul_censored(test, ends, RUL_CAP))
    labels = labels.select(*CYCLE_KEY, F.col("rul").cast("double").alias("rul"), *[(F.col("rul") <= h).cast("double").alias(f"failure_{h}") for h in HORIZONS])
    last = keys.groupBy(*MACHINE).agg(F.max("cycle").alias("last_cycle"))
    return features.join(labels, CYCLE_KEY, "left").join(last, MACHINE)


# ------------------------------------------------------------------ one training run

def _models(rows: DataFrame) -> list[HT.Ensemble]:
    """Untrained ensembles of every dataset: on the machines not held out (``held_``) and on all of them (``refit_``)."""
    means = [F.avg(t).alias(t) for t in TARGETS]
    out = []
    for scope, some in (("held", rows.filter(~F.col("held_out"))), ("refit", rows)):
        for r in some.groupBy("dataset_id").agg(*means).collect():
            new = lambda name, target, **k: out.append(HT.Ensemble(r["dataset_id"], f"{scope}_{name}", target, scope == "held", **k))
            new("rf", "rul", base=r["rul"])
            new("gbm", "rul", base=r["rul"])
            for target in TARGETS[1:]:
                share = min(max(r[target], 1e-6), 1 - 1e-6)
                new(target, target, logistic=True, weights=(0.5 / (1 - share), 0.5 / share))
    return out


def _fit_anomaly(rows: DataFrame, seed: int) -> tuple[ISO.Forest, DataFrame]:
    """Isolation forests of healthy rows and their score ranges; dataset names ending in ``HELD`` know no held-out machine."""
    healthy = rows.filter(F.col("rul") >= HEALTHY_RUL).select(*CYCLE_KEY, "held_out", *ANOMALY_FEATURES)
    some = healthy.filter(~F.col("held_out")).withColumn("dataset_id", F.concat("dataset_id", F.lit(HELD)))
    rows = materialize(healthy.unionByName(some).drop("held_out"), "healthy-rows")
    forest = ISO.Forest.collect(ISO.grow_forest(ISO.tree_samples(rows, ANOMALY_FEATURES, CYCLE_KEY, 100, seed), ANOMALY_FEATURES, seed))
    calibration = ISO.raw_scores(rows, forest, ANOMALY_FEATURES).groupBy("dataset_id").agg(
        F.min("raw_score").alias("score_min"), F.max("raw_score").alias("score_max"), F.percentile("raw_score", 0.95).alias("threshold"))
    return forest, materialize(calibration, "anomaly-calibration")


def _anomaly(rows: DataFrame, forest: ISO.Forest, calibration: DataFrame) -> DataFrame:
    """``rows`` with ``anomaly_score`` (0-100) and ``is_anomaly``."""
    scored = ISO.raw_scores(rows, forest, ANOMALY_FEATURES).join(F.broadcast(calibration), "dataset_id", "left")
    span = F.col("score_max") - F.col("score_min")
    share = F.when(span > 0, (F.col("raw_score") - F.col("score_min")) / span * 100.0).otherwise(0.0)
    return scored.withColumn("anomaly_score", F.least(F.greatest(share, F.lit(0.0)), F.lit(100.0))).withColumn(
        "is_anomaly", F.coalesce(F.col("raw_score") > F.col("threshold"), F.lit(False)).cast("int")).drop("raw_score", *calibration.columns[1:])


def _survival(rows: DataFrame, models: dict[str, SV.CoxModel]) -> DataFrame:
    """``rows`` with the median remaining life and the chance to survive each horizon under their dataset's model."""
    names = ["rul_pred_cox", *(f"survival_prob_{h}" for h in HORIZONS)]
    out = {n: F.lit(None).cast("double") for n in names}
    for dataset, model in models.items():
        reach = SEARCH_CYCLES + max(HORIZONS)
        hazard, risk = SV.hazard_array(model.dense_hazard(reach)), model.risk()
        found = [SV.median_remaining(hazard, F.col("cycle"), risk, SEARCH_CYCLES),
                 *(SV.conditional_survival(hazard, F.col("cycle"), F.lit(h), risk, reach) for h in HORIZONS)]
        out = {n: F.when(F.col("dataset_id") == dataset, c).otherwise(out[n]) for n, c in zip(names, found, strict=True)}
    return rows.select("*", *[c.alias(n) for n, c in out.items()])


def _judged(scored: DataFrame) -> DataFrame:
    """Metrics of (truth, prediction, event) rows by model; those that don't apply to a model are null."""
    group = ["dataset_id", "model", "split"]
    lives, events = F.col("model").isin("rf", "gbm", "winner", "cox"), F.col("model").isin("failure_30", "failure_72", "anomaly")
    life = M.regression_metrics(scored.filter(lives), group, "truth", "prediction").drop("n").join(
        M.asymmetric_score(scored.filter(lives), group, "truth", "prediction").drop("n"), group)
    area = M.roc_auc(scored.filter(events), group, F.col("event"), F.col("prediction")).withColumnRenamed("auc", "roc_auc")
    f1 = M.confusion_metrics(scored.filter(F.col("model").startswith("failure")), group, F.col("event"), F.col("prediction")).select(*group, "f1")
    counts = scored.groupBy(*group).agg(F.count("*").alias("scored_rows"))
    return counts.join(life, group, "left").join(area, group, "left").join(f1, group, "left")


def _long(scored: DataFrame, split: str, names: dict[str, str]) -> DataFrame:
    """One row per prediction: the columns ``names`` (model to column) with the truth and event they are judged by."""
    event = lambda m: F.col(m if m.startswith("failure") else "failure_30").cast("int")
    each = [F.struct(F.lit(m).alias("model"), F.col("rul").alias("truth"), event(m).alias("event"), F.col(c).cast("double").alias("prediction"))
            for m, c in names.items()]
    return scored.filter(F.col("rul").isNotNull()).select("dataset_id", F.lit(split).alias("split"), F.explode(F.array(*each)).alias("p")).select(
        "dataset_id", "split", "p.*")


def train_select_refit(spark: SparkSession, sf_dir: str, store: str | None = None, history: str | None = None,
                       seed: int = 42) -> DataFrame:
    """Fit, compare, refit and save all models; the metrics of this run, by dataset, model and split.

    A fifth of the training machines is held out to rank a random forest against boosted trees by their
    asymmetric life score. The winner, the failure classifiers, the anomaly forest and the survival
    model of all training machines are saved to ``store`` and judged on the test machines' last cycles.
    Datasets with a single training machine are left out. The metrics are also added to the run history
    in ``history`` (by default a part of the store).
    """
    store = store or work_dir(spark, "model-store")
    fit_preprocessing(spark, sf_dir, store)
    table = _labelled(spark, sf_dir, saved_features(spark, sf_dir, store)).filter((F.col("split") == "test") | (F.col("rul") < RUL_CAP))
    machines = T.load_current_rows(spark, sf_dir, "train").select(*MACHINE).distinct()
    several = machines.groupBy("dataset_id").count().filter("count > 1").select("dataset_id")
    folds = SEL.split_units(machines, 0.2, seed).select(*MACHINE, (F.col("fold") == "validation").alias("held_out"))
    table = (table.join(F.broadcast(several), "dataset_id", "left_semi").join(folds, MACHINE, "left")
             .withColumn("held_out", F.coalesce("held_out", F.lit(False))).withColumn("place", F.xxhash64(*CYCLE_KEY)))
    table = materialize(table, "training-table")
    train = table.filter(F.col("split") == "train")
    edges = HT.fit_edges(train, FEATURES, CYCLE_KEY)
    if not edges:
        return spark.createDataFrame([], METRIC_SCHEMA)
    binned = materialize(HT.bin_features(table, FEATURES, edges, [*CYCLE_KEY, *TARGETS, "held_out", "last_cycle", "place"]), "binned-features")
    rows = binned.filter(F.col("split") == "train").cache()
    models = _models(rows)
    forests = [m for m in models if m.name.endswith("rf")]
    subjects = {d: _subjects(train.filter(F.col("dataset_id") == d)) for d in edges}
    # Each of these runs many short jobs one after the other, so they are run side by side.
    fitted = TR.fit_all({
        "boosted": lambda: HT.fit_boosted(rows, [m for m in models if not m.name.endswith("rf")], seed=seed),
        "forests": lambda: HT.fit_forests(rows, forests, seed=seed),
        "anomaly": lambda: _fit_anomaly(train, seed),
        **{("survival", d): (lambda d=d: SV.fit_cox(subjects[d], SURVIVAL_FEATURES)) for d in edges}}, 3 + len(edges))
    rows.unpersist()
    forest, calibration = fitted["anomaly"]
    survival = {d: fitted["survival", d] for d in edges}

    checked = (F.col("split") == "train") & F.col("held_out") & (F.col("cycle") < F.col("last_cycle"))
    last = (F.col("split") == "test") & (F.col("cycle") == F.col("last_cycle"))
    held = table.filter(checked).withColumn("dataset_id", F.concat("dataset_id", F.lit(HELD)))
    held = _anomaly(held, forest, calibration).withColumn("dataset_id", F.expr(f"substring(dataset_id, 1, length(dataset_id) - {len(HELD)})"))
    final = _anomaly(_survival(table.filter(last), survival), forest, calibration)
    others = held.select(*CYCLE_KEY, "anomaly_score", F.lit(None).cast("double").alias("rul_pred_cox")).unionByName(
        final.select(*CYCLE_KEY, "anomaly_score", "rul_pred_cox"))
    predicted = materialize(HT.predict(binned.filter(checked | last), models).join(others, CYCLE_KEY), "predictions")

    events = [f"failure_{h}" for h in HORIZONS]
    validation = _judged(_long(predicted.filter(F.col("split") == "train"), "validation", {
        "rf": "held_rf", "gbm": "held_gbm", **{e: f"held_{e}" for e in events}, "anomaly": "anomaly_score"}))
    validation = materialize(validation, "validation-metrics")
    ranked = validation.filter(F.col("model").isin("rf", "gbm")).groupBy("dataset_id").agg(F.min_by("model", F.struct("rul_score", "model")).alias("winner"))
    winners = {r["dataset_id"]: r["winner"] for r in ranked.collect()}
    winner = F.when(F.col("dataset_id").isin([d for d, w in winners.items() if w == "rf"]), F.col("refit_rf")).otherwise(F.col("refit_gbm"))
    test = _judged(_long(predicted.filter(F.col("split") == "test").withColumn("winner", winner), "test", {
        "winner": "winner", **{e: f"refit_{e}" for e in events}, "anomaly": "anomaly_score", "cox": "rul_pred_cox"}))

    used = [m for m in models if m.name in ("refit_" + winners.get(m.dataset_id, "gbm"), *(f"refit_{e}" for e in events))]
    HT.save_models(spark, used, f"{store}/trees")
    spark.createDataFrame([(d, winners.get(d, "gbm"), FEATURES, e.tolist()) for d, e in edges.items()],
                          "dataset_id string, winner string, features array<string>, edges array<array<double>>").write.mode("overwrite").parquet(f"{store}/inputs")
    save_forest(ISO.Forest({d: f for d, f in forest.arrays.items() if not d.endswith(HELD)}, forest.trees), calibration, store)
    save_cox(spark, survival, store)

    count = F.size("kept_sensors")
    sizes = spark.read.parquet(f"{store}/kept").select("dataset_id", (13 * count + F.least(count, F.lit(5)) + 1).cast("long").alias("features"))
    best = spark.createDataFrame(list(winners.items()) or [(None, None)], "dataset_id string, _winner string")
    out = (validation.unionByName(test).join(F.broadcast(sizes), "dataset_id").join(F.broadcast(best), "dataset_id", "left")
           .withColumn("is_winner", F.coalesce((F.col("split") == "validation") & (F.col("model") == F.col("_winner")), F.lit(False))))
    out = materialize(out.select(*[f.split()[0] for f in METRIC_SCHEMA.split(", ")]), "run-metrics")
    _record(out, history or f"{store}/run_history")
    return out


def _subjects(rows: DataFrame) -> DataFrame:
    """Rows as survival subjects: observed up to their cycle, which is a failure at a machine's last one."""
    return rows.withColumn("duration", F.col("cycle").cast("double")).withColumn("event", (F.col("cycle") == F.col("last_cycle")).cast("int"))


def _record(metrics: DataFrame, table: str) -> None:
    """Add a run's metrics to the run history, one run per dataset."""
    names = ["rmse", "mae", "rul_score", "f1", "roc_auc"]
    run, now = uuid.uuid4().hex, datetime.now(timezone.utc).replace(tzinfo=None)
    value = F.explode(F.filter(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names]), lambda x: x["value"].isNotNull()))
    append_runs(metrics.select(
        F.md5(F.concat(F.lit(run), "dataset_id")).alias("run_id"), "dataset_id", F.lit(run).alias("training_batch"), F.lit(now).cast("timestamp_ntz").alias("trained_at"),
        F.when(F.col("model") == "winner", "winner_refit").otherwise(F.col("model")).alias("model"), "split", value.alias("m")).select("*", "m.*").drop("m"), table)


# ------------------------------------------------------------------ fleet scoring

def score_fleet(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """The full prediction table: every test machine at its latest cycle, scored with the models in ``store``.

    Nothing is fitted here, except that a store is trained first when none is given. The table is written
    to ``store`` by dataset.
    """
    if store is None:
        store = work_dir(spark, "model-store")
        train_select_refit(spark, sf_dir, store)
    inputs = spark.read.parquet(f"{store}/inputs").collect()
    edges, models = {r["dataset_id"]: np.array(r["edges"]) for r in inputs}, HT.load_models(spark, f"{store}/trees")
    for m in models:
        m.name = "rul_pred" if m.target == "rul" else m.name
    table = _labelled(spark, sf_dir, saved_features(spark, sf_dir, store, "test")).filter(F.col("cycle") == F.col("last_cycle"))
    table = materialize(table, "latest-features")
    forest, calibration = load_forest(spark, store)
    scored = HT.predict(HT.bin_features(table, FEATURES, edges, [*CYCLE_KEY, "rul"]), models)
    companions = _anomaly(_survival(table, load_cox(spark, store)), forest, calibration).select(
        *CYCLE_KEY, "anomaly_score", "is_anomaly", "rul_pred_cox", *(f"survival_prob_{h}" for h in HORIZONS))
    raw = T.load_current_rows(spark, sf_dir, "test").select(*CYCLE_KEY, F.struct(*SENSORS).alias("readings"))
    winner = spark.createDataFrame([(r["dataset_id"], r["winner"]) for r in inputs], "dataset_id string, rul_model string")
    scored = (scored.join(companions, CYCLE_KEY).join(raw, CYCLE_KEY).join(F.broadcast(winner), "dataset_id")
              .withColumnsRenamed({f"refit_failure_{h}": f"failure_prob_{h}" for h in HORIZONS}).withColumnRenamed("rul", "rul_true")
              .withColumn("asset_id", F.concat(F.lit("ENG-"), F.lpad(F.col("unit_id").cast("string"), F.greatest(F.lit(3), F.length(F.col("unit_id").cast("string"))), F.lit("0"))))
              .withColumn("failure_prob", F.col("failure_prob_30")))
    seen = AL.assess(scored)
    tier = F.create_map(*[F.lit(x) for pair in TIERS.items() for x in pair])[F.col("alert_level")]
    true = lambda h: (F.col("rul_true") <= h).cast("int").alias(f"failure_{h}_true")
    out = seen.select(
        "dataset_id", "unit_id", "asset_id", "cycle", "rul_true", "rul_pred", "rul_pred_cox", "survival_prob_30", "survival_prob_72",
        F.col("rul_pred").alias("time_to_failure_cycles"), "failure_prob_30", "failure_prob_72", "failure_prob", true(30), true(72),
        "anomaly_score", "is_anomaly", F.col("health").alias("risk_score"), F.col("health").alias("health_score"), "alert_level",
        AL.alert_message(F.col("asset"), F.col("rul_pred"), F.col("p"), F.col("a"), F.col("alert_level"), F.col("health")).alias("alert_message"),
        AL.action_text(AL.action_class(F.col("alert_level"), F.col("rul_pred"), F.col("a"))).alias("recommended_action"),
        F.to_json("readings").alias("sensor_readings_json"), tier.alias("escalation_tier"), "rul_model")
    out.write.mode("overwrite").partitionBy("dataset_id").parquet(f"{store}/predictions")
    return spark.read.schema(out.schema).parquet(f"{store}/predictions").select(*out.columns)
