"""Jobs over the milling-machine process table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import selection as SEL
from ..sources import tables as T

MODE_FLAGS = ["twf", "hdf", "pwf", "osf", "rnf"]
PROCESS = ["air_temperature_k", "process_temperature_k", "rotational_speed_rpm", "torque_nm", "tool_wear_min"]
# Columns that describe a run; ids and the overall label are not features of the row.
ROW_FEATURES = PROCESS + MODE_FLAGS


def unified_failure(df: DataFrame) -> F.Column:
    """The overall failure flag, else the greatest present mode flag, else 0."""
    flags = [F.col(c) for c in MODE_FLAGS if c in df.columns]
    overall = F.col("machine_failure") if "machine_failure" in df.columns else F.lit(None)
    return F.coalesce(overall, F.greatest(*flags) if flags else F.lit(None), F.lit(0)).cast("long")


def read_mill_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = T.read_mill_runs(spark, sf_dir)
    return df.withColumn("failure", unified_failure(df))


def row_statistics(spark: SparkSession, sf_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Row-wise mean and sample std of the non-null numeric values (std 0 below two values)."""
    columns = columns or ROW_FEATURES
    df = T.read_mill_runs(spark, sf_dir)
    vals = F.filter(F.array(*[F.col(c).cast("double") for c in columns]), lambda x: x.isNotNull())
    n = F.size(vals)
    mean = F.aggregate(vals, F.lit(0.0), lambda a, x: a + x) / n
    sq = F.aggregate(vals, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    return df.select("udi", F.when(n > 0, mean).alias("feature_mean"),
                     F.when(n > 1, F.sqrt(sq / (n - 1))).otherwise(F.lit(0.0)).alias("feature_std"))


ROW_STATISTICS_SQL = """
SELECT udi, CASE WHEN len(v) > 0 THEN list_avg(v) END AS feature_mean,
  CASE WHEN len(v) > 1 THEN list_stddev_samp(v) ELSE 0 END AS feature_std
FROM (SELECT udi, list_filter([CAST(air_temperature_k AS DOUBLE), process_temperature_k, rotational_speed_rpm, torque_nm,
  tool_wear_min, twf, hdf, pwf, osf, rnf], lambda x: x IS NOT NULL) AS v FROM mill_runs)
"""

READ_MILL_RUNS_SQL = """
SELECT *, CAST(coalesce(machine_failure, greatest(twf, hdf, pwf, osf, rnf), 0) AS BIGINT) AS failure FROM mill_runs
"""


def row_holdout(spark: SparkSession, sf_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    rows = T.read_mill_runs(spark, sf_dir).distinct()
    split = SEL.stratified_holdout(rows, "machine_failure", rows.columns, fraction, seed)
    return split.select("udi", "machine_failure", "fold")


def mill_features(df: DataFrame) -> DataFrame:
    """Process measurements (missing torque as 0) and a one-hot product quality type."""
    return df.select(
        "*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_f_{c}") for c in PROCESS],
        *[(F.col("product_type") == t).cast("double").alias(f"_f_type_{t}") for t in ("L", "M", "H")])


def tabular_failure_baseline(spark: SparkSession, sf_dir: str, seed: int = 42) -> DataFrame:
    """Gradient-boosted failure classifier on a seeded stratified 80/20 split; test metrics."""
    from ..models.trees import fit_gbt_classifier, positive_probability
    from ..operators import metrics as M
    rows = T.read_mill_runs(spark, sf_dir).distinct()
    per_class_test = SEL.stratified_holdout(rows, "machine_failure", rows.columns, 0.2, seed, round_up=True)
    data = mill_features(per_class_test).withColumn("label", F.col("machine_failure").cast("double"))
    feats = [c for c in data.columns if c.startswith("_f_")]
    model = fit_gbt_classifier(data.filter(F.col("fold") == "train"), feats, "label", max_iter=100, depth=4,
                               step=0.1, seed=seed)
    scored = positive_probability(model, data.filter(F.col("fold") == "test"))
    scored = scored.withColumn("_g", F.lit(1))
    conf = M.confusion_metrics(scored, ["_g"], F.col("machine_failure"), F.col("probability"))
    auc = M.roc_auc(scored, ["_g"], F.col("machine_failure"), F.col("probability"))
    return conf.join(auc, "_g").select((F.col("positives") + F.col("negatives")).alias("test_rows"),
                                       "positives", "f1", F.col("auc").alias("roc_auc"))
