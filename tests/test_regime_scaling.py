from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wearline.operators import normalize as N
from wearline.plans import normalize, telemetry
from wearline.schema import SENSORS
from wearline.sources.tables import ENGINE_CYCLES_SCHEMA


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    """Made-up telemetry of four machines in two regimes."""
    folder = str(tmp_path_factory.mktemp("fleet"))
    rows = [("ds", split, unit, cycle, 10.0 * (cycle % 2), 0.0, 100.0, *[float(cycle * unit + k) for k in range(len(SENSORS))], datetime(2026, 1, 1))
            for split in ("train", "test") for unit in (1, 2) for cycle in range(1, 13)]
    spark.createDataFrame(rows, ENGINE_CYCLES_SCHEMA).write.parquet(f"{folder}/engine_cycles.parquet")
    spark.createDataFrame([("ds", 2)], "dataset_id string, operating_regimes int").write.parquet(f"{folder}/dataset_configs.parquet")
    return folder


@pytest.fixture()
def fixed_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _reads_of_readings(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("FileScan" in line and "sensor_2#" in line for line in plan.splitlines())


def test_regimes_without_fitted_rows_have_no_scaler(spark):
    rows = spark.createDataFrame([("ds", 0, "train", 1.0), ("ds", 0, "train", 3.0), ("ds", 0, "test", 9.0), ("ds", 1, "test", 5.0)],
                                 "dataset_id string, op_cluster int, split string, s double")
    assert [tuple(r) for r in N.fit_regime_scalers(rows, ["s"], F.col("split") == "train").collect()] == [("ds", 0, 2.0, 1.0)]


def test_regime_scaling_shuffles_telemetry_once(spark, fleet, fixed_plans):
    centroids = spark.createDataFrame([(0, 0.0, 0.0, 100.0), (1, 10.0, 0.0, 100.0)], "op_cluster int, c1 double, c2 double, c3 double")
    assert _reads_of_readings(normalize.regime_scale(spark, fleet, centroids)) == 1


def test_past_statistics_shuffle_telemetry_once(spark, fleet, fixed_plans):
    assert _reads_of_readings(telemetry.causal_degradation_index(spark, fleet)) == 1
