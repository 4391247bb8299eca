import os

import pytest

from wearline.plans import delivery, ingest, work_orders
from wearline.session import work_dir

from .compare import duck


def test_delivery_lines_add_up(spark, sf_dir, tmp_path):
    path = str(tmp_path / "quarantine")
    valid = delivery.raw_telemetry_text(spark, sf_dir, path).count()
    lines = duck(sf_dir, r"SELECT count(*) AS n FROM export_lines WHERE regexp_matches(file_name, '^(train|test)_.+\.txt$') "
                         r"AND regexp_matches(line, '\S')").n[0]
    assert valid + spark.read.parquet(path).count() == lines


def test_ingest_is_idempotent(spark, sf_dir, tmp_path):
    root = str(tmp_path / "curated")
    first = ingest.ingest_engine_cycles(spark, sf_dir, root).count()
    again = ingest.ingest_engine_cycles(spark, sf_dir, root).count()
    expected = duck(sf_dir, "SELECT count(*) AS n FROM (SELECT DISTINCT dataset_id, split, unit_id, cycle "
                            "FROM engine_cycles WHERE split IN ('train', 'test') AND cycle >= 1)").n[0]
    assert first == again == expected


def test_merge_does_not_depend_on_batching(spark, sf_dir, tmp_path):
    from pyspark.sql import functions as F
    from wearline.sources import tables as T
    raw = T.read_table(spark, sf_dir, "engine_cycles")
    one = ingest.merge_batches(spark, str(tmp_path / "a"), [("all", raw)])
    halves = [("h0", raw.filter(F.col("unit_id") % 2 == 0)), ("h1", raw.filter(F.col("unit_id") % 2 == 1))]
    two = ingest.merge_batches(spark, str(tmp_path / "b"), halves + [halves[0]])
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_submitting_a_batch_again_changes_nothing(spark, sf_dir):
    log = work_dir(spark, "work-orders")
    work_orders.append_work_orders(spark, sf_dir, log)
    first = work_orders.read_log(spark, log).toPandas()
    again = work_orders.append_work_orders(spark, sf_dir, log)
    assert again.count() == len(first) > 0
    times = lambda rows: sorted(zip(rows["alert_id"], rows["work_order_id"], rows["dataset_id"], rows["submitted_at"], strict=True))
    assert times(work_orders.read_log(spark, log).toPandas()) == times(first)
