from wearline.plans.mill import unified_failure
from wearline.sources import text


def test_whitespace_telemetry(spark, tmp_path):
    # two made-up telemetry lines with irregular spacing and one blank line
    row = " ".join(str(float(i)) for i in range(24))
    (tmp_path / "train.txt").write_text(f"1 1  {row}\n\n1   2 {row}  \n")
    df = text.read_telemetry_text(spark, str(tmp_path / "train.txt"))
    got = df.orderBy("cycle").collect()
    assert [r.cycle for r in got] == [1, 2]
    assert got[0].sensor_21 == 23.0 and got[0].op_setting_1 == 0.0


def test_end_labels_keep_line_order(spark, tmp_path):
    (tmp_path / "rul.txt").write_text("112\n98\n\n69\n")
    got = [tuple(r) for r in text.read_end_labels_text(spark, str(tmp_path / "rul.txt")).orderBy("line_no").collect()]
    assert got == [(1, 112), (2, 98), (4, 69)]


def test_machine_table_names_and_label(spark, tmp_path):
    # made-up process rows; the second has no overall failure column value
    (tmp_path / "mill.csv").write_text(
        "UDI, Product ID ,Type,Air temperature [K],Machine failure,TWF,HDF,PWF,OSF,RNF\n"
        "1,M1,M,298.1,0,0,0,0,0,0\n2,L2,L,298.2,,0,1,0,0,0\n")
    df = text.read_machine_table(spark, str(tmp_path / "mill.csv"))
    assert "air_temperature_k" in df.columns and "product_id" in df.columns
    labelled = df.withColumn("failure", unified_failure(df)).orderBy("udi").collect()
    assert [r.failure for r in labelled] == [0, 1]
