"""When alerts came, which scores are out of date, and the milling export."""

import csv
import os

import pytest

from wearline.plans import alert_review as R
from wearline.plans import delivery

from .compare import assert_same, duck
from .conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [(R.alert_lead_time, R.ALERT_LEAD_TIME_SQL), (R.scores_to_refresh, R.SCORES_TO_REFRESH_SQL)])
def test_matches_reference_sql(spark, job, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), duck(tables, sql), ["dataset_id", "unit_id"])


def plain_rows(lines: list[str]) -> list[tuple]:
    """Valid rows of a milling export, read with Python's csv module."""
    rows = [[f.strip() for f in next(csv.reader([line.strip()], skipinitialspace=True))] for line in lines if line.strip()]
    out = []
    for fields in rows[1:]:
        named = dict(zip(rows[0], fields, strict=False))
        try:
            assert len(fields) == len(rows[0]) and all(named.get(f, "") in ("", "0", "1") for f in ("TWF", "HDF", "PWF", "OSF", "RNF"))
            assert named.get("Machine failure", "0") in ("0", "1")
            kinds = {"bigint": int, "double": float, "string": str}
            row = [kinds[kind](named[name]) if named.get(name) else None for name, (_, kind) in delivery.MILLING.items()]
            assert row[0] is not None and not any(x != x for x in row)
        except (AssertionError, ValueError):
            continue
        out.append((*row, row[8] if "Machine failure" in rows[0] else max((x for x in row[9:] if x is not None), default=0)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_milling_export_matches_csv_module(spark, folder):
    tables = os.path.join(data_root(), folder)
    lines = duck(tables, "SELECT line FROM export_lines WHERE file_name = 'milling.csv' ORDER BY line_no").line.tolist()
    got = [tuple(r) for r in delivery.load_milling_export(spark, tables).collect()]
    assert got and sorted(map(repr, got)) == sorted(map(repr, plain_rows(lines)))


def test_odd_milling_lines(spark):
    # made-up export without an overall failure column, its columns in another order
    text = ["  ", ' TWF , "UDI",Product ID,"Torque [Nm]",HDF', '1, 7 ,"a, ""b"" ",2.5,0', ",8,,,", "0,9,x", "2,10,x,1,0", "0,1.5,x,1,0", '0,11,"x,1,0', "0,12,x,warm,0", ""]
    lines = spark.createDataFrame([("m", k, line) for k, line in enumerate(text)], "file_name string, line_no long, line string")
    rows = {r.line_no: r for r in delivery.parse_milling(lines).collect()}
    good = {k: (r.udi, r.product_id, r.torque_nm, r.twf, r.machine_failure, r.failure) for k, r in rows.items() if r.reason is None}
    assert good == {2: (7, 'a, "b"', 2.5, 1, None, 1), 3: (8, None, None, None, None, 0)}
    assert {k: r.reason for k, r in rows.items() if r.reason} == {
        4: "3 fields instead of 5", 5: "a flag is neither 0 nor 1", 6: "UDI is no whole number", 7: "unmatched quotes", 8: "unreadable measurement"}
    assert delivery.parse_milling(lines.limit(0)).count() == 0
