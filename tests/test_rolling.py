import numpy as np
import pandas as pd
import pytest

from wearline.operators import features as FE
from wearline.operators.sequence import Sequence


@pytest.mark.parametrize("kind", ["mean", "std", "slope"])
def test_frames_end_at_the_first_row_of_each_machine(spark, kind):
    """Made-up machines of 1 to 90 rows, cut into chunks of 40, go through in shared batches."""
    rng = np.random.default_rng(5)
    rows = pd.DataFrame([("ds01", "train", u, 3 * c) for u, n in enumerate([1, 90, 4, 37, 2]) for c in range(n)],
                        columns=["dataset_id", "split", "unit_id", "cycle"])
    rows["a"], rows["b"] = rng.normal(500, 1, len(rows)), 641.82
    rows.loc[rng.random(len(rows)) < 0.1, "a"] = np.nan
    table = spark.createDataFrame(rows).withColumn("a", FE.F.nanvl("a", FE.F.lit(None).cast("double")))
    seq = Sequence(table, 29, chunk_rows=40)
    found = seq.finish(FE.add_rolling_slopes(seq, seq.df, ["a", "b"], name="{s}_{k}")) if kind == "slope" else FE.rolling(seq, ["a", "b"], kind)
    found = found.toPandas().sort_values(["unit_id", "cycle"])

    def expected(values: np.ndarray) -> float:
        known = values[~np.isnan(values)]
        if kind == "mean":
            return known.mean() if len(known) else np.nan
        if kind == "std":
            return known.std(ddof=1) if len(known) > 1 else 0
        return np.polyfit(range(len(values)), values, 1)[0] if len(known) == len(values) > 1 else 0

    assert len(found) == len(rows)
    for s in "ab":
        for k in (5, 10, 30):
            want = [expected(x[max(0, i - k + 1): i + 1]) for _, m in rows.groupby("unit_id") for x in [m[s].to_numpy()] for i in range(len(x))]
            np.testing.assert_allclose(found[f"{s}_{k}"].astype(float), want, atol=1e-9)
