"""Skew-safe ordered sequences per machine.

Trailing-row features (rolling means, lags, slopes, 30-row windows) need each
machine's rows in cycle order. Partitioning the window by machine alone would
put a machine that holds a large share of the fleet's rows into a single task.
Instead the rows are cut into fixed-size chunks of *row positions*:

1. ``pos``, the 0-based position of a row within its machine, is the row number
   inside a (machine, cycle-bucket) group plus the number of rows in the
   machine's earlier buckets. The per-bucket counts are a small aggregate and
   their running sum is a window over that small table.
2. Rows are grouped by ``pos // chunk_rows``; the last ``halo`` rows of every
   chunk are also copied into the next chunk, so frames of up to ``halo + 1``
   rows are complete at every chunk boundary. Copies are dropped after the
   window functions have run.

Every window then runs on bounded partitions of at most ``chunk_rows + halo``
rows, whatever the length of a machine's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ..functions.numeric import nans_to_nulls
from ..schema import CYCLE_KEY, MACHINE, SENSORS, SETTINGS

BUCKET_CYCLES = 4096
CHUNK_ROWS = 2048


def bucket_of(order: str, bucket_cycles: int = BUCKET_CYCLES):
    return F.floor(F.col(order) / F.lit(bucket_cycles)).cast("long")


def with_positions(df: DataFrame, keys: list[str] | None = None, order: str = "cycle",
                   bucket_cycles: int = BUCKET_CYCLES, distinct_orders: DataFrame | None = None,
                   with_last: bool = False, tiebreak: list[str] | None = None) -> DataFrame:
    """Add ``pos``: the 0-based rank of each row within ``keys`` ordered by ``order``.

    ``order`` must be unique within a group (it is the cycle of a current row).
    ``distinct_orders`` may supply the distinct (keys, order) pairs from a cheaper,
    narrower source; the per-bucket counts are taken from it. ``with_last`` also adds
    ``last_<order>``, the group's greatest value, from the same small table.
    """
    keys = keys or MACHINE
    bucketed = df if "_bucket" in df.columns else df.withColumn("_bucket", bucket_of(order, bucket_cycles))
    source = bucketed if distinct_orders is None else distinct_orders.withColumn(
        "_bucket", bucket_of(order, bucket_cycles))
    counts = source.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.max(order).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.max("_bmax").over(Window.partitionBy(*keys)).alias(f"last_{order}")] if with_last else []
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                            *extra)
    in_bucket = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(order, *(tiebreak or [])))
    return (bucketed.join(offsets, [*keys, "_bucket"])
                    .withColumn("pos", F.col("_offset") + in_bucket - F.lit(1))
                    .drop("_bucket", "_offset"))


class Sequence:
    """Rows of each machine in position order, chunked with a halo of earlier rows.

    ``frame(k)`` gives the window for a trailing frame of ``k`` rows ending at the row,
    ``ordered()`` the plain ordered window for ``lag``. Call :meth:`finish` after adding
    the window columns to drop the halo copies.
    """

    def __init__(self, rows: DataFrame, halo: int, keys: list[str] | None = None,
                 chunk_rows: int = CHUNK_ROWS, positioned: bool = False):
        if chunk_rows <= halo:
            raise ValueError("chunk_rows must exceed the halo")
        self.keys = keys or MACHINE
        self.halo = halo
        positioned_rows = rows if positioned else with_positions(rows, self.keys)
        home = F.floor(F.col("pos") / F.lit(chunk_rows)).cast("long")
        in_tail = (F.col("pos") % F.lit(chunk_rows)) >= F.lit(chunk_rows - halo)
        chunks = F.when(in_tail & F.lit(halo > 0), F.array(home, home + F.lit(1))).otherwise(F.array(home))
        self.df = (positioned_rows.withColumn("_chunk", F.explode(chunks))
                                  .withColumn("_halo", F.col("_chunk") != home))
        self._ordered = Window.partitionBy(*self.keys, "_chunk").orderBy("pos")

    def ordered(self) -> WindowSpec:
        return self._ordered

    def frame(self, k: int, end: int = 0) -> WindowSpec:
        if k - 1 - end > self.halo:
            raise ValueError(f"a frame of {k} rows needs a halo of at least {k - 1 - end}")
        return self._ordered.rowsBetween(-(k - 1) + end, end)

    def finish(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col("_halo")).drop("_chunk", "_halo")


def positioned_current_rows(raw: DataFrame, bucket_cycles: int = BUCKET_CYCLES, with_last: bool = False) -> DataFrame:
    """Current rows (latest reading per machine and cycle) with their position ``pos``.

    The raw rows are hash-partitioned once by (machine, cycle bucket); the latest-reading
    pick and the in-bucket row number both run on that partitioning, and the bucket
    counts come from a key-only scan, so ordering costs a single exchange of the data.
    Ties on ``received_at`` resolve to the greatest remaining values.
    """
    df = nans_to_nulls(raw, SETTINGS + SENSORS).withColumn("_bucket", bucket_of("cycle", bucket_cycles))
    df = df.repartition(*MACHINE, "_bucket")
    newest = Window.partitionBy(*MACHINE, "_bucket", "cycle").orderBy(
        F.col("received_at").desc(), *[F.col(c).desc_nulls_last() for c in SETTINGS + SENSORS])
    current = df.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") == 1).drop("_rn")
    keys_only = raw.select(*CYCLE_KEY).distinct()
    return with_positions(current, MACHINE, "cycle", bucket_cycles, distinct_orders=keys_only, with_last=with_last)


def frame_is_complete(col: str, spec: WindowSpec) -> Column:
    """True when no value in the frame is NULL."""
    return F.count(F.col(col)).over(spec) == F.count(F.lit(1)).over(spec)
