"""Seeded row and machine selection that does not depend on partitioning.

Every choice is a function of a seeded hash of the row's key, so a rerun, a
different partition count or a lost executor all give the same members. Exact
counts ("hold out exactly k machines", "sample exactly N rows") rank rows by that
hash with the skew-safe position operator, never through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sequence import with_positions

HASH_BUCKET = 1 << 44


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    return F.xxhash64(F.lit(seed), *cols)


def rank_by_hash(df: DataFrame, group: list[str], key: list[str], seed: int) -> DataFrame:
    """Add ``pos``: 0-based rank within ``group`` by the seeded hash of ``key`` (ties by key)."""
    ordered = df.withColumn("_h", seeded_hash(seed, *key))
    return with_positions(ordered, group, order="_h", bucket_cycles=HASH_BUCKET, tiebreak=key).drop("_h")


def split_units(machines: DataFrame, fraction: float = 0.2, seed: int = 42,
                group: list[str] | None = None, unit: str = "unit_id") -> DataFrame:
    """Hold out exactly ``max(1, floor(n * fraction))`` machines per group as 'validation'."""
    group = group or ["dataset_id"]
    ranked = rank_by_hash(machines, group, [unit], seed)
    n = machines.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    cut = F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(fraction)))
    return (ranked.join(n, group)
                  .withColumn("fold", F.when(F.col("pos") < cut, "validation").otherwise("train"))
                  .drop("pos", "_n"))


def stratified_holdout(rows: DataFrame, label: str, key: list[str], fraction: float = 0.2,
                       seed: int = 42, round_up: bool = False) -> DataFrame:
    """Seeded stratified split: per label value ``ceil`` or ``floor`` of ``fraction`` goes to
    'test', with ``ceil(fraction * n)`` test rows in total (largest remainders round up).
    With ``round_up`` every label value sends ``ceil(fraction * m)`` rows to 'test'."""
    ranked = rank_by_hash(rows, [label], key, seed)
    per = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_m"))
    if round_up:
        quota = per.select(label, F.ceil(F.col("_m") * F.lit(fraction)).alias("_k"))
        return (ranked.join(F.broadcast(quota), label)
                      .withColumn("fold", F.when(F.col("pos") < F.col("_k"), "test").otherwise("train"))
                      .drop("pos", "_k"))
    total = per.agg(F.sum("_m").alias("_n"))
    quota = per.crossJoin(F.broadcast(total)).withColumn("_exact", F.col("_m") * F.lit(fraction))
    quota = quota.withColumn("_base", F.floor("_exact")).withColumn("_rem", F.col("_exact") - F.col("_base"))
    from pyspark.sql import Window
    order = Window.orderBy(F.col("_rem").desc(), F.col(label))
    quota = (quota.withColumn("_extra_rank", F.row_number().over(order))
                  .withColumn("_extra", F.ceil(F.col("_n") * F.lit(fraction)) - F.sum("_base").over(Window.partitionBy()))
                  .withColumn("_k", F.col("_base") + F.when(F.col("_extra_rank") <= F.col("_extra"), 1).otherwise(0))
                  .select(label, "_k"))
    return (ranked.join(F.broadcast(quota), label)
                  .withColumn("fold", F.when(F.col("pos") < F.col("_k"), "test").otherwise("train"))
                  .drop("pos", "_k"))


def cap_rows(rows: DataFrame, key: list[str], n: int, seed: int = 42, group: list[str] | None = None) -> DataFrame:
    """All rows when there are at most ``n`` (per group), else exactly ``n`` chosen by the seeded hash only."""
    if group:
        return rank_by_hash(rows, group, key, seed).filter(F.col("pos") < n).drop("pos")
    tagged = rows.withColumn("_g", F.lit(0))
    ranked = rank_by_hash(tagged, ["_g"], key, seed)
    return ranked.filter(F.col("pos") < n).drop("pos", "_g")


def balanced_weights(rows: DataFrame, label: str, group: list[str]) -> DataFrame:
    """Row weight ``n / (k * n_c)``: n rows, k label values present, n_c rows of the row's label."""
    counts = rows.groupBy(*group, label).agg(F.count(F.lit(1)).alias("_nc"))
    totals = counts.groupBy(*group).agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    matched = counts.join(totals, group) if group else counts.crossJoin(totals)  # one row of totals
    w = matched.select(*group, label, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias("weight"))
    return rows.join(F.broadcast(w), [*group, label])
