"""Numeric column helpers that pin down rounding and missing-value rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(col: Column) -> Column:
    """NaN is a missing value: comparisons with it must be false, as with NULL."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def nans_to_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in every floating column (or the listed ones), in one projection."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    targets = set(columns) & floating if columns is not None else floating
    return df.select(*[nan_to_null(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns])


def is_finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, and 0 when the denominator is zero (ANSI division would raise)."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def asset_name(asset_id: Column, unit_id: Column) -> Column:
    """Stored display name, else ``ENG-`` and the unit number padded to at least 3 digits."""
    return F.coalesce(asset_id, F.format_string("ENG-%03d", unit_id))
