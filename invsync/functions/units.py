"""Unit conversions with truncation, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from invsync.functions.columns import as_col

_FINITE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def to_gb(c) -> Column:
    """Bytes to whole GiB, truncated; null unless the text is a finite number."""
    v = as_col(c)
    num = F.when(v.rlike(_FINITE), v.try_cast("double"))
    return F.when(~F.isnan(num) & (F.abs(num) != float("inf")), (num / 1073741824).cast("bigint"))


def to_mb(c) -> Column:
    """KiB to whole MiB, truncated; null when missing or not numeric."""
    v = as_col(c)
    num = F.when(v.cast("string").rlike(_FINITE), v.cast("string").try_cast("double"))
    return (num / 1024).cast("bigint")


def to_int(c, default: int = 0) -> Column:
    """The value as an integer when it is only digits, else ``default``."""
    v = as_col(c)
    return F.when(v.rlike(r"^[0-9]+$"), v.try_cast("bigint")).otherwise(F.lit(default).cast("bigint"))
