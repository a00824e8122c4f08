"""Scalar column expressions: missing values, rounding, salted hashes and text."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine import settings as S

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType,
                 T.FloatType, T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def nan_to_null(c: Column, dtype: T.DataType) -> Column:
    """NaN and NULL are one missing marker; keep only NULL."""
    if is_floating(dtype):
        return F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(c)
    return c


def missing(c: Column, dtype: T.DataType) -> Column:
    """True when a value is null, or NaN for floating columns."""
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def without_nan(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in floating columns, keeping names and order."""
    wanted = set(columns) if columns is not None else None
    out = []
    for field in df.schema.fields:
        c = F.col(quote(field.name))
        if is_floating(field.dataType) and (wanted is None or field.name in wanted):
            out.append(nan_to_null(c, field.dataType).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)


def quote(name: str) -> str:
    """Back-quote a column name so any spelling is a valid reference."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def round_half_even(c: Column, decimals: int = S.SCORE_DECIMALS) -> Column:
    """Round like numpy: scale, round half to even on the binary value, scale back."""
    scale = float(10 ** decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def score_grid(c: Column, grid: int = S.SCORE_GRID) -> Column:
    """The integer k = score × 10,000 rounded half to even."""
    return F.rint(c * F.lit(float(grid))).cast("long")


def salted_crc(id_col: Column, salt: str) -> Column:
    """Unsigned CRC-32 of the UTF-8 bytes of the id followed by the salt."""
    return F.crc32(F.concat(id_col, F.lit(salt)).cast("binary"))


def trim_whitespace(c: Column) -> Column:
    """Trim leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_text(c: Column, tokens: Iterable[str] = S.SNAPSHOT_NULL_TOKENS) -> Column:
    """Trim; an empty value or a missing-value token becomes NULL; case is kept."""
    trimmed = trim_whitespace(c)
    return F.when((trimmed == "") | trimmed.isin(list(tokens)), F.lit(None).cast("string")) \
        .otherwise(trimmed)


def canonical_event_type(c: Column) -> Column:
    """Trimmed, underscores as single spaces, lower case: 'APP_LOGIN ' -> 'app login'."""
    return F.lower(F.regexp_replace(trim_whitespace(c), "_+", " "))


def activity_total(df: DataFrame, columns: Iterable[str] = S.ACTIVITY_COLUMNS) -> Column:
    """Sum of the activity columns present, nulls counted as 0; 0 when none is present."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return F.lit(None).cast("long")
    total = None
    for name in present:
        term = F.coalesce(col(name).cast("long"), F.lit(0).cast("long"))
        total = term if total is None else total + term
    return total


def cold_start(df: DataFrame, columns: Iterable[str] = S.ACTIVITY_COLUMNS) -> Column:
    """True when the activity columns sum to 0 or less; nobody when none is present."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return F.lit(False)
    return activity_total(df, present) <= 0


def unbiased_skewness(g1: Column, n: Column) -> Column:
    """Bias-corrected sample skewness from Spark's population skewness g1.

    Null below 3 values; 0 for a constant column (where Spark gives null).
    """
    nd = n.cast("double")
    corrected = g1 * F.sqrt(nd * (nd - 1)) / (nd - 2)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(g1.isNull() | F.isnan(g1), F.lit(0.0))
            .otherwise(corrected))


def unbiased_kurtosis(g2: Column, n: Column) -> Column:
    """Bias-corrected excess kurtosis from Spark's population excess kurtosis g2.

    Null below 4 values; 0 for a constant column.
    """
    nd = n.cast("double")
    corrected = ((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3))
    return (F.when(n < 4, F.lit(None).cast("double"))
            .when(g2.isNull() | F.isnan(g2), F.lit(0.0))
            .otherwise(corrected))


def shortest_repr(value: float | int | None) -> str | None:
    """A number as its shortest round-trip text, as Python prints floats."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    return repr(float(value))


def interval_label(lower: float, upper: float) -> str:
    """A right-closed interval as text: '(lower, upper]'."""
    return f"({shortest_repr(lower)}, {shortest_repr(upper)}]"
