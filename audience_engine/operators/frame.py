"""The model frame: leakage guard, id, target, feature roles, cold starts, alignment."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine import settings as S
from audience_engine.functions.columns import activity_total, col, cold_start, is_numeric


class LeakageError(ValueError):
    """A denylisted column reached the features of a fit."""


_DENY = {name.lower() for name in S.DENYLIST}


def is_denylisted(name: str, extra: Iterable[str] = ()) -> bool:
    """Whole-name match ignoring case; partial matches do not count."""
    lowered = name.lower()
    return lowered in _DENY or lowered in {e.lower() for e in extra}


def leakage_report(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """One row per column: its 1-based position and whether it is denylisted."""
    rows = [(name, i + 1, is_denylisted(name)) for i, name in enumerate(columns)]
    schema = "column_name string, position int, denylisted boolean"
    return spark.createDataFrame(rows, schema)


@dataclass(frozen=True)
class Adapter:
    """How a product's customer table maps onto the model frame."""

    id_col: str = S.ID_COL
    target_col: str = S.TARGET_COL
    model_id_col: str = S.MODEL_ID_COL
    label_col: str = S.LABEL_COL
    activity_cols: tuple[str, ...] = S.ACTIVITY_COLUMNS
    passthrough: tuple[str, ...] = (S.SNAPSHOT_COL,)


BANK = Adapter()

# The products that audiences can be built for. The term deposit goes by three names.
PRODUCTS = {"term_deposit": BANK, "td_offer": BANK, "deposit": BANK}


def adapter_for(product: str) -> Adapter:
    """The adapter of a product; an unknown name is an error, not another product's table."""
    if product not in PRODUCTS:
        raise ValueError(f"unknown product {product!r}; known are {', '.join(sorted(PRODUCTS))}")
    return PRODUCTS[product]


def model_frame(raw: DataFrame, adapter: Adapter = BANK, for_scoring: bool = False,
                extra_denylist: Iterable[str] = (), allow: Iterable[str] = ()) -> DataFrame:
    """Denylisted columns removed, the id first as ``client_id``, the target last as ``label``.

    The id rides along as a non-feature column.  For scoring the label is left out.
    """
    keep = []
    for name in raw.columns:
        if name in (adapter.id_col, adapter.target_col):
            continue
        if is_denylisted(name, extra_denylist) and name not in set(allow):
            continue
        keep.append(col(name))
    out = [col(adapter.id_col).cast("string").alias(adapter.model_id_col), *keep]
    if not for_scoring and adapter.target_col in raw.columns:
        out.append(col(adapter.target_col).alias(adapter.label_col))
    return raw.select(*out)


def training_frame(raw: DataFrame, adapter: Adapter = BANK,
                   extra_denylist: Iterable[str] = (), allow: Iterable[str] = ()) -> DataFrame:
    """Model-frame rows with a known label, repeats included."""
    frame = model_frame(raw, adapter, extra_denylist=extra_denylist, allow=allow)
    return frame.filter(F.col(adapter.label_col).isNotNull())


@dataclass(frozen=True)
class Roles:
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def dtype_of(self, name: str) -> str:
        return "numeric" if name in self.numeric else "categorical"


def feature_roles(frame: DataFrame, exclude: Iterable[str] = (S.MODEL_ID_COL, S.LABEL_COL)) -> Roles:
    """Numeric and string columns become features; dates, timestamps and the id do not."""
    skip = set(exclude)
    numeric, categorical = [], []
    for field in frame.schema.fields:
        if field.name in skip:
            continue
        if isinstance(field.dataType, T.BooleanType):
            categorical.append(field.name)
        elif is_numeric(field.dataType):
            numeric.append(field.name)
        elif isinstance(field.dataType, T.StringType):
            categorical.append(field.name)
    return Roles(tuple(numeric), tuple(categorical))


def entity_ids(raw: DataFrame, id_col: str | None = S.ID_COL,
               keep: Sequence[str] = (S.SNAPSHOT_COL,)) -> DataFrame:
    """The id column as text; without one, 'row-<i>' by stored row position.

    Positions are 0-based in the scan's file order: each row's
    ``monotonically_increasing_id`` holds its partition and its index inside
    the partition, and a small table of rows per partition gives each
    partition's offset.  Materialise the result once and reuse it so the ids
    never shift.
    """
    others = [col(c) for c in keep if c in raw.columns]
    if id_col and id_col in raw.columns:
        return raw.select(col(id_col).cast("string").alias(S.MODEL_ID_COL), *others)
    tagged = raw.select(*others, F.spark_partition_id().alias("_part"),
                        F.monotonically_increasing_id().alias("_mid"))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per input partition: a table bounded by the partition count.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        F.concat(F.lit("row-"), (F.col("_offset") + local).cast("string")).alias(S.MODEL_ID_COL),
        *[col(c) for c in keep if c in raw.columns])


def cold_start_flags(raw: DataFrame, id_col: str = S.ID_COL,
                     activity_cols: Sequence[str] = S.ACTIVITY_COLUMNS) -> DataFrame:
    """Per row: the activity total (nulls as 0) and whether it marks a cold start."""
    present = [c for c in activity_cols if c in raw.columns]
    total = activity_total(raw, present) if present else F.lit(None).cast("long")
    flag = cold_start(raw, present)
    extra = [col(S.SNAPSHOT_COL)] if S.SNAPSHOT_COL in raw.columns else []
    return raw.select(col(id_col), *extra, total.alias("activity_total"), flag.alias("cold_start"))


def exclude_cold_starts(df: DataFrame, activity_cols: Sequence[str] = S.ACTIVITY_COLUMNS) -> DataFrame:
    return df.filter(~cold_start(df, activity_cols))


def align_columns(df: DataFrame, trained: Sequence[str], keep: Sequence[str] = (),
                  strict: bool = False) -> tuple[DataFrame, list[str]]:
    """Project onto the trained columns in order; absent ones become integer 0.

    Returns the frame and the list of absent columns so the caller can report
    them; with ``strict`` an absent column raises instead.
    """
    absent = [c for c in trained if c not in df.columns]
    if strict and absent:
        raise ValueError(f"trained columns missing from the input: {absent}")
    out = [col(k) for k in keep]
    for name in trained:
        out.append(col(name) if name in df.columns else F.lit(0).alias(name))
    return df.select(*out), absent
