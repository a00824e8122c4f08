"""Customer snapshots: declared schema, cleaning, current-row selection and CSV exchange."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine import settings as S
from audience_engine.functions.columns import clean_text, col, is_floating, nan_to_null

_B, _D, _S = T.LongType(), T.DoubleType(), T.StringType()

# The declared layout of a customer snapshot extract: id, 42 features, the
# leaky score, the target and the extraction date, in this order.
CUSTOMER_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("ClientID", _S), ("Age", _B), ("Gender", _S), ("MaritalStatus", _S),
    ("EducationLevel", _S), ("EmploymentStatus", _S), ("JobTitle", _S), ("Region", _S),
    ("SalaryCategory", _S), ("CustomerSegment", _S), ("AnnualIncome", _D), ("NetWorth", _D),
    ("CreditScore", _B), ("CreditLimit", _D), ("RiskRating", _S), ("AccountLengthYears", _B),
    ("TenureWithBank", _B), ("AccountBalance", _D), ("NumBankProducts", _B),
    ("HasCreditCard", _S), ("HasMortgage", _S), ("HasPersonalLoan", _S),
    ("HasLifeInsurance", _S), ("HasMutualFunds", _S), ("InvestmentPortfolioValue", _D),
    ("TotalTransactions", _B), ("AvgTransactionValue", _D), ("NumOnlineTransactions", _B),
    ("NumMobileAppLogins", _B), ("BranchVisitFrequency", _B), ("ChannelPreference", _S),
    ("WebsiteActivityScore", _D), ("LastContactChannel", _S), ("LastContactMonth", _S),
    ("LastContactDay", _B), ("LastContactDuration", _B), ("NumContactsInCampaign", _B),
    ("NumPrevCampaignContacts", _B), ("PrevCampaignOutcome", _S), ("CallResponseScore", _D),
    ("DaysSinceLastContact", _B), ("PreviousYearDeposit", _D), ("MarketingScore", _D),
    ("ResponsePropensity", _D), ("TermDepositSubscribed", _B), ("snapshot_date", T.DateType()),
]])


class SchemaMismatch(ValueError):
    """An input table does not have the declared column names and types."""


def check_schema(df: DataFrame, expected: T.StructType = CUSTOMER_SCHEMA) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        missing = [w for w in want if w not in got]
        unexpected = [g for g in got if g not in want]
        raise SchemaMismatch(f"customer snapshot layout differs: missing {missing}, "
                             f"unexpected {unexpected}")


def clean_rows(raw: DataFrame) -> DataFrame:
    """Trim text, map empty values and missing tokens to NULL, NaN to NULL.

    Case, inner spaces and Unicode are kept; out-of-range numbers pass unchanged.
    """
    out = []
    for field in raw.schema.fields:
        c = col(field.name)
        if isinstance(field.dataType, T.StringType):
            out.append(clean_text(c).alias(field.name))
        elif is_floating(field.dataType):
            out.append(nan_to_null(c, field.dataType).alias(field.name))
        else:
            out.append(c)
    return raw.select(*out)


def current_rows(raw: DataFrame, id_col: str = S.ID_COL,
                 date_col: str = S.SNAPSHOT_COL) -> tuple[DataFrame, DataFrame]:
    """Collapse cleaned snapshots to one current row per customer.

    Equal cleaned rows count once; the row of the latest extraction wins.  A
    customer whose latest extraction holds two or more different rows is set
    aside in the quarantine frame.  Both steps are aggregations with map-side
    combining, so a customer with very many rows never lands whole in one task
    as an unaggregated group.
    """
    cleaned = clean_rows(raw)
    names = cleaned.columns
    distinct_rows = cleaned.dropDuplicates()
    per_date = (distinct_rows
                .groupBy(col(id_col).alias("_id"), col(date_col).alias("_date"))
                .agg(F.count(F.lit(1)).alias("_variants"),
                     F.first(F.struct(*[col(n) for n in names])).alias("_row")))
    latest = (per_date.groupBy("_id")
              .agg(F.max_by(F.struct("_variants", "_row"), "_date").alias("_latest"),
                   F.max("_date").alias("_date")))
    good = latest.filter(F.col("_latest._variants") == 1) \
        .select(*[F.col("_latest._row").getField(n).alias(n) for n in names])
    quarantine = latest.filter(F.col("_latest._variants") > 1) \
        .select(F.col("_id").alias(id_col), F.col("_date").alias(date_col),
                F.col("_latest._variants").alias("variants"))
    return good, quarantine


def clean_customers(raw: DataFrame, validate: bool = True) -> DataFrame:
    """The clean customer table: one current, normalised row per customer."""
    if validate:
        check_schema(raw)
    good, _ = current_rows(raw)
    return good


def ingest_snapshot(spark: SparkSession, raw: DataFrame, table_path: str,
                    quarantine_path: str) -> DataFrame:
    """Check, clean and collapse snapshots; write the clean table and the quarantine."""
    check_schema(raw)
    good, quarantine = current_rows(raw)
    good.write.mode("overwrite").parquet(table_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(table_path)


# ---------------------------------------------------------------------------------------
# CSV exchange

_INT_RE = r"^[+-]?[0-9]+$"
_NUM_RE = (r"^[+-]?(([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?$"
           r"|^[+-]?(inf|Inf|INF|infinity|Infinity|nan|NaN)$")


def write_csv(df: DataFrame, path: str) -> None:
    """A headed, comma-separated UTF-8 export: empty fields for NULL, dates as YYYY-MM-DD."""
    out = []
    for field in df.schema.fields:
        c = col(field.name)
        if isinstance(field.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif is_floating(field.dataType):
            c = F.when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))
        else:
            c = c.cast("string")
        out.append(c.alias(field.name))
    (df.select(*out).write.mode("overwrite")
     .option("header", True).option("nullValue", "").option("emptyValue", "\"\"")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quoteAll", False).option("escape", "\"").csv(path))


def one_record_per_line(spark: SparkSession, path: str) -> bool:
    """Whether no CSV record runs over a line's end, which leaves an odd number of quotes in the
    line. Carriage returns and blank lines count as doubtful."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return spark.read.text(path, lineSep="\n").filter((quotes % 2 == 1) | line.rlike(r"\r|^[\x00-\x20]*$")).isEmpty()


def read_csv(spark: SparkSession, path: str, null_tokens=S.CSV_NULL_TOKENS) -> DataFrame:
    """Read a headed CSV, map the missing-value tokens to NULL, then settle column types.

    A large file is read by many tasks. Only if quoted fields hold line breaks is each
    file one task; such exports should be many files.  Everything is read as text first (one token list cannot be expressed by a
    single ``nullValue``), the tokens become NULL, and each column is typed by
    one aggregation over the data: bigint when every value is an integer,
    double when every value is a number, otherwise string.
    """
    text = (spark.read.option("header", True).option("inferSchema", False)
            .option("nullValue", None).option("emptyValue", "").option("escape", "\"")
            .option("mode", "FAILFAST").option("multiLine", not one_record_per_line(spark, path)).csv(path))
    tokens = list(null_tokens)
    nulled = text.select(*[F.when(col(c).isin(tokens) | col(c).isNull(), F.lit(None))
                           .otherwise(col(c)).alias(c) for c in text.columns])
    checks = []
    for c in nulled.columns:
        checks.append(F.bool_and(col(c).isNull() | col(c).rlike(_INT_RE)).alias(f"i::{c}"))
        checks.append(F.bool_and(col(c).isNull() | col(c).rlike(_NUM_RE)).alias(f"n::{c}"))
        checks.append(F.count(col(c)).alias(f"c::{c}"))
    stats = nulled.agg(*checks).first().asDict()
    typed = []
    for c in nulled.columns:
        if stats[f"c::{c}"] == 0:
            typed.append(col(c).cast("double").alias(c))
        elif stats[f"i::{c}"]:
            typed.append(col(c).cast("long").alias(c))
        elif stats[f"n::{c}"]:
            typed.append(F.expr(f"try_cast({_q(c)} as double)").alias(c))
        else:
            typed.append(col(c))
    return nulled.select(*typed)


def _q(name: str) -> str:
    return "`" + re.sub("`", "``", name) + "`"
