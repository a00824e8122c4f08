"""WOE encoding: replace each kept feature by the weight of evidence of its bin or level.

Numbers become the position of their quantile bin, so bins and levels are both texts and
one table (feature, value, woe) holds what was learned, however many levels there are.
Encoding joins that table to the rows' (feature, value) pairs and puts each row together
again by aggregation. Missing values, and levels or bins that the training rows never
filled, count 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.functions.columns import col, missing
from audience_engine.operators import woe
from audience_engine.operators.frame import Roles
from audience_engine.session import written


@dataclass
class WoeEncoding:
    features: list[str]
    edges: dict[str, list[float]]    # of the numeric features
    table: DataFrame                 # feature, value, woe

    def encode(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The ``keep`` columns and the vector ``features``, one WOE per feature in their order."""
        # Saved numbers stay the same when a lost task runs again.
        rows = written(df.select(*[col(c) for c in dict.fromkeys([*keep, *self.features])],
                                 F.monotonically_increasing_id().alias("_row")), "woe_rows")
        pairs = rows.select("_row", *[col(c).alias(f"_keep{k}") for k, c in enumerate(keep)],
                            F.inline_outer(_pairs(rows, self.features, self.edges)))
        found = pairs.join(self.table, ["feature", "value"], "left")
        columns = [f"_woe{k}" for k in range(len(self.features))]
        encoded = found.groupBy("_row", *[f"_keep{k}" for k in range(len(keep))]).agg(
            *[F.coalesce(F.sum(F.when(F.col("feature") == f, F.col("woe"))), F.lit(0.0)).alias(c)
              for f, c in zip(self.features, columns)])
        return VectorAssembler(inputCols=columns, outputCol="features").transform(encoded).select(
            *[F.col(f"_keep{k}").alias(c) for k, c in enumerate(keep)], "features")

    def save(self, spark: SparkSession, path: str) -> None:
        self.table.write.mode("overwrite").parquet(f"{path}/woe")
        spark.createDataFrame([(k, f, self.edges.get(f)) for k, f in enumerate(self.features)],
                              "place int, feature string, edges array<double>") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/features")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WoeEncoding":
        features = spark.read.parquet(f"{path}/features").orderBy("place").collect()
        return cls([r["feature"] for r in features],
                   {r["feature"]: r["edges"] for r in features if r["edges"] is not None},
                   spark.read.parquet(f"{path}/woe"))


def _pairs(df: DataFrame, features: Sequence[str], edges: dict[str, list[float]]) -> Column:
    """Each row's (feature, value) pairs without the missing ones; a number's value is its bin."""
    pairs = []
    for f in features:
        value = col(f).cast("string")
        if f in edges:
            number = F.when(~missing(col(f), df.schema[f].dataType), col(f).cast("double"))
            value = sum([(F.lit(e) < number).cast("int") for e in edges[f][1:-1]],
                        F.when(number.isNotNull(), 0)).cast("string")
        pairs.append(F.struct(F.lit(f).alias("feature"), value.alias("value")))
    return F.filter(F.array(*pairs), lambda pair: pair["value"].isNotNull())


def fit_woe_encoding(frame: DataFrame, roles: Roles, features: Sequence[str]) -> WoeEncoding:
    """Learn the WOE of every bin and level of the given features from labelled rows."""
    numeric = [f for f in roles.numeric if f in set(features)]
    found = woe.quantile_edges(woe.numeric_triples(frame, numeric)) if numeric else {}
    edges = {f: found.get(f, []) for f in numeric}
    pairs = frame.select(col(S.LABEL_COL).alias("label"), F.inline(_pairs(frame, features, edges)))
    table = woe.woe_categorical(pairs).select("feature", F.col("level").alias("value"), "woe")
    return WoeEncoding(list(features), edges, table)
