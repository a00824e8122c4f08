"""The audience model: encoding, saving and scoring.

The model is a boosted-tree ensemble of Spark MLlib (see operators.boosting) on a
sparse vector: numeric features as they are, then one 0/1 indicator per categorical
level.  Everything the model learned besides the trees is saved beside them, the
levels as a table and the rest (cleaning statistics, kept features) as a small JSON
document, so scoring elsewhere reproduces the training transformations exactly and
never refits on the scored rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.functions.columns import col
from audience_engine.operators.clean import CleaningModel
from audience_engine.operators.frame import LeakageError

# Settings of MLlib's own boosting: learning rate 0.05, depth 5
# (up to 32 leaves), 80% row and feature subsampling, at least 20 rows per leaf.
GBT_PARAMS = dict(maxIter=200, stepSize=0.05, maxDepth=5, subsamplingRate=0.8,
                  featureSubsetStrategy="0.8", minInstancesPerNode=20, maxBins=32, seed=42,
                  lossType="logistic")
SLOT_SCHEMA = "slot int, feature string, level string, name string"


def collect_levels(df: DataFrame, features: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-null levels per categorical feature, in code-point order.

    Each level is a slot of the model's input, so the model itself holds them all.
    """
    if not features:
        return {}
    pairs = [F.struct(F.lit(c).alias("feature"), col(c).cast("string").alias("value"))
             for c in features]
    long = df.select(F.inline(F.array(*pairs))).filter(F.col("value").isNotNull())
    levels = long.distinct().groupBy("feature").agg(F.collect_list("value").alias("levels"))
    found = {r["feature"]: sorted(r["levels"]) for r in levels.collect()}
    return {f: found.get(f, []) for f in features}


@dataclass
class Encoding:
    numeric: list[str]
    categorical: list[str]
    levels: dict[str, list[str]]

    def slots(self) -> list[tuple[int, str, str | None, str]]:
        out = [(i, f, None, f) for i, f in enumerate(self.numeric)]
        for f in self.categorical:
            for level in self.levels.get(f, []):
                out.append((len(out), f, level, f"{f}_{level}"))
        return out

    @property
    def names(self) -> list[str]:
        return [s[3] for s in self.slots()]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the slots as a table, one row for each number and each level."""
        spark.createDataFrame(self.slots(), SLOT_SCHEMA).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, numeric: Sequence[str], categorical: Sequence[str]) -> "Encoding":
        levels: dict[str, list[str]] = {f: [] for f in categorical}
        for r in spark.read.parquet(path).filter("level is not null").orderBy("slot").collect():
            levels[r["feature"]].append(r["level"])
        return cls(list(numeric), list(categorical), levels)

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The ``keep`` columns and the vector ``features``: numerics, then 1 where a
        categorical feature holds a level.

        Null and unseen levels give all zeros for that feature. A row stores only what isn't
        zero, however many levels there are, and the vector says which slots are yes or no,
        so trees look for thresholds in numbers only.
        """
        numbers = [F.coalesce(col(f).cast("double"), F.lit(0.0)) if f in df.columns else F.lit(0.0) for f in self.numeric]
        known = [f for f in self.categorical if self.levels.get(f)]
        # With a sign before it, the empty text is a level like any other.
        texts = [F.concat(F.lit("="), col(f).cast("string")) if f in df.columns else F.lit(None).cast("string") for f in known]
        number_cols, text_cols, index_cols, slot_cols = (
            [f"_{kind}{k}" for k in range(n)] for kind, n in
            (("number", len(numbers)), ("text", len(texts)), ("index", len(texts)), ("slots", len(texts))))
        out = df.select(*[col(k) for k in keep], *[c.alias(n) for c, n in zip(numbers + texts, number_cols + text_cols)])
        if known:
            for f, text, index in zip(known, text_cols, index_cols):
                out = StringIndexerModel.from_labels([f"={level}" for level in self.levels[f]], inputCol=text, outputCol=index,
                                                     handleInvalid="keep").transform(out)
            # The last index stands for null and unseen levels; it has no slot.
            out = OneHotEncoder(inputCols=index_cols, outputCols=slot_cols, dropLast=True).fit(out).transform(out)
        return VectorAssembler(inputCols=number_cols + slot_cols, outputCol="features").transform(out) \
            .select(*[col(k) for k in keep], "features")


@dataclass
class AudienceModel:
    cleaning: CleaningModel
    encoding: Encoding
    features: list[str]
    trees: GBTClassificationModel
    rounds: int
    info: dict = field(default_factory=dict)

    def features_frame(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Align to the trained features (absent ones 0), apply caps and fills, encode."""
        aligned = df.select(*[col(k) for k in keep],
                            *[col(f) if f in df.columns else F.lit(0).alias(f)
                              for f in self.features])
        cleaned = self.cleaning.transform(aligned, keep=keep)
        return self.encoding.transform(cleaned, keep)

    def predict(self, df: DataFrame, keep: Sequence[str] = (S.MODEL_ID_COL,)) -> DataFrame:
        """Positive-class probability per row; a row's value depends only on that row."""
        feats = self.features_frame(df, keep)
        scored = self.trees.transform(feats)
        return scored.select(*[col(k) for k in keep],
                             vector_to_array("probability")[1].alias("probability"))

    # -- persistence -----------------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        self.trees.write().overwrite().save(f"{path}/trees")
        self.encoding.save(spark, f"{path}/slots")
        meta = {"cleaning": json.loads(self.cleaning.to_json()),
                "encoding": {"numeric": self.encoding.numeric, "categorical": self.encoding.categorical},
                "features": self.features, "rounds": self.rounds, "info": self.info}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AudienceModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        enc = meta["encoding"]
        return cls(CleaningModel.from_json(json.dumps(meta["cleaning"])),
                   Encoding.load(spark, f"{path}/slots", enc["numeric"], enc["categorical"]),
                   meta["features"], GBTClassificationModel.load(f"{path}/trees"),
                   meta["rounds"], meta.get("info", {}))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def gbt(weight_col: str | None = "weight", **overrides) -> GBTClassifier:
    params = {**GBT_PARAMS, **overrides}
    est = GBTClassifier(featuresCol="features", labelCol=S.LABEL_COL, **params)
    if weight_col:
        est = est.setWeightCol(weight_col)
    return est


def check_features(features: Sequence[str], extra_denylist: Sequence[str] = (),
                   allow: Sequence[str] = ()) -> None:
    """A fit fails when a denylisted (or rule) column is still among its features."""
    barred = {name.lower() for name in (*S.DENYLIST, *extra_denylist)}
    offending = [f for f in features if f.lower() in barred and f not in allow]
    if offending:
        raise LeakageError(f"these columns must not train a model: {', '.join(offending)}")
