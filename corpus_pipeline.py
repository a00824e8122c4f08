"""From raw documents to token counts of a training mix, in five stages.

Each stage takes the documents that the stage before it kept and returns documents with
the same columns; the last returns their tokens. Between stages the documents are written
as Parquet in the shared work folder and read again, so a lost executor costs one stage's
work at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm import bpe, language_id, mixing, simhash, suffix_dedup
from audience_engine.llm.common import documents, prepare
from audience_engine.llm.queries import document_centroids, vocabulary_path
from audience_engine.session import work_path


def packed(docs: DataFrame) -> DataFrame:
    """(doc_id, text, source, row): the columns that the stages work on, and all others in one
    struct, so that none of them can have the name of a column that a stage adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text", "source")]
    return docs.select("doc_id", "text", "source", F.struct(*others).alias("row"))


def unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` in their order, with the given ones changed."""
    own = {c: F.col(c) for c in ("doc_id", "text", "source")} | changed
    return rows.select(*[own.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language that the corpus knows.

    Null and empty texts and those without a letter go. Repeated rows are judged alike.
    """
    prepare(spark)
    judged = language_id.language(F.col("text"), document_centroids(docs))
    return unpacked(packed(docs).withColumn("judged", judged).filter("not judged.rejected"), docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    A row is known by its id and its text, so different texts under one id, or under
    none, are judged each for itself, and of repeated rows one stays. A null id is the smallest.
    """
    prepare(spark)
    known = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    groups = simhash.near_copy_groups(docs.select(known.alias("doc_id"), "text"))
    kept = (groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).distinct()
            .select(F.col("doc_id.doc_id").alias("kept_id"), F.col("doc_id.text_hash").alias("kept_hash")))
    rows = packed(docs).withColumn("text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    return unpacked(rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]), docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stand earlier in the corpus.

    A text that is cut whole stays as an empty one; null stays null. Repeated rows don't cut each other.
    """
    prepare(spark)
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept_text")).otherwise(F.col("text"))
    return unpacked(suffix_dedup.without_repeats(packed(docs)), docs, text=text, n_chars=F.length(text).cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source, repeatedly where needed, to its share of words.

    A null source is a source of its own. Texts without words are not taken.
    """
    prepare(spark)
    return unpacked(mixing.mixed_documents(packed(docs)), docs, n_chars=F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token count and digests of the tokens and of the decoded text of each document."""
    prepare(spark)
    digest = bpe.round_trip_digest(spark, F.col("text"), vocabulary_path())
    return docs.select("doc_id", "source", digest.alias("x")).select("doc_id", "source", "x.*")


STAGES = [
    ("language", keep_known_language),
    ("near_copies", keep_one_near_copy),
    ("repeated_text", cut_repeated_text),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages, applied to the table of documents."""
    prepare(spark)
    docs = documents(spark, sf_dir)
    folder = work_path(spark, "pipeline", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
