"""Corpus jobs: functions of (spark, input folder) over the input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm import (bpe, divergence, language_id, line_dedup, merkle, mixing, neighbours, quality_rules,
                                simhash, suffix_dedup, toxicity, url_filter, warc)
from audience_engine.llm.common import corpus_job, documents, fold_of
from audience_engine.sources.tables import read_table

# The vocabulary of the tokenizer that the corpus is encoded for, in TOKENIZER_DIR.
VOCABULARY = "word_bpe_49k.json"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@corpus_job
def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of tokens and decoded text per document."""
    digest = bpe.round_trip_digest(spark, F.col("text"), vocabulary_path())
    return documents(spark, sf_dir).select("doc_id", digest.alias("x")).select("doc_id", "x.*")


@corpus_job
def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics per document and whether the base and the learned rules keep it."""
    judged = quality_rules.judge(documents(spark, sf_dir), read_table(spark, sf_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")


@corpus_job
def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the training mix takes of each document."""
    sizes = documents(spark, sf_dir).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.take_words(sizes).select("doc_id", "size", "source_size", "target", "taken", "source")


@corpus_job
def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; one fifth of the labels is held out of learning."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    labels = (read_table(spark, sf_dir, "labels").filter(fold_of("doc_id", 5) != 0).filter("toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    lexicon = toxicity.learn_lexicon(docs.join(labels, "doc_id"))
    return (docs.select("doc_id", F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                        toxicity.toxicity(F.col("text"), lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_centroids(docs: DataFrame) -> language_id.Centroids:
    """Language centroids learned from three quarters of the documents."""
    return language_id.learn_centroids(docs.filter(fold_of("doc_id", 4) != 2).select("doc_id", "text", "lang"))


@corpus_job
def identify_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; one quarter of the documents is held out of learning."""
    docs = documents(spark, sf_dir)
    judged = language_id.language(F.col("text"), document_centroids(docs))
    return (docs.select("doc_id", F.coalesce(fold_of("doc_id", 4) == 2, F.lit(False)).alias("held_out"), judged.alias("x"))
            .select("doc_id", "held_out", "x.lang_pred", "x.score", "x.rejected"))


@corpus_job
def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page as WARC and return the merged capture index of what was written.

    Page ids follow the crawl, so they give the order of captures in place of a time.
    """
    crawled = F.timestamp_seconds(F.coalesce("page_id", F.lit(0)))
    index = warc.archive_and_index(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"), crawled)
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at", "archive", "position")


@corpus_job
def group_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id among its near copies."""
    groups = simhash.near_copy_groups(documents(spark, sf_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


@corpus_job
def remove_repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that stand earlier."""
    cut = suffix_dedup.without_repeats(documents(spark, sf_dir).select("doc_id", "text"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256")


# Hosts and paths that are decided by hand: (verdict, host, beginning of the path).
HOST_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


@corpus_job
def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page's url, by the given rules or by what is mined from them."""
    return url_filter.judge_urls(read_table(spark, sf_dir, "pages").select("page_id", "url"), HOST_RULES)


@corpus_job
def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)


@corpus_job
def prove_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash tree over all documents, and a trial of its proofs on documents changed on purpose.

    A seventh of the documents gets one character more in ``n_chars`` after the tree is
    built; their proofs must not lead to the root any more.
    """
    def leaf(n_chars: Column) -> Column:
        return merkle.row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.coalesce(fold_of("doc_id", 7) == 0, F.lit(False))
    rows = documents(spark, sf_dir).select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                                           F.when(changed, leaf(F.col("n_chars") + 1)).alias("changed_leaf"))
    found = merkle.manifest(rows, group="lang", order="doc_id")
    folded = merkle.folded_root(F.coalesce("changed_leaf", "leaf"), F.col("siblings"), F.col("sides"))
    return (found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("siblings")).alias("proof_sha256"),
                         folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


@corpus_job
def audit_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and each source's own terms."""
    return divergence.source_divergence(documents(spark, sf_dir).select("lang", "source", "text"))


@corpus_job
def drop_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without lines that an earlier document has."""
    kept = line_dedup.without_shared_lines(documents(spark, sf_dir).select("doc_id", "text"))
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept_text", 256).alias("kept_sha256"))
