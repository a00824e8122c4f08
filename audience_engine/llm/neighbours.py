"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are projected on random Gaussian directions and cut into buckets of fixed
width, in several tables. A query visits buckets in the order of how likely they hold
its neighbours, which falls with the distance from its projection to the bucket, until
the visited buckets hold a set share of all vectors. That share is measured: the
smallest one that finds enough true neighbours within a sample. Candidates of all
tables are merged and ranked by their exact inner product in double precision.

Equal vectors are indexed once with their smallest ids, which is all that a result can
show of them, so copies don't make a bucket large. Buckets are packed into shards of
bounded size, and large ones are split; queries come to a shard in blocks, each query
once. A task holds one shard and one block.

Vectors that are null, zero, or hold null or non-finite numbers take no part, nor do
those whose length is not the most common one. Repeated rows count once. Equal scores
go to the smaller id. With fewer vectors than asked for, all are returned; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.llm.common import bounded_sample, cut_lineage

LEVELS = 4               # cells per direction; the outer ones are open
SHARES = (0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


@dataclass
class Hashing:
    """Directions (dimension, tables, projections), shifts, and bucket width."""

    directions: np.ndarray
    shifts: np.ndarray
    width: float

    @property
    def buckets(self) -> int:
        return LEVELS ** self.directions.shape[2]

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Projections in units of the width, from 0 to LEVELS where most vectors lie."""
        return np.einsum("nd,dtp->ntp", vectors, self.directions) / self.width + self.shifts

    def bucket(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket number of each vector in each table."""
        cells = np.clip(np.floor(self.places(vectors)), 0, LEVELS - 1).astype(np.int64)
        return cells @ (LEVELS ** np.arange(cells.shape[2]))

    def visited(self, queries: np.ndarray, counts: np.ndarray, share: float) -> np.ndarray:
        """Which buckets (query, table, bucket) each query visits: nearest first, until
        they hold ``share`` of a table's vectors."""
        cells = np.arange(self.buckets)[:, None] // LEVELS ** np.arange(self.directions.shape[2]) % LEVELS
        low = np.where(cells == 0, -np.inf, cells)
        high = np.where(cells == LEVELS - 1, np.inf, cells + 1)
        result = np.zeros((len(queries), *counts.shape), bool)
        for t, own in enumerate(counts):
            full = np.flatnonzero(own)
            at = self.places(queries)[:, t, None, :]
            away = np.maximum(np.maximum(low[full] - at, at - high[full]), 0)
            order = np.argsort((away ** 2).sum(axis=2), axis=1, kind="stable")
            before = np.cumsum(own[full][order], axis=1) - own[full][order]
            rows = np.arange(len(queries))[:, None]
            result[rows, t, full[order]] = before < share * own.sum()
        return result


def fit(sample: np.ndarray, neighbours: int, tables: int = 3, projections: int = 5,
        least_recall: float = 0.97, seed: int = 7) -> tuple[Hashing, float]:
    """Hash functions whose cells suit the sample's spread, and the share of vectors to
    visit so that sample queries find ``least_recall`` of their true neighbours."""
    random = np.random.default_rng(seed)
    directions = random.normal(size=(sample.shape[1], tables, projections))
    spread = np.einsum("nd,dtp->ntp", sample, directions)
    width = float(1.25 * spread.std()) or 1.0
    shifts = LEVELS / 2 - spread.mean(axis=0) / width + random.uniform(-0.5, 0.5, (tables, projections))
    hashing = Hashing(directions, shifts, width)
    queries = sample[:: max(1, len(sample) // 200)]
    own = hashing.bucket(sample)
    counts = np.stack([np.bincount(own[:, t], minlength=hashing.buckets) for t in range(tables)])
    nearest = np.argsort(-(queries @ sample.T), axis=1, kind="stable")[:, :neighbours]
    # With so few vectors that all are neighbours, every bucket is visited.
    for share in SHARES if len(sample) > neighbours + 1 else SHARES[-1:]:
        visited = hashing.visited(queries, counts, share)
        found = np.zeros(nearest.shape, bool)
        for t in range(tables):
            found |= visited[np.arange(len(queries))[:, None], t, own[nearest, t]]
        if found.mean() >= least_recall:
            break
    return hashing, share


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct rows (vec_id, embedding as doubles, key) of the vectors that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .filter(F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))
            .withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0.0))))   # -0.0 is 0.0
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (rows.filter(F.size("embedding") == (sizes["n"] if sizes else 0))
            .withColumn("key", F.struct(F.xxhash64("embedding").alias("a"), F.hash("embedding").alias("b")))
            .dropDuplicates(["vec_id", "key"]))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.tolist()).astype(float)


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = 20, sample_size: int = 4000,
            shard_size: int = 20_000, block_size: int = 4000) -> DataFrame:
    """(query_id, rank, vec_id, score) of the vectors with the largest inner product with
    each row of (vec_id, embedding) for which ``is_query`` holds, itself excepted.

    The index is fitted on about ``sample_size`` distinct vectors and holds all of them.
    """
    rows = cut_lineage(usable(vectors))
    smallest_ids = (rows.withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("vec_id")))
                    .filter(F.col("place") <= neighbours + 1))
    distinct = cut_lineage(smallest_ids.groupBy("key").agg(
        F.min("vec_id").alias("id"), F.first("embedding").alias("embedding"), F.collect_list("vec_id").alias("ids")))
    sample = bounded_sample(distinct, "id", sample_size).orderBy("id").select("embedding").toPandas()
    if not len(sample):
        return distinct.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"),
                               F.lit(0.0).alias("score"))
    hashing, share = fit(_matrix(sample["embedding"]), neighbours)
    tables = hashing.directions.shape[1]

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bucket = hashing.bucket(_matrix(batch["embedding"])) + np.arange(tables) * hashing.buckets
            yield pd.concat([batch.assign(bucket=bucket[:, t]) for t in range(tables)])

    indexed = distinct.select("id", "embedding").mapInPandas(places, "id long, embedding array<double>, bucket int")
    # At most tables * LEVELS ** projections rows, whatever the number of vectors.
    filled = {r["bucket"]: r["count"] for r in indexed.groupBy("bucket").count().collect()}
    counts = np.zeros(tables * hashing.buckets)
    counts[[*filled]] = [*filled.values()]
    # Buckets in a row share a shard until it is full; a larger bucket gets several shards.
    parts = np.maximum(1, np.ceil(counts / shard_size)).astype(int)
    large = parts > 1
    first_shard = (np.cumsum(np.where(large, 0, counts)) // shard_size).astype(int)
    first_shard[large] = first_shard.max() + 1 + np.cumsum(parts[large]) - parts[large]
    layout = counts.reshape(tables, -1)

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            b = batch["bucket"].to_numpy()
            yield batch.assign(shard=first_shard[b] + batch["id"].to_numpy() % parts[b])

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                some = batch.iloc[start:start + 200]
                visited = hashing.visited(_matrix(some["embedding"]), layout, share).reshape(len(some), -1)
                for k, own in enumerate(visited):
                    own = np.flatnonzero(own)
                    every = np.concatenate([first_shard[own] + j for j in range(parts.max())])
                    kept = np.concatenate([parts[own] > j for j in range(parts.max())])
                    at, buckets = every[kept], np.tile(own, parts.max())[kept]
                    used = np.unique(at)
                    yield pd.DataFrame({"id": some["id"].iloc[k], "embedding": [some["embedding"].iloc[k]] * len(used),
                                        "block": some["block"].iloc[k], "shard": used,
                                        "buckets": [buckets[at == s].tolist() for s in used]})

    blocks = F.lit(max(1, -(-rows.filter(is_query).count() // block_size)))
    asked = rows.filter(is_query).select("vec_id", "key")
    queries = (distinct.join(asked.select("key").distinct(), "key", "left_semi").select("id", "embedding")
               .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
               .mapInPandas(visits, "id long, embedding array<double>, block int, shard int, buckets array<int>"))
    queries = cut_lineage(queries)
    visitors_of = queries.select(F.col("shard").alias("visited"), F.col("block").alias("by")).distinct()
    sharded = (indexed.mapInPandas(shards, "id long, embedding array<double>, bucket int, shard int")
               .join(visitors_of, F.col("shard") == F.col("visited"))
               .select("id", "embedding", "bucket", "shard", F.col("by").alias("block")))

    def search(some: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found: list[pd.DataFrame] = []
        if len(some) and len(held):
            wanted = _matrix(some["embedding"])
            visitors: dict[int, list[int]] = {}
            for k, buckets in enumerate(some["buckets"]):
                for b in buckets:
                    visitors.setdefault(int(b), []).append(k)
            for b, members in held.groupby("bucket"):
                who = np.array(visitors.get(int(b), []), int)
                if len(who):
                    members = members.sort_values("id")
                    vectors, ids = _matrix(members["embedding"]), members["id"].to_numpy()
                    scores = wanted[who] @ vectors.T
                    best = np.argsort(-scores, axis=1, kind="stable")[:, :neighbours + 1]
                    exact = np.einsum("qd,qkd->qk", wanted[who], vectors[best])
                    found.append(pd.DataFrame({"query": np.repeat(some["id"].to_numpy()[who], best.shape[1]),
                                               "near": ids[best].ravel(), "score": exact.ravel()}))
        if not found:
            return pd.DataFrame({"query": pd.Series(dtype="int64"), "near": pd.Series(dtype="int64"),
                                 "score": pd.Series(dtype=float)})
        best = pd.concat(found).drop_duplicates(["query", "near"]).sort_values(["query", "score", "near"],
                                                                               ascending=[True, False, True])
        return best.groupby("query").head(neighbours + 1)

    candidates = (queries.groupBy("shard", "block").cogroup(sharded.groupBy("shard", "block"))
                  .applyInPandas(search, "query long, near long, score double")
                  .groupBy("query", "near").agg(F.max("score").alias("score")))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "near")
    best = (candidates.withColumn("place", F.row_number().over(by_score)).filter(F.col("place") <= neighbours + 1)
            .join(distinct.select(F.col("id").alias("near"), "ids"), "near"))
    answers = asked.join(distinct.select("key", F.col("id").alias("query")), "key").select("vec_id", "query")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (answers.withColumnRenamed("vec_id", "query_id").join(best, "query")
            .select("query_id", F.explode("ids").alias("vec_id"), "score").filter("vec_id != query_id")
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
