"""Audit of how far the sources of each language differ in the words they use.

Each source of a language has a share for each common term of the language, smoothed and
counted in billionths. Two sources differ by the sum of their shares' differences over all
terms. A source's own terms are those that it uses more than its language does.

A share depends only on how often the source has the term, its level. So two sources'
difference follows from one joint table: for each pair of levels, how many terms have the
first in one source and the second in the other. All joint tables come from one matrix with
a row for each term and an indicator column for each source and level, multiplied by its
transpose. The product is taken in blocks of terms and of sources, and each block's joint
tables are priced at once, so that only one number for each pair of sources leaves it.
Everything is counted in integers.

Defined cases: null text, language or source are read as empty. A source without any term
takes part with its smoothed shares. A language without common terms has differences of
zero and no terms. An empty table gives an empty result. Repeated rows count each. Other
columns have no influence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.session import written

UNITS = 1_000_000_000     # shares are counted in billionths
SMOOTHING = 5             # added to each term's count
TERMS_IN_ROW = 1024       # terms that one row brings to a task
TERMS_IN_BLOCK = 16       # terms multiplied at once; few of them have few levels
SOURCES_IN_BLOCK = 64     # sources multiplied at once
TERMS_IN_MEMORY = 500_000  # distinct counts that a task holds before it passes them on
SLICE = 1 << 20           # bytes of a text looked at together

# Terms are runs of letters A-Z, a-z and of all characters beyond ASCII; in UTF-8 these have
# bytes of 128 and more. All other bytes become spaces, and capitals A-Z become small.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, a slice at a time."""
    code, begin = text.translate(TERM_BYTES), 0
    while begin < len(code):
        end = code.find(b" ", begin + SLICE)
        end = end if end >= 0 else len(code)
        yield code[begin:end].split()
        begin = end


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, occurrences, documents) over all texts, and a row with a null term
    for each language and source."""
    def table(lang: str, source: str, occurrences: Counter, documents: Counter) -> pa.RecordBatch:
        terms = list(occurrences)
        return pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(terms) + 1), pa.repeat(source, len(terms) + 1),
             pa.array([None, *terms], pa.binary()).cast(pa.string()), pa.array([0, *occurrences.values()], pa.int64()),
             pa.array([0, *[documents[t] for t in terms]], pa.int64())],
            ["lang", "source", "term", "occurrences", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict = {}
        held = 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                occurrences, documents = groups.setdefault((lang, source), (Counter(), Counter()))
                before, seen = len(occurrences), set()
                for terms in terms_of(text.as_py()):
                    occurrences.update(terms)
                    seen.update(terms)
                documents.update(seen)
                held += len(occurrences) - before
                if held > TERMS_IN_MEMORY:
                    yield from (table(*group, *counts) for group, counts in groups.items())
                    groups, held = {}, 0
        yield from (table(*group, *counts) for group, counts in groups.items())

    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    return (docs.select(filled("lang"), filled("source"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
            .mapInArrow(count, "lang string, source string, term string, occurrences long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")))


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed shares in billionths, rounded down and never zero, of the given counts."""
    return np.array([1 + UNITS * (int(c) + SMOOTHING) // (total + SMOOTHING * terms) for c in counts], np.int64)


def _one_hot(counts: np.ndarray, totals: list[int], terms: int) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Indicator columns for each source and level: where each source's columns start, the
    share that each column stands for, and the matrix."""
    starts, level_shares, columns = [], [], []
    for own, total in zip(counts.T, totals):
        levels, level = np.unique(own, return_inverse=True)
        starts.append(sum(map(len, level_shares)))
        columns.append(starts[-1] + level)
        level_shares.append(shares(levels, total, terms))
    matrix = np.zeros((len(counts), sum(map(len, level_shares))))
    matrix[np.arange(len(counts)), np.stack(columns)] = 1
    return starts, np.concatenate(level_shares), matrix


def pair_prices(counts: np.ndarray, totals: list[int], terms: int) -> np.ndarray:
    """For each pair of sources, the sum of their shares' differences over the given terms.

    ``counts`` has a row for each term and a column for each source.
    """
    n = len(totals)
    prices = np.zeros((n, n), np.int64)
    for first in range(0, len(counts), TERMS_IN_BLOCK):
        some = counts[first:first + TERMS_IN_BLOCK]
        blocks = [(g, *_one_hot(some[:, g:g + SOURCES_IN_BLOCK], totals[g:g + SOURCES_IN_BLOCK], terms))
                  for g in range(0, n, SOURCES_IN_BLOCK)]
        for k, (row, row_starts, row_share, row_hot) in enumerate(blocks):
            for column, starts, share, one_hot in blocks[k:]:
                joint = (row_hot.T @ one_hot).astype(np.int64)        # whole numbers, at most the terms of the block
                gaps = joint * np.abs(row_share[:, None] - share[None, :])
                part = np.add.reduceat(np.add.reduceat(gaps, row_starts, axis=0), starts, axis=1)
                prices[row:row + len(row_starts), column:column + len(starts)] += part
                if column != row:
                    prices[column:column + len(starts), row:row + len(row_starts)] += part.T
    return prices


def _pair_differences(terms: DataFrame, langs: DataFrame) -> DataFrame:
    """(lang, source, item, value): the difference of each source from each other of its language."""
    n_blocks = F.greatest(F.ceil(F.col("terms") / TERMS_IN_ROW), F.lit(1)).cast("long")
    filled = (terms.join(langs.select("lang", n_blocks.alias("blocks")), "lang")
              .groupBy("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"))
              .agg(F.collect_list("counts").alias("rows")))
    blocks = (langs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
              .join(filled, ["lang", "block"], "left").select("lang", "sources", "terms", "rows"))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names = [s["source"] for s in row["sources"]]
                place = {name: g for g, name in enumerate(names)}
                counts = np.zeros((len(row["rows"] or ()), len(names)), np.int64)
                for t, term in enumerate(row["rows"] or ()):
                    for c in term:
                        counts[t, place[c["source"]]] = c["n"]
                prices = pair_prices(counts, [s["total"] for s in row["sources"]], row["terms"])
                a, b = np.nonzero(~np.eye(len(names), dtype=bool))
                of = pa.array(names, pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([row["lang"]] * len(a), pa.string()), of.take(pa.array(a)),
                                                  of.take(pa.array(b)), pa.array(prices[a, b])],
                                                 ["lang", "source", "item", "value"])

    return (blocks.mapInArrow(price, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def _share(count: str, total: str) -> Column:
    """The share that ``shares`` gives, as a column; decimals hold the product in full."""
    return F.expr(f"1 + cast({UNITS} as decimal(10, 0)) * cast({count} + {SMOOTHING} as decimal(20, 0))"
                  f" div cast({total} + {SMOOTHING} * terms as decimal(20, 0))")


def source_divergence(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): for each source of each language its difference
    from each other source (part ``pair``), largest first, and the terms it has more than its
    language does (part ``term``), the ``top_terms`` with the largest difference.

    Terms count if at least ``min_documents`` documents of the language have them.
    """
    counts = written(term_counts(docs), "term_counts")
    terms = written(counts.filter("term is not null").groupBy("lang", "term")
                    .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("in_lang"),
                         F.collect_list(F.struct("source", F.col("occurrences").alias("n"))).alias("counts"))
                    .filter(F.col("documents") >= min_documents).select("lang", "term", "in_lang", "counts"), "common_terms")
    used = terms.select("lang", "term", "in_lang", F.inline("counts"))
    totals = (counts.filter("term is null").select("lang", "source")
              .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .withColumn("total", F.coalesce("total", F.lit(0))))
    langs = written(totals.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"),
                                               F.sum("total").alias("lang_total"))
                    .join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
                    .withColumn("terms", F.coalesce("terms", F.lit(0))), "languages")
    of_source = langs.select("lang", "terms", "lang_total", F.inline("sources"))
    own = (used.join(of_source, ["lang", "source"])
           .withColumn("value", _share("n", "total") - _share("in_lang", "lang_total")).filter("value > 0"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long"),
                           F.row_number().over(order).alias("rank"))

    return ranked(_pair_differences(terms, langs), "pair").unionByName(
        ranked(own.withColumnRenamed("term", "item"), "term").filter(F.col("rank") <= top_terms))
