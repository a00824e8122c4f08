"""Removal of long passages that a corpus repeats, by a depth-limited radix sort of suffixes.

A suffix is looked at only through a fixed number of bytes, its window. Windows that
are equal so far are told apart by one more digit in each pass, most significant digit
first, and a window that is alone in its group leaves. What is left in one group after
the last pass is a passage that stands in several places; all places but the earliest
are removed.

The digits are chosen so that few rows are shuffled. Each window holds one anchor, its
24-byte sequence with the smallest hash, so equal windows have equal anchors, and some
forty neighbouring windows share theirs. They stay one row in the first two passes:

1. first digit: the anchor. Anchors that stand in one place only leave.
2. second digit: all bytes of the windows that share the anchor. Where these agree with
   an earlier place, all of these windows are repeated.
3. third digit, for the first place of each kind from the second pass: the anchor with
   half of the window's other bytes, on the left or on the right. Equal windows agree on
   one of these, so short common phrases leave here.
4. last digit: each window of what is left by its own bytes. These are the edges of
   passages.

Null text is empty. Texts shorter than a window are kept whole. Rows that repeat an id
and its text are judged as one document and don't remove each other. Different texts
under one id, or under none, are documents of their own. A null id comes first. Extra columns have no influence. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.llm.common import written

ANCHOR = 24              # bytes of an anchor
SLICE = 1 << 20          # windows looked at together, to bound memory
POSITION_BITS = 24       # a position in a slice, below the hash, makes the leftmost of equals smallest
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                              0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def _sequence_hashes(code: np.ndarray) -> np.ndarray:
    """A hash of the 24 bytes from each position on, from hashes of 1, 2, 4, 8 and 16 bytes."""
    h = (code.astype(np.uint64) + np.uint64(1)) * MIX[0]
    eight = h
    for k, width in enumerate((1, 2, 4, 8)):
        h = h[:-width] * MIX[k + 1] + h[width:]
        h ^= h >> np.uint64(29)
        eight = h if width == 4 else eight
    h = h[:len(code) - ANCHOR + 1] * MIX[5] + eight[16:16 + len(code) - ANCHOR + 1]
    h ^= h >> np.uint64(32)
    return h * MIX[0]


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` neighbouring values from each position on."""
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def shared_anchors(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: the anchor's hash, the hash of all bytes of the
    run, the first window's start, the number of windows, and the anchor's place in the run."""
    parts = []
    for begin in range(0, len(text) - length + 1, SLICE):
        code = np.frombuffer(text, np.uint8, min(SLICE + length - 1, len(text) - begin), begin)
        h = _sequence_hashes(code)
        low = np.uint64((1 << POSITION_BITS) - 1)
        marked = (h & ~low) | np.arange(len(h), dtype=np.uint64)
        at = (_window_minimum(marked, length - ANCHOR + 1) & low).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        n = np.diff(first, append=len(at))
        digest, start = xxhash.xxh3_64_intdigest, begin + first
        own = np.array([digest(text[a:b]) for a, b in zip(start.tolist(), (start + n + length - 1).tolist())], np.uint64)
        parts.append((h[at[first]].view(np.int64), own.view(np.int64), start, n, at[first] - first))
    if not parts:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """One row per run of windows: the hashes of its anchor and of all its bytes, and its
    place: first window's start << 32 | windows << 16 | anchor's offset << 1 | marked.
    Marked are runs that the same text had before; they need no comparison and are
    spread by their start."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k, text in enumerate(batch.column("text").to_pylist()):
                anchor, own, start, n, offset = shared_anchors((text or "").encode("utf-8", "replace"), length)
                if len(anchor):
                    again = np.ones(len(own), bool)
                    again[np.unique(own, return_index=True)[1]] = False
                    found.append((np.full(len(own), k), np.where(again, own ^ (start * 0x9E3779B1), anchor), own,
                                  start << 32 | n << 16 | offset << 1 | again))
            if found:
                row, anchor, own, place = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(anchor),
                                                  pa.array(own), pa.array(place)], ["doc_id", "anchor", "own", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, anchor long, own long, place long")


def _edge_runs(docs: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """The given runs with their bytes, and hashes of the anchor with half a window's other
    bytes before it and behind it, null where no window of the run reaches so far."""
    half = (length - ANCHOR + 1) // 2

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            found = []
            texts, places = batch.column("text").to_pylist(), batch.column("places").to_pylist()
            for k, (text, own) in enumerate(zip(texts, places)):
                code = text.encode("utf-8", "replace")
                for place in own:
                    start, n, offset = place >> 32, place >> 16 & 0xFFFF, place >> 1 & 0x7FFF
                    run = code[start:start + n + length - 1]
                    sides = [digest(run[a:b]) - (1 << 63) if a >= 0 and b <= len(run) else None
                             for a, b in ((offset - half, offset + ANCHOR), (offset, offset + ANCHOR + half))]
                    found.append((k, start, offset, run, *sides))
            if found:
                k, start, offset, run, left, right = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(k)), pa.array(start, pa.int32()), pa.array(offset, pa.int32()),
                     pa.array(run, pa.binary()), pa.array(left, pa.int64()), pa.array(right, pa.int64())],
                    ["doc_id", "start", "offset", "run", "left", "right"])

    per_document = edges.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("place").alias("places"))
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .join(per_document, F.col("doc_id").eqNullSafe(F.col("of"))).select("doc_id", "text", "places")
            .mapInArrow(rows, "doc_id long, start int, offset int, run binary, left long, right long"))


def _windows(runs: DataFrame, length: int) -> DataFrame:
    """One row per window of the given runs that can be repeated: 96 bits of a digest of
    its bytes in ``high`` and the lower half of ``low``, whose upper half is the window's
    start. Few full columns take the least space in a shuffle. Windows that reach far to
    the left of the anchor need a run that is shared on the left, the others one that is
    shared on the right."""
    half = (length - ANCHOR + 1) // 2

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            codes = batch.column("run").to_pylist()
            n = np.array([len(c) - length + 1 for c in codes])
            turn = np.clip(batch.column("offset").to_numpy() - half + 1, 0, n)
            first = np.where(batch.column("on_left").to_numpy(zero_copy_only=False), 0, turn)
            n = np.where(batch.column("on_right").to_numpy(zero_copy_only=False), n, turn) - first
            row = np.repeat(np.arange(len(n)), n)
            within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n - first, n)
            both = np.frombuffer(b"".join([digest(codes[r][k:k + length]) for r, k in zip(row.tolist(), within.tolist())]),
                                 np.int64).reshape(-1, 2)
            start = batch.column("start").to_numpy()[row] + within
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start << 32 | both[:, 1] & 0xFFFFFFFF),
                 pa.array(both[:, 0].copy())], ["doc_id", "low", "high"])

    return runs.select("doc_id", "start", "offset", "run", "on_left", "on_right").mapInArrow(
        rows, "doc_id long, low long, high long")


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Repeated passages of (doc_id, text) as (doc_id, spans): per document an array of
    start << 32 | end, in bytes, in no order and possibly overlapping."""
    def not_first(window, *by_place: str) -> Column:
        return ~F.struct(*by_place).eqNullSafe(F.first(F.struct(*by_place)).over(window.orderBy(*by_place)))

    def shared(side: str) -> Column:
        spread = F.when(F.col(side).isNull(), F.xxhash64("doc_id", "start"))   # nulls aren't one group
        return F.col(side).isNotNull() & (F.count("*").over(Window.partitionBy(side, spread)) > 1)

    same_anchor = Window.partitionBy("anchor").orderBy("own", "doc_id", "place") \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    judged = written(
        _anchor_rows(docs, length)
        .withColumn("kinds", F.first("own").over(same_anchor) != F.last("own").over(same_anchor))
        .withColumn("repeated", (F.col("place").bitwiseAND(F.lit(1)) == 1)
                    | not_first(Window.partitionBy("anchor", "own"), "doc_id", "place"))
        .filter("repeated or kinds").select("doc_id", "place", "repeated"), "repeated_anchors")
    # Saved between the passes, so that the shuffle files of one are gone before the next.
    runs = written(_edge_runs(docs, judged.filter("not repeated"), length)
                   .withColumn("on_left", shared("left")).withColumn("on_right", shared("right"))
                   .filter("on_left or on_right"), "repeated_edges")
    edges = (_windows(runs, length).repartition("high")   # unpacked behind the shuffle
             .select("doc_id", "high", F.col("low").bitwiseAND(F.lit(0xFFFFFFFF)).alias("low"),
                     F.shiftright("low", 32).alias("start"))
             .withColumn("repeated", not_first(Window.partitionBy("high", "low"), "doc_id", "start"))
             .filter("repeated").select("doc_id", "start", F.lit(1).alias("n")))
    start, n = F.shiftright("place", 32), F.shiftright("place", 16).bitwiseAND(F.lit(0xFFFF))
    spans = judged.filter("repeated").select("doc_id", start.alias("start"), n.alias("n")).union(edges)
    packed = F.shiftleft("start", 32) + F.col("start") + F.col("n") + (length - 1)
    return written(spans.groupBy("doc_id").agg(F.collect_set(packed).alias("spans")), "repeated_spans")


def cut(text: str | None, spans: np.ndarray | None) -> tuple[bytes, int, int]:
    """What is left of a text's bytes, the bytes removed, and the removed runs."""
    code = (text or "").encode("utf-8", "replace")
    if spans is None or not len(spans):
        return code, 0, 0
    spans = np.sort(np.asarray(spans, np.int64))
    kept, at, removed, runs = [], 0, 0, 0
    for start, end in zip((spans >> 32).tolist(), (spans & 0xFFFFFFFF).tolist()):
        if start > at or not runs:
            kept.append(code[at:start])
            runs += 1
            at = start
        if end > at:
            removed += end - at
            at = end
    return b"".join([*kept, code[at:]]), removed, runs


def _one_number_per_text(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_number`` that keeps the order of the ids and differs
    between texts: the id itself, or a new number if an id stands for several texts."""
    keys = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    several = keys.groupBy("_id").agg(F.min("_hash").alias("least"), F.max("_hash").alias("most")).filter("least < most")
    if several.isEmpty():
        return docs.withColumn("_number", F.col("doc_id"))
    numbers = written(keys.distinct().repartitionByRange("_id", "_hash").sortWithinPartitions("_id", "_hash")
                      .withColumn("_number", F.monotonically_increasing_id()), "text_numbers")
    same = docs["doc_id"].eqNullSafe(numbers["_id"]) & (F.xxhash64(docs["text"]) == numbers["_hash"])
    return docs.join(numbers, same).drop("_id", "_hash")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with a column ``cut``: kept_text, n_bytes, n_removed, n_spans and
    kept_sha256. Where a cut goes through a character, kept_text drops its rest;
    the other values count bytes."""
    @F.pandas_udf("kept_text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def result(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, s in zip(text, spans):
            kept, removed, runs = cut(t, s)
            rows.append((kept.decode("utf-8", "ignore"), len(kept) + removed, removed, runs, sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["kept_text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = _one_number_per_text(docs)
    found = repeated_spans(rows.select(F.col("_number").alias("doc_id"), "text"), length) \
        .select(F.col("doc_id").alias("_of"), F.col("spans").alias("_spans"))
    return (rows.join(found, F.col("_number").eqNullSafe(F.col("_of")), "left")
            .withColumn("cut", result("text", "_spans")).drop("_of", "_spans", "_number"))
