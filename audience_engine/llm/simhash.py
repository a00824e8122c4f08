"""Near copies of documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; a bit is set if more than half of the hashes of the text's
word shingles have it. Texts that differ little differ in few bits. Equal
fingerprints are joined first, so copies cost one row. Fingerprints within a few bits
agree on at least two of five blocks of bits, so they meet in the shard of one pair of
blocks. Each shard is searched with a BK-tree, whose children hang at their Hamming
distance to the parent, so that a search follows only edges within the radius. Large
shards are cut into parts of bounded size, and each pair of parts is searched on its
own. Shards give links that keep near fingerprints connected, not all their pairs,
and components of these links are the groups.

Null, empty and white-space texts have fingerprint zero and are near copies of each
other, like any equal fingerprints. Texts shorter than a shingle count as one
shingle. A null id takes part; extra columns have no influence. An empty table gives
an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.common import cut_lineage
from audience_engine.llm.components import smallest_reachable

SEED = 42
UPPER_TO_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
HASHES_AT_ONCE = 1 << 16
# Five blocks of bits as (first bit, bits). Three changed bits leave two blocks untouched.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
MOST_BITS = len(BLOCKS) - 2
PART = 4096  # fingerprints of a shard that are searched together


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a whole text, A-Z lower-cased."""
    code = (text or "").encode("utf-8", "replace").translate(UPPER_TO_LOWER)
    words = WORD.findall(code)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for k in range(0, len(stops), HASHES_AT_ONCE):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[k:k + HASHES_AT_ONCE], stops[k:k + HASHES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(stops)).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprints of a text column, as signed 64-bit numbers."""
    @F.pandas_udf("long")
    def computed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).astype(np.int64))

    return computed(text)


class BKTree:
    """Numbers in a tree in which each child hangs at its Hamming distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, number: int) -> None:
        if self.root is None:
            self.root = (number, {})
            return
        node = self.root
        while True:
            distance = (node[0] ^ number).bit_count()
            if distance not in node[1]:
                node[1][distance] = (number, {})
                return
            node = node[1][distance]

    def within(self, number: int, radius: int) -> Iterator[int]:
        """The tree's numbers at most ``radius`` bits away."""
        waiting = [self.root] if self.root else []
        while waiting:
            value, children = waiting.pop()
            distance = (value ^ number).bit_count()
            if distance <= radius:
                yield value
            waiting += [child for at, child in children.items() if abs(at - distance) <= radius]


def connecting_links(numbers: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links within ``radius`` bits that connect all numbers which such links connect:
    each number is searched in the tree of those before it, and a link is kept if it
    joins two groups."""
    tree, leader = BKTree(), {}

    def lead(x: int) -> int:
        while leader[x] != x:
            leader[x] = x = leader[leader[x]]
        return x

    for number in numbers:
        leader[number] = number
        for near in tree.within(number, radius):
            a, b = lead(near), lead(number)
            if a != b:
                leader[a] = b
                yield number, near
        tree.add(number)


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (fp) within ``radius`` bits."""
    if radius > MOST_BITS:
        raise ValueError(f"blocks allow at most {MOST_BITS} bits")

    def block(k: int) -> Column:
        first, bits = BLOCKS[k]
        return F.shiftrightunsigned("fp", first).bitwiseAND(F.lit((1 << bits) - 1))

    keys = [F.struct(F.lit(n).alias("pair"), (F.shiftleft(block(i), 13) + block(j)).alias("value"))
            for n, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))]
    shards = distinct.select("fp", F.explode(F.array(*keys)).alias("shard"))
    sizes = shards.groupBy(F.col("shard").alias("of")).agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    # Each fingerprint goes to every pair of parts that holds its own part.
    dealt = (shards.join(sizes, F.col("shard") == F.col("of")).withColumn("parts", parts)
             .withColumn("own", own).withColumn("other", other)
             .select("fp", F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("place")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, numbers = None, []
        for batch in batches:
            links: list[tuple[int, int]] = []
            for at, fp in zip(batch["place"].tolist(), batch["fp"].tolist()):
                if at != place:
                    links += connecting_links(numbers, radius) if len(numbers) > 1 else ()
                    place, numbers = at, []
                numbers.append(fp & 0xFFFFFFFFFFFFFFFF)
            yield linked(links)
        yield linked([*connecting_links(numbers, radius)])

    def linked(links: list[tuple[int, int]]) -> pd.DataFrame:
        ends = np.array(links, np.uint64).reshape(-1, 2).astype(np.int64)
        return pd.DataFrame({"a": ends[:, 0], "b": ends[:, 1]})

    return (dealt.repartition("place").sortWithinPartitions("place", "fp")
            .mapInPandas(search, "a long, b long").distinct())


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and group of every document of (doc_id, text).

    Returns doc_id, fp and component_id: the smallest doc_id that can be reached over
    fingerprints which differ in at most ``radius`` bits.
    """
    found = cut_lineage(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fp")))
    first = cut_lineage(found.groupBy("fp").agg(F.min("doc_id").alias("first")))
    groups = smallest_reachable(near_links(first.select("fp"), radius))
    named = first.join(groups, F.col("fp") == F.col("node"), "left") \
        .withColumn("component", F.coalesce("component", "fp"))
    least = named.groupBy(F.col("component").alias("group")).agg(F.min("first").alias("component_id"))
    by_fingerprint = named.join(least, F.col("component") == F.col("group")) \
        .select(F.col("fp").alias("of"), "component_id")
    return found.join(by_fingerprint, F.col("fp") == F.col("of")).select("doc_id", "fp", "component_id")
