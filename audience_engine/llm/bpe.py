"""Byte-pair encoding and decoding with a given vocabulary.

The vocabulary file describes a tokenizer that lower-cases text, splits it into
letter runs, single digits and symbol runs, and marks the end of each word. A
short word is encoded on a contiguous rank array: its parts and, beside them, the
merge rank of each neighbouring pair. The smallest rank is looked for, its
boundary is deleted, and the ranks next to it are refreshed, until no pair has a
rank. All new words of a batch go through these steps together, one array row
each. Words repeat, so each task remembers the codes of the chunks of text it has
seen, up to a fixed number.

Null text is encoded like empty text: no tokens. Rows are handled one by one, so
repeated rows and extra columns have no effect on each other's result.
"""

from __future__ import annotations

import functools
import gc
import heapq
import json
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with Unicode's White_Space property, by code point.
WHITE = "".join(map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                          0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
# Control characters on which str.split() splits too, though they are not white space.
SEPARATORS = re.compile("[\x1c-\x1f]")
# Contractions, letter runs, single digits, symbol runs.
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+")
# Array widths for short words. Longer words are merged one by one with a heap.
WIDTHS = (8, 16, 32)
NO_RANK = 1 << 60
# Tokens, their ids as text, and the decoded text of a piece of text.
Code = tuple[int, str, str]


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the others take the code
    points from 256 on, in order.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(rest)}


class BytePairCoder:
    """Encodes and decodes texts with the vocabulary of one tokenizer file.

    The vocabulary must hold every byte's symbol, with and without the word end.
    """

    def __init__(self, description: str, remembered: int = 150_000):
        spec = json.loads(description)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        self.numerals = {i: str(i) for i in self.tokens}
        # A pair of neighbouring ids is one number; its rank leads to the id of the merged part.
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        numbers = np.array([ids[a] << 32 | ids[b] for a, b in pairs])
        self.merged = np.array([ids[a + b] for a, b in pairs])
        self.rank_of = {pair: rank for rank, pair in enumerate(numbers.tolist())}
        self.order = np.argsort(numbers)
        self.numbers = numbers[self.order]
        symbols = byte_symbols()
        self.inner = np.array([ids[symbols[b]] for b in range(256)])
        self.last = np.array([ids[symbols[b] + (model["end_of_word_suffix"] or "")] for b in range(256)])
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.remembered = remembered
        self.special_codes: dict[str, Code] = {" " + t: (1, str(i), t) for t, i in self.special.items()}
        self.known = dict(self.special_codes)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of neighbouring parts; NO_RANK where they don't merge or one is missing (-1)."""
        pairs = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.minimum(np.searchsorted(self.numbers, pairs), len(self.numbers) - 1)
        return np.where(self.numbers[at] == pairs, self.order[at], NO_RANK)

    def merge_short(self, codes: list[bytes], width: int) -> list[list[int]]:
        """Token ids of words of at most ``width`` bytes, one array row for each."""
        sizes = np.array([len(c) for c in codes])
        column = np.arange(width)
        parts = np.full((len(codes), width + 1), -1)
        parts[:, :width][column < sizes[:, None]] = self.inner[np.frombuffer(b"".join(codes), np.uint8)]
        rows = np.arange(len(codes))
        parts[rows, sizes - 1] = self.last[[c[-1] for c in codes]]
        ranks = np.full((len(codes), width + 1), NO_RANK)
        ranks[:, :width] = self.ranks(parts[:, :-1], parts[:, 1:])
        done = parts.copy()
        while len(rows):
            k = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), k]
            going = best < NO_RANK
            done[rows[~going]] = parts[~going]
            rows, parts, ranks, k, best = rows[going], parts[going], ranks[going], k[going], best[going]
            at = np.arange(len(rows))
            parts[at, k] = self.merged[best]
            # Delete the boundary behind part k: everything beyond it moves one place left.
            parts = np.take_along_axis(parts, np.minimum(column_after(k + 1, width), width), axis=1)
            ranks = np.take_along_axis(ranks, np.minimum(column_after(k, width), width), axis=1)
            ranks[at, k] = self.ranks(parts[at, k], parts[at, k + 1])
            inside = k > 0
            before = k[inside] - 1
            ranks[at[inside], before] = self.ranks(parts[at[inside], before], parts[at[inside], before + 1])
        return [row[:n] for row, n in zip(done.tolist(), (done >= 0).sum(axis=1).tolist())]

    def merge_long(self, code: bytes) -> list[int]:
        """The same merges for one long word, with neighbours linked and ranks in a heap."""
        parts = [*self.inner[np.frombuffer(code[:-1], np.uint8)].tolist(), int(self.last[code[-1]])]
        n = len(parts)
        before, after = [*range(-1, n - 1)], [*range(1, n + 1)]
        heap: list[tuple[int, int, int]] = []

        def note(start: int, end: int) -> None:
            if start >= 0 and end < n:
                pair = parts[start] << 32 | parts[end]
                if pair in self.rank_of:
                    heapq.heappush(heap, (self.rank_of[pair], start, pair))

        for k in range(n - 1):
            note(k, k + 1)
        while heap:
            rank, k, pair = heapq.heappop(heap)
            gone = after[k]
            if parts[k] < 0 or gone >= n or parts[k] << 32 | parts[gone] != pair:
                continue
            parts[k], parts[gone] = int(self.merged[rank]), -1
            after[k] = after[gone]
            if after[k] < n:
                before[after[k]] = k
            note(before[k], k)
            note(k, after[k])
        return [p for p in parts if p >= 0]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids: their tokens, joined by spaces."""
        return " ".join([self.tokens[i] for i in ids])

    def encode_words(self, words: list[str]) -> dict[str, Code]:
        by_width: dict[int, list[tuple[str, bytes]]] = {width: [] for width in (*WIDTHS, 0)}
        for word in words:
            code = word.encode("utf-8", "replace")
            by_width[0 if len(code) > WIDTHS[-1] else WIDTHS[bisect_left(WIDTHS, len(code))]].append((word, code))
        found = {}
        for width, some in by_width.items():
            if not some:
                continue
            codes = [code for _, code in some]
            merged = self.merge_short(codes, width) if width else map(self.merge_long, codes)
            for (word, _), ids in zip(some, merged):
                found[word] = len(ids), " ".join([self.numerals[i] for i in ids]), self.decode(ids)
        return found

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks of text without white space that aren't known yet."""
        if len(self.known) > self.remembered:
            self.known = dict(self.special_codes)
        words_of = {c: [c] if c.isalpha() else PIECES.findall(c) for c in chunks.difference(self.known)}
        codes = self.encode_words([*{w for words in words_of.values() for w in words}])
        for chunk, words in words_of.items():
            if len(words) == 1:
                self.known[chunk] = codes[words[0]]
            else:
                n, ids, texts = zip(*map(codes.__getitem__, words))
                self.known[chunk] = sum(n), " ".join(ids), " ".join(texts)

    def chunks(self, text: str | None) -> list[str]:
        """A text's chunks between white space, normalised; special tokens, found in
        the raw text, are chunks of their own that start with a space."""
        found: list[str] = []
        for part in self.at_special.split(text or "") if self.at_special else [text or ""]:
            if part in self.special:
                found.append(" " + part)
            elif part:
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += re.findall(f"[^{WHITE}]+", plain) if SEPARATORS.search(plain) else plain.split()
        return found

    def codes(self, texts: list[str | None]) -> Iterator[Code]:
        """Number of tokens, ids as text and decoded text of each text.

        New words are encoded for many texts at once, but never for more than
        about a million characters and one text, so that memory stays bounded.
        """
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size > 1_000_000 or end == len(texts):
                yield from self._codes(texts[start:end])
                start, size = end, 0

    def _codes(self, texts: list[str | None]) -> Iterator[Code]:
        split = [self.chunks(text) for text in texts]
        self.learn({chunk for chunks in split for chunk in chunks if chunk[0] != " "})
        for chunks in split:
            if chunks:
                n, ids, back = zip(*map(self.known.__getitem__, chunks))
                yield sum(n), " ".join(ids), " ".join(back)
            else:
                yield 0, "", ""


def column_after(k: np.ndarray, width: int) -> np.ndarray:
    """Column indexes 0 to ``width`` for each row, skipping column ``k``."""
    column = np.arange(width + 1)
    return column + (column >= k[:, None])


@functools.lru_cache(maxsize=2)
def _coder(file_name: str) -> BytePairCoder:
    """One coder per Python worker, from the file that Spark sent to its node.

    The cycle collector leaves the vocabulary out. It stays on for the rest, because
    Spark uses a worker again for other jobs.
    """
    with open(SparkFiles.get(file_name), encoding="utf-8") as f:
        coder = BytePairCoder(f.read())
    gc.freeze()
    return coder


def _send(spark, vocabulary: str) -> str:
    spark.sparkContext.addFile(vocabulary)
    return vocabulary.rsplit("/", 1)[-1]


def token_ids(spark, text: Column, vocabulary: str) -> Column:
    """The token ids of a text column as an array; empty for null or empty text."""
    name = _send(spark, vocabulary)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _coder(name)
        for texts in batches:
            yield pd.Series([[int(i) for i in ids.split()] for _, ids, _ in coder.codes(texts.tolist())],
                            dtype=object)

    return ids(text)


def decoded_text(spark, ids: Column, vocabulary: str) -> Column:
    """The text that an array of token ids stands for; empty for null."""
    name = _send(spark, vocabulary)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _coder(name)
        for rows in batches:
            yield pd.Series(["" if x is None else coder.decode(list(x)) for x in rows], dtype=object)

    return text(ids)


def round_trip_digest(spark, text: Column, vocabulary: str) -> Column:
    """Struct of n_tokens, ids_sha256 and decoded_sha256 for a text column: what a
    corpus manifest keeps of each document to prove that its tokens are intact."""
    name = _send(spark, vocabulary)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = _coder(name)
        for texts in batches:
            yield pd.DataFrame([(n, sha256(ids.encode()).hexdigest(), sha256(back.encode()).hexdigest())
                                for n, ids, back in coder.codes(texts.tolist())],
                               columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
