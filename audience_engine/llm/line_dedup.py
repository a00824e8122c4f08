"""Removal of lines that several documents share, such as menus, notices and license lines.

Lines are compared without the white space around them and without regard to A-Z or a-z.
Each line is hashed, the documents that hold it are counted for each hash, and a line found
in enough documents stays only in that with the smallest id. What is left is put together
in the order of the lines' positions. Texts aren't shuffled to find the lines, only hashes
of 128 bits, and a text is split once more to drop its lines.

Defined cases: null or empty text is one empty line. Short lines always stay. Rows with one
id count as one document, and a null id is the smallest; all of its rows keep the line. An
empty table gives an empty result. Other columns are kept; one called ``lines`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.session import written

WHITE_SPACE = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, text_hash, position, high, low) for each line that is long enough."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_split(F.col("text"))).alias("position", "line"))
    bare = F.btrim("line", F.lit(WHITE_SPACE))
    # Where all characters are ASCII, lower() changes A-Z only, and it is much faster.
    key = F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, CAPITALS, CAPITALS.lower()))
    return (lines.select("doc_id", "text_hash", "position", key.alias("key")).filter(F.length("key") >= min_chars)
            .select("doc_id", "text_hash", "position", F.xxhash64("key").alias("high"),
                    F.xxhash64(F.lit(1), "key").alias("low")))


def _without(lines: Column, dropped: Column) -> Column:
    """Join the lines between the dropped positions, which are sorted."""
    bounds = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    between = F.transform(F.sequence(F.lit(1), F.size(bounds) - 1), lambda k: F.slice(
        lines, F.get(bounds, k - 1) + 2, F.get(bounds, k) - F.get(bounds, k - 1) - 1))
    return F.array_join(F.flatten(between), "\n")


def without_shared_lines(docs: DataFrame, min_documents: int = 2, min_chars: int = 10) -> DataFrame:
    """``docs`` with a column ``lines``: kept_text, n_lines before dropping, and n_dropped.

    A line of at least ``min_chars`` characters that at least ``min_documents`` documents
    hold is dropped from all of them but the first.
    """
    lines = _hashed_lines(docs, min_chars)
    # Saved, so that a line on every page is spread when it is joined back to its places.
    shared = written(lines.select("high", "low", "doc_id").distinct()
                     .groupBy("high", "low").agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct("doc_id")).alias("first"))
                     .filter(F.col("documents") >= min_documents).select("high", "low", "first"), "shared_lines")
    dropped = (lines.join(shared, ["high", "low"]).filter(~F.col("doc_id").eqNullSafe(F.col("first.doc_id")))
               .groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text"))
               .agg(F.array_sort(F.collect_set("position")).alias("dropped")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.col("row.text")
    kept = F.when(F.col("dropped").isNull(), F.coalesce(text, F.lit(""))).otherwise(_without(F.col("own"), F.col("dropped")))
    result = F.struct(kept.alias("kept_text"), F.size("own").cast("long").alias("n_lines"),
                      F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
    return (rows.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64(text) == F.col("of_text")), "left")
            .select("row", "dropped", _split(text).alias("own"))
            .select(*[F.col(f"row.`{c}`") for c in docs.columns if c != "lines"], result.alias("lines")))
