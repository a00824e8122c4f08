"""Quality rules learned as an ordered decision list over text statistics.

Every document gets simple counts: words, characters in words, symbols, repeated
lines, words in repeated three-word windows. Fixed base rules fail very short and
very repetitive texts. The others are judged by rules learned from documents that
people labelled good or bad: sequential covering grows a conjunction of thresholds
that picks out bad documents, prunes it on rows it was not grown on, keeps it if it
is precise enough there, sets aside what it covers, and goes on. The rules become
one ordered Spark conditional expression. Spark does all counting; the driver sees
some hundred counts per step, whatever the size of the corpus.

Null text counts as no words and fails the base rules. Without labels no rule is
learned and the base rules decide alone. Repeated label rows count once, and a
document labelled both ways counts as good. Extra columns have no influence.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.common import cut_lineage, words

SYMBOLS = r"[#*$%&|<>]"
# What the learned rules may test: ratios, so that long and short texts compare.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}
# Shares of the good and of the bad documents between whose values thresholds lie.
SHARES = (0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0)

# A condition: feature, number of its threshold, and whether values must reach it.
Condition = tuple[str, int, bool]


def text_counts(docs: DataFrame) -> DataFrame:
    """The counts of each document of (doc_id, text), whole texts.

    Repeated windows are found inside the row. A window is a number: its hash above
    and its position below, in as many bits as the text needs. After sorting, equal
    windows are neighbours. In long texts few bits are left for the hash, so windows
    with an equal neighbour are sorted once more by their words. The positions of those
    that still have one are sorted, and each adds the words that the next doesn't cover.
    """
    n, bits = F.col("n_words"), F.col("bits")

    def above(window: Column) -> Column:
        return F.call_function("shiftrightunsigned", window, bits)

    def number(word: Column, i: Column) -> Column:
        window = F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
        return F.call_function("shiftleft", window, bits) + i

    def repeated(window: Column, i: Column) -> Column:
        return ((above(window) == above(F.get("windows", i - 1)))
                | (above(window) == above(F.get("windows", i + 1))))

    def position(window: Column) -> Column:
        return window - F.call_function("shiftleft", above(window), bits)

    def spelled(at: Column) -> Column:
        return F.struct(F.concat_ws(" ", *[F.get("words", (at + k).cast("int")) for k in range(3)]).alias("window"), at.alias("at"))

    def found_again(window: Column, i: Column) -> Column:
        return (F.coalesce(window["window"] == F.get("spelled", i - 1)["window"], F.lit(False))
                | F.coalesce(window["window"] == F.get("spelled", i + 1)["window"], F.lit(False)))

    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", words(F.col("text")).alias("words"), lines.alias("lines"),
                        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    sized = split.select("doc_id", "words", "n_symbols", F.size("words").cast("long").alias("n_words"),
                         F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                         F.size("lines").cast("long").alias("n_lines"),
                         (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                         F.length(F.bin(F.size("words"))).alias("bits"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    windows = F.sort_array(F.transform(F.slice("words", F.lit(1), F.greatest(n - 2, F.lit(0)).cast("int")), number))
    alike = F.transform(F.filter("windows", repeated), position)
    found = (sized.select(*counts, "bits", "words", windows.alias("windows"))
             .select(*counts, F.sort_array(F.transform(alike, spelled)).alias("spelled"))
             .select(*counts, F.sort_array(F.transform(F.filter("spelled", found_again), lambda window: window["at"])).alias("at")))
    gaps = F.transform("at", lambda p, i: F.least(F.coalesce(F.get("at", i + 1) - p, F.lit(3)), F.lit(3)))
    return found.select(*counts, F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_repeat_words"))


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """Per feature, the middles between neighbouring values at the given shares of either class."""
    shares = F.array(*map(F.lit, SHARES))
    found: dict[str, set[float]] = defaultdict(set)
    for row in rows.groupBy("bad").agg(*[F.percentile_approx(f, shares, 10_000).alias(f) for f in FEATURES]).collect():
        for f in FEATURES:
            found[f].update(row[f] or [])
    return {f: [(a + b) / 2 for a, b in zip(sorted(v), sorted(v)[1:])] for f, v in found.items()}


def _holds(conditions: list[Condition]) -> Column:
    all_hold = F.lit(True)
    for feature, at, reach in conditions:
        all_hold = all_hold & (F.col(feature) >= at if reach else F.col(feature) < at)
    return all_hold


def _grow(rows: DataFrame, most_conditions: int) -> list[Condition]:
    """Add the threshold with the largest information gain until only bad rows are left."""
    conditions: list[Condition] = []
    while len(conditions) < most_conditions:
        counts: dict[str, dict[int, tuple[int, int]]] = defaultdict(dict)
        levels = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("level")) for f in FEATURES]))
        for r in (rows.filter(_holds(conditions)).select("bad", levels.alias("x")).groupBy("x.feature", "x.level")
                  .agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()):
            counts[r["feature"]][r["level"]] = r["bad"], r["good"]
        options = []
        for feature, by_level in sorted(counts.items()):
            bad, good = (sum(x[k] for x in by_level.values()) for k in (0, 1))
            if not bad or not good:
                return conditions
            for at in sorted(by_level)[1:]:
                below = [sum(x[k] for level, x in by_level.items() if level < at) for k in (0, 1)]
                for reach, b, g in ((True, bad - below[0], good - below[1]), (False, *below)):
                    if b:
                        options.append((b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))), feature, at, reach))
        if not options or max(options)[0] <= 0:
            break
        conditions.append(max(options)[1:])
    return conditions


def _prune(rows: DataFrame, conditions: list[Condition]) -> tuple[list[Condition], int, int]:
    """The shortest beginning of a conjunction that does best on other rows, with its bad and good rows there."""
    starts = [conditions[:k] for k in range(1, len(conditions) + 1)]
    sums = rows.agg(*[F.coalesce(F.sum(F.when(_holds(c), x)), F.lit(0)) for c in starts
                      for x in (F.col("bad"), 1 - F.col("bad"))]).first()
    tried = [(c, sums[2 * k], sums[2 * k + 1]) for k, c in enumerate(starts)]
    return max(tried, key=lambda x: ((x[1] - x[2]) / max(x[1] + x[2], 1), -len(x[0])))


def learn_rules(labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3,
                least_precision: float = 0.95, least_support: int = 5) -> list[list[tuple[str, float, bool]]]:
    """Ordered rules from rows of text counts and ``bad`` (0 or 1), each a list of
    (feature, threshold, values must reach it). Two thirds of the rows grow rules,
    the others prune and confirm them."""
    rows = labelled.select("doc_id", "bad", *[F.expr(x).alias(f) for f, x in FEATURES.items()])
    cuts = _thresholds(rows)
    if not cuts:
        return []
    levels = [sum([(F.col(f) >= c).cast("int") for c in cuts[f]], F.lit(0)).alias(f) for f in FEATURES]
    left = cut_lineage(rows.select("bad", *levels, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) < 2).alias("grow")))
    rules = []
    while len(rules) < most_rules:
        conditions = _grow(left.filter("grow"), most_conditions)
        if not conditions:
            break
        conditions, bad, good = _prune(left.filter("not grow"), conditions)
        if bad < least_support or bad < least_precision * (bad + good):
            break
        rules.append([(f, cuts[f][at - 1], reach) for f, at, reach in conditions])
        left = left.filter(~_holds(conditions))
    return rules


def decision(rules: list[list[tuple[str, float, bool]]]) -> Column:
    """The rules as one ordered conditional expression over text counts: the number
    of the first rule that holds, from 1, or 0 to keep the document."""
    chain = F.when(F.lit(False), 0)
    for number, conditions in enumerate(rules, 1):
        tests = [f"{FEATURES[f]} {'>=' if reach else '<'} {threshold!r}D" for f, threshold, reach in conditions]
        chain = chain.when(F.expr(" AND ".join(tests)), number)
    return chain.otherwise(0)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every document, with rules learned from (doc_id, quality)."""
    counts = cut_lineage(text_counts(docs))
    bad = labels.filter("quality is not null").groupBy("doc_id").agg((1 - F.max("quality")).alias("bad"))
    rules = learn_rules(counts.filter(~base_failed()).join(bad, "doc_id"))
    return (counts.withColumn("base_failed", base_failed())
            .withColumn("rule", F.when(~F.col("base_failed"), decision(rules)))
            .withColumn("kept", F.coalesce(F.col("rule") == 0, F.lit(False))))
