"""Boosted trees that are grown round by round and stop when the validation AUC does.

Each tree is fitted on what the earlier ones leave open. Rows are turned once into blocks of
binned values that stay in the executors' memory. To split a level of a tree, every block adds
up the first and second derivatives of the log loss for each bin of each node, and only these
sums, whose size doesn't depend on the number of rows, reach the driver. A round is thus one
short job for each level, the first of which also measures the validation AUC of the trees so far.
So few rows that a single task holds them are fitted within that task, as starting the jobs would
take most of the time.

The trees become a common ``GBTClassificationModel`` of MLlib, which scores, saves and loads as
any. The same rows give the same model however they are partitioned: derivatives are rounded to
multiples of 2^-20, so their sums are exact in any order, and rows are drawn by a hash of their content.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.session import written

ROUNDS_BETWEEN_SAVES = 10
MAX_BINS = 32
ROWS_PER_BLOCK = 1 << 16        # row numbers in a block take two bytes
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 1_000_000
UNIT = 2.0 ** 20


@dataclass(frozen=True)
class Boosting:
    """Settings of a fit: depth 5 gives up to 32 leaves. Without ``patience`` all rounds are kept."""

    max_rounds: int = 200
    patience: int | None = 20
    step: float = 0.05
    max_depth: int = 5
    row_share: float = 0.8
    feature_share: float = 0.8
    min_rows_in_leaf: int = 20
    seed: int = 42


@dataclass
class Bins:
    """The thresholds of each slot of the vector. The bins of all slots are numbered in one row."""

    cuts: dict[int, np.ndarray]     # slots that aren't listed tell only positive values from others
    size: int

    def __post_init__(self):
        counts = np.full(self.size, 2)
        self.zero = np.zeros(self.size, dtype=np.int64)
        for slot, cuts in self.cuts.items():
            counts[slot], self.zero[slot] = len(cuts) + 1, np.searchsorted(cuts, 0.0)
        self.first = np.concatenate([[0], np.cumsum(counts)])

    def threshold(self, slot: int, cut: int) -> float:
        return float(self.cuts[slot][cut]) if slot in self.cuts else 0.0

    def codes(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The number of each value's bin."""
        found = (values > 0).astype(np.int64)
        by_slot = np.argsort(slots.astype(np.min_scalar_type(self.size)), kind="stable")
        ends = np.cumsum(np.bincount(slots, minlength=self.size))
        for slot, cuts in self.cuts.items():
            here = by_slot[ends[slot - 1] if slot else 0:ends[slot]]
            found[here] = np.searchsorted(cuts, values[here])
        return found + self.first[slots]


@dataclass
class Block:
    """Rows by column: ``rows`` lists the rows of each bin, one bin after the other. A slot's
    zeros are not listed."""

    rows: np.ndarray
    starts: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    valid: np.ndarray
    content: np.ndarray
    odds: np.ndarray


@dataclass
class Draw:
    """The rows that one tree is fitted on, with their derivatives, and the validation rows' scores."""

    rows: np.ndarray
    starts: np.ndarray
    slopes: np.ndarray
    curves: np.ndarray
    scores: np.ndarray


@dataclass
class Tree:
    """Nodes by number: 1 is the root, and 2n and 2n + 1 are the children of n."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)            # slot, cut
    sums: dict[int, np.ndarray] = field(default_factory=dict)                   # slope, curve, rows
    gains: dict[int, float] = field(default_factory=dict)

    def value(self, node: int) -> float:
        slope, curve, _ = self.sums[node]
        return float(slope / curve) if curve > 0 else 0.0

    def places(self, block: Block | Draw, n: int, bins: Bins) -> np.ndarray:
        """The node that each of the block's ``n`` rows has reached."""
        last = 2 * max([0, *self.splits]) + 1
        node, level = np.ones(n, dtype=np.min_scalar_type(last)), [1]
        while parents := [p for p in level if p in self.splits]:
            # Rows go where zeros go, but for those that are listed on the other side of the cut.
            child = np.arange(last + 1, dtype=node.dtype)
            for parent in parents:
                slot, cut = self.splits[parent]
                child[parent] = 2 * parent + (bins.zero[slot] > cut)
            reached = child[node]
            for parent in parents:
                slot, cut = self.splits[parent]
                low, middle, high = block.starts[[bins.first[slot], bins.first[slot] + cut + 1, bins.first[slot + 1]]]
                other = block.rows[low:middle] if bins.zero[slot] > cut else block.rows[middle:high]
                reached[other[node[other] == parent]] = child[parent] ^ 1
            node, level = reached, [c for p in parents for c in (2 * p, 2 * p + 1)]
        return node


def stopping_point(scores: list[float], patience: int) -> tuple[int, bool]:
    """The best round so far, the first among equals, and whether ``patience`` rounds have
    passed since without a better one."""
    best = max(range(len(scores)), key=lambda k: (scores[k], -k)) + 1
    return best, len(scores) - best >= patience


def fit_tasks(spark: SparkSession, size: int) -> int:
    """How many tasks should fit ``size`` rows. Starting a task takes longer than adding up some ten
    thousand rows, so there are no more of them than cores until each has plenty of rows. From then on
    every core gets equally many."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(-(-size // MIN_ROWS_PER_TASK), cores * max(1, -(-size // (cores * MAX_ROWS_PER_TASK)))))


def find_bins(rows: DataFrame) -> Bins:
    """Thresholds at the quantiles of each slot's values, which are counted at four significant
    digits: few enough for exact quantiles. As 0 and 1 always have bins of their own, yes-or-no
    slots need no quantiles."""
    size = rows.agg(F.max("size")).first()[0] or 0
    unit = F.pow(F.lit(10.0), F.floor(F.log10(F.abs("values"))) - 3)
    shares = [k / (MAX_BINS - 2) for k in range(1, MAX_BINS - 2)]
    found = rows.select(F.explode(F.arrays_zip("slots", "values")).alias("v")).select("v.slots", "v.values") \
        .filter("values not in (0, 1)").groupBy("slots", (F.rint(F.col("values") / unit) * unit).alias("value")).count() \
        .groupBy("slots").agg(F.percentile("value", F.array(*map(F.lit, shares)), F.col("count")).alias("cuts"))
    return Bins({r["slots"]: np.unique([0.0, 1.0, *r["cuts"]]) for r in found.collect()}, size)


def _blocks(rows: DataFrame, bins: Bins, start: float) -> RDD:
    """The rows as blocks, every row with the log-odds ``start``."""
    columns = ["label", "weight", "valid", "content"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, ROWS_PER_BLOCK - count)
                batch = batch.slice(part.num_rows)
                lists = part.column("slots")
                slots = lists.flatten().to_numpy(zero_copy_only=False)
                values = part.column("values").flatten().to_numpy(zero_copy_only=False)
                lengths = np.diff(lists.offsets.to_numpy())
                row = np.repeat(np.arange(count, count + part.num_rows), lengths)
                used = values != 0
                waiting.append([row[used], bins.codes(slots[used], values[used]),
                                *[part.column(c).to_numpy(zero_copy_only=False) for c in columns]])
                count += part.num_rows
                if count == ROWS_PER_BLOCK:
                    yield packed(waiting)
                    waiting, count = [], 0
        if waiting:
            yield packed(waiting)

    def packed(parts: list) -> pa.RecordBatch:
        row, code, *others = [np.concatenate(p) for p in zip(*parts)]
        starts = np.concatenate([[0], np.cumsum(np.bincount(code, minlength=bins.first[-1]))])
        arrays = [row[np.argsort(code, kind="stable")].astype(np.uint16), starts.astype(np.int32), *others]
        return pa.RecordBatch.from_pydict({name: pa.array([a.tobytes()], pa.binary())
                                           for name, a in zip(["rows", "starts", *columns], arrays)})

    def block(r) -> Block:
        types = [np.uint16, np.int32, np.float64, np.float64, np.int8, np.int64]
        arrays = [np.frombuffer(bytes(b), t) for b, t in zip(r, types)]
        return Block(*arrays, np.full(len(arrays[2]), start))

    schema = ", ".join(f"{name} binary" for name in ["rows", "starts", *columns])
    return rows.select("slots", "values", *columns).mapInArrow(pack, schema).rdd.map(block)


def _advanced(block: Block, trees: list[Tree], bins: Bins, step: float) -> Block:
    odds = block.odds
    for tree in trees:
        values = np.zeros(2 * max(tree.sums) + 2)
        for node in tree.sums:
            values[node] = tree.value(node)
        odds = odds + step * values[tree.places(block, len(odds), bins)]
    return replace(block, odds=odds)


def _drawn(block: Block, number: int, settings: Boosting) -> Draw:
    """Draw the rows of one round by a hash of their content, and list only these."""
    p = 1 / (1 + np.exp(-block.odds))
    mixed = (block.content.view(np.uint64) ^ np.uint64(settings.seed + number)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    valid = block.valid != 0
    used = ~valid & ((mixed >> np.uint64(32)) % np.uint64(1000) < int(1000 * settings.row_share))
    rows = block.rows.astype(np.intp)
    listed = np.flatnonzero(used.take(rows))
    starts = np.searchsorted(listed, block.starts)
    rows = (np.cumsum(used) - 1).astype(np.uint16).take(rows.take(listed))
    curve = np.maximum(p * (1 - p), 1e-6)
    grid = np.rint(p[valid] * S.SCORE_GRID).astype(np.int64)
    scores = np.bincount(2 * grid + (block.label[valid] == 1), minlength=2 * S.SCORE_GRID + 2)
    return Draw(rows, starts, np.rint((block.label - p) * block.weight * UNIT)[used],
                np.rint(curve * block.weight * UNIT)[used], scores)


def _sums(draw: Draw, tree: Tree, nodes: list[int], bins: Bins) -> np.ndarray:
    """(slope, curve, rows) x (each bin, then the whole node) x node, over the rows in ``nodes``."""
    n, m, size = len(draw.slopes), len(nodes), int(bins.first[-1])
    rows, counts, out = draw.rows.astype(np.intp), np.diff(draw.starts), np.zeros((3, size + 1, m))
    if not tree.splits:     # every row is in the root, and each bin's rows follow one another
        filled = np.flatnonzero(counts)
        for k, values in enumerate((draw.slopes, draw.curves)):
            out[k, filled, 0] = np.add.reduceat(values.take(rows), draw.starts[filled]) if len(filled) else 0
            out[k, size, 0] = values.sum()
        out[2, :size, 0], out[2, size, 0] = counts, n
        return out
    number = np.full(2 * max(tree.splits) + 2, -1, dtype=np.int16)
    number[nodes] = np.arange(m)
    at = number.take(tree.places(draw, n, bins))
    place = at.take(rows)
    listed = np.flatnonzero(place >= 0)
    rows, key = rows.take(listed), np.repeat(np.arange(size), counts).take(listed) * m + place.take(listed)
    inside = at >= 0
    for k, values in enumerate((draw.slopes, draw.curves, None)):
        out[k, :size] = np.bincount(key, None if values is None else values.take(rows), size * m).reshape(size, m)
        out[k, size] = np.bincount(at[inside], None if values is None else values[inside], m)
    return out


def _with_zeros(sums: np.ndarray, bins: Bins) -> np.ndarray:
    """Add the rows that no bin of a slot lists to the bin of its zeros."""
    listed = np.add.reduceat(sums[:, :-1], bins.first[:-1], axis=1)
    sums[:, bins.first[:-1] + bins.zero] += sums[:, -1:] - listed
    return sums


def _split(tree: Tree, node: int, sums: np.ndarray, bins: Bins, settings: Boosting, draw: np.random.Generator) -> bool:
    """Split the node where the loss falls most; False if no split leaves enough rows on both sides."""
    whole = sums[:, -1]
    before = np.concatenate([np.zeros((3, 1)), np.cumsum(sums[:, :-1], axis=1)], axis=1)
    slot_of = np.repeat(np.arange(bins.size), np.diff(bins.first))
    left = before[:, 1:] - before[:, bins.first[slot_of]]
    right = whole[:, None] - left
    chosen = np.zeros(bins.size, dtype=bool)
    chosen[draw.permutation(bins.size)[:math.ceil(settings.feature_share * bins.size)]] = True
    fits = chosen[slot_of] & (np.minimum(left[2], right[2]) >= settings.min_rows_in_leaf) & (left[1] > 0) & (right[1] > 0)
    if not fits.any():
        return False
    gain = np.full(len(slot_of), -np.inf)
    gain[fits] = (left[0] ** 2)[fits] / left[1][fits] + (right[0] ** 2)[fits] / right[1][fits] - whole[0] ** 2 / whole[1]
    best = int(np.argmax(gain))
    if gain[best] <= 1e-9 * UNIT:
        return False
    slot = int(slot_of[best])
    tree.splits[node], tree.gains[node] = (slot, best - int(bins.first[slot])), float(gain[best] / whole[1])
    tree.sums[2 * node], tree.sums[2 * node + 1] = left[:, best], right[:, best]
    return True


def _grow(add_up: Callable[[Tree, list[int]], np.ndarray], root: np.ndarray, bins: Bins, settings: Boosting, seed: int) -> Tree:
    """Grow a tree level by level from its root's sums. Of two siblings only the smaller is summed
    up; the other is what remains of their parent."""
    tree, random = Tree(sums={1: root[:, -1]}), np.random.default_rng(seed)
    level = {1: root}
    for depth in range(settings.max_depth):
        parents = {node: sums for node, sums in level.items() if _split(tree, node, sums, bins, settings, random)}
        if not parents or depth + 1 == settings.max_depth:
            break
        small = [min(2 * n, 2 * n + 1, key=lambda c: tree.sums[c][2]) for n in parents]
        found = _with_zeros(add_up(tree, small), bins)
        level = {}
        for k, node in enumerate(small):
            level[node], level[node ^ 1] = found[:, :, k], parents[node // 2] - found[:, :, k]
    return tree


def _auc(scores: np.ndarray) -> float:
    """The AUC of validation rows counted by score, to four decimals, and label."""
    zeros, ones = scores[::2].astype(float), scores[1::2].astype(float)
    pairs = zeros.sum() * ones.sum()
    return float((ones * (np.cumsum(zeros) - zeros / 2)).sum() / pairs) if pairs else 0.5    # without both classes there is no order


class SpreadRows:
    """Blocks that lie in many tasks. Each call is one job."""

    def __init__(self, blocks: RDD, bins: Bins, settings: Boosting):
        self.blocks, self.bins, self.settings = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER), bins, settings
        self.passed, self.drawn = 0, None

    def next_round(self, trees: list[Tree]) -> tuple[np.ndarray, np.ndarray]:
        bins, settings, number, recent, before = self.bins, self.settings, len(trees), trees[self.passed:], None
        if self.drawn is not None:
            self.drawn.unpersist()
        if len(recent) == ROUNDS_BETWEEN_SAVES:
            before, passed = self.blocks, recent
            self.blocks = before.map(lambda b: _advanced(b, passed, bins, settings.step)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
            self.passed, recent = number, []
        self.drawn = self.blocks.map(lambda b: _drawn(_advanced(b, recent, bins, settings.step), number, settings)) \
            .persist(StorageLevel.MEMORY_AND_DISK_DESER)
        found = self.drawn.map(lambda d: (_sums(d, Tree(), [1], bins), d.scores)).reduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
        if before is not None:
            before.unpersist()
        return found

    def add_up(self, tree: Tree, nodes: list[int]) -> np.ndarray:
        bins = self.bins
        return self.drawn.map(lambda d: _sums(d, tree, nodes, bins)).reduce(np.add)

    def release(self) -> None:
        self.drawn.unpersist()
        self.blocks.unpersist()


class RowsOfOneTask:
    """The same for blocks that one task holds."""

    def __init__(self, blocks: list[Block], bins: Bins, settings: Boosting):
        self.blocks, self.bins, self.settings = blocks, bins, settings

    def next_round(self, trees: list[Tree]) -> tuple[np.ndarray, np.ndarray]:
        self.blocks = [_advanced(b, trees[-1:], self.bins, self.settings.step) for b in self.blocks]
        self.drawn = [_drawn(b, len(trees), self.settings) for b in self.blocks]
        return self.add_up(Tree(), [1]), sum(d.scores for d in self.drawn)

    def add_up(self, tree: Tree, nodes: list[int]) -> np.ndarray:
        return sum(_sums(d, tree, nodes, self.bins) for d in self.drawn)


def _boost(rows: SpreadRows | RowsOfOneTask, bins: Bins, settings: Boosting) -> tuple[list[Tree], list[float], int]:
    """The trees up to the best round, the validation AUC of each round, and the best round."""
    trees, scores, best = [], [], 0
    while True:
        root, counted = rows.next_round(trees)
        if trees:
            scores.append(_auc(counted))
            best, done = (len(trees), False) if settings.patience is None else stopping_point(scores, settings.patience)
            if done or len(trees) == settings.max_rounds:
                return trees[:best], scores, best
        trees.append(_grow(rows.add_up, _with_zeros(root, bins)[:, :, 0], bins, settings, settings.seed + len(trees)))


def _ensemble(spark: SparkSession, start: float, trees: list[Tree], bins: Bins, step: float) -> GBTClassificationModel:
    """The trees as an MLlib classifier, whose probability is that of twice the weighted sum."""
    context = spark.sparkContext
    jvm, new_array = context._jvm, context._gateway.new_array
    ml = jvm.org.apache.spark.ml
    leaf, inner, condition, double = ml.tree.LeafNode, ml.tree.InternalNode, ml.tree.ContinuousSplit, jvm.double
    regression_tree, calculator = ml.regression.DecisionTreeRegressionModel, jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator

    def stats(weight: float, slope: float, rows: float):
        numbers = new_array(double, 3)
        numbers[0], numbers[1] = float(weight / UNIT), float(slope / UNIT)
        return calculator(numbers, int(rows))

    def node(tree: Tree, number: int):
        if number not in tree.splits:
            return leaf(tree.value(number), 0.0, no_stats)
        slope, curve, rows = tree.sums[number]
        slot, cut = tree.splits[number]
        return inner(tree.value(number), 0.0, tree.gains[number], node(tree, 2 * number), node(tree, 2 * number + 1),
                     condition(slot, bins.threshold(slot, cut)), stats(curve, slope, rows))

    no_stats = stats(0.0, 0.0, 0)
    roots = [leaf(start, 0.0, no_stats), *[node(tree, 1) for tree in trees]]
    models, shares = new_array(regression_tree, len(roots)), new_array(double, len(roots))
    for k, root in enumerate(roots):
        models[k], shares[k] = regression_tree(f"tree_{k}", root, bins.size), step / 2 if k else 0.5
    return GBTClassificationModel(ml.classification.GBTClassificationModel("boosted_trees", models, shares))


def fit_boosted_trees(rows: DataFrame, label: str, validation: Column, weight: Column | None = None,
                      settings: Boosting = Boosting()) -> tuple[GBTClassificationModel, list[float], int]:
    """Fit on the rows of (features, label) outside ``validation`` and watch the AUC on those inside.

    Returns the model with the trees up to the best round, the AUC of each round until the
    fit stopped, and the best round. ``weight`` makes rows count more or less.
    """
    vector = F.unwrap_udt("features")
    size = F.coalesce(vector["size"], F.size(vector["values"]))
    state = written(rows.select(
        F.coalesce(vector["indices"], F.sequence(F.lit(0), size - 1)).alias("slots"), vector["values"].alias("values"),
        size.alias("size"), F.col(label).cast("double").alias("label"), F.coalesce(validation, F.lit(False)).cast("byte").alias("valid"),
        (F.lit(1.0) if weight is None else weight).cast("double").alias("weight"))
        .withColumn("content", F.xxhash64("slots", "values", "label")), "boosting_rows")
    fitted = state.filter("valid = 0")
    counts = fitted.agg(F.sum("weight").alias("all"), F.sum(F.col("weight") * F.col("label")).alias("ones")).first()
    share = min(max((counts["ones"] or 0.0) / (counts["all"] or 1.0), 1e-6), 1 - 1e-6)
    start = math.log(share / (1 - share))
    bins = find_bins(fitted)
    if state.count() <= MIN_ROWS_PER_TASK:
        trees, scores, best = _blocks(state.coalesce(1), bins, start) \
            .mapPartitions(lambda blocks: [_boost(RowsOfOneTask(list(blocks), bins, settings), bins, settings)]).first()
    else:
        spread = SpreadRows(_blocks(state, bins, start), bins, settings)
        trees, scores, best = _boost(spread, bins, settings)
        spread.release()
    return _ensemble(rows.sparkSession, start, trees, bins, settings.step), scores, best


class BoostedTrees(Estimator):
    """``fit_boosted_trees`` as a stage of a pipeline: a fixed number of rounds, none of them watched."""

    maxIter = Param(Params._dummy(), "maxIter", "rounds", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "depth of a tree", TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "weight of a tree", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, maxIter=200, maxDepth=5, stepSize=0.05):
        super().__init__()
        self._setDefault(maxIter=200, maxDepth=5, stepSize=0.05)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        settings = Boosting(max_rounds=self.getOrDefault("maxIter"), patience=None, step=self.getOrDefault("stepSize"),
                            max_depth=self.getOrDefault("maxDepth"))
        dataset = dataset.repartition(fit_tasks(dataset.sparkSession, dataset.count()), F.xxhash64(F.col("features").cast("string")))
        return fit_boosted_trees(dataset, S.LABEL_COL, F.lit(False), settings=settings)[0]
