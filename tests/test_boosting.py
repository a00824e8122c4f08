"""Growing trees from blocks of rows, without a Spark session."""

from functools import reduce

import numpy as np

from audience_engine.operators.boosting import Bins, Block, Boosting, RowsOfOneTask, SpreadRows, _boost


class Spread(list):
    """A list with the methods of an RDD that a fit needs."""

    def map(self, f):
        return Spread(f(x) for x in self)

    def reduce(self, f):
        return reduce(f, self)

    def persist(self, level):
        return self

    def unpersist(self):
        return self


def test_rows_in_one_task_and_in_several_give_the_same_trees():
    """Invented rows: two numbers, the first of which decides."""
    random, n = np.random.default_rng(7), 900
    bins = Bins({0: np.array([0.0, 1.0, 2.0, 3.0]), 1: np.array([0.0, 1.0, 5.0])}, 2)
    blocks = []
    for _ in range(3):
        values = np.stack([random.integers(0, 5, n), random.integers(0, 9, n)], axis=1).astype(float)
        code = bins.codes(np.tile([0, 1], n), values.ravel())
        listed = values.ravel() != 0
        row, code = np.repeat(np.arange(n), 2)[listed], code[listed]
        starts = np.concatenate([[0], np.cumsum(np.bincount(code, minlength=bins.first[-1]))])
        label = (values[:, 0] + random.normal(0, 1, n) > 2).astype(float)
        blocks.append(Block(row[np.argsort(code, kind="stable")].astype(np.uint16), starts, label, np.ones(n),
                            (random.random(n) < 0.2).astype(np.int8), random.integers(0, 2 ** 60, n), np.zeros(n)))
    settings = Boosting(max_rounds=23, patience=None)
    one = _boost(RowsOfOneTask(blocks, bins, settings), bins, settings)
    several = _boost(SpreadRows(Spread(blocks), bins, settings), bins, settings)
    assert one[1] == several[1] and one[1][-1] > 0.8 and one[2] == several[2] == 23
    assert [(t.splits, t.gains) for t in one[0]] == [(t.splits, t.gains) for t in several[0]]
