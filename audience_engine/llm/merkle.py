"""Merkle manifest of a table: one hash for each row, each group of rows and the whole.

Rows are leaves, ordered within their group. Two neighbouring nodes become one parent, a
last single node a parent of its own, until one node is left: the group's root. The groups'
roots, in the order of the groups, become the table's root in the same way. Who holds the
table's root can check one row with the hashes beside its way to the root, its proof,
without reading any other row.

Proofs are found by pointer jumping. Each node starts with a pointer to its parent and the
sibling it needs on this step. Joined to itself, the table of pointers reaches twice as far
and holds twice as many siblings, so a tree of a billion rows takes five joins. Only every
second, fourth, eighth level is needed on the way, so the tables beside the leaves shrink
faster than their segments grow.

Defined cases: a null field is ``-`` and differs from an empty text. A null group comes
first, and a null id comes first in its group. Rows with one id are ordered by their hash,
and equal rows are leaves of their own. An empty table has no leaves and no root. Other
columns are kept; they must not have a name that the result has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.operators.ordering import sorted_positions
from audience_engine.session import written

BLOCK_LEVELS = 10       # levels built at once, from blocks of 1,024 neighbouring nodes
DIGEST_BYTES = 32


def row_hash(*fields: Column) -> Column:
    """SHA-256 of the fields as hexadecimal text. Each is written as its length in bytes, a
    colon and its text, so that no two rows are written alike."""
    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[framed(f) for f in fields]), 256)


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _levels(nodes: Column) -> Column:
    """A block's nodes, their parents, and so on up to the single node above the block."""
    def add_parents(levels: Column, _: Column) -> Column:
        below = F.element_at(levels, -1)
        parents = F.transform(
            F.sequence(F.lit(0), F.shiftright(F.size(below) - 1, 1)),
            lambda k: F.unhex(F.sha2(F.concat(_hex(F.get(below, 2 * k)),
                                              F.coalesce(_hex(F.get(below, 2 * k + 1)), F.lit(""))), 256)))
        return F.concat(levels, F.array(parents))
    return F.aggregate(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.array(nodes), add_parents)


def _nodes(leaves: DataFrame, height: int) -> DataFrame:
    """All nodes of the trees of (tree, index, digest): (tree, level, index, digest, sibling).

    Above a tree's root the nodes go on as a line without siblings, up to the highest tree's root.
    """
    found, rows, base = None, leaves, 0
    while found is None or base <= height:
        block = F.shiftright("index", BLOCK_LEVELS)
        blocks = written(
            rows.groupBy("tree", block.alias("block")).agg(F.array_sort(F.collect_list(F.struct("index", "digest"))).alias("row"))
            .select("tree", "block", _levels(F.col("row.digest")).alias("levels")), "hash_blocks")
        level = blocks.select("tree", "block", F.posexplode(F.slice("levels", 1, BLOCK_LEVELS)).alias("within", "row"))
        nodes = (level.select("tree", "block", "within", "row", F.posexplode("row").alias("at", "digest"))
                 .select("tree", (F.col("within") + base).alias("level"),
                         (F.call_function("shiftleft", F.col("block"), BLOCK_LEVELS - F.col("within")) + F.col("at")).alias("index"),
                         "digest", F.get("row", F.col("at").bitwiseXOR(F.lit(1))).alias("sibling")))
        found = nodes if found is None else found.unionByName(nodes)
        rows = blocks.select("tree", F.col("block").alias("index"), F.col("levels")[BLOCK_LEVELS][0].alias("digest"))
        base += BLOCK_LEVELS
    return found


def _jump(nodes: DataFrame, targets: DataFrame, distance: int, on_level: bool) -> DataFrame:
    """``nodes`` with the segments of the targets their pointers lead to behind their own.
    A node whose pointer has reached the root finds no target and keeps its segment."""
    far = targets.select(F.col("tree").alias("_tree"), F.col("level").alias("_level"), F.col("index").alias("_index"),
                         F.col("siblings").alias("_siblings"), F.col("sides").alias("_sides"))
    meet = (F.col("tree") == F.col("_tree")) & (F.shiftright("index", distance) == F.col("_index"))
    if on_level:
        meet = meet & (F.col("level") + distance == F.col("_level"))
    return (nodes.join(far, meet, "left")
            .withColumn("siblings", F.concat("siblings", F.coalesce("_siblings", F.lit(b""))))
            .withColumn("sides", F.concat("sides", F.coalesce("_sides", F.lit(""))))
            .drop("_tree", "_level", "_index", "_siblings", "_sides"))


def _prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Proofs within each tree for leaves with (tree, index, digest), and the trees' roots.

    A proof is ``siblings``, the siblings' digests in a row, and ``sides``, one letter a
    level: L or R for the side of the sibling, - where a node has none.
    """
    height = (leaves.agg(F.max("index")).first()[0] or 0).bit_length()
    nodes = _nodes(leaves.select("tree", "index", "digest"), height)
    alone = (F.col("index") == 0) & F.col("sibling").isNull()      # a root, or above one
    roots = nodes.filter(alone).groupBy("tree").agg(F.min_by("digest", "level").alias("root"))
    side = F.when(F.col("sibling").isNull(), "-").when(F.col("index") % 2 == 1, "L").otherwise("R")
    steps = nodes.filter(~alone).select("tree", "level", "index", F.coalesce("sibling", F.lit(b"")).alias("siblings"),
                                        side.alias("sides"))
    proofs = leaves.withColumn("siblings", F.lit(b"")).withColumn("sides", F.lit(""))
    proofs = _jump(proofs, steps.filter("level = 0"), 0, False)
    reach = 1
    while reach < height:
        proofs = _jump(proofs, steps.filter(F.col("level") == reach), reach, False)
        far = F.col("level") % (2 * reach)
        steps = written(_jump(steps.filter((far == 0) & (F.col("level") > 0)), steps.filter(far == reach), reach, True),
                        "hash_pointers")
        reach *= 2
    return proofs, roots


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with the root of their group, ``subroot``, the table's ``root``, and their
    proof, ``siblings`` and ``sides``. The column ``leaf`` has each row's hash as text."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))     # null before all others
    leaves = written(rows.withColumn("tree", tree).withColumn("digest", F.unhex(leaf)), "hash_leaves")
    numbered = sorted_positions(leaves, ["tree"], [F.asc_nulls_first(order), F.asc("digest")], "index") \
        .withColumn("index", F.col("index") - 1)
    proofs, subroots = _prove(numbered)
    groups = sorted_positions(subroots.select(F.col("tree").alias("of"), F.col("root").alias("digest")), [],
                              [F.asc("of")], "index").withColumn("index", F.col("index") - 1).withColumn("tree", F.lit(""))
    upper, top = _prove(groups)
    tops = written(upper.join(top, "tree").select("of", _hex(F.col("digest")).alias("subroot"), _hex(F.col("root")).alias("root"),
                                                  F.col("siblings").alias("more"), F.col("sides").alias("more_sides")), "hash_roots")
    return (proofs.join(tops, F.col("tree") == F.col("of"))
            .select(*rows.columns, "subroot", "root", F.concat("siblings", "more").alias("siblings"),
                    F.concat("sides", "more_sides").alias("sides")))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of a proof's sibling hashes, written as text one behind the other."""
    return F.sha2(_hex(siblings), 256)


def folded_root(leaf: Column, siblings: Column, sides: Column) -> Column:
    """The root that a leaf and its proof lead to. It is the table's root if the row is as it was."""
    def step(state: Column, level: Column) -> Column:
        side = F.substring(sides, level, F.lit(1))
        other = _hex(F.substring(siblings, state["used"] * DIGEST_BYTES + 1, F.lit(DIGEST_BYTES)))
        both = (F.when(side == "L", F.concat(other, state["hash"])).when(side == "R", F.concat(state["hash"], other))
                .otherwise(state["hash"]))
        return F.struct(F.sha2(both, 256).alias("hash"), (state["used"] + (side != "-").cast("int")).alias("used"))
    start = F.struct(leaf.alias("hash"), F.lit(0).alias("used"))
    return F.when(F.length(sides) == 0, leaf).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.length(sides)), start, step, lambda state: state["hash"]))
