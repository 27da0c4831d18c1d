"""A hash tree over a dataset: one root that changes with any row, and short proofs for single rows.

Rows are the leaves of one tree per group, in order; the groups' roots are the leaves of a tree
above them. While a tree has several nodes, every two neighbours become the hash of their hex
digests side by side; a node left alone becomes its own hash.

Leaves are dealt to aligned blocks. A block keeps each of its levels as one string of fixed-width
digests, so parents are hashes of substrings and a node's sibling is the substring beside it.
The tops of the blocks are the leaves of the next tier, until one node is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlab.plans.workspace import written

# Levels that a block covers; it holds two to this power nodes.
BLOCK_LEVELS = 8
DIGEST = 64  # hex digits of a SHA-256


def leaf(*values: Column) -> Column:
    """The hash of a row's values, each written as its UTF-8 length, a colon and itself, or as a dash
    when it is null, so that different rows never write the same."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """`nodes` (tree, node, row) with their `place` in the tree, from 0, and the tree's `size`.

    Rows are sorted across the whole table and written, so that ranges of equal size hold them
    however large a tree is. Counts of each tree's rows per range then give every row its place."""
    # What a range boundary depends on is written first, as finding the boundaries reads it once more.
    by = [F.col(c).asc_nulls_first() for c in ("tree", *order, "node")]
    sorted_rows = written(written(nodes, "nodes").repartitionByRange(*by).sortWithinPartitions(*by)
                          .withColumn("at", F.monotonically_increasing_id()), "sorted-nodes")
    part = F.shiftright("at", 33)  # rows are numbered from 0 in each range, above these bits
    tree = Window.partitionBy("in_tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (sorted_rows.groupBy(F.col("tree").alias("in_tree"), part.alias("part")).agg(F.count("*").alias("rows"), F.min("at").alias("first"))
             .select("in_tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")))
    return (sorted_rows.join(parts, F.col("tree").eqNullSafe(F.col("in_tree")) & (part == F.col("part")))
            .select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "node", "row"))


def _parents(level: Column) -> Column:
    pairs = F.ceil(F.length(level) / (2 * DIGEST)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), pairs - 1), lambda i: F.sha2(F.substring(level, i * 2 * DIGEST + 1, F.lit(2 * DIGEST)), 256)), "")


def _tiers(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """Blocks (tree, block, size, members, levels) of the leaves, then of the blocks' tops, and so
    on until every tree has one block. The last string of `levels` is a block's top."""
    width, tiers = 2 ** block_levels, []
    while True:
        grown = F.aggregate(F.sequence(F.lit(1), F.lit(block_levels)), F.array(F.array_join("members.node", "")), lambda levels, _: F.when(
            (F.col("size") <= width) & (F.length(F.element_at(levels, -1)) == DIGEST), levels).otherwise(F.array_append(levels, _parents(F.element_at(levels, -1)))))
        blocks = (nodes.groupBy("tree", "size", F.floor(F.col("place") / width).alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("place", "node", "row"))).alias("members")))
        tiers.append(written(blocks.withColumn("levels", grown), "tree-blocks"))
        nodes = tiers[-1].where(F.col("size") > width).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"), F.element_at("levels", -1).alias("node"), F.lit(None).alias("row"))
        if nodes.isEmpty():
            return tiers


def _roots(tiers: list[DataFrame], block_levels: int) -> DataFrame:
    """(tree, tier, node): every tree's root and the number of the tier that has it."""
    found = [blocks.where(F.col("size") <= 2 ** block_levels).select("tree", F.lit(i).alias("tier"), F.element_at("levels", -1).alias("node"))
             for i, blocks in enumerate(tiers)]
    roots = found[0]
    for more in found[1:]:
        roots = roots.unionByName(more)
    return roots


def _proofs(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """(node, row, path, roots) of every leaf. `above` has the path and roots that go on from each
    tree's root, by tree and tier. Blocks are joined with what is above them, one row each."""
    higher = None
    for i in reversed(range(len(tiers))):
        ends = above.where(F.col("tier") == i).select(F.col("tree").alias("in_tree"), F.lit(0).cast("long").alias("in_block"), "path", "roots")
        ends = ends if higher is None else ends.unionByName(higher.select(F.col("tree").alias("in_tree"), F.col("place").alias("in_block"), "path", "roots"))
        joined = tiers[i].join(ends, F.col("tree").eqNullSafe(F.col("in_tree")) & (F.col("block") == F.col("in_block")))

        def beside(level: Column, height: Column) -> Column:
            at = F.call_function("shiftright", F.col("within"), height)
            left = F.when(at % 2 == 1, F.substring(level, (at - 1) * DIGEST + 1, F.lit(DIGEST))).otherwise("")
            right = F.when(at % 2 == 0, F.substring(level, (at + 1) * DIGEST + 1, F.lit(DIGEST))).otherwise("")
            return F.struct(left.alias("left"), right.alias("right"))

        higher = (joined.select("tree", "levels", "path", "roots", F.posexplode("members").alias("within", "member"))
                  .select("tree", "member.*", F.concat(F.transform(F.slice("levels", 1, F.size("levels") - 1), beside), "path").alias("path"), "roots"))
    return higher


def prove(rows: DataFrame, group: str, order: Sequence[str], leaf_col: str = "leaf", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """`rows` with `subroot` (the root of their group's tree), `root`, and `path`: for each step from
    the leaf up to the root, the digests to its left and right, empty where it has no sibling.

    Leaves of a group follow `order`, groups their value; nulls come first and are a group of their
    own, and rows that tie follow their leaves. Repeated rows are leaves of their own. Columns of
    `rows` called subroot, root or path are replaced; an empty table has no root and gives no rows.
    """
    order_names = [f"order_{i}" for i in range(len(order))]
    leaves = rows.select(F.col(group).alias("tree"), F.col(leaf_col).alias("node"), F.struct(*rows.columns).alias("row"),
                         *[F.col(c).alias(name) for c, name in zip(order, order_names)])
    tiers = _tiers(_numbered(leaves, order_names), block_levels)
    groups = _roots(tiers, block_levels).select(F.lit(0).alias("tree"), "node", F.struct("tree", "tier").alias("row"))
    top = _tiers(_numbered(groups, ["row"]), block_levels)
    end = _roots(top, block_levels).select("tree", "tier", F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.array("node").alias("roots"))
    above = _proofs(top, end).select("row.*", "path", F.concat(F.array("node"), "roots").alias("roots"))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "path")]
    return _proofs(tiers, written(above, "group-proofs")).select(*kept, F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "path")


def siblings(path: Column) -> Column:
    """All digests of a proof, from the leaf's sibling up, as one string."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def folded(node: Column, path: Column) -> Column:
    """The root that a leaf leads to by its proof: the dataset's root, unless the row was changed."""
    return F.aggregate(path, node, lambda low, step: F.sha2(F.concat(step["left"], low, step["right"]), 256))
