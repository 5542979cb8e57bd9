"""The prefix tree of conversations: which openings they share.

Every distinct sequence of first turns is a node, from the root without turns.
A node is named by its smallest conversation and its depth. Two 64-bit hashes
tell sequences apart: the running XOR of a hash of each turn and its place.

Totals over whole subtrees come from tree contraction. Rounds of joins compress
each chain of only children into one step and rake the leaves into their
parents, until only the root is left; the compressed nodes then get their totals
back in reverse order. The number of rounds grows with the logarithm of the
tree's size, however long a conversation is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["conv_id", "depth"]


def _hashes(*columns: Column) -> list[Column]:
    return [F.xxhash64(F.lit(seed), *columns) for seed in (1, 2)]


def openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, last_a, last_b, words): each conversation's
    openings from depth 0 on, named by two hashes, with the hashes of the
    opening one turn shorter and the number of words of the last text."""
    empty = F.lit("")
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = said.withColumn("depth", F.row_number().over(order).cast("long"))
    a, b = _hashes(F.col("depth"), F.col("role"), F.col("text"))
    placed = placed.select("conv_id", "depth", a.alias("own_a"), b.alias("own_b"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumns({"a": F.bit_xor("own_a").over(so_far), "b": F.bit_xor("own_b").over(so_far)})
    zero = F.lit(0).cast("long")
    root = conversations.where("conv_id is not null").select(
        "conv_id", *[zero.alias(c) for c in ("depth", "a", "b")], *[F.lit(None).cast("long").alias(c) for c in ("last_a", "last_b")], zero.alias("words"))
    return root.unionByName(placed.select(
        "conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("last_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("last_b"), "words"))


def _nodes(found: DataFrame) -> DataFrame:
    """One row per distinct opening, with the smallest conversation of its parent."""
    nodes = found.groupBy("depth", "a", "b", "last_a", "last_b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words")).checkpoint()
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("last_a"), F.col("b").alias("last_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, ["depth", "last_a", "last_b"], "left")


def subtree_sums(tree: DataFrame, measures: list[str]) -> DataFrame:
    """(node, measures): each measure summed over the node's whole subtree, its
    own value included. ``tree`` has (node, parent, measures); a parent of null
    marks a root, and every other parent must be a node."""
    def plus(*sides: str) -> list[Column]:
        return [sum((F.coalesce(f"{side}.{m}", F.lit(0)) for side in sides), F.lit(0)).cast("long").alias(m) for m in measures]

    def sums(frame: DataFrame, key: str) -> DataFrame:
        return frame.groupBy(key).agg(*[F.sum(m).alias(m) for m in measures])

    live = tree.select("node", "parent", *[F.col(m).cast("long").alias(m) for m in measures]).checkpoint()
    raked, chains = [], []
    while not live.isEmpty():
        # Compress: an only child's parent points at it; pointers double until each leads to the chain's end.
        single = live.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n"), F.min("node").alias("next")).where("n = 1")
        steps = live.join(single.select(F.col("parent").alias("node"), "next"), "node").checkpoint()
        moving, ended = steps.select("node", "next", *measures), None
        while True:
            on = moving.alias("x").join(moving.alias("y"), F.col("x.next") == F.col("y.node"), "left").select(
                "x.node", F.coalesce("y.next", "x.next").alias("next"), F.col("y.node").isNotNull().alias("moved"), *plus("x", "y")).checkpoint()
            moving = on.drop("moved")
            if on.where("moved").isEmpty():
                break
        chains.append(moving)
        # The end of each chain hangs under the parent of its top, which gets what the chain held.
        tops = (moving.join(steps.select("node", "parent"), "node")
                .join(steps.select(F.col("node").alias("parent"), F.lit(True).alias("inner")), "parent", "left").where("inner is null"))
        lifted = tops.select(F.col("next").alias("node"), F.col("parent").alias("above"), F.lit(True).alias("lifted"))
        rest = (live.join(steps.select("node"), "node", "left_anti").join(lifted, "node", "left")
                .withColumn("parent", F.when(F.col("lifted"), F.col("above")).otherwise(F.col("parent"))).drop("above", "lifted"))
        held = sums(tops.where("parent is not null"), "parent").withColumnRenamed("parent", "node")
        rest = rest.alias("x").join(held.alias("y"), "node", "left").select("node", "parent", *plus("x", "y")).checkpoint()
        # Rake: leaves are done and add their totals to their parents.
        inner = rest.select(F.col("parent").alias("node")).where("node is not null").distinct()
        leaves = rest.join(inner, "node", "left_anti").checkpoint()
        raked.append(leaves.select("node", *measures))
        gained = sums(leaves.where("parent is not null"), "parent").withColumnRenamed("parent", "node")
        live = (rest.join(inner, "node", "left_semi").alias("x").join(gained.alias("y"), "node", "left")
                .select("node", "parent", *plus("x", "y")).checkpoint())
    totals = tree.select("node", *[F.col(m).cast("long").alias(m) for m in measures]).limit(0)
    for leaves, chain in zip(reversed(raked), reversed(chains)):
        totals = totals.union(leaves)
        ends = totals.withColumnRenamed("node", "next")
        totals = totals.union(chain.alias("x").join(ends.alias("y"), "next").select("x.node", *plus("x", "y"))).checkpoint()
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree's nodes and where each conversation ends.

    ``turns`` has (conv_id, turn, role, text); they are ordered by turn, role
    and text, null turns first, and null roles and texts are empty.
    ``conversations`` lists conversations in a column conv_id, such as those
    without turns, which end at the root; by default, those that have turns.
    Rows without a conv_id belong to no conversation. Without conversations
    there is no node.

    Nodes: conv_id (the smallest that begins like this), depth (number of
    turns), parent_conv_id (null for the root), n_convs, n_children, n_leaves
    (in the subtree, a leaf counts itself) and saved_tokens: the words that
    needn't be computed again if shared turns are computed once, summed over
    the subtree. Ends: (conv_id, depth, ended), the node's name and the
    conversation that ends there.
    """
    shared_dir(turns.sparkSession)
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    found = openings(turns, ids.distinct()).checkpoint()
    nodes = _nodes(found).checkpoint()
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    tree = nodes.select(
        F.struct("conv_id", "depth").alias("node"),
        F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))).alias("parent"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_sums(tree, ["n_leaves", "saved_tokens"]).select("node.*", "n_leaves", "saved_tokens")
    last = found.groupBy(F.col("conv_id").alias("ended")).agg(F.max_by(F.struct("depth", "a", "b"), "depth").alias("last")).select("ended", "last.*")
    ends = last.join(nodes.select("conv_id", "depth", "a", "b"), ["depth", "a", "b"]).select("conv_id", "depth", "ended")
    return nodes.join(totals, NODE).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends
