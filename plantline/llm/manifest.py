"""A Merkle manifest of a corpus: one hash for all documents, and a short proof for each.

Every document is a leaf.  The leaves of one group, a language say, form a tree
in which each node hashes up to ``FANOUT`` consecutive nodes, and the roots of
the groups form another tree above.  A reader who knows only the top hash can
check one document from its leaf and the siblings on its way up.

A level is one aggregate: the children of a parent are spread over ``FANOUT``
slot columns.  The hash of all columns together is the parent; the columns
without a child's own are its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.llm.numbering import number_in_order
from plantline.llm.storage import cut

#: Children of a node.
FANOUT = 8

#: The document columns that a leaf covers, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

SLOTS = [f"slot{i}" for i in range(FANOUT)]


def leaf_hash(fields: list[Column]) -> Column:
    """SHA-256 of the values, each with its length in UTF-8 bytes before it; a null is ``-``."""

    def framed(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[framed(f.cast("string")) for f in fields]), 256)


def joined_hashes(slots: list[str]) -> Column:
    """The hashes of the filled slots, one after the other."""
    return F.concat_ws("", *[F.col(s)["hash"] for s in slots])


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels of every tree from the leaves up, and the root of each tree.

    ``nodes`` has ``tree``, ``nth`` (place in the tree from 0), ``of`` (nodes in
    the tree) and ``node``, a struct of ``hash`` and ``row``.  A tree of one
    node is its own root.  Roots have ``tree``, ``depth`` and ``node``.
    """
    no_row = F.lit(None).cast(nodes.schema["node"].dataType["row"].dataType)
    largest = nodes.agg(F.max("of")).first()[0] or 0
    levels = []
    roots = nodes.where("of = 1").select("tree", F.lit(0).alias("depth"), "node")
    while largest > 1:
        in_slot = [F.max(F.when(F.col("nth") % FANOUT == i, F.col("node"))).alias(s) for i, s in enumerate(SLOTS)]
        parents = nodes.where("of > 1").groupBy("tree", F.expr(f"nth div {FANOUT}").alias("nth"), "of").agg(*in_slot)
        levels.append(cut(parents))
        node = F.struct(F.sha2(joined_hashes(SLOTS), 256).alias("hash"), no_row.alias("row")).alias("node")
        nodes = levels[-1].select("tree", "nth", F.expr(f"(of + {FANOUT - 1}) div {FANOUT}").alias("of"), node)
        roots = roots.unionByName(nodes.where("of = 1").select("tree", F.lit(len(levels)).alias("depth"), "node"))
        largest = -(-largest // FANOUT)
    return levels, roots


def descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves of every tree with ``path``, the siblings of each node on the way up.

    ``roots`` has ``tree``, ``depth``, ``node``, the ``path`` above it and
    ``top``, which all its leaves get.  A step of a path holds the hashes
    ``before`` and ``after`` the node, joined.
    """
    columns = ["tree", "nth", "node", "path", "top"]
    roots = roots.withColumn("nth", F.lit(0).cast("long"))
    nodes = roots.where(F.col("depth") == len(levels)).select(columns)
    for height in range(len(levels) - 1, -1, -1):
        children = [
            F.struct(
                F.col(s).alias("node"),
                F.struct(joined_hashes(SLOTS[:i]).alias("before"), joined_hashes(SLOTS[i + 1 :]).alias("after")).alias("step"),
            )
            for i, s in enumerate(SLOTS)
        ]
        opened = levels[height].join(nodes.drop("node"), ["tree", "nth"]).select("tree", "nth", "path", "top", F.posexplode(F.array(*children)))
        below = opened.where("col.node is not null").select(
            "tree",
            (F.col("nth") * FANOUT + F.col("pos")).alias("nth"),
            F.col("col.node").alias("node"),
            F.concat(F.array("col.step"), "path").alias("path"),
            "top",
        )
        nodes = below.unionByName(roots.where(F.col("depth") == height).select(columns))
    return nodes


def folded(leaf: Column, path: Column) -> Column:
    """The top hash that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda h, step: F.sha2(F.concat(step["before"], h, step["after"]), 256))


def path_hash(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def build_manifest(docs: DataFrame, received: dict[str, Column] | None = None, group: str = "lang") -> DataFrame:
    """One row per document with its leaf, the root of its group, the top hash and its path.

    ``docs`` needs the columns ``FIELDS``; others are ignored.  Documents stand
    in the order of ``doc_id`` within their ``group``, groups in the order of
    their UTF-8 bytes with null first.  ``received`` names expressions over
    ``docs`` that replace fields: the values of a copy to be checked.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``path`` and
    ``received_leaf``, the leaf of the copy.  The copy is intact if
    ``folded(received_leaf, path)`` equals ``root``.  Null and empty texts have
    different leaves.  Repeated rows are a leaf each.  An empty table gives an
    empty result.
    """
    now = [(received or {}).get(f, F.col(f)) for f in FIELDS]
    # "-" sorts before "=", so the null group is first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = cut(docs.select(tree.alias("tree"), "doc_id", leaf_hash([F.col(f) for f in FIELDS]).alias("hash"), leaf_hash(now).alias("received_leaf")))
    row = F.struct("doc_id", "received_leaf").alias("row")
    nodes = number_in_order(leaves, "tree", ["doc_id", "hash"]).select("tree", "nth", "of", F.struct("hash", row).alias("node"))
    levels, roots = climb(nodes)

    group_row = F.struct("tree", "depth", F.col("node.row").alias("leaf_row")).alias("row")
    groups = cut(roots.select(F.lit("all").alias("forest"), "tree", F.struct(F.col("node.hash").alias("hash"), group_row).alias("node")))
    upper = number_in_order(groups, "forest", ["tree"]).select(F.col("forest").alias("tree"), "nth", "of", "node")
    upper_levels, top = climb(upper)
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    subroots = descend(upper_levels, top.select("*", no_path.alias("path"), F.col("node.hash").alias("top")))

    start = subroots.select(
        F.col("node.row.tree").alias("tree"),
        F.col("node.row.depth").alias("depth"),
        F.struct(F.col("node.hash").alias("hash"), F.col("node.row.leaf_row").alias("row")).alias("node"),
        "path",
        F.struct(F.col("node.hash").alias("subroot"), F.col("top").alias("root")).alias("top"),
    )
    return descend(levels, cut(start)).select(
        F.col("node.row.doc_id").alias("doc_id"), F.col("node.hash").alias("leaf"), "top.subroot", "top.root", "path", F.col("node.row.received_leaf").alias("received_leaf")
    )
