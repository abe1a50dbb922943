"""A Merkle manifest of a dataset: every row can be proved to belong to one root.

Rows become leaves, the leaves of a group one tree, and the groups' roots the
leaves of the tree on top.  A tree is built in aligned blocks of ``BLOCK``
nodes.  A block keeps each of its levels as one string of hexadecimal digests,
so parents are hashes of fixed-width substrings, and the substrings beside a
node's own are its part of a proof.  The blocks' top digests are the nodes of
the next tier, until one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adyield.llm.names import others
from adyield.session import materialize, stored

#: Levels and nodes of a block; two neighbours have one parent.
LEVELS = 8
BLOCK = 1 << LEVELS
#: Characters of a digest.
WIDTH = 64


def digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def leaf(*values: Column | str) -> Column:
    """Digest of a row: each value as ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(start: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of a proof."""
    return F.aggregate(proof, start, lambda node, beside: digest(F.concat(beside["left"], node, beside["right"])))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one string, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _placed(nodes: DataFrame) -> DataFrame:
    """Nodes (``tree``, ``place``, ``digest``, ``row``) with ``at``, their position in the tree from 0, and ``size`` of the tree.

    Rows are sorted over ranges, and each tree's rows are counted in each
    range, so that no task holds a tree.
    """
    order = ["tree", "place", "digest"]
    ranged = nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("n", F.monotonically_increasing_id())
    ranged = materialize(ranged.withColumn("part", F.shiftright("n", 33)))
    runs = ranged.groupBy("part", "tree").agg(F.min("n").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = stored(runs.select("part", "tree", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")), "merkle-runs")
    return ranged.join(runs, ["part", "tree"]).select("tree", (F.col("n") + F.col("shift")).alias("at"), "size", "digest", "row")


def _parents(level: Column) -> Column:
    """The level above, from a level's digests in one binary string; a last node without a neighbour has a parent of its own."""
    pairs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (2 * WIDTH)).cast("int"))
    return F.encode(F.array_join(F.transform(pairs, lambda i: F.sha2(F.substring(level, i * 2 * WIDTH + 1, F.lit(2 * WIDTH)), 256)), ""), "UTF-8")


def _beside(levels: Column, at: Column) -> Column:
    """The flanks of a node on each of its block's levels below the top."""
    def flanks(level: Column, k: Column) -> Column:
        own = F.call_function("shiftright", at, k)
        odd = own.bitwiseAND(1) == 1

        def text(place: Column) -> Column:
            return F.decode(F.substring(level, place * WIDTH + 1, F.lit(WIDTH)), "UTF-8")

        return F.struct(F.when(odd, text(own - 1)).otherwise("").alias("left"), F.when(odd, F.lit("")).otherwise(text(own + 1)).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), flanks)


def _proved(nodes: DataFrame, grouped: bool) -> DataFrame:
    """Nodes (``tree``, ``at``, ``size``, ``digest``, ``row``) with ``subroot`` of their tree, ``root`` above it and ``proof``.

    ``grouped`` says that the trees' roots are the leaves of one more tree.
    """
    # Only a tree of a single block can come to its root inside it.
    levels = F.when(F.col("size") > BLOCK, LEVELS).when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    whole = F.encode(F.array_join("members.digest", ""), "UTF-8")
    built = F.aggregate(F.array_repeat(F.lit(0), levels), F.array(whole), lambda acc, _: F.concat(acc, F.array(_parents(F.element_at(acc, -1)))))
    blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")) \
        .agg(F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("members"))
    blocks = stored(blocks.select("tree", "block", "size", F.transform("members", lambda m: m["row"]).alias("rows"), built.alias("levels")), "merkle-blocks")
    top = F.decode(F.element_at("levels", -1), "UTF-8")
    largest = blocks.agg(F.max("size")).first()[0] or 0
    if largest > BLOCK:
        tops = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), top.alias("digest"), F.col("block").alias("row"))
        above = _proved(tops, grouped).withColumnRenamed("row", "block")
        blocks = blocks.join(above, ["tree", "block"])
    elif grouped:
        tops = blocks.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), top.alias("digest"), F.col("tree").alias("row"))
        above = _proved(_placed(tops), False).select(F.col("row").alias("tree"), "digest", "root", "proof").withColumnRenamed("digest", "subroot")
        blocks = blocks.join(above, "tree")
    else:
        blocks = blocks.withColumns({"subroot": top, "root": top, "proof": F.array().cast("array<struct<left:string,right:string>>")})
    members = F.transform("rows", lambda row, k: F.struct(
        row.alias("row"), F.decode(F.substring(F.element_at("levels", 1), k * WIDTH + 1, F.lit(WIDTH)), "UTF-8").alias("digest"),
        F.concat(_beside(F.col("levels"), k), F.col("proof")).alias("proof")))
    return blocks.select("tree", "subroot", "root", F.explode(members).alias("m")).select("tree", "m.row", "m.digest", "subroot", "root", "m.proof")


def prove(leaves: DataFrame, group: str = "lang", order: str = "doc_id", digests: str = "leaf") -> DataFrame:
    """Adds ``subroot``, the root of the row's group, ``root`` of all, and ``proof``, which leads from the leaf to it.

    ``leaves`` has a digest for each row, made by :func:`leaf`, in the column
    ``digests``; its other columns stay and should be narrow, since a block's
    rows are held together.  In a group, rows stand in order of ``order`` (null
    first), repeated ones in order of their digests; groups stand in order of
    their names, null first.  A proof has a pair (left, right) for each level:
    what stands beside the node there, empty where it has no neighbour.  Columns
    named like a result are replaced.  An empty table gives an empty result.
    """
    kept = others(leaves, "subroot", "root", "proof")
    nodes = leaves.select(F.struct(F.col(group).alias("name")).alias("tree"), F.col(order).alias("place"), F.col(digests).alias("digest"),
                          F.struct(*kept).alias("row"))
    return _proved(_placed(materialize(nodes)), True).select("row.*", "subroot", "root", "proof")
