"""Merkle manifest of a dataset: a digest for every row, and a path that proves it against one root.

Rows form a tree for each source, and the sources' roots form one more above them. Up to three
neighbouring nodes are hashed into their parent. An aligned block of nodes keeps each of its levels
as one string of hex digests, so parents and siblings are substrings at fixed places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.store import stored

ARITY, LEVELS = 3, 6
BLOCK = ARITY**LEVELS  #: nodes whose levels are built together
HEX = 64  #: characters of a digest
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in order, each as its UTF-8 byte count, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows(tree, ...)`` with their ``place`` in the tree from 0 and the tree's ``size``.

    Rows are sorted over all partitions and counted by partition, so a tree of any size is numbered
    by many tasks.
    """
    keys = ["tree", *order]
    rows = stored(rows.sparkSession, rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()))
    rows = rows.withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = "sum(n) OVER (PARTITION BY tree ORDER BY part) - n AS before"
    parts = parts.selectExpr("tree", "part", "first", before, "sum(n) OVER (PARTITION BY tree) AS size")
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("at") - F.col("first") + F.col("before")).drop("at", "part", "first", "before")


def _parents(level: Column) -> Column:
    """The level above ``level``: a digest for each run of digests in it."""
    runs = F.sequence(F.lit(1), F.length(level), F.lit(ARITY * HEX))
    return F.array_join(F.transform(runs, lambda at: F.sha2(F.substring(level, at, F.lit(ARITY * HEX)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``tree, block, size, nodes, levels``: neighbouring ``nodes(tree, place, size, digest, ...)`` with the levels over them.

    The last level of a block is one digest. It has no more levels than its tree.
    """
    own = [c for c in nodes.columns if c not in ("tree", "place", "size")]
    block = F.floor(F.col("place") / BLOCK).alias("block")
    blocks = nodes.groupBy("tree", block).agg(F.max("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", *own))).alias("nodes"))
    steps = F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), sum((F.col("size") > ARITY**k).cast("int") for k in range(LEVELS)))
    lowest = F.array(F.array_join(F.col("nodes.digest"), "").cast("binary"))
    levels = F.aggregate(steps, lowest, lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
    return stored(nodes.sparkSession, blocks.withColumn("levels", levels))


def _climbed(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All blocks over ``nodes``, from the lowest, and ``tree, digest`` of each tree's root."""
    tiers = []
    while True:
        tiers.append(_blocks(nodes))
        nodes = tiers[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.element_at("levels", -1).cast("string").alias("digest"))
        if nodes.where("size > 1").isEmpty():
            return tiers, nodes.select("tree", "digest")


def _siblings(levels: Column, place: Column) -> Column:
    """What stands left and right of a node's ancestors in their runs, for every level but the last."""
    def flanks(level: Column, k: Column) -> Column:
        node = F.floor(place % BLOCK / F.pow(F.lit(ARITY), k)).cast("int")
        left = F.substring(level, (node - node % ARITY) * HEX + 1, node % ARITY * HEX)
        right = F.substring(level, (node + 1) * HEX + 1, (ARITY - 1 - node % ARITY) * HEX)
        return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), flanks)


def _descended(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes, as ``node``, with the ``path`` up to and the other columns of ``above(tree, place, path, ...)``."""
    more = [c for c in above.columns if c not in ("tree", "place", "path")]
    for blocks in reversed(tiers):
        blocks = blocks.join(above.select("tree", F.col("place").alias("block"), "path", *more), ["tree", "block"])
        found = F.transform("nodes", lambda node: F.struct(node.alias("node"), F.concat(_siblings(F.col("levels"), node["place"]), F.col("path")).alias("path")))
        above = blocks.select("tree", *more, F.explode(found).alias("x")).select("tree", *more, "x.node.place", "x.path", "x.node")
    return above


def dataset_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """``doc_id, leaf, path, subroot, root, received`` for every row of ``docs(doc_id, source, lang, n_chars, text)``.

    ``leaf`` digests the row, ``subroot`` all rows of its source in the order of doc_id, and ``root``
    all subroots in the order of source. ``path`` holds the siblings on the way from the leaf to the
    root, lowest first. ``received`` is a digest that the caller wants to hold against the manifest,
    an expression over ``docs``; by default the leaf itself.

    Rows without a source form a tree of their own, before all others. Nulls in other columns are
    part of the digest; rows without a doc_id come first. Repeated rows are separate leaves, and rows
    with one doc_id are ordered by their digests. A lone row is its source's subroot. Other columns
    are ignored; an empty table gives an empty result.
    """
    leaf = row_digest(*(F.col(c) for c in FIELDS))
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")
    leaves = docs.select(tree, "doc_id", leaf.alias("digest"), (leaf if received is None else received).alias("received"))
    tiers, subroots = _climbed(_placed(leaves, "doc_id", "digest", "received"))
    sources = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "source")
    upper, root = _climbed(sources)
    above = _descended(upper, root.select("tree", F.lit(0).alias("place"), F.col("digest").alias("root"), F.array().cast("array<struct<left: string, right: string>>").alias("path")))
    above = above.select(F.col("node.source").alias("tree"), F.lit(0).alias("place"), "path", F.col("node.digest").alias("subroot"), "root")
    return _descended(tiers, above).select("node.doc_id", F.col("node.digest").alias("leaf"), "path", "subroot", "root", "node.received")


def path_digest(path: Column) -> Column:
    """One digest of all siblings in a path, from the lowest level up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a row with this digest would have at the end of the path."""
    return F.aggregate(path, digest, lambda below, run: F.sha2(F.concat(run["left"], below, run["right"]), 256))


def verified_rows(manifest: DataFrame) -> DataFrame:
    """Whether each received digest in a manifest leads to its root, and the root that it does lead to."""
    rows = manifest.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), folded(F.col("received"), F.col("path")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
