"""The prefix tree of conversations with totals for every node, grouped exactly only where turns may be shared.

Most conversations leave the openings they share with others after a few turns. A count-min sketch of
all prefixes never counts too few, so a prefix that it counts once belongs to one conversation. The rest
of that conversation is a chain whose nodes are known at once; only prefixes before it are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.store import stored

ROWS = 2  #: counters of the sketch that each prefix adds to
WIDTHS = 1 << 12, 1 << 22  #: least and most counters in a row; beyond, more prefixes are grouped exactly
PART = 1 << 12  #: counters that partial sketches are summed by
MOST = 2**32 - 1  #: a counter stops here
SALTED = 1024  #: rows that look up the same parent in one task
CHUNK = 4096  #: conversation ids that are written out together
NODE = "conv_id long, depth int, node binary, chars long, last boolean"


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all turns up to each one; rows come sorted by conversation and depth."""
    digest = b""
    for batch in batches:
        nodes = []
        for depth, turn in zip(batch.column("depth").to_pylist(), batch.column("turn").to_pylist(), strict=True):
            digest = hashlib.blake2b((digest if depth > 1 else b"") + turn, digest_size=16).digest()
            nodes.append(digest)
        yield pa.record_batch([batch.column("conv_id"), batch.column("depth"), pa.array(nodes, pa.binary()), batch.column("chars"), batch.column("last")], ["conv_id", "depth", "node", "chars", "last"])


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row for each turn of each conversation; ``node`` names the tree node that it leads to."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select("conv_id", F.col("turn").alias("number"), turn.alias("turn"), F.length(text).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy("number", "turn")
    rows = rows.select("conv_id", F.row_number().over(order).alias("depth"), "turn", "chars", F.lead(F.lit(True), 1, False).over(order).alias("more"))
    return rows.select("conv_id", "depth", "turn", "chars", (~F.col("more")).alias("last")).mapInArrow(_chained, NODE)


def _cells(nodes: pa.Array, width: int) -> np.ndarray:
    """The counters of each node, a row of the sketch after the other."""
    words = np.frombuffer(b"".join(nodes.to_pylist()), np.uint64).reshape(-1, ROWS)
    return (words % np.uint64(width)).astype(np.int64).T + np.arange(ROWS)[:, None] * width


def _parts(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at, part in enumerate(table.reshape(-1, PART)):
        if part.any():
            yield pa.record_batch([pa.array([at]), pa.array([np.minimum(part, MOST).astype(np.uint32).tobytes()], pa.binary())], ["part", "counts"])


def _counted(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    table = np.zeros(ROWS * width, np.uint64)
    for batch in batches:
        np.add.at(table, _cells(batch.column("node"), width).ravel(), np.uint64(1))
    yield from _parts(table)


def _summed(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    table = np.zeros(ROWS * width, np.uint64)
    for batch in batches:
        for at, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            table[at * PART : (at + 1) * PART] += np.frombuffer(counts, np.uint32)
    yield from _parts(table)


def _estimated(batches: Iterator[pa.RecordBatch], width: int, sketch: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        count = sketch.value[_cells(batch.column("node"), width)].min(axis=0)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(count.astype(np.int64))], [*batch.schema.names, "held"])


def _screened(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` with ``held``, how many conversations share the node at most, and the same of its ``parent``.

    The sketch takes 32 MB at most, whatever the number of prefixes.
    """
    spark = prefixes.sparkSession
    width = min(max(1 << (4 * prefixes.count()).bit_length(), WIDTHS[0]), WIDTHS[1])
    parts = prefixes.select("node").mapInArrow(partial(_counted, width=width), "part long, counts binary")
    sketch = np.zeros(ROWS * width, np.uint32)
    for row in parts.repartition("part").mapInArrow(partial(_summed, width=width), "part long, counts binary").toLocalIterator():
        sketch[row["part"] * PART : (row["part"] + 1) * PART] = np.frombuffer(row["counts"], np.uint32)
    found = prefixes.mapInArrow(partial(_estimated, width=width, sketch=spark.sparkContext.broadcast(sketch)), f"{NODE}, held long")
    # A node is held by no more conversations than its parent.
    along = Window.partitionBy("conv_id").orderBy("depth")
    found = found.withColumn("held", F.min("held").over(along))
    return found.select("*", F.lag("node").over(along).alias("parent"), F.lag("held").over(along).alias("parent_held"))


def _listed(batches: Iterator[pa.RecordBatch], chunk: int) -> Iterator[pa.RecordBatch]:
    """The sorted conversation ids of each node, written out in chunks."""
    for batch in batches:
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        edges = [0, *(i for i in range(1, len(ids)) if nodes[i] != nodes[i - 1]), len(ids)]
        cuts = sorted({*edges, *range(0, len(ids), chunk)})
        out = [(nodes[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(cuts, cuts[1:], strict=False)]
        kinds = pa.binary(), pa.int64(), pa.string()
        yield pa.record_batch([pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)], ["node", "conv_id", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each node's ids; its chunks come one after another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if own != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield pa.record_batch([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _ends(rows: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the conversations that end at each node.

    A digest is computed in order, so the ids of a node all pass one task; it holds one chunk of them at a time,
    and sorting and writing them is shared by all tasks.
    """
    order = ["node", "conv_id"]
    chunks = rows.where("last").select(order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(partial(_listed, chunk=CHUNK), "node binary, conv_id long, ids string")
    return chunks.repartition("node").sortWithinPartitions(*order).mapInArrow(_hashed, "node binary, ends_sha256 string")


def _shared(rows: DataFrame, tails: DataFrame) -> DataFrame:
    """Nodes of ``rows``, the prefixes that conversations may share, with all totals but the parent's name.

    ``tails`` has the first node of each chain that hangs below them. Every conversation adds to the
    nodes on its way what lies further down and is named after it: a node's own values count
    once, and totals of a subtree need no walk through the tree.
    """
    nodes = rows.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.max(c).alias(c) for c in ("depth", "chars", "held", "parent", "parent_held")))
    nodes = stored(rows.sparkSession, nodes)
    children = nodes.select("parent").unionAll(tails.select("parent")).where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    way = rows.select("conv_id", "depth", "node").join(own, ["conv_id", "depth"], "left")
    way = way.unionByName(tails.select("conv_id", "depth", F.lit(None).cast("binary").alias("node"), F.lit(1).cast("long").alias("leaf"), F.lit(0).cast("long").alias("saved")))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    way = way.select("node", *(F.sum(F.coalesce(c, F.lit(0))).over(below).alias(c) for c in ("leaf", "saved"))).where("node IS NOT NULL")
    totals = way.groupBy("node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    return nodes.join(totals, "node").join(_ends(rows), "node", "left")


def _named(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``rows`` with the ``parent_conv_id`` that ``nodes`` give their parent.

    A parent of many rows is copied, a copy for every thousand rows or so, and the rows are dealt out to them.
    """
    def copies(held: str) -> Column:
        return F.floor(F.col(held) / SALTED).cast("int")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.explode(F.sequence(F.lit(0), copies("held"))).alias("salt"))
    salt = F.pmod(F.xxhash64("conv_id"), copies("parent_held") + 1).cast("int")
    return rows.withColumn("salt", F.coalesce(salt, F.lit(0))).join(parents, ["parent", "salt"], "left")


COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each node of the prefix tree of ``turns(conv_id, turn, role, text)``.

    A node at depth d is a distinct sequence of d opening turns, and the root has none; the
    conversations that begin so are its members. ``conv_id`` and ``parent_conv_id`` are the smallest
    members of the node and its parent, ``n_convs`` counts the members, ``n_children`` the nodes right
    below and ``n_leaves`` the childless ones in the subtree. ``saved_tokens`` says how many characters
    the subtree saves by storing each shared turn once. ``ends_sha256`` digests the ids of the members
    that end here, ascending and joined by commas.

    ``conversations(conv_id)`` names conversations that may have no turns. Null roles and texts are
    empty, a null turn comes first, and turns with one number follow each other in a fixed order.
    Repeated rows are separate turns. Rows without a conv_id belong to no conversation and are left out. Other columns
    are ignored; without conversations the result is empty.
    """
    spark = turns.sparkSession
    turns = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").where("conv_id IS NOT NULL")
    prefixes = stored(spark, _prefixes(turns))
    ids = prefixes.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        ids = ids.unionAll(conversations.select(F.col("conv_id").cast("long"), F.lit(True)).where("conv_id IS NOT NULL")).groupBy("conv_id").agg(F.min("last").alias("last"))
    ids = stored(spark, ids)
    every, root = F.lit(ids.count()).cast("long"), F.lit(b"")
    top = ids.select("conv_id", F.lit(0).alias("depth"), root.alias("node"), F.lit(0).cast("long").alias("chars"), "last", every.alias("held"), F.lit(None).cast("binary").alias("parent"), F.lit(None).cast("long").alias("parent_held"))
    found = _screened(prefixes)
    first = F.col("depth") == 1
    found = stored(spark, found.withColumn("parent", F.when(first, root).otherwise(F.col("parent"))).withColumn("parent_held", F.when(first, every).otherwise(F.col("parent_held"))))

    rows = top.unionByName(found.where("held > 1"))
    chains = found.where("held = 1")
    nobody = hashlib.sha256(b"").hexdigest()
    ends = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(nobody))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    chains = chains.withColumns({"n_convs": one, "n_children": (~F.col("last")).cast("long"), "n_leaves": one, "saved_tokens": none, "ends_sha256": ends})
    inner, tails = chains.where("parent_held = 1"), chains.where((F.col("parent_held") > 1) | first)
    nodes = stored(spark, _shared(rows, tails).withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nobody))))
    needed = [c for c in COLUMNS if c != "parent_conv_id"] + ["parent", "parent_held"]
    below = _named(nodes.select(needed).unionByName(tails.select(needed)), nodes)
    inner = inner.where(~first).withColumn("parent_conv_id", F.col("conv_id"))
    return below.select(*COLUMNS).unionByName(inner.select(*COLUMNS)).withColumn("depth", F.col("depth").cast("long"))
