"""Near-duplicate documents by an LSH forest over MinHash signatures, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm import words
from formbook.llm.components import connected_components
from formbook.llm.picking import maybe_in
from formbook.llm.store import stored
from formbook.llm.words import U64, mix

TREES, DEPTH = 16, 8  #: sorted signature orders, and MinHash values in each
LEAST_SHARED = 3  #: leading values two neighbours share at least
REACH = 8  #: following rows of an order that a row is held against
CLOSEST = 3  #: candidates that a set is held against first
SALTED = 4096  #: rows with the same shingle that one task holds others against


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A shingle is ``size`` words in a row; a shorter text is one shingle; a text without words has none.
    """
    for _, part in words.slices(texts):
        found = words.split(part, words.INK)
        one = words.hashes(found)
        rolled = np.zeros(max(0, len(one) - size + 1), U64)
        for k in range(size):
            rolled = mix(rolled + one[k : k + len(rolled)] + U64(k + 1))
        for a, b in pairwise(found.first):
            own = rolled[a : b - size + 1]
            if 0 < b - a < size:
                own = np.zeros(1, U64)
                for h in one[a:b]:
                    own = mix(own + h + U64(b - a << 32))
            own = np.sort(own if b > a else own[:0])
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


_SEEDS = mix(np.arange(1, TREES * DEPTH + 1, dtype=U64)) | U64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Sixteen bits of each MinHash value, below the leading ones, which are zero in long texts."""
    least = np.full(len(_SEEDS), 2**64 - 1, U64)
    for k in range(0, len(shingles), 256):
        np.minimum(least, (_SEEDS[:, None] * shingles[None, k : k + 256]).min(axis=1), out=least)
    return (least >> U64(32)).astype(np.uint16)


def _set_id(shingles: np.ndarray) -> bytes:
    return b"".join(int(x).to_bytes(8, "big") for x in (shingles.sum(dtype=U64), mix(shingles ^ U64(0x5851F42D4C957F2D)).sum(dtype=U64)))


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, sets, signatures, bits = [], [], [], []
        for own in shingle_sets(batch.column("text"), size):
            n.append(len(own))
            sets.append(_set_id(own))
            values = signature(own)
            signatures.append(values.tobytes())
            bits.append(np.packbits(values & 1).tobytes())
        found = [pa.array(n, pa.int64()), *(pa.array(x, pa.binary()) for x in (sets, signatures, bits))]
        yield pa.record_batch([batch.column("doc_id"), *found], ["doc_id", "n_shingles", "set_id", "signature", "bits"])


def _most_apart(percent: int, deviations: int = 6) -> int:
    """Bits in which two signatures may differ at a similarity of ``percent``, with so many standard deviations to spare.

    The last bits of two MinHash values agree if the values do, and else in half of all cases.
    """
    differ = (1 - percent / 100) / 2
    n = TREES * DEPTH
    return int(n * differ + deviations * (n * differ * (1 - differ)) ** 0.5)


def _neighbours(batches: Iterator[pa.RecordBatch], most: int, margins: bool) -> Iterator[pa.RecordBatch]:
    """Pairs among sorted rows of one partition, then with ``margins`` its first and last rows."""
    names = ["a", "b", "apart", "crowded", "tree", "key", "node", "bits"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.int32(), pa.binary(), pa.int64(), pa.binary()]
    tail, head = None, None
    for batch in batches:
        rows = pa.Table.from_batches([batch.select(names[4:])])
        head = rows.slice(0, REACH) if head is None else head if len(head) == REACH else pa.concat_tables([head, rows]).slice(0, REACH)
        old = len(tail) if tail is not None else 0
        rows = pa.concat_tables([tail, rows]).combine_chunks() if old else rows
        node, tree = rows["node"].to_numpy(), rows["tree"].to_numpy()
        values = np.frombuffer(b"".join(rows["key"].to_pylist()), np.uint16).reshape(-1, DEPTH)
        bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), U64).reshape(len(rows), -1)
        crowded = np.zeros(len(rows), bool)
        for step in range(min(REACH, len(rows) - 1), 0, -1):
            shared = np.logical_and.accumulate(values[step:] == values[:-step], axis=1).sum(axis=1)
            close = np.flatnonzero((shared >= LEAST_SHARED) & (tree[step:] == tree[:-step]))
            close = close[close + step >= old]
            # More rows than the reach may share as much, before as well as after: a row paired with itself says so.
            if step == REACH:
                crowded[close] = crowded[close + step] = True
            own = node[crowded] if step == REACH else node[:0]
            apart = np.bitwise_count(bits[close] ^ bits[close + step]).sum(axis=1)
            close, apart = close[apart <= most], apart[apart <= most]
            a, b = np.append(node[close], own), np.append(node[close + step], own)
            apart = np.append(apart, np.zeros(len(own), apart.dtype))
            both = np.append(crowded[close] & crowded[close + step], np.ones(len(own), bool))
            found = (np.minimum(a, b), np.maximum(a, b), apart, both)
            yield pa.record_batch([pa.array(x, k) for x, k in zip(found, kinds, strict=False)] + [pa.nulls(len(a), k) for k in kinds[4:]], names)
        tail = rows.slice(max(0, len(rows) - REACH))
    if margins and head is not None:
        for rows in (head, tail):
            rows = rows.combine_chunks()
            yield pa.record_batch([pa.nulls(len(rows), k) for k in kinds[:4]] + [rows[c].combine_chunks().cast(k) if rows[c].num_chunks else pa.nulls(0, k) for c, k in zip(names[4:], kinds[4:], strict=True)], names)


_PAIRS = "a long, b long, apart int, crowded boolean, tree int, key binary, node long, bits binary"


def _keys() -> Column:
    """The sort keys of every order: eight values of the signature each."""
    value = [F.substring("signature", i * 2 + 1, 2) for i in range(TREES * DEPTH)]
    return F.array(*(F.struct(F.lit(t).alias("tree"), F.concat(*value[t * DEPTH : (t + 1) * DEPTH]).alias("key")) for t in range(TREES)))


def candidates(spark: SparkSession, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b, apart, crowded)`` of ``sets(node, signature, bits)`` that lie close in one of the sorted orders.

    Every order sorts the signatures by eight of their values over all partitions. A row is held
    against the next rows of the order and becomes a candidate with those that share the longest
    prefixes, three values at least: in a crowded region this asks for deep agreement, in a sparse
    one for little. The few rows at the margins of neighbouring partitions are compared once more.
    A row in a region so crowded that others may share as much is paired with itself; of two rows that
    share three values in an order and were not compared there, both are. ``apart`` counts the bits in
    which two signatures differ; pairs with too many for ``percent`` are left out.
    """
    order = ["tree", "key", "node"]
    rows = sets.select("node", "bits", F.explode(_keys()).alias("x")).select("x.tree", "x.key", "node", "bits")
    near = partial(_neighbours, most=_most_apart(percent))
    found = stored(spark, rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(partial(near, margins=True), _PAIRS))
    margins = found.where("node IS NOT NULL").select(*order, "bits").distinct().coalesce(1).sortWithinPartitions(*order)
    pairs = found.where("node IS NULL").unionAll(margins.mapInArrow(partial(near, margins=False), _PAIRS))
    return stored(spark, pairs.groupBy("a", "b").agg(F.min("apart").alias("apart"), F.max("crowded").alias("crowded")))


def _shingles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, part in words.slices(batch.column("text")):
            nodes, sets = [], []
            own = batch.slice(at, len(part))
            for node, wanted, found in zip(own.column("node").to_pylist(), own.column("set_id").to_pylist(), shingle_sets(part, size), strict=True):
                if _set_id(found) == wanted:
                    nodes.append(node)
                    sets.append(found.view(np.int64))
            yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """``a, b, apart, one, other``: the pairs whose ends lie in different components, with the components' roots."""
    for end, name in (("a", "one"), ("b", "other")):
        pairs = pairs.join(roots.select(F.col("node").alias(end), F.col("root").alias(name)), end)
    return stored(pairs.sparkSession, pairs.where("one != other"))


def _shingled(docs: DataFrame, sets: DataFrame, size: int) -> DataFrame:
    """``node, shingles`` of ``sets(node, doc_id, set_id)``, from the texts in ``docs``."""
    texts = maybe_in(docs, sets).join(sets.select("node", "doc_id", "set_id"), "doc_id").select("node", "set_id", "text")
    return stored(docs.sparkSession, texts.mapInArrow(partial(_shingles, size=size), "node long, shingles array<long>").dropDuplicates(["node"]))


def _joined(shingles: DataFrame, roots: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """``roots`` after joining the components that ``pairs(a, b, one, other)`` link.

    A pair is a link if its whole shingle sets are similar enough.
    """
    spark = shingles.sparkSession
    for end, name in (("a", "x"), ("b", "y")):
        pairs = pairs.join(shingles.select(F.col("node").alias(end), F.col("shingles").alias(name)), end)
    common = F.size(F.array_intersect("x", "y"))
    links = stored(spark, pairs.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select(F.col("one").alias("a"), F.col("other").alias("b")))
    if links.isEmpty():
        return roots
    joined = connected_components(links).select(F.col("node").alias("root"), F.col("root").alias("new"))
    return stored(spark, roots.join(joined, "root", "left").select("node", F.coalesce("new", "root").alias("root")))


def _confirmed(docs: DataFrame, sets: DataFrame, roots: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``roots`` after joining what the candidates ``pairs(a, b)`` link; only pairs between components are read."""
    pairs = _apart(pairs, roots)
    if pairs.isEmpty():
        return roots
    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    involved = stored(docs.sparkSession, sets.select("node", "doc_id", "set_id").join(involved, "node"))
    return _joined(_shingled(docs, involved, shingle), roots, pairs, percent)


def crossing_pairs(shingles: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b, one, other)`` of ``shingles(node, shingles)`` in different components; no link is missing.

    A prefix filter: with all shingles in one fixed order, two similar sets share one of their first
    few. Shingles of a single component come first in that order, then those of few components. They
    link nothing, so a set whose shingles are mostly its component's own drops out at once. The
    largest component that holds a shingle is not held against itself, and its rows are dealt out by salt.
    """
    sets = shingles.join(roots, "node").withColumn("n", F.size("shingles"))
    every = sets.select("node", "root", "n", F.explode("shingles").alias("shingle"))
    held = every.groupBy("shingle", "root").agg(F.count("*").alias("rows"))
    held = held.groupBy("shingle").agg(F.count("*").alias("spread"), F.sum("rows").alias("rows"), F.max_by("root", F.struct("rows", "root")).alias("main")).where("spread > 1")
    shared = every.join(held, "shingle").groupBy("node", "root", "n").agg(F.sort_array(F.collect_list(F.struct("spread", "shingle", "main", "rows"))).alias("shared"))
    least = F.ceil(F.col("n") * percent / 100).cast("int")
    shared = shared.withColumn("first", F.size("shared") - least + 1).where("first > 0")
    # ``left`` counts the shingles from this one to the end of the set: two sets share no more than that after their first common one.
    first = shared.select("node", "root", "n", F.size("shared").alias("known"), F.posexplode(F.slice("shared", F.lit(1), F.col("first"))).alias("at", "x"))
    first = stored(shingles.sparkSession, first.select("node", "root", "n", (F.col("known") - F.col("at")).alias("left"), "x.shingle", "x.main", (F.col("x.rows") / SALTED).cast("int").alias("salts")))
    one = first.where("root != main").withColumn("salt", F.explode(F.sequence(F.lit(0), "salts"))).alias("one")
    other = first.withColumn("salt", F.pmod(F.xxhash64("node"), F.col("salts") + 1).cast("int")).alias("other")
    near = f"least(one.left, other.left) * {100 + percent} >= {percent} * (one.n + other.n)"
    once = "one.root != other.root AND (other.root = other.main OR one.node < other.node)"
    pairs = one.join(other, F.expr(f"one.shingle = other.shingle AND one.salt = other.salt AND {once} AND {near}"))
    return pairs.select(F.col("one.node").alias("a"), F.col("other.node").alias("b"), F.col("one.root").alias("one"), F.col("other.root").alias("other")).distinct()


def _components(docs: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``node, root`` of all sets.

    Each set is first held against the most similar of its candidates before it; that joins nearly all
    of a group with a few comparisons a set. Pairs that still lie in different components follow, so a
    pair goes unconfirmed only where its ends are joined already. Sets in crowded regions have
    neighbours beyond the reach of the sorted orders; an exact join finds every link among them that
    still joins two components. Pairs of such sets are left to it, but for those that are probably links.
    """
    spark = docs.sparkSession
    pairs = candidates(spark, sets, percent)
    roots = sets.select("node", F.col("node").alias("root"))
    nearest = F.slice(F.array_sort(F.collect_list(F.struct("apart", "a"))), 1, CLOSEST)
    closest = pairs.where("a != b").groupBy("b").agg(F.explode(nearest).alias("x")).select("x.a", "b")
    roots = _confirmed(docs, sets, roots, closest, shingle, percent)
    roots = _confirmed(docs, sets, roots, pairs.where(~F.col("crowded") | (F.col("a") != F.col("b")) & (F.col("apart") <= _most_apart(percent, 0))), shingle, percent)
    crowded = stored(spark, sets.join(pairs.where("a = b").select(F.col("a").alias("node")).distinct(), "node").select("node", "doc_id", "set_id"))
    if crowded.isEmpty():
        return roots
    shingles = _shingled(docs, crowded, shingle)
    return _joined(shingles, roots, stored(spark, crossing_pairs(shingles, roots, percent)), percent)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate component of every row of ``docs(doc_id, text)``.

    Two documents are linked if their sets of ``shingle``-word shingles have a Jaccard similarity of
    ``percent`` or more; a component is everything reachable over links. Returns ``doc_id,
    n_shingles, component_id, kept``: the component's smallest doc_id, and whether this row is it.

    Equal sets are folded before any comparison, so thousands of copies cost as much as one.
    Sorted signatures propose pairs, and whole shingle sets confirm them.

    Null and empty texts and texts of white space have no shingles and stand alone. Repeated rows
    are copies of each other. Rows without doc_id are grouped like others; a component of such rows
    alone has no component_id and is kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    sketches = stored(spark, docs.mapInArrow(partial(_sketch, size=shingle), "doc_id long, n_shingles long, set_id binary, signature binary, bits binary"))
    sets = sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("bits").alias("bits"))
    sets = stored(spark, sets.withColumn("node", F.monotonically_increasing_id()))

    roots = _components(docs, sets, shingle, percent)
    classes = sets.drop("signature", "bits").join(roots, "node")
    least = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = classes.join(least, "root").select("set_id", "component_id")
    rows = sketches.drop("signature", "bits").join(classes, "set_id", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle=3, percent=85)
