"""Conversations as a prefix tree: shared opening turns are written once, depth first.

A turn is written as ``<|role|>text<|end|>`` and a newline. In texts and roles, every ``<`` that
backslashes and a bar follow gets one more backslash, so no text can hold a mark and the step can
be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.store import stored

_MARK, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|(.*?)\|>(.*?)<\|end\|>\n", re.S)
LEARNED = "assistant"  #: the role whose texts count towards the loss


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(role: str, text: str) -> str:
    return f"<|{_role(role)}|>{escape(text)}<|end|>\n"


def _role(role: str) -> str:
    """A role as written in a mark, which it cannot close."""
    return role.replace("\\", "\\\\").replace("|", "\\p")


def _plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: m[1].replace("p", "|"), role, flags=re.S)


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """The turns, as role and text, that a formatted conversation was made of."""
    return ((_plain_role(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per turn: its written form, and a digest of all turns up to it that names its tree node."""
    for batch in batches:
        for conversation in batch.to_pylist():
            digest, out = b"", []
            for turn in conversation["turns"]:
                written = render(turn["role"], turn["text"])
                digest = hashlib.blake2b(digest + written.encode(), digest_size=16).digest()
                out.append((digest, written))
            nodes, written = zip(*out, strict=True)
            yield pa.record_batch([pa.array([conversation["conv_id"]], pa.int64()), pa.array([nodes], pa.list_(pa.binary())), pa.array([written], pa.list_(pa.string()))], ["conv_id", "nodes", "written"])


def format_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The packed tree and the way back to each conversation, for ``conversations(conv_id, turn, role, text)``.

    The first table has a row per tree node: ``start`` and ``size`` of its ``written`` form in the
    packed stream, in characters; ``position``, the position id of its first character, counted along
    its own conversation; ``attends``, the stretches of the stream that its ancestors fill, as
    ``(start, past)``; and ``loss``, the stretch that counts towards the loss, null if none does. A
    character may attend to those stretches and to earlier ones of its own node. The second table has
    ``conv_id, depth, node`` for each turn of each conversation.

    Conversations that begin alike share nodes, however many there are. They are sorted by their
    nodes over all partitions; a node is written where its first conversation stands, which lays the
    tree out depth first. Running totals by partition turn that order into offsets.

    Null roles and texts are empty. Turns with one number are ordered by role and text. Rows without
    a conv_id form one conversation. An empty table gives empty tables.
    """
    spark = conversations.sparkSession
    turns = conversations.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    paths = stored(spark, grouped.mapInArrow(_paths, "conv_id long, nodes array<binary>, written array<string>"))
    ranked = paths.select("conv_id", "nodes").repartitionByRange("nodes", "conv_id").sortWithinPartitions("nodes", "conv_id")
    ranked = stored(spark, ranked.withColumn("rank", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()))

    written = paths.select(F.col("conv_id").alias("written_for"), "written")
    turns = ranked.join(written, F.col("conv_id").eqNullSafe(F.col("written_for")))
    turns = turns.select("conv_id", "rank", "part", F.posexplode(F.arrays_zip("nodes", "written")).alias("depth", "x"))
    turns = turns.select("conv_id", "rank", "part", "depth", F.col("x.nodes").alias("node"), F.col("x.written").alias("written"))
    turns = stored(spark, turns.withColumn("size", F.length("written").cast("long")).withColumn("position", F.sum("size").over(Window.partitionBy("rank").orderBy("depth")) - F.col("size")))
    nodes = turns.groupBy("node").agg(F.min(F.struct("rank", "part", "depth", "size", "position")).alias("x"), F.first("written").alias("written")).select("node", "x.*", "written")
    nodes = stored(spark, nodes)

    totals = nodes.groupBy("part").agg(F.sum("size").alias("total"))
    totals = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    order = Window.partitionBy("part").orderBy("rank", "depth")
    placed = nodes.join(totals, "part").withColumn("start", F.col("before") + F.sum("size").over(order) - F.col("size"))
    placed = stored(spark, placed.select("node", "start", "size", "position", "rank", "depth", "written"))

    # Earlier turns of the conversation that a node was written for, neighbours in the stream joined.
    along = Window.partitionBy("rank").orderBy("depth")
    place = placed.select("node", "start", (F.col("start") + F.col("size")).alias("past"), F.col("rank").alias("owner"))
    above = turns.select("rank", "depth", "node").join(place, "node")
    above = above.withColumn("jump", F.coalesce(F.col("start") != F.lag("past").over(along), F.lit(True)))
    above = above.withColumn("from", F.last(F.when(F.col("jump"), F.col("start")), ignorenulls=True).over(along))
    done = F.when(F.lead("jump").over(along), F.struct(F.col("from").alias("start"), "past"))
    above = above.withColumn("done", done).withColumn("done", F.collect_list("done").over(along.rowsBetween(Window.unboundedPreceding, -1)))
    open_ = F.when(~F.col("jump"), F.array(F.struct(F.col("from").alias("start"), F.col("start").alias("past"))))
    above = above.where("rank = owner").select("node", F.coalesce(F.concat("done", open_), "done").alias("attends"))
    body = F.instr("written", "|>") + 1
    loss = F.when(F.startswith("written", F.lit(f"<|{LEARNED}|>")), F.struct((F.col("start") + body).alias("start"), (F.col("start") + F.col("size") - len("<|end|>\n")).alias("past")))
    tree = placed.join(above, "node").select("node", "start", "size", "position", "attends", loss.alias("loss"), "written")
    return tree, turns.select("conv_id", "depth", "node")


def _digest(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        out = []
        for row in batch.to_pylist():
            turns, learned, formatted, n = hashlib.sha256(), hashlib.sha256(), "".join(x["written"] for x in row["parts"]), 0
            for n, (role, text) in enumerate(parse(formatted), 1):
                turns.update(f"{role}\n{text}\n".encode())
            masked = [unescape(x["written"][x["loss_from"] : x["loss_past"]]) for x in row["parts"] if x["loss_from"] is not None]
            for text in masked:
                learned.update(text.encode())
            out.append({"conv_id": row["conv_id"], "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": sum(map(len, masked)), "loss_sha256": learned.hexdigest(), "formatted_chars": len(formatted)})
        yield pa.RecordBatch.from_pylist(out, pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))


def read_back(tree: DataFrame, turns: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation as the packed tree holds it.

    ``turns_sha256`` covers role and text of each turn, a newline after each; ``loss_sha256`` all text
    under the loss mask, unescaped.
    """
    own = tree.select("node", "written", (F.col("loss.start") - F.col("start")).alias("loss_from"), (F.col("loss.past") - F.col("start")).alias("loss_past"))
    parts = turns.join(own, "node").groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "written", "loss_from", "loss_past"))).alias("parts"))
    return parts.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
