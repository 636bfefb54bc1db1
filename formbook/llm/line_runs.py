"""Lines that several documents repeat, found in levelled sorted runs of line keys."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm.store import stored

SPACE = b" \t\n\x0b\x0c\r"
BATCHES = 6  #: document ranges that the runs take in one after another
FAN = 3  #: runs of a level that are merged into one of the next
HOT = 10_000  #: a key that holds more than one in so many entries is looked up in a broadcast table


def line_key(line: bytes, least: int) -> bytes | None:
    """A 96-bit key of the line without outer white space and with A-Z in lower case; None if it is shorter than ``least``."""
    line = line.strip(SPACE).lower()
    if len(line) < least or len(line) < 4 * least and len(line.decode(errors="replace")) < least:
        return None
    return hashlib.blake2b(line, digest_size=12).digest()


def _keys(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = [], []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary()), strict=True):
            found = {line_key(line, least) for line in (text.as_py() or b"").split(b"\n")} - {None}
            ids += [doc] * len(found)
            keys += found
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])


def _merged(runs: list[DataFrame]) -> DataFrame:
    """One run of several: for each key, how many documents hold it and the last of them; every file is sorted."""
    every = runs[0]
    for run in runs[1:]:
        every = every.unionAll(run)
    every = every.groupBy("key").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    return stored(every.sparkSession, every.sortWithinPartitions("key"))


def repeated_lines(entries: DataFrame, least_docs: int, hot: int) -> DataFrame:
    """``key, n, last`` of the keys in ``entries(doc_id, key, batch)`` that ``least_docs`` documents or more hold.

    Batches come in from the last documents to the first. Each is held against the sorted runs: a
    key that one of them already knows from enough documents has its last one settled, so the batch
    leaves it out, and adds the rest as a run of its own. Three runs of a level are merged into one of
    the next, so that an entry is rewritten a logarithmic number of times.

    ``n`` may stop counting at a settled key; batches that hold it more than ``hot`` times still count.
    """
    levels: list[list[DataFrame]] = [[]]
    for batch in range(BATCHES):
        new = entries.where(F.col("batch") == batch).select("doc_id", "key").distinct()
        new = new.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
        for run in (run for level in levels for run in level):
            settled = run.where(F.col("n") >= least_docs).select("key")
            new = new.join(settled, (new["key"] == settled["key"]) & (new["n"] <= hot), "left_anti")
        levels[0].append(_merged([new]))
        for k in range(len(levels)):
            if len(levels[k]) == FAN:
                if k + 1 == len(levels):
                    levels.append([])
                levels[k + 1].append(_merged(levels[k]))
                levels[k] = []
    return _merged([run for level in levels for run in level]).where(F.col("n") >= least_docs)


def _batches(docs: DataFrame) -> Column:
    """The batch of a doc_id: equal ranges from the last documents to the first; nulls are among the first."""
    bounds = docs.agg(F.percentile_approx("doc_id", [k / BATCHES for k in range(1, BATCHES)])).first()[0] or []
    return sum((F.coalesce(F.col("doc_id") <= bound, F.lit(True)).cast("int") for bound in bounds), F.lit(0)).alias("batch")


def _kept(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, dropped, texts = [], [], []
        for text, keys in zip(batch.column("text").cast(pa.large_binary()), batch.column("keys").to_pylist(), strict=True):
            lines, keys = (text.as_py() or b"").split(b"\n"), set(keys or ())
            rest = [line for line in lines if line_key(line, least) not in keys] if keys else lines
            n.append(len(lines))
            dropped.append(len(lines) - len(rest))
            texts.append(b"\n".join(rest))
        found = [pa.array(n, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
        yield pa.record_batch([batch.column("doc_id"), *found], ["doc_id", "n_lines", "n_dropped", "text"])


def drop_repeated_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = 20) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text``: ``docs(doc_id, text)`` without the lines that other documents repeat.

    Lines are the same if they differ only in outer white space and the case of A-Z. Those of
    ``least_chars`` characters or more that stand in ``least_docs`` documents or more are dropped from
    all but the one with the largest doc_id, which keeps each of its copies. ``n_lines`` counts a text's lines
    before that.

    A null or empty text is one empty line and comes back empty. Rows with one doc_id count as one
    document, as do all rows without any, which come before the others. Each row is returned. Other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    entries = docs.mapInArrow(partial(_keys, least=least_chars), "doc_id long, key binary")
    entries = stored(spark, entries.select("*", _batches(docs)), "batch")
    # No more keys than HOT can each hold that many entries, so their table may be broadcast. The other keys are
    # too rare to burden the task that joins them.
    often = max(entries.count() // HOT, 1)
    repeated = repeated_lines(entries, least_docs, often // BATCHES)
    hot = F.broadcast(repeated.where(F.col("n") > often))
    rare = entries.join(hot, "key", "left_anti").join(repeated.where(F.col("n") <= often), "key")
    found = entries.join(hot, "key").unionByName(rare).where(~F.col("doc_id").eqNullSafe(F.col("last")))
    found = found.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("key").alias("keys"))
    rows = docs.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", "text", "keys")
    return rows.mapInArrow(partial(_kept, least=least_chars), "doc_id long, n_lines long, n_dropped long, text string")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what is left."""
    rows = drop_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
