"""Interleave sources to target weights by proportionate-fair scheduling."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 32  #: documents of one source that stay together
RESOLUTION = 1000  #: slots in which the schedule repeats; weights are rounded to this fraction
EXPONENT = 0.7  #: without given weights, a source weighs its size to this power
ADDED = ("mix_slot", "mix_place", "mix_share")
BUCKETS = 4096  #: parts of a source that are numbered side by side


def _quotas(sizes: DataFrame, weights: Mapping[str, float] | None) -> DataFrame:
    """``source_key, quota``: each source's slots out of ``slots``, by largest remainders, one at least."""
    if weights:
        given = F.create_map(*chain.from_iterable((F.lit(k), F.lit(float(v))) for k, v in weights.items()))
        weight = F.coalesce(given[F.col("source")], F.lit(min(weights.values())))
    else:
        weight = F.pow("n", F.lit(EXPONENT))
    every = Window.partitionBy()
    shares = sizes.withColumn("weight", weight).withColumn("slots", F.greatest(F.lit(RESOLUTION), 4 * F.count("*").over(every)))
    shares = shares.withColumn("exact", F.col("weight") / F.sum("weight").over(every) * F.col("slots"))
    small = F.col("exact") < 2
    free = F.col("slots") - F.sum(small.cast("int")).over(every)
    shares = shares.withColumn("exact", F.when(small, 1.0).otherwise(F.col("exact") / F.sum(F.when(~small, F.col("exact"))).over(every) * free))
    whole = F.floor(F.round("exact", 6))
    rest = F.row_number().over(every.orderBy((whole - F.col("exact")), "source_key"))
    return shares.select("source_key", "slots", (whole + (rest <= F.col("slots") - F.sum(whole).over(every)).cast("int")).alias("quota"))


def _due(state: Column, sources: Column, slots: Column, slot: Column) -> Column:
    """The released block with the earliest deadline, as the index of its source."""
    def block(source: Column, i: Column) -> Column:
        done = F.element_at(state["done"], i + 1)
        release, deadline = F.floor(done * slots / source["quota"]), F.ceil((done + 1) * slots / source["quota"])
        return F.when(release <= slot, F.struct(deadline.alias("deadline"), i.alias("i")))

    return F.array_min(F.transform(sources, block))["i"]


def schedule(quotas: DataFrame) -> DataFrame:
    """``source_key, quota, slots, turn, slot``: which slots of a period each source gets.

    Block j of a source with share w may start at floor((j - 1) / w) and must be done by ceil(j / w).
    Serving the earliest deadline first meets all of them, which keeps every source within one block
    of its share at any time. The period ends with nothing owed, so it can be repeated.
    """
    one = quotas.groupBy().agg(F.array_sort(F.collect_list(F.struct("source_key", "quota"))).alias("sources"), F.max("slots").alias("slots")).where("slots IS NOT NULL")
    sources, slots = F.col("sources"), F.col("slots")

    def serve(state: Column, slot: Column) -> Column:
        due = _due(state, sources, slots, slot)
        done = F.transform(state["done"], lambda n, i: n + (i == due).cast("long"))
        return F.struct(done.alias("done"), F.concat(state["order"], F.array(due)).alias("order"))

    start = F.struct(F.transform(sources, lambda _: F.lit(0).cast("long")).alias("done"), F.array().cast("array<int>").alias("order"))
    order = F.aggregate(F.sequence(F.lit(0).cast("long"), slots - 1), start, serve)["order"]
    served = one.select("sources", "slots", F.posexplode(order).alias("slot", "i")).select(F.element_at("sources", F.col("i") + 1).alias("x"), "slots", "slot")
    turn = F.row_number().over(Window.partitionBy("x.source_key").orderBy("slot")) - 1
    return served.select("x.source_key", "x.quota", "slots", turn.alias("turn"), "slot")


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """``docs(doc_id, source)`` with ``mix_slot, mix_place`` and ``mix_share``; sorted by the first two, sources are mixed.

    Each source is cut into blocks of 32 documents in hash order. As long as no source has run out,
    every prefix of the mix holds each source's ``mix_share`` to less than one block; then the others go on
    in proportion to their weights, until every row has been placed once. ``weights`` gives a
    weight by source (others get the smallest of them); by default, size to the power 0.7. Shares are
    weights rounded to thousandths, or finer from 250 sources on.

    Rows without a source are a source of their own. Repeated rows are placed separately. Existing
    columns of the added names are replaced; all others are kept.
    """
    # The row itself travels in one column, so that no name in it can clash with those used here.
    row = F.struct(*(c for c in docs.columns if c not in ADDED)).alias("row")
    rows = docs.select(row, "source", "doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"), F.xxhash64("doc_id").alias("mix_hash"))
    rows = rows.withColumn("mix_bucket", F.pmod("mix_hash", F.lit(BUCKETS)))
    parts = rows.groupBy("source_key", "source", "mix_bucket").agg(F.count("*").alias("n"))
    table = schedule(_quotas(parts.groupBy("source_key", "source").agg(F.sum("n").alias("n")), weights))
    before = F.sum("n").over(Window.partitionBy("source_key").orderBy("mix_bucket")) - F.col("n")
    parts = parts.select("source_key", "mix_bucket", before.alias("mix_before"))

    place = F.row_number().over(Window.partitionBy("source_key", "mix_bucket").orderBy("mix_hash", "doc_id")) - 1
    rows = rows.withColumn("mix_number", place).join(parts, ["source_key", "mix_bucket"]).withColumn("mix_number", F.col("mix_number") + F.col("mix_before"))
    block = F.floor(F.col("mix_number") / BLOCK)
    quotas = table.groupBy("source_key").agg(F.first("quota").alias("mix_quota"), F.first("slots").alias("mix_slots"), F.map_from_entries(F.collect_list(F.struct("turn", "slot"))).alias("mix_turns"))
    # A row per source and an entry per slot: a thousand, or four times the number of sources.
    rows = rows.join(F.broadcast(quotas), "source_key")
    slot = F.floor(block / F.col("mix_quota")) * F.col("mix_slots") + F.col("mix_turns")[(block % F.col("mix_quota")).cast("int")]
    return rows.select("row.*", slot.alias("mix_slot"), (F.col("mix_number") % BLOCK).alias("mix_place"), (F.col("mix_quota") / F.col("mix_slots")).alias("mix_share"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document stands in a mix that tones down large sources."""
    return mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source"))
