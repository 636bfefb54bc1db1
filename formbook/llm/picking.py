"""Picks the documents of a list of ids without moving their texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.store import stored

MAP_BITS = 1 << 26  #: of the map that picks out documents


def maybe_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``ids``, and some others, without moving a text.

    Each id sets a bit of a map of fixed size, 8 MB at most, that every task gets; the more ids
    there are, the more other rows pass.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(MAP_BITS)) + 1
    place = F.bitmap_bit_position(bit)
    maps = ids.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.withColumn("part", F.bitmap_bucket_number(bit)).join(F.broadcast(maps), "part")
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(docs.columns)


def only_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``ids``. Texts stay where they are, unless many other rows pass the map.

    Only ids are compared to find those rows. They are stored, so that the planner knows how few they are.
    """
    ids = ids.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).where("doc_id IS NOT NULL")
    found = maybe_in(docs.where("doc_id IS NOT NULL"), ids)
    others = stored(docs.sparkSession, found.select("doc_id").join(ids, "doc_id", "left_anti").distinct())
    return found.join(others, "doc_id", "left_anti").select(docs.columns)
