"""Join operators: code decoding, unknown-code nulling and payout attachment.

Code tables are fixed lists of a few dozen rows (they do not grow with the feeds), which is the
size bound that makes broadcasting them safe.  Joins between growing tables are left to the
planner and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on a code table before it is no longer broadcast.
MAX_CODE_ROWS = 10_000


def codes_of(code_lists: DataFrame, code_type: str) -> DataFrame:
    """The (code, name) pairs of one code type, with codes trimmed."""
    return (
        code_lists.filter(F.col("code_type") == code_type)
        .select(F.btrim("code").alias("code"), F.col("name"))
        .dropDuplicates(["code"])
    )


def decode_codes(df: DataFrame, col: str, code_lists: DataFrame, code_type: str, out: str) -> DataFrame:
    """Add ``out`` = label of ``col`` in the code table; unknown codes give null."""
    codes = codes_of(code_lists, code_type).withColumnRenamed("code", "_code").withColumnRenamed("name", out)
    return df.join(F.broadcast(codes), df[col] == F.col("_code"), "left").drop("_code")


def null_unknown_codes(df: DataFrame, col: str, code_lists: DataFrame, code_type: str) -> DataFrame:
    """Null a code that is missing from its code table, keeping the row."""
    codes = codes_of(code_lists, code_type).select(F.col("code").alias("_known"))
    return (
        df.join(F.broadcast(codes), df[col] == F.col("_known"), "left")
        .withColumn(col, F.when(F.col("_known").isNotNull(), F.col(col)))
        .drop("_known")
    )


def attach_payouts(runners: DataFrame, payouts_long: DataFrame, keys=("race_key", "horse_no")) -> DataFrame:
    """Add win_payout and place_payout per runner, 0 where the runner was not paid."""
    wide = payouts_long.groupBy(*keys).agg(
        F.max(F.when(F.col("bet_type") == "win", F.col("payout"))).alias("win_payout"),
        F.max(F.when(F.col("bet_type") == "place", F.col("payout"))).alias("place_payout"),
    )
    return (
        runners.join(wide, list(keys), "left")
        .withColumn("win_payout", F.coalesce("win_payout", F.lit(0)))
        .withColumn("place_payout", F.coalesce("place_payout", F.lit(0)))
    )
