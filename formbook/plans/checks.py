"""Data quality and reconciliation jobs over the raw and staged feeds.

Each check is a join or aggregate that returns the offending keys or counts, so it can run as
a scheduled assertion over the full tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.text import clean, key_of
from formbook.operators.joins import codes_of
from formbook.plans.staging import RACE_KEY_PARTS, staged

KEY = ["race_key", "horse_no"]


def _race_key() -> Column:
    return key_of(*RACE_KEY_PARTS)


def duplicate_rows(df: DataFrame, check: str, key: Column) -> DataFrame:
    """Keys carried by more than one row (identical copies count)."""
    return df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1) \
        .select(F.lit(check).alias("check"), "key", "n")


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that occur more than once in the raw feeds, and horses entered twice on one day."""
    st = staged(spark, source_dir)
    runner = F.concat_ws("|", _race_key(), clean("horse_no"))
    parts = [
        duplicate_rows(st.raw("race_cards"), "race_cards", _race_key()),
        duplicate_rows(st.raw("race_results"), "race_results", runner),
        duplicate_rows(st.raw("late_info"), "late_info", runner),
        duplicate_rows(st.raw("horse_master"), "horse_master", F.concat_ws("|", clean("horse_id"), clean("data_date"))),
        duplicate_rows(st.raw("weather_hourly"), "weather_hourly", F.concat_ws("|", clean("station"), clean("observed_at"))),
        duplicate_rows(st.entries().join(st.race_cards().select("race_key", "race_date"), "race_key"), "horse_day",
                       F.concat_ws("|", F.col("horse_id"), F.date_format("race_date", "yyyy-MM-dd"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("key").isNotNull())


def conflicting_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runner keys still repeated after identical copies are removed (results and late information)."""
    st = staged(spark, source_dir)
    out = None
    for feed in ("race_results", "late_info"):
        d = st.raw(feed).distinct().select(_race_key().alias("race_key"), clean("horse_no").alias("horse_no"))
        d = d.filter(F.col("race_key").isNotNull() & F.col("horse_no").isNotNull())
        g = d.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_versions")).filter(F.col("n_versions") > 1)
        g = g.select(F.lit(feed).alias("feed"), *KEY, "n_versions")
        out = g if out is None else out.unionByName(g)
    return out


def _differs(a: str, b: str) -> Column:
    return F.coalesce(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)), F.lit(False))


def reconcile_runners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runners whose feeds disagree on jockey or trainer (a null against a value is no mismatch)."""
    st = staged(spark, source_dir)
    e = st.entries().select(*KEY, F.col("jockey_id").alias("entry_jockey"), F.col("trainer_id").alias("entry_trainer"))
    r = st.results().select(*KEY, F.col("jockey_id").alias("result_jockey"), F.col("trainer_id").alias("result_trainer"))
    lt = st.late_info().select(*KEY, F.col("jockey_id").alias("late_jockey"))
    df = e.join(r, KEY, "left").join(lt, KEY, "left")
    df = df.select(*KEY, "entry_jockey", "result_jockey", "late_jockey", "entry_trainer", "result_trainer",
                   _differs("entry_jockey", "result_jockey").alias("jockey_entry_vs_result"),
                   _differs("entry_jockey", "late_jockey").alias("jockey_entry_vs_late"),
                   _differs("entry_trainer", "result_trainer").alias("trainer_entry_vs_result"))
    return df.filter(F.col("jockey_entry_vs_result") | F.col("jockey_entry_vs_late") | F.col("trainer_entry_vs_result"))


def reconcile_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result rows whose race distance differs from the race card's."""
    st = staged(spark, source_dir)
    r = st.results().select(*KEY, F.col("distance").alias("result_distance"))
    c = st.race_cards().select("race_key", F.col("distance").alias("card_distance"))
    return r.join(c, "race_key").filter(_differs("card_distance", "result_distance")) \
        .select(*KEY, "card_distance", "result_distance")


def reconcile_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winners whose published win payout differs from one hundred times their final win odds."""
    st = staged(spark, source_dir)
    winners = st.results().filter(F.col("position") == 1).select(*KEY, "win_odds")
    pays = st.payouts_long().filter(F.col("bet_type") == "win").select(*KEY, "payout")
    df = winners.join(pays, KEY).filter(F.col("win_odds").isNotNull())
    df = df.withColumn("expected", F.round(F.col("win_odds") * 100).cast("int"))
    return df.filter(F.col("payout") != F.col("expected")).select(
        *KEY, "win_odds", "payout", "expected", (F.col("payout") - F.col("expected")).alias("diff"))


def field_size_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Races whose declared field size differs from the number of entries received."""
    st = staged(spark, source_dir)
    counts = st.entries().groupBy("race_key").agg(F.count(F.lit(1)).alias("counted"))
    df = st.race_cards().select("race_key", F.col("field_size").alias("declared")).join(counts, "race_key", "left")
    df = df.withColumn("counted", F.coalesce("counted", F.lit(0)).cast("long"))
    return df.filter(F.col("declared").isNull() | (F.col("declared") != F.col("counted")))


def odds_total_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent difference between the totals of final and late pre-race win odds."""
    st = staged(spark, source_dir)
    a = st.results().select(*KEY, F.col("win_odds").alias("a")).filter(F.col("a").isNotNull())
    b = st.late_info().select(*KEY, F.col("win_odds").alias("b")).filter(F.col("b").isNotNull())
    agg = a.join(b, KEY).agg(F.count(F.lit(1)).alias("n"), F.sum("a").alias("sum_final"), F.sum("b").alias("sum_late"))
    return agg.select("n", "sum_final", "sum_late", F.when(F.col("n") > 0, F.abs(F.col("sum_final") - F.col("sum_late"))
                      / ((F.col("sum_final") + F.col("sum_late")) / 2) * 100).alias("drift_pct"))


# --------------------------------------------------------------------------- row assertions

def _row_rule_failures(spark: SparkSession, source_dir: str) -> list[tuple[str, DataFrame]]:
    """(rule, offending rows with a text key) for each row assertion."""
    st = staged(spark, source_dir)
    cards = st.race_cards()
    anomaly_codes = codes_of(st.raw("code_lists"), "anomaly").select(F.col("code").alias("_code"))
    results = st.results().join(F.broadcast(anomaly_codes), F.col("anomaly") == F.col("_code"), "left")
    raw_odds = st.raw("race_odds")
    wx = st.raw("weather_hourly")
    obs = F.col("observed_at")
    pattern = r"^(\d+)/(\d+)/(\d+) (\d+):(\d\d):(\d\d)$"
    parts = [F.regexp_extract(obs, pattern, i).try_cast("int") for i in range(1, 7)]
    valid = obs.rlike(pattern) & F.try_make_timestamp_ntz(*parts).isNotNull()
    return [
        ("start_ts_not_null", cards.filter(F.col("start_ts").isNull()).select(F.col("race_key").alias("key"))),
        ("surface_accepted", cards.filter(F.col("surface").isNotNull() & ~F.col("surface").isin("turf", "dirt", "jumps"))
         .select(F.col("race_key").alias("key"))),
        ("anomaly_accepted", results.filter(F.col("anomaly").isNotNull() & F.col("_code").isNull())
         .select(F.concat_ws("|", *KEY).alias("key"))),
        ("trio_length", st.combination_odds().filter(F.coalesce(F.size("trio") != 816, F.lit(True)) | F.col("trio").isNull())
         .select(F.col("race_key").alias("key"))),
        ("win_length", raw_odds.filter(F.col("win").isNull() | (F.size("win") != 18)).select(_race_key().alias("key"))),
        ("observed_at_pattern", wx.filter(obs.isNotNull() & ~F.coalesce(valid, F.lit(False)))
         .select(F.col("record_id").cast("string").alias("key"))),
    ]


def staged_row_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing row counts of the not-null, accepted-value, array-length and timestamp-pattern rules."""
    parts = [df.agg(F.count(F.lit(1)).alias("failing")).select(F.lit(rule).alias("rule"), F.col("failing").cast("long"))
             for rule, df in _row_rule_failures(spark, source_dir)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staged_row_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The offending rows of every row assertion, as (rule, key)."""
    parts = [df.select(F.lit(rule).alias("rule"), "key") for rule, df in _row_rule_failures(spark, source_dir)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmapped_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null values missing from the table they refer to, with the number of rows carrying each."""
    st = staged(spark, source_dir)
    vs = st.raw("venue_stations").select(clean("venue").alias("venue"), clean("station").alias("station"))
    mapped_venues = vs.filter(F.col("station").isNotNull()).select(F.col("venue").alias("_v"))
    stations = vs.filter(F.col("station").isNotNull()).select(F.col("station").alias("_s")).distinct()
    going = codes_of(st.raw("code_lists"), "going").select(F.col("code").alias("_g"))

    def missing(df: DataFrame, check: str, value: Column, ref: DataFrame, ref_col: str, small: bool) -> DataFrame:
        d = df.select(value.alias("value")).filter(F.col("value").isNotNull())
        r = F.broadcast(ref) if small else ref
        d = d.join(r, d["value"] == r[ref_col], "left_anti")
        return d.groupBy("value").agg(F.count(F.lit(1)).alias("n")).select(F.lit(check).alias("check"), "value", "n")

    master_ids = st.horse_master().select(F.col("horse_id").alias("_h")).distinct()
    entry_keys = st.entries().select(F.concat("race_key", "horse_no").alias("_k"))
    parts = [
        missing(st.race_cards(), "venue_station", F.col("venue"), mapped_venues, "_v", True),
        missing(st.weather_hourly(), "weather_station", F.col("station"), stations, "_s", True),
        missing(st.entries(), "horse_master", F.col("horse_id"), master_ids, "_h", False),
        missing(st.results(), "result_entry", F.concat("race_key", "horse_no"), entry_keys, "_k", False),
        missing(st.raw("late_info"), "late_going", clean("going_code"), going, "_g", True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _distinct_runner_keys_sql(table: str) -> str:
    parts = " || ".join(f"trim({c}, ' 　')" for c in RACE_KEY_PARTS)
    filled = " AND ".join(f"nullif(trim({c}, ' 　'), '') IS NOT NULL" for c in (*RACE_KEY_PARTS, "horse_no"))
    return (f"SELECT '{table}' AS feed, {parts} AS race_key, trim(horse_no, ' 　') AS horse_no, count(*) AS n_versions "
            f"FROM (SELECT DISTINCT * FROM {table}) WHERE {filled} GROUP BY 1, 2, 3 HAVING count(*) > 1")


# What conflicting_duplicates returns, stated in plain SQL over the results and late-information tables.
CONFLICTING_RUNNER_KEYS_SQL = _distinct_runner_keys_sql("race_results") + "\nUNION ALL\n" + _distinct_runner_keys_sql("late_info")


def _trimmed(c: str) -> str:
    return f"nullif(trim({c}, ' 　'), '')"


# What field_size_mismatch returns, stated in plain SQL over the race card and entry tables.
FIELD_SIZE_MISMATCH_SQL = f"""
WITH keyed_cards AS (
  SELECT {" || ".join(f"trim({c}, ' 　')" for c in RACE_KEY_PARTS)} AS race_key,
         {_trimmed("race_date")} AS rd, {_trimmed("file_name")} AS fn, {_trimmed("start_time")} AS st,
         {_trimmed("distance")} AS di, {_trimmed("field_size")} AS fs, {_trimmed("race_name")} AS rn
  FROM race_cards
  WHERE {" AND ".join(f"{_trimmed(c)} IS NOT NULL" for c in RACE_KEY_PARTS)}
),
cards AS (
  SELECT race_key, try_cast(fs AS INTEGER) AS declared FROM (
    SELECT *, row_number() OVER (PARTITION BY race_key ORDER BY rd DESC NULLS LAST, fn DESC NULLS LAST,
           st DESC NULLS LAST, di DESC NULLS LAST, fs DESC NULLS LAST, rn DESC NULLS LAST) AS r
    FROM keyed_cards
  ) WHERE r = 1
),
entries AS (
  SELECT DISTINCT {" || ".join(f"trim({c}, ' 　')" for c in RACE_KEY_PARTS)} AS race_key, trim(horse_no, ' 　') AS horse_no
  FROM race_entries
  WHERE {" AND ".join(f"{_trimmed(c)} IS NOT NULL" for c in (*RACE_KEY_PARTS, "horse_no"))}
)
SELECT c.race_key, c.declared, count(e.horse_no) AS counted
FROM cards c LEFT JOIN entries e ON e.race_key = c.race_key
GROUP BY c.race_key, c.declared
HAVING c.declared IS NULL OR c.declared <> count(e.horse_no)
"""
