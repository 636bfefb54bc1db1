"""Staging: typed, deduplicated tables built from the raw vendor feeds.

Each ``build_*`` function is a pure DataFrame transformation of raw feed DataFrames.  The
``stage_*`` jobs take ``(spark, source_dir)``, write the staged table once per run (full refresh)
and return a scan of it, so the later layers read typed Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.text import (
    clean,
    integer_code,
    key_of,
    local_timestamp,
    null_if_in,
    packed_time,
    signed_change,
    start_timestamp,
    strip_suffix,
    tenths,
    to_date,
    to_double,
    to_int,
)
from formbook.operators.dedup import desc_text, keep_first, latest_version, prefer_filled
from formbook.operators.joins import decode_codes, null_unknown_codes
from formbook.sources.tables import RaceData

RACE_KEY_PARTS = ("venue", "year", "meeting", "day", "race_no")
MEETING_KEY_PARTS = ("venue", "year", "meeting", "day")

# The ten vendor indices sent with every entry.
VENDOR_INDICES = (
    "pace_index", "last3f_index", "position_index", "training_index", "stable_index",
    "odds_index", "paddock_index", "jockey_index", "info_index", "total_index",
)


def _race_keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("race_key", key_of(*RACE_KEY_PARTS)).filter(F.col("race_key").isNotNull())


def _runner_keyed(df: DataFrame) -> DataFrame:
    return _race_keyed(df).withColumn("horse_no", clean("horse_no")).filter(F.col("horse_no").isNotNull())


# --------------------------------------------------------------------------- race cards

def build_race_cards(race_cards: DataFrame, code_lists: DataFrame) -> DataFrame:
    """One row per race; a rescheduled race keeps its newest date."""
    text_cols = ["race_date", "file_name", "start_time", "distance", "field_size", "race_name"]
    df = _race_keyed(race_cards).select(
        "race_key", clean("venue").alias("venue"), clean("surface_code").alias("surface_code"),
        clean("grade_code").alias("grade"), *[clean(c).alias(c) for c in text_cols],
    )
    df = keep_first(df, ["race_key"], desc_text(*text_cols))
    df = decode_codes(df, "surface_code", code_lists, "surface", "surface")
    race_date = F.try_to_date(F.col("race_date"), "yyyyMMdd")
    return df.select(
        "race_key",
        F.substring("race_key", 1, 6).alias("meeting_key"),
        "venue",
        race_date.alias("race_date"),
        start_timestamp(race_date, F.col("start_time")).alias("start_ts"),
        F.col("distance").try_cast("int").alias("distance"),
        "surface",
        "grade",
        F.col("race_name"),
        F.col("field_size").try_cast("int").alias("field_size"),
    )


# --------------------------------------------------------------------------- entries

def build_entries(race_entries: DataFrame) -> DataFrame:
    """One row per declared runner with typed entry fields and the vendor indices."""
    df = _runner_keyed(race_entries).select(
        "race_key", "horse_no",
        *[clean(c).alias(c) for c in ("horse_id", "horse_name", "jockey_id", "trainer_id", "idm", "file_name",
                                      "draw", "carried_weight", "rest_reason_code", "stable_entry_date",
                                      "run_style_code", *VENDOR_INDICES)],
    )
    df = keep_first(df, ["race_key", "horse_no"], desc_text("file_name", "horse_id", "jockey_id", "idm"))
    return df.select(
        "race_key", "horse_no", "horse_id", "horse_name",
        F.col("draw").try_cast("int").alias("draw"),
        "jockey_id", "trainer_id",
        F.col("idm").try_cast("double").alias("idm"),
        F.col("carried_weight").try_cast("int").alias("carried_weight"),
        F.col("rest_reason_code").alias("rest_reason"),
        F.try_to_date(F.col("stable_entry_date"), "yyyyMMdd").alias("stable_entry_date"),
        F.col("run_style_code").alias("run_style"),
        *[F.col(c).try_cast("double").alias(c) for c in VENDOR_INDICES],
    )


ENTRY_COLUMNS = ["race_key", "horse_no", "horse_id", "horse_name", "draw", "jockey_id", "trainer_id", "idm",
                 "carried_weight", "rest_reason", "stable_entry_date"]


# --------------------------------------------------------------------------- results

def build_results(race_results: DataFrame) -> DataFrame:
    """One row per runner, preferring copies with vendor fields filled; sentinels become null."""
    src = _runner_keyed(race_results).select(
        "race_key", "horse_no",
        *[clean(c).alias(c) for c in race_results.columns if c not in RACE_KEY_PARTS and c != "horse_no"],
    )
    src = keep_first(
        src, ["race_key", "horse_no"],
        [prefer_filled(F.col("idm")), *desc_text("file_name", "finish_time", "win_odds")],
    )
    position = F.col("position").try_cast("int")
    body_weight = F.col("body_weight").try_cast("int")
    return src.select(
        "race_key", "horse_no", "horse_id",
        F.try_to_date(F.col("race_date"), "yyyyMMdd").alias("race_date"),
        F.col("distance").try_cast("int").alias("distance"),
        F.col("going_code").alias("going"),
        null_if_in(position, [0]).alias("position"),
        F.col("anomaly_code").alias("anomaly"),
        packed_time("finish_time").alias("finish_time"),
        tenths("last_3f").alias("last_3f"),
        F.col("idm").try_cast("double").alias("idm"),
        F.col("win_odds").try_cast("double").alias("win_odds"),
        F.col("place_odds").try_cast("double").alias("place_odds"),
        F.col("track_variant").try_cast("int").alias("track_variant"),
        F.col("interference").try_cast("int").alias("interference"),
        null_if_in(body_weight, [0, 999]).alias("body_weight"),
        signed_change("weight_change").alias("weight_change"),
        "jockey_id", "trainer_id",
        F.col("prize").try_cast("double").alias("prize"),
    )


# --------------------------------------------------------------------------- late information

def build_late_info(late_info: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Late pre-race information per runner; going codes missing from the code table become null."""
    src = _runner_keyed(late_info).select(
        "race_key", "horse_no",
        *[clean(c).alias(c) for c in ("idm", "jockey_id", "going_code", "win_odds", "place_odds", "body_weight",
                                      "weight_change", "carried_weight", "file_name")],
    )
    src = keep_first(
        src, ["race_key", "horse_no"],
        [prefer_filled(F.col("idm")), *desc_text("file_name", "win_odds", "jockey_id")],
    )
    src = null_unknown_codes(src.withColumnRenamed("going_code", "going"), "going", code_lists, "going")
    return src.select(
        "race_key", "horse_no",
        F.col("idm").try_cast("double").alias("idm"),
        "jockey_id", "going",
        F.col("win_odds").try_cast("double").alias("win_odds"),
        F.col("place_odds").try_cast("double").alias("place_odds"),
        null_if_in(F.col("body_weight").try_cast("int"), [0, 999]).alias("body_weight"),
        signed_change("weight_change").alias("weight_change"),
        F.col("carried_weight").try_cast("int").alias("carried_weight"),
    )


# --------------------------------------------------------------------------- horse master

def build_horse_master(horse_master: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Typed master versions without placeholder-dated rows or identical copies."""
    df = horse_master.select(
        clean("horse_id").alias("horse_id"),
        to_date("data_date").alias("data_date"),
        clean("horse_name").alias("horse_name"),
        clean("sex_code").alias("sex_code"),
        to_date("birth_date").alias("birth_date"),
        clean("sire_line_code").alias("sire_line_code"),
        clean("dam_sire_line_code").alias("dam_sire_line_code"),
    ).filter(F.col("data_date").isNotNull())
    df = decode_codes(df, "sex_code", code_lists, "sex", "sex")
    return df.select(
        "horse_id", "data_date", "horse_name", "sex", "birth_date", "sire_line_code",
        F.substring("sire_line_code", 1, 2).alias("sire_family"), "dam_sire_line_code",
    ).dropDuplicates()


def build_latest_master(staged_master: DataFrame) -> DataFrame:
    """Versions dated on their horse's greatest data_date (several may survive)."""
    return latest_version(staged_master, "horse_id", "data_date")


# --------------------------------------------------------------------------- meetings

def build_meetings(meeting_conditions: DataFrame) -> DataFrame:
    """Meeting-day conditions keyed by (meeting_key, race_date): postponements reuse the key."""
    rest = [c for c in meeting_conditions.columns if c not in (*MEETING_KEY_PARTS, "file_name")]
    df = meeting_conditions.select(
        key_of(*MEETING_KEY_PARTS).alias("meeting_key"), clean("venue").alias("venue"),
        clean("file_name").alias("file_name"), *[clean(c).alias("src_" + c) for c in rest],
    ).withColumn("race_date", F.try_to_date(F.col("src_race_date"), "yyyyMMdd"))
    df = df.filter(F.col("meeting_key").isNotNull() & F.col("race_date").isNotNull())
    df = keep_first(df, ["meeting_key", "race_date"], desc_text("file_name", *["src_" + c for c in rest]))
    return df.select(
        "meeting_key", "race_date", "venue",
        F.col("src_turf_going_code").alias("turf_going"),
        F.col("src_dirt_going_code").alias("dirt_going"),
        F.col("src_turf_variant").try_cast("int").alias("turf_variant"),
        F.col("src_dirt_variant").try_cast("int").alias("dirt_variant"),
        F.col("src_grass_height").try_cast("double").alias("grass_height"),
        F.col("src_weather_code").alias("weather"),
    )


# --------------------------------------------------------------------------- payouts and odds

def _explode_payout_slots(df: DataFrame, col: str) -> DataFrame:
    slots = df.select("race_key", F.lit(col).alias("bet_type"), F.explode_outer(col).alias("slot"))
    horse = clean(F.substring("slot", 1, 2))
    amount = F.btrim(F.substring("slot", 3, 7)).try_cast("int")
    return slots.select("race_key", "bet_type", horse.alias("horse_no"), amount.alias("payout")).filter(
        F.col("horse_no").isNotNull() & (F.col("horse_no") != "00") & F.col("payout").isNotNull()
    )


def build_payouts_long(race_payouts: DataFrame) -> DataFrame:
    """Win and place payouts unpacked from fixed-width slots: one row per paid runner."""
    keyed = _race_keyed(race_payouts)
    slots = _explode_payout_slots(keyed, "win").unionByName(_explode_payout_slots(keyed, "place"))
    return slots.groupBy("race_key", "bet_type", "horse_no").agg(F.max("payout").alias("payout"))


def _latest_odds(race_odds: DataFrame) -> DataFrame:
    keyed = _race_keyed(race_odds).withColumn("file_name", clean("file_name"))
    return keep_first(keyed, ["race_key"], desc_text("file_name"))


def build_odds_long(race_odds: DataFrame) -> DataFrame:
    """Win and place odds exploded from positional arrays into one row per runner."""
    df = _latest_odds(race_odds).select("race_key", F.arrays_zip(F.col("win").alias("w"), F.col("place").alias("p")).alias("z"))
    df = df.select("race_key", F.posexplode("z").alias("pos", "e"))
    win, place = clean(F.col("e.w")), clean(F.col("e.p"))
    return df.filter(win.isNotNull() | place.isNotNull()).select(
        "race_key",
        F.lpad((F.col("pos") + 1).cast("string"), 2, "0").alias("horse_no"),
        win.try_cast("double").alias("win_odds"),
        place.try_cast("double").alias("place_odds"),
    )


def cast_array(col: str) -> F.Column:
    """Element-wise cast of a text array to doubles, keeping positions (blank or bad is null)."""
    return F.transform(F.col(col), lambda x: clean(x).try_cast("double"))


def build_combination_odds(race_odds: DataFrame) -> DataFrame:
    """Quinella, wide and trio odds as double arrays; position k is the k-th pair or triple."""
    return _latest_odds(race_odds).select(
        "race_key", cast_array("quinella").alias("quinella"), cast_array("wide").alias("wide"),
        cast_array("trio").alias("trio"),
    )


# --------------------------------------------------------------------------- weather

WEATHER_MEASURES = ("temperature", "precipitation", "wind_speed", "sea_pressure", "sunshine")


def build_weather_hourly(weather_hourly: DataFrame) -> DataFrame:
    """Hourly station weather keeping the newest download of each station-hour."""
    df = weather_hourly.select(
        clean("station").alias("station"),
        local_timestamp("observed_at").alias("observed_ts"),
        local_timestamp("downloaded_at").alias("downloaded_ts"),
        "record_id",
        *[to_double(c).alias(c) for c in WEATHER_MEASURES],
        strip_suffix(clean("wind_direction"), ")").alias("wind_direction"),
        to_double("humidity").try_cast("int").alias("humidity"),
        integer_code("weather").alias("weather"),
    ).filter(F.col("station").isNotNull() & F.col("observed_ts").isNotNull())
    df = keep_first(df, ["station", "observed_ts"], desc_text("downloaded_ts", "record_id"))
    return df.select(
        "station", "observed_ts", "downloaded_ts", "temperature", "precipitation", "wind_speed",
        F.nullif(F.col("wind_direction"), F.lit("")).alias("wind_direction"), "humidity", "sea_pressure",
        "sunshine", "weather",
    )


# --------------------------------------------------------------------------- stored layer

class Staged:
    """Staged tables of one input folder, each written once per run and scanned afterwards."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.data = RaceData.of(spark, source_dir)

    def raw(self, name: str) -> DataFrame:
        return self.data.raw(name)

    def race_cards(self) -> DataFrame:
        return self.data.table("stage_race_cards", lambda: build_race_cards(self.raw("race_cards"), self.raw("code_lists")))

    def entries(self) -> DataFrame:
        return self.data.table("stage_entries", lambda: build_entries(self.raw("race_entries")))

    def results(self) -> DataFrame:
        return self.data.table("stage_results", lambda: build_results(self.raw("race_results")))

    def late_info(self) -> DataFrame:
        return self.data.table("stage_late_info", lambda: build_late_info(self.raw("late_info"), self.raw("code_lists")))

    def horse_master(self) -> DataFrame:
        return self.data.table("stage_horse_master", lambda: build_horse_master(self.raw("horse_master"), self.raw("code_lists")))

    def latest_master(self) -> DataFrame:
        return self.data.table("latest_horse_master", lambda: build_latest_master(self.horse_master()))

    def meetings(self) -> DataFrame:
        return self.data.table("stage_meetings", lambda: build_meetings(self.raw("meeting_conditions")))

    def payouts_long(self) -> DataFrame:
        return self.data.table("stage_payouts_long", lambda: build_payouts_long(self.raw("race_payouts")))

    def odds_long(self) -> DataFrame:
        return self.data.table("stage_odds_long", lambda: build_odds_long(self.raw("race_odds")))

    def combination_odds(self) -> DataFrame:
        return self.data.table("stage_combination_odds", lambda: build_combination_odds(self.raw("race_odds")))

    def weather_hourly(self) -> DataFrame:
        return self.data.table("stage_weather_hourly", lambda: build_weather_hourly(self.raw("weather_hourly")))


def staged(spark: SparkSession, source_dir: str) -> Staged:
    return Staged(spark, source_dir)


# --------------------------------------------------------------------------- jobs

def stage_race_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed race cards, one row per race (rescheduled races keep the newest date)."""
    return staged(spark, source_dir).race_cards()


def stage_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed day-before entries, one row per runner."""
    return staged(spark, source_dir).entries().select(*ENTRY_COLUMNS)


def stage_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed results per runner, filled copies preferred and sentinel values nulled."""
    return staged(spark, source_dir).results()


def stage_late_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed late pre-race information per runner."""
    return staged(spark, source_dir).late_info()


def stage_horse_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed horse master versions."""
    return staged(spark, source_dir).horse_master()


def latest_horse_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest master version of every horse."""
    return staged(spark, source_dir).latest_master()


def stage_meetings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed meeting-day conditions keyed by (meeting_key, race_date)."""
    return staged(spark, source_dir).meetings()


def stage_payouts_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Win and place payouts, one row per paid runner."""
    return staged(spark, source_dir).payouts_long()


def stage_odds_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-before win and place odds, one row per runner."""
    return staged(spark, source_dir).odds_long()


def stage_combination_odds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quinella, wide and trio odds as double arrays."""
    return staged(spark, source_dir).combination_odds()


def stage_weather_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed hourly station weather, newest download per station-hour."""
    return staged(spark, source_dir).weather_hourly()


# --------------------------------------------------------------------------- preferred raw rows

def preferred_results(race_results: DataFrame) -> DataFrame:
    """The raw result row that staging keeps for each runner (same preference as ``build_results``)."""
    k = race_results.withColumn("_rk", key_of(*RACE_KEY_PARTS)).withColumn("_hn", clean("horse_no"))
    k = k.filter(F.col("_rk").isNotNull() & F.col("_hn").isNotNull())
    order = [prefer_filled(clean("idm")), *desc_text(clean("file_name"), clean("finish_time"), clean("win_odds"))]
    return keep_first(k, ["_rk", "_hn"], order).drop("_rk", "_hn")


def preferred_weather(weather_hourly: DataFrame) -> DataFrame:
    """The raw weather row that staging keeps for each station-hour (newest download, then record id)."""
    k = weather_hourly.withColumn("_st", clean("station")).withColumn("_ts", local_timestamp("observed_at"))
    k = k.filter(F.col("_st").isNotNull() & F.col("_ts").isNotNull())
    order = desc_text(local_timestamp("downloaded_at"), "record_id")
    return keep_first(k, ["_st", "_ts"], order).drop("_st", "_ts")


# What stage_payouts_long returns, stated in plain SQL over the race_payouts table.
PAID_RUNNERS_SQL = r"""
WITH keyed AS (
  SELECT trim(venue, ' 　') || trim(year, ' 　') || trim(meeting, ' 　') || trim(day, ' 　') || trim(race_no, ' 　') AS race_key,
         win, place
  FROM race_payouts
  WHERE nullif(trim(venue, ' 　'), '') IS NOT NULL AND nullif(trim(year, ' 　'), '') IS NOT NULL
    AND nullif(trim(meeting, ' 　'), '') IS NOT NULL AND nullif(trim(day, ' 　'), '') IS NOT NULL
    AND nullif(trim(race_no, ' 　'), '') IS NOT NULL
),
slots AS (
  SELECT race_key, 'win' AS bet_type, unnest(win) AS slot FROM keyed
  UNION ALL
  SELECT race_key, 'place' AS bet_type, unnest(place) AS slot FROM keyed
),
parsed AS (
  SELECT race_key, bet_type, nullif(trim(substring(slot, 1, 2), ' 　'), '') AS horse_no,
         try_cast(trim(substring(slot, 3, 7)) AS INTEGER) AS payout
  FROM slots
)
SELECT race_key, bet_type, horse_no, max(payout) AS payout
FROM parsed
WHERE horse_no IS NOT NULL AND horse_no <> '00' AND payout IS NOT NULL
GROUP BY race_key, bet_type, horse_no
"""


# What stage_odds_long returns, stated in plain SQL over the race_odds table.
RUNNER_ODDS_SQL = r"""
WITH keyed AS (
  SELECT trim(venue, ' 　') || trim(year, ' 　') || trim(meeting, ' 　') || trim(day, ' 　') || trim(race_no, ' 　') AS race_key,
         nullif(trim(file_name, ' 　'), '') AS file_name, win, place
  FROM race_odds
  WHERE nullif(trim(venue, ' 　'), '') IS NOT NULL AND nullif(trim(year, ' 　'), '') IS NOT NULL
    AND nullif(trim(meeting, ' 　'), '') IS NOT NULL AND nullif(trim(day, ' 　'), '') IS NOT NULL
    AND nullif(trim(race_no, ' 　'), '') IS NOT NULL
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY race_key ORDER BY file_name DESC NULLS LAST) AS rn FROM keyed
  ) WHERE rn = 1
),
slots AS (
  SELECT race_key, win, place, unnest(range(1, greatest(len(win), len(place)) + 1)) AS i FROM latest
)
SELECT race_key, lpad(CAST(i AS VARCHAR), 2, '0') AS horse_no,
       try_cast(nullif(trim(win[i], ' 　'), '') AS DOUBLE) AS win_odds,
       try_cast(nullif(trim(place[i], ' 　'), '') AS DOUBLE) AS place_odds
FROM slots
WHERE nullif(trim(win[i], ' 　'), '') IS NOT NULL OR nullif(trim(place[i], ' 　'), '') IS NOT NULL
"""


# What stage_combination_odds returns, stated in plain SQL over the race_odds table.
COMBINATION_ODDS_SQL = r"""
WITH keyed AS (
  SELECT trim(venue, ' 　') || trim(year, ' 　') || trim(meeting, ' 　') || trim(day, ' 　') || trim(race_no, ' 　') AS race_key,
         nullif(trim(file_name, ' 　'), '') AS file_name, quinella, wide, trio
  FROM race_odds
  WHERE nullif(trim(venue, ' 　'), '') IS NOT NULL AND nullif(trim(year, ' 　'), '') IS NOT NULL
    AND nullif(trim(meeting, ' 　'), '') IS NOT NULL AND nullif(trim(day, ' 　'), '') IS NOT NULL
    AND nullif(trim(race_no, ' 　'), '') IS NOT NULL
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY race_key ORDER BY file_name DESC NULLS LAST) AS rn FROM keyed
  ) WHERE rn = 1
)
SELECT race_key,
       list_transform(quinella, lambda x: try_cast(nullif(trim(x, ' 　'), '') AS DOUBLE)) AS quinella,
       list_transform(wide, lambda x: try_cast(nullif(trim(x, ' 　'), '') AS DOUBLE)) AS wide,
       list_transform(trio, lambda x: try_cast(nullif(trim(x, ' 　'), '') AS DOUBLE)) AS trio
FROM latest
"""
