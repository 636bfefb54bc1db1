"""The whole warehouse in one run, from the raw feeds to the widest mart.

Tables are listed in the order of their building. Each is stored and its key tested before a later one reads it, and
all of them are published together at the end; until then, and for good if anything fails, readers keep the tables
of the run before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from formbook.plans import conditions, ingest, marts, spine, staging
from formbook.plans.features import KEY, RACE
from formbook.session import prepare, work_root
from formbook.sources import feeds
from formbook.sources.sinks import Releases

LINE = ("archive", "file_name", "line_no")


class Table(NamedTuple):
    """A table, its key, and how to build it from stored or raw tables, which ``get`` returns by name."""

    name: str
    key: tuple[str, ...]
    build: Callable[[Callable[[str], DataFrame]], DataFrame]
    raw: str | None = None  #: the feed that a staging table comes from


def _feed(prefix: str, build: Callable[[DataFrame], DataFrame]) -> Callable:
    def parsed(get: Callable[[str], DataFrame]) -> DataFrame:
        lines = get("feed_lines")
        manifest = feeds.file_manifest(lines, feeds.select_archives(lines, ingest.START_YEAR, ingest.END_YEAR))
        return build(ingest.selected_lines(lines, manifest, prefix))

    return parsed


STAGING = (
    Table("stage_race_cards", (RACE,), lambda get: staging.build_race_cards(get("race_cards"), get("code_lists")), "race_cards"),
    Table("stage_entries", KEY, lambda get: staging.build_entries(get("race_entries")), "race_entries"),
    Table("stage_results", KEY, lambda get: staging.build_results(get("race_results")), "race_results"),
    Table("stage_late_info", KEY, lambda get: staging.build_late_info(get("late_info"), get("code_lists")), "late_info"),
    Table("stage_horse_master", (), lambda get: staging.build_horse_master(get("horse_master"), get("code_lists")), "horse_master"),
    Table("latest_horse_master", (), lambda get: staging.build_latest_master(get("stage_horse_master")), "horse_master"),
    Table("stage_meetings", ("meeting_key", "race_date"), lambda get: staging.build_meetings(get("meeting_conditions")), "meeting_conditions"),
    Table("stage_odds_long", KEY, lambda get: staging.build_odds_long(get("race_odds")), "race_odds"),
    Table("stage_combination_odds", (RACE,), lambda get: staging.build_combination_odds(get("race_odds")), "race_odds"),
    Table("stage_payouts_long", (RACE, "bet_type", "horse_no"), lambda get: staging.build_payouts_long(get("race_payouts")), "race_payouts"),
    Table("stage_weather_hourly", ("station", "observed_ts"), lambda get: staging.build_weather_hourly(get("weather_hourly")), "weather_hourly"),
    Table("parse_sectionals", LINE, _feed("SRB", ingest.build_sectionals), "feed_lines"),
    Table("parse_result_notes", LINE, _feed("SKB", ingest.build_result_notes), "feed_lines"),
    Table("stage_workouts", ("archive_id", "file_name", "line_no"), lambda get: ingest.build_workouts(get("feed_archives")), "feed_archives"),
    Table("stage_training_analysis", KEY, lambda get: ingest.build_training_analysis(get("feed_archives")), "feed_archives"),
)

INTERMEDIATE = (
    Table("runner_spine", KEY, lambda get: spine.build_runner_spine(*map(get, (
        "stage_entries", "stage_race_cards", "stage_meetings", "latest_horse_master", "stage_results", "stage_late_info")))),
    Table("race_conditions", (RACE,), lambda get: conditions.race_conditions_of(*map(get, (
        "stage_race_cards", "stage_meetings", "stage_late_info", "stage_results")))),
    Table("race_weather", (RACE,), lambda get: conditions.race_weather_of(*map(get, ("stage_race_cards", "venue_stations", "stage_weather_hourly")))),
    Table("horse_features", KEY, lambda get: marts.horse_features_of(get("runner_spine"))),
    Table("jockey_features", KEY, lambda get: marts.jockey_features_of(get("runner_spine"))),
    Table("trainer_features", KEY, lambda get: marts.trainer_features_of(get("runner_spine"))),
    Table("pairing_features", KEY, lambda get: marts.pairing_features_of(get("runner_spine"))),
)

CURATED = (
    Table("form_mart", KEY, lambda get: marts.form_mart_of(*map(get, ("runner_spine", "stage_payouts_long", "race_conditions")))),
    Table("wide_mart", KEY, lambda get: marts.wide_mart_of(
        *map(get, ("runner_spine", "race_conditions", "race_weather")),
        [get(f"{family}_features") for family in ("horse", "jockey", "trainer", "pairing")], get("stage_payouts_long"))),
)

LAYERS = {"staging": STAGING, "intermediate": INTERMEDIATE, "curated": CURATED}


def warehouse(spark: SparkSession, source_dir: str) -> Releases:
    """Where the tables built from ``source_dir`` are published, for all sessions that share the work folder."""
    name = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return Releases(prepare(spark), f"{work_root(spark)}/warehouse-{name}")


def build_tables(releases: Releases, raw: Callable[[str], DataFrame], layers: dict[str, tuple[Table, ...]]) -> list[tuple]:
    """Build and publish the tables; gives ``table_name, layer, rows_in, rows_out`` of each."""
    stored: dict[str, DataFrame] = {}
    report = []
    for layer, tables in layers.items():
        for table in tables:
            built = table.build(lambda name: stored[name] if name in stored else raw(name))
            stored[table.name] = releases.write(table.name, built, table.key)
            report.append((table.name, layer, raw(table.raw).count() if table.raw else None, stored[table.name].count()))
    releases.publish()
    return report


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, test and publish every table, and report the rows that went in and came out.

    ``warehouse(spark, source_dir).read(name)`` gives a published table.
    """
    releases = warehouse(spark, source_dir)
    report = build_tables(releases, lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet"), LAYERS)
    return spark.createDataFrame(report, "table_name string, layer string, rows_in long, rows_out long")
