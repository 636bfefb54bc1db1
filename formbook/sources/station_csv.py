"""Reader for vendor-style hourly weather exports (cp932 CSV, one file per station download).

File layout: line 1 the download time (text after the full-width colon), line 2 the station name,
line 3 empty, then three header rows (measure names with bracketed units, a quality or unit row,
a series row) and the data rows.  Header names are flattened by dropping bracketed units and
joining the non-empty parts of each column with '_'.  Each export is one bounded file, so a
file is read whole and its lines are exploded in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.text import local_timestamp
from formbook.session import prepare

ENCODING = "windows-31j"

# Flattened vendor measure names and the output column each one fills.
MEASURE_COLUMNS = {
    "年月日時": "observed_at",
    "気温": "temperature",
    "降水量": "precipitation",
    "風速": "wind_speed",
    "風向": "wind_direction",
    "天気": "weather",
}
DOWNLOAD_MARK = "ダウンロードした時刻："
UNIT_PATTERN = r"\(.*?\)|（.*?）|\[.*?\]"


def _fit(cells, n):
    """Pad or cut a row's cells to the header width, so short or long rows still map by name."""
    return F.slice(F.concat(cells, F.array_repeat(F.lit(""), n)), 1, n)


def read_station_exports(spark: SparkSession, folder: str, start: str, end: str) -> DataFrame:
    """Every data row of the exports in ``folder`` whose observation date lies in [start, end].

    Values stay text as exported (blanks as empty strings); a ``row_id`` numbers the rows.
    """
    prepare(spark)
    files = spark.read.format("binaryFile").load(folder).select("path", F.decode("content", ENCODING).alias("text"))
    lines = files.select("path", F.split(F.regexp_replace("text", "\r", ""), "\n").alias("lines"))

    def header(i):
        return F.split(F.element_at("lines", i), ",")

    flat = F.transform(
        F.arrays_zip(header(4).alias("a"), header(5).alias("b"), header(6).alias("c")),
        lambda x: F.array_join(F.filter(F.array(*[F.btrim(F.regexp_replace(x[k], UNIT_PATTERN, "")) for k in ("a", "b", "c")]),
                                        lambda s: s != ""), "_"))
    meta = lines.select(
        "path", flat.alias("names"),
        F.btrim(F.regexp_replace(F.element_at("lines", 1), "^" + DOWNLOAD_MARK, "")).alias("downloaded_at"),
        F.btrim(F.element_at("lines", 2)).alias("station"),
        F.posexplode(F.slice("lines", 7, 1 << 30)).alias("line_no", "row"))
    rows = meta.filter(F.col("row") != "").select(
        "path", "line_no", "station", "downloaded_at",
        F.map_from_arrays("names", _fit(F.split("row", ",", -1), F.size("names"))).alias("cells"))
    measures = [F.coalesce(F.col("cells")[k], F.lit("")).alias(v) for k, v in MEASURE_COLUMNS.items() if v != "observed_at"]
    out = rows.select("path", "line_no", "station", F.col("cells")["年月日時"].alias("observed_at"), "downloaded_at", *measures)
    day = F.to_date(local_timestamp("observed_at"))
    out = out.filter(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return out.withColumn("row_id", F.xxhash64("path", "line_no")).drop("path", "line_no")
