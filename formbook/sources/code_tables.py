"""Folders of headered CSV tables, read with a given schema and without changing a character."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Quoted as in RFC 4180: a quote inside a value is doubled, and quoted values may hold commas and line breaks.
PLAIN_CSV = {"header": True, "multiLine": True, "lineSep": "\n", "quote": '"', "escape": '"', "encoding": "UTF-8",
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CODE_TABLE = "code_type string, code string, name string"


def read_csv_tables(spark: SparkSession, folder: str, schema: str = CODE_TABLE) -> DataFrame:
    """All data rows of the CSV files in ``folder`` and the folders in it, with a ``row_id`` that no other row has.

    Values are typed by ``schema`` alone, so the code 01 stays 01. An empty text field is an empty string,
    quoted or not. Each file starts with a header row; a file is read by one task, as a quoted
    value may hold line breaks.
    """
    rows = spark.read.schema(schema).options(**PLAIN_CSV).option("recursiveFileLookup", True).csv(folder)
    texts = {name: F.coalesce(name, F.lit("")) for name, kind in rows.dtypes if kind == "string"}
    return rows.withColumns(texts).select(F.monotonically_increasing_id().alias("row_id"), *rows.columns)
