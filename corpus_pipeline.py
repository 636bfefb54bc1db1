"""From raw documents to token ids: quality, language, near duplicates, source mix, encoding.

Each stage is ``(name, function)``; the function takes ``(spark, docs, source_dir)`` and works on all
that the stage before it kept. Stages pass on the columns of documents; the last gives piece ids and the place in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm.language import fit_languages, identify_languages
from formbook.llm.mixing import ADDED, mix_sources
from formbook.llm.near_duplicates import near_duplicates
from formbook.llm.pieces import encode_pieces
from formbook.llm.quality import judge_quality
from formbook.llm.store import stored


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``."""
    return docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the model of trusted texts finds ordinary for their language."""
    return _only(docs, judge_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet")).where("accepted"))


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language that the corpus teaches, with the predicted language in ``lang``."""
    found = identify_languages(docs, fit_languages(docs)).where("accepted")
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and of repeated rows."""
    return _only(docs, near_duplicates(docs).where("kept")).dropDuplicates(["doc_id"])


PLACE = ADDED[:2]


def _in_mix_order(docs: DataFrame) -> DataFrame:
    return mix_sources(docs).repartitionByRange(*PLACE).sortWithinPartitions(*PLACE)


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, written in an order that mixes the sources to their shares."""
    return _in_mix_order(docs).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids of every document, in the order of the mix and with ``mix_slot, mix_place`` to restore it.

    Stored documents are read back in any order, so they are placed again; the same documents always
    get the same places.
    """
    return encode_pieces(_in_mix_order(docs), keep=PLACE)


STAGES = [
    ("quality", good_texts),
    ("language", known_languages),
    ("near_duplicates", one_of_each),
    ("mix", mixed),
    ("encode", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``; each one's result is stored before the next."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
