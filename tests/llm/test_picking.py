"""Picking documents by their ids: exact, and without moving texts."""

from pyspark.sql import functions as F

from formbook.llm import picking


def test_documents_are_picked_exactly(spark, monkeypatch):
    monkeypatch.setattr(picking, "MAP_BITS", 64)  # most other rows pass the map
    docs = spark.createDataFrame([*((k, f"t{k}") for k in range(200)), (7, "again"), (None, "none")], "doc_id long, text string")
    ids = spark.createDataFrame([(k,) for k in (7, 8, 150, 999, None)], "doc_id int")
    found = picking.only_in(docs, ids)
    assert found.columns == docs.columns
    assert sorted(r.text for r in found.collect()) == ["again", "t150", "t7", "t8"]


def test_texts_are_not_moved_to_many_ids(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        found = picking.only_in(docs, docs.where("doc_id % 2 = 0").select("doc_id"))
        assert found.count() == 20_000
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
