"""Stages of the corpus pipeline; all texts are made up for the tests."""

import corpus_pipeline
from formbook.llm.mixing import mix_sources


def test_token_ids_come_in_the_order_of_the_mix_whatever_order_is_read(spark):
    rows = [(k, f"text {k}", "en", "abc"[k % 7 % 3], 6) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    want = [r.doc_id for r in mix_sources(docs).orderBy("mix_slot", "mix_place").collect()]
    stored = corpus_pipeline.mixed(spark, docs, "")
    assert stored.columns == docs.columns
    found = corpus_pipeline.token_ids(spark, stored.repartition(5, "text"), "").collect()
    assert [r.doc_id for r in found] == want
    assert [r.doc_id for r in sorted(found, key=lambda r: (r.mix_slot, r.mix_place))] == want
