"""Vector search, source mixing and conversations against brute-force versions."""

import hashlib

import numpy as np
import pandas as pd

from formbook.llm import chat, mixing, top_k, vector_graph
from formbook.llm.vectors import usable


def vectors(spark, rows):
    return usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))


def test_top_k_equals_a_full_sort(spark):
    data = np.random.default_rng(1).integers(-9, 9, (300, 6)).astype(float)
    data[100:200] = data[100]  # a common vector, so that ties decide
    rows = [(k, v.tolist()) for k, v in enumerate(data)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (None, [1.0] * 6), rows[0]]
    table = vectors(spark, rows + odd)
    found = top_k.exact_top_k(table, table.where("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 300, 20):
        scores = sorted((-int(data[q] @ data[k]), k) for k in range(300) if k != q)[:7]
        want += [(q, i, k, -s) for i, (s, k) in enumerate(scores, 1)]
    assert [tuple(r) for r in found] == want
    few = vectors(spark, rows[:3])
    assert top_k.exact_top_k(few, few, 7).count() == 6
    assert top_k.exact_top_k(few.limit(0), few.limit(0), 7).count() == 0


def test_graph_search_recall(spark):
    data = np.random.default_rng(2).normal(size=(1500, 16))
    data[:300] = data[0]
    table = vectors(spark, [*((k, v.tolist()) for k, v in enumerate(data)), (5000, [0.0] * 16)])
    found = vector_graph.nearest_neighbours(table, table.where("vec_id % 50 = 0"), 5).toPandas()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        cosine = np.round(unit @ unit[q], 6)
        cosine[q] = -2
        hits += len(set(np.argsort(-cosine, kind="stable")[:5]) & set(found.vec_id[found.query_id == q]))
    assert hits / 150 >= 0.9
    assert vector_graph.nearest_neighbours(table.limit(0), table.limit(0), 5).count() == 0


def test_mix_stays_within_a_block_of_each_share(spark):
    rows = [(k, "big" if k < 4000 else None if k < 5000 else f"s{k % 3}", "x") for k in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_slot string")
    found = mixing.mix_sources(docs, {"big": 0.5, "s0": 0.2, "s1": 0.1, "s2": 0.1}).toPandas().fillna({"source": "none"})
    assert sorted(found.doc_id) == list(range(8000)) and not found.duplicated(["mix_slot", "mix_place"]).any()
    blocks = found.drop_duplicates("mix_slot").sort_values("mix_slot")
    whole = blocks.groupby("source").mix_slot.max().min()
    share = blocks.groupby("source").mix_share.first()
    assert share.round(9).to_dict() == {"big": 0.5, "none": 0.1, "s0": 0.2, "s1": 0.1, "s2": 0.1}
    given = pd.get_dummies(blocks.source)[: int(whole)].cumsum().to_numpy()
    assert np.abs(given - np.arange(1, len(given) + 1)[:, None] * share.to_numpy()).max() < 1
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    names = ["source_key", "mix_before", "mix_bucket", "row", "n"]
    kept = mixing.mix_sources(docs.select("doc_id", "source", *(docs.doc_id.alias(c) for c in names)))
    assert kept.columns == ["doc_id", "source", *names, *mixing.ADDED]
    assert kept.where(" AND ".join(f"{c} = doc_id" for c in names)).count() == 8000


def test_conversations_come_back_from_the_packed_tree(spark):
    # Made up: chat turns, some with the template's own marks inside.
    talks = {1: ["hi", "yes <|end|>", "so"], 2: ["hi", "yes <|end|>", "no"], 3: ["hi"], 4: ["<\\|x|>\\", None], 5: ["hi", "yes <|end|>", "so"]}
    rows = [(c, t, ("user", "assistant")[t % 2], text) for c, turns in talks.items() for t, text in enumerate(turns)]
    tree, turns = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for row in chat.read_back(tree, turns).collect():
        own = [(role, text or "") for c, _, role, text in rows if c == row.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(own), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    nodes = tree.orderBy("start").collect()
    assert len(nodes) == 6  # "hi" and its answer are written once
    assert [n.start for n in nodes[1:]] == [n.start + n.size for n in nodes[:-1]]
    assert all(sum(past - start for start, past in n.attends) == n.position for n in nodes)
    roles = ["user", "a|>b", "\\p<|", "x\\", ""]
    assert [list(chat.parse(chat.render(r, t))) for r in roles for t in roles] == [[(r, t)] for r in roles for t in roles]
