"""Line repeats, the prefix tree of conversations and the dataset manifest against plain versions in memory."""

import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from formbook.llm import line_runs, manifest, prefix_trie


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def in_order(rows):
    return sorted(rows, key=lambda row: [(x is not None, x) for x in row])


def plain_lines(rows):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate({i: i + 32 for i in range(65, 91)})

    held = defaultdict(set)
    rows = [(doc, (text or "").split("\n")) for doc, text in rows]
    for doc, lines in rows:
        for line in lines:
            held[key(line)].add(doc)
    last = {k: max((d for d in docs if d is not None), default=None) for k, docs in held.items() if len(k) >= 20 and len(docs) >= 3}
    kept = [(doc, lines, [x for x in lines if last.get(key(x), doc) == doc]) for doc, lines in rows]
    return [(doc, len(lines), len(lines) - len(rest), "\n".join(rest)) for doc, lines, rest in kept]


def test_repeated_lines_stay_in_the_last_document_only(spark):
    common, rare, wide = "A line that very many documents hold", "a line that two documents hold", "é" * 20
    rows = [(k, f"own {k}\n{common}\n\n short \n{common.upper()}\r") for k in range(300)]
    rows += [(1000, f"\t{rare}"), (1001, f"{rare}\n{wide}"), (1002, f"{wide} "), (1003, f"　{wide}"), (1004, f"{wide}\n{wide[:-1]}")]
    rows += [(1005, None), (1006, ""), (1007, "\n"), (None, common), (None, f"x\n{common}"), (1004, f"{wide}\nagain"), (-5, "word " * 30_000 + "\n" + common)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, key string")
    found = [tuple(row) for row in line_runs.drop_repeated_lines(docs).collect()]
    assert in_order(found) == in_order(plain_lines(rows))
    assert sum(row[2] for row in found) > 600
    assert line_runs.drop_repeated_lines(docs.limit(0)).count() == 0


def plain_trie(talks):
    members = defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    return [
        (convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), children[path], leaves[path], saved[path], sha(",".join(str(c) for c in convs if len(talks[c]) == len(path))))
        for path, convs in members.items()
    ]


def test_every_node_of_the_prefix_tree(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SALTED", 7)
    monkeypatch.setattr(prefix_trie, "CHUNK", 5)
    # Made up: chat turns.
    talks = {k: [("user", "hello"), ("assistant", "yes")][: k % 3] + [("user", f"é{k % 11}"), ("assistant", str(k % 50))] for k in range(120)}
    talks |= {k: [("user", "hello"), ("assistant", "yes")] for k in range(200, 240)}  # one conversation, many times
    talks |= {300: [("", ""), ("", "")], 301: [("user", "x")] * 40, 302: [], 303: []}
    rows = [(c, None if t == 0 else t, role or None, text or None, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in (302, 303, None)], "conv_id long")
    assert in_order(map(tuple, prefix_trie.prefix_trie(turns, ids).collect())) == in_order(plain_trie(talks))
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_a_narrow_sketch_changes_nothing(spark, monkeypatch):
    talks = {k: [("user", str(k % 900)), ("user", str(k))] for k in range(6000)}
    turns = spark.createDataFrame([(c, t, *x) for c, turns in talks.items() for t, x in enumerate(turns)], "conv_id long, turn long, role string, text string")
    monkeypatch.setattr(prefix_trie, "WIDTHS", (4096, 4096))  # most prefixes share their counters with others
    assert in_order(map(tuple, prefix_trie.prefix_trie(turns).collect())) == in_order(plain_trie(talks))


def plain_manifest(rows):
    """``doc_id, leaf, subroot, root, siblings`` by hashing whole levels."""
    def levels(nodes):
        found = [nodes]
        while len(found[-1]) > 1:
            found.append([sha("".join(found[-1][i : i + 3])) for i in range(0, len(found[-1]), 3)])
        return found

    def beside(found, i):
        for level in found[:-1]:
            yield "".join(level[i // 3 * 3 : i]), "".join(level[i + 1 : i // 3 * 3 + 3])
            i //= 3

    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append((row[0] is not None, row[0] or 0, sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))))
    order = sorted(trees, key=lambda source: (source is not None, (source or "").encode()))
    built = [levels([leaf for *_, leaf in sorted(trees[source])]) for source in order]
    top = levels([tree[-1][0] for tree in built])
    for k, source in enumerate(order):
        for i, (known, doc, leaf) in enumerate(sorted(trees[source])):
            yield doc if known else None, leaf, built[k][-1][0], top[-1][0], [*beside(built[k], i), *beside(top, k)]


def test_manifest_paths_and_roots(spark):
    rows = [(k, "big", "en", k, f"text {k}") for k in range(1500)]  # more than one block
    rows += [(k, f"s{k % 5}", None, None, None) for k in range(5000, 5013)] + [(7000, "lone", "en", 1, "é\n"), (7001, None, "en", 0, ""), (None, None, None, None, None), (7001, None, "en", 0, "")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, source string, lang string, n_chars long, text string, root string")
    found = manifest.dataset_manifest(docs)
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(x) for x in r.path]) for r in found.collect()]
    assert in_order(got) == in_order(plain_manifest(rows))
    assert manifest.verified_rows(found).where("verified").count() == len(rows)
    assert manifest.dataset_manifest(docs.limit(0)).count() == 0


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(k, "s", "en", 1, f"text {k}") for k in range(30)], "doc_id long, source string, lang string, n_chars long, text string")
    text = F.when(F.col("doc_id") == 7, "changed").otherwise(F.col("text"))
    found = manifest.verified_rows(manifest.dataset_manifest(docs, manifest.row_digest(*(F.col(c) for c in manifest.FIELDS[:-1]), text)))
    assert [r.doc_id for r in found.where("NOT verified").collect()] == [7]
