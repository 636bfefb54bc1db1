"""Text jobs against brute-force versions and exact round trips; all texts are made up for the tests."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest

from formbook.llm import articles, kneser_ney, language, licenses, near_duplicates, pieces
from formbook.llm.language import fit_languages, identify_languages
from formbook.llm.license_rules import CLAUSES, NAMES

ODD = ["", None, " \n\t ", "\x00", "é", "Under the MIT License. CC-BY NC 4.0\nunder, the mit LICENSE", "Apache License, Version 2.0" * 3, "word " * 30_000, "ß" * 5000]


def docs(spark, texts, **more):
    rows = [(k, text, *(v[k] for v in more.values())) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long, text string", *(f"{name} {'string' if name != 'n' else 'int'}" for name in more)]))


def test_licence_phrases_stand_where_a_plain_scan_finds_them(spark):
    found = {r.doc_id: r for r in licenses.license_statements(docs(spark, ODD)).collect()}
    assert len(found) == len(ODD)
    for k, text in enumerate(ODD):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        want = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(split)) if split[i : i + len(phrase.split())] == phrase.split())
        assert (found[k].n_words, sorted((m.first_word, m.label) for m in found[k].matches if m.phrase)) == (len(split), want)


def test_a_grant_covers_the_bare_name_inside_it(spark):
    text = "This work is licensed under the GNU General Public License, version 3."
    (match,) = licenses.license_statements(docs(spark, [text])).first().matches
    assert (match.label, match.rule) == ("gpl-3", "grant")


def _shortest(parts) -> str:
    """A shortest text that a parsed pattern matches, without its optional parts."""
    found = ""
    for kind, value in parts:
        match str(kind):
            case "LITERAL":
                found += chr(value)
            case "IN":
                found += chr(value[0][1]) if str(value[0][0]) == "LITERAL" else "\n"
            case "ANY":
                found += "x"
            case "SUBPATTERN":
                found += _shortest(value[-1])
            case "BRANCH":
                found += min((_shortest(x) for x in value[1]), key=len)
            case "MAX_REPEAT" | "MIN_REPEAT":
                found += _shortest(value[2]) * value[0]
    return found


def test_every_licence_rule_is_tried_however_its_words_are_separated(spark):
    rules = [r for r in licenses.rules() if r.kind in ("name", "text")]
    patterns = [line.split(" | ")[2] for table in (NAMES, CLAUSES) for line in table.strip().splitlines()]
    texts = [_shortest(re._parser.parse(x.replace(" ?", "( )?"))).replace(" ", gap) for gap in (" ", "\n * ", "-") for x in patterns]
    assert len(patterns) == len(rules)
    found = {r.doc_id: r.matches for r in licenses.license_statements(docs(spark, texts)).collect()}
    assert [texts[k] for k in range(len(texts)) if not found[k]] == []
    wrapped = ["GNU General\nPublic License, version 3", "Creative\nCommons Attribution 4.0", "an Open RAIL-M model"]
    assert [[m.label for m in r.matches] for r in licenses.license_statements(docs(spark, wrapped)).orderBy("doc_id").collect()] == [["gpl-3"], ["cc-by"], ["openrail"]]


def test_short_names_of_licences(spark):
    names = {"GPLv2": "gpl-2", "GPLv3+": "gpl-3", "LGPLv2.1+": "lgpl-2.1", "AGPLv3": "agpl-3", "Apache-2.0": "apache-2", "Licensed under Apache 2.0": "apache-2",
             "Licensed under the GPL": "gpl", "BSD license": "bsd", "GNU LGPL": "lgpl", "MIT licensed": "mit", "GPL-2.0-only": "gpl-2",
             "SPDX-License-Identifier: LGPL-3.0-or-later": "lgpl-3", "the GNU General Public License, version 3": "gpl-3", "3-clause BSD license": "bsd-3",
             "an apache helicopter of model 2": "", "gplates v2": "", "BSDs": ""}
    docs = spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")
    found = {r.doc_id: ",".join(m.label for m in r.matches) for r in licenses.license_statements(docs).collect()}
    assert [found[k] for k in range(len(names))] == list(names.values())


def test_pieces_decode_to_the_text(spark):
    encoded = pieces.encode_pieces(docs(spark, [*ODD, "▁ a ▁▁b", "日本語 \U0001f600", "a￿b"]))
    texts = {r.doc_id: r.text for r in pieces.decode_pieces(encoded).collect()}
    assert [texts[k] for k in range(len(texts))] == [*ODD, "▁ a ▁▁b", "日本語 \U0001f600", "a￿b"]


def test_streamed_search_finds_the_best_path():
    own = pieces.pieces(pieces._model(None))
    text = "▁anonthering,▁the▁" + "thations" * 40
    best = [0.0] + [-math.inf] * len(text)
    for end, size in itertools.product(range(1, len(text) + 1), range(1, own.longest + 1)):
        if size <= end and (piece := own.scores.get(text[end - size : end])):
            best[end] = max(best[end], best[end - size] + piece[0])
    score = {i: s for s, i in own.scores.values()}
    assert sum(score[i] for i in own.search(text)) == best[-1]


def test_probabilities_after_any_context_sum_to_one():
    symbols = np.minimum(np.random.default_rng(0).geometric(0.3, 5000), 15)
    codes, counts = np.unique(symbols[2:] | symbols[1:-1] << 4 | symbols[:-2] << 8, return_counts=True)
    model = kneser_ney.fit(codes, counts, 4, 3)
    every = model.unseen(np.arange(4096), 4)
    every[codes] = model.seen
    assert np.allclose(every.reshape(-1, 16).sum(axis=1), 1)


def test_languages_of_unseen_texts(spark):
    said = {"en": "the cat and the dog went over there with that other thing", "de": "der hund und die katze gingen über das andere feld nicht"}
    texts = [" ".join(np.random.default_rng(k).permutation(said[lang].split())) for k in range(40) for lang in said]
    models = fit_languages(docs(spark, texts, lang=list(said) * 40))
    found = identify_languages(docs(spark, ["the other dog and that cat", "die andere katze und der hund", None, "123 ...", ""]), models)
    assert [(r.lang_pred, r.accepted) for r in found.orderBy("doc_id").collect()] == [("en", True), ("de", True), ("und", False), ("und", False), ("und", False)]
    nothing = fit_languages(docs(spark, [None], lang=["en"]))
    assert identify_languages(docs(spark, ["text"]), nothing).first().lang_pred == "und"


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, size, percent):
    rng = np.random.default_rng(size)
    texts = ["", None, "one", "one", "one two", " "]
    for _ in range(12):
        base = [f"w{x}" for x in rng.integers(0, 500, 120)]
        for edits in (0, 0, 1, 2, 4, 9):
            own = base.copy()
            for at in rng.integers(0, 120, edits):
                own[at] = f"e{rng.integers(0, 10**6)}"
            texts.append(" ".join(own))
    sets = [{tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if (w := (t or "").split()) else set() for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(docs(spark, texts), size, percent).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in found] == [(len(s), g, g == k) for k, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_every_row_of_a_crowded_region_is_marked(spark):
    same = near_duplicates.signature(np.arange(1, 50, dtype=np.uint64))
    sets = spark.createDataFrame([(k, same.tobytes(), np.packbits(same & 1).tobytes()) for k in range(20)], "node long, signature binary, bits binary")
    assert {r.a for r in near_duplicates.candidates(spark, sets, 80).where("a = b").collect()} == set(range(20))


def test_pairs_between_components_miss_no_link(spark):
    rng = np.random.default_rng(4)
    sets = [sorted({*range(175), *rng.integers(200, 260, 35).tolist()}) for _ in range(150)]
    root = [k if k % 3 else 0 for k in range(150)]
    table = spark.createDataFrame(list(enumerate(sets)), "node long, shingles array<long>")
    found = near_duplicates.crossing_pairs(table, spark.createDataFrame(list(enumerate(root)), "node long, root long"), 90)
    links = {(a, b) for a, b in itertools.combinations(range(150), 2) if root[a] != root[b] and 100 * len({*sets[a]} & {*sets[b]}) >= 90 * len({*sets[a]} | {*sets[b]})}
    assert links and links <= {(min(r.a, r.b), max(r.a, r.b)) for r in found.collect()}


def test_article_without_what_surrounds_it():
    page = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div class="menu"><a href=x>Home</a></div><div id="content">
    <h1>T &amp; x</h1><div class="body"><p>One <b>two</b><br>three &lt;b&gt;</p><p>Four five six seven eight nine ten eleven.<ul><li>a a<li>b b</ul></div>
    <div class="comments"><p>A reader's long remark about the text</p></div><div class="cookie-notice">We use cookies</div><form><p>Mail</p></form></div>
    <script>var x = "<p>no</p>"</script><aside><p>Side text is long long long</p></aside><footer>End</footer></body></html>"""
    assert articles.main_text(page) == "T & x\nOne two three <b>\nFour five six seven eight nine ten eleven.\na a\nb b"
    assert [articles.main_text(x) for x in (None, "", "<p", "<nav>x</nav>", "plain  text")] == ["", "", "<p", "", "plain text"]


def test_wrappers_named_after_what_they_lack_keep_their_article():
    body = "<p>One two three four five six seven eight.</p><p>Nine ten eleven twelve thirteen.</p>"
    want = "One two three four five six seven eight.\nNine ten eleven twelve thirteen."
    side = '<div class="left-sidebar"><p>Side text</p></div><div class="comments"><article><p>' + "A reader's remark. " * 20 + "</p></article></div>"
    for page in (
        f'<div class="content has-sidebar">{body}</div>{side}',
        f'<article><div class="elementor-widget elementor-widget-text-editor">{body}</div></article>{side}',
        f'<div class="widget"><main>{body}</main></div>{side}',
    ):
        assert articles.main_text(f"<html><body>{page}</body></html>") == want
    assert articles.main_text(f'<html><body><div class="notice">{body}</div><div class="share">Share</div></body></html>') == want
    assert articles.main_text(f'<html><body><div class="ad">{"Buy this now. " * 30}</div><article>{body}</article></body></html>') == want


def test_empty_tables(spark):
    none = docs(spark, ["x"], lang=["en"]).limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert licenses.license_statements(none).count() == 0
    assert pieces.encode_pieces(none).count() == 0
    assert Counter(identify_languages(none, fit_languages(none)).columns)["lang_pred"] == 1


def test_an_article_inside_a_form_and_words_that_only_look_like_marks():
    body = "".join(f"<p>Paragraph {k} of the article, long enough to count as text.</p>" for k in range(6))
    want = "\n".join(f"Paragraph {k} of the article, long enough to count as text." for k in range(6))
    login = '<form action="/in"><label>Name</label><input name="n"> Sign in</form>'
    for page in (f"<form id='aspnetForm' method=post><nav>Home</nav><div>{body}</div>{login}</form>", f"<div>{login}<article>{body}</article></div>", f'<div class="content hidden md:block">{body}</div>',
                 f'<div>{body}</div><div class="user-comments"><p>{"So true, thank you. " * 5}</p></div>', f'<div>{body}<p hidden>no</p><p style="color:red; display: none">no</p></div>'):
        assert articles.main_text(f"<html><body>{page}</body></html>") == want
    assert articles.main_text(f'<div><p title="the hidden city">Shown all the same, as a long enough paragraph.</p>{body}</div>') == f"Shown all the same, as a long enough paragraph.\n{want}"
