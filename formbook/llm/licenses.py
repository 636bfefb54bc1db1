"""Licence statements in documents by ordered signature rules."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm import words
from formbook.llm.license_rules import CLAUSES, NAMES, PHRASES

_WORD = r"0-9a-z\x80-\xff"
MATCH = "array<struct<first_word:long, past_word:long, label:string, rule:string, score:double, phrase:boolean>>"


class Rule(NamedTuple):
    kind: str
    label: str
    keyword: bytes
    pattern: re.Pattern
    score: float


def _compiled(words_pattern: str) -> re.Pattern:
    spaced = words_pattern.replace(" ?", f"[^{_WORD}]*").replace(" ", f"[^{_WORD}]+")
    return re.compile(f"(?<![{_WORD}])(?:{spaced})(?![{_WORD}])".encode("latin-1"), re.S)


def _table(text: str) -> Iterator[list[str]]:
    return ([x.strip() for x in line.split(" | ")] for line in text.strip().splitlines())


@cache
def rules() -> tuple[Rule, ...]:
    """All rules, the most telling first: machine-readable tags, grants, licence texts, bare names."""
    tags = dict.fromkeys(label for label, _, _ in _table(NAMES))
    under = r"(licen[sc]ed|released|distributed|available|published|provided)( is| are)? under( the terms of)?( the| a| an)? "
    return (
        *(Rule("tag", x, b"spdx", _compiled(f"spdx licen[sc]e identifier {re.sub('[.-]', ' ', x)}( 0)?( only| or later)?"), 1.0) for x in tags),
        *(Rule("grant", label, word.encode(), _compiled(f"{under}({name})"), 0.95) for label, word, name in _table(NAMES)),
        *(Rule("text", label, word.encode(), _compiled(clause), 0.9) for label, word, clause in _table(CLAUSES)),
        *(Rule("name", label, word.encode(), _compiled(name), 0.6) for label, word, name in _table(NAMES)),
    )


def _covered(span: tuple[int, int], kept: list[tuple]) -> bool:
    return any(a <= span[0] and span[1] <= b for a, b, *_ in kept)


def _folded(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The texts with one space for whatever separates two words, and where each text starts."""
    inside = words.LETTERS[data]
    kept = inside | np.insert(inside, 0, False)[:-1]
    return np.where(inside, data, 32).astype(np.uint8)[kept].tobytes(), np.insert(np.cumsum(kept), 0, 0)[offsets]


def _statements(text: bytes, folded: bytes, gates: dict[bytes, list[Rule]]) -> list[tuple]:
    """Byte spans of the rules' matches; one inside the span of an earlier rule's match is dropped.

    Within a rank of rules the longest match comes first. ``folded`` is the text as keywords are written.
    """
    open_rules = [rule for word, own in gates.items() if word in folded for rule in own]
    found = [(m.start(), m.end(), rule) for rule in open_rules for m in rule.pattern.finditer(text)]
    kept: list[tuple] = []
    for start, end, rule in sorted(found, key=lambda x: (-x[2].score, x[0] - x[1], x[0], x[2].label)):
        if not _covered((start, end), kept):
            kept.append((start, end, rule.label, rule.kind, rule.score, False))
    return kept


def _scan(batches: Iterator[pa.RecordBatch], phrases: Mapping[str, str]) -> Iterator[pa.RecordBatch]:
    gates: dict[bytes, list[Rule]] = {}
    for rule in rules():
        gates.setdefault(rule.keyword, []).append(rule)
    always = [(phrase.split()[0].encode(), _compiled(phrase), label) for phrase, label in phrases.items()]
    for batch in batches:
        for at, part in words.slices(batch.column("text")):
            found = words.split(part, words.LETTERS)
            data, matches = found.data.tobytes(), []
            folded, at_folded = _folded(found.data, found.offsets)
            for (a, b), (c, d) in zip(pairwise(found.offsets), pairwise(at_folded), strict=True):
                text = data[a:b]
                own = _statements(text, folded[c:d], gates)
                own += [(m.start(), m.end(), label, "phrase", 1.0, True) for word, p, label in always if word in text for m in p.finditer(text)]
                spans = np.searchsorted(found.starts, [[a + x[0], a + x[1]] for x in own]) if own else []
                base = np.searchsorted(found.starts, a)
                matches.append([{"first_word": int(i - base), "past_word": int(j - base), "label": x[2], "rule": x[3], "score": x[4], "phrase": x[5]} for (i, j), x in sorted(zip(np.reshape(spans, (-1, 2)).tolist(), own, strict=True))])
            kind = pa.list_(pa.struct({"first_word": pa.int64(), "past_word": pa.int64(), "label": pa.string(), "rule": pa.string(), "score": pa.float64(), "phrase": pa.bool_()}))
            yield pa.record_batch([batch.column("doc_id").slice(at, len(part)), pa.array(np.diff(found.first), pa.int64()), pa.array(matches, kind)], ["doc_id", "n_words", "matches"])


def license_statements(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """``doc_id, n_words, matches`` for every row of ``docs(doc_id, text)``.

    ``matches`` lists each statement with its word positions (from 0, the end excluded), label,
    rule kind and score. Several hundred rules run in order of how telling they are, each only on
    texts that hold its keyword; a match inside an earlier rule's match is dropped. ``phrases`` are
    reported at every place they stand, even inside another match.

    Only A-Z is lower-cased. A word is a run of ASCII letters, digits and non-ASCII characters.
    Null and empty texts have no words and no matches; repeated rows are scanned like others.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(partial(_scan, phrases=dict(phrases)), f"doc_id long, n_words long, matches {MATCH}")


def _labels(matches) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of every document, and where the standard phrases stand."""
    found = license_statements(spark.read.parquet(f"{source_dir}/documents.parquet"))
    phrases = F.filter("matches", lambda m: m["phrase"])
    starts = F.transform(phrases, lambda m: m["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _labels(phrases).alias("base_labels"), _labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"),
        "matches",
    )
