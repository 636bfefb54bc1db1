"""Language identification by one Kneser-Ney character model per language."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm import kneser_ney, words
from formbook.llm.words import U64, mix

BITS, ORDER = 6, 4  #: 64 symbols; a model holds 2**24 n-grams at most, whatever the corpus
UNKNOWN = "und"


@cache
def _symbols() -> np.ndarray:
    """Code point to symbol: 0 for what is no letter, 1 to 26 for a to z, others by hash; case is ignored."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            low = ord(char.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % 2**32 % 37
    return table


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of all texts, where each text's begin, and how many letters each text has.

    Runs of other characters count as one gap; every text begins and ends with one.
    """
    texts = texts.fill_null("").to_pylist()
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    symbols = _symbols()[points]
    owner = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    kept = symbols > 0
    kept[1:] |= (symbols[:-1] > 0) & (owner[1:] == owner[:-1])
    symbols, owner = symbols[kept].astype(np.int64), owner[kept]
    padded = np.zeros(len(symbols) + ORDER * len(texts), np.int64)
    padded[np.arange(len(symbols)) + ORDER * owner + ORDER - 1] = symbols
    codes = padded.copy()
    for k in range(1, ORDER):
        codes[k:] |= padded[:-k] << BITS * k
    sizes = np.bincount(owner, minlength=len(texts)) + ORDER
    begins = np.cumsum(sizes) - sizes
    real = np.ones(len(codes), bool)
    for k in range(ORDER - 1):
        real[begins + k] = False
    return codes[real], begins - (ORDER - 1) * np.arange(len(texts)), np.bincount(owner[symbols > 0], minlength=len(texts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by language and n-gram, merged over the whole partition."""
    found: dict[str, list] = {}

    def merged(lang: str) -> tuple[np.ndarray, np.ndarray]:
        codes, n = (np.concatenate(x) for x in zip(*found[lang], strict=True))
        codes, at = np.unique(codes, return_inverse=True)
        return codes, np.bincount(at, n).astype(np.int64)

    for batch in batches:
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for lang in set(langs):
            for _, part in words.slices(batch.column("text").filter(pa.array(langs == lang))):
                found.setdefault(lang, []).append(np.unique(ngrams(part)[0], return_counts=True))
                if len(found[lang]) >= 16:
                    found[lang] = [merged(lang)]
    for lang in found:
        codes, n = merged(lang)
        yield pa.record_batch([pa.array([lang] * len(codes)), pa.array(codes), pa.array(n)], ["lang", "code", "n"])


def _fit(counts: pd.DataFrame) -> pd.DataFrame:
    counts = counts.sort_values("code")
    codes, n = counts["code"].to_numpy(), counts["n"].to_numpy()
    model = kneser_ney.fit(codes, n, BITS, ORDER)
    cost = -np.log(model.seen)
    mean = np.average(cost, weights=n)
    spread = np.average((cost - mean) ** 2, weights=n) ** 0.5
    return pd.DataFrame([[counts["lang"].iloc[0], codes.tobytes(), *(x.astype(np.float32).tobytes() for x in model[1:]), mean, spread]])


class Models(NamedTuple):
    """All languages side by side: ``costs`` has a row of negative log-probabilities per language."""

    langs: list[str]
    hashes: np.ndarray  #: sorted, of every n-gram seen in any language
    costs: np.ndarray
    each: list[kneser_ney.Model]
    limits: np.ndarray  #: by language: mean and spread of the cost of an n-gram in its own texts


def _side_by_side(rows: list) -> Models:
    each = [kneser_ney.Model(np.frombuffer(r.codes, np.int64), *(np.frombuffer(x, np.float32) for x in (r.seen, r.backoff, r.lower))) for r in rows]
    codes = np.unique(np.concatenate([m.codes for m in each])) if each else np.zeros(0, np.int64)
    costs = np.zeros((len(each), len(codes)), np.float32)
    for own, model in zip(costs, each, strict=True):
        own[:] = model.unseen(codes, BITS)
        own[np.searchsorted(codes, model.codes)] = model.seen
    hashes = mix(codes.astype(U64))
    order = np.argsort(hashes)
    return Models([r.lang for r in rows], hashes[order], -np.log(costs[:, order]), each, np.array([[r.mean, r.spread] for r in rows]).reshape(-1, 2))


def fit_languages(docs: DataFrame) -> Models:
    """Character models of every language in ``docs(text, lang)``; rows without either are left out.

    All texts are counted, in the tasks that read them. What reaches the driver is a model per
    language, whose size the alphabet bounds.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = known.mapInArrow(_count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    fitted = counts.groupBy("lang").applyInPandas(_fit, "lang string, codes binary, seen binary, backoff binary, lower binary, mean double, spread double")
    return _side_by_side(sorted(fitted.collect(), key=lambda r: r.lang))


def _entropies(texts: pa.Array, models: Models) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean cost of an n-gram by text and language, and each text's n-grams and letters."""
    codes, begins, letters = ngrams(texts)
    hashes = mix(codes.astype(U64))
    at = np.minimum(np.searchsorted(models.hashes, hashes), len(models.hashes) - 1)
    new = np.flatnonzero(models.hashes[at] != hashes)
    n = np.diff(np.append(begins, len(codes)))
    out = np.empty((len(texts), len(models.langs)))
    for k, (costs, model) in enumerate(zip(models.costs, models.each, strict=True)):
        own = costs[at]
        own[new] = -np.log(model.unseen(codes[new], BITS))
        out[:, k] = np.add.reduceat(own, begins, dtype=np.float64) / n
    return out, n, letters


def identify_languages(docs: DataFrame, models: Models) -> DataFrame:
    """``docs`` with ``lang_pred, score, accepted`` added.

    The language of lowest cross-entropy per character wins; ``score`` is its share of belief
    against the others. ``accepted`` is false where even the best model finds the text far stranger
    than its own training texts, with more room for short ones, and for texts without a letter,
    which get the language ``und`` and score 0, as do null texts and all texts if no model exists.
    Existing columns of these three names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        langs = np.array([*models.langs, UNKNOWN], object)
        for batch in batches:
            for at, part in words.slices(batch.column("text")):
                best, score, accepted = np.full(len(part), len(models.langs)), np.zeros(len(part)), np.zeros(len(part), bool)
                if models.langs:
                    entropy, n, letters = _entropies(part, models)
                    low = entropy.min(axis=1)
                    belief = 1 / np.exp((low[:, None] - entropy) * np.minimum(n, 50)[:, None]).sum(axis=1)
                    best = np.where(letters > 0, entropy.argmin(axis=1), best)
                    score = np.where(letters > 0, belief, 0.0)
                    mean, spread = models.limits[entropy.argmin(axis=1)].T
                    accepted = (letters > 0) & (low <= mean + spread * (0.5 + 4 / np.sqrt(n)))
                yield pa.record_batch([*batch.slice(at, len(part)).columns, pa.array(langs[best], pa.string()), pa.array(score), pa.array(accepted)], [*batch.schema.names, "lang_pred", "score", "accepted"])

    kinds = ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema), "lang_pred string", "score double", "accepted boolean"])
    return docs.mapInArrow(predict, kinds)


def held_out(doc_id: Column) -> Column:
    """One document in four, by checksum, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document; held-out documents measure the accuracy."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    models = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), models)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
