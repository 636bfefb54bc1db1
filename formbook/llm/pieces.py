"""SentencePiece ids of texts by a streaming Viterbi search, and texts of ids."""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  #: stands for a space inside pieces
MODEL_FILE = "piece_bpe_32k.model"
UNKNOWN_PENALTY = 10.0  #: what a character without a piece scores below the lowest piece
LONGEST_KEPT = 48  #: characters of a stretch whose ids are remembered
MOST_KEPT = 300_000  #: stretches remembered by a Python worker


class Pieces:
    """A piece vocabulary with scores, read from a SentencePiece model file.

    Encoding finds the pieces of highest total score; of equals, the path whose last piece is
    longest. Texts need no normalising and decode to themselves: a character without a piece is
    written as its UTF-8 bytes, and so is a literal U+2581, which in pieces means a space.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.vocab_size()
        text = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in range(n)]
        self.scores = {model.id_to_piece(i): (model.get_score(i), i) for i in range(n) if text[i]}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(n) if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError(f"{model_file} has no byte pieces; texts with unknown characters would not decode")
        self.longest = max(map(len, self.scores))
        self.unknown = min(score for score, _ in self.scores.values()) - UNKNOWN_PENALTY
        self.raw = [b""] * n
        for piece, (_, i) in self.scores.items():
            self.raw[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        #: By character: the tree below it, and the score and id of the piece that ends there.
        self.tree: dict[str, tuple[dict, float, int]] = {}
        for piece, (score, i) in sorted(self.scores.items()):
            node = self.tree
            for char in piece[:-1]:
                node = node.setdefault(char, ({}, -math.inf, -1))[0]
            node[piece[-1]] = ({}, score, i)
        #: Texts are searched in stretches whose ends no piece crosses.
        self.stretch = next(x for x in _STRETCHES if all(x.fullmatch(piece) for piece in self.scores))
        self.kept = _Kept(self)

    def search(self, text: str) -> Iterator[int]:
        """Ids of ``text``, in which spaces are U+2581.

        Only ends that a further piece can still reach stay open. Whenever the best paths to all of
        them pass one boundary, the ids before it are given out and forgotten, so memory follows the
        longest piece and not the text.
        """
        tree, longest, unknown = self.tree, self.longest, self.unknown
        base, start, best, back, ids = 0, 0, [0.0], [0], [-1]  # lists begin at text[base], start counts from there
        while base < len(text):
            window = text[base : base + start + 5 * longest]
            last = base + len(window) == len(text)
            stop = len(window) if last else len(window) - longest
            room = len(window) + 1 - len(best)
            best += [-math.inf] * room
            back += [0] * room
            ids += [-1] * room
            for at in range(start, stop):
                so_far, node, end = best[at], tree, at
                for char in window[at : at + longest]:
                    if char not in node:
                        break
                    node, score, piece = node[char]
                    end += 1
                    if so_far + score > best[end]:
                        best[end], back[end], ids[end] = so_far + score, at, piece
                if so_far + unknown > best[at + 1]:
                    best[at + 1], back[at + 1], ids[at + 1] = so_far + unknown, at, -1
            ends = {len(window)} if last else {x for x in range(stop, len(window) + 1) if best[x] > -math.inf}
            while len(ends) > 1:
                ends.add(back[end := max(ends)])
                ends.remove(end)
            end = meet = ends.pop()
            path: list[int] = []
            while end:
                path += [ids[end]] if ids[end] >= 0 else [self.bytes[x] for x in reversed(window[back[end] : end].encode())]
                end = back[end]
            yield from reversed(path)
            base, start = base + meet, stop - meet
            best, back, ids = best[meet:], [x - meet for x in back[meet:]], ids[meet:]

    def encode(self, text: str) -> np.ndarray:
        literal = np.array([self.bytes[x] for x in SPACE.encode()], np.int32).tobytes()
        parts = (b"".join(map(self.kept.__getitem__, self.stretch.findall(part.replace(" ", SPACE)))) for part in text.split(SPACE))
        return np.frombuffer(literal.join(parts), np.int32)

    def decode(self, ids) -> str:
        raw = self.raw
        return b"".join([raw[i] for i in ids]).decode(errors="replace")


class _Kept(dict):
    """Ids by stretch, as 32-bit integers; short stretches are searched once and remembered."""

    def __init__(self, own: Pieces):
        self.search = own.search

    def __missing__(self, stretch: str) -> bytes:
        ids = array("i", self.search(stretch)).tobytes()
        if len(stretch) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.clear()
            self[stretch] = ids
        return ids


#: Words apart from other characters; what stands between spaces; whole texts.
_STRETCHES = [re.compile(x, re.S) for x in (f"{SPACE}*[^\\W\\d_¹²³]+|{SPACE}*(?:[^{SPACE}\\w]|[\\d_¹²³])+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", ".+")]


@cache
def pieces(model_file: str) -> Pieces:
    """The vocabulary of a file, loaded once by each Python worker."""
    return Pieces(model_file)


def _encode(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    own = pieces(model_file)
    for batch in batches:
        texts = batch.column("text")
        found = [own.encode(text or "") for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *found])), mask=texts.is_null())
        others = [x for x in batch.schema.names if x not in ("doc_id", "text")]
        yield pa.record_batch([batch.column("doc_id"), ids, *map(batch.column, others)], ["doc_id", "piece_ids", *others])


def _decode(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    own = pieces(model_file)
    for batch in batches:
        ids = batch.column("piece_ids")
        texts = pa.array((None if not x.is_valid else own.decode(x.values.to_numpy().tolist()) for x in ids), pa.string())
        yield pa.record_batch([*batch.columns, texts], [*batch.schema.names, "text"])


def _model(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_pieces(docs: DataFrame, model_file: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, piece_ids`` for every row of ``docs(doc_id, text)``; a null text has null ids.

    ``model_file`` must stand at the same path on every machine; it defaults to the 32k vocabulary
    in the folder that TOKENIZER_DIR names. An empty text has no ids. Columns named in
    ``keep`` follow, others are ignored. Rows stay in their order within a partition.
    """
    kept = "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in keep)
    return docs.select(F.col("doc_id").cast("long"), "text", *keep).mapInArrow(partial(_encode, model_file=_model(model_file)), f"doc_id long, piece_ids array<int>{kept}")


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, piece_ids`` with the ``text`` that the ids stand for; null ids have a null text."""
    return encoded.select("doc_id", "piece_ids").mapInArrow(partial(_decode, model_file=_model(model_file)), "doc_id long, piece_ids array<int>, text string")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's ids, with the size and a digest of the text that they decode to."""
    decoded = decode_pieces(encode_pieces(spark.read.parquet(f"{source_dir}/documents.parquet")))
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.length("text").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))
