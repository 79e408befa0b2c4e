"""Encode texts with a SentencePiece model and keep where each piece stands in the text.

A text is first normalised: from left to right, the longest prefix that the model's compiled
character map knows is replaced by the map's text, and any other character is kept. Each
normalised byte remembers the source bytes that it came from, so every piece can be traced
to a span of bytes of the text as it was.

The normalised text is cut into words, as no piece reaches from a word into the next.
Most words have been seen before, so a Python worker keeps their pieces at hand.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in pieces
REMEMBERED_WORDS = 400_000
ROWS_AT_ONCE = 200

# A model that ends with these bytes takes its input as it is: in a serialised message, a later
# value replaces an earlier one. They empty the character map and switch off the dummy space
# before a text, the removal of repeated spaces and their replacement.
AS_IT_IS = bytes([3 << 3 | 2, 8, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0, 5 << 3, 0])


class PieceEncoder:
    """Pieces of texts and the source bytes that they cover."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.as_it_is = SentencePieceProcessor(model_proto=model + AS_IT_IS)
        normalizer = SentencePieceNormalizer(model_proto=model)
        try:
            self.replaced = dict(normalizer.Decompile())
        except RuntimeError:  # the model has no character map
            self.replaced = {}
        self.longest = max(map(len, self.replaced), default=0)
        self.first = re.compile("[%s]" % "".join(map(re.escape, {key[0] for key in self.replaced}))) if self.replaced else None

        shown = normalizer.Normalize("a  b")
        if shown.endswith((SPACE, " ")):
            raise ValueError("models that mark the ends of words are not supported")
        self.dummy, self.squeeze = not shown.startswith("a"), shown.count(SPACE) + shown.count(" ") < 2 + (not shown.startswith("a"))
        self.space = SPACE if SPACE in shown else " "

        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.widths = np.array([1 if self.processor.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        joined = self.space == " " or any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.words = re.compile("(?s).+" if joined else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}

    def normalize(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text, the source byte that each of its bytes starts at (-1 for the
        dummy space), and the number of bytes replaced together with each source byte."""
        size = len(text.encode())
        widths, extents = np.ones(size, np.int64), np.ones(size + 1, np.int64)
        if self.first:
            parts, done, at = [], 0, 0
            for found in self.first.finditer(text):
                start = found.start()
                if start < done:
                    continue
                key = next((text[start:start + n] for n in range(self.longest, 0, -1) if text[start:start + n] in self.replaced), None)
                if key is None:
                    continue
                kept, new = text[done:start], self.replaced[key]
                at += len(kept.encode())
                taken = len(key.encode())
                widths[at:at + taken], widths[at], extents[at] = 0, len(new.encode()), taken
                parts += kept, new
                at, done = at + taken, start + len(key)
            text = "".join(parts) + text[done:]
        owners = np.repeat(np.arange(size), widths)
        data = np.frombuffer(text.encode(), np.uint8)
        if self.squeeze:
            spaces = data == 32
            kept = ~(spaces & np.concatenate([[True], spaces[:-1]])[:len(spaces)])
            data, owners = data[kept], owners[kept]
            if len(data) and data[-1] == 32:
                data, owners = data[:-1], owners[:-1]
            text = data.tobytes().decode()
        if not text:
            return "", owners, extents
        if self.space != " ":
            owners = np.repeat(owners, np.where(data == 32, len(SPACE.encode()), 1))
            text = text.replace(" ", SPACE)
        if self.dummy:
            text, owners = self.space + text, np.concatenate([np.full(len(self.space.encode()), -1), owners])
        return text, owners, extents

    def _learn(self, words: list[str]) -> None:
        for word, ids in zip(words, self.as_it_is.encode(words, num_threads=1)):
            widths = self.widths[ids]
            if widths.sum() != len(word.encode()):  # some characters are unknown to the model
                found = self.as_it_is.encode_as_offset_mapping(word)
                ids, widths = found["ids"], [len(word[a:b].encode()) for a, b in found["offsets"]]
            self.known[word] = np.array([ids, widths], "<i4").T.tobytes()

    def encode(self, texts: list[str], begin: bool = True, end: bool = True):
        """For each text its ids, and the first byte and the byte after the last that each id covers."""
        first, last = (np.array([i for i in [i] if wanted and i >= 0], np.int64)
                       for i, wanted in [(self.processor.bos_id(), begin), (self.processor.eos_id(), end)])
        for text in texts:
            text, owners, extents = self.normalize(text)
            words = self.words.findall(text)
            parts = list(map(self.known.get, words))
            if None in parts:
                if len(self.known) > REMEMBERED_WORDS:
                    self.known.clear()
                self._learn(list(set(words).difference(self.known)))
                parts = map(self.known.__getitem__, words)
            ids, widths = np.frombuffer(b"".join(parts), "<i4").reshape(-1, 2).T
            stops = np.cumsum(widths)
            final = owners[stops - 1] if len(stops) else stops
            begins = np.maximum(owners[stops - widths], 0) if len(stops) else stops
            yield (np.concatenate([first, ids, last]),
                   np.concatenate([first * 0, begins, last * 0 + len(extents) - 1]),
                   np.concatenate([first * 0, final + extents[final], last * 0 + len(extents) - 1]))


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> PieceEncoder:
    """The encoder of a model, made once in a Python worker, with the words it has seen."""
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model: bytes, begin: bool = True, end: bool = True) -> DataFrame:
    """Ids of each row of ``docs`` (doc_id, text) and the bytes of the text that they cover.

    ``model`` is the content of a SentencePiece model file. ``begins[i]`` is the first byte
    covered by ``ids[i]`` and ``ends[i]`` the one after its last. The begin and end ids and a
    dummy space cover none. A null text counts as empty; null and repeated ids and further
    columns change nothing.
    """
    def encode(batches):
        encoder = encoder_of(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE)
                columns = list(zip(*encoder.encode([t or "" for t in some.column(1).to_pylist()], begin, end)))
                offsets = pa.array(np.cumsum([0, *map(len, columns[0])]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(c), pa.int32())) for c in columns]
                yield pa.record_batch([some.column(0), *lists], ["doc_id", "ids", "begins", "ends"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, begins array<int>, ends array<int>")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Texts of rows with ``doc_id`` and ``ids``: doc_id, text, n_tokens and the SHA-256 of
    the ids as little-endian unsigned 32-bit numbers. Null ids count as none."""
    def decode(batches):
        processor = encoder_of(model).processor
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE)
                ids = [np.asarray(row.values) if row.is_valid else np.zeros(0, np.int32) for row in some.column(1)]
                yield pa.record_batch({
                    "doc_id": some.column(0), "text": pa.array([processor.decode(i.tolist()) for i in ids], pa.string()),
                    "n_tokens": pa.array(map(len, ids), pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids])})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string, n_tokens long, ids_sha256 string")


def piece_model(path: str | None = None) -> bytes:
    """A model file's content, by default piece_bpe_32k.model of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode its ids, and report digests of both."""
    model = piece_model()
    decoded = decode_documents(encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), model), model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
