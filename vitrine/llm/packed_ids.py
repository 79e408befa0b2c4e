"""Store token ids in files of word-aligned packed integers (Simple-8b).

A 64-bit word holds a 4-bit selector and as many ids as fit its 60 bits: 240 zeros, 30
ids below 4, 4 ids below 32,768 and so on. Ids of 60 bits or more are kept aside and a word
of their own points at them. Words are grouped in blocks of a fixed number of ids, whose
offsets stand at the end of the file, so any block can be decoded alone and all of them
at once without a loop over ids.

A file holds, as little-endian 64-bit numbers: the words, the ids kept aside, the block
offsets, per document its id, whether it has one and its number of ids, and last the
counts of these parts.
"""

from __future__ import annotations

import os
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import open_folder, shared_folder, written
from vitrine.llm.words import by_size, split_words

BLOCK_IDS = 1024
END_ID = 1
TEXT_AT_ONCE = 6 << 20  # bytes of text encoded together
REMEMBERED_WORDS = 1_500_000  # words whose ids a Python worker keeps at hand

# Ids per word and bits per id, by selector. Selector 0 marks an id kept aside.
COUNTS = np.array([1, 240, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, ids kept aside, and number of words per block of BLOCK_IDS ids."""
    blocks, width = -(-len(ids) // BLOCK_IDS), BLOCK_IDS + COUNTS.max()
    table = np.zeros((blocks, width), np.uint32 if not len(ids) or ids.max() < 1 << 32 else np.uint64)
    padded = np.zeros(blocks * BLOCK_IDS, table.dtype)  # zeros fill up the last word of a block
    padded[:len(ids)] = ids
    table[:, :BLOCK_IDS] = padded.reshape(blocks, BLOCK_IDS)
    table = table.ravel()

    # The selector that packs most ids from each place on: maxima over growing windows.
    best = np.full(len(table), 15, np.uint8)
    if table.dtype == np.uint64:
        best[table >> np.uint64(60) > 0] = 0
    top, reach = table, 1
    for selector in range(14, 0, -1):
        while reach < COUNTS[selector] and len(top):
            step = min(reach, COUNTS[selector] - reach)
            top = np.maximum(top[:-step], top[step:])
            reach += step
        fits = top < min(1 << int(BITS[selector]), np.iinfo(table.dtype).max)
        np.putmask(best[:len(top)], fits, selector)

    # Step through all blocks side by side, a word at a time.
    places, at, ends = [], np.arange(blocks) * width, np.arange(blocks) * width + BLOCK_IDS
    while len(at):
        places.append(at)
        at = at + COUNTS[best[at]]
        on = at < ends
        if not on.all():
            at, ends = at[on], ends[on]
    places = np.sort(np.concatenate(places)) if places else np.zeros(0, np.int64)
    selectors = best[places]
    words = selectors.astype(np.uint64) << np.uint64(60)
    aside = table[places[selectors == 0]].astype(np.uint64)
    words[selectors == 0] = np.arange(len(aside), dtype=np.uint64)
    for selector in np.unique(selectors[selectors > 1]).tolist():
        mine = np.flatnonzero(selectors == selector)
        values = np.zeros(len(mine), np.uint64)
        for k in range(COUNTS[selector]):
            values |= table[places[mine] + k].astype(np.uint64) << np.uint64(k * BITS[selector])
        words[mine] |= values
    return words, aside, np.bincount(places // width, minlength=blocks)


def unpack(words: np.ndarray, aside: np.ndarray, sizes: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids of whole blocks; ``sizes`` are their numbers of words, ``n_ids`` the ids in all."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    ends = np.cumsum(counts)
    # The last word of a block may reach past it, so each block starts at its own place.
    first = np.cumsum(sizes) - sizes
    before = ends[first] - counts[first] if len(first) else ends[:0]
    places = ends - counts - np.repeat(before - np.arange(len(sizes)) * BLOCK_IDS, sizes)
    ids = np.zeros(len(sizes) * BLOCK_IDS + COUNTS.max(), np.uint64)
    for selector in np.unique(selectors)[::-1].tolist():
        mine = np.flatnonzero(selectors == selector)
        value = words[mine] & np.uint64((1 << 60) - 1)
        if selector == 0:
            ids[places[mine]] = aside[value.astype(np.int64)]
        elif BITS[selector]:
            mask = np.uint64((1 << int(BITS[selector])) - 1)
            for k in range(COUNTS[selector]):
                part = value >> np.uint64(k * BITS[selector]) & mask
                inside = part > 0  # the zeros that fill up a block must not reach into the next
                ids[places[mine][inside] + k] = part[inside]
    return ids[:n_ids]


class WordTokenizer:
    """Ids of words from a tokenizer that never joins text across ASCII white space.

    Most words of a text have been seen before, so their ids are kept. New words are
    encoded many at a time, parted by a character of their own. A word that closes with
    punctuation is put together from both parts where the tokenizer cuts there anyway.
    """

    PART = "\x00"
    CLOSING = ".,;:!?)]\""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        part = self._ids(self.PART)
        self.part = part[0] if len(part) == 1 else None
        cut = self.tokenizer.pre_tokenizer
        self.closing = "".join(c for c in self.CLOSING if cut and len(cut.pre_tokenize_str(f"a{c}")) == 2)
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: list[str]) -> None:
        closed, parts = [], {}
        for word in words:
            stem = word.rstrip(self.closing)
            if len(stem) < len(word) and stem[-1:].lower().isalpha():  # a mark would join the punctuation
                closed.append((word, stem, word[len(stem):]))
                parts[stem] = parts[word[len(stem):]] = None
            else:
                parts[word] = None
        self._encode_words([w for w in parts if w not in self.known])
        self.known.update((word, self.known[stem] + self.known[end]) for word, stem, end in closed)

    def _encode_words(self, words: list[str]) -> None:
        for at in range(0, len(words), 500):
            some = words[at:at + 500]
            ids = np.array(self._ids(f" {self.PART} ".join(some)), "<u4")
            cuts = np.flatnonzero(ids == self.part) if self.part is not None else np.zeros(0, int)
            if len(cuts) == len(some) - 1:
                data, starts, stops = ids.tobytes(), [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), 4 * len(ids)]
                self.known.update((w, data[a:b]) for w, a, b in zip(some, starts, stops))
            else:  # a word holds the parting character itself
                self.known.update((w, np.array(self._ids(w), "<u4").tobytes()) for w in some)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids per text (with the end id) and all ids in order."""
        sizes, words = split_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn([w for w in distinct if w not in self.known])
        parts = [self.known[w] for w in distinct] + [np.array([END_ID], "<u4").tobytes()]
        pool, lengths = np.frombuffer(b"".join(parts), "<u4"), np.fromiter(map(len, parts), np.int64) // 4
        # The end id is one more word after each text's own.
        ends = np.cumsum(sizes)
        slots = np.insert(coded.indices.to_numpy(), ends, len(distinct))
        used = lengths[slots]
        starts = (np.cumsum(lengths) - lengths)[slots]
        total = np.cumsum(used)
        places = np.repeat((starts - total + used).astype(np.int32), used)
        places += np.arange(len(places), dtype=np.int32)
        ids = pool[places]
        last = ends + np.arange(len(sizes))
        return np.diff(total[last], prepend=0), ids


@lru_cache(maxsize=1)
def tokenizer_of(definition: str) -> WordTokenizer:
    """A tokenizer, made once in a Python worker, with the words it has seen in earlier tasks."""
    return WordTokenizer(definition)


def write_ids(docs: DataFrame, definition: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write their ids in ascending doc_id order.

    ``definition`` is a tokenizer of the tokenizers library, as text. Null texts hold only
    the end id. Null ids come first; rows that repeat an id stay next to each other.
    Returns a row per file: its number in order, path, ids and the ids of all files before.
    """
    folder = shared_folder(docs.sparkSession, "token-ids")

    def write(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizer_of(definition)
        left, heads, at, out = np.zeros(0, np.uint32), [], 0, None
        aside_all, sizes_all, total = [], [], 0

        def put(ids):
            nonlocal at
            words, aside, sizes = pack(ids)
            escapes = words >> np.uint64(60) == 0
            words[escapes] += np.uint64(at)
            at += len(aside)
            aside_all.append(aside)
            sizes_all.append(sizes)
            out.write(words.astype("<u8").tobytes())

        for batch in batches:
            for some in by_size(batch, 1, TEXT_AT_ONCE):
                if out is None:
                    files, path = open_folder(folder)
                    files.create_dir(path, recursive=True)
                    part = TaskContext.get().partitionId()
                    name = f"ids-{part:05d}-{uuid.uuid4().hex}.s8b"
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                sizes, ids = tokenizer.encode(some.column(1))
                doc_ids = some.column(0)
                heads.append(np.stack([doc_ids.fill_null(0).to_numpy(), doc_ids.is_valid().to_numpy(zero_copy_only=False), sizes]))
                total += len(ids)
                left = np.concatenate([left, ids])
                whole = len(left) // BLOCK_IDS * BLOCK_IDS
                if whole:
                    put(left[:whole])
                    left = left[whole:]
        if out is not None:
            if len(left):
                put(left)
            sizes, heads = np.concatenate(sizes_all), np.concatenate(heads, 1)
            for values in (*aside_all, sizes, heads.ravel(), [sum(map(len, aside_all)), len(sizes), heads.shape[1]]):
                out.write(np.asarray(values).astype("<i8" if values is heads else "<u8").tobytes())
            out.close()
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"], "n_ids": pa.array([total], pa.int64())})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = written(ordered.mapInArrow(write, "part int, path string, n_ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file, not per document
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_ids(files: DataFrame) -> DataFrame:
    """Decode the files of ``write_ids``: per document its place, number of ids and their
    CRC-32 as little-endian unsigned 32-bit numbers."""

    def read(batches):
        for batch in batches:
            for uri, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                folder, name = uri.rsplit("/", 1)
                store, path = open_folder(folder)
                with store.open_input_file(f"{path}/{name}") as source:
                    yield from decoded(source, start)

    def decoded(source, start):
        end = source.size() - 24
        n_aside, n_blocks, n_docs = np.frombuffer(source.read_at(24, end), "<u8").astype(np.int64).tolist()
        end -= 24 * n_docs
        doc_ids, valid, sizes = np.frombuffer(source.read_at(24 * n_docs, end), "<i8").reshape(3, -1)
        end -= 8 * n_blocks
        words_of = np.frombuffer(source.read_at(8 * n_blocks, end), "<u8").astype(np.int64)
        aside = np.frombuffer(source.read_at(8 * n_aside, end - 8 * n_aside), "<u8")
        offsets = np.concatenate([[0], np.cumsum(words_of)])
        stops = np.cumsum(sizes)
        total, sums, doc, crc = int(stops[-1]), np.zeros(n_docs, np.int64), 0, 0
        for block in range(0, n_blocks, 2000):
            last = min(block + 2000, n_blocks)
            data = np.frombuffer(source.read_at(int(offsets[last] - offsets[block]) * 8, int(offsets[block]) * 8), "<u8")
            first, stop = block * BLOCK_IDS, min(last * BLOCK_IDS, total)
            ids = memoryview(unpack(data, aside, words_of[block:last], stop - first).astype("<u4").tobytes())
            at = first
            while doc < n_docs and stops[doc] <= stop:  # documents that end in these blocks
                sums[doc] = zlib.crc32(ids[4 * (at - first):4 * (int(stops[doc]) - first)], crc)
                at, doc, crc = int(stops[doc]), doc + 1, 0
            crc = zlib.crc32(ids[4 * (at - first):], crc)
        yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64(), mask=valid == 0), "start": pa.array(start + stops - sizes),
                               "n_tokens": pa.array(sizes), "ids_crc32": pa.array(sums)})

    # The rows are tiny but not the files behind them, so each gets a task of its own.
    placed = files.select("path", "start").repartition(max(1, files.count()), "path")
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_definition(path: str | None = None) -> str:
    """A tokenizer file's content, by default word_bpe_49k.json of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids and report each document as read back."""
    return read_ids(write_ids(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_definition()))


def write_training_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token ids of ``docs`` and report each document as read back."""
    return read_ids(write_ids(docs, tokenizer_definition()))
