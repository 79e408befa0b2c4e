"""Score documents with a subword lattice.

The pieces of an existing subword vocabulary are the entries of a unigram model. A
word's probability is the sum over every way of cutting it into pieces, computed by a
forward recursion in log space. Words seen in training are longer entries of the same
model, so a known word is also reachable in one step. Each training language has its
own table of word shares over the common one, and a document's probability is the
mixture over these tables.

How it scales: text is read once. Each task replaces its documents' words with slots of
a dictionary of its own (a block), so a word crosses the network once per block, not
once per use. The lattice is evaluated once per distinct word of the corpus.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import written
from vitrine.llm.words import split_words

# A block ends with the batch of documents that brings it to so many words, which bounds
# the memory of the task that scores it.
BLOCK_TOKENS = 6_000_000

# Share of each seen word's count that is set aside for the lattice.
DISCOUNT = 0.7
# Weight of a language's own word shares over the corpus-wide ones.
OWN_WEIGHT = 0.97
# A language gets its own table from this share of the training text on, so there are at most 20.
LANGUAGE_SHARE = 0.05

WORD_START = "\u2581"  # how the vocabulary marks a piece that opens a word


class Lattice:
    """Marginal log probabilities of words over all their segmentations into pieces.

    ``counts`` has a row per piece and a column per table of the mixture. Words of one
    length are scored together: each step advances all of them by a character through a
    trie of the pieces. Any character can also be spelled as single bytes.
    """

    def __init__(self, pieces: list[str], counts: np.ndarray):
        logs = np.log((counts + 0.01) / (counts.sum(0) + 0.01 * len(counts)))
        self.tables = logs.shape[1]
        self.bytes = np.full((256, self.tables), math.log(1e-9))
        children: dict[int, int] = {}
        scores: dict[int, np.ndarray] = {}
        for piece, log in zip(pieces, logs):
            if len(piece) == 6 and piece.startswith("<0x"):
                self.bytes[int(piece[3:5], 16)] = log
            elif not (len(piece) > 2 and piece.startswith("<") and piece.endswith(">")):
                node = 0
                for char in piece:
                    node = children.setdefault((node << 21) + ord(char), len(children) + 1)
                scores[node] = log
        steps = np.array(sorted(children), np.int64)
        self.steps, self.child = steps, np.array([children[k] for k in steps.tolist()], np.int64)
        self.scores = np.full((len(children) + 1, self.tables), -np.inf)
        self.scores[list(scores)] = list(scores.values())
        self.is_piece = np.isfinite(self.scores[:, 0])

    def spelled(self, chars: np.ndarray) -> np.ndarray:
        """Log probability of each code point spelled as its UTF-8 bytes."""
        known, at = np.unique(chars, return_inverse=True)
        found = [self.bytes[list(chr(c).encode("utf-8", "replace"))].sum(0) for c in known.tolist()]
        return np.array(found)[at.reshape(chars.shape)]

    def words(self, words: list[str]) -> np.ndarray:
        """One row per word, one column per table."""
        found = np.empty((len(words), self.tables))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            text = "".join([WORD_START + words[r] for r in rows.tolist()])
            chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
            found[rows] = self._same_length(np.ascontiguousarray(chars.reshape(len(rows), length + 1).T))
        return found

    def _same_length(self, chars: np.ndarray) -> np.ndarray:
        length, n = chars.shape
        forward = np.full((length + 1, n, self.tables), -np.inf)
        forward[0] = 0.0
        spelled = self.spelled(chars)
        for start in range(length):
            here = forward[start]
            forward[start + 1] = np.logaddexp(forward[start + 1], here + spelled[start])
            rows, nodes = np.arange(n), np.zeros(n, np.int64)
            for end in range(start, length):
                wanted = (nodes << 21) + chars[end, rows]
                at = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
                on = self.steps[at] == wanted
                rows, nodes = rows[on], self.child[at[on]]
                if not len(rows):
                    break
                whole = self.is_piece[nodes]
                ends = rows[whole]
                forward[end + 1, ends] = np.logaddexp(forward[end + 1, ends], here[ends] + self.scores[nodes[whole]])
        return forward[length]


def coded_blocks(docs: DataFrame, languages: list[str]) -> DataFrame:
    """Documents as lists of dictionary slots, and the dictionaries with training counts.

    ``docs`` has doc_id, text, lang, learn (whether to count it) and held_out. Rows of
    part 'word' are dictionary entries, rows of part 'doc' are documents.
    """
    columns = [f"n{k}" for k in range(len(languages) + 1)]
    fields = ([("part", pa.string(), "string"), ("block", pa.int64(), "long"), ("word", pa.string(), "string"),
               ("slot", pa.int32(), "int")] + [(c, pa.int64(), "long") for c in columns]
              + [("doc_id", pa.int64(), "long"), ("held_out", pa.bool_(), "boolean"), ("learn", pa.bool_(), "boolean"),
                 ("language", pa.int32(), "int"), ("n_tokens", pa.int64(), "long"), ("slots", pa.binary(), "binary")])
    schema = pa.schema([(name, kind) for name, kind, _ in fields])

    def rows(n: int, **values):
        return pa.record_batch([values[f.name] if f.name in values else pa.nulls(n, f.type) for f in schema], schema=schema)

    def coded(documents: pa.Table, sizes: np.ndarray, words: pa.ChunkedArray, block: int):
        entries = words.combine_chunks().dictionary_encode()
        slots, n = entries.indices.to_numpy(), len(entries.dictionary)
        language = np.array([languages.index(x) + 1 if x in languages else 0 for x in documents["lang"].to_pylist()], np.int32)
        learnt = np.repeat(np.where(documents["learn"].to_numpy(), language, -1), sizes)
        counts = [np.bincount(slots[learnt >= 0], minlength=n)]
        counts += [np.bincount(slots[learnt == k + 1], minlength=n) for k in range(len(languages))]
        yield rows(n, part=pa.array(["word"] * n), block=pa.array(np.full(n, block)), word=entries.dictionary,
                   slot=pa.array(np.arange(n, dtype=np.int32)), **dict(zip(columns, map(pa.array, counts))))
        packed = slots.astype("<i4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()  # a block has far fewer than 2**24 words
        ends = np.concatenate([[0], np.cumsum(sizes)]) * 3
        n = len(sizes)
        yield rows(n, part=pa.array(["doc"] * n), block=pa.array(np.full(n, block)), language=pa.array(language),
                   n_tokens=pa.array(sizes), slots=pa.array([packed[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                   **{c: documents[c].combine_chunks() for c in ("doc_id", "held_out", "learn")})

    def code(batches):
        block, size, kept = TaskContext.get().partitionId() << 24, 0, []
        for batch in batches:
            sizes, words = split_words(batch.column("text"), lower=True)
            kept.append((batch.select(["doc_id", "lang", "learn", "held_out"]), sizes, words))
            size += len(words)
            if size >= BLOCK_TOKENS:
                yield from flush(kept, block)
                block, size, kept = block + 1, 0, []
        if kept:
            yield from flush(kept, block)

    def flush(kept, block):
        batches, sizes, words = zip(*kept)
        yield from coded(pa.Table.from_batches(batches), np.concatenate(sizes), pa.chunked_array(words), block)

    narrow = docs.select(F.col("doc_id").cast("long"), "text", "lang", "learn", "held_out")
    return narrow.mapInArrow(code, ", ".join(f"{name} {kind}" for name, _, kind in fields))


def piece_counts(words: DataFrame, columns: list[str], model: bytes, n_pieces: int) -> np.ndarray:
    """How often the tokenizer uses each piece when it cuts every distinct training word
    once: a row per piece, a column per table whose training text has the word."""

    def count(batches):
        import sentencepiece

        cutter = sentencepiece.SentencePieceProcessor(model_proto=model)
        found = np.zeros((n_pieces, len(columns)), np.int64)
        for batch in batches:
            ids = cutter.encode(batch.column(0).to_pylist(), num_threads=1)
            pieces = np.fromiter((i for x in ids for i in x), np.int64)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            for k in range(len(columns)):
                seen = batch.column(k + 1).to_numpy() > 0
                found[:, k] += np.bincount(pieces[np.repeat(seen, sizes)], minlength=n_pieces)
        used = np.flatnonzero(found[:, 0])
        yield pa.record_batch({"piece": used} | {c: found[used, k] for k, c in enumerate(columns)})

    sums = words.select("word", *columns).mapInArrow(count, "piece long, " + ", ".join(f"{c} long" for c in columns))
    counts = np.zeros((n_pieces, len(columns)), np.int64)
    # One row per piece of the vocabulary at most, whatever the corpus.
    for piece, *n in sums.groupBy("piece").agg(*[F.sum(c) for c in columns]).collect():
        counts[piece] = n
    return counts


def score_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text, lang, learn, held_out).

    ``model`` is a sentencepiece vocabulary. A null or empty text holds only the end
    token. Repeated rows are scored (and, if marked, learnt) once each. Without any row
    to learn from, the pieces are equally likely.
    """
    import sentencepiece

    cutter = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [cutter.id_to_piece(i) for i in range(cutter.get_piece_size())]

    size = F.length("text")
    shares = docs.where("learn").groupBy("lang").agg(F.sum(size).alias("n"))
    total = shares.agg(F.sum("n")).first()[0] or 0
    languages = [r.lang for r in shares.where(F.col("lang").isNotNull() & (F.col("n") >= LANGUAGE_SHARE * total)
                                              & (F.col("n") > 0)).orderBy("lang").collect()]

    coded = written(coded_blocks(docs, languages), "coded-text", partition_by="part")
    columns = [f"n{k}" for k in range(len(languages) + 1)]
    entries = coded.where("part = 'word'").select("block", "word", "slot", *columns)
    coded_docs = coded.where("part = 'doc'").select(
        F.col("block").alias("doc_block"), "doc_id", "held_out", "learn", "language", "n_tokens", "slots")
    words = written(entries.groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]), "word-counts")

    sums = words.agg(*[F.sum(c) for c in columns], *[F.count_if(F.col(c) > 0) for c in columns]).first()
    ends = np.zeros(len(columns), np.int64)
    for language, n in coded_docs.where("learn").groupBy("language").count().collect():
        ends[0] += n
        if language:
            ends[language] += n
    tokens = np.array([x or 0 for x in sums[:len(columns)]], np.int64) + ends
    kinds = np.array(sums[len(columns):], np.int64)
    lattice = Lattice(pieces, piece_counts(words.where("n0 > 0"), columns, model, len(pieces)))

    n, v = int(tokens[0]), int(kinds[0]) + int(ends[0] > 0)
    base_of = lambda c: np.log10((c + 0.1) / (n + 0.1 * (v + 1)))
    own = np.maximum(tokens, 1)
    end_log = np.log(ends / own) if n else np.full(len(columns), math.log(0.5))
    spare = np.log(DISCOUNT * np.maximum(kinds, 1) / own) if n else np.full(len(columns), math.log(0.5))

    own_share = np.array([0.0] + [OWN_WEIGHT] * len(languages))

    def score_words(batches):
        for batch in batches:
            counts = np.stack([c.to_numpy() for c in batch.columns[1:]], 1)
            spelled = lattice.words(batch.column(0).to_pylist())
            with np.errstate(divide="ignore"):
                tables = np.logaddexp(np.log(np.maximum(counts - DISCOUNT, 0) / own), spare + spelled)
                tables = np.logaddexp(np.log(own_share) + tables, np.log(1 - own_share) + tables[:, :1])
            values = np.concatenate([counts[:, :1] > 0, base_of(counts[:, :1]), tables], 1)
            width = values.shape[1]
            yield pa.record_batch({"word": batch.column(0), "scores": pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(8 * width), len(values), [None, pa.py_buffer(values.astype("<f8").tobytes())]).cast(pa.binary())})

    scored = entries.select("block", "slot", "word").join(
        words.mapInArrow(score_words, "word string, scores binary"), "word").select("block", "slot", "scores")

    width = 2 + len(columns)
    weights = np.log(np.concatenate([[1.0], np.maximum(ends[1:], 1)]) / (1 + np.maximum(ends[1:], 1).sum()))
    base_end = float(base_of(ends[0]))
    known_end = int(ends[0] > 0)

    def score_block(documents: pa.Table, dictionary: pa.Table) -> pa.Table:
        table = np.zeros((len(dictionary), width))
        if len(dictionary):
            packed = dictionary["scores"].combine_chunks()
            start = packed.offset * 8 * width if packed.offset else 0
            table[dictionary["slot"].to_numpy()] = np.frombuffer(
                packed.buffers()[2], "<f8", len(packed) * width, start).reshape(-1, width)
        known, base, score = [], [], []
        for coded in documents["slots"].to_pylist():
            slots = np.zeros((len(coded) // 3, 4), np.uint8)
            slots[:, :3] = np.frombuffer(coded, np.uint8).reshape(-1, 3)
            sums = table[slots.view("<i4")[:, 0]].sum(0)
            by_table = weights + end_log + sums[2:]
            top = by_table.max()
            known.append(int(round(sums[0])) + known_end)
            base.append(sums[1] + base_end)
            score.append((top + math.log(np.exp(by_table - top).sum())) / math.log(10))
        return pa.table({
            "doc_id": documents["doc_id"], "held_out": documents["held_out"],
            "n_tokens": pa.array(documents["n_tokens"].to_numpy() + 1, pa.int64()),
            "n_known": pa.array(known, pa.int64()), "train_tokens": pa.array([n] * len(known), pa.int64()),
            "base_score": pa.array(base, pa.float64()), "score": pa.array(score, pa.float64())})

    return coded_docs.groupBy("doc_block").cogroup(scored.groupBy("block")).applyInArrow(
        score_block, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                     "base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of every document, learnt from nine in ten of them.

    A document is held out when the CRC-32 of its id as text ends in 0; a null id counts
    as an empty text. ``vocabulary`` is a sentencepiece model file, by default the 32k
    one of the folder in TOKENIZER_DIR.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return score_documents(docs.withColumn("learn", ~F.col("held_out")), model)
