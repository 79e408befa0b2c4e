"""Words and byte n-grams of Arrow text columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
    """Number of words per text, and all words in order. Only ASCII white space separates
    words. ``lower`` lower-cases A-Z. Null texts have no words."""
    texts = pc.fill_null(texts, "")
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = pieces.flatten()
    filled = pc.not_equal(pc.binary_length(words), 0)  # leading and trailing white space leaves empty pieces
    ends = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    offsets = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
    return np.diff(ends[offsets]), words.filter(filled)


def ngram_profile(text: bytes, bins: int, longest: int = 3) -> np.ndarray:
    """Unit-length profile of a text's byte n-grams (1 to ``longest`` bytes) hashed into
    ``bins`` (a power of two). Square roots keep frequent n-grams from drowning the rest."""
    counts = np.zeros(bins, np.int64)
    shift = np.uint32(32 - bins.bit_length() + 1)
    for at in range(0, len(text), 1 << 20):  # pieces bound the memory of a very long text
        data = np.frombuffer(text, np.uint8, min(len(text) - at, (1 << 20) + longest - 1), at).astype(np.uint32)
        size, code = min(len(data), 1 << 20), np.zeros(len(data), np.uint32)
        for n in range(longest):
            code = code[:len(data) - n] * np.uint32(257) + data[n:] + np.uint32(1)
            counts += np.bincount(code[:size] * np.uint32(2654435761) >> shift, minlength=bins)
    total = counts.sum()
    return np.sqrt(counts / total).astype(np.float32) if total else np.zeros(bins, np.float32)


def by_size(batch: pa.RecordBatch, column: int, most: int = 1 << 22):
    """``batch`` in slices whose texts in ``column`` together have about ``most`` bytes; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)) // most
    cuts = np.flatnonzero(np.diff(ends)) + 1
    for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
        if stop > start:
            yield batch.slice(start, stop - start)


def cut_words(texts: pa.Array, apart: bytes, breaks: bytes = b"") -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words of texts between the ASCII characters ``apart`` and ``breaks``, with A-Z lower-cased.

    Returns the number of words per text, all words in order, and per word the number of the
    stretch it stands in. A new stretch starts with every text and at each of ``breaks``.
    Null texts have no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    values = texts.buffers()[2]
    data = np.frombuffer(values, np.uint8)[offsets[0]:offsets[-1]] if values is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    letters, lower = np.ones(256, bool), np.arange(256, dtype=np.uint8)
    letters[list(apart + breaks)] = False
    lower[ord("A"):ord("Z") + 1] += 32

    inside = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(starts)
    lengths = np.flatnonzero(stops) + 1 - starts
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)), pa.py_buffer(lower[data[inside]]))
    marks = offsets[1:]
    if breaks:
        closing = np.zeros(256, bool)
        closing[list(breaks)] = True
        marks = np.sort(np.concatenate([marks, np.flatnonzero(closing[data])]))
    return np.diff(np.searchsorted(starts, offsets)), words, np.searchsorted(marks, starts, side="right")
