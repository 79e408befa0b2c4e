"""Find near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared bit-sliced: the candidates of a bucket are stored as vertical
bit planes, 64 fingerprints to a machine word, so one operation updates 64 distances.
Carry-save counters hold the distances, and a block of 64 is dropped as soon as all its
distances exceed the radius.

Equal fingerprints are merged first, so a group of copies of any size is one candidate.
Buckets come from exact matches of half of the bits: with at most two differing bits, two
of any four parts agree. A bucket that is still too large is divided again in the same
way by the bits that are left, until it is small; no candidate is left out.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.storage import written

SHINGLE_WORDS = 3
RADIUS = 2  # two of four parts agree only while at most two bits differ
BUCKET_SIZE = 4096
COMPARED_AT_ONCE = 1 << 20  # a fingerprint with 64 others is one comparison

BITS_SET = np.array([[byte >> (7 - bit) & 1 for bit in range(8)] for byte in range(256)], np.int64)
LANES = 256 * np.arange(8)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is the majority of that bit over its shingles' XXH64
    hashes, repeats included. A text without words gives 0."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
        n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), ">u8", n)
    bytes_seen = np.bincount((hashes.view(np.uint8).reshape(n, 8) + LANES).ravel(), minlength=2048)
    ones = (bytes_seen.reshape(8, 256) @ BITS_SET).ravel()
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit number) of each row of ``docs``."""

    def hashed(batches):
        for batch in batches:
            found = [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "fp": pa.array(found, pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(hashed, "doc_id long, fp long")


def _halves(bits: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The ways to fix half of ``bits``: two of their four parts."""
    quarter = len(bits) // 4
    parts = [bits[k * quarter:(k + 1) * quarter] for k in range(4)]
    return [a + b for a, b in combinations(parts, 2)]


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def _narrower(masks: list[int]) -> dict[int, list[int]]:
    """For each mask, the masks that fix half of the bits it leaves open as well."""
    found = {}
    for mask in masks:
        free = tuple(b for b in range(64) if not mask >> b & 1)
        found[mask] = [mask | _mask(half) for half in _halves(free)]
    return found


def near_bits(queries: np.ndarray, planes: np.ndarray, block: np.ndarray, radius: int) -> np.ndarray:
    """For each (query, block) pair, a word whose bit k is set where fingerprint k of the
    block is within ``radius`` bits of the query.

    ``queries`` are 64-bit fingerprints, ``planes[b]`` holds bit b of every block's
    fingerprints, and ``block`` names each query's block.
    """
    width = radius.bit_length()
    near = np.zeros(len(queries), np.uint64)
    active = np.arange(len(queries))
    counters = [np.zeros(len(queries), np.uint64) for _ in range(width)]
    over = np.zeros(len(queries), np.uint64)
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    for bit in range(64):
        # All ones where the query's bit is set: the difference is then the inverted plane.
        flip = np.uint64(0) - (queries[active] >> np.uint64(bit) & np.uint64(1))
        carry = planes[bit][block[active]] ^ flip
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if bit % 8 == 7:
            beyond = over | _greater(counters, radius)
            alive = beyond != full
            if bit == 63:
                near[active] = ~beyond
            elif not alive.all():
                active, over = active[alive], over[alive]
                counters = [c[alive] for c in counters]
    return near


def _greater(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose bit-sliced count exceeds ``radius``."""
    greater, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            greater, equal = greater | equal & counters[k], equal & ~counters[k]
    return greater


def bucket_links(buckets: list[np.ndarray], radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect, within each bucket, exactly the fingerprints that chains
    of near ones connect. A bucket of n fingerprints gives fewer than n links."""
    sizes = np.array([len(b) for b in buckets])
    blocks = (sizes + 63) // 64
    first = np.concatenate([[0], np.cumsum(blocks)])
    # Pad each bucket to whole words of 64 lanes, then turn rows of bits into bit planes.
    lanes = np.zeros(first[-1] * 64, np.uint64)
    filled = np.zeros(first[-1] * 64, bool)
    for bucket, at in zip(buckets, first * 64):
        lanes[at:at + len(bucket)], filled[at:at + len(bucket)] = bucket, True
    planes = [np.packbits((lanes >> np.uint64(b) & np.uint64(1)).astype(bool), bitorder="little").view("<u8") for b in range(64)]
    valid = np.packbits(filled, bitorder="little").view("<u8")

    queries = np.concatenate(buckets)
    owner = np.repeat(np.arange(len(buckets)), sizes)
    repeats = blocks[owner]
    query = np.repeat(np.arange(len(queries)), repeats)
    block = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats) + np.repeat(first[:-1][owner], repeats)
    near = np.empty(len(query), np.uint64)
    step = 1 << 20
    for at in range(0, len(query), step):
        part = slice(at, at + step)
        near[part] = near_bits(queries[query[part]], planes, block[part], radius)
    near &= valid[block]

    left, right, at = [], [], 0
    for bucket, width in zip(buckets, blocks.tolist()):
        rows = near[at:at + len(bucket) * width].astype("<u8").tobytes()
        at += len(bucket) * width
        row = 8 * width
        neighbours = [int.from_bytes(rows[k * row:(k + 1) * row], "little") for k in range(len(bucket))]
        unseen = (1 << len(bucket)) - 1
        while unseen:
            root = (unseen & -unseen).bit_length() - 1
            unseen ^= 1 << root
            todo = [root]
            while todo:
                new = neighbours[todo.pop()] & unseen
                unseen ^= new
                while new:
                    member = (new & -new).bit_length() - 1
                    new ^= 1 << member
                    todo.append(member)
                    left.append(bucket[root])
                    right.append(bucket[member])
    return np.array(left, np.uint64), np.array(right, np.uint64)


def near_links(distinct: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column fp) that together connect all
    pairs within ``radius`` bits."""

    def link(batches):
        for batch in batches:
            members = batch.column(0)
            sizes = pc.list_value_length(members).to_numpy().astype(np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes * ((sizes + 63) // 64)) // COMPARED_AT_ONCE)) + 1
            for at, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(members)]):
                buckets = [np.array(x, np.int64).view(np.uint64) for x in members[at:end].to_pylist()]
                a, b = bucket_links(buckets, radius)
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    masks = [_mask(half) for half in _halves(tuple(range(64)))]
    spread = distinct.select("fp", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    links = None
    while True:
        keyed = spread.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = written(keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
        small = keyed.join(sizes.where(F.col("n") <= bucket_size), ["mask", "key"])
        found = small.groupBy("mask", "key").agg(F.collect_list("fp").alias("fps")).select("fps").mapInArrow(link, "a long, b long")
        links = found if links is None else links.unionByName(found)
        if sizes.where(F.col("n") > bucket_size).isEmpty():
            return links.distinct()
        # Three divisions leave eight open bits, so a bucket then has 256 fingerprints at most.
        narrower = _narrower(masks)
        masks = sorted({m for found in narrower.values() for m in found})
        choices: Column = F.create_map(*[x for mask, found in narrower.items() for x in (F.lit(mask), F.array(*map(F.lit, found)))])
        spread = keyed.join(sizes.where(F.col("n") > bucket_size), ["mask", "key"]).select(
            "fp", F.explode(choices[F.col("mask")]).alias("mask")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint and component_id of each row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in ``radius`` bits or fewer;
    component_id is the smallest doc_id that links reach. Null and empty texts have
    fingerprint zero and are linked like any other. Repeated rows stay. A component
    whose ids are all null has a null component_id.
    """
    if radius > RADIUS:
        raise ValueError(f"buckets hold every pair only up to {RADIUS} differing bits")
    printed = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(printed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("fp"), radius))
    labelled = distinct.join(groups.select(F.col("node").alias("fp"), "component"), "fp", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "fp"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = written(labelled.join(smallest, "component").select("fp", "component_id"), "fingerprint-groups")
    return printed.join(ids, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of ``docs`` per near-duplicate group, that of the smallest doc_id, columns unchanged.

    A row is known by its id and text, so repeated ids with other texts are documents of their own. Rows
    without an id take part and only stay where their group has no other. Of repeated rows one stays. Null
    and empty texts are one group.
    """
    row = F.xxhash64(docs["doc_id"], docs["text"])
    rows = docs.select(row.alias("row"), F.col("doc_id").alias("id"), "text")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    groups = written(groups.groupBy("row", "component_id").agg(F.count("*").alias("copies")), "row-groups")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    first = groups.join(rows.select("row", "id").distinct(), "row").groupBy("component_id").agg(F.min(order)["row"].alias("row"))
    marked = groups.join(first.withColumn("stays", F.lit(True)), ["row", "component_id"], "left")
    # Most rows stay as they are, so only the others are looked up and texts seldom have to move.
    changed = written(marked.where("stays is null or copies > 1").select("row", "stays"), "changed-rows")
    repeated = changed.where("stays")
    # Only repeated rows have to meet, and each task first drops its own repeats.
    return docs.join(changed, row == changed["row"], "left_anti").unionByName(
        docs.join(repeated, row == repeated["row"], "left_semi").dropDuplicates(["doc_id", "text"]))
