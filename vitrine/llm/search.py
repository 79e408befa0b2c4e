"""Rank all documents for each item of a query set, by reversed search.

The usual search keeps an index of the documents. Here the items' terms are indexed instead
and the documents stream past: each document's term counts look up the items that hold the
same terms, and every item keeps a heap of its best documents so far. The heaps of all
tasks are merged at the end.

The index is broadcast. It is cut into blocks of a bounded number of postings, so its size
never grows with the query set; a larger set takes more passes over the term counts.

Scores are 64-bit integers, so they don't depend on the order of additions.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import written
from vitrine.llm.words import by_size, cut_words

BEST = 20
BLOCK_POSTINGS = 2_000_000
CELLS = 2_000_000  # scores of documents and items that a task holds at once

# Terms are runs of digits, letters and any characters outside ASCII.
BETWEEN_TERMS = bytes(c for c in range(128) if not chr(c).isalnum())


@dataclass
class ItemIndex:
    """Terms of a block of items; postings ``starts[t]:starts[t + 1]`` hold the items with term t."""

    items_held: list  # (item id, digest of its text)
    terms: pa.Array
    starts: np.ndarray
    items: np.ndarray
    times: np.ndarray


def _index(rows) -> ItemIndex:
    terms = pa.array([t for row in rows for t in row.terms], pa.large_string()).dictionary_encode()
    owners = np.repeat(np.arange(len(rows)), [len(row.terms) for row in rows])
    postings, times = np.unique(terms.indices.to_numpy().astype(np.int64) * len(rows) + owners, return_counts=True)
    starts = np.searchsorted(postings, np.arange(len(terms.dictionary) + 1) * len(rows))
    return ItemIndex([(row.item_id, row.digest) for row in rows], terms.dictionary, starts, postings % max(len(rows), 1), times)


def item_indexes(items: DataFrame):
    """Indexes of ``items`` (item_id, text), each with about BLOCK_POSTINGS terms."""
    def terms_of(batches):
        for batch in batches:
            sizes, words, _ = cut_words(batch.column(2), BETWEEN_TERMS)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), words.cast(pa.string()))
            yield pa.record_batch([batch.column(0), batch.column(1), lists], ["item_id", "digest", "terms"])

    rows = items.select(F.col("item_id").cast("long"), F.xxhash64("text").alias("digest"), F.col("text").cast("string"))
    rows = rows.dropDuplicates(["item_id", "digest"])
    block, size = [], 0
    for row in rows.mapInArrow(terms_of, "item_id long, digest long, terms array<string>").where("size(terms) > 0").toLocalIterator():
        if block and size + len(row.terms) > BLOCK_POSTINGS:
            yield _index(block)
            block, size = [], 0
        block.append(row)
        size += len(row.terms)
    if block:
        yield _index(block)


def term_counts(docs: DataFrame, terms) -> DataFrame:
    """Per document with any terms: their number, and how often it holds each of ``terms`` (a broadcast array)."""
    def count(batches):
        known = terms.value
        for batch in batches:
            for some in by_size(batch, 1):
                sizes, words, _ = cut_words(some.column(1), BETWEEN_TERMS)
                codes = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy().astype(np.int64)
                owners = np.repeat(np.arange(len(sizes)), sizes)
                pairs, times = np.unique((owners * len(known) + codes)[codes >= 0], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(sizes) + 1) * len(known)), pa.int32())
                yield pa.record_batch({
                    "doc_id": some.column(0), "n": pa.array(sizes, pa.int64()),
                    "terms": pa.ListArray.from_arrays(offsets, pa.array(pairs % len(known), pa.int32())),
                    "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>").where("n > 0")


def best_documents(counts: DataFrame, index, weights: np.ndarray, n_docs: int, n_terms: int, best: int) -> DataFrame:
    """Each task's ``best`` documents for each item of ``index`` (a broadcast ``ItemIndex``)."""
    def search(batches):
        held = index.value
        postings = np.diff(held.starts)
        heaps, floor = [[] for _ in held.items_held], np.ones(len(held.items_held), np.int64)
        rows = max(1, CELLS // len(heaps))
        for batch in batches:
            for at in range(0, len(batch), rows):
                some = batch.slice(at, rows)
                doc_ids = some.column(0).to_pylist()
                length = 75 + 25 * some.column(1).to_numpy() * n_docs // n_terms
                owners = np.repeat(np.arange(len(some)), pc.list_value_length(some.column(2)).to_numpy())
                terms, times = some.column(2).flatten().to_numpy(), some.column(3).flatten().to_numpy().astype(np.int64)
                values = weights[terms] * (10**9 * times // (1000 * times + 12 * length[owners]))
                scores = np.zeros(len(some) * len(heaps), np.int64)
                ends = np.cumsum(postings[terms])
                start = 0
                while start < len(terms):  # a bounded number of postings at a time
                    stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CELLS, side="right")))
                    part, many = slice(start, stop), postings[terms[start:stop]]
                    places = np.arange(many.sum()) + np.repeat(held.starts[terms[part]] - np.cumsum(many) + many, many)
                    np.add.at(scores, np.repeat(owners[part] * len(heaps), many) + held.items[places],
                              np.repeat(values[part], many) * held.times[places])
                    start = stop
                scores = scores.reshape(len(some), -1)
                least = np.partition(scores, -best, axis=0)[-best] if len(some) > best else 0
                for doc, item in np.argwhere(scores >= np.maximum(floor, least)).tolist():
                    # Of equal scores the smaller id is better, and a missing one the best.
                    entry = (int(scores[doc, item]), math.inf if doc_ids[doc] is None else -doc_ids[doc])
                    if len(heaps[item]) < best:
                        heapq.heappush(heaps[item], entry)
                    else:
                        heapq.heappushpop(heaps[item], entry)
                        floor[item] = heaps[item][0][0]
        found = [(*item, None if order == math.inf else -order, score)
                 for item, heap in zip(held.items_held, heaps) for score, order in heap]
        columns = [pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 4
        yield pa.record_batch(columns, ["item_id", "digest", "doc_id", "score"])

    return counts.mapInArrow(search, "item_id long, digest long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. Documents that share no term with an item are not
    ranked for it. Null texts have no terms. Equal scores go by ascending doc_id, a null id first.
    Repeated documents are ranked each. Repeated items count once, and different texts under
    one id are ranked apart. Without documents or items there are no rows.
    """
    spark, found = docs.sparkSession, None
    for index in item_indexes(items):
        counts = written(term_counts(docs, spark.sparkContext.broadcast(index.terms)), "term-counts")
        n_docs, n_terms = counts.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            break
        weights = np.full(len(index.terms), math.floor(1000 * math.log(2 * n_docs + 2)), np.int64)
        for term, holding in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
        some = best_documents(counts, spark.sparkContext.broadcast(index), weights, n_docs, n_terms, best)
        found = some if found is None else found.unionByName(some)
    if found is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    # Heaps are merged in two steps, so that no task gets those of all tasks.
    order = [F.desc("score"), F.asc_nulls_first("doc_id")]
    found = found.withColumn("part", F.spark_partition_id() % 256)
    for keys in (["item_id", "digest", "part"], ["item_id", "digest"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return found.select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return rank_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


# DuckDB SQL stating what ``ranked_documents`` returns (tables registered as views by name).
_TERMS = r"regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+')"
RANKED_DOCUMENTS_SQL = f"""
WITH d AS (SELECT doc_id, unnest({_TERMS}) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM d GROUP BY ALL),
n AS (SELECT doc_id, count(*) AS n FROM d GROUP BY doc_id),
total AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM n),
w AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, total GROUP BY term, docs),
q AS (SELECT item_id, unnest({_TERMS}) AS term FROM benchmark),
s AS (SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms))))::BIGINT AS score
      FROM q JOIN tf USING (term) JOIN w USING (term) JOIN n USING (doc_id), total GROUP BY ALL),
r AS (SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score FROM s WHERE score > 0)
SELECT * FROM r WHERE rank <= 20
"""
