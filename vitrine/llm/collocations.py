"""Find word sequences that occur together far more often than chance, per language.

Counting follows the stripes pattern. A stripe belongs to a prefix and counts each word that
follows it. Every task merges the stripes of its own texts before they are shuffled, and
merged stripes add up word by word. They give all a phrase needs: its
own count, which is also the total of the stripe it heads, the counts of its parts, and the
largest count among its extensions, which shows whether a longer phrase subsumes it.

Prefixes grow by one word a pass. A phrase can only be frequent if the phrases within it are, so
a pass skips all others. What is frequent is broadcast as a bit map of fixed size. Two phrases
may share a bit, which costs some counting but never changes a result. Stripes are shuffled as
they are. Only those of very common prefixes are parted by next word, so none is ever whole in one place.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import written
from vitrine.llm.words import by_size, cut_words

LONGEST = 5
LEAST = 100
BEST = 2000
SUBSUMED_PERCENT = 100

BITS = 1 << 26
HOT_SHARE = 1000  # a prefix is very common from one word in so many on; there can't be more such prefixes
HOT_PARTS = 64
TEXT_AT_ONCE = 1 << 24  # bytes of text whose stripes a task merges before it hands them on
SPACES, BREAKS = b" \t", b".,;:!?\n\v\f\r"


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))


def _by_language(batch: pa.RecordBatch):
    """(language, texts) of a batch of (lang, text), in pieces of bounded size."""
    langs = batch.column(0).dictionary_encode()
    for code, lang in enumerate(langs.dictionary.to_pylist()):
        for some in by_size(batch.filter(pc.equal(langs.indices, code)), 1, TEXT_AT_ONCE):
            yield lang, some.column(1)


def count_words(docs: DataFrame) -> DataFrame:
    """lang, phrase and count of every word."""
    def count(batches):
        for batch in batches:
            for lang, texts in _by_language(batch):
                found = cut_words(texts, SPACES, BREAKS)[1].value_counts()
                yield pa.record_batch({"lang": pa.repeat(pa.scalar(lang), len(found)), "phrase": found.field(0).cast(pa.string()),
                                       "n": found.field(1)})

    rows = _texts(docs).mapInArrow(count, "lang string, phrase string, n long")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def bit_map(phrases: DataFrame) -> np.ndarray:
    """BITS bits in 32-bit words, with one set for each (lang, phrase). The bits are joined
    in tasks, so the driver never gets more than the map."""
    bits = phrases.select(F.pmod(F.xxhash64(F.concat_ws(" ", "lang", "phrase")), F.lit(BITS)).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 5).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 32 as int)))").alias("bits")).toArrow()
    out = np.zeros(BITS // 32, np.uint32)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def _frequent(bits: np.ndarray, lang: str, phrases: pa.Array) -> np.ndarray:
    """Whether the map has each phrase's bit."""
    head = f"{lang} ".encode()
    hashes = (xxhash.xxh64_intdigest(head + p, 42) % BITS for p in phrases.cast(pa.large_binary()).to_pylist())
    places = np.fromiter(hashes, np.int64, len(phrases))
    return bits[places >> 5] >> (places & 31).astype(np.uint32) & 1 > 0


def merged_stripes(lang: str, texts: pa.Array, maps: list[np.ndarray], hot: set[str]) -> pa.RecordBatch:
    """Stripes of the prefixes of ``len(maps)`` words in ``texts``: lang, prefix, part, next words
    as one string, and their counts. The maps tell which phrases of one word, two words and so on are
    frequent. Stripes of ``hot`` prefixes come in parts."""
    _, words, stretch = cut_words(texts, SPACES, BREAKS)
    together = stretch[1:] == stretch[:-1]
    coded = words.dictionary_encode()
    # Phrases are numbered. ``at`` has the one that starts at each word, ``last`` each one's last word.
    phrases, last, at = coded.dictionary, np.arange(len(coded.dictionary)), coded.indices.to_numpy().astype(np.int64)
    for length, bits in enumerate(maps, 1):
        kept = np.append(_frequent(bits, lang, phrases), False)[at]
        here = np.flatnonzero(kept[:-1] & kept[1:] & together)
        pairs = at[here] * len(phrases) + at[here + 1]
        if length == len(maps):
            break
        pairs, numbers = np.unique(pairs, return_inverse=True)
        at = np.full(len(at), -1)
        at[here] = numbers
        first, last = pairs // max(len(phrases), 1), last[pairs % max(len(phrases), 1)]
        phrases = pc.binary_join_element_wise(phrases.take(first), coded.dictionary.take(last), pa.scalar(" ", pa.large_string()))
    pairs, counts = np.unique(pairs, return_counts=True)
    prefixes, nexts = pairs // max(len(phrases), 1), last[pairs % max(len(phrases), 1)]
    parts = np.zeros(len(pairs), np.int32)
    common = pc.is_in(phrases, value_set=pa.array(sorted(hot), pa.large_string())).to_numpy(zero_copy_only=False)
    apart = np.flatnonzero(common[prefixes]) if len(phrases) else parts
    parts[apart] = [xxhash.xxh32_intdigest(w) % HOT_PARTS for w in coded.dictionary.take(nexts[apart]).to_pylist()]
    order = np.lexsort((parts, prefixes))
    prefixes, parts, nexts, counts = (c[order] for c in (prefixes, parts, nexts, counts))
    starts = np.flatnonzero(np.diff(prefixes * HOT_PARTS + parts, prepend=-1))
    offsets = pa.array(np.append(starts, len(pairs)), pa.int32())
    stripes = pa.ListArray.from_arrays(offsets, coded.dictionary.take(nexts).cast(pa.string()))
    return pa.record_batch({
        "lang": pa.repeat(pa.scalar(lang), len(starts)), "prefix": phrases.take(prefixes[starts]).cast(pa.string()), "part": parts[starts],
        "words": pc.binary_join(stripes, " "), "counts": pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))})


def longer_phrases(docs: DataFrame, maps, hot: dict[str, set[str]], least: int) -> DataFrame:
    """lang, phrase and count ``n`` of frequent phrases a word longer than those of the last of
    ``maps`` (broadcast). ``hot`` has the very common prefixes by language."""
    def stripes(batches):
        for batch in batches:
            for lang, texts in _by_language(batch):
                yield merged_stripes(lang, texts, maps.value, hot.get(lang, set()))

    found = _texts(docs).mapInArrow(stripes, "lang string, prefix string, part int, words string, counts array<int>")
    met = found.repartition("lang", "prefix", "part")
    counted = met.select("lang", "prefix", "part", F.inline(F.arrays_zip(F.split("words", " ").alias("word"), F.col("counts").alias("count"))))
    merged = counted.groupBy("lang", "prefix", "part", "word").agg(F.sum("count").alias("n")).where(F.col("n") >= least)
    return merged.select("lang", F.concat_ws(" ", "prefix", "word").alias("phrase"), "n")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, best: int = BEST,
                 subsumed_percent: int = SUBSUMED_PERCENT) -> DataFrame:
    """The ``best`` phrases of each language in ``docs`` (lang, text), by how much oftener their
    words stand together than apart.

    Phrases have 2 to ``longest`` words, do not cross punctuation or line ends, and occur ``least``
    times or more. With a the phrase's count, l and r those of its parts and n the number of
    words in the language, a cut scores floor(1000 * a * n / (l * r)). The lowest cut counts, the
    first one on ties. A phrase is left out if a longer one around it has ``subsumed_percent`` of
    its count. Equal scores go by descending a, then by phrase.

    A null language counts as "und", a null text as empty. Repeated rows count each time.
    Without frequent phrases there are no rows.
    """
    spark = docs.sparkSession
    words = written(count_words(docs), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    common = (words.agg(F.sum("n")).first()[0] or 0) // HOT_SHARE
    newest = words.where(F.col("n") >= least)
    counted, maps = newest, []
    for _ in range(longest - 1):
        maps.append(bit_map(newest))
        hot = defaultdict(set)
        for row in newest.where(F.col("n") > common).collect():
            hot[row.lang].add(row.phrase)
        newest = written(longer_phrases(docs, spark.sparkContext.broadcast(maps), hot, least), "phrase-counts")
        counted = counted.unionByName(newest)

    counted = counted.withColumn("words", F.split("phrase", " "))
    phrases = counted.where(F.size("words") > 1)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    inner = phrases.select("lang", F.explode(F.array(part(1, F.size("words") - 1), part(2, F.size("words") - 1))).alias("phrase"), "n")
    around = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = phrases.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < subsumed_percent * F.col("n")))

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words")).alias("rest"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.join(totals, "lang").withColumn("over", whole("a") * whole("total") * 1000).withColumn("under", whole("l") * whole("r"))
    lowest = cuts.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase", "a", "total").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
