"""Fingerprint texts by winnowing.

Every run of K words is hashed with a rolling (polynomial) hash, and of each window of W
neighbouring hashes the least is kept, the rightmost one on a tie. Two texts that share
K + W - 1 words in a row therefore share a kept hash, wherever the passage stands. Places
are kept with the hashes. Scripts written without spaces are split by character.

Everything is built-in DataFrame functions. A text is turned into arrays of numbers within
its own row, so the work is linear in its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import written

K = 3
W = 4

MODULUS = (1 << 31) - 1
BASE = 31_337
PLACES = 1 << 31  # a kept value is hash * PLACES + (PLACES - 1 - place), so that the least is the rightmost

# Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
NO_SPACES = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _from_to(first: Column, last: Column, use) -> Column:
    """``use(i)`` for each i from first to last; an empty array if last is smaller."""
    return F.when(last >= first, F.transform(F.sequence(first, last), use)).otherwise(F.array().cast("array<bigint>"))


def winnow(text: Column) -> Column:
    """Kept values of a text in order of place, as numbers that hold hash and place.

    A text of fewer than K words has one value for all its words; one without words has
    none. So has null.
    """
    zero, none = F.lit(0), F.array().cast("array<bigint>")
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    parted = F.when(ascii_only | ~text.rlike(NO_SPACES), text).otherwise(F.regexp_replace(text, f"({NO_SPACES})", " $1 "))
    hashes = F.transform(F.split(parted, r"\s+"), lambda w: F.pmod(F.xxhash64(w), F.lit(MODULUS)))
    hashes = F.when(text.rlike(r"\S"), hashes).otherwise(none)

    def value(hashed: Column, place: Column) -> Column:
        return hashed * F.lit(PLACES) + (F.lit(PLACES - 1) - place)

    def run(h: Column, i: Column) -> Column:
        # Terms stay below 2**62, so one division at the end will do.
        return sum((h[i + k] * F.lit(BASE ** (K - 1 - k)) for k in range(1, K - 1)), h[i] * F.lit(BASE ** (K - 1))) + h[i + K - 1]

    def runs(h: Column) -> Column:
        short = F.when(F.size(h) > 0, F.array(value(F.pmod(F.xxhash64(h), F.lit(MODULUS)), zero))).otherwise(none)
        return F.when(F.size(h) < K, short).otherwise(_from_to(zero, F.size(h) - K, lambda i: value(run(h, i) % F.lit(MODULUS), i)))

    def least(v: Column) -> Column:
        some = F.when(F.size(v) > 0, F.array(F.array_min(v))).otherwise(v)
        windows = _from_to(zero, F.size(v) - W, lambda i: F.least(*[v[i + k] for k in range(W)]))
        return F.when(F.size(v) < W, some).otherwise(F.array_distinct(windows))

    return once(once(hashes, runs), least)


def kept_hashes(values: Column) -> Column:
    return F.transform(values, lambda v: F.shiftright(v, 31).cast("int"))


def kept_places(values: Column) -> Column:
    return F.transform(values, lambda v: (F.lit(PLACES - 1) - v.bitwiseAND(F.lit(PLACES - 1))).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of all distinct hashes of two fingerprints; 1 if both are empty."""
    both = F.size(F.array_union(a, b))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / both)


def next_documents(docs: DataFrame) -> DataFrame:
    """For each distinct (id, digest) in ``docs``, the next one in ascending order (next_id,
    next_digest); after the last comes the first.

    Ranges of ids are ordered side by side. Only each range's first entry meets the others.
    """
    keys = docs.select("id", "digest").distinct().repartitionByRange("id", "digest")
    keys = written(keys.withColumn("part", F.spark_partition_id()), "document-order")
    entry = F.struct("id", "digest")
    ordered = keys.withColumn("next", F.lead(entry).over(Window.partitionBy("part").orderBy("id", "digest")))
    firsts = keys.groupBy("part").agg(F.min(entry).alias("first"))
    parts = Window.orderBy("part")  # a row per range
    firsts = firsts.select("part", F.coalesce(F.lead("first").over(parts), F.first("first").over(
        parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("after"))
    return ordered.join(firsts, "part").withColumn("next", F.coalesce("next", "after")).select(
        "id", "digest", F.col("next.id").alias("next_id"), F.col("next.digest").alias("next_digest"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each row of ``docs`` (doc_id, text) and an edited copy of its text.

    In the copy, the last quarter of the characters is replaced by as many from the start
    of the next document by id. Null texts count as empty, null ids come first, and repeated
    rows count once in the order. near_edited and near_next compare the fingerprint with
    the copy's and the next document's.
    """
    text, no_id = F.coalesce("text", F.lit("")), F.lit(-(1 << 63))
    docs = docs.select(F.coalesce("doc_id", no_id).alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    order = written(next_documents(docs), "next-documents")
    quarter = F.floor(F.length("text") / 4).cast("int")

    # Only the start of a text and its fingerprint travel to the document before it. Both joins below take
    # the same columns of the documents, so that their texts are shuffled once.
    wanted = written(docs.select("id", "digest", quarter.alias("quarter")).distinct().join(order, ["id", "digest"]), "wanted-starts")
    following = docs.join(wanted.select(F.col("id").alias("to_id"), F.col("digest").alias("to_digest"), "quarter",
                                        F.col("next_id").alias("id"), F.col("next_digest").alias("digest")), ["id", "digest"])
    following = following.select(F.col("to_id").alias("id"), F.col("to_digest").alias("digest"), F.struct(
        F.expr("substring(text, 1, quarter)").alias("start"), kept_hashes(winnow(F.col("text"))).alias("hashes")).alias("next"))
    following = following.groupBy("id", "digest").agg(F.first("next").alias("next"))  # repeated rows give equal ones

    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 4) as int))"), F.col("next.start"))
    both = docs.join(following, ["id", "digest"]).select(F.nullif("id", no_id).alias("doc_id"), "text", edited.alias("edited"), "next.hashes")
    prints = both.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        once(winnow(F.col("text")), lambda v: F.struct(kept_hashes(v).alias("hashes"), kept_places(v).alias("places"))).alias("kept"),
        kept_hashes(winnow(F.col("edited"))).alias("edited_hashes"), F.col("hashes").alias("next_hashes"))
    as_text = lambda c: F.array_join(F.col(c).cast("array<string>"), " ")
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", as_text("kept.hashes").alias("fingerprint"), as_text("edited_hashes").alias("edited_fingerprint"),
        likeness(F.col("kept.hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("kept.hashes"), F.col("next_hashes")).alias("near_next"), F.col("kept.places").alias("places"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winnowed fingerprints of every document and of its edited copy."""
    return fingerprint_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
