"""Find benchmark passages in documents with a positional inverted index.

The index stores where each benchmark word occurs in the documents. A window of benchmark
words is looked up from its rarest words: their posting lists, shifted by the words'
offsets in the window, must meet at one starting place. What meets is then checked
against the postings of the window's other words, so matches are exact. The same lists
also give proximity matches, where the rarest words lie close together in the window's
order without being an exact quotation.

Everything is built-in DataFrame functions. No text is joined or shuffled: only postings
of benchmark words leave the documents' tasks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import written

WINDOW_WORDS = 10
RAREST = 3  # words of a window whose postings are intersected first
SLACK = 8  # words by which a proximity match may be stretched

# Words are digits, letters and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _split(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), lambda w: w != "")


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    return _split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of id and text, so that repeated ids with other texts stay apart."""
    return docs.withColumn("doc", F.xxhash64("doc_id", "text"))


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings (term, doc, place) of the words in ``vocabulary`` (word, term)."""
    found = docs.select("doc", F.posexplode(words(F.col("text"))).alias("place", "word"))
    return written(found.join(vocabulary, "word").select("term", "doc", "place"), "postings")


def find_phrases(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Exact matches (doc, item, start, length) and proximity matches (doc, item).

    ``docs`` has doc and text, ``items`` item_id and text. An exact match is a run of item
    words at least a window long (the whole item, if it is shorter).
    """
    item = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item")
    numbered = items.select(item, words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    numbered = written(numbered.withColumn("entry", F.monotonically_increasing_id()), "benchmark-items")
    needed = F.least(F.size("words"), F.lit(window_words)).alias("needed")
    spelled = numbered.select("entry", needed, F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    vocabulary = written(spelled.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "vocabulary")
    index = build_index(docs, vocabulary)

    # Each window's rarest words. Neighbouring windows share most of theirs, so an item asks
    # for each place once, whatever the number of windows around it.
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    asked = written(spelled.join(vocabulary, "word").join(counts, "term").drop("word"), "asked-words")
    starts = F.sequence(F.greatest(F.lit(0), F.col("offset") - F.col("needed") + 1), F.least("offset", F.col("length") - F.col("needed")))
    rarity = F.row_number().over(Window.partitionBy("entry", "start").orderBy("n", "offset"))  # one window's words
    rare = asked.withColumn("start", F.explode(starts)).withColumn("rarity", rarity).where(F.col("rarity") <= RAREST)
    rare = written(rare.select("entry", "offset", "term", "needed").distinct(), "rare-words")

    # Their lists, shifted by the words' offsets: words of one quotation share a start.
    shifted = written(index.join(rare, "term").select(
        "doc", "entry", "offset", "needed", (F.col("place") - F.col("offset")).alias("start")), "shifted-postings")
    met = shifted.groupBy("doc", "entry", "start", "needed").agg(F.count("*").alias("n"))
    met = written(met.where(F.col("n") >= F.least("needed", F.lit(RAREST))).drop("n"), "candidates")

    # All words of the items, looked up only in documents where the rarest ones met.
    wanted = met.join(asked.select("entry", "offset", "term"), "entry").withColumn("place", F.col("start") + F.col("offset"))
    nearby = index.join(written(met.select("doc").distinct(), "candidate-documents"), "doc", "left_semi").distinct()
    quotation = Window.partitionBy("doc", "entry", "start").orderBy("offset")  # an item's words at most
    matched = wanted.join(nearby, ["doc", "place", "term"]).withColumn("run", F.col("offset") - F.row_number().over(quotation))
    runs = matched.groupBy("doc", "entry", "start", "run", "needed").agg(F.min("place").alias("first"), F.count("*").alias("length"))
    names = numbered.select("entry", "item")
    exact = runs.where(F.col("length") >= F.col("needed")).join(names, "entry").select(
        "doc", "item", F.col("first").alias("start"), "length")

    # Proximity: several rare words whose starts differ by the slack at most, wherever they stand.
    # One word that occurs twice, or serves two offsets, is still one.
    stretch = Window.partitionBy("doc", "entry").orderBy("start").rangeBetween(0, SLACK)
    distinct = F.least(*[F.size(F.collect_set(c).over(stretch)) for c in (F.col("offset"), F.col("start") + F.col("offset"))])
    near = shifted.withColumn("n", distinct).where(F.col("n") >= F.least("needed", F.lit(RAREST)))
    return written(exact, "phrases"), near.join(names, "entry").select("doc", "item").distinct()


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each row of ``docs`` (doc_id, text) quotes ``items`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window), n_items (items
    with an occurring window), items_sha256 (of their sorted ids), contaminated, and n_near
    (items with a proximity match). Null texts have no words and hit nothing. Repeated rows
    are reported once each. A null item_id counts as an empty one.
    """
    docs = _keyed(docs.select("doc_id", "text"))
    exact, near = find_phrases(docs, items, window_words)
    places = exact.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("place"))
    hits = places.distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    quoted = exact.groupBy("doc").agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = hits.join(quoted, "doc").join(near.groupBy("doc").agg(F.count("*").alias("n_near")), "doc", "full")
    counted = docs.select("doc_id", "doc", F.size(_split(F.col("text"))).cast("long").alias("n_words"))
    items_of = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(written(found, "quotations"), "doc", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items_of).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items_of).cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document quotes the benchmark."""
    return contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The rows of ``docs`` that quote no window of the benchmark, columns unchanged.

    Null and empty texts quote nothing and stay, as do repeated rows. A row is known by its id and text.
    """
    exact, _ = find_phrases(_keyed(docs.select("doc_id", "text")), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    hit = exact.select("doc").distinct()
    return docs.join(hit, F.xxhash64(docs["doc_id"], docs["text"]) == hit["doc"], "left_anti")
