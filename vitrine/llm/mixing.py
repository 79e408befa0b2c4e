"""Mix documents so that domains reach target shares of the tokens.

A document need not belong to one domain. A naive Bayes classifier, fitted on the labelled
documents, gives each document a probability per domain. Every document then gets a rate,
its expected number of copies. Rates start at one and are moved by projected gradient
steps until the expected tokens of each domain meet its share of the corpus, with no rate
below zero. Documents of a scarce domain are repeated, those of an abundant one thinned out.

Everything is built-in DataFrame functions. Steps read one narrow table and send home a few
sums per domain, so their cost does not depend on the length of the texts.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import written

logger = logging.getLogger(__name__)

TARGETS = {"clean": 0.97, "poor": 0.02, "toxic": 0.01}  # wanted shares of the tokens
LABELLED_ROWS = 10_000  # about so many labelled documents train the classifier
LEAST_DOCUMENTS = 4  # labelled documents that a word must occur in to count as evidence
LEAST_EVIDENCE = 5.0  # and how clear its evidence must be: log odds times the root of those documents
EVIDENCE_WORDS = 50_000  # the clearest words make up the classifier, which bounds its size
STEPS = 25
TOLERANCE = 1e-4  # of all tokens
DAMPING = 1e-6  # keeps rates finite where targets contradict each other


def labelled_domains(labels: DataFrame) -> DataFrame:
    """doc_id and domain: toxic before poor before clean. Rows without a doc_id or any label are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(
        F.coalesce("quality", "toxic").isNotNull(), "clean")
    return labels.select("doc_id", domain.alias("domain")).where("doc_id is not null and domain is not null").groupBy(
        "doc_id").agg(F.max("domain").alias("domain"))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")


def word_evidence(docs: DataFrame, labels: DataFrame, domains: list[str]) -> tuple[DataFrame, list[float]]:
    """Log odds that a word's presence gives each domain (word, e0, e1, ...), and the domains' log priors."""
    share = LABELLED_ROWS / max(labels.count(), 1)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    known = written(docs.select("doc_id", "text").join(chosen, "doc_id").select(
        "domain", F.array_distinct(_words(F.col("text"))).alias("words")), "labelled-words")
    sizes = {r.domain: r["count"] for r in known.groupBy("domain").count().collect()}
    n = [sizes.get(d, 0) for d in domains]
    seen = known.select("domain", F.explode("words").alias("word")).groupBy("word").agg(
        *[F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)], F.count("*").alias("n"))
    total = max(sum(n), 1)
    rest = (F.col("n") + 0.5) / (total + 1)
    # Half a document of doubt, spread like the word is overall, keeps rare words mild.
    evidence = [F.log((F.col(f"n{k}") + rest) / (size + 1) / rest).alias(f"e{k}") for k, size in enumerate(n)]
    clear = F.greatest(*[F.abs(f"e{k}") for k in range(len(domains))], F.lit(0.0)) * F.sqrt("n")
    found = seen.where(F.col("n") >= LEAST_DOCUMENTS).select("word", "n", *evidence).withColumn("clear", clear)
    found = found.where(F.col("clear") >= LEAST_EVIDENCE).orderBy(F.desc("clear"), "word").limit(EVIDENCE_WORDS).drop("n", "clear")
    # A domain without labelled documents has nothing to be recognized by, so no document counts as its own.
    priors = [float(np.log((size + 0.5) / (total + 0.5 * len(n)))) if size or not any(n) else float("-inf") for size in n]
    return written(found, "word-evidence"), priors


def domain_posteriors(docs: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """doc, n_tokens and a probability per domain (p0, p1, ...) for each distinct row of ``docs``, with
    its number of copies. ``doc`` is a key of id and text."""
    evidence, priors = word_evidence(docs, labels, domains)
    words = docs.select(F.xxhash64("doc_id", "text").alias("doc"), _words(F.col("text")).alias("words")).select(
        "doc", F.size("words").cast("double").alias("n_tokens"), F.posexplode_outer(F.array_distinct("words")).alias("at", "word"))
    # One pass reads each text once: its first word also stands for the row itself.
    first = F.coalesce("at", F.lit(0)) == 0
    found = words.join(F.broadcast(evidence), "word", "left").where(first | F.col("e0").isNotNull())
    sums = found.groupBy("doc").agg(F.first("n_tokens").alias("n_tokens"), F.count_if(first).alias("copies"),
                                    *[F.sum(f"e{k}").alias(f"e{k}") for k in range(len(domains))])
    logs = [F.coalesce(F.col(f"e{k}") / F.col("copies"), F.lit(0.0)) + prior for k, prior in enumerate(priors)]
    scored = sums.select("doc", "n_tokens", "copies", F.array(*logs).alias("logs"))
    scored = scored.withColumn("odds", F.transform("logs", lambda x: F.exp(x - F.array_max("logs"))))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    return written(scored.select("doc", "n_tokens", "copies", *[(F.col("odds")[k] / total).alias(f"p{k}") for k in range(len(domains))]),
                   "domain-posteriors")


def fit_rates(posteriors: DataFrame, shares: dict[str, float]) -> Column:
    """The rate of each row of ``posteriors`` as a column expression.

    Each target is its share of the corpus's tokens, so a scarce domain's documents get rates
    above one. Rates stay as close to one as the targets allow. A domain that no document is
    likelier to belong to than its share cannot reach it in any mix: it is reported and keeps
    what it has, and the others divide the rest.
    """
    k, domains = range(len(shares)), np.array(list(shares))
    tokens = F.col("n_tokens") * F.col("copies")
    *sums, = posteriors.where("n_tokens > 0").agg(*[F.sum(tokens * F.col(f"p{i}")) for i in k], *[F.max(f"p{i}") for i in k]).first()
    supply, highest = np.array([x or 0.0 for x in sums]).reshape(2, -1)
    wanted = np.array(list(shares.values())) / sum(shares.values())
    reached = highest > wanted
    if supply.sum() and not reached.all():
        logger.warning("No mix of the documents reaches the target share of: %s", ", ".join(domains[~reached]))
    fitted = np.flatnonzero(reached)
    if not len(fitted) or not supply.sum():
        return F.lit(1.0)
    total = supply.sum()
    targets = wanted[fitted] / wanted[fitted].sum() * (total - supply[~reached].sum())

    # Least change means rates of max(0, 1 + weights * probabilities). The weights minimize a
    # convex function whose gradient is the excess over the targets.
    damping = DAMPING * supply[fitted]
    pairs = [(a, b) for a in range(len(fitted)) for b in range(a, len(fitted))]
    p = [F.col(f"p{i}") for i in fitted]

    def rate(weights: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), sum((x * float(w) for x, w in zip(p, weights)), F.lit(1.0)))

    def measured(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        moving = F.when(F.col("rate") > 0, tokens).otherwise(0.0)
        value, *sums = posteriors.withColumn("rate", rate(weights)).agg(
            F.sum(tokens * F.col("rate") * F.col("rate")), *[F.sum(tokens * F.col("rate") * x) for x in p],
            *[F.sum(moving * p[a] * p[b]) for a, b in pairs]).first()
        curve = np.diag(damping)
        for (a, b), x in zip(pairs, sums[len(p):]):
            curve[a, b] += x
            curve[b, a] = curve[a, b]
        return value / 2 - targets @ weights + damping @ weights**2 / 2, np.array(sums[:len(p)]) - targets, curve

    weights = np.zeros(len(fitted))
    value, excess, curve = measured(weights)
    for _ in range(STEPS):
        slope = excess + damping * weights
        if np.abs(slope).max() <= TOLERANCE * total:
            break
        step, length = np.linalg.solve(curve, slope), 1.0
        while True:
            tried = measured(weights - length * step)
            if tried[0] <= value - 1e-4 * length * (slope @ step) or length < 1e-6:
                break
            length /= 2
        weights = weights - length * step
        value, excess, curve = tried
    if np.abs(excess).max() > 2 * TOLERANCE * total:
        logger.warning("The target shares contradict each other; tokens above them: %s", dict(zip(domains[fitted].tolist(), excess.tolist())))
    return rate(weights)


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """doc (a key of id and text), n_tokens, rate and domain probabilities per distinct row of ``docs``."""
    domains = list(targets)
    posteriors = domain_posteriors(docs, labelled_domains(labels), domains)
    return posteriors.select("doc", "n_tokens", fit_rates(posteriors, targets).alias("rate"),
                             *[F.col(f"p{k}").alias(f"p_{d}") for k, d in enumerate(domains)])


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain probabilities and mixing rate of every document. Null texts have no tokens and the
    domains' prior probabilities; repeated rows get the same rate each."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rates = written(mixing_rates(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")), "mixing-rates")
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc")).join(rates, "doc").drop("doc")


def mix_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` in the mixed proportions, columns unchanged: each row is repeated by its rate, with
    fractions settled by a hash of the row, so the same input gives the same corpus."""
    rates = mixing_rates(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    chance = F.pmod(F.xxhash64(F.col("doc"), F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    copies = rates.select("doc", F.floor(F.col("rate") + chance).cast("int").alias("copies"))
    changed = written(copies.where("copies <> 1"), "mixed-documents")  # most rows stay as they are
    found = docs.join(changed, F.xxhash64(docs["doc_id"], docs["text"]) == changed["doc"], "left")
    times = F.explode(F.array_repeat(F.lit(True), F.coalesce(changed["copies"], F.lit(1))))
    unused = "_".join(["copy", *docs.columns])  # longer than any column's name
    return found.select(*[docs[c] for c in docs.columns], times.alias(unused)).drop(unused)
