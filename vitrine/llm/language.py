"""Identify languages with error-correcting output codes.

Every language has a codeword of bits. A binary classifier of byte n-grams predicts each
bit, so each classifier separates two sets of languages. Decoding adds up, per language,
the loss of the predicted bits against its codeword, weighted by how reliable each
classifier proved, and takes the language with the least. Close seconds are flagged.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.logistic import fit_logistic
from vitrine.llm.words import ngram_profile

BINS = 4096
SAMPLE_ROWS = 2400  # labelled rows the classifiers are fitted on, shared equally among the languages
UNDETERMINED = "und"
AMBIGUOUS_MARGIN = 0.2


def codewords(languages: int) -> np.ndarray:
    """0/1 codewords, one row per language: every split of the languages into two sets for
    up to 5 of them, else the best of many random codes (largest least distance)."""
    if languages <= 5:
        bits = [[k >> row & 1 for row in range(languages)] for k in range(1, 1 << (languages - 1))] if languages > 1 else []
        return np.array(bits, np.int64).reshape(-1, languages).T
    random = np.random.default_rng(0)
    length = int(np.ceil(10 * np.log2(languages)))
    codes = [random.integers(0, 2, (languages, length)) for _ in range(200)]
    codes = [c[:, (c.min(0) == 0) & (c.max(0) == 1)] for c in codes]
    return max(codes, key=lambda c: min((c[a] != c[b]).sum() for a, b in combinations(range(languages), 2)))


class LanguageModel:
    """Bit classifiers, their reliability and the codewords of ``languages``."""

    def __init__(self, languages: list[str], profiles: np.ndarray, labels: np.ndarray):
        self.languages, self.codes = languages, codewords(len(languages))
        bits = self.codes[labels]
        check = np.arange(len(labels)) % 5 == 0  # one row in five measures reliability
        trial = fit_logistic(profiles[~check], bits[~check], 1e-5, 100)
        right = ((self.margins(profiles[check], trial) > 0) == bits[check]).mean(0) if check.any() else np.ones(bits.shape[1])
        self.reliability = np.maximum(right - 0.5, 0.01)
        self.weights = fit_logistic(profiles, bits, 1e-5, 100)

    @staticmethod
    def margins(profiles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return profiles @ weights[:-1] + weights[-1]

    def decode(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language, its share of belief (0 to 1) and the lead over the second."""
        margins = self.margins(profiles, self.weights)
        signs = 2 * self.codes - 1
        losses = np.stack([(np.logaddexp(0, -margins * s) * self.reliability).sum(1) for s in signs], 1)
        belief = np.exp(losses.min(1, keepdims=True) - losses)
        belief /= belief.sum(1, keepdims=True)
        ordered = np.sort(belief, 1)
        second = ordered[:, -2] if len(signs) > 1 else 0
        return belief.argmax(1), ordered[:, -1], ordered[:, -1] - second


def _profiles(texts: list[str | None]) -> np.ndarray:
    return np.stack([ngram_profile((t or "").lower().encode("utf-8", "replace"), BINS) for t in texts])


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit on about ``sample_rows`` rows of ``labelled`` (doc_id, text, lang), chosen by a hash
    of the id with equal numbers per language. None without labelled rows."""
    labelled = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row per language
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(sample_rows / len(languages) / sizes[k]))])
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)

    def profile(batches):
        for batch in batches:
            if len(batch):
                found = _profiles(batch.column(1).to_pylist()).astype(np.float16)
                yield pa.record_batch({"lang": batch.column(0), "profile": pa.array([x.tobytes() for x in found], pa.binary())})

    sample = labelled.where(chance < share[F.col("lang")]).select("lang", "text").mapInArrow(profile, "lang string, profile binary")
    rows = sample.limit(2 * sample_rows + len(languages)).toArrow()
    labels = np.array([languages.index(x) for x in rows["lang"].to_pylist()])
    if not len(labels):
        return None
    order = np.lexsort((rows["profile"].to_numpy(), labels))  # the same model however the sample arrives
    profiles = np.frombuffer(b"".join(rows["profile"].to_pylist()), np.float16).reshape(-1, BINS)
    return LanguageModel(languages, profiles[order].astype(np.float32), labels[order])


def language(text: Column, model: LanguageModel | None) -> Column:
    """Struct of lang_pred, score and ambiguous for a text column. Null texts and texts
    without a letter are 'und' with score 0, and so is everything without a model."""

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        best, score, lead = [], [], []
        for at in range(0, len(texts), 256):
            a, b, c = model.decode(_profiles(texts[at:at + 256].to_pylist()))
            best.append(a), score.append(b), lead.append(c)
        names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays(
            [names, pa.array(np.concatenate(score).astype(np.float64)), pa.array(np.concatenate(lead) < AMBIGUOUS_MARGIN)],
            ["lang_pred", "score", "ambiguous"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if model is None:
        return unknown
    return F.when(text.rlike("\\p{L}"), predict(text)).otherwise(unknown)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from a fixed three quarters of them.

    A document is held out when the CRC-32 of its id as text leaves 2 on division by 4
    (a null id counts as an empty text).
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = fit_language_model(docs.where(~held_out).select("doc_id", "text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*")
