"""Classify document quality by co-training on two views.

One classifier sees only the text's content, the other only the page's metadata (source,
language tag, length). In each round, both label documents of an unlabelled pool, and
each hands the labels it is sure of to the other. In the end both are calibrated on
labelled documents that neither has seen, and their evidence is added up.
"""

from __future__ import annotations

from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.logistic import fit_logistic, sigmoid

LABELLED_ROWS = 12_000  # bounds of the rows the classifiers are fitted on
POOL_ROWS = 6_000
ROUNDS = 4
CONFIDENT = 0.98
HANDED_ON = 300  # pseudo-labels each view hands on per round at most
KEEP_FROM = 0.5

METADATA_BINS = 64

_KINDS = np.zeros(256, np.int64)  # letters and the rest are 0
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:'-\"()?", b"!",
                                b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))), 1):
    _KINDS[list(_bytes)] = _kind


def text_view(text: str | None) -> np.ndarray:
    """Shares of character kinds, repeated and distinct words, word length and size."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = max(len(words), 1)
    kinds = np.bincount(_KINDS, np.bincount(np.frombuffer(data, np.uint8), minlength=256), 9)[1:] / max(len(data), 1)
    repeats = sum(map(eq, words, words[1:])) / n
    return np.array([*np.sqrt(kinds), np.sqrt(repeats), len(set(words)) / n ** 0.8, len(data) / n / 10, np.log1p(len(words)) / 5,
                     float(not words)])


def metadata_view(source: str | None, lang: str | None, n_chars: int | None) -> np.ndarray:
    """Hashed source and language tag, and the recorded length."""
    found = np.zeros(METADATA_BINS + 2)
    found[crc32(f"source {source}".encode("utf-8", "replace")) % METADATA_BINS] = 1
    found[crc32(f"lang {lang}".encode("utf-8", "replace")) % METADATA_BINS] += 1
    found[-2:] = np.log1p(max(n_chars or 0, 0)) / 10, n_chars is None
    return found


def _views(batch: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    texts, *rest = [c.to_pylist() for c in batch]
    return np.stack([text_view(t) for t in texts]), np.stack([metadata_view(*x) for x in zip(*rest)])


class QualityModel:
    """Two calibrated views; ``share`` is the prior share of good documents."""

    def __init__(self, views: tuple[np.ndarray, np.ndarray], good: np.ndarray, pool: tuple[np.ndarray, np.ndarray]):
        self.share = float(np.clip(good.mean(), 1e-3, 1 - 1e-3)) if len(good) else 0.5
        self.fitted = len(np.unique(good)) == 2
        if not self.fitted:
            return
        apart = np.arange(len(good)) % 4 == 0  # calibration rows
        data = [[v[~apart]] for v in views]
        labels = [[good[~apart].astype(float)] for _ in views]
        left = np.ones(len(pool[0]), bool)
        for _ in range(ROUNDS):
            self.models = [self._fit(np.concatenate(d), np.concatenate(y)) for d, y in zip(data, labels)]
            self.scales = [self._calibrate(m, v[apart], good[apart]) for m, v in zip(self.models, views)]
            for k in (0, 1):
                belief = np.where(left, self.belief(k, pool[k]), 0.5)
                for sure, label in ((belief, 1.0), (1 - belief, 0.0)):
                    picked = np.argsort(-sure, kind="stable")[:HANDED_ON]
                    picked = picked[sure[picked] >= CONFIDENT]
                    data[1 - k].append(pool[1 - k][picked])
                    labels[1 - k].append(np.full(len(picked), label))
                    left[picked] = False

    @staticmethod
    def _fit(x: np.ndarray, good: np.ndarray):
        middle, width = x.mean(0), x.std(0) + 1e-3
        return middle, width, fit_logistic((x - middle) / width, good[:, None], 1e-4, 600)

    @staticmethod
    def _margin(model, x: np.ndarray) -> np.ndarray:
        middle, width, weights = model
        return (np.clip((x - middle) / width, -20, 20) @ weights[:-1] + weights[-1])[:, 0]

    def _calibrate(self, model, x: np.ndarray, good: np.ndarray) -> np.ndarray:
        return fit_logistic(self._margin(model, x)[:, None] / 10, good[:, None].astype(float), 1e-4, 600)

    def belief(self, view: int, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of good quality by one view."""
        slope, offset = self.scales[view][:, 0]
        return sigmoid(self._margin(self.models[view], x) / 10 * slope + offset)

    def scores(self, views: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Belief of the text view, of the metadata view, and of both together."""
        if not self.fitted:
            same = np.full(len(views[0]), self.share)
            return same, same, same
        a, b = (np.clip(self.belief(k, v), 1e-9, 1 - 1e-9) for k, v in enumerate(views))
        logit = lambda p: np.log(p / (1 - p))
        return a, b, sigmoid(logit(a) + logit(b) - logit(self.share))


INPUTS = ("text", "source", "lang", "n_chars")


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on about LABELLED_ROWS documents with a quality label and POOL_ROWS without one,
    both chosen by a hash of the id. With labels of one kind only, every document gets
    the share of good ones as its score."""
    docs = docs.select("doc_id", *INPUTS)
    labels = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    n_labels, n_docs = labels.count(), docs.count()
    order = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1 << 30)) / (1 << 30)

    def view(batches):
        for batch in batches:
            if len(batch):
                found = np.concatenate(_views(batch.columns[1:]), 1)
                yield pa.record_batch({"quality": batch.column(0), "views": pa.array([x.tobytes() for x in found], pa.binary())})

    def sample(rows: DataFrame, most: int):
        rows = rows.select(F.col("quality").cast("int"), "text", "source", "lang", F.col("n_chars").cast("long"))
        found = rows.mapInArrow(view, "quality int, views binary").limit(2 * most).toArrow()
        width = len(text_view(None))
        views = np.frombuffer(b"".join(found["views"].to_pylist())).reshape(len(found), width + METADATA_BINS + 2)
        at = np.lexsort(views.T[::-1]) if len(views) else np.zeros(0, int)  # the same model however the sample arrives
        return (views[at, :width], views[at, width:]), found["quality"].to_numpy(zero_copy_only=False)[at]

    chosen = labels.where(order < LABELLED_ROWS / max(n_labels, 1))
    views, good = sample(docs.join(chosen, "doc_id"), LABELLED_ROWS)
    rest = docs.where(order < POOL_ROWS / max(n_docs, 1)).join(labels, "doc_id", "left_anti")
    pool, _ = sample(rest.withColumn("quality", F.lit(0)), POOL_ROWS)
    return QualityModel(views, good > 0, pool)


def quality(model: QualityModel) -> Column:
    """Struct of text_score, metadata_score, score and keep for rows of documents."""

    @F.arrow_udf("text_score double, metadata_score double, score double, keep boolean")
    def score(text: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> pa.Array:
        if not len(text):
            parts = [np.zeros(0)] * 3
        else:
            parts = [np.concatenate(x) for x in zip(*(
                model.scores(_views([c[at:at + 1000] for c in (text, source, lang, n_chars)])) for at in range(0, len(text), 1000)))]
        return pa.StructArray.from_arrays([*map(pa.array, parts), pa.array(parts[2] >= KEEP_FROM)],
                                          ["text_score", "metadata_score", "score", "keep"])

    return score("text", "source", "lang", F.col("n_chars").cast("long"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep.

    Null texts are scored as empty ones and null metadata as a value of its own; repeated rows get equal scores.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.select("doc_id", quality(model).alias("found")).select("doc_id", "found.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, columns unchanged. Null texts are judged as
    empty ones; repeated rows stay or go together."""
    model = fit_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality(model)["keep"])
