"""Turn raw documents into packed token ids for language-model training.

Each stage takes the rows that the one before it kept. Its result is written as Parquet
and read again, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.mixing import mix_documents
from vitrine.llm.packed_ids import write_training_ids
from vitrine.llm.phrases import drop_contaminated
from vitrine.llm.quality import keep_good_documents
from vitrine.llm.simhash import drop_near_duplicates
from vitrine.llm.storage import written

STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_documents),
    ("token-ID / binary output", write_training_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns what the last one reports per document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
