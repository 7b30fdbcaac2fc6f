"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

The corpus directory holds ``documents``, quality ``labels`` and the ``benchmark`` as Parquet tables.
Each stage's output is checkpointed to shared storage and read back, so losing an executor only
requires recomputing work from the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.llm.decontamination import drop_contaminated
from liftlab.llm.mixing import apply_mix, plan_mix
from liftlab.llm.queries import QUALITY_THRESHOLD, train_quality_model, table
from liftlab.llm.secret_scan import SecretScanner
from liftlab.llm.simhash import drop_near_duplicates
from liftlab.session import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return train_quality_model(docs, table(spark, sf_dir, "labels")).keep(
        docs, QUALITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest document ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item, verbatim or edited."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from the text and recompute ``n_chars``. No document is dropped."""
    redacted_df = SecretScanner.fit(docs).redact(docs)
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the sources to their target weights: one row per sample, with its ``position``."""
    return apply_mix(docs, plan_mix(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage's operator defines how it handles irregular rows."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(path := new_scratch_path(spark, name))
        docs = spark.read.parquet(path)
    return docs
