"""Named queries over a folder of corpus tables, each running one operator with standard settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.llm.chat import (
    format_conversations,
    compute_conversation_digests,
    text_to_parts,
)
from liftlab.llm.decontamination import flag_contaminated
from liftlab.llm.language_id import LanguageModel
from liftlab.llm.licenses import CORE_NOTICES, find_notices
from liftlab.llm.mixing import plan_mix
from liftlab.llm.quality_classifier import QualityModel
from liftlab.llm.quality_rules import COUNT_COLUMNS, evaluate_document_quality
from liftlab.llm.secret_scan import SECRET_PATTERNS, CRF_KIND, SecretScanner
from liftlab.llm.simhash import near_duplicate_groups
from liftlab.llm.substring_dedup import remove_repeated_passages

QUALITY_THRESHOLD = 0.5
TOKENIZER_NAME = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _join_distinct(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def _is_held_out(fold: int, n_folds: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of duplicate words removed and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(table(spark, folder, "documents"))
    irregular_whitespace = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized_text = F.trim(F.regexp_replace("kept_text", irregular_whitespace, " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        F.size("removed").cast("long").alias("n_intervals"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence labels, from exact core phrase matches and from all notices."""
    core_phrases = [notice.phrase for notice in CORE_NOTICES]
    exact_matches = F.filter(
        "notices", lambda match: (match.edits == 0) & match.phrase.isin(core_phrases)
    )
    scanned_df = find_notices(table(spark, folder, "documents")).withColumn(
        "base", exact_matches
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        _join_distinct(F.col("base.label")).alias("base_labels"),
        _join_distinct(F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and its closest matching benchmark item."""
    docs = table(spark, folder, "documents")
    benchmark_items = table(spark, folder, "benchmark")
    flagged_df = flag_contaminated(docs, benchmark_items)
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "similarity", "item_id"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's pattern matches, plus all secret spans."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    def count_matches(kind: str) -> Column:
        matches = F.filter("secrets", lambda span: span.kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    docs = table(spark, folder, "documents")
    scanned_df = SecretScanner.fit(docs).scan(docs, whole_matches=True)
    pattern_matches = F.filter("secrets", lambda span: span.kind != CRF_KIND)
    return scanned_df.select(
        "doc_id",
        *(count_matches(pattern.kind) for pattern in SECRET_PATTERNS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the sources."""
    plan = plan_mix(table(spark, folder, "documents"))
    first_position = F.array_min("positions").alias("first_position")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", first_position
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _is_held_out(2, 4)
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and outlier status within its language and source."""
    quality_df = evaluate_document_quality(table(spark, folder, "documents"))
    return quality_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def chat_digests(
    conversations: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Format conversations with plain ``text`` turns and return digests of the output.

    Tokens are counted with the model in ``tokenizer_folder``, which defaults to the
    ``TOKENIZER_DIR`` environment variable. If neither is set, words are counted instead.
    """
    folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    model_path = os.path.join(folder, TOKENIZER_NAME) if folder else None
    turns = conversations.withColumn("parts", text_to_parts())
    return compute_conversation_digests(
        format_conversations(turns, tokenizer_file=model_path)
    )


def chat_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each formatted conversation's turns and of the text under its loss mask."""
    return chat_digests(table(spark, folder, "conversations"))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, holding out a third of the labels for evaluation."""
    return QualityModel.fit(docs, labels.filter(~_is_held_out(1, 3)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality probability and its predicted label at a threshold of 0.5."""
    docs = table(spark, folder, "documents")
    scored_df = train_quality_model(docs, table(spark, folder, "labels")).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", _is_held_out(1, 3), "score", predicted)
