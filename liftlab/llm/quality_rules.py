"""Filter out documents with outlying text statistics, using only DataFrame operations.

Fixed thresholds do not generalise across languages and sources. Instead, a robust mean and
covariance are estimated for each (language, source) cohort, and a document is rejected if its
statistics are a multivariate outlier within that cohort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlab.llm.frames import (
    join_results,
    checkpoint_and_cleanup,
    row_key_columns,
    sanitize_text,
)
from liftlab.llm.robust_covariance import MIN_COHORT_SIZE, RobustEstimates
from liftlab.llm.words import WORD_PATTERN

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_DISTANCE = 6.0
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each variance-stabilised feature to its scale: the size of a negligible difference.
_FEATURE_SCALES = {
    "ln((word_chars + 1) / (n_words + 1))": 0.06,
    "sqrt(n_symbols / (word_chars + 1))": 0.03,
    "sqrt(n_capitals / (word_chars + 1))": 0.04,
    "sqrt(n_non_letters / (word_chars + 1))": 0.06,
    "asin(n_dup_lines / (n_lines + 1))": 0.1,
    "asin(n_repeat_words / (n_words + 1))": 0.1,
}


def evaluate_document_quality(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    max_distance: float = MAX_DISTANCE,
    min_cohort: int = MIN_COHORT_SIZE,
) -> DataFrame:
    """Evaluate each document against the base rules and its cohort's distribution.

    Returns ``doc_id``, the text ``digest``, ``COUNT_COLUMNS``, ``base_failed``, ``distance`` and
    ``kept`` for each input row.

    A text fails the base rules if it is too short or too repetitive. The rest are used for fitting,
    and are kept if their Mahalanobis distance from their cohort is at most ``max_distance``. A
    cohort with fewer than ``min_cohort`` texts falls back to a broader one by dropping the last
    column of ``by``. If the whole corpus is too small, the distance is null and only the base rules
    apply.

    Null languages and sources are treated as regular values. A null text counts as empty and fails.
    Ids may be null. Duplicate rows are each counted and get the same result. Texts are never
    truncated, and empty input returns an empty result.
    """
    cohort_keys = F.array(
        *(_cohort_key(by[:depth]) for depth in reversed(range(len(by) + 1)))
    )
    texts_df = docs.select(
        "doc_id",
        F.xxhash64("text").alias("digest"),
        cohort_keys.alias("cohorts"),
        sanitize_text().alias("text"),
    )
    features_sql = ", ".join(
        f"{expr} / {scale}D" for expr, scale in _FEATURE_SCALES.items()
    )
    # The statistics are far smaller than the texts and are read repeatedly, so rebalance them.
    stats_df = checkpoint_and_cleanup(
        compute_text_statistics(texts_df).hint("rebalance")
    ).selectExpr(
        "*",
        f"array({features_sql}) AS point",
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        " AS base_failed",
    )
    valid_df = stats_df.filter("NOT base_failed")
    cohort_points = valid_df.selectExpr("explode(cohorts) AS cohort", "point", "doc_id")
    estimates = RobustEstimates.fit(
        cohort_points, len(_FEATURE_SCALES), min_cohort=min_cohort
    )
    assigned_df = _with_narrowest_cohort(stats_df, estimates, len(by) + 1)
    return estimates.distances(assigned_df, "left").selectExpr(
        "doc_id",
        "digest",
        *COUNT_COLUMNS,
        "base_failed",
        "sqrt(squared_distance) AS distance",
        f"NOT base_failed AND coalesce(distance <= {float(max_distance)}D, true) AS kept",
    )


def drop_outliers(docs: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_document_quality`` marked as ``kept``."""
    kept_keys = quality_results.filter("kept").select("doc_id", "digest")
    return join_results(docs, kept_keys, row_key_columns(), "semi")


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with word, character, line and repetition counts.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by trigrams that occur more than once. All counts are computed per row.
    """
    passthrough_cols = [name for name in df.columns if name != "text"]
    tokenized_df = df.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\s\p{M}]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(
            "size(array_distinct(flatten(transform(repeats.at, i -> array(i, i + 1, i + 2)))))"
        ),
    }
    count_cols = (expr.cast("long").alias(name) for name, expr in count_exprs.items())
    return _with_repeated_trigrams(tokenized_df).select(*passthrough_cols, *count_cols)


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``, an array of the repeated trigrams in ``words`` and their positions (``at``).

    Sorting strings is slow, so hashes are sorted first, with the position packed into the low 31
    bits. Only trigrams with a duplicate hash are then sorted and compared as strings.
    """
    column_exprs = {
        "keys": """sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
            (word, i) -> shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 31) | i))""",
        "suspects": """array_distinct(flatten(transform(
            filter(slice(sequence(0, size(keys)), 2, greatest(size(keys) - 1, 0)),
                i -> shiftright(keys[i] ^ keys[i - 1], 31) = 0),
            i -> array(int(keys[i - 1] & 2147483647), int(keys[i] & 2147483647)))))""",
        "triples": """sort_array(transform(suspects,
            i -> named_struct('triple', concat_ws(' ', slice(words, i + 1, 3)), 'at', i)))""",
        "repeats": """filter(triples, (this, i) ->
            this.triple IN (get(triples, i - 1).triple, get(triples, i + 1).triple))""",
    }
    for name, expr in column_exprs.items():
        df = df.withColumn(name, F.expr(expr))
    return df


def _cohort_key(columns: Sequence[str]) -> Column:
    """Hash the columns into a cohort key. Null flags are included because xxhash64 skips nulls."""
    parts = (part for name in columns for part in (F.col(name).isNull(), F.col(name)))
    return F.xxhash64(F.lit(len(columns)), *parts)


def _with_narrowest_cohort(
    df: DataFrame, estimates: RobustEstimates, n_levels: int
) -> DataFrame:
    """Add ``cohort``: the first of ``cohorts`` with an estimate, falling back to the broadest."""
    cohort_cols = [f"cohort_{level}" for level in range(n_levels - 1)]
    for level, name in enumerate(cohort_cols):
        fitted_cohorts = estimates.joinable().select(F.col("cohort").alias(name))
        df = df.join(fitted_cohorts, F.col("cohorts")[level] == F.col(name), "left")
    return df.withColumn(
        "cohort", F.coalesce(*cohort_cols, F.col("cohorts")[n_levels - 1])
    )
