"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reordered randomly for every epoch. A document's virtual finish
time is its source's cumulative word count, including the document, divided by the source's target.
Ordering by finish time keeps every prefix of the mix close to the target proportions.

Only ids and sizes are shuffled. Running totals are computed over balanced slices of the sort order,
so neither a dominant source nor millions of sources end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.llm.frames import (
    join_results,
    checkpoint_and_cleanup,
    unused_column_name,
    sanitize_text,
)
from liftlab.llm.words import WORD_PATTERN
from liftlab.operators.joins import broadcast_if_small
from liftlab.operators.running import SlicedWindow, WindowFrame, WindowAggregate

WEIGHT_CYCLE = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

_ROW_KEY_COLUMNS = ("doc_id", "source", "digest")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float] = WEIGHT_CYCLE,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's positions in a mix of ``budget_share`` times the total word count.

    ``weights`` is a DataFrame of ``source`` and ``weight``, or a sequence assigned round-robin to
    the sources in code point order, nulls last. Each target is capped at ``max_epochs`` times its
    source's size, and the excess is redistributed to the other sources by weight.

    Returns ``doc_id``, ``source``, the text ``digest``, ``size`` in words, ``source_size``,
    ``target``, the number of words ``taken`` and the 1-based ``positions`` in the mix. Documents
    are never truncated, so a source misses its target by less than one of its documents.

    Null sources and ids are treated as regular values. Null and empty texts have size 0 and are
    never sampled, nor are sources without a positive weight. Duplicate rows count as one document.
    Ties in finish time are broken by source for determinism. Empty input returns an empty plan.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("The budget cannot be negative, and one epoch is the least.")
    word_count = F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("digest"), word_count.alias("size")
    )
    unique_docs = checkpoint_and_cleanup(doc_sizes.distinct())
    sources = unique_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = checkpoint_and_cleanup(
        _allocate_budget(
            _with_source_weights(sources, weights), budget_share, max_epochs
        )
    )
    docs_with_targets = join_results(
        unique_docs, broadcast_if_small(targets), {"source": F.col("source")}
    )
    draws_by_doc = _schedule_draws(docs_with_targets, max_epochs, seed).groupBy(
        *_ROW_KEY_COLUMNS
    )
    doc_positions = draws_by_doc.agg(
        F.sort_array(F.collect_list("position")).alias("positions")
    )
    positions = F.coalesce("positions", F.array().cast("array<long>"))
    return join_results(
        docs_with_targets,
        doc_positions,
        {name: F.col(name) for name in _ROW_KEY_COLUMNS},
    ).select(
        *_ROW_KEY_COLUMNS,
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size(positions)).alias("taken"),
        positions.alias("positions"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``position`` assigned by ``plan_mix``."""
    # Struct equality is null-safe, so deduplication and the join can share a single shuffle.
    join_key = unused_column_name(docs)
    keyed_docs = docs.withColumn(
        join_key, F.struct("doc_id", "source", F.xxhash64("text").alias("digest"))
    )
    draws = plan.select(
        F.struct(*_ROW_KEY_COLUMNS).alias(join_key),
        F.explode("positions").alias("position"),
    )
    return (
        keyed_docs.drop("position")
        .dropDuplicates([join_key])
        .join(draws, join_key)
        .drop(join_key)
    )


def _with_source_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weighted_df = join_results(sources, source_weights, {"source": F.col("source")})
    else:
        with_null_flag = sources.withColumn("unnamed", F.col("source").isNull())
        window = SlicedWindow.of(with_null_flag, [], ["unnamed", "source"])
        weight_cycle = F.array(*(F.lit(float(weight)) for weight in weights))
        weighted_df = window.with_totals(
            place=WindowAggregate("sum", "1")
        ).rows.withColumn(
            "weight", weight_cycle[((F.col("place") - 1) % len(weights)).cast("int")]
        )
    return weighted_df.selectExpr(
        "source", "source_size", "greatest(nanvl(weight, 0D), 0D) AS weight"
    )


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` and the total ``budget`` by water-filling.

    Sources reach their cap in order of cap per unit of weight. Assuming that only the sources
    before a given one are capped yields a level, in words per unit of weight, for the rest. The
    maximum of these levels is the fixed point of iteratively redistributing the excess.
    """
    sources_with_caps = sources.selectExpr(
        "*", f"if(weight > 0, source_size * {max_epochs}, 0) AS ceiling"
    ).selectExpr("*", "try_divide(ceiling, weight) AS full_at")
    window = SlicedWindow.of(sources_with_caps, [], ["full_at", "source"]).with_totals(
        words=WindowAggregate("sum", "source_size", WindowFrame.WHOLE_GROUP),
        filled=WindowAggregate("sum", "ceiling"),
        open_weight=WindowAggregate("sum", "weight", WindowFrame.FROM_HERE),
    )
    budget_expr = f"words * {float(budget_share)}D"
    level_expr = f"try_divide({budget_expr} - (filled - ceiling), open_weight)"
    return window.with_totals(
        level=WindowAggregate("max", level_expr, WindowFrame.WHOLE_GROUP)
    ).rows.selectExpr(
        "source",
        "source_size",
        "least(ceiling, level * weight) AS target",
        f"{budget_expr} AS budget",
    )


def _schedule_draws(
    docs_with_targets: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Return the draws that fit in the budget, with a ``position`` in virtual finish time order."""
    doc_epochs = (
        docs_with_targets.filter("size > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .filter("epoch * source_size < target")
        .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "doc_id", "digest"))
    )
    source_window = SlicedWindow.of(
        doc_epochs, ["source"], ["epoch", "lot", "doc_id", "digest"]
    )
    finish_times = (
        source_window.with_totals(served=WindowAggregate("sum", "size"))
        .rows.filter("served - size < target")
        .selectExpr(
            *_ROW_KEY_COLUMNS, "size", "budget", "served", "served / target AS finish"
        )
    )
    global_window = SlicedWindow.of(finish_times, [], ["finish", "source", "served"])
    running_totals = global_window.with_totals(
        spent=WindowAggregate("sum", "size"), position=WindowAggregate("sum", "1")
    )
    return running_totals.rows.filter("spent <= budget")
