"""Join helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from liftlab.session import materialize

BROADCAST_BYTES = 32 << 20

# Estimated per-row and per-column overhead of a broadcast row, excluding string data.
_ROW_BYTES, _COLUMN_BYTES = 48, 16
# Bloom filter size in 64-bit words. The filter stays selective up to about ten million keys.
_FILTER_WORDS = 1 << 21


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table with potentially skewed keys to a dimension of any size.

    Spark broadcasts the dimension if it is under the session's threshold. Otherwise it splits
    the skewed partitions of ``facts``, but only if both sides are shuffled for the join itself.
    A dimension already grouped by the join key would skip that shuffle, so it is rebalanced.
    """
    return facts.join(dimension.hint("rebalance"), list(on), how)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is at most ``max_bytes``.

    Expects an already computed DataFrame with only scalar columns.
    """
    string_sizes = [
        f"coalesce(octet_length(`{field.name}`), 0)"
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]
    row_size = " + ".join(
        [f"{_ROW_BYTES + _COLUMN_BYTES * len(df.columns)}L", *string_sizes]
    )
    size_bytes = df.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]
    return F.broadcast(df) if size_bytes <= max_bytes else df


def key_hash_sql(key_columns: Sequence[str]) -> str:
    """Return SQL for a 64-bit hash of the key columns. Equal keys hash equally, including nulls."""
    return f"xxhash64({', '.join(f'`{name}`' for name in key_columns)})"


def _bloom_word_and_mask(hash_sql: str) -> tuple[str, str]:
    mask = (
        f"(shiftleft(1L, int({hash_sql} >> 40)) | shiftleft(1L, int({hash_sql} >> 50)))"
    )
    return f"({hash_sql} & {_FILTER_WORDS - 1})", mask


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over keys that splits a DataFrame into hits and misses without shuffling it.

    Each key sets two bits in one of the ``words``, whose count is bounded regardless of key
    cardinality. Rows with equal values in the ``on`` columns always get the same result.
    """

    words: DataFrame
    on: Sequence[str]

    @classmethod
    def of(
        cls, keys: DataFrame, on: Sequence[str], having: str | None = None
    ) -> KeyBloomFilter:
        """Build a filter from ``keys``, optionally restricted by the aggregate condition ``having``.

        Only key hashes are shuffled. Hashes can collide, so ``having`` must be monotonic: it must
        remain true when rows are added, as ``count(*) > 1`` does.
        """
        hashes = keys.withColumn("_digest", F.expr(key_hash_sql(on)))
        if having:
            hashes = (
                hashes.groupBy("_digest")
                .agg(F.expr(having).alias("_met"))
                .filter("_met")
            )
        word, mask = _bloom_word_and_mask("_digest")
        words = hashes.groupBy(F.expr(f"{word} AS _word")).agg(
            F.expr(f"bit_or({mask}) AS _bits")
        )
        return cls(words, on)

    def materialized(self) -> KeyBloomFilter:
        """Return a materialized copy of the filter for reuse across jobs."""
        return KeyBloomFilter(materialize(self.words), self.on)

    def hits(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus a few false positives."""
        return self._side(df, "left_semi")

    def misses(self, df: DataFrame) -> DataFrame:
        """Return the exact complement of ``hits``."""
        return self._side(df, "left_anti")

    def _side(self, df: DataFrame, how: str) -> DataFrame:
        word, mask = _bloom_word_and_mask(key_hash_sql(self.on))
        might_contain = F.expr(f"_word = {word} AND _bits | {mask} = _bits")
        return df.join(F.broadcast(self.words), might_contain, how)


def bloom_prefilter(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in ``keys``, plus a few false positives, without shuffling ``df``.

    A subsequent exact join only needs to shuffle the remaining rows.
    """
    return KeyBloomFilter.of(keys, on).hits(df)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, but treat null keys as equal."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {name: F.coalesce(name, alias) for name, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())
