"""Bloom filtering to identify most of a join's unmatched rows without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from basketlens.frames import unique_column_name
from basketlens.sources.storage import materialize

MEMBERS_PER_WORD = 4

# The filter is broadcast, so it is capped at 8 MB. Overfilling it only adds false positives.
MAX_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, members: DataFrame, key: str, member_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose string ``key`` may be in ``members`` and definite non-matches.

    Each member sets one bit of a Bloom filter, so there are no false negatives.
    """
    num_words = min(member_count // MEMBERS_PER_WORD + 1, MAX_WORDS)
    word_idx = pmod(shiftright(xxhash64(key), 6), lit(num_words))
    bit_mask = expr(f"shiftleft(1L, int(xxhash64(`{key}`) & 63))")
    word_col = unique_column_name(df, "word_no")
    bits_col = unique_column_name(df, "bits")
    bitmap = members.groupBy(word_idx.alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    bitmap = broadcast(materialize(bitmap, "member-filter"))
    probed = df.withColumn(word_col, word_idx).join(bitmap, word_col, "left")
    is_set = coalesce(bits_col, lit(0)).bitwiseAND(bit_mask) != 0
    return probed.filter(is_set).select(*df.columns), probed.filter(~is_set).select(
        *df.columns
    )
