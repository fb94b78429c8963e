"""Deduplication for tables in which most rows are already unique."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Maximum size of the Bloom filter in 64-bit words, regardless of table size.
_BITMAP_WORDS = 2**19
_BITS_PER_ROW = 3
# Truncate fingerprints to roughly the bits the filter uses, which makes them cheaper to shuffle.
_SPARE_BITS = 24


def distinct_rows(rows: DataFrame, *, words: int = _BITMAP_WORDS) -> DataFrame:
    """Return `rows.distinct()`, shuffling only possible duplicates. The input is read three times, so materialize it.

    Fingerprints that occur more than once go into a Bloom filter of `words` 64-bit words. Rows that miss the filter are
    unique and pass through. The rest are compared in full, so a false positive costs extra work but never drops a row.
    """
    # Adding zero normalizes -0.0 to 0.0, as grouping does.
    normalized = {
        name: col(name) + 0
        for name, dtype in rows.dtypes
        if dtype in ("float", "double")
    }
    hashed = rows.withColumns(normalized).withColumn(
        "_print", shiftrightunsigned(xxhash64("*"), _SPARE_BITS)
    )
    word_index = shiftright("_print", 6 * _BITS_PER_ROW) % words
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_print, {6 * bit}) & 63))"
        for bit in range(_BITS_PER_ROW)
    )
    mask = expr(" | ".join(bit_exprs))

    duplicate_hashes = hashed.groupBy("_print").count().filter("count > 1")
    bloom_filter = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_marks")
    )
    probed = hashed.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    is_hit = coalesce("_marks", lit(0)).bitwiseAND(mask) == mask
    unique, candidates = (
        probed.filter(condition).drop("_print", "_word", "_marks")
        for condition in (~is_hit, is_hit)
    )
    return unique.union(candidates.distinct())
