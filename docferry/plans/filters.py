"""Bounded-size filters that prune rows before they are read or shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from docferry.functions.columns import column, unique_column_name
from docferry.plans.sizes import estimated_bytes, fits_broadcast

FILTER_WORDS = 1 << 20
MAX_GROWTH = 4
"""Maximum filter size as a multiple of `FILTER_WORDS` 64-bit words; zero words aren't broadcast."""

_BITS_PER_KEY = 3
_LONGEST_PUSHED_LIST = 10

# The false positive rate is under 1% at the first load factor and about 15% at the second.
_KEYS_PER_WORD = 4
_KEYS_PER_FULL_WORD = 16


def isin_sorted(value: Column, allowed_values: Sequence) -> Column:
    """Build an `isin` predicate on the files' sort column that reads one page per value.

    Parquet pushdown reduces a list of more than ten values to its min and max, so the predicate is
    repeated as a disjunction of shorter lists.
    """

    def isin_chunked(values: Sequence) -> Column:
        if len(values) <= _LONGEST_PUSHED_LIST:
            return value.isin(list(values))
        middle = len(values) // 2
        return isin_chunked(values[:middle]) | isin_chunked(values[middle:])

    predicate = value.isin(list(allowed_values))
    return (
        predicate
        if len(allowed_values) <= _LONGEST_PUSHED_LIST
        else predicate & isin_chunked(allowed_values)
    )


def bloom_prefilter(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `keys`, plus false positives, without shuffling `rows`.

    Broadcasts a Bloom filter sized by the number of keys. If they would saturate the largest
    filter, none is built and all rows are returned. Callers must follow up with an exact join.
    """
    n_words = _bloom_filter_num_words(keys)
    return (
        _apply_bloom_filter(rows, keys, on, "left_semi", n_words) if n_words else rows
    )


def bloom_semi_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi join with materialized `keys`, shuffling only the rows that might match."""
    candidates_df = rows if fits_broadcast(keys) else bloom_prefilter(rows, keys, on)
    return candidates_df.join(keys, list(on), "left_semi").select(
        *map(column, rows.columns)
    )


def excluding(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti join with materialized `keys`, shuffling only the rows that might match."""
    if fits_broadcast(keys) or not (n_words := _bloom_filter_num_words(keys)):
        return rows.join(keys, list(on), "left_anti").select(*map(column, rows.columns))
    false_positives_df = _apply_bloom_filter(rows, keys, on, "left_semi", n_words).join(
        keys, list(on), "left_anti"
    )
    return _apply_bloom_filter(rows, keys, on, "left_anti", n_words).unionByName(
        false_positives_df
    )


def _bloom_filter_num_words(keys: DataFrame) -> int | None:
    """Return the filter size in words, or None if it would saturate. Small inputs skip counting."""
    if estimated_bytes(keys) <= _KEYS_PER_FULL_WORD * FILTER_WORDS:
        return FILTER_WORDS
    n_keys = keys.count()
    n_words = min(
        max(n_keys // _KEYS_PER_WORD, FILTER_WORDS), MAX_GROWTH * FILTER_WORDS
    )
    return n_words if n_keys <= _KEYS_PER_FULL_WORD * n_words else None


def _apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str, n_words: int
) -> DataFrame:
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(column(name).cast(dtypes[name]) for name in on))
    word_index = pmod(key_hash, lit(n_words))
    mask = lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )

    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    bloom_df = keys.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    might_contain = (col(word_col) == word_index) & (
        col(bits_col).bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_df), might_contain, how)
