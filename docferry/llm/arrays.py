"""Helpers for vectorized processing of whole texts in Spark tasks, a few megabytes at a time."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from docferry.functions.columns import ColumnOrName, column, unique_column_name
from docferry.llm.rows import text_or_empty
from docferry.plans.once import with_column_no_inline

BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of a batch of texts."""

    distinct: pa.Array
    codes: np.ndarray
    """The index into `distinct` of each word, in text order."""

    bounds: np.ndarray
    """Offsets into `codes`: text i spans `codes[bounds[i]:bounds[i + 1]]`."""


def map_texts(
    text: ColumnOrName, func: Callable, result_type: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Return a column computed by applying `func` to Arrow arrays of whole, non-null texts.

    Memory use scales with `slice_bytes` or the longest text, whichever is larger. Invalid UTF-8
    bytes are replaced with U+FFFD.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_bytes))
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size()
    return arrow_udf(apply, result_type)(_to_valid_utf8(text))


def summarize_texts(text: ColumnOrName, func: Callable, result_type: str) -> Column:
    """Like `map_texts`, but for small results. Multiple such columns share one Python worker."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for texts in iter_slices(batch)] or [func(batch)]
        )

    limit_arrow_batch_size()
    return arrow_udf(apply, result_type)(_to_valid_utf8(text))


def limit_arrow_batch_size() -> None:
    """Lower the session's Arrow batch size limit to `BATCH_BYTES`, unless it is already set.

    Spark's default suits short rows. With whole texts, each task would hold several off-heap
    copies of a batch, at tens of megabytes each.
    """
    conf = SparkSession.active().conf
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key, None) is None:
        conf.set(key, BATCH_BYTES)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it only once."""
    temp_name = unique_column_name(df, "result")
    df = with_column_no_inline(df, temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of `texts`, each holding about `slice_bytes` bytes."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = np.searchsorted(offsets, offsets[start] + slice_bytes, "right") - 1
        stop = min(max(stop, start + 1), start + SLICE_ROWS)
        yield texts[start:stop]
        start = stop


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated UTF-8 bytes, and the text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert `to_utf8_buffer`. The offsets must fall on character boundaries."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(
        np.ascontiguousarray(data)
    )
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def split_segments(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> EncodedWords:
    """Split texts into segments starting at each text's first byte and where `is_start` is set."""
    is_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_start)
    encoded = from_utf8_buffer(data, np.append(starts, len(data))).dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words on ASCII whitespace (U+0009 to U+000D, and the space)."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.dictionary_encode()
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_strings(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Intended for large arrays of short strings."""
    data, offsets = to_utf8_buffer(texts)
    positions = np.arange(1, len(data) + 1) - offsets[owners(offsets)]
    prefix_sums = np.cumsum(mix64((positions << 8 | data).view(np.uint64)))
    return np.diff(np.append(np.uint64(0), prefix_sums)[offsets])


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Return seeded pseudo-random 64-bit integers that are reproducible across NumPy versions."""
    initial_state = mix64(np.array([seed], np.int64).view(np.uint64))
    return mix64(
        initial_state + np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every ASCII-lowercased `width`-word shingle, and per-text offsets.

    A text with fewer than `width` words yields a single shingle; a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Pad each text with zeros so that shingles do not cross text boundaries.
    n_words = np.diff(words.bounds)
    padding = width - 1
    size = len(words.codes) + len(texts) * padding
    padded = np.zeros(size + padding, np.uint64)
    padded[np.arange(len(words.codes)) + owners(words.bounds) * padding] = word_hashes[
        words.codes
    ]
    rolling_hashes = padded[:size].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + size]

    n_shingles = np.where(n_words > padding, n_words - padding, n_words > 0)
    offsets = lengths_to_offsets(n_shingles)
    n_skipped = words.bounds[:-1] + np.arange(len(texts)) * padding - offsets[:-1]
    return (
        mix64(
            rolling_hashes[np.arange(offsets[-1]) + np.repeat(n_skipped, n_shingles)]
        ),
        offsets,
    )


def _to_valid_utf8(text: ColumnOrName) -> Column:
    return make_valid_utf8(text_or_empty(column(text)))
