"""Fixed-width bit signatures of document tags, for page skipping with Parquet statistics.

Spark cannot push down an array membership test, but it can push down a boolean predicate. Each
write therefore assigns a dedicated bit to each of its largest collections and hashes all others
into the remaining shared bits. Files are sorted by each document's rarest tags, so a small
collection is clustered in a few pages and its bits are false throughout the rest. High-cardinality
tags saturate the shared bits, but do not affect collections with a dedicated bit.
"""

import json
import math
import zlib
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_position,
    bool_or,
    call_function,
    col,
    count,
    crc32,
    desc,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    shiftright,
    sort_array,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from docferry.functions.columns import as_list
from docferry.functions.tags import distinct_tags
from docferry.operators.collections import Selection

SIGNATURE = "tag_signature"

DEDICATED_BITS = 48
SHARED_BITS = 16
MAX_RANKED_TAGS = 1_024
PAGE_ROWS_RANGE = range(16, 1_025)
"""A page is the smallest unit that Parquet can skip, so smaller writes use smaller pages."""

# Bit offsets into a tag's CRC-32, used to derive the indexes of its shared bits.
_HASH_SHIFTS = (0, 12)
_MATCH_ALL_ROWS = -1


class TagCensus(NamedTuple):
    codes: list[int]
    """CRC-32 hashes of a write's most frequent repeated tags, in descending order of frequency."""

    n_docs: int

    largest_task: int
    is_mixed: bool
    """The maximum document count per task, and whether tags vary within any task."""

    @classmethod
    def of(cls, docs: DataFrame) -> "TagCensus":
        """Compute tag statistics in a single pass that reads only the tags."""
        # Also count documents per task, using negative codes that cannot collide with a tag hash.
        codes = array_append(
            array_distinct(_tag_hashes()), _MATCH_ALL_ROWS - spark_partition_id()
        )
        counts = (
            docs.select(codes.alias("codes"), xxhash64("collections").alias("tags"))
            .select(explode("codes").alias("code"), "tags")
            .groupBy("code")
            .agg(
                count("*").alias("count"),
                (F.min("tags") != F.max("tags")).alias("is_mixed"),
            )
        )
        totals = (
            counts.filter((col("count") > 1) | (col("code") < 0))
            .groupBy(greatest("code", lit(_MATCH_ALL_ROWS)).alias("code"))
            .agg(F.sum("count").alias("n_docs"), F.max("count"), bool_or("is_mixed"))
        )
        ranked = totals.orderBy(desc("n_docs"), "code").take(MAX_RANKED_TAGS + 1)
        stats_by_code = {code: stats for code, *stats in ranked}
        n_docs, largest_task, is_mixed = stats_by_code.pop(
            _MATCH_ALL_ROWS, (0, 0, False)
        )
        return cls(list(stats_by_code), n_docs, largest_task, is_mixed)

    @property
    def owners(self) -> tuple[int, ...]:
        """The tag hashes with a dedicated bit. Readers need these to interpret the signature."""
        return tuple(self.codes[:DEDICATED_BITS])

    @property
    def page_rows(self) -> int:
        return min(
            max(math.isqrt(self.n_docs) // 2, PAGE_ROWS_RANGE[0]), PAGE_ROWS_RANGE[-1]
        )

    def rarest_first(self) -> Column:
        """Return a sort key: the frequency ranks of a document's tags, in descending order."""
        return sort_array(
            transform(_tag_hashes(), lambda tag_hash: _tag_rank(self.codes, tag_hash)),
            asc=False,
        )

    def packed(self) -> Column:
        """Return a document's signature packed into a single bigint."""

        def set_tag_bits(bits: Column, tag_hash: Column) -> Column:
            mask_a, mask_b = (
                _bit_mask(DEDICATED_BITS + shiftright(tag_hash, shift) % SHARED_BITS)
                for shift in _HASH_SHIFTS
            )
            rank = _tag_rank(self.owners, tag_hash)
            return bits.bitwiseOR(
                when(rank > 0, _bit_mask(rank - 1)).otherwise(mask_a.bitwiseOR(mask_b))
            )

        return aggregate(_tag_hashes(), lit(0).cast("bigint"), set_tag_bits)


def unpack_signature(name: str) -> Column:
    """Unpack a signature into one boolean field per bit, so each gets its own column statistics."""
    bits = (
        f"getbit({name}, {bit}) = 1 AS bit_{bit}"
        for bit in range(DEDICATED_BITS + SHARED_BITS)
    )
    return expr(f"struct({', '.join(bits)})")


def signature_fields_for_tag(tag: str, dedicated_hashes: Sequence[int]) -> list[str]:
    """Return the signature fields that are true for every document with this tag."""
    tag_hash = zlib.crc32(tag.encode())
    shared_bits = {
        DEDICATED_BITS + (tag_hash >> shift) % SHARED_BITS for shift in _HASH_SHIFTS
    }
    return [
        f"bit_{bit}"
        for bit in (
            [dedicated_hashes.index(tag_hash)]
            if tag_hash in dedicated_hashes
            else sorted(shared_bits)
        )
    ]


def build_signature_predicates(
    selection: Selection, dedicated_hashes: Sequence[int]
) -> tuple[StructType, list[Column]]:
    """Return the signature fields to read, and predicates that every selected document satisfies.

    Any number of alternative tags yields at most one check per dedicated bit or pair of shared
    bits. Exclusions yield none: tag hashes can collide, so a set bit may be a false positive.
    """
    tag_groups = filter(
        None, [*([tag] for tag in as_list(selection.all_of)), selection.any_of]
    )
    field_names, predicates = set(), []
    for tag_group in tag_groups:
        patterns = sorted(
            {
                tuple(signature_fields_for_tag(tag, dedicated_hashes))
                for tag in as_list(tag_group)
            }
        )
        field_names.update(*patterns)
        conditions = (
            reduce(and_, (col(SIGNATURE)[bit] for bit in bits)) for bits in patterns
        )
        predicates.append(reduce(or_, conditions))
    return (
        StructType([StructField(name, BooleanType()) for name in sorted(field_names)]),
        predicates,
    )


def _tag_hashes() -> Column:
    return transform(distinct_tags(), lambda tag: crc32(tag))


def _tag_rank(ranked_hashes: Sequence[int], tag_hash: Column) -> Column:
    return array_position(
        from_json(lit(json.dumps(ranked_hashes)), "array<bigint>"), tag_hash
    )


def _bit_mask(bit_index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
