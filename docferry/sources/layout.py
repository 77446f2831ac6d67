"""Physical layout of a database's documents, optimized for data skipping.

The layout is stored with the database and applied on every write. Skipping relies entirely on
Spark: partition pruning for key buckets, and Parquet statistics for keys, tags and JSON members.
"""

import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, get, shiftright

from docferry.functions.columns import as_list, column
from docferry.functions.json import split_member_path
from docferry.operators.extraction import Fields, Member
from docferry.plans.filters import isin_sorted
from docferry.sources.signatures import SIGNATURE, TagCensus, unpack_signature

BUCKET = "uri_bucket"
KEY_HASH = "uri_hash"
"""Like the signature, these columns are stored for data skipping and not exposed to readers."""

HISTORY_PERIODS = ("day", "week", "month", "quarter", "year")
MAX_PUSHED_KEYS = 1_000
KEY_PAGE_ROWS = 128

MAX_SORTED_DOCS = 500_000
"""Maximum number of documents, including bodies, that a task sorts by tags without a shuffle."""

SORT_PARTITIONS = 200
"""Up to this many partitions, Spark streams shuffle output to disk without buffering the rows."""

Uris = DataFrame | Iterable[str]

_RESERVED = {"uri", "content", "collections", "host", "shard", "ts", "seq", "deleted"}
_SET_AT_FIRST_WRITE = ("key_buckets", "members", "history")


class WritePlan(NamedTuple):
    rows: DataFrame
    writer_options: dict
    bit_owners: tuple[int, ...] | None = None


@dataclass(frozen=True)
class Layout:
    by_collection: bool = False
    """Sort each file by tags and store a tag signature, so that reads skip other collections."""

    key_buckets: int = 0
    """Number of URI hash buckets. Rows are sorted by hash, so a point lookup reads one page."""

    members: Fields = field(default_factory=dict)
    """JSON members to store as typed columns, so that filters on them need not read the bodies."""

    history: str | None = None
    """Retain every version, partitioned by `day`, `week`, `month`, `quarter` or `year`."""

    partition_by: Sequence[str] = ()
    """Partition columns, applied to every write that includes them."""

    def __post_init__(self):
        members = {
            name: _normalize_member(name, member)
            for name, member in self.members.items()
        }
        object.__setattr__(self, "members", members)
        object.__setattr__(self, "partition_by", tuple(self.partition_by))
        if conflicts := {*_RESERVED, BUCKET, KEY_HASH, SIGNATURE} & set(
            map(str.lower, members)
        ):
            raise ValueError(
                f"A member's column cannot be named {', '.join(sorted(conflicts))}"
            )
        if self.history not in (None, *HISTORY_PERIODS):
            raise ValueError(
                f"History is kept by {', '.join(HISTORY_PERIODS)}, not {self.history}"
            )
        if self.key_buckets < 0:
            raise ValueError(f"There cannot be {self.key_buckets} buckets")

    def extended(self, requested: "Layout", is_first_write: bool) -> "Layout":
        """Return this layout merged with the requested one. Options are never disabled."""
        resolved = {}
        for name in _SET_AT_FIRST_WRITE:
            current = getattr(self, name)
            new = getattr(requested, name)
            if new and new != current and not is_first_write:
                raise ValueError(
                    f"{name} can only be declared when a database is first written"
                )
            resolved[name] = new or current
        return Layout(
            by_collection=self.by_collection or requested.by_collection,
            partition_by=list(
                dict.fromkeys([*self.partition_by, *requested.partition_by])
            ),
            **resolved,
        )

    def declares(self, fields: Fields) -> bool:
        """Return whether all `fields` are stored as columns with matching name, path and type."""
        return all(
            self.members.get(name) == _normalize_member(name, m)
            for name, m in fields.items()
        )

    def folders(self, rows: DataFrame) -> list[str]:
        """Return the partition columns for writing rows that have a `uri` column."""
        partition_cols = [name for name in self.partition_by if name in rows.columns]
        return [BUCKET, *partition_cols] if self.key_buckets else partition_cols

    def near(self, uris: Uris) -> Column:
        """Build a pushdown predicate that keeps all rows for the URIs and prunes most files."""
        if isinstance(uris, DataFrame):
            hashed_df = self._with_hashes(uris.select("uri").dropna())
            hashes = [
                value
                for (value,) in hashed_df.select(KEY_HASH).take(MAX_PUSHED_KEYS + 1)
            ]
            if len(hashes) > MAX_PUSHED_KEYS:
                buckets = hashed_df.select(BUCKET).distinct().collect()
                return col(BUCKET).isin([bucket for (bucket,) in buckets])
        else:
            hashes = [
                zlib.crc32(uri.encode()) for uri in as_list(uris) if uri is not None
            ]
        in_bucket = col(BUCKET).isin(
            sorted({value * self.key_buckets >> 32 for value in hashes})
        )
        if len(hashes) > MAX_PUSHED_KEYS:
            return in_bucket
        return in_bucket & isin_sorted(col(KEY_HASH), sorted(set(hashes)))

    def arrange(
        self, rows: DataFrame, partition_cols: Sequence[str], by_collection: bool
    ) -> WritePlan:
        """Repartition and sort rows for writing, and choose the writer options.

        Bucketing requires a shuffle, in which Spark splits large partitions and coalesces small
        ones. Signatures require a tag count and a sort within each task. A large write skips the
        sort if each task's documents have the same tags, and shuffles only if a task would
        otherwise sort too many rows.
        """
        tag_stats = by_collection and TagCensus.of(rows)
        is_bucketed = BUCKET in partition_cols
        if not tag_stats and not is_bucketed:
            return WritePlan(
                rows,
                _page_size_options(KEY_PAGE_ROWS) if KEY_HASH in rows.columns else {},
            )
        sort_cols = list(map(column, partition_cols))
        sort_by_tags = bool(tag_stats)
        if is_bucketed:
            rows = self._with_hashes(rows).hint("rebalance", BUCKET)
        elif tag_stats.n_docs > MAX_SORTED_DOCS:
            max_sort_rows = _max_sort_rows_per_task(tag_stats, partition_cols)
            sort_by_tags = max_sort_rows > 0
            if max_sort_rows > MAX_SORTED_DOCS:
                rows = rows.hint("rebalance", SORT_PARTITIONS, "uri")
        if sort_by_tags:
            rows = rows.withColumn(SIGNATURE, tag_stats.rarest_first())
            # Spark compares a numeric leading sort key much faster than an array.
            sort_cols += [get(SIGNATURE, 0), col(SIGNATURE)]
        if sort_cols:
            rows = rows.sortWithinPartitions(*sort_cols, *[KEY_HASH] * is_bucketed)
        if not tag_stats:
            return WritePlan(rows, _page_size_options(KEY_PAGE_ROWS))
        packed_df = rows.withColumn(SIGNATURE, tag_stats.packed())
        rows = packed_df.withColumn(SIGNATURE, unpack_signature(SIGNATURE))
        return WritePlan(
            rows, _page_size_options(tag_stats.page_rows), tag_stats.owners
        )

    def in_key_order(self, uris: DataFrame) -> DataFrame:
        """Sort URIs by hash if bucketing is enabled, so `near` can skip data without partitions."""
        return (
            self._with_hashes(uris).sortWithinPartitions(KEY_HASH)
            if self.key_buckets
            else uris
        )

    def _with_hashes(self, rows: DataFrame) -> DataFrame:
        bucket = shiftright(col(KEY_HASH) * self.key_buckets, 32).cast("int")
        return rows.withColumn(KEY_HASH, crc32("uri")).withColumn(BUCKET, bucket)


def _max_sort_rows_per_task(tag_stats: TagCensus, partition_cols: Sequence[str]) -> int:
    """Return the largest task's row count, or 0 if unpartitioned and no task has mixed tags.

    The result only affects the write strategy, never the data written.
    """
    return tag_stats.largest_task if tag_stats.is_mixed or partition_cols else 0


def _page_size_options(n_rows: int) -> dict:
    return {
        "parquet.page.row.count.limit": n_rows,
        "parquet.page.size.row.check.min": n_rows,
    }


def _normalize_member(name: str, member: Member | Sequence | str) -> Member:
    """Convert a member to the canonical form used for storage and comparison."""
    path, data_type = ([name], member) if isinstance(member, str) else member
    type_name = data_type if isinstance(data_type, str) else data_type.simpleString()
    return Member(tuple(split_member_path(path)), type_name)
