"""A directory of Spark tables with atomic multi-table commits.

Overwriting a Spark table truncates it first, so a failed job loses data and readers may see partial
results. Here every write goes to a new directory, called a segment, which becomes part of a table
only once a small commit file references it:

    segments/3f2a.../part-*.parquet
    commits/0000000001.json

Files are never overwritten or deleted. A job can therefore read the table it replaces, and a
DataFrame keeps reading the snapshot it was created from. Documents superseded by a later load stay
in their segment and are filtered out on read.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from docferry.filesystem import Location
from docferry.functions.columns import column
from docferry.operators.collections import CollectionFilter, Selection
from docferry.plans.filters import excluding
from docferry.plans.sizes import count_tables
from docferry.sources.layout import BUCKET, KEY_HASH, Layout, Uris
from docferry.sources.signatures import SIGNATURE, build_signature_predicates

DOCUMENTS = "documents"
REJECTS = "rejects"
CHANGES = "changes"

DELETED = "deleted"
"""Tombstones: each deleted URI's location and last change, which block late, older writes."""

# A database with history enabled has these two tables in addition to the documents table.
BASE = "base"
HISTORY = "history"

# A replica has these two tables instead of the documents table.
SETTLED = "settled"
RECENT = "recent"

# A corrupt or missing file must fail the read, regardless of the session config.
STRICT_READ = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

MAX_SEGMENTS = 64

_OWN_FOLDERS = {"commits", "segments", "models", "stream"}


@dataclass(frozen=True)
class Segment:
    """The output of a single Spark write. `folder` is relative to the database root."""

    folder: str
    schema: str
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    hidden: tuple[str, ...] = ()
    """Directories of delete files, which list the URIs superseded by later loads."""

    load: str | None = None
    """The load that wrote this segment, recorded so that a rerun can replace it."""

    bit_owners: tuple[int, ...] | None = None
    """The bit mapping used to decode the rows' tag signatures, if they have any."""

    rows: int | None = None
    n_hidden: int = 0
    """`rows` is the live row count, if known; `n_hidden` is the superseded row count."""

    @classmethod
    def of(cls, record: Mapping) -> "Segment":
        return cls(
            **{key: tuple(v) if isinstance(v, list) else v for key, v in record.items()}
        )

    @property
    def name(self) -> str:
        """The name of the write's output directory. A routed segment is a partition of it."""
        return self.folder.split("/")[1]


class Database:
    """A snapshot of one database version, plus the pending changes that `commit` will publish.

    `notes` holds small metadata values, such as load progress, that must be committed atomically
    with the tables. The same applies to the `layout`, the known `shards`, the collection `rules`
    and the ledger entry in `last_load`. Only one writer is supported at a time; a job fails on
    commit if another one committed first.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.root = Location(spark, path)
        self.version = self._latest_version() if version is None else version
        record = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self.notes: dict = record.get("notes", {})
        self.layout = Layout(**record.get("layout", {}))
        self.shards = set(map(tuple, record.get("shards", [])))
        self.rules: dict[str, dict] = record.get("rules", {})
        self.last_load: dict | None = record.get("load")
        self._tables = {
            table: list(map(Segment.of, segments))
            for table, segments in record.get("tables", {}).items()
        }

    def exists(self) -> bool:
        """Return whether anything has been written to this path, committed or not."""
        return bool(self.version) or (self.root / "segments").exists()

    def segments(self, table: str) -> list[Segment]:
        """Return the table's segments, or an empty list if the table does not exist."""
        return list(self._tables.get(table, []))

    def extend_layout(self, requested: Layout) -> None:
        self.layout = self.layout.extended(
            requested, is_first_write=not self.segments(DOCUMENTS)
        )

    def take_after(self, source: "Database") -> None:
        """If this database is new, inherit the layout (except history) and shards of `source`."""
        if not self.segments(DOCUMENTS):
            self.extend_layout(replace(source.layout, history=None))
            self.shards |= source.shards

    def read(
        self,
        table: str = DOCUMENTS,
        tags: CollectionFilter = None,
        uris: Uris | None = None,
    ) -> DataFrame:
        """Read a table, including uncommitted changes made through this instance."""
        if not self.segments(table):
            raise LookupError(f"{self.root.path} has no table {table!r}")
        return self.scan(*self.segments(table), tags=tags, uris=uris)

    def scan(
        self,
        *segments: Segment,
        tags: CollectionFilter = None,
        uris: Uris | None = None,
        origin: str = "",
    ) -> DataFrame:
        """Read the segments in as few scans as their layouts allow.

        `tags` and `uris` only drive best-effort data skipping, so the caller must still apply an
        exact filter. If `origin` is set, add a column of that name with each row's segment name.
        """
        near = (
            self.layout.near(uris)
            if uris is not None and self.layout.key_buckets
            else None
        )
        groups = defaultdict(list)
        for s in segments:
            key = (
                s.format,
                s.schema,
                s.hidden,
                s.bit_owners,
                s.partition_by and s.folder,
            )
            groups[key].append(s)
        scans = (
            self._scan_alike(group, tags, near, origin) for group in groups.values()
        )
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)

    def hidden_uris(self, *folders: str, near: Column | None = None) -> DataFrame:
        paths = [f"{self.root.path}/{folder}" for folder in folders]
        schema = f"uri string, {KEY_HASH} bigint, {BUCKET} int"
        uris = self.spark.read.load(paths, "parquet", schema, **STRICT_READ)
        return (uris if near is None else uris.filter(near)).select("uri")

    def counted(self, *segments: Segment) -> list[Segment]:
        """Return the segments with `rows` populated, computing missing counts in a single job."""
        counts = count_tables(
            [self.scan(s) if s.rows is None else None for s in segments]
        )
        return [replace(s, rows=s.rows or count) for s, count in zip(segments, counts)]

    def stage(
        self,
        rows: DataFrame,
        format: str = "parquet",
        partition_by: Sequence[str] = (),
        by_collection: bool = False,
    ) -> Segment:
        """Write a segment without adding it to a table."""
        self._require_own_folder()
        output_df, options, bit_owners = self.layout.arrange(
            rows, partition_by, by_collection
        )
        folder = f"segments/{uuid.uuid4().hex}"
        partition_cols = tuple(partition_by)
        output_df.write.partitionBy(*partition_cols).save(
            f"{self.root.path}/{folder}", format, **options
        )
        return Segment(
            folder, rows.schema.toDDL(), format, partition_cols, bit_owners=bit_owners
        )

    def stage_documents(self, rows: DataFrame, format: str = "parquet") -> Segment:
        """Stage rows that have a `uri` column, applying the database's layout."""
        by_collection = self.layout.by_collection and "collections" in rows.columns
        return self.stage(rows, format, self.layout.folders(rows), by_collection)

    def stage_uris(self, uris: DataFrame) -> str:
        """Write superseded URIs as delete files and return their directory."""
        return self.stage(self.layout.in_key_order(uris)).folder

    def stage_routed(
        self,
        rows: DataFrame,
        route_col: str,
        columns: Mapping[str, Sequence[str]],
        format: str = "parquet",
    ) -> dict[str, Segment]:
        """Like `stage_documents`, but write one segment per value of `route_col` in a single pass.

        `columns` maps each value to the columns that its segment exposes.
        """
        partition_cols = tuple(self.layout.folders(rows))
        parent = self.stage(
            rows, format, [route_col, *partition_cols], self.layout.by_collection
        )
        segments = {}
        for value, names in columns.items():
            schema = StructType([rows.schema[name] for name in names]).toDDL()
            subdir = f"{parent.folder}/{route_col}={value}"
            (self.root / subdir).make_folder()
            segments[value] = replace(
                parent, folder=subdir, schema=schema, partition_by=partition_cols
            )
        return segments

    def merge_small(self, table: str, limit: int | None = None) -> None:
        """Compact the smaller half of a table's segments once there are more than `limit`.

        Segments from named loads are excluded so that a rerun can still replace them.
        """
        limit = limit or MAX_SEGMENTS
        segments = self.segments(table)
        if len(candidates := [s for s in segments if s.load is None]) > limit:
            to_merge = sorted(candidates, key=self.size)[: -(limit // 2)]
            rows = self.scan(*to_merge)
            if table in (DOCUMENTS, DELETED):
                merged = self.stage_documents(rows)
            else:
                partition_cols = [
                    name for name in to_merge[0].partition_by if name in rows.columns
                ]
                merged = self.stage(rows, partition_by=partition_cols)
            self.replace(table, *(s for s in segments if s not in to_merge), merged)

    def append(self, table: str, *segments: Segment) -> None:
        self._tables[table] = [*self.segments(table), *segments]

    def replace(self, table: str, *segments: Segment) -> None:
        self._tables[table] = list(segments)

    def commit(self, notes: Mapping[str, object] | None = None) -> None:
        """Atomically publish all pending changes and notes as the next version."""
        self._require_own_folder()
        if DOCUMENTS in self._tables and SETTLED in self._tables:
            raise ValueError(
                f"{self.root.path} is a replica, which only its stream may change"
            )
        self.notes.update(notes or {})
        tables = {
            table: list(map(asdict, segments))
            for table, segments in self._tables.items()
        }
        record = {
            "load": self.last_load,
            "layout": asdict(self.layout),
            "shards": sorted(self.shards),
            "rules": self.rules,
            "tables": tables,
            "notes": self.notes,
        }
        self._commit_file(self.version + 1).create_text(json.dumps(record, indent=1))
        self.version += 1

    def size(self, *segments: Segment) -> int:
        """Return the total size of the segments in bytes."""
        return sum((self.root / segment.folder).size() for segment in segments)

    def unused_folders(self) -> list[str]:
        """List directories used only by older versions or failed jobs, for an operator to purge."""
        segments = (segment for table in self._tables.values() for segment in table)
        used = {path.split("/")[1] for s in segments for path in (s.folder, *s.hidden)}
        folder = self.root / "segments"
        return [f"{folder.path}/{name}" for name in folder.names() if name not in used]

    def _scan_alike(
        self,
        segments: Sequence[Segment],
        tags: CollectionFilter,
        near: Column | None,
        origin: str,
    ) -> DataFrame:
        first, predicates = segments[0], []
        schema = StructType.fromDDL(first.schema)
        columns = list(map(column, schema.names))
        if BUCKET in first.partition_by:
            schema.add(KEY_HASH, "long").add(BUCKET, "integer")
            predicates += [] if near is None else [near]
        if first.bit_owners is not None:
            signature_type, tag_predicates = build_signature_predicates(
                Selection.of(tags), first.bit_owners
            )
            if tag_predicates:
                schema.add(SIGNATURE, signature_type)
                predicates += tag_predicates
        paths = [f"{self.root.path}/{segment.folder}" for segment in segments]
        rows = self.spark.read.load(paths, first.format, schema, **STRICT_READ)
        if origin:
            file_path = rows.metadataColumn("_metadata")["file_path"]
            columns.append(
                regexp_extract(file_path, r".*/segments/(\w+)/", 1).alias(origin)
            )
        rows = reduce(DataFrame.where, predicates, rows).select(*columns)
        if not first.hidden:
            return rows
        return excluding(rows, self.hidden_uris(*first.hidden, near=near), ["uri"])

    def _require_own_folder(self) -> None:
        """Reject a new root that holds unrelated files, which a commit would hide from readers."""
        if not self.version and set(self.root.names()) - _OWN_FOLDERS:
            raise FileExistsError(f"{self.root.path} is neither empty nor a database")

    def _latest_version(self) -> int:
        name = (self.root / "commits").last_name() or ""
        return int(name.removesuffix(".json")) if name.endswith(".json") else 0

    def _commit_file(self, version: int) -> Location:
        return self.root / f"commits/{version:010d}.json"
