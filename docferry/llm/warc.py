"""Read and write pages as sharded WARC 1.1 archives.

Output is byte-for-byte deterministic for the same pages and settings, regardless of input
partitioning. Pages are range-partitioned by id into sorted shards of similar size, each record is
a separate gzip member, and a shard rolls over to a new file before exceeding the size limit.

Each task writes to a unique hidden temporary file and renames it on completion, so task retries
are idempotent. The manifest is written last, atomically, and commits the archive; readers open
only the files it lists.

Executors access the folder through `pyarrow.fs`: a shared mount, HDFS, S3, GCS or Azure.
"""

import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    length,
    lit,
    log,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from docferry.filesystem import Location
from docferry.llm.rows import count_at_most, text_or_empty
from docferry.plans.joins import salted_join
from docferry.plans.scratch import materialize, scratch_scope
from docferry.plans.sizes import shuffle_partitions

MANIFEST = "manifest.jsonl"
MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "payload": pa.binary(),
    }
)

# The WARC 1.1 revisit profile, and this writer's custom header fields.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
PAGE_ID = "Docferry-Page-ID"
REFERS_TO_PAGE_ID = "Docferry-Refers-To-Page-ID"

NO_URL = "about:blank"
_URL_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))
_SAMPLES_PER_SHARD = 32
_HEADER_BYTES = 512
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ArchiveSettings:
    n_shards: int | None = None
    """Defaults to the session's number of shuffle partitions."""

    max_file_bytes: int = 1_000_000_000
    """Maximum file size. Only a file containing a single page can exceed it."""

    min_revisit_bytes: int = 100
    """Payloads smaller than this are stored in full instead of being deduplicated."""

    date: str = "1970-01-01T00:00:00Z"
    """The WARC-Date of all records. Fixed by configuration so that reruns are byte-identical."""

    compression_level: int = 6


class Capture(NamedTuple):
    """The key of a page record. Duplicate rows share a key and differ by their `repeat` index."""

    page_id: int | None
    url: str | None
    digest: str

    def record_id(self, repeat: int = 0) -> str:
        return _make_record_id(json.dumps([*self, repeat]))


@scratch_scope()
def write_warc(
    pages: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html`, and return the manifest.

    Payloads are deduplicated: the first page by id, then URL, is written as a response, and the
    rest, including exact duplicate rows, as revisits of it. Null html becomes an empty payload, a
    null id sorts last, and a null URL is written as `about:blank`. Invalid URL characters are
    percent-encoded. Other columns are ignored, and empty input gives an archive with no files.
    """
    spark = pages.sparkSession
    root = Location(spark, folder)
    if (root / MANIFEST).exists():
        raise FileExistsError(f"{folder} already holds an archive")
    root.make_folder()

    payload = text_or_empty(col("html")).cast("binary")
    records_df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    index_df = materialize(
        records_df.withColumn("size", length("payload")).drop("payload")
    )
    n_shards = settings.n_shards or shuffle_partitions(pages)
    shard = count_at_most(
        _compute_shard_boundaries(index_df, n_shards), _sort_key(), "array<bigint>"
    )

    # Union in marker rows that reference the original and sort just before their page. Payloads
    # are then shuffled only once, for the sort, instead of again for a join.
    rows = records_df.unionByName(
        _find_revisit_originals(index_df, settings), allowMissingColumns=True
    )
    sorted_df = (
        rows.withColumn("shard", shard)
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions(
            "shard",
            asc_nulls_last("page_id"),
            "url",
            "digest",
            col("original").isNull(),
        )
    )
    write_partition = partial(_write_shards, root.uri(), settings)
    files_df = sorted_df.mapInArrow(write_partition, from_arrow_schema(MANIFEST_SCHEMA))
    lines = [json.dumps(entry.asDict()) + "\n" for entry in sorted(files_df.collect())]
    (root / MANIFEST).create_text("".join(lines))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, with one row per file. Fails if the archive was never committed."""
    path = (Location(spark, folder) / MANIFEST).path
    return spark.read.json(path, from_arrow_schema(MANIFEST_SCHEMA), mode="FAILFAST")


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read one row per page record, one file per task. Fails on a digest or record count mismatch.

    `payload_bytes` and `payload_digest` always describe the full payload. For a revisit, `payload`
    is null and `refers_to` is the id of the page that stores it.
    """
    manifest_df = read_manifest(spark, folder)
    read_partition = partial(_read_files, Location(spark, folder).uri(), payloads)
    files_df = manifest_df.repartition(max(manifest_df.count(), 1))
    records_df = files_df.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    return records_df if payloads else records_df.drop("payload")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `page_id`, `url` and `html` of every record, with revisits resolved."""
    records_df = materialize(read_warc(spark, folder))
    is_revisit = col("record_type") == "revisit"
    responses_df = records_df.where(~is_revisit)
    revisits_df = records_df.where(is_revisit).drop("payload")
    originals_df = responses_df.select("payload_digest", "payload")
    resolved_df = salted_join(
        revisits_df, originals_df, ["payload_digest"], "inner", ["page_id", "url"]
    )
    html = col("payload").cast("string").alias("html")
    return responses_df.unionByName(resolved_df).select("page_id", "url", html)


def _sort_key() -> Column:
    """Return the sort key: the id (nulls last), plus a hash so that one id can span shards."""
    return array(coalesce("page_id", lit(2**63 - 1)), xxhash64("url", "digest"))


def _compute_shard_boundaries(index_df: DataFrame, n_shards: int) -> list[list[int]]:
    """Compute sort key quantiles from a hash-based sample weighted by page size."""
    uniform = (pmod(xxhash64("page_id", "url", "digest"), lit(2**52)) + 1) / 2**52
    priority = -log(uniform) / (col("size") + _HEADER_BYTES)
    candidates_df = index_df.select(
        priority.alias("priority"), _sort_key().alias("key")
    )
    sample = candidates_df.orderBy("priority", "key").take(
        n_shards * _SAMPLES_PER_SHARD
    )
    keys = sorted(row.key for row in sample)
    return [keys[len(keys) * shard // n_shards] for shard in range(1, n_shards) if keys]


def _find_revisit_originals(
    index_df: DataFrame, settings: ArchiveSettings
) -> DataFrame:
    """Map each page with a duplicated payload to the original capture that stores it in full."""
    eligible_df = index_df.where(col("size") >= settings.min_revisit_bytes).drop("size")
    first_capture = F.min(
        struct(col("page_id").isNull().alias("no_id"), "page_id", "url")
    )
    originals_df = eligible_df.groupBy("digest").agg(
        first_capture.alias("original"), count("*").alias("count")
    )
    originals_df = materialize(originals_df.where(col("count") > 1).drop("count"))
    return salted_join(
        eligible_df, originals_df, ["digest"], "inner", ["page_id", "url"]
    )


def _write_shards(
    folder: str, settings: ArchiveSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, pages in groupby(rows, lambda row: row["shard"]):
        members = (
            _gzip(record, settings) for record in _iter_page_records(pages, settings)
        )
        entries = list(_write_rolling_files(folder, shard, members, settings))
        yield pa.RecordBatch.from_pylist(entries, MANIFEST_SCHEMA)


def _iter_page_records(
    rows: Iterable[dict], settings: ArchiveSettings
) -> Iterator[bytes]:
    for capture, group in groupby(
        rows, lambda row: Capture(*map(row.get, Capture._fields))
    ):
        original, repeat = None, 0
        for row in group:
            if marker := row["original"]:
                original = Capture(marker["page_id"], marker["url"], capture.digest)
                continue
            refers_to = None if (capture, repeat) == (original, 0) else original
            yield _build_page_record(
                capture, repeat, row["payload"], refers_to, settings.date
            )
            repeat += 1


def _build_page_record(
    capture: Capture, repeat: int, payload: bytes, original: Capture | None, date: str
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(repeat),
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(capture.url),
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        PAGE_ID: capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(),
            "WARC-Refers-To-Target-URI": _to_target_uri(original.url),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original.page_id,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _record(
        fields,
        _format_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def _write_rolling_files(
    folder: str, shard: int, members: Iterator[bytes], settings: ArchiveSettings
) -> Iterator[dict]:
    fs, path = _resolve_filesystem(folder)
    member, file_index = next(members, None), 0
    while member is not None:
        name = f"pages-{shard:05d}-{file_index:05d}.warc.gz"
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
        warcinfo = _gzip(_build_warcinfo_record(name, settings.date), settings)
        checksum = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        n_records = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            out.write(warcinfo)
            while member and (
                not n_records or size + len(member) <= settings.max_file_bytes
            ):
                out.write(member)
                checksum.update(member)
                size, n_records, member = (
                    size + len(member),
                    n_records + 1,
                    next(members, None),
                )
        fs.move(temp_path, f"{path}/{name}")
        entry = name, shard, n_records, size, checksum.hexdigest()
        yield dict(zip(MANIFEST_SCHEMA.names, entry, strict=True))
        file_index += 1


def _build_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"{date} {name}"),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _record(fields, b"software: docferry\r\nformat: WARC File Format 1.1\r\n")


def _record(fields: dict, block: bytes) -> bytes:
    block_fields = {
        "WARC-Block-Digest": _format_digest(block),
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields | block_fields) + block + b"\r\n\r\n"


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"{start_line}\r\n{''.join(lines)}\r\n".encode()


def _read_files(
    folder: str, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        rows, size, n_records = [], 0, 0
        with fs.open_input_stream(f"{path}/{entry['file']}", None, 1 << 20) as stream:
            for fields, block in _parse_records(gzip.GzipFile(fileobj=stream)):
                if fields["WARC-Type"] == "warcinfo":
                    continue
                rows.append(
                    _record_to_row(fields, block, payloads) | {"file": entry["file"]}
                )
                size, n_records = size + len(block), n_records + 1
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, size = [], 0
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{entry['file']} has {n_records} of its {entry['n_records']} records"
            )
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while stream.readline():
        lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        fields = dict(line.decode().split(": ", 1) for line in lines)
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(4) != b"\r\n\r\n"
            or _format_digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"The record {fields['WARC-Record-ID']} is damaged")
        yield fields, block


def _record_to_row(fields: dict[str, str], block: bytes, payloads: bool) -> dict:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _format_digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(f"The payload of {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (fields.get(name) for name in (PAGE_ID, REFERS_TO_PAGE_ID))
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None if fields["WARC-Target-URI"] == NO_URL else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_headers.rpartition(b"Content-Length: ")[2]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if is_response and payloads else None,
    }


def _to_target_uri(url: str | None) -> str:
    return NO_URL if url is None else quote(url, _URL_CHARACTERS)


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _gzip(record: bytes, settings: ArchiveSettings) -> bytes:
    return zlib.compress(record, settings.compression_level, wbits=31)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri("s3" + uri[3:] if uri.startswith("s3a:") else uri)
