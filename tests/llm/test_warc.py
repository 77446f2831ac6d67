import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import lit

from docferry.llm import warc
from docferry.llm.warc import (
    MANIFEST,
    ArchiveSettings,
    read_pages,
    read_warc,
    write_warc,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose
from tests.support import to_multiset, create_df, collect_sorted

PAGE_SCHEMA = "page_id bigint, url string, html string"
SMALL_FILE_SETTINGS = ArchiveSettings(n_shards=3, max_file_bytes=6_000)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    duplicate_html = f"<p>{generate_prose(rng, 50)}</p>\r\n\r\nWARC/1.1\r\n"
    texts = [
        duplicate_html if n % 3 == 0 else generate_prose(rng, 80) for n in range(120)
    ] + EDGE_CASE_TEXTS
    rows = [(n, f"https://example.org/{n}", text) for n, text in enumerate(texts)]
    return rows + [
        rows[1],
        (None, None, duplicate_html),
        (200, None, generate_prose(rng, 20_000)),
    ]


def read_files(directory):
    return {path.name: path.read_bytes() for path in Path(directory).glob("[!.]*")}


def test_pages_round_trip(spark, rows, target, cluster_like):
    write_warc(
        create_df(spark, rows, PAGE_SCHEMA).withColumn("digest", lit(1)),
        target,
        SMALL_FILE_SETTINGS,
    )
    assert to_multiset(read_pages(spark, target).collect()) == to_multiset(
        (n, u, h or "") for n, u, h in rows
    )


def test_large_duplicate_payloads_become_revisit_records(spark, target):
    large, small = "é" * 50, "é" * 49 + "x"
    pages = [
        (3, large),
        (1, large),
        (1, large),
        (None, large),
        (4, small),
        (5, small),
        (6, None),
    ]
    write_warc(
        create_df(spark, [(n, "a b\r\n", html) for n, html in pages], PAGE_SCHEMA),
        target,
    )
    records_df = read_warc(spark, target, payloads=False)
    assert collect_sorted(
        records_df, "page_id", "record_type", "refers_to", "payload_bytes"
    ) == [
        (1, "response", None, 100),
        (1, "revisit", 1, 100),
        (3, "revisit", 1, 100),
        (4, "response", None, 99),
        (5, "response", None, 99),
        (6, "response", None, 0),
        (None, "revisit", 1, 100),
    ]
    assert {row.url for row in records_df.collect()} == {"a%20b%0D%0A"}


def test_files_are_sorted_rolled_over_and_deterministic(spark, rows, tmp_path):
    pages_df = create_df(spark, rows, PAGE_SCHEMA)
    manifest = write_warc(
        pages_df.coalesce(1), str(tmp_path / "a"), SMALL_FILE_SETTINGS
    ).collect()
    write_warc(pages_df.repartition(7, "url"), str(tmp_path / "b"), SMALL_FILE_SETTINGS)
    files = read_files(tmp_path / "a")
    assert files == read_files(tmp_path / "b")
    assert set(files) == {MANIFEST, *(entry.file for entry in manifest)}
    assert len(manifest) > 2 * len({entry.shard for entry in manifest}) == 6

    lines = []
    for entry in manifest:
        assert (
            entry.n_bytes <= SMALL_FILE_SETTINGS.max_file_bytes or entry.n_records == 1
        )
        assert hashlib.sha256(files[entry.file]).hexdigest() == entry.sha256
        lines += gzip.decompress(files[entry.file]).split(b"\r\n")
    page_ids = [
        int(line.split()[1]) for line in lines if line.startswith(b"Docferry-Page-ID")
    ]
    assert page_ids == sorted(row[0] for row in rows if row[0] is not None)
    record_ids = [
        line.split()[1] for line in lines if line.startswith(b"WARC-Record-ID")
    ]
    referenced_ids = {
        line.split()[1] for line in lines if line.startswith(b"WARC-Refers-To:")
    }
    assert len(set(record_ids)) == len(record_ids) and referenced_ids <= set(record_ids)


def test_independent_parser_reads_expected_records(spark, rows, target):
    write_warc(create_df(spark, rows, PAGE_SCHEMA), target, SMALL_FILE_SETTINGS)
    actual = []
    for path in sorted(Path(target).glob("pages-*.warc.gz")):
        with gzip.open(path) as file:
            while version := file.readline():
                lines = (
                    line.decode().rstrip("\r\n")
                    for line in iter(file.readline, b"\r\n")
                )
                headers = dict(line.split(": ", 1) for line in lines)
                block = file.read(int(headers["Content-Length"]))
                assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                if headers["WARC-Type"] != "warcinfo":
                    payload = block.partition(b"\r\n\r\n")[2]
                    actual.append(
                        (headers.get("Docferry-Page-ID"), headers["WARC-Type"], payload)
                    )

    expected, seen = [], set()
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        record = (
            ("revisit", b"")
            if len(payload) >= 100 and html in seen
            else ("response", payload)
        )
        expected.append((None if page_id is None else str(page_id), *record))
        seen.add(html)
    assert actual == expected


def test_only_committed_archive_is_readable_and_cannot_be_overwritten(spark, target):
    pages_df = create_df(spark, [(1, "u", "text")], PAGE_SCHEMA)
    Path(target).mkdir()
    # Simulate a partial file left by a run that crashed before writing its manifest.
    Path(target, "pages-00009-00000.warc.gz").write_bytes(b"half a file")
    with pytest.raises(AnalysisException):
        read_warc(spark, target)
    write_warc(pages_df, target)
    assert read_warc(spark, target).count() == 1
    with pytest.raises(FileExistsError):
        write_warc(pages_df, target)


def test_read_fails_on_corrupt_file(spark, target):
    manifest = write_warc(
        create_df(spark, [(1, "u", "some text")], PAGE_SCHEMA), target
    )
    path = Path(target, manifest.first().file)
    # Deliberately corrupt the payload.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"some", b"same"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, target).collect()


def test_empty_input_produces_empty_archive(spark, target):
    assert write_warc(create_df(spark, [], PAGE_SCHEMA), target).isEmpty()
    assert read_pages(spark, target).isEmpty()


def test_task_retry_produces_identical_files(spark, rows, tmp_path, monkeypatch):
    pages_df = create_df(spark, rows, PAGE_SCHEMA)
    original_gzip = warc._gzip
    seen_records = []
    write_warc(pages_df, str(tmp_path / "calm"), SMALL_FILE_SETTINGS)

    def flaky_gzip(record, settings):
        seen_records.append(record)
        if len(seen_records) == 20 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")
        return original_gzip(record, settings)

    monkeypatch.setattr(warc, "_gzip", flaky_gzip)
    write_warc(pages_df, str(tmp_path / "troubled"), SMALL_FILE_SETTINGS)
    assert read_files(tmp_path / "troubled") == read_files(tmp_path / "calm")
    assert any((tmp_path / "troubled").glob(".pages-*"))
