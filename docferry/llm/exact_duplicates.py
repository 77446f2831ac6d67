"""Exact deduplication as a stateful stream over an append-only directory of Parquet files.

Two texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space; null is treated as empty. In each duplicate group, the row with the smallest id is kept. Null
ids sort last, and ties are broken by storage order.
"""

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    lower,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from docferry.filesystem import Location
from docferry.llm.rows import (
    LOCATOR,
    ensure_materialized,
    fetch_by_locator,
    field,
    pack_with_locator,
    row_sort_key,
    get_parquet_path,
    text_or_empty,
    unpack_rows,
    drop_by_locator,
)
from docferry.plans.joins import salted_join
from docferry.plans.latest import latest_per_key
from docferry.plans.scratch import materialize, new_scratch_path
from docferry.plans.sizes import shuffle_partitions
from docferry.session import session_settings
from docferry.sources.database import STRICT_READ
from docferry.streaming.state import disk_backed_state

COPIES_PER_TASK = 64
FILES_PER_BATCH = 10_000
MAX_NAMED_FILES = 1_000

# Enable changelog checkpointing so that an update can read only the state that changed.
_LOGGED_STATE = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": 2,
}

# Matches any whitespace run except a single space, which is already normalized.
_LOOSE_SPACE = r"[\x09-\x0D][\x09-\x0D\x20]*+|\x20[\x09-\x0D\x20]++"


def normalize_text(text: Column) -> Column:
    """Normalize text for comparison by collapsing whitespace and treating null as empty."""
    return regexp_replace(text_or_empty(text), _LOOSE_SPACE, " ")


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


class DuplicateIndex:
    """An incremental deduplication index over the documents in `source`.

    `folder` holds a ledger of each row's id, digest and locator, plus a RocksDB state store. The
    state maps every digest seen to its row count, the id and locator of the row to keep (`keeper`),
    and the locator of one of its earliest rows (`witness`), used as the reference for detecting
    hash collisions. State never expires and no text is stored, so source files must be immutable.
    Both streams checkpoint to `folder`. An update is committed only after its digest matches are
    verified, so a failed update can be retried without double-counting rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        schema: StructType | str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source
        self._schema = schema
        self._digest = digest
        self._ledger = Location(spark, f"{folder}/ledger")
        self._ledger_progress = f"{folder}/ledger-progress"
        self._state = f"{folder}/state"
        self._folder = Location(spark, folder)

    def update(self) -> DataFrame:
        """Ingest the files added since the last update and return `decisions` for their rows.

        The result reflects the current state. A row that matches a known digest is a duplicate only
        if its full text equals the reference row's. No other previously ingested text is read, and
        only the state changed by this update is scanned. A new row with a smaller id supersedes
        the previously kept row.
        """
        number, progress = self._progress()
        self._take_in(number)
        new_entries = self._taken_in().filter(col("update") == number)
        if new_entries.isEmpty():
            return _mark_duplicates(
                new_entries.withColumns({"keeper": col("entry"), "size": lit(1)})
            )

        commit_files = (self._folder / "state/commits").names()
        last_batch_id = max(int(name) for name in commit_files if name.isdigit())
        batch_range = {
            "changeStartBatchId": progress["batch"] + 1,
            "changeEndBatchId": last_batch_id,
        }
        groups = materialize(self._groups(readChangeFeed=True, **batch_range))
        rows = materialize(
            salted_join(new_entries, groups, ["digest"], "left", [LOCATOR])
        )
        collisions = materialize(_digests_of_different_texts(rows, groups, self._texts))
        if not collisions.isEmpty():
            progress["shared"].append(f"shared/{uuid.uuid4().hex}")
            collisions.write.parquet((self._folder / progress["shared"][-1]).path)
        commit_record = json.dumps({**progress, "batch": last_batch_id})
        (self._folder / f"updates/{number:010d}.json").create_text(commit_record)
        return self._decide(rows, progress["shared"], col("update") == number)

    def documents(self) -> DataFrame:
        """Read the source rows with their locators."""
        return pack_with_locator(
            self._spark.read.load(self._source, "parquet", self._schema, **STRICT_READ)
        )

    def decisions(self) -> DataFrame:
        """Return the locator, doc_id, keep_id, group_size, kept and digest of every ingested row.

        Digest matches are verified during ingestion, so text is read only for digests with a known
        hash collision. Those rows are regrouped by text.
        """
        number, progress = self._progress()
        ledger = self._taken_in()
        if not ledger.filter(col("update") >= number).isEmpty():
            raise RuntimeError("The last update did not finish; run it again")
        if not number:
            return _mark_duplicates(
                ledger.withColumns({"keeper": col("entry"), "size": lit(1)})
            )
        rows = salted_join(
            ledger, materialize(self._groups()), ["digest"], "left", [LOCATOR]
        )
        return self._decide(rows, progress["shared"], lit(True))

    def _progress(self) -> tuple[int, dict]:
        """Return the number of committed updates and the latest commit record.

        The record holds the last state batch id (`batch`) and the paths of the datasets listing
        colliding digests (`shared`).
        """
        name = (self._folder / "updates").last_name() or ""
        if not name.endswith(".json"):
            return 0, {"batch": -1, "shared": []}
        commit_record = json.loads((self._folder / f"updates/{name}").read_text())
        return int(name.removesuffix(".json")) + 1, commit_record

    def _take_in(self, number: int) -> None:
        reader = self._spark.readStream
        source_stream = reader.load(
            _to_glob_pattern(self._source), "parquet", self._schema, **STRICT_READ
        )
        entries = self._entries(pack_with_locator(source_stream), number)
        _run_until_complete(
            entries.writeStream.option("path", self._ledger.path), self._ledger_progress
        )

        # Partial aggregation reduces each digest to one row per task before the state update. The
        # state reader identifies aggregates by function alone, so each function is used only once.
        arrival_priority = struct(-col("update"), col("entry")[LOCATOR].alias(LOCATOR))
        digest_stats = (
            reader.option("maxFilesPerTrigger", FILES_PER_BATCH)
            .load(self._ledger.path, "parquet", entries.schema)
            .groupBy("digest")
            .agg(count("*"), F.min("entry"), F.max(arrival_priority))
        )
        with disk_backed_state(self._spark), session_settings(
            self._spark, _LOGGED_STATE
        ):
            _run_until_complete(
                digest_stats.writeStream.outputMode("update").format("noop"),
                self._state,
            )

    def _entries(self, rows: DataFrame, number: int) -> DataFrame:
        return rows.select(
            self._digest(normalize_text(field("text"))).alias("digest"),
            row_sort_key(field("doc_id"), lit(0)).alias("entry"),
            lit(number).alias("update"),
        )

    def _taken_in(self) -> DataFrame:
        schema = self._entries(self.documents(), 0).schema
        ledger = self._spark.read.load(self._ledger.path, "parquet", schema)
        return ledger.withColumn(LOCATOR, col("entry")[LOCATOR])

    def _groups(self, **options) -> DataFrame:
        """Read `size`, `keeper` and `witness` from the state for digests with more than one row."""
        state = self._spark.read.load(self._state, "statestore", **options)
        state = state.select("key.digest", "value.*").toDF(
            "digest", "size", "keeper", "witness"
        )
        latest_state = latest_per_key(
            state.filter(col("size") > 1), ["digest"], ["size"]
        )
        return latest_state.withColumn("witness", col("witness")[LOCATOR])

    def _texts(self, lookup_rows: DataFrame) -> DataFrame:
        """Add the normalized `text` to materialized rows by locator, reading only their files."""
        source_df = self._spark.read.load(
            self._source, "parquet", self._schema, **STRICT_READ
        )
        files = (
            lookup_rows.select(col(LOCATOR)["file"])
            .distinct()
            .take(MAX_NAMED_FILES + 1)
        )
        if len(files) <= MAX_NAMED_FILES:
            file_path = source_df.metadataColumn("_metadata")["file_path"]
            source_df = source_df.filter(file_path.isin([name for (name,) in files]))
        fetched_rows = fetch_by_locator(
            pack_with_locator(source_df).select(LOCATOR, field("text").alias("text")),
            lookup_rows,
        )
        return materialize(fetched_rows.withColumn("text", normalize_text(col("text"))))

    def _decide(
        self, rows: DataFrame, collision_paths: list[str], row_filter: Column
    ) -> DataFrame:
        if not collision_paths:
            return _mark_duplicates(rows)
        collisions = self._spark.read.parquet(
            *((self._folder / path).path for path in collision_paths)
        )
        non_colliding_rows = salted_join(
            rows, collisions, ["digest"], "left_anti", [LOCATOR]
        )
        colliding_rows = salted_join(
            self._taken_in(), collisions, ["digest"], "left_semi", [LOCATOR]
        )
        regrouped_rows = _group_by_text(
            self._texts(materialize(colliding_rows))
        ).filter(row_filter)
        return _mark_duplicates(non_colliding_rows).unionByName(
            _mark_duplicates(regrouped_rows)
        )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Add `keep_id`, `group_size`, `kept` and the normalized text's `text_sha256` to every row."""
    index = _create_index(docs)
    decisions = index.update().withColumn("text_sha256", lower(F.hex("digest")))
    annotated_docs = index.documents().join(decisions, LOCATOR)
    return unpack_rows(annotated_docs, "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by normalized text, leaving all columns unchanged."""
    index = _create_index(docs)
    return drop_by_locator(index.documents(), index.update().filter(~col("kept")))


def _create_index(docs: DataFrame) -> DuplicateIndex:
    spark = docs.sparkSession
    folder = Location(spark, new_scratch_path(spark, "duplicates"))
    folder.make_folder()
    folder.remove_at_exit()
    return DuplicateIndex(
        spark, get_parquet_path(ensure_materialized(docs)), docs.schema, folder.path
    )


def _digests_of_different_texts(
    rows: DataFrame, groups: DataFrame, fetch_texts: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find hash collisions by comparing each digest match with its group's reference text.

    The join is salted to avoid skew: a large group's reference row is replicated across tasks.
    """
    max_salts = lit(4 * shuffle_partitions(rows))
    n_salts = least(ceil(col("size") / COPIES_PER_TASK), max_salts).alias("pieces")
    digest_matches = rows.filter(col(LOCATOR) != col("witness"))
    lookup_rows = digest_matches.select(
        LOCATOR, "digest", n_salts, lit(False).alias("is_witness")
    ).union(groups.select("witness", "digest", n_salts, lit(True)))
    texts = fetch_texts(materialize(lookup_rows))
    references = texts.filter("is_witness").select(
        "digest",
        explode(sequence(lit(0), col("pieces") - 1)).alias("piece"),
        col("text").alias("first_text"),
    )
    candidates = texts.filter(~col("is_witness")).withColumn(
        "piece", pmod(xxhash64(LOCATOR), col("pieces"))
    )
    pairs = candidates.join(references, ["digest", "piece"])
    return pairs.filter(col("text") != col("first_text")).select("digest").distinct()


def _group_by_text(rows: DataFrame) -> DataFrame:
    groups = rows.groupBy("text").agg(
        F.min("entry").alias("keeper"), count("*").alias("size")
    )
    return salted_join(rows, groups, ["text"], "inner", [LOCATOR])


def _mark_duplicates(rows: DataFrame) -> DataFrame:
    canonical_entry = coalesce("keeper", "entry")
    return rows.select(
        LOCATOR,
        col("entry.id").alias("doc_id"),
        canonical_entry["id"].alias("keep_id"),
        coalesce("size", lit(1)).cast("bigint").alias("group_size"),
        (canonical_entry[LOCATOR] == col(LOCATOR)).alias("kept"),
        "digest",
    )


def _to_glob_pattern(path: str) -> str:
    """Convert a path to a glob, since a streaming file source needs one to read a single file."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return path if re.search(r"[*?\[{\\]", name) else f"{folder}/{{{name}}}"


def _run_until_complete(writer: DataStreamWriter, checkpoint: str) -> None:
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
    query.awaitTermination()
