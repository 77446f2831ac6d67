"""Merge-on-read replica storage, where the cost of an increment is proportional to its size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from docferry.operators.collections import fetch_by_uri
from docferry.operators.loading import exclude_uris
from docferry.operators.versions import CHANGE_ORDER
from docferry.plans.filters import isin_sorted
from docferry.plans.latest import latest_per_key
from docferry.sources.database import RECENT, SETTLED, Database

MAX_RECENT_SEGMENTS = 32
COMPACTION_RATIO = 0.1
MAX_PUSHED_KEYS = 1_000


class Replica:
    """The latest version of every URI, stored in two tables of a database.

    Most versions are in `settled`, one row per URI. Incremental upserts and deletes are appended to
    `recent` and take precedence on read. `recent` is compacted periodically, and is merged into
    `settled` once it reaches a tenth of that table's size, so the large table is rarely rewritten.
    Deletes are kept as tombstones, so a late-arriving older write cannot undo them.

    With `looked_up`, `settled` is sorted by URI, so that Parquet statistics narrow a lookup to the
    few pages that may contain its keys.
    """

    def __init__(self, database: Database, looked_up: bool = False):
        self.database = database
        self._looked_up = looked_up

    def start(self, store: DataFrame) -> None:
        """Initialize from stored documents. Their `ts` is null, so any change overrides them."""
        version_defaults = {
            "ts": lit(None).cast("timestamp_ntz"),
            "seq": lit(None).cast("bigint"),
            "deleted": lit(False),
        }
        self._settle(store.withColumns(version_defaults))

    def add(self, changes: DataFrame) -> DataFrame:
        """Append an increment and return its latest change per URI."""
        database = self.database
        segment = database.stage(_deduplicate_versions(changes))
        database.append(RECENT, segment)
        recent = database.segments(RECENT)
        settled = database.segments(SETTLED)
        if len(recent) > MAX_RECENT_SEGMENTS:
            if database.size(*recent) >= COMPACTION_RATIO * database.size(*settled):
                self._settle(self.all())
                database.replace(RECENT)
            else:
                database.replace(
                    RECENT, database.stage(_deduplicate_versions(database.read(RECENT)))
                )
        return database.scan(segment)

    def of(self, uris: DataFrame) -> DataFrame:
        """Return the latest version of each given URI. A short list is pushed down to the scan."""
        segments = (*self.database.segments(SETTLED), *self.database.segments(RECENT))
        versions = self.database.scan(*segments)
        if self._looked_up:
            lookup_keys = [
                uri for (uri,) in uris.select("uri").take(MAX_PUSHED_KEYS + 1)
            ]
            if len(lookup_keys) <= MAX_PUSHED_KEYS:
                return _deduplicate_versions(
                    versions.filter(isin_sorted(col("uri"), lookup_keys))
                )
        return _deduplicate_versions(fetch_by_uri(versions, uris))

    def all(self) -> DataFrame:
        """Return all latest versions, including tombstones, shuffling only recently changed URIs."""
        settled = self.database.read(SETTLED)
        if not self.database.segments(RECENT):
            return settled
        recent = self.database.read(RECENT)
        return exclude_uris(settled, recent).unionByName(self.of(recent))

    def living(self) -> DataFrame:
        """Return the non-deleted documents, with the `ts` and `seq` of their last change."""
        return self.all().filter(~col("deleted")).drop("deleted")

    def _settle(self, versions: DataFrame) -> None:
        versions = versions.orderBy("uri") if self._looked_up else versions
        self.database.replace(SETTLED, self.database.stage(versions))


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["uri"], CHANGE_ORDER)
