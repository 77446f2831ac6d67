"""Version history of a database's documents, from the retention horizon onwards.

The `base` table is the snapshot before the first change and shares its files with the first write.
Each load appends to the `history` table, which is partitioned by time period. The state as of a
timestamp is the base plus all changes up to that time. The current state is stored separately, so
only time travel queries incur the cost of reading the history.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, trunc

from docferry.operators.versions import CHANGE_COLUMNS, compact_change_log
from docferry.plans.filters import excluding
from docferry.plans.scratch import materialize
from docferry.sources.database import (
    BASE,
    DELETED,
    DOCUMENTS,
    HISTORY,
    Database,
    Segment,
)
from docferry.sources.superseding import ORIGIN, lookup_by_uris, supersede

PERIOD = "period"

_HORIZON_KEY = "history from"
_LATEST_TS_KEY = "history through"


def init_history(database: Database) -> None:
    """Start a history with the current state as its base and the latest change as its horizon.

    Each URI's last change is recorded, including deletes, so that a late-arriving older change
    cannot override it.
    """
    database.replace(BASE, *database.segments(DOCUMENTS))
    latest_df = database.read(DOCUMENTS).withColumn("deleted", lit(False))
    if database.segments(DELETED):
        tombstones = excluding(database.read(DELETED), latest_df.select("uri"), ["uri"])
        latest_df = latest_df.unionByName(
            tombstones.withColumn("deleted", lit(True)), allowMissingColumns=True
        )
    if "ts" in latest_df.columns:
        append_history(database, latest_df.filter(isnotnull("ts")))
        database.notes[_HORIZON_KEY] = database.notes[_LATEST_TS_KEY]


def append_history(database: Database, changes: DataFrame) -> DataFrame:
    """Append changes as is and return the stored copy, so that the source is read only once.

    Duplicates and late-arriving changes are resolved on read.
    """
    segment = _stage_changes(database, changes)
    database.merge_small(HISTORY)
    database.append(HISTORY, segment)
    latest_ts = greatest(
        F.max("ts"), _timestamp_literal(database.notes.get(_LATEST_TS_KEY))
    ).cast("string")
    stored_df = database.scan(segment).select(*CHANGE_COLUMNS)
    database.notes[_LATEST_TS_KEY] = stored_df.agg(latest_ts).first()[0]
    return stored_df


def read_history(
    database: Database, through: str | None = None, after: str | None = None
) -> DataFrame | None:
    """Read changes in (`after`, `through`] with partition pruning; None if there is no history."""
    if not database.segments(HISTORY):
        return None
    return _filter_time_range(database, database.read(HISTORY), through, after).select(
        *CHANGE_COLUMNS
    )


def get_history_horizon(database: Database) -> str | None:
    """Return the earliest timestamp available for time travel, or None if there is no limit."""
    return database.notes.get(_HORIZON_KEY)


def is_valid_timestamp(database: Database, text: str) -> bool:
    """Return whether Spark can parse `text` as a timestamp.

    Outside ANSI mode, an invalid value would otherwise be silently cast to null.
    """
    parsed = lit(str(text)).try_cast("timestamp_ntz")
    return database.spark.range(1).select(parsed.isNotNull()).first()[0]


def next_load_timestamp(database: Database) -> Column:
    """Return a load's default timestamp: the current UTC time, but after all recorded changes."""
    candidates = [datetime.now(UTC).replace(tzinfo=None)]
    if latest_ts := database.notes.get(_LATEST_TS_KEY):
        candidates.append(datetime.fromisoformat(latest_ts) + timedelta(microseconds=1))
    return _timestamp_literal(max(candidates))


def compact_history(database: Database, new_horizon: str) -> None:
    """Drop versions that are not visible at or after the horizon, which never moves backwards.

    Only segments with changes at or before the horizon are rewritten. Each URI's last change before
    the horizon is retained, including deletes, so a late-arriving older change cannot override it.
    """
    horizon_expr = greatest(
        _timestamp_literal(new_horizon),
        _timestamp_literal(get_history_horizon(database)),
    ).cast("string")
    is_valid, horizon = (
        database.spark.range(1)
        .select(_timestamp_literal(new_horizon).isNotNull(), horizon_expr)
        .first()
    )
    if not is_valid:
        raise ValueError(f"{new_horizon!r} is no instant")
    database.notes[_HORIZON_KEY] = horizon
    if not (segments := database.segments(HISTORY)):
        return
    pre_horizon_df = _filter_time_range(
        database, database.scan(*segments, origin=ORIGIN), horizon, None
    )
    pre_horizon_df = materialize(pre_horizon_df.select("uri", ORIGIN).distinct())
    segment_names = {
        name for (name,) in pre_horizon_df.select(ORIGIN).distinct().collect()
    }
    if to_compact := [segment for segment in segments if segment.name in segment_names]:
        compacted_df = compact_change_log(
            database.scan(*to_compact).select(*CHANGE_COLUMNS), horizon
        )
        recent_segments = (segment for segment in segments if segment not in to_compact)
        database.replace(
            HISTORY, _stage_changes(database, compacted_df), *recent_segments
        )
        superseded_df = lookup_by_uris(database, BASE, pre_horizon_df).select(
            "uri", ORIGIN
        )
        supersede(database, BASE, materialize(superseded_df))


def _stage_changes(database: Database, changes: DataFrame) -> Segment:
    with_period = changes.select(
        *CHANGE_COLUMNS, _truncate_to_period(database, col("ts")).alias(PERIOD)
    )
    return database.stage(
        with_period.sortWithinPartitions(PERIOD, "ts"), partition_by=[PERIOD]
    )


def _filter_time_range(
    database: Database, changes: DataFrame, through: str | None, after: str | None
) -> DataFrame:
    ts, period = col("ts"), col(PERIOD)
    if through is not None:
        end = _timestamp_literal(through)
        changes = changes.filter(
            (period <= _truncate_to_period(database, end)) & (ts <= end)
        )
    if after is not None:
        start = _timestamp_literal(after)
        changes = changes.filter(
            (period >= _truncate_to_period(database, start)) & (ts > start)
        )
    return changes


def _truncate_to_period(database: Database, ts: Column) -> Column:
    day = ts.cast("date")
    unit = database.layout.history
    return day if unit == "day" else trunc(day, unit)


def _timestamp_literal(value: object) -> Column:
    return lit(None if value is None else str(value)).cast("timestamp_ntz")
