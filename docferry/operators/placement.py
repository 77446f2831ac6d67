"""Assign a host and shard to new documents using rendezvous hashing.

Each candidate is scored by hashing its name with the URI, and the highest score is selected. As a
result, a URI's placement is independent of other documents, shards are evenly loaded, and adding a
host only reassigns the URIs for which that host scores highest.
"""

import json
from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    log,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from docferry.functions.columns import ColumnOrName, column, unique_column_name
from docferry.operators.batches import PLACEMENT_COLUMNS

MAX_SHARDS = 100_000

Shard = tuple[str, str]
"""A (host, shard) pair."""

_HOSTS = "array<struct<host: string, shards: array<string>>>"
_LOT_BITS = 52


def get_distinct_shards(docs: DataFrame) -> set[Shard]:
    """Return the distinct shards that hold documents. Raise if there are more than `MAX_SHARDS`."""
    if not set(PLACEMENT_COLUMNS) <= set(docs.columns):
        return set()
    placements_df = docs.select(
        *(col(name).cast("string") for name in PLACEMENT_COLUMNS)
    ).dropna()
    shard_rows = placements_df.distinct().take(MAX_SHARDS + 1)
    if len(shard_rows) > MAX_SHARDS:
        raise ValueError(f"The documents name more than {MAX_SHARDS} shards")
    return set(map(tuple, shard_rows))


def place_documents(docs: DataFrame, shards: Iterable[Shard]) -> DataFrame:
    """Assign a shard to every document that has none, without a shuffle.

    A document that already has a host gets a shard on that host. If `shards` is empty, the input
    is returned unchanged.
    """
    if not (shards := sorted(shards)):
        return docs
    missing_cols = {
        name: lit(None).cast("string")
        for name in PLACEMENT_COLUMNS
        if name not in docs.columns
    }
    temp_col = unique_column_name(docs, "place")
    placement = when(isnull("shard"), rendezvous_hash("uri", shards, col("host")))
    filled_cols = {
        name: coalesce(name, col(temp_col)[name]) for name in PLACEMENT_COLUMNS
    }
    return (
        docs.withColumns(missing_cols)
        .withColumn(temp_col, placement)
        .withColumns(filled_cols)
        .drop(temp_col)
    )


def rendezvous_hash(
    uri: ColumnOrName, shards: Iterable[Shard], host: Column | None = None
) -> Column:
    """Return the highest-scoring `host` and `shard` for a URI, restricted to `host` if not null.

    Hosts are scored first, weighted by shard count, followed by the shards of the selected host.
    This avoids hashing each URI against every shard of every host.
    """
    shards_by_host = groupby(sorted(set(shards)), itemgetter(0))
    host_entries = [
        {"host": name, "shards": [shard for _, shard in group]}
        for name, group in shards_by_host
    ]
    hosts = from_json(lit(json.dumps(host_entries)), _HOSTS)
    if host is not None:
        hosts = F.filter(hosts, lambda entry: host.isNull() | (entry["host"] == host))

    def score_host(entry: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(column(uri), entry["host"]), 64 - _LOT_BITS
        )
        score = log((hash_bits + 0.5) / 2**_LOT_BITS) / size(entry["shards"])
        return struct(score.alias("lot"), entry.alias("entry"))

    def select_shard(entry: Column) -> Column:
        def score_shard(shard: Column) -> Column:
            return struct(
                xxhash64(column(uri), entry["host"], shard), shard.alias("shard")
            )

        shard = array_max(transform(entry["shards"], score_shard))["shard"]
        return struct(entry["host"].alias("host"), shard.alias("shard"))

    selected_host = array_max(transform(hosts, score_host))["entry"]
    return transform(array(selected_host), select_shard)[0]
