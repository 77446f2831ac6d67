"""Read and write JSON Lines directories, for bulk ingestion and lossless document exports."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    when,
)

from docferry.filesystem import Location
from docferry.functions.columns import column
from docferry.functions.encoding import LOSSLESS_JSON_OPTIONS
from docferry.operators.batches import BATCH_SIZE
from docferry.operators.loading import DOCUMENT_COLUMNS
from docferry.sources.database import STRICT_READ
from docferry.sources.tables import DOCUMENT_SCHEMA

# Spark's placeholder for a null or empty partition value in a directory name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Commit markers, checksums and OS metadata files that appear alongside data files.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(spark_|common_)?metadata|_(started|committed)_.*|\..*\.crc"
    r"|\.spark-staging-.*|\.DS_Store"
)


def read_json_lines(
    spark: SparkSession, root: str, skip_hidden: bool = False
) -> DataFrame:
    """Recursively read every non-blank `line` under `root`, with its `file` and `folder`.

    `folder` is the name of the file's parent directory, or the partition value for a `key=value`
    directory. Spark cannot read paths whose name starts with a dot or an underscore, so these raise
    an error unless they are known marker files or `skip_hidden` is set.
    """
    if not skip_hidden and (hidden := _find_hidden_paths(Location(spark, root))):
        raise ValueError(
            f"Rename or skip these, which Spark takes for hidden: {hidden[:20]}"
        )
    lines = spark.read.load(root, "text", recursiveFileLookup=True, **STRICT_READ)
    file_path = col("file")
    dir_name = substring_index(substring_index(file_path, "/", -2), "/", 1)
    value = _percent_decode(regexp_replace(dir_name, "^[^=]*=", ""))
    folder = (
        when(~dir_name.contains("="), dir_name)
        .when(value == _NULL_PARTITION_VALUE, "")
        .otherwise(value)
    )
    return (
        lines.select(
            col("value").alias("line"),
            _percent_decode(col("_metadata.file_path")).alias("file"),
        )
        .filter(col("line").rlike(r"[^ \t]"))
        .withColumn("folder", folder)
    )


def write_export(
    docs: DataFrame,
    path: str,
    partition_col: str = "host",
    max_per_file: int = BATCH_SIZE,
) -> None:
    """Write documents to a new path as JSON Lines, partitioned by `partition_col`.

    Bodies are written as strings, so they need not be valid JSON and may contain line breaks. There
    is no shuffle: each task writes its own files, regardless of partition skew.
    """
    export_df = docs.select(*DOCUMENT_COLUMNS, column(partition_col))
    writer = export_df.write.partitionBy(partition_col).options(
        maxRecordsPerFile=max_per_file, **LOSSLESS_JSON_OPTIONS
    )
    writer.json(path)


def read_export(
    spark: SparkSession, path: str, partition_col: str = "host"
) -> DataFrame:
    """Read the documents from an export, failing on any malformed record."""
    schema = f"{DOCUMENT_SCHEMA}, `{partition_col}` string"
    return spark.read.load(path, "json", schema, mode="FAILFAST", **STRICT_READ).fillna(
        "", [partition_col]
    )


def _find_hidden_paths(root: Location) -> list[str]:
    """Search `root` breadth-first for paths that Spark would skip, ignoring known marker files."""
    hidden_paths, glob_prefix = [], ""
    while root.count_matching(f"{glob_prefix}*"):
        for path in root.matching(f"{glob_prefix}[._]*"):
            parts = path.split("/")[-1 - glob_prefix.count("/") :]
            is_partition = parts[-1].startswith("_") and "=" in parts[-1]
            if not is_partition and not any(map(_MARKER_FILE_PATTERN.fullmatch, parts)):
                hidden_paths.append(path)
        glob_prefix += "*/"
    return hidden_paths


def _percent_decode(text: Column) -> Column:
    # Escape "+" first: it means a space in form encoding, but is literal in a path.
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
