"""Move data between tables and JSON document collections, and analyse both, with Spark.

This module exports the core API. See the README for an overview of the subpackages.
"""

from docferry.ml.evaluation import fit_with_holdout, precision_recall
from docferry.ml.features import (
    assemble_features,
    cast_to_double,
    fit_label_index,
    index_labels,
    train_test_split,
)
from docferry.ml.forest import Forest, ForestSettings, predict, train_forest
from docferry.ml.results import save_predictions
from docferry.operators.batches import (
    assign_batches,
    batch_manifest,
    interleave_batches,
)
from docferry.operators.collections import (
    collection_count,
    collection_filter,
    collection_uris,
    fetch_by_uri,
    preview,
    tag_collections,
)
from docferry.operators.differences import member_differences
from docferry.operators.encoding import (
    generate_uris,
    key_rows,
    rows_to_json,
    rows_to_typed_json,
)
from docferry.operators.extraction import (
    Member,
    documents_to_rows,
    parse_documents,
    query_documents,
)
from docferry.operators.loading import load_report, upsert_by_uri
from docferry.operators.mapping import map_documents, map_tables
from docferry.operators.placement import place_documents
from docferry.operators.validation import Rule, with_violations
from docferry.operators.versions import snapshot_read
from docferry.sources.layout import Layout
from docferry.sources.ledger import read_ledger
from docferry.sources.sinks import (
    read_rejects,
    save_json,
    save_keyed_documents,
    save_rows,
)
from docferry.sources.tables import (
    collection_scan,
    fetch_documents,
    read_change_log,
    read_documents,
)

__all__ = [
    "Forest",
    "ForestSettings",
    "Layout",
    "Member",
    "Rule",
    "assemble_features",
    "assign_batches",
    "batch_manifest",
    "cast_to_double",
    "collection_count",
    "collection_filter",
    "collection_scan",
    "collection_uris",
    "documents_to_rows",
    "fetch_by_uri",
    "fetch_documents",
    "fit_label_index",
    "fit_with_holdout",
    "generate_uris",
    "index_labels",
    "interleave_batches",
    "key_rows",
    "load_report",
    "map_documents",
    "map_tables",
    "member_differences",
    "parse_documents",
    "place_documents",
    "precision_recall",
    "predict",
    "preview",
    "query_documents",
    "read_change_log",
    "read_documents",
    "read_ledger",
    "read_rejects",
    "rows_to_json",
    "rows_to_typed_json",
    "save_json",
    "save_keyed_documents",
    "save_predictions",
    "save_rows",
    "snapshot_read",
    "tag_collections",
    "train_forest",
    "train_test_split",
    "upsert_by_uri",
    "with_violations",
]
