"""Check each query that has reference SQL against it, on both sample and edge-case tables."""

import pytest

from docferry.queries import (
    batches,
    batches_sql,
    collections,
    collections_sql,
    credit,
    credit_sql,
    databases,
    databases_sql,
    documents,
    documents_sql,
    links,
    links_sql,
    loads,
    loads_sql,
    migrations,
    migrations_sql,
    upkeep,
    upkeep_sql,
    versions,
    versions_sql,
)
from tests.support import assert_matches_sql

MODULES = [
    (batches, batches_sql),
    (collections, collections_sql),
    (credit, credit_sql),
    (databases, databases_sql),
    (documents, documents_sql),
    (links, links_sql),
    (loads, loads_sql),
    (migrations, migrations_sql),
    (upkeep, upkeep_sql),
    (versions, versions_sql),
]

parametrize_queries = pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(getattr(query_module, name.lower()), statement, id=name.lower())
        for query_module, sql_module in MODULES
        for name, statement in vars(sql_module).items()
        if isinstance(statement, str)
        and "SELECT" in statement
        and not name.startswith("_")
    ],
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), sample_dir, statement)


@parametrize_queries
def test_matches_sql_on_edge_case_tables_without_broadcast(
    spark, cluster_like, awkward_dir, query, statement
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, statement)
