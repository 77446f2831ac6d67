"""Queries that parse, search, join and transform the JSON content of stored documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrays_overlap,
    col,
    concat,
    count,
    json_object_keys,
    lit,
    sort_array,
    substring,
    when,
)

from docferry.operators import extraction, inference, profiling
from docferry.operators.collections import collection_filter
from docferry.operators.encoding import rows_to_documents, typed_json_to_rows
from docferry.operators.extraction import Member
from docferry.operators.rewriting import transform_documents
from docferry.operators.search import Search, ranked_search, word_query
from docferry.plans.latest import latest_per_key
from docferry.plans.scratch import materialize, new_scratch_path
from docferry.sources.sinks import Sink
from docferry.sources.tables import collection_scan, read_documents, read_table

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
VENDOR_NAME = Member("name", "string")


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top-level JSON type (or `invalid`), child count and `type` field."""
    return extraction.describe_documents(read_documents(spark, data_dir))


def query_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active vendors in the freight or tools category with a rating of at least 4."""
    has_category = arrays_overlap("categories", lit(["freight", "tools"]))
    vendors = extraction.query_documents(
        read_documents(spark, data_dir),
        fields={"active": "boolean", "rating": "double", "categories": "array<string>"},
        condition=col("active") & (col("rating") >= 4) & has_category,
        collection="vendor",
    )
    return vendors.select("uri", "content")


def documents_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract invoice fields into a typed table."""
    fields = {
        "invoice_id": Member("invoiceId", "bigint"),
        "buyer_id": Member("buyerId", "bigint"),
        "vendor_uri": Member("vendor", "string"),
        "issued": "date",
        "total": MONEY,
        "paid": "boolean",
        "lines": "array<variant>",
    }
    invoices = extraction.documents_to_rows(
        read_documents(spark, data_dir), fields, "invoice"
    )
    return invoices.withColumn("n_lines", array_size("lines")).drop("lines")


def document_array_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode invoice line items into a typed child table."""
    fields = {"sku": "string", "qty": "bigint", "price": MONEY}
    docs = read_documents(spark, data_dir)
    return extraction.document_array_to_rows(
        docs, "lines", fields, "line_no", "invoice"
    )


def documents_to_inferred_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert invoices to a table, inferring the schema from the entire collection."""
    return inference.documents_to_inferred_table(
        read_documents(spark, data_dir), "invoice"
    )


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values and documents for each JSON path and value type in the store."""
    return profiling.json_path_profile(read_documents(spark, data_dir))


def word_query_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain both "certified" and "freight" but not "Überland"."""
    return word_query(
        read_documents(spark, data_dir), Search.of("certified freight -überland")
    )


def ranked_document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for certified freight or "on-site", excluding Überland, and rank by relevance."""
    search = Search.of('certified freight OR "on-site" -überland')
    return ranked_search(read_documents(spark, data_dir), search)


def top_documents_per_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by `total` in each collection."""
    return extraction.top_documents(read_documents(spark, data_dir), "total", MONEY)


def enrich_rows_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each delivery with the name and city from its vendor's document."""
    deliveries = read_table(
        spark, data_dir, "deliveries", "delivery_id bigint, vendor_uri string"
    )
    fields = {
        "vendor_name": VENDOR_NAME,
        "vendor_city": Member("address.city", "string"),
    }
    enriched = extraction.enrich_rows(
        deliveries,
        read_documents(spark, data_dir),
        "vendor_uri",
        fields,
        ["delivery_id"],
    )
    return enriched.drop("vendor_uri")


def join_documents_with_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum invoice totals by the buyer's department, with one extra row for unknown departments.

    Invoices are pre-aggregated by buyer, then by department, to avoid key skew in each join.
    """
    fields = {"employee_id": Member("buyerId", "bigint"), "total": MONEY}
    invoices = extraction.documents_to_rows(
        read_documents(spark, data_dir), fields, "invoice"
    )
    employees = read_table(spark, data_dir, "employees")
    latest_employees = latest_per_key(
        employees.select("employee_id", "modified_at", "department_id"),
        ["employee_id"],
        ["modified_at", "department_id"],
    )
    agg_exprs = (F.sum("n_invoices").alias("n_invoices"), F.sum("total").alias("total"))
    department_totals = (
        invoices.groupBy("employee_id")
        .agg(count("*").alias("n_invoices"), F.sum("total").alias("total"))
        .join(latest_employees, "employee_id", "left")
        .groupBy("department_id")
        .agg(*agg_exprs)
    )

    name_col = col("name")
    departments = read_table(spark, data_dir, "departments").select(
        "department_id", name_col
    )
    unknown_department = spark.range(1, numPartitions=1).select(
        lit(0).alias("n_invoices")
    )
    return (
        department_totals.join(departments, "department_id", "full")
        .unionByName(unknown_department, allowMissingColumns=True)
        .groupBy(
            when(name_col.isNotNull(), col("department_id")).alias("department_id"),
            name_col.alias("department_name"),
        )
        .agg(*agg_exprs)
        .withColumn("total", col("total").cast(MONEY_SUM))
        .fillna(0, ["n_invoices", "total"])
    )


def save_collection_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save invoice totals per vendor and month to the `summary` collection and read them back."""
    docs = read_documents(spark, data_dir)
    fields = {
        "vendor_uri": Member("vendor", "string"),
        "issued": "date",
        "total": MONEY,
    }
    month = substring(col("issued").cast("string"), 1, 7).alias("issue_month")
    monthly_totals = materialize(
        extraction.documents_to_rows(docs, fields, "invoice")
        .dropna(subset=["vendor_uri", "issued"])
        .groupBy("vendor_uri", month)
        .agg(count("*").alias("n_invoices"), F.sum("total").alias("total"))
        .fillna(0, ["total"])
    )
    summaries = extraction.enrich_rows(
        monthly_totals,
        docs,
        "vendor_uri",
        {"vendor_name": VENDOR_NAME},
        ["issue_month"],
    ).drop("has_document")

    target = new_scratch_path(spark, "summaries")
    uri = concat(lit("/summaries/"), "issue_month", "vendor_uri")
    sink = Sink(target, mode="append", replacing="summary")
    sink.write(rows_to_documents(summaries, uri, "summary", typed=True))
    saved_docs = collection_scan(spark, target, "summary").select("uri", "content")
    return typed_json_to_rows(saved_docs, summaries.schema).drop("content")


def transform_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate vendors and invoices to schema version 2: drop `taxNo`, rename `note` to `remark`."""
    docs = collection_filter(
        read_documents(spark, data_dir), any_of=["vendor", "invoice"]
    )
    migrated = transform_documents(
        docs, drop=["taxNo"], rename={"note": "remark"}, assign={"schemaVersion": 2}
    )
    target = new_scratch_path(spark, "migrated")
    Sink(target, keep=["rewritten"]).write(migrated)
    field_names = array_join(sort_array(json_object_keys("content")), ",")
    return read_documents(spark, target).select(
        "uri",
        "content",
        "rewritten",
        when(col("rewritten"), field_names).alias("members"),
    )
