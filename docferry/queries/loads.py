"""Queries that load relational tables, feeds and imports as documents and validate the loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
)

from docferry.functions.tags import to_tag_array, format_tags
from docferry.jobs import loads, migrations
from docferry.jobs.merging import read_outcomes
from docferry.operators import encoding, loading
from docferry.operators.collections import explode_collections
from docferry.plans.joins import salted_join
from docferry.plans.latest import latest_per_key
from docferry.plans.scratch import new_scratch_path
from docferry.sources import sinks
from docferry.sources.tables import (
    FEED_SCHEMA,
    IMPORT_SCHEMA,
    collection_scan,
    read_documents,
    read_table,
    table_path,
)

LAST_LOAD = "2025-01-01 00:00:00"
EMPLOYEE_MEMBERS = ("employee_id", "last_name", "job_title", "salary")
SALES_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)


def key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the document URI for each row of the employee view."""
    keyed = encoding.key_rows(read_table(spark, data_dir, "employees"))
    return keyed.select("uri", "first_name", "last_name", "modified_at")


def generate_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique random URI to each feed row."""
    feed = encoding.generate_uris(read_table(spark, data_dir, "json_feed", FEED_SCHEMA))
    return feed.select("uri", "source", "payload")


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each employee row as a flat JSON object with string values."""
    employees = read_table(spark, data_dir, "employees")
    return encoding.rows_to_json(employees).select("employee_id", "content")


def rows_to_typed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each employee row as a JSON object, preserving types and nulls."""
    employees = read_table(spark, data_dir, "employees")
    return encoding.rows_to_typed_json(employees).select("employee_id", "content")


def employee_view_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest row for each employee as a flat document."""
    target = new_scratch_path(spark, "employees")
    loads.load_view(
        spark, table_path(data_dir, "employees"), target, newest_by="modified_at"
    )
    return read_documents(spark, target).select("uri", "content")


def save_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each employee's latest pay record, keyed by `employee_id` and tagged by `reason`."""
    target = new_scratch_path(spark, "pay")
    sinks.save_rows(
        read_table(spark, data_dir, "pay_history"),
        target,
        collection=["pay", col("reason")],
        key="employee_id",
        order_by=["effective_date", "pay_id"],
    )
    return read_documents(spark, target).select(
        "uri", "content", format_tags().alias("tags")
    )


def save_rows_then_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save customers tagged by market segment, then count the saved documents per collection."""
    target = new_scratch_path(spark, "customers")
    customers = read_table(spark, data_dir, "customer")
    sinks.save_rows(customers, target, ["customer", col("c_mktsegment")], unique=True)
    return (
        explode_collections(read_documents(spark, target), "uri")
        .groupBy("collection")
        .agg(
            count("*").alias("n_docs"),
            F.min("uri").alias("first_uri"),
            F.max("uri").alias("last_uri"),
        )
    )


def read_saved_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the store sorted by collection tags, then read back only the disputed documents."""
    target = new_scratch_path(spark, "collections")
    sinks.Sink(target, by_collection=True).write(read_documents(spark, data_dir))
    disputed = collection_scan(spark, target, "disputed")
    return disputed.select(
        "uri", "content", format_tags().alias("tags"), "host", "shard"
    )


def save_nested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save deliveries with nested structs and arrays, then rebuild the rows from the saved JSON."""
    target = new_scratch_path(spark, "deliveries")
    deliveries = read_table(spark, data_dir, "deliveries")
    sinks.save_rows(deliveries, target, "delivery", typed=True, unique=True)

    saved_docs = collection_scan(spark, target, "delivery").select("uri", "content")
    total_qty = aggregate(
        array_compact("parcels.qty"),
        lit(None).cast("bigint"),
        lambda acc, qty: coalesce(acc, lit(0)) + qty,
    )
    return encoding.typed_json_to_rows(saved_docs, deliveries.schema).select(
        "uri",
        "content",
        "vendor_uri",
        "shipped_at",
        "insured",
        "weight_kg",
        col("destination").isNotNull().alias("has_destination"),
        "destination.city",
        "destination.postal_code",
        array_size("parcels").alias("n_parcels"),
        get("parcels", 0)["sku"].alias("first_sku"),
        total_qty.alias("total_qty"),
    )


def relational_to_nested_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one denormalized document per employee, with department name and nested pay history."""
    view = read_table(spark, data_dir, "employees")
    reject_reason = loading.key_reject_reason(view)
    order_columns = ["modified_at", "department_id", "last_name"]
    valid = view.filter(reject_reason.isNull()).select("employee_id", *order_columns)
    latest = latest_per_key(valid, ["employee_id"], order_columns)
    departments = read_table(spark, data_dir, "departments").select(
        "department_id", "name"
    )
    joined = salted_join(
        latest, departments, ["department_id"], "left", ["employee_id"], valid
    )
    employees = encoding.nest_rows_as_json(
        joined.select("employee_id", "last_name", col("name").alias("department")),
        read_table(spark, data_dir, "pay_history"),
        key="employee_id",
        name="pay",
        columns=["effective_date", "rate", "reason"],
        order_by=["effective_date", "pay_id"],
    )

    target = new_scratch_path(spark, "employees")
    docs = employees.select(
        concat(lit("/employees/"), encoding.row_key(employees), lit(".json")).alias(
            "uri"
        ),
        "content",
        to_tag_array("employee").alias("collections"),
        col("n_children").cast("int").alias("n_pay"),
    )
    sink = sinks.Sink(
        target, mode="upsert", quarantine=True, load="employees", keep=["n_pay"]
    )
    sink.write(docs, loading.build_reject_records(view, reject_reason))
    return read_documents(spark, target).select("uri", "content", "n_pay")


def migrate_relational_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the seven sales tables into a single database, with one collection per table."""
    target = new_scratch_path(spark, "sales")
    return migrations.migrate_schema(
        spark, SALES_TABLES, target, data_dir, keyless=["lineitem"]
    )


def save_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the feed's valid payloads unchanged to the `feed` collection under random URIs."""
    target = new_scratch_path(spark, "feed")
    loads.load_json(spark, table_path(data_dir, "json_feed"), target, "feed")
    return read_documents(spark, target).select(
        "uri", "content", format_tags().alias("collection")
    )


def save_keyed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the latest valid record for each imported URI to a new database, tagged by source."""
    target = new_scratch_path(spark, "imports")
    imports = read_table(spark, data_dir, "doc_imports", IMPORT_SCHEMA)
    sinks.save_keyed_documents(
        imports, "uri", "content", target, col("source"), "exported_at", quarantine=True
    )
    return read_documents(spark, target).select(
        "uri", "content", format_tags().alias("tags")
    )


def migrate_keyed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate imports from other databases, merge them with the store and return the result."""
    target = new_scratch_path(spark, "merged")
    migrations.migrate_documents(
        spark, table_path(data_dir, "doc_imports"), target, store=data_dir
    )
    return read_outcomes(spark, target).select(
        "uri", "content", format_tags().alias("tags"), "outcome"
    )


def upsert_by_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the employees modified since the last load and return the merged store."""
    target = new_scratch_path(spark, "merged")
    loads.sync_view(
        spark,
        table_path(data_dir, "employees"),
        target,
        collection="employee",
        modified="modified_at",
        columns=EMPLOYEE_MEMBERS,
        since=LAST_LOAD,
        store=data_dir,
    )
    return read_outcomes(spark, target).select("uri", "content", "outcome")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the imports a load would accept or reject per source; save the rejects for repair."""
    imports = read_table(spark, data_dir, "doc_imports", IMPORT_SCHEMA)
    report, rejects = loading.load_report(imports, by="source")
    rejects.write.parquet(new_scratch_path(spark, "rejects"))
    return report


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys in the employee view that would cause a load to drop rows."""
    return loading.key_collision_audit(read_table(spark, data_dir, "employees"))


def reconcile_view_with_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify employee documents as matching, missing, orphaned or stale relative to the view."""
    view = read_table(spark, data_dir, "employees")
    docs = collection_scan(spark, data_dir, "employee")
    return loading.reconcile(view, docs, ["last_name", "job_title", "salary"])


def doubled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate documents created by rerunning loads that generate random URIs."""
    return loading.find_duplicate_documents(read_documents(spark, data_dir))
