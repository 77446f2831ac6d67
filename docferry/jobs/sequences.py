"""Sequential, config-driven loading of multiple sources into one database."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docferry.jobs.databases import load_changes
from docferry.jobs.loads import load_json, load_json_files, load_view
from docferry.jobs.migrations import migrate_by_mapping, migrate_documents
from docferry.jobs.screening import migrate_screened
from docferry.sources.database import Database
from docferry.sources.jdbc import JdbcConnection
from docferry.sources.ledger import audit_loads, get_load_versions

JOBS_BY_KIND: dict[str, Callable] = {
    "json": load_json,
    "files": load_json_files,
    "view": load_view,
    "documents": migrate_documents,
    "screened": migrate_screened,
    "mapping": migrate_by_mapping,
    "changes": load_changes,
}


def load_sources(
    spark: SparkSession,
    target: str,
    loads: Sequence[Mapping],
    jdbc: JdbcConnection | None = None,
) -> DataFrame:
    """Commit a list of loads in order, then audit each one against the target database.

    Each load has a `name`, a `kind` (json, files, view, documents, screened, mapping or changes)
    and that job's options. All load configs are validated before the first one runs. Loads already
    in the ledger are skipped, so a rerun is idempotent and resumes where the last run stopped.
    """
    steps = {
        load.get("name"): _build_step(spark, target, dict(load), jdbc) for load in loads
    }
    if not loads or not all(steps) or len(steps) < len(loads):
        raise ValueError("There must be loads, and each needs a name of its own")
    completed = (
        get_load_versions(spark, target, list(steps))
        if Database(spark, target).version
        else {}
    )
    for name, step in steps.items():
        if name not in completed:
            step()
    return audit_loads(spark, target, list(steps))


def _build_step(
    spark: SparkSession, target: str, options: dict, jdbc: JdbcConnection | None
) -> Callable:
    if (job := JOBS_BY_KIND.get(options.pop("kind", None))) is None:
        raise ValueError(
            f"The load {options.get('name')} needs a kind: {', '.join(JOBS_BY_KIND)}"
        )
    signature = inspect.signature(job)
    if "jdbc" in signature.parameters:
        options["jdbc"] = jdbc
    try:
        signature.bind(spark, target=target, **options)
    except TypeError as exc:
        raise ValueError(f"The load {options.get('name')} is wrong: {exc}") from None
    return partial(job, spark, target=target, **options)
