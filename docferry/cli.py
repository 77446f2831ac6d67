"""Command-line interface: `python -m docferry JOB --option value`, also usable via `spark-submit`.

A job's options are derived from its function signature. They can also be set in a TOML settings
file, at the top level or in a table named after the job, alongside the `[jdbc]` and `[spark]`
tables. Command-line arguments override the file. Table-valued options, such as mappings or rules,
are passed on the command line as the path to a TOML file.
"""

import argparse
import inspect
import json
import logging
import tomllib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from docferry.jobs import (
    analytics,
    credit,
    databases,
    loads,
    merging,
    migrations,
    screening,
    sequences,
    streams,
    upkeep,
)
from docferry.session import build_session
from docferry.sources.jdbc import JdbcConnection

JOBS: dict[str, Callable] = {
    "count": analytics.count_collection,
    "collections": analytics.list_collections,
    "query": analytics.query_collection,
    "query-members": databases.query_members,
    "read": databases.read_collection,
    "fetch": databases.fetch,
    "validate": analytics.validate_collection,
    "ledger": databases.list_loads,
    "read-batches": analytics.read_in_batches,
    "profile": analytics.profile_paths,
    "search": analytics.search,
    "export": analytics.export_collection,
    "create": databases.create_database,
    "load-sources": sequences.load_sources,
    "load-changes": databases.load_changes,
    "load-view": loads.load_view,
    "load-nested": loads.load_nested,
    "sync-view": loads.sync_view,
    "load-json": loads.load_json,
    "load-files": loads.load_json_files,
    "restore": loads.restore_export,
    "load-feed": loads.load_feed,
    "migrate-documents": migrations.migrate_documents,
    "migrate-screened": screening.migrate_screened,
    "enforce-rules": screening.enforce_rules,
    "lift-rules": screening.lift_rules,
    "broken-rules": screening.list_broken_rules,
    "retry-rejects": screening.retry_rejects,
    "migrate-schema": migrations.migrate_schema,
    "migrate-mapping": migrations.migrate_by_mapping,
    "sync-mapping": migrations.sync_by_mapping,
    "diff-migration": migrations.diff_migration,
    "merge-results": merging.merge_results,
    "transform": migrations.transform_collection,
    "apply-changes": migrations.apply_changes,
    "compact-changes": migrations.compact_changes,
    "compact-history": databases.compact_history,
    "restore-instant": databases.restore_instant,
    "reorganize": upkeep.reorganize_database,
    "compact": upkeep.compact_database,
    "rebalance": upkeep.rebalance_database,
    "changes": upkeep.list_changes,
    "undo-load": upkeep.undo_load,
    "keep-history": upkeep.keep_history,
    "rewind": upkeep.rewind,
    "evaluate": credit.evaluate_classifier,
    "train": credit.train_model,
    "score": credit.score_applications,
    "classify-documents": credit.classify_documents,
    "stream-json": streams.stream_json,
    "stream-monitor": streams.stream_monitor,
    "stream-replica": streams.stream_replica,
    "stream-changes": streams.stream_changes,
    "stream-counts": streams.stream_counts,
    "stream-matches": streams.stream_matches,
    "stream-scores": streams.stream_scores,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    try:
        cli_args = vars(parser.parse_args(argv))
        name = cli_args["job"]
        settings = _read_settings(cli_args.get("settings"))
        job_kwargs = _resolve_arguments(name, cli_args, settings)
    except (OSError, TypeError, ValueError) as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("docferry").setLevel(logging.INFO)
    spark = build_session(f"docferry {name}", settings.get("spark"))
    _output_result(
        JOBS[name](spark, **job_kwargs), cli_args["show"], cli_args.get("output")
    )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [p for p in parameters if p.name not in ("spark", "jdbc")]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_argparse_kwargs(annotation: object) -> dict:
    """Return the `add_argument` keyword arguments for an option with this type annotation."""
    if annotation is bool:
        return {"action": "store_true"}
    if annotation in (int, int | None):
        return {"type": int}
    if annotation in (Mapping, Mapping | None):
        return {"type": _read_settings, "metavar": "TOML"}
    if annotation == Sequence[Mapping]:
        return {**_get_argparse_kwargs(Mapping), "nargs": "+"}
    return {"nargs": "+"} if annotation == Sequence[str] else {}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docferry")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name,
            help=summary,
            description=inspect.getdoc(job),
            argument_default=argparse.SUPPRESS,
        )
        for option in _get_job_parameters(job):
            help_text = (
                "required"
                if option.default is option.empty
                else f"default: {option.default}"
            )
            job_parser.add_argument(
                _to_cli_flag(option.name),
                help=help_text,
                **_get_argparse_kwargs(option.annotation),
            )
        job_parser.add_argument(
            "--settings", help="a TOML file with any of these options"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        job_parser.add_argument(
            "--output", help="a new Parquet path for the whole result table"
        )
    return parser


def _read_settings(path: str | None) -> dict:
    if path is None:
        return {}
    with open(path, "rb") as file:
        return tomllib.load(file)


def _resolve_arguments(name: str, cli_args: dict, settings: dict) -> dict:
    job = JOBS[name]
    options = {option.name: option for option in _get_job_parameters(job)}
    job_settings = settings.get(name, {})
    if unknown := sorted(set(job_settings) - set(options)):
        raise ValueError(f"{name} has no option {', '.join(unknown)}")

    global_settings = {
        key: value for key, value in settings.items() if not isinstance(value, dict)
    }
    job_kwargs = {
        key: value
        for key, value in {**global_settings, **job_settings, **cli_args}.items()
        if key in options
    }
    required = (
        key for key, option in options.items() if option.default is option.empty
    )
    if missing := [_to_cli_flag(key) for key in required if not job_kwargs.get(key)]:
        raise ValueError(
            f"{name} needs {' and '.join(missing)}, as options or settings"
        )
    if "jdbc" in settings and "jdbc" in inspect.signature(job).parameters:
        job_kwargs["jdbc"] = JdbcConnection(**settings["jdbc"])
    return job_kwargs


def _output_result(result: object, n_rows: int, output: str | None) -> None:
    match result:
        case DataFrame() if output:
            result.write.parquet(output)
        case DataFrame():
            result.show(n_rows, truncate=100)
        case credit.Evaluation(sample, metrics):
            sample.show(n_rows)
            _output_result(metrics, n_rows, output)
        case analytics.Validation(counts, violations):
            _output_result(counts, n_rows, output)
            _output_result(violations, n_rows, output)
        case tuple():
            print(json.dumps(result._asdict()))
        case int():
            print(json.dumps({"rows": result}))
