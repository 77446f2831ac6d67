import json
import shutil
from collections import Counter

import pytest

from docferry import cli
from docferry.sources.tables import collection_scan, read_documents
from tests.support import is_strict_json, read_rows, collect_sorted, write_parquet

FEED_FILE = "json_feed.parquet"


@pytest.fixture
def run(spark, monkeypatch, capsys):
    def run(*args) -> str:
        monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_reports_missing_required_options(run, capsys, job):
    with pytest.raises(SystemExit):
        run(job)
    assert f"{job} needs --" in capsys.readouterr().err


def test_load_then_count(spark, run, sample_dir, target):
    source = f"{sample_dir}/departments.parquet"
    report = run(
        "load-view",
        "--source",
        source,
        "--target",
        target,
        "--collection",
        "department",
    )
    assert json.loads(report) == {"written": 40, "rejected": 0}
    count_output = run("count", "--database", target, "--collection", "department")
    assert "|department| NULL|    40|" in count_output


def test_cli_args_override_settings_file(spark, run, sample_dir, tmp_path):
    settings_path = tmp_path / "job.toml"
    settings_path.write_text(
        f'database = "{sample_dir}"\n[count]\ncollection = "a"\nas_of = 2025-02-15\n'
    )
    run(
        "count",
        "--settings",
        settings_path,
        "--collection",
        "b",
        "--output",
        tmp_path / "out",
    )
    ((collection, as_of, n_docs),) = collect_sorted(
        spark.read.parquet(str(tmp_path / "out"))
    )
    assert (collection, str(as_of), n_docs) == ("b", "2025-02-15 00:00:00", 0)


def test_rejects_unknown_setting(run, capsys, tmp_path):
    settings_path = tmp_path / "job.toml"
    settings_path.write_text('[count]\ncolection = "a"\n')
    with pytest.raises(SystemExit):
        run("count", "--settings", settings_path)
    assert "no option colection" in capsys.readouterr().err


def test_list_option_accepts_multiple_values(spark, run, sample_dir, target):
    table_args = ["--tables", "region", "nation"]
    run("migrate-schema", "--source", sample_dir, *table_args, "--target", target)
    assert read_documents(spark, target).count() == 30


def test_query_as_of_timestamp(spark, run, sample_dir, tmp_path):
    field_args = ["--fields", "rating:decimal(3,1)", "address.city:string"]
    filter_args = [
        "--where",
        "rating = 5 AND address_city IS NOT NULL",
        "--as-of",
        "2025-02-15",
    ]
    run(
        "query",
        "--database",
        sample_dir,
        *field_args,
        *filter_args,
        "--output",
        tmp_path / "out",
    )
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert rows and all(row.rating == 5 for row in rows)
    assert all(
        json.loads(row.content)["address"]["city"] == row.address_city for row in rows
    )


def test_export_restore_and_read_in_batches(spark, run, sample_dir, tmp_path, target):
    collection_args = ["--collection", "attachment"]
    export_dir = tmp_path / "files"
    run("export", "--database", sample_dir, *collection_args, "--target", export_dir)
    run("restore", "--source", export_dir, "--target", target)
    columns = ["uri", "content", "collections", "host"]
    original_rows = collect_sorted(
        collection_scan(spark, sample_dir, "attachment"), *columns
    )
    assert collect_sorted(read_documents(spark, target), *columns) == original_rows

    output_args = ["--output", tmp_path / "batches"]
    run(
        "read-batches",
        "--database",
        target,
        *collection_args,
        "--batch-size",
        10,
        *output_args,
    )
    batches = spark.read.parquet(str(output_args[1])).collect()
    assert sorted(batch.batch_position for batch in batches) == [
        *range(1, len(batches) + 1)
    ]
    assert sorted((batch.host, batch.n_docs) for batch in batches) == sorted(
        (host, min(10, size - start))
        for host, size in Counter(row[-1] for row in original_rows).items()
        for start in range(0, size, 10)
    )


def test_streaming_job_stops_after_processing_available_data(
    spark, run, sample_dir, tmp_path, target
):
    shutil.copytree(
        sample_dir, tmp_path / "inbox", ignore=lambda _, names: {*names} - {FEED_FILE}
    )
    for _ in range(2):
        run("stream-json", "--source", tmp_path / "inbox", "--target", target)
    payloads = (row["payload"] for row in read_rows(sample_dir, "json_feed"))
    assert read_documents(spark, target).count() == sum(map(is_strict_json, payloads))


def test_evaluate_prints_twenty_predictions_and_metrics(run, sample_dir):
    output = run("evaluate", "--source", f"{sample_dir}/credit_ratings.parquet")
    predictions, metrics = output.split("\n\n")[:2]
    assert "creditamount|label|prediction" in predictions and "|    20|" in predictions
    assert "micro_precision" in metrics and "micro_recall" in metrics


def test_load_nested_then_transform_in_place(spark, run, tmp_path, target):
    people_path = write_parquet(
        tmp_path / "p.parquet", [(1, "a"), (None, "b")], "id int, name string"
    )
    pay_path = write_parquet(
        tmp_path / "c.parquet", [(1, 9), (1, 7), (2, 0)], "id int, rate int"
    )
    target_args = "--target", target, "--collection", "people"
    nesting_args = "--children", pay_path, "--name", "pay", "--order-by", "rate"
    report = run("load-nested", "--source", people_path, *target_args, *nesting_args)
    assert json.loads(report) == {"written": 1, "rejected": 1}
    transform_args = "--drop", "id", "--rename", "name=who", "--assign", "v=[2]"
    run("transform", "--database", target, *target_args, *transform_args)
    assert collect_sorted(read_documents(spark, target), "uri", "content") == [
        ("1", '{"who":"a","pay":[{"rate":7},{"rate":9}],"v":[2]}')
    ]

    run(
        "load-view", "--source", people_path, *target_args, "--typed", "--by-collection"
    )
    assert (
        collection_scan(spark, target, "people").first().content
        == '{"id":1,"name":"a"}'
    )
    assert "|     1|" in run(
        "count", "--database", target, *target_args[2:], "--version", 1
    )


def test_declarative_jobs_run_from_shared_settings_file(
    spark, run, sample_dir, tmp_path, target
):
    settings_path = tmp_path / "jobs.toml"
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text('name = "number"')
    settings_path.write_text(f"""
        target = "{target}"
        database = "{target}"

        [migrate-mapping]
        source = "{sample_dir}"
        mapping = {{ table = "region", uri = "/r/{{}}", members = {{ name = "r_name" }} }}

        [[load-sources.loads]]
        name = "departments"
        kind = "view"
        source = "{sample_dir}/departments.parquet"
        """)
    assert (
        json.loads(run("migrate-mapping", "--settings", settings_path))["written"] == 5
    )
    assert "|departments|" in run("load-sources", "--settings", settings_path)
    assert "|    45|" in run("ledger", "--settings", settings_path)
    assert '{"name":' in run(
        "fetch", "--settings", settings_path, "--uris", "/r/1", "absent"
    )
    counts, table = run(
        "validate", "--settings", settings_path, "--rules", rules_path
    ).split("\n", 1)
    assert json.loads(counts) == {"checked": 45, "conforming": 0, "failing": 45}
    assert "wrong_kind" in table
