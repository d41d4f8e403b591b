"""CLI tests using synthetic input files."""

import json

import pytest

from quayside import cli
from tests.building import make_order_line, make_uploads


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test session and returns stdout with spaces removed."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_custom_schema_table_from_setup_to_query(run, tmp_path):
    fields = [
        {"name": "sku", "type": "STRING", "mode": "REQUIRED", "description": "Article"},
        {"name": "stock", "type": "INTEGER"},
        {"name": "loaded_at", "type": "TIMESTAMP"},
        {"name": "source_file", "type": "STRING"},
    ]
    (tmp_path / "fields.json").write_text(json.dumps(fields, indent=2))
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/stock.csv").write_text("sku,stock\nmug,3\njug,4\n")
    dataset_args = ("depot", tmp_path / "depot")

    setup_output = run(
        "setup", *dataset_args, "--table", "stock", "--fields", tmp_path / "fields.json"
    )
    assert "|sku|string|true|Article|" in setup_output
    run("watch", *dataset_args, tmp_path / "drop", "--table", "stock", "--key", "sku")
    assert "2rowsin1filesafter" in run(
        "compact", *dataset_args, "--table", "stock", "--key", "sku"
    )
    assert "|7|" in run("sql", *dataset_args, "SELECT sum(stock) FROM depot.stock")
    assert run("leftovers", *dataset_args).count("/tables/stock/") == 1


def test_ingest_and_audit(spark, run, tmp_path):
    input_paths = (tmp_path / "arrivals", tmp_path / "lines")
    for df, path in zip(
        make_uploads(spark, ("a.csv", [make_order_line("ORD-1")])), input_paths
    ):
        df.write.parquet(str(path))
    run("ingest", "shop", tmp_path / "shop", *input_paths, "--mode", "append")
    assert "|ORD-1|mug|1|2.5|North|gs://bucket/a.csv|" in run(
        "audit", "shop", tmp_path / "shop"
    )


def test_listing_and_running_jobs(spark, run, sample_dir, tmp_path):
    assert "top_k_orders:" in run("jobs")
    run("run", "top_k_orders", sample_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5


def test_load_file_query_all_rows_and_drop_dataset(spark, run, tmp_path):
    lines = [make_order_line(f"ORD-{n}", "long" * 30) for n in range(50)]
    (tmp_path / "a.csv").write_text("\n".join(["header", *lines]))
    dataset_args = ("outlet", tmp_path)
    query = "SELECT product_name, product_name FROM outlet.orders"
    run("setup", *dataset_args, "--description", "Outlet")
    run("load", *dataset_args, tmp_path / "a.csv")

    assert run("sql", *dataset_args, query).count("long" * 30) == 100
    assert run("sql", *dataset_args, query, "--limit", 3).count("long" * 30) == 6
    run("audit", *dataset_args, "--output", tmp_path / "audit")
    assert spark.read.parquet(str(tmp_path / "audit/files")).first()["row_count"] == 50
    assert run("drop", *dataset_args) == run("drop", *dataset_args) == ""
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a.csv", "audit"]
