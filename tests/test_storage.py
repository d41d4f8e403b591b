"""Dataset tests: atomic commits, concurrent writers, setup, staging and teardown."""

import pytest

from quayside.loading.lifecycle import set_up, tear_down
from quayside.session import run_in_parallel
from quayside.storage.folders import Folder
from tests.building import make_df
from tests.comparing import collect_rows


def make_numbers_df(spark, *values):
    return make_df(spark, [(value,) for value in values], "n bigint")


def collect_sorted_values(df):
    return sorted(row[0] for row in collect_rows(df))


def test_only_one_concurrent_writer_can_publish_same_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "versions")).make()
    publish_results = run_in_parallel(
        spark, *(lambda n=n: folder.publish_text("1", str(n)) for n in range(8))
    )
    assert publish_results.count(True) == 1
    assert folder.read_text("1") == str(publish_results.index(True))


def test_repeated_setup_preserves_descriptions(spark, tmp_path):
    descriptions = {
        "description": "It's ${x} \\ é",
        "table_description": "Senders' \n${y} rows",
    }
    set_up(spark, "described", str(tmp_path), "t", **descriptions).store(
        "t", make_df(spark, [], "target_orders")
    )
    dataset = set_up(
        spark,
        "described_later",
        str(tmp_path),
        "t",
        **dict.fromkeys(descriptions, "Other")
    )
    assert (
        spark.catalog.getDatabase(dataset.name).description
        == descriptions["description"]
    )
    assert dataset.entry("t").description() == descriptions["table_description"]
    assert all(field.metadata["comment"] for field in dataset.entry("t").schema())


def test_teardown_removes_dataset_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    dataset_args = (spark, "named_by_caller", str(tmp_path))
    dataset = set_up(*dataset_args, "orders")
    assert [tear_down(*dataset_args), tear_down(*dataset_args)] == [None, None]
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]
    with pytest.raises(FileNotFoundError, match="dropped"):
        dataset.store("t", make_numbers_df(spark, 1))
