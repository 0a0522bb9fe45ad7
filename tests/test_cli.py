"""Tests for the CLI, using the small sample dataset."""

import gzip
import json
from datetime import date
from pathlib import Path

import pytest
from nightloom.cli import main
from nightloom.plans.nightly import default_manifest
from tests.support.compare import assert_rows_equal
from tests.support.fixtures import get_sample_folder

NOW = "1711823520"


@pytest.fixture
def inputs_with(spark, tmp_path):
    """Return a factory that builds a sample input folder with a manifest listing the given data objects."""

    def build(*data_objects: str) -> Path:
        folder = tmp_path / "inputs"
        default_manifest(spark, data_objects).write.parquet(
            str(folder / "feed_manifest.parquet")
        )
        for path in get_sample_folder("sf0.001").glob("*.parquet"):
            if path.stem != "feed_manifest":
                (folder / path.name).symlink_to(path.resolve())
        return folder

    return build


def test_order_tables_end_to_end(inputs_with, warehouse, tmp_path, capsys):
    path_args = [
        "--inputs",
        str(inputs_with("order_headers", "order_lines", "order_boms")),
        "--warehouse",
        warehouse.root,
    ]
    assert main(["status", *path_args, "--now", NOW]) == 1
    assert main(["nightly", *path_args, "--now", NOW, "--wide"]) == 0
    assert len(warehouse.table("wide_order_lines").read().columns) == 80
    assert main(["status", *path_args, "--now", NOW]) == 0
    assert main(["validate", *path_args]) == 0
    assert (
        main(["replicate", *path_args, "--replicas", str(tmp_path / "replicas")]) == 0
    )
    assert "order_lines delta_rows=0 reseeded=True" in capsys.readouterr().out

    warehouse.table("order_lines").rewrite(lambda df: df.limit(10))
    assert main(["validate", *path_args]) == 1
    assert "order_lines changed_keys_arrived error" in capsys.readouterr().out
    assert main(["unused", "--warehouse", warehouse.root]) == 0
    assert capsys.readouterr().out == ""


def test_loads_single_daily_report_by_run_date(inputs_with, warehouse):
    path_args = ["--inputs", str(inputs_with()), "--warehouse", warehouse.root]
    assert (
        main(["load", "app_event_lines", *path_args, "--run-date", "2024-03-31"]) == 0
    )
    assert_rows_equal(
        warehouse.table("app_event_lines").read().select("drop_date").distinct(),
        [date(2024, 3, 30)],
    )
    assert (
        main(["load", "app_event_lines", *path_args, "--run-date", "2030-01-01"]) == 1
    )
