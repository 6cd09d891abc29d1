"""Tests for the command-line interface."""

import inspect
from unittest import mock

import pytest

from duewatch import cli
from tests.helpers import (
    ts_at,
    to_multiset,
    deliver,
    make_person,
    make_receivable,
    write_tables,
)


@pytest.fixture
def run(spark):
    with mock.patch.object(cli, "build_session", return_value=spark):
        yield lambda *args: cli.main(list(map(str, args)))


def test_batch_job_accepts_paths_and_as_of_date(spark, run, tmp_path, capsys):
    receivables = [
        make_receivable("early"),
        make_receivable("late", data_vencimento="2025-03-01"),
    ]
    data_dir = write_tables(
        tmp_path / "in", receivables=receivables, people=[make_person("c1", "Ana")]
    )
    run(
        "overdue_snapshot",
        "--data-dir",
        data_dir,
        "--output",
        tmp_path,
        "--as-of",
        "2025-02-01",
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/snapshot"), "ID") == to_multiset(
        [("early",)]
    )
    assert "Ana" in capsys.readouterr().out


def test_streaming_job_accepts_paths_and_pacing_options(spark, run, tmp_path):
    deliver(tmp_path / "in", "change_events", [(1, ts_at(0)), (1, ts_at(3))])
    path_args = [
        "--inbox",
        tmp_path / "in",
        "--output",
        tmp_path,
        "--save",
        tmp_path / "saved",
    ]
    run("stream_throttle", *path_args, "--debounce", 2, "--cooldown", 30, "--closing")
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/saved"), "fired_at"
    ) == to_multiset([(ts_at(2),), (ts_at(32),)])


@pytest.mark.parametrize(
    "arguments, missing",
    [
        (["top_debtors", "--data-dir", "x"], "--as-of"),
        (["stream_changes", "--inbox", "x"], "--output"),
    ],
)
def test_missing_required_option_exits_with_error(run, capsys, arguments, missing):
    with pytest.raises(SystemExit):
        run(*arguments)
    assert f"required: {missing}" in capsys.readouterr().err


def test_required_entry_point_parameters_have_cli_options():
    for name, function in cli.get_entry_points().items():
        _, *parameters = inspect.signature(function).parameters.values()
        assert {
            p.name for p in parameters if p.default is p.empty
        } <= cli._OPTIONS.keys(), name
