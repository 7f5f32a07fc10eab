"""Tests for the CLI and the session's shared checkpoint directory."""

from __future__ import annotations

from datetime import timedelta
from unittest.mock import Mock

import pytest

from tallyhouse.cli import build_parser, main
from tallyhouse.plans import get_expected_sql
from tallyhouse.session import get_checkpoint_folder
from tests.support import assert_matches_sql, at


def test_options_are_parsed_as_plan_parameter_types():
    options = "--data-dir d --grace 1.5 --now 2024-10-01T07:00 --ask-to-delete"
    args = build_parser().parse_args(["orphan_file_cleanup", *options.split()])
    assert (args.grace, args.now) == (timedelta(minutes=90), at("10-01 07"))
    assert args.ask_to_delete and args.only is None


def test_defaults_to_current_time_and_no_replay():
    parser = build_parser()
    assert parser.parse_args(["partition_purge", "--data-dir", "d"]).now is None
    assert parser.parse_args(["dimension_sync", "--data-dir", "d"]).replay_at == ()


def test_plan_writes_result_to_output_dir(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.cli.build_session", lambda master: spark)
    output_dir = str(tmp_path / "result")
    main(["partition_listing", "--data-dir", sample_dir, "--output", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir),
        get_expected_sql("partition_listing"),
        sample_dir,
    )


def mock_cluster_session(settings: dict) -> Mock:
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=settings)


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_cluster_session({}))
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
