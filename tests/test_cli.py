"""Tests for the command-line interface."""

import json

import pytest

from spotledger import cli
from tests.samples import make_spot, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_prints_report_to_stdout(tmp_path, capsys):
    assert (
        cli.main(["drop_audit", str(write_tables(tmp_path, raw_spots=[make_spot()]))])
        == 0
    )
    assert "a.csv" in capsys.readouterr().out


def test_failed_job_prints_error_to_stderr(tmp_path, capsys):
    assert cli.main(["discover_exports", str(write_tables(tmp_path))]) == 1
    assert "No .csv export" in capsys.readouterr().err
