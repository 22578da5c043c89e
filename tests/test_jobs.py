"""Tests that jobs are discoverable and documented in both the CLI help and the README."""

from pathlib import Path

import pytest

from rentfold.__main__ import main
from rentfold.jobs import discover_jobs


def test_help_text_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert {
        "neighborhood_profile",
        "fair_rent_model",
        "silver_incremental",
    } < discover_jobs().keys()
    assert all(
        f"{name}\n      {job.__doc__}" in help_text
        for name, job in discover_jobs().items()
    )


def test_rejects_unknown_job_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["query", "stream_table", "--data", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
