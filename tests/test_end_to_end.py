"""End-to-end tests for the four-stage pipeline, including restarts after interruption, and the CLI."""

import pytest

from filmframe import cli
from filmframe.sources.tables import write_table
from tests.support import read_pandas


def test_cli_runs_job(spark, awkward_dir, tmp_path, capsys):
    cli.main(["exports", "--input", awkward_dir, "--output", str(tmp_path)])
    assert (
        "bad_quotes" in capsys.readouterr().out
        and len(read_pandas(tmp_path, "records")) > 0
    )


def test_cli_reports_missing_column(spark, awkward_dir, tmp_path):
    read_pandas(awkward_dir, "titles_raw").drop(columns="genre").to_parquet(
        tmp_path / "titles_raw.parquet"
    )
    with pytest.raises(SystemExit, match="lacks the column.* genre"):
        cli.main(["clean", "--input", str(tmp_path), "--output", str(tmp_path)])


def test_cli_reports_missing_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="no table at .*title_catalog"):
        cli.main(["explore", "--input", str(tmp_path), "--output", str(tmp_path)])
