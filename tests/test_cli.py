"""Test the command-line interface."""

import pytest

from starmart import cli
from starmart.catalog import JOBS
from tests.support.results import collect_sorted_rows
from tests.support.tables import write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


@pytest.mark.parametrize("name", JOBS)
def test_help_shows_job_docstring_summary(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert JOBS[name].__doc__.splitlines()[0] in capsys.readouterr().out


def test_passes_options_to_job_and_writes_result(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "in", raw_points=[{"line_no": 1, "ranking": 3}])
    result_dir = str(tmp_path / "result")
    assert (
        cli.main(
            ["points_dim", data_dir, "--season=2030/31", "--result-dir", result_dir]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(result_dir), "season_id") == [
        ("S2030-3",)
    ]
    assert "S2030-3" in capsys.readouterr().out


def test_missing_input_returns_dedicated_exit_code(tmp_path):
    assert cli.main(["star_schema_refresh", str(tmp_path)]) == cli.EXIT_INPUT_MISSING
