"""Tests for execution, failure handling and recovery of the dimension and fact jobs."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from starmart.plans import dimensions, jobs, refresh, upload_jobs
from starmart.plans.catalog_jobs import catalog_warehouse_build
from starmart.quality.rules import star_integrity_checks
from starmart.sources.inputs import INPUT_TABLES
from starmart.sources.schemas import RAW_TABLES
from starmart.storage.catalog_tables import register_table
from starmart.storage.scratch import discarding_intermediates, new_scratch_folder
from starmart.storage.warehouse import IncompleteTableError, Warehouse
from tests.support.faults import InjectedFailure, get_file_mtimes, settings, stop
from tests.support.results import assert_matches_sql_definition, collect_sorted_rows
from tests.support.tables import add_file, make_ball, make_match_line, write_tables


@pytest.fixture
def one_ball_dir(tmp_path):
    return write_tables(
        tmp_path / "in", raw_deliveries=[make_ball(1)], raw_matches=[make_match_line(1)]
    )


@pytest.fixture
def text_files_dir(tmp_path):
    """Write a synthetic tournament's four raw files, with one deliberately malformed delivery row."""
    file_contents = {
        "points_table.csv": "Ranking,Team,No Results,Net Run Rate\n2,Otters,,0.5\n5,Herons,1,\n",
        "matches.csv": "team1,match_number,venue,match_referee\r\n"
        + "Herons,1,Elsewhere,\r\n" * 300
        + 'Otters,1,"Mill Oval, Upton",\r\n',
        "deliveries.csv": "MATCH_ID,striker,bowler,batting_team,bowling_team,runs_off_bat\n"
        + "1,Ash,Cedar,Otters,Herons,4\n" * 300
        + '1,"Ash,Cedar,Otters,Herons,6\n',
        "stadiums.json": json.dumps(
            [{"venue": "Mill Oval, Upton", "state": "Ayr"}], indent=2
        ),
    }
    (tmp_path / "in" / "raw").mkdir(parents=True)
    for name, text in file_contents.items():
        (tmp_path / "in" / "raw" / name).write_bytes(text.encode())
    return str(tmp_path / "in")


def test_refresh_fails_fast_on_missing_inputs(spark, tmp_path):
    add_file(tmp_path / "in", "raw_deliveries", [make_ball(1)])
    with pytest.raises(refresh.MissingInputError) as exc_info:
        jobs.star_schema_refresh(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert len(exc_info.value.paths) == 3
    assert not (tmp_path / "out").exists()


def test_interrupted_refresh_resumes_without_rewriting_completed_tables(
    spark, messy_dir, tmp_path, monkeypatch
):
    for module, step, job in [
        (dimensions, "player_table", "dimension"),
        (refresh, "player_stats_table", "fact"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(
            refresh.JobFailedError
        ) as exc_info:
            patch.setattr(module, step, stop)
            jobs.star_schema_refresh(spark, messy_dir, str(tmp_path), run_id="nightly")
        assert exc_info.value.job == job
        assert isinstance(exc_info.value.__cause__, InjectedFailure)
        assert not (tmp_path / "player_stats").exists()
    committed_mtimes = get_file_mtimes(tmp_path / "deliveries")

    result_df = jobs.star_schema_refresh(
        spark, messy_dir, str(tmp_path), run_id="nightly"
    )

    assert get_file_mtimes(tmp_path / "deliveries") == committed_mtimes
    assert_matches_sql_definition(result_df, "star_schema_refresh", messy_dir)


def test_new_run_overwrites_previous_output(spark, messy_dir, one_ball_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    jobs.star_schema_refresh(spark, messy_dir, output_dir, file_format="parquet")
    result_df = jobs.star_schema_refresh(spark, one_ball_dir, output_dir)
    assert_matches_sql_definition(result_df, "star_schema_refresh", one_ball_dir)
    checks_df = star_integrity_checks(spark, output_dir)
    assert_matches_sql_definition(checks_df, "star_integrity_checks", one_ball_dir)


def test_fact_job_reads_csv_output_of_dimension_job(spark, messy_dir, tmp_path):
    source = str(tmp_path / "source")
    target = tmp_path / "target"
    jobs.dimension_build(spark, messy_dir, source)
    fact_df = jobs.player_stats(spark, source, str(target))
    assert_matches_sql_definition(fact_df, "player_stats", messy_dir)
    part_files = list((target / "player_stats").glob("*.csv"))
    assert part_files and all(
        part.read_text().startswith("match_id,player_id,") for part in part_files
    )


def test_fact_job_rejects_tables_from_different_runs(spark, one_ball_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    jobs.delivery_detail(spark, one_ball_dir, output_dir, run_id="monday")
    jobs.players_dim(spark, one_ball_dir, output_dir, run_id="tuesday")
    with pytest.raises(IncompleteTableError):
        jobs.player_stats(spark, output_dir)


@pytest.mark.parametrize("content", [None, b"made up: not a Parquet file"])
def test_venue_dim_falls_back_when_stadium_file_is_missing_or_corrupt(
    spark, tmp_path, content
):
    add_file(tmp_path, "raw_matches", [make_match_line(1)])
    if content:
        (tmp_path / "raw_stadiums.parquet").write_bytes(content)
    venues_df = jobs.venue_dim(spark, str(tmp_path))
    assert collect_sorted_rows(venues_df) == [
        ("UN01", "Mill Oval", "Millford", "Unknown", "India")
    ]


def test_loads_text_files_across_multiple_input_splits(spark, text_files_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        summary_df = jobs.star_schema_refresh(spark, text_files_dir, output_dir)
    assert collect_sorted_rows(
        summary_df, "team", "venue_id", "role", "runs_scored", "balls_bowled"
    ) == [
        ("Herons", "AY01", "Bowler", 0, 300),
        ("Otters", "AY01", "Batsman", 1200, 0),
    ]
    warehouse = Warehouse(spark, output_dir)
    assert set(collect_sorted_rows(warehouse.read("deliveries"), "match_id")) == {
        ("S2023-2-M1",)
    }
    assert set(collect_sorted_rows(warehouse.read("matches"), "match_referee")) == {
        ("N/A",)
    }
    rejected_df = spark.read.parquet(
        f"{output_dir}/staging/deliveries_lines/quarantined=true"
    )
    assert collect_sorted_rows(rejected_df, "rejection") == [("broken_quotes",)]


def test_truncated_stadium_file_falls_back_to_match_venues(
    spark, text_files_dir, tmp_path
):
    (Path(text_files_dir) / "raw" / "stadiums.json").write_text(
        '[{"venue": "Mill Oval"}, {"ve'
    )
    jobs.dimension_build(spark, text_files_dir, str(tmp_path / "out"))
    venues_df = Warehouse(spark, str(tmp_path / "out")).read("venues")
    assert collect_sorted_rows(venues_df, "venue_id", "venue") == [
        ("UN01", "Elsewhere"),
        ("UN02", "Mill Oval, Upton"),
    ]


def test_load_on_arrival_reports_failed_job_and_writes_no_fact_table(
    spark, messy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(dimensions, "venue_entries", stop)
    with pytest.raises(refresh.JobFailedError, match="dimension"):
        upload_jobs.warehouse_load_on_arrival(spark, messy_dir, str(tmp_path))
    assert not (tmp_path / "player_stats").exists()


def test_each_csv_part_file_has_its_own_header_and_line_numbers(spark, tmp_path):
    raw_dir = tmp_path / "in" / "raw"
    (raw_dir / "deliveries.csv").mkdir(parents=True)
    for name in ("matches.csv", "points_table.csv", "stadiums.json"):
        (raw_dir / name).write_text("")
    for part in range(12):
        lines = (
            ["striker,bowler", "Ash,Cedar"]
            if part % 2
            else ["bowler,striker", "Cedar,Ash"]
        )
        extra_lines = [lines[1]] * 500 + ["made up: too short"] if part == 3 else []
        (raw_dir / "deliveries.csv" / f"part-{part}.csv").write_text(
            "\n".join(lines + extra_lines)
        )
    file_packing_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, file_packing_conf):
        jobs.dimension_build(spark, str(raw_dir.parent), str(tmp_path))
    deliveries_df = Warehouse(spark, str(tmp_path)).read("deliveries")
    assert (
        collect_sorted_rows(deliveries_df, "striker", "bowler")
        == [("Ash", "Cedar")] * 512
    )
    rejected_row = spark.read.parquet(
        f"{tmp_path}/staging/deliveries_lines/quarantined=true"
    ).first()
    assert (Path(rejected_row.file).name, rejected_row.line_no) == ("part-3.csv", 503)


@pytest.mark.parametrize("job", [jobs.player_stats, star_integrity_checks])
def test_staged_tables_are_discarded_as_intermediates(
    spark, one_ball_dir, tmp_path, job
):
    scratch_root = Path(urlparse(new_scratch_folder(spark)).path).parent
    paths_before = set(scratch_root.glob("*"))
    with discarding_intermediates(spark):
        job(spark, one_ball_dir, str(tmp_path / "out"))
    assert set(scratch_root.glob("*")) == paths_before


def test_fact_job_reads_externally_written_csv_folders(spark, tmp_path):
    header_suffix = "batting_team,bowling_team,extras,wicket_type"
    file_contents = {
        "deliveries/a 1.csv": f"match_id,striker,bowler,runs_off_bat,{header_suffix}\r\n"
        'M1," O""Neil, J",Cedar,4,,,,\r\nM1,"",Cedar,four,,,1,lbw\r\n',
        "deliveries/b.csv": "note,bowler,striker,runs_off_bat,match_id,extras,wicket_type\n"
        '"two\nlines",Cedar," O""Neil, J",6,M1,,\n',
        "deliveries/empty.csv": "",
        "players/all.csv": 'player_id,player_name,team\n70," O""Neil, J",Otters\n1,"",Otters\n',
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    assert collect_sorted_rows(jobs.fact_from_csv_folders(spark, str(tmp_path))) == [
        ("M1", None, "Batsman", 0, 1, 0, 0, 0, 0, 0, 0, 0.0, 0.0),
        ("M1", None, "Bowler", 0, 0, 0, 0, 3, 1, 10, 1, 0.0, 20.0),
        ("M1", 70, "Batsman", 10, 2, 1, 1, 0, 0, 0, 0, 500.0, 0.0),
    ]


def test_rejects_partially_written_csv_folder(spark, one_ball_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"), "csv")
    jobs.dimension_build(spark, one_ball_dir, warehouse.path)
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('made-up failure')) AS player_name"
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.write("players", failing_df, "second")
    with pytest.raises(IncompleteTableError):
        jobs.fact_from_csv_folders(spark, warehouse.path)


def test_star_schema_build_reads_and_publishes_catalog_tables(
    spark, messy_dir, tmp_path
):
    def build_warehouse():
        output_dir = str(tmp_path)
        return catalog_warehouse_build(
            spark, "scorers", "star", output_dir, points_table="league"
        )

    for table in INPUT_TABLES:
        register_table(
            spark, "scorers", table, RAW_TABLES[table], f"{messy_dir}/{table}.parquet"
        )
    with pytest.raises(refresh.MissingInputError, match="league"):
        build_warehouse()
    spark.sql("CREATE VIEW scorers.league AS SELECT * FROM scorers.raw_points")

    column_profiles = collect_sorted_rows(build_warehouse())

    assert (
        len(column_profiles) == 68
        and collect_sorted_rows(build_warehouse()) == column_profiles
    )
    assert_matches_sql_definition(
        spark.table("star.player_stats"), "player_stats", messy_dir
    )
    assert ("points_table", "season", "string", 12, 0, 1) in column_profiles
    assert ("points_table", "net_run_rate", "float", 12, 0, None) in column_profiles
