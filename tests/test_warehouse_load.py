"""Tests for incremental warehouse loads triggered by file arrival. All files are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from starmart.plans import dimensions, facts, jobs
from starmart.plans.upload_jobs import warehouse_load_on_arrival
from starmart.quality.rules import star_integrity_checks
from starmart.storage.warehouse import Warehouse
from starmart.streaming.upload_trigger import stream_upload_trigger
from starmart.streaming.warehouse_load import stream_warehouse_load, get_upload_tables
from tests.support.faults import get_file_mtimes, stop
from tests.support.results import assert_same_rows, collect_sorted_rows
from tests.support.tables import add_file, make_upload_file, write_tables

SELECTED_COLUMNS = (
    "upload_id",
    "match_id",
    "venue_id",
    "player_id",
    "player_name",
    "team",
    "runs_scored",
)


def make_tournament_uploads(upload_id, striker):
    contents = {
        "deliveries.csv": "match_id,striker,bowler,batting_team,runs_off_bat\n"
        f"1,{striker},Cedar,Otters,4\n",
        "matches.csv": "team1,match_number,venue\r\nOtters,1,Mill Oval\r\n",
        "points_table.csv": f"Ranking,Team\n{upload_id},Otters\n",
        "stadiums.json": '[{"venue": "Mill Oval", "state": "Ayr"}]',
    }
    return [
        make_upload_file(10 * upload_id + n, f"raw/{name}", text, upload_id)
        for n, (name, text) in enumerate(contents.items())
    ]


def test_incremental_load_matches_full_load_after_failures(
    spark, messy, messy_dir, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    files = sorted(messy["upload_files"], key=lambda file: file["file_id"])
    split_index = len(files) * 3 // 4
    add_file(landing_dir, "upload_files", files[:split_index])
    assert stream_warehouse_load(spark, str(landing_dir), output_dir).count() > 0
    add_file(landing_dir, "upload_files", files[split_index:])
    for module, step, job in [
        (dimensions, "player_table", "dimension"),
        (facts, "tally", "fact"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException
        ) as exc_info:
            patch.setattr(module, step, stop)
            stream_warehouse_load(spark, str(landing_dir), output_dir)
        assert f"the {job} job failed" in str(exc_info.value)
        assert not (tmp_path / "out" / "player_stats" / "commit=1").exists()

    stream_warehouse_load(spark, str(landing_dir), output_dir)

    full_warehouse = Warehouse(spark, str(tmp_path / "full"))
    warehouse_load_on_arrival(spark, messy_dir, full_warehouse.path)
    for name, table in get_upload_tables(spark, output_dir).items():
        assert_same_rows(table.read().collect(), full_warehouse.read(name).collect())


def test_new_file_reloads_only_its_upload_even_if_result_is_empty(spark, tmp_path):
    def ingest_and_collect_facts(*files):
        add_file(tmp_path / "in", "upload_files", files)
        return collect_sorted_rows(
            stream_warehouse_load(spark, f"{tmp_path}/in", f"{tmp_path}/out"),
            *SELECTED_COLUMNS,
        )

    first_upload_rows = [
        (1, "S2023-1-M1", "AY01", 1, "Ash", "Otters", 4),
        (1, "S2023-1-M1", "AY01", 2, "Cedar", None, 0),
    ]
    assert ingest_and_collect_facts(
        *make_tournament_uploads(1, "Ash"),
        *make_tournament_uploads(2, "Yew"),
        *make_tournament_uploads(3, "Elm")[:3],
    ) == [
        *first_upload_rows,
        (2, "S2023-2-M1", "AY01", 1, "Cedar", None, 0),
        (2, "S2023-2-M1", "AY01", 2, "Yew", "Otters", 4),
    ]
    assert (
        ingest_and_collect_facts(
            make_upload_file(90, "raw/deliveries.csv", "", upload_id=2)
        )
        == first_upload_rows
    )
    staged_df = spark.read.parquet(f"{tmp_path}/out/staging/stream-1/matches_lines")
    assert collect_sorted_rows(staged_df, "upload_id") == [(2,)]

    mtimes_before = get_file_mtimes(tmp_path / "out")
    stream_warehouse_load(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_downstream_jobs_keep_uploads_isolated(spark, tmp_path):
    files = make_tournament_uploads(1, "Ash") + make_tournament_uploads(2, "Yew")
    data_dir = write_tables(tmp_path / "in", upload_files=files)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    warehouse_load_on_arrival(spark, data_dir, warehouse.path, file_format="csv")
    stored_rows = collect_sorted_rows(warehouse.read("player_stats"))
    assert len(stored_rows) == 4
    assert collect_sorted_rows(jobs.player_stats(spark, warehouse.path)) == stored_rows
    assert (
        collect_sorted_rows(jobs.fact_from_csv_folders(spark, warehouse.path))
        == stored_rows
    )
    assert star_integrity_checks(spark, warehouse.path).filter("NOT passed").isEmpty()


def test_upload_trigger_rejects_out_of_order_file(spark, tmp_path):
    add_file(tmp_path, "upload_files", make_tournament_uploads(1, "Ash"))
    decisions = collect_sorted_rows(
        stream_upload_trigger(spark, str(tmp_path), f"{tmp_path}/out"), "decision"
    )
    assert decisions.count(("start",)) == 1
    add_file(tmp_path, "upload_files", [make_upload_file(1, "raw/stadiums.json")])
    with pytest.raises(StreamingQueryException, match="file 1 arrived out of order"):
        stream_upload_trigger(spark, str(tmp_path), f"{tmp_path}/out")
