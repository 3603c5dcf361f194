"""Incrementally load the warehouse tables as files arrive in the landing area.

The six tables hold the rows of all uploads, keyed by ``upload_id``. Each batch replaces the rows of
the complete uploads it affects; other uploads are neither parsed nor rewritten.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.keys import DEFAULT_SEASON
from starmart.operators.concurrency import run_concurrently
from starmart.operators.id_ranges import build_value_range_filter
from starmart.operators.joins import lookup
from starmart.operators.mapping import Schema
from starmart.plans import facts, star_tables
from starmart.plans.refresh import get_dimension_builders, named_job
from starmart.sources import feed, uploads
from starmart.sources.inputs import UPLOAD_SCOPE, read_uploaded_inputs
from starmart.sources.schemas import UPLOAD_FILES
from starmart.storage.batch_tables import AppendTable, KeyedTable
from starmart.storage.scratch import (
    materialize,
    materialize_with_count,
    resolve_output_folder,
)
from starmart.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    read_table_stream,
    write_stream_to_table,
)

ARRIVALS: Schema = {
    name: data_type for name, data_type in UPLOAD_FILES.items() if name != "file_text"
}


def get_upload_tables(spark: SparkSession, folder: str) -> dict[str, KeyedTable]:
    """Return the six tables that ``stream_warehouse_load`` maintains in an output folder."""
    return {
        name: KeyedTable(
            spark, f"{folder}/{name}", {**UPLOAD_SCOPE, **schema}, [*UPLOAD_SCOPE]
        )
        for name, schema in star_tables.TABLES.items()
    }


def _rebuild_uploads(
    tables: Mapping[str, KeyedTable],
    batch_name: str,
    ready_uploads_df: DataFrame,
    chunks_df: DataFrame,
    staging_dir: str,
    season: str,
) -> None:
    """Replace the rows of the ready uploads in every table that has not committed this batch."""
    with named_job("dimension"):
        builders = get_dimension_builders(
            read_uploaded_inputs(chunks_df, staging_dir), season
        )

        def rebuild_table(name: str) -> None:
            tables[name].commit(
                batch_name, builders[name](), replacing=ready_uploads_df
            )

        pending_tables = [name for name in builders if not tables[name].has(batch_name)]
        run_concurrently(
            chunks_df.sparkSession,
            *[partial(rebuild_table, name) for name in pending_tables],
        )
    with named_job("fact"):
        deliveries_df, players_df = (
            tables[name].read_batch(batch_name) for name in ("deliveries", "players")
        )
        fact_df = facts.player_stats_table(deliveries_df, players_df, UPLOAD_SCOPE)
        tables["player_stats"].commit(batch_name, fact_df, replacing=ready_uploads_df)


def stream_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Rebuild each complete upload that receives a new file, and return the fact table.

    The latest file for each path is used, regardless of discovery order. Files are logged in
    ``arrivals`` only after they are loaded, so the next run completes an interrupted load, and a
    run with no new files loads nothing. If a job fails, the streaming error includes its name.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables = get_upload_tables(spark, folder)
    arrival_log = AppendTable(
        spark, f"{folder}/arrivals", ARRIVALS, cluster_by="upload_id"
    )

    def load_batch(batch_df: DataFrame, batch_name: str) -> DataFrame:
        arrivals_df = materialize(batch_df)
        affected_uploads_df = arrivals_df.select("upload_id").distinct()
        history_df = lookup(
            arrival_log.read_around(arrivals_df),
            affected_uploads_df,
            "upload_id",
            "left_semi",
        )
        all_files_df = history_df.unionByName(arrivals_df)
        ready_uploads_df, ready_count = materialize_with_count(
            uploads.check_readiness(all_files_df).filter("ready")
        )
        if ready_count:
            latest_ids_df = materialize(
                uploads.get_latest_file_ids(all_files_df, ready_uploads_df)
            )
            contents_df = feed.upload_files(spark, data_dir).filter(
                build_value_range_filter("file_id", latest_ids_df)
            )
            chunks_df = uploads.select_chunks(contents_df, latest_ids_df)
            _rebuild_uploads(
                tables,
                batch_name,
                ready_uploads_df,
                chunks_df,
                f"{folder}/staging/{batch_name}",
                season,
            )
        return arrivals_df

    stream_df = read_table_stream(spark, data_dir, "upload_files", files_per_batch)
    write_stream_to_table(arrival_log, stream_df.select(*ARRIVALS), load_batch)
    stored_dfs = (
        tables[name].read() for name in ("player_stats", "players", "matches")
    )
    id_columns = (
        "upload_id",
        "match_id",
        "venue_id",
        "player_id",
        "player_name",
        "team",
    )
    return facts.with_player_and_venue(*stored_dfs).select(
        *id_columns, *star_tables.PERFORMANCE
    )
