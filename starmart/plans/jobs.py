"""Entry points that build the full star schema, or individual tables, from one data folder.

Each job writes its tables under ``output_dir`` and reads its result back from them. The three jobs
that publish the warehouse default to CSV; individual tables are written as Parquet.
Tables used together as inputs to the fact job must be written with the same ``run_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from starmart.functions.keys import DEFAULT_SEASON
from starmart.functions.numbers import sum_columns
from starmart.operators.concurrency import run_concurrently
from starmart.plans import dimensions, facts, star_tables
from starmart.plans.refresh import (
    MissingInputError,
    new_run_id,
    refresh_star,
    run_dimension_job,
    run_fact_job,
)
from starmart.sources import feed
from starmart.sources.handoff import read_csv_with_header
from starmart.sources.inputs import (
    UPLOAD_SCOPE,
    find_missing_inputs,
    read_inputs,
    read_stadiums,
    get_scope,
)
from starmart.storage.scratch import new_intermediate_folder, resolve_output_folder
from starmart.storage.warehouse import IncompleteTableError, Warehouse


def _publish(
    df: DataFrame, table: str, output_dir: str | None, run_id: str | None
) -> DataFrame:
    warehouse = Warehouse(
        df.sparkSession, resolve_output_folder(df.sparkSession, output_dir)
    )
    warehouse.write(table, df, run_id or new_run_id())
    return warehouse.read(table)


def read_venue_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stadiums and matches in ``data_dir`` and return their ``venue_entries``."""
    return dimensions.venue_entries(
        read_stadiums(spark, data_dir), feed.matches(spark, data_dir)
    )


def _load_delivery_table(spark: SparkSession, data_dir: str, season: str) -> DataFrame:
    raw_matches = feed.matches(spark, data_dir)
    points = feed.points(spark, data_dir)
    key_lookup = dimensions.build_match_key_lookup(raw_matches, points, season)
    return dimensions.build_delivery_table(feed.deliveries(spark, data_dir), key_lookup)


def venue_dim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build the venue dimension, assigning each listed venue an id such as ``UD03``."""
    venues = read_venue_entries(spark, data_dir).select(*star_tables.VENUES)
    return _publish(venues, "venues", output_dir, run_id)


def points_dim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
    run_id: str | None = None,
) -> DataFrame:
    """Build the standings dimension: cast the source columns, fill nulls and add season keys."""
    points = dimensions.points_table(feed.points(spark, data_dir), season)
    return _publish(points, "points_table", output_dir, run_id)


def match_dim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
    run_id: str | None = None,
) -> DataFrame:
    """Build the match dimension, adding season, match and venue keys to every match row.

    Keys use the ``season`` argument regardless of the season in the row. Both original and amended
    rows are kept; use ``match_dim_upsert`` for one row per match.
    """
    raw_matches = feed.matches(spark, data_dir)
    points = feed.points(spark, data_dir)
    matches = dimensions.build_match_table(
        raw_matches, points, read_venue_entries(spark, data_dir), season
    )
    return _publish(matches, "matches", output_dir, run_id)


def delivery_detail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
    run_id: str | None = None,
) -> DataFrame:
    """Build the ball-by-ball table, cleaning every feed row and assigning its match key."""
    return _publish(
        _load_delivery_table(spark, data_dir, season), "deliveries", output_dir, run_id
    )


def players_dim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build the player dimension: one row per name in the feed, with a team and a dense id."""
    players = dimensions.player_table(feed.deliveries(spark, data_dir))
    return _publish(players, "players", output_dir, run_id)


def dimension_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
    file_format: str = "csv",
    run_id: str | None = None,
) -> DataFrame:
    """Run the dimension job and return the size and check result for each of its five tables."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir), file_format)
    inputs = read_inputs(spark, data_dir, f"{warehouse.path}/staging")
    run_dimension_job(inputs, warehouse, season, run_id or new_run_id())
    return warehouse.read("table_checks")


def _stage_fact_inputs(spark: SparkSession, data_dir: str, season: str) -> Warehouse:
    """Stage the players and the delivery columns the fact job needs in a scratch warehouse."""
    staging = Warehouse(spark, new_intermediate_folder(spark))
    run_id = new_run_id()

    def stage_deliveries() -> None:
        deliveries = _load_delivery_table(spark, data_dir, season)
        staging.write("deliveries", deliveries.select(*facts.BALL_COLUMNS), run_id)

    run_concurrently(
        spark,
        stage_deliveries,
        lambda: players_dim(spark, data_dir, staging.path, run_id),
    )
    return staging


def player_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
    file_format: str = "csv",
) -> DataFrame:
    """Run the fact job to compute batting and bowling stats, role and rates per match and player.

    ``data_dir`` is the output of the dimension job. If it contains raw tables instead, the required
    deliveries and players tables are first built for ``season`` in a scratch folder.
    """
    source = Warehouse(spark, data_dir)
    if feed.has_table(spark, data_dir, "raw_deliveries"):
        source = _stage_fact_inputs(spark, data_dir, season)
    target = Warehouse(spark, resolve_output_folder(spark, output_dir), file_format)
    run_fact_job(source, target)
    return target.read("player_stats")


def fact_from_csv_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the fact job on plain ``deliveries`` and ``players`` CSV folders from any producer.

    Columns are resolved by header only. Empty fields and unparseable numbers become null, and
    player ids are used as is. Raises ``IncompleteTableError`` if a partial write is detected.
    """
    source = Warehouse(spark, data_dir.rstrip("/"))
    if incomplete_tables := [
        name for name in ("deliveries", "players") if source.is_half_written(name)
    ]:
        raise IncompleteTableError(
            f"{source.path}/{incomplete_tables[0]} was left half-written"
        )

    def read_table(table: str, *columns: str) -> DataFrame:
        schema = {name: star_tables.TABLES[table][name] for name in columns}
        return read_csv_with_header(
            spark, f"{source.path}/{table}", schema, optional=UPLOAD_SCOPE
        )

    players = read_table("players", "player_name", "player_id")
    null_team_cols = dict.fromkeys(("batting_team", "bowling_team"), lit(None))
    required_cols = (name for name in facts.BALL_COLUMNS if name not in null_team_cols)
    deliveries = read_table("deliveries", *required_cols).withColumns(null_team_cols)
    target = Warehouse(spark, resolve_output_folder(spark, output_dir), "csv")
    fact_df = facts.player_stats_table(deliveries, players, get_scope(deliveries))
    target.write("player_stats", fact_df, new_run_id())
    return target.read("player_stats")


def star_schema_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
    file_format: str = "csv",
    run_id: str | None = None,
) -> DataFrame:
    """Refresh all six tables and summarize the stored fact table by team, venue and role.

    Fails before starting if any of the four inputs is missing. Pass the ``run_id`` of an
    interrupted run to resume it, skipping the tables it already completed.
    """
    if missing := find_missing_inputs(spark, data_dir):
        raise MissingInputError(missing)
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir), file_format)
    refresh_star(
        lambda: read_inputs(spark, data_dir, f"{warehouse.path}/staging"),
        warehouse,
        season,
        run_id or new_run_id(),
    )
    return build_star_summary(warehouse)


def build_star_summary(warehouse: Warehouse) -> DataFrame:
    """Aggregate the stored fact table by team, venue and role, counting each row exactly once."""
    return (
        facts.with_player_and_venue(
            *map(warehouse.read, ("player_stats", "players", "matches"))
        )
        .groupBy("team", "venue_id", "role")
        .agg(
            count("*").alias("appearances"),
            count_distinct("player_id").alias("players"),
            *sum_columns("runs_scored", "balls_faced", "wickets", "balls_bowled"),
        )
    )
