"""Player tables maintained across loads: stable IDs, merged statistics and team history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from starmart.functions.cricket import explode_players
from starmart.functions.numbers import null_to_zero
from starmart.functions.parsing import iso_date
from starmart.functions.text import is_non_empty
from starmart.operators.mapping import Schema
from starmart.operators.running import with_row_number
from starmart.plans import dimensions, facts, star_tables
from starmart.sources import feed
from starmart.sources.loads import split_by_received_at, iter_yearly_loads
from starmart.storage.batch_tables import NEW_KEY, AppendTable, KeyedTable
from starmart.storage.scratch import resolve_output_folder, store

STABLE_PLAYERS_SCHEMA: Schema = {**star_tables.PLAYERS, "load_year": "int"}

PLAYER_FIGURES_SCHEMA: Schema = {
    "match_id": "bigint",
    "player_name": "string",
    **star_tables.PERFORMANCE,
    "first_batch": "string",
    "last_batch": "string",
}


def append_new_players(
    table: AppendTable, batch_id: str, load_year: int, deliveries: DataFrame
) -> None:
    """Append a batch's new players, assigning sequential IDs after the current maximum."""
    if table.has(batch_id):
        return
    existing = table.read()
    max_id = existing.agg(null_to_zero(F.max("player_id"))).first()[0]
    new_players = dimensions.get_player_teams(deliveries).join(
        existing, "player_name", "left_anti"
    )
    players_with_ids = with_row_number(
        new_players, ["player_name"], "position"
    ).withColumns({"player_id": col("position") + max_id, "load_year": lit(load_year)})
    table.commit(batch_id, players_with_ids)


def players_dim_stable_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append to ``stable_players`` one load year at a time, keeping surrogate keys stable.

    ``players_dim`` shifts all IDs that follow a new name, which breaks existing fact rows.
    Subsequent runs process only new files and continue the ID sequence.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/stable_players"
    table = AppendTable(spark, path, STABLE_PLAYERS_SCHEMA, cluster_by="player_name")
    for load_id, deliveries in feed.get_ledger(
        table, data_dir, "raw_deliveries"
    ).open_loads():
        for year, year_deliveries in iter_yearly_loads(deliveries):
            append_new_players(table, f"{year}-{load_id}", year, year_deliveries)
    return table.read()


def player_figure_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the ``player_figures`` table in ``folder``, keyed by match and player."""
    key_columns = ["match_id", "player_name"]
    return KeyedTable(
        spark, f"{folder}/player_figures", PLAYER_FIGURES_SCHEMA, key_columns
    )


def merge_player_figures(
    table: KeyedTable, batch_id: str, deliveries: DataFrame
) -> None:
    """Merge a batch of deliveries into the statistics of the affected matches and players.

    Earlier deliveries are not reread: counts are incremented, then role and rates are recomputed.
    ``first_batch`` and ``last_batch`` are the lexicographic min and max of a row's batch IDs.
    """
    if table.has(batch_id):
        return
    key_columns = list(table.key)
    batch_counts = facts.tally(
        facts.explode_player_roles(deliveries).dropna(subset=key_columns), *key_columns
    )
    count_columns = [name for name in batch_counts.columns if name not in key_columns]
    existing = table.read_around(deliveries).select(
        *key_columns,
        struct(*count_columns, "first_batch", "last_batch").alias("stored"),
    )
    merged = batch_counts.join(existing, key_columns, "left").withColumns(
        {
            **{
                name: col(name) + null_to_zero(f"stored.{name}")
                for name in count_columns
            },
            "first_batch": least("stored.first_batch", lit(batch_id)),
            "last_batch": greatest("stored.last_batch", lit(batch_id)),
            NEW_KEY: col("stored").isNull(),
        }
    )
    table.commit(batch_id, facts.with_role_and_rates(merged))


def player_stats_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2023-01-01",
) -> DataFrame:
    """Load ``player_figures`` as of ``cutoff``, then merge in the deliveries received later.

    The result matches a full rebuild. ``change`` marks each row as ``inserted``, ``updated`` or
    ``unchanged`` by the merge. Subsequent runs process only new files.
    """
    table = player_figure_table(spark, resolve_output_folder(spark, output_dir))
    for load_id, deliveries in feed.get_ledger(
        table, data_dir, "raw_deliveries"
    ).open_loads():
        initial_rows, incremental_rows = split_by_received_at(deliveries, cutoff)
        merge_player_figures(table, f"first-{load_id}", initial_rows)
        merge_player_figures(table, f"second-{load_id}", incremental_rows)
    change_type = (
        when(col("last_batch").startswith("first"), "unchanged")
        .when(col("first_batch").startswith("second"), "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        "match_id",
        "player_name",
        "role",
        "runs_scored",
        "balls_faced",
        "runs_given",
        "balls_bowled",
        "wickets",
        "strike_rate",
        "economy_rate",
        change_type.alias("change"),
    )


def player_team_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``player_team_history``, an SCD Type 2 table of each player's team membership.

    Each row covers consecutive playing days with one team and is valid until the next version
    starts. A player listed for two teams on one day is assigned the first in code point order.
    """
    player_days = (
        feed.deliveries(spark, data_dir)
        .select("start_date", explode_players())
        .filter(is_non_empty("player_name", "team"))
        .transform(lambda df: dimensions.first_team(df, "player_name", "start_date"))
        .withColumn("day", iso_date("start_date"))
        .filter(col("day").isNotNull())
    )
    # Each player has at most one row per day, so window partitions stay small.
    player_window = Window.partitionBy("player_name").orderBy("day")
    flagged_days = player_days.withColumns(
        {
            "moved": ~col("team").eqNullSafe(lag("team").over(player_window)),
            "next_day": lead("day").over(player_window),
        }
    )
    valid_to = max_by("next_day", "day")
    history = (
        flagged_days.withColumn(
            "version", count_if("moved").over(player_window).cast("int")
        )
        .groupBy("player_name", "version", "team")
        .agg(
            F.min("day").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            count("*").alias("playing_days"),
        )
    )
    return store(history, output_dir, "player_team_history")
