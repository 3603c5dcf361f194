"""Team batting, bowling and selection reports. Every feed row counts as one ball."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    min_by,
    row_number,
    struct,
    when,
)

from starmart.functions.cricket import (
    in_allotted_overs,
    in_main_innings,
    is_wicket,
    per_over,
    innings_phase,
    total_runs,
)
from starmart.functions.numbers import sum_columns
from starmart.functions.text import lower_trim, is_non_empty
from starmart.operators.frequent_sets import find_frequent_itemsets
from starmart.operators.joins import lookup
from starmart.plans.facts import explode_player_roles, tally
from starmart.sources import feed
from starmart.storage.scratch import materialize

# Maps each dismissal breakdown column to the wicket types it counts.
_DISMISSAL_COLUMNS = {
    "caught": ("caught", "caught and bowled"),
    "bowled": ("bowled",),
    "lbw": ("lbw",),
    "stumped": ("stumped",),
    "run_out": ("run out",),
}
_NON_DISMISSAL_TYPES = ("", "n/a", "retired hurt")

_NUM_BOWLERS = 5
_NUM_BATTERS = 6


def team_phase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's batting and bowling run rates with the overall rate per innings phase.

    The phases are ``powerplay`` (first ten overs), ``death`` (last ten) and ``middle`` (the rest).
    """
    metrics = {
        "balls": count("*"),
        "runs": F.sum(total_runs()),
        "dots": count_if(total_runs() == 0),
        "wickets": count_if(is_wicket()),
    }
    pair_stats = materialize(
        feed.deliveries(spark, data_dir)
        .filter(in_main_innings() & in_allotted_overs())
        .groupBy("batting_team", "bowling_team", innings_phase().alias("phase"))
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
    )
    run_rate = per_over(F.sum("runs"), F.sum("balls"))
    unpivot_expr = (
        "stack(2, batting_team, 'batting', bowling_team, 'bowling') AS (team, side)"
    )
    team_stats = (
        pair_stats.selectExpr(unpivot_expr, "phase", *metrics)
        .filter(col("team").isNotNull())
        .groupBy("team", "side", "phase")
        .agg(*sum_columns(*metrics), run_rate.alias("run_rate"))
    )
    phase_rates = pair_stats.groupBy("phase").agg(run_rate.alias("overall_rate"))
    return team_stats.join(broadcast(phase_rates), "phase").select(
        *team_stats.columns, "overall_rate"
    )


def dismissal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's dismissals by type per season, and find the bowler who took the most.

    Unlike the player fact table, this lowercases and trims ``wicket_type`` before matching.
    """
    kind = col("kind")
    known_kinds = [name for kinds in _DISMISSAL_COLUMNS.values() for name in kinds]
    metrics = {
        "dismissals": count("*"),
        **{
            name: count_if(kind.isin(*kinds))
            for name, kinds in _DISMISSAL_COLUMNS.items()
        },
        "other_kinds": count_if(~kind.isin(*known_kinds)),
    }
    bowler_stats = (
        feed.deliveries(spark, data_dir)
        .filter(is_non_empty("wicket_type"))
        .withColumn("kind", lower_trim("wicket_type"))
        .filter(~kind.isin(*_NON_DISMISSAL_TYPES))
        .groupBy("season", "batting_team", "bowler")
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
    )
    wickets = col("dismissals") - col("run_out")
    sort_key = when(
        col("bowler").isNotNull() & (wickets > 0), struct(-wickets, "bowler")
    )
    return bowler_stats.groupBy("season", "batting_team").agg(
        *sum_columns(*metrics), min_by("bowler", sort_key).alias("top_bowler")
    )


def team_best_eleven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each team's best eleven per season: five bowlers, then six batters from the rest.

    Bowlers rank by most wickets, then fewest runs conceded; batters by most runs, then fewest
    balls faced.
    """
    squad_keys = ["season", "team"]
    player_roles = explode_player_roles(feed.deliveries(spark, data_dir)).filter(
        is_non_empty("season", "team", "player_name")
    )
    candidates = tally(player_roles, *squad_keys, "player_name").selectExpr(
        *squad_keys,
        "player_name",
        "runs_scored AS runs",
        "wickets",
        """stack(2, 'bowler', balls_bowled, wickets, runs_given,
                    'batter', balls_faced, runs_scored, balls_faced)
           AS (picked_as, balls, merit, cost)""",
    )
    rank_window = Window.partitionBy(*squad_keys, "picked_as").orderBy(
        desc("merit"), "cost", "player_name"
    )

    def select_top_n(df: DataFrame, limit: Column | int) -> DataFrame:
        ranked = df.withColumn("pick_no", row_number().over(rank_window))
        return ranked.filter(col("pick_no") <= limit)

    # The top 11 per role still leave six batters even if five are selected as bowlers. This
    # limit is applied before the shuffle, so later windows see only a few rows per squad.
    shortlist = select_top_n(
        candidates.filter(col("balls") > 0), _NUM_BOWLERS + _NUM_BATTERS
    )
    is_bowler = col("picked_as") == "bowler"
    player_window = Window.partitionBy(*squad_keys, "player_name")
    is_top_bowler = bool_or(is_bowler & (col("pick_no") <= _NUM_BOWLERS)).over(
        player_window
    )
    deduplicated = shortlist.withColumn("bowls", is_top_bowler).filter(
        is_bowler == col("bowls")
    )
    selected = select_top_n(
        deduplicated, when(is_bowler, _NUM_BOWLERS).otherwise(_NUM_BATTERS)
    )
    return selected.select(
        *squad_keys, "player_name", "picked_as", "pick_no", "runs", "wickets"
    )


def bowling_attack_sets(
    spark: SparkSession, data_dir: str, min_matches: int = 3, max_bowlers: int = 4
) -> DataFrame:
    """Find each team's frequent bowler combinations, with match and win counts."""
    match_bowlers = (
        feed.deliveries(spark, data_dir)
        .filter(col("match_id").isNotNull() & is_non_empty("bowling_team", "bowler"))
        .select(col("match_id").alias("match_number"), "bowling_team", "bowler")
        .distinct()
    )
    results = feed.current_matches(spark, data_dir, "winner")
    basket_items = lookup(match_bowlers, results, "match_number").selectExpr(
        "bowling_team AS group",
        "match_number AS basket",
        "bowler AS item",
        "winner <=> bowling_team AS marked",
    )
    return find_frequent_itemsets(basket_items, min_matches, max_bowlers).selectExpr(
        "group AS team",
        "items AS bowlers",
        "size(items) AS set_size",
        "baskets AS match_count",
        "marked_baskets AS wins",
    )
