"""Monte Carlo projections of next season's league standings from fixtures and Elo ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    max_by,
    struct,
    xxhash64,
)

from starmart.functions.numbers import null_to_zero
from starmart.functions.text import is_non_empty
from starmart.operators.concurrency import repartition_by_keys
from starmart.ratings.team_strength import (
    STARTING_ELO,
    expected_score,
    team_elo_ratings,
)
from starmart.sources import feed
from starmart.storage.scratch import materialize

POINTS_PER_WIN = 2
SEMI_FINALISTS = 4

# Salt each league's simulations so that even a very large league is spread across tasks.
_NUM_SALT_BUCKETS = 100

# Batch several simulations per row, since grouping a row costs far more than sampling an outcome.
_SIMULATIONS_PER_ROW = 10

_TEAM_KEYS = ["league", "team"]
_SIMULATION_KEYS = ["league", "lane", "first_draw"]


def _get_rated_matches(schedule: DataFrame, ratings: DataFrame) -> DataFrame:
    """Deduplicate league fixtures and add both ratings, the win probability and a ``seed``."""
    valid_fixtures = schedule.filter(
        is_non_empty(*_TEAM_KEYS, "opponent") & expr("team != opponent")
    )
    return (
        valid_fixtures.drop("line_no")
        .distinct()
        .withColumn("seed", xxhash64("*"))
        .join(ratings, "team", "left")
        .join(ratings.toDF("opponent", "other_rating"), "opponent", "left")
        .fillna(STARTING_ELO, ["rating", "other_rating"])
        .withColumn("chance", expected_score(col("rating"), col("other_rating")))
    )


def _expand_per_simulation(template: str) -> list[Column]:
    """Build one expression per simulation in a row, substituting its index for ``{n}``."""
    return [expr(template.format(n=n)) for n in range(_SIMULATIONS_PER_ROW)]


def _simulate_standings(matches: DataFrame, draws: int) -> DataFrame:
    """Simulate each team's ``standings`` for the batch of seasons starting at each ``first_draw``.

    A standing is a random tie-breaker, too small to outweigh a win, minus the team's wins, so the
    lowest ranks first. Outcomes and tie-breakers are hash-based, making task retries deterministic.
    Only the matches are shuffled; outcomes are generated and aggregated within each task.
    """
    salt_offsets = list(range(0, draws, _SIMULATIONS_PER_ROW)[:_NUM_SALT_BUCKETS])
    salted_matches = matches.withColumn("lane", explode(lit(salt_offsets)))
    batch_starts = (
        f"sequence(lane, {draws - 1}, {_NUM_SALT_BUCKETS * _SIMULATIONS_PER_ROW})"
    )
    is_home_win = (
        "shiftrightunsigned(xxhash64(seed, first_draw + {n}), 11) < chance * pow(2, 53)"
    )
    tie_breaker = "xxhash64(first_draw + {n}, league, team) / pow(2, 65)"
    return (
        repartition_by_keys(salted_matches, "league", "lane")
        .selectExpr("*", f"explode({batch_starts}) AS first_draw")
        .selectExpr("*", "explode(array(true, false)) AS is_host")
        .withColumn("team", expr("IF(is_host, team, opponent)"))
        .groupBy(*_SIMULATION_KEYS, "team")
        .agg(
            array(
                _expand_per_simulation(
                    f"{tie_breaker} - count_if(is_host = ({is_home_win}))"
                )
            ).alias("standings")
        )
    )


def _count_top_finishes(matches: DataFrame, draws: int) -> DataFrame:
    """Count each team's first-place and top-four finishes across ``draws`` simulated seasons.

    The task that simulates a season also finds both thresholds and the teams that meet them.
    """
    top_standings = (
        f"slice(sort_array(collect_list(standings[{{n}}])), 1, {SEMI_FINALISTS})"
    )
    seasons = (
        _simulate_standings(matches, draws)
        .groupBy(*_SIMULATION_KEYS)
        .agg(
            collect_list(struct("team", "standings")).alias("teams"),
            array(_expand_per_simulation("min(standings[{n}])")).alias("best"),
            array(_expand_per_simulation(f"array_max({top_standings})")).alias(
                "cutoff"
            ),
        )
    )

    def count_finishes_within(threshold_column: str) -> Column:
        meets_threshold = f"int(first_draw + {{n}} < {draws} AND standings[{{n}}] <= {threshold_column}[{{n}}])"
        return F.sum(sum(_expand_per_simulation(meets_threshold)))

    return (
        seasons.select("league", "first_draw", "best", "cutoff", inline("teams"))
        .groupBy(*_TEAM_KEYS)
        .agg(
            count_finishes_within("best").alias("firsts"),
            count_finishes_within("cutoff").alias("top_fours"),
        )
    )


def qualification_odds(
    spark: SparkSession, data_dir: str, draws: int = 10_000
) -> DataFrame:
    """Return each scheduled team's expected points and first-place and top-four probabilities.

    Matches are simulated independently using win probabilities from the latest Elo ratings, and
    ties in the standings are broken at random. Expected points are exact. The probabilities are
    estimated from ``draws`` simulated seasons, have a standard error of at most 0.5 / sqrt(draws),
    and are deterministic across runs.
    """
    latest_rating = max_by("rating", "rating_month").alias("rating")
    ratings = materialize(
        team_elo_ratings(spark, data_dir).groupBy("team").agg(latest_rating)
    )
    matches = materialize(_get_rated_matches(feed.fixtures(spark, data_dir), ratings))
    unpivot_expr = "stack(2, team, rating, chance, opponent, other_rating, 1 - chance)"
    team_stats = (
        matches.selectExpr("league", f"{unpivot_expr} AS (team, rating, chance)")
        .groupBy(*_TEAM_KEYS)
        .agg(
            count("*").alias("fixtures"),
            F.max("rating").alias("rating"),
            (POINTS_PER_WIN * F.sum("chance")).alias("expected_points"),
        )
    )
    return team_stats.join(
        _count_top_finishes(matches, draws), _TEAM_KEYS, "left"
    ).select(
        *team_stats.columns,
        (null_to_zero("firsts") / draws).alias("first_chance"),
        (null_to_zero("top_fours") / draws).alias("top_four_chance"),
    )
