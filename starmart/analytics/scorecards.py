"""Innings scorecards, using the latest version of each delivery.

Aggregating strings forces Spark to use a sort aggregate. Names are therefore used as grouping keys
in an initial hash aggregate, and only aggregated once each innings is reduced to a few rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lag,
    lit,
    min_by,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)

from starmart.functions.cricket import (
    BALLS_PER_OVER,
    BOWLER_DISMISSALS,
    SCORE_COLUMNS,
    bat_runs,
    in_allotted_overs,
    is_boundary,
    is_bowler_wicket,
    is_legal,
    is_wicket,
    over_number,
    per_over,
    total_runs,
)
from starmart.functions.numbers import null_to_zero, sum_if, sum_columns
from starmart.functions.text import is_non_empty
from starmart.operators.id_sets import with_preceding_count
from starmart.operators.running import id_blocks, with_running_sums
from starmart.sources import feed
from starmart.storage.scratch import materialize

INNINGS_KEYS = ["match_id", "innings"]


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runs, wickets, overs and run rate for every innings, including tie-breakers.

    ``overs`` uses cricket notation: ``49.3`` is 49 overs and three legal balls.
    """
    metrics = {
        "runs": F.sum(total_runs()),
        "extras": F.sum(null_to_zero("extras")),
        "boundaries": count_if(is_boundary()),
        "wickets": count_if(is_wicket()),
        "legal_balls": count_if(is_legal()),
    }
    totals = (
        feed.read_innings_balls(spark, data_dir, "batting_team", *SCORE_COLUMNS)
        .groupBy(*INNINGS_KEYS, "batting_team")
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
        .groupBy(*INNINGS_KEYS)
        .agg(F.min("batting_team").alias("batting_team"), *sum_columns(*metrics))
    )
    completed_overs = F.expr(f"legal_balls div {BALLS_PER_OVER}")
    return totals.withColumns(
        {
            "overs": concat_ws(
                ".", completed_overs, col("legal_balls") % BALLS_PER_OVER
            ),
            "run_rate": per_over("runs", "legal_balls"),
        }
    )


def batting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batting scorecard per innings: position, runs, balls, boundaries and dismissal.

    Batters are numbered by first appearance, including those who never faced a ball. Wides do not
    count as balls faced, and ``out_bowler`` is set only for dismissals credited to the bowler.
    """
    roles = ("striker", "non_striker", "player_dismissed")
    balls = feed.read_innings_balls(
        spark, data_dir, *roles, "bowler", "runs_off_bat", "wides", "wicket_type"
    )
    batter_roles = balls.select(
        "*", posexplode(array(*roles)).alias("named_as", "batter")
    )
    is_striker, is_non_striker, is_dismissed = (
        col("named_as") == i for i in range(len(roles))
    )
    delivery_id = col("delivery_id")
    runs = col("runs_off_bat")
    is_out = is_dismissed & is_non_empty("wicket_type")
    dismissal_cols = [
        when(is_out, col(name)).alias(name) for name in ("wicket_type", "bowler")
    ]
    batters = materialize(
        batter_roles.filter(is_non_empty("batter"))
        .groupBy(*INNINGS_KEYS, "batter", *dismissal_cols)
        .agg(
            F.min(when(is_striker | is_non_striker, delivery_id)).alias("came_in"),
            F.min(when(is_striker, delivery_id)).alias("first_faced"),
            F.min(when(is_out, delivery_id)).alias("out_at"),
            sum_if(is_striker, runs).alias("runs"),
            count_if(is_striker & (null_to_zero("wides") <= 0)).alias("balls"),
            count_if(is_striker & (runs == 4)).alias("fours"),
            count_if(is_striker & (runs == 6)).alias("sixes"),
        )
        .groupBy(*INNINGS_KEYS, "batter")
        .agg(
            F.min("came_in").alias("came_in"),
            F.expr("min(first_faced) IS DISTINCT FROM min(came_in) AS at_far_end"),
            F.expr("min_by(struct(wicket_type, bowler), out_at) AS out"),
            *sum_columns("runs", "balls", "fours", "sixes"),
        )
        .filter("came_in IS NOT NULL")
    )
    batting_order = with_running_sums(
        batters,
        INNINGS_KEYS,
        id_blocks("came_in"),
        ["came_in", "at_far_end"],
        {"position": lit(1)},
    )
    dismissal_type = col("out.wicket_type")
    return batting_order.select(
        *INNINGS_KEYS,
        "batter",
        col("position").cast("int").alias("batting_position"),
        "runs",
        "balls",
        "fours",
        "sixes",
        coalesce(dismissal_type, lit("not out")).alias("how_out"),
        when(dismissal_type.isin(*BOWLER_DISMISSALS), col("out.bowler")).alias(
            "out_bowler"
        ),
    )


def bowling_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bowler's innings into spells, with balls, runs conceded, maidens and wickets.

    Bowlers bowl alternate overs, so a spell continues as long as the bowler skips at most one over
    at a time. Wides and no-balls are charged to the bowler; byes and leg byes are not.
    """
    balls = feed.read_innings_balls(
        spark,
        data_dir,
        "bowler",
        "ball",
        "runs_off_bat",
        "wides",
        "noballs",
        "wicket_type",
    )
    overs = (
        balls.filter(col("bowler").isNotNull() & in_allotted_overs())
        .groupBy(*INNINGS_KEYS, "bowler", over_number().alias("over_no"))
        .agg(
            count_if(is_legal()).alias("legal_balls"),
            F.sum(bat_runs() + null_to_zero("wides") + null_to_zero("noballs")).alias(
                "conceded"
            ),
            count_if(is_bowler_wicket()).alias("wickets"),
        )
    )
    # Each window partition has at most 50 rows, one per over of the innings.
    bowler_window = Window.partitionBy(*INNINGS_KEYS, "bowler").orderBy("over_no")
    is_maiden = (col("legal_balls") == BALLS_PER_OVER) & (col("conceded") == 0)
    return (
        overs.withColumn(
            "after_rest", col("over_no") - lag("over_no").over(bowler_window) > 2
        )
        .withColumn(
            "spell_no", (count_if("after_rest").over(bowler_window) + 1).cast("int")
        )
        .groupBy(*INNINGS_KEYS, "bowler", "spell_no")
        .agg(
            F.min("over_no").alias("first_over"),
            F.max("over_no").alias("last_over"),
            F.sum("legal_balls").alias("legal_balls"),
            F.sum("conceded").alias("runs_conceded"),
            count_if(is_maiden).alias("maidens"),
            F.sum("wickets").alias("wickets"),
        )
    )


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each innings into partnerships, with their runs and the team score at the end of each.

    A partnership ends with the delivery on which a batter is dismissed or retires.
    """
    balls = feed.read_innings_balls(
        spark,
        data_dir,
        "striker",
        "non_striker",
        "runs_off_bat",
        "extras",
        "wicket_type",
    )
    ends_partnership = is_non_empty("wicket_type")
    stands = materialize(
        with_preceding_count(
            balls, INNINGS_KEYS, "delivery_id", ends_partnership, "departures"
        )
        .groupBy(*INNINGS_KEYS, "departures", "striker", "non_striker", "wicket_type")
        .agg(
            F.min("delivery_id").alias("first_id"),
            count("*").alias("balls"),
            F.sum(total_runs()).alias("runs"),
        )
        .groupBy(*INNINGS_KEYS, F.expr("int(departures + 1) AS stand_no"))
        .agg(
            min_by("striker", "first_id").alias("batter_a"),
            min_by("non_striker", "first_id").alias("batter_b"),
            *sum_columns("balls", "runs"),
            F.expr("nullif(max(wicket_type), '') AS ended_by"),
        )
    )
    totals = with_running_sums(
        stands,
        INNINGS_KEYS,
        [shiftright("stand_no", 16)],
        ["stand_no"],
        {"score": col("runs")},
    )
    return totals.selectExpr(
        *stands.drop("ended_by").columns, "score AS score_at_end", "ended_by"
    )


def hat_tricks(spark: SparkSession, data_dir: str, min_wickets: int = 3) -> DataFrame:
    """Find streaks of ``min_wickets`` or more wickets in a bowler's consecutive balls per innings.

    A streak may span overs, but any other ball by that bowler ends it, including a wide or run-out.
    """
    balls = feed.read_innings_balls(
        spark, data_dir, "bowler", "wicket_type", "player_dismissed"
    )
    keys = [*INNINGS_KEYS, "bowler"]
    # Gaps and islands: wickets preceded by the same count of the bowler's other balls are a streak.
    balls_with_counts = with_preceding_count(
        balls.filter("bowler IS NOT NULL"),
        keys,
        "delivery_id",
        ~is_bowler_wicket(),
        "other_balls",
    )
    dismissal = struct(
        "delivery_id", coalesce("player_dismissed", lit("")).alias("name")
    )
    return (
        balls_with_counts.filter(is_bowler_wicket())
        .groupBy(*keys, "other_balls")
        .agg(
            F.min("delivery_id").alias("first_delivery_id"),
            F.max("delivery_id").alias("last_delivery_id"),
            count("*").alias("wickets"),
            sort_array(collect_list(dismissal))["name"].alias("victims"),
        )
        .filter(col("wickets") >= min_wickets)
        .select("first_delivery_id", "last_delivery_id", *keys, "wickets", "victims")
    )
