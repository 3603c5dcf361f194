"""Recommend a bowler for each over against a given opponent.

An innings is planned as ten five-over spells: one from each end in each of five ten-over blocks.
No player gets more than two spells (the ten-over limit) or bowls consecutive overs. Players are
identified by their resolved IDs, regardless of name variants in the source data.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    row_number,
    sequence,
    sort_array,
    struct,
    trim,
    when,
)

from starmart.functions.cricket import (
    BALLS_PER_OVER,
    OVERS_PER_INNINGS,
    has_valid_runs,
    has_distinct_teams,
    in_allotted_overs,
    in_main_innings,
    is_bowler_wicket,
    net_runs,
    innings_phase,
    explode_teams,
)
from starmart.functions.numbers import null_to_zero
from starmart.functions.text import lower_trim, is_non_empty
from starmart.models.additive import AdditiveModel, Term
from starmart.operators.concurrency import repartition_by_keys
from starmart.operators.joins import lookup
from starmart.quality.identity import resolve_players
from starmart.sources import feed
from starmart.storage.scratch import materialize, resolve_output_folder

_FIXTURE_KEYS = ["team", "opponent"]
_PHASES = ("powerplay", "middle", "death")

# The other nine spells make at most five players ineligible for a spell: four with two spells each,
# plus the bowler at the other end. One of the six lowest-cost candidates in the phase is therefore
# always available, so the rest can be pruned without losing the optimal plan.
_CANDIDATES_PER_PHASE = 6

# Penalties added to a spell's cost so that part-timers and unassigned overs are a last resort.
_PART_TIMER_PENALTY = 1e3
_UNASSIGNED_PENALTY = 1e6

# Terms are ordered from most general to most specific. Shrinkage is strong: the pseudo-counts
# exceed the number of balls typically observed per key.
_BATTER_TERM = Term(("striker",), 150)
_MATCHUP_TERM = Term(("bowler", "striker"), 1_000)
_TERMS = (
    Term(("phase",), 0),
    _BATTER_TERM,
    Term(("bowler",), 400),
    Term(("bowler", "phase"), 1_000),
    _MATCHUP_TERM,
)


def _select_candidates(costs: DataFrame) -> DataFrame:
    """Return each fixture's lowest-cost candidates, one array per phase, padded with null bowlers."""
    penalized_cost = col("runs") + _PART_TIMER_PENALTY * col("is_part_timer").cast(
        "int"
    )
    detail_columns = ("bowler", "runs", "is_part_timer")
    candidate = struct(penalized_cost.alias("price"), *detail_columns)
    candidates = repartition_by_keys(costs, *_FIXTURE_KEYS).withColumn(
        "option", candidate
    )
    null_fields = (lit(None).alias(name) for name in detail_columns)
    placeholder = struct(lit(_UNASSIGNED_PENALTY).alias("price"), *null_fields)
    padding = array_repeat(placeholder, _CANDIDATES_PER_PHASE)

    def collect_candidates(phase: str) -> Column:
        is_candidate = (col("phase") == phase) & col("bowler").isNotNull()
        sorted_candidates = sort_array(collect_list(when(is_candidate, col("option"))))
        return F.slice(
            concat(sorted_candidates, padding), 1, _CANDIDATES_PER_PHASE
        ).alias(phase)

    cost_window = Window.partitionBy(*_FIXTURE_KEYS, "phase").orderBy("option")
    return (
        candidates.withColumn("choice", row_number().over(cost_window))
        .filter(col("choice") <= _CANDIDATES_PER_PHASE)
        .groupBy(*_FIXTURE_KEYS)
        .agg(*map(collect_candidates, _PHASES))
    )


def _explode_pairs(column: str) -> Column:
    remaining_sql = f"slice({column}, n + 2, {_CANDIDATES_PER_PHASE})"
    pairs_sql = f"transform({column}, (one, n) -> transform({remaining_sql}, other -> array(one, other)))"
    return expr(f"explode(flatten({pairs_sql}))")


def plan_overs(costs: DataFrame) -> DataFrame:
    """Return the minimum-cost plan for each ``team`` and ``opponent``, with one row per over.

    ``costs`` holds the expected ``runs`` per over for each ``bowler`` and ``phase``, plus an
    ``is_part_timer`` flag. Every combination of opening and closing pairs is evaluated, and the
    middle spells are assigned greedily to the lowest-cost bowlers with spells remaining. With
    fewer than five players, some overs have a null bowler.
    """
    spells_left_sql = (
        "2 - size(filter(opening || closing, taken -> taken.bowler = one.bowler))"
    )
    middle_spells_sql = f"slice(flatten(transform(middle, one -> array_repeat(one, {spells_left_sql}))), 1, 6)"
    total_cost_sql = "aggregate(spells, 0D, (total, spell) -> total + spell.price)"
    best_plans = (
        _select_candidates(costs)
        .withColumn("opening", _explode_pairs("powerplay"))
        .withColumn("closing", _explode_pairs("death"))
        .withColumn("spells", expr(f"opening || {middle_spells_sql} || closing"))
        .groupBy(*_FIXTURE_KEYS)
        .agg(expr(f"min(struct({total_cost_sql}, spells)).spells AS spells"))
    )
    # A player's two middle spells are adjacent in the array, so they land in different blocks.
    block_spell_indices = ((0, 1), (2, 5), (3, 6), (4, 7), (8, 9))
    pairs_sql = ", ".join(
        f"array(spells[{i}], spells[{j}])" for i, j in block_spell_indices
    )
    # The bowler of a block's last over cannot bowl the first over of the next block.
    append_pair_sql = "so_far || IF(pair[0].bowler = try_element_at(so_far, -1).bowler, reverse(pair), pair)"
    ordered_spells_sql = f"aggregate(array({pairs_sql}), slice(spells, 1, 0), (so_far, pair) -> {append_pair_sql})"
    return (
        best_plans.withColumn("spells", expr(ordered_spells_sql))
        .withColumn("over_no", explode(sequence(lit(0), lit(OVERS_PER_INNINGS - 1))))
        .withColumn("spell", expr("spells[int(over_no div 10 * 2 + over_no % 2)]"))
        .select(
            *_FIXTURE_KEYS,
            "over_no",
            innings_phase("over_no").alias("phase"),
            "spell.bowler",
            "spell.is_part_timer",
            col("spell.runs").alias("expected_net_runs"),
        )
    )


def _aggregate_deliveries(deliveries: DataFrame, identities: DataFrame) -> DataFrame:
    """Aggregate balls and net runs by season, teams, players and phase, mapping players to IDs."""
    group_columns = ("season", "batting_team", "bowling_team", "striker", "bowler")
    matchup_stats = (
        deliveries.filter(in_main_innings() & in_allotted_overs() & has_valid_runs())
        .filter(is_non_empty(*group_columns))
        .groupBy(*group_columns, innings_phase().alias("phase"))
        .agg(
            count("*").alias("balls"), F.sum(net_runs(is_bowler_wicket())).alias("runs")
        )
    )
    for team, role in (("batting_team", "striker"), ("bowling_team", "bowler")):
        ids = identities.select("team", "player_name", "player_id").toDF(
            team, role, "player_id"
        )
        matchup_stats = (
            matchup_stats.join(ids, [team, role])
            .drop(role)
            .withColumnRenamed("player_id", role)
        )
    return matchup_stats


def _latest_squads(matchup_stats: DataFrame) -> DataFrame:
    """Return each team's latest-season squad, flagging those who did not bowl as part-timers."""
    roles_sql = "stack(2, batting_team, striker, true, bowling_team, bowler, false)"
    players = (
        matchup_stats.selectExpr("season", f"{roles_sql} AS (team, player, batted)")
        .groupBy("team", "season", "player")
        .agg(bool_and("batted").alias("is_part_timer"))
    )
    latest_seasons = players.groupBy("team").agg(F.max("season").alias("season"))
    return lookup(players, latest_seasons, ["team", "season"], "left_semi").drop(
        "season"
    )


def _likely_batters(matchup_stats: DataFrame, squads: DataFrame) -> DataFrame:
    """Estimate the ``share`` of balls each current ``opponent`` batter will face in each phase."""
    current_batters = squads.select("team", "player").toDF("batting_team", "striker")
    balls_by_phase = [
        F.sum(when(col("phase") == phase, col("balls"))).alias(phase)
        for phase in _PHASES
    ]
    weighted = (
        lookup(matchup_stats, current_batters, ["batting_team", "striker"], "left_semi")
        .groupBy(col("batting_team").alias("opponent"), "striker")
        .agg(*balls_by_phase)
        .unpivot(["opponent", "striker"], list(_PHASES), "phase", "balls")
        .withColumn("weight", null_to_zero("balls") + 1)
    )
    totals = weighted.groupBy("opponent", "phase").agg(F.sum("weight").alias("total"))
    return lookup(weighted, totals, ["opponent", "phase"]).selectExpr(
        "opponent", "phase", "striker", "weight / total AS share"
    )


def _estimate_over_costs(
    candidates: DataFrame, batters: DataFrame, model: AdditiveModel
) -> DataFrame:
    """Estimate ``runs`` per over as an average-batter baseline plus the likely batters' effects.

    The model is additive, so only observed matchups are needed, avoiding a bowler-batter cross join.
    """
    weighted_effect = F.sum(col("share") * col("effect"))
    join_keys = ["opponent", "phase"]
    batter_effects = batters.join(model.effects(_BATTER_TERM), "striker").groupBy(
        *join_keys
    )
    matchup_effects = batters.join(model.effects(_MATCHUP_TERM), "striker").groupBy(
        *join_keys, "bowler"
    )
    scored = model.predict(candidates.withColumn("striker", lit(None).cast("bigint")))
    scored = lookup(
        scored, batter_effects.agg(weighted_effect.alias("strength")), join_keys
    )
    scored = lookup(
        scored,
        matchup_effects.agg(weighted_effect.alias("matchups")),
        [*join_keys, "bowler"],
    )
    rate = col("rate") + null_to_zero("strength") + null_to_zero("matchups")
    return scored.select(*candidates.columns, (BALLS_PER_OVER * rate).alias("runs"))


def recommend_bowling_plans(
    deliveries: DataFrame, identities: DataFrame, fixtures: DataFrame, model_folder: str
) -> DataFrame:
    """Build a plan per (team, opponent) fixture, using ``identities`` from ``resolve_players``."""
    matchup_stats = materialize(_aggregate_deliveries(deliveries, identities))
    model = AdditiveModel(deliveries.sparkSession, model_folder, _TERMS)
    model.fit(matchup_stats)

    squads = materialize(_latest_squads(matchup_stats))
    batters = materialize(_likely_batters(matchup_stats, squads))
    candidates = fixtures.join(
        squads.withColumnRenamed("player", "bowler"), "team", "left"
    )
    phase_candidates = candidates.withColumn("phase", explode(lit(list(_PHASES))))
    plans = plan_overs(
        _estimate_over_costs(phase_candidates, batters, model)
    ).withColumnRenamed("bowler", "bowler_id")

    names = (
        identities.select("player_id", "canonical_name")
        .distinct()
        .toDF("bowler_id", "bowler")
    )
    share_window = Window.partitionBy("opponent", "phase").orderBy(
        desc("share"), "striker"
    )
    top_batters = (
        batters.withColumn("place", row_number().over(share_window))
        .filter("place <= 3")
        .join(names.toDF("striker", "name"), "striker")
        .groupBy("opponent", "phase")
        .agg(
            expr("sort_array(collect_list(struct(place, name))).name AS likely_batters")
        )
    )
    enriched = lookup(
        lookup(plans, names, "bowler_id"), top_batters, ["opponent", "phase"]
    )
    return enriched.select(*plans.columns, "bowler", "likely_batters")


def _scheduled_fixtures(schedule: DataFrame, identities: DataFrame) -> DataFrame:
    """Return both sides of each scheduled match, using the feed's most common team spellings."""
    name_counts = identities.groupBy("team").agg(F.sum("match_count").alias("uses"))
    canonical_name = max_by("team", struct("uses", "team"))
    spellings = materialize(
        name_counts.groupBy(lower_trim("team"))
        .agg(canonical_name)
        .toDF("folded", "usual")
    )
    matches = schedule.select("team", "opponent").toDF("team1", "team2").distinct()
    for side in matches.columns:
        joined = matches.withColumn("folded", lower_trim(side)).join(
            spellings, "folded", "left"
        )
        matches = joined.withColumn(side, coalesce("usual", trim(side))).drop(
            "folded", "usual"
        )
    return matches.filter(is_non_empty("team1", "team2") & has_distinct_teams()).select(
        explode_teams()
    )


def _recent_opponents(matches: DataFrame) -> DataFrame:
    """Return (team, opponent) pairs from the latest season in which each team had an opponent."""
    team_pairs = (
        matches.filter(has_distinct_teams())
        .select("season", explode_teams())
        .groupBy(*_FIXTURE_KEYS)
        .agg(F.max("season").alias("season"))
    )
    latest_seasons = team_pairs.groupBy("team").agg(F.max("season").alias("season"))
    return lookup(team_pairs, latest_seasons, ["team", "season"], "left_semi").select(
        *_FIXTURE_KEYS
    )


def bowling_plan_advice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend a bowler per over for each team against its scheduled and recent opponents.

    Both sides use their latest-season squads, and every player is a candidate. The cost of an over
    is based on the bowler's record overall, in that phase and against each likely batter.
    ``expected_net_runs`` is the expected runs conceded minus the run value of expected wickets.
    ``likely_batters`` lists the three who bat most often in that phase.

    Returns fifty rows per fixture. An opponent with no delivery data is treated as average.
    Batters fill in for missing bowlers, so overs are left unassigned only when a team has fewer
    than five known players.
    """
    deliveries = feed.deliveries(spark, data_dir)
    matches = feed.current_matches(spark, data_dir, "season", "team1", "team2")
    identities = materialize(
        resolve_players(deliveries, matches.select("match_number", "season"))
    )
    fixtures = _recent_opponents(matches)
    if feed.has_table(spark, data_dir, "raw_fixtures"):
        fixtures = fixtures.union(
            _scheduled_fixtures(feed.fixtures(spark, data_dir), identities)
        )
    folder = f"{resolve_output_folder(spark, output_dir)}/bowling_model"
    return recommend_bowling_plans(
        deliveries, identities, materialize(fixtures.distinct()), folder
    )
