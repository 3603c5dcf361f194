"""Registry of warehouse jobs. Each takes a SparkSession and a source, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.analytics import (
    careers,
    grounds,
    matchups,
    progress,
    results,
    scorecards,
    sketches,
    team_play,
    timelines,
)
from starmart.maintenance import balls, bookmarks, matches, monthly_batting, players
from starmart.models import batting_styles, bowling_plan, in_play, pre_match
from starmart.plans import catalog_jobs, jobs, upload_jobs
from starmart.quality import (
    corrections,
    identity,
    name_variants,
    profile,
    reconciliation,
    rules,
    validation,
)
from starmart.ratings import player_networks, qualification, team_strength
from starmart.sources import handoff, uploads
from starmart.streaming import (
    monitoring,
    publishing,
    scores,
    upload_trigger,
    warehouse_load,
)

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "Building the star schema": (
        upload_jobs.warehouse_load_on_arrival,
        jobs.star_schema_refresh,
        catalog_jobs.catalog_warehouse_build,
        jobs.dimension_build,
        jobs.player_stats,
        jobs.fact_from_csv_folders,
        jobs.venue_dim,
        jobs.points_dim,
        jobs.match_dim,
        jobs.delivery_detail,
        jobs.players_dim,
        upload_jobs.venue_fallback,
    ),
    "Reading and handing on files": (
        uploads.upload_readiness,
        uploads.scan_deliveries_csv,
        uploads.scan_matches_csv,
        uploads.scan_points_csv,
        uploads.scan_stadiums_json,
        uploads.upload_csv_audit,
        uploads.upload_rejected_lines,
        handoff.delivery_csv_handoff,
    ),
    "Data quality": (
        rules.dq_key_rules,
        rules.star_integrity_checks,
        profile.dq_column_profile,
        validation.delivery_quarantine,
        validation.incomplete_overs,
        corrections.feed_corrections,
        sketches.approx_arrival_delay_quantiles,
        reconciliation.lookup_miss_report,
        reconciliation.result_reconciliation,
        reconciliation.points_reconciliation,
        name_variants.player_name_variants,
        identity.player_identity_resolution,
    ),
    "Keeping tables current": (
        bookmarks.bookmarked_delivery_load,
        balls.delivery_corrections_upsert,
        balls.late_match_rekey,
        matches.match_dim_upsert,
        players.players_dim_stable_ids,
        players.player_stats_merge,
        players.player_team_history,
        monthly_batting.monthly_batting_backfill,
    ),
    "Streams": (
        scores.incremental_player_stats,
        scores.stream_live_scoreboard,
        upload_trigger.stream_upload_trigger,
        warehouse_load.stream_warehouse_load,
        publishing.stream_delivery_dedup,
        publishing.stream_wicket_result_join,
        monitoring.stream_venue_activity,
        monitoring.stream_feed_sessions,
    ),
    "Innings": (
        scorecards.innings_totals,
        scorecards.batting_scorecard,
        scorecards.bowling_spells,
        scorecards.partnerships,
        scorecards.hat_tricks,
        progress.over_progression,
        progress.chase_state,
        progress.remaining_runs_table,
    ),
    "Players": (
        careers.player_careers,
        careers.resolved_player_careers,
        careers.season_leaderboards,
        timelines.player_recent_form,
        timelines.run_milestones,
        careers.award_performance,
        matchups.batter_bowler_matchups,
        matchups.runs_against_par,
    ),
    "Teams, results and grounds": (
        team_play.team_phase_profile,
        team_play.dismissal_breakdown,
        team_play.team_best_eleven,
        team_play.bowling_attack_sets,
        results.season_standings,
        results.team_head_to_head,
        results.team_win_streaks,
        results.toss_impact,
        results.officials_workload,
        grounds.venue_par_scores,
        grounds.geography_rollup,
        sketches.approx_distinct_matchups,
    ),
    "Ratings and networks": (
        team_strength.team_elo_ratings,
        team_strength.team_adjusted_ratings,
        player_networks.player_duel_rank,
        player_networks.partnership_components,
    ),
    "Forecasts and advice": (
        in_play.chase_win_probability,
        in_play.chase_forecast_calibration,
        in_play.first_innings_forecast,
        pre_match.match_winner_forecast,
        pre_match.matchup_runs_forecast,
        qualification.qualification_odds,
        batting_styles.similar_batters,
        batting_styles.batting_style_clusters,
        bowling_plan.bowling_plan_advice,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for topic_jobs in JOBS_BY_TOPIC.values() for job in topic_jobs
}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
