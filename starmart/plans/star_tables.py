"""Column definitions for the six star schema tables."""

from collections.abc import Mapping

from starmart.operators.mapping import Schema
from starmart.sources.file_formats import POINTS_CSV

VENUES: Schema = {
    "venue_id": "string",
    "venue": "string",
    "city": "string",
    "state": "string",
    "country": "string",
}

POINTS_TABLE: Schema = {**POINTS_CSV.schema, "season": "string", "season_id": "string"}

MATCHES: Schema = {
    "season_id": "string",
    "match_number": "bigint",
    "match_id": "string",
    "team1": "string",
    "team2": "string",
    "date": "string",
    "venue_id": "string",
    "toss_winner": "string",
    "toss_decision": "string",
    "player_of_match": "string",
    "umpire1": "string",
    "umpire2": "string",
    "reserve_umpire": "string",
    "match_referee": "string",
    "winner": "string",
    "winner_wickets": "int",
    "match_type": "string",
    "winner_runs": "int",
}

DELIVERIES: Schema = {
    "match_id": "string",
    "innings": "int",
    "ball": "float",
    "batting_team": "string",
    "bowling_team": "string",
    "striker": "string",
    "non_striker": "string",
    "bowler": "string",
    "runs_off_bat": "int",
    "extras": "int",
    "wides": "double",
    "legbyes": "double",
    "byes": "double",
    "noballs": "double",
    "wicket_type": "string",
    "player_dismissed": "string",
}

PLAYERS: Schema = {"player_name": "string", "team": "string", "player_id": "int"}

# Non-key columns of the fact table, at the grain of one player per match.
PERFORMANCE: Schema = {
    "role": "string",
    "runs_scored": "bigint",
    "balls_faced": "bigint",
    "fours": "bigint",
    "sixes": "bigint",
    "balls_bowled": "bigint",
    "extras": "bigint",
    "runs_given": "bigint",
    "wickets": "bigint",
    "strike_rate": "double",
    "economy_rate": "double",
}

PLAYER_STATS: Schema = {"match_id": "string", "player_id": "int", **PERFORMANCE}

TABLES: Mapping[str, Schema] = {
    "venues": VENUES,
    "points_table": POINTS_TABLE,
    "matches": MATCHES,
    "deliveries": DELIVERIES,
    "players": PLAYERS,
    "player_stats": PLAYER_STATS,
}
