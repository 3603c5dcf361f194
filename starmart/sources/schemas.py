"""Explicit schemas for the raw tables. Schema inference is never used."""

from collections.abc import Mapping

from starmart.operators.mapping import Schema

RAW_DELIVERIES: Schema = {
    "delivery_id": "bigint",
    "match_id": "bigint",
    "season": "string",
    "start_date": "string",
    "venue": "string",
    "innings": "bigint",
    "ball": "double",
    "batting_team": "string",
    "bowling_team": "string",
    "striker": "string",
    "non_striker": "string",
    "bowler": "string",
    "runs_off_bat": "bigint",
    "extras": "bigint",
    "wides": "double",
    "noballs": "double",
    "byes": "double",
    "legbyes": "double",
    "wicket_type": "string",
    "player_dismissed": "string",
    "received_at": "timestamp_ntz",
}

RAW_MATCHES: Schema = {
    "line_no": "bigint",
    "season": "string",
    "team1": "string",
    "team2": "string",
    "match_date": "string",
    "match_number": "bigint",
    "venue": "string",
    "city": "string",
    "toss_winner": "string",
    "toss_decision": "string",
    "player_of_match": "string",
    "umpire1": "string",
    "umpire2": "string",
    "reserve_umpire": "string",
    "match_referee": "string",
    "winner": "string",
    "winner_runs": "bigint",
    "winner_wickets": "bigint",
    "match_type": "string",
    "received_at": "timestamp_ntz",
}

RAW_POINTS: Schema = {
    "line_no": "bigint",
    "ranking": "bigint",
    "team": "string",
    "matches_played": "bigint",
    "won": "bigint",
    "lost": "bigint",
    "tie": "bigint",
    "no_results": "bigint",
    "points": "bigint",
    "net_run_rate": "double",
    "runs_for": "string",
    "runs_against": "string",
}

RAW_STADIUMS: Schema = {
    "entry_no": "bigint",
    "venue": "string",
    "city": "string",
    "state": "string",
    "country": "string",
}

UPLOAD_FILES: Schema = {
    "file_id": "bigint",
    "upload_id": "bigint",
    "file_path": "string",
    "arrived_at": "timestamp_ntz",
    "file_text": "string",
}

RAW_FIXTURES: Schema = {
    "line_no": "bigint",
    "league": "string",
    "team": "string",
    "opponent": "string",
    "fixture_date": "string",
}

RAW_TABLES: Mapping[str, Schema] = {
    "raw_deliveries": RAW_DELIVERIES,
    "raw_matches": RAW_MATCHES,
    "raw_points": RAW_POINTS,
    "raw_stadiums": RAW_STADIUMS,
    "upload_files": UPLOAD_FILES,
    "raw_fixtures": RAW_FIXTURES,
}
