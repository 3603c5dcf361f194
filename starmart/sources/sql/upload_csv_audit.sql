WITH layouts(file_path, expected) AS (
    VALUES
        ('raw/deliveries.csv', [
            'match_id', 'season', 'start_date', 'venue', 'innings', 'ball', 'batting_team',
            'bowling_team', 'striker', 'non_striker', 'bowler', 'runs_off_bat', 'extras', 'wides',
            'legbyes', 'byes', 'noballs', 'wicket_type', 'player_dismissed']),
        ('raw/matches.csv', [
            'season', 'team1', 'team2', 'date', 'match_number', 'venue', 'city', 'toss_winner',
            'toss_decision', 'player_of_match', 'umpire1', 'umpire2', 'reserve_umpire',
            'match_referee', 'winner', 'winner_wickets', 'match_type', 'winner_runs']),
        ('raw/points_table.csv', [
            'ranking', 'team', 'matches', 'won', 'lost', 'tie', 'no results', 'points',
            'net run rate', 'for', 'against'])
), counted AS (
    SELECT file_id, any_value(header) AS header,
        count(*) FILTER (line_no > 1 AND accepted) AS accepted_lines,
        count(*) FILTER (line_no > 1 AND NOT accepted) AS rejected_lines
    FROM ${uploaded_csv_lines}
    GROUP BY file_id
), files AS (
    SELECT *, list_distinct(coalesce(header, [])) AS found
    FROM upload_files JOIN layouts USING (file_path) LEFT JOIN counted USING (file_id)
)
SELECT file_id, upload_id, file_path,
    file_id < max(file_id) OVER (PARTITION BY upload_id, file_path) AS superseded,
    list_sort(list_filter(expected, lambda h: NOT list_contains(found, h))) AS missing_columns,
    list_sort(list_filter(found, lambda h: NOT list_contains(expected, h))) AS extra_columns,
    coalesce(accepted_lines, 0) AS accepted_lines, coalesce(rejected_lines, 0) AS rejected_lines
FROM files
